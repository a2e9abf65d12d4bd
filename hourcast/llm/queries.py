"""Ready queries over the tables `<sf_dir>/documents.parquet`, `pages.parquet`, `labels.parquet` and `embeddings.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import bpe, filter_audit, licenses, near_dedup, nearest, packing, pieces, quality, resharding, substring_dedup, toxicity, url_filter
from hourcast.llm.tables import row_key, stored
from hourcast.session import read_table


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of every document, and whether it is kept as free of outlying statistics."""
    return quality.judge(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = toxicity.train(docs.filter(~held_out), read_table(spark, sf_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, with its host, path and deciding rule."""
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def sixteen_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move the documents of the table's files to 16 shards of equal bytes, few of them to another; read back from the shards."""
    rows = resharding.reshard(read_table(spark, sf_dir, "documents"), 16)
    return rows.select(
        "doc_id", resharding.text_size(F.col("text")).alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    placed = packing.pack(read_table(spark, sf_dir, "documents"), packing.default_tokenizer(), checksums=True)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    path = bpe.default_ranks()
    rows = bpe.decode(bpe.encode(read_table(spark, sf_dir, "documents"), path), path)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count of pieces of each document, with digests of their ids and of the text they decode to."""
    path = pieces.default_model()
    rows = pieces.encode(read_table(spark, sf_dir, "documents"), path)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), pieces.sha256_of_ids(F.col("ids")).alias("ids_sha256"),
        F.sha2(pieces.decoded(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove in every order: short, repetitive and loud texts, those with markup signs, and copies."""
    conditions = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_chars"),
        "D": F.col("has_symbol"),
    }
    return filter_audit.audit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), conditions, repeats="E")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product with every vector whose id is divisible by 20."""
    return nearest.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 three-word shingles, directly or through others."""
    return near_dedup.near_duplicates(read_table(spark, sf_dir, "documents"), width=3, percent=85)


def repeat_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that remain once repeated sequences of 35 words are removed, as count and digest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    digest, n_words = F.sha2(words, 256), F.when(words == "", 0).otherwise(F.size(F.split(words, " "))).cast("long")
    short = substring_dedup.shortened_documents(docs)
    short = stored(short.select("row_key", "n_removed", digest.alias("shorter")), "shortened-digests")
    return docs.select("doc_id", row_key().alias("row_key"), n_words.alias("n_words"), digest.alias("whole")).join(short, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("shorter", "whole").alias("kept_sha256")
    )
