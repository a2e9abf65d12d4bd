"""How filters that run one after another interact.

Every filter has a table of the ids that fail it.  Joined one by one, a
left-semi join takes the ids that fail the next filter out of each group, and
a left-anti join leaves those that pass.  What is left are groups of documents
that fail the same filters.  Their counts tell for every order of the filters,
and every step in it, who survives the filters so far, whom the next removes,
who would fail it but is gone, and which labelled documents are lost.
"""

from __future__ import annotations

import json
import math
from itertools import permutations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import per_task, stored
from hourcast.llm.words import text_bytes

_KEY = ["doc", "text_key"]
_LOWER_AND_REST = bytes(b for b in range(256) if not 65 <= b <= 90)
_COUNTS = "n_words long, n_distinct long, n_capitals long, n_chars long, has_symbol boolean, digest binary"


def _counts(symbols: bytes):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        made: list[list] = [[], [], [], [], [], []]
        for text in batch.column("text").to_pylist():
            data = text_bytes(text)
            words = data.split()
            row = (
                len(words), len(set(words)), len(data.translate(None, _LOWER_AND_REST)), len(text or ""),
                len(data.translate(None, symbols)) < len(data), xxhash.xxh3_128_digest(data),
            )
            for column, value in zip(made, row):
                column.append(value)
        names = [c.split()[0] for c in _COUNTS.split(", ")]
        kinds = (*[pa.int64()] * 4, pa.bool_(), pa.binary())
        columns = [pa.array(c, k) for c, k in zip(made, kinds)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), *columns], names=["doc_id", "part", *names])

    return lambda: work


def text_facts(docs: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text", symbols: str = "#$%&*|") -> DataFrame:
    """What the usual filters ask of each text, one small row per row of `docs`.

    (doc, text_key) identifies a document: rows that share both are copies and
    pass or fail together.  `part` is the text of `part_col`, empty if missing.
    A missing text counts as an empty one.
    """
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), part)
    facts = rows.mapInArrow(per_task(_counts(symbols.encode())), f"doc_id long, part string, {_COUNTS}")
    return facts.select(
        "*", F.coalesce("doc_id", F.lit(0)).alias("doc"), F.xxhash64(F.col("doc_id").isNull(), "digest").alias("text_key")
    )


def failing(facts: DataFrame, condition: Column) -> DataFrame:
    """The table of ids whose facts meet a failure condition."""
    return facts.filter(condition).select(*_KEY).distinct()


def repeating(facts: DataFrame) -> DataFrame:
    """The table of ids whose text a smaller id has as well.

    A row without an id comes after all that have one.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = facts.groupBy("digest").agg(F.min_by(F.struct(*_KEY), order).alias("first")).select("first.*")
    return facts.select(*_KEY).distinct().join(first, _KEY, "left_anti")


def failure_groups(facts: DataFrame, relations: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Documents counted by part and the set of filters that they fail.

    `relations` maps each filter's name, one letter, to its table of failing
    ids.  Returns (part, fails, n, good, toxic), where `fails` joins the names
    of the failed filters and `good` and `toxic` count documents that `labels`
    (doc_id, quality, toxic) marks with 1.
    """
    groups = facts.select(*_KEY, "part", "doc_id", F.lit("").alias("fails"))
    for name, ids in relations.items():
        fail = groups.join(ids, _KEY, "left_semi").withColumn("fails", F.concat("fails", F.lit(name)))
        groups = stored(fail.unionByName(groups.join(ids, _KEY, "left_anti")), f"groups-{name}")
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return groups.join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def audit_orders(groups: DataFrame, names: str) -> DataFrame:
    """What every step of every order of the filters `names` does, per part, from `failure_groups`.

    One row per part, `filter_order` and `step` (from 1), with `kept` after the
    step, `removed` by it, `redundant` (fail its filter but were removed
    before), `unique_fails` (fail no other filter), `good_lost` and
    `toxic_lost` (labelled documents removed by it) and `shapley`: what its
    filter removes, summed over all orders.  A part without documents has no rows.
    """
    orders = ["".join(o) for o in permutations(names)]
    steps = json.dumps([{"filter_order": o, "step": i + 1, "name": o[i], "before": o[:i]} for o in orders for i in range(len(o))])
    steps = F.from_json(F.lit(steps), "array<struct<filter_order: string, step: int, name: string, before: string>>")
    parts = groups.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("groups"))
    rows = parts.select("part", "groups", F.explode(steps).alias("s")).select("part", "groups", "s.*")

    def none_of(group: Column, some: str) -> Column:
        return F.call_function("translate", group["fails"], F.col(some), F.lit("")) == group["fails"]

    def total(value: str | Column, condition) -> Column:
        one = (lambda g: g[value]) if isinstance(value, str) else value
        return F.aggregate(F.filter("groups", condition), F.lit(0).cast("long"), lambda n, g: n + one(g))

    fails = lambda g: g["fails"].contains(F.col("name"))
    removed = lambda g: fails(g) & none_of(g, "before")
    # Among the filters that a document fails, each comes first in an equal share of the orders.
    share = lambda g: (g["n"] * F.lit(math.factorial(len(names))) / F.length(g["fails"])).cast("long")
    return rows.select(
        "part", "filter_order", "step",
        total("n", lambda g: ~fails(g) & none_of(g, "before")).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda g: fails(g) & ~none_of(g, "before")).alias("redundant"),
        total("n", lambda g: g["fails"] == F.col("name")).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        total(share, fails).alias("shapley"),
    )


def audit(docs: DataFrame, labels: DataFrame, conditions: dict[str, Column], repeats: str | None = None, part_col: str = "source") -> DataFrame:
    """Audit filters given as failure conditions on `text_facts`; `repeats` names one more, which fails repeated texts.

    Each filter's failing ids are stored as a table of their own.  See
    `audit_orders` for the result; no documents give no rows.
    """
    facts = stored(text_facts(docs, part_col), "text-facts")
    relations = {name: stored(failing(facts, condition), f"fails-{name}") for name, condition in conditions.items()}
    if repeats:
        relations[repeats] = stored(repeating(facts), f"fails-{repeats}")
    return audit_orders(stored(failure_groups(facts, relations, labels), "failure-groups"), "".join(relations))
