"""Resharding with few moved bytes, as a minimum-cost flow.

Documents lie in old shards of any size.  They are to lie in `n` new shards of
nearly equal bytes.  Each old shard is cut into blocks; leaving a block in the
new shard that continues its old one costs nothing, moving it costs its bytes.
The cheapest flow from old shard sizes to new capacities says how many bytes
each pair of shards exchanges, and blocks are then picked to match.

Only block sizes reach the driver: their number depends on the number of
shards, not on the documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.session import scratch_path

#: Blocks in which all documents are moved; more blocks make the new shards more equal.
BLOCKS = 16_384
#: Most old shards to tell apart; of more files, neighbours count as one.
MOST_OLD = 256
#: Text that one file of a new shard holds at most, roughly, and files that a shard is written as at least.
PART_BYTES = 128 << 20
LEAST_PARTS = 8


def min_cost_flow(supply: list[int], capacity: list[int], home: list[int]) -> dict[tuple[int, int], int]:
    """Bytes that go from every old to every new shard at the least cost.

    Shard i sends its `supply` for nothing to new shard ``home[i]`` and at one
    per byte to any other.  `capacity` must hold the sum.  Cheapest augmenting
    paths are added until all supply is placed.
    """
    n, m = len(supply), len(capacity)
    source, sink = n + m, n + m + 1
    room: dict[tuple[int, int], int] = {}
    cost: dict[tuple[int, int], int] = {}
    near: list[list[int]] = [[] for _ in range(n + m + 2)]

    def edge(a: int, b: int, size: int, price: int) -> None:
        room[a, b], room[b, a], cost[a, b], cost[b, a] = size, 0, price, -price
        near[a].append(b)
        near[b].append(a)

    for i, size in enumerate(supply):
        edge(source, i, size, 0)
        for j in range(m):
            edge(i, n + j, size, int(home[i] != j))
    for j, size in enumerate(capacity):
        edge(n + j, sink, size, 0)
    height = [0] * (n + m + 2)
    while True:
        far, back, queue = {source: 0}, {}, [(0, source)]
        while queue:
            d, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for b in near[a]:
                if room[a, b] > 0 and (step := d + cost[a, b] + height[a] - height[b]) < far.get(b, 1 << 60):
                    far[b], back[b] = step, a
                    heapq.heappush(queue, (step, b))
        if sink not in far:
            break
        height = [h + far.get(v, far[sink]) for v, h in enumerate(height)]
        path, v = [], sink
        while v != source:
            path.append((back[v], v))
            v = back[v]
        size = min(room[e] for e in path)
        for a, b in path:
            room[a, b] -= size
            room[b, a] += size
    return {(i, j): room[n + j, i] for i in range(n) for j in range(m) if room[n + j, i] > 0}


def assign_blocks(sizes: dict[tuple[int, int], int], n_shards: int) -> dict[tuple[int, int], int]:
    """New shard of every block, keyed like `sizes` by (old shard, block).

    Larger blocks are placed first, each where most of the flow from its old
    shard is still due, so a shard misses its capacity by about a small block.
    """
    total = sum(sizes.values())
    supply = [0] * (max((o for o, _ in sizes), default=-1) + 1)
    for (old, _), size in sizes.items():
        supply[old] += size
    capacity = [(total * (j + 1)) // n_shards - (total * j) // n_shards for j in range(n_shards)]
    home = [home_shard(i, len(supply), n_shards) for i in range(len(supply))]
    due = min_cost_flow(supply, capacity, home)
    open_room = dict(enumerate(capacity))
    placed = {}
    for (old, block), size in sorted(sizes.items(), key=lambda s: (-s[1], s[0])):
        shard = max(range(n_shards), key=lambda j: (due.get((old, j), 0), open_room[j], -j))
        if due.get((old, shard), 0) < size:
            shard = max(range(n_shards), key=lambda j: (min(due.get((old, j), 0), size) + min(open_room[j], size), open_room[j], -j))
        placed[old, block] = shard
        due[old, shard] = due.get((old, shard), 0) - size
        open_room[shard] -= size
    return placed


def home_shard(old_shard: int, n_old: int, n_shards: int) -> int:
    """The new shard that continues an old one."""
    return old_shard * n_shards // max(n_shards, n_old)


def plan(rows: DataFrame, n_shards: int, blocks: int = BLOCKS) -> DataFrame:
    """Assign (doc_id, size, old_shard, ...) to new shards: adds `home`, `shard` and a gapless `slot` in it.

    `old_shard` counts from 0; there may be fewer or more old than new shards,
    of more, neighbours share the new shard that continues them, their `home`.  Null sizes
    count as 0 and null shards as shard 0.  Rows with equal ids keep a slot each.
    All other columns stay with their row.  `rows` is read more than once, so it
    must give the same rows each time.
    """
    spark = rows.sparkSession
    rows = rows.withColumns({"size": F.coalesce("size", F.lit(0)).cast("long"), "old_shard": F.coalesce("old_shard", F.lit(0)).cast("int")})
    n_old = (rows.agg(F.max("old_shard")).first()[0] or 0) + 1
    per_shard = max(1, blocks // n_old)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(per_shard)).cast("int"))
    found = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    placed = assign_blocks({(r.old_shard, r.block): r.size for r in found}, n_shards)
    parts = max(LEAST_PARTS, sum(r.size for r in found) // n_shards // PART_BYTES)
    table, filled = [], [0] * n_shards
    for r in sorted(found, key=lambda r: (r.old_shard, r.block)):
        shard = placed[r.old_shard, r.block]
        table.append((r.old_shard, r.block, home_shard(r.old_shard, n_old, n_shards), shard, r.block % parts, filled[shard]))
        filled[shard] += r.n
    table = spark.createDataFrame(table, "old_shard int, block int, home int, shard int, part int, first_slot long")
    # Rows travel once: the ranks and the files of a shard need the same partitions.
    rows = rows.join(F.broadcast(table), ["old_shard", "block"]).repartition("shard", "part")
    rank = F.expr("row_number() over (partition by shard, part, old_shard, block order by doc_id, size)")
    return rows.withColumn("slot", F.col("first_slot") + rank - 1).drop("first_slot", "part", "block")


def rewrite_shards(assigned: DataFrame, path: str) -> list[int]:
    """Write the shards that gained or lost documents under `path/shard=N`; returns the shards left as they are.

    `assigned` comes from `plan`; its rows are written with their slot and all
    columns that `plan` did not ask for.
    """
    pairs = [(r.home, r.shard) for r in assigned.select("home", "shard").distinct().collect()]
    affected = {shard for pair in pairs if pair[0] != pair[1] for shard in pair}
    rows = assigned.filter(F.col("shard").isin(sorted(affected))).drop("home", "old_shard", "size")
    rows.write.partitionBy("shard").parquet(path)
    return sorted({shard for _, shard in pairs} - affected)


def reshard(docs: DataFrame, n_shards: int) -> DataFrame:
    """Move the documents of a table's files to `n_shards` shards; returns all rows with `shard` and `slot`, read from their files.

    Changed shards are new files under the checkpoint folder.  Documents of
    the others are read from the files that hold them already.
    """
    spark = docs.sparkSession
    rows = docs.select("*", text_size(F.col("text")).alias("size"), F.col("_metadata.file_path").alias("file_path"))
    assigned = plan(rows.join(F.broadcast(old_shards(docs)), "file_path").drop("file_path"), n_shards)
    path = scratch_path(spark, "shards")
    left = rewrite_shards(assigned, path)
    names = [*docs.columns, "shard", "slot"]
    written = spark.read.schema(assigned.select(names).schema).parquet(path).select(names)
    return written.unionByName(assigned.filter(F.col("shard").isin(left)).select(names)) if left else written


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none if it is missing), and one for the row itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def old_shards(docs: DataFrame) -> DataFrame:
    """A table (file_path, old_shard) that numbers the files of `docs` in path order, up to `MOST_OLD`."""
    files = docs.select(F.col("_metadata.file_path").alias("file_path")).distinct()
    place, n = F.expr("row_number() over (order by file_path)") - 1, F.expr("count(*) over ()")
    return files.select("file_path", F.floor(place * F.least(n, F.lit(MOST_OLD)) / n).cast("int").alias("old_shard"))
