"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component) from (a, b).

    Every round each id takes the smallest label among its neighbours' and
    then the label of that label, so long chains shorten quickly.  Labels stay
    distributed and are written to the shared checkpoint folder every round.
    """
    ends = stored(links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*").distinct(), "links")
    labels = stored(ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        of = labels.select(F.col("id").alias("b"), F.col("component").alias("other"))
        near = ends.join(of, "b").groupBy(F.col("a").alias("id")).agg(F.min("other").alias("near"))
        least = labels.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "near").alias("b"))
        after = stored(least.join(of, "b").select("id", "before", F.least("b", "other").alias("component")), "labels")
        if after.filter("component < before").isEmpty():
            return after.select("id", "component")
        labels = after.select("id", "component")
