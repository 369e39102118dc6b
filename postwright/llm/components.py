"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest reachable node.

    Alternates two steps until nothing changes.  First every node points its
    larger neighbours to its smallest neighbour; then every node points that
    smallest neighbour's rivals, and itself, to it.  Paths shorten
    exponentially, the links never grow in number, and each step is one
    pre-aggregated minimum and one join, which Spark splits for hot nodes.
    Each round is written to shared storage.  Links with a null end or of a
    node with itself are ignored.
    """
    ends = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"), "a", "b")
    edges = staged(ends.where("a is not null and b is not null and a <> b").select("high", "low").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("m", "node").alias("m"))
        large = (edges.select(F.col("low").alias("node"), "high").join(smallest, "node")
                 .select("high", F.col("m").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = (large.join(lowest, "high")
                 .select(F.explode(F.array(F.struct("high", F.col("m").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("e"))
                 .select("e.high", "e.low").where("high <> low").distinct())
        edges = staged(small, "links")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
