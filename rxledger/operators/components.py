"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.session import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``component``.

    Alternating star contraction: every node hands its larger neighbours, then its smaller
    ones, over to its smallest neighbour, until each node links to the smallest of its
    component and nothing changes. Long lines of links take a number of steps that grows with
    the logarithm of their length. Each step is written to the shared folder, so a lost
    executor costs one step at most. Links with a null end are ignored.
    """
    base = f"{shared_dir(links.sparkSession)}/rxledger/components-{uuid.uuid4().hex}"
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    step, before = 0, None
    loops = ends.where("u = v")
    ends = ends.where("u > v").distinct()
    while True:
        ends.write.parquet(f"{base}/{step}")
        ends = links.sparkSession.read.schema(ends.schema).parquet(f"{base}/{step}")
        now = ends.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        step, before = step + 1, now
        both = ends.unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        ends = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v"))).distinct()
    alone = loops.select(F.col("u").alias("node"), F.col("u").alias("component"))
    roots = ends.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return ends.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
