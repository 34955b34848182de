"""Most often prescribed quantities per drug.

Population: every claim, listed or not, reversed or not, minus invalid rows and
minus rows sharing ``(source_file, id)`` with an invalid row. Counts per
``(ndc, quantity)`` combine partially on the map side; the per-drug ranking then
sees one row per distinct quantity, however busy the drug.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import zero_normalized
from rxledger.operators.validity import claims_without_invalid_ids


def quantity_counts_by_file(claims: DataFrame) -> DataFrame:
    """Per ``(source_file, ndc, quantity)``: kept rows, as partial counts to merge later."""
    kept = claims_without_invalid_ids(claims)
    return kept.groupBy("source_file", "ndc", zero_normalized("quantity").alias("quantity")).agg(
        F.count(F.lit(1)).alias("cnt_qty_entries")
    )


def merge_quantity_counts(counts: DataFrame) -> DataFrame:
    """Add up partial quantity counts into one count per ``(ndc, quantity)``."""
    return counts.groupBy("ndc", "quantity").agg(F.sum("cnt_qty_entries").cast("long").alias("cnt_qty_entries"))


def prescribed_quantity_counts(claims: DataFrame) -> DataFrame:
    """Per ``(ndc, quantity)``: how many kept claim rows prescribe it."""
    kept = claims_without_invalid_ids(claims)
    return kept.groupBy("ndc", zero_normalized("quantity").alias("quantity")).agg(
        F.count(F.lit(1)).alias("cnt_qty_entries")
    )


def top_quantities_ranked(counts: DataFrame, top_n: int = 5) -> DataFrame:
    """Per drug, the ``top_n`` quantities by count (ties to the smaller quantity), one row per rank."""
    order = Window.partitionBy("ndc").orderBy(F.col("cnt_qty_entries").desc(), F.col("quantity").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    return ranked.select("ndc", "rank", "quantity", "cnt_qty_entries")


def nest_quantities(ranked: DataFrame) -> DataFrame:
    """Per drug, ``most_prescribed_quantity``: the ranked quantities in rank order."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "quantity")))
    return ranked.groupBy("ndc").agg(F.transform(ordered, lambda r: r["quantity"]).alias("most_prescribed_quantity"))


def most_prescribed_quantities(claims: DataFrame, top_n: int = 5) -> DataFrame:
    """Per drug, the ``top_n`` most often prescribed quantities, most frequent first."""
    return nest_quantities(top_quantities_ranked(prescribed_quantity_counts(claims), top_n))
