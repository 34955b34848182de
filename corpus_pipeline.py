"""Prepare a document collection for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps, with
their columns; the last one returns their places in training sequences. Between stages the
result is written and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.decontaminate import mark_benchmark_passages
from rxledger.llm.jobs import is_contaminated
from rxledger.llm.near_duplicates import near_duplicate_groups
from rxledger.llm.packing import pack_sequences
from rxledger.llm.personal_data import find_personal_data, redact_personal_data
from rxledger.llm.quality_rules import judge_quality, language_references
from rxledger.llm.text import split_words, stored
from rxledger.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, language_references(docs), into="__quality", lang="lang").where("__quality.kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its runs of five words.

    Rows with one ``doc_id`` count as one document; rows without an id stay.
    """
    groups = near_duplicate_groups(docs, size=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    marked = mark_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), into="__hits")
    return marked.where(~is_contaminated("__hits")).select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data redacted and ``n_chars`` counted anew."""
    clean = redact_personal_data(find_personal_data(docs, into="__personal"), spans="__personal")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences, counted in words and an end mark each."""
    words = F.size(split_words(F.col("text")))
    return pack_sequences(docs.select("doc_id", F.when(words > 0, words + 1).otherwise(0).alias("length")), "doc_id", "length")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
