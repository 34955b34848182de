"""Corpus jobs over a data folder: each reads whole tables and returns its full result."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.decontaminate import mark_benchmark_passages
from rxledger.llm.language_id import identify_language, train_language_model
from rxledger.llm.lexical_search import search, signature_index
from rxledger.llm.near_duplicates import near_duplicate_groups
from rxledger.llm.packing import pack_sequences
from rxledger.llm.personal_data import KINDS, find_personal_data, spans_text
from rxledger.llm.quality_classifier import score_quality, train_quality_model
from rxledger.llm.quality_rules import judge_quality, language_references
from rxledger.llm.repeated_passages import remove_repeated_passages
from rxledger.llm.shards import shuffled_shards
from rxledger.llm.source_divergence import source_divergence
from rxledger.llm.text import split_words, stored
from rxledger.llm.toxicity import grade_toxicity, train_severity_model
from rxledger.llm.warc import normalise_archives, read_records, record_key, write_archives
from rxledger.session import shared_dir
from rxledger.sources.tables import read_table


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of a document, from 0 to ``folds`` - 1, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, divergences and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents")
    judged = judge_quality(docs.select("doc_id", "text", "lang"), language_references(docs), lang="lang")
    return judged.select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_divergence", "word_divergence")],
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over eight shards."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shuffled_shards(sized, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether they are a twentieth of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "benchmark_hits.n_words",
        "benchmark_hits.n_hit",
        F.size("benchmark_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_hits.items", ","), 256).alias("items_sha256"),
        is_contaminated("benchmark_hits").alias("contaminated"),
    )


def is_contaminated(hits: str) -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality for every document; a fifth of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity, grade and verdict of abusive language for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_severity_model(docs, read_table(spark, tables_dir, "labels"))
    return grade_toxicity(docs, model).select("doc_id", "toxicity.*")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences, counted in words and an end mark per document."""
    docs = read_table(spark, tables_dir, "documents")
    words = F.size(split_words(F.col("text")))
    return pack_sequences(docs.select("doc_id", F.when(words > 0, words + 1).otherwise(0).alias("length")), "doc_id", "length")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document without passages of 50 words or more that an earlier one holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-equal documents of every document: 85 % of distinct runs of four words in common."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, numbers and disclosing words found in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    patterns = F.filter("personal", lambda s: s["rank"] < 4)
    count = lambda kind: F.size(F.filter("personal", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS[:4]),
        F.sha2(spans_text(patterns), 256).alias("base_sha256"),
        spans_text(F.col("personal")).alias("spans"),
        *map(count, KINDS[4:]),
    )


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    docs = read_table(spark, tables_dir, "documents")
    index = stored(signature_index(docs), "signatures")
    return search(docs, index, read_table(spark, tables_dir, "benchmark"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, make their records readable one by one, and describe what is read back."""
    base = f"{shared_dir(spark)}/rxledger/llm/archives-{uuid.uuid4().hex}"
    pages = read_table(spark, tables_dir, "pages")
    write_archives(pages, f"{base}/whole", date="2024-01-01T00:00:00Z")
    records = read_records(normalise_archives(spark, f"{base}/whole", f"{base}/records"))
    key = pages.schema["page_id"].dataType
    return records.select(
        record_key(F.col("record_id")).cast(key).alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        record_key(F.col("refers_to")).cast(key).alias("refers_to"),
    )
