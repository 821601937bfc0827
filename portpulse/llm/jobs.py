"""Ready-made corpus jobs: ``job(spark, root)`` reads ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.llm import (byte_network, curriculum, decontamination, fertility, group_totals, licences, line_spread,
                           near_vectors, personal_data, pieces, secret_scan, simhash, term_divergence, vector_codes)
from portpulse.session import checkpoint_root


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is 0.95 or more."""
    return near_vectors.near_duplicates(_table(spark, root, "embeddings"), least=0.95)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds addresses, card numbers and phone numbers."""
    docs = _table(spark, root, "documents")
    return personal_data.found(docs, ["doc_id"], personal_data.train_tagger(docs))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, tokeniser fertility and the verdict of the quality rules for each document."""
    checkpoint_root(spark)
    measures = fertility.measured(_table(spark, root, "documents"), ["doc_id", "lang"]).checkpoint()
    return fertility.verdict(measures).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_tokens", "chars_per_token", "byte_share", "entropy")


def spread_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that stand on many sources."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return (line_spread.without_spread_lines(docs, removed="n_removed")
            .select("doc_id", "n_removed", "text"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials."""
    return secret_scan.scanned(_table(spark, root, "documents"), ["doc_id"])


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each document as subword ids, and whether they decode to its text."""
    return pieces.encoded(_table(spark, root, "documents"), ["doc_id"])


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or contains."""
    return licences.recognised(_table(spark, root, "documents"), ["doc_id"])


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score for each document; a fifth of the ids is held out."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    network = byte_network.train(docs, labels.where(~byte_network.held_out()))
    return byte_network.scored(docs, ["doc_id"], network).select(
        "doc_id", byte_network.held_out().alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a training mix takes, and when, in training order.

    Documents that the mix leaves out have no time and come first, by id.
    """
    docs = _table(spark, root, "documents").select("doc_id", "source", curriculum.word_count("text").alias("size"))
    mix = curriculum.curriculum(docs, size="size", name="mix")
    return (mix.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                       (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
                       F.get("mix.at", F.lit(0)).alias("first_at"))
            .repartitionByRange("first_at", "doc_id").sortWithinPartitions("first_at", "doc_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates it is in."""
    checkpoint_root(spark)
    prints = simhash.fingerprints(_table(spark, root, "documents"), ["doc_id"]).checkpoint()
    return simhash.near_duplicate_groups(prints).select(
        "doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding as a code of eight bytes, with the error that the code leaves."""
    checkpoint_root(spark)
    vectors = _table(spark, root, "embeddings")
    books = vector_codes.fit(vectors)
    codes = vector_codes.encoded(vectors, books, ["vec_id", "label"]).checkpoint()
    return group_totals.with_total(codes, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error",
        F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256"))


def source_term_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's wording is from the others', and the terms that set it apart."""
    return term_divergence.divergence(_table(spark, root, "documents"), min_documents=3, top=200)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    n_hit = decontamination.covered("hits")
    return decontamination.marked(docs, _table(spark, root, "benchmark")).select(
        "doc_id", F.col("words").alias("n_words"), n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
