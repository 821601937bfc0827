"""From raw documents to an encoded training corpus, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; the runner
writes it as Parquet and gives the reread table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.llm import curriculum, fertility, line_spread, pieces, simhash
from portpulse.session import fresh_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the counts or the tokeniser's fertility reject.

    Null, empty and very short texts are rejected; repeated rows fare alike.
    """
    return fertility.accepted(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand on many sources.

    A text that loses all its lines becomes empty and stays; null stays null.
    """
    return line_spread.without_spread_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Texts without words, null ones included, are one group.
    """
    return simhash.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in training order.

    A missing source is a source of its own; a text without words adds nothing to one.
    """
    return curriculum.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as subword ids; null and empty texts have none."""
    return pieces.encoded(docs, ["doc_id", "source"])


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
