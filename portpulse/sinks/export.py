"""Exporting the fact listing as CSV and as an HTML table.

The export keeps the stored report's header (idlog, idNode, idTimestamp,
port, isOpen) and writes states as 0/1.  Both forms are written by the
executors in parallel; nothing is gathered on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header of the fact listing, in column order.
LISTING_HEADER = ("idlog", "idNode", "idTimestamp", "port", "isOpen")

LISTING = T.StructType([
    T.StructField("idlog", T.LongType()),
    T.StructField("idNode", T.LongType()),
    T.StructField("idTimestamp", T.LongType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("isOpen", T.IntegerType()),
])


def fact_listing(facts: DataFrame) -> DataFrame:
    """The five fact columns under the listing's header, states as 0/1."""
    return facts.select(
        F.col("id").alias("idlog"), F.col("node_id").alias("idNode"),
        F.col("run_id").alias("idTimestamp"), "port",
        F.col("is_open").cast("int").alias("isOpen"))


def _write_lines(rows: DataFrame, path: str, before: list[str], after: list[str]) -> None:
    """Write text lines, ``rows`` (_key, value) by key between the given ones.

    The part files in name order are one document: the lines are range
    partitioned and sorted by their place in it, in as many parts as they need.
    """
    spark = rows.sparkSession
    edges = [(0, i, x) for i, x in enumerate(before)] + [(2, i, x) for i, x in enumerate(after)]
    doc = rows.select(F.lit(1).alias("_part"), "_key", "value").unionByName(
        spark.createDataFrame(edges, "_part int, _key long, value string"))
    (doc.repartitionByRange("_part", "_key").sortWithinPartitions("_part", "_key")
     .select("value").write.mode("overwrite").text(path))


def export_csv(facts: DataFrame, path: str) -> None:
    """Write the listing as a CSV folder with one header row over all parts.

    All values are whole numbers, so no quoting is needed; null is empty.
    """
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LISTING_HEADER]
    rows = fact_listing(facts).select(F.col("idlog").alias("_key"), F.concat_ws(",", *cells).alias("value"))
    _write_lines(rows, path, [",".join(LISTING_HEADER)], [])


def read_csv_export(spark, path: str) -> DataFrame:
    """Read a CSV export back with its declared types, without the header row."""
    lines = spark.read.text(path).where(F.col("value") != ",".join(LISTING_HEADER))
    cells = F.split("value", ",")
    return lines.select(*[F.when(cells[i] != "", cells[i]).cast(f.dataType).alias(f.name)
                          for i, f in enumerate(LISTING.fields)])


def export_html(facts: DataFrame, path: str) -> None:
    """Write the listing as one HTML table spread over ordered part files.

    An empty fact table gives the text '0 results' instead of a table.
    """
    listing = fact_listing(facts)
    cells = [F.concat(F.lit("<td>"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit("</td>"))
             for c in LISTING_HEADER]
    rows = listing.select(F.col("idlog").alias("_key"), F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("value"))
    if listing.isEmpty():
        _write_lines(rows, path, ["0 results"], [])
    else:
        header = "".join(f"<th>{h}</th>" for h in LISTING_HEADER)
        _write_lines(rows, path, ["<table>", f"<tr>{header}</tr>"], ["</table>"])


def export_report(facts: DataFrame, path: str, fmt: str = "csv") -> None:
    """Export the fact listing to ``path`` as 'csv' or 'html'."""
    if fmt == "csv":
        export_csv(facts, path)
    elif fmt == "html":
        export_html(facts, path)
    else:
        raise ValueError(f"unknown export format {fmt!r}; use 'csv' or 'html'")
