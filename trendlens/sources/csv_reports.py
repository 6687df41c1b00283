"""Report CSV files: headerless UTF-8, LF line ends, largest first.

Terms can hold commas, quotes, newlines and edge spaces, so every field is
quoted, quotes are doubled, and white space is never trimmed.  A null is
written as the conventional ``\\N`` marker, so an empty string stays an empty
string.  Reading back with the same options (and ``multiLine``) returns the
rows unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker written for a null field.
NULL_MARKER = "\\N"

WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
}

READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
}


def export_csv(report: DataFrame, path: str, order_by: list | None = None) -> None:
    """Write a small report as one CSV part file in ``path`` (fails if it exists).

    ``order_by`` defaults to ``total`` descending then the first column; the
    single partition is sorted explicitly, since a shuffle into one partition
    does not keep order on its own.
    """
    first = report.columns[0]
    order = order_by or [F.desc("total"), F.asc(first)]
    report.coalesce(1).sortWithinPartitions(*order).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def export_csv_per_group(report: DataFrame, path: str, group: str, order_by: list) -> None:
    """One CSV part file per value of ``group``, in ``path/<group>=<value>/``."""
    (
        report.coalesce(1)
        .sortWithinPartitions(group, *order_by)
        .write.mode("errorifexists")
        .partitionBy(group)
        .options(**WRITE_OPTIONS)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by ``export_csv`` with an explicit schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
