"""Helpers for writing, logging and formatting job reports."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rinkcast.frames import from_records
from rinkcast.schemas import ColumnTypes
from rinkcast.sources import storage
from rinkcast.sources.tables import write_csv

log = logging.getLogger("rinkcast")

# The leading underscore makes Parquet readers skip this file in a table directory.
TABLE_SUMMARY_FILE = "_summary.json"


def write_and_log_report(
    spark: SparkSession, location: str, report: Mapping[str, Any]
) -> None:
    """Write a JSON report and log its scalar values, `errors` and `warnings`."""
    storage.write_json(spark, location, report)
    scalars = {
        key: value
        for key, value in report.items()
        if not isinstance(value, list | dict)
    }
    log.info("%s %s", location, scalars)
    for error in report.get("errors", ()):
        log.error("%s", error)
    for warning in report.get("warnings", ()):
        log.warning("%s", warning)


def get_triggered_messages(conditions: Mapping[str, Any]) -> list[str]:
    """Return the messages whose condition is truthy."""
    return [message for message, is_triggered in conditions.items() if is_triggered]


def write_records(
    spark: SparkSession,
    location: str,
    rows: Sequence[Mapping[str, Any]],
    schema: ColumnTypes,
) -> DataFrame:
    """Write a small list of rows to a single CSV file in order, and return them as a DataFrame."""
    df = from_records(spark, rows, schema)
    write_csv(df.coalesce(1), location)
    return df


def format_text_table(rows: Sequence[Mapping[str, Any]], columns: Sequence[str]) -> str:
    """Format a small list of rows as a right-aligned text table."""

    def format_cell(value: Any) -> str:
        return (
            f"{value:.4f}"
            if isinstance(value, float)
            else "-" if value is None else str(value)
        )

    lines = [
        list(columns),
        *([format_cell(row[name]) for name in columns] for row in rows),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    return "".join("  ".join(map(str.rjust, line, widths)) + "\n" for line in lines)
