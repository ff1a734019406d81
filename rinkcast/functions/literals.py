"""Helpers for building array literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_array(values: Iterable[str]) -> Column:
    """Build a string array literal, sent to Spark in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def double_array_sql(values: Iterable[float]) -> str:
    """Build SQL for a non-empty constant array of doubles that Spark parses as a single literal."""
    return f"CAST(split('{','.join(map(repr, values))}', ',') AS array<double>)"
