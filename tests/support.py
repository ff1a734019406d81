"""Test helpers for building small tables and comparing results."""

import csv
import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from fnmatch import fnmatchcase
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rinkcast.export_columns import SOURCE_HEADERS
from rinkcast.joins import MAX_BROADCAST_ROWS_SETTING
from rinkcast.operators.timeline import MAX_GAME_ROWS_SETTING
from rinkcast.schemas import TABLE_SCHEMAS, ColumnTypes

# Force the large-data code paths on small tables: many slices, skewed games and no broadcast joins.
LARGE_DATA_CONF = {
    MAX_GAME_ROWS_SETTING: "30",
    MAX_BROADCAST_ROWS_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_rows(path: Path, rows: Iterable[Mapping], columns: ColumnTypes) -> str:
    """Write dictionaries to a single Parquet file; missing keys become null."""
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def read_json(path: Path):
    return json.loads(path.read_text())


def read_csv(csv_dir: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(csv_dir.glob("*.csv"))), ignore_index=True)


def parse_with_csv_module(source_files: Iterable[Mapping]) -> pa.Table:
    """Parse the `shots_*.csv` entries of `source_files` with the standard library CSV reader."""
    rows = []
    for file in source_files:
        if fnmatchcase(file["file_name"], "shots_*.csv"):
            reader = csv.reader(
                file["content"].removeprefix("\N{BYTE ORDER MARK}").split("\n")
            )
            header = [name.lower() for name in next(reader)]
            for fields in filter(None, reader):
                values = {name: field or None for name, field in zip(header, fields)}
                rows.append({**values, "file_name": file["file_name"]})
    schema = pa.schema([(name, pa.string()) for name in ("file_name", *SOURCE_HEADERS)])
    return pa.Table.from_pylist(rows, schema)


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run SQL in DuckDB, with a view for each known table that exists in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_format_arrow_type(t) for t in actual.schema.types] == [
        _format_arrow_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-7, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in pairs if a[name] != b[name]
            )
            raise AssertionError(f"{name} differs: {actual_row} is not {expected_row}")


def index_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows as dictionaries indexed by `key_cols`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols)
        ): row.asDict()
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC AUC by brute force, comparing every home win with every away win."""
    scores = np.array(list(scores))
    labels = np.array(list(labels), dtype=bool)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def mean_log_loss(scores: Iterable[float], labels: Iterable[int]) -> float:
    scores = np.array(list(scores))
    labels = np.array(list(labels), dtype=bool)
    return float(-np.log(np.where(labels, scores, 1 - scores)).mean())


def _format_arrow_type(arrow_type: pa.DataType) -> str:
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
