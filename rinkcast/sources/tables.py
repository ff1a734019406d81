"""Reading and writing tables."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rinkcast.errors import InputError
from rinkcast.schemas import TABLE_SCHEMAS, ColumnTypes, to_ddl
from rinkcast.sources import storage
from rinkcast.sources.revisions import MergeOnReadTable

# Spreadsheet-style CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Distinguishes the data files written by this library from unmanaged files.
_OWN_FILE_PREFIX = "part-rinkcast"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a known Parquet or merge-on-read table from `data_dir` with its declared columns."""
    return _stored(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_table(
    spark: SparkSession, location: str, needs: Iterable[str] = ()
) -> DataFrame:
    """Read the Parquet or merge-on-read table at `location`, requiring the columns in `needs`."""
    if not storage.exists(spark, location):
        raise InputError(f"no table at {location}")
    return require_columns(_stored(spark, location), needs, location)


def require_columns(
    rows: DataFrame, needs: Iterable[str], source_name: str
) -> DataFrame:
    """Return `rows`, or raise an `InputError` listing the required columns that are missing."""
    actual_columns = set(rows.columns)
    missing = [name for name in needs if name not in actual_columns]
    if missing:
        raise InputError(f"{source_name} lacks the columns {', '.join(missing)}")
    return rows


def write_table(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as Parquet, overwriting any previous run's output, and read them back."""
    _safe_overwrite_writer(rows, location).parquet(
        location, partitionBy=list(partition_by) or None
    )
    return read_back(rows.sparkSession, location, rows)


def read_back(spark: SparkSession, location: str, rows: DataFrame) -> DataFrame:
    """Read back the `rows` written to `location`, preserving their column order."""
    stored = spark.read.schema(rows.schema).parquet(location)
    return stored.selectExpr(*(f"`{name.replace('`', '``')}`" for name in rows.columns))


def replace_partitions(
    rows: DataFrame, location: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
    options = {
        "mapreduce.output.basename": _OWN_FILE_PREFIX,
        "partitionOverwriteMode": "dynamic",
    }
    rows.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        location
    )


def write_csv(rows: DataFrame, location: str) -> None:
    _safe_overwrite_writer(rows, location).options(**CSV_OPTIONS).csv(location)


def write_json_lines(rows: DataFrame, location: str) -> None:
    _safe_overwrite_writer(rows, location).json(location, ignoreNullFields=False)


def _stored(
    spark: SparkSession, location: str, schema: ColumnTypes | None = None
) -> DataFrame:
    table = MergeOnReadTable(spark, location)
    if table.exists():
        return table.read().select(*schema or ["*"])
    return (spark.read.schema(to_ddl(schema)) if schema else spark.read).parquet(
        location
    )


def _safe_overwrite_writer(rows: DataFrame, location: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if `location` contains unmanaged files."""
    if _has_unmanaged_files(rows.sparkSession, location):
        raise InputError(
            f"{location} holds something other than the output of an earlier run"
        )
    options = {
        "mapreduce.output.basename": _OWN_FILE_PREFIX,
        "partitionOverwriteMode": "static",
    }
    return rows.write.mode("overwrite").options(**options)


def _has_unmanaged_files(spark: SparkSession, location: str) -> bool:
    if not storage.exists(spark, location):
        return False
    count_matches = partial(storage.count_matching, spark, location)
    data_glob = f"{_OWN_FILE_PREFIX}-*"
    return (
        storage.is_file(spark, location)
        or count_matches("*")
        > count_matches(f"{{{data_glob},*=*,_SUCCESS,_temporary,_*.json}}")
        or count_matches("*=*/*") > count_matches(f"*=*/{data_glob}")
    )
