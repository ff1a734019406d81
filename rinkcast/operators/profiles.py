"""Multi-column profiling in a single pass over a table."""

import fnmatch
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rinkcast.errors import InputError
from rinkcast.functions.literals import text_array

PERCENTILES = (1, 25, 50, 75, 99)


def find_numeric_columns(df: DataFrame, patterns: Iterable[str] = ("*",)) -> list[str]:
    """Return the numeric columns whose names match any of the glob `patterns`, ignoring case."""
    patterns = [pattern.lower() for pattern in patterns]
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and any(
            fnmatch.fnmatchcase(field.name.lower(), pattern) for pattern in patterns
        )
    ]


def aggregate_per_column(
    df: DataFrame, columns: Iterable[str], *statistics: Column, kind: str = "double"
) -> DataFrame:
    """Compute `n_rows`, `n_filled` and the `statistics` per `column_name`, even for empty input.

    Each statistic is an aggregate expression over `x`, the column's value cast to the type `kind`.
    """
    names = list(columns)
    counts = (F.count("is_cell").alias("n_rows"), F.count("x").alias("n_filled"))
    return _with_column_name(
        _unpivot_columns(df, names, kind).groupBy("position").agg(*counts, *statistics),
        names,
    )


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column's type and nulls, plus mean, standard deviation and range if numeric."""
    types = dict(df.dtypes)
    numeric_columns = find_numeric_columns(df)
    numeric_df = df.selectExpr(
        *(
            name if name in numeric_columns else f"nvl2({name}, 0, NULL) AS {name}"
            for name in columns
        )
    )
    aggregates = {
        "mean_value": F.avg,
        "std_value": F.stddev,
        "min_value": F.min,
        "max_value": F.max,
    }
    profile = aggregate_per_column(
        numeric_df, columns, *(agg("x").alias(name) for name, agg in aggregates.items())
    )
    type_by_column = F.map_from_arrays(
        text_array(columns), text_array([types[n] for n in columns])
    )
    name = F.col("column_name")
    null_count = F.col("n_rows") - F.col("n_filled")
    is_numeric = name.isin(numeric_columns)
    return profile.select(
        name,
        type_by_column[name].alias("data_type"),
        null_count.alias("null_count"),
        F.try_divide(100 * null_count, "n_rows").alias("null_pct"),
        *(F.when(is_numeric, F.col(stat)).alias(stat) for stat in aggregates),
    )


def value_profile(df: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Profile nulls, zeros, exact cardinality and range of numeric columns matching `patterns`."""
    names = find_numeric_columns(df, patterns)
    if not names:
        raise InputError("no numeric column matches the patterns")
    grouped_values = _unpivot_columns(df, names, "double").groupBy("position", "x")
    x, frequency = F.col("x"), F.col("times")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    profile = (
        grouped_values.agg(F.count("is_cell").alias("times"))
        .groupBy("position")
        .agg(
            count_where(x.isNotNull()).alias("n_filled"),
            count_where(x.isNull()).alias("n_null"),
            count_where(x == 0).alias("n_zero"),
            count_where(x > 0).alias("n_positive"),
            F.count(x).alias("n_distinct"),
            F.min(x).alias("min_value"),
            F.max(x).alias("max_value"),
            F.try_divide(F.sum(x * frequency), count_where(x.isNotNull())).alias(
                "mean_value"
            ),
        )
    )
    return _with_column_name(profile, names)


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles from mergeable sketches, with a relative rank error of at most 0.01%."""
    quantiles = F.lit([percentile / 100 for percentile in percentiles])
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.percentile_approx(F.col(name).cast("double"), quantiles, 10_000).alias(
                "estimates"
            ),
        )
        for name in columns
    )
    estimates = (
        df.groupBy(*by)
        .agg(F.array(*sketches).alias("sketches"))
        .select(*by, F.inline("sketches"))
        .select("*", F.posexplode("estimates").alias("position", "approx_value"))
    )
    percentile = F.lit(list(percentiles))[F.col("position")]
    return estimates.select(
        *by, "column_name", percentile.alias("percentile"), "n", "approx_value"
    )


def _unpivot_columns(df: DataFrame, names: Sequence[str], data_type: str) -> DataFrame:
    """Unpivot to one row per input row and column, with the column's `position` and value `x`.

    The unpivoted rows are aggregated map-side. This is faster than one wide aggregation, whose
    generated code grows too large to compile. Each column also gets a padding row with a null
    `is_cell`, so that it has a group even when the input is empty.
    """
    values_sql = ", ".join(f"{data_type}(`{name}`)" for name in names)
    unpivoted = df.selectExpr(
        "*", f"posexplode(array({values_sql})) AS (position, x)", "true AS is_cell"
    )
    padding = df.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return unpivoted.unionByName(padding, allowMissingColumns=True)


def _with_column_name(profile: DataFrame, names: Sequence[str]) -> DataFrame:
    column_name = text_array(names)[F.col("position")].alias("column_name")
    return profile.select(column_name, "*").drop("position")
