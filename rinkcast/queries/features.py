"""Queries that derive, validate, split and encode feature rows."""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.operators import feature_checks, profiles, splits
from rinkcast.operators.features import get_labelled_rows
from rinkcast.plans import preparation, training, validation
from rinkcast.queries import sql_parts as sql
from rinkcast.schemas import (
    FEATURE_KEY_COLUMNS,
    FEATURE_ROWS_SCHEMA,
    MODEL_INPUTS_SCHEMA,
    NUMERIC_INPUTS,
    TARGET,
)
from rinkcast.session import new_work_folder
from rinkcast.sources.tables import load_table, table_path

PROFILED_COLUMNS = ("season", TARGET, *MODEL_INPUTS_SCHEMA)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features for every state and export train and test files, split by season."""
    states_path = table_path(data_dir, "game_states")
    return preparation.engineer_features(
        spark, states_path, new_work_folder(spark, "features")
    )


ENGINEER_FEATURES_SQL = f"""
    SELECT {", ".join(FEATURE_ROWS_SCHEMA)} FROM ({sql.model_inputs("game_states")})"""


def validate_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each split's integrity, value ranges, label balance, time order and variance."""
    features_path = table_path(data_dir, "feature_rows")
    return validation.validate_feature_files(
        spark, features_path, new_work_folder(spark, "validation")
    )


_VARIANCES = ", ".join(
    f"('{name}', var_samp({name}))" for name in sorted(NUMERIC_INPUTS)
)

VALIDATE_FEATURE_FILES_SQL = f"""
    SELECT split, count(*) AS n_rows, count(DISTINCT game_id_unique) AS n_games,
        5 * count(*) - count(game_id) - count(target_home_win) - count(score_differential)
            - count(xg_differential) - count(shot_differential) AS critical_nulls,
        count(*) FILTER (abs(score_differential) > 6) = 0 AS score_range_ok,
        count(*) FILTER (abs(xg_differential) > 15) = 0 AS xg_range_ok,
        count(*) FILTER (abs(shot_differential) > 100) = 0 AS shot_range_ok,
        count(*) FILTER (game_seconds_remaining NOT BETWEEN 0 AND 5400) = 0 AS time_range_ok,
        100 * count(*) FILTER (target_home_win) / count(*) AS home_win_pct,
        home_win_pct BETWEEN 48 AND 58 AS balanced, n_games BETWEEN 1300 AND 1500 AS game_count_ok,
        count(*) FILTER (time_elapsed < earlier) AS time_reversals,
        [v[1] FOR v IN [{_VARIANCES}] IF v[2] < 0.01] AS low_variance,
        list_min([v[2] FOR v IN [{_VARIANCES}]]) AS min_variance,
        critical_nulls = 0 AND time_reversals = 0 AS is_valid
    FROM (
        SELECT *,
            lag(time_elapsed) OVER (PARTITION BY split, game_id_unique ORDER BY shot_id) AS earlier
        FROM feature_rows
    ) GROUP BY split"""


def feature_storage_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the rows in each feature file are sorted by game and time."""
    return feature_checks.storage_order(load_table(spark, data_dir, "feature_rows"))


def diagnose_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag training features with nulls, zero variance or weak correlation with the label."""
    features_path = table_path(data_dir, "feature_rows")
    return validation.diagnose_features(
        spark, features_path, new_work_folder(spark, "diagnosis")
    )


_TRAIN_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {name}::double AS x, {TARGET}::double AS y FROM coded"
    for name in MODEL_INPUTS_SCHEMA
)

DIAGNOSE_FEATURES_SQL = f"""
    WITH train AS (FROM feature_rows WHERE split = 'train'), coded AS (
        SELECT * REPLACE (dense_rank() OVER (ORDER BY strength_state) - 1 AS strength_state)
        FROM train
    )
    SELECT *, abs(correlation) < 0.01 AS is_weak,
        row_number() OVER (ORDER BY round(abs(correlation), 6) DESC NULLS LAST, feature)::int
            AS correlation_rank
    FROM (
        SELECT feature, count(*) - count(x) AS n_null, min(x) AS min_value, max(x) AS max_value,
            var_samp(x) AS variance, coalesce(min(x) = max(x), false) AS zero_variance,
            if(feature = 'strength_state',
                (SELECT list_sort(list(DISTINCT strength_state)) FROM train), NULL) AS categories,
            if(count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1, corr(x, y), NULL)
                AS correlation
        FROM ({_TRAIN_CELLS}) GROUP BY feature
    )"""


def check_training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both splits exist, include the label and have no null features."""
    features_path = table_path(data_dir, "feature_rows")
    return validation.check_training_readiness(
        spark, features_path, new_work_folder(spark, "readiness")
    )


_NULL_INPUTS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in MODEL_INPUTS_SCHEMA
)

CHECK_TRAINING_READINESS_SQL = f"""
    SELECT *, bool_and(is_present AND (split = 'test' OR null_cells = 0)) OVER () AS is_ready
    FROM (
        SELECT split, count(shot_id) > 0 AS is_present, count(shot_id) AS n_rows,
            count(target_home_win) AS n_labelled, 22 AS n_inputs,
            coalesce(sum(len(gaps)), 0)::bigint AS null_cells,
            count(*) FILTER (len(gaps) > 0) AS rows_with_nulls,
            list_sort(list_distinct(flatten(list(gaps)))) AS null_inputs
        FROM (VALUES ('train'), ('test')) splits(split)
        LEFT JOIN (SELECT *, list_distinct([{_NULL_INPUTS}]) AS gaps FROM feature_rows)
            USING (split)
        GROUP BY split
    )"""


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the season, label and feature columns across both splits combined."""
    return profiles.column_statistics(
        load_table(spark, data_dir, "feature_rows"), PROFILED_COLUMNS
    )


FEATURE_STATISTICS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{FEATURE_ROWS_SCHEMA[name]}' AS data_type,
        count(*) - count({name}) AS null_count, 100 * null_count / nullif(count(*), 0) AS null_pct,
        avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
    FROM (
        SELECT *, {name if FEATURE_ROWS_SCHEMA[name] in ("int", "double") else "NULL"}::double AS x
        FROM feature_rows
    )""" for name in PROFILED_COLUMNS)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the numeric features per split to detect outliers and drift."""
    features_df = load_table(spark, data_dir, "feature_rows")
    percentiles_df = profiles.approx_percentiles(
        features_df, NUMERIC_INPUTS, by=["split"]
    )
    return percentiles_df.withColumnRenamed("column_name", "feature")


def split_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared games, overlapping seasons and a shifted win rate between train and test."""
    return feature_checks.split_leakage(load_table(spark, data_dir, "feature_rows"))


SPLIT_LEAKAGE_REPORT_SQL = """
    SELECT count(DISTINCT game_id_unique) FILTER (split = 'train') AS train_games,
        count(DISTINCT game_id_unique) FILTER (split = 'test') AS test_games,
        count(DISTINCT game_id_unique) FILTER (split = 'test' AND trained) AS shared_games,
        count(*) FILTER (split = 'test' AND trained) AS leaked_test_rows,
        min(season) FILTER (split = 'train') AS train_min_season,
        max(season) FILTER (split = 'train') AS train_max_season,
        min(season) FILTER (split = 'test') AS test_min_season,
        max(season) FILTER (split = 'test') AS test_max_season,
        train_max_season >= test_min_season AS seasons_overlap,
        avg(target_home_win::int) FILTER (split = 'train') AS train_home_rate,
        avg(target_home_win::int) FILTER (split = 'test') AS test_home_rate,
        abs(train_home_rate - test_home_rate) AS rate_shift, rate_shift > 0.05 AS shift_warning
    FROM (
        SELECT *, bool_or(split = 'train') OVER (PARTITION BY game_id_unique) AS trained
        FROM feature_rows
    )"""


def ordered_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training games sequentially into fit and validation sets by row fraction."""
    return splits.ordered_split(_load_labelled_keys(spark, data_dir, "train"))


ORDERED_VALIDATION_SPLIT_SQL = """
    SELECT game_id_unique, count(*) AS n_rows, min(position) - 1 AS rows_before,
        if(10 * max(position) > 8 * max(n), 'validation', 'fit') AS tuning_set,
        CASE WHEN tuning_set = 'validation' THEN 'test'
            WHEN 100 * rows_before < 16 * max(n) THEN 'val' ELSE 'train' END AS comparison_set
    FROM (
        SELECT *, row_number() OVER (ORDER BY game_id_unique) AS position, count(*) OVER () AS n
        FROM (SELECT DISTINCT * FROM feature_rows)
        WHERE split = 'train' AND target_home_win IS NOT NULL
    ) GROUP BY game_id_unique"""


def calibration_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the test games into calibration and final halves using a deterministic hash."""
    return splits.holdout_split(_load_labelled_keys(spark, data_dir, "test"))


CALIBRATION_HOLDOUT_SPLIT_SQL = """
    SELECT game_id_unique, count(*) AS n_rows, count(*) FILTER (target_home_win) AS n_home_win,
        if(row_number() OVER (ORDER BY md5('42:' || game_id_unique)) <= count(*) OVER () // 2,
            'calibration', 'final') AS holdout_set
    FROM (SELECT DISTINCT * FROM feature_rows)
    WHERE split = 'test' AND target_home_win IS NOT NULL GROUP BY game_id_unique"""


def encode_and_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit encoding and scaling on the training rows only, save them and transform all rows."""
    features_path = table_path(data_dir, "feature_rows")
    return training.encode_features(
        spark, features_path, new_work_folder(spark, "encoding")
    )


_AS_NUMBERS = ", ".join(
    f"coalesce({name}::double, 0) AS {name}" for name in MODEL_INPUTS_SCHEMA
)
_STANDARDIZED = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM train))
        / (SELECT if(count(DISTINCT {name}) > 1, stddev_pop({name}), 1) FROM train) AS {name}"""
    for name in MODEL_INPUTS_SCHEMA
)

ENCODE_AND_SCALE_FEATURES_SQL = f"""
    WITH known AS (
        SELECT list_sort(list(DISTINCT strength_state)) AS states
        FROM feature_rows WHERE split = 'train'
    ), numbers AS MATERIALIZED (
        SELECT * REPLACE ({_AS_NUMBERS}) FROM (
            SELECT DISTINCT f.* REPLACE (
                coalesce(list_position(states, strength_state) - 1, len(states)) AS strength_state)
            FROM feature_rows f, known
        )
    ), train AS (FROM numbers WHERE split = 'train')
    SELECT split, game_id_unique, shot_id, target_home_win, {_STANDARDIZED} FROM numbers"""


def _load_labelled_keys(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    keys_df = load_table(spark, data_dir, "feature_rows").select(
        *FEATURE_KEY_COLUMNS, TARGET
    )
    return get_labelled_rows(keys_df, split)
