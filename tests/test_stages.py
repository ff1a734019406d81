"""Tests for Spark ML stages, released pipelines and cross-validation grouped by game."""

import json
from hashlib import md5
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rinkcast import cli
from rinkcast.models import stages
from rinkcast.models.linear import LinearModel
from rinkcast.models.serving import load_scorer, get_model_name
from rinkcast.operators.features import get_labelled_rows
from rinkcast.operators.states import build_game_states
from rinkcast.plans.cross_validation import cross_validate_logistic_model
from rinkcast.queries.catalog import QUERIES
from rinkcast.schemas import (
    GAME_STATES_SCHEMA,
    SHOT_KEY_COLUMNS,
    SHOTS_SCHEMA,
    STATE_KEY_COLUMNS,
    TARGET,
)
from rinkcast.sources.tables import load_table, table_path
from rinkcast.streaming import feed
from rinkcast.streaming.runner import TriggerSettings, read_stream, run
from tests.support import (
    assert_same_rows,
    index_by_key,
    mean_log_loss,
    pairwise_auc,
    read_csv,
    read_json,
)
from tests.test_training import (
    LABELLED,
    write_modified_features,
    predict_reference_logistic,
)

TRAIN = LABELLED[LABELLED.split == "train"]
GAMES = sorted(
    set(TRAIN.game_id_unique),
    key=lambda game_id: md5(f"42:{game_id}".encode()).hexdigest(),
)


def compute_reference_fold_metrics(penalty: float, fold: int, n_folds: int) -> dict:
    is_held_out = TRAIN.game_id_unique.isin(GAMES[fold - 1 :: n_folds])
    train_pdf = TRAIN[~is_held_out]
    validation_pdf = TRAIN[is_held_out]
    p = predict_reference_logistic(train_pdf, validation_pdf, penalty)
    labels = validation_pdf[TARGET]
    sizes = {"n_fit": len(train_pdf), "n_validation": len(validation_pdf)}
    return sizes | {
        "log_loss": mean_log_loss(p, labels),
        "roc_auc": pairwise_auc(p, labels),
    }


@pytest.fixture
def states(spark, dirty_data):
    return load_table(spark, dirty_data, "game_states")


@pytest.mark.parametrize("learner", ["boosted", "Spark's own"])
def test_reloaded_pipeline_streaming_scores_match_batch_scores(
    spark, dirty_data, states, tmp_path, learner
):
    if learner == "boosted":
        pipeline_stages = [
            stages.BoostedWinClassifier(n_trees=3, max_depth=2),
            stages.Calibrator(decimals=6),
        ]
    else:
        classifier = LogisticRegression(labelCol="won", maxIter=3)
        calibrator = stages.Calibrator(inputCol="probability", method="sigmoid")
        pipeline_stages = [stages.InputEncoder(), classifier, calibrator]
    labelled_df = states.dropna(subset=[TARGET]).withColumn(
        "won", F.col(TARGET).cast("int")
    )
    fitted_model = Pipeline(stages=[stages.ModelInputs(), *pipeline_stages]).fit(
        labelled_df
    )
    fitted_model.save(str(tmp_path / "pipeline"))
    loaded_model = PipelineModel.load(str(tmp_path / "pipeline"))

    output_cols = (*STATE_KEY_COLUMNS, "strength_state", "p", "home_win_prob")
    expected_df = fitted_model.transform(
        states.withColumn("p", F.lit("theirs"))
    ).select(*output_cols)
    stream_df = read_stream(
        spark,
        table_path(dirty_data, "game_states"),
        GAME_STATES_SCHEMA,
        TriggerSettings(),
    )
    scored_df = loaded_model.transform(
        stream_df.withColumn("p", F.lit("theirs"))
    ).select(*output_cols)
    run(
        spark,
        scored_df.writeStream.option("path", str(tmp_path / "live")),
        str(tmp_path),
        TriggerSettings(),
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "live")), expected_df)
    assert expected_df.select("home_win_prob").distinct().count() > 1


@pytest.mark.parametrize("job", ["build_game_states", "publish_win_probabilities"])
def test_spark_ml_models_still_score_after_job_records_row_counts(
    spark, dirty_data, job
):
    written_df = QUERIES[job](spark, dirty_data)
    train_df = written_df.select(
        array_to_vector(F.array("time_elapsed")).alias("features"),
        (F.col("period") > 1).cast("int").alias("label"),
    )
    scored_df = LogisticRegression(maxIter=3).fit(train_df).transform(train_df)
    assert written_df.sparkSession is spark
    assert scored_df.agg(F.count("prediction"), F.max("prediction")).first() == (
        train_df.count(),
        1,
    )


def test_served_probabilities_match_batch_scored_states(spark, dirty_data, tmp_path):
    train_df = get_labelled_rows(load_table(spark, dirty_data, "feature_rows"), "train")
    pipeline_stages = [
        stages.ModelInputs(),
        stages.LogisticWinClassifier(),
        stages.Calibrator(),
    ]
    Pipeline(stages=pipeline_stages).fit(train_df).save(str(tmp_path / "scorer"))
    paths = (
        table_path(dirty_data, "shot_feed"),
        str(tmp_path / "scorer"),
        str(tmp_path / "live"),
    )
    served_df = feed.serve_win_probabilities(spark, *paths)

    messages_df = load_table(spark, dirty_data, "shot_feed").dropna(
        subset=["period", "time_elapsed"]
    )
    missing_cols = {
        name: F.lit(None).cast(SHOTS_SCHEMA[name])
        for name in SHOTS_SCHEMA
        if name not in messages_df.columns
    }
    scorer = load_scorer(spark, str(tmp_path / "scorer"))
    batch_df = scorer.transform(
        build_game_states(messages_df.withColumns(missing_cols))
    )
    assert_same_rows(
        *(
            df.select(*SHOT_KEY_COLUMNS, "raw_p", "home_win_prob")
            for df in (served_df, batch_df)
        )
    )
    assert served_df.first().released_model == get_model_name(scorer) == "logistic"


def test_estimator_params_round_trip(spark, tmp_path):
    stages.BoostedWinClassifier(max_leaves=5, labelCol="won").save(
        str(tmp_path / "stage")
    )
    loaded = stages.BoostedWinClassifier.load(str(tmp_path / "stage"))
    assert list(map(loaded.getOrDefault, ("max_leaves", "labelCol", "n_trees"))) == [
        5,
        "won",
        500,
    ]


def test_spark_cross_validator_matches_reference_fits_on_game_folds(spark, dirty_data):
    train_df = get_labelled_rows(load_table(spark, dirty_data, "feature_rows"), "train")
    estimator = stages.LogisticWinClassifier()
    penalties = (1, 3000)
    param_grid = [{estimator.penalty: penalty} for penalty in penalties]
    result = stages.cross_validate(estimator, param_grid, train_df, n_folds=2)
    losses = [
        [compute_reference_fold_metrics(p, fold, 2)["log_loss"] for fold in (1, 2)]
        for p in penalties
    ]
    assert result.avgMetrics == pytest.approx(np.mean(losses, axis=1), rel=1e-4)
    assert result.stdMetrics == pytest.approx(np.std(losses, axis=1), abs=1e-4)


def test_resumed_cross_validation_skips_completed_fits_and_matches_reference(
    spark, dirty_data, tmp_path
):
    paths = (table_path(dirty_data, "feature_rows"), str(tmp_path))
    first_run_args = ["--penalties", "10000", "--n-folds", "3"]
    assert cli.main(["cross-validate-logistic-model", *paths, *first_run_args]) == 0
    # Simulate the first run being interrupted while writing this result.
    truncated_file = next((tmp_path / "journal").glob("[!.]*.json"))
    truncated_file.with_name(f".{truncated_file.name}.crc").unlink()
    truncated_file.write_text(json.dumps(read_json(truncated_file))[:30])
    with patch.object(LinearModel, "fit", wraps=LinearModel.fit) as fit_spy:
        result_df = cross_validate_logistic_model(
            spark, *paths, penalties=(10000, 10), n_folds=3
        )
    assert sorted(call.args[2] for call in fit_spy.mock_calls[:-1]) == [
        10,
        10,
        10,
        10000,
    ]

    actual = index_by_key(result_df, "penalty", "fold")
    reference = {key: compute_reference_fold_metrics(*key, 3) for key in actual}
    losses = {
        p: [reference[p, fold]["log_loss"] for fold in (1, 2, 3)] for p in (10, 10000)
    }
    best_penalty = min(losses, key=lambda penalty: np.mean(losses[penalty]))
    for (penalty, fold), row in actual.items():
        summary = (
            np.mean(losses[penalty]),
            np.std(losses[penalty], ddof=1),
            1 + (penalty != best_penalty),
        )
        expected = (penalty, fold, *reference[penalty, fold].values(), *summary)
        assert tuple(row.values()) == pytest.approx(expected, abs=1e-4)
    assert len(actual) == len(read_csv(tmp_path / "results.csv")) == 6
    assert read_json(tmp_path / "best_setting.json")["penalty"] == best_penalty

    train_df = get_labelled_rows(load_table(spark, dirty_data, "feature_rows"), "train")
    scored_pdf = (
        LinearModel.load(spark, str(tmp_path / "model")).score(train_df).toPandas()
    )
    assert list(scored_pdf.p) == pytest.approx(
        predict_reference_logistic(scored_pdf, scored_pdf, best_penalty), abs=1e-4
    )


@pytest.mark.parametrize(("n_games", "n_rows"), [(2, 0), (3, 6)])
def test_too_few_games_yield_no_rows_and_single_class_yields_null_metrics(
    spark, tmp_path, n_games, n_rows
):
    def label_as_home_win(row: dict) -> dict | None:
        return (
            row | {TARGET: True} if row["game_id_unique"] in GAMES[:n_games] else None
        )

    paths = (write_modified_features(tmp_path, label_as_home_win), str(tmp_path))
    rows = cross_validate_logistic_model(
        spark, *paths, penalties=(2, 1), n_folds=3
    ).collect()
    assert len(rows) == n_rows and not (tmp_path / "model").exists()
    assert all(row[4:] == (None, None, None, None, row.penalty) for row in rows)
