"""Tests for each step of releasing the best model, using games small enough to verify by hand."""

import math

import pytest

from rinkcast.errors import InputError
from rinkcast.models.encoding import Encoding
from rinkcast.models.linear import LinearModel
from rinkcast.models.serving import load_scorer, get_model_name
from rinkcast.models.tree_kernels import Node
from rinkcast.models.trees import TreeEnsemble
from rinkcast.plans import release
from rinkcast.schemas import FEATURE_ROWS_SCHEMA, GAME_STATES_SCHEMA, TARGET
from tests.support import read_json, write_rows

# Every game has these (lead, label) pairs, so both halves match however the games are split.
SHOTS = [(1, True)] * 3 + [(1, False), (-1, True)] + [(-1, False)] * 3


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> dict[str, str]:
    base_dir = tmp_path_factory.mktemp("release")
    lead_col = "score_differential"
    inverted_tree = Node(2.0, 0.0, lead_col, 0.0, 1.0, Node(1.0, 1.0), Node(1.0, -1.0))
    TreeEnsemble([inverted_tree]).save(spark, str(base_dir / "trees"))
    linear_model = LinearModel(
        Encoding([lead_col], [], {lead_col: 0.0}, {lead_col: 1.0}), {lead_col: 5.0}
    )
    linear_model.save(spark, str(base_dir / "linear"))
    features = (
        {
            "split": "test",
            "game_id_unique": game_id,
            "shot_id": shot_id,
            lead_col: lead,
            TARGET: home_won,
        }
        for game_id in range(4)
        for shot_id, (lead, home_won) in enumerate(SHOTS)
    )
    states = (
        {"game_id_unique": 9, "shot_id": lead, lead_col: lead} for lead in (-3, 0, 1, 1)
    )
    return {
        "candidates": f"backwards={base_dir / 'trees'},overconfident={base_dir / 'linear'}",
        "features": write_rows(
            base_dir / "features.parquet", features, FEATURE_ROWS_SCHEMA
        ),
        "states": write_rows(base_dir / "states.parquet", states, GAME_STATES_SCHEMA),
    }


def test_selects_lowest_calibrated_loss_and_all_scorer_formats_agree(
    spark, inputs, tmp_path
):
    published_df = release.release_best_model(spark, output=str(tmp_path), **inputs)
    expected_loss = -(0.75 * math.log(0.75) + 0.25 * math.log(0.25))
    assert [row[3:] for row in published_df.orderBy("shot_id").collect()] == [
        pytest.approx((0.5, p, "overconfident", expected_loss, p))
        for p in (0.25, 0.5, 0.75)
    ]
    metrics = read_json(tmp_path / "candidates.json")["metrics"]
    losses = {(row["model"], row["method"]): row["log_loss"] for row in metrics}
    assert losses["backwards", "isotonic"] == pytest.approx(math.log(2))
    assert losses["overconfident", "uncalibrated"] > losses["backwards", "uncalibrated"]

    release.release_pipeline(
        spark, inputs["candidates"], inputs["features"], str(tmp_path)
    )
    states_df = spark.read.parquet(inputs["states"])
    for scorer_format in ("scorer", "pipeline"):
        scorer = load_scorer(spark, str(tmp_path / scorer_format))
        scored_pdf = scorer.transform(states_df).toPandas()
        assert get_model_name(scorer) == "overconfident"
        assert list(scored_pdf.home_win_prob) == pytest.approx([0.25, 0.5, 0.75, 0.75])
        assert list(scored_pdf.raw_p) == pytest.approx(
            [0, 0.5, 0.993307, 0.993307], abs=1e-6
        )


@pytest.mark.parametrize("missing", ["candidates", "features", "states", "label"])
def test_missing_input_raises_without_writing_output(spark, inputs, tmp_path, missing):
    invalid_path = str(tmp_path / "absent.parquet")
    if missing == "label":
        spark.read.parquet(inputs["features"]).drop(TARGET).write.parquet(invalid_path)
        overrides = {"features": invalid_path}
    else:
        overrides = {
            missing: f"gone={invalid_path}" if missing == "candidates" else invalid_path
        }
    with pytest.raises(InputError):
        release.release_best_model(
            spark, output=str(tmp_path / "output"), **inputs | overrides
        )
    assert not (tmp_path / "output").exists()
