"""Table-driven tests for the column expressions."""

import pytest
from pyspark.sql import functions as F

from rinkcast.functions import clock, probability
from rinkcast.functions.games import game_key
from rinkcast.functions.parsing import build_parse_sql


def evaluate(spark, schema, cases, expression):
    """Evaluate `expression` for each input tuple in `cases` and return results keyed by input."""
    rows = (
        spark.createDataFrame(list(cases), schema)
        .withColumn("result", expression)
        .collect()
    )
    return {tuple(row[:-1]): row.result for row in rows}


# The malformed values in this test are synthetic.
@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("string", {"": None, None: None, " a ": " a ", "NA": "NA"}),
        (
            "double",
            {
                " 0.5 ": 0.5,
                "-.5": -0.5,
                "+2.": 2.0,
                "3e-1": 0.3,
                "1e308": 1e308,
                "1e-999": 0.0,
            }
            | dict.fromkeys(["", " ", "NA", "NaN", "inf", "1e999"])
            | dict.fromkeys(["0,5", "1d", "0x1p1", "1\n", "1e"]),
        ),
        (
            "int",
            {"5": 5, " 5.0 ": 5, "50e-1": 5, "-0": 0, "2147483647": 2**31 - 1}
            | dict.fromkeys(["3.5", "12s", "2147483648", "1e999", "true", "١", "1 2"]),
        ),
        (
            "bigint",
            {
                "9007199254740993.0": 2**53 + 1,
                "-9223372036854775808": -(2**63),
                "0e-999999999": 0,
            }
            | dict.fromkeys(
                ["9223372036854775808", "9007199254740993.5", "1e-30", "1e30"]
            ),
        ),
        (
            "boolean",
            {
                " TRUE ": True,
                "False": False,
                "0.0": False,
                "-0": False,
                "2": True,
                "0.5": True,
            }
            | dict.fromkeys(["", "yes", "t", "NaN", "?"]),
        ),
    ],
)
def test_parses_text_to_target_type(spark, kind, expected):
    cases = {(text,): value for text, value in expected.items()}
    assert (
        evaluate(spark, "text string", cases, F.expr(build_parse_sql("text", kind)))
        == cases
    )


def test_clock_columns(spark):
    cases = {
        (0, 1): (0, 3600, 1.0),
        (1200, 2): (0, 2400, 2 / 3),
        (1250, 1): (1200, 2350, 2350 / 3600),
        (1100, 2): (0, 2500, 2500 / 3600),
        (3600, 3): (1200, 0, 0.0),
        (3610, 3): (1200, -10, 0.0),
        (3750, 4): (150, 5850, 1.0),
        (9700, 9): (100, 0, 0.0),
    }
    columns = clock.clock_columns()
    column_names = (
        "time_in_period_seconds",
        "game_seconds_remaining",
        "time_decay_factor",
    )
    clock_struct = F.struct(*(columns[name] for name in column_names))
    assert evaluate(spark, "time_elapsed int, period int", cases, clock_struct) == cases


def test_overtime_seconds_remaining_to_period_end(spark):
    cases = {(3000, 3): 600, (3750, 4): 1050, (4900, 4): 0, (4900, 5): 1100}
    remaining = clock.seconds_remaining(
        F.col("time"), F.col("period"), to_period_end=True
    )
    assert evaluate(spark, "time int, period int", cases, remaining) == cases


def test_elapsed_time_from_period_clock(spark):
    cases = {
        (1, 1200): 0,
        (3, 200): 3400,
        (2, 1300): 1200,
        (5, 1000): 3800,
        (0, 1200): 3600,
    }
    cases |= {(None, 5): None, (2, None): None}
    elapsed = clock.elapsed_from_period_clock(F.col("period"), F.col("left"))
    assert evaluate(spark, "period int, left int", cases, elapsed) == cases


def test_game_stage(spark):
    cases = {(3, True): "REG", (4, True): "PLAYOFF_OT", (4, False): "RS_OT_3V3"}
    cases |= {(5, None): "RS_OT_3V3"}
    stage = clock.game_stage(F.col("period"), F.col("playoff"))
    assert evaluate(spark, "period int, playoff boolean", cases, stage) == cases


def test_game_key_is_64_bit_and_null_on_overflow(spark):
    cases = {
        (2024, 20001): 202_420_001,
        (30_000, 1): 3_000_000_001,
        (2024, 2**63 - 1): None,
    }
    assert evaluate(spark, "season int, game_id bigint", cases, game_key()) == cases


def test_binning_at_and_near_boundaries(spark):
    cases = {(k / 10,): (max(k, 1), k + 1) for k in range(11)}
    cases |= {
        (0.30000000000000004,): (4, 4),
        (0.29999999999999993,): (3, 3),
        (0.55,): (6, 6),
    }
    p = F.col("p")
    bins_struct = F.struct(
        probability.upper_closed_bin(p, 10), probability.lower_closed_bin(p, 10)
    )
    assert evaluate(spark, "p double", cases, bins_struct) == cases


def test_log_loss_is_finite_for_confident_wrong_predictions(spark):
    cases = {(0.0, 1): 36.04365, (1.0, 0): 36.04365, (0.5, 1): 0.693147, (1.0, 1): 0.0}
    loss = probability.log_loss(F.col("p"), F.col("label"))
    assert evaluate(spark, "p double, label int", cases, loss) == pytest.approx(
        cases, abs=1e-5
    )
