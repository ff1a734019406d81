"""Logistic regression model for home win probability."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.functions.probability import sigmoid
from rinkcast.models.encoding import Encoding
from rinkcast.models.logit import MAX_ITERATIONS, LogitProblem, logit_problem
from rinkcast.models.outcome_counts import OutcomeCounts
from rinkcast.schemas import MODEL_INPUTS_SCHEMA
from rinkcast.sources import storage

LOGISTIC_SETTINGS = {
    "max_iterations": MAX_ITERATIONS,
    "classes": "balanced",
    "l2_penalty": 1.0,
}


@contextmanager
def prepared_rows(
    rows: DataFrame, counts: OutcomeCounts, encoding: Encoding | None = None
) -> Iterator[tuple[Encoding, LogitProblem]]:
    """Yield the standardizing encoding and a `LogitProblem` with balanced class weights."""
    encoding = encoding or Encoding.fit(rows, standardize=True)
    class_size = F.when(F.col("label") == 1, counts.home_wins).otherwise(
        counts.away_wins
    )
    weighted_df = encoding.encode(rows).withColumn("weight", 0.5 / class_size)
    with logit_problem(weighted_df, encoding.inputs) as problem:
        yield encoding, problem


@dataclass(frozen=True)
class LinearModel:
    """Models the log-odds of a home win as a linear combination of standardized features."""

    encoding: Encoding
    coefficients: dict[str, float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        counts: OutcomeCounts,
        penalty: float = LOGISTIC_SETTINGS["l2_penalty"],
        encoding: Encoding | None = None,
        *,
        prepared: tuple[Encoding, LogitProblem] | None = None,
    ) -> Self:
        """Fit the model with balanced class weights. `rows` must contain both classes.

        The objective is the total weighted log loss plus `penalty` times half the sum of squared
        coefficients. Repeated fits on the same data can reuse its standardizing `encoding`, or
        pass the result of `prepared_rows` as `prepared`.
        """
        context = (
            nullcontext(prepared) if prepared else prepared_rows(rows, counts, encoding)
        )
        with context as (encoding, problem):
            # Dividing both the weights and the penalty by the row count does not change the optimum.
            *coefficients, intercept = problem.solve(penalty / counts.rows)
        return cls(encoding, dict(zip(encoding.inputs, coefficients)), intercept)

    @classmethod
    def from_terms(cls, terms_df: DataFrame) -> Self:
        """Build a model from a table of per-feature center, spread and coefficient values."""
        rows = terms_df.take(len(MODEL_INPUTS_SCHEMA) + 1)
        if len(rows) > len(MODEL_INPUTS_SCHEMA):
            raise InputError("a linear model has at most one term for each model input")
        encoding = Encoding(
            inputs=[row.feature for row in rows],
            centers={row.feature: row.center for row in rows},
            spreads={row.feature: row.spread for row in rows},
        )
        return cls(encoding, {row.feature: row.coefficient for row in rows})

    def with_margin(self, rows: DataFrame, output_col: str = "margin") -> DataFrame:
        """Add the predicted log-odds as `output_col`."""
        terms_sql = " + ".join(self._term_sql(name) for name in self.coefficients)
        margin = F.expr(terms_sql) + self.intercept
        return self._with_numbers(rows).withColumn(output_col, margin).drop("numbers")

    def score(self, rows: DataFrame, output_col: str = "p") -> DataFrame:
        """Add the predicted home win probability as `output_col`."""
        return self.with_margin(rows, output_col).withColumn(
            output_col, sigmoid(F.col(output_col))
        )

    def with_contributions(self, rows: DataFrame) -> DataFrame:
        """Add structs of encoded feature values (`numbers`) and their log-odds `contributions`."""
        terms_sql = ", ".join(
            f"{self._term_sql(name)} AS `{name}`" for name in self.coefficients
        )
        return self._with_numbers(rows).withColumn(
            "contributions", F.expr(f"struct({terms_sql})")
        )

    def importance(self) -> list[dict[str, Any]]:
        """Return feature importances, sorted by descending absolute coefficient."""
        ranked = sorted(
            self.coefficients.items(), key=lambda term: (-abs(term[1]), term[0])
        )
        return [
            {"feature": name, "importance": abs(c), "coefficient": c}
            for name, c in ranked
        ]

    def save(self, spark: SparkSession, location: str) -> None:
        storage.write_json(spark, f"{location}/linear_model.json", asdict(self))

    @classmethod
    def is_saved_at(cls, spark: SparkSession, location: str) -> bool:
        return storage.has_entry(spark, location, "linear_model.json")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        saved = storage.read_json(spark, f"{location}/linear_model.json")
        return cls(
            Encoding(**saved["encoding"]), saved["coefficients"], saved["intercept"]
        )

    def _with_numbers(self, rows: DataFrame) -> DataFrame:
        encoded_cols = (
            self.encoding.number(name).alias(name) for name in self.coefficients
        )
        return rows.withColumn("numbers", F.struct(*encoded_cols))

    def _term_sql(self, name: str) -> str:
        center = self.encoding.centers[name]
        scale = self.encoding.spreads[name]
        return f"{self.coefficients[name]!r}D * (numbers.`{name}` - {center!r}D) / {scale!r}D"
