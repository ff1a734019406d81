"""Numeric feature encoding shared by training and scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.functions.literals import text_array
from rinkcast.operators.profiles import aggregate_per_column
from rinkcast.schemas import MODEL_INPUTS_SCHEMA
from rinkcast.sources import storage

CATEGORICAL_INPUT = "strength_state"
MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class Encoding:
    """A model's ordered input columns, category indices and optional standardization parameters.

    Nulls are encoded as 0 and booleans as 1 or 0. A strength state is encoded as its index in
    `strength_states`, and an unknown state as `len(strength_states)`.
    """

    inputs: Sequence[str] = tuple(MODEL_INPUTS_SCHEMA)
    strength_states: Sequence[str] = ()
    centers: dict[str, float] = field(default_factory=dict)
    spreads: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        inputs: Sequence[str] = tuple(MODEL_INPUTS_SCHEMA),
        *,
        standardize: bool = False,
    ) -> Self:
        """Fit category indices on `df`, and optionally means and population standard deviations."""
        states = strength_states(df) if CATEGORICAL_INPUT in inputs else []
        base_encoding = cls(list(inputs), states)
        if not standardize:
            return base_encoding
        has_variance = F.min("x") < F.max("x")
        mean = F.when(has_variance, F.avg("x")).otherwise(
            F.coalesce(F.min("x"), F.lit(0.0))
        )
        stddev = F.when(has_variance, F.stddev_pop("x")).otherwise(1.0)
        agg_exprs = (mean.alias("center"), stddev.alias("spread"))
        stats = aggregate_per_column(
            base_encoding.encode(df), inputs, *agg_exprs
        ).collect()
        means = {row.column_name: row.center for row in stats}
        return cls(
            list(inputs), states, means, {row.column_name: row.spread for row in stats}
        )

    def number(self, name: str) -> Column:
        """Return the numeric expression for an input column, before standardization."""
        if name != CATEGORICAL_INPUT:
            return F.expr(f"coalesce(double(`{name}`), 0D)")
        position = F.array_position(text_array(self.strength_states), F.col(name))
        category_idx = F.when(position > 0, position - 1).otherwise(
            len(self.strength_states)
        )
        return category_idx.cast("double")

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each input column with its numeric encoding, standardized where fitted."""
        encoded_df = df.withColumns({name: self.number(name) for name in self.inputs})
        return encoded_df.withColumns(
            {
                name: F.expr(f"(`{name}` - {mean!r}D) / {self.spreads[name]!r}D")
                for name, mean in self.centers.items()
            }
        )

    def assemble(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `label`, `passthrough_cols` and the encoded inputs as a `features` vector."""
        assembler = VectorAssembler(inputCols=list(self.inputs), outputCol="features")
        return assembler.transform(self.encode(df)).select(
            "label", *passthrough_cols, "features"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**storage.read_json(spark, path))


def strength_states(df: DataFrame) -> list[str]:
    """Return the distinct non-null strength states in `df`, sorted by code point."""
    distinct_rows = (
        df.select(CATEGORICAL_INPUT).dropna().distinct().take(MAX_CATEGORIES + 1)
    )
    if len(distinct_rows) > MAX_CATEGORIES:
        raise InputError(
            f"{CATEGORICAL_INPUT} has over {MAX_CATEGORIES} values and is no category"
        )
    return sorted(state for (state,) in distinct_rows)
