"""Row count and class balance of a labelled dataset."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame


class OutcomeCounts(NamedTuple):
    home_wins: int
    away_wins: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        return cls(*df.selectExpr("count_if(label = 1)", "count_if(label = 0)").first())

    @property
    def rows(self) -> int:
        return self.home_wins + self.away_wins

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.home_wins > 0 and self.away_wins > 0
