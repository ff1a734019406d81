"""Tests for how training rows are partitioned across tasks."""

import pytest

from rinkcast.models import boosting
from rinkcast.models.outcome_counts import OutcomeCounts


@pytest.mark.parametrize("n_rows", [120_000, 520_000, 6_500_000, 400_000_000])
def test_rows_per_histogram_task_stay_within_bounds(n_rows):
    n_tasks = boosting._get_task_count(OutcomeCounts(n_rows // 2, n_rows // 2))
    assert 100_000 <= n_rows / n_tasks <= 1_000_000
