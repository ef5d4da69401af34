"""Tests for size-based partitioning of training feature vectors."""

import pytest

from demandcast.forecasting.catalog import COMPLAINT_NEXT_DAY
from demandcast.forecasting.matrix import HELD_OUT_COLUMN, TrainingMatrix
from demandcast.forecasting.regressors import EncodedMatrix


@pytest.fixture
def tasks(spark, tmp_path):
    """Return a function that counts the partitions of a small matrix with stubbed row counts."""

    def count_partitions(
        num_features: int, train_count: int, holdout_count: int
    ) -> int:
        spec = COMPLAINT_NEXT_DAY
        features = [f"measure_{i}" for i in range(num_features)]
        columns = [f"id AS {name}" for name in (spec.label, *features)]
        df = spark.range(10).selectExpr(*columns, f"id > 7 AS {HELD_OUT_COLUMN}")
        matrix = TrainingMatrix(df, features, train_count, holdout_count)
        return EncodedMatrix.of(matrix, spec, str(tmp_path)).rows.rdd.getNumPartitions()

    return count_partitions


def test_wide_vector_partitions_do_not_exceed_128_mib(tasks):
    assert 8 * 74 * 4_000_000 / tasks(74, 4_000_000, 0) <= 128 << 20


def test_holdout_rows_count_toward_partition_size(tasks):
    assert 8 * 74 * 4_000_000 / tasks(74, 400_000, 3_600_000) <= 128 << 20


@pytest.mark.parametrize(
    "width, fitted, expected", [(74, 500, 1), (74, 10**6, 8), (4, 10**7, 20)]
)
def test_small_or_narrow_matrices_are_partitioned_by_row_count(
    tasks, width, fitted, expected
):
    assert tasks(width, fitted, fitted // 4) == expected
