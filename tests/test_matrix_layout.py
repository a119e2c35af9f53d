"""Tests for batched assembly of feature arrays."""

import numpy as np
import pytest

from riskloom.operators.matrix import MatrixLayout, unpack_arrays
from tests.support import physical_plan


@pytest.mark.parametrize("packed", [False, True])
def test_scaled_arrays_match_numpy_across_batches_without_per_row_search(spark, packed):
    cases_df = spark.range(0, 12_000, 1, 1).selectExpr(
        "id AS case_id",
        "IF(id % 7 = 0, NULL, IF(id = 1, 1e9, id)) AS amount",
        "3 AS constant",
        "IF(id % 91 = 90, NULL, string(10 + id % 91)) AS kind",
    )
    matrix_df = MatrixLayout.fit(cases_df, True, True).transform(
        cases_df, packed=packed
    )
    case_ids = np.arange(12_000)
    amounts = np.where(case_ids % 7 == 0, 0, np.where(case_ids == 1, 1e9, case_ids))
    unscaled = np.c_[amounts, np.full(len(case_ids), 3), np.eye(91)[case_ids % 91]]
    expected = (
        (unscaled - unscaled.mean(axis=0)) / unscaled.std(axis=0).clip(1e-9)
    ).clip(-5, 5)
    actual = np.stack(unpack_arrays(matrix_df).toArrow()["features"].to_numpy())
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert "array_position" not in physical_plan(matrix_df)
