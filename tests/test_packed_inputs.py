"""Tests that wide model inputs are stored as packed binary and train the same models as arrays."""

from dataclasses import replace

import numpy as np
import pytest

from riskloom.models import learners, validation
from riskloom.operators.folds import ShuffledFolds
from riskloom.operators.matrix import pack_arrays, unpack_arrays
from tests.test_boosting import make_synthetic_input


@pytest.mark.parametrize("width", [0, 3, 200_000])
def test_pack_unpack_round_trip_is_lossless(table, width):
    matrix = np.random.default_rng(1).normal(size=(5, width))
    packed_df = pack_arrays(
        table("case_id bigint, features array<double>", enumerate(matrix)).coalesce(1)
    )
    assert (
        dict(packed_df.dtypes)["features"] == "binary"
        and pack_arrays(packed_df) is packed_df
    )
    np.testing.assert_array_equal(
        unpack_arrays(packed_df).toArrow()["features"].to_pylist(), matrix
    )


@pytest.mark.parametrize("kind", [learners.HistogramBooster, learners.BoostedTrees])
def test_wide_folds_are_stored_packed_and_match_unpacked_scores(
    spark, workspace, monkeypatch, kind
):
    monkeypatch.setattr(validation, "_MAX_SHUFFLED_WIDTH", 2)
    folds = ShuffledFolds(2, seed=1)
    packed_data = validation.FoldedInput.store(
        workspace, "input", make_synthetic_input(spark, 400), folds
    ).data
    assert dict(packed_data.cases.dtypes)["features"] == "binary"
    learner = kind(
        seed=1, max_rounds=2, max_depth=2, stop_early=False, rate_smoothing=10.0
    )
    packed_scores, unpacked_scores = (
        dict(
            validation.predict_ensemble(cases_df, [learner.fit(data)])
            .select("case_id", "score")
            .collect()
        )
        for data in (
            packed_data,
            replace(packed_data, cases=unpack_arrays(packed_data.cases)),
        )
        for cases_df in [data.cases.drop("fold")]
    )
    assert len(packed_scores) == 400 and packed_scores == pytest.approx(
        unpacked_scores, abs=1e-12
    )
