"""Tests for feature encoding, scaling, PCA and reuse of fitted transformers."""

import numpy as np
import pandas as pd
import pytest
from riskloom.functions.sql import number, text
from riskloom.operators.encoding import OneHotEncoding, fit_vocabulary, index_levels
from riskloom.operators.matrix import MatrixLayout
from riskloom.operators.pca import PrincipalAxes
from riskloom.operators.scaling import Standardizer, fill_mean
from tests.support import collect_by_key


def compute_pca_projections(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Compute reference PCA projections using an SVD of the full matrix."""
    centered = matrix - matrix.mean(axis=0)
    axes = np.linalg.svd(centered, full_matrices=False).Vh[:n_components]
    return centered @ np.array([axis * np.sign(max(axis, key=abs)) for axis in axes]).T


def test_literals_round_trip_through_sql_parser(spark):
    texts = ["plain", "", "it's", "back\\slash", "${env:HOME}", "two\nlines", "𝒳"]
    numbers = [0.1, -1e-300, 1.7976931348623157e308, float("-inf"), None]
    row = spark.range(1).selectExpr(*map(text, texts), *map(number, numbers)).first()
    assert list(row) == texts + numbers


def test_one_hot_avoids_column_name_collisions(table, workspace):
    levels = ["a", "A", "a ", "x.`y`", "nan", None]
    df = table("case_id bigint, c string", enumerate(levels))
    encoding = OneHotEncoding.fit(df, ["c"])
    encoded_df = workspace.save("encoded", encoding.transform(df))
    assert encoded_df.columns == ["case_id", "c_A", "c_a#2", "c_a ", "c_nan", "c_x.`y`"]
    indicators = np.array(sorted(encoded_df.collect()))[:, 1:]
    assert indicators.argmax(axis=1).tolist() == [
        1,
        0,
        2,
        4,
        3,
        3,
    ] and indicators.sum() == len(levels)
    assert encoding.describe(df).collect()[1] == (1, "c_a#2", "c", "a")


def test_unseen_levels_set_no_indicator_and_get_the_next_code(table):
    train_df = table("case_id bigint, c string", [(1, "b"), (2, "B")])
    test_df = table("case_id bigint, c string", [(3, "new"), (4, "b")])
    encoding = OneHotEncoding.fit(train_df, ["c"])
    positions_df = test_df.selectExpr("case_id", encoding.hot_positions())
    assert sorted(positions_df.collect()) == [(3, []), (4, [1])]
    codes = collect_by_key(
        index_levels(test_df, fit_vocabulary(train_df, ["c"]), ["c"])
    )
    assert (codes[3].code, codes[4].code) == (2, 1)


def test_standardizer_uses_population_stddev_and_clips_outliers(spark, table):
    rows = [(i, 100.0 if i == 0 else None, 0.1) for i in range(100)]
    df = table("case_id bigint, spike double, constant double", rows).repartition(7)
    scaler = Standardizer.fit(df, ["spike", "constant"])
    scaled = collect_by_key(
        Standardizer.from_table(scaler.to_table(spark)).transform(df)
    )
    assert (scaled[0].spike, scaled[1].spike) == (5, pytest.approx(-0.100504, abs=1e-6))
    assert {row.constant for row in scaled.values()} == {0}


def test_mean_imputation_skips_label_column(table):
    rows = [(1, 1, 3, None), (2, None, None, None)]
    df = table("case_id bigint, target bigint, x int, y double", rows)
    assert collect_by_key(fill_mean(df))[2] == (2, None, 3.0, None)


def test_matrix_sorts_features_by_name_across_source_columns(spark, table):
    df = table(
        "case_id bigint, a string, a_m boolean", [(1, "b", True), (2, "z", None)]
    )
    layout = MatrixLayout.from_table(MatrixLayout.fit(df).to_table(spark))
    assert layout.names == ["a_b", "a_m", "a_nan", "a_z"]
    matrix = collect_by_key(layout.transform(df.select("a_m", "a", "case_id")))
    assert (matrix[1].features, matrix[2].features) == ([1, 1, 0, 0], [0, 0, 0, 1])


def test_category_stride_selects_every_nth_categorical_column(table):
    df = table("a string, b string, c string, d string, x int", [])
    assert MatrixLayout.fit(df, category_stride=3).names == ["a_nan", "d_nan", "x"]


def test_pca_handles_large_means_and_rank_deficiency(spark, table):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 5)) + 1e7
    df = table("case_id bigint, features array<double>", enumerate(matrix)).repartition(
        6
    )
    axes = PrincipalAxes.from_table(
        PrincipalAxes.fit(df, n_components=9).to_table(spark)
    )
    components = np.array(
        [row.pcs for row in sorted(axes.transform(df, "pcs").collect())]
    )
    np.testing.assert_allclose(
        components, compute_pca_projections(matrix, 5), atol=1e-6
    )


def test_pca_on_packed_rows_matches_numpy(table, workspace):
    matrix = np.random.default_rng(6).normal(size=(50, 3)) * [3, 2, 1]
    rows = [(key, *row) for key, row in enumerate(matrix.tolist())]
    df = table("case_id bigint, a double, b double, c double", rows)
    packed_df = workspace.save(
        "encoded", MatrixLayout.fit(df).transform(df, packed=True)
    )
    actual = sorted(
        PrincipalAxes.fit(packed_df, 2).transform(packed_df, "pcs").collect()
    )
    np.testing.assert_allclose(
        [row.pcs for row in actual], compute_pca_projections(matrix, 2), atol=1e-9
    )
