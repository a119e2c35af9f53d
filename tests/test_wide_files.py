"""Tests for the Parquet encoding of wide tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.mark.parametrize("width", [3, 120])
def test_numeric_dictionary_encoding_is_disabled_only_for_wide_tables(
    spark, workspace, width
):
    numeric_exprs = (f"IF(id % 5 = 0, NULL, id % 3 / 7) AS x{i}" for i in range(width))
    df = spark.range(0, 500, 1, 1).selectExpr("string(id % 2) AS kind", *numeric_exprs)
    assert workspace.save("table", df).collect() == df.collect()
    [path] = Path(workspace.current("table")).glob("*.parquet")
    row_group = pq.read_metadata(path).row_group(0)
    has_dictionary = [row_group.column(i).has_dictionary_page for i in range(width + 1)]
    assert has_dictionary == [True] + [width == 3] * width
