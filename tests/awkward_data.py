"""Copy a data directory and inject edge cases while respecting its key constraints.

All the corrupted dates, numbers and names here are synthetic test data.
"""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

ROW_KEYS = {
    "case_base": "case_id",
    "static_0": "case_id",
    "static_cb_0": "case_id",
    "applprev_1": "case_id, num_group1",
    "person_1": "case_id, num_group1",
    "tax_registry_a_1": "case_id, num_group1",
    "credit_bureau_a_1": "case_id, num_group1",
    "credit_bureau_a_2": "case_id, num_group1, num_group2",
    "tax_registry_b_1": "case_id, num_group1",
    "tax_registry_c_1": "case_id, num_group1",
    "credit_bureau_b_1": "case_id, num_group1",
    "credit_bureau_b_2": "case_id, num_group1, num_group2",
    "scorecard_scores": "case_id, scorer",
    "score_template": "case_id",
    "feature_spec": "feature",
    "feature_list": "feature",
}
N_FILES = 2

BAD_NUMBERS = "['inf', '-inf', 'nan', '-0.0']::DOUBLE[]"
BAD_DATES = "['2021-1-5', '2021-01-05 ', '2021', '2021-01-05T10:00', '2021-13-01', '1500-03-01']"
EDGE_CASE_CATEGORIES = (
    "['nan', 'NaN', '', ' ', 'it''s `a.b` \\', '${env:HOME}', 'é', 'é', '𝒳', 'ﬁ']"
)
EDGE_CASE_SCORERS = (
    "['Alpha', 'alpha ', '', '007', 'a/b=c%20', 'γ', '__HIVE_DEFAULT_PARTITION__']"
)

# Inject IDs and row indexes that are negative or exceed 32 bits, and labels other than 0 or 1.
SPECIAL_COLUMNS = {
    "case_id": "CASE case_id % 7 WHEN 1 THEN -case_id WHEN 2 THEN case_id << 40 ELSE case_id END",
    "num_group1": "CASE WHEN case_id % 11 = 0 THEN 2 - num_group1 ELSE num_group1 END",
    "num_group2": "CASE WHEN case_id % 13 = 0 THEN num_group2 << 33 ELSE num_group2 END",
    "week_num": "week_num - 3",
    "target": "CASE case_id % 101 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE target END",
    "source_table": "CASE entry_no % 53 WHEN 7 THEN NULL WHEN 8 THEN 'x_1' ELSE source_table END",
    "source_column": "CASE WHEN entry_no % 71 = 9 THEN 'gone_1a' ELSE source_column END",
    "func": "CASE entry_no % 61 WHEN 3 THEN 'median' WHEN 19 THEN 'sum' ELSE func END",
    "divisor": "CASE WHEN feature = 'ratio_queries_90' THEN NULL ELSE divisor END",
    "feature": "feature",
    "scorer": "scorer",
}


def write_edge_case_copy(source_dir: Path, target_dir: Path) -> str:
    """Copy each table into several files of shuffled rows, with edge-case values and duplicates."""
    with duckdb.connect() as connection:
        for name, key in ROW_KEYS.items():
            rows = connection.sql(_rows(name, source_dir / f"{name}.parquet"))
            select_exprs = (
                f"{_value(column, str(data_type), key)} AS {column}"
                for column, data_type in zip(rows.columns, rows.types, strict=True)
            )
            shuffled = pa.table(
                rows.select(", ".join(select_exprs)).order(f"hash({key})").arrow()
            )
            write_in_parts(shuffled, target_dir / f"{name}.parquet", N_FILES)
    return str(target_dir)


def write_in_parts(
    table: pa.Table, directory: Path, n_files: int, prefix: str = "part"
) -> None:
    """Write a table to a directory as ``n_files`` Parquet files."""
    directory.mkdir(parents=True, exist_ok=True)
    size = table.num_rows // n_files + 1
    for part in range(n_files):
        pq.write_table(
            table.slice(part * size, size), directory / f"{prefix}-{part}.parquet"
        )


def _rows(name: str, path: Path) -> str:
    query = f"SELECT * FROM '{path}'"
    if name == "scorecard_scores":
        query += f"""
            UNION ALL SELECT case_id, {EDGE_CASE_SCORERS}[case_id % 7 + 1], preds
            FROM '{path}' WHERE scorer = 'beta'
            UNION ALL SELECT case_id, 'constant', 0.1 FROM '{path}' WHERE scorer = 'gate'
            UNION ALL SELECT case_id, 'crowded', 0.5 + preds / 1e9
            FROM '{path}' WHERE scorer = 'alpha'
            UNION ALL SELECT 777, 'lonely', 0.3
        """
    if name in ("case_base", "static_cb_0", "score_template", "feature_spec"):
        return query
    return f"{query} UNION ALL SELECT * FROM '{path}' WHERE hash({ROW_KEYS[name]}) % 20 = 0"


def _value(column: str, data_type: str, key: str) -> str:
    """Build a SQL expression that replaces about 1 in 40 values with an edge case.

    Replacement is based on a hash of the row key, so duplicate rows remain identical.
    """
    if column in SPECIAL_COLUMNS:
        return SPECIAL_COLUMNS[column]
    is_date = column.endswith("d") or column == "date_decision"
    edge_cases = {
        "DOUBLE": BAD_NUMBERS,
        "VARCHAR": BAD_DATES if is_date else EDGE_CASE_CATEGORIES,
    }.get(data_type)
    if edge_cases is None or (
        edge_cases == EDGE_CASE_CATEGORIES and not column.endswith(("1m", "t", "7l"))
    ):
        return column
    bucket = f"(hash(concat({key}, '{column}')) % 1000000)::INT"
    return f"if({bucket} % 40 = 0, ({edge_cases})[{bucket} // 40 % len({edge_cases}) + 1], {column})"
