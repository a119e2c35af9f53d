"""Catalog of the tables in a data directory: names, keys, required columns and readers."""

import hashlib
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom import __version__
from riskloom.columns import (
    CASE_ID,
    DECISION_DATE,
    PREDS,
    RESERVED_COLUMNS,
    ROW_INDEX_COLUMNS,
    SCORER,
    require_columns,
)
from riskloom.distributed.actions import map_concurrently
from riskloom.operators.casting import cast_by_suffix
from riskloom.sources.csv_files import SCORE_FILE_SCHEMA, read_csv
from riskloom.sources.filesystem import FileInfo, FileSystem
from riskloom.sources.workspace import Workspace


class Source(NamedTuple):
    """A source table of case data, with the tag used to resolve column name collisions."""

    name: str
    tag: str

    @property
    def row_indexes(self) -> tuple[str, ...]:
        """The columns that index rows within a case. The table name's last digit is their count."""
        return ROW_INDEX_COLUMNS[: int(self.name[-1])]

    @property
    def is_history(self) -> bool:
        """Whether the table can have multiple rows per case."""
        return bool(self.row_indexes)


BASE = "case_base"
STATIC = "static_0"
BUREAU_SUMMARY = "static_cb_0"
APPLICATIONS = "applprev_1"
PERSONS = "person_1"
TAX_RECORDS = "tax_registry_a_1"
CONTRACTS = "credit_bureau_a_1"
PAYMENTS = "credit_bureau_a_2"
SCORES = "scorecard_scores"
TEMPLATE = "score_template"
FEATURE_SPEC = "feature_spec"
FEATURE_LIST = "feature_list"

# All supported source tables other than the base table. Features derived from column names are
# tagged with their table's index in this tuple, so add new tables at the end.
SOURCES = (
    Source(BUREAU_SUMMARY, "static_cb"),
    Source(STATIC, "static"),
    Source(APPLICATIONS, "applprev1"),
    Source(TAX_RECORDS, "tax_registry_a"),
    Source("tax_registry_b_1", "tax_registry_b"),
    Source("tax_registry_c_1", "tax_registry_c"),
    Source(CONTRACTS, "cb_a_1"),
    Source("credit_bureau_b_1", "cb_b_1"),
    Source("other_1", "other"),
    Source(PERSONS, "person1"),
    Source("deposit_1", "deposit"),
    Source("debitcard_1", "debitcard"),
    Source("credit_bureau_b_2", "cb_b_2"),
    Source(PAYMENTS, "cb_a_2"),
    Source("applprev_2", "applprev2"),
    Source("person_2", "person2"),
)

ALL_TABLES = tuple(source.name for source in SOURCES)

# The tables that jobs use by default.
CORE_TABLES = (
    BUREAU_SUMMARY,
    STATIC,
    APPLICATIONS,
    TAX_RECORDS,
    CONTRACTS,
    PERSONS,
    PAYMENTS,
)

# Tables are read with their stored schema, so extra columns are allowed, but these are required.
_REQUIRED_COLUMNS = {
    BASE: (*RESERVED_COLUMNS, DECISION_DATE),
    **{source.name: (CASE_ID, *source.row_indexes) for source in SOURCES},
    SCORES: (CASE_ID, SCORER, PREDS),
    TEMPLATE: (CASE_ID,),
    FEATURE_SPEC: (
        "feature",
        "entry_no",
        "func",
        "source_table",
        "source_column",
        "divisor",
    ),
    FEATURE_LIST: ("feature",),
}

# Manually maintained tables may also be provided as <name>.csv, with a header and these schemas.
_CSV_SCHEMAS = {
    TEMPLATE: SCORE_FILE_SCHEMA,
    FEATURE_LIST: "feature string, weight double",
    FEATURE_SPEC: (
        "feature string, entry_no bigint, func string, "
        "source_table string, source_column string, divisor string"
    ),
}

# Rollups sort each input partition, and a history table can be 70x larger in memory than on disk.
HISTORY_SPLIT_BYTES = 8 * 1024 * 1024


class Catalog:
    """A data directory in which each table is a file or directory named ``<name>.parquet``.

    A table may also be a workspace output named ``<name>``, so ingest job output is a valid data
    directory. File listings are cached on first use, so a job sees a consistent snapshot.
    A static or history table is active if it is listed in ``tables`` and exists in the directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, tables: Sequence[str] = CORE_TABLES
    ):
        if unknown := sorted(set(tables) - set(ALL_TABLES)):
            raise ValueError(f"unknown tables {unknown}; choose from {ALL_TABLES}")
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._tables = tables
        self._scans: dict[str, DataFrame] = {}
        self._versions: dict[str, tuple[FileInfo, list[str]]] = {}

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        if name in _CSV_SCHEMAS and f"{name}.csv" in self._entries:
            return f"{self.data_dir}/{name}.csv"
        if name in self._entries:
            return Workspace(self.spark, self.data_dir).current(name)
        return f"{self.data_dir}/{name}.parquet"

    @property
    def sources(self) -> list[Source]:
        """The active static and history tables."""
        active = {entry.removesuffix(".parquet") for entry in self._entries} & set(
            self._tables
        )
        return [source for source in SOURCES if source.name in active]

    @property
    def source_names(self) -> list[str]:
        """The names of the active static and history tables."""
        return [source.name for source in self.sources]

    @property
    def static_names(self) -> list[str]:
        """The names of the active tables with one row per case."""
        return [source.name for source in self.sources if not source.is_history]

    @property
    def history_names(self) -> list[str]:
        """The names of the active tables with any number of rows per case."""
        return [source.name for source in self.sources if source.is_history]

    def raw(self, name: str) -> DataFrame:
        """Read a table without casting and validate that it has the required columns."""
        if name not in self._scans:
            path = self.path(name)
            if path.endswith(".csv"):
                df = read_csv(self.spark, path, _CSV_SCHEMAS[name])
            else:
                df = self.spark.read.parquet(path)
            if name in self.history_names:
                # A scan uses its own session's split size; the union runs in the caller's session.
                df = df.limit(0).union(
                    self._splitter.read.schema(df.schema).parquet(path)
                )
            require_columns(df, _REQUIRED_COLUMNS.get(name, ()), name)
            self._scans[name] = df
        return self._scans[name]

    def typed(self, name: str) -> DataFrame:
        """Read a table, casting columns by name suffix and replacing invalid values with null."""
        return cast_by_suffix(self.raw(name))

    def all_raw(self, names: list[str]) -> dict[str, DataFrame]:
        """Read several raw tables concurrently and return them keyed by name."""
        return dict(
            zip(names, map_concurrently(self.spark, self.raw, names), strict=True)
        )

    def static(self, name: str) -> DataFrame:
        """Read a typed static table with one row per case.

        Only the lender's own table has overlapping deliveries and needs deduplication.
        """
        df = self.typed(name)
        return df.dropDuplicates([CASE_ID]) if name == STATIC else df

    def fingerprint(self, names: list[str], settings: tuple = ()) -> str:
        """Return a hash of the tables' file metadata, the settings and the library version."""
        versions = map_concurrently(self.spark, self._version, names)
        return hashlib.sha256(
            repr((__version__, versions, settings)).encode()
        ).hexdigest()[:20]

    @cached_property
    def _entries(self) -> set[str]:
        return set(FileSystem(self.spark).names_in(self.data_dir))

    @cached_property
    def _splitter(self) -> SparkSession:
        """A copy of the caller's session with small input splits. The original is not modified."""
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if not key.startswith("spark.") or session.conf.isModifiable(key):
                session.conf.set(key, value)
        session.conf.set("spark.sql.files.maxPartitionBytes", HISTORY_SPLIT_BYTES)
        return session

    def _version(self, name: str) -> tuple[FileInfo, list[str]]:
        if name not in self._versions:
            file_info = FileSystem(self.spark).describe(self.path(name))
            self._versions[name] = file_info, sorted(self.raw(name).inputFiles())
        return self._versions[name]
