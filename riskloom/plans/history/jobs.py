"""Jobs that aggregate a history table to one row per case. Duplicate rows are not removed.

See ``riskloom.operators.rollup.roll_up`` for the definition of each aggregate.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import CASE_ID, DECISION_DATE, RESERVED_COLUMNS, ROW_INDEX_COLUMNS
from riskloom.operators.cases import join_features
from riskloom.operators.derive import dates_to_days
from riskloom.operators.rollup import (
    Aggregate,
    build_aggregates_from_spec,
    infer_aggregates_by_suffix,
    roll_up,
)
from riskloom.sources.catalog import (
    APPLICATIONS,
    BASE,
    CONTRACTS,
    PAYMENTS,
    PERSONS,
    SOURCES,
    TAX_RECORDS,
    Catalog,
)

# The row index is never null, so its count equals the row count.
ROW_COUNT_AGGREGATE = Aggregate("count", ROW_INDEX_COLUMNS[0], "n_rows")

_AMOUNT_FUNCTIONS = ("min", "max", "mean", "sum", "last")
_RANGE_FUNCTIONS = ("min", "mean", "max")

APPLICATION_SPEC = {
    "num_group1": ("count",),
    "maxdpdtolerance_577p": _AMOUNT_FUNCTIONS,
    "annuity_853a": _AMOUNT_FUNCTIONS,
    "credamount_590a": _AMOUNT_FUNCTIONS,
    "mainoccupationinc_437a": (*_AMOUNT_FUNCTIONS, "median"),
    "approvaldate_319d": ("min", "max", "mean", "last"),
    "employedfrom_700d": ("min", "max", "mean", "last"),
    "cancelreason_3545846m": ("max", "last"),
    "credtype_587l": ("max", "last"),
    "isbidproduct_390l": ("min", "max", "last", "mean", "sum"),
}

PAYMENT_COUNT_COLUMNS = ("num_group2", "subjectroles_name_541m")
PAYMENT_SPEC = {
    "pmts_dpd_1073p": _RANGE_FUNCTIONS,
    "pmts_dpd_303p": _RANGE_FUNCTIONS,
    "pmts_overdue_1140a": _RANGE_FUNCTIONS,
    "pmts_overdue_1152a": _RANGE_FUNCTIONS,
    "pmts_month_158t": (*_RANGE_FUNCTIONS, "last"),
    "pmts_year_1139t": (*_RANGE_FUNCTIONS, "last"),
    "collater_valueofguarantee_1124l": ("max",),
    "collater_typofvalofguarant_298m": ("min", "max", "last"),
    "subjectroles_name_541m": ("min", "max", "last"),
}
PAYMENT_MEDIAN_COLUMNS = (
    "pmts_dpd_1073p",
    "pmts_overdue_1140a",
    "pmts_dpd_303p",
    "pmts_overdue_1152a",
    "pmts_year_1139t",
)

PERSON_COUNT_COLUMNS = (
    "num_group1",
    "mainoccupationinc_384a",
    "familystate_447l",
    "relationshiptoclient_642t",
)
PERSON_SPEC = {
    "mainoccupationinc_384a": (*_RANGE_FUNCTIONS, "last"),
    "birth_259d": ("max", "last"),
    "empl_employedfrom_271d": _RANGE_FUNCTIONS,
    "incometype_1044t": ("max", "last"),
    "relationshiptoclient_642t": ("max", "last"),
    "familystate_447l": ("max",),
    "empl_industry_691l": ("max",),
    "safeguarantyflag_411l": ("max", "last"),
    "contaddr_matchlist_1032l": ("max", "last"),
}

TAX_AGGREGATES = (
    Aggregate("count", "num_group1", "n_records"),
    *build_aggregates_from_spec(
        {"amount_4527230a": (*_RANGE_FUNCTIONS, "sum")}, "{func}_amount"
    ),
    *build_aggregates_from_spec(
        {"recorddate_4527225d": _RANGE_FUNCTIONS}, "{func}_days"
    ),
    Aggregate("max", "name_4527232m", "max_name"),
)


def rollup_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the amounts, dates, categories and flags of each case's previous applications."""
    applications_df = Catalog(spark, data_dir).typed(APPLICATIONS)
    return roll_up(applications_df, build_aggregates_from_spec(APPLICATION_SPEC))


def rollup_bureau_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each case's bureau contracts, inferring the aggregates from column suffixes."""
    contracts_df = Catalog(spark, data_dir).typed(CONTRACTS)
    columns = contracts_df.columns
    aggregates = sorted(
        infer_aggregates_by_suffix(columns), key=lambda agg: columns.index(agg.column)
    )
    return roll_up(contracts_df, aggregates)


def rollup_bureau_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment records directly by case, without grouping by contract first."""
    aggregates = [
        *_build_count_aggregates(PAYMENT_COUNT_COLUMNS),
        *build_aggregates_from_spec(PAYMENT_SPEC),
    ]
    return roll_up(Catalog(spark, data_dir).typed(PAYMENTS), aggregates)


def rollup_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each case's applicant and contact records."""
    aggregates = [
        *_build_count_aggregates(PERSON_COUNT_COLUMNS),
        *build_aggregates_from_spec(PERSON_SPEC),
    ]
    return roll_up(Catalog(spark, data_dir).typed(PERSONS), aggregates)


def rollup_tax_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wage tax features for every base case, with dates as days since the decision.

    All features, including the count and sum, are null for a case without tax records.
    """
    catalog = Catalog(spark, data_dir)
    cases_df = catalog.typed(BASE).select(CASE_ID, DECISION_DATE)
    tax_features_df = roll_up(catalog.typed(TAX_RECORDS), TAX_AGGREGATES)
    return dates_to_days(join_features(cases_df, {TAX_RECORDS: tax_features_df})).drop(
        DECISION_DATE
    )


def median_payments_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians of each case's payment records, regardless of group size."""
    medians = [Aggregate("median", column) for column in PAYMENT_MEDIAN_COLUMNS]
    return roll_up(
        Catalog(spark, data_dir).typed(PAYMENTS), [ROW_COUNT_AGGREGATE, *medians]
    )


def join_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each history table's row counts to the base cases, with null where a case has no rows.

    Column names collide across tables, so all but the first are suffixed with the table's tag.
    """
    catalog = Catalog(spark, data_dir)
    history_dfs = catalog.all_raw(
        [APPLICATIONS, PERSONS, TAX_RECORDS, CONTRACTS, PAYMENTS]
    )
    tags = dict(SOURCES)
    count_dfs = {
        tags[name]: roll_up(
            df,
            _build_count_aggregates(
                column for column in ROW_INDEX_COLUMNS if column in df.columns
            ),
        )
        for name, df in history_dfs.items()
    }
    return join_features(catalog.raw(BASE).select(*RESERVED_COLUMNS), count_dfs)


def _build_count_aggregates(columns: Iterable[str]) -> list[Aggregate]:
    return [Aggregate("count", column) for column in columns]
