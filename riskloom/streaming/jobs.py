"""Incremental jobs built from the same operators as their batch counterparts.

Late data is never dropped, and results are independent of batch size and arrival order. Each job
returns its output table; see ``StreamRun`` for ``work_dir`` and ``files_per_batch``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.columns import CASE_ID, PREDS, SCORE, SCORER, WEEK, feature_columns
from riskloom.distributed.actions import collect_bounded, map_concurrently, materialize
from riskloom.distributed.ordering import build_range_predicate
from riskloom.distributed.skew import prepare_lookup_join
from riskloom.functions.scalars import is_in, row_mean
from riskloom.metrics.stability import compute_gini_by_period
from riskloom.operators.cases import labelled
from riskloom.operators.derive import CALENDAR_FEATURES
from riskloom.operators.feature_table import assemble_features
from riskloom.operators.folds import MAX_PERIODS
from riskloom.operators.reshape import COLUMN_NAME, select_features, summarize_columns
from riskloom.operators.rollup import build_aggregates_from_spec, roll_up
from riskloom.operators.scores import (
    attach_labels,
    dedupe_scores,
    pivot_scorers,
    prediction_columns,
)
from riskloom.plans.features.jobs import CREDIT_TERM_RATIO, RECENT_QUERIES_RATIO
from riskloom.plans.history.jobs import ROW_COUNT_AGGREGATE
from riskloom.plans.settings import BLENDED_SCORERS
from riskloom.sources.catalog import BASE, BUREAU_SUMMARY, PAYMENTS, SCORES, STATIC
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.runner import StreamRun

# Read schemas for the streaming sources, using the stored column types.
BASE_SCHEMA = "case_id bigint, date_decision string, week_num bigint, target bigint"
SCORES_SCHEMA = "case_id bigint, scorer string, preds double"
PAYMENTS_SCHEMA = """
    case_id bigint, num_group1 bigint, num_group2 bigint,
    pmts_dpd_1073p double, pmts_overdue_1140a double
"""
BUREAU_SUMMARY_SCHEMA = """
    case_id bigint,
    days30_165l double, days90_310l double, days120_123l double, days180_256l double,
    days360_512l double, numberofqueries_373l double,
    pmtscount_423l double, pmtssum_45a double, contractssum_5085716l double,
    dateofbirth_337d string, birthdate_574d string, responsedate_4527233d string,
    education_1103m string, description_5085714m string, requesttype_4525192l string
"""

RUNNING_PAYMENT_SPEC = {
    "pmts_dpd_1073p": ("max", "mean"),
    "pmts_overdue_1140a": ("sum", "last"),
}

_BIRTH_DATE = "dateofbirth_337d"
_GINI_SCHEMA = (
    "scorer string, week_num bigint, n_cases bigint, n_defaults bigint, gini double"
)


def stream_payment_rollup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each case's payment aggregates into ``payment_rollup`` as records arrive."""
    run = StreamRun(spark, data_dir, work_dir, files_per_batch)
    aggregates = [
        ROW_COUNT_AGGREGATE,
        *build_aggregates_from_spec(RUNNING_PAYMENT_SPEC),
    ]
    features = roll_up(run.read(PAYMENTS, PAYMENTS_SCHEMA), aggregates)
    return run.upsert(features, "payment_rollup", [CASE_ID])


def stream_case_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new application to ``case_features`` with calendar, age and ratio features.

    The required static columns are deduplicated, sorted by ``case_id`` and saved, then rebuilt only
    when their source files change. Each micro-batch scans only the key ranges that contain its
    cases and joins only the matching rows.
    """
    run = StreamRun(spark, data_dir, work_dir, files_per_batch)
    ratios = [CREDIT_TERM_RATIO, RECENT_QUERIES_RATIO]
    required_columns = [
        _BIRTH_DATE,
        *(operand for _, *operands in ratios for operand in operands),
    ]

    def load_sorted_table(name: str) -> DataFrame:
        return run.workspace.load_or_build(
            f"sorted/{name}",
            run.catalog.fingerprint([name], tuple(required_columns)),
            lambda: select_features(run.catalog.static(name), required_columns).orderBy(
                CASE_ID
            ),
        )

    names = (STATIC, BUREAU_SUMMARY)
    static_tables = dict(
        zip(names, map_concurrently(spark, load_sorted_table, names), strict=True)
    )

    def derive_features(cases: DataFrame) -> DataFrame:
        range_predicate = build_range_predicate(cases, CASE_ID)
        semi_join = prepare_lookup_join(cases.select(CASE_ID), [CASE_ID], "left_semi")
        lookups = {
            name: semi_join(df.filter(range_predicate))
            for name, df in static_tables.items()
        }
        return assemble_features(cases, lookups, ratios).select(
            CASE_ID,
            WEEK,
            *CALENDAR_FEATURES,
            col(_BIRTH_DATE).alias("birth_days"),
            *[ratio.name for ratio in ratios],
        )

    return run.append(run.read(BASE, BASE_SCHEMA), "case_features", derive_features)


def stream_blend_scores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    scorers: Sequence[str] = BLENDED_SCORERS,
) -> DataFrame:
    """Upsert each case's blended score into ``blended_scores``.

    The score is null until every scorer has provided a prediction. The state holds one prediction
    per scorer, so duplicates are counted once regardless of when they arrive.
    """
    run = StreamRun(spark, data_dir, work_dir, files_per_batch)
    n_members = len(scorers)
    blended_df = pivot_scorers(run.read(SCORES, SCORES_SCHEMA), scorers).selectExpr(
        CASE_ID,
        "n_scorers",
        f"n_scorers = {n_members} AS is_complete",
        f"IF(n_scorers = {n_members}, {row_mean(prediction_columns(n_members))}, NULL) AS {SCORE}",
    )
    return run.upsert(blended_df, "blended_scores", [CASE_ID])


def stream_weekly_gini(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each scorer's Gini into ``weekly_gini``, recomputing weeks that receive late scores.

    An exact Gini requires all of a week's scores, so they are stored in the ``weekly_scores`` table
    rather than in executor state. Each micro-batch recomputes only the affected weeks.
    """
    run = StreamRun(spark, data_dir, work_dir, files_per_batch)
    labels = labelled(run.catalog.raw(BASE))
    scores_table = KeyedTable(run.workspace, "weekly_scores", [SCORER, WEEK, CASE_ID])
    gini_table = KeyedTable(run.workspace, "weekly_gini", [SCORER, WEEK])

    def update_weekly_gini(batch_df: DataFrame, batch_id: int) -> None:
        scores = materialize(attach_labels(dedupe_scores(batch_df), labels))
        weeks = collect_bounded(scores.select(WEEK).distinct(), MAX_PERIODS, "weeks")
        scores_table.upsert(scores.sortWithinPartitions(WEEK), batch_id)
        affected_df = scores_table.read().filter(
            is_in(WEEK, (row[WEEK] for row in weeks))
        )
        gini_table.upsert(compute_gini_by_period(affected_df, [SCORER]), batch_id)

    scores_stream = run.read(SCORES, SCORES_SCHEMA).dropna(subset=[PREDS])
    run.for_each_batch(scores_stream, "weekly_gini", update_weekly_gini)
    return run.contents(gini_table, _GINI_SCHEMA)


def stream_weekly_coverage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each bureau column's weekly non-null rate in ``weekly_coverage`` to detect drops."""
    run = StreamRun(spark, data_dir, work_dir, files_per_batch)
    summaries = run.read(BUREAU_SUMMARY, BUREAU_SUMMARY_SCHEMA)
    coverage = summarize_columns(
        summaries.join(run.catalog.raw(BASE).select(CASE_ID, WEEK), CASE_ID),
        feature_columns(summaries),
        {
            "n_rows": "count(*)",
            "n_filled": "count({0})",
            "filled_share": "count({0}) / count(*)",
        },
        by=[WEEK],
    )
    return run.upsert(coverage, "weekly_coverage", [WEEK, COLUMN_NAME])
