"""Aggregation of history tables that arrive as shards or as incremental batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskloom.columns import CASE_ID, ROW_INDEX_COLUMNS
from riskloom.distributed.actions import materialize
from riskloom.distributed.ordering import build_range_predicate
from riskloom.operators.cases import restrict_to_base
from riskloom.operators.casting import cast_by_suffix
from riskloom.operators.rollup import Aggregate, roll_up
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.shards import scan_shards
from riskloom.sources.workspace import Workspace

MERGE_ACTION = "merge_action"

_DELIVERY = "_delivery"
_FIRST_DELIVERY = Aggregate("min", _DELIVERY, "_first_delivery")
_LAST_DELIVERY = Aggregate("max", _DELIVERY, "_last_delivery")


def roll_up_shards(
    spark: SparkSession,
    pattern: str,
    aggregates: Sequence[Aggregate],
    work_dir: str | None = None,
) -> DataFrame:
    """Aggregate all shards matching ``pattern`` by case and save the result as ``rollup``.

    A case that spans shards still gets one row; ``n_shards`` counts the shards that contain it.
    """
    history_df = scan_shards(spark, pattern, shard_column="_shard")
    rollup_df = roll_up(
        history_df, [Aggregate("distinct", "_shard", "n_shards"), *aggregates]
    )
    return Workspace(spark, work_dir).save("rollup", rollup_df)


class IncrementalRollup:
    """A persisted rollup that is updated incrementally from numbered batches of raw history rows.

    Only the cases in a batch are re-aggregated and upserted. The input rows are retained, so every
    aggregate stays exact, including medians. Merges are idempotent, and a batch can be retried
    whether or not the first attempt finished.

    Retained rows are stored in runs sorted by case ID, so a merge can skip irrelevant key ranges.
    Runs with the same number of batches are compacted, like carries in a binary counter. After n
    batches, log2(n) + 1 bounds both the number of runs and the number of rewrites per row.
    """

    def __init__(
        self, workspace: Workspace, name: str, aggregates: Sequence[Aggregate]
    ):
        self._workspace = workspace
        self._rows = f"{name}/deliveries"
        self._runs = f"{name}/runs"
        self._aggregates = list(aggregates)
        self._rollup = KeyedTable(workspace, f"{name}/rollup", [CASE_ID])

    def merge(self, df: DataFrame, batch_no: int) -> None:
        """Upsert the cases in one batch. New batches must have increasing batch numbers."""
        received_batches = self._received()
        if batch_no not in received_batches:
            if received_batches and batch_no < received_batches[-1]:
                raise ValueError(
                    f"delivery {batch_no} cannot follow delivery {received_batches[-1]}"
                )
            batch_df = cast_by_suffix(df).withColumn(
                _DELIVERY, lit(batch_no).cast("bigint")
            )
            self._workspace.save(self._entry(batch_no), batch_df)
            received_batches.append(batch_no)
        last_merged_no = self._rollup.last_batch_no()
        for index, received_no in enumerate(received_batches):
            if last_merged_no is None or received_no > last_merged_no:
                self._roll_up_cases_of(received_no, n_earlier=index)

    def read(self) -> DataFrame:
        """Return one row per case, with the latest batch's effect on it in ``merge_action``."""
        last_batch_no = self._rollup.last_batch_no()
        action = (
            when(col(_FIRST_DELIVERY.name) == last_batch_no, "inserted")
            .when(col(_LAST_DELIVERY.name) == last_batch_no, "updated")
            .otherwise("unchanged")
        )
        cases_df = self._rollup.read().withColumn(MERGE_ACTION, action)
        return cases_df.drop(_FIRST_DELIVERY.name, _LAST_DELIVERY.name)

    def _roll_up_cases_of(self, batch_no: int, n_earlier: int) -> None:
        history_df = batch_df = self._workspace.load(self._entry(batch_no))
        self._add_run(batch_df, n_earlier + 1)
        if n_earlier:
            affected_keys_df = materialize(batch_df.select(CASE_ID).distinct())
            previous_df = self._read_runs(batch_df, 0, n_earlier)
            pruned_df = previous_df.filter(
                build_range_predicate(affected_keys_df, CASE_ID)
            )
            history_df = history_df.unionByName(
                restrict_to_base(pruned_df, affected_keys_df)
            )
        aggregates = [*self._aggregates, _FIRST_DELIVERY, _LAST_DELIVERY]
        self._rollup.upsert(roll_up(history_df, aggregates), batch_no)

    def _add_run(self, batch_df: DataFrame, n: int) -> None:
        """Write run n, which compacts the batches at positions ``(n & (n - 1)) + 1`` through n."""
        run_df = batch_df.unionByName(self._read_runs(batch_df, n & (n - 1), n - 1))
        # Sorting by the row indexes as well spreads even a single skewed case across many files.
        sort_columns = [
            CASE_ID,
            *(name for name in ROW_INDEX_COLUMNS if name in run_df.columns),
        ]
        self._workspace.save(f"{self._runs}/{n:010d}", run_df.orderBy(*sort_columns))

    def _read_runs(self, reference_df: DataFrame, after: int, up_to: int) -> DataFrame:
        paths = []
        while up_to > after:
            paths.append(self._workspace.current(f"{self._runs}/{up_to:010d}"))
            up_to &= up_to - 1
        reader = self._workspace.spark.read.schema(reference_df.schema)
        return reader.parquet(*paths) if paths else reference_df.limit(0)

    def _entry(self, batch_no: int) -> str:
        return f"{self._rows}/{batch_no:010d}"

    def _received(self) -> list[int]:
        started_batches = map(int, self._workspace.names_in(self._rows))
        return [
            batch_no
            for batch_no in started_batches
            if self._workspace.find(self._entry(batch_no))
        ]
