"""A merge-on-read Parquet table whose upsert cost is proportional to the number of changed rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, struct

from riskloom.functions.sql import quote_identifiers
from riskloom.sources.workspace import Workspace

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class KeyedTable:
    """A table stored as numbered batches of changed rows. Reads return the latest row per key.

    Writes are idempotent: rewriting a batch replaces it, so a delivery or micro-batch replayed
    after a restart is applied once. After ``snapshot_every`` batches accumulate, the next batch is
    compacted with them into a snapshot to limit read amplification.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self._workspace = workspace
        self._name = name
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert the given rows, which must have unique keys. Batch IDs must not decrease."""
        previous_parts = self._live_parts(before=batch_id)
        if len(previous_parts) < self._snapshot_every:
            self._workspace.save(self._entry(batch_id, _CHANGES), changes_df)
        else:
            merged_df = self._latest_rows([*self._load(previous_parts), changes_df])
            self._workspace.save(self._entry(batch_id, _SNAPSHOT), merged_df)

    def last_batch_no(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return max(map(_batch_no, self._live_parts()), default=None)

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on key columns are pushed down to the scans."""
        parts = self._live_parts()
        if not parts:
            raise FileNotFoundError(f"no batch has been stored in {self._name}")
        return self._latest_rows(self._load(parts))

    def _entry(self, batch_id: int, kind: str) -> str:
        return f"{self._name}/{batch_id:010d}-{kind}"

    def _live_parts(self, before: float = math.inf) -> list[str]:
        """List the latest committed snapshot and subsequent committed batches, oldest first."""
        parts = []
        for part in reversed(self._workspace.names_in(self._name)):
            if _batch_no(part) < before and self._workspace.find(
                f"{self._name}/{part}"
            ):
                parts.append(part)
                if part.endswith(_SNAPSHOT):
                    break
        return parts[::-1]

    def _load(self, parts: Sequence[str]) -> list[DataFrame]:
        return [self._workspace.load(f"{self._name}/{part}") for part in parts]

    def _latest_rows(self, batches: Sequence[DataFrame]) -> DataFrame:
        if len(batches) == 1:
            return batches[0]
        columns = batches[-1].columns
        values = struct(
            *quote_identifiers(name for name in columns if name not in self._keys)
        )
        ranked_dfs = (
            df.withColumn("_age", lit(-index)) for index, df in enumerate(batches)
        )
        return (
            reduce(DataFrame.unionByName, ranked_dfs)
            .groupBy(*self._keys)
            .agg(min_by(values, "_age").alias("_row"))
            .select(*self._keys, "_row.*")
            .select(*quote_identifiers(columns))
        )


def _batch_no(part: str) -> int:
    return int(part.partition("-")[0])
