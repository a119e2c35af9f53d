"""Token totals by source, language and tokenizer version, updated incrementally from deltas."""

import hashlib
import os
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.distributed.actions import create_local_dataframe
from riskloom.distributed.skew import MAX_BROADCAST_BYTES
from riskloom.llm.frames import map_batches, text_or_empty
from riskloom.llm.kernels.token_counts import TOKENIZER_LOADERS, count_tokens
from riskloom.sources.workspace import Workspace

DEFAULT_VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
GROUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens", "n_bytes")

_COMMITS_DIR = "commits"
_TOTALS_SCHEMA = ", ".join(
    [*(f"{key} string" for key in GROUP_KEYS), *(f"{name} long" for name in MEASURES)]
)
_BATCHES_SCHEMA = "batch_id string"


class Vocabulary(NamedTuple):
    """A tokenizer file. ``version`` combines the file's name with a hash of its content."""

    version: str
    kind: str
    content: bytes


def load_vocabularies(
    filenames: Sequence[str] = DEFAULT_VOCABULARIES, folder: str | None = None
) -> list[Vocabulary]:
    """Read ``.tiktoken``, ``.json`` or ``.model`` files, by default from ``$TOKENIZER_DIR``.

    The contents are broadcast to executors, so only the driver needs access to the folder.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    vocabularies = []
    for path in (Path(folder, filename) for filename in filenames):
        if (
            path.suffix not in TOKENIZER_LOADERS
            or path.stat().st_size > MAX_BROADCAST_BYTES
        ):
            raise ValueError(
                f"{path} is not a vocabulary of a known kind and a usual size"
            )
        content = path.read_bytes()
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        vocabularies.append(Vocabulary(version, path.suffix, content))
    return vocabularies


def inserted(docs: DataFrame) -> DataFrame:
    """Build change records that insert these documents."""
    return _to_signed_changes(docs, 1)


def build_delete_changes(docs: DataFrame) -> DataFrame:
    """Build change records that delete these documents, which must be as they were last counted."""
    return _to_signed_changes(docs, -1)


def build_update_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build change records that update documents. Text, source and language may all change."""
    return build_delete_changes(before).union(inserted(after))


def _to_signed_changes(docs: DataFrame, sign: int) -> DataFrame:
    key_cols = (col(key).cast("string") for key in ("source", "lang"))
    return docs.select(*key_cols, lit(sign).alias("sign"), text_or_empty())


class TokenRollup:
    """Persisted additive totals, updated incrementally one batch at a time.

    A commit tokenizes only its own changes and adds the deltas to the previous totals, so its cost
    scales with the batch rather than the corpus. The new totals and the IDs of all applied batches
    are published atomically, so redelivered or interrupted batches are applied exactly once. Only
    one job may commit at a time. If ``root`` is omitted, the totals start empty in a new directory.

    A null source or language forms its own group. Null and empty texts count as documents with
    zero tokens. Rows are not deduplicated, and document IDs are ignored. Groups whose totals reach
    zero are dropped. If deletes arrive before their inserts, totals are temporarily negative.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._spark = spark
        self._workspace = Workspace(spark, root)

    def totals(self) -> DataFrame:
        """Return the ``MEASURES`` grouped by ``GROUP_KEYS``, as of the last successful commit."""
        return self._read("totals", _TOTALS_SCHEMA)

    def batches(self) -> DataFrame:
        """Return the ``batch_id`` of every committed batch."""
        return self._read("batches", _BATCHES_SCHEMA)

    def commit(
        self,
        batch_id: str | int,
        changes: DataFrame,
        vocabularies: Sequence[Vocabulary],
    ) -> bool:
        """Idempotently apply a batch of changes, and return whether the batch was new.

        ``changes`` is any union of ``inserted``, ``build_delete_changes`` and
        ``build_update_changes`` rows. To backfill a new tokenizer, insert the corpus with only that
        tokenizer. To use this as a ``foreachBatch`` sink, pass the micro-batch ID as ``batch_id``.
        """
        applied_batches = self.batches()
        if not applied_batches.filter(col("batch_id") == str(batch_id)).isEmpty():
            return False
        sums = (F.sum(name).alias(name) for name in MEASURES)
        totals = (
            self.totals()
            .union(_compute_token_deltas(changes, vocabularies))
            .groupBy(*GROUP_KEYS)
            .agg(*sums)
        )
        totals = totals.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        applied_batches = applied_batches.union(
            create_local_dataframe(self._spark, [(str(batch_id),)], _BATCHES_SCHEMA)
        )

        def write_commit(folder: str) -> None:
            totals.write.parquet(f"{folder}/totals")
            applied_batches.coalesce(1).write.parquet(f"{folder}/batches")

        self._workspace.publish(_COMMITS_DIR, write_commit)
        return True

    def _read(self, table_name: str, schema: str) -> DataFrame:
        folder = self._workspace.find(_COMMITS_DIR)
        if folder is None:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(f"{folder}/{table_name}")


def _compute_token_deltas(
    changes: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    vocab_files = {version: (kind, content) for version, kind, content in vocabularies}
    vocab_broadcast = changes.sparkSession.sparkContext.broadcast(vocab_files)
    schema = "source string, lang string, sign long, tokenizer string, n_tokens long, n_bytes long"
    rows = changes.select("source", "lang", "sign", "text")
    counts = map_batches(rows, count_tokens, schema, vocab_broadcast)
    return counts.selectExpr(*GROUP_KEYS, "sign", "sign * n_tokens", "sign * n_bytes")
