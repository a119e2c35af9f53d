"""Detect benchmark items in training documents, including edited or reworded copies."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    size,
    struct,
)

from riskloom.distributed.ordering import add_running_totals
from riskloom.llm.frames import (
    doc_id,
    map_batches,
    store,
    text_hash,
    text_or_empty,
    anti_join_documents,
)
from riskloom.llm.kernels import alignment
from riskloom.llm.kernels.alignment import LeakThresholds

_ALIGNMENT_SCHEMA = "start long, end long, score long, similarity double"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Seed n-gram length (``seed_words``) and thresholds for reporting a leak (``limits``).

    The benchmark is broadcast in blocks of about ``block_bytes`` of text, and the corpus is scanned
    once per block.
    """

    seed_words: int = 3
    limits: LeakThresholds = LeakThresholds()
    block_bytes: int = 8 * 1024 * 1024


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return one row per document passage that matches a benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``text_hash``, ``item_id``, the passage's ``start`` and ``end`` in
    code points, the ``score`` of its word-level Smith-Waterman alignment (match 2, mismatch and gap
    -1), and its ``similarity`` (1 for a verbatim copy). Case, punctuation and whitespace are ignored.

    Every n-gram of an item is a seed, regardless of its document frequency. The passage around a
    seed is aligned with the item within the document's partition, unless it shares too few words
    with the item to reach the leak threshold. Documents are therefore processed independently, and
    their text is never shuffled.

    Null and empty texts, and items shorter than a seed, never match. Benchmark items are
    deduplicated, but duplicate documents each produce their own rows. Ties between alignments in a
    passage are resolved in favour of the first.
    """
    texts = docs.select(doc_id(), text_hash(), text_or_empty())
    blocks = _split_benchmark(
        benchmark.select("item_id", text_or_empty()).distinct(), settings.block_bytes
    )
    return reduce(
        DataFrame.union,
        (_find_leaks_in_block(texts, block, settings) for block in blocks),
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the ``contaminated`` flag, matched item count and most similar leak per ``doc_id``."""
    best_match = F.min(
        struct(-col("similarity"), "item_id", "start", "end", "similarity")
    )
    leaks = find_leaks(docs, benchmark, settings).groupBy("doc_id")
    leaks = store(
        leaks.agg(size(collect_set("item_id")).alias("n"), best_match.alias("closest"))
    )
    doc_ids = docs.select(doc_id()).distinct()
    return doc_ids.join(
        leaks, doc_ids["doc_id"].eqNullSafe(leaks["doc_id"]), "left"
    ).select(
        doc_ids["doc_id"],
        col("closest").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).cast("long").alias("n_items"),
        coalesce("closest.similarity", lit(0.0)).alias("similarity"),
        "closest.item_id",
        "closest.start",
        "closest.end",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the documents that contain no benchmark leaks."""
    return anti_join_documents(docs, find_leaks(docs, benchmark, settings))


def _split_benchmark(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split items into blocks by text size, each exceeding ``block_bytes`` by less than one item."""
    sized_items = items.filter("text != ''").withColumn("size", octet_length("text"))
    if (sized_items.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        return [sized_items]
    with_totals = add_running_totals(
        sized_items, [], struct("item_id", "text"), ["size"]
    )
    with_blocks = store(
        with_totals.selectExpr("*", f"(running_size - size) DIV {block_bytes} AS block")
    )
    block_ids = sorted(
        row.block for row in with_blocks.select("block").distinct().collect()
    )
    return [with_blocks.filter(col("block") == block_id) for block_id in block_ids]


def _find_leaks_in_block(
    texts: DataFrame, block: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast
    item_ids, item_texts = (
        column.combine_chunks() for column in block.select("item_id", "text").toArrow()
    )
    index = alignment.build_item_index(item_texts, settings.seed_words)

    item_id_ddl = f"item_id {block.schema['item_id'].dataType.simpleString()}"
    schema = f"doc_id long, text_hash long, {item_id_ddl}, {_ALIGNMENT_SCHEMA}"
    args = broadcast(index), broadcast(item_ids), settings.limits
    return map_batches(texts, alignment.find_leaks, schema, *args)
