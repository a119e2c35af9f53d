"""Exact substring deduplication using a bucketed suffix array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sha2, struct, unhex, xxhash64

from riskloom.distributed.skew import skew_safe_join
from riskloom.llm.frames import (
    repartition_by_keys,
    doc_id,
    join_lookup_table,
    map_batches,
    store,
    text_or_empty,
)
from riskloom.llm.kernels import suffixes

WINDOW_BYTES = 200
MAX_BUCKET_PIECES = 2000

_ROW_KEYS = ["row_id", "row_check"]
_RUN_COLUMNS = ["bucket", "start", "n_suffixes", "lead"]
_RUN_SCHEMA = (
    "row_id long, row_check int, bucket long, start int, n_suffixes int, lead int"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary, text string"
)
_SPLIT_FACTOR = 4


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Matches may overlap and may be in the same document, but never cross document boundaries. All
    occurrences are removed. Returns one row per input row with ``doc_id``, ``n_bytes``, the removed
    ``spans`` (merged byte ranges, end exclusive), the remaining bytes in ``kept``, and those bytes
    decoded as ``text`` with any partial characters dropped.

    Suffixes are bucketed by an anchor that identical windows must share, so single-suffix buckets
    can be skipped. The rest are shuffled as pieces, one per run of adjacent suffixes. Identical
    pieces are counted to avoid shuffling them again, and buckets with more than
    ``max_bucket_pieces`` distinct pieces are split. Each bucket then goes through a deep-shallow
    suffix sort, where ties identify duplicates. Hashes only assign buckets, so the result is exact.

    Nothing is removed from null, empty or short texts. Duplicate rows count as matches of each
    other. IDs may be null or duplicated.
    """
    if not 8 <= window <= 1 << 20:
        raise ValueError("window must lie between 8 bytes and 1 MiB")
    keyed_docs = docs.select(doc_id(), text_or_empty()).withColumns(
        {
            "row_id": expr("coalesce(doc_id, xxhash64(text))"),
            "row_check": F.hash("text"),
        }
    )
    pieces = _extract_candidate_pieces(keyed_docs.select(*_ROW_KEYS, "text"), window)
    spans = _find_repeated_spans(
        _split_skewed_buckets(pieces, window, max_bucket_pieces), window
    )
    docs_with_spans = keyed_docs.join(
        spans.hint("shuffle_hash"), _ROW_KEYS, "left"
    ).select("doc_id", "spans", "text")
    return map_batches(docs_with_spans, suffixes.cut_out, _RESULT_SCHEMA)


def _extract_candidate_pieces(texts: DataFrame, window: int) -> DataFrame:
    runs = store(map_batches(texts, suffixes.list_anchors, _RUN_SCHEMA, window))
    shared_buckets = store(runs.groupBy("bucket").count().filter("count > 1"))
    candidates = skew_safe_join(
        runs, shared_buckets, ["bucket"], "left_semi", counts=shared_buckets
    ).groupBy(*_ROW_KEYS)
    candidates = store(candidates.agg(collect_set(struct(*_RUN_COLUMNS)).alias("runs")))
    texts_with_runs = texts.join(candidates.hint("shuffle_hash"), _ROW_KEYS)
    return store(
        map_batches(
            texts_with_runs, suffixes.cut_pieces, f"{_RUN_SCHEMA}, piece binary", window
        )
    )


def _split_skewed_buckets(pieces: DataFrame, window: int, max_pieces: int) -> DataFrame:
    """Split skewed buckets using progressively longer anchors, up to the full window length."""
    balanced_parts = []
    width = window - suffixes.anchor_length(window) + 1
    while width > 1:
        distinct_hashes = pieces.select("bucket", xxhash64("piece")).distinct()
        skewed_buckets = (
            distinct_hashes.groupBy("bucket").count().filter(col("count") > max_pieces)
        )
        skewed_buckets = store(skewed_buckets.select("bucket"))
        if skewed_buckets.isEmpty():
            break
        width = max(1, width // _SPLIT_FACTOR)
        balanced_parts.append(
            join_lookup_table(pieces, skewed_buckets, ["bucket"], "left_anti")
        )
        pieces = store(
            _rebucket_by_longer_anchor(
                join_lookup_table(pieces, skewed_buckets, ["bucket"], "left_semi"),
                window,
                width,
            )
        )
    for part in balanced_parts:
        pieces = pieces.unionByName(part)
    return pieces


def _rebucket_by_longer_anchor(pieces: DataFrame, window: int, width: int) -> DataFrame:
    """Split pieces into cells wherever the offset to the anchor crosses a multiple of ``width``.

    The windows in a cell share ``window - width + 1`` bytes, which become their new anchor.
    """
    cells_expr = (
        f"explode(sequence((lead - n_suffixes + 1) DIV {width}, lead DIV {width}))"
    )
    return (
        pieces.withColumn("cell", expr(cells_expr))
        .withColumn("core", expr(f"int(lead - cell * {width})"))
        .withColumn("skipped", expr(f"greatest(core - {width - 1}, 0)"))
        .withColumn("n_taken", expr("least(core + 1, n_suffixes) - skipped"))
        .selectExpr(
            *_ROW_KEYS,
            f"xxhash64(cell, substring(piece, core + 1, {window - width + 1})) AS bucket",
            "start + skipped AS start",
            "n_taken AS n_suffixes",
            "lead - skipped AS lead",
            f"substring(piece, skipped + 1, n_taken + {window - 1}) AS piece",
        )
    )


def _find_repeated_spans(pieces: DataFrame, window: int) -> DataFrame:
    """Return the duplicated ``spans`` for each row that has any. Spans may still overlap."""
    digest = unhex(sha2("piece", 256)).alias("digest")
    piece_counts = pieces.groupBy("bucket", "lead", "n_suffixes", "piece").count()
    buckets = repartition_by_keys(piece_counts, "bucket").select("*", digest)
    schema = "digest binary, count long, first int, last int"
    duplicate_ranges = store(
        map_batches(buckets, suffixes.mark_repeats, schema, window)
    )
    span = expr(f"struct(start + first AS start, start + last + {window} AS end)")
    occurrences = pieces.select(*_ROW_KEYS, "start", digest)
    matches = skew_safe_join(
        occurrences, duplicate_ranges, ["digest"], "inner", counts=duplicate_ranges
    )
    return store(matches.groupBy(*_ROW_KEYS).agg(collect_set(span).alias("spans")))
