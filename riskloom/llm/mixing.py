"""Mix data sources to target weights, interleaved so the weights hold throughout the order."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from riskloom.distributed.actions import collect_bounded, create_local_dataframe
from riskloom.distributed.ordering import add_running_totals
from riskloom.llm.frames import (
    join_to_documents,
    doc_id,
    join_lookup_table,
    map_batches,
    map_texts,
    store,
    text_or_empty,
)
from riskloom.llm.kernels import schedule
from riskloom.llm.kernels.arrays import lengths_to_offsets

MAX_SOURCES = 1_000_000

Source = str | None
WeightFunction = Callable[[Sequence[Source]], Sequence[float]]

_DOCUMENT_KEYS = ["doc_id", "variant"]
_SEGMENT_COLUMNS = ["slot", "position", "epoch", "first_word", "n_words"]
_REPORT_COLUMNS = ["doc_id", "size", "source_size", "target", "taken", "source"]


def repeating_weights(*pattern: float) -> WeightFunction:
    """Weight sources by cycling through ``pattern``, in code-point order with null last."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


def named_weights(
    weights: Mapping[Source, float], default: float = 0.0
) -> WeightFunction:
    """Weight sources by name, using ``default`` for unlisted ones."""
    return lambda sources: [weights.get(source, default) for source in sources]


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    The mixture targets ``budget`` times the corpus word count, and uses each word at most
    ``max_epochs`` times.
    """

    weights: WeightFunction = repeating_weights(3, 1, 2)
    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0


class DataMixture(NamedTuple):
    """A training order and its per-document statistics.

    ``segments`` maps each ``slot`` in the order to one block from one ``source``. Each row places
    ``n_words`` words of a document, starting at ``first_word``, at word offset ``position`` in the
    block. ``documents`` contains each document's ``size``, its source's ``source_size`` and
    ``target``, and the number of words sampled from it (``taken``).
    """

    segments: DataFrame
    documents: DataFrame


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataMixture:
    """Pack the words of ``docs`` into fixed-size blocks and interleave them by source weight.

    Each source's documents are reshuffled every epoch, concatenated and split into blocks. Van der
    Corput points, mapped through the cumulative shares, select the source for each slot, and a
    source's n-th slot gets its n-th block. The last block is truncated so that the source meets
    its target to the nearest word. The result is deterministic for a given seed, regardless of
    partitioning or row order.

    A null source is treated as a separate source and sorts last. Null and empty texts have no
    words and are never sampled. Rows are deduplicated on id, source and text, and rows with a null
    id are dropped. Raises an error if there are more than ``MAX_SOURCES`` sources.
    """
    keys = [*_DOCUMENT_KEYS, "source"]
    sizes = store(
        map_texts(
            _add_variant_id(docs), keys, schedule.count_words, "size long"
        ).distinct()
    )
    source_plan, n_blocks = _plan_sources(sizes, settings)
    sizes = join_lookup_table(
        sizes.withColumn("name", array("source")), source_plan, ["name"]
    ).drop("name")

    block_offsets = lengths_to_offsets(n_blocks)
    n_bits = max(int(block_offsets[-1]) - 1, 0).bit_length()
    points = docs.sparkSession.range(1 << n_bits)
    schema = "slot long, source_no int, block long"
    slots = map_batches(points, schedule.assign_slots, schema, block_offsets, n_bits)
    segments = _build_shuffled_blocks(sizes, settings).join(
        slots, ["source_no", "block"]
    )
    segments = store(segments.select(*_DOCUMENT_KEYS, "source", *_SEGMENT_COLUMNS))

    sampled_counts = segments.groupBy(*_DOCUMENT_KEYS).agg(
        F.sum("n_words").alias("taken")
    )
    documents = sizes.join(sampled_counts, _DOCUMENT_KEYS, "left").fillna(0, ["taken"])
    return DataMixture(segments, documents.select(*_REPORT_COLUMNS))


def attach_segment_texts(docs: DataFrame, mixture: DataMixture) -> DataFrame:
    """Return the mixture's segments with their ``text``. Sort by slot and position to read them."""
    segments = collect_list(struct(*_SEGMENT_COLUMNS)).alias("segments")
    segments_by_doc = mixture.segments.groupBy(*_DOCUMENT_KEYS).agg(segments)
    joined = join_to_documents(
        _add_variant_id(docs), store(segments_by_doc), _DOCUMENT_KEYS
    ).drop("variant")
    schema = ", ".join(
        ["doc_id long, source string", *(f"{name} long" for name in _SEGMENT_COLUMNS)]
    )
    texts = map_batches(joined, schedule.cut_segments, f"{schema}, text string")
    has_duplicate_ids = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return texts.distinct() if has_duplicate_ids else texts


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    if any(weight < 0 for weight in weights):
        raise ValueError("source weights must not be negative")
    exact_weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(exact_weights)
    remaining_weight = sum(exact_weights)
    nonzero_indices = (index for index, weight in enumerate(exact_weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / exact_weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), total * exact_weights[index] / remaining_weight
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return shares


def _add_variant_id(docs: DataFrame) -> DataFrame:
    """Add a ``variant`` hash to distinguish different rows with the same id."""
    normalised = docs.select(
        doc_id(), col("source").cast("string").alias("source"), text_or_empty()
    )
    variant = xxhash64("source", isnull("source"), "text")
    return normalised.filter("doc_id IS NOT NULL").withColumn("variant", variant)


def _plan_sources(
    sizes: DataFrame, settings: MixSettings
) -> tuple[DataFrame, list[int]]:
    """Return a lookup table of per-source targets and the number of blocks for each source."""
    totals = sizes.groupBy("source").agg(F.sum("size"))
    rows = collect_bounded(totals, MAX_SOURCES, "sources")
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in rows]
    word_counts = [row[1] for row in rows]
    caps = [settings.max_epochs * size for size in word_counts]
    targets = allocate_capped_shares(
        Fraction(settings.budget) * sum(word_counts), settings.weights(names), caps
    )
    # Wrap the name in an array for a null-safe join key: nulls inside arrays compare equal.
    plan = [
        ([name], source_no, size, float(target), round(target))
        for source_no, (name, size, target) in enumerate(
            zip(names, word_counts, targets, strict=True)
        )
    ]
    schema = (
        "name array<string>, source_no int, source_size long, target double, quota long"
    )
    n_blocks = [-(-round(target) // settings.block_words) for target in targets]
    return create_local_dataframe(sizes.sparkSession, plan, schema), n_blocks


def _build_shuffled_blocks(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Shuffle and pack each source's documents into blocks, returning one row per segment."""
    doc_epochs = (
        sizes.filter("size > 0 AND quota > 0")
        .withColumn("epoch", expr("explode(sequence(0L, (quota - 1) DIV source_size))"))
        .withColumn("draw", xxhash64(lit(settings.seed), "epoch", "doc_id"))
        .drop("source_size", "target")
    )
    running_totals = add_running_totals(
        doc_epochs, ["source_no"], struct("epoch", "draw", *_DOCUMENT_KEYS), ["size"]
    )
    block_size = settings.block_words
    block_expr = (
        f"explode(sequence(opens DIV {block_size}, (closes - 1) DIV {block_size}))"
    )
    return (
        running_totals.withColumn("opens", expr("running_size - size"))
        .withColumn("closes", least("running_size", "quota"))
        .filter("opens < closes")
        .withColumn("block", expr(block_expr))
        .withColumn("position", expr(f"greatest(opens - block * {block_size}, 0)"))
        .withColumn("first_word", expr(f"greatest(block * {block_size} - opens, 0)"))
        .withColumn(
            "n_words",
            expr(f"least(closes - block * {block_size}, {block_size}) - position"),
        )
    )
