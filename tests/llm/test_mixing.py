"""Tests for source mixing: targets, schedule balance and the document-to-block round trip."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.kernels.schedule import assign_slots
from riskloom.llm.mixing import (
    MixSettings,
    allocate_capped_shares,
    mix_sources,
    attach_segment_texts,
    named_weights,
)
from tests.llm.texts import make_text


def test_excess_over_cap_is_redistributed():
    assert allocate_capped_shares(Fraction(150), [3, 1, 2], [20, 200, 60]) == [
        20,
        70,
        60,
    ]
    assert allocate_capped_shares(Fraction(150), [1, 0], [20, 200]) == [20, 0]
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_shares(Fraction(1), [-1], [1])


def test_every_schedule_prefix_preserves_source_proportions():
    quotas = np.array([1500, 0, 1, 499, 1000])
    batch = pa.record_batch({"id": np.arange(4096)})
    [(slots, sources, ranks)] = assign_slots([batch], np.append(0, quotas.cumsum()), 12)
    assert slots.tolist() == list(range(3000))
    for source, quota in enumerate(quotas):
        assert ranks[sources == source].tolist() == list(range(quota))
        assert (
            np.abs(np.cumsum(sources == source) - (slots + 1) * quota / 3000).max() < 5
        )


def test_blocks_are_fully_packed_and_texts_round_trip(documents, as_if_large):
    texts = [make_text(1 + seed * 7 % 90, seed) for seed in range(120)]
    docs_df = documents(texts, ["hot", "hot", "hot", "a", "Z", None])
    mix = mix_sources(docs_df, MixSettings(block_words=50))
    slots = defaultdict(list)
    epoch_words = defaultdict(list)
    for row in attach_segment_texts(docs_df, mix).orderBy("slot", "position").collect():
        assert row.position == len(slots[row.slot])
        slots[row.slot] += [row.source] * row.n_words
        epoch_words[row.doc_id, row.epoch] += row.text.split()
    assert list(slots) == list(range(len(slots))) and all(
        len(set(s)) == 1 for s in slots.values()
    )
    assert sum(len(block) != 50 for block in slots.values()) <= 4
    assert all(
        words == texts[doc_id].split()[: len(words)]
        for (doc_id, _), words in epoch_words.items()
    )

    rows = mix.documents.collect()
    word_counts = Counter(sum(slots.values(), []))
    targets = {row.source: row.target for row in rows}
    assert word_counts == {source: round(target) for source, target in targets.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * len(" ".join(texts).split()))
    assert all(
        r.taken
        == len(epoch_words[r.doc_id, 0] + epoch_words[r.doc_id, 1])
        <= 2 * r.size
        for r in rows
    )
    repartitioned_mix = mix_sources(docs_df.repartition(3), MixSettings(block_words=50))
    assert Counter(repartitioned_mix.segments.collect()) == Counter(
        mix.segments.collect()
    )


def test_weights_are_assigned_by_code_point_order_or_source_name(documents):
    docs_df = documents(
        [make_text(90, seed) for seed in range(4)], ["a", None, "é", "Z"]
    )
    targets_df = mix_sources(docs_df, MixSettings(budget=1)).documents.select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == {"Z": 120, "a": 40, "é": 80, None: 120}
    named_mix_df = mix_sources(
        docs_df, MixSettings(named_weights({"a": 1}), budget=0.1)
    ).documents
    assert dict(named_mix_df.select("source", "taken").collect()) == {
        "Z": 0,
        "a": 36,
        "é": 0,
        None: 0,
    }


def test_edge_case_rows(awkward):
    mix = mix_sources(awkward)
    rows = mix.documents.collect()
    expected_sizes = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 120_000),
        (4, 80),
        (5, 60),
        (5, 70),
        (6, 47),
    ]
    assert sorted((row.doc_id, row.size) for row in rows) == expected_sizes
    n_words = sum(
        len(row.text.split()) for row in attach_segment_texts(awkward, mix).collect()
    )
    assert (
        n_words == sum(row.taken for row in rows) == pytest.approx(1.5 * 120_257, abs=1)
    )


def test_empty_input(documents):
    mix = mix_sources(documents([]))
    assert mix.documents.collect() == mix.segments.collect() == []
