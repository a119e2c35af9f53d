"""Test the shared word, interval and graph helpers against pure Python references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import components, frames
from riskloom.llm.components import connected_components
from riskloom.llm.kernels.arrays import iter_groups, merge_intervals
from riskloom.llm.kernels.text import hash_words, is_visible

TEXTS = st.lists(st.text("aAbÉéЯя \n\t\x0b\x00,😀", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal_ignoring_case(texts):
    hashed = hash_words(pa.array(["skipped", *texts])[1:], is_visible)
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text.lower()) for text in texts]
    assert hashed.counts.tolist() == [len(words) for words in expected]
    pairs = set(zip(hashed.hashes.tolist(), sum(expected, []), strict=True))
    assert len(pairs) == len({h for h, _ in pairs}) == len({word for _, word in pairs})


def test_typographic_punctuation_is_a_word_boundary():
    ascii_hashes, unicode_hashes = np.split(
        hash_words(pa.array(['"so" - it\'s', "«So» — it’s"])).hashes, 2
    )
    assert ascii_hashes.tolist() == unicode_hashes.tolist()


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_intervals(starts, starts + lengths)
    covered = {
        point for start, length in intervals for point in range(start, start + length)
    }
    assert [
        p for a, b in zip(merged_starts, merged_ends, strict=True) for p in range(a, b)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3])
    ]
    assert [group["key"].to_pylist() for group in iter_groups(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_connected_components_on_graph_exceeding_task_limit(table):
    path = random.Random(0).sample(range(100, 160), 60)
    edges = [*zip(path, path[1:], strict=False), *((7, leaf) for leaf in range(1, 30))]
    components_df = connected_components(
        table("a long, b long", edges).coalesce(2), edges_per_task=12
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(2, 30), 1
    ) | dict.fromkeys(range(101, 160), 100)


@pytest.mark.parametrize("bridges, remainder", [([], []), ([(49, 99)], [(50, 0)])])
def test_single_task_merge_receives_only_cross_tree_edges(
    table, monkeypatch, bridges, remainder
):
    captured_edges = []

    def spy_map_batches(edges_df, *args):
        captured_edges.extend(map(tuple, edges_df.collect()))
        return frames.map_batches(edges_df, *args)

    monkeypatch.setattr(components, "map_batches", spy_map_batches)
    star_edges = [(root + leaf, root) for root in (0, 50) for leaf in range(1, 50)]
    components_df = connected_components(
        table("a long, b long", star_edges + bridges).coalesce(2)
    )
    assert dict(components_df.collect()) == (
        dict.fromkeys(range(1, 100), 0) if bridges else dict(star_edges)
    )
    assert captured_edges == remainder


def test_broadcast_threshold_uses_measured_size(table, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1000)
    schema = "id long, notes array<struct<text: string>>"
    assert frames.is_broadcastable(
        table(schema, [(1, [{"text": "x" * 100}]), (2, None)])
    )
    assert not frames.is_broadcastable(table(schema, [(1, [{"text": "x" * 600}] * 2)]))


def test_store_writes_to_checkpoint_dir_and_restores_conf(spark):
    original_conf = dict(spark.conf.getAll)
    [path] = frames.store(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path
    assert dict(spark.conf.getAll) == original_conf
