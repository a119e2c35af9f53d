"""Test BagMinHash and near-duplicate clustering against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import frames, near_duplicates
from riskloom.llm.kernels.arrays import mix64
from riskloom.llm.kernels.bags import (
    Bags,
    weighted_minhash,
    pairwise_intersections,
    build_shingle_bags,
)
from riskloom.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.texts import edited, make_text, words


def count_shingles(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    )


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    bags, cluster_ids = [count_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        if (
            5 * (bags[left] & bags[right]).total()
            >= 4 * (bags[left] | bags[right]).total()
        ):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return dict(enumerate(cluster_ids))


@pytest.mark.parametrize(
    "left, right",
    [
        ([1, 1, 1, 1], [1, 1, 1, 2]),
        ([3, 7, 100, 1], [5, 6, 37, 1]),
        ([1000], [601]),
        ([3], [4]),
    ],
)
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(left, right):
    shingles = np.tile(mix64(np.arange(1, len(left) + 1, dtype=np.uint64)), 2)
    signatures = weighted_minhash(
        Bags(shingles, np.array(left + right), np.arange(3) * len(left)), 20_000
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = ["one", make_text(900, 1), "la " * 70, ""]
    batched = weighted_minhash(build_shingle_bags(pa.array(texts), 5), 64)
    unbatched = [
        weighted_minhash(build_shingle_bags(pa.array([text]), 5), 64)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_intersections_count_repeated_shingles():
    texts = [
        "a b c d e " * 3,
        "a b c d e " * 900,
        make_text(3000, 1),
        edited(make_text(3000, 1), 9, 1),
        "a",
        "",
    ]
    expected = [
        [(count_shingles(left) & count_shingles(right)).total() for right in texts]
        for left in texts
    ]
    assert (
        pairwise_intersections(build_shingle_bags(pa.array(texts), 5)).tolist()
        == expected
    )


def test_clusters_match_brute_force_for_chains_borderline_copies_and_boilerplate(
    documents, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 2000)
    base_text = make_text(150, 1)
    tokens = words(400, 2)
    boilerplate = make_text(100, 3)
    texts = [
        *(edited(base_text, 1 + seed % 4, seed) for seed in range(40)),
        *(" ".join(tokens[i : i + 100]) for i in range(0, 160, 8)),
        *(f"{boilerplate} {make_text(5 + 2 * seed, 10 + seed)}" for seed in range(20)),
        *[make_text(30, 4)] * 5,
        make_text(30, 4).upper(),
        *(" ".join(words(54, 5)[:length]) for length in (54, 44, 35)),
        *("to and fro we go " * n_repeats for n_repeats in (10, 11, 30)),
    ]
    clusters_df = cluster_near_duplicates(
        documents(texts), NearDuplicateSettings(block_documents=6)
    )
    assert dict(clusters_df.collect()) == brute_force_clusters(texts)


def test_skips_comparisons_for_documents_sharing_only_boilerplate(
    documents, monkeypatch
):
    build_tiles = near_duplicates._tiles_between_classes
    candidate_counts = []
    monkeypatch.setattr(
        near_duplicates,
        build_tiles.__name__,
        lambda df, s: candidate_counts.append(df.count()) or build_tiles(df, s),
    )
    texts = [f"{make_text(100, 0)} {make_text(20, seed)}" for seed in range(1, 60)]
    clusters_df = cluster_near_duplicates(
        documents(texts), NearDuplicateSettings(block_documents=10)
    )
    assert dict(clusters_df.collect()) == brute_force_clusters(
        texts
    ) and candidate_counts == [0]


def test_edge_case_rows(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter([0, 3, 4, 5, 6, None])


def test_empty_input(documents):
    assert cluster_near_duplicates(documents([])).collect() == []
