"""Test deep-shallow suffix sort against ``sorted`` and passage deduplication against brute force."""

from collections import Counter
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.kernels.suffixes import deep_shallow_sort
from riskloom.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import make_edge_case_rows, edited, make_text


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    window_counts = Counter(
        raw[i : i + window]
        for _, raw in encoded_docs
        for i in range(len(raw) - window + 1)
    )
    results = Counter()
    for doc_id, raw in encoded_docs:
        duplicate_mask = np.zeros(len(raw), bool)
        for i in range(len(raw) - window + 1):
            if window_counts[raw[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        results[
            doc_id,
            len(raw),
            tuple(span_bounds),
            np.frombuffer(raw, np.uint8)[~duplicate_mask].tobytes(),
        ] += 1
    return results


def count_result_rows(result_df) -> Counter:
    rows = result_df.collect()
    assert all(row.text == bytes(row.kept).decode(errors="ignore") for row in rows)
    return Counter(
        (r.doc_id, r.n_bytes, sum(map(tuple, r.spans), ()), bytes(r.kept)) for r in rows
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"\0" * 19, b"ab" * 11, b"\xff", b"a", b"b"]), max_size=30
    ),
    st.integers(1, 50),
)
def test_sort_orders_suffixes_and_marks_ties(fragments, depth):
    raw = b"".join(fragments) + b"z" * depth
    starts = np.arange(len(raw) - depth + 1)
    order, tied = deep_shallow_sort(
        np.frombuffer(raw, np.uint8), starts, starts % 2, depth
    )
    keys = [(start % 2, raw[start : start + depth]) for start in order]
    assert sorted(order) == starts.tolist() and keys == sorted(keys)
    assert tied.tolist() == [
        i > 0 for _, group in groupby(keys) for i, _ in enumerate(group)
    ]


def test_copies_overlaps_and_window_length_boundaries(documents):
    base_text = make_text(400, 1)
    ascii_only = make_text(200, 2).encode("ascii", "ignore").decode()
    texts = [
        base_text,
        edited(base_text, 6, 1),
        *(f"{delimiter}{ascii_only[:200]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{ascii_only[300:499]}{delimiter}" for delimiter in "<>"),
        *(ascii_only[600:750], ascii_only[750:900], ascii_only[600:900]),
        *(f"{letter}{make_text(50, 3)}{letter}" for letter in "éè"),
        "a" * 200 + "b" * 201,
        "xyz" * 500,
        f"{make_text(60, 4)} 1 {make_text(9, 5)} 2 {make_text(60, 4)}",
    ]
    assert count_result_rows(
        remove_repeated_passages(documents(texts))
    ) == brute_force_dedup(list(enumerate(texts)), 200)


def test_splitting_skewed_buckets_preserves_result(documents):
    rng = np.random.default_rng(0)
    texts = [
        "".join(
            [
                *rng.choice(["a", "b"], 12),
                "one shared line of 30 letters",
                *rng.choice(["a", "b"], 12),
            ]
        )
        for _ in range(150)
    ]
    result_df = remove_repeated_passages(
        documents(texts), window=40, max_bucket_pieces=3
    )
    assert count_result_rows(result_df) == brute_force_dedup(list(enumerate(texts)), 40)


def test_edge_case_rows(awkward):
    assert count_result_rows(remove_repeated_passages(awkward)) == brute_force_dedup(
        make_edge_case_rows(), 200
    )


def test_empty_input(documents):
    assert remove_repeated_passages(documents([])).collect() == []
