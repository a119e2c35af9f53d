"""Test alignment against a reference Smith-Waterman, and leak detection on injected copies."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.decontamination import (
    DecontaminationSettings,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from riskloom.llm.kernels import alignment
from tests.llm.texts import edited, make_text, words
from tests.support import collect_by_key

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def best_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, left in enumerate(item):
        for j, right in enumerate(passage):
            diagonal = scores[i, j] + (2 if left == right else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_alignment_scores_and_spans(item, passage):
    [score], [start], [end] = alignment.smith_waterman(
        np.array([item]), np.array([passage])
    )
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


def leaks_in(texts: list[str], items: list[str]) -> list[tuple]:
    corpus = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    index = alignment.build_item_index(pa.array(items), 3)
    item_ids = pa.array(range(len(items)))
    batches = alignment.find_leaks(
        [corpus], index, item_ids, alignment.LeakThresholds()
    )
    return sorted(
        row
        for batch in batches
        for row in zip(*(c.tolist() for c in batch), strict=True)
    )


def test_common_phrases_alone_are_not_aligned(monkeypatch):
    monkeypatch.setattr(
        alignment, "smith_waterman", lambda *_: pytest.fail("aligned in vain")
    )
    item = "which of the following " + make_text(8, 1)
    assert leaks_in(["which of the following, which of the"] * 50, [item]) == []


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    index = alignment.build_item_index(
        pa.array([" ".join(map(str, s)) for s in (passage, item)]), 3
    )
    passage_words = index["words"][np.newaxis, : len(passage)]
    [bound] = alignment._ItemWordFilter(index).score_bound(np.array([1]), passage_words)
    assert bound >= best_alignment_score(item, passage)


@pytest.mark.parametrize("hits_per_step", [1, 7])
def test_leaks_are_independent_of_hits_per_step(monkeypatch, hits_per_step):
    items = [f"which of the following {make_text(12 + 9 * n, n)}" for n in range(4)]
    texts = [f" {make_text(gap, 9)} ".join(items * 2) for gap in (0, 5, 20, 150)]
    expected = leaks_in(texts, items)
    monkeypatch.setattr(alignment, "_HITS_PER_STEP", hits_per_step)
    assert len(expected) >= 16 and leaks_in(texts, items) == expected


@pytest.mark.parametrize("as_copies", [True, False])
@pytest.mark.parametrize("kind, score", [("excerpt", 30), ("edited", 56)])
def test_detects_leaks_with_high_document_frequency(
    documents, table, kind, score, as_copies
):
    # The benchmark item and its deliberately edited copy are synthetic.
    item_words = words(40, 1)
    edited_words = [
        f"edit{n}" if n % 5 == 2 else word for n, word in enumerate(item_words)
    ]
    leak = " ".join(item_words[5:20] if kind == "excerpt" else edited_words)
    seeds = [0] * 20 if as_copies else range(20)
    texts = [f"{make_text(50, 100 + n)} {leak} {make_text(50, 200 + n)}" for n in seeds]
    texts += [make_text(120, 300 + n) for n in range(40)]
    report_df = contamination_report(
        documents(texts), table(ITEMS_SCHEMA, [(7, " ".join(item_words))])
    )
    rows = collect_by_key(report_df, "doc_id")
    assert [rows[n].contaminated for n in range(60)] == [True] * 20 + [False] * 40
    matches = {
        (texts[n][rows[n].start : rows[n].end], rows[n].similarity) for n in range(20)
    }
    assert matches == {(leak, score / 80)}


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_detects_verbatim_edited_and_partial_copies(documents, table, block_bytes):
    item = make_text(40, 1)
    other_item = make_text(30, 2)
    item_words = words(40, 1)
    copies = [
        item,
        item.upper().replace(" ", ",\n"),
        edited(item, 8, 1),
        " ".join(
            [*item_words[:10], "as", "it", "were", *item_words[10:20], *item_words[24:]]
        ),
        " ".join(item_words[5:20]),
        f"{item} {make_text(200, 3)} {other_item}",
        *[other_item] * 30,
    ]
    clean = [" ".join(item_words[:6]), " ".join(reversed(item_words)), ""]
    texts = [
        f"😀 {make_text(50, 10 + n)} {text} {make_text(50, 90 + n)}"
        for n, text in enumerate(copies + clean)
    ]
    benchmark_df = table(
        ITEMS_SCHEMA, [(7, item), (8, other_item), (9, make_text(25, 4))]
    )
    report_df = contamination_report(
        documents(texts), benchmark_df, DecontaminationSettings(block_bytes=block_bytes)
    )
    rows = collect_by_key(report_df, "doc_id")
    assert [rows[n].contaminated for n in range(len(texts))] == [True] * len(copies) + [
        False
    ] * 3
    assert texts[0][rows[0].start : rows[0].end] == item
    assert [rows[n].similarity for n in (0, 1, 3, 4)] == [1, 1, 65 / 80, 30 / 80]
    assert [(rows[n].n_items, rows[n].item_id) for n in (2, 5, 6)] == [
        (1, 7),
        (2, 7),
        (1, 8),
    ]


def test_edge_case_rows_and_benchmark_items(awkward, table):
    suffix = " ".join(words(120_000, 1)[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "ka"),
        (None, suffix),
        (None, suffix),
        (4, make_text(70, 3)),
        (5, make_text(50, 5)),
    ]
    clean_df = drop_contaminated(awkward, table(ITEMS_SCHEMA, items))
    assert clean_df.columns == awkward.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1, 2, 4, 4, 5, 6]


def test_empty_inputs(documents, table):
    assert (
        find_leaks(documents([make_text(20, 1)]), table(ITEMS_SCHEMA, [])).collect()
        == []
    )
    assert (
        contamination_report(
            documents([]), table(ITEMS_SCHEMA, [(1, make_text(20, 1))])
        ).collect()
        == []
    )
