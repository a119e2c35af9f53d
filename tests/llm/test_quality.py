"""Tests for the ordinal regression quality model: gradients and held-out accuracy."""

import numpy as np
import pytest

from riskloom.llm.kernels import ordinal
from riskloom.llm.kernels.arrays import sigmoid
from riskloom.llm.quality import fit_quality_model, grade_quality
from tests.llm.texts import make_edge_case_rows, words
from tests.support import collect_by_key

RATINGS_SCHEMA = "doc_id long, label int"


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic text of grade ``seed % 4``; lower grades have more corrupted words."""
    n_corrupted = (60, 25, 6, 0)[seed % 4]
    return " ".join(
        f"{word}$$" if i < n_corrupted else word
        for i, word in enumerate(words(60, seed))
    )


def test_gradients_match_finite_differences():
    sample_normal = np.random.default_rng(0).normal
    latent = sample_normal(size=12)
    grades = np.arange(12) % 4
    raw_thresholds = sample_normal(size=3)

    def compute_loss() -> float:
        cutpoints = np.array(
            [-np.inf, *ordinal.decode_thresholds(raw_thresholds), np.inf]
        )
        return -np.log(
            sigmoid(cutpoints[grades + 1] - latent)
            - sigmoid(cutpoints[grades] - latent)
        ).sum()

    for values, gradient in zip(
        (latent, raw_thresholds),
        ordinal.compute_gradients(latent, grades, raw_thresholds),
        strict=True,
    ):
        base_loss = compute_loss()
        delta = sample_normal(size=len(values)) * 1e-7
        values += delta
        assert compute_loss() - base_loss == pytest.approx(gradient @ delta, rel=1e-3)


def test_held_out_grades_and_selection(documents, table):
    docs_df = documents([make_corrupted_text(seed) for seed in range(800)])
    model = fit_quality_model(
        docs_df,
        table(RATINGS_SCHEMA, [(doc_id, doc_id % 4) for doc_id in range(600)]),
        n_grades=4,
    )
    assert (np.diff(model["thresholds"]) > 0).all()
    rows = collect_by_key(
        grade_quality(docs_df.filter("doc_id >= 600"), model, min_grade=2), "doc_id"
    )
    assert (
        np.mean([abs(row.expected_grade - doc_id % 4) for doc_id, row in rows.items()])
        < 0.25
    )
    assert (
        np.mean([row.keep == (doc_id % 4 >= 2) for doc_id, row in rows.items()]) >= 0.98
    )
    for row in rows.values():
        assert (
            row.tails == sorted(row.tails, reverse=True)
            and row.tail_probability == row.tails[1]
        )
        assert row.expected_grade == pytest.approx(sum(row.tails))


def test_edge_case_rows_and_ratings(awkward, table):
    ratings_df = table(
        RATINGS_SCHEMA, [(0, 0), (1, 0), (4, 2), (4, 1), (5, None), (6, 9), (None, 1)]
    )
    rows = grade_quality(
        awkward, fit_quality_model(awkward, ratings_df, n_grades=3)
    ).collect()
    grades = {row.doc_id: row.expected_grade for row in rows}
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= grade <= 2 for grade in grades.values()
    )
    assert grades[0] == grades[1] < 0.5 and grades[4] > 1.5


def test_grades_are_equally_likely_without_ratings(documents, table):
    model = fit_quality_model(documents([]), table(RATINGS_SCHEMA, []), n_grades=2)
    assert grade_quality(documents([]), model).collect() == []
    [row] = grade_quality(documents(["any text"]), model).collect()
    assert (row.tail_probability, row.keep) == (0.5, True)
    with pytest.raises(ValueError, match="min_grade"):
        grade_quality(documents([]), model, min_grade=2)
