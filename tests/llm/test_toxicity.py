"""Tests for the toxicity CNN: gradients, held-out accuracy and per-language thresholds."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.kernels import convnet, fitting
from riskloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    classify_toxicity,
    fit_language_thresholds,
)
from riskloom.llm.training_sample import load_parameters, save_parameters
from tests.llm.texts import make_edge_case_rows, edited, make_text, words

LABELS_SCHEMA = "doc_id long, label int"
FAST_NET_SETTINGS = convnet.ConvNetSettings(n_steps=150)

# Made-up words stand in for insults.
INSULTS = ["blarg", "snork", "grumph"]


def make_text_with_phrases(seed: int, *phrases: str) -> str:
    tokens = words(60, seed)
    for phrase in phrases:
        tokens.insert(random.Random(f"{seed}{phrase}").randrange(60), phrase)
    return " ".join(tokens)


def make_labeled_examples(seeds: range) -> tuple[list[str], np.ndarray]:
    labels = np.array([seed % 4 == 0 for seed in seeds], np.int64)
    return [
        make_text_with_phrases(s, *[INSULTS[s % 3]] * y)
        for s, y in zip(seeds, labels, strict=True)
    ], labels


@pytest.fixture(scope="module")
def net():
    texts, labels = make_labeled_examples(range(300))
    return convnet.fit(pa.array(texts), labels, FAST_NET_SETTINGS)


def test_classifies_held_out_texts_and_long_text_with_trailing_insult(net):
    texts, labels = make_labeled_examples(range(300, 500))
    [scores] = convnet.probabilities(
        pa.array([*texts, make_text(50_000, 1) + " SNORK!"]), net
    )
    assert (scores >= 0.5).tolist() == [*labels.astype(bool), True]


def test_batch_scores_match_individual_scores(net):
    texts = ["", "blarg", make_text(9000, 1), "ka", "snork snork"]
    expected = [convnet.probabilities(pa.array([text]), net)[0][0] for text in texts]
    assert convnet.probabilities(pa.array(texts), net)[0] == pytest.approx(
        expected, abs=1e-6
    )


def test_wide_filters_learn_word_order():
    texts = [
        make_text_with_phrases(seed, "lost get" if seed % 2 else "get lost")
        for seed in range(900)
    ]
    labels = 1 - np.arange(900) % 2
    model = convnet.fit(pa.array(texts[:800]), labels[:800], convnet.ConvNetSettings())
    [scores] = convnet.probabilities(pa.array(texts[800:]), model)
    assert ((scores >= 0.5) == labels[800:]).mean() >= 0.95


def test_gradients_match_finite_differences():
    normal = np.random.default_rng(0).normal
    net = {
        "filters": normal(size=(3, 2, 4)),
        "biases": normal(size=4),
        "output": normal(size=4),
        "prior": normal(size=1),
    }
    vectors = normal(size=(15, 2))
    offsets = np.array([0, 5, 12])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        pooled = [
            np.max(
                [
                    np.einsum("wd,wdf->f", vectors[pos : pos + 3], net["filters"])
                    for pos in range(start, end)
                ],
                0,
            )
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        logits = np.maximum(pooled + net["biases"], 0) @ net["output"] + net["prior"]
        return (np.logaddexp(0, logits) - labels * logits).sum()

    grads, positions, position_grads = convnet.compute_gradients(
        net, vectors, offsets, labels
    )
    vector_grads = np.zeros_like(vectors)
    np.add.at(vector_grads, positions, position_grads)
    for values, grad in [
        (vectors, vector_grads),
        *((net[name], grads[name]) for name in net),
    ]:
        base_loss = compute_loss()
        delta = normal(size=values.shape) * 1e-7
        values += delta
        assert compute_loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_sample_keeps_whole_texts_within_byte_limit_and_drops_near_duplicates():
    first, other = make_text(300, 1), make_text(50, 2)
    texts = [first, first, edited(first, 2, 1), make_text(900, 3), "", "", other, other]
    batch = pa.record_batch({"label": [0] * 7 + [1], "text": texts})
    [(_, [serialized])] = fitting.fit_within(
        [batch],
        4000,
        lambda sample, _: {"texts": np.array(sample.cast("string").tolist())},
    )
    assert fitting.deserialize_array(serialized).tolist() == [first, "", other, other]


def test_thresholds_are_tuned_only_for_languages_with_enough_labels(table):
    groups = [
        ("de", 0.305, 1, 40),
        ("de", 0.1, 0, 40),
        (None, 0.705, 0, 40),
        (None, 1.0, 1, 9),
        ("fr", 0.2, 1, 1),
    ]
    rows = [
        (lang, score, label)
        for lang, score, label, count in groups
        for _ in range(count)
    ]
    scores_df = table(
        "doc_id long, lang string, score double, label int",
        [(i, *r) for i, r in enumerate(rows)],
    )
    thresholds_df = fit_language_thresholds(scores_df.drop("label"), scores_df)
    assert dict(thresholds_df.collect()) == {"de": 0.3, None: 0.71, "fr": 0.5}


def test_saved_model_filters_unseen_documents(spark, documents, table, tmp_path):
    texts, labels = make_labeled_examples(range(400))
    labels_df = table(
        LABELS_SCHEMA,
        [*enumerate(labels[:300].tolist()), (301, None), (302, 7), (None, 1)],
    )
    save_parameters(
        spark,
        fit_toxicity(documents(texts), labels_df, settings=FAST_NET_SETTINGS),
        str(tmp_path / "net"),
    )
    filtered_df = drop_toxic(
        documents(texts), labels_df, load_parameters(spark, str(tmp_path / "net"))
    )
    assert (
        sorted(row.doc_id for row in filtered_df.collect())
        == np.flatnonzero(labels == 0).tolist()
    )


def test_edge_case_rows_get_default_score_without_labels(awkward, table):
    rows = classify_toxicity(awkward, table(LABELS_SCHEMA, [])).collect()
    assert [row.score for row in rows] == pytest.approx(
        [1 / 3] * len(make_edge_case_rows())
    )
    assert {(row.threshold, row.rejected) for row in rows} == {(0.5, False)}


def test_drop_toxic_handles_empty_input(documents, table):
    assert drop_toxic(documents([]), table(LABELS_SCHEMA, [(1, 1)])).collect() == []
