"""Tests for PII patterns, belief propagation and redaction. All names and numbers are synthetic."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.kernels import pii_spans, skip_chain
from riskloom.llm.kernels.pii_patterns import PATTERNS, find_pattern_spans
from riskloom.llm.personal_data import default_tagger, detect_pii, redact_pii
from riskloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.texts import make_text


def detect_entities(text: str, tagger: dict | None = None) -> list[tuple[str, str]]:
    [[spans]] = pii_spans.spans_of(pa.array([text]), tagger or default_tagger())
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.c_d@e.f or x@y", [("email", "a@b.c"), ("email", "_d@e.f")]),
        (
            "10.0.0.255 1.2.3.256 999.1.2.3.4 0001.2.3.4",
            [("ip", "10.0.0.255"), ("ip", "0001.2.3.4")],
        ),
        ("4111 1111-1111 1111, 4111111111111112", [("card", "4111 1111-1111 1111")]),
        ("4111111111111111 0000", []),
        (
            "+1 (212) 555-0147. +1234567, +1234567890123457",
            [("phone", "+1 (212) 555-0147")],
        ),
    ],
)
def test_invalid_matches_are_dropped_without_retry(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_pattern_spans(text)
    ] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["a", "@", ".", "1", "0.0.", "00000000", "+", " ", "-", "é", "b.c"]
        )
    )
)
def test_run_skipping_matches_plain_regex_scan(fragments):
    text = "".join(fragments)
    expected = [
        (p.kind, *m.span())
        for p in PATTERNS
        for m in re.finditer(p.form, text)
        if p.check(m[0])
    ]
    assert find_pattern_spans(text) == expected


def test_long_runs_take_linear_time():
    assert find_pattern_spans("a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1") == []


@pytest.mark.parametrize(
    "left, right, tolerance",
    [([0, 1, 3, 2], [1, 2, 4, 4], 1e-3), ([0, 1, 2, 0], [1, 2, 3, 3], 0.02)],
)
def test_marginals_match_exact_enumeration(left, right, tolerance):
    sample_normal = np.random.default_rng(0).normal
    scores = sample_normal(size=(3, 5))
    model = {"chain": sample_normal(size=(3, 3)), "skip": 2 * np.eye(3)}
    edge_weights = [model["chain"]] * 3 + [model["skip"]]
    expected = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        pairwise_score = sum(
            w[labels[a], labels[b]]
            for w, a, b in zip(edge_weights, left, right, strict=True)
        )
        expected[labels, range(5)] += np.exp(
            scores[labels, range(5)].sum() + pairwise_score
        )
    marginals, *_ = skip_chain.propagate_beliefs(
        scores, skip_chain.SkipChainGraph(np.array(left), np.array(right), 3), model
    )
    assert marginals == pytest.approx(expected / expected.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_name_label_to_distant_mentions():
    filler = make_text(3000, 1)
    text = f"we met Dr. Amara Okafor in Lisbon {filler}. Okafor left Lisbon and OKAFOR's bag"
    assert detect_entities(text) == [
        ("name", "Amara Okafor"),
        ("name", "Okafor"),
        ("name", "OKAFOR's"),
    ]
    chain_only = default_tagger() | {"skip": np.zeros_like(default_tagger()["skip"])}
    assert not {("name", "Okafor"), ("name", "OKAFOR's")} & set(
        detect_entities(text, chain_only)
    )
    assert detect_entities(text.replace("Dr. ", "")) == []


def test_single_cue_propagates_to_all_repeated_mentions():
    names = " ".join(["Okafor"] * 1000)
    assert detect_entities(f"Dr. {names} ") == [("name", names)]


def test_evidence_propagates_across_long_skip_chain():
    scores = np.zeros((2, 1000))
    nodes = np.arange(1000)
    scores[1, 0] = 10
    model = {"chain": np.zeros((2, 2)), "skip": 20 * np.eye(2)}
    marginals, *_ = skip_chain.propagate_beliefs(
        scores, skip_chain.SkipChainGraph(nodes[:-1], nodes[1:], 0), model
    )
    assert marginals[1].min() > 0.999


def make_loopy_graph(seed: int) -> tuple:
    sample_normal = np.random.default_rng(seed).normal
    nodes = np.arange(8)
    graph = skip_chain.SkipChainGraph(
        np.append(nodes[:-1], nodes[:-3]), np.append(nodes[1:], nodes[3:]), 7
    )
    return (
        sample_normal(size=(3, 8)),
        graph,
        {
            "chain": 3 * sample_normal(size=(3, 3)),
            "skip": 3 * sample_normal(size=(3, 3)),
        },
    )


def test_oscillating_messages_converge():
    scores, graph, model = make_loopy_graph(1)
    marginals, left_beliefs, right_beliefs = skip_chain.propagate_beliefs(
        scores, graph, model
    )
    edge_marginals = (left_beliefs * (np.exp(model["chain"]) @ right_beliefs))[
        :, : graph.n_chain
    ]
    assert edge_marginals / edge_marginals.sum(axis=0) == pytest.approx(
        marginals[:, :-1], abs=0.01
    )


def test_raises_when_messages_do_not_converge():
    with pytest.raises(RuntimeError, match="do not settle"):
        skip_chain.propagate_beliefs(*make_loopy_graph(17))


def test_labels_do_not_propagate_across_documents():
    [spans] = pii_spans.spans_of(
        pa.array(["ask Mrs Okafor or Mr", "Okafor is a town"]), default_tagger()
    )
    assert spans == [[("name", 8, 14)], []]


def test_precision_and_recall_on_held_out_examples():
    examples = generate_synthetic_examples(200, seed=99)
    text_indices, labels, starts, ends = skip_chain.find_entities(
        pa.array([e.text for e in examples]), default_tagger()
    )
    kinds = [pii_spans.KINDS[label - 1] for label in labels]
    predicted = {
        (i, kind, pos)
        for i, kind, start, end in zip(text_indices, kinds, starts, ends, strict=True)
        for pos in range(start, end)
    }
    expected = {
        (i, kind, pos)
        for i, e in enumerate(examples)
        for kind, start, end in e.spans
        for pos in range(start, end)
    }
    predicted, expected = (
        {
            (i, kind, pos)
            for i, kind, pos in char_labels
            if examples[i].text[pos].isalnum()
        }
        for char_labels in (predicted, expected)
    )
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_spans_and_redaction(documents):
    text = "😀 write to jo@mail.example or call 5550123456 in 2021, version 2.0; I said 5550123456"
    docs_df = documents([text, f"{make_text(100_000, 1)} 4111111111111112"])
    short_doc_spans, long_doc_spans = (
        row.spans for row in detect_pii(docs_df).orderBy("doc_id").collect()
    )
    assert [tuple(span) for span in short_doc_spans] == [
        ("email", 11, 26),
        ("phone_like", 35, 45),
        ("phone_like", 75, 85),
    ]
    assert [span.kind for span in long_doc_spans] == ["card_like"]
    row = redact_pii(docs_df).filter("doc_id = 0").first()
    assert (
        row.text
        == "😀 write to [EMAIL] or call [PHONE] in 2021, version 2.0; I said [PHONE]"
    )
    assert row.n_chars == len(row.text)


def test_edge_case_rows_are_unchanged(awkward):
    redacted_df = redact_pii(awkward)
    assert (
        redacted_df.dtypes == awkward.dtypes
        and redacted_df.collect() == awkward.collect()
    )


def test_empty_input_and_empty_texts(documents):
    assert detect_pii(documents([])).collect() == []
    assert [row.spans for row in detect_pii(documents([None, ""])).collect()] == [
        [],
        [],
    ]
