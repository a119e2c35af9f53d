"""A skip-chain conditional random field, with inference by loopy belief propagation.

C. Sutton and A. McCallum, "Collective Segmentation and Labeling of Distant Entities in Information
Extraction", 2004. Chain edges connect adjacent tokens. When the linear chain flags a capitalised
word or long number as a candidate entity, skip edges connect each similar token to the next one in
the same text, so the graph stays linear in size. Per-label arrays have the label as the first axis.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    changes,
    hash_combine,
    expand_runs,
    find_equal_runs,
)
from riskloom.llm.kernels.fitting import Adagrad, iter_minibatches
from riskloom.llm.kernels.text import (
    to_code_point_offsets,
    find_runs,
    fold_case,
    hash_spans,
    is_visible,
    is_wordlike,
    to_utf8_buffer,
)

OUTSIDE_LABEL = 0

_FEATURE_BITS = 18
_UPPER, _LOWER, _DIGIT, _AT, _DOT, _DASH, _COLON, _OTHER = (
    1 << bit for bit in range(8)
)
_LONG_NUMBER_DIGITS = 6
_CONTEXT_RADIUS = 2
_TOLERANCE = 1e-3

# Later sweeps are damped by 0.5, which suppresses oscillation without changing the fixed points.
_UNDAMPED_SWEEPS = 200
# Evidence crosses an edge in a few sweeps, so exceeding this many sweeps per node is an error.
_SWEEPS_PER_NODE = 1000

# Clamp a token to OUTSIDE_LABEL if its unary scores favour that label by this many nats, unless an
# edge links it to a token that could be an entity.
_CONFIDENT_MARGIN = 6.0
_CANDIDATE_THRESHOLD = 0.25


def _build_byte_class_table() -> bytes:
    byte_classes = np.full(256, _OTHER, np.uint8)
    # Non-ASCII letters are classified by their UTF-8 continuation bytes.
    ranges = {
        b"az": _LOWER,
        b"AZ": _UPPER,
        b"09": _DIGIT,
        b"\x80\xbf": _LOWER,
        b"\xc0\xff": 0,
    }
    for (first, last), byte_class in ranges.items():
        byte_classes[first : last + 1] = byte_class
    byte_classes[list(b"@.-:")] = _AT, _DOT, _DASH, _COLON
    return byte_classes.tobytes()


_BYTE_CLASS_TABLE = _build_byte_class_table()


class Tokens(NamedTuple):
    """Whitespace-delimited tokens of concatenated texts, with surrounding punctuation stripped.

    ``word`` is a case-insensitive hash of a token's first alphanumeric run. Tokens with the same
    hash are considered similar, e.g. "Okafor", "OKAFOR" and "Okafor's".
    """

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    word: np.ndarray
    shape: np.ndarray
    edges: np.ndarray
    may_skip: np.ndarray


class SkipChainGraph(NamedTuple):
    """Edge endpoints. The first ``n_chain`` edges are chain edges and the rest are skip edges."""

    left: np.ndarray
    right: np.ndarray
    n_chain: int


def tokenize(data: np.ndarray, bounds: np.ndarray) -> Tokens:
    """Tokenize UTF-8 texts and compute the attributes of each token."""
    folded = fold_case(data)
    run_starts, run_ends = find_runs(is_wordlike(data), bounds)
    run_text_ids = np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.searchsorted(run_starts, bounds))
    )
    is_first_run = changes(run_text_ids)
    is_first_run[1:] |= np.logical_or.reduceat(~is_visible(data), run_starts)[:-1]
    starts = run_starts[is_first_run]
    ends = run_ends[np.roll(is_first_run, -1)]
    text_ids = run_text_ids[is_first_run]

    byte_classes = np.frombuffer(
        bytearray(data).translate(_BYTE_CLASS_TABLE) + b"\0", np.uint8
    )
    byte_classes[np.flatnonzero(folded != data)] = _UPPER
    class_mask = np.bitwise_or.reduceat(
        byte_classes, np.column_stack((starts, ends)).ravel()
    )[::2]
    first_class = byte_classes[starts] | byte_classes[starts + 1] * (
        data[starts] >= 0x80
    )
    length = np.minimum(ends - starts, 24) * (class_mask & (_DIGIT | _AT) == _DIGIT)
    prev_byte = np.where(starts == bounds[text_ids], ord("\n"), data[starts - 1])
    next_byte = np.where(
        ends == bounds[text_ids + 1], ord("\n"), data.take(ends, mode="clip")
    )
    return Tokens(
        starts,
        ends,
        text_ids,
        word=hash_spans(folded, starts, run_ends[is_first_run]),
        shape=((length << 8 | class_mask) << 8 | first_class).view(np.uint64),
        edges=prev_byte.astype(np.uint64) << np.uint64(8) | next_byte,
        may_skip=(first_class == _UPPER)
        | (first_class == _DIGIT)
        & (run_ends[is_first_run] - starts >= _LONG_NUMBER_DIGITS),
    )


def extract_feature_indices(tokens: Tokens, cue_words: np.ndarray) -> list[np.ndarray]:
    """Return each token's weight index per feature template. Only cue words are lexicalised."""
    is_cue = np.bincount(cue_words.astype(np.uint16), minlength=1 << 16).astype(bool)
    is_cue = is_cue[tokens.word.view(np.int64) & 0xFFFF]
    is_cue[is_cue] = np.isin(tokens.word[is_cue], cue_words)
    cue = tokens.word * is_cue
    shape = tokens.shape
    delimiters = tokens.edges
    delimited_shape = shape << np.uint64(16) | delimiters
    padded_text_ids = np.pad(tokens.owners, _CONTEXT_RADIUS, constant_values=-1)

    def get_neighbour(values: np.ndarray, offset: int) -> np.ndarray:
        window = slice(_CONTEXT_RADIUS + offset, _CONTEXT_RADIUS + offset + len(values))
        return np.pad(values, _CONTEXT_RADIUS)[window] * (
            padded_text_ids[window] == tokens.owners
        )

    prev_cue = get_neighbour(cue, -1)
    contexts = (
        np.uint64(0),
        delimiters,
        cue,
        prev_cue,
        prev_cue * GOLDEN_RATIO_64 + get_neighbour(cue, -2),
        get_neighbour(delimited_shape, -1),
        get_neighbour(shape, -1) * GOLDEN_RATIO_64 + get_neighbour(shape, 1),
        get_neighbour(cue, 1),
    )
    shift = np.uint64(64 - _FEATURE_BITS)
    seed = hash_combine(shape, 1)
    factors = hash_combine(np.arange(len(contexts)), 1) | np.uint64(1)
    hashes = (
        (seed + context) * factor
        for context, factor in zip(contexts, factors, strict=True)
    )
    return [(values >> shift).view(np.int64) for values in hashes]


def compute_unary_scores(model: dict, feature_indices: list[np.ndarray]) -> np.ndarray:
    """Compute the unary log-potentials of each token."""
    token_scores = (
        sum(model["weights"].take(indices, axis=0) for indices in feature_indices)
        + model["bias"]
    )
    return np.ascontiguousarray(token_scores.T)


def build_graph(tokens: Tokens, nodes: np.ndarray, skips: np.ndarray) -> SkipChainGraph:
    """Build a graph indexed by position in ``nodes``; ``skips`` masks tokens with skip edges."""
    text_ids = tokens.owners[nodes]
    chain = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(text_ids) == 0))
    skip_nodes = np.flatnonzero(skips[nodes])
    word_keys = hash_combine(tokens.word[nodes[skip_nodes]], text_ids[skip_nodes])
    order = np.argsort(word_keys, kind="stable")
    repeats = np.flatnonzero(~changes(word_keys[order]))
    left = skip_nodes[order[repeats - 1]]
    right = skip_nodes[order[repeats]]
    return SkipChainGraph(
        np.append(chain, left), np.append(chain + 1, right), len(chain)
    )


def propagate_beliefs(
    scores: np.ndarray,
    graph: SkipChainGraph,
    model: dict,
    max_sweeps: int | None = None,
) -> tuple:
    """Run sum-product message passing; each sweep updates the messages from nodes that changed.

    Without ``max_sweeps``, runs to convergence and raises if the messages fail to converge.
    Returns the node marginals and each edge's left and right cavity beliefs (excluding that edge).
    """
    n_nodes = scores.shape[1]
    n_edges = len(graph.left)
    senders = np.append(graph.left, graph.right)
    receivers = np.append(graph.right, graph.left)
    chain = np.exp(model["chain"])
    skip = np.exp(model["skip"])
    edge_offsets = [0, graph.n_chain, n_edges, n_edges + graph.n_chain, 2 * n_edges]
    # Senders and receivers are each unique within one edge type and direction.
    outgoing = np.full((len(edge_offsets) - 1, n_nodes), -1)
    outgoing[expand_runs(np.diff(edge_offsets))[0], senders] = np.arange(2 * n_edges)
    beliefs = scores.copy()
    messages = np.zeros((len(scores), 2 * n_edges), scores.dtype)
    active_nodes = np.arange(n_nodes)

    def compute_cavity_beliefs(edges: np.ndarray) -> np.ndarray:
        reverse_messages = messages.take(edges - n_edges, axis=1, mode="wrap")
        return _softmax(beliefs.take(senders[edges], axis=1) - reverse_messages)

    for sweep in count() if max_sweeps is None else range(max_sweeps):
        changed_nodes = []
        for edges, potentials in zip(
            outgoing[:, active_nodes], (chain.T, skip.T, chain, skip), strict=True
        ):
            edges = np.sort(edges[edges >= 0])
            updated = np.log(potentials @ compute_cavity_beliefs(edges))
            previous = messages.take(edges, axis=1)
            updated -= updated[OUTSIDE_LABEL].copy()
            changed_edges = edges[np.abs(updated - previous).max(axis=0) > _TOLERANCE]
            changed_nodes.append(receivers[changed_edges])
            if sweep >= _UNDAMPED_SWEEPS:
                updated = (updated + previous) / 2
                changed_nodes.append(senders[changed_edges])
            messages[:, edges] = updated
            beliefs[:, receivers[edges]] += updated - previous
        active_nodes = np.sort(np.concatenate(changed_nodes))
        active_nodes = active_nodes[changes(active_nodes)]
        if not len(active_nodes):
            break
        if sweep >= _SWEEPS_PER_NODE * n_nodes:
            raise RuntimeError(
                f"the labels of {len(active_nodes)} tokens do not settle"
            )
    return _softmax(beliefs), *np.split(
        compute_cavity_beliefs(np.arange(2 * n_edges)), 2, axis=1
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -60))
    return weights / weights.sum(axis=0)


def find_entities(texts: pa.Array, model: dict) -> tuple:
    """Return the text index, label, start and end (in code points) of each entity span.

    A span is a run of consecutive tokens with the same entity label.
    """
    data, bounds = to_utf8_buffer(texts)
    tokens = tokenize(data, bounds)
    scores = compute_unary_scores(
        model, extract_feature_indices(tokens, model["cue_words"])
    )
    is_candidate = _find_candidate_tokens(tokens, scores, model)
    skips = _find_similar_tokens(tokens, is_candidate)
    nodes, marginals = _infer_marginals(
        tokens, scores, model, is_candidate | skips, skips
    )
    labels = marginals.argmax(axis=0)

    nodes = nodes[labels != OUTSIDE_LABEL]
    labels = labels[labels != OUTSIDE_LABEL]
    run_starts, run_lengths = find_equal_runs(
        labels, nodes - np.arange(len(nodes)), tokens.owners[nodes]
    )
    first_tokens = nodes[run_starts]
    last_tokens = nodes[run_starts + run_lengths - 1]
    starts = tokens.starts[first_tokens] - np.isin(
        tokens.edges[first_tokens] >> np.uint64(8), list(b"+(")
    )
    text_ids = tokens.owners[first_tokens]
    return (
        text_ids,
        labels[run_starts],
        *to_code_point_offsets(
            data, bounds[text_ids], starts, tokens.ends[last_tokens]
        ),
    )


def _find_candidate_tokens(
    tokens: Tokens, scores: np.ndarray, model: dict
) -> np.ndarray:
    """Return a mask of candidate entity tokens, inferred from chain edges only."""
    is_uncertain = (
        scores[OUTSIDE_LABEL] - scores[OUTSIDE_LABEL + 1 :].max(axis=0)
        < _CONFIDENT_MARGIN
    )
    is_candidate = np.zeros_like(is_uncertain)
    nodes, marginals = _infer_marginals(
        tokens, scores, model, is_uncertain, skips=is_candidate
    )
    is_candidate[nodes] = 1 - marginals[OUTSIDE_LABEL] > _CANDIDATE_THRESHOLD
    return is_candidate


def _find_similar_tokens(tokens: Tokens, is_candidate: np.ndarray) -> np.ndarray:
    eligible = np.flatnonzero(tokens.may_skip)
    is_similar = np.zeros_like(is_candidate)
    word_keys = hash_combine(tokens.word[eligible], tokens.owners[eligible])
    is_similar[eligible] = np.isin(word_keys, word_keys[is_candidate[eligible]])
    return is_similar


def _infer_marginals(
    tokens: Tokens,
    scores: np.ndarray,
    model: dict,
    is_active: np.ndarray,
    skips: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active tokens and their neighbours, along with their marginals.

    All other tokens are clamped to ``OUTSIDE_LABEL``.
    """
    is_text_start = np.append(changes(tokens.owners), True)
    nodes = np.flatnonzero(is_active)
    prev_nodes = nodes - ~is_text_start[nodes]
    next_nodes = nodes + ~is_text_start[nodes + 1]
    nodes = np.unique(np.concatenate((prev_nodes, nodes, next_nodes)))
    graph = build_graph(tokens, nodes, skips)
    follows_clamped = ~is_text_start[nodes]
    precedes_clamped = ~is_text_start[nodes + 1]
    follows_clamped[graph.right[: graph.n_chain]] = False
    precedes_clamped[graph.left[: graph.n_chain]] = False
    scores = scores.take(nodes, axis=1)
    scores += np.outer(model["chain"][OUTSIDE_LABEL], follows_clamped)
    scores += np.outer(model["chain"][:, OUTSIDE_LABEL], precedes_clamped)
    return nodes, propagate_beliefs(scores, graph, model)[0]


def fit(
    texts: list[str],
    entities: list[list[tuple[int, int, int]]],
    n_labels: int,
    cue_words: np.ndarray,
    n_steps: int,
    seed: int,
) -> dict:
    """Fit the CRF to (label, start, end) spans by maximum likelihood, using loopy BP marginals."""
    model = {
        "weights": np.zeros((1 << _FEATURE_BITS, n_labels), np.float32),
        "bias": np.zeros(n_labels, np.float32),
        "chain": np.zeros((n_labels, n_labels), np.float32),
        "skip": np.zeros((n_labels, n_labels), np.float32),
    }
    # Token shapes not seen in training default to OUTSIDE_LABEL.
    model["bias"][OUTSIDE_LABEL] = _CONFIDENT_MARGIN
    optimisers = {
        name: Adagrad(values, rate=0.5, damping=1.0) for name, values in model.items()
    }
    for batch in iter_minibatches(len(texts), 16, n_steps, seed):
        data, bounds = to_utf8_buffer(
            pa.array([texts[row] for row in batch], pa.string())
        )
        tokens = tokenize(data, bounds)
        labels = _entities_to_labels(
            data, bounds, tokens, [entities[row] for row in batch]
        )
        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
        feature_indices = extract_feature_indices(tokens, cue_words)
        scores = compute_unary_scores(model, feature_indices)
        skips = _find_similar_tokens(
            tokens,
            _find_candidate_tokens(tokens, scores, model) | (labels != OUTSIDE_LABEL),
        )
        graph = build_graph(tokens, np.arange(len(labels)), skips)
        marginals, left_beliefs, right_beliefs = propagate_beliefs(
            scores, graph, model, max_sweeps=8
        )

        errors = (marginals - one_hot).T
        error_tokens = np.flatnonzero(np.abs(errors).max(axis=1) > _TOLERANCE)
        update_indices = np.concatenate(
            [indices[error_tokens] for indices in feature_indices]
        )
        optimisers["weights"].scattered_step(
            np.tile(errors[error_tokens], (len(feature_indices), 1)), update_indices
        )
        optimisers["bias"].step(errors.sum(axis=0))
        for name, edges in (
            ("chain", slice(graph.n_chain)),
            ("skip", slice(graph.n_chain, None)),
        ):
            potentials = np.exp(model[name])
            left = left_beliefs[:, edges]
            right = right_beliefs[:, edges]
            expected = potentials * (
                left / (left * (potentials @ right)).sum(axis=0) @ right.T
            )
            gradient = (
                expected
                - one_hot[:, graph.left[edges]] @ one_hot[:, graph.right[edges]].T
            )
            optimisers[name].step(gradient + gradient.T if name == "skip" else gradient)
    return model | {"cue_words": cue_words}


def _entities_to_labels(
    data: np.ndarray, bounds: np.ndarray, tokens: Tokens, entities: list
) -> np.ndarray:
    labels = np.full(len(tokens.starts), OUTSIDE_LABEL)
    starts, ends = to_code_point_offsets(
        data, bounds[tokens.owners], tokens.starts, tokens.ends
    )
    for text_id, spans in enumerate(entities):
        for label, start, end in spans:
            labels[(tokens.owners == text_id) & (starts < end) & (ends > start)] = label
    return labels
