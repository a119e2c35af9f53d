"""PII detection and redaction using both regex patterns and the sequence tagger."""

from bisect import bisect_right

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import merge_intervals
from riskloom.llm.kernels.pii_patterns import PATTERNS, find_pattern_spans
from riskloom.llm.kernels.skip_chain import find_entities
from riskloom.llm.kernels.text import to_python_strings

# The tagger's label for each kind is its 1-based index in this tuple.
KINDS = ("email", "ip", "card", "phone", "name")
BASE_KINDS = tuple(pattern.kind for pattern in PATTERNS)
TAGGED_KINDS = tuple(f"{kind}_like" if kind in BASE_KINDS else kind for kind in KINDS)

Span = tuple[str, int, int]


def spans_of(texts: pa.Array, model: dict) -> list:
    """Return each text's PII spans: regex matches, then tagger spans that those do not fully cover."""
    spans = [find_pattern_spans(text) for text in to_python_strings(texts)]
    entities = np.column_stack(find_entities(texts, model))
    covered = {
        text_index: _covered(spans[text_index])
        for text_index in np.unique(entities[:, 0]).tolist()
    }
    for text_index, label, start, end in sorted(entities.tolist()):
        starts, ends = covered[text_index]
        n_preceding = bisect_right(starts, start)
        if not n_preceding or ends[n_preceding - 1] < end:
            spans[text_index].append((TAGGED_KINDS[label - 1], start, end))
    return [spans]


def _covered(spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    return merge_intervals(
        *np.array([span[1:] for span in spans], np.int64).reshape(-1, 2).T
    )


def redacted(texts: pa.Array, model: dict) -> list:
    """Replace each PII span with a ``[KIND]`` placeholder; overlapping spans are merged into the first."""
    results = []
    for text, spans in zip(
        to_python_strings(texts), spans_of(texts, model)[0], strict=True
    ):
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.removesuffix('_like').upper()}]"
            cursor = max(cursor, end)
        results.append("".join([*parts, text[cursor:]]).encode(errors="replace"))
    return [results]
