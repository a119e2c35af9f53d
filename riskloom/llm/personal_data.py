"""PII detection and redaction using patterns and a skip-chain conditional random field."""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from riskloom.functions.sql import quote
from riskloom.llm.frames import doc_id, map_texts
from riskloom.llm.kernels import pii_spans, skip_chain
from riskloom.llm.kernels.pii_spans import KINDS
from riskloom.llm.kernels.text import hash_words
from riskloom.llm.pii_examples import (
    CONTEXT_CUES,
    AnnotatedExample,
    generate_synthetic_examples,
)
from riskloom.llm.training_sample import Parameters

_N_EXAMPLES = 4000


def fit_tagger(
    examples: Sequence[AnnotatedExample],
    cues: Iterable[str] = (),
    n_steps: int = 400,
    seed: int = 0,
) -> Parameters:
    """Train the tagger on annotated passages whose entity kinds are in ``KINDS``.

    The tagger uses token shapes as features. Its only lexical features are ``cues`` and the
    built-in context cues, so it cannot memorise anyone's name or number.
    """
    entities = [
        [(KINDS.index(kind) + 1, *span) for kind, *span in spans]
        for _, spans in examples
    ]
    cue_hashes = np.unique(
        hash_words(pa.array([*chain(*CONTEXT_CUES.values()), *cues])).hashes
    )
    texts = [text for text, _ in examples]
    return skip_chain.fit(texts, entities, len(KINDS) + 1, cue_hashes, n_steps, seed)


@cache
def default_tagger() -> Parameters:
    """Return a tagger trained on synthetic examples. Takes a few seconds, once per process."""
    return fit_tagger(generate_synthetic_examples(_N_EXAMPLES))


def detect_pii(docs: DataFrame, tagger: Parameters | None = None) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in code points) for each row.

    Validated pattern matches produce the kinds email, ip, card and phone. The tagger runs on the
    full text and adds what the patterns miss: email_like, ip_like, card_like, phone_like and name.
    Its skip edges propagate a label between similar mentions, so "Dr Okafor" also tags a standalone
    "Okafor" elsewhere in the document. Spans are sorted by kind in the order listed here, then by
    start. Spans of different kinds may overlap.

    Null and empty texts have no spans. Duplicate rows and rows with a null id are processed normally.
    """
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(
        docs, [doc_id()], pii_spans.spans_of, schema, _broadcast_tagger(docs, tagger)
    )


def redact_pii(docs: DataFrame, tagger: Parameters | None = None) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``, preserving all rows and columns.

    Null texts stay null. If present, ``n_chars`` is updated where the text length changed.
    """
    alias_to_name = {
        f"_{index}": name for index, name in enumerate(docs.columns) if name != "text"
    }
    passthrough_columns = [
        col(quote(name)).alias(alias) for alias, name in alias_to_name.items()
    ]
    passthrough_columns.append(length("text").alias("was"))
    result = map_texts(
        docs,
        passthrough_columns,
        pii_spans.redacted,
        "text string",
        _broadcast_tagger(docs, tagger),
    )
    columns = {name: col(alias) for alias, name in alias_to_name.items()}
    columns["text"] = when(col("was").isNotNull(), col("text"))
    if "n_chars" in columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(new_length != col("was"), new_length).otherwise(
            columns["n_chars"]
        )
    return result.select(*(columns[name].alias(name) for name in docs.columns))


def _broadcast_tagger(docs: DataFrame, tagger: Parameters | None) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())
