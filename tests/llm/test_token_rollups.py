"""Test incremental totals against a full recompute, and token counts against the tokenizers."""

import base64
import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error

from riskloom.llm.kernels.token_counts import TOKENIZER_LOADERS, SPLIT_PATTERN
from riskloom.llm.token_rollups import (
    TokenRollup,
    build_delete_changes,
    inserted,
    load_vocabularies,
    build_update_changes,
)
from tests.llm.texts import DOCUMENTS_SCHEMA, make_edge_case_rows, make_text

tiktoken = pytest.importorskip("tiktoken")
pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

TEXT_FRAGMENTS = [
    "the",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "é",
    " ",
    " ",
    "\x1c",
    "12",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabularies():
    return load_vocabularies()[:1]


@pytest.fixture(scope="module")
def encode(vocabularies):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabularies[0].content.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode


@pytest.fixture(scope="module")
def counter(vocabularies):
    return TOKENIZER_LOADERS[".tiktoken"](vocabularies[0].content)


def compute_expected_totals(rows: list[tuple], encode) -> dict:
    totals = {}
    for _, text, lang, source, _ in rows:
        counts = Counter(
            n_documents=1,
            n_tokens=len(encode(text or "")),
            n_bytes=len((text or "").encode()),
        )
        totals.setdefault((source, lang), Counter()).update(counts)
    return {key: tuple(counts.values()) for key, counts in totals.items()}


def collect_totals(rollup: TokenRollup) -> dict:
    return {row[:2]: row[3:] for row in rollup.totals().collect()}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_counting_matches_tokenizer(counter, encode, texts):
    assert counter(pa.array(texts)).tolist() == [len(encode(text)) for text in texts]


def test_json_and_sentencepiece_tokenizer_formats(encode):
    byte_bpe, piece_bpe = load_vocabularies(
        ["byte_bpe_50k.json", "piece_bpe_32k.model"]
    )
    texts = ["Hello world", "", "a <|endoftext|> é"]
    assert TOKENIZER_LOADERS[byte_bpe.kind](byte_bpe.content)(
        pa.array(texts)
    ).tolist() == [len(encode(t)) for t in texts]
    assert TOKENIZER_LOADERS[piece_bpe.kind](piece_bpe.content)(
        pa.array(texts[:2])
    ).tolist() == [2, 0]


def test_inserts_deletes_updates_replays_and_failed_commit(
    spark, table, tmp_path, vocabularies, encode
):
    rows = [
        (n, make_text(20 + n, n), "en", "old" if n == 0 else "web", None)
        for n in range(6)
    ]
    updated_rows = [(1, make_text(90, 9), "de", "books", None)]
    initial_df, deleted_df, before_df, after_df = (
        table(DOCUMENTS_SCHEMA, r).coalesce(1)
        for r in (rows, rows[:1], rows[1:2], updated_rows)
    )
    changes_df = build_delete_changes(deleted_df).union(
        build_update_changes(before_df, after_df)
    )
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit(1, inserted(initial_df), vocabularies)

    with pytest.raises(Exception, match="cut off"):
        rollup.commit(
            2, changes_df.filter(raise_error("cut off").isNull()), vocabularies
        )
    assert collect_totals(rollup) == compute_expected_totals(rows, encode)

    restarted_rollup = TokenRollup(spark, str(tmp_path))
    assert [
        restarted_rollup.commit(batch_id, changes_df, vocabularies)
        for batch_id in (2, 2, 1)
    ] == [True, False, False]
    assert collect_totals(restarted_rollup) == compute_expected_totals(
        rows[2:] + updated_rows, encode
    )


def test_totals_are_tracked_per_tokenizer_version(spark, documents):
    rollup = TokenRollup(spark)
    default_vocabularies = load_vocabularies()
    rollup.commit("all", inserted(documents(["Größenwahn " * 9])), default_vocabularies)
    token_counts = dict(rollup.totals().select("tokenizer", "n_tokens").collect())
    assert (
        set(token_counts) == {vocabulary.version for vocabulary in default_vocabularies}
        and len(set(token_counts.values())) == 2
    )


def test_edge_case_rows_after_empty_batch(
    spark, awkward, documents, vocabularies, encode
):
    rollup = TokenRollup(spark)
    assert (
        rollup.commit("empty", inserted(documents([])), vocabularies)
        and collect_totals(rollup) == {}
    )
    rollup.commit("awkward", inserted(awkward), vocabularies)
    assert collect_totals(rollup) == compute_expected_totals(
        make_edge_case_rows(), encode
    )
