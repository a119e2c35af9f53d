"""Token counting for batches of texts using published tokenizer vocabularies."""

import base64
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.arrays import lengths_to_offsets, slice_by_size
from riskloom.llm.kernels.steps import Batches, Columns
from riskloom.llm.kernels.text import is_visible, to_utf8_buffer

# Pre-tokenization pattern for byte-level BPE vocabularies stored as rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 8 * 1024 * 1024

TokenCounter = Callable[[pa.Array], np.ndarray]


def count_tokens(
    batches: Batches, vocabularies: Mapping[str, tuple[str, bytes]]
) -> Columns:
    """Count the tokens in each text with each tokenizer.

    Yields the non-text columns, the tokenizer version, the token count and the byte count.
    """
    counters = {
        version: TOKENIZER_LOADERS[extension](content)
        for version, (extension, content) in vocabularies.items()
    }
    for batch in batches:
        n_bytes = pc.binary_length(batch["text"]).to_numpy()
        for rows in slice_by_size(n_bytes, _BATCH_BYTES):
            texts = batch["text"][rows]
            passthrough_columns = batch[rows].drop_columns("text").columns
            for version, counter in counters.items():
                yield *passthrough_columns, [version] * len(texts), counter(
                    texts
                ), n_bytes[rows]


def _load_tiktoken(content: bytes) -> TokenCounter:
    import tiktoken

    lines = (line.split() for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return _make_per_word_counter(_make_per_text_counter(encoding.encode_ordinary))


def _load_huggingface_tokenizer(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _make_per_text_counter(
        lambda text: tokenizer.encode(text, add_special_tokens=False)
    )


def _load_sentencepiece(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    return _make_per_text_counter(SentencePieceProcessor(model_proto=content).encode)


# Keyed by file extension. Each loader imports its library lazily, only when a vocabulary needs it.
TOKENIZER_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface_tokenizer,
    ".model": _load_sentencepiece,
}


def _make_per_text_counter(encode: Callable) -> TokenCounter:
    def count(texts: pa.Array) -> np.ndarray:
        raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.array(
            [len(encode(text.decode(errors="replace"))) for text in raw_texts], np.int64
        )

    return count


def _make_per_word_counter(counter: TokenCounter) -> TokenCounter:
    """Wrap ``counter`` so that each distinct word in a batch is encoded only once.

    ``SPLIT_PATTERN`` always splits between a printable ASCII character and following whitespace,
    and has no lookbehind, so the per-word counts sum exactly to the count for the whole text.
    """

    def count(texts: pa.Array) -> np.ndarray:
        data, bounds = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[:-1] - np.uint8(0x21) < 0x5E) & ~is_visible(data[1:])
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        cumulative_counts = lengths_to_offsets(
            counter(words.dictionary)[words.indices.to_numpy()]
        )
        return np.diff(cumulative_counts[np.searchsorted(word_offsets, bounds)])

    return count
