"""Synthetic text generators for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = (
    "ka lo mi ne ru sa ti vo ze bra dün fé gol hin jas pol que ña wex yor".split()
)


def words(n: int, seed: int) -> list[str]:
    """Generate ``n`` random pseudo-words in which repeated sequences are unlikely."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def make_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def edited(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by unique tokens."""
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty/blank/long texts, and duplicate rows and IDs."""
    long_text = make_text(120_000, 1)
    plain_text = make_text(80, 2)
    return [
        (0, None, "en", "web", None),
        (1, "", None, None, 0),
        (2, " \n\t ", "de", "web", 4),
        (3, long_text, "en", "books", len(long_text)),
        (4, plain_text, "fr", None, len(plain_text)),
        (4, plain_text, "fr", None, len(plain_text)),
        (5, make_text(70, 3), "en", "web", None),
        (5, make_text(60, 4), "en", "web", None),
        (None, make_text(50, 5), "es", "web", None),
        (6, "😀 漢字 " + make_text(45, 6), None, "Zeta", None),
    ]
