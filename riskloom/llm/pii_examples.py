"""Synthetic annotated passages for training the PII tagger when no labelled data is available.

The examples cover PII formats, context cues and hard negatives that should not be tagged.
All names and numbers are randomly generated.
"""

import random
import re
import string
from typing import NamedTuple

# Context words that precede each entity kind, in English, French, German and Spanish.
CONTEXT_CUES = {
    "name": (
        *(
            "Mr",
            "Mr.",
            "Mrs",
            "Mrs.",
            "Ms",
            "Ms.",
            "Dr",
            "Dr.",
            "Prof.",
            "Dear",
            "my name is",
        ),
        *(
            "Monsieur",
            "Madame",
            "Herr",
            "Frau",
            "mein Name ist",
            "Señor",
            "Señora",
            "me llamo",
        ),
    ),
    "phone": (
        "phone",
        "phone:",
        "call",
        "Tel.",
        "fax",
        "mobile",
        "téléphone",
        "Telefon",
        "teléfono",
    ),
    "card": ("card", "card:", "Visa", "carte", "Karte", "tarjeta"),
    "email": ("email", "email:", "contact"),
    "ip": ("IP", "host", "address"),
}

# Placeholders: # is a digit, x a hexadecimal digit, b a number up to 255 and w a word.
ENTITY_FORMATS = {
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ### ### ####",
        "+###########",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####-######-#####",
    ),
    "email": ("w@w.w", "w.w@w.w", "w.##@w#.w.w", "w##@w.w", "w_w@w-w.w", "w-w@w.w.w"),
    "ip": ("b.b.b.b", "b.b.b.b", "xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx"),
}
# Formats that count as PII only if at least one mention of the value has a context cue.
AMBIGUOUS_PHONE_FORMATS = ("#######", "########", "#########", "##########")
HARD_NEGATIVE_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "#.#",
        "#.#.#",
        "#.##.##",
        "##.##",
        "#,###",
    ),
    *(
        "####-##-##",
        "##.##.####",
        "##/##/####",
        "##:##",
        "##:##:##",
        "####-####",
        "(####)",
        "+##",
    ),
    *(
        "### ###",
        "#### ####",
        "w#",
        "w.w",
        "w-w",
        "w_w",
        "x" * 12,
        "x" * 16,
        "x" * 32,
        "x" * 40,
    ),
    *("#" * 13, "#" * 24, *AMBIGUOUS_PHONE_FORMATS),
)

# Individual tokens of multi-word cues do not indicate PII, so they also appear as filler words.
_MULTIWORD_CUE_TOKENS = [
    word
    for cues in CONTEXT_CUES.values()
    for cue in cues
    if " " in cue
    for word in cue.split()
]
_PASSAGE_WORDS = 40
_COMMON_SEPARATORS = [" "] * 8 + [", ", ". ", "\n"]
_MENTION_COUNT_CHOICES = (0, 0, 0, 0, 1, 1, 2, 3, 5, 12)


class AnnotatedExample(NamedTuple):
    """A text and its entity spans as (kind, start, end), with offsets in code points."""

    text: str
    spans: list[tuple[str, int, int]]


def generate_synthetic_examples(
    n_examples: int, seed: int = 0
) -> list[AnnotatedExample]:
    """Generate passages of random words with entities, repeated mentions and hard negatives."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
        for _ in range(3000)
    ]
    words += [word.lower() for word in _MULTIWORD_CUE_TOKENS] * 30
    return [_PassageBuilder(rng, words).example() for _ in range(n_examples)]


class _PassageBuilder:
    """Builds a passage from phrases, each a list of (text, entity kind or None) pairs."""

    def __init__(self, rng: random.Random, words: list[str]):
        self._draw = rng
        self._words = words
        self._shouts = rng.random() < 0.1
        sentence_starters = [self._capitalised() for _ in range(5)]
        phrases = [[(word, None)] for word in rng.choices(words, k=_PASSAGE_WORDS)]
        for _ in range(8):
            whitespace = rng.choice("  \n")
            phrases.append(
                [
                    (
                        f"{rng.choice(words)}.{whitespace}{rng.choice(sentence_starters)}",
                        None,
                    )
                ]
            )
        pii_generators = [
            self._person,
            self._person,
            self._formed,
            self._formed,
            self._bare_phone,
        ]
        negative_generators = [self._place, self._heading, self._decoy]
        for generate in rng.choices(
            pii_generators + negative_generators, k=rng.randint(1, 7)
        ):
            phrases += generate()
        rng.shuffle(phrases)
        self._phrases = phrases

    def example(self) -> AnnotatedExample:
        """Join the phrases into an example, sometimes in uppercase or with punctuation noise."""
        apply_case = str.upper if self._shouts else str
        noise_char = self._draw.choice(
            string.punctuation.replace("+", "").replace("(", "")
        )
        separators = self._draw.choice(
            [[f"{noise_char * 2} "], [f" {noise_char} "], *[_COMMON_SEPARATORS] * 8]
        )
        text, spans = "", []
        for phrase in self._phrases:
            for fragment, kind in phrase:
                if kind:
                    spans.append((kind, len(text), len(text) + len(fragment)))
                text += f"{apply_case(fragment)} "
            text = text[:-1] + self._draw.choice(separators)
        return AnnotatedExample(text, spans)

    def _capitalised(self) -> str:
        return self._draw.choice(self._words).capitalize()

    def _filled(self, template: str) -> str:
        choices = {
            "#": string.digits,
            "x": "0123456789abcdef",
            "b": range(256),
            "w": self._words,
        }
        return re.sub(
            "[#xbw]", lambda match: str(self._draw.choice(choices[match[0]])), template
        )

    def _announced(self, value: str, kind: str) -> list:
        return [(self._draw.choice(CONTEXT_CUES[kind]), None), (value, kind)]

    def _mentions(self, names: list[str], kind: str | None) -> list:
        """Generate extra mentions without a cue, either mid-sentence or at a sentence start."""
        variants = [
            *names,
            *names,
            " ".join(names),
            names[-1].upper(),
            f"{names[-1]}'s",
        ]
        prefixes = [[], [], [(f"{self._draw.choice(self._words)}.", None)]]
        return [
            [*prefix, (self._draw.choice(variants), kind)]
            for prefix in self._draw.choices(
                prefixes, k=self._draw.choice(_MENTION_COUNT_CHOICES)
            )
        ]

    def _person(self) -> list:
        names = [self._capitalised() for _ in range(self._draw.randint(1, 2))]
        phrases = [
            self._announced(" ".join(names), "name"),
            *self._mentions(names, "name"),
        ]
        for phrase in self._draw.sample(phrases, k=self._draw.randint(0, 1)):
            phrase[-1:] = (f"{phrase[-1][0]}.", "name"), (self._capitalised(), None)
        return phrases

    def _place(self) -> list:
        return self._mentions(
            [self._capitalised() for _ in range(self._draw.randint(1, 3))], None
        )

    def _heading(self) -> list:
        words = [self._capitalised() for _ in range(self._draw.choice([1, 2, 10]))]
        return [
            [
                (word, None)
                for word in self._draw.choices(words, k=self._draw.randint(2, 30))
            ]
        ]

    def _formed(self) -> list:
        kind = self._draw.choice(list(ENTITY_FORMATS))
        value = self._filled(self._draw.choice(ENTITY_FORMATS[kind]))
        return [
            (
                self._announced(value, kind)
                if self._draw.random() < 0.2
                else [(value, kind)]
            )
        ]

    def _bare_phone(self) -> list:
        value = self._filled(self._draw.choice(AMBIGUOUS_PHONE_FORMATS))
        return [self._announced(value, "phone"), *self._mentions([value], "phone")]

    def _decoy(self) -> list:
        cue = self._draw.choice(self._draw.choice(list(CONTEXT_CUES.values())))
        negatives = [
            self._filled(template)
            for template in self._draw.choices(HARD_NEGATIVE_FORMATS, k=4)
        ]
        cue_without_entity = [
            (f"{cue} {'1' if self._shouts else self._draw.choice(self._words)}", None)
        ]
        negative_phrases = [[(value, None)] for value in negatives]
        return [
            cue_without_entity,
            *negative_phrases,
            *self._mentions(negatives[:1], None),
        ]
