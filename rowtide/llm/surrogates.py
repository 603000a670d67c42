"""Synthetic training passages for the PII tagger, for use when no annotated data is available.

Corpus excerpts provide the background text. Random surrogate PII values are inserted along with hard negatives
that resemble PII. Names and their hard negatives are sampled from the same vocabulary and both recur without a
context cue, so they can only be distinguished by linking them to a mention that has a cue.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from rowtide.llm.identifiers import find_identifiers

PLAIN = "plain"
Passage = list[tuple[str, str]]

# Template syntax: [label:...] marks PII. Inside braces, 9 is a random digit, A an uppercase letter or digit, f a hex
# digit and x an alphanumeric character; *n repeats the pattern n times. {word} and {Word} are random corpus words.
_ALPHABETS = {
    "9": string.digits,
    "A": string.ascii_uppercase + "234567",
    "f": "0123456789abcdef",
    "x": string.ascii_letters + string.digits,
}
_NAME_CUES = (
    *(
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Dear",
        "my name is",
        "signed by",
        "Name:",
        "Author:",
        "Regards,",
    ),
    *("Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"),
)
_PII_TEMPLATES = (
    "[email:{word}.{99}@{word}{9}.{word}.com]",
    "[email:{word}@{word}.org]",
    "[email:{word}(at){word}.net]",
    "[phone:+{9} ({999}) {999}-{9999}]",
    "[phone:({999}) {999}-{9999}]",
    "[phone:{999}-{999}-{9999}]",
    "phone: [phone:0{99} {9*7}]",
    "call [phone:{999}-{9999}]",
    "[ip:1{99}.{99}.1{99}.{9}]",
    "[ip:{ffff}:{fff}:{ffff}::{ffff}:{ff}]",
    "card [card:{9999} {9999} {9999} {9999}]",
    "[account:{999}-{99}-{9999}]",
    "IBAN [account:DE{9*20}]",
    "passport [account:X{9*8}]",
    "[secret:password={f*18}]",
    "[secret:api_key={x*24}]",
    "password: [secret:{x*9}{9}]",
    'token = [secret:"{f*40}"]',
    "Bearer [secret:{x*32}]",
    "[secret:AKIA{A*16}]",
)
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "19{99}",
        "20{99}-0{9}-1{9}",
        "{99}",
        "{9}.",
        "{9}.{9}",
        "{9}.{99}.{9}",
        "${999}.{99}",
        "{99}%",
        "1{9}:{99}",
    ),
    *(
        "({9999})",
        "{999}",
        "{9*6}",
        "{9*16}",
        "{99}-{999}",
        "ISO-{9999}",
        "order X{9*8}",
        "commit {f*12}",
        "n={999}",
    ),
    *(
        "{word} = {word}",
        "https://{word}.org/{word}",
        "{word}.{word}",
        "{WORD}",
        "{WORD}{WORD}{WORD}",
        "{Word} {Word}",
    ),
)
_TEMPLATE_PART_PATTERN = re.compile(r"\[(\w+):([^\]]+)\]|(\S+)")


def generate_surrogate_passages(
    texts: Sequence[str], count: int, passage_words: int = 40
) -> list[Passage]:
    """Deterministically generate ``count`` passages of ``(token, label)`` pairs, or ``[]`` if there are no words."""
    background = [
        (word, PLAIN) for text in texts for word in _remove_identifiers(text).split()
    ]
    if not background:
        return []
    generator = _SurrogateGenerator(
        [word.lower() for word, _ in background if word.isalpha() and len(word) > 3]
        or ["word"]
    )
    return [generator.passage(background, passage_words) for _ in range(count)]


def _remove_identifiers(text: str) -> str:
    for _, start, end in find_identifiers(text):
        text = text[:start] + " " * (end - start) + text[end:]
    return text


class _SurrogateGenerator:
    def __init__(self, words: list[str]):
        self._words = sorted(set(words))
        self._random = Random(0)

    def passage(self, background: Passage, length: int) -> Passage:
        rng = self._random
        start = rng.randrange(max(len(background) - length, 1))
        parts = [[token] for token in background[start : start + length]]
        mention_templates = [
            *self._recurring(rng.random() < 0.5),
            *self._recurring(False),
            *self._recurring(False),
        ]
        rendered = [
            self._tokens(template)
            for template in (
                rng.choice(_PII_TEMPLATES),
                *rng.sample(_HARD_NEGATIVE_TEMPLATES, 2),
            )
        ]
        repeats = [
            tokens for tokens in rendered for _ in range(rng.choice([0, 0, 0, 0, 1, 2]))
        ]
        for tokens in [*rendered, *repeats, *map(self._tokens, mention_templates)]:
            parts.insert(rng.randint(0, len(parts)), tokens)
        return [token for part in parts for token in part]

    def _recurring(self, is_person: bool) -> list[str]:
        """Return templates for mentions of one capitalised word. If ``is_person``, the first has a name cue."""
        rng = self._random
        word = rng.choice(self._words).capitalize()
        num_repeats = rng.choice([0, 0, 1, 1, 2, 3, 6])
        if not is_person:
            return [
                f"{rng.choice(['', '', '', 'is', 'by'])} {word}",
                *[word] * num_repeats,
            ]
        cued_mention = (
            f"{rng.choice(_NAME_CUES)} [name:{rng.choice(['', '{Word} '])}{word}]"
        )
        return [cued_mention, *[f"[name:{word}]"] * num_repeats]

    def _tokens(self, template: str) -> Passage:
        text = re.sub(r"\{([^}]+)\}", lambda match: self._fill(match[1]), template)
        parts = _TEMPLATE_PART_PATTERN.findall(text)
        tokens = [
            (word, label or PLAIN)
            for label, pii_text, plain_text in parts
            for word in (pii_text or plain_text).split()
        ]
        last_word, label = tokens.pop()
        return [
            *tokens,
            (last_word + self._random.choice(["", "", "", ",", "."]), label),
        ]

    def _fill(self, placeholder: str) -> str:
        if apply_case := {
            "word": str.lower,
            "Word": str.capitalize,
            "WORD": str.upper,
        }.get(placeholder):
            return apply_case(self._random.choice(self._words))
        symbols, _, repeat_count = placeholder.partition("*")
        return "".join(
            self._random.choice(_ALPHABETS[symbol])
            for symbol in symbols * int(repeat_count or 1)
        )
