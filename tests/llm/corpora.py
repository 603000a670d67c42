"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support.frames import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Two synthetic languages, each with its own syllables.
SYLLABLES = {
    "north": ("bra", "sko", "ved", "ulf", "tor", "gny", "ask"),
    "south": ("mi", "la", "ñe", "zú", "qui", "ao"),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "record",
    "facts",
    "facts_key",
    "document",
    "key",
    "words",
    "count",
    "Score",
    "n_words",
    "a.b",
    "_slot",
)


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def edge_case_rows(
    first_id: int = 10_000, long_words: int = 60_000
) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, special characters, a very long text, duplicates and an id with two texts."""
    rng = Random(7)
    duplicate_text = generate_text(rng, 70)
    null_id_text = generate_text(rng, 70)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "123 ... !!",
        "É é İ ẞ K k \U0001f600 a\x00b",
        "one",
        "ONE ",
    ]
    rows = [
        *enumerate([*texts, generate_text(rng, long_words), null_id_text], first_id),
        (None, None),
        (None, null_id_text),
    ]
    rows += [(-5, duplicate_text), (-5, duplicate_text), (-5, generate_text(rng, 60))]
    return [*rows, (2**62, duplicate_text.upper()), (2**62 + 1, f"\t{duplicate_text} ")]


def documents(spark, rows, columns: str = DOCUMENTS_SCHEMA):
    return make_df(spark, rows, StructType.fromDDL(columns)).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("untouched")))


def assert_other_columns_preserved(result, *output_columns: str) -> None:
    preserved_columns = [
        f"`{name}`"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in output_columns
    ]
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert set(result.select(*preserved_columns).first()) == {"untouched"}
