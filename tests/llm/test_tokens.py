from __future__ import annotations

import pytest

from rowtide.llm import tokens
from rowtide.llm.tokens import encode, end_of_text_id, load_tokenizer

WHITESPACE_SAMPLES = [" ", "\n", "\t \u3000"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.mark.parametrize("blank", WHITESPACE_SAMPLES)
def test_long_whitespace_runs_round_trip(tokenizer, blank):
    whitespace = blank * (1_100_000 // len(blank))
    text = f"before{whitespace}after{whitespace}"
    *ids, last_id = encode(tokenizer, text)
    assert (tokenizer.decode(ids) == text, last_id) == (True, end_of_text_id(tokenizer))


@pytest.mark.parametrize("blank", WHITESPACE_SAMPLES)
def test_splitting_at_long_whitespace_runs_preserves_tokens(
    tokenizer, monkeypatch, blank
):
    monkeypatch.setattr(
        tokens, "SPLIT_PATTERN", tokens.SPLIT_PATTERN.replace(r"\s+$|", "")
    )
    whitespace = blank * 100_001
    text = (
        f"{whitespace}word{whitespace}'s{whitespace}\x1c{whitespace}42\n\n!{whitespace}"
    )
    assert encode(tokenizer, text)[:-1] == load_tokenizer().encode_ordinary(text)
