"""Text tokenization with a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from itertools import pairwise
from pathlib import Path

import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s+"""

# The lookahead above uses one stack entry per whitespace character, so a run of a million overflows the stack.
# Trailing whitespace uses none, so texts are encoded in chunks that end at long whitespace runs.
# \x1c to \x1f are excluded because only Python treats them as whitespace.
_BLANK = r"[^\S\x1c-\x1f]"
_LONG_BLANK_RUN = re.compile(rf"(?<!{_BLANK}){_BLANK}{{100000,}}+(?!\Z)")


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE ranks file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The ranks are serialized with the tasks, so the file is only needed on the machine that submits the job.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        file.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def end_of_text_id(tokenizer: tiktoken.Encoding) -> int:
    """Return the end-of-text token id, which is the first id after the vocabulary."""
    return tokenizer.max_token_value + 1


def encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Encode a document as token ids and append ``end_of_text_id``."""
    # SPLIT_PATTERN already splits before the last character of a whitespace run, so chunking there changes no tokens.
    split_points = [run.end() - 1 for run in _LONG_BLANK_RUN.finditer(text)]
    ids = []
    for start, end in pairwise([0, *split_points, len(text)]):
        ids += tokenizer.encode_ordinary(text[start:end])
    return [*ids, end_of_text_id(tokenizer)]
