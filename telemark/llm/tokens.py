"""Tokenizing texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How byte-level vocabularies split a text before merging; runs of white space need the slower pattern.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
SPACE, SPACE_RUNS = r"\s", r"\s+(?!\S)|\s+"
_RUN = re.compile(r"\s\s")


def default_tokenizer_path() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _entries(path: str) -> dict[bytes, int]:
    """Each entry of a byte-level vocabulary, as bytes, with its id; special tokens are left out."""
    letters = _byte_letters()
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=4)
def plain_text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids; the names of special tokens are ordinary text to it."""
    import tiktoken

    ranks = _entries(path)
    single, runs = (
        tiktoken.Encoding("text", pat_str=WORDS + spaces, mergeable_ranks=ranks, special_tokens={}) for spaces in (SPACE, SPACE_RUNS)
    )
    return lambda text: np.array((runs if _RUN.search(text) else single).encode_ordinary(text), "<u4")


@lru_cache(maxsize=4)
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers.

    ``path`` is a byte-level ``tokenizers`` file; the ids are those of its
    ``encode(text, add_special_tokens=False)``. ``tiktoken`` merges the same vocabulary
    several times faster, so only texts that hold a special token's name go the long way.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    plain = plain_text_encoder(path)

    def encode(text: str) -> np.ndarray:
        if any(s in text for s in special):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return plain(text)

    return encode


def byte_level_bytes(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary; none for special tokens."""
    entries = _entries(path)
    found = [b""] * (max(entries.values()) + 1)
    for token, i in entries.items():
        found[i] = token
    return found


def piece_bytes(model) -> list[bytes]:
    """The bytes of each id of a ``sentencepiece`` model; none for control tokens."""
    found = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found.append(bytes([int(piece[3:-1], 16)]))
        else:
            found.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("\u2581", " ").encode())
    return found
