"""Byte-level BPE vocabularies: merge ranks, token bytes and the split of a
text into the pieces that merges never cross."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_FILE = "byte_bpe_50k.json"

# Letters, numbers and white space below U+0250.  Texts with other characters
# are split by the tokenizers library, whose Unicode tables then decide.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
NUMBERS = "0-9²³¹¼-¾"
SPACES = "\t-\r \x85\xa0"
LATIN_PIECE = re.compile(
    rf" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
BEYOND_LATIN = re.compile("[^\0-ɏ]")


@dataclass(frozen=True)
class Vocabulary:
    ids: dict[bytes, int]  # token bytes to id, without added tokens
    pieces: list[bytes]  # id to the bytes it decodes to
    merges: dict[tuple[int, int], tuple[int, int]]  # pair of ids to (rank, merged id)
    added: dict[str, int]  # strings that are one token wherever they stand
    added_pattern: re.Pattern | None

    def sections(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Ordinary stretches of a text as (stretch, None) and added tokens as (string, id)."""
        if self.added_pattern is None:
            yield text, None
            return
        for section in self.added_pattern.split(text):
            if section:
                yield section, self.added.get(section)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file:
    printable bytes stand for themselves, the others for U+0100 onwards."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE tokenizer file, once in each process.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        spec = json.load(f)
    alphabet = byte_alphabet()
    ids = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [b""] * (1 + max([*ids.values(), *added.values()]))
    for piece, i in ids.items():
        pieces[i] = piece
    for token, i in added.items():
        pieces[i] = token.encode()
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = (bytes(alphabet[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
        merges[ids[left], ids[right]] = (rank, ids[left + right])
    longest_first = sorted(added, key=len, reverse=True)
    pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
    return Vocabulary(ids, pieces, merges, added, pattern)


_library_split = ByteLevel(add_prefix_space=False)


def split_pieces(text: str) -> list[str]:
    """The pieces of a text within which bytes merge: words with their leading
    space, numbers, runs of signs and runs of white space."""
    if BEYOND_LATIN.search(text):
        return [text[a:b] for _, (a, b) in _library_split.pre_tokenize_str(text)]
    return LATIN_PIECE.findall(text)
