"""Encode documents to BPE token ids and decode them again.

The last token of a piece's encoding is fixed by the piece's prefixes: it is
the one token that ends there and that merging would keep apart from the last
token of the prefix before it.  Distinct pieces therefore go into a trie, whose
depth-first walk hands each prefix's last token down to longer prefixes, and
prefixes that pieces share are encoded once.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.bpe_vocab import Vocabulary, load_vocabulary, split_pieces
from stockwise.llm.words import portions
from stockwise.sources.tables import read_table

#: Pieces and token pairs remembered in each Python worker; when full, the memory starts anew.
REMEMBERED_PIECES = 200_000
REMEMBERED_PAIRS = 300_000

#: Longer pieces are encoded each time, so that what is remembered stays small.
LONGEST_REMEMBERED = 64

#: Characters of text whose new pieces are learned in one walk.
LEARNED_TOGETHER = 1_000_000


class PrefixEncoder:
    """Encodings of pieces, as packed little-endian 32-bit ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.longest: dict[bytes, int] = {}  # length of the longest token with each three-byte ending
        for token in vocabulary.ids:
            self.longest[token[-3:]] = max(len(token), self.longest.get(token[-3:], 0))
        self.made_from = {merged: (rank, pair) for pair, (rank, merged) in vocabulary.merges.items()}
        self.packed: dict[str, bytes] = {}
        self.apart: dict[tuple[int, int], bool] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether encoding the bytes of two tokens in a row gives the two tokens.

        Only a merge across their border could prevent it, and such a merge
        joins some symbol on the right edge of ``left`` to one on the left
        edge of ``right`` while both exist.
        """
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= REMEMBERED_PAIRS:
                self.apart.clear()
            known = self.apart[left, right] = self._stays_apart(left, right)
        return known

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at one edge of a token, smallest first, each with the
        rank of the merge that ends it."""
        edge, ended = [], float("inf")
        while token in self.made_from:
            edge.append((token, ended))
            ended, pair = self.made_from[token]
            token = pair[side]
        return [(token, ended), *reversed(edge)]

    def _stays_apart(self, left: int, right: int) -> bool:
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            across = self.vocabulary.merges.get((a, b))
            # Of equal pairs the leftmost merges first.
            if across is not None and across[0] < a_ends and across[0] <= b_ends:
                return False
            if a_ends == b_ends == float("inf"):
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces by one depth-first walk of their trie.

        The trie is kept flat: in sorted order, each piece follows the one
        with which it shares its longest prefix, so the walk steps back to the
        end of that prefix and goes on from there.
        """
        find, token_bytes = self.vocabulary.ids.get, self.vocabulary.pieces
        longest, known_apart = self.longest.get, self.apart.get
        last: list[int] = [-1]  # last token of each prefix on the path from the root
        path = b""
        for word, piece in sorted((p.encode(), p) for p in pieces):
            shared = len(commonprefix((path, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = max(0, end - longest(word[max(0, end - 3) : end], 2))
                while True:
                    token = find(word[start:end])
                    if token is not None:
                        if start == 0:
                            break
                        apart = known_apart((last[start], token))
                        if apart or (apart is None and self.stays_apart(last[start], token)):
                            break
                    start += 1
                last.append(token)
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= len(token_bytes[last[end]])
            self.packed[piece] = struct.pack(f"<{len(tokens)}I", *reversed(tokens))
            path = word

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Encode texts; the new pieces of many texts are learned in one walk."""
        encoded, waiting, size = [], [], 0
        for text in texts:
            waiting.append([(added, split_pieces(section) if added is None else []) for section, added in self.vocabulary.sections(text)])
            size += len(text)
            if size >= LEARNED_TOGETHER:
                encoded += self._encode_split(waiting)
                waiting, size = [], 0
        return encoded + self._encode_split(waiting)

    def _encode_split(self, texts: list[list[tuple[int | None, list[str]]]]) -> list[bytes]:
        wanted = set().union(*(pieces for sections in texts for _, pieces in sections))
        new = wanted.difference(self.packed)
        if len(self.packed) + len(new) > REMEMBERED_PIECES:
            self.packed.clear()
            new = wanted
        if new:
            self.learn(new)
        packed = self.packed.__getitem__
        encoded = [b"".join(struct.pack("<I", added) if added is not None else b"".join(map(packed, pieces)) for added, pieces in sections) for sections in texts]
        for piece in [p for p in new if len(p) > LONGEST_REMEMBERED]:
            del self.packed[piece]
        return encoded


def decode_ids(packed: bytes, vocabulary: Vocabulary) -> str:
    """The text that packed ids stand for."""
    ids = struct.unpack(f"<{len(packed) // 4}I", packed)
    return b"".join(map(vocabulary.pieces.__getitem__, ids)).decode("utf-8", errors="replace")


@functools.cache
def _encoder(path: str | None) -> PrefixEncoder:
    return PrefixEncoder(load_vocabulary(path))


def encode_column(text, tokenizer: str | None = None):
    """Column of packed token ids (little-endian unsigned 32-bit integers) of a text column."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = _encoder(tokenizer)
        return pd.Series(encoder.encode(t or "" for t in texts), dtype=object)

    # Spark would encode anew wherever the ids are used, were the function known to be deterministic.
    return encode.asNondeterministic()(text)


def decode_column(token_ids, tokenizer: str | None = None):
    """Column of the texts that packed token ids stand for."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        vocabulary = load_vocabulary(tokenizer)
        return pd.Series([None if p is None else decode_ids(p, vocabulary) for p in packed], dtype=object)

    return decode(token_ids)


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``token_ids`` (packed, see ``encode_column``) to all rows of ``documents``.

    A null or empty text has no tokens.  All rows and columns stay; a column
    that is already called token_ids is replaced.
    """
    return documents.withColumn("token_ids", encode_column(F.col("text"), tokenizer))


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Put the text that ``token_ids`` stand for in place of ``text``."""
    return encoded.withColumn("text", decode_column(F.col("token_ids"), tokenizer))


def round_trip(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, ``token_ids`` and the ``text`` that they stand for, in one step.

    It gives what ``decode_documents(encode_documents(documents))`` does, with
    one Python worker a task instead of two, and few texts in it at a time.
    """

    def go_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for rows in portions(batches):
            packed = encoder.encode(t or "" for t in rows["text"].to_pylist())
            texts = [decode_ids(p, encoder.vocabulary) for p in packed]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(packed, pa.binary()), pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(go_round, f"doc_id {kind}, token_ids binary, text string")


def round_trip_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    return round_trip(read_table(spark, root, "documents")).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
