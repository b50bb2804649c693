"""Count the BPE tokens of documents without producing token ids.

The tokens of a piece of text are its bytes less the merges that byte-pair
encoding makes.  The merges come from a heap of adjacent pairs, lowest rank
first, over a linked list of symbols, so a piece of n bytes takes
O(n log n) steps, however long it is.
"""

from __future__ import annotations

import functools
import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.bpe_vocab import Vocabulary, load_vocabulary, split_pieces
from stockwise.sources.tables import read_table

#: Longest document, in tokens, that fits the context of the model trained on them.
TOKEN_LIMIT = 512

#: Pieces remembered in each Python worker; when full, the memory starts anew.
REMEMBERED_PIECES = 300_000


def count_merges(piece: bytes, vocabulary: Vocabulary) -> int:
    """How many merges byte-pair encoding makes in one piece."""
    merges = vocabulary.merges
    symbols: list[int | None] = [vocabulary.ids[piece[i : i + 1]] for i in range(len(piece))]
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(merges[pair][0], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapq.heapify(heap)
    made = 0
    while heap:
        rank, at = heapq.heappop(heap)
        following = after[at]
        if following == end:
            continue
        merge = merges.get((symbols[at], symbols[following]))
        if merge is None or merge[0] != rank:  # one of the two has merged since
            continue
        made += 1
        symbols[at], symbols[following] = merge[1], None
        after[at] = after[following]
        if after[at] != end:
            before[after[at]] = at
            if (pair := merges.get((merge[1], symbols[after[at]]))) is not None:
                heapq.heappush(heap, (pair[0], at))
        if before[at] >= 0 and (pair := merges.get((symbols[before[at]], merge[1]))) is not None:
            heapq.heappush(heap, (pair[0], before[at]))
    return made


class PieceCounts(dict):
    """Tokens per piece, counted when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> int:
        symbols = piece.encode()
        count = len(symbols) - count_merges(symbols, self.vocabulary)
        if len(piece) <= 64:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count


@functools.cache
def _piece_counts(path: str | None) -> PieceCounts:
    return PieceCounts(load_vocabulary(path))


def count_text(text: str | None, path: str | None = None) -> int:
    """Tokens of one text; an added token's string counts as one token."""
    counts = _piece_counts(path)
    return sum(
        1 if added is not None else sum(map(counts.__getitem__, split_pieces(section)))
        for section, added in counts.vocabulary.sections(text or "")
    )


def token_count(text, tokenizer: str | None = None):
    """Column of token counts of a text column (null counts as empty)."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([count_text(t, tokenizer) for t in texts], dtype="int64")

    return count(text)


def token_counts(documents: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token count of every row of ``documents`` (doc_id, text).

    Returns doc_id, n_bytes, n_tokens and over_limit.  A null or empty text
    has no tokens; repeated rows and null ids give a row each; other columns
    are ignored; an empty table gives an empty result.
    """
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(read_table(spark, root, "documents"))
