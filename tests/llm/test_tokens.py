"""Token counts and encodings against the tokenizers library."""

import hashlib
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockwise.llm import bpe_codec, token_counts

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

ODD_TEXTS = [
    None, "", " ", "   two  spaces ", "a\n\n b\t\tc  \n", "I'll we've it's 'tis", "naïve größe ciónañ", "日本語 текст 🙂🙂",
    "<|endoftext|>", "a<|endoftext|> b<|endoftext|>", "<|endoftext", "x" * 3000, "ab" * 999, " " * 500 + "x", "12345 ²³ ½", "\x1c\x1f\x85\xa0\0",
]


def ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60) | st.text(alphabet="abehint 's.\n", max_size=60))
def test_any_text_like_the_library(text):
    assert token_counts.count_text(text) == len(ids(text))
    encoder = bpe_codec._encoder(None)
    [packed] = encoder.encode([text])
    assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == ids(text)
    assert bpe_codec.decode_ids(packed, encoder.vocabulary) == LIBRARY.decode(ids(text), skip_special_tokens=False)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "extra"), (3, "again", None), (3, "again", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_of_odd_rows(odd):
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(odd).collect())
    want = sorted((r.doc_id is None, r.doc_id or 0, len((r.text or "").encode()), len(ids(r.text)), len(ids(r.text)) > 512) for r in odd.collect())
    assert got == want


def test_round_trip_of_odd_rows(odd):
    encoded = bpe_codec.encode_documents(odd)
    for row in encoded.collect():
        assert bytes(row.token_ids) == struct.pack(f"<{len(ids(row.text))}I", *ids(row.text))
    texts = sorted(r.text for r in bpe_codec.decode_documents(encoded).collect())
    assert texts == sorted(r.text or "" for r in odd.collect())
    together = lambda df: sorted(map(repr, df.select("doc_id", "token_ids", "text").collect()))
    assert together(bpe_codec.round_trip(odd)) == together(bpe_codec.decode_documents(encoded))


def test_empty_table(odd):
    nothing = odd.limit(0)
    assert token_counts.token_counts(nothing).count() == 0
    assert bpe_codec.decode_documents(bpe_codec.encode_documents(nothing)).count() == 0


def test_jobs_over_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    counts = {r.doc_id: r.n_tokens for r in token_counts.token_counts_job(spark, sf001).collect()}
    assert counts == {k: len(ids(t)) for k, t in texts.items()}
    for r in bpe_codec.round_trip_digests_job(spark, sf001).collect():
        assert r.n_tokens == counts[r.doc_id]
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{r.n_tokens}I", *ids(texts[r.doc_id]))).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
