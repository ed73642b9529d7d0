"""Test chunked and unchunked token counts against full-text encoding by the tokenizers library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm import queries, token_counts
from earshot.llm.chunk_encoder import ChunkEncoder, is_stable_boundary
from earshot.llm.corpus import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, texts_table

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "the",
    "'s",
    "'",
    "7",
    ".",
    "é",
    "世",
    "🎸",
    "Ж",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "ing"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return ChunkEncoder(path)


def test_token_counts_match_tokenizers_library(spark, encode, texts, corpus_of):
    texts = [*EDGE_CASE_TEXTS, " a" * 1024, " a" * 1025, *texts]
    counts = [len(encode(text)) for text in texts]
    expected = [(len((t or "").encode()), n, n > 1024) for t, n in zip(texts, counts)]
    report_df = queries.document_token_counts(spark, corpus_of(texts))
    assert collect_by_doc_id(report_df, "n_bytes", "n_tokens", "over_limit") == expected


@settings(max_examples=200, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from(TEXT_FRAGMENTS[:-3] + TEXT_FRAGMENTS[-2:]), max_size=14
    )
)
def test_splitting_at_stable_boundary_preserves_tokenization(encode, encoder, parts):
    text = "".join(parts)
    for offset in (i for i in range(1, len(text)) if is_stable_boundary(text, i)):
        assert encode(text[:offset]) + encode(text[offset:]) == encode(text)
    assert (
        encoder.count(pa.array([text, "", text])).tolist()[::2]
        == [len(encode(text))] * 2
    )


def test_chunked_counts_are_exact_and_overlap_grows_on_retry(
    spark, path, encode, monkeypatch
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(5, 200))) for _ in range(60)
    ]
    texts += [
        "<|endoftext|>" * 20,
        "word " * 8 + "x" * 300 + " word" * 50,
        " " * 200,
        texts[0],
    ]
    overlaps = []
    original_encode = token_counts._encode

    def encode_spy(pending_df, encoder, chunk_size, overlap):
        overlaps.append(overlap)
        return original_encode(pending_df, encoder, chunk_size, overlap)

    monkeypatch.setattr(token_counts, "_encode", encode_spy)
    counts_df = token_counts.count_tokens(
        texts_table(spark, texts), ChunkEncoder(path), 40, 13
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        len(encode(text)) for text in texts
    ]
    assert overlaps[:2] == [13, 13 * token_counts.OVERLAP_GROWTH_FACTOR]


def test_rejects_unsupported_tokenizer_and_insufficient_overlap(spark, encoder):
    with pytest.raises(ValueError, match="byte-level"):
        ChunkEncoder(get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="special token"):
        token_counts.count_tokens(texts_table(spark, []), encoder, 100, 5)
