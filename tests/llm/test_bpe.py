"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import bpe, queries
from earshot.llm.corpus import get_tokenizer_path
from earshot.llm.merging import BUCKET_WIDTHS, BpeMerger
from earshot.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, sha256, texts_table
from tests.support import executed_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(get_tokenizer_path(queries.TRAINING_VOCABULARY))


def library_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_report_matches_tiktoken(spark, vocabulary, texts, corpus_of):
    texts = [*EDGE_CASE_TEXTS, "ab" * 30_000, "=" * 5_001, " " * 3_000 + "x", *texts]
    encode = library_encoder(vocabulary.ranks)
    expected = []
    for text in texts:
        ids = encode(text or "")
        expected.append(
            (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(text or ""))
        )
    report = queries.bpe_encodings(spark, corpus_of(texts))
    assert (
        collect_by_doc_id(report, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


@settings(max_examples=30, deadline=None, database=None)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    pieces=st.lists(st.text("abc", min_size=1, max_size=70), max_size=20),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, pieces):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    pieces = [*pieces, ("".join(pieces) + "cab") * (BUCKET_WIDTHS[-1] // 3 + 1)][::-1]
    pieces[0] = pieces[0][: BUCKET_WIDTHS[-1] + 1]
    expected = list(map(library_encoder(ranks, ".+"), pieces))
    token_ids, counts = BpeMerger(ranks).encode([piece.encode() for piece in pieces])
    assert (token_ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encode_merges_leftmost_pair_on_ties_without_shuffle(spark):
    encoded = bpe.encode(
        texts_table(spark, ["aaa", None]), bpe.Vocabulary(BYTE_RANKS | {b"aa": 256})
    )
    assert collect_by_doc_id(encoded, "token_ids") == [[256, 97], []]
    assert "Exchange" not in executed_plan(encoded)


def test_invalid_token_ids_decode_to_null(spark):
    sequences = [[104, 195], [], None, [104, None], [-1], [256], [300], [301]]
    df = create_small_df(
        spark, list(enumerate(sequences)), "doc_id bigint, token_ids array<int>"
    )
    decoded = bpe.decode(df.coalesce(1), bpe.Vocabulary(BYTE_RANKS | {b"aa": 300}))
    assert collect_by_doc_id(decoded, "decoded") == [
        b"h\xc3",
        b"",
        None,
        None,
        None,
        None,
        b"aa",
        None,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
