"""Tests that BPE token IDs match tiktoken and that encoding round-trips losslessly."""

import base64
import hashlib
import os
import struct
import unicodedata
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pitlake.llm.bpe import MULTILINGUAL_RANKS_FILE, SPLIT_PATTERN, Tokenizer
from pitlake.llm.queries import bpe_round_trip
from pitlake.llm.rank_queue import BucketQueue
from tests.comparing import get_final_plan, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    load_sample_texts,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
        .read_bytes()
        .splitlines()
    )
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_queue_pops_in_rank_order_and_ignores_out_of_range_ranks():
    queue = BucketQueue(300_000)
    queue.push(np.array([299_999, 64, 300_000, 4096, 64]), np.arange(5))
    assert queue.pop()[1].tolist() == [1, 4]
    queue.push(np.array([0]), np.array([9]))
    assert [queue.pop()[0] for _ in range(3)] == [0, 4096, 299_999]
    assert not queue


@settings(max_examples=200)
@given(texts=st.lists(st.text() | st.text(" \n\t\x1c\x85 'stae1."), max_size=4))
def test_token_ids_match_tiktoken(tokenizer, library, texts):
    token_ids = tokenizer.encode_batch(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode_batch(token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_splitting_matches_tiktoken_for_assigned_unicode_characters(tokenizer, library):
    characters = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(f"{character}'s {character} " for character in characters)
    assert tokenizer.encode_batch(
        pa.array([text])
    ).values.to_pylist() == library.encode_ordinary(text)


@settings(max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=16),
    st.text("ab ", max_size=60),
)
def test_supports_ranks_out_of_training_order(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    texts = [text, text.replace(" ", "") * 3]
    expected = list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert Tokenizer(ranks).encode_batch(pa.array(texts)).to_pylist() == expected


def test_encodes_very_long_pre_tokens(tokenizer, library):
    letters = generate_text(5000, "long").translate(
        str.maketrans("0123456789 ", "etaoinshrdl")
    )
    texts = ["a" * 30_001, "the" * 10_000, "=" * 30_000, letters]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )
    long_text = "banana" * 300_000
    assert tokenizer.decode_batch(
        tokenizer.encode_batch(pa.array([long_text]))
    ).to_pylist() == [long_text.encode()]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer({b"a": 0})


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    encoded_rows = tokenizer.encode_documents(docs_df).collect()
    expected = Counter(
        (doc_id, tuple(library.encode_ordinary(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids)) for row in encoded_rows) == expected
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )
    decoded_df = docs_df.select(
        tokenizer.decode(tokenizer.encode("text")).cast("string")
    )
    assert rows_of(decoded_df) == Counter((text or "",) for _, text in EDGE_CASE_ROWS)
    assert tokenizer.encode_documents(make_documents_df(spark, [])).collect() == []


def test_unknown_ids_decode_to_null(tokenizer):
    token_ids = pa.array(
        [None, [], [64, 10**6], [-1], [64, None], [64]], pa.list_(pa.int32())
    )
    assert tokenizer.decode_batch(token_ids).to_pylist() == [
        None,
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_report_hashes_match_tiktoken_without_shuffle(spark, sample_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = library.encode_ordinary(text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    report_df = bpe_round_trip(spark, sample_dir)
    docs = load_sample_texts(spark, sample_dir).items()
    assert rows_of(report_df) == Counter(build_expected_row(*row) for row in docs)
    assert "Exchange" not in get_final_plan(report_df)
