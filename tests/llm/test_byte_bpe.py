"""Tests for the backtracking BPE encoder, using tiktoken as an independent reference."""

from __future__ import annotations

import hashlib
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hoistway.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, CachedBpeEncoder, parse_ranks
from hoistway.llm.reports import BYTE_RANKS_FILE, token_round_trip
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, get_physical_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_bpe_encoder(ranks):
    encoding = tiktoken.Encoding(
        "merging", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return parse_ranks((tokenizer_dir / BYTE_RANKS_FILE).read_text())


def test_encode_matches_reference_for_arbitrary_text(ranks):
    encoder = CachedBpeEncoder(ranks)
    reference_encode = make_bpe_encoder(ranks)

    @settings(deadline=None, max_examples=300)
    @given(st.text() | st.text("aeinrst '=\n-0é", max_size=200))
    def assert_matches_reference(text):
        assert encoder.encode(pa.array([text])).to_pylist() == [reference_encode(text)]

    assert_matches_reference()


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_reference_for_all_code_points(pattern):
    text = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    reference = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    (matches,) = CachedBpeEncoder(BYTE_RANKS, pattern).split(pa.array([text]))
    assert set(matches) == set(reference.decode(reference.encode_ordinary(text)))


def test_newer_unicode_letters_are_split_as_symbols(ranks):
    texts = [
        "a\u088f's",
        "漢\U000323b0't 1\U00011de0'll",
        " \ua7ce... \U0010ffff\ua7ce'd",
    ]
    actual = CachedBpeEncoder(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_bpe_encoder(ranks), texts))


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)]
    ranks = BYTE_RANKS | {
        token.encode(): 256 + i for i, token in enumerate(dict.fromkeys(tokens))
    }
    texts = ["".join(rng.choices("ab", k=length)) for length in range(60)]
    actual = CachedBpeEncoder(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_bpe_encoder(ranks), texts))


def test_encodes_long_pretoken_in_linear_time(ranks):
    encoder = CachedBpeEncoder(ranks)
    start_time = time.process_time()
    ids = encoder.encode(pa.array(["=" * 200_001, "abc" * 200_000]))
    assert time.process_time() - start_time < 60
    assert encoder.decode(ids).to_pylist() == [b"=" * 200_001, b"abc" * 200_000]


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark, table, ranks):
    texts = EDGE_CASE_TEXTS * 2
    df = table("text string, IDS int, decoded int", *[(text, 1, 2) for text in texts])
    codec = ByteBpe(spark, ranks)
    reference_encode = make_bpe_encoder(ranks)
    result = codec.decode(codec.encode(df))
    assert [tuple(row) for row in result.collect()] == [
        (text, reference_encode(text or ""), (text or "").encode()) for text in texts
    ]
    assert codec.round_trip(df).collect() == result.collect()
    assert "Exchange" not in get_physical_plan(result)
    assert codec.decode(codec.encode(df.limit(0))).collect() == []


def test_unknown_ids_decode_to_null(spark, table):
    df = table("ids array<int>", [104, 105], None, [], [104, 999], [None], [-1])
    decoded = [row.decoded for row in ByteBpe(spark, BYTE_RANKS).decode(df).collect()]
    assert decoded == [b"hi", None, b"", None, None, None]


def test_rejects_missing_byte_ranks(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe(spark, {b"a": 0})


def test_report_hashes_every_document(spark, sample_dir, ranks):
    reference_encode = make_bpe_encoder(ranks)
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = reference_encode(row["text"])
        hash_inputs = (",".join(map(str, ids)), row["text"])
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(token_round_trip(spark, sample_dir), expected)
