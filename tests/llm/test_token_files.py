"""Tests for token file round trips and random access."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hoistway.llm.direct_codes import TOKEN_ID, DacFileReader, encode_file
from hoistway.llm.reports import WORD_TOKENIZER_FILE, stored_token_digests
from hoistway.llm.token_files import read_token_store, tokens_at, write_token_store
from hoistway.llm.word_encoder import WordEncoder
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal


class ByteCountingFile(pa.BufferReader):
    bytes_read = 0

    def read_at(self, nbytes, offset):
        self.bytes_read += nbytes
        return super().read_at(nbytes, offset)


def build_expected_documents(tokenizer_path, rows):
    """Tokenize each full text and yield the expected (doc_id, start, n_tokens, ids)."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    start = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, start, len(token_ids), np.array(token_ids, TOKEN_ID).tobytes()
        start += len(token_ids)


@pytest.mark.parametrize("n_symbols", [1, 256, 257, 70_000])
def test_reader_supports_random_access_without_full_scan(n_symbols):
    rng = np.random.default_rng(0)
    token_ids = 3 * rng.permutation(np.arange(150_016) % n_symbols).astype(TOKEN_ID)
    file = ByteCountingFile(b"".join(encode_file([None, -7], [16, 150_000], token_ids)))
    reader = DacFileReader(file)
    for pos in [0, 511, 512, 513, 150_015, *rng.integers(150_000, size=50).tolist()]:
        file.bytes_read = 0
        assert reader.tokens(pos, pos + 1).tolist() == [token_ids[pos]]
        assert file.bytes_read < 160
    for start, end in [(0, 150_016), (700, 9001), (5, 5)]:
        assert np.array_equal(reader.tokens(start, end), token_ids[start:end])
    assert [array.tolist() for array in reader.documents()] == [
        [None, -7],
        [0, 16, 150_016],
    ]


def test_rejects_truncated_file():
    content = b"".join(encode_file([1], [3], np.array([4, 5, 6], TOKEN_ID)))
    with pytest.raises(ValueError, match="bytes instead of"):
        DacFileReader(pa.BufferReader(content[:-8]))


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_dir, name):
    encoder = WordEncoder((tokenizer_dir / name).read_text())
    assert encoder.is_wordwise == (name == WORD_TOKENIZER_FILE)
    char_pairs = " ".join(
        f"{chr(code)}{chr(code + 1)}, Z{chr(code)}.)" for code in range(0x600)
    )
    for text in [*EDGE_CASE_TEXTS[1:], char_pairs, "ΟΔΟΣ Σ́   x'S 's\x85y"]:
        ((*_, token_bytes),) = build_expected_documents(
            tokenizer_dir / name, [(0, text)]
        )
        assert encoder.encode(pa.array([text])) == [token_bytes[:-4]]


def test_multi_file_store_round_trips_edge_case_rows(
    spark, table, tokenizer_dir, tmp_path, large_table_paths
):
    tokenizer_path = str(tokenizer_dir / WORD_TOKENIZER_FILE)
    store_dir = f"{tmp_path}/a store"
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS * 2),
    ]
    df = table(
        "doc_id bigint, text string, id int", *[(*row, 0) for row in reversed(rows)]
    )
    write_token_store(df, tokenizer_path, store_dir, end_id=1, file_tokens=20)
    # Simulate an orphan file left by a failed task.
    (tmp_path / "a store/codes/from-0-lost.dac").write_bytes(b"half a file")
    expected = list(build_expected_documents(tokenizer_path, rows))
    assert_rows_equal(read_token_store(spark, store_dir), expected)

    token_ids = np.frombuffer(b"".join(row[3] for row in expected), TOKEN_ID).tolist()
    expected_tokens = {
        pos: token_ids[pos]
        for pos in [*range(60), *range(60, len(token_ids), 9973), len(token_ids) - 1]
    }
    expected_tokens |= dict.fromkeys([None, -1, len(token_ids)])
    positions_df = table(
        "position bigint, file int", *[(pos, 0) for pos in expected_tokens]
    )
    assert_rows_equal(
        tokens_at(positions_df, store_dir),
        [(pos, 0, expected_tokens[pos]) for pos in expected_tokens],
    )
    with pytest.raises(FileExistsError):
        write_token_store(df, tokenizer_path, store_dir, end_id=1)


def test_empty_store_returns_no_rows(spark, table, tokenizer_dir, tmp_path):
    tokenizer_path = str(tokenizer_dir / WORD_TOKENIZER_FILE)
    write_token_store(
        table("doc_id bigint, text string"), tokenizer_path, str(tmp_path), end_id=1
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_digest_report_matches_tokenizer_for_every_document(
    spark, sample_dir, tokenizer_dir
):
    documents = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    rows = sorted(zip(*documents.to_pydict().values()))
    expected_documents = build_expected_documents(
        tokenizer_dir / WORD_TOKENIZER_FILE, rows
    )
    expected_digests = [(*row[:3], zlib.crc32(row[3])) for row in expected_documents]
    assert_rows_equal(stored_token_digests(spark, sample_dir), expected_digests)
