"""Tests for ingesting raw files from directories and tables.

All test files, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import math
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType
from hoistway.plans.licence_updates import merge_licence_deliveries, run_merge_licences
from hoistway.sources import deliveries, json_stream
from hoistway.sources.documents import parse_document
from tests.support import assert_rows_equal, read_csv_records, write_tables

VALIDATION_CASES = [
    ("a.CSV", "a\n1", "bad_suffix", None, None),
    ("a.csv.bak", "", "bad_suffix", None, None),
    ("csv", "a\n1", "bad_suffix", None, None),
    ("a.csv", "", "unreadable", None, None),
    ("a.csv", "\ufeff \r\n", "unreadable", None, None),
    ("a.csv", 'a,b\n1,"cut\n', "unreadable", None, None),
    ("a.csv", 'a,b\n1,"cut""', "unreadable", None, None),
    ("a.csv", "a,A\n1,2,\n", "unreadable", None, None),
    ("a.csv", "Risk Score,riskscore\n", "header_clash", None, None),
    ("a.csv", "a,a\n1,2\n", "header_clash", None, None),
    ("_a/b: [c]+%41*.csv", '\ufeff"b c",a_é.\r\n', "ok", ["A_É.", "BC"], 0),
    (".csv", '\nb,a\n\n5" pipe,"x\ny"\n1\n1\n \n,\n', "ok", ["A", "B"], 5),
    ("x" * 400 + ".csv", "a\n" + "y" * 200_000, "ok", ["A"], 1),
    ("a.json", '[{"a": 1}', "unreadable", None, None),
    ("a.json", '[{"a": 1}] []', "unreadable", None, None),
    ("a.json", '[{"a": NaN}]', "unreadable", None, None),
    ("a.json", '[{"a": [1]}]', "unreadable", None, None),
    ("a.json", '{"a": [1]}', "unreadable", None, None),
    ("a.json", '[{"a": 1},]', "unreadable", None, None),
    ("a.json", '{"a": {"0": 1,}}', "unreadable", None, None),
    ("a.json", '{"a": {"0": 1, "1": 1}, "a": {"2": 1, "2": 2}}', "ok", ["A"], 1),
    ("a.json", "[1]", "unreadable", None, None),
    ("a.json", "[" * 200_000, "unreadable", None, None),
    ("a.json", '[{"a b": 1}, {"AB": 2}]', "header_clash", None, None),
    ("a.json", "[]", "ok", [], 0),
    ("a.json", '\ufeff[{"b": null}, {}, {"a": "\\ud800"}]', "ok", ["A", "B"], 3),
    (
        "a.json",
        '{"a": {"0": 1}, "b": {"0": 2, "7": true}, "c": {}}',
        "ok",
        ["A", "B", "C"],
        2,
    ),
]


def write_raw_files(data_dir, *files: tuple[str, str, str], **tables) -> str:
    rows = [(file_id, *file) for file_id, file in enumerate(files, start=1)]
    return write_tables(data_dir, raw_files=rows, **tables)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.text('a",\n\r \\é'), min_size=2, max_size=2)))
def test_rows_round_trip_through_csv_and_json(rows):
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows([["a", "b"], *rows])
    by_column = {
        name: dict(enumerate(row[i] for row in rows)) for i, name in enumerate("ab")
    }
    for name, content, chunk_chars in [
        ("t.csv", csv_buffer.getvalue(), 20),
        ("t.json", json.dumps([dict(zip("ab", row)) for row in rows]), 20),
        ("t.json", json.dumps(by_column), math.inf),
    ]:
        open_file = partial(io.BytesIO, content.encode())
        chunks = parse_document(name, open_file, piece_chars=chunk_chars)
        columns_by_chunk = [
            [column["cells"] for column in chunk["columns"]] for chunk in chunks
        ]
        assert [list(row) for chunk in columns_by_chunk for row in zip(*chunk)] == rows


@pytest.mark.parametrize("block_chars", range(1, 40, 3))
def test_parses_json_values_across_block_boundaries(monkeypatch, block_chars):
    monkeypatch.setattr(json_stream, "_BLOCK_CHARS", block_chars)
    values = ["-12.5e+10", "9" * 50, "false", "null", json.dumps('🙂\\"' * 9)]
    text = '{"a" : {%s }\n}' % " ,".join(
        f'"{n}": {value}' for n, value in enumerate(values)
    )
    (chunk,) = parse_document("a.json", partial(io.BytesIO, text.encode()))
    assert chunk["columns"][0]["cells"] == [*values[:3], None, json.loads(values[4])]


def test_files_are_streamed_in_chunks_and_validated_at_file_level(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "_BYTES_PER_BATCH", 100)
    notes = {n: f"é\n{n}" for n in range(99, 49, -1)}
    csv_text = "\ufeffN,note\r\n" + "".join(
        f'{n},"{notes.get(n, "")}"\r\n' for n in range(100)
    )
    records_json = json.dumps(
        [{"n": n} | ({"Note": notes[n]} if n > 49 else {}) for n in range(100)]
    )
    columns_json = json.dumps({"n": {n: n for n in range(100)}, "note": notes})
    valid_files = {
        "large %41.csv": csv_text,
        "records.json": records_json,
        "columns.json": '{"note": {"replaced": "by the later column"}, '
        + columns_json[1:],
    }
    truncated_files = {
        "cut.csv": csv_text + '100,"cut',
        "cut2.json": records_json[:-1],
        "cut.json": columns_json[:-1],
    }
    for name, content in (
        valid_files | truncated_files | {"late.json": records_json[:-1] + ', {"N": 1}]'}
    ).items():
        (tmp_path / name).write_bytes(content.encode())
    parsed_df = deliveries.parse_and_materialize(
        deliveries.read_files(spark, str(tmp_path))
    )
    assert_rows_equal(
        deliveries.manifest(parsed_df).select("file_name", "status", "n_records"),
        [
            *[(name, "ok", 100) for name in valid_files],
            *[(name, "unreadable", None) for name in truncated_files],
            ("late.json", "header_clash", None),
        ],
    )
    chunk_counts = dict(parsed_df.groupBy("file_name").count().collect())
    assert all(chunk_counts[name] > 4 for name in valid_files)
    schema = StructType().add("n", "long").add("note", "string")
    assert_rows_equal(
        deliveries.extract_typed_records(parsed_df, schema, ["file_name"]),
        [(name, n, n, notes.get(n), False) for name in valid_files for n in range(100)],
    )


def test_licence_upsert_uses_last_record_of_latest_file(spark, tmp_path):
    header = "Elevating Devices Number,License Status\n"
    existing_rows = [
        (1, "1 A ST", "ACTIVE", "0", "x", "y"),
        (2, None, None, None, None, None),
    ]
    data_dir = write_raw_files(
        tmp_path / "data",
        ("a.csv", "licence", header + "0,ZZ\n0,OLD\n1,ZZ\n"),
        ("b.csv", "licence", header + "1,LAPSED\nseven,LOST\n001,N/A\n"),
        ("c.csv", "licence", header + '2,"cut'),
        licences=existing_rows,
    )
    expected_rows = [
        (0, None, "OLD", None, None, None),
        (1, None, None, None, None, None),
        existing_rows[1],
    ]
    expected_actions = [("inserted", 1), ("updated", 2), ("kept", None)]
    assert_rows_equal(
        merge_licence_deliveries(spark, data_dir),
        map(tuple.__add__, expected_rows, expected_actions),
    )

    licences_path = f"{data_dir}/licences.parquet"
    for output_dir in (tmp_path / "first", tmp_path / "again"):
        run_merge_licences(
            spark, licences_path, f"{data_dir}/raw_files.parquet", str(output_dir)
        )
        licences_path = str(output_dir / "licences")
        assert_rows_equal(spark.read.parquet(licences_path), expected_rows)
        (rejected,) = read_csv_records(output_dir / "rejected_records")
        assert (rejected["file_id"], rejected["licensestatus"]) == ("2", "LOST")


def test_licence_upsert_fails_without_writing_on_duplicate_device_ids(spark, tmp_path):
    data_dir = write_raw_files(
        tmp_path / "data", licences=[(1, None, None, None, None, None)] * 2
    )
    input_paths = f"{data_dir}/licences.parquet", f"{data_dir}/raw_files.parquet"
    with pytest.raises(ValueError, match="only 1 devices"):
        run_merge_licences(spark, *input_paths, str(tmp_path / "out"))
    assert not (tmp_path / "out" / "licences").exists()
