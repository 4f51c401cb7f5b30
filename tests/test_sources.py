"""Tests for CSV, JSON and Parquet table I/O. All malformed files are synthetic."""

from __future__ import annotations

import random
import struct
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from hoistway.session import session_settings
from hoistway.sources.csv_tables import read_csv, read_written_csv, write_csv
from hoistway.sources.json_tables import read_json
from hoistway.sources.tables import read_records, read_table, write_table
from hoistway.storage import require_disjoint_paths, create_run_dir, get_shared_dir
from tests.support import assert_rows_equal, read_csv_records, get_physical_plan

SCORES_SCHEMA = (
    StructType().add("unitno", "long").add("riskscore", "double").add("note", "string")
)


def write_text_file(directory, name: str, text: str) -> str:
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


def test_csv_round_trip_is_lossless(spark, table, tmp_path):
    rng = random.Random(2)
    fragments = [*'",\\\n\r \t#\0\ufeff\u2028é😀', "\r\n", "N/A", "null"]

    def random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(5)))] * 5]
        )

    def random_double() -> float:
        return struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0]

    rows = [
        (random_text(), n, random_double(), random_text())
        for n in [*range(3000), -(2**63), 2**63 - 1]
    ]
    rows += [(None, None, None, None), ("long" * 300_000, 0, float("-inf"), "")]
    df = table("a string, n bigint, x double, b string", *rows)
    write_csv(df, str(tmp_path / "out"))
    actual_rows = read_written_csv(spark, str(tmp_path / "out"), df.schema).collect()
    assert sorted(map(repr, map(tuple, actual_rows))) == sorted(map(repr, rows))


def test_write_csv_emits_standard_csv_and_overwrites_previous_output(table, tmp_path):
    write_csv(table("old int", 1, 2), str(tmp_path / "out"))
    write_csv(
        table("a string, x double", (' say "hi", ', float("nan"))),
        str(tmp_path / "out"),
    )
    assert read_csv_records(tmp_path / "out") == [{"a": ' say "hi", ', "x": ""}]


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_refuses_to_overwrite_directory_with_unrelated_files(table, tmp_path, write):
    write_text_file(tmp_path, "thesis.txt", "irreplaceable")
    with pytest.raises(FileExistsError):
        write(table("a int", 1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_rejects_overlapping_input_and_output_paths(spark):
    require_disjoint_paths(spark, "/data/out", "/data/outside.csv")
    for output, source in [
        ("/data", "/data/in.csv"),
        ("file:/data/in/out", "/data/in/"),
    ]:
        with pytest.raises(ValueError, match="overlaps"):
            require_disjoint_paths(spark, output, source)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_raw_csv_columns_are_mapped_to_schema_by_header(spark, tmp_path, end):
    header = "\ufeffNote,Extra,Risk Score,Unit No"
    lines = [header, '"a,""b""\nc",x,1.5,0', "", " ,x,N/A,one", "NULL"]
    path = write_text_file(tmp_path, "raw.csv", end.join(lines) + end)
    expected = [(0, 1.5, 'a,"b"\nc'), (None, None, " "), (None, None, None)]
    assert_rows_equal(read_records(spark, path, SCORES_SCHEMA), expected)


@pytest.mark.parametrize("multiline", [True, False])
def test_schema_inference_ignores_null_markers(spark, tmp_path, multiline):
    path = write_text_file(
        tmp_path, "raw.csv", "n,x,No. Text,none\n3,1,1,\nN/A,2.5,b,NA\n"
    )
    df = read_csv(spark, path, multiline=multiline)
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "string"]
    assert_rows_equal(df, [(3, 1.0, "1", None), (None, 2.5, "b", None)])


def test_single_line_csv_is_splittable_and_parsed_once(spark, tmp_path):
    path = write_text_file(
        tmp_path, "raw.csv", "unitno,riskscore,note\n" + "1,2,three\n" * 3000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            read_csv(spark, path, SCORES_SCHEMA, multiline=False).rdd.getNumPartitions()
            > 4
        )
        materialized_df = read_records(spark, path, SCORES_SCHEMA, multiline=False)
    assert "FileScan" not in get_physical_plan(materialized_df)
    assert_rows_equal(materialized_df, [(1, 2.0, "three")] * 3000)


def test_record_with_extra_fields_raises_instead_of_truncating(spark, tmp_path):
    path = write_text_file(tmp_path, "raw.csv", "unitno,riskscore,note\n1,2,one,two\n")
    with pytest.raises(Exception, match="longer than its header"):
        read_csv(spark, path, SCORES_SCHEMA).select("unitno").collect()


@pytest.mark.parametrize(
    "document",
    [
        '[{"Unit No": 1, "Risk Score": 2.5, "note": "N/A"}, {"Unit No": 2, "note": null}]',
        '{"note": {"a": "N/A"}, "Unit No": {"b": 2, "a": 1}, "Risk Score": {"a": 2.5}}',
    ],
)
def test_record_and_column_oriented_json_yield_same_table(spark, tmp_path, document):
    path = write_text_file(tmp_path, "raw.json", document)
    assert_rows_equal(
        read_records(spark, path, SCORES_SCHEMA), [(1, 2.5, "N/A"), (2, None, None)]
    )
    inferred_df = read_json(spark, path)
    assert inferred_df.dtypes == [
        ("note", "string"),
        ("Risk Score", "double"),
        ("Unit No", "bigint"),
    ]
    assert_rows_equal(inferred_df, [("N/A", 2.5, 1), (None, None, 2)])


def test_invalid_inputs_raise_descriptive_errors(spark, table, tmp_path):
    write_table(table("unitno int", 1), str(tmp_path / "stored"))
    missing_column_paths = [
        write_text_file(tmp_path, "a.csv", "unitno\n1"),
        write_text_file(tmp_path, "a.json", "[{}]"),
    ]
    for path in [*missing_column_paths, str(tmp_path / "stored")]:
        with pytest.raises(ValueError, match="lacks the required columns.*riskscore"):
            read_records(spark, path, SCORES_SCHEMA)
    with pytest.raises(ValueError, match="Cannot read.*cut.json"):
        read_json(spark, write_text_file(tmp_path, "cut.json", '[{"a": 1'))
    with pytest.raises(ValueError, match="Cannot tell the format"):
        read_records(spark, write_text_file(tmp_path, "a.xlsx", "?"))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "licences")


def test_parquet_columns_are_matched_and_widened(spark, table, tmp_path):
    source_df = table(
        "NOTE string, `Unit No` int, riskscore float, other int", ("a", 1, 0.5, 9)
    )
    write_table(source_df, str(tmp_path / "stored"))
    df = read_records(spark, str(tmp_path / "stored"), SCORES_SCHEMA)
    assert df.schema == SCORES_SCHEMA
    assert_rows_equal(df, [(1, 0.5, "a")])


def test_run_dirs_are_unique_and_under_shared_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    run_dirs = {create_run_dir(spark, "job") for _ in range(2)}
    assert len(run_dirs) == 2
    assert all(run_dir.startswith(get_shared_dir(spark)) for run_dir in run_dirs)


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
