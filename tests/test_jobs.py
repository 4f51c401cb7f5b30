"""End-to-end job tests from raw files to written outputs, mostly run through the CLI."""

from __future__ import annotations

import csv
import gzip
import json

import pytest

from hoistway.catalog import JOBS, REPORTS
from hoistway.cli import main
from hoistway.operators.aggregates import PART_BYTES
from hoistway.plans import rebuild
from hoistway.plans.embeddings_sql import DEVICE_EMBEDDINGS_SQL
from hoistway.plans.exported import read_training_export
from hoistway.plans.features_sql import DEVICE_FEATURES_SQL
from hoistway.plans.incidents_sql import DEVICE_NARRATIVES_SQL
from hoistway.plans.inspections_sql import (
    CLEAN_INSPECTIONS_SQL,
    INSPECTION_INDICATORS_SQL,
)
from hoistway.plans.orders_sql import CLEAN_ORDERS_SQL
from hoistway.plans.outputs import read_names
from hoistway.plans.register import read_register
from hoistway.schemas import TABLES
from tests.awkward_records import make_edge_case_tables
from tests.support import (
    assert_rows_equal,
    read_csv_records,
    fetch_sql_rows,
    write_parquet,
    write_tables,
)

DEVICE_ID_COLUMN = "elevatingdevicesnumber"


@pytest.fixture
def run(spark):
    def run_cli(*args) -> None:
        assert main([str(arg) for arg in args], spark) == 0

    return run_cli


def test_register_built_from_raw_files_feeds_downstream_jobs(spark, run, tmp_path):
    licences = tmp_path / "licence.csv"
    installed = tmp_path / "installed.json"
    licences.write_text(
        "LICENSE STATUS,Elevating Devices Number,Location of the Elevating Device,"
        "License Expiry Date,License Holder Address,Billing Address\n"
        'ACTIVE,0,1 A ST,soon,"x\ny",\nACTIVE,1,2 A ST,1-Apr-23,,\nLAPSED,2,3 A ST,0,,\n'
    )
    defaults = {
        "Device Status": "Active",
        "DeviceType": "LULA Elevator",
        "owner address": "N/A",
    }
    devices = [
        {DEVICE_ID_COLUMN: n, "Location of Device": "1 A STREET", **defaults}
        for n in range(3)
    ]
    installed.write_text(json.dumps(devices))
    for _ in range(2):
        run("register", licences, installed, tmp_path / "register")
    assert [
        row[DEVICE_ID_COLUMN] for row in read_csv_records(tmp_path / "register")
    ] == ["0"]

    inspections = tmp_path / "inspections.parquet"
    alterations = tmp_path / "alterations.parquet"
    write_parquet(
        inspections, "inspections", [(n, 0, None, None, "ab"[n // 3]) for n in range(4)]
    )
    register = tmp_path / "register"
    run(
        "register-inspections", register, inspections, tmp_path / "a", "--rare-share=.5"
    )
    joined_df = spark.read.parquet(str(tmp_path / "a" / "register_inspections"))
    assert_rows_equal(
        joined_df.select(
            "owneraddress", "licenseholderaddress", "inspectionoutcome"
        ).distinct(),
        [("N/A", "x\ny", "a"), ("N/A", "x\ny", "Other")],
    )
    write_parquet(alterations, "alterations", [(0, None, None)] * 2)
    run("frequent-alterations", register, alterations, tmp_path / "b", "--more-than=1")
    assert spark.read.parquet(str(tmp_path / "b" / "frequent_alterations")).count() == 2

    run("expiry-calendar", licences, tmp_path / "c")
    assert (
        read_csv_records(tmp_path / "c" / "by_calendar_month")[3]["n_licences"] == "1"
    )
    (invalid_row,) = read_csv_records(tmp_path / "c" / "unreadable_expiry")
    assert invalid_row["licenseexpirydate"] == "soon"


def test_clean_orders_writes_rows_in_chronological_order(
    run, tmp_path, caplog, large_table_paths
):
    (tmp_path / "order.csv").write_text(
        "Inspection Number,Date of Issue,Directive,Inspections additional information,"
        "Risk Score,elevating devices number\n"
        '1,someday,a,b,1,1\n2,10/1/2015," say ""hi""\nnow ",,,1\n3,2015-02-01,a,b,2,1\n4,,a,b,,2\n'
    )
    run("clean-orders", tmp_path / "order.csv", tmp_path / "out")
    output_rows = read_csv_records(tmp_path / "out" / "orders")
    assert [row["inspectionnumber"] for row in output_rows] == ["3", "2", "1", "4"]
    assert output_rows[1]["issued_at"] == "2015-10-01 00:00:00"
    assert output_rows[1]["directivewithinformation"] == ' say "hi"\nnow   '
    (invalid_row,) = read_csv_records(tmp_path / "out" / "unreadable_dates")
    assert invalid_row["dateofissue"] == "someday"
    assert "Found 1 rows with unreadable dateofissue" in caplog.text


def test_impute_risk_writes_unscored_orders_separately(spark, run, tmp_path):
    scores = [(1, 2.0), (1, None), (2, None)]
    rows = [
        (n, device, "0", "a", "b", score) for n, (device, score) in enumerate(scores)
    ]
    write_parquet(tmp_path / "orders.parquet", "inspection_orders", rows)
    run("impute-risk", tmp_path / "orders.parquet", tmp_path / "out")
    scored_df = spark.read.parquet(
        str(tmp_path / "out" / "imputed_orders" / "scored=true")
    )
    assert_rows_equal(
        scored_df.select("riskscore", "score_source"), [(2.0, "own"), (2.0, "device")]
    )
    (unscored_row,) = read_csv_records(tmp_path / "out" / "unscored_orders")
    assert list(unscored_row.values()) == ["2", "2", "0", "a", "b", ""]


def test_ingested_inspections_can_be_cleaned(run, tmp_path):
    (tmp_path / "in").mkdir()
    header = "Inspection Number,Elevating Devices Number,Earliest_Inspection_Date,Inspection Type"
    (tmp_path / "in" / "a.csv").write_text(
        f"{header},Inspection Outcome\n1,0,2/1/2015,Visit,Ok\n"
    )
    (tmp_path / "in" / "b.csv").write_text(f"{header},Region No.\n2,0,1/1/2015,N/A,5\n")
    run("ingest", tmp_path / "in", tmp_path / "ingested")
    run("clean-inspections", tmp_path / "ingested" / "records", tmp_path / "out")
    assert [
        list(row.values()) for row in read_csv_records(tmp_path / "out" / "inspections")
    ] == [
        ["2", "0", "2015-01-01 00:00:00", "", ""],
        ["1", "0", "2015-02-01 00:00:00", "Visit", "Other"],
    ]


def test_indicator_column_names_are_case_sensitive(spark, run, tmp_path):
    rows = [(0, 0, None, "a.b", None), (1, None, None, "A.B", "rare")]
    write_parquet(tmp_path / "inspections.parquet", "inspections", rows)
    run("indicators", tmp_path / "inspections.parquet", tmp_path / "out")
    names = read_names(spark, str(tmp_path / "out" / "indicator_names.json"))
    assert names == [
        "INSPECTIONTYPE_A.B",
        "INSPECTIONTYPE_a.b",
        "INSPECTIONOUTCOME_Other",
    ]
    header = [*names, DEVICE_ID_COLUMN, "inspectionnumber"]
    assert read_csv_records(tmp_path / "out" / "indicators") == [
        dict(zip(header, ["", "1", "", "0", "0"])),
        dict(zip(header, ["1", "", "1", "", "1"])),
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_large_embedding_export_is_compressed_losslessly(
    spark, run, awkward_dir, tmp_path
):
    tables = ("inspections", "inspection_orders", "encoder_tokens")
    sources = [f"{awkward_dir}/{name}.parquet" for name in tables]
    export_dir = tmp_path / "embedded"
    run("embeddings", *sources, tmp_path, "--max-plain-rows", 1)
    records = []
    for part_file in export_dir.glob("part-*"):
        with gzip.open(part_file, "rt", encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    vectors = {
        row[0]: row[-1] for row in fetch_sql_rows(awkward_dir, DEVICE_EMBEDDINGS_SQL)
    }
    inputs = {
        row[DEVICE_ID_COLUMN]: row.inputs
        for row in read_training_export(spark, str(export_dir)).collect()
    }
    assert sorted(int(record[DEVICE_ID_COLUMN]) for record in records) == sorted(
        vectors
    )
    for record in records:
        embedding = [float(record[f"EMBEDDING - {index}"]) for index in range(384)]
        assert embedding == pytest.approx(
            vectors[int(record[DEVICE_ID_COLUMN])], rel=1e-6
        )
        assert embedding == inputs[int(record[DEVICE_ID_COLUMN])][-384:]


def test_wide_exports_match_reference_values_per_device(
    spark, run, awkward_dir, tmp_path
):
    tables = ("inspections", "inspection_orders", "encoder_tokens")
    sources = [f"{awkward_dir}/{name}.parquet" for name in tables]
    run("features", *sources[:2], tmp_path)
    run("embeddings", *sources, tmp_path)
    names = read_names(spark, str(tmp_path / "feature_names.json"))
    outcomes = read_names(spark, str(tmp_path / "labels.json"))
    feature_rows = {
        int(row[DEVICE_ID_COLUMN]): row
        for row in read_csv_records(tmp_path / "features")
    }
    embedding_rows = {
        int(row[DEVICE_ID_COLUMN]): row
        for row in read_csv_records(tmp_path / "embedded")
    }
    vectors = {
        row[0]: row[-1] for row in fetch_sql_rows(awkward_dir, DEVICE_EMBEDDINGS_SQL)
    }
    training_rows = read_training_export(spark, str(tmp_path / "embedded")).collect()
    inputs = {row[DEVICE_ID_COLUMN]: row.inputs for row in training_rows}
    assert (
        feature_rows.keys() == embedding_rows.keys() == vectors.keys() == inputs.keys()
    )
    expected = fetch_sql_rows(awkward_dir, DEVICE_FEATURES_SQL)
    for device, features, counts, outcome, label, text in expected:
        dense_counts = {**dict.fromkeys(names, 0), **dict(zip(features, counts))}
        expected_row = {
            DEVICE_ID_COLUMN: device,
            **dense_counts,
            "label": label,
            "directivewithinformation": text,
        }
        assert list(feature_rows[device].items()) == [
            (name, str(value)) for name, value in expected_row.items()
        ]
        assert outcomes[label] == outcome
        embedding = [
            float(embedding_rows[device].pop(f"EMBEDDING - {index}"))
            for index in range(384)
        ]
        assert embedding == pytest.approx(vectors[device], rel=1e-6)
        assert embedding_rows[device] == feature_rows[device]
        assert inputs[device] == [*dense_counts.values(), *embedding]


def test_predict_applies_saved_model_to_new_records(spark, run, awkward_dir, tmp_path):
    run("fit", f"{awkward_dir}/inspections.parquet", tmp_path / "model")
    rows = [
        (n, n, None, kind, None)
        for n, kind in enumerate(["Never Seen", None, "Partial Test"])
    ]
    write_parquet(tmp_path / "new.parquet", "inspections", rows)
    run("predict", tmp_path / "model", tmp_path / "new.parquet", tmp_path / "out")
    predictions_df = spark.read.parquet(str(tmp_path / "out" / "next_outcomes"))
    unseen_row, null_row, known_row = sorted(predictions_df.collect())
    assert unseen_row[1:] == null_row[1:] != known_row[1:]
    assert 0 < known_row.probability < 1

    subset_rows = [
        row for row in make_edge_case_tables()["inspections"] if row[1] in range(10, 20)
    ]
    write_parquet(tmp_path / "few.parquet", "inspections", subset_rows)
    run("predict", tmp_path / "model", tmp_path / "few.parquet", tmp_path / "alone")
    run(
        "predict",
        tmp_path / "model",
        f"{awkward_dir}/inspections.parquet",
        tmp_path / "all",
    )
    subset_df, full_df = (
        spark.read.parquet(str(tmp_path / name / "next_outcomes"))
        for name in ("alone", "all")
    )
    assert_rows_equal(
        subset_df, full_df.filter(f"{DEVICE_ID_COLUMN} BETWEEN 10 AND 19").collect()
    )


@pytest.mark.parametrize(
    ("job", "table", "time"),
    [
        ("orders", "inspection_orders", "issued_at"),
        ("inspections", "inspections", "inspected_at"),
    ],
)
def test_cleaning_options(run, tmp_path, job, table, time):
    header = ",".join(["Site No.", *TABLES[table].names])
    (tmp_path / "raw.csv").write_text(
        f"{header}\n007,1,2,2015-01-01T10:00:00\n,2,2,1/2/2015\n"
    )
    options = [
        "--keep-undeclared",
        "--single-line-csv",
        "--time-formats",
        "yyyy-MM-dd'T'HH:mm:ss",
    ]
    run(f"clean-{job}", tmp_path / "raw.csv", tmp_path / "out", *options)
    output_rows = [
        (row[time], row["SITENO."]) for row in read_csv_records(tmp_path / "out" / job)
    ]
    assert output_rows == [("2015-01-01 10:00:00", "007"), ("2015-01-02 00:00:00", "")]
    assert read_csv_records(tmp_path / "out" / "unreadable_dates") == []


def test_register_can_keep_undeclared_columns(spark, run, tmp_path):
    header = ",".join([*TABLES["licences"].names, "Note", "Fee"])
    (tmp_path / "licence.csv").write_text(f"{header}\n0,1 A ST,ACTIVE,,,,licensed,10\n")
    values = [0, "1 A ST", "Active", "LULA Elevator", None, 5.50]
    device = dict(zip([*TABLES["installations"].names, "note"], values))
    (tmp_path / "installed.json").write_text(json.dumps([device]))
    inputs = tmp_path / "licence.csv", tmp_path / "installed.json"
    run("register", *inputs, tmp_path / "out", "--keep-undeclared")
    register_df = read_register(spark, str(tmp_path / "out"))
    assert_rows_equal(
        register_df.select(DEVICE_ID_COLUMN, "NOTE_x", "NOTE_y", "FEE"),
        [(0, "5.5", "licensed", "10")],
    )


def test_narrative_parts_concatenate_to_full_narratives(spark, tmp_path):
    incidents = [
        (n, n % 2 if n < 20 else 7, f"{n} " + "word " * 2000) for n in range(300)
    ]
    data_dir = write_tables(tmp_path, incidents=incidents)
    parts = sorted(REPORTS["device_narrative_parts"](spark, data_dir).collect())
    assert [row[:2] for row in parts] == [(0, 0), (1, 0), (7, 0), (7, 1), (7, 2)]
    assert max(len(row.narratives) for row in parts) < PART_BYTES + 10_010
    for device, n_narratives, text in fetch_sql_rows(data_dir, DEVICE_NARRATIVES_SQL):
        device_parts = [row for row in parts if row[DEVICE_ID_COLUMN] == device]
        assert sum(row.n_narratives for row in device_parts) == n_narratives
        assert " ".join(row.narratives for row in device_parts) == text


def test_rebuild_reruns_only_stages_with_changed_inputs(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    output = tmp_path / "out"
    rebuild.run_rebuild(spark, data_dir, str(output))
    original_files = sorted((output / "clean_inspections").iterdir())
    late_file = tmp_path / "data" / "inspection_orders.parquet" / "late.parquet"
    write_parquet(late_file, "inspection_orders", [(1, 1, None, None, None, None)])
    summary = rebuild.run_rebuild(spark, data_dir, str(output)).collect()
    assert ("clean_orders", 1, 1, 1, 3) in summary
    assert sorted((output / "clean_inspections").iterdir()) == original_files


@pytest.mark.parametrize("with_devices", [False, True])
def test_rebuild_preserves_duplicates_and_null_device_ids(
    spark, tmp_path, with_devices
):
    rows = [(1, None, None, "Stray", None)] * 2
    if with_devices:
        rows += [(2, 7, None, None, None)] * 2 + [
            (3, 7, "2015-01-01", "Latest", "Passed")
        ]
    data_dir = write_tables(tmp_path / "data", inspections=rows)
    output = tmp_path / "out"
    summary = rebuild.run_rebuild(spark, data_dir, str(output)).collect()
    assert ("clean_inspections", 2, len(rows), int(with_devices), 0) in summary
    for name, sql in (
        ("inspection_indicators", INSPECTION_INDICATORS_SQL),
        ("device_features", DEVICE_FEATURES_SQL),
    ):
        assert_rows_equal(
            spark.read.parquet(str(output / name)), fetch_sql_rows(data_dir, sql)
        )


def test_rebuild_validates_all_inputs_before_writing(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data")
    write_parquet(
        tmp_path / "data" / "encoder_tokens.parquet" / "part-0.parquet",
        "stop_words",
        [],
    )
    assert main(["rebuild", data_dir, str(tmp_path / "out")], spark) == 1
    assert "lacks the required columns" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_lists_shows_and_writes_reports(run, awkward_dir, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        REPORTS
    )
    run("report", "licence_status_profile", awkward_dir)
    assert "TERMINATED" in capsys.readouterr().out
    run(
        "report",
        "earliest_orders",
        awkward_dir,
        "--output",
        tmp_path,
        "--output-format=csv",
    )
    assert len(read_csv_records(tmp_path)) == 5


@pytest.mark.parametrize("command", [[], *([name] for name in JOBS)])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "output" in capsys.readouterr().out
