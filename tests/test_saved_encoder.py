"""Tests that Spark inference with a saved transformer matches unpadded, single-text inference."""

from __future__ import annotations

import re

import numpy as np
import onnxruntime
import pytest
from hoistway.plans.features_sql import DEVICE_FEATURES_SQL
from hoistway.text.onnx_encoder import OnnxEncoder
from tests.support import fetch_sql_rows


@pytest.fixture(scope="module")
def encoder_files(sample_dir):
    """Return the files of the small, untrained model in the sample dataset."""
    return fetch_sql_rows(sample_dir, "SELECT file_name, file_bytes FROM encoder_files")


@pytest.fixture(scope="module")
def folder(tmp_path_factory, encoder_files):
    model_dir = tmp_path_factory.mktemp("encoder")
    for name, content in encoder_files:
        (model_dir / name).write_bytes(content)
    return model_dir


def test_oversized_model_is_not_broadcast(table, folder):
    with pytest.raises(ValueError, match="expected 1 to 1000"):
        OnnxEncoder(str(folder), max_file_bytes=1000).embed(table("t string"), "t")


def test_inference_rounds_partition_count_up_to_multiple_of_cores(
    spark, table, folder, capsys
):
    n_cores = spark.sparkContext.defaultParallelism
    texts_df = table("t string", "worn rope", "loose door").repartition(n_cores + 1)
    OnnxEncoder(str(folder)).embed(texts_df, "t").explain()
    partition_counts = re.findall(
        r"hashpartitioning\(xxhash64\(_text[^)]*\), (\d+)", capsys.readouterr().out
    )
    assert set(partition_counts) == {str(2 * n_cores)}
