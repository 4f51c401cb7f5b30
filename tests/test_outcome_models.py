"""Tests for reports with no SQL equivalent, using in-memory results and holdout accuracy."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from hoistway.plans import incidents, keys
from hoistway.plans.evaluation_sql import BASELINE_PREDICTION_SCORES_SQL
from hoistway.plans.features_sql import DEVICE_FEATURES_SQL, DEVICE_HISTORY_FEATURES_SQL
from hoistway.plans.inspections_sql import CLEAN_INSPECTIONS_SQL
from tests.support import fetch_sql_rows


def test_approx_profiles_handle_edge_case_records(spark, awkward_dir):
    profile = keys.approx_key_profile(spark, awkward_dir).collect()
    assert len(profile) == 28
    for table, column, _, n_non_null, approx_distinct, _ in profile:
        rows = fetch_sql_rows(awkward_dir, f"SELECT {column} FROM {table}")
        non_null_values = [value for (value,) in rows if not pd.isna(value)]
        assert n_non_null == len(non_null_values)
        assert approx_distinct == pytest.approx(len(set(non_null_values)), rel=0.05)
    terms = {
        row.term
        for row in incidents.approx_incident_terms(spark, awkward_dir).collect()
    }
    assert {"door", "doors"} <= terms
    assert not {"the", "and", "elevator"} & terms
