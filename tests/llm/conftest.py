"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from hoistway.llm.components import EDGES_PER_TASK_SETTING
from hoistway.session import session_settings


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def few_links_per_task(spark):
    """Lower the edges-per-task limit so that small graphs exercise the multi-pass code path."""
    with session_settings(spark, {EDGES_PER_TASK_SETTING: "20"}):
        yield
