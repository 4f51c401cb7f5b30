"""Exactly-once upserts of micro-batches into a table with one row per key.

Records can be arbitrarily late, so no watermark could safely expire streaming state. State is kept
in the table instead. As in an LSM tree, each batch is reduced to one row per key and written as a
separate *run*, and runs are merged on read. Runs are compacted once the newer ones approach the
size of the preceding run, so the run count stays logarithmic and the cost of an upsert is roughly
proportional to its batch size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hoistway.operators.bounds import create_small_df
from hoistway.sources.tables import write_table
from hoistway.storage import join_path, read_text, total_bytes, write_text

_MERGE_RATIO = 2


class _Run(NamedTuple):
    slot: int
    size: int


class _Commit(NamedTuple):
    """Snapshot of the runs that make up the table after a batch, oldest first."""

    number: int = 0
    batch_id: int | None = None
    runs: Sequence[_Run] = ()


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read table in `<folder>/table`. Use `read` so that only committed runs are loaded.

    `combine` reduces rows to one per key in the table's `schema`, and must give the same result
    regardless of how its input is batched.
    """

    folder: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest snapshot, one row per key. It stays readable during the next upsert."""
        return self._combined(spark, self._commits(spark)[-1].runs)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch idempotently, for use with `foreachBatch`.

        New runs are written to slots not referenced by the last two commits, and become visible
        only once the next commit is written. Batch 0 resets the table.
        """
        spark = batch.sparkSession
        *_, last_commit = commits = self._commits(spark)
        if last_commit.batch_id == batch_id:
            return
        used_slots = {run.slot for commit in commits for run in commit.runs}
        free_slots = (slot for slot in count() if slot not in used_slots)
        older_runs = list(last_commit.runs) if batch_id else []
        newer_runs = [self._store(self.combine(batch), next(free_slots))]
        while older_runs and older_runs[-1].size <= _MERGE_RATIO * sum(
            run.size for run in newer_runs
        ):
            newer_runs.append(older_runs.pop())
        if len(newer_runs) > 1:
            newer_runs = [
                self._store(self._combined(spark, newer_runs), next(free_slots))
            ]
        commit = _Commit(last_commit.number + 1, batch_id, older_runs + newer_runs)
        write_text(spark, self._commit_path(commit.number), json.dumps(commit))

    def _commits(self, spark: SparkSession) -> list[_Commit]:
        """Load commits. They alternate between two files, so a torn write leaves the prior one."""
        commits = [_Commit()]
        for parity in range(2):
            text = read_text(spark, self._commit_path(parity))
            with suppress(json.JSONDecodeError):
                version, batch_id, runs = json.loads(text or "")
                commits.append(_Commit(version, batch_id, [_Run(*run) for run in runs]))
        return sorted(commits)

    def _store(self, rows: DataFrame, slot: int) -> _Run:
        write_table(rows, self._run_path(slot))
        return _Run(slot, total_bytes(rows.sparkSession, self._run_path(slot)))

    def _combined(self, spark: SparkSession, runs: Sequence[_Run]) -> DataFrame:
        if not runs:
            return create_small_df(spark, [], self.schema)
        df = spark.read.schema(self.schema).parquet(
            *[self._run_path(run.slot) for run in runs]
        )
        return df if len(runs) == 1 else self.combine(df)

    def _run_path(self, slot: int) -> str:
        return join_path(self.folder, "table", f"run-{slot}")

    def _commit_path(self, version: int) -> str:
        return join_path(self.folder, "table", f"commit-{version % 2}.json")
