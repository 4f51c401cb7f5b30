"""Job options for reading, parsing and cleaning raw records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoistway.schemas import INSPECTION_TYPE, OUTCOME, TABLES
from hoistway.sources.tables import read_records


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading raw records.

    `single_line_csv` lets Spark split a CSV file across tasks. Enable it only if no field
    contains a line break.
    """

    single_line_csv: bool = False

    def read(
        self, spark: SparkSession, path: str, table: str, keep_undeclared: bool = False
    ) -> DataFrame:
        """Read the records at `path` using the declared schema of `table`."""
        return read_records(
            spark,
            path,
            TABLES[table],
            multiline=not self.single_line_csv,
            undeclared=keep_undeclared,
        )


@dataclass(frozen=True)
class ParseOptions(ReadOptions):
    """Parsing options. `time_formats` lists Spark patterns to try after the three defaults."""

    time_formats: Sequence[str] = ()


@dataclass(frozen=True)
class CleaningOptions(ParseOptions):
    """Row count thresholds below which outcomes and inspection types collapse into `Other`."""

    min_outcome_rows: int = 500
    min_type_rows: int = 250

    def min_rows(self, col_name: str) -> int:
        return {OUTCOME: self.min_outcome_rows, INSPECTION_TYPE: self.min_type_rows}[
            col_name
        ]
