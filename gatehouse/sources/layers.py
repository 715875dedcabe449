"""A run's output directory: one CSV dataset per layer and per quarantine."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.columns import coerce_numbers
from gatehouse.runtime.actions import map_concurrently
from gatehouse.runtime.files import HadoopPath
from gatehouse.schema import NUMERIC_COLUMNS
from gatehouse.sources.csv_files import read_csv, write_csv

COMBINED = "combined"
CLEANED = "cleaned"
TRANSFORMED = "transformed"
HASHED = "hashed"

FAILED_VALIDATION = "failed_validation"
FAILED_CLEANING = "failed_cleaning"
FAILED_ADDITIONAL_CLEANING = "failed_additional_cleaning"
FAILED_DUPLICATES = "failed_duplicates"
FAILED_ANOMALIES = "failed_anomalies"
FAILED_TRANSFORM_DUPLICATES = "failed_transform_duplicates"
FAILED_RECORDS = "failed_records"

# Quarantine datasets in the order their data quality checks run, and the datasets written by each run mode.
FULL_RUN_REJECTS = (
    FAILED_VALIDATION,
    FAILED_CLEANING,
    FAILED_DUPLICATES,
    FAILED_ANOMALIES,
)
STANDALONE_REJECTS = (
    FAILED_VALIDATION,
    FAILED_DUPLICATES,
    FAILED_ANOMALIES,
    FAILED_ADDITIONAL_CLEANING,
)
LAYERS = (COMBINED, CLEANED, TRANSFORMED, HASHED)
FULL_RUN_DATASETS = (
    *LAYERS,
    *FULL_RUN_REJECTS,
    FAILED_TRANSFORM_DUPLICATES,
    FAILED_RECORDS,
)
STANDALONE_DATASETS = (*LAYERS, *STANDALONE_REJECTS, FAILED_TRANSFORM_DUPLICATES)
ALL_DATASETS = (*FULL_RUN_DATASETS, FAILED_ADDITIONAL_CLEANING)

RUN_FILE = "_RUN.json"


def read_layer(
    spark: SparkSession, path: str, *, numbers: bool = True, verbatim: bool = False
) -> DataFrame:
    """Read stored sales, parsing ``month`` as a date.

    Args:
        numbers: Cast area, lease years and price to numbers instead of leaving them as strings.
        verbatim: Return strings exactly as written, even if they match a missing-value marker.
    """
    df = read_csv(spark, path, verbatim=verbatim).withColumn(
        "month", F.to_date("month")
    )
    if not numbers:
        return df
    return coerce_numbers(
        df,
        [name for name in (*NUMERIC_COLUMNS, "lease_end_year") if name in df.columns],
    )


class Run(NamedTuple):
    """Lineage metadata stored with every dataset: the IDs of the run that wrote it and of its upstream run."""

    id: str
    input_id: str | None

    @classmethod
    def after(cls, upstream: "Run | None" = None) -> "Run":
        """Create a run that consumes the output of ``upstream``, if given."""
        return cls(uuid4().hex, upstream and upstream.id)

    @classmethod
    def that_wrote(cls, spark: SparkSession, path: str) -> "Run | None":
        """Return the run that wrote a dataset, or None if the dataset has no run metadata."""
        run_file = HadoopPath(spark, f"{path}/{RUN_FILE}")
        return cls(**json.loads(run_file.read_text())) if run_file.exists() else None


@dataclass(frozen=True)
class OutputFolder:
    """Named datasets under ``root``, written as gzipped CSV if ``compressed`` is set."""

    spark: SparkSession
    root: str
    compressed: bool = False

    def path(self, name: str) -> str:
        """Return the path of a dataset."""
        return f"{self.root}/{name}"

    def write(
        self, datasets: Mapping[str, DataFrame], run: Run | None = None
    ) -> dict[str, int]:
        """Overwrite the datasets concurrently and return their record counts."""
        sidecars = {RUN_FILE: json.dumps((run or Run.after())._asdict())}
        write = partial(write_csv, compressed=True) if self.compressed else write_csv
        return map_concurrently(
            lambda name, df: write(df, self.path(name), sidecars), datasets
        )

    def read(
        self, name: str, *, numbers: bool = True, verbatim: bool = False
    ) -> DataFrame:
        """Read a dataset by name. See :func:`read_layer`."""
        return read_layer(
            self.spark, self.path(name), numbers=numbers, verbatim=verbatim
        )

    def holds(self, name: str) -> bool:
        """Check whether a dataset has been written, even if it is empty."""
        return HadoopPath(self.spark, self.path(name)).holds_data()

    def count(self, names: Iterable[str]) -> dict[str, int | None]:
        """Return each dataset's record count, or None for datasets that have not been written."""

        def count_records(name: str, path: str) -> int | None:
            return (
                read_csv(self.spark, path, verbatim=True).count()
                if self.holds(name)
                else None
            )

        return map_concurrently(
            count_records, {name: self.path(name) for name in names}
        )
