"""Parquet datasets updated through atomic commits.

Each commit (or step) writes new directories, then a small manifest listing the active ones. Readers use the latest
manifest, so an interrupted commit is invisible and safe to retry. Only one writer may be active at a time.
Directories that the latest manifest does not reference are left for the owner to expire; manifests must be retained.

A dataset may be partitioned, for example by sale month, so that a commit reads and writes only affected partitions.
"""

import hashlib
import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatehouse.operators.sieve import Sieve
from gatehouse.operators.skew import hash_key
from gatehouse.runtime.actions import map_concurrently
from gatehouse.runtime.files import HadoopPath
from gatehouse.runtime.scratch import write_partitioned

# Compact this many parts at one level into one at the next, so manifest size is logarithmic in the number of commits.
PARTS_PER_MERGE = 8

_WHOLE = "all"
_SECTION = "section"
_HASH = "__key_hash"
_VERSION = "__version"


class DatasetChange(NamedTuple):
    """The change that a commit applies to one dataset.

    Attributes:
        rows: The rows to append.
        section: The partition expression, yielding letters, digits and hyphens. Must not vary across a dataset's changes.
        replaces: The partitions to overwrite, or True to overwrite the whole dataset.
        condense: A function that drops obsolete rows during compaction.
        carried: Rows retained from the overwritten partitions. They are already partitioned and are not shuffled.
    """

    rows: DataFrame
    section: Column | None = None
    replaces: Collection[str] | bool = ()
    condense: Callable[[DataFrame], DataFrame] | None = None
    carried: DataFrame | None = None


def month_partition() -> Column:
    """Return the expression that partitions sales by month."""
    return F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("none"))


class DatasetStore:
    """A store of named datasets under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.step_count = self._completed_steps()
        self._datasets = (
            self._manifest(self.step_count - 1)["datasets"] if self.step_count else {}
        )

    def has_step(self, label: str) -> bool:
        """Check whether a commit with this label has completed."""
        attempts = map(int, HadoopPath(self.spark, self._attempts_of(label)).names())
        return any(
            version < self.step_count and self._manifest(version)["label"] == label
            for version in attempts
        )

    def holds(self, name: str) -> bool:
        """Check whether a dataset has been written, even if it is empty."""
        return name in self._datasets

    def parts(self, name: str) -> dict[str, list]:
        """Map each partition to the directory and compaction level of its parts, oldest first."""
        return self._datasets.get(name, {}).get("parts", {})

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a dataset or selected partitions as of the latest commit. Raise ``KeyError`` if it was never written."""
        selected = [
            parts
            for partition, parts in self.parts(name).items()
            if partitions is None or partition in partitions
        ]
        return self._scan(
            name, StructType.fromJson(self._datasets[name]["schema"]), selected
        )

    def commit(self, label: str, changes: Mapping[str, DatasetChange]) -> None:
        """Apply changes to multiple datasets atomically."""
        datasets = self._datasets | map_concurrently(self._apply, changes)
        attempt_marker = HadoopPath(
            self.spark, f"{self._attempts_of(label)}/{self.step_count}"
        )
        if not attempt_marker.exists():
            attempt_marker.create_empty()
        self._manifest_of(self.step_count).create_text(
            json.dumps({"label": label, "datasets": datasets})
        )
        self._datasets, self.step_count = datasets, self.step_count + 1

    def _apply(self, name: str, change: DatasetChange) -> dict:
        df, section, replaces, compact, retained_df = change
        parts = (
            {}
            if replaces is True
            else {k: list(v) for k, v in self.parts(name).items() if k not in replaces}
        )
        written_dirs, level = self._write(name, df, section, retained_df), 0
        while written_dirs:
            to_compact = []
            for partition, part_dir in written_dirs.items():
                parts.setdefault(partition, []).append([part_dir, level])
                if (
                    len(
                        level_parts := [
                            part for part in parts[partition] if part[1] == level
                        ]
                    )
                    >= PARTS_PER_MERGE
                ):
                    to_compact.append(level_parts)
                    del parts[partition][-len(level_parts) :]
            if not to_compact:
                break
            merged_df = self._scan(name, df.schema, to_compact)
            written_dirs, level = (
                self._write(
                    name, compact(merged_df) if compact else merged_df, section
                ),
                level + 1,
            )
        return {"parts": parts, "schema": df.schema.jsonValue()}

    def _write(
        self,
        name: str,
        rows: DataFrame,
        section: Column | None,
        carried: DataFrame | None = None,
    ) -> dict[str, str]:
        """Write to a new directory and return the relative path of each partition."""
        dir_name = f"{self.step_count:010d}-{uuid4().hex}"
        path = f"{self.root}/{name}/{dir_name}"
        if section is None:
            (rows if carried is None else rows.unionByName(carried)).write.parquet(path)
            return {_WHOLE: dir_name}
        rows = rows.withColumn(_SECTION, section).hint("rebalance", _SECTION)
        if carried is not None:
            rows = rows.unionByName(carried.withColumn(_SECTION, section))
        write_partitioned(rows, path, _SECTION)
        return {
            entry.partition("=")[2]: f"{dir_name}/{entry}"
            for entry in HadoopPath(self.spark, path).names()
        }

    def _scan(
        self, name: str, schema: StructType, part_groups: Sequence[list]
    ) -> DataFrame:
        paths = [
            f"{self.root}/{name}/{part_dir}"
            for parts in part_groups
            for part_dir, _ in parts
        ]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _attempts_of(self, label: str) -> str:
        """Return the directory of commit attempt markers for a label. Only the manifest confirms completion."""
        return f"{self.root}/_labels/{hashlib.sha256(label.encode()).hexdigest()}"

    def _manifest(self, version: int) -> dict:
        return json.loads(self._manifest_of(version).read_text())

    def _manifest_of(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_manifests/{version:010d}.json")

    def _completed_steps(self) -> int:
        """Count completed commits. Manifests are numbered consecutively, so a binary search avoids listing them all."""
        upper_bound = 1
        while self._manifest_of(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not self._manifest_of(version).exists(),
        )


class KeyedTable:
    """A :class:`DatasetStore` dataset with one current row per key. The key must determine the partition (``section``).

    Uses merge-on-read: an upsert writes only changed rows, and reads return the latest row per key. Superseded rows
    are removed when a partition is compacted.
    """

    def __init__(
        self,
        store: DatasetStore,
        name: str,
        keys: Sequence[str],
        section: Column | None = None,
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.section = section

    def read(
        self,
        partitions: Collection[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the latest row per key from some or all partitions. Keys written only once are not shuffled.

        ``key_filter`` must keep or drop all rows of a given key together.
        """
        df = self.store.read(self.name, partitions)
        df = key_filter(df) if key_filter else df
        if any(len(parts) > 1 for parts in self.store.parts(self.name).values()):
            duplicate_filter = Sieve.of_repeated([_HASH], df)
            df = duplicate_filter.missed(df).unionByName(
                self._newest(duplicate_filter.caught(df))
            )
        return df.drop(_HASH, _VERSION)

    def upsert(
        self,
        rows: DataFrame,
        replaces: Collection[str] = (),
        carried: DataFrame | None = None,
    ) -> dict[str, DatasetChange]:
        """Build the change that upserts ``rows`` (one per key) in the store's next commit.

        ``carried`` contains the current rows of other keys to retain in the overwritten partitions.
        """
        metadata = {_HASH: hash_key(self.keys), _VERSION: F.lit(self.store.step_count)}
        carried = None if carried is None else carried.withColumns(metadata)
        return {
            self.name: DatasetChange(
                rows.withColumns(metadata),
                self.section,
                replaces,
                self._newest,
                carried,
            )
        }

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(_HASH, *self.keys).orderBy(F.desc(_VERSION))
        )
        return (
            rows.withColumn("__age", row_number)
            .filter(F.col("__age") == 1)
            .drop("__age")
        )
