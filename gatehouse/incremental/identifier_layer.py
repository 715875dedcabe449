"""A persisted layer of records with resale identifiers that supports late-arriving sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.months import is_in_months
from gatehouse.operators.identifiers import with_identifier
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.runtime.files import HadoopPath
from gatehouse.runtime.scratch import scratch_scope, stage
from gatehouse.schema import (
    IDENTIFIER,
    INGEST_METADATA_COLUMNS,
    RECORD_SCHEMA,
    SALE_COLUMNS,
)

LAYER_SCHEMA = f"{RECORD_SCHEMA}, {IDENTIFIER} string"
CHANGES_SCHEMA = (
    "record_id long, month date, old_identifier string, new_identifier string"
)


class IdentifierLayer:
    """Records and their identifiers, partitioned by sale month.

    An identifier encodes a monthly mean price, so a late-arriving sale can only change identifiers
    in its own month. Adding a batch therefore rebuilds only the partitions that receive new records.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.records_path = f"{root}/records"
        self.changes_path = f"{root}/identifier_changes"

    def records(self) -> DataFrame:
        """Return the stored records with their identifiers. Filtering on ``month`` enables partition pruning."""
        return self._read(self.records_path, LAYER_SCHEMA)

    def changes(self) -> DataFrame:
        """Return the old and new identifier of each stored record whose identifier was changed by a batch."""
        return self._read(self.changes_path, CHANGES_SCHEMA).distinct()

    def add(self, batch: DataFrame) -> list[date]:
        """Insert the batch's new records, skipping those with a null month, and return the rebuilt months.

        Changes are logged before partitions are overwritten, so none are lost if the job fails and is rerun.
        """
        incoming = batch.select(*INGEST_METADATA_COLUMNS, *SALE_COLUMNS).withColumn(
            "month", F.trunc("month", "month")
        )
        incoming = incoming.filter(F.col("month").isNotNull())
        with scratch_scope(self.spark):
            if not HadoopPath(self.spark, self.records_path).holds_data():
                self._replace_months(with_identifier(incoming))
                return _collect_distinct_months(incoming)

            existing = self.records()
            new_records = stage(
                incoming.join(
                    existing.filter(
                        is_in_months("month", _collect_distinct_months(incoming))
                    ),
                    "record_id",
                    "anti",
                )
            )
            months = _collect_distinct_months(new_records)
            if months:
                affected = existing.filter(
                    is_in_months("month", months)
                ).withColumnRenamed(IDENTIFIER, "old_identifier")
                # Materialise first, because the source partitions are about to be overwritten.
                rebuilt = stage(
                    with_identifier(
                        affected.unionByName(new_records, allowMissingColumns=True)
                    )
                )
                self._log_changes(rebuilt)
                self._replace_months(rebuilt.drop("old_identifier"))
            return months

    def _log_changes(self, rebuilt: DataFrame) -> None:
        """Log changed identifiers. Null identifiers never change, as being null depends only on the record itself."""
        changed = rebuilt.filter(F.col("old_identifier") != F.col(IDENTIFIER))
        changed = changed.select(
            "record_id",
            "month",
            "old_identifier",
            F.col(IDENTIFIER).alias("new_identifier"),
        )
        changed.write.parquet(self.changes_path, mode="append")

    def _replace_months(self, records: DataFrame) -> None:
        """Overwrite month partitions. Range partitioning limits file counts while splitting large months across tasks."""
        writer = records.repartitionByRange("month", "record_id").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.records_path, mode="overwrite", partitionBy="month")

    def _read(self, path: str, schema: str) -> DataFrame:
        if not HadoopPath(self.spark, path).holds_data():
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)


def _collect_distinct_months(records: DataFrame) -> list[date]:
    """Collect the distinct months in order. The result size is bounded by the partition count, not the row count."""
    return sorted(row.month for row in records.select("month").distinct().collect())
