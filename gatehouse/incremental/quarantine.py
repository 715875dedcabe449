"""Quarantine records that fail validation, with support for repair and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.text import normalize_string
from gatehouse.operators.columns import with_columns_evaluated_once
from gatehouse.operators.row_gates import validate
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.schema import FAIL_REASON
from gatehouse.sources.store import DatasetChange, DatasetStore

REPAIRED_COLUMNS = ("town", "flat_type", "flat_model", "storey_range")

_LOOSE_STOREY_RANGE_PATTERN = r"\A([0-9]{1,2})(?: TO |-)([0-9]{1,2})\z"


def repair_formatting(sales: DataFrame) -> DataFrame:
    """Trim and uppercase the validated text fields, and rewrite storey ranges such as ``4-6`` as ``04 TO 06``."""
    low, high = (
        F.lpad(
            F.regexp_extract("storey_range", _LOOSE_STOREY_RANGE_PATTERN, group), 2, "0"
        )
        for group in (1, 2)
    )
    formatted_range = F.when(
        F.col("storey_range").rlike(_LOOSE_STOREY_RANGE_PATTERN),
        F.concat(low, F.lit(" TO "), high),
    )
    normalized = with_columns_evaluated_once(
        sales, **{name: normalize_string(name) for name in REPAIRED_COLUMNS}
    )
    return with_columns_evaluated_once(
        normalized, storey_range=F.coalesce(formatted_range, "storey_range")
    )


class Quarantine:
    """Store each validated record exactly once, in either the passed or the rejected dataset.

    Both datasets are updated in a single atomic :class:`~gatehouse.sources.store.DatasetStore` commit,
    so an interrupted job never duplicates or loses a record.
    """

    def __init__(self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY):
        self._store = DatasetStore(spark, root)
        self._policy = policy

    def passed(self) -> DataFrame:
        """Return the records that passed validation, either initially or on replay."""
        return self._store.read("passed")

    def rejected(self) -> DataFrame:
        """Return the records still in quarantine, with their original values and ``fail_reason``."""
        return self._store.read("rejected")

    def admit(self, batch_name: str, records: DataFrame) -> None:
        """Validate a batch and store its passed and rejected records, unless ``batch_name`` is already committed."""
        if not self._store.has_step(f"admit {batch_name}"):
            result = validate(records, self._policy)
            changes = {
                "passed": DatasetChange(result.passed),
                "rejected": DatasetChange(result.rejected),
            }
            self._store.commit(f"admit {batch_name}", changes)

    def replay(self) -> DataFrame:
        """Repair and revalidate rejected records, moving those that now pass out of quarantine.

        Returns the repaired records with their ``old_reason`` and ``new_reason`` (null if recovered).
        Records that still fail stay quarantined with their original values. Nothing is written if none are recovered.
        """
        rejected = self.rejected()
        candidates = rejected.withColumn("as_sent", F.struct("*")).withColumnRenamed(
            FAIL_REASON, "old_reason"
        )
        result = validate(repair_formatting(candidates), self._policy)
        if not result.passed.isEmpty():
            passed_change = DatasetChange(result.passed.drop("as_sent", "old_reason"))
            rejected_change = DatasetChange(
                result.rejected.select("as_sent.*"), replaces=True
            )
            self._store.commit(
                "replay", {"passed": passed_change, "rejected": rejected_change}
            )
        return result.rows.drop("as_sent").withColumnRenamed(FAIL_REASON, "new_reason")
