"""The result of a data quality gate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.runtime.scratch import stage
from gatehouse.schema import FAIL_REASON


@dataclass(frozen=True)
class Verdict:
    """All input rows of a quality gate, with a ``fail_reason`` that is null for rows that passed.

    ``passed`` and ``rejected`` filter the same DataFrame, so each row appears in exactly one of them.
    """

    rows: DataFrame

    @classmethod
    def rejecting(cls, df: DataFrame, condition: Column, reason: str) -> "Verdict":
        """Reject rows where ``condition`` is true. Rows where it is null pass."""
        return cls(df.withColumn(FAIL_REASON, F.when(condition, reason)))

    @property
    def passed(self) -> DataFrame:
        """The rows that passed the gate, without ``fail_reason``."""
        return self.rows.filter(F.col(FAIL_REASON).isNull()).drop(FAIL_REASON)

    @property
    def rejected(self) -> DataFrame:
        """The rows to quarantine, with their ``fail_reason``."""
        return self.rows.filter(F.col(FAIL_REASON).isNotNull())

    def without(self, *columns: str) -> "Verdict":
        """Return a copy with the given helper columns dropped."""
        return Verdict(self.rows.drop(*columns))

    def staged(self) -> "Verdict":
        """Stage passed and rejected rows separately, so reading one set neither reruns the gate nor scans the other."""
        return Verdict(stage(self.rows, section=FAIL_REASON))
