"""Metrics reported when a job completes."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Row


@dataclass(frozen=True)
class IngestMetrics:
    """The combined layer's shape and month range, and per-source counts of rows dropped by the start month filter."""

    row_count: int
    column_count: int
    first_month: date | None
    last_month: date | None
    cut_off: dict[str, int]


@dataclass(frozen=True)
class JobReport:
    """The audit trail of a job.

    Attributes:
        rows_in: Number of input rows to the first gate.
        written: Row count of each dataset the job wrote.
        ingest: Ingestion metrics, if the job included ingestion.
        profile: One row per input column, if the job profiled its input.
    """

    rows_in: int
    written: dict[str, int]
    ingest: IngestMetrics | None = None
    profile: list[Row] = field(default_factory=list)

    def __str__(self) -> str:
        lines = []
        if self.ingest:
            lines += [
                f"{count:,} rows cut off from {source}"
                for source, count in self.ingest.cut_off.items()
            ]
            lines.append(
                f"combined {self.ingest.row_count:,} rows of {self.ingest.column_count} columns, "
                f"{self.ingest.first_month} to {self.ingest.last_month}"
            )
        for column_profile in self.profile:
            stats = column_profile.asDict()
            name = stats.pop("column_name")
            formatted_stats = (
                f"{key} {value}" for key, value in stats.items() if value is not None
            )
            lines.append(f"{name}: {', '.join(formatted_stats)}")
        lines += [
            f"{name:<30}{count:>15,}"
            for name, count in {"rows in": self.rows_in, **self.written}.items()
        ]
        return "\n".join(lines)
