"""Gatehouse: cleaning, auditing and publishing flat resale records on Spark.

Sales pass through a series of data quality gates. Each row either passes a gate or is
quarantined with a failure reason, so row counts reconcile on every run.
"""

from gatehouse.operators.verdict import Verdict
from gatehouse.plans.cleaning import run_cleaning
from gatehouse.plans.full import run_full
from gatehouse.plans.ingest import run_ingest
from gatehouse.plans.transform import run_transform
from gatehouse.policy import Policy
from gatehouse.sources.extracts import CsvSource

__all__ = [
    "CsvSource",
    "Policy",
    "Verdict",
    "run_cleaning",
    "run_full",
    "run_ingest",
    "run_transform",
]
