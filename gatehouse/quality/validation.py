"""Diagnostics for records rejected by the row-level validation rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.rules import field_rules, range_rules
from gatehouse.functions.text import normalize_string
from gatehouse.operators.code_lists import join_code_lists
from gatehouse.operators.columns import unpivot
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.schema import FAIL_REASON


def build_rule_scorecard(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count failures per received month and rule, including how many records fail only that rule.

    Records are pre-aggregated by their combination of failed rules, so the unpivot expands only the aggregated rows.
    """
    records, is_listed = join_code_lists(records, policy)
    rules = field_rules(policy, is_listed) | range_rules(policy)
    failure_patterns = records.groupBy(
        F.trunc("received_at", "month").alias("received_month"),
        *((~rule).alias(name) for name, rule in rules.items())
    ).count()
    violation_count = sum(F.col(name).cast("int") for name in rules).alias("breaches")
    rule_results = unpivot(
        failure_patterns,
        {name: F.col(name) for name in rules},
        "rule_name",
        "broken",
        ["received_month", "count", violation_count],
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        rule_results.groupBy("received_month", "rule_name")
        .agg(
            F.sum("count").alias("records"),
            count_records_where(F.col("broken")).alias("failures"),
            count_records_where(F.col("broken") & (F.col("breaches") == 1)).alias(
                "sole_failures"
            ),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("records"))
    )


def suggest_corrections(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY, max_distance: int = 2
) -> DataFrame:
    """Return each value not in its code list, with the closest allowed value within ``max_distance`` edits, if any."""
    sales, is_listed = join_code_lists(sales, policy)
    invalid_value_exprs = {
        field: F.when(~is_listed[field], F.col(field)) for field in policy.code_lists
    }
    invalid_value_counts = (
        unpivot(sales, invalid_value_exprs, "field_name", "raw_value")
        .filter(F.col("raw_value").isNotNull())
        .groupBy("field_name", "raw_value")
        .agg(F.count("*").alias("occurrences"))
    )
    candidates = F.coalesce(
        *(
            F.when(
                F.col("field_name") == field,
                F.lit(list(allowed_values)).cast("array<string>"),
            )
            for field, allowed_values in policy.code_lists.items()
        )
    )

    def score_candidate(candidate: Column) -> Column:
        distance = F.levenshtein("tidy_value", candidate, max_distance)
        return F.when(
            distance >= 0,
            F.struct(distance.alias("distance"), candidate.alias("suggestion")),
        )

    return (
        invalid_value_counts.withColumn("tidy_value", normalize_string("raw_value"))
        .withColumn("nearest", F.array_min(F.transform(candidates, score_candidate)))
        .select(
            "field_name",
            "raw_value",
            "occurrences",
            "nearest.suggestion",
            "nearest.distance",
        )
    )


def sample_rejects(rejects: DataFrame, seed: int, per_reason: int = 5) -> DataFrame:
    """Return a stratified random sample of up to ``per_reason`` records for each ``fail_reason``.

    Records are ranked by a seeded hash of their ID, so the sample is deterministic for a given seed regardless
    of input order or partitioning. Each task shuffles only its local top rows per reason.
    """
    sample_window = Window.partitionBy(FAIL_REASON).orderBy(
        F.xxhash64(F.lit(seed), "record_id"), "record_id"
    )
    sampled = rejects.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= per_reason
    )
    stratum_sizes = rejects.groupBy(FAIL_REASON).agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, FAIL_REASON).select(
        FAIL_REASON, "draw", "stratum_size", "record_id"
    )
