"""Consistency checks on sales within a building, across months and across years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.months import month_number, month_from_number
from gatehouse.functions.rules import in_period, is_in_code_list
from gatehouse.functions.text import normalize_string
from gatehouse.operators.columns import normalize_text, unpivot
from gatehouse.operators.lookup import attach
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.schema import BUILDING_KEY, LEASE_YEAR, TEXT_COLUMNS


def find_lease_conflicts(records: DataFrame) -> DataFrame:
    """Return records whose lease year is null or differs from the most frequent one in their building.

    All flats in a building share one lease, so ``usual_year`` is the likely correction. Ties go to the earlier year.
    """
    leases = normalize_text(
        records.dropna(subset=list(BUILDING_KEY)).select(
            "record_id", LEASE_YEAR, *BUILDING_KEY
        )
    )
    non_null_count = F.when(F.col(LEASE_YEAR).isNotNull(), F.col("count"))
    building_stats = (
        leases.groupBy(*BUILDING_KEY, LEASE_YEAR)
        .count()
        .groupBy(*BUILDING_KEY)
        .agg(
            F.max_by(LEASE_YEAR, F.struct(non_null_count, -F.col(LEASE_YEAR))).alias(
                "usual_year"
            ),
            F.max(non_null_count).alias("agreeing_records"),
            F.sum(non_null_count).alias("known_records"),
            F.sum("count").alias("records"),
        )
    )
    inconsistent_buildings = building_stats.filter(
        F.col("agreeing_records") < F.col("records")
    ).drop("records")
    return (
        attach(leases, inconsistent_buildings, BUILDING_KEY, "inner")
        .filter(~F.col(LEASE_YEAR).eqNullSafe(F.col("usual_year")))
        .drop(*BUILDING_KEY)
    )


def find_coverage_intervals(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Split the period into runs of consecutive months with or without sales, per allowed town and flat type."""
    group_keys = ["town", "flat_type"]
    valid_sales = sales.filter(
        in_period(policy)
        & is_in_code_list("town", policy)
        & is_in_code_list("flat_type", policy)
    ).select(
        month_number("month", policy.first_day).alias("number"),
        *(F.upper(name).alias(name) for name in group_keys),
        F.lit(1).alias("records"),
    )
    calendar = sales.sparkSession.range(policy.month_count, numPartitions=1).select(
        F.col("id").cast("int").alias("number"), F.lit(0).alias("records")
    )
    for name in group_keys:
        calendar = calendar.withColumn(
            name, F.explode(F.lit(list(policy.code_lists[name])).cast("array<string>"))
        )
    monthly_counts = (
        valid_sales.unionByName(calendar)
        .groupBy(*group_keys, "number")
        .agg(F.sum("records").alias("records"))
    )

    # Gaps and islands: month number minus row number is constant across consecutive months with the same coverage.
    has_sales = F.col("records") > 0
    interval_id = F.col("number") - F.row_number().over(
        Window.partitionBy(*group_keys, has_sales).orderBy("number")
    )
    return (
        monthly_counts.withColumns({"covered": has_sales, "stretch": interval_id})
        .groupBy(*group_keys, "covered", "stretch")
        .agg(
            month_from_number(F.min("number"), policy.first_day).alias("first_month"),
            month_from_number(F.max("number"), policy.first_day).alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("records").alias("records"),
        )
        .drop("covered", "stretch")
    )


def compute_distribution_drift(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute year-over-year drift and the number of added and removed values for each text column.

    ``drift`` is the total variation distance, from 0 to 1; null if either year has no sales.
    """
    years = range(policy.first_day.year, policy.last_day.year + 1)
    sales_in_range = sales.withColumn("sale_year", F.year("month")).filter(
        F.col("sale_year").between(years[0], years[-1])
    )
    totals = dict(sales_in_range.groupBy("sale_year").count().collect())

    values = unpivot(
        sales_in_range,
        {name: normalize_string(name) for name in TEXT_COLUMNS},
        "column_name",
        "value",
        ["sale_year"],
    )
    # Placeholder rows keep every column in the report when there are no sales. Their null year is never counted.
    placeholders = create_small_dataframe(
        sales.sparkSession, ([name] for name in TEXT_COLUMNS), "column_name string"
    )
    counts = (
        values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(
            *(
                F.count_if(F.col("sale_year") == year).alias(f"in_{year}")
                for year in years
            )
        )
    )

    def compare_to_previous_year(year: int) -> Column:
        current = F.col(f"in_{year}")
        previous = F.col(f"in_{year - 1}")
        share_delta = F.try_divide(current, F.lit(totals.get(year, 0))) - F.try_divide(
            previous, F.lit(totals.get(year - 1, 0))
        )
        return F.struct(
            F.lit(year).alias("sale_year"),
            F.count_if((current > 0) & (previous == 0)).alias("new_values"),
            F.count_if((current == 0) & (previous > 0)).alias("lost_values"),
            (F.sum(F.abs(share_delta)) / 2).alias("drift"),
        )

    drift_stats = counts.groupBy("column_name").agg(
        F.array(*map(compare_to_previous_year, years[1:])).alias("years")
    )
    return drift_stats.select("column_name", F.inline("years"))
