"""Output folder audits. These read the stored files instead of relying on job-reported metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.identifier import HASH_LENGTH, PREFIX
from gatehouse.functions.numbers import exact_sum
from gatehouse.operators.columns import union_tables, unpivot
from gatehouse.operators.ordering import PUBLICATION_ORDER, head, tail
from gatehouse.operators.profile import profile
from gatehouse.runtime.actions import map_concurrently, create_small_dataframe
from gatehouse.runtime.scratch import stage
from gatehouse.schema import (
    FAIL_REASON,
    HASHED_IDENTIFIER,
    IDENTIFIER,
    PRICE,
    SALE_COLUMNS,
    SALE_SCHEMA,
)
from gatehouse.sources import layers
from gatehouse.sources.layers import OutputFolder, Run

# Maps each price statistic's name in the audit to its column in the profile.
_PRICE_STATS = {
    "mean": "mean",
    "std": "std",
    "min": "minimum",
    "q1": "q1",
    "median": "median",
    "q3": "q3",
    "max": "maximum",
}

# Datasets derived from each layer in a single run. The next layer is listed first.
_DOWNSTREAM_DATASETS = {
    layers.COMBINED: (
        layers.CLEANED,
        *layers.FULL_RUN_REJECTS,
        layers.FAILED_ADDITIONAL_CLEANING,
    ),
    layers.CLEANED: (
        layers.HASHED,
        layers.TRANSFORMED,
        layers.FAILED_TRANSFORM_DUPLICATES,
        layers.FAILED_RECORDS,
    ),
}

_PREVIEWED_BY_PRICE = {
    layers.COMBINED: False,
    layers.CLEANED: True,
    layers.TRANSFORMED: False,
    layers.HASHED: False,
    layers.FAILED_TRANSFORM_DUPLICATES: True,
}
_PREVIEW_SCHEMA = (
    f"dataset string, row_position long, total_rows long, {SALE_SCHEMA}, lease_end_year double, "
    f"remaining_lease string, {IDENTIFIER} string, {HASHED_IDENTIFIER} string, {FAIL_REASON} string"
)
_PRICE_DESC_KEY = "__falling_price"


def audit_folder(
    folder: OutputFolder, expected: Sequence[str] = layers.STANDALONE_DATASETS
) -> DataFrame:
    """Return one row with the combined layer's row count, columns and month range, and any missing datasets.

    Works at any pipeline stage. The combined layer's metrics are null if it does not exist.
    """
    missing = sorted(name for name in expected if not folder.holds(name))
    schema = "combined_rows long, column_count int, column_names array<string>, first_month date, last_month date"
    if folder.holds(layers.COMBINED):
        combined_df = folder.read(layers.COMBINED, numbers=False)
        column_names = F.lit(sorted(combined_df.columns))
        summary_df = combined_df.agg(
            F.count("*"),
            F.size(column_names),
            column_names,
            F.min("month"),
            F.max("month"),
        )
        summary_df = create_small_dataframe(folder.spark, [], schema).union(summary_df)
    else:
        summary_df = create_small_dataframe(folder.spark, [()], schema)
    return summary_df.withColumn(
        "absent_datasets", F.lit(missing).cast("array<string>")
    )


def find_stale_datasets(folder: OutputFolder) -> list[str]:
    """Return the stored datasets built from an outdated input or written by a different run than their layer."""
    runs = {
        name: Run.that_wrote(folder.spark, folder.path(name))
        for name in layers.ALL_DATASETS
        if folder.holds(name)
    }
    stale = [name for name, run in runs.items() if run is None]
    for source, (layer, *side_outputs) in _DOWNSTREAM_DATASETS.items():
        for name in (layer, *side_outputs):
            if run := runs.get(name):
                has_stale_input = source in stale or (
                    source in runs and run.input_id != runs[source].id
                )
                stale += [name] * (has_stale_input or run != runs.get(layer))
    return stale


def preview_layers(folder: OutputFolder, count: int = 10) -> DataFrame:
    """Preview each stored layer and the identifier rejects, with row positions and dataset row counts.

    Layers use publication order, and the combined layer shows both head and tail. The cleaned layer and the rejects
    are sorted by descending price instead. Missing columns are null, and missing datasets are skipped.
    """

    def preview_dataset(name: str, by_price: bool) -> DataFrame:
        df = folder.read(name).withColumn(_PRICE_DESC_KEY, -F.col(PRICE))
        total_rows = folder.count([name])[name]
        sort_keys = [
            *([_PRICE_DESC_KEY] if by_price else PUBLICATION_ORDER),
            *SALE_COLUMNS,
            "remaining_lease",
        ]
        sort_keys = [key for key in sort_keys if key in df.columns]
        limit = count // 2 if name == layers.COMBINED else count
        sample_df = head(df, sort_keys, limit)
        if name == layers.COMBINED and total_rows > limit:
            tail_df = tail(df, sort_keys, limit).withColumn(
                "place", F.col("place").cast("long") + (total_rows - limit)
            )
            sample_df = sample_df.union(tail_df.filter(F.col("place") > limit))
        metadata_cols = {
            "dataset": F.lit(name),
            "row_position": F.col("place"),
            "total_rows": F.lit(total_rows),
        }
        return stage(sample_df.withColumns(metadata_cols))

    preview_df = create_small_dataframe(folder.spark, [], _PREVIEW_SCHEMA)
    existing_datasets = {
        name: by_price
        for name, by_price in _PREVIEWED_BY_PRICE.items()
        if folder.holds(name)
    }
    for sample_df in map_concurrently(preview_dataset, existing_datasets).values():
        preview_df = preview_df.unionByName(sample_df, allowMissingColumns=True).select(
            preview_df.columns
        )
    return preview_df


def reconcile_cleaning(
    folder: OutputFolder, rejects: Sequence[str] = layers.STANDALONE_REJECTS
) -> DataFrame:
    """Return one row showing whether combined rows minus ``rejects`` equal cleaned rows. Missing rejects count as 0."""
    counts = folder.count([layers.COMBINED, *rejects, layers.CLEANED])
    combined_count = counts[layers.COMBINED]
    cleaned_count = counts[layers.CLEANED]
    if combined_count is None or cleaned_count is None:
        raise FileNotFoundError(
            f"{folder.root} lacks the combined or the cleaned layer"
        )
    reject_counts = [counts[name] or 0 for name in rejects]
    expected_count = combined_count - sum(reject_counts)
    column_names = ["combined_rows", *rejects, "cleaned_rows", "expected_cleaned"]
    schema = ", ".join([*(f"{name} long" for name in column_names), "balanced boolean"])
    return create_small_dataframe(
        folder.spark,
        [
            (
                combined_count,
                *reject_counts,
                cleaned_count,
                expected_count,
                expected_count == cleaned_count,
            )
        ],
        schema,
    )


def compute_control_totals(folder: OutputFolder, datasets: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``price_total`` per ``dataset``, for comparing the output of two runs."""

    def compute_totals(name: str, path: str) -> DataFrame:
        return layers.read_layer(folder.spark, path).agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.coalesce(exact_sum(PRICE), F.lit(0.0)).alias("price_total"),
        )

    return union_tables(
        list(
            map_concurrently(
                compute_totals, {name: folder.path(name) for name in datasets}
            ).values()
        )
    )


def audit_cleaned_layer(folder: OutputFolder) -> DataFrame:
    """Summarize the cleaned layer's shape, nulls, towns, flat types and prices, with one row per section and item."""
    sales = stage(folder.read(layers.CLEANED))
    summaries = {row.column_name: row.asDict() for row in profile(sales).collect()}
    price_stats = summaries[PRICE]
    metrics = [
        ("shape", "rows", price_stats["row_count"]),
        ("shape", "columns", len(sales.columns)),
        *(
            ("nulls", name, summary["null_count"])
            for name, summary in summaries.items()
        ),
        ("price", "count", price_stats["row_count"] - price_stats["null_count"]),
        *(
            ("price", item, price_stats.get(statistic))
            for item, statistic in _PRICE_STATS.items()
        ),
    ]
    category_counts = (
        unpivot(
            sales,
            {name: F.col(name) for name in ("town", "flat_type")},
            "section",
            "item",
        )
        .groupBy("section", "item")
        .agg(F.count("*").cast("double").alias("figure"))
    )
    return create_small_dataframe(
        folder.spark, metrics, "section string, item string, figure double"
    ).unionByName(category_counts)


def audit_identifiers(folder: OutputFolder) -> DataFrame:
    """Check the format, length and uniqueness of identifiers or hashes in the three datasets that contain them."""
    datasets = (layers.TRANSFORMED, layers.HASHED, layers.FAILED_TRANSFORM_DUPLICATES)
    return union_tables(
        [
            _audit_identifiers(name, folder.read(name))
            for name in datasets
            if folder.holds(name)
        ]
    )


def preview_rejects(
    folder: OutputFolder, datasets: Sequence[str], count: int = 5
) -> DataFrame:
    """Return the first ``count`` rows of each stored quarantine dataset, sorted by the sale columns."""
    columns = [*SALE_COLUMNS, FAIL_REASON]

    def preview_dataset(name: str) -> DataFrame:
        rejects_df = folder.read(name, verbatim=True).select(*columns)
        return head(rejects_df, columns, count).select(
            F.lit(name).alias("dataset"), "*"
        )

    return union_tables(
        [preview_dataset(name) for name in datasets if folder.holds(name)]
    )


def _audit_identifiers(name: str, df: DataFrame) -> DataFrame:
    """Return one row per value length. Distinct counts can be summed because equal values have equal lengths."""
    has_plain_identifier = IDENTIFIER in df.columns
    if HASHED_IDENTIFIER in df.columns:
        value = F.col(HASHED_IDENTIFIER)
        is_well_formed = F.length(value) == HASH_LENGTH
    else:
        value = F.col(IDENTIFIER)
        is_well_formed = value.startswith(PREFIX)
    length_stats_df = df.groupBy(F.length(value).alias("value_length")).agg(
        F.count("*").alias("length_rows"),
        F.count_distinct(value).alias("distinct_values"),
        F.bool_and(value.isNotNull() & is_well_formed).alias("format_ok"),
    )
    totals_df = length_stats_df.agg(
        F.collect_list(F.struct("value_length", "length_rows")).alias("lengths"),
        F.sum("length_rows").alias("total_rows"),
        F.sum("distinct_values").alias("distinct_values"),
        F.bool_and("format_ok").alias("format_ok"),
    )
    return totals_df.select(
        F.lit(name).alias("dataset"),
        F.inline("lengths"),
        "total_rows",
        "distinct_values",
        (F.col("total_rows") == F.col("distinct_values")).alias("all_unique"),
        "format_ok",
        F.lit(has_plain_identifier).alias("has_plain_identifier"),
    )
