"""Run the batch jobs and their audits from the command line."""

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from gatehouse.plans import audits
from gatehouse.plans.cleaning import run_cleaning
from gatehouse.plans.full import run_full
from gatehouse.plans.ingest import run_ingest
from gatehouse.plans.transform import run_transform
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.scratch import scratch_scope, stage
from gatehouse.runtime.session import build_session
from gatehouse.sources import layers
from gatehouse.sources.csv_files import read_csv
from gatehouse.sources.extracts import CsvSource
from gatehouse.sources.tables import policy_from_code_lists


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report. Return exit code 1 if an audit fails."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"gatehouse {args.command}")
    folder = layers.OutputFolder(spark, args.output)
    match args.command:
        case "run":
            stop_early = args.stop_after_cleaning
            print(
                run_full(
                    spark,
                    _build_sources(args),
                    folder.root,
                    _policy(spark, args),
                    stop_after_cleaning=stop_early,
                )
            )
        case "ingest":
            print(run_ingest(spark, _build_sources(args), folder.root))
        case "clean":
            combined_path = args.input or folder.path(layers.COMBINED)
            print(run_cleaning(spark, combined_path, folder.root, _policy(spark, args)))
        case "transform":
            print(
                run_transform(
                    spark, args.input or folder.path(layers.CLEANED), folder.root
                )
            )
        case "audit":
            with scratch_scope(spark):
                return 0 if _run_audit(folder) else 1
    return 0


def _run_audit(folder: layers.OutputFolder) -> bool:
    """Run the checks that apply to the folder's datasets, print the results, and return whether all passed."""
    counts = folder.count(layers.ALL_DATASETS)
    for name, row_count in counts.items():
        print(
            f"{name:<30}{'absent' if row_count is None else format(row_count, ','):>15}"
        )

    if stale_datasets := audits.find_stale_datasets(folder):
        print(
            f"not of one run with the layers before them: {', '.join(stale_datasets)}"
        )
        return False

    is_standalone = counts[layers.FAILED_CLEANING] is None
    reject_datasets = (
        layers.STANDALONE_REJECTS if is_standalone else layers.FULL_RUN_REJECTS
    )
    audits.audit_folder(
        folder,
        layers.STANDALONE_DATASETS if is_standalone else layers.FULL_RUN_DATASETS,
    ).show(truncate=False, vertical=True)
    audits.preview_layers(folder).orderBy("dataset", "row_position").show(
        1000, truncate=40
    )
    passed = any(row_count is not None for row_count in counts.values())

    if counts[layers.CLEANED] is not None:
        audits.audit_cleaned_layer(folder).show(1000, truncate=40)
        if any(counts[name] for name in reject_datasets):
            audits.preview_rejects(folder, reject_datasets).show(1000, truncate=40)
        if counts[layers.COMBINED] is not None:
            reconciliation = audits.reconcile_cleaning(folder, reject_datasets)
            reconciliation.show()
            passed &= reconciliation.first().balanced

    if counts[layers.HASHED] is not None:
        identifier_audit = stage(audits.audit_identifiers(folder))
        identifier_audit.show(truncate=False)
        hashed_results = [
            row for row in identifier_audit.collect() if row.dataset == layers.HASHED
        ]
        passed &= all(
            row.all_unique and row.format_ok and not row.has_plain_identifier
            for row in hashed_results
        )
        output_count = counts[layers.HASHED] + (
            counts[layers.FAILED_TRANSFORM_DUPLICATES] or 0
        )
        passed &= counts[layers.CLEANED] in (None, output_count)
    return passed


def _policy(spark: SparkSession, args: argparse.Namespace) -> Policy:
    if not args.code_lists:
        return DEFAULT_POLICY
    return policy_from_code_lists(read_csv(spark, args.code_lists, verbatim=True))


def _build_sources(args: argparse.Namespace) -> list[CsvSource]:
    return [replace(source, multiline=not args.single_line) for source in args.sources]


def _parse_source(source_spec: str) -> CsvSource:
    path, _, start_month = source_spec.rpartition("@")
    try:
        return (
            CsvSource(path, datetime.strptime(start_month, "%Y-%m").date())
            if path
            else CsvSource(source_spec)
        )
    except ValueError:
        return CsvSource(source_spec)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    run = subparsers.add_parser(
        "run", help="take extracts through all five gates to the hashed layer"
    )
    ingest = subparsers.add_parser(
        "ingest", help="combine extracts into the combined layer"
    )
    clean = subparsers.add_parser(
        "clean", help="turn the combined layer into the cleaned layer"
    )
    transform = subparsers.add_parser(
        "transform",
        help="turn the cleaned layer into the transformed and hashed layers",
    )
    audit = subparsers.add_parser(
        "audit", help="count, reconcile and check the stored datasets"
    )

    for subparser in (run, ingest, clean, transform, audit):
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder that holds the layers and quarantines",
        )
    for subparser in (run, ingest):
        subparser.add_argument(
            "sources",
            nargs="+",
            type=_parse_source,
            metavar="CSV[@YYYY-MM]",
            help="an extract, and its first wanted month",
        )
        subparser.add_argument(
            "--single-line",
            action="store_true",
            help="no field holds a line break, so many tasks can read one file",
        )
    for subparser in (run, clean):
        subparser.add_argument(
            "--code-lists",
            metavar="CSV",
            help="field_name and allowed_value, replacing the defaults",
        )
    for subparser in (clean, transform):
        subparser.add_argument(
            "--input",
            help="the layer to read, if it is not the one in the output folder",
        )
    run.add_argument(
        "--stop-after-cleaning",
        action="store_true",
        help="end before anything is published",
    )
    return parser
