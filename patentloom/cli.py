"""Command-line interface: ``python -m patentloom <command> --<parameter> <value> ...``.

Each command maps to a library function, and its options are generated from that function's parameters.
"""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from patentloom.jobs import delivery, imports, ingest, lists, maintenance
from patentloom.persistence.scratch import materialize, save
from patentloom.persistence.table_set import ConcurrentWriteError
from patentloom.plans.catalog import QUERIES
from patentloom.session import build_session
from patentloom.sources.exports import DeliveryError, ExportReport
from patentloom.streaming.citations import count_arriving_citations
from patentloom.streaming.ingest import ingest_arriving_captures, queue_arriving_keys
from patentloom.streaming.monitors import count_hourly_outcomes, track_retry_sessions
from patentloom.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

JOBS = {
    "load-lists": lists.load_list_files,
    "drop-report": lists.report_dropped_rows,
    "split-list": lists.split_worklist,
    "plan-workers": lists.plan_worker_shares,
    "load-pages": maintenance.load_page_folder,
    "ingest": ingest.ingest_prepared,
    "ingest-range": ingest.ingest_range,
    "ingest-shards": ingest.ingest_shards,
    "ingest-runs": ingest.ingest_runs,
    "rebuild": delivery.rebuild_and_deliver,
    "adopt": maintenance.adopt_tables,
    "import-databases": imports.import_databases,
    "sync-databases": imports.sync_databases,
    "adopt-folder": imports.adopt_working_folder,
    "compact": maintenance.compact_store,
    "reshard": maintenance.reshard_store,
    "repair": maintenance.repair_partial_writes,
    "unused-batches": maintenance.unused_batches,
    "upsert": maintenance.upsert_patents,
    "merge-citations": maintenance.merge_forward_citations,
    "export": delivery.export_main,
    "export-range": delivery.export_range,
    "export-shards": delivery.export_shards,
    "export-new-shards": delivery.export_new_shards,
    "verify": delivery.verify_exports,
    "damaged-exports": delivery.damaged_exports,
    "mend": delivery.mend_delivery,
    "restore": delivery.restore_table,
    "stream-ingest": ingest_arriving_captures,
    "stream-queue": queue_arriving_keys,
    "stream-hours": count_hourly_outcomes,
    "stream-sessions": track_retry_sessions,
    "stream-citations": count_arriving_citations,
}

_SKIPPED_DATABASE_PROBLEMS = {"locked", "unreadable", "unrecognised", "zero_bytes"}
#: Maps each job that returns a report to its summary column and the column values that indicate failure.
REPORTS = {
    delivery.verify_exports: ("verdict", {"mismatch", "missing_csv"}),
    delivery.rebuild_and_deliver: ("verdict", {"mismatch", "missing_csv"}),
    delivery.export_new_shards: ("action", set()),
    delivery.damaged_exports: (
        "damage",
        {"zero_bytes", "cut_off", "corrupt", "unreadable"},
    ),
    delivery.mend_delivery: ("verdict", set()),
    imports.import_databases: ("problem", _SKIPPED_DATABASE_PROBLEMS),
    imports.sync_databases: ("outcome", _SKIPPED_DATABASE_PROBLEMS),
    imports.adopt_working_folder: (
        "verdict",
        {"mismatch", "missing_csv", *_SKIPPED_DATABASE_PROBLEMS},
    ),
    maintenance.repair_partial_writes: ("table_name", set()),
}

_OPTION_STYLES = {
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patentloom", description="Patent lists and captured pages in, tables out."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a crawl folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in QUERIES.items():
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    signature = inspect.signature(function)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function)
    for parameter in list(signature.parameters.values())[1:]:
        if parameter.annotation is TriggerConfig:
            command.add_argument(
                "--max-files", type=int, help="the most files in one micro-batch"
            )
            command.add_argument(
                "--every",
                help="keep running and look for new files this often, as in '5 minutes'",
            )
            continue
        has_default = parameter.default is not parameter.empty
        option_kwargs = (
            {"default": parameter.default, "help": "default: %(default)s"}
            if has_default
            else {"required": True}
        )
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **option_kwargs,
            **_OPTION_STYLES.get(parameter.annotation, {}),
        )
    if signature.return_annotation is DataFrame:
        command.add_argument(
            "--result",
            help="write the resulting rows to this new Parquet folder, and print none",
        )


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit status."""
    options = dict(vars(args))
    function = options.pop("function")
    result_path = options.pop("result", None)
    if "every" in options:
        options["pace"] = TriggerConfig(options.pop("max_files"), options.pop("every"))
    try:
        result = function(spark, **options)
        if isinstance(result, ExportReport):
            result.require_complete()
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        DeliveryError,
        ConcurrentWriteError,
    ) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        if result_path:
            result = save(result, result_path)
        else:
            result = materialize(result) if function in REPORTS else result
            _print_rows(result)
    elif result is not None:
        print(result)
    return _summarize_report(result, *REPORTS[function]) if function in REPORTS else 0


def _print_rows(df: DataFrame) -> None:
    """Print all rows as TSV without truncation, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _summarize_report(report: DataFrame, column: str, failure_values: set[str]) -> int:
    counts = dict(sorted(report.groupBy(column).count().collect()))
    failed = not failure_values.isdisjoint(counts)
    log.log(logging.ERROR if failed else logging.INFO, "rows by %s: %s", column, counts)
    return int(failed)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("patentloom").setLevel(logging.INFO)
    with build_session() as spark:
        return run(spark, args)
