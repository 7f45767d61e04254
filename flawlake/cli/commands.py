"""CLI subcommands. Each function's name is the command name, and its docstring is the help text."""

from __future__ import annotations

import logging
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawlake.cli import options
from flawlake.cli.options import Option
from flawlake.jobs import derived, intake, maintenance, publish
from flawlake.operators import revisions
from flawlake.plans.catalog import QUERIES
from flawlake.plans.search import lookup_advisory, search_fixed_packages
from flawlake.run_date import RunDate
from flawlake.sources.datasets import DATASET_SCHEMAS, read_dataset
from flawlake.sources.folders import (
    filter_feed_files,
    list_files,
    read_documents,
    read_texts,
)
from flawlake.sources.lake import Lake
from flawlake.sources.partitions import WHOLE_TABLE, PartitionScope
from flawlake.streaming.catalog import STREAMS
from flawlake.streaming.landing import read_landing, read_raw_zone
from flawlake.streaming.runner import StreamConfig
from flawlake.views import run_sql

log = logging.getLogger(__name__)

Command = Callable[[Lake, Namespace], None]
COMMANDS: dict[Command, tuple[Option, ...]] = {}


def _register_command(*command_options: Option) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        COMMANDS[command] = command_options
        return command

    return register


def _scope_for_date(run_date: RunDate | None) -> PartitionScope:
    return PartitionScope.day(run_date) if run_date else WHOLE_TABLE


def _read_raw_documents(
    lake: Lake, args: Namespace, run_date: RunDate | None = None
) -> DataFrame:
    if args.files:
        return read_documents(lake.spark, args.files, run_date, args.sources)
    return filter_feed_files(
        lake.raw.read(_scope_for_date(run_date)), ".json", args.sources
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.format(args.format).save(args.output)
    else:
        df.show(args.rows, truncate=False)


@_register_command(options.DATE, options.ARCHIVES, options.FEEDS, options.REQUIRED)
def daily(lake: Lake, args: Namespace) -> None:
    """Load one day's archives into both published tables. Safe to rerun."""
    archives_df = list_files(lake.spark, args.archives, args.date, args.sources)
    publish.run_daily(
        lake, archives_df, args.date, sources=args.sources, required=args.required
    )


@_register_command(options.DATE, options.ARCHIVES, options.FEEDS, options.REQUIRED)
def ingest(lake: Lake, args: Namespace) -> None:
    """Extract one day's archives and validate their documents."""
    archives_df = list_files(lake.spark, args.archives, args.date, args.sources)
    intake.ingest_day(lake, archives_df, args.date, args.sources, args.required)


@_register_command(options.DATE, options.ALL_DAYS, options.LOOSE_FILES, options.FEEDS)
def pack(lake: Lake, args: Namespace) -> None:
    """Pack individual JSON files into the lake's raw zone."""
    intake.pack_folders(
        lake, args.files, None if args.all_days else args.date, args.sources
    )


@_register_command(
    options.DATE, options.ALL_DAYS, options.ZONE_FILES, options.FEEDS, options.REQUIRED
)
def check(lake: Lake, args: Namespace) -> None:
    """Log a validation outcome for every archive and JSON file in a raw zone, and quarantine rejected documents."""
    intake.check_zone(
        lake,
        args.files,
        None if args.all_days else args.date,
        args.sources,
        args.required,
    )


@_register_command(options.DATE, options.FILES, options.FEEDS, options.REQUIRED)
def gate(lake: Lake, args: Namespace) -> None:
    """Validate one day's raw documents and route them to the validated zone or quarantine."""
    intake.run_gate(
        lake, _read_raw_documents(lake, args, args.date), args.date, args.required
    )


@_register_command(
    options.DATE,
    options.FILES,
    Option("--replace", action="store_true", help="replace the day; do not append"),
)
def build(lake: Lake, args: Namespace) -> None:
    """Append one day's validated documents to both published tables."""
    if args.files:
        files_df = list_files(lake.spark, args.files, args.date)
        # Skip marker and checksum files such as _SUCCESS and .a.crc.
        validated_df = read_texts(
            files_df.filter(F.col("file").rlike(r"\.json\z|(\A|/)[^._/][^/]*\z"))
        )
    else:
        validated_df = lake.validated.read(PartitionScope.day(args.date))
    publish.publish_day(lake, validated_df, args.date, args.replace)


@_register_command(options.FILES, options.FEEDS, options.REQUIRED)
def backfill(lake: Lake, args: Namespace) -> None:
    """Validate and publish all dates in the raw zone in a single run. Safe to rerun."""
    publish.backfill(lake, _read_raw_documents(lake, args), args.required)


@_register_command(options.DATE, options.ALL_DAYS)
def audit(lake: Lake, args: Namespace) -> None:
    """Aggregate the validation outcome log into the audit table."""
    intake.write_audit(
        lake, lake.outcomes.read(_scope_for_date(None if args.all_days else args.date))
    )


@_register_command(options.DATE, options.ALL_DAYS)
def derive(lake: Lake, args: Namespace) -> None:
    """Parse validated documents for analytics and refresh the current-state tables."""
    derived.refresh_derived_tables(
        lake, lake.validated.read(_scope_for_date(None if args.all_days else args.date))
    )


@_register_command(options.REQUIRED)
def release(lake: Lake, args: Namespace) -> None:
    """Revalidate quarantined documents against the given required keys and publish those that pass."""
    publish.release_quarantine(lake, args.required)


@_register_command(options.FILES, options.FEEDS)
def recover(lake: Lake, args: Namespace) -> None:
    """Publish late-arriving revisions that the date filter missed."""
    publish.publish_missed_revisions(lake, _read_raw_documents(lake, args))


@_register_command(
    Option("table", choices=["vulnerabilities", "fixed_versions"]),
    Option("folder"),
    options.FORMAT,
)
def adopt(lake: Lake, args: Namespace) -> None:
    """Import an externally stored published table into the lake. Safe to rerun."""
    publish.import_partitions(
        lake.published[args.table],
        lake.spark.read.format(args.format).load(args.folder),
    )


@_register_command(Option("folder", help="the root of the new lake"), options.FORMAT)
def migrate(lake: Lake, args: Namespace) -> None:
    """Copy both published tables to a new lake in another format. Safe to rerun."""
    publish.migrate(lake, Lake(lake.spark, args.folder, args.format))


@_register_command()
def compact(lake: Lake, args: Namespace) -> None:
    """Compact small files in both published tables and rebucket current-state tables that have grown."""
    for table in lake.published.values():
        maintenance.compact(table)
    derived.rebucket(lake)


@_register_command(
    Option(
        "name",
        help="a name for this repair; a stopped repair resumes under the same name",
    )
)
def repair(lake: Lake, args: Namespace) -> None:
    """Remove duplicate loads from date partitions that were appended more than once."""
    repaired_df = maintenance.remove_duplicate_loads(lake, args.name).filter(
        F.col("loads") > 1
    )
    log.info("Repaired %d partition(s)", repaired_df.count())


@_register_command()
def purge(lake: Lake, args: Namespace) -> None:
    """Delete withdrawn advisories from all partitions of both published tables."""
    deletion_counts_df = maintenance.purge_advisories(
        lake,
        revisions.get_withdrawn_ids(read_dataset(lake.spark, lake.root, "advisories")),
    )
    log.info(
        "Deleted %d row(s)",
        deletion_counts_df.agg(F.sum("deleted_rows")).first()[0] or 0,
    )


@_register_command(Option("id"), *options.DATE_RANGE, *options.RESULT_OUTPUT)
def lookup(lake: Lake, args: Namespace) -> None:
    """Show all stored rows for an advisory."""
    _write_or_show(
        lookup_advisory(lake.spark, lake.root, args.id, args.first_day, args.last_day),
        args,
    )


@_register_command(Option("text"), *options.DATE_RANGE, *options.RESULT_OUTPUT)
def search(lake: Lake, args: Namespace) -> None:
    """Show fixed versions of packages whose name contains the given text."""
    _write_or_show(
        search_fixed_packages(
            lake.spark, lake.root, args.text, args.first_day, args.last_day
        ),
        args,
    )


@_register_command(Option("statement"), *options.RESULT_OUTPUT)
def sql(lake: Lake, args: Namespace) -> None:
    """Run Spark SQL over the lake's tables, each named after its folder."""
    _write_or_show(run_sql(lake, args.statement), args)


@_register_command(
    Option("job", choices=STREAMS),
    Option(
        "--landing",
        required=True,
        metavar="FOLDER",
        help="where the job's input appears, as Parquet files",
    ),
    Option(
        "--loose",
        action="store_true",
        help="the landing folder is a raw zone of JSON files instead",
    ),
    Option(
        "--interval",
        help="keep running and look this often, such as '5 minutes'; by default catch up and stop",
    ),
    Option("--max-bytes", type=int, help="the most input that one batch takes"),
)
def stream(lake: Lake, args: Namespace) -> None:
    """Run a streaming job. Its checkpoint is kept in the lake, so it resumes where it stopped."""
    job = STREAMS[args.job]
    if not args.loose:
        stream_df = read_landing(
            lake.spark, args.landing, DATASET_SCHEMAS[job.dataset], args.max_bytes
        )
    elif job.dataset == "raw_files":
        stream_df = read_raw_zone(lake.spark, args.landing, args.max_bytes)
    else:
        raise ValueError(f"{args.job} reads typed {job.dataset}, not loose files")
    job.start(
        lake,
        stream_df,
        StreamConfig(f"{lake.root}/_checkpoints/{args.job}", args.interval),
    ).awaitTermination()


def query(lake: Lake, args: Namespace) -> None:
    """Run a predefined read-only query on a lake or data folder."""
    query_func = QUERIES[args.query]
    _write_or_show(
        query_func(
            lake.spark,
            lake.root,
            **{
                name: getattr(args, name)
                for name in options.get_parameter_defaults(query_func)
            },
        ),
        args,
    )
