"""Run the jobs, streams and queries from a shell or through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from renewlens.book import Book
from renewlens.cleaning.repairs import DEFAULT_REPAIRS, Repairs
from renewlens.cleaning.supplemental import PROFILES_VIEW
from renewlens.plans import clean_layer, merges, reporting, scoring
from renewlens.plans.refresh import refresh
from renewlens.plans.staging import NAMESPACE, stage_delivery
from renewlens.registry import QUERIES
from renewlens.session import build_session
from renewlens.sources.store import Store
from renewlens.streaming import changes, customers
from renewlens.streaming.sink import TriggerConfig, await_all
from renewlens.streaming.staging import start_staging

STREAMS = {
    "clean-renewals": customers.start_clean_renewals,
    "client-counts": customers.start_client_counts,
    "current-statuses": changes.start_current_statuses,
    "daily-outcomes": changes.start_daily_outcomes,
    "revenue-at-risk": changes.start_revenue_at_risk,
}

_PATH_ARG_HELP = {
    "delivery": "folder of CSV extracts, or a .parquet table of their lines",
    "data_dir": "data folder with the staged tables",
    "source": "data folder with the staged tables, or store of the clean tables",
    "clean_dir": "store of the clean tables",
    "output_dir": "where to publish the output",
}

# Shared argparse settings for repeatable NAME=VALUE options.
_KEY_VALUE_ARG_OPTIONS = {
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
    "type": lambda pair: pair.partition("=")[::2],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An already active Spark session is reused and left running."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("renewlens").setLevel(logging.INFO)
    if active_session := SparkSession.getActiveSession():
        args.run(active_session, args)
    else:
        with build_session(settings=dict(args.conf)) as spark:
            args.run(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="renewlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, *path_args, choices=None):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("--conf", help="a Spark setting", **_KEY_VALUE_ARG_OPTIONS)
        if choices:
            command.add_argument(
                "name", choices=choices, metavar="name", help="%(choices)s"
            )
        for path_arg in path_args:
            command.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        return command

    subparsers.add_parser("list", help="List the queries.")
    query_cmd = add_command("query", _query, "source", choices=QUERIES)
    query_cmd.add_argument(
        "--set", help="a parameter of the query", **_KEY_VALUE_ARG_OPTIONS
    )
    sql_cmd = add_command("sql", _sql, "source")
    sql_cmd.add_argument("statement", help="Spark SQL")

    refresh_cmd = add_command("refresh", _refresh, "delivery", "output_dir")
    stage_cmd = add_command("stage", _stage, "delivery", "output_dir")
    clean_cmd = add_command("clean", _clean, "data_dir", "clean_dir")
    clean_cmd.add_argument(
        "--strict", action="store_true", help="fail on any unreadable value"
    )
    merge_live_cmd = add_command("merge-live", _merge_live, "data_dir", "clean_dir")
    merge_changes_cmd = add_command(
        "merge-changes", _merge_changes, "data_dir", "clean_dir"
    )
    add_command("report", _report, "clean_dir", "output_dir")
    add_command("cube", _cube, "clean_dir", "output_dir")
    add_command("score", _score, "clean_dir", "output_dir")
    stream_stage_cmd = add_command(
        "stream-stage", _stream_stage, "delivery", "output_dir"
    )
    stream_cmd = add_command(
        "stream", _stream, "data_dir", "output_dir", choices=STREAMS
    )
    add_command("obsolete", _list_obsolete).add_argument(
        "store", help="a folder that a job publishes to"
    )

    for command in (query_cmd, sql_cmd):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show otherwise"
        )
    for command in (refresh_cmd, clean_cmd, merge_live_cmd, merge_changes_cmd):
        command.add_argument(
            "--repairs", help="a .csv or Parquet table like spelling_variants"
        )
    for command in (refresh_cmd, stage_cmd):
        command.add_argument(
            "--namespace", default=NAMESPACE, help="catalog namespace to recreate"
        )
    for command in (refresh_cmd, stage_cmd, stream_stage_cmd):
        command.add_argument("--encoding", default="UTF-8", help="of the CSV files")
    for command in (stream_stage_cmd, stream_cmd):
        command.add_argument(
            "--every", help="such as '5 minutes'; by default, catch up and stop"
        )
        command.add_argument(
            "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
        )
    return parser


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on the staged tables, or on the stored clean ones."""
    query = QUERIES[args.name]
    _, _, *params = inspect.signature(query).parameters.values()
    param_types = {param.name: param.annotation for param in params}
    raw_values = dict(args.set)
    if not raw_values.keys() <= param_types.keys():
        raise SystemExit(
            f"The parameters of {args.name} are: {', '.join(param_types) or 'none'}"
        )
    query_kwargs = {name: param_types[name](text) for name, text in raw_values.items()}
    _output_result(query(spark, args.source, **query_kwargs), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a statement on the four clean tables and renewal_profiles."""
    Book(spark, args.source).register_views(
        profiles=PROFILES_VIEW in args.statement.lower()
    )
    _output_result(spark.sql(args.statement), args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a delivery, clean it and publish every report."""
    repairs = _load_repairs(spark, args)
    refresh(
        spark, args.delivery, args.output_dir, args.namespace, args.encoding, repairs
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery into the staging tables, and print their data folder."""
    staging = stage_delivery(
        spark, args.delivery, args.output_dir, args.namespace, args.encoding
    )
    print(staging.folder)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build, verify and publish the four clean tables."""
    clean_layer.build_clean_layer(
        spark,
        args.data_dir,
        args.clean_dir,
        strict=args.strict,
        repairs=_load_repairs(spark, args),
    )


def _merge_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert raw_live_delta into the clean live table."""
    merges.merge_live_delivery(
        spark, args.data_dir, args.clean_dir, _load_repairs(spark, args)
    )


def _merge_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply renewal_changes to the clean renewals table."""
    merges.merge_status_changes(
        spark, args.data_dir, args.clean_dir, _load_repairs(spark, args)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the live-customer and renewal reports."""
    reporting.publish_all_reports(spark, args.clean_dir, args.output_dir)


def _cube(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the churn cube for a dashboard."""
    book = Book(spark, args.clean_dir)
    reporting.publish_churn_cube(book.renewals, book.supplemental, args.output_dir)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the churn model and publish every prospect's score."""
    book = Book(spark, args.clean_dir)
    scoring.publish_churn_scores(book.renewals, book.supplemental, args.output_dir)


def _stream_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append extracts to the staging tables as they are delivered."""
    trigger = TriggerConfig(args.every, args.files_per_batch)
    await_all(
        start_staging(spark, args.delivery, args.output_dir, trigger, args.encoding)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one table current as staged rows or logged changes arrive."""
    trigger = TriggerConfig(args.every, args.files_per_batch)
    await_all(STREAMS[args.name](spark, args.data_dir, args.output_dir, trigger))


def _list_obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of a store that its current tables no longer need."""
    for folder in Store(spark, args.store).obsolete_folders():
        print(folder)


def _load_repairs(spark: SparkSession, args: argparse.Namespace) -> Repairs:
    if not args.repairs:
        return DEFAULT_REPAIRS
    if args.repairs.endswith(".csv"):
        return Repairs.from_proposals(
            spark.read.csv(args.repairs, header=True, escape='"')
        )
    return Repairs.from_proposals(spark.read.parquet(args.repairs))


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)
