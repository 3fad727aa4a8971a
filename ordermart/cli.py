"""Build, publish and maintain the customer mart, or run any analysis, from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from ordermart.catalog import TOPICS, get_all_queries, get_topic_queries
from ordermart.config import DEFAULT_MART_CONFIG, MartConfig, ReportSettings
from ordermart.mart.reports import build_standard_reports
from ordermart.mart.storage import (
    MART_TABLE,
    publish_mart_table,
    read_mart,
    read_mart_table,
)
from ordermart.plans.erasure import erase_inactive_customers
from ordermart.plans.publish import publish_mart_and_reports
from ordermart.plans.refresh import RefreshedMart
from ordermart.plans.snapshots import MartSnapshots, quarter_starts
from ordermart.quality.quarantine import quarantine_orders
from ordermart.quality.regions import repair_regions
from ordermart.session import build_session
from ordermart.sources.csv_files import write_result_csv
from ordermart.sources.schemas import CHANGES, ORDERS, PAYMENTS, REVIEWS
from ordermart.sources.tables import load_tables
from ordermart.sources.versions import VersionedOutput, store_table
from ordermart.streaming.customers import CustomerMartJob, PurchaseSessionsJob
from ordermart.streaming.inputs import read_stream
from ordermart.streaming.orders import (
    CleanReviewsJob,
    PaymentProfileJob,
    ReviewMatchJob,
    union_deliveries_and_reviews,
)
from ordermart.streaming.regions import (
    CancelRateAlertsJob,
    DailyOrdersJob,
    StatusCountsJob,
)

# Job name -> (job class, streaming source tables).
_JOBS_WITH_STATIC_TABLES = {
    "customer-mart": (CustomerMartJob, [ORDERS]),
    "purchase-sessions": (PurchaseSessionsJob, [ORDERS]),
    "daily-orders": (DailyOrdersJob, [ORDERS]),
    "cancel-rate-alerts": (CancelRateAlertsJob, [ORDERS]),
    "status-counts": (StatusCountsJob, [CHANGES]),
}
_STREAM_JOBS = {
    **_JOBS_WITH_STATIC_TABLES,
    "payment-profile": (PaymentProfileJob, [PAYMENTS]),
    "clean-reviews": (CleanReviewsJob, [REVIEWS]),
    "review-match": (ReviewMatchJob, [ORDERS, REVIEWS]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _list_queries(options: argparse.Namespace) -> None:
    """List the queries available to `run`."""
    for topic in TOPICS:
        print(topic)
        for name, query in get_topic_queries(topic).items():
            print(f"  {name:34}{inspect.getdoc(query)}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a query and write its result or show its first rows."""
    result = get_all_queries()[options.query](build_session(), options.data)
    if options.output is None:
        result.show(truncate=False)
    elif options.csv:
        write_result_csv(result, options.output)
    else:
        store_table(result, options.output)


def _publish(options: argparse.Namespace) -> None:
    """Store the mart and export it with the four reports as CSV."""
    settings = (_build_mart_config(options), _build_report_settings(options))
    totals = publish_mart_and_reports(
        build_session(), options.data, options.output, *settings
    )
    totals.show(truncate=False)


def _export_report(options: argparse.Namespace) -> None:
    """Export one report as CSV from a stored mart, without reading the source tables."""
    spark = build_session()
    report = build_standard_reports(_build_report_settings(options))[options.report]
    mart = (
        read_mart(spark, options.mart)
        if options.mart
        else read_mart_table(spark, options.table)
    )
    report.export(mart, options.output)


def _register_mart(options: argparse.Namespace) -> None:
    """Publish a stored or refreshed mart as a catalog table for SQL queries."""
    publish_mart_table(
        read_mart(build_session(), options.mart), options.output, options.table
    )


def _erase_inactive_users(options: argparse.Namespace) -> None:
    """Write the source tables and mart with long-inactive customers removed."""
    spark = build_session()
    tables = load_tables(spark, options.data)
    mart = read_mart(spark, options.mart)
    erase_inactive_customers(tables, mart, options.output, options.before).show(
        truncate=False
    )


def _repair_regions(options: argparse.Namespace) -> None:
    """Write the users table with misspelt and missing regions repaired."""
    repairs = repair_regions(
        load_tables(build_session(), options.data).users, options.output
    )
    repairs.groupBy("repair").count().show()


def _refresh(options: argparse.Namespace) -> None:
    """Incrementally refresh a stored mart from the change feed."""
    spark = build_session()
    mart = RefreshedMart(spark, options.output, _build_mart_config(options))
    mart.refresh(load_tables(spark, options.data))
    print(f"applied through {mart.applied_through}")


def _backfill(options: argparse.Namespace) -> None:
    """Backfill missing quarterly snapshots of the mart."""
    spark = build_session()
    snapshots = MartSnapshots(spark, options.output, _build_mart_config(options))
    dates = quarter_starts(options.first, options.last)
    snapshots.backfill(load_tables(spark, options.data), dates)


def _quarantine(options: argparse.Namespace) -> None:
    """Split the orders into an accepted and a quarantine table."""
    quarantine_orders(load_tables(build_session(), options.data), options.output)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files in LANDING/<table name>."""
    needs_static_tables = options.job in _JOBS_WITH_STATIC_TABLES
    if needs_static_tables and not options.data:
        raise ValueError(f"{options.job} needs --data for its static tables")
    spark = build_session()
    job_class, tables = _STREAM_JOBS[options.job]
    streams = [
        read_stream(spark, f"{options.landing}/{table}", table, options.files_per_batch)
        for table in tables
    ]
    stream = streams[0] if len(streams) == 1 else union_deliveries_and_reviews(*streams)
    static_tables = [load_tables(spark, options.data)] if needs_static_tables else []
    job_class(spark, options.output, *static_tables).run(stream, options.every)


def _list_unused_dirs(options: argparse.Namespace) -> None:
    """List the unused directories of a stored table or export."""
    print(*VersionedOutput(build_session(), options.location).unused(), sep="\n")


def _build_mart_config(options: argparse.Namespace) -> MartConfig:
    return MartConfig(
        top_regions=None if options.all_regions else options.top_regions,
        missing_rating=(
            None if options.keep_unrated else DEFAULT_MART_CONFIG.missing_rating
        ),
    )


def _build_report_settings(options: argparse.Namespace) -> ReportSettings:
    return ReportSettings(options.year, options.min_orders, options.k)


def _build_parser() -> argparse.ArgumentParser:
    data, output, mart, reports = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="folder of the source tables")
    output.add_argument(
        "--output", required=True, help="folder that the job keeps its results in"
    )
    mart.add_argument(
        "--top-regions", type=int, default=DEFAULT_MART_CONFIG.top_regions, metavar="N"
    )
    mart.add_argument("--all-regions", action="store_true", help="no limit on regions")
    mart.add_argument(
        "--keep-unrated", action="store_true", help="leave missing ratings null"
    )
    defaults = ReportSettings()
    reports.add_argument(
        "--year", type=int, default=defaults.year, help="year of the cohorts"
    )
    reports.add_argument(
        "--min-orders", type=int, default=defaults.min_orders, metavar="N"
    )
    reports.add_argument(
        "--k", type=int, default=defaults.k, help="number of top customers"
    )

    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=list(parents)
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_queries)
    run = add_command("run", _run_query, data)
    run.add_argument("query", choices=get_all_queries(), metavar="QUERY")
    run.add_argument("--output", help="folder to store the result in")
    run.add_argument("--csv", action="store_true", help="store CSV instead of Parquet")
    add_command("publish", _publish, data, output, mart, reports)
    report = add_command("report", _export_report, output, reports)
    report.add_argument("report", choices=build_standard_reports())
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--mart", help="folder of the stored mart")
    source.add_argument("--table", help="name of the mart in the catalog")
    register = add_command("register", _register_mart, output)
    register.add_argument("--mart", required=True, help="folder of the stored mart")
    register.add_argument("--table", default=MART_TABLE, help="NAME or DATABASE.NAME")
    erase = add_command("erase", _erase_inactive_users, data, output)
    erase.add_argument("--mart", required=True, help="folder of the stored mart")
    erase.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="DATE"
    )
    add_command("repair-regions", _repair_regions, data, output)
    add_command("refresh", _refresh, data, output, mart)
    backfill = add_command("backfill", _backfill, data, output, mart)
    backfill.add_argument(
        "--first", required=True, type=date.fromisoformat, metavar="DATE"
    )
    backfill.add_argument(
        "--last", required=True, type=date.fromisoformat, metavar="DATE"
    )
    add_command("quarantine", _quarantine, data, output)
    stream = add_command("stream", _stream, output)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder that new files arrive in"
    )
    stream.add_argument(
        "--data", help="folder of the static tables, for jobs that join them"
    )
    stream.add_argument("--files-per-batch", type=int, metavar="N")
    stream.add_argument(
        "--every", help="keep a job without --data running, e.g. '1 minute'"
    )
    add_command("unused", _list_unused_dirs).add_argument("location")
    return parser
