"""The command line: one subcommand per job on a lakehouse folder."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import DataFrame

from pitlake.analytics import queries as racing_reports
from pitlake.models import queries as model_reports
from pitlake.plans.compaction import compact_landing
from pitlake.plans.fetch import (
    DEFAULT_FILE_PREFIX,
    DEFAULT_ROUND,
    DEFAULT_SEASON,
    DEFAULT_SUBFOLDER,
    REQUEST_COLUMNS,
)
from pitlake.plans.inputs import LANDING_SETTING
from pitlake.plans.schemas import build_document_schema
from pitlake.plans.summaries import DRIVER_SUMMARY, leaderboard
from pitlake.plans.withdrawn import LoadPeriod
from pitlake.plans.workflow import (
    load_new_files,
    rebuild,
    register_tables,
    release_quarantine,
    sync_races,
    withdraw_loads,
)
from pitlake.quality import queries as quality_reports
from pitlake.quality.audit import audit_landing
from pitlake.session import session_settings, start_session
from pitlake.sources.lease import AnotherRunIsActive, exclusive_run
from pitlake.sources.service import HttpService, RecordedService
from pitlake.sources.tables import PERIODS
from pitlake.sources.zones import DEFAULT_PERIOD, Lakehouse
from pitlake.streaming.optional_tables import OPTIONAL_TABLES

REPORTS = {
    name: report
    for module in (quality_reports, racing_reports, model_reports)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    layout = (
        options.schema_prefix,
        options.period,
        options.landing,
        options.bulk_landing,
    )
    lake = Lakehouse.at(start_session(options.master), options.root, *layout)
    try:
        options.command(lake, options)
    except AnotherRunIsActive as refusal:
        raise SystemExit(f"not started: {refusal}") from None


def _run(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Fetch races, land the new and the corrected ones, then load, merge and summarise."""
    now = datetime.now(UTC)
    requests = [
        (number, options.base_url, season, race_round, options.file_prefix, now)
        for number, (season, race_round) in enumerate(
            product(options.season, options.round)
        )
    ]
    service = (
        RecordedService(lake.spark.read.parquet(options.recorded))
        if options.recorded
        else HttpService()
    )
    report = sync_races(
        lake,
        lake.spark.createDataFrame(requests, REQUEST_COLUMNS),
        service,
        options.subfolder,
    )
    report.orderBy("request_id").show(len(requests), truncate=False)
    if report.filter("revision IS NOT NULL").isEmpty():
        raise SystemExit("no request was answered with a document")


def _load(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Load the files that are new in the landing folders, then merge and summarise."""
    load_new_files(lake, bulk_suffixes=options.bulk_suffix)


def _rebuild(lake: Lakehouse, _: argparse.Namespace) -> None:
    """Derive all tables again from the raw table."""
    rebuild(lake)


def _release(lake: Lakehouse, _: argparse.Namespace) -> None:
    """Release the races that are in quarantine only for fractional points."""
    release_quarantine(lake, build_document_schema(fractional_points=True))


def _compact(lake: Lakehouse, _: argparse.Namespace) -> None:
    """Add the landing files to the JSON Lines archive."""
    with exclusive_run(lake.root):
        compact_landing(lake.landing, lake.root / "archive")


def _withdraw(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Take a period of faulty loads back out of the feeds, star schema and summaries."""
    withdraw_loads(lake, LoadPeriod(options.start, options.end))


def _audit(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Trace every landed file to the driver summary, and fail if the totals do not add up."""
    audit = audit_landing(lake)
    _show_or_write(audit.files, options)
    if audit.findings():
        raise SystemExit("\n".join(audit.findings()))


def _maintain(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Bring optional tables up to date with the raw zone."""
    with exclusive_run(lake.root):
        for name in options.tables:
            OPTIONAL_TABLES[name](lake)


def _leaderboard(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Show the top of the driver summary."""
    leaderboard(lake.analytics.read(DRIVER_SUMMARY)).show(options.rows, truncate=False)


def _report(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Show a quality report, racing report or model, or write all of it as Parquet."""
    with session_settings(lake.spark, {LANDING_SETTING: str(lake.landing)}):
        _show_or_write(REPORTS[options.name](lake.spark, options.root), options)


def _sql(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Run Spark SQL over the schemas raw, curated and analytics."""
    register_tables(lake)
    lake.spark.sql(options.statement).show(options.rows, truncate=False)


def _show_or_write(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitlake", description="Keep a lakehouse of motor-racing results."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, choices: Mapping[str, Callable] | None = None
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
            epilog="\n".join(
                f"{name:36} {choice.__doc__}"
                for name, choice in (choices or {}).items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(command=command)
        added.add_argument("root", help="the lakehouse folder")
        added.add_argument(
            "--schema-prefix",
            default="",
            help="goes before the schema names, as in dev_raw",
        )
        added.add_argument(
            "--landing", help="the folder of single documents, if not ROOT/landing"
        )
        added.add_argument(
            "--bulk-landing",
            help="the folder of JSON Lines files, if not ROOT/bulk_landing",
        )
        added.add_argument(
            "--period",
            choices=PERIODS,
            default=DEFAULT_PERIOD,
            help="divides new or rebuilt tables",
        )
        added.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        return added

    run = add(_run)
    run.add_argument(
        "--base-url", required=True, help="the address of the results service"
    )
    run.add_argument("--season", nargs="+", default=[DEFAULT_SEASON])
    run.add_argument("--round", nargs="+", default=[DEFAULT_ROUND])
    run.add_argument("--file-prefix", default=DEFAULT_FILE_PREFIX)
    run.add_argument(
        "--subfolder",
        default=DEFAULT_SUBFOLDER,
        help="where in the landing folder answers go",
    )
    run.add_argument(
        "--recorded", help="a Parquet table of answers to use instead of the network"
    )
    add(_load).add_argument(
        "--bulk-suffix",
        nargs="+",
        default=[".json"],
        help="for instance .jsonl .jsonl.gz",
    )
    for command in (_rebuild, _release, _compact):
        add(command)
    withdraw = add(_withdraw)
    withdraw.add_argument(
        "start",
        type=_instant,
        help="the first load time to withdraw, in UTC unless it has a zone",
    )
    withdraw.add_argument(
        "end", type=_instant, help="the first load time after the period"
    )
    add(_maintain, OPTIONAL_TABLES).add_argument(
        "tables", nargs="+", choices=OPTIONAL_TABLES, metavar="table"
    )
    report = add(_report, REPORTS)
    audit = add(_audit)
    sql = add(_sql)
    report.add_argument("name", choices=REPORTS, metavar="name")
    sql.add_argument("statement")
    for writing in (report, audit):
        writing.add_argument("--output", help="a folder that does not exist yet")
    for showing in (report, audit, sql, add(_leaderboard)):
        showing.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser
