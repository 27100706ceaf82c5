"""Build and maintain a sales data mart on Apache Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame

from starmill.catalog import all_jobs
from starmill.functions.dates import utc
from starmill.mart import control
from starmill.mart.constraints import build_constraint_report
from starmill.mart.model import CONTROL_LOADS, MART_TABLES, STAR_TABLES
from starmill.mart.store import Mart
from starmill.operators.normalize import build_target_schema
from starmill.plans import corrections, handover, mirror, rebuild, status, upkeep
from starmill.plans.load import LoadOptions, load_mart
from starmill.scratch import materialize
from starmill.session import build_session
from starmill.sources.database import Database, DatabaseSource
from starmill.sources.layouts import LAYOUTS
from starmill.sources.tables import HISTORY_START, ParquetSource, Source
from starmill.streaming.orders import start_fact_feed

_ROWS_SHOWN = 50
_STAR_TABLES = {table.name: table for table in STAR_TABLES}


def _open_mart(args: Namespace) -> Mart:
    return Mart(build_session(), args.mart)


def _open_existing_mart(args: Namespace) -> Mart:
    mart = _open_mart(args)
    if not mart.latest().number:
        raise FileNotFoundError(f"There is no mart at {mart.root}")
    return mart


def _open_source(args: Namespace) -> Source:
    spark = build_session()
    layout = LAYOUTS[args.layout]
    if args.database:
        return DatabaseSource(spark, Database.from_file(args.database), layout)
    return ParquetSource(spark, args.tables, layout)


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(_ROWS_SHOWN, truncate=False)


def _init(args: Namespace) -> None:
    """Create any missing mart tables."""
    print(
        "Created:", ", ".join(_open_mart(args).create_missing(MART_TABLES)) or "nothing"
    )


def _load(args: Namespace) -> None:
    """Incrementally load source orders starting from the watermark."""
    cutoff = control.INITIAL_WATERMARK if args.full_reload else args.cutoff
    options = LoadOptions(
        lookback=timedelta(days=args.lookback_days),
        export_csv=not args.no_csv,
        zero_fill=args.zero_fill,
    )
    load_mart(_open_source(args), _open_mart(args), args.run_time, cutoff, options)


def _backfill(args: Namespace) -> None:
    """Backfill the facts for a date range."""
    mart = _open_existing_mart(args)
    period = (args.start, args.end)
    corrections.backfill_period(
        _open_source(args), mart, *period, args.run_time, move_redated=args.move_redated
    )


def _feed(args: Namespace) -> None:
    """Stream order headers into the mart from Parquet files in an inbox folder."""
    query = start_fact_feed(
        args.inbox, _open_source(args), _open_mart(args), interval=args.interval
    )
    query.awaitTermination()


def _extract(args: Namespace) -> None:
    """Export the six standard extracts, or a custom query, as CSV without loading the mart."""
    if args.query:
        schema = build_target_schema(
            args.integers, args.flags, args.times, args.amounts
        )
        handover.write_own_extract(
            _open_source(args),
            args.query,
            args.folder,
            args.cutoff,
            schema,
            args.free_form_times,
        )
    else:
        handover.write_extracts(_open_source(args), args.folder, args.cutoff)


def _copy_source(args: Namespace) -> None:
    """Copy the source to flat Parquet tables as input for the built-in jobs."""
    handover.copy_source(_open_source(args), args.folder)


def _load_csv(args: Namespace) -> None:
    """Load a folder of CSV extracts."""
    handover.load_extracts(args.folder, _open_mart(args), args.run_time)


def _load_landed(args: Namespace) -> None:
    """Rebuild the mart from a folder of landed extracts."""
    rebuild.load_landed(
        ParquetSource(build_session(), args.folder), _open_mart(args), args.run_time
    )


def _status(args: Namespace) -> None:
    """Show the control rows and table sizes of the latest release."""
    release = _open_existing_mart(args).latest()
    print("Release", release.number)
    _write_or_show(release.read(CONTROL_LOADS))
    _write_or_show(status.build_table_inventory(release))


def _check(args: Namespace) -> int:
    """Validate the latest release's key constraints; exit with status 1 on any violation."""
    report = materialize(build_constraint_report(_open_existing_mart(args).latest()))
    _write_or_show(report.orderBy("table_name", "key_column", "rule"))
    return 0 if report.filter("NOT passed").isEmpty() else 1


def _sql(args: Namespace) -> None:
    """Run Spark SQL on the tables of the latest release."""
    mart = _open_existing_mart(args)
    status.create_views(mart.latest())
    _write_or_show(mart.spark.sql(args.query), args.out)


def _mirror(args: Namespace) -> None:
    """Sync a database replica of the mart to the latest release."""
    database = Database.from_file(args.database)
    mirror.mirror_to_database(
        _open_existing_mart(args), database, args.schema, args.holds
    )


def _adopt(args: Namespace) -> None:
    """Import a mart from a database into an empty mart, preserving keys and history."""
    database = Database.from_file(args.database)
    print(
        "Release",
        mirror.adopt_from_database(_open_mart(args), database, args.schema).number,
    )


def _restore(args: Namespace) -> None:
    """Restore an earlier release by republishing it."""
    print("Release", upkeep.restore(_open_existing_mart(args), args.release).number)


def _clear_watermark(args: Namespace) -> None:
    """Clear the watermark so the next load processes all orders and sets a new one."""
    control.clear_watermark(_open_existing_mart(args))


def _compact(args: Namespace) -> None:
    """Compact a table into fewer, larger files."""
    release = upkeep.compact(
        _open_existing_mart(args), _STAR_TABLES[args.table], args.partitions
    )
    print("Release", release.number)


def _list_unused(args: Namespace) -> None:
    """List data folders not referenced by the most recent releases."""
    for folder in upkeep.find_unreferenced_folders(
        _open_existing_mart(args), args.keep
    ):
        print(folder)


def _list_jobs(_: Namespace) -> None:
    """List the built-in jobs, checks and reports."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    _write_or_show(all_jobs()[args.job](build_session(), args.tables), args.out)


def _add_mart(command: ArgumentParser) -> None:
    command.add_argument("mart", help="the root folder of the mart")


def _add_source(command: ArgumentParser) -> None:
    group = command.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--tables", metavar="FOLDER", help="the source as Parquet tables"
    )
    group.add_argument(
        "--database", metavar="FILE", help="the source's JDBC settings, in TOML"
    )
    command.add_argument(
        "--layout", choices=LAYOUTS, default="flat", help="how tables are named"
    )


def _add_run_time(command: ArgumentParser) -> None:
    now = datetime.now(timezone.utc)
    command.add_argument(
        "--run-time", type=utc, default=now, help="stamps new rows; default now"
    )


def _add_folder(command: ArgumentParser) -> None:
    command.add_argument("folder", help="where the files are written or read")


def _add_target(command: ArgumentParser) -> None:
    command.add_argument(
        "--database", metavar="FILE", required=True, help="JDBC settings, in TOML"
    )
    command.add_argument("--schema", default=mirror.DATABASE_SCHEMA)


def _add_out(command: ArgumentParser) -> None:
    command.add_argument(
        "--out", metavar="FOLDER", help="write the whole result as Parquet"
    )


def build_parser() -> ArgumentParser:
    """Build the CLI argument parser. Timestamps are ISO 8601 and default to UTC."""
    parser = ArgumentParser(prog="starmill", description=__doc__)
    parser.add_argument("--log-file", help="also append the log to this file")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *argument_adders: Callable
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for add_arguments in argument_adders:
            add_arguments(command)
        return command

    add_command("init", _init, _add_mart)

    load = add_command("load", _load, _add_mart, _add_source, _add_run_time)
    group = load.add_mutually_exclusive_group()
    group.add_argument(
        "--cutoff", type=utc, help="start at this order date, not the watermark"
    )
    group.add_argument(
        "--full-reload", action="store_true", help="load all orders again"
    )
    group.add_argument(
        "--lookback-days", type=int, default=0, help="start before the watermark"
    )
    load.add_argument(
        "--no-csv", action="store_true", help="don't write the CSV extracts"
    )
    load.add_argument("--zero-fill", action="store_true", help="stage missing ids as 0")

    backfill = add_command("backfill", _backfill, _add_mart, _add_source, _add_run_time)
    backfill.add_argument("start", type=date.fromisoformat, help="the first day")
    backfill.add_argument("end", type=date.fromisoformat, help="the day after the last")
    backfill.add_argument(
        "--move-redated",
        action="store_true",
        help="take its orders out of other periods",
    )

    feed = add_command("feed", _feed, _add_mart, _add_source)
    feed.add_argument("inbox", help="the folder in which order headers arrive")
    feed.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )

    extract = add_command("extract", _extract, _add_folder, _add_source)
    extract.add_argument(
        "--cutoff", type=utc, default=HISTORY_START, help="the first order date"
    )
    extract.add_argument(
        "--query", help="Spark SQL with tables in {braces}; may use :cutoff"
    )
    for col_type in ("integers", "flags", "times", "amounts"):
        extract.add_argument(
            f"--{col_type}",
            nargs="+",
            default=(),
            metavar="COLUMN",
            help=f"the query's {col_type}",
        )
    extract.add_argument(
        "--free-form-times", action="store_true", help="also read '5 Mar 2012'"
    )

    add_command("copy-source", _copy_source, _add_folder, _add_source)
    add_command("load-csv", _load_csv, _add_mart, _add_folder, _add_run_time)
    add_command("load-landed", _load_landed, _add_mart, _add_folder, _add_run_time)
    add_command("status", _status, _add_mart)
    add_command("check", _check, _add_mart)
    add_command("sql", _sql, _add_mart, _add_out).add_argument("query")
    add_command("mirror", _mirror, _add_mart, _add_target).add_argument(
        "--holds",
        type=int,
        metavar="RELEASE",
        help="after adopt, the release that it printed",
    )
    add_command("adopt", _adopt, _add_mart, _add_target)
    add_command("clear-watermark", _clear_watermark, _add_mart)
    add_command("restore", _restore, _add_mart).add_argument("release", type=int)

    compact = add_command("compact", _compact, _add_mart)
    compact.add_argument("table", choices=_STAR_TABLES)
    compact.add_argument(
        "--partitions", nargs="+", help="only these, such as a fact's years"
    )

    unused = add_command("unused", _list_unused, _add_mart)
    unused.add_argument(
        "--keep", type=int, default=10, help="releases that must stay readable"
    )

    add_command("jobs", _list_jobs)
    run = add_command("run", _run, _add_out)
    run.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run.add_argument(
        "--tables", metavar="FOLDER", required=True, help="the input tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    handlers = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file, encoding="utf-8"))
    logging.basicConfig(
        format="{asctime} {levelname} {message}", style="{", handlers=handlers
    )
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        return args.handler(args) or 0
    except FileNotFoundError as error:
        parser.error(str(error))
