"""Command-line interface to load tables from a model file, run a shop job, or inspect a warehouse."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from strongroom.plans.model import ModelRun
from strongroom.plans.model_file import ModelFile
from strongroom.plans.warehouse import LoadFailed, Run, Warehouse
from strongroom.session import build_session
from strongroom.shop.jobs import JOBS, accepts_option
from strongroom.shop.reports import report


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strongroom").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except LoadFailed:
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strongroom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load = add_command("load", _load)
    load.add_argument("model", type=Path, help="a TOML file of table definitions")
    load.add_argument("tables", nargs="*", help="the tables to load; by default all")
    load.add_argument(
        "--landing", required=True, help="what {landing} stands for in the model"
    )
    load.add_argument("--warehouse", required=True, help="the folder of the tables")
    load.add_argument(
        "--only",
        action="store_true",
        help="do not load the tables that these depend on",
    )
    load.add_argument(
        "--run-no", type=int, default=1, help="the run's number in the audit table"
    )
    load.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time to stamp rows with; by default now",
    )
    load.add_argument(
        "--label",
        help="start a failed run again under the same label to skip what it completed",
    )
    load.add_argument(
        "--buckets",
        type=int,
        default=0,
        help="buckets for new tables; by default according to size",
    )

    add_command("jobs", _list_jobs)
    job = add_command("job", _run_job)
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument(
        "--landing", required=True, help="the folder of the landing tables"
    )
    job.add_argument(
        "--warehouse",
        help="where the job keeps its tables; by default a scratch folder",
    )
    job.add_argument(
        "--inbox", help="for a streaming job, the folder in which new files land"
    )
    job.add_argument(
        "--output",
        help="a new folder for the whole result; by default its first rows are shown",
    )

    for name, handler in (("show", _show), ("compact", _compact)):
        table_command = add_command(name, handler)
        table_command.add_argument("table")
        table_command.add_argument("--warehouse", required=True)
    add_command("audit", _audit).add_argument("--warehouse", required=True)
    return parser


def _load(arguments: argparse.Namespace) -> None:
    """Load tables from their definitions."""
    model_file = ModelFile.parse(arguments.model.read_text())
    spark = build_session()
    run = Run(arguments.run_no, arguments.run_time or Run().time, arguments.label)
    read_landed = partial(model_file.read_landed, spark, arguments.landing)
    warehouse = Warehouse(spark, arguments.warehouse, buckets=arguments.buckets)
    ModelRun(model_file.model, warehouse, read_landed, run).load(
        arguments.tables or None, upstream=not arguments.only
    )


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the shop jobs."""
    for name, job in JOBS.items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a shop job."""
    cli_options = {"warehouse_dir": arguments.warehouse, "inbox": arguments.inbox}
    options = {option: value for option, value in cli_options.items() if value}
    if unsupported := [
        option for option in options if not accepts_option(arguments.name, option)
    ]:
        raise SystemExit(f"{arguments.name} takes no {' or '.join(unsupported)}")
    result = JOBS[arguments.name](build_session(), arguments.landing, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _show(arguments: argparse.Namespace) -> None:
    """Show the first rows of a table."""
    report(
        Warehouse(build_session(), arguments.warehouse).read(arguments.table), "*"
    ).show(truncate=40)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a table into a single load and list the paths that new readers no longer use."""
    table = Warehouse(build_session(), arguments.warehouse).table(arguments.table)
    table.compact()
    print(*table.removable_paths(), sep="\n")


def _audit(arguments: argparse.Namespace) -> None:
    """Show the latest loads."""
    audit_df = Warehouse(build_session(), arguments.warehouse).audit.read()
    audit_df.orderBy(audit_df.run_time.desc(), "target").show(100, truncate=60)
