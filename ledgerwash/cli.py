"""Command-line interface. See ``python -m ledgerwash --help``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from ledgerwash.catalog import JOBS
from ledgerwash.functions.dates import ISO_LAYOUT, date_layout
from ledgerwash.operators.columns import InputError
from ledgerwash.operators.report import change_report
from ledgerwash.plans.cleaning import Profile
from ledgerwash.plans.deliveries import validate_folder
from ledgerwash.plans.sales import clean_csv_export, clean_parquet_export
from ledgerwash.plans.snapshots import (
    compare_csv_exports,
    record_snapshot,
    write_report,
)
from ledgerwash.purchases import PRODUCT_SIMILARITY_THRESHOLD, PURCHASE_ID
from ledgerwash.session import build_session
from ledgerwash.sources.csv_tables import write_csv
from ledgerwash.sources.history import WHOLE_SNAPSHOT
from ledgerwash.sources.partitions import PartitionedOutput
from ledgerwash.sources.publishing import Output
from ledgerwash.sources.tables import write_table
from ledgerwash.streaming.drop_folder import ingest_folder
from ledgerwash.streaming.runner import TriggerConfig

_DATES_HELP = "the layouts of dates, most trusted first, such as y-m-d d/m/y"
_INTERVAL_HELP = 'keep a stream running, with a batch this often, such as "1 minute"'


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (AnalysisException, FileExistsError, InputError) as error:
        print(f"ledgerwash: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerwash", description="Clean and audit purchase tables."
    )
    subparsers = parser.add_subparsers(required=True)

    clean = subparsers.add_parser(
        "clean", help="clean an export; write the clean CSV and a report"
    )
    clean.add_argument("input", help="a file, a folder or a glob pattern")
    clean.add_argument("output_dir")
    clean.add_argument("--format", choices=["csv", "parquet"], default="csv")
    clean.add_argument(
        "--profile", choices=list(map(str, Profile)), default=Profile.CLASSIC
    )
    clean.add_argument(
        "--threshold",
        type=int,
        default=PRODUCT_SIMILARITY_THRESHOLD,
        help="from 1 to 100",
    )
    clean.add_argument(
        "--keep", nargs="+", default=[], help="further CSV columns to pass through"
    )
    clean.add_argument(
        "--keep-all", action="store_true", help="pass all CSV columns through"
    )
    clean.add_argument(
        "--dates", nargs="+", type=date_layout, default=[ISO_LAYOUT], help=_DATES_HELP
    )
    clean.set_defaults(command=_clean)

    report = subparsers.add_parser(
        "report", help="write the change report of two tables"
    )
    report.add_argument("before")
    report.add_argument("after")
    report.add_argument("output_dir")
    report.add_argument("--key", default=PURCHASE_ID)
    report.add_argument("--format", choices=["csv", "parquet"], default="parquet")
    report.add_argument(
        "--integer-key", action="store_true", help="read a CSV key as a number"
    )
    report.set_defaults(command=_report)

    record = subparsers.add_parser(
        "record", help="add a table to a history; report what changed"
    )
    record.add_argument("input", help="a Parquet file or folder")
    record.add_argument("output_dir")
    record.add_argument(
        "name", help="the snapshot's name, which sorts after the earlier ones"
    )
    record.add_argument("--key", default=PURCHASE_ID)
    record.add_argument(
        "--part", default=WHOLE_SNAPSHOT, help="the input is this part of the snapshot"
    )
    record.set_defaults(command=_record)

    validate = subparsers.add_parser(
        "validate", help="check a folder of CSV files before loading it"
    )
    validate.add_argument("folder")
    validate.add_argument("output_dir")
    validate.set_defaults(command=_validate)

    ingest = subparsers.add_parser(
        "ingest", help="load the new CSV files of a drop folder"
    )
    ingest.add_argument("folder")
    ingest.add_argument("output_dir")
    ingest.add_argument("--interval", help=_INTERVAL_HELP)
    ingest.add_argument(
        "--rescan", action="store_true", help="list unchanged folders too"
    )
    ingest.set_defaults(command=_ingest)

    run = subparsers.add_parser(
        "run", help="run a job on a data folder; store its result as Parquet"
    )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument("output_dir")
    run.add_argument("--interval", help=_INTERVAL_HELP)
    run.set_defaults(command=_run)

    rollback = subparsers.add_parser(
        "roll-back", help="exchange an output for the one that it replaced"
    )
    rollback.add_argument("folders", nargs="+", help="such as out/clean out/report")
    rollback.set_defaults(command=_roll_back)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _clean(arguments: argparse.Namespace) -> None:
    io_args = (build_session(), arguments.input, arguments.output_dir)
    cleaning_args = (arguments.profile, arguments.threshold, arguments.dates)
    if arguments.format == "csv":
        clean_csv_export(*io_args, *cleaning_args, arguments.keep, arguments.keep_all)
    else:
        clean_parquet_export(*io_args, *cleaning_args)


def _report(arguments: argparse.Namespace) -> None:
    spark = build_session()
    output_dir = arguments.output_dir
    paths = (arguments.before, arguments.after)
    if arguments.format == "csv":
        compare_csv_exports(
            spark, *paths, output_dir, arguments.key, arguments.integer_key
        )
    else:
        findings = change_report(*map(spark.read.parquet, paths), arguments.key)
        write_report(findings, f"{output_dir}/report")


def _record(arguments: argparse.Namespace) -> None:
    df = build_session().read.parquet(arguments.input)
    record_snapshot(
        df, arguments.output_dir, arguments.name, arguments.key, arguments.part
    )


def _validate(arguments: argparse.Namespace) -> None:
    findings = validate_folder(build_session(), arguments.folder)
    write_csv(findings, f"{arguments.output_dir}/validation")


def _ingest(arguments: argparse.Namespace) -> None:
    trigger = TriggerConfig(interval=arguments.interval)
    ingest_folder(
        build_session(),
        arguments.folder,
        arguments.output_dir,
        trigger,
        arguments.rescan,
    )


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {
        "output_dir": arguments.output_dir,
        "pace": TriggerConfig(interval=arguments.interval),
    }
    job_kwargs = {
        name: options[name]
        for name in options.keys() & inspect.signature(job).parameters
    }
    result = job(build_session(), arguments.data_dir, **job_kwargs)
    write_table(result, f"{arguments.output_dir}/result")


def _roll_back(arguments: argparse.Namespace) -> None:
    outputs = {folder: _open_output(folder) for folder in arguments.folders}
    if without_history := [
        folder for folder, output in outputs.items() if not output.can_roll_back()
    ]:
        raise InputError(
            f"There is no earlier version of {', '.join(without_history)}."
        )
    for output in outputs.values():
        output.roll_back()


def _open_output(folder: str) -> Output | PartitionedOutput:
    partitioned = PartitionedOutput(build_session(), folder)
    return (
        partitioned if partitioned.can_roll_back() else Output(build_session(), folder)
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
