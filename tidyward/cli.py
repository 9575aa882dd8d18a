"""Command-line interface. Each command handler's docstring is used as its help text."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import SparkSession

from tidyward.plans import hospital
from tidyward.plans.analysis import analyse
from tidyward.plans.exploration import explore
from tidyward.plans.hospital import EXAMS, PRESCRIPTIONS, VISITS, read_raw, read_table
from tidyward.plans.incremental import FinalTableStore, PrescriptionStore
from tidyward.plans.run import STAGES, STEP_NAMES, run
from tidyward.plans.settings import DEFAULTS, Settings
from tidyward.plans.warehouse import ISSUE_REGISTER, Warehouse
from tidyward.queries.catalog import QUERIES, describe_queries
from tidyward.session import build_session
from tidyward.sources.datasets import MissingDatasetError
from tidyward.sources.deliveries import ParsedFileBatch
from tidyward.sources.scratch import temporary_tables
from tidyward.streaming.exams import OrphanExamBuffer
from tidyward.streaming.feeds import read_landing_stream
from tidyward.streaming.files import FileIngestor
from tidyward.streaming.visits import PatientTotals, QualityMonitor, VisitCleaner

STREAMS = (
    "clean_visits",
    "quality_monitor",
    "patient_totals",
    "file_ingest",
    "orphan_watch",
)

MAX_DISPLAY_ROWS = 100
MAX_DISPLAY_WIDTH = 60


def _run(spark: SparkSession, args: Namespace) -> None:
    """Diagnose, clean, transform and validate the raw tables."""
    run(
        spark,
        args.input_dir,
        args.output_dir,
        args.settings,
        args.today,
        stage=args.stage,
        from_step=args.from_step,
    )


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Profile the raw tables, store the reports and show the problems found."""
    raw_tables = read_raw(spark, args.input_dir)
    reports = explore(
        raw_tables, Warehouse(spark, args.output_dir), args.today, args.settings
    )
    reports[ISSUE_REGISTER.name].drop("descripcion").show(
        MAX_DISPLAY_ROWS, MAX_DISPLAY_WIDTH
    )


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Make the standard reports on a stored final table, without reading the raw tables again."""
    reports = analyse(args.final_table, Warehouse(spark, args.output_dir))
    reports["group_summary"].orderBy("position").show(
        MAX_DISPLAY_ROWS, MAX_DISPLAY_WIDTH
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply new and corrected visits to the stored final table, which is built from the raw tables on first use."""
    store = FinalTableStore(spark, args.output_dir, args.settings)
    if not store.exists():
        store.build(read_raw(spark, args.input_dir), args.today)
    store.refresh(
        spark.read.schema(hospital.FEED_SCHEMA).parquet(args.feed), args.today
    )


def _append(spark: SparkSession, args: Namespace) -> None:
    """Add delivered files to the stored prescriptions, which are loaded from the raw table on first use."""
    store = PrescriptionStore(spark, args.output_dir)
    if not store.prescriptions.exists():
        store.load(read_table(spark, args.input_dir, PRESCRIPTIONS.name))
    store.append(
        ParsedFileBatch.read(spark, args.delivery, hospital.PRESCRIPTION_COLUMNS)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the files that land in a folder."""
    landing_dir = args.landing_dir
    output_dir = args.output_dir
    trigger_interval = args.every
    match args.job:
        case "clean_visits":
            cleaner = VisitCleaner(spark, output_dir, args.settings)
            if args.history:
                cleaner.freeze(read_raw(spark, args.history, VISITS.lineage()))
            query = cleaner.start(
                read_landing_stream(spark, landing_dir), trigger_interval
            )
        case "quality_monitor":
            query = QualityMonitor(spark, output_dir).start(
                read_landing_stream(spark, landing_dir), trigger_interval
            )
        case "patient_totals":
            query = PatientTotals(spark, output_dir).start(
                read_landing_stream(spark, landing_dir), trigger_interval
            )
        case "file_ingest":
            query = FileIngestor(spark, output_dir).start(landing_dir, trigger_interval)
        case "orphan_watch":
            exams_df = read_landing_stream(
                spark, f"{landing_dir}/{EXAMS.name}", hospital.EXAM_SCHEMA
            )
            visits_df = read_landing_stream(
                spark, f"{landing_dir}/{VISITS.name}", hospital.VISIT_SCHEMA
            )
            query = OrphanExamBuffer(spark, output_dir).start(
                exams_df, visits_df, trigger_interval
            )
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Show or save the result of one ready-made query."""
    result_df = QUERIES[args.name](spark, args.input_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(MAX_DISPLAY_ROWS, MAX_DISPLAY_WIDTH)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="tidyward",
        description="Turn dirty hospital exports into model-ready data.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default the one of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *parents
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler, params=[])
        return subparser

    params_parser = ArgumentParser(add_help=False)
    params_parser.add_argument(
        "--params",
        action="append",
        metavar="FILE",
        help="parameter file; later ones win",
    )

    batch_parser = ArgumentParser(add_help=False, parents=[params_parser])
    batch_parser.add_argument(
        "input_dir",
        help="folder with the raw tables, as <table>.csv or <table>.parquet",
    )
    batch_parser.add_argument("output_dir", help="folder for the results")
    batch_parser.add_argument(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="the day to count ages to",
    )

    run_parser = add_command("run", _run, batch_parser)
    run_parser.add_argument("--stage", choices=STAGES, help="run only this stage")
    run_parser.add_argument(
        "--from-step",
        choices=STEP_NAMES,
        metavar="STEP",
        help="resume at one of: %(choices)s",
    )

    add_command("explore", _explore, batch_parser)
    add_command("refresh", _refresh, batch_parser).add_argument(
        "feed", help="Parquet file or folder of visit messages"
    )
    add_command("append", _append, batch_parser).add_argument(
        "delivery", help="prescription CSV file, or a folder of them"
    )

    analyse_parser = add_command("analyse", _analyse)
    analyse_parser.add_argument(
        "final_table", help="the folder primary/dataset_final of a run"
    )
    analyse_parser.add_argument("output_dir", help="folder for the reports")

    stream_parser = add_command("stream", _stream, params_parser)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("landing_dir", help="folder in which the files land")
    stream_parser.add_argument(
        "output_dir", help="folder for the job's tables and progress"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every, say, '1 minute'",
    )
    stream_parser.add_argument(
        "--history",
        metavar="FOLDER",
        help="for clean_visits: raw tables to fit its statistics on",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(QUERIES),
        metavar="name",
        help="a name that the command 'list' prints",
    )
    query_parser.add_argument("input_dir", help="folder with the raw tables")
    query_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet instead",
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with an error message instead of a traceback on invalid parameters or paths."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(describe_queries())
        return
    try:
        args.settings = reduce(Settings.overlay_file, args.params, DEFAULTS)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidyward").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with temporary_tables(spark):
            args.action(spark, args)
    except (MissingDatasetError, FileExistsError) as error:
        parser.exit(1, f"tidyward: {error}\n")
