"""Run cohort studies, vocabulary loads, single queries and streams from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortloom.catalog import QUERIES
from cohortloom.plans.exports import STUDY_OUTPUTS, export_tables
from cohortloom.plans.runs import BOTH, run_studies, summarize_study_tables
from cohortloom.scratch import expiring
from cohortloom.session import create_session
from cohortloom.sources.csv_files import write_csv_table
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import MissingInputError, open_tables
from cohortloom.streaming import cohorts, labs
from cohortloom.streaming.feed import Feed
from cohortloom.study import DEFAULT_STUDY, Study, read_study
from cohortloom.vocabulary.loads import (
    ReleaseValidationError,
    publish_release,
    table_row_counts,
)

log = logging.getLogger("cohortloom")

STREAMS = {
    "lab-results": labs.keep_lab_results,
    "lab-features": labs.keep_lab_features,
    "daily-density": labs.keep_daily_density,
    "early-admission-labs": labs.keep_early_admission_labs,
    "patient-index": cohorts.keep_patient_index,
    "diagnosis-labels": cohorts.keep_diagnosis_labels,
}


def _call_with_supported_kwargs(function: Callable, *args: Any, **kwargs: Any) -> Any:
    """Call a function, passing only the keyword arguments that its signature declares."""
    supported = inspect.signature(function).parameters
    return function(
        *args, **{name: kwargs[name] for name in kwargs if name in supported}
    )


def _show(df: DataFrame, limit: int = 100) -> None:
    df.show(limit, truncate=False)


def _run_study_command(spark: SparkSession, args: argparse.Namespace) -> None:
    studies = [args.only] if args.only else BOTH
    results = run_studies(
        spark, args.input, args.store, args.study, args.sample, which=studies
    )
    _show(summarize_study_tables(results.stored, args.study).orderBy("table_name"))
    for name in studies:
        _show(results.summary(name))


def _run_vocabulary_command(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_release(TableStore(spark, args.store), args.release)
    _show(table_row_counts(spark, args.store))


def _run_export_command(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = TableStore(spark, args.store).snapshot()
    names = args.table or [name for name in STUDY_OUTPUTS if name in snapshot]
    if not names or not set(names) <= set(snapshot.names):
        raise MissingInputError(
            f"nothing of that name to export; {args.store} holds {snapshot.names}"
        )
    print(*export_tables(snapshot, names, args.folder), sep="\n")


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = open_tables(spark, args.input)
    result = _call_with_supported_kwargs(
        QUERIES[args.name], spark, tables, study=args.study, out_dir=args.store
    )
    if not args.save:
        _show(result, args.rows)
    elif args.save.endswith((".csv", ".csv.gz")):
        write_csv_table(result, args.save)
    else:
        result.write.parquet(args.save)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TableStore(spark, args.store)
    feed = Feed(args.inbox, interval=args.every)
    static = open_tables(spark, args.input or [])
    _call_with_supported_kwargs(
        STREAMS[args.name], store, feed, static=static, study=args.study
    ).awaitTermination()


def _parse_study_file(path: str) -> Study:
    try:
        return read_study(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: Callable, help_text: str, required_options: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--store",
            required="store" in required_options,
            help="folder of the stored tables",
        )
        if name not in ("vocabulary", "export"):
            input_help = "folder of input tables; may be given several times"
            sub.add_argument(
                "--input",
                required="input" in required_options,
                action="append",
                help=input_help,
            )
            study_help = "TOML file of study parameters"
            sub.add_argument(
                "--study",
                type=_parse_study_file,
                default=DEFAULT_STUDY,
                help=study_help,
            )
        return sub

    study = add_command(
        "study", _run_study_command, "run or resume the studies", "input store"
    )
    study.add_argument(
        "--sample", action="store_true", help="sample the hospital patients"
    )
    study.add_argument(
        "--only", choices=BOTH, help="run one study, without the other's inputs"
    )

    export = add_command(
        "export", _run_export_command, "write stored tables as plain Parquet", "store"
    )
    export.add_argument("folder", help="where each table becomes <name>.parquet")
    export.add_argument(
        "--table", action="append", help="by default, matrices and summaries"
    )

    vocabulary = add_command(
        "vocabulary", _run_vocabulary_command, "replace the stored vocabulary", "store"
    )
    vocabulary.add_argument("release", help="folder with the nine tab-separated files")

    query = add_command("query", _run_query_command, "run one query", "input")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--save", help="new folder for the result: Parquet, .csv or .csv.gz"
    )
    query.add_argument(
        "--rows", type=int, default=50, help="rows to print without --save"
    )

    stream = add_command(
        "stream", _stream, "keep a stored table current as files arrive", "store"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder with a subfolder per arriving table"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default, stop when caught up"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = create_session(args.master)
    try:
        with expiring(spark):
            args.run(spark, args)
    except (MissingInputError, ReleaseValidationError) as error:
        log.error("%s", error)
        return 1
    return 0
