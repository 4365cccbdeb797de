"""CLI for running the medallion pipeline (files to star schema), a streaming job, or a query."""

import argparse
import inspect
import itertools
import logging
import posixpath
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from obralens.learning.encoders import SentenceModel
from obralens.plans.medallion import STEPS, Medallion
from obralens.plans.problems import KeywordClassifier, ProblemClassifier
from obralens.plans.run_record import read_run_records
from obralens.queries.catalog import all_queries
from obralens.queries.portfolio import AS_OF_SETTING, Portfolio
from obralens.schema import DATASETS
from obralens.session import build_session, session_settings
from obralens.sources.download import DOWNLOAD_SCHEMA
from obralens.sources.tables import table_path
from obralens.streaming import feed
from obralens.streaming.bronze import load_landing_files

FEED_JOBS = {
    "latest": feed.LatestMonitoring,
    "alerts": feed.GapAlerts,
    "monthly": feed.MonthlyReports,
    "silences": feed.SilenceSpells,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("obralens").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    spark_args = argparse.ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--as-of", type=datetime.fromisoformat, help="time to measure delays at"
    )
    spark_args.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    spark_args.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    storage_args = argparse.ArgumentParser(add_help=False, parents=[spark_args])
    storage_args.add_argument(
        "--root", required=True, help="folder for everything that is stored"
    )
    storage_args.add_argument(
        "--data", help="folder of the input tables, if not the root"
    )
    query_args = argparse.ArgumentParser(add_help=False)
    query_args.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the command list"
    )

    parser = argparse.ArgumentParser(prog="obralens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[storage_args], help="run the steps under a root folder"
    )
    _add_run_arguments(run_parser)
    run_parser.set_defaults(command=_run)

    stream_parser = subparsers.add_parser(
        "stream", parents=[storage_args], help="start or resume a stream"
    )
    stream_parser.add_argument(
        "job", choices=["bronze", *FEED_JOBS], help="the table to keep up to date"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.set_defaults(command=_stream)

    query_parser = subparsers.add_parser(
        "query", parents=[query_args, spark_args], help="run one query"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of input tables, or a run's root"
    )
    query_parser.add_argument(
        "--output", help="new folder to store the result in, as Parquet"
    )
    query_parser.set_defaults(command=_query)

    runs_parser = subparsers.add_parser(
        "runs", parents=[storage_args], help="show the record of a root's runs"
    )
    runs_parser.set_defaults(command=_runs)

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    describe_parser = subparsers.add_parser(
        "describe", parents=[query_args], help="tell what a query returns"
    )
    describe_parser.set_defaults(command=_describe)
    return parser


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--from", dest="first", choices=STEPS, default=STEPS[0], help="first step"
    )
    parser.add_argument(
        "--to", dest="last", choices=STEPS, default=STEPS[-1], help="last step"
    )
    for dataset in DATASETS:
        parser.add_argument(
            f"--{dataset}",
            nargs="+",
            action="append",
            default=[],
            metavar="URL",
            help=f"download a file of {dataset} from the first of these addresses that works",
        )
    parser.add_argument(
        "--bronze", help="read the bronze tables from here, not from <root>/bronze"
    )
    model_group = parser.add_mutually_exclusive_group()
    model_group.add_argument(
        "--sentence-model",
        nargs=2,
        metavar=("ONNX", "TOKENIZER"),
        help="classify problems with this model instead of the word vectors",
    )
    model_group.add_argument(
        "--keywords-only", action="store_true", help="classify without a model"
    )
    parser.add_argument(
        "--min-similarity", type=float, help="least cosine for an anchor to count"
    )
    parser.add_argument(
        "--unknown-day", action="store_true", help="add a calendar row for no date"
    )
    parser.add_argument(
        "--workbook-headers",
        action="store_true",
        help="export headers like SK_Proyecto, BRECHA",
    )


def _run(options: argparse.Namespace) -> None:
    steps = Medallion.steps(options.first, options.last)
    spark = _create_session(options)
    portfolio = Portfolio(spark, options.data or options.root)
    pipeline = Medallion(
        spark,
        options.root,
        options.as_of or _utc_now(),
        downloads=_load_downloads(spark, options),
        bronze_folder=options.bronze,
        unknown_day=options.unknown_day,
        workbook_headers=options.workbook_headers,
    )
    if "land" in steps and pipeline.downloads is None:
        pipeline.fetched = portfolio.table("csv_records")
    if "silver" in steps:
        pipeline.classifier = _build_classifier(portfolio, options)
    pipeline.run(options.first, options.last)


def _runs(options: argparse.Namespace) -> None:
    runs_df = read_run_records(_create_session(options), options.root)
    _show(runs_df.orderBy(runs_df.run_no.desc(), "ended_at", "table_name"))


def _load_downloads(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    files = [
        (dataset, unquote(posixpath.basename(urlsplit(urls[0]).path)), urls)
        for dataset in DATASETS
        for urls in getattr(options, dataset)
    ]
    return spark.createDataFrame(files, DOWNLOAD_SCHEMA) if files else None


def _build_classifier(
    portfolio: Portfolio, options: argparse.Namespace
) -> KeywordClassifier:
    if options.keywords_only:
        return KeywordClassifier()
    if options.sentence_model:
        encoder = SentenceModel(portfolio.spark, *options.sentence_model)
    else:
        encoder = portfolio.word_model()
    return ProblemClassifier(
        encoder, portfolio.anchors(), min_similarity=options.min_similarity
    )


def _stream(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    root = options.root
    if options.job == "bronze":
        query = load_landing_files(
            spark, f"{root}/landing", f"{root}/bronze", every=options.every
        )
        query.awaitTermination()
        return

    portfolio = Portfolio(spark, options.data or root)
    static_tables = (
        {"listings": portfolio.listings(closed=False)}
        if options.job == "alerts"
        else {}
    )
    job_dir = f"{root}/streams/{options.job}"
    as_of = options.as_of or _utc_now()
    job = FEED_JOBS[options.job](spark, job_dir, as_of, **static_tables)
    reports_df = feed.read_feed(spark, table_path(portfolio.folder, "f12b_feed"))
    job.start(reports_df, options.every).awaitTermination()
    _show(job.read())


def _query(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    settings = {AS_OF_SETTING: options.as_of.isoformat()} if options.as_of else {}
    with session_settings(spark, settings):
        result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _list(_: argparse.Namespace) -> None:
    for module, queries in itertools.groupby(all_queries().values(), inspect.getmodule):
        print(f"\n{inspect.getdoc(module).splitlines()[0]}")
        for query in queries:
            print(f"  {query.__name__:32} {inspect.getdoc(query).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    print(inspect.getdoc(all_queries()[options.name]))


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _show(df: DataFrame) -> None:
    df.show(50, truncate=40)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
