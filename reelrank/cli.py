"""Command-line interface: `run` executes the end-to-end pipeline, `job` runs one job, and `list` lists the jobs."""

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.functions.splitting import SplitRule
from reelrank.jobs import JOBS
from reelrank.operators.training import AlsSettings
from reelrank.plans.end_to_end import PipelineRun, RunInputs, RunSettings
from reelrank.session import build_session
from reelrank.sources.folders import Folder
from reelrank.sources.tables import VersionStore
from reelrank.sources.workspace import resolve_output_folder

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    for title, df in options.execute(build_session(options.master), options).items():
        print(title)
        df.show(PREVIEW_ROWS, truncate=60)


def _run_pipeline(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    settings = RunSettings(
        chart_min_ratings=options.chart_min_ratings,
        chart_length=options.chart_length,
        shortlist_length=options.shortlist_length,
        recommend_min_ratings=options.recommend_min_ratings,
        list_length=options.list_length,
        ranks=tuple(options.ranks),
        als=AlsSettings(
            iterations=options.iterations,
            regularisation=options.regularisation,
            seed=options.seed,
        ),
        split=SplitRule(tuple(options.split_weights), options.split_seed),
        strict=options.strict,
    )
    inputs = RunInputs(options.ratings, options.catalog, options.new_ratings)
    run = PipelineRun(
        inputs, resolve_output_folder(spark, options.output, "run"), settings
    )
    return {
        "Summary": run.summary,
        "Chart": run.chart.orderBy("position"),
        "Shortlist for new users to rate": run.shortlist.orderBy("position"),
        "Model report": run.model_report.orderBy("rank"),
        "Recommendations": run.recommendations.orderBy("user_id", "position"),
    }


def _run_job(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    job = JOBS[options.name]
    parameters = dict(options.set)
    if "output_dir" in inspect.signature(job).parameters:
        return {
            options.name: job(
                spark, options.data, output_dir=options.output, **parameters
            )
        }
    result = job(spark, options.data, **parameters)
    if options.output:
        result = (
            VersionStore(Folder(spark, options.output) / options.name)
            .next()
            .write_once(result)
        )
    return {options.name: result}


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Film-rating analytics and recommendations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    run = subparsers.add_parser(
        "run",
        help="from raw files to chart, shortlist, model report and recommendations",
    )
    run.set_defaults(execute=_run_pipeline)
    run.add_argument(
        "--ratings",
        required=True,
        help="user::item::rating lines, as text files or a .parquet table",
    )
    run.add_argument(
        "--catalog",
        required=True,
        help="item::title lines, as a text file or a .parquet table",
    )
    run.add_argument(
        "--new-ratings",
        required=True,
        help="new users' ratings, as text lines or a .parquet table",
    )
    run.add_argument(
        "--output",
        required=True,
        help="folder for the results; name it again to resume a stopped run",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line instead of setting it aside",
    )
    for flag, default, help_text in [
        (
            "--chart-min-ratings",
            defaults.CHART_MIN_RATINGS,
            "a film needs more ratings than this to chart",
        ),
        ("--chart-length", defaults.CHART_LENGTH, "films in the chart"),
        (
            "--shortlist-length",
            defaults.SHORTLIST_LENGTH,
            "films offered to new users to rate",
        ),
        (
            "--recommend-min-ratings",
            defaults.RECOMMEND_MIN_RATINGS,
            "likewise, to be recommended",
        ),
        ("--list-length", defaults.LIST_LENGTH, "recommendations per new user"),
        ("--iterations", defaults.ITERATIONS, "training iterations"),
        ("--regularisation", defaults.REGULARISATION, "regularisation per rating"),
        ("--seed", defaults.MODEL_SEED, "seed of the starting vectors"),
        ("--split-seed", defaults.SPLIT_SEED, "seed of the split"),
    ]:
        run.add_argument(
            flag,
            type=type(default),
            default=default,
            help=f"{help_text} (default: {default})",
        )
    run.add_argument(
        "--ranks",
        type=int,
        nargs="+",
        default=defaults.RANKS,
        help="ranks to choose from",
    )
    run.add_argument(
        "--split-weights",
        type=int,
        nargs=3,
        default=defaults.SPLIT_WEIGHTS,
        help="shares of train, validation, test",
    )

    job = subparsers.add_parser("job", help="run one job on a folder of tables")
    job.set_defaults(execute=_run_job)
    job.add_argument("name", choices=JOBS, metavar="NAME", help="see the list command")
    job.add_argument("--data", required=True, help="folder that holds the input tables")
    job.add_argument(
        "--output",
        help="folder for the job's tables, or for its result if it keeps none",
    )
    job.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )

    for subparser in (run, job):
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
    return parser
