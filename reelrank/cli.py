"""Command-line interface. See ``python -m reelrank --help``."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs import discover_jobs
from reelrank.operators.als import AlsSettings
from reelrank.operators.cards import CARD_COLUMNS
from reelrank.operators.catalog import attach_titles
from reelrank.operators.recommend import DEFAULT_TOP_K, top_k_unseen_for_user
from reelrank.plans.batch import run_batch
from reelrank.plans.metadata import fetch_missing_metadata
from reelrank.plans.page import build_page_responses
from reelrank.sources import exports, model_store, schemas
from reelrank.sources.table import Table
from reelrank.sources.title_search import CallPolicy, http_search, live_service

TOKEN_ENV_VAR = "REELRANK_SEARCH_TOKEN"

_MAX_DISPLAY_ROWS = 50


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    has_output = "output_dir" in inspect.signature(job).parameters
    df = (
        job(spark, args.data, output_dir=args.output)
        if has_output
        else job(spark, args.data)
    )
    if args.output:
        return Table(spark, f"{args.output}/results/{args.job}").replace(df)
    return df


def _batch_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = args.ratings, args.movies, args.users, args.model, args.output
    settings = AlsSettings(args.rank, args.iterations, args.reg, args.seed)
    return run_batch(spark, *paths, args.fraction, args.k, settings, args.retrain)


def _user(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    model = model_store.load_model(spark, args.model)
    ratings = exports.read_ratings(spark, args.ratings)
    movies = exports.read_movies(spark, args.movies)
    recommendations = top_k_unseen_for_user(
        model, ratings, movies, args.user_id, args.k
    )
    return attach_titles(recommendations, movies).orderBy("rank")


def _page_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    request = spark.createDataFrame(
        [(1, None, args.user_text, args.k)], schemas.REQUESTS
    )
    model = model_store.load_model(spark, args.model)
    responses = Table(spark, args.log).read(if_absent=schemas.RESPONSES)
    movies = exports.read_movies(spark, args.movies)
    cards, unserved = build_page_responses(request, model, movies, responses)
    if not unserved.isEmpty():
        return unserved.select("reason")
    return cards.select("rank", "title", "genres", *CARD_COLUMNS).orderBy("rank")


def _fetch_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    search = http_search(args.endpoint, os.environ.get(TOKEN_ENV_VAR), args.language)
    policy = CallPolicy(calls_per_second=args.calls_per_second)
    movies = exports.read_movies(spark, args.movies)
    log = Table(spark, args.log)
    return fetch_missing_metadata(movies, log, live_service(search, policy), policy)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reelrank", description="Movie recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, summary: str, *paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        return subparser

    add_command("jobs", None, "list the jobs that run on a data folder")

    run = add_command("run", _run_command, "run one job on a data folder", "data")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument(
        "--output", metavar="PATH", help="keep the result and the job's tables here"
    )

    paths = "ratings", "movies", "users", "model", "output"
    batch = add_command(
        "batch",
        _batch_command,
        "load or train a model, then publish unseen lists",
        *paths,
    )
    batch.add_argument(
        "--fraction", type=float, default=1.0, help="share of the ratings to use"
    )
    batch.add_argument(
        "--retrain", action="store_true", help="train even if a model is saved"
    )
    for setting in ("rank", "iterations", "reg", "seed"):
        default = getattr(AlsSettings(), setting)
        batch.add_argument(f"--{setting}", type=type(default), default=default)

    paths = "ratings", "movies", "model"
    user = add_command("user", _user, "show one user's best unseen movies", *paths)
    user.add_argument("user_id", type=int)
    for subparser in (batch, user):
        subparser.add_argument(
            "-k", type=int, default=DEFAULT_TOP_K, help="movies per list"
        )

    paths = "movies", "model", "log"
    page = add_command(
        "page", _page_command, "answer one request of the page with movie cards", *paths
    )
    page.add_argument("user_text", help="the user id as typed")
    page.add_argument("-k", type=int, help="number of cards")

    fetch = add_command(
        "fetch",
        _fetch_command,
        "search for the titles that lack metadata",
        "movies",
        "log",
    )
    fetch.add_argument(
        "--endpoint", required=True, help=f"its token is read from {TOKEN_ENV_VAR}"
    )
    fetch.add_argument("--language", default="es-ES")
    fetch.add_argument(
        "--calls-per-second", type=float, default=CallPolicy().calls_per_second
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("reelrank").getOrCreate()
    args.action(spark, args).show(_MAX_DISPLAY_ROWS, truncate=False)
