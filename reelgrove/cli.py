"""Command-line interface. Each command's options are generated from its job function signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelgrove.operators.classifier.training import TreeSettings
from reelgrove.operators.classifier.trees import PageClassifier
from reelgrove.operators.recommender.factors import FactorModel
from reelgrove.operators.recommender.matrix import AlsSettings
from reelgrove.operators.tuning import ParameterLists
from reelgrove.plans import classifier, datasets, ingest, recommender, words
from reelgrove.plans.run import current_run
from reelgrove.session import get_session
from reelgrove.sources.lines import LineSource, RejectedInputError
from reelgrove.sources.tables import SCHEMAS
from reelgrove.streaming import pages as page_streams
from reelgrove.streaming import ratings as rating_streams
from reelgrove.streaming import recommender as recommender_streams
from reelgrove.streaming import words as word_streams
from reelgrove.streaming.feeds import read_parquet_stream, read_text_stream

JOBS = {
    "recommend": recommender.recommendation_job,
    "answer": recommender.answer_job,
    "evaluate-als": recommender.als_evaluation_job,
    "evaluate-holdouts": recommender.holdout_evaluation_job,
    "evaluate-recommender": recommender.evaluate_recommender_job,
    "train-recommender": recommender.train_recommender_job,
    "promote-recommender": recommender.promote_recommender_job,
    "publish-recommendations": recommender.publish_recommendations_job,
    "fold-in": recommender.fold_in_job,
    "warm-start": recommender.warm_start_job,
    "classify-pages": classifier.page_classification_job,
    "score-pages": classifier.score_pages_job,
    "evaluate-classifier": classifier.evaluate_classifier_job,
    "train-classifier": classifier.train_classifier_job,
    "tree-trial": classifier.tree_trial_job,
    "tree-grid-search": classifier.tree_grid_search_job,
    "category-dictionary": classifier.category_dictionary_job,
    "word-count": words.word_count_job,
    "merge-word-counts": words.merge_word_counts_job,
    "evaluation-splits": datasets.evaluation_splits_job,
    "holdout": datasets.holdout_files_job,
    "stable-split": datasets.stable_split_job,
    "export-ratings": datasets.export_ratings_job,
    "rating-sketches": datasets.rating_sketches_job,
    "load-ratings": ingest.load_ratings_job,
    "check-ratings": ingest.check_ratings_job,
    "upsert-ratings": ingest.upsert_ratings_job,
    "load-catalogue": ingest.load_catalogue_job,
    "load-pages": ingest.load_pages_job,
    "check-pages": ingest.check_pages_job,
    "current": current_run,
}

# Maps each streaming command to its start function and Parquet source table (None for text input).
STREAMS = {
    "stream-word-count": (word_streams.count_words, None),
    "stream-ingest-ratings": (rating_streams.ingest_ratings, None),
    "stream-current-ratings": (rating_streams.track_current_ratings, "ratings"),
    "stream-user-holdout": (rating_streams.track_user_holdout, "ratings"),
    "stream-daily-errors": (recommender_streams.track_daily_errors, "ratings"),
    "stream-user-factors": (recommender_streams.track_user_factors, "ratings"),
    "stream-retrain": (recommender_streams.retrain, "ratings"),
    "stream-serve": (recommender_streams.serve_requests, "rec_requests"),
    "stream-serve-newest": (recommender_streams.serve_from_newest, "rec_requests"),
    "stream-classify-pages": (page_streams.classify_pages, "unlabeled_pages"),
}

_SETTINGS = (AlsSettings, TreeSettings)
_MODELS = (FactorModel, PageClassifier)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if input is rejected or an output is missing or already exists."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelgrove").setLevel(logging.INFO)
    spark = get_session(options.master)
    try:
        (_run_job if options.command in JOBS else _run_stream)(spark, options)
    except (FileExistsError, FileNotFoundError, RejectedInputError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.command]
    run = job(spark, **_build_arguments(spark, job, vars(options)))
    if run.withheld:
        raise RejectedInputError(f"{run.withheld} Nothing was published.")
    print(json.dumps({"folder": run.folder, **run.report}))
    if options.show:
        for name, df in run.tables.items():
            print(name)
            df.show(options.show, truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    start_fn, table_name = STREAMS[options.command]
    if table_name:
        df = read_parquet_stream(
            spark, options.inbox, SCHEMAS[table_name], options.files_per_batch
        )
    else:
        df = read_text_stream(spark, options.inbox, options.files_per_batch)
    start_fn(
        df, **_build_arguments(spark, start_fn, vars(options))
    ).query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelgrove")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, func: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_parameters(func):
            _add_options(subparser, parameter)
        return subparser

    for name, job in JOBS.items():
        add_command(name, job).add_argument(
            "--show", type=int, help="print this many result rows"
        )
    for name, (start_fn, _) in STREAMS.items():
        subparser = add_command(name, start_fn)
        subparser.add_argument(
            "--inbox", required=True, help="the folder in which files arrive"
        )
        subparser.add_argument("--files-per-batch", type=int, default=1000)
    return parser


def _get_parameters(func: Callable) -> list[inspect.Parameter]:
    """Return all parameters except the first, which is the session or the streaming DataFrame."""
    return list(inspect.signature(func).parameters.values())[1:]


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    def add_option(name: str, default, **kwargs) -> None:
        if default is parameter.empty:
            kwargs.update(required=True)
        else:
            kwargs.update(default=default, help="default: %(default)s")
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)

    name = parameter.name
    annotation = parameter.annotation
    default = parameter.default
    if annotation in _SETTINGS:
        for field, value in default._asdict().items():
            add_option(field, value, type=type(value))
    elif annotation == ParameterLists:
        for field, values in default.items():
            add_option(
                f"{name}_{field}",
                values,
                type=type(values[0]),
                nargs="*",
                metavar="VALUE",
            )
    elif annotation in (LineSource, LineSource | None):
        add_option(name, default, nargs="+", metavar="FILE")
    elif annotation == Sequence[int]:
        add_option(name, default, type=int, nargs="+", metavar="ID")
    elif annotation is bool:
        add_option(name, default, action=argparse.BooleanOptionalAction)
    else:
        add_option(
            name, default, type=annotation if annotation in (int, float) else str
        )


def _build_arguments(spark: SparkSession, func: Callable, options: dict) -> dict:
    def resolve_argument(parameter: inspect.Parameter):
        name = parameter.name
        annotation = parameter.annotation
        if annotation in _SETTINGS:
            return annotation(*(options[field] for field in annotation._fields))
        if annotation == ParameterLists:
            return {field: options[f"{name}_{field}"] for field in parameter.default}
        return (
            annotation.load(spark, options[name])
            if annotation in _MODELS
            else options[name]
        )

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_parameters(func)
    }
