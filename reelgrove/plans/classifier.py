"""Jobs that train, tune and apply the ephemeral/evergreen page classifier."""

from pyspark.sql import DataFrame, SparkSession

from reelgrove.functions.draws import DEFAULT_SEED
from reelgrove.functions.metrics import auc_column, confusion_counts
from reelgrove.operators.classifier.features import (
    build_category_dictionary,
    flag_unseen_categories,
)
from reelgrove.operators.classifier.training import FittedTree, TreeSettings, train_tree
from reelgrove.operators.classifier.trees import (
    PageClassifier,
    format_predictions,
    predict_leaves,
)
from reelgrove.operators.classifier.tuning import (
    TREE_GRID,
    TREE_SWEEP_BASE,
    TREE_SWEEPS,
    TreeSearch,
    training_set,
)
from reelgrove.operators.splits import random_split, count_split_rows, union_splits
from reelgrove.operators.tuning import (
    DEFAULT_PARALLELISM,
    ParameterLists,
    get_or_create_split,
    with_best_trial_metric,
)
from reelgrove.plans.run import JobRun, publishing
from reelgrove.sources.lines import (
    LineSource,
    filter_accepted,
    drop_headers,
    summarize_files,
    quarantine_rejected,
    clear_accepted_lines,
)
from reelgrove.sources.pages import load_parsed_pages, parse_page_files, read_pages
from reelgrove.sources.scratch import materialize
from reelgrove.sources.tables import N_NUMERIC, TableSource

TRAINING_COLUMNS = ("line_id", "category", "measures", "label")


def page_classification_job(
    spark: SparkSession,
    labeled: LineSource,
    unlabeled: LineSource,
    output: str,
    tune: bool = False,
    grid: ParameterLists = TREE_GRID,
    sweeps: ParameterLists = TREE_SWEEPS,
    seed: int = DEFAULT_SEED,
    parallelism: int = DEFAULT_PARALLELISM,
    strict: bool = False,
    n_numeric: int = N_NUMERIC,
    audit: bool = False,
) -> JobRun:
    """Train on page files, report the AUC, and publish the ``model`` and classified ``pages``.

    Without ``tune``, the default tree is fitted on the training split. With it, the ``sweeps`` and
    ``grid`` search run first, and the best model is refitted on the training and validation splits.
    Completed trials are checkpointed in ``progress`` and skipped by reruns on the same input.
    ``audit`` adds a table of all labeled and unlabeled pages with their fields, split and
    prediction. Nothing is published if there are no training pages.
    """
    unlabeled = load_parsed_pages(spark, unlabeled, False, n_numeric)
    with publishing(spark, output) as run:
        valid_df = read_pages(
            spark, labeled, True, run.path("quarantine/labeled"), strict, n_numeric
        )
        pages = valid_df.select(*TRAINING_COLUMNS)
        if tune:
            pages, trial_log_path = get_or_create_split(
                pages, f"{output}/progress", seed
            )
        else:
            pages = random_split(pages, seed=seed)

        with training_set(pages) as data:
            scoring_df = _validate_scoring_pages(
                run, unlabeled, data.dictionary, strict
            )
            run.note(**count_split_rows(data.examples), n_scored=scoring_df.count())
            if tune:
                search = TreeSearch(data.examples, trial_log_path, seed)
                run.write("sweeps", search.sweep(TREE_SWEEP_BASE, sweeps))
                tree, trials = search.grid_and_refit(grid, parallelism)
                run.write("grid", trials)
            else:
                tree = train_tree(union_splits(data.examples, "train"), seed=seed)
                run.note(
                    validation_auc=tree.auc(union_splits(data.examples, "validation"))
                )
            test_auc = tree.auc(union_splits(data.examples, "test"))
        run.note(**tree.settings._asdict(), train_ms=tree.train_ms, test_auc=test_auc)

        _save_model(run, tree, data.dictionary)
        run.write(
            "pages", format_predictions(tree.classify(scoring_df, data.dictionary))
        )
        if audit:
            audit_df = random_split(valid_df, seed=seed).unionByName(
                scoring_df, allowMissingColumns=True
            )
            run.write("audit", tree.classify(audit_df, data.dictionary))
    return run


def score_pages_job(
    spark: SparkSession,
    pages: TableSource,
    model: PageClassifier,
    output: str,
    strict: bool = False,
) -> JobRun:
    """Score unlabeled pages with a saved classifier and publish the predictions as ``pages``.

    Invalid pages and pages with unseen categories are quarantined, or fail a ``strict`` job.
    """
    parsed_df = load_parsed_pages(spark, pages, False, model.n_numeric)
    with publishing(spark, output) as run:
        run.write(
            "pages",
            model.verdicts(
                _validate_scoring_pages(run, parsed_df, model.dictionary, strict)
            ),
        )
    return run


def evaluate_classifier_job(
    spark: SparkSession,
    model: PageClassifier,
    labeled: LineSource,
    output: str,
    strict: bool = False,
) -> JobRun:
    """Report a saved classifier's AUC on labeled pages and publish per-file metrics as ``files``.

    Pages with unseen categories are included. The row with a null ``file_name`` covers all files.
    """
    lines = parse_page_files(spark, labeled, True, model.n_numeric)
    parsed_df = drop_headers(lines)
    with publishing(spark, output) as run:
        predictions = predict_leaves(
            quarantine_rejected(parsed_df, run.path("quarantine"), strict), model.nodes
        )
        counts = predictions.groupBy("file_name").agg(*confusion_counts())
        totals = summarize_files(lines, parsed_df, counts, counts.columns[1:])
        run.write_per_file(totals.withColumn("auc", auc_column()))
    return run


def category_dictionary_job(
    spark: SparkSession,
    pages: TableSource,
    output: str,
    strict: bool = False,
    n_numeric: int = N_NUMERIC,
) -> JobRun:
    """Publish the indexed ``categories`` of labeled pages for use in both training and scoring."""
    with publishing(spark, output) as run:
        valid_df = _validate_training_pages(spark, run, pages, strict, n_numeric)
        run.write("categories", build_category_dictionary(valid_df))
    return run


def train_classifier_job(
    spark: SparkSession,
    pages: TableSource,
    output: str,
    settings: TreeSettings = TreeSettings(),
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    n_numeric: int = N_NUMERIC,
) -> JobRun:
    """Train on all valid labeled pages and publish the tree and its categories as ``model``.

    If there are no valid pages, the current model is left unchanged.
    """
    with publishing(spark, output) as run:
        with training_set(
            _validate_training_pages(spark, run, pages, strict, n_numeric)
        ) as data:
            tree = train_tree(data.examples, settings, seed)
        run.tables["nodes"] = _save_model(run, tree, data.dictionary).nodes
        run.note(**settings._asdict(), train_ms=tree.train_ms)
    return run


def tree_trial_job(
    spark: SparkSession,
    pages: TableSource,
    output: str,
    settings: TreeSettings = TreeSettings(),
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    n_numeric: int = N_NUMERIC,
) -> JobRun:
    """Run one timed trial and publish each page's split and prediction for auditing the AUC."""
    with publishing(spark, output) as run:
        pages = random_split(
            _validate_training_pages(spark, run, pages, strict, n_numeric), seed=seed
        )
        with training_set(pages) as (examples, _):
            tree = train_tree(union_splits(examples, "train"), settings, seed)
            validation_auc = tree.auc(union_splits(examples, "validation"))
            run.note(
                **settings._asdict(),
                train_ms=tree.train_ms,
                validation_auc=validation_auc,
            )
            run.write("predictions", tree.predict(examples).drop("vector"))
    return run


def tree_grid_search_job(
    spark: SparkSession,
    pages: TableSource,
    output: str,
    grid: ParameterLists = TREE_GRID,
    seed: int = DEFAULT_SEED,
    parallelism: int = DEFAULT_PARALLELISM,
    strict: bool = False,
    n_numeric: int = N_NUMERIC,
) -> JobRun:
    """Run a grid search and publish the trials as ``grid`` and the best tree as ``model``.

    The best tree is refitted on the training and validation splits. The split and completed trials
    are checkpointed in ``progress``, so a rerun on the same input resumes the search.
    """
    with publishing(spark, output) as run:
        pages = _validate_training_pages(spark, run, pages, strict, n_numeric)
        pages, trial_log_path = get_or_create_split(pages, f"{output}/progress", seed)
        with training_set(pages) as data:
            search = TreeSearch(data.examples, trial_log_path, seed)
            tree, trials = search.grid_and_refit(grid, parallelism)
            test_auc = tree.auc(union_splits(data.examples, "test"))
        _save_model(run, tree, data.dictionary)
        run.note(**tree.settings._asdict(), test_auc=test_auc)
        run.write("grid", with_best_trial_metric(trials, "test_auc", test_auc))
    return run


def load_training_pages(spark: SparkSession, pages: TableSource) -> DataFrame:
    """Load valid labeled pages from a file or table, materializing them to avoid reparsing."""
    valid_df = filter_accepted(load_parsed_pages(spark, pages, labeled=True))
    return materialize(valid_df.select(*TRAINING_COLUMNS), "pages")


def _validate_training_pages(
    spark: SparkSession, run: JobRun, pages: TableSource, strict: bool, n_numeric: int
) -> DataFrame:
    """Load pages like :func:`load_training_pages`, writing invalid ones to the run's quarantine."""
    parsed_df = clear_accepted_lines(
        load_parsed_pages(spark, pages, True, n_numeric)
    ).drop("url")
    valid_df = quarantine_rejected(
        materialize(parsed_df, "pages"), run.path("quarantine"), strict
    )
    return valid_df.select(*TRAINING_COLUMNS)


def _save_model(run: JobRun, tree: FittedTree, dictionary: DataFrame) -> PageClassifier:
    if tree.model is None:
        run.withheld = "There are no pages to train on."
    return tree.save(run.path("model"), dictionary)


def _validate_scoring_pages(
    run: JobRun, parsed_df: DataFrame, dictionary: DataFrame, strict: bool
) -> DataFrame:
    flagged_df = clear_accepted_lines(flag_unseen_categories(parsed_df, dictionary))
    return quarantine_rejected(
        materialize(flagged_df, "pages"), run.path("quarantine/unlabeled"), strict
    )
