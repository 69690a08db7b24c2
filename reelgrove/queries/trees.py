"""Training and hyperparameter tuning queries for the page classifier."""

from pyspark.sql import DataFrame, SparkSession

from reelgrove.operators.classifier.tuning import (
    TREE_SWEEP_BASE,
    TREE_SWEEPS,
    TreeSearch,
    cross_validate_tree,
    training_set,
)
from reelgrove.operators.splits import random_split
from reelgrove.plans import classifier as jobs
from reelgrove.queries.shared import new_output_path
from reelgrove.sources.pages import split_page_files
from reelgrove.sources.tables import read_table


def page_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a default tree on the raw labeled pages and classify the raw unlabeled pages."""
    labeled, unlabeled = split_page_files(read_table(spark, data_dir, "page_lines"))
    result = jobs.page_classification_job(
        spark, labeled, unlabeled, new_output_path(spark)
    )
    return result.with_figures(
        "pages", validation_auc="double", test_auc="double"
    ).drop("line_id")


def tuned_page_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best tree from the sweeps and grid search, and classify the raw unlabeled pages."""
    labeled, unlabeled = split_page_files(read_table(spark, data_dir, "page_lines"))
    result = jobs.page_classification_job(
        spark, labeled, unlabeled, new_output_path(spark), tune=True
    )
    column_types = {
        "impurity": "string",
        "max_depth": "int",
        "max_bins": "int",
        "test_auc": "double",
    }
    return result.with_figures("pages", **column_types).drop("line_id")


def tree_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a default tree on all valid labeled pages and return its saved nodes."""
    pages = read_table(spark, data_dir, "labeled_pages")
    result = jobs.train_classifier_job(spark, pages, new_output_path(spark))
    return result.tables["nodes"].drop("tree_no", "node_score")


def tree_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one trial and return each valid page's split and prediction, with the validation AUC."""
    pages = read_table(spark, data_dir, "labeled_pages")
    result = jobs.tree_trial_job(spark, pages, new_output_path(spark))
    return result.with_figures("predictions", validation_auc="double")


def tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the default tree on five contiguous folds, returning per-fold and mean AUC."""
    pages = read_table(spark, data_dir, "labeled_pages")
    return cross_validate_tree(jobs.load_training_pages(spark, pages))


def tree_parameter_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep impurity, depth and bins one at a time, reporting validation AUC and fit time."""
    pages = jobs.load_training_pages(
        spark, read_table(spark, data_dir, "labeled_pages")
    )
    with training_set(random_split(pages)) as data:
        return (
            TreeSearch(data.examples).sweep(TREE_SWEEP_BASE, TREE_SWEEPS).drop("timing")
        )


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 grid trials, with test AUC for the best tree refit on train and validation."""
    pages = read_table(spark, data_dir, "labeled_pages")
    result = jobs.tree_grid_search_job(spark, pages, new_output_path(spark))
    return result.tables["grid"].drop("train_ms", "timing")
