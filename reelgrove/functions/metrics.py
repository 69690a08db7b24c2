"""Evaluation metrics, each split into additive aggregates and a final expression over them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, try_divide


def error_sums() -> list[Column]:
    """Aggregate row counts and the squared error of ``prediction`` against ``rating``.

    Rows with a null prediction count as unscored.
    """
    error = col("prediction") - col("rating")
    return [
        count("*").alias("n_rows"),
        count("prediction").alias("n_scored"),
        F.sum(error * error).alias("squared_error"),
    ]


def rmse_columns() -> list[Column]:
    """Return the row count and RMSE columns derived from :func:`error_sums`.

    ``rmse`` averages over all rows, treating unscored rows as zero error, while ``rmse_scored``
    averages over scored rows only. Both are null when no rows are scored.
    """
    return [
        col("n_rows"),
        col("n_scored"),
        sqrt(try_divide("squared_error", "n_rows")).alias("rmse"),
        sqrt(try_divide("squared_error", "n_scored")).alias("rmse_scored"),
    ]


def confusion_counts() -> list[Column]:
    """Aggregate the confusion matrix of 0/1 ``prediction`` and ``label``, with 1 as positive."""
    outcomes = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
    return [
        expr(f"count_if(prediction = {predicted} AND label = {actual}) AS {name}")
        for name, (predicted, actual) in outcomes.items()
    ]


def auc_column() -> Column:
    """Compute the ROC AUC of hard predictions from :func:`confusion_counts`.

    This is the mean of the true-positive and true-negative rates, or null if a class is absent.
    """
    return expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")
