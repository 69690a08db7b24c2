"""Matrix factorization model stored as two factor tables, with prediction and evaluation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from reelgrove.functions.metrics import error_sums, rmse_columns
from reelgrove.functions.vectors import dot
from reelgrove.operators.partitioning import lookup_join
from reelgrove.sources import files
from reelgrove.sources.scratch import materialize, write_and_reload


@dataclass(frozen=True)
class FactorModel:
    """One ``features`` vector of length ``rank`` per ``user_id`` and per ``movie_id``.

    The predicted rating for a user-movie pair is the unclipped dot product of their vectors.
    """

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def from_tables(cls, users: DataFrame, movies: DataFrame) -> Self:
        """Build a model from stored factor tables."""
        return cls(users, movies, get_factor_rank(movies))

    @classmethod
    def from_mllib(cls, model: ALSModel) -> Self:
        """Convert an ALS model trained with ``pyspark.ml``."""
        users = model.userFactors.selectExpr("bigint(id) AS user_id", "features")
        movies = model.itemFactors.selectExpr("bigint(id) AS movie_id", "features")
        return cls(users, movies, model.rank)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        users, movies = (
            spark.read.parquet(f"{path}/{table}") for table in ("users", "movies")
        )
        return cls(
            users, movies, files.read_json(spark, f"{path}/parameters.json")["rank"]
        )

    def save(self, path: str, parameters: dict | None = None) -> Self:
        """Write the factor tables and parameters, and return a model backed by the saved files."""
        users = write_and_reload(self.users, f"{path}/users")
        movies = write_and_reload(self.movies, f"{path}/movies")
        parameters = {"rank": self.rank, **(parameters or {})}
        files.write_json(users.sparkSession, f"{path}/parameters.json", parameters)
        return replace(self, users=users, movies=movies)

    def materialized(self) -> Self:
        """Return a copy with materialized user factors, to avoid recomputing them on each read."""
        return replace(self, users=materialize(self.users, "users"))

    def in_single_precision(self) -> Self:
        """Return a copy with the factors cast to 32-bit floats, halving their size."""
        features = col("features").cast("array<float>")
        return replace(
            self,
            users=self.users.withColumn("features", features),
            movies=self.movies.withColumn("features", features),
        )

    def as_table(self) -> DataFrame:
        """Union a trained model's factors as ``side``, ``id``, ``n_ratings`` and ``features``."""
        users = self.users.selectExpr(
            "'user' AS side", "user_id AS id", "n_ratings", "features"
        )
        return users.union(
            self.movies.selectExpr("'movie'", "movie_id", "n_ratings", "features")
        )


def get_factor_rank(factors: DataFrame) -> int:
    """Return the vector length of a factor table, or 1 if the table is empty."""
    first_row = factors.select(size("features")).first()
    return first_row[0] if first_row else 1


def predict(
    model: FactorModel,
    ratings: DataFrame,
    keep_unscored: bool = False,
    row_id: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Add a ``prediction`` column for rows whose user and movie both have factors.

    Other rows are dropped, or kept with a null prediction if ``keep_unscored`` is set. Duplicate
    user-movie pairs do not cause join fan-out.
    """
    how = "left" if keep_unscored else "inner"
    users = model.users.select("user_id", col("features").alias("user_vector"))
    movies = model.movies.select("movie_id", col("features").alias("movie_vector"))
    with_user_factors = lookup_join(ratings, users, "user_id", how, row_id)
    joined = lookup_join(
        with_user_factors, movies, "movie_id", how, row_id, keys_like=ratings
    )
    prediction = dot("user_vector", "movie_vector", model.rank)
    return joined.select(*ratings.columns, prediction.alias("prediction"))


def join_predictions(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join ratings to stored predictions, which must be unique per user-movie pair."""
    return lookup_join(ratings, predictions, ["user_id", "movie_id"])


def aggregate_prediction_errors(
    model: FactorModel, ratings: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Aggregate the additive components of :func:`rmse`, overall or per group."""
    return (
        predict(model, ratings, keep_unscored=True)
        .groupBy(*group_cols)
        .agg(*error_sums())
    )


def rmse(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_scored``, ``rmse`` (all rows) and ``rmse_scored``."""
    return aggregate_prediction_errors(model, ratings).select(*rmse_columns())


def compare_models(models: Mapping[str, FactorModel], ratings: DataFrame) -> DataFrame:
    """Return each model's scored row count and its RMSE on the rows scored by every model."""
    prediction_cols = {name: col(f"prediction_{name}") for name in models}
    for name, model in models.items():
        predictions = predict(model, ratings, keep_unscored=True)
        ratings = predictions.withColumnRenamed("prediction", f"prediction_{name}")
    is_common = sum(prediction_cols.values()).isNotNull()

    def build_metrics(name: str) -> Column:
        error = prediction_cols[name] - col("rating")
        return struct(
            lit(name).alias("model"),
            count("*").alias("n_rows"),
            count(prediction_cols[name]).alias("n_scored"),
            count_if(is_common).alias("n_common"),
            sqrt(avg(when(is_common, error * error))).alias("rmse_common"),
        )

    return ratings.agg(array(*map(build_metrics, models)).alias("models")).select(
        inline("models")
    )


def rmse_by_movie(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return per-movie coverage, plus RMSE, mean rating and mean prediction over scored rows."""
    scored_rating = when(col("prediction").isNotNull(), col("rating"))
    means = [
        avg(scored_rating).alias("mean_rating"),
        avg("prediction").alias("mean_prediction"),
    ]
    predictions = predict(model, ratings, keep_unscored=True)
    stats = predictions.groupBy("movie_id").agg(*error_sums(), *means)
    return stats.select(
        "movie_id", *rmse_columns(), "mean_rating", "mean_prediction"
    ).drop("rmse")
