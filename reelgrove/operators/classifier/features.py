"""Build feature vectors from typed pages and profile their numeric measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from reelgrove.functions.fields import (
    UNKNOWN_MARKER,
    with_columns_once,
    strip_quotes,
    to_number,
)
from reelgrove.functions.vectors import one_hot
from reelgrove.operators.ordering import with_global_row_number
from reelgrove.operators.partitioning import (
    max_broadcast_rows,
    collect_within_limit,
    lookup_join,
    repartition_if_small,
)
from reelgrove.sources.tables import MEASURES, create_local_df, measure_names

CATEGORY_BYTES = 1024
QUANTILE_ERROR = 0.001


def build_category_dictionary(pages: DataFrame) -> DataFrame:
    """Assign each distinct ``category`` a zero-based feature index ``idx`` in code point order."""
    spark = pages.sparkSession
    categories = pages.select("category").distinct()
    collected = collect_within_limit(
        categories, max_broadcast_rows(spark, CATEGORY_BYTES)
    )
    if collected is None:
        numbered = with_global_row_number(categories, ["category"], "number")
        return numbered.select("category", (col("number") - 1).cast("int").alias("idx"))
    names = sorted(collected["category"].to_pylist())
    return create_local_df(
        spark, zip(names, range(len(names))), "category string, idx int"
    )


def with_features(pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``features``: the one-hot encoded category followed by the unscaled measures.

    The column is null if the category is not in the dictionary.
    """
    category_vector = one_hot(col("idx"), dictionary.count())
    indexed = lookup_join(pages, dictionary, "category", "left")
    return indexed.select(
        *pages.columns, concat(category_vector, "measures").alias("features")
    )


def feature_names(dictionary: DataFrame, n_numeric: int) -> DataFrame:
    """Map each feature vector index ``idx`` to the ``feature`` name used in saved trees."""
    n_categories = dictionary.count()
    category_features = dictionary.select(
        "idx", concat(lit("category="), "category").alias("feature")
    )
    measures = enumerate(measure_names(n_numeric), n_categories)
    return category_features.union(
        create_local_df(dictionary.sparkSession, measures, "idx int, feature string")
    )


def flag_unseen_categories(parsed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on otherwise valid pages whose category was unseen in training."""
    indexed = lookup_join(parsed, dictionary, "category", "left")
    unseen_reason = when(col("idx").isNull(), "unseen_category")
    return indexed.withColumn("reason", coalesce("reason", unseen_reason)).select(
        parsed.columns
    )


def encode_for_scoring(parsed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each parsed page's ``status`` and, if the status is ``ok``, its ``features``."""
    status = (
        when(col("reason").isNotNull(), "bad_page")
        .when(col("features").isNull(), "unseen_category")
        .otherwise("ok")
    )
    features = when(col("reason").isNull(), col("features"))
    encoded = with_features(parsed, dictionary)
    return encoded.select(
        "line_id", "url", status.alias("status"), features.alias("features")
    )


def count_rejection_reasons(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count parsed page lines by rejection reason for each ``file_name`` in ``files``."""
    reasons = ("bad_width", "bad_measure", "bad_label", "unseen_category")
    counts = parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(count_if(col("reason") == reason).alias(f"n_{reason}") for reason in reasons),
        count_if(col("reason").isNull()).alias("n_good"),
    )
    return (
        files.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
    )


def profile_measures(raw_pages: DataFrame) -> DataFrame:
    """Profile each raw measure column, counting its numeric, unknown and invalid values.

    Min, max and mean use only numeric values; ``mean_filled`` also imputes unknown values as 0.
    """
    fields = repartition_if_small(raw_pages).select(
        posexplode(array(*MEASURES)).alias("place", "raw")
    )
    text = col("text")
    values = with_columns_once(
        fields.select("place", strip_quotes(col("raw")).alias("text")),
        value=to_number(text),
        is_unknown=text.eqNullSafe(UNKNOWN_MARKER),
    )
    n_numbers = count("value")
    n_unknown = count_if("is_unknown")
    profile = values.groupBy("place").agg(
        n_numbers.alias("n_numbers"),
        n_unknown.alias("n_unknown"),
        (count("*") - n_numbers - n_unknown).alias("n_bad"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        avg(when(col("is_unknown"), 0.0).otherwise(col("value"))).alias("mean_filled"),
    )
    names = create_local_df(
        raw_pages.sparkSession, enumerate(MEASURES), "place int, feature string"
    )
    full_profile = names.join(profile, "place", "left").drop("place")
    return full_profile.fillna(0, ["n_numbers", "n_unknown", "n_bad"])


def compute_quantile_bins(pages: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute equal-frequency bin thresholds per measure using approximate quantile sketches."""
    measures = pages.selectExpr(
        *(f"measures[{i}] AS {name}" for i, name in enumerate(MEASURES))
    )
    probabilities = [cut_index / n_bins for cut_index in range(1, n_bins)]
    quantiles = measures.approxQuantile(list(MEASURES), probabilities, QUANTILE_ERROR)
    rows = [
        (name, cut_index, threshold)
        for name, thresholds in zip(MEASURES, quantiles)
        for cut_index, threshold in enumerate(thresholds, 1)
    ]
    return create_local_df(
        pages.sparkSession, rows, "feature string, cut int, threshold double"
    )
