"""Shared query inputs, available as DataFrames and as SQL common table expressions."""

from pyspark.sql import DataFrame, SparkSession

from reelgrove.operators.classifier.features import build_category_dictionary
from reelgrove.operators.classifier.trees import PageClassifier, get_latest_tree
from reelgrove.operators.ratings import get_latest_titles, filter_valid_ratings
from reelgrove.operators.recommender.factors import FactorModel
from reelgrove.sources.pages import parse_valid_pages
from reelgrove.sources.scratch import create_scratch_folder
from reelgrove.sources.tables import MEASURES, read_table


def new_output_path(spark: SparkSession) -> str:
    """Return an unused scratch path for a query's job output."""
    return f"{create_scratch_folder(spark, 'query')}/output"


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rating log rows with non-null user and movie IDs and a finite rating."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def load_catalogue_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest title for each movie in the stored catalogue."""
    return get_latest_titles(read_table(spark, data_dir, "movies"))


def load_saved_recommender(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the current recommender from the saved user and movie factors."""
    user_factors = read_table(spark, data_dir, "user_factors")
    return FactorModel.from_tables(
        user_factors, read_table(spark, data_dir, "movie_factors")
    )


def load_valid_labeled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid training pages with typed columns."""
    return parse_valid_pages(read_table(spark, data_dir, "labeled_pages"))


def load_saved_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nodes of the latest saved tree."""
    return get_latest_tree(read_table(spark, data_dir, "tree_nodes"))


def load_saved_classifier(spark: SparkSession, data_dir: str) -> PageClassifier:
    """Build a classifier from the latest saved tree and the training pages' categories."""
    dictionary = build_category_dictionary(load_valid_labeled_pages(spark, data_dir))
    return PageClassifier(load_saved_tree(spark, data_dir), dictionary)


def integer_sql(expr: str) -> str:
    """Build SQL that parses a raw field as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def number_sql(expr: str) -> str:
    """Build SQL that parses a raw field as a finite number, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    is_number = f"regexp_full_match({expr}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def measures_sql(list_expr: str) -> str:
    """Build SQL that parses a list of unquoted measures as numbers, with nulls for invalid ones."""
    return f"list_transform({list_expr}, lambda x: CASE WHEN x = '?' THEN 0 ELSE {number_sql('x')} END)"


def score_sql(left_alias: str, right_alias: str) -> str:
    """Build SQL for the dot product of the factor vectors of two table aliases."""
    return f"list_dot_product({left_alias}.features::DOUBLE[], {right_alias}.features::DOUBLE[])"


VALID_RATINGS_SQL = """usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

NUMBERED_RATINGS_SQL = """numbered AS (
    SELECT *, row_number() OVER (ORDER BY line_id) AS position,
           (1 + (position - 1) * 5 // count(*) OVER ())::INT AS fold,
           CASE WHEN user_id IS NOT NULL
                THEN row_number() OVER (PARTITION BY user_id ORDER BY line_id) END AS user_position
    FROM ratings
)"""

PARSED_RATINGS_SQL = f"""parsed AS (
    SELECT line_id, file_name, line,
           {integer_sql("f[1]")} AS user_id,
           {integer_sql("f[2]")} AS movie_id,
           {number_sql("f[3]")} AS rating,
           {integer_sql("f[4]")} AS ts,
           CASE WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN movie_id IS NULL THEN 'bad_movie'
                WHEN rating IS NULL THEN 'bad_rating' END AS reason
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM rating_lines)
)"""

TITLES_SQL = """titles AS (
    SELECT movie_id, title FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
)"""

PREDICTED_RATINGS_SQL = f"""{VALID_RATINGS_SQL}, predicted AS (
    SELECT usable.*, {score_sql("u", "m")} AS prediction, (prediction - rating) ** 2 AS squared
    FROM usable LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)"""

_UNQUOTED_MEASURES = (
    "[" + ", ".join(f"replace({name}, '\"', '')" for name in MEASURES) + "]"
)
_PAGE_FIELDS = f"""line_id, replace(url, '"', '') AS url, replace(category, '"', '') AS category,
           {measures_sql(_UNQUOTED_MEASURES)} AS measures,
           category IS NOT NULL AND list_count(measures) = 22 AS is_good"""

VALID_PAGES_SQL = f"""good AS (
    SELECT {_PAGE_FIELDS}, try_cast(replace(label, '"', '') AS INT) AS label
    FROM labeled_pages WHERE is_good AND replace(labeled_pages.label, '"', '') IN ('0', '1')
)"""

UNLABELED_PAGES_SQL = f"""{VALID_PAGES_SQL}, unlabeled AS (
    SELECT *, CASE WHEN NOT is_good THEN 'bad_page'
                   WHEN category IN (SELECT category FROM good) THEN 'ok'
                   ELSE 'unseen_category' END AS status
    FROM (SELECT {_PAGE_FIELDS} FROM unlabeled_pages)
)"""
