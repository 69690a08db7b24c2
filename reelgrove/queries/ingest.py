"""Ingestion and validation queries for raw files stored in the line tables."""

from pyspark.sql import DataFrame, SparkSession

from reelgrove.plans import ingest as jobs
from reelgrove.queries.shared import (
    PARSED_RATINGS_SQL,
    VALID_RATINGS_SQL,
    integer_sql,
    measures_sql,
    new_output_path,
)
from reelgrove.sources.pages import split_page_files
from reelgrove.sources.tables import read_table

LOADED_RATINGS_SQL = f"""
WITH {PARSED_RATINGS_SQL}
SELECT file_name, user_id, movie_id, rating, ts FROM parsed WHERE reason IS NULL
"""


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rating lines into a typed table."""
    lines = read_table(spark, data_dir, "rating_lines")
    result = jobs.load_ratings_job(spark, lines, new_output_path(spark))
    return result.tables["ratings"].drop("line_id")


REJECTED_RATINGS_SQL = f"""
WITH {PARSED_RATINGS_SQL}
SELECT line_id, file_name, line, reason FROM parsed WHERE reason IS NOT NULL
"""


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected rating line with its source location and first validation error."""
    lines = read_table(spark, data_dir, "rating_lines")
    return jobs.check_ratings_job(spark, lines, new_output_path(spark)).tables[
        "rejected"
    ]


LOADED_TITLES_SQL = f"""
SELECT {integer_sql("f[1]")} AS movie_id, arg_max(f[2], line_id) AS title
FROM (SELECT line_id, string_split(line, '|') AS f FROM movie_lines)
WHERE len(f) >= 2 AND movie_id IS NOT NULL
GROUP BY movie_id
"""


def load_movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one title per movie, using its last valid line in the catalogue file."""
    lines = read_table(spark, data_dir, "movie_lines")
    return jobs.load_catalogue_job(spark, lines, new_output_path(spark)).tables[
        "titles"
    ]


PARSED_PAGE_LINES_SQL = f"""parsed AS (
    SELECT line_id, file_name, starts_with(file_name, 'labeled') AS labeled, f[1] AS url,
           f[4] AS category, {measures_sql("f[5:26]")} AS measures, f[27] AS label,
           CASE WHEN len(f) <> 26 + labeled::INT THEN 'bad_width'
                WHEN list_count(measures) < 22 THEN 'bad_measure'
                WHEN labeled AND label NOT IN ('0', '1') THEN 'bad_label' END AS reason
    FROM (
        SELECT *, string_split(replace(line, '"', ''), chr(9)) AS f FROM page_lines
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) > 1
    )
)"""

LOADED_LABELED_PAGES_SQL = f"""
WITH {PARSED_PAGE_LINES_SQL}
SELECT file_name, url, category, measures, label::INT AS label
FROM parsed WHERE labeled AND reason IS NULL
"""


def load_labeled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from the labeled page files into a typed table."""
    lines, _ = split_page_files(read_table(spark, data_dir, "page_lines"))
    result = jobs.load_pages_job(spark, lines, new_output_path(spark), labeled=True)
    return result.tables["pages"].drop("line_id")


LOADED_UNLABELED_PAGES_SQL = f"""
WITH {PARSED_PAGE_LINES_SQL}
SELECT file_name, url, category, measures FROM parsed WHERE NOT labeled AND reason IS NULL
"""


def load_unlabeled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid unlabeled page lines, applying the same cleaning as for training pages."""
    _, lines = split_page_files(read_table(spark, data_dir, "page_lines"))
    result = jobs.load_pages_job(spark, lines, new_output_path(spark), labeled=False)
    return result.tables["pages"].drop("line_id")


PAGE_FILE_ERRORS_SQL = f"""
WITH {PARSED_PAGE_LINES_SQL},
known AS (SELECT category FROM parsed WHERE labeled AND reason IS NULL),
judged AS (
    SELECT file_name,
           coalesce(reason, if(category IN (FROM known), 'good', 'unseen_category')) AS verdict
    FROM parsed
)
SELECT file_name, count(verdict) AS n_lines,
       count(*) FILTER (verdict = 'bad_width') AS n_bad_width,
       count(*) FILTER (verdict = 'bad_measure') AS n_bad_measure,
       count(*) FILTER (verdict = 'bad_label') AS n_bad_label,
       count(*) FILTER (verdict = 'unseen_category') AS n_unseen_category,
       count(*) FILTER (verdict = 'good') AS n_good
FROM (SELECT DISTINCT file_name FROM page_lines) LEFT JOIN judged USING (file_name)
GROUP BY file_name
"""


def validate_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines and lines that would fail training or scoring, per page file."""
    labeled, unlabeled = split_page_files(read_table(spark, data_dir, "page_lines"))
    return jobs.check_pages_job(
        spark, labeled, unlabeled, new_output_path(spark)
    ).tables["files"]


MERGED_CURRENT_RATINGS_SQL = f"""
WITH {VALID_RATINGS_SQL}, {PARSED_RATINGS_SQL}
SELECT user_id, movie_id, rating, ts, source
FROM (
    SELECT line_id, user_id, movie_id, rating, ts, 'ratings' AS source FROM usable
    UNION ALL
    SELECT line_id, user_id, movie_id, rating, ts, 'rating_lines' FROM parsed WHERE reason IS NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, source = 'ratings', line_id DESC
)
"""


def upsert_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current ratings table from the rating log, then upsert the new rating files."""
    log = read_table(spark, data_dir, "ratings")
    lines = read_table(spark, data_dir, "rating_lines")
    result = jobs.upsert_ratings_job(spark, new_output_path(spark), log, lines)
    return result.tables["current"].drop("source_rank", "path", "line_id")
