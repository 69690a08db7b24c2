"""Queries for page features and for scoring and evaluation with the saved decision trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelgrove.operators.classifier import features, trees
from reelgrove.operators.ordering import take_first_rows
from reelgrove.plans import classifier as jobs
from reelgrove.queries.ingest import PARSED_PAGE_LINES_SQL
from reelgrove.queries.shared import (
    VALID_PAGES_SQL,
    UNLABELED_PAGES_SQL,
    load_valid_labeled_pages,
    number_sql,
    new_output_path,
    load_saved_classifier,
    load_saved_tree,
)
from reelgrove.sources.pages import parse_page_table, split_page_files
from reelgrove.sources.tables import MEASURES, create_local_df, read_table

PAGE_TABLES = ("labeled_pages", "unlabeled_pages")

CATEGORY_DICTIONARY_SQL = f"""
WITH {VALID_PAGES_SQL}
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS idx FROM good GROUP BY category
"""


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the one-hot index of each category in the training pages."""
    pages = read_table(spark, data_dir, "labeled_pages")
    return jobs.category_dictionary_job(spark, pages, new_output_path(spark)).tables[
        "categories"
    ]


_FEATURES_SQL = (
    """list_transform(slots, lambda slot: (slot = category)::DOUBLE) || measures"""
)
_CATEGORY_SLOTS_SQL = (
    "(SELECT list(DISTINCT category ORDER BY category) FROM good) AS slots"
)

TRAINING_VECTORS_SQL = f"""
WITH {VALID_PAGES_SQL}
SELECT line_id, label, {_FEATURES_SQL} AS features FROM (SELECT *, {_CATEGORY_SLOTS_SQL} FROM good)
"""


def page_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and feature vector for each valid training page."""
    pages = jobs.load_training_pages(
        spark, read_table(spark, data_dir, "labeled_pages")
    )
    vectors = features.with_features(pages, features.build_category_dictionary(pages))
    return vectors.select("line_id", "label", "features")


SCORING_VECTORS_SQL = f"""
WITH {UNLABELED_PAGES_SQL}
SELECT line_id, url, status, CASE WHEN status = 'ok' THEN {_FEATURES_SQL} END AS features
FROM (SELECT *, {_CATEGORY_SLOTS_SQL} FROM unlabeled)
"""


def scoring_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode unlabeled pages with the training category dictionary, flagging unscorable pages."""
    dictionary = features.build_category_dictionary(
        load_valid_labeled_pages(spark, data_dir)
    )
    parsed = parse_page_table(read_table(spark, data_dir, "unlabeled_pages"))
    return features.encode_for_scoring(parsed, dictionary)


_RAW_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS source, unnest({list(MEASURES)}) AS feature, "
    f"replace(unnest([{', '.join(MEASURES)}]), '\"', '') AS raw FROM {table}"
    for table in PAGE_TABLES
)

MEASURE_PROFILE_SQL = f"""
WITH fields AS (SELECT *, {number_sql("raw")} AS number, 1 AS one FROM ({_RAW_MEASURES_SQL})),
wanted AS (
    SELECT source, unnest({list(MEASURES)}) AS feature FROM unnest({list(PAGE_TABLES)}) t(source)
)
SELECT source, feature, count(number) AS n_numbers, count(*) FILTER (raw = '?') AS n_unknown,
       count(one) - n_numbers - n_unknown AS n_bad,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       avg(if(raw = '?', 0, number)) AS mean_filled
FROM wanted LEFT JOIN fields USING (source, feature)
GROUP BY source, feature
"""


def page_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's range, mean and missing values in the training and scoring pages."""
    labeled, unlabeled = (
        features.profile_measures(read_table(spark, data_dir, table)).select(
            lit(table).alias("source"), "*"
        )
        for table in PAGE_TABLES
    )
    return labeled.union(unlabeled)


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate decile boundaries for each measure in the training pages."""
    return features.compute_quantile_bins(load_valid_labeled_pages(spark, data_dir))


# Traverses every saved tree for each row of a `pages` table. Requires WITH RECURSIVE.
_LEAVES_SQL = """walk AS (
    SELECT line_id, unnest((SELECT list(DISTINCT tree_no) FROM tree_nodes)) AS tree_no,
           1::BIGINT AS node_no
    FROM pages
    UNION ALL
    SELECT line_id, tree_no, 2 * node_no + (threshold < CASE
        WHEN starts_with(feature, 'category=') THEN (feature = 'category=' || category)::DOUBLE
        ELSE measures[1 + try_cast(feature[2:] AS INT)] END)::INT
    FROM walk JOIN tree_nodes USING (tree_no, node_no) JOIN pages USING (line_id)
    WHERE NOT is_leaf
), leaves AS (
    SELECT line_id, tree_no, node_class AS prediction, node_score
    FROM walk JOIN tree_nodes USING (tree_no, node_no) WHERE is_leaf
), newest AS (SELECT * FROM leaves WHERE tree_no = (SELECT max(tree_no) FROM tree_nodes))"""

_LABELED_LEAVES_SQL = (
    f"RECURSIVE {VALID_PAGES_SQL}, pages AS (FROM good), {_LEAVES_SQL}"
)

_CONFUSION_SQL = """count(*) FILTER (prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND label = 0) AS tn,
       count(*) FILTER (prediction = 0 AND label = 1) AS fn,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc"""

_PAGE_PREDICTIONS_SQL = f"""
WITH RECURSIVE {UNLABELED_PAGES_SQL}, pages AS (FROM unlabeled WHERE status = 'ok'), {_LEAVES_SQL}
SELECT line_id, url, prediction, ['ephemeral', 'evergreen'][prediction + 1] AS class_name
FROM unlabeled LEFT JOIN newest USING (line_id)
"""

CLASSIFIED_PAGES_SQL = f"{_PAGE_PREDICTIONS_SQL} WHERE prediction IS NOT NULL"


def score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scorable unlabeled page as ephemeral or evergreen using the latest tree."""
    pages = read_table(spark, data_dir, "unlabeled_pages")
    model = load_saved_classifier(spark, data_dir)
    return jobs.score_pages_job(spark, pages, model, new_output_path(spark)).tables[
        "pages"
    ]


PREDICTION_PREVIEW_SQL = f"{_PAGE_PREDICTIONS_SQL} ORDER BY line_id LIMIT 20"


def preview_first_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the first 20 unlabeled pages, with nulls for unscorable pages."""
    first_pages = parse_page_table(
        take_first_rows(read_table(spark, data_dir, "unlabeled_pages"), 20)
    )
    return (
        load_saved_classifier(spark, data_dir)
        .classify(first_pages)
        .select(*trees.PREDICTION_COLUMNS)
    )


TREE_COMPARISON_SQL = f"""
WITH {_LABELED_LEAVES_SQL}
SELECT tree_no, {_CONFUSION_SQL},
       row_number() OVER (ORDER BY auc DESC NULLS LAST, tree_no DESC) = 1 AS is_best
FROM (SELECT DISTINCT tree_no FROM tree_nodes)
LEFT JOIN (FROM leaves JOIN good USING (line_id)) USING (tree_no)
GROUP BY tree_no
"""


def compare_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved tree's confusion matrix and AUC on labeled pages, and flag the best."""
    nodes = read_table(spark, data_dir, "tree_nodes")
    return trees.compare_trees(load_valid_labeled_pages(spark, data_dir), nodes)


AUC_BY_CATEGORY_SQL = f"""
WITH {_LABELED_LEAVES_SQL}
SELECT category, {_CONFUSION_SQL} FROM newest JOIN good USING (line_id) GROUP BY category
"""


def auc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest tree's confusion matrix and AUC per page category."""
    predictions = trees.predict_leaves(
        load_valid_labeled_pages(spark, data_dir), load_saved_tree(spark, data_dir)
    )
    return trees.auc(predictions, "category")


ROC_CURVE_SQL = f"""
WITH {_LABELED_LEAVES_SQL}
SELECT DISTINCT node_score AS cutoff,
       (sum(label) OVER from_top)::BIGINT AS tp, (sum(1 - label) OVER from_top)::BIGINT AS fp,
       tp / nullif(sum(label) OVER (), 0) AS tpr, fp / nullif(sum(1 - label) OVER (), 0) AS fpr
FROM newest JOIN good USING (line_id)
WINDOW from_top AS (ORDER BY node_score DESC)
"""


def tree_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest tree's ROC curve, using its leaf scores as thresholds."""
    curve = trees.roc_curve(
        load_valid_labeled_pages(spark, data_dir), load_saved_tree(spark, data_dir)
    )
    return curve.drop("tree_no")


FEATURE_IMPORTANCE_SQL = f"""
WITH {_LABELED_LEAVES_SQL},
tree AS (FROM tree_nodes WHERE tree_no = (SELECT max(tree_no) FROM tree_nodes)),
visits AS (FROM walk JOIN tree USING (tree_no, node_no) JOIN good USING (line_id)),
reached AS (
    SELECT node_no, count(*) * entropy(label) AS impurity, avg(label) AS share
    FROM visits GROUP BY node_no
),
gains AS (
    SELECT feature, count(*) AS n_splits,
           sum(if(l.share <> r.share, own.impurity - l.impurity - r.impurity, 0)) AS gain
    FROM tree LEFT JOIN reached own USING (node_no)
    LEFT JOIN reached l ON l.node_no = 2 * tree.node_no
    LEFT JOIN reached r ON r.node_no = 2 * tree.node_no + 1
    WHERE NOT is_leaf GROUP BY feature
),
met AS (SELECT feature, count(DISTINCT line_id) AS n FROM visits GROUP BY feature)
SELECT feature, n_splits, coalesce(n, 0) AS n_pages, gain,
       gain / nullif(sum(gain) OVER (), 0) AS importance
FROM gains LEFT JOIN met USING (feature)
"""


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labeled page count and information gain per split feature of the latest tree."""
    pages = load_valid_labeled_pages(spark, data_dir)
    return trees.feature_importance(pages, load_saved_tree(spark, data_dir))


AUC_BY_FILE_SQL = f"""
WITH RECURSIVE {PARSED_PAGE_LINES_SQL},
pages AS (FROM parsed WHERE labeled AND reason IS NULL), {_LEAVES_SQL},
judged AS (
    SELECT file_name, reason, prediction, try_cast(label AS INT) AS label
    FROM (SELECT DISTINCT file_name FROM page_lines WHERE starts_with(file_name, 'labeled'))
    LEFT JOIN parsed USING (file_name) LEFT JOIN newest USING (line_id)
)
SELECT file_name, count(reason) AS n_rejected, {_CONFUSION_SQL}
FROM judged GROUP BY ROLLUP (file_name)
"""


def evaluate_saved_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest tree's confusion matrix and AUC per labeled page file and overall."""
    labeled, _ = split_page_files(read_table(spark, data_dir, "page_lines"))
    empty_dictionary = create_local_df(spark, [], "category string, idx int")
    model = trees.PageClassifier(load_saved_tree(spark, data_dir), empty_dictionary)
    return jobs.evaluate_classifier_job(
        spark, model, labeled, new_output_path(spark)
    ).tables["files"]
