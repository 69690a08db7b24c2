"""Test page feature encoding, decision tree training and hyperparameter tuning."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark import SparkContext

from reelgrove.operators.classifier import tuning
from reelgrove.operators.classifier.features import (
    build_category_dictionary,
    with_features,
)
from reelgrove.operators.classifier.training import train_tree
from reelgrove.operators.classifier.trees import PageClassifier, auc, predict_leaves
from reelgrove.operators.classifier.tuning import TreeSearch, training_set
from reelgrove.operators.splits import random_split, union_splits
from reelgrove.plans import classifier as jobs
from reelgrove.queries import pages as page_queries
from reelgrove.queries import trees as queries
from reelgrove.queries.ingest import (
    LOADED_LABELED_PAGES_SQL,
    LOADED_UNLABELED_PAGES_SQL,
)
from reelgrove.queries.shared import VALID_PAGES_SQL, load_saved_classifier
from reelgrove.session import session_settings
from reelgrove.sources.lines import RejectedInputError
from tests.comparing import rows_of, run_sql
from tests.helpers import (
    Stopped,
    get_physical_plan,
    spy_on,
    raise_on_nth_call,
    write_lines,
)


def load_valid_pages(data_dir: str) -> list[dict]:
    return run_sql(
        data_dir, f"WITH {VALID_PAGES_SQL} FROM good ORDER BY line_id"
    ).to_pylist()


def balanced_accuracy(rows) -> float:
    return np.mean(
        [np.mean([r.prediction == c for r in rows if r.label == c]) for c in (0, 1)]
    )


@pytest.fixture
def page_files(tmp_path) -> tuple[str, str]:
    """Write synthetic pages, evergreen if the category is cooking or the first measure is > 2."""

    def make_line(url: str, category: str, measure: int, *label: int) -> str:
        fields = [url, 1, "{}", category, measure or "?", *[1] * 21, *label]
        return "\t".join(f'"{field}"' for field in fields)

    rng = random.Random(0)
    samples = [
        (rng.choice(["cooking", "news", "?"]), rng.randrange(4)) for _ in range(400)
    ]
    labeled = [
        make_line("u", *page, int(page[0] == "cooking" or page[1] > 2))
        for page in samples
    ]
    unlabeled = [
        make_line("a", "cooking", 0),
        make_line("b", "news", 0),
        make_line("c", "?", 3),
        make_line("d", "new", 3),
        "cut",
    ]
    return (
        write_lines(tmp_path / "labeled.tsv", ["header", *labeled]),
        write_lines(tmp_path / "unlabeled.tsv", ["header", *unlabeled]),
    )


def test_one_hot_features_come_first_in_code_point_order(spark, either_route):
    pages_df = spark.createDataFrame(
        [
            (i, category, [0.0, 2.5])
            for i, category in enumerate(["news", "?", "arts", "news", "food"])
        ],
        "line_id long, category string, measures array<double>",
    )
    dictionary_df = build_category_dictionary(pages_df.filter("line_id < 4"))
    assert rows_of(dictionary_df) == [("?", 0), ("arts", 1), ("news", 2)]
    features = dict(
        rows_of(with_features(pages_df, dictionary_df).select("category", "features"))
    )
    assert (features["arts"], features["food"]) == ([0, 1, 0, 0, 2.5], None)


def test_auc_averages_tpr_and_tnr_and_requires_both_classes(spark):
    outcomes = [(1, 1)] * 2 + [(0, 1)] + [(0, 0)] * 3 + [(1, 0)]
    predictions_df = spark.createDataFrame(outcomes, "prediction int, label int")
    assert tuple(auc(predictions_df).first()) == pytest.approx(
        (2, 1, 3, 1, (2 / 3 + 3 / 4) / 2)
    )
    assert auc(predictions_df.filter("label = 1")).first().auc is None


@pytest.mark.parametrize("tables", ["supplied_dir", "odd_dir", "empty_dir"])
def test_bin_thresholds_are_observed_values_near_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    measures = np.array([page["measures"] for page in load_valid_pages(data_dir)])
    bin_edges = rows_of(page_queries.approx_feature_bins(spark, data_dir))
    assert len(bin_edges) == (22 * 9 if len(measures) else 0)
    for feature, decile, threshold in bin_edges:
        values = measures[:, int(feature[1:])]
        assert threshold in values
        assert (values < threshold).sum() <= (decile / 10 + 0.01) * len(values) + 1
        assert (values <= threshold).sum() >= (decile / 10 - 0.01) * len(values) - 1


@pytest.mark.parametrize("tables", ["supplied_dir", "odd_dir"])
def test_node_statistics_match_manual_tree_traversal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    nodes = {
        node.node_no: node for node in queries.tree_train(spark, data_dir).collect()
    }
    counts_by_node = defaultdict(Counter)
    for page in load_valid_pages(data_dir):
        features = {f"f{i}": value for i, value in enumerate(page["measures"])}
        features[f"category={page['category']}"] = 1
        node_no = 1
        while node_no in nodes:
            counts_by_node[node_no][page["label"]] += 1
            node_no = 2 * node_no + (
                features.get(nodes[node_no].feature, 0) > nodes[node_no].threshold
            )

    def weighted_entropy(label_counts: Counter) -> float:
        return -sum(
            n * math.log(n / label_counts.total()) for n in label_counts.values()
        )

    assert counts_by_node.keys() == nodes.keys() and max(nodes) < 2**11
    for node_no, node in nodes.items():
        label_counts = counts_by_node[node_no]
        assert (node.n_pages, node.n_evergreen) == (
            label_counts.total(),
            label_counts[1],
        )
        assert label_counts[node.node_class] == max(label_counts.values())
        assert node.is_leaf == (2 * node_no not in nodes) == (node.feature == "")
        if not node.is_leaf:
            child_counts = counts_by_node[2 * node_no], counts_by_node[2 * node_no + 1]
            assert sum(map(weighted_entropy, child_counts)) < weighted_entropy(
                label_counts
            )
    splits = {(node.feature, node.threshold) for node in nodes.values()}
    assert max(Counter(feature for feature, _ in splits).values()) <= 9
    n_correct = sum(
        counts_by_node[n][node.node_class] for n, node in nodes.items() if node.is_leaf
    )
    assert n_correct > 0.75 * nodes[1].n_pages


def test_reloaded_tree_predictions_match_fitted_tree(spark, odd_dir, tmp_path, request):
    pages_df = jobs.load_training_pages(spark, f"{odd_dir}/labeled_pages.parquet")
    with training_set(pages_df) as data:
        tree = train_tree(data.examples)
        tree.save(str(tmp_path), data.dictionary)
        actual_df = predict_leaves(
            pages_df, PageClassifier.load(spark, str(tmp_path)).nodes
        )
        expected_df = tree.predict(data.examples)
        columns = ["line_id", "prediction"]
        assert rows_of(actual_df.select(columns)) == rows_of(
            expected_df.select(columns)
        )

    request.getfixturevalue("nothing_fits")
    classified_df = tree.classify(pages_df, data.dictionary)
    assert "node_no" not in get_physical_plan(classified_df)
    assert rows_of(classified_df.select(columns)) == rows_of(actual_df.select(columns))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_produces_single_leaf(spark, label, tmp_path):
    pages_df = spark.range(9).selectExpr(
        "id AS line_id",
        "'news' AS category",
        "array(double(id)) AS measures",
        f"{label} AS label",
    )
    with training_set(pages_df) as data:
        [leaf] = (
            train_tree(data.examples)
            .save(str(tmp_path), data.dictionary)
            .nodes.collect()
        )
    assert leaf.is_leaf
    assert (leaf.node_class, leaf.n_pages, leaf.n_evergreen) == (label, 9, 9 * label)


def test_fitted_tree_is_independent_of_parallelism(spark, tmp_path, monkeypatch):
    def fit_tree_nodes(parallelism: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        pages_df = spark.range(0, 24_000, 1, parallelism).selectExpr(
            "id AS line_id",
            "string(id % 3) AS category",
            "transform(sequence(1, 3), n -> hash(id, n) / 2e9) AS measures",
            "int(measures[0] + measures[1] > hash(id) / 2e9) AS label",
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": parallelism}):
            with training_set(pages_df) as data:
                model = train_tree(data.examples).save(
                    str(tmp_path / str(parallelism)), data.dictionary
                )
        return rows_of(model.nodes)

    assert fit_tree_nodes(2) == fit_tree_nodes(7)


def test_trial_auc_can_be_recomputed_from_predictions(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = queries.tree_trial(spark, data_dir).collect()
    labels = [(page["line_id"], page["label"]) for page in load_valid_pages(data_dir)]
    assert sorted(row[:2] for row in rows) == labels
    [reported_auc] = {row.validation_auc for row in rows}
    validation_rows = [row for row in rows if row.split == "validation"]
    assert reported_auc == pytest.approx(balanced_accuracy(validation_rows))
    assert reported_auc > 0.65


def test_cross_validation_tests_each_contiguous_fold_once(spark, large_dir):
    pages = load_valid_pages(large_dir)
    results = queries.tree_cross_validation(spark, large_dir).collect()
    for fold, result in enumerate(results):
        labels = [
            page["label"] for i, page in enumerate(pages) if i * 5 // len(pages) == fold
        ]
        assert result[:3] == (fold + 1, len(labels), sum(labels))
        class_recalls = result.tp / labels.count(1), result.tn / labels.count(0)
        assert result.auc == pytest.approx(np.mean(class_recalls))
        assert result.mean_auc == pytest.approx(np.mean([r.auc for r in results]))
    assert len(results) == 5 and min(result.auc for result in results) > 0.65


def test_sweep_trials_with_same_settings_have_same_results(spark, large_dir):
    trials = queries.tree_parameter_sweeps(spark, large_dir).collect()
    assert [t.parameter for t in trials] == ["impurity"] * 2 + ["max_depth"] * 6 + [
        "max_bins"
    ] * 6
    assert trials[0][2:] == trials[4][2:] == trials[10][2:]
    assert all(trial.train_ms > 0 and trial.auc > 0.58 for trial in trials)


def test_interrupted_grid_search_resumes_and_refits_on_train_and_validation(
    spark, odd_dir, tmp_path, monkeypatch
):
    grid = {"impurity": ("gini", "entropy"), "max_depth": (1, 2), "max_bins": (10,)}
    pages_path = f"{odd_dir}/labeled_pages.parquet"
    raise_on_nth_call(monkeypatch, TreeSearch, "_run_family", 2)
    with pytest.raises(Stopped):
        jobs.tree_grid_search_job(spark, pages_path, str(tmp_path), grid, parallelism=1)
    calls_after_resume = spy_on(monkeypatch, TreeSearch, "_run_family")
    result = jobs.tree_grid_search_job(
        spark, pages_path, str(tmp_path), grid, parallelism=1
    )
    assert len(calls_after_resume) < 4

    trials = sorted(result.tables["grid"].collect())
    assert [trial[1:4] for trial in trials] == list(product(*grid.values()))
    [best_trial] = [trial for trial in trials if trial.test_auc is not None]
    assert best_trial.is_best and best_trial == max(
        trials, key=lambda t: (t.validation_auc, t.trial)
    )
    root = (
        PageClassifier.load(spark, result.path("model"))
        .nodes.filter("node_no = 1")
        .first()
    )
    refit_df = union_splits(
        random_split(jobs.load_training_pages(spark, pages_path)), "train", "validation"
    )
    assert root.n_pages == refit_df.count()


@pytest.mark.parametrize("tune", [False, True])
def test_page_files_are_classified_end_to_end(spark, page_files, tmp_path, tune):
    grid = {"impurity": ("gini",), "max_depth": (1, 3, 4), "max_bins": (5,)}
    result = jobs.page_classification_job(
        spark,
        *page_files,
        str(tmp_path / "out"),
        tune,
        grid,
        sweeps={"max_bins": (3, 5)},
    )
    assert rows_of(result.tables["pages"].drop("line_id")) == [
        ("a", 1, "evergreen"),
        ("b", 0, "ephemeral"),
        ("c", 1, "evergreen"),
    ]
    quarantine_df = spark.read.parquet(result.path("quarantine/unlabeled"))
    reasons = rows_of(quarantine_df.select("line_id", "reason"))
    assert reasons == [(5, "unseen_category"), (6, "bad_width")]
    report = result.report
    assert report["n_train"] + report["n_validation"] + report["n_test"] == 400
    assert (report["n_scored"], report["test_auc"]) == (3, 1.0)
    assert report["max_depth"] == (4 if tune else 10)
    assert ("sweeps" in result.tables) == ("grid" in result.tables) == tune


def test_default_grid_search_selects_one_best_trial_above_chance(
    spark, large_dir, monkeypatch
):
    train_calls = spy_on(monkeypatch, tuning, "train_tree")
    trials = sorted(queries.tree_grid_search(spark, large_dir).collect())
    grid = product(["gini", "entropy"], [3, 5, 10, 15, 20], [3, 5, 10, 50, 100])
    assert [trial[:4] for trial in trials] == [
        (n, *params) for n, params in enumerate(grid)
    ]
    [best_trial] = [trial for trial in trials if trial.is_best]
    assert best_trial == max(
        trials, key=lambda trial: (trial.validation_auc, trial.trial)
    )
    assert (
        best_trial.test_auc > 0.65
        and min(trial.validation_auc for trial in trials) > 0.58
    )
    fit_counts = Counter(settings for _, settings, _ in train_calls)
    assert fit_counts == Counter(trial[1:4] for trial in [*trials, best_trial])


@pytest.mark.parametrize(
    "query", [queries.page_classification_job, queries.tuned_page_classification_job]
)
def test_classifies_exactly_the_valid_pages_with_known_categories(
    spark, odd_dir, query
):
    known_categories = set(
        run_sql(odd_dir, LOADED_LABELED_PAGES_SQL)["category"].to_pylist()
    )
    unlabeled = run_sql(odd_dir, LOADED_UNLABELED_PAGES_SQL).to_pylist()
    predictions = query(spark, odd_dir).collect()
    expected = Counter(
        page["url"] for page in unlabeled if page["category"] in known_categories
    )
    assert Counter(row.url for row in predictions) == expected
    assert {row[1:3] for row in predictions} == {(0, "ephemeral"), (1, "evergreen")}
    assert len({row[3:] for row in predictions}) == 1


def test_strict_scoring_raises_on_unscorable_pages(spark, odd_dir, tmp_path):
    pages_path = f"{odd_dir}/unlabeled_pages.parquet"
    model = load_saved_classifier(spark, odd_dir)
    with pytest.raises(RejectedInputError):
        jobs.score_pages_job(spark, pages_path, model, str(tmp_path), strict=True)


@pytest.mark.parametrize("query", [queries.page_classification_job, queries.tree_train])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
