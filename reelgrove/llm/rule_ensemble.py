"""A sparse ensemble of interpretable rules, fitted with ``pyspark.ml`` and scored as one expression.

Every path from the root of a shallow tree is a conjunction of threshold conditions. Logistic
regression with a lasso penalty selects a small subset of these paths (Friedman and Popescu, 2008,
"Predictive Learning via Rule Ensembles").
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, col, count_if, exp, lit

from reelgrove.functions.draws import DEFAULT_SEED
from reelgrove.session import cached
from reelgrove.sources.files import read_json, write_json

_THRESHOLDS_PER_STATISTIC = 256


class Condition(NamedTuple):
    """A split condition: ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"

    def holds(self, statistics: Column) -> Column:
        """Check that a struct of statistics satisfies the condition."""
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log odds of label 1 as an intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of statistics."""
        terms = (
            _indicator(rule, statistics) * weight
            for rule, weight in self.weights.items()
        )
        log_odds = aggregate(array(*terms), lit(self.intercept), lambda acc, x: acc + x)
        return 1 / (1 + exp(-log_odds))

    def describe(self) -> list[str]:
        """Format the rules as text, in descending order of absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_json(
            spark,
            path,
            {"intercept": self.intercept, "rules": list(self.weights.items())},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RuleEnsemble":
        """Read a saved model."""
        saved = read_json(spark, path)
        weights = {
            tuple(map(Condition._make, rule)): weight for rule, weight in saved["rules"]
        }
        return cls(saved["intercept"], weights)


@dataclass(frozen=True)
class RuleSearch:
    """Hyperparameters for candidate rule generation and lasso regularization."""

    trees: int = 16
    depth: int = 4
    penalty: float = 0.001
    iterations: int = 40
    seed: int = DEFAULT_SEED


def fit_rule_ensemble(
    examples: DataFrame, search: RuleSearch = RuleSearch()
) -> RuleEnsemble:
    """Fit a model on a bounded sample with a ``statistics`` struct and a ``label`` of 0 or 1.

    If either class is missing or no candidate rules are found, return an intercept-only model that
    predicts the smoothed proportion of label 1.
    """
    with cached(examples):
        n_positive, n_negative = examples.agg(
            *(count_if(col("label") == label) for label in (1, 0))
        ).first()
        rules = _candidate_rules(examples, search) if n_positive and n_negative else []
        if not rules:
            return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
        return _fit_rule_weights(examples, rules, search)


def _indicator(rule: Rule, statistics: Column) -> Column:
    return reduce(
        operator.and_, (condition.holds(statistics) for condition in rule)
    ).cast("double")


def _candidate_rules(examples: DataFrame, search: RuleSearch) -> list[Rule]:
    feature_names = examples.schema["statistics"].dataType.names
    forest = RandomForestClassifier(
        numTrees=search.trees,
        maxDepth=search.depth,
        maxBins=_THRESHOLDS_PER_STATISTIC,
        featureSubsetStrategy="0.5",
        seed=search.seed,
    ).fit(
        examples.select(
            "label", array_to_vector(array("statistics.*")).alias("features")
        )
    )
    roots = (tree._java_obj.rootNode() for tree in forest.trees)
    return sorted(
        {
            rule
            for root in roots
            for rule in _extract_path_rules(root, feature_names, {})
        }
    )


def _extract_path_rules(
    node, feature_names: Sequence[str], bounds: dict
) -> Iterator[Rule]:
    """Yield a rule per descendant of ``node``. A deeper bound on a feature replaces a looser one."""
    if node.numDescendants() == 0:
        return
    split = node.split()
    for is_above, child in ((False, node.leftChild()), (True, node.rightChild())):
        child_bounds = {
            **bounds,
            (feature_names[split.featureIndex()], is_above): split.threshold(),
        }
        yield tuple(
            sorted(
                Condition(*key, threshold) for key, threshold in child_bounds.items()
            )
        )
        yield from _extract_path_rules(child, feature_names, child_bounds)


def _fit_rule_weights(
    examples: DataFrame, rules: Sequence[Rule], search: RuleSearch
) -> RuleEnsemble:
    indicators = array(*(_indicator(rule, col("statistics")) for rule in rules))
    # Aggregate examples with the same indicators and label into one weighted row. There are few
    # such rows, and summing them in a fixed order makes the weights reproducible on any cluster.
    weighted_examples = examples.groupBy(indicators.alias("met"), "label").count()
    weighted_examples = weighted_examples.repartition(1).sortWithinPartitions(
        "met", "label"
    )
    model = LogisticRegression(
        regParam=search.penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=search.iterations,
        weightCol="count",
    ).fit(weighted_examples.withColumn("features", array_to_vector(col("met"))))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )
