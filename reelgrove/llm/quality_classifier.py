"""A quality classifier that learns rules over text statistics from labelled documents.

Scoring is a single column expression over the text, with no Python UDF and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct

from reelgrove.functions.draws import uniform
from reelgrove.llm.columns import expand_struct, eval_once, named_struct, safe_ratio
from reelgrove.llm.measures import compute_measures
from reelgrove.llm.rule_ensemble import RuleEnsemble, RuleSearch, fit_rule_ensemble

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3

# The random forest samples rows per partition, so the partition count must not vary by cluster.
_TRAINING_PARTITIONS = 4

# The features other than word count, each as a (numerator, denominator) pair of measures.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "word_variety": ("n_fresh_words", "n_words"),
    "stutters": ("n_stutters", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "duplicate_line_text": ("dup_line_chars", "line_chars"),
    "sentence_lines": ("n_sentence_lines", "n_lines"),
}


def text_statistics(text: Column) -> Column:
    """Return a struct of ``words`` and the ``RATIOS`` of the full text, all 0 if null or empty."""

    def build_statistics(counts: Column) -> Column:
        ratios = {
            name: safe_ratio(counts[num], counts[denom])
            for name, (num, denom) in RATIOS.items()
        }
        return named_struct(words=counts["n_words"].cast("double"), **ratios)

    return eval_once(
        build_statistics,
        compute_measures(
            text, sorted({name for pair in RATIOS.values() for name in pair})
        ),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    search: RuleSearch = RuleSearch(),
) -> RuleEnsemble:
    """Train on ``labels.quality`` using at most ``max_examples`` documents, sampled by id hash.

    Labels other than 0 and 1, and those with a null or unknown id, are ignored. Duplicate rows
    count once, and conflicting labels both count. With no valid labels, every text scores 0.5.
    """
    valid_labels = labels.filter(
        col("quality").isin(0, 1) & col("doc_id").isNotNull()
    ).select(
        "doc_id",
        col("quality").cast("double").alias("label"),
        uniform(search.seed, "doc_id").alias("draw"),
    )
    # Downsample first so that each task does not send its top max_examples rows to the global limit.
    candidates = valid_labels.filter(
        col("draw") < 2 * max_examples / max(valid_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy("draw", "doc_id", "label").limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("draw", "label", text_statistics(col("text")).alias("statistics"))
        .distinct()
    )
    training_set = examples.orderBy(examples.columns).limit(max_examples)
    return fit_rule_ensemble(training_set.repartition(_TRAINING_PARTITIONS), search)


def quality_score(text: Column, model: RuleEnsemble) -> Column:
    """Return the predicted probability that a text has quality label 1."""
    return eval_once(model.probability, text_statistics(text))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= min_score``) for every row.

    Null text is scored as empty, and texts are measured in full regardless of length. Duplicate
    rows and null ids get no special handling, and empty input returns no rows.
    """
    scored = docs.select("doc_id", _score_column(model))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def filter_high_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, with all their columns."""
    scored = docs.select(struct("*").alias("row"), _score_column(model))
    return scored.filter(col("score") >= min_score).select("row.*")


def _score_column(model: RuleEnsemble) -> Column:
    return expand_struct(named_struct(score=quality_score(col("text"), model)))
