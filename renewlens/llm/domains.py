"""A logistic regression classifier that predicts domain probabilities for each document.

It is trained on a bounded sample of labelled documents. Scoring uses only DataFrame operations.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.llm.frames import literal_array, materialize_and_clean_shuffle, text_hash

MAX_DOMAINS = 64

# Added to every document, so its weights are the intercepts. The space avoids token collisions.
_BIAS_FEATURE = "any document"
_TOKEN_PATTERN = r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]++"
_TRAINING_ITERATIONS = 200


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted classifier whose `weights` map a bounded set of features to per-domain weights."""

    domains: tuple[str, ...]
    weights: dict[str, list[float]]

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash`, `tokens` and `posterior` (in `domains` order) for each row.

        Tokens are runs of alphanumeric characters or of other non-whitespace characters. Null text
        is treated as empty.
        """
        features = _extract_features(docs, "doc_id", text_hash())
        weighted_features = features.join(
            F.broadcast(self._table(docs.sparkSession)), "feature"
        )
        weight_sums = (F.sum(F.col("weights")[i]) for i in range(len(self.domains)))
        doc_scores = weighted_features.groupBy("doc_id", "text_hash", "tokens").agg(
            F.array(*weight_sums).cast("array<double>").alias("totals"),
            F.count_if(F.col("feature") == _BIAS_FEATURE).alias("rows"),
        )
        exp_logits = F.transform(
            "totals", lambda x: F.exp((x - F.array_max("totals")) / F.col("rows"))
        )
        normalizer = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
        posterior = F.transform(exp_logits, lambda x: x / normalizer)
        posterior_per_row = F.explode(
            F.array_repeat(posterior, F.col("rows").cast("int"))
        )
        return doc_scores.select(
            "doc_id", "text_hash", "tokens", posterior_per_row.alias("posterior")
        )

    def _table(self, spark: SparkSession) -> DataFrame:
        rows = [
            {"feature": name, "weights": values}
            for name, values in self.weights.items()
        ]
        entries = literal_array(rows, "struct<feature string, weights array<double>>")
        return spark.range(1, numPartitions=1).select(F.inline(entries))


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_features: int = 256,
    ridge: float = 0.3,
) -> DomainClassifier:
    """Train a classifier on the documents labelled by `labels` (`doc_id`, `domain`).

    At most `max_examples` labels are sampled by hash. A document's features are its distinct
    lowercase tokens, its length bucket and its lexical diversity. The top `max_features` are
    selected by chi-square score. With no training examples, the classifier has no domains.
    """
    valid_labels = (
        labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    )
    # Downsample first so that each partition of a large table does not emit a full-size sample.
    downsampled = valid_labels.filter(
        F.xxhash64("doc_id") % max(valid_labels.count() // max_examples, 1) == 0
    )
    sample = downsampled.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    doc_features = materialize_and_clean_shuffle(
        _extract_features(texts, "doc_id", "domain").drop("tokens")
    )
    bias_rows = doc_features.filter(F.col("feature") == _BIAS_FEATURE)
    domain_counts = dict(sorted(bias_rows.groupBy("domain").count().collect()))
    if len(domain_counts) > MAX_DOMAINS:
        raise ValueError(f"There are more than {MAX_DOMAINS} domains.")
    if not domain_counts:
        return DomainClassifier((), {_BIAS_FEATURE: []})

    features = [
        _BIAS_FEATURE,
        *_select_top_features(doc_features, domain_counts, max_features),
    ]
    feature_array = literal_array(features, "string")
    feature_lookup = doc_features.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(feature_array)
    )
    examples = (
        doc_features.join(
            F.broadcast(feature_lookup.toDF("column", "feature")), "feature"
        )
        .groupBy("doc_id", "domain")
        .agg(F.collect_set("column"))
        .collect()
    )
    feature_matrix = np.zeros((len(examples), len(features)))
    targets = np.zeros((len(examples), len(domain_counts)))
    for row, (_, domain, columns) in enumerate(sorted(examples)):
        feature_matrix[row, columns] = targets[
            row, list(domain_counts).index(domain)
        ] = 1
    weights = _fit_logistic_regression(feature_matrix, targets, ridge)
    return DomainClassifier(tuple(domain_counts), dict(zip(features, weights.tolist())))


def _select_top_features(
    doc_features: DataFrame, domain_counts: dict[str, int], limit: int
) -> list[str]:
    overall_rate = (F.count("*") + 1) / (sum(domain_counts.values()) + 2)
    deviation = sum(
        (F.count_if(F.col("domain") == domain) - num_docs * overall_rate) ** 2
        / num_docs
        for domain, num_docs in domain_counts.items()
    )
    ranked = (
        doc_features.filter(F.col("feature") != _BIAS_FEATURE)
        .groupBy("feature")
        .agg((deviation / (overall_rate * (1 - overall_rate))).alias("chi_square"))
        .orderBy(F.desc("chi_square"), "feature")
    )
    return [row.feature for row in ranked.take(limit)]


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit by accelerated gradient ascent. Böhning's Hessian bound replaces a step size."""
    preconditioner = np.linalg.inv(
        features.T @ features / 2 + ridge * np.eye(features.shape[1])
    )
    weights = lookahead = np.zeros((features.shape[1], targets.shape[1]))
    for step in range(_TRAINING_ITERATIONS):
        logits = features @ lookahead
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            features.T @ (targets - exp_logits / exp_logits.sum(axis=1, keepdims=True))
            - ridge * lookahead
        )
        prev_weights = weights
        weights = lookahead + preconditioner @ gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _extract_features(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return one row per document and `feature`, with the document's token count in `tokens`."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )
    tokenized = docs.select(*passthrough_cols, words.alias("words")).withColumns(
        {"tokens": F.size("words").cast("long"), "words": F.array_distinct("words")}
    )
    lexical_diversity = F.log(F.size("words") + 2) / F.log(F.col("tokens") + 2)
    derived_features = F.array(
        F.lit(_BIAS_FEATURE),
        F.concat(F.lit("length "), F.floor(F.log2(F.col("tokens") + 1))),
        F.concat(F.lit("variety "), F.floor(10 * lexical_diversity)),
    )
    # A plain explode would make Spark tokenize each text again to filter out empty arrays.
    return tokenized.withColumn(
        "feature", F.explode_outer(F.concat("words", derived_features))
    ).drop("words")
