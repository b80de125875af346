"""Resample a corpus to target domain weights when domain membership is probabilistic.

Document d has t_d tokens and a posterior p_d. With sampling rates r_d, the expected token counts
per domain are sum(r_d * t_d * p_d). Starting from uniform rates, projected gradient descent finds
rates between 0 and a maximum that minimise the squared error between these totals and the targets.

Each step adds p_d . g to every rate and clips it, where g is a vector with one entry per domain. A
rate is thus a fold over the previous steps: each iteration is one aggregation, and no data is
rewritten. Residuals are whitened by the domains' Gram matrix, so that small and correlated domains
converge as fast as the others. Rows are processed only with DataFrame operations.
"""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.llm.domains import DomainClassifier
from renewlens.llm.frames import (
    literal_array,
    materialize_and_clean_shuffle,
    with_document,
)

log = logging.getLogger(__name__)

# Each iteration tries all sizes. The first never overshoots; the others help once many rates clip.
_STEP_SIZES = (1, 2, 8)
# Weight retained by clipped rows when a step is preconditioned on the unclipped rows.
_DAMPING_FACTORS = (1e-2, 1e-4)

# Stop when an iteration reduces the squared residual by less than this fraction.
_MIN_IMPROVEMENT = 0.02
_DEVIATION_WARNING_THRESHOLD = 0.01


def compute_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    budget: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `tokens`, most likely `domain`, `posterior`, `rate` and `copies`.

    `weights` are relative, and omitted domains have weight 0. Domains unknown to the classifier are
    ignored; if none remain, rates are uniform. The token `budget` defaults to the corpus size,
    clamped so that the highest-weighted domain is sampled between 1 and `max_rate` times. A minor
    domain with too little data therefore misses its target instead of shrinking the whole mixture.

    `copies` is the rate, stochastically rounded using a hash of the document and `seed`. Duplicate
    rows are counted separately. Null or empty text has no tokens, so it gets a rate but does not
    affect other rates. Empty input returns no rows.
    """
    if max_rate <= 0 or min(weights.values(), default=0) < 0:
        raise ValueError("max_rate must be positive, and no weight negative.")
    members = materialize_and_clean_shuffle(classifier.posteriors(docs))
    domain_weights = [weights.get(domain, 0.0) for domain in classifier.domains]
    with_rates = members.withColumn(
        "rate",
        fit_sampling_rates(members, domain_weights, budget=budget, max_rate=max_rate),
    )
    domains = literal_array(classifier.domains, "string")
    top_domain_index = F.array_position("posterior", F.array_max("posterior")).cast(
        "int"
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 32)
        / 2.0**32
    )
    return with_rates.select(
        "doc_id",
        "tokens",
        F.element_at(domains, top_domain_index).alias("domain"),
        F.map_from_arrays(domains, "posterior").alias("posterior"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).cast("int").alias("copies"),
        "text_hash",
    )


def resample(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Repeat each row of `docs` according to its `copies` in the output of `compute_mixture`."""
    sampled = mixture.filter(F.col("copies") > 0).select(
        "doc_id", "text_hash", "copies"
    )
    return with_document(sampled, docs).select(
        F.inline(F.array_repeat("document", "copies"))
    )


def fit_sampling_rates(
    members: DataFrame,
    weights: Sequence[float],
    *,
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 2e-4,
    max_steps: int = 60,
) -> Column:
    """Fit sampling rates for rows of `tokens` and `posterior`, returned as a column expression.

    Descent converges when every domain total is within `tolerance` times the budget of its target.
    For infeasible targets it stops when the residual plateaus, and warns of a deviation above 1%.
    """
    domains = range(len(weights))
    tokens = F.col("tokens")
    posterior = F.col("posterior")
    products = [tokens * posterior[i] * posterior[j] for i in domains for j in domains]
    gram = _collect_sums(members, products).reshape(len(weights), len(weights))
    available = gram.sum(axis=0)
    weights = np.array(weights, float)
    is_eligible = (weights > 0) & (available >= 1)
    if not is_eligible.any():
        return F.lit(min(1.0, float(max_rate)))
    weights = weights * is_eligible / weights[is_eligible].sum()
    if budget is None:
        one_epoch_budget = available[weights == weights.max()].min() / weights.max()
        budget = min(
            max(available.sum(), one_epoch_budget), max_rate * one_epoch_budget
        )
    targets = budget * weights
    initial_rate = float(min(budget / available.sum(), max_rate))
    whitening = np.linalg.pinv(gram, rcond=1e-9, hermitian=True)

    def apply_step(rate: Column, step: Column) -> Column:
        shifted = rate + sum(posterior[domain] * step[domain] for domain in domains)
        return F.greatest(F.lit(0.0), F.least(F.lit(float(max_rate)), shifted))

    def build_rate_expr(steps: list[list[float]]) -> Column:
        return F.aggregate(
            literal_array(steps, "array<double>"), F.lit(initial_rate), apply_step
        )

    def loss(totals: np.ndarray) -> float:
        return (targets - totals) @ whitening @ (targets - totals)

    # For each trial step, aggregate the domain totals and the Gram matrix of the unclipped rows.
    trial_rate = apply_step(F.col("rate"), F.col("step"))
    is_unclipped = ((trial_rate > 0) & (trial_rate < max_rate)).cast("int")
    trial_totals = F.array(
        *(F.sum(tokens * trial_rate * posterior[domain]) for domain in domains)
    )
    trial_gram = F.array(*(F.sum(is_unclipped * product) for product in products))

    steps, totals, unclipped_gram, improvement = [], initial_rate * available, gram, 1.0
    while len(steps) < max_steps and improvement >= _MIN_IMPROVEMENT:
        if abs(residual := targets - totals).max() <= tolerance * budget:
            break
        # Clipped rates are held at their bounds, so also try preconditioning on the unclipped rows.
        preconditioners = [step_size * whitening for step_size in _STEP_SIZES]
        preconditioners += [
            np.linalg.pinv(unclipped_gram + damping * gram, hermitian=True)
            for damping in _DAMPING_FACTORS
        ]
        trials = [
            (preconditioner @ residual).tolist() for preconditioner in preconditioners
        ]
        exploded_trials = F.posexplode(literal_array(trials, "array<double>")).alias(
            "trial", "step"
        )
        trial_rows = members.withColumn("rate", build_rate_expr(steps)).select(
            "*", exploded_trials
        )
        results = sorted(
            trial_rows.groupBy("trial").agg(trial_totals, trial_gram).collect()
        )
        best_trial, new_totals, unclipped_gram = min(
            results, key=lambda result: loss(result[1])
        )
        steps.append(trials[best_trial])
        improvement = 1 - loss(new_totals) / loss(totals) if loss(totals) else 0.0
        totals, unclipped_gram = np.array(new_totals), np.reshape(
            unclipped_gram, gram.shape
        )
    if abs(targets - totals).max() > _DEVIATION_WARNING_THRESHOLD * budget:
        log.warning(
            "The domains reach %s tokens, not %s.", totals.round(), targets.round()
        )
    return build_rate_expr(steps)


def _collect_sums(df: DataFrame, exprs: Sequence[Column]) -> np.ndarray:
    if not exprs:
        return np.zeros(0)
    return np.array([total or 0.0 for total in df.agg(*map(F.sum, exprs)).first()])
