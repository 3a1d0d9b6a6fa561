"""Resample a corpus to target domain weights using soft domain membership.

A classifier assigns each document a posterior for every domain. Each document then gets a sampling rate (its
expected number of copies in the mixture), fitted so that each domain's expected token count meets its target.
"""

import logging
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.kernels.membership import (
    N_WEIGHTS,
    Descent,
    fit_softmax,
    predict_posteriors,
)
from reelrank.llm.tables import sample_per_label, deduplicate_by_id, get_texts_by_id
from reelrank.operators.joins import fits_broadcast
from reelrank.session import use_small_batches
from reelrank.sources.workspace import materialize_large

log = logging.getLogger(__name__)

EXAMPLES_PER_DOMAIN = 1000


def predict_domain_posteriors(
    docs: DataFrame,
    labelled_docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    examples_per_domain: int = EXAMPLES_PER_DOMAIN,
) -> DataFrame:
    """Return (doc_id, n_tokens, posteriors) for `docs`, with one posterior per domain. `n_tokens` is the word count.

    The classifier is trained on the full texts of at most `examples_per_domain` documents per domain,
    sampled from the `labelled_docs` (doc_id, text) that appear in `labels` (doc_id, domain). Labels that are
    null or not in `domains` are ignored. If none remain, the posteriors are uniform.

    Null or empty texts have zero tokens. Rows with a null id are dropped, duplicate ids are deduplicated
    (keeping the greatest text), and other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    n_domains = len(domains)

    def fit(rows: pa.Table) -> pa.Table:
        return pa.table({"weights": [fit_softmax(rows, n_domains).tobytes()]})

    domain_index = (
        F.array_position(F.lit(list(domains)), F.col("domain").cast("string")) - 1
    )
    indexed_labels = labels.select("doc_id", domain_index.alias("label")).filter(
        F.col("label") >= 0
    )
    sample = sample_per_label(labelled_docs, indexed_labels, examples_per_domain)
    fitted = sample.groupBy(F.lit("all")).applyInArrow(fit, "weights BINARY").collect()
    weights = (
        np.frombuffer(fitted[0].weights, np.float32)
        if fitted
        else np.zeros(n_domains * N_WEIGHTS, np.float32)
    )
    weights_broadcast = docs.sparkSession.sparkContext.broadcast(
        weights.reshape(n_domains, N_WEIGHTS)
    )
    # Prior correction: large domains are undersampled, so scale their odds up by the undersampling factor.
    label_counts = dict(
        indexed_labels.dropna().distinct().groupBy("label").count().collect()
    )
    logit_offsets = np.log(
        [
            max(label_counts.get(label, 0) / examples_per_domain, 1)
            for label in range(n_domains)
        ]
    )
    texts = get_texts_by_id(docs)
    schema = "doc_id BIGINT, n_tokens BIGINT, posteriors ARRAY<DOUBLE>"
    return materialize_large(
        texts.mapInArrow(
            lambda batches: predict_posteriors(
                batches, weights_broadcast.value, logit_offsets
            ),
            schema,
        )
    )


def fit_sampling_rates(
    doc_posteriors: DataFrame,
    weights: Sequence[float],
    budget_share: float | None = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> DataFrame:
    """Add a sampling `rate` between 0 and `max_rate` to the materialized table `doc_posteriors` (n_tokens, posteriors).

    A domain's target is its normalised weight times `budget_share` times the total token count. The rates
    minimise the squared errors against the targets, each divided by the domain's available tokens. Each
    step runs one aggregation over all documents and collects only per-domain totals.

    If `budget_share` is None, the mixture size is also fitted: gradient descent starts from the full corpus
    and downsamples the other domains to their proportions relative to the one with the largest weight.

    The descent converges when every error is within `tolerance` times the budget. If the targets are
    infeasible, it stops when the totals plateau or after `max_steps`, and logs a warning.
    """
    if min(weights) < 0 or sum(weights) <= 0 or (budget_share or 0) < 0 or max_rate < 0:
        raise ValueError(
            "weights, budget and rates cannot be negative, and one weight must be positive"
        )
    available_tokens, _ = _expected_tokens(
        doc_posteriors, Descent(len(weights), 1.0, max_rate)
    )
    shares = np.array(weights) / sum(weights)
    scales = np.maximum(available_tokens, 1)

    def compute_targets(totals: np.ndarray) -> np.ndarray:
        budget = (
            _fit_budget(totals, shares, scales)
            if budget_share is None
            else budget_share * available_tokens.sum()
        )
        return shares * budget

    descent = Descent(
        len(weights),
        min(1 if budget_share is None else budget_share, max_rate),
        max_rate,
    )
    totals = lookahead_totals = available_tokens * descent.first_rate
    max_change = math.inf
    while np.abs(totals - (targets := compute_targets(totals))).max() > (
        abs_tolerance := tolerance * targets.sum()
    ):
        if max_change < abs_tolerance / 100 or len(descent.steps) == max_steps:
            log.warning(
                "the mix has %s tokens per domain, not the targeted %s",
                totals.round(),
                targets.round(),
            )
            break
        # With documents weighted by token count, the curvature is at most 1, so a step size of 1 is safe.
        descent = descent.after(
            (lookahead_totals - compute_targets(lookahead_totals)) / scales
        )
        previous_totals, (totals, lookahead_totals) = totals, _expected_tokens(
            doc_posteriors, descent
        )
        max_change = np.abs(totals - previous_totals).max()

    @F.arrow_udf("double")
    def compute_rates(posteriors: pa.Array) -> pa.Array:
        return descent.rates(posteriors)

    return doc_posteriors.withColumn("rate", compute_rates("posteriors"))


def _fit_budget(totals: np.ndarray, shares: np.ndarray, scales: np.ndarray) -> float:
    """Return the least-squares budget for `totals`, bounded below so a scarce domain never shrinks the main domain."""
    best_fit = totals @ (shares / scales) / (shares @ (shares / scales))
    main_domain = shares.argmax()
    return max(best_fit, totals[main_domain] / shares[main_domain])


def _expected_tokens(doc_posteriors: DataFrame, descent: Descent) -> np.ndarray:
    schema = "domain BIGINT, current DOUBLE, ahead DOUBLE"
    partial_totals = doc_posteriors.select("n_tokens", "posteriors").mapInArrow(
        lambda batches: descent.totals(batches), schema
    )
    totals = np.zeros((2, descent.n_domains))
    for domain, *sums in (
        partial_totals.groupBy("domain").sum("current", "ahead").collect()
    ):
        totals[:, domain] = sums
    return totals


def plan_mixture(
    docs: DataFrame,
    labelled_docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    budget_share: float | None = 1.0,
    max_rate: float = math.inf,
    seed: int = 0,
    examples_per_domain: int = EXAMPLES_PER_DOMAIN,
) -> DataFrame:
    """Build a sampling plan (doc_id, n_tokens, posteriors, rate, n_copies) for the given domain `weights`.

    Runs `predict_domain_posteriors`, then `fit_sampling_rates`. `n_copies` is the rate stochastically rounded
    using a hash of the id, so its expected value equals the rate and task retries are deterministic.
    An empty corpus produces an empty plan.
    """
    doc_posteriors = predict_domain_posteriors(
        docs, labelled_docs, labels, list(weights), examples_per_domain
    )
    doc_rates = fit_sampling_rates(
        doc_posteriors, list(weights.values()), budget_share, max_rate
    )
    uniform_draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**32)) / 2**32
    return doc_rates.withColumn("n_copies", F.floor(F.col("rate") + uniform_draw))


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Deduplicate `docs` by id and emit each document `n_copies` times according to `plan`, keeping all columns."""
    copy_counts = materialize_large(plan.select("doc_id", "n_copies")).filter(
        F.col("n_copies") > 0
    )
    unique_docs = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", F.struct("*").alias("row")
    )
    sampled_docs = unique_docs.join(
        F.broadcast(copy_counts) if fits_broadcast(copy_counts) else copy_counts,
        "doc_id",
    )
    return sampled_docs.select(
        "row", F.explode(F.sequence(F.lit(1), "n_copies"))
    ).select("row.*")
