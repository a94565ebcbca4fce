"""Corpus resampling to target domain weights under soft domain assignments, using only DataFrame operations.

A document with n tokens, sampling rate r and posterior p(d) contributes r * n * p(d) expected tokens to domain d.
The rates are the non-negative least-squares fit of those totals to the targets. There is one unknown per document,
so the rates stay in a DataFrame, and each projected gradient step collects only one total per domain to the driver.
"""

import logging
from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
)

from skyquilt.functions.draws import uniform
from skyquilt.llm.corpus import unique_column_name, add_join_key
from skyquilt.llm.domains import DomainClassifier, domain_posteriors
from skyquilt.operators.joins import lookup_join
from skyquilt.workspace import checkpoint_as_parquet

log = logging.getLogger(__name__)

_CHECKPOINT_INTERVAL = 12


def fit_sampling_rates(
    docs: DataFrame,
    shares: Sequence[float],
    *,
    size: float = 1.0,
    max_rate: float = inf,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> DataFrame:
    """Add a sampling ``rate`` to rows of ``n_rows``, ``n_tokens`` and ``posteriors`` to match the domain ``shares``.

    The fit starts from uniform rates and uses momentum. Weighting each domain's squared error by its inverse mass,
    and each rate by its token count, makes 1 a safe step size. Iteration stops when every total is within
    ``tolerance`` of its target, relative to the overall total, or when the bounds 0 and ``max_rate`` prevent further
    progress, in which case a warning is logged. Rates have no upper bound by default.
    """
    posteriors = [col("posteriors")[i] for i in range(len(shares))]
    expected = [
        F.sum(col("rate") * col("n_rows") * col("n_tokens") * posterior)
        for posterior in posteriors
    ]

    def collect_totals(df: DataFrame) -> list[float]:
        return [total or 0.0 for total in df.agg(*expected).first()]

    state = checkpoint_as_parquet(docs).withColumns(
        {"rate": lit(float(size)), "last_rate": lit(float(size))}
    )
    totals = prev_totals = collect_totals(state)
    masses = [total / size or 1.0 for total in totals]
    abs_tol = tolerance * sum(totals)
    targets = [share * sum(totals) for share in shares]

    def compute_loss(actual: Sequence[float]) -> float:
        return sum(
            (target - total) ** 2 / mass
            for target, total, mass in zip(targets, actual, masses)
        )

    def max_abs_diff(left: Sequence[float], right: Sequence[float]) -> float:
        return max(abs(a - b) for a, b in zip(left, right))

    steps_since_restart = 0
    for step in range(1, max_steps + 1):
        if max_abs_diff(totals, targets) <= abs_tol or (
            steps_since_restart > 1
            and max_abs_diff(totals, prev_totals) <= abs_tol / 100
        ):
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = [
            total + momentum * (total - prev)
            for total, prev in zip(totals, prev_totals)
        ]
        residuals = [
            (target - total) / mass
            for target, total, mass in zip(targets, lookahead, masses)
        ]
        descent = sum(
            residual * posterior for residual, posterior in zip(residuals, posteriors)
        )
        updated_rate = (
            col("rate") + momentum * (col("rate") - col("last_rate")) + descent
        )
        projected = least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))
        state = state.withColumns({"rate": projected, "last_rate": col("rate")})
        if step % _CHECKPOINT_INTERVAL == 0:
            state = checkpoint_as_parquet(state)
        prev_totals, totals = totals, collect_totals(state)
        steps_since_restart = (
            steps_since_restart + 1
            if compute_loss(totals) <= compute_loss(prev_totals)
            else 0
        )

    if max_abs_diff(totals, targets) > abs_tol:
        actual_tokens, target_tokens = (
            [round(tokens) for tokens in by_domain] for by_domain in (totals, targets)
        )
        log.warning(
            "The closest mix has %s tokens by domain, not %s",
            actual_tokens,
            target_tokens,
        )
    return state.drop("last_rate")


def build_mixing_plan(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    size: float = 1.0,
    max_rate: float = inf,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``posteriors``, most likely ``domain`` (the first on a tie), ``rate`` and ``n_copies``.

    The mix contains ``size`` times the tokens of ``docs``, split according to the ``weights`` of the classifier's
    domains. ``n_copies`` is the rate stochastically rounded using a hash of the document, so task retries are
    deterministic. Null and empty texts have no tokens and get no copies. Rows with the same ID and text share one
    plan row, weighted by ``n_rows``. Empty input produces an empty plan.
    """
    target_weights = [weights[domain] for domain in classifier.domains]
    if min(target_weights) < 0 or not 0 < size <= max_rate:
        raise ValueError(
            "Weights cannot be negative, and the size must be positive and at most the highest rate."
        )
    shares = [weight / (sum(target_weights) or 1) for weight in target_weights]
    plan = fit_sampling_rates(
        domain_posteriors(docs, classifier), shares, size=size, max_rate=max_rate
    )

    top_domain_pos = array_position("posteriors", array_max("posteriors")).cast("int")
    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    n_copies = floor(
        rate + uniform("mix", seed, col("doc_id").cast("bigint"), "text_hash")
    )
    domain = element_at(lit(list(classifier.domains)), top_domain_pos)
    return plan.withColumns({"rate": rate, "domain": domain, "n_copies": n_copies})


def apply_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` ``n_copies`` times according to the plan, preserving all columns."""
    copies_col = unique_column_name(docs, "copies")
    counts = plan.filter("n_copies != 1").select(
        "doc_id", "text_hash", col("n_copies").cast("int").alias(copies_col)
    )
    repeats = explode(array_repeat(lit(0), coalesce(copies_col, lit(1))))
    keyed_docs, lookup, join_key = add_join_key(docs, counts)
    return (
        lookup_join(keyed_docs, lookup, [join_key], "left")
        .withColumn(copies_col, repeats)
        .drop(join_key, copies_col)
    )
