"""A naive Bayes domain classifier for documents, implemented entirely with DataFrame operations.

A document's features are its distinct words, its word repetition rate and its source. A domain's *markers* are the
features that occur significantly more often in its examples than in those of the largest domain, the baseline.
Scoring only markers keeps the many correlated common words from dominating the signal. The number of markers is
capped, so the model can be broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    explode_outer,
    floor,
    lit,
    log2,
    nullif,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyquilt.functions.expressions import bind
from skyquilt.llm.corpus import text_hash, split_words
from skyquilt.operators.versions import get_earliest_by_key
from skyquilt.workspace import (
    checkpoint_rows,
    checkpoint_as_parquet,
    checkpoint_with_aggregates,
)

# Every document has this feature, so its count equals the document count.
_BIAS_FEATURE = ""
# Number of features appended after the words: bias, source and repetition.
_N_TRAITS = 3
_DEDUP_ROUNDS = 4


@dataclass(frozen=True)
class DomainClassifier:
    """``markers`` maps each ``feature`` to its ``weights``: a log-likelihood ratio per domain, or 0 if not a marker.

    ``unmarked`` holds, per domain, the log-likelihood ratio of a document that has none of the domain's markers.
    """

    domains: Sequence[str]
    log_priors: Sequence[float]
    unmarked: Sequence[float]
    markers: DataFrame


def _with_features(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract ``n_tokens`` and ``features`` per document, along with ``doc_id``, ``text_hash`` and ``extra_cols``."""
    source = col("source") if "source" in docs.columns else lit(None)
    tokenized = docs.select(
        "doc_id",
        text_hash(),
        *extra_cols,
        split_words(col("text")).alias("words"),
        source.alias("source"),
    )

    def append_doc_features(distinct_words: Column) -> Column:
        # These features contain spaces, so they cannot collide with a word.
        repetition = floor(
            log2((F.size("words") + 1) / (F.size(distinct_words) + 1)) / 2
        )
        doc_features = concat_ws(" ", lit("source "), "source"), concat(
            lit("repetition "), repetition
        )
        return concat(distinct_words, array(lit(_BIAS_FEATURE), *doc_features))

    features = bind(array_distinct("words"), append_doc_features).alias("features")
    return tokenized.select(
        "doc_id",
        "text_hash",
        *extra_cols,
        F.size("words").cast("bigint").alias("n_tokens"),
        features,
    )


def _sum_marker_weights(df: DataFrame, markers: DataFrame, n_domains: int) -> DataFrame:
    """Replace ``features`` with summed marker weights. Duplicate rows are collapsed and counted in ``n_rows``."""
    keys = df.drop("features").columns
    matched = df.select(*keys, explode_outer("features").alias("feature")).join(
        broadcast(markers), "feature"
    )
    n_rows = count_if(col("feature") == _BIAS_FEATURE)
    weight_sums = array([F.sum(col("weights")[i]) / n_rows for i in range(n_domains)])
    return matched.groupBy(*keys).agg(
        n_rows.alias("n_rows"), weight_sums.alias("evidence")
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep roughly one example per group of near-duplicates, whose words would otherwise all become markers.

    Near-duplicates usually share the MinHash of their word pairs. Each round uses a new seed to remove more of them.
    """
    words = F.slice("features", 1, F.size("features") - _N_TRAITS)
    pair_hashes = zip_with(
        words,
        F.slice(words, 2, F.size("features")),
        lambda left, right: xxhash64(left, right),
    )

    def compute_minhashes(hashes: Column) -> Column:
        seeds = sequence(lit(1), lit(_DEDUP_ROUNDS))
        return transform(
            seeds,
            lambda seed: array_min(transform(hashes, lambda x: xxhash64(seed, x))),
        )

    example_id = xxhash64("doc_id", "domain")
    deduped = examples.select(
        example_id.alias("example"),
        "domain",
        bind(pair_hashes, compute_minhashes).alias("least"),
    )
    for i in range(_DEDUP_ROUNDS):
        deduped = get_earliest_by_key(
            deduped.withColumn("key", col("least")[i]), "domain", "key", by="example"
        )
    return examples.join(
        broadcast(checkpoint_rows(deduped.select("example"))),
        example_id == col("example"),
        "left_semi",
    )


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the log-likelihood of ``successes`` out of ``trials`` at the maximum-likelihood rate."""
    return sum(
        when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


def _select_markers(
    examples: DataFrame, sizes: dict[str, int], max_markers: int
) -> DataFrame:
    """Select features whose likelihood ratio (separate vs. pooled rates) exceeds the number of features tested."""
    by_domain = array([count_if(col("domain") == domain) for domain in sizes])
    exploded = examples.select("domain", explode("features").alias("feature"))
    counts, (n_features,) = checkpoint_with_aggregates(
        exploded.groupBy("feature").agg(by_domain.alias("n")), F.count("*")
    )

    domain_stats = [(col("n")[i], size) for i, size in enumerate(sizes.values())]
    base_count, base_size = max(domain_stats, key=lambda stats: stats[1])
    gains, weights = [], []
    for count, size in domain_stats:
        unpooled = _log_likelihood(count, size) + _log_likelihood(base_count, base_size)
        log_ratio = F.log(
            (count + 0.5) / (size + 1) * (base_size + 1) / (base_count + 0.5)
        )
        gains.append(
            when(
                log_ratio > 0,
                unpooled - _log_likelihood(count + base_count, size + base_size),
            ).otherwise(0.0)
        )
        weights.append(when(gains[-1] > log(n_features), log_ratio).otherwise(0.0))

    score = when(col("feature") == _BIAS_FEATURE, float("inf")).otherwise(
        array_max(array(gains))
    )
    scored = counts.select(
        "feature", array(weights).alias("weights"), score.alias("merit")
    )
    selected = (
        scored.filter(col("merit") > log(n_features))
        .orderBy(desc("merit"), "feature")
        .limit(max_markers + 1)
    )
    return checkpoint_rows(selected.drop("merit"))


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    *,
    max_examples: int = 20_000,
    max_markers: int = 8192,
) -> DomainClassifier:
    """Fit a classifier on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``domain``), sampled by hash.

    Labels that are null, are not in ``domains`` or match no document are ignored, and duplicates count once.
    Domains with no examples are dropped. If there are no examples at all, the model is uniform over all domains.
    """
    valid_labels = (
        labels.filter(col("domain").isin(list(domains)))
        .select("doc_id", "domain")
        .distinct()
    )
    sampled = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "domain").limit(
        max_examples
    )
    texts = docs.select(
        [name for name in ("doc_id", "text", "source") if name in docs.columns]
    )
    examples = _deduplicate_examples(
        checkpoint_as_parquet(
            _with_features(texts.join(broadcast(sampled), "doc_id"), "domain")
        )
    )
    domain_counts = dict(examples.groupBy("domain").count().collect())
    if not domain_counts:
        zeros = [0.0] * len(domains)
        bias_cols = lit(_BIAS_FEATURE).alias("feature"), lit(zeros).alias("weights")
        return DomainClassifier(
            list(domains), zeros, zeros, docs.sparkSession.range(1).select(*bias_cols)
        )

    sizes = {
        domain: domain_counts[domain] for domain in domains if domain in domain_counts
    }
    markers = _select_markers(examples, sizes, max_markers)
    rates = [
        (count_if(col("evidence")[i] == 0) + 0.5) / (F.count("*") + 0.5)
        for i in range(len(sizes))
    ]
    unmarked_rates = dict(
        _sum_marker_weights(examples, markers, len(sizes))
        .groupBy("domain")
        .agg(array(rates))
        .collect()
    )
    baseline_rates = unmarked_rates[max(sizes, key=sizes.get)]
    unmarked = [
        log(unmarked_rates[domain][i] / baseline_rates[i])
        for i, domain in enumerate(sizes)
    ]
    return DomainClassifier(
        list(sizes), [log(size) for size in sizes.values()], unmarked, markers
    )


def domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` (word count) and per-domain ``posteriors`` by ``doc_id`` and ``text_hash``.

    Null text is treated as empty. Word weights are aggregated map-side, so only one row per document
    is shuffled.
    """
    indices = range(len(classifier.domains))
    evidence = [nullif(col("evidence")[i], lit(0.0)) for i in indices]
    scores = [
        log_prior + coalesce(marker_score, lit(unmarked_score))
        for log_prior, marker_score, unmarked_score in zip(
            classifier.log_priors, evidence, classifier.unmarked
        )
    ]
    scored = _sum_marker_weights(
        _with_features(docs), classifier.markers, len(indices)
    ).withColumn("scores", array(scores))
    odds = array([exp(col("scores")[i] - array_max("scores")) for i in indices])
    with_totals = scored.withColumn("odds", odds).withColumn(
        "total", sum(col("odds")[i] for i in indices)
    )
    posteriors = array([col("odds")[i] / col("total") for i in indices])
    return with_totals.select(
        "doc_id", "text_hash", "n_rows", "n_tokens", posteriors.alias("posteriors")
    )
