"""Language model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is the add-one smoothed unigram distribution. Each deeper node is a context whose next-token distribution
diverges from that of its parent, the context's suffix. Training adds one level per pass: an n-gram is counted across
all documents if both its head (all but the last token) and its tail (all but the first) may be frequent. Every level
grows with the corpus, so it stays in a DataFrame. Words and n-grams are keyed by a 64-bit hash.

A token's log probability given its longest matching context is its root log probability plus a correction for each
node on the path to that context. A document's score is therefore a sum over its n-grams. The most frequent n-grams are
summed map-side. The share of the rest grows with the corpus, up to one per token and n-gram length, so their lookups
are batched for the shuffle: each batch of documents sends one request per table shard and receives per-document sums.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from math import log, log10
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from skyquilt.llm.texts import (
    as_bytes,
    concat_ranges,
    iter_chunks,
    splitmix64,
    hash_words,
)
from skyquilt.workspace import ManagedBroadcast, checkpoint_as_parquet

# End-of-document token. It is also prepended to each document as the context of the first word.
END_TOKEN = 0
# Number of keys a task buffers before it emits partial counts.
_COUNT_BUFFER_SIZE = 1 << 22
# Maximum Bloom filter size in 64-bit words. Saturation raises the false positive rate but does not affect results.
_MAX_BLOOM_FILTER_WORDS = 1 << 22
# Approximate limit on n-grams per shard, since a task holds a shard in memory. Larger trees use more shards.
_SHARD_SIZE = 1 << 20
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Score terms that each occurrence of an n-gram adds to its document's totals.
_TERMS = ("known", "log_count", "correction", "depth")


@dataclass(frozen=True)
class SuffixTree:
    """Fitted model. ``terms`` holds score terms by n-gram ``key``; ``common`` is the subset to broadcast."""

    terms: DataFrame
    common: DataFrame
    n_tokens: int
    n_distinct: int
    depth: int


class _Sieve(NamedTuple):
    """Bloom filter that sets two bits per key. False positives are dropped by a later count or lookup."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "_Sieve":
        words = np.zeros(
            min(1 << (df.count() // 4).bit_length(), _MAX_BLOOM_FILTER_WORDS), np.int64
        )
        word_index = shiftright("key", 12).bitwiseAND(len(words) - 1).alias("word")
        bits = expr(
            "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
        )
        nonzero_words = df.groupBy(word_index).agg(bit_or(bits).alias("bits")).toArrow()
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        words = self.words.take((keys >> 12) & (len(self.words) - 1))
        return ((words >> (keys & 63)) & (words >> ((keys >> 6) & 63)) & 1).astype(bool)


def _sequence_keys(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from the keys of their heads (all but the last token) and tails (all but the first)."""
    return splitmix64(
        splitmix64(heads.view(np.uint64) + 0x9E3779B97F4A7C15) + tails.view(np.uint64)
    ).view(np.int64)


class _Stream(NamedTuple):
    """Token stream of concatenated documents, each wrapped in its own pair of ``END_TOKEN`` markers."""

    tokens: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> "_Stream":
        word_hashes, word_counts = hash_words(as_bytes(chunk["text"]))
        starts = np.cumsum(word_counts + 2) - word_counts - 2
        tokens = np.full(len(word_hashes) + 2 * len(word_counts), END_TOKEN)
        tokens[concat_ranges(starts + 1, word_counts)] = word_hashes.view(np.int64)
        return cls(tokens, starts)

    def joins(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each token and its predecessor in the same document are both set in ``mask``."""
        pair_mask = np.append(False, mask[:-1] & mask[1:])
        pair_mask[self.starts] = False
        return pair_mask

    def sequences(self, max_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the key of the n-gram ending at each token and whether it lies within one document."""
        keys = self.tokens
        within_doc = np.ones(len(self.tokens), bool)
        yield keys, within_doc
        for _ in range(1, max_length):
            keys = _sequence_keys(np.roll(keys, 1), keys)
            within_doc = self.joins(within_doc)
            yield keys, within_doc


def _partial_counts(
    candidates: Iterable[np.ndarray], key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts map-side. Each array has one row of keys, or a row of heads and a row of tails."""
    buffer = []

    def flush() -> pa.RecordBatch:
        keys = np.concatenate(buffer, axis=1)
        buffer.clear()
        codes, uniques = pd.factorize(reduce(_sequence_keys, keys))
        distinct_keys = np.empty((len(keys), len(uniques)), np.int64)
        distinct_keys[:, codes] = keys
        return pa.record_batch(
            [*distinct_keys, np.bincount(codes)], names=[*key_columns, "count"]
        )

    for chunk in candidates:
        buffer.append(chunk)
        if sum(map(np.size, buffer)) >= _COUNT_BUFFER_SIZE:
            yield flush()
    if buffer:
        yield flush()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    streams = map(_Stream.of, iter_chunks(batches))
    return _partial_counts(
        (np.delete(stream.tokens, stream.starts)[None] for stream in streams), ["key"]
    )


def _count_extended_sequences(
    batches: Iterable[pa.RecordBatch], frequent: ManagedBroadcast, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of n-grams whose ``length``-token head and tail both pass the ``frequent`` Bloom filter."""
    bloom_filter = frequent.get()

    def find_candidates(stream: _Stream) -> np.ndarray:
        *_, (keys, within_doc) = stream.sequences(length)
        ends = np.flatnonzero(stream.joins(within_doc & bloom_filter.passes(keys)))
        return np.stack([keys[ends - 1], keys[ends]])

    return _partial_counts(
        (find_candidates(_Stream.of(chunk)) for chunk in iter_chunks(batches)),
        ["head", "tail"],
    )


def _add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "key",
            pa.array(
                _sequence_keys(batch["head"].to_numpy(), batch["tail"].to_numpy())
            ),
        )


def _checkpoint_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its shuffle files immediately instead of at the next driver GC."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING, None)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return checkpoint_as_parquet(df)
    finally:
        if previous_value is None:
            conf.unset(_CLEANUP_SETTING)
        else:
            conf.set(_CLEANUP_SETTING, previous_value)


def _build_next_level(
    texts: DataFrame, levels: Sequence[DataFrame], min_count: int, prior: float
) -> DataFrame:
    """Return the frequent n-grams of the next length, each with the ``probability`` of its last token.

    Probabilities are smoothed toward the parent's (``inherited``) with a pseudocount of ``prior * inherited``.
    """
    heads = levels[-1].selectExpr(
        "key AS head", "count AS head_count", "tail AS parent"
    )
    tails = levels[-1].selectExpr("key AS tail", "probability AS inherited")
    probability = (col("count") + prior * col("inherited")) / (
        col("head_count") + prior
    )
    schema = "head bigint, tail bigint, count bigint"
    with ManagedBroadcast(texts.sparkSession, _Sieve.of(levels[-1])) as bloom_filter:
        partial_counts = texts.mapInArrow(
            partial(
                _count_extended_sequences, frequent=bloom_filter, length=len(levels)
            ),
            schema,
        )
        counts = partial_counts.groupBy("head", "tail").agg(
            F.sum("count").alias("count")
        )
        frequent = counts.where(col("count") >= min_count).mapInArrow(
            _add_keys, f"{schema}, key bigint"
        )
        return _checkpoint_with_shuffle_cleanup(
            frequent.join(heads, "head")
            .join(tails, "tail")
            .withColumn("probability", probability)
        )


def _backoff_corrections(
    levels: Sequence[DataFrame], penalty: float
) -> Iterator[DataFrame]:
    """Yield the score terms of the contexts retained after pruning, and of their frequent continuations.

    All other tokens back off to the parent, sharing the remaining probability mass in its proportions. A context is
    retained if its count times the Kullback-Leibler divergence exceeds ``penalty`` per continuation, or if it is the
    suffix of a retained context. A context adds its log backoff weight, which a frequent continuation replaces with
    its own correction.
    """
    prob = col("probability")
    parent_prob = col("inherited")
    backoff_mass, parent_backoff_mass = (
        greatest(1 - F.sum(p), lit(1e-15)) for p in (prob, parent_prob)
    )
    divergence = F.sum(prob * F.log(prob / parent_prob)) + backoff_mass * F.log(
        backoff_mass / parent_backoff_mass
    )
    nodes = None
    for ngrams in reversed(levels[1:]):
        contexts = ngrams.groupBy("head", "head_count", "parent").agg(
            F.log10(backoff_mass / parent_backoff_mass).alias("others"),
            (col("head_count") * divergence > penalty * F.count("*")).alias("diverges"),
        )
        if nodes is None:
            retained = contexts.where("diverges")
        else:
            suffixes = nodes.selectExpr(
                "parent AS head", "true AS is_suffix"
            ).distinct()
            retained = contexts.join(suffixes, "head", "left").where(
                "diverges OR is_suffix"
            )
        nodes = _checkpoint_with_shuffle_cleanup(retained)
        yield nodes.selectExpr(
            "head AS key", "head_count AS count", "others AS correction", "1 AS depth"
        )
        continuations = ngrams.join(nodes.select("head", "others"), "head")
        yield continuations.select(
            "key",
            "count",
            (F.log10(prob / parent_prob) - col("others")).alias("correction"),
        )


def _most_frequent(terms: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest ``count``, dropping any tie that would exceed the limit."""
    # Safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
    histogram = sorted(terms.groupBy("count").agg(F.count("*")).collect(), reverse=True)
    cumulative_rows = np.cumsum([row[1] for row in histogram])
    threshold = next(
        (
            row[0]
            for row, n_rows in zip(histogram, cumulative_rows)
            if n_rows > max_rows
        ),
        0,
    )
    return terms.where(col("count") > threshold)


def fit_suffix_tree(
    docs: DataFrame,
    *,
    depth: int = 3,
    min_count: int = 5,
    prior: float = 20.0,
    common_words: int = 500_000,
    common_sequences: int = 1_500_000,
) -> SuffixTree:
    """Fit a suffix tree on each row's full ``text``, tokenized as ASCII-lowercased words followed by ``END_TOKEN``.

    Contexts have up to ``depth`` tokens. An n-gram is frequent if it occurs at least ``min_count`` times, regardless
    of corpus size; pruning uses the Bayesian information criterion. Up to ``common_words`` words and
    ``common_sequences`` longer n-grams are broadcast for scoring, which reduces shuffling without affecting scores.
    Null text is treated as empty, rows are not deduplicated, and empty input produces an empty vocabulary.
    """
    texts, count = docs.select("text"), col("count")
    partial_counts = texts.mapInArrow(_count_words, "key bigint, count bigint")
    root = _checkpoint_with_shuffle_cleanup(
        partial_counts.groupBy("key").agg(F.sum(count).alias("count"))
    )
    n_distinct, n_tokens = (
        total or 0 for total in root.agg(F.count("*"), F.sum(count)).first()
    )

    root_columns = {
        "tail": lit(None).cast("bigint"),
        "probability": (count + 1) / (n_tokens + n_distinct + 1),
    }
    levels = [root.where(count >= min_count).withColumns(root_columns)]
    while len(levels) <= depth and not levels[-1].isEmpty():
        levels.append(_build_next_level(texts, levels, min_count, prior))

    unigrams = root.selectExpr(
        "*",
        "1 AS known",
        "log10(count + 1) AS log_count",
        "0D AS correction",
        "0 AS depth",
    )
    corrections = _backoff_corrections(levels, penalty=log(max(n_tokens, 1)) / 2)
    partial_terms = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), corrections, unigrams
    ).fillna(0)
    sums = [F.sum(name).cast("double").alias(name) for name in _TERMS]
    terms = _checkpoint_with_shuffle_cleanup(
        partial_terms.groupBy("key").agg(F.max(count).alias("count"), *sums)
    )
    common = _most_frequent(terms.where("known > 0"), common_words)
    common = common.union(_most_frequent(terms.where("known = 0"), common_sequences))
    return SuffixTree(terms, common, n_tokens, n_distinct, len(levels) - 1)


_TERM_SUMS_SCHEMA = ", ".join(f"{name} double" for name in _TERMS)
_TERM_LISTS_SCHEMA = ", ".join(f"{name} array<double>" for name in _TERMS)
_PARTS_SCHEMA = (
    f"doc_id bigint, n_tokens bigint, {_TERM_SUMS_SCHEMA}, uncommon array<bigint>"
)


def _score_common_sequences(
    batches: Iterable[pa.RecordBatch], shared: ManagedBroadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    bloom_filter, common = shared.get()
    index = pd.Index(common["key"])
    for chunk in iter_chunks(batches):
        stream = _Stream.of(chunk)
        keys, within_doc = (
            np.stack(arrays, axis=1) for arrays in zip(*stream.sequences(depth + 1))
        )
        # END_TOKEN occurs once as a context and once as a token per document. The trailing one adds the terms for both.
        within_doc[stream.starts] = False
        ends, lengths = np.nonzero(within_doc & bloom_filter.passes(keys))
        doc_lengths = np.diff(stream.starts, append=len(stream.tokens))
        keys, row_indices = (
            keys[ends, lengths],
            np.repeat(np.arange(len(chunk)), doc_lengths)[ends],
        )

        positions = index.get_indexer(keys)
        is_common = positions >= 0
        offsets = np.searchsorted(row_indices[~is_common], np.arange(len(chunk) + 1))
        row_indices, positions = row_indices[is_common], positions[is_common]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": doc_lengths - 1,
                **{
                    name: np.bincount(
                        row_indices, common[name][positions], len(chunk)
                    ).astype(float)
                    for name in _TERMS
                },
                "uncommon": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), keys[~is_common]
                ),
            }
        )


def _group_by_shard(n_shards: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Partition the columns by ``key`` and return one row of value lists per non-empty ``shard``."""
    shard_ids = (columns["key"] % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    sizes = np.bincount(shard_ids)
    offsets = np.append(0, np.cumsum(sizes[sizes > 0])).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": np.flatnonzero(sizes).astype(np.int32), **list_columns}
    )


def _flatten_column(table: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _sum_by_row(
    row_ids: np.ndarray, terms: Iterable[np.ndarray]
) -> dict[str, np.ndarray]:
    codes, unique_ids = pd.factorize(row_ids)
    return {
        "row": unique_ids,
        **{name: np.bincount(codes, values) for name, values in zip(_TERMS, terms)},
    }


def _shard_terms(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _group_by_shard(
            n_shards, **{name: batch[name].to_numpy() for name in batch.column_names}
        )


def _build_shard_requests(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one n-gram lookup request per batch and shard. Each ``batch`` is identified by its first row ID."""
    for batch in filter(len, batches):
        row_ids = batch["row"].to_numpy()
        key_counts = batch["uncommon"].value_lengths().to_numpy()
        requests = _group_by_shard(
            n_shards,
            key=_flatten_column(batch, "uncommon"),
            row=np.repeat(row_ids, key_counts),
        )
        yield requests.append_column(
            "batch", pa.array(np.full(len(requests), row_ids[0]))
        )


def _serve_shard_requests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash join requests to their shard's terms and yield per-row sums. A shard's terms must precede its requests."""
    records = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    loaded_shard = None
    for (shard, is_request), group in groupby(
        records, lambda row: (row["shard"][0].as_py(), row["batch"][0].is_valid)
    ):
        if not is_request:
            table = pa.Table.from_batches(group)
            loaded_shard, index, terms = (
                shard,
                pd.Index(_flatten_column(table, "key")),
                [_flatten_column(table, name) for name in _TERMS],
            )
        elif shard == loaded_shard:
            for request in group:
                positions = index.get_indexer(_flatten_column(request, "key"))
                row_ids, positions = (
                    _flatten_column(request, "row")[positions >= 0],
                    positions[positions >= 0],
                )
                if len(row_ids):
                    sums = _sum_by_row(row_ids, [values[positions] for values in terms])
                    response = {
                        name: pa.ListArray.from_arrays([0, len(values)], values)
                        for name, values in sums.items()
                    }
                    yield pa.record_batch({"batch": request["batch"], **response})


def _sum_shard_responses(answers: pa.Table) -> pa.Table:
    return pa.table(
        _sum_by_row(
            _flatten_column(answers, "row"),
            (_flatten_column(answers, name) for name in _TERMS),
        )
    )


def _look_up_uncommon_terms(partial_scores: DataFrame, terms: DataFrame) -> DataFrame:
    """Look up the ``uncommon`` n-grams in ``terms`` and sum the matches by ``row``. Unmatched rows are omitted."""
    n_shards = max(
        terms.sparkSession.sparkContext.defaultParallelism,
        terms.count() // _SHARD_SIZE + 1,
    )
    shards = terms.select("key", *_TERMS).mapInArrow(
        partial(_shard_terms, n_shards=n_shards),
        f"shard int, key array<bigint>, {_TERM_LISTS_SCHEMA}",
    )
    requests = partial_scores.select("row", "uncommon").mapInArrow(
        partial(_build_shard_requests, n_shards=n_shards),
        "shard int, key array<bigint>, row array<bigint>, batch bigint",
    )
    partitioned = shards.unionByName(
        requests, allowMissingColumns=True
    ).repartitionById(n_shards, "shard")
    ordered = partitioned.sortWithinPartitions("shard", asc_nulls_first("batch"))
    responses = ordered.mapInArrow(
        _serve_shard_requests, f"batch bigint, row array<bigint>, {_TERM_LISTS_SCHEMA}"
    )
    return responses.groupBy("batch").applyInArrow(
        _sum_shard_responses, f"row bigint, {_TERM_SUMS_SCHEMA}"
    )


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``mean_depth`` for each document.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under the unigram model.
    ``n_known`` counts in-vocabulary tokens, and ``mean_depth`` is the mean length of the contexts used.
    Null or empty text is scored as a single ``END_TOKEN``, and duplicate rows get identical scores.
    """
    flags = {name: col(name).cast("tinyint") for name in ("known", "depth")}
    common = tree.common.select("key", *_TERMS).withColumns(flags).toArrow()
    common = {name: common[name].to_numpy() for name in common.column_names}
    broadcast = ManagedBroadcast(docs.sparkSession, (_Sieve.of(tree.terms), common))
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    common_scores = texts.mapInArrow(
        partial(_score_common_sequences, shared=broadcast, depth=tree.depth),
        _PARTS_SCHEMA,
    )
    # Row IDs are read back from the checkpoint, so a later retry cannot change them.
    partial_scores = checkpoint_as_parquet(
        common_scores.withColumn("row", monotonically_increasing_id())
    )

    # The most frequent training n-grams are broadcast, so they cannot cause shard skew here.
    uncommon_scores = _look_up_uncommon_terms(
        partial_scores, tree.terms
    ).withColumnsRenamed({name: f"more_{name}" for name in _TERMS})
    known, log_counts, correction, depths = (
        col(name) + coalesce(f"more_{name}", lit(0.0)) for name in _TERMS
    )
    base_score = log_counts - col("n_tokens") * log10(
        tree.n_tokens + tree.n_distinct + 1
    )
    joined = partial_scores.drop("uncommon").join(uncommon_scores, "row", "left")
    return joined.select(
        "doc_id",
        "n_tokens",
        known.cast("bigint").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + correction).alias("score"),
        (depths / col("n_tokens")).alias("mean_depth"),
    )
