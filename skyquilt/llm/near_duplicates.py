"""Near-duplicate detection using MinHash LSH banding, signature verification and connected components.

Documents with identical shingle sets are deduplicated first. The rest are candidates if they share an LSH bucket,
but a bucket is never expanded into all of its pairs:

1. Each member is compared only with the bucket's leader (minimum doc_id). This links most near duplicates.
2. In buckets that still span several components, members outside the largest component are compared with all other
   members, in tiles of bounded size. No candidate is skipped, regardless of bucket size.

Each comparison checks the signatures first, then verifies the match on the full shingle sets. For verification, each
set is assigned to one *block* of bounded size, co-located with sets from the same bucket (the build side,
``residents``). A probe document (``visitors``) is shuffled once to each block in which it has candidates.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    flatten,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from skyquilt.llm.components import connected_components
from skyquilt.llm.corpus import join_decisions, text_hash
from skyquilt.llm.minhash import MinHash
from skyquilt.llm.texts import as_bytes, iter_chunks
from skyquilt.operators.joins import join_wide, lookup_join, apply_bloom_filter
from skyquilt.workspace import (
    compact_partitions,
    checkpoint_rows,
    checkpoint_as_parquet,
    checkpoint_with_aggregates,
)

# Target number of shingles per block. A fixed per-document overhead also bounds the number of documents per block.
_BLOCK_SHINGLES = 100_000
_DOCUMENT_WEIGHT = 250
# Target number of documents on each side of a comparison tile.
_TILE_SIDE = 500
_RELAYS = 1024
# Small enough for a chunk's shingles to stay in the CPU cache while all hash functions are applied.
_SKETCH_CHUNK_BYTES = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id), ``kept`` and ``text_hash`` per row.

    Rows whose text is null or has no words are never matched, nor are rows with a null id, which get a null
    component; both are kept. Duplicate rows each get the same result. Texts are never truncated.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_hash(), "text")
    sketches = checkpoint_as_parquet(
        texts.mapInArrow(partial(_compute_sketches, minhash=minhash), _SKETCH_SCHEMA)
    )
    representatives = checkpoint_as_parquet(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_copies"),
            *[
                first(column).alias(column)
                for column in ("n_shingles", "buckets", "signature")
            ],
        )
    )
    groups = (
        representatives.join(
            _find_components(representatives, texts, minhash), "doc_id", "left"
        )
        .filter("n_copies > 1 OR component < doc_id")
        .select("digest", coalesce("component", "doc_id").alias("component"))
    )
    component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return lookup_join(
        sketches.drop("buckets", "signature"), groups, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the lowest-id document of each group, with all its columns. Rows are also deduplicated on id and text."""
    decisions = (
        find_near_duplicate_groups(docs, minhash)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicates, (n_repeated,) = checkpoint_with_aggregates(
        decisions.filter("NOT kept OR count > 1"), count_if("kept")
    )
    unique_docs = join_decisions(
        docs, duplicates.select("doc_id", "text_hash"), "left_anti"
    )
    if not n_repeated:
        return unique_docs
    repeated_docs = join_decisions(
        docs, duplicates.filter("kept").select("doc_id", "text_hash"), "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"]))


_SKETCH_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, buckets array<bigint>, signature binary"


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, size=_SKETCH_CHUNK_BYTES):
        shingle_sets = minhash.shingle_sets(as_bytes(chunk["text"]))
        buckets, signatures = minhash.sketch(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": list(buckets),
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def _shingle_sets(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = [
            shingles.tobytes()
            for shingles in minhash.shingle_sets(as_bytes(chunk["text"]))
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "block": chunk["block"],
                "shingles": shingle_sets,
            }
        )


def _find_components(
    representatives: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for each representative document that has a near duplicate."""
    memberships, row_count = _checkpoint_and_compact(_shared_buckets(representatives))
    members = checkpoint_rows(
        compact_partitions(
            _assign_blocks(memberships).join(
                representatives.select("doc_id", "signature"), "doc_id"
            ),
            row_count,
        )
    )
    member_texts = join_wide(
        texts.drop("text_hash"), members.drop("signature"), "doc_id"
    )
    shingle_sets = checkpoint_as_parquet(
        member_texts.mapInArrow(
            partial(_shingle_sets, minhash=minhash),
            "doc_id bigint, block bigint, shingles binary",
        )
    )

    non_leaders = memberships.filter("doc_id != leader")
    singletons = shingle_sets.withColumn("component", col("doc_id"))
    edges = _find_links(_leader_tiles(non_leaders, members), singletons, minhash)
    components = connected_components(edges).toDF("doc_id", "component")

    labelled = join_wide(shingle_sets, components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )
    tiles = _unmerged_tiles(
        non_leaders.filter("size > 2"), members, components, row_count
    )
    new_edges, n_new_edges = _checkpoint_and_compact(
        _find_links(tiles, labelled, minhash)
    )
    return (
        connected_components(components.union(new_edges)).toDF("doc_id", "component")
        if n_new_edges
        else components
    )


def _checkpoint_and_compact(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, (row_count,) = checkpoint_with_aggregates(df, count("*"))
    return compact_partitions(checkpointed, row_count), row_count


def _shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return one row per member of each multi-document bucket, with its ``size``, ``weight`` and minimum id."""
    memberships = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_stats = memberships.groupBy("bucket").agg(
        count("*").alias("size"),
        F.sum(col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        F.min("doc_id").alias("leader"),
    )
    return lookup_join(
        memberships.drop("n_shingles"), bucket_stats.filter("size > 1"), ["bucket"]
    )


def _slice_id(n_slices: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_slices)


def _assign_blocks(memberships: DataFrame) -> DataFrame:
    """Assign each document to a block: a hash partition of its highest-weight bucket."""
    primary_buckets = memberships.groupBy("doc_id").agg(
        F.max(struct("weight", "bucket")).alias("home")
    )
    block = xxhash64(
        "home.bucket", _slice_id(ceil(col("home.weight") / _BLOCK_SHINGLES))
    )
    return primary_buckets.select("doc_id", block.alias("block"))


def _tile_entry(component: Column, is_outside_core: Column) -> Column:
    """Build the struct that represents a document in a tile."""
    return struct(
        "doc_id",
        "block",
        "signature",
        component.alias("component"),
        is_outside_core.alias("is_outsider"),
    )


def _leader_tiles(non_leaders: DataFrame, members: DataFrame) -> DataFrame:
    """Build one tile per leader and block, comparing the leader with the other members of its buckets in that block."""
    entry = _tile_entry(col("doc_id"), lit(False))
    build_docs = (
        non_leaders.select("leader", "doc_id").distinct().join(members, "doc_id")
    )
    tiles, _ = _checkpoint_and_compact(
        build_docs.groupBy("leader", "block").agg(
            collect_list(entry).alias("residents")
        )
    )
    # Join on the tile keys first to avoid skew: only a leader's block ids land in one task, not the member lists.
    leaders = members.select(
        col("doc_id").alias("leader"), array(entry).alias("visitors")
    )
    return tiles.join(
        tiles.select("leader", "block").join(leaders, "leader"), ["leader", "block"]
    )


def _unmerged_tiles(
    non_leaders: DataFrame, members: DataFrame, components: DataFrame, row_count: int
) -> DataFrame:
    """Build tiles comparing a bucket's non-leaders outside its largest (core) component with all its non-leaders."""
    labelled = non_leaders.select("bucket", "doc_id").join(components, "doc_id", "left")
    memberships = checkpoint_rows(
        compact_partitions(
            labelled.withColumn("component", coalesce("component", "doc_id")), row_count
        )
    )
    bucket_stats = (
        memberships.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("core"),
            ceil((F.sum("count") - F.max("count")) / _TILE_SIDE).alias("n_rows"),
            ceil(F.sum("count") / _TILE_SIDE).alias("n_columns"),
        )
    )
    unmerged = lookup_join(
        memberships,
        compact_partitions(bucket_stats.filter("n_rows > 0"), row_count),
        ["bucket"],
    ).join(members, "doc_id")

    def tile_key(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    is_outside_core = col("component") != col("core")
    tile_row = when(is_outside_core, _slice_id(col("n_rows")))
    tile_column = _slice_id(col("n_columns"))
    column_tiles = transform(
        sequence(lit(0), col("n_rows") - 1), lambda row: tile_key(row, tile_column)
    )
    row_tiles = transform(
        sequence(lit(0), col("n_columns") - 1),
        lambda column: tile_key(tile_row, column),
    )
    entry = _tile_entry(col("component"), is_outside_core)
    return (
        unmerged.withColumn(
            "tile",
            explode(
                when(is_outside_core, array_union(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        .groupBy("bucket", "tile")
        .agg(
            collect_list(when(col("tile.row") == tile_row, entry)).alias("visitors"),
            collect_list(when(col("tile.column") == tile_column, entry)).alias(
                "residents"
            ),
        )
    )


_CANDIDATE_SCHEMA = "doc_id bigint, block bigint, partners array<bigint>"


def _find_links(
    tiles: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components that give the same connectivity as all similar pairs in the tiles."""
    candidates = tiles.select("visitors", "residents").mapInArrow(
        partial(_verify, minhash=minhash), _CANDIDATE_SCHEMA
    )
    candidate_ids = array_distinct(flatten(collect_list("partners")))
    probes, _ = _checkpoint_and_compact(
        candidates.groupBy("doc_id", "block").agg(candidate_ids.alias("partners"))
    )
    # Salt the join key so that no single task replicates a high-degree document's shingle set to all of its blocks.
    salted = probes.withColumn("relay", pmod("block", lit(_RELAYS)))
    replicas = apply_bloom_filter(shingle_sets.drop("block"), probes, "doc_id").join(
        salted.select("doc_id", "relay").distinct(), "doc_id"
    )
    probe_rows = salted.join(replicas, ["doc_id", "relay"]).drop("relay")
    block_rows = apply_bloom_filter(shingle_sets, probes, "block").unionByName(
        probe_rows, allowMissingColumns=True
    )
    build_rows_first = block_rows.repartition("block").sortWithinPartitions(
        "block", col("partners").isNotNull()
    )
    return build_rows_first.mapInArrow(
        partial(_verify_candidates, minhash=minhash), "a bigint, b bigint"
    )


def _verify(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    min_agreement = minhash.least_agreement()
    tiles = (
        tile for batch in batches for tile in zip(batch["visitors"], batch["residents"])
    )
    probes = (
        probe
        for rows, columns in tiles
        for probe in _find_candidates(rows.as_py(), columns.values, min_agreement)
    )
    for chunk in batched(probes, 1000):
        yield pa.record_batch(
            [list(values) for values in zip(*chunk)],
            names=["doc_id", "block", "partners"],
        )


def _find_candidates(
    probe_docs: list[dict], build_docs: pa.StructArray, min_agreement: int
) -> Iterator[tuple]:
    """For each probe document and block, yield the build-side ids in other components with a similar signature."""
    ids, blocks, signatures, components, is_outside_core = (
        field.to_numpy(zero_copy_only=False) for field in build_docs.flatten()
    )
    signatures = np.frombuffer(b"".join(signatures), np.uint8)
    for probe in probe_docs:
        signature = np.frombuffer(probe["signature"], np.uint8)
        is_similar = (signatures.reshape(-1, len(signature)) == signature).sum(
            axis=1, dtype=np.uint16
        ) >= min_agreement
        is_reverse_pair = is_outside_core & (ids < probe["doc_id"])
        match_indices = np.flatnonzero(
            is_similar & (components != probe["component"]) & ~is_reverse_pair
        )
        for block in set(blocks[match_indices].tolist()):
            yield probe["doc_id"], block, ids[
                match_indices[blocks[match_indices] == block]
            ]


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for chunk in iter_chunks(batches, "shingles", _SKETCH_CHUNK_BYTES)
        for row in chunk.to_pylist()
    )
    edges = (
        edge
        for _, block in groupby(rows, itemgetter("block"))
        for edge in _find_block_links(block, minhash)
    )
    for edge_batch in batched(edges, 10_000):
        yield pa.record_batch(
            [list(endpoints) for endpoints in zip(*edge_batch)], names=["a", "b"]
        )


def _find_block_links(
    rows: Iterable[dict], minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Buffer a block's shingle sets and stream probe rows against them, skipping already connected candidates."""
    shingle_sets, components, parents = {}, {}, {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component)) is not None:
            parents[component] = parents.get(parent, parent)
            component = parent
        return component

    for row in rows:
        shingles = np.frombuffer(row["shingles"], np.uint64)
        if row["partners"] is None:
            shingle_sets.setdefault(row["doc_id"], {})[row["shingles"]] = shingles
            components[row["doc_id"]] = row["component"]
            continue
        probe_root = find_root(row["component"])
        matched_root = None
        for candidate_id in row["partners"]:
            root, candidate_sets = (
                find_root(components[candidate_id]),
                shingle_sets[candidate_id].values(),
            )
            if root not in (probe_root, matched_root) and any(
                minhash.similar(shingles, other) for other in candidate_sets
            ):
                yield row["component"], components[candidate_id]
                if matched_root is None:
                    matched_root = root
                else:
                    parents[root] = matched_root
