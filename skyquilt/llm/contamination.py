"""Detect benchmark contamination by approximate string matching with a q-gram filter (Rasmussen et al., 2006).

By the q-gram lemma, a passage of w characters and a text within k edits of it share at least w + 1 - q(k + 1)
q-grams, and these lie on k + 1 adjacent diagonals. Shared q-grams are counted in overlapping bands of diagonals,
using a sliding window over every offset of an item. Adjacent windows that meet the threshold are merged, and their
common core is aligned once. Individual windows are aligned only if the core is within k edits. Neither filter
produces false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyquilt.llm.corpus import join_decisions, text_hash
from skyquilt.llm.texts import Alphabet, as_strings, concat_ranges, iter_chunks
from skyquilt.workspace import checkpoint_as_parquet

_INTEGER_COLUMNS = ("doc_id", "text_hash", "item_id", "start", "end", "edits")
_MATCH_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "coverage": pa.float64()}
)
# Approximate batch sizes for q-gram hits and alignments within a task.
_HITS_AT_ONCE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 1 << 13
# For large benchmarks: the number of blocks per task, and the size of the document bundles they are joined with.
_BLOCKS_PER_TASK = 32
_BUNDLE_BYTES = 8 << 20


@dataclass(frozen=True)
class MatchTolerance:
    """Approximate matching settings. Case is ignored, and runs of non-alphanumeric characters become one space.

    A passage is any window of ``passage`` characters in an item; a shorter item is a single passage. A ``stride``
    above 1 keeps only the windows at its multiples, plus the last. A passage matches if a substring of a text is
    within its edit budget: ``error_rate`` times its length, capped so that a match must share at least one q-gram.
    Items shorter than ``q`` therefore never match.
    """

    passage: int = 80
    stride: int = 1
    error_rate: float = 0.1
    q: int = 8

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(length * self.error_rate + 1e-9).astype(int), length // self.q - 1
        )


class _QGramIndex:
    """Index of the q-grams and passages of benchmark items, concatenated into one array of character codes."""

    def __init__(self, items: Sequence[tuple[int, str]], tolerance: MatchTolerance):
        self.alphabet = Alphabet("LMN")
        self._q = tolerance.q
        encoded = [
            (item_id, self.alphabet.encode(f" {text} ")[1:-1])
            for item_id, text in items
        ]
        encoded = [
            (item_id, codes) for item_id, codes in encoded if len(codes) >= self._q
        ]
        self.item_ids = [item_id for item_id, _ in encoded]
        self._codes = np.concatenate(
            [*(codes for _, codes in encoded), np.zeros(tolerance.passage, np.uint32)]
        )
        lengths = np.array([len(codes) for _, codes in encoded], int)
        starts = np.cumsum(lengths) - lengths
        widths = np.minimum(lengths, tolerance.passage)

        self.n_passages = -((widths - lengths) // tolerance.stride) + 1
        self.item_of = np.repeat(np.arange(len(encoded)), self.n_passages)
        offsets = np.minimum(
            concat_ranges(0, self.n_passages) * tolerance.stride,
            (lengths - widths)[self.item_of],
        )
        self._starts, self._widths = (
            starts[self.item_of] + offsets,
            widths[self.item_of],
        )
        self._gram_ends = self._starts + self._widths - self._q + 1
        self._budgets = tolerance.budget(self._widths)
        # This many consecutive passages have at least half of their characters in common.
        self._region_size = tolerance.passage // (2 * tolerance.stride) + 1
        # A band is two adjacent strips of diagonals, so any k + 1 consecutive diagonals fit in one band.
        self.strip = max(int(tolerance.budget(tolerance.passage)), 1)
        self._reach = tolerance.passage + self.strip
        self._item_at = np.repeat(np.arange(len(encoded)), lengths)
        self._item_bounds = widths + 1 - self._q * (tolerance.budget(widths) + 1)

        # Hash collisions are safe: they only add candidate bands to align.
        self._slot_bits = min(len(self._codes).bit_length() + 4, 24)
        positions = concat_ranges(starts, lengths - self._q + 1)
        slots = self._slots(self._codes)[positions]
        self._places = positions[np.argsort(slots, kind="stable")]
        self._slot_starts = np.zeros((1 << self._slot_bits) + 1, np.int32)
        np.add.at(self._slot_starts, slots + 1, 1)
        self._occupied = self._slot_starts[1:] > 0
        np.cumsum(self._slot_starts, out=self._slot_starts)

    def search(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the matching spans of ``codes`` as arrays whose rows are passage, start, end and edit distance."""
        for hits in self._hits(codes):
            regions = self._regions(hits)
            for offset in range(0, regions.shape[1], _ALIGNMENT_BATCH_SIZE):
                yield from self._verify(
                    codes, *regions[:, offset : offset + _ALIGNMENT_BATCH_SIZE]
                )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= 0x9E3779B1
        return hashes >> (32 - self._slot_bits)

    def _hits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield q-gram hits for overlapping chunks of a text, as integers that sort by strip, then item position."""
        size, slots = len(self._codes), self._slots(codes)
        positions = np.flatnonzero(self._occupied.take(slots))
        slot_starts = self._slot_starts[slots[positions]]
        counts = self._slot_starts[slots[positions] + 1] - slot_starts
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(counts) // _HITS_AT_ONCE, prepend=-1)
        ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(positions)]):
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + self._reach)
            )
            item_positions = self._places[
                concat_ranges(slot_starts[chunk], counts[chunk])
            ]
            diagonals = (
                np.repeat(positions[chunk] + size, counts[chunk]) - item_positions
            )
            yield np.sort(diagonals // self.strip * size + item_positions)

    def _regions(self, hits: np.ndarray) -> np.ndarray:
        """Find passage ranges that meet the q-gram threshold in a band: first passage, count, band's first strip."""
        size = len(self._codes)
        hits = np.sort(np.concatenate([hits - size, hits]), kind="stable")
        bands = hits // size
        positions = hits - bands * size
        items = self._item_at[positions]

        # A passage meets the threshold if it contains that many consecutive hits from the band.
        lasts = np.arange(len(hits)) + self._item_bounds[items] - 1
        firsts = np.flatnonzero(
            (lasts < len(hits)) & (hits.take(lasts, mode="clip") - hits < self._reach)
        )
        firsts = firsts[bands[firsts] == bands[lasts[firsts]]]
        lows = np.searchsorted(self._gram_ends, positions[lasts[firsts]], "right")
        highs = np.searchsorted(self._starts, positions[firsts], "right")
        lows, highs, bands, items = (
            values[lows < highs]
            for values in (lows, highs, bands[firsts], items[firsts])
        )

        is_range_start = np.ones(len(lows), bool)
        is_range_start[1:] = (
            (bands[1:] != bands[:-1])
            | (items[1:] != items[:-1])
            | (lows[1:] > highs[:-1])
        )
        lows, highs, bands = (
            lows[is_range_start],
            highs[np.roll(is_range_start, -1)],
            bands[is_range_start],
        )
        n_splits = -((lows - highs) // self._region_size)
        lows = (
            np.repeat(lows, n_splits) + concat_ranges(0, n_splits) * self._region_size
        )
        return np.stack(
            [
                lows,
                np.minimum(highs.repeat(n_splits) - lows, self._region_size),
                bands.repeat(n_splits),
            ]
        )

    def _verify(
        self,
        codes: np.ndarray,
        firsts: np.ndarray,
        counts: np.ndarray,
        bands: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield matches in candidate regions, pruning with the common core's edit distance as a lower bound."""
        core_starts = self._starts[firsts + counts - 1]
        *_, edits = self._align(
            codes,
            core_starts,
            self._starts[firsts] + self._widths[firsts] - core_starts,
            bands,
        )
        counts = counts * (edits <= self._budgets[firsts])
        candidates = np.stack([concat_ranges(firsts, counts), np.repeat(bands, counts)])
        for offset in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
            passages, bands = candidates[:, offset : offset + _ALIGNMENT_BATCH_SIZE]
            aligned = np.vstack(
                [
                    passages,
                    self._align(
                        codes, self._starts[passages], self._widths[passages], bands
                    ),
                ]
            )
            yield aligned[:, aligned[3] <= self._budgets[passages]]

    def _align(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        bands: np.ndarray,
    ) -> np.ndarray:
        """Return the start, end and edit distance of each item segment's best match within its band.

        Bands are padded by one strip on each side. Exact matches skip the edit distance computation.
        """
        origins = starts + (bands - 1) * self.strip - len(self._codes)
        first_codes = codes.take(
            origins[:, None] + np.arange(4 * self.strip), mode="clip"
        )
        segments, shifts = np.nonzero(first_codes == self._codes[starts, None])
        for i in range(1, lengths.max()):
            is_match = (
                codes.take(origins[segments] + shifts + i, mode="clip")
                == self._codes[starts[segments] + i]
            )
            is_match |= i >= lengths[segments]
            segments = segments[is_match]
            shifts = shifts[is_match]
        segments, first_indices = np.unique(segments, return_index=True)

        aligned = np.zeros((3, len(starts)), int)
        inexact = np.ones(len(starts), bool)
        aligned[0, segments], inexact[segments] = (
            origins[segments] + shifts[first_indices],
            False,
        )
        aligned[1] = aligned[0] + lengths
        if inexact.any():
            aligned[:, inexact] = self._distances(
                codes, starts[inexact], lengths[inexact], origins[inexact]
            )
        return aligned

    def _distances(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        origins: np.ndarray,
    ) -> np.ndarray:
        """Compute edit distances within the padded bands that start at ``origins``, vectorized over segments.

        Each dynamic programming cell stores its edit count times the band width, plus its starting diagonal.
        """
        width = 4 * self.strip
        windows = codes.take(
            np.arange(lengths.max() + width)[:, None] + origins, mode="clip"
        )
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        cells = np.repeat(diagonals, len(starts), axis=1)
        final_cells = np.empty_like(cells)
        edit_cost = np.int32(width)
        for row in range(lengths.max()):
            next_cells = (
                cells
                + (windows[row : row + width] != self._codes[starts + row]) * edit_cost
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - diagonals * edit_cost)
                + diagonals * edit_cost
            )
            np.copyto(final_cells, cells, where=lengths == row + 1)
        edits, start_diagonals = np.divmod(final_cells.min(axis=0), width)
        return np.stack(
            [
                origins + start_diagonals,
                origins + lengths + final_cells.argmin(axis=0),
                edits,
            ]
        )


def _find_matches(
    batches: Iterable[pa.RecordBatch], index: _QGramIndex
) -> Iterator[pa.RecordBatch]:
    # The separator is longer than the edit budget, so no match can span two texts.
    sep = np.zeros(index.strip + 1, np.uint32)
    for chunk in iter_chunks(batches):
        texts = list(as_strings(chunk["text"]))
        encoded = [index.alphabet.encode(text) for text in texts]
        offsets = np.cumsum([len(sep), *(len(codes) + len(sep) for codes in encoded)])
        by_pair = defaultdict(dict)
        for spans in index.search(
            np.concatenate([sep, *(part for codes in encoded for part in (codes, sep))])
        ):
            rows = np.searchsorted(offsets, (spans[1] + spans[2]) // 2, "right") - 1
            spans[1:3] -= offsets[rows]
            for row, (passage, start, end, edits) in zip(
                rows.tolist(), spans.T.tolist()
            ):
                best = by_pair[row, index.item_of[passage]]
                best[passage] = min(
                    (edits, start, end), best.get(passage, (edits, start, end))
                )
        keys = chunk.drop_columns("text").to_pylist()
        matches = [
            keys[row] | _summarize_match(index, texts[row], item, best)
            for (row, item), best in by_pair.items()
        ]
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)


def _summarize_match(
    index: _QGramIndex, text: str, item: int, best: dict[int, tuple[int, int, int]]
) -> dict:
    edits, starts, ends = zip(*best.values())
    first, last = index.alphabet.origins(text).take(
        [min(starts), max(ends) - 1], mode="clip"
    )
    coverage = len(best) / index.n_passages[item]
    return {
        "item_id": index.item_ids[item],
        "start": first,
        "end": last + 1,
        "edits": min(edits),
        "coverage": coverage,
    }


def _match_broadcast_items(
    batches: Iterable[pa.RecordBatch], items: Broadcast, tolerance: MatchTolerance
) -> Iterator[pa.RecordBatch]:
    return _find_matches(batches, _QGramIndex(items.value, tolerance))


def _bundle_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, size=_BUNDLE_BYTES):
        yield pa.record_batch(
            {
                "texts": pa.ListArray.from_arrays(
                    [0, len(chunk)], chunk.to_struct_array()
                )
            }
        )


def _match_block_pairs(
    batches: Iterable[pa.RecordBatch], tolerance: MatchTolerance
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, items in zip(batch["texts"], batch["items"]):
            index = _QGramIndex(
                [(item["item_id"], item["text"]) for item in items.as_py()], tolerance
            )
            yield from _find_matches(
                [pa.RecordBatch.from_struct_array(texts.values)], index
            )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    block_chars: int = 500_000,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair where the document contains a passage of the item.

    ``start`` and ``end`` are code point offsets spanning each matched passage's best match (the earliest on ties).
    ``edits`` is the minimum edit distance of any passage, and ``coverage`` is the fraction of the item's passages
    matched. Null and empty texts on either side never match, duplicate rows count once, and texts are not truncated.

    A benchmark of up to ``block_chars`` characters is broadcast. A larger one stays distributed, in blocks of about
    that size, and is cross-joined with bundles of documents. Neither strategy shuffles the documents.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_hash(), "text")
    schema = from_arrow_schema(_MATCH_SCHEMA)
    items = checkpoint_as_parquet(
        benchmark.select(col("item_id").cast("bigint"), "text").where("text != ''")
    )
    n_blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    if n_blocks <= 1:
        items_bc = docs.sparkSession.sparkContext.broadcast(
            [tuple(item) for item in items.collect()]
        )
        matches = checkpoint_as_parquet(
            texts.mapInArrow(
                partial(_match_broadcast_items, items=items_bc, tolerance=tolerance),
                schema,
            )
        )
        items_bc.destroy()
        return matches.distinct()

    bucketed = items.groupBy(pmod(xxhash64("item_id", "text"), lit(n_blocks)))
    item = struct("item_id", make_valid_utf8("text").alias("text"))
    blocks = bucketed.agg(collect_list(item).alias("items")).repartition(
        -(-n_blocks // _BLOCKS_PER_TASK)
    )
    bundles = texts.mapInArrow(
        _bundle_texts, f"texts array<{texts.schema.simpleString()}>"
    )
    pairs = bundles.crossJoin(blocks.select("items").hint("shuffle_replicate_nl"))
    return checkpoint_as_parquet(
        pairs.mapInArrow(partial(_match_block_pairs, tolerance=tolerance), schema)
    ).distinct()


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop documents that contain a passage of any benchmark item, preserving all columns."""
    contaminated_keys = (
        find_benchmark_matches(docs, benchmark, tolerance)
        .select("doc_id", "text_hash")
        .distinct()
    )
    return join_decisions(docs, contaminated_keys, "left_anti")
