"""Main text extraction from web pages, by diffing each page against the pages with the nearest URLs on its host.

Pages on the same site share a template. Lines are aligned by longest common subsequence, and those a page shares
with its neighbours are removed. Only line hashes are shuffled for the comparison. Pages are ranked by host and path
in equal-sized ranges and compared in bounded blocks, so a large host is spread across many tasks.
Identical pages on a host are compared once. The search window grows until a page's neighbours are found or its host
is exhausted.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    every,
    exists,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyquilt.llm.html_lines import FURNITURE, PROSE, UNMARKED, extract_text_lines
from skyquilt.llm.texts import as_strings, iter_chunks
from skyquilt.operators.joins import join_wide
from skyquilt.operators.ordering import with_running_totals
from skyquilt.workspace import checkpoint_as_parquet

_HOST_AND_PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)([^#]*)"
_BLOCK_PAGES = 256
# Initial neighbour search radius in pages, and the factor by which it grows on each pass.
_WINDOW_GROWTH_FACTOR = 16
# Use two neighbours so that a line shared with just one by chance is not mistaken for the template.
_N_NEIGHBOURS = 2
_ALIGNMENT_SCHEMA = pa.schema(
    {
        "outline": pa.int64(),
        "distance": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int32()),
    }
)


def _lcs_lengths(rows: list[int], columns: list[int]) -> np.ndarray:
    """Return the longest common subsequence length between ``rows`` and each prefix of ``columns``."""
    lengths = np.zeros(len(columns) + 1, np.int32)
    column_values = np.array(columns)
    for row in rows:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (column_values == row)),
            out=lengths[1:],
        )
    return lengths


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the positions in ``left`` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    common = set(left).intersection(right)
    positions = [pos for pos, line in enumerate(left) if line in common]
    left, right = [left[pos] for pos in positions], [
        line for line in right if line in common
    ]
    if len(left) <= 1 or left == right:
        return positions
    mid = len(left) // 2
    split = int(
        (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        ).argmax()
    )
    head = longest_common_subsequence(left[:mid], right[:split])
    tail = longest_common_subsequence(left[mid:], right[split:])
    return [positions[pos] for pos in head] + [positions[mid + pos] for pos in tail]


def _align_with_neighbours(
    page: dict, candidates: list[dict], radius: int
) -> Iterator[dict]:
    """Yield the positions of the lines shared with each neighbour, nearest first, or None at the ``radius`` boundary.

    Other fetches of the same path are skipped, as are duplicates, which would remove all of the page's content.
    """

    def distance(other: dict) -> tuple[int, int, int]:
        return (
            -len(commonprefix([page["path"], other["path"]])),
            abs(other["rank"] - page["rank"]),
            other["rank"],
        )

    content_positions = {
        pos for pos, mark in enumerate(page["marks"]) if mark != FURNITURE
    }
    neighbours = (
        other
        for other in candidates
        if other["host"] == page["host"] and other["path"] != page["path"]
    )
    for other in sorted(neighbours, key=distance):
        if abs(other["rank"] - page["rank"]) == radius:
            yield {
                "outline": page["outline"],
                "distance": distance(other),
                "shared": None,
            }
        elif not content_positions <= set(
            shared := longest_common_subsequence(page["hashes"], other["hashes"])
        ):
            yield {
                "outline": page["outline"],
                "distance": distance(other),
                "shared": shared,
            }


def _align_block(table: pa.Table, radius: int) -> pa.Table:
    pages = table.sort_by("rank").to_pylist()
    alignments = []
    candidates = [page for page in pages if not page["seeks"]]
    ranks = [page["rank"] for page in candidates]
    for page in (page for page in pages if page["seeks"]):
        start, end = (
            bisect_left(ranks, page["rank"] + offset)
            for offset in (-radius, radius + 1)
        )
        alignments += islice(
            _align_with_neighbours(page, candidates[start:end], radius), _N_NEIGHBOURS
        )
    return pa.Table.from_pylist(alignments, _ALIGNMENT_SCHEMA)


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        pages = [extract_text_lines(html) for html in as_strings(chunk["html"])]
        lines = pa.array(
            [[line for line, _ in page] for page in pages], pa.list_(pa.string())
        )
        marks = pa.array(
            [[mark for _, mark in page] for page in pages], pa.list_(pa.int8())
        )
        yield pa.record_batch(
            {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "lines": lines,
                "marks": marks,
            }
        )


def _host() -> Column:
    return lower(regexp_extract("url", _HOST_AND_PATH, 1))


def _ranked_outlines(parsed: DataFrame) -> DataFrame:
    """Deduplicate pages by ``outline`` and assign each to a bounded ``tile``. ``rank`` counts neighbour candidates.

    Candidates are the first fetch of each path, deduplicated by non-boilerplate content within each host. All other
    pages are flagged as ``spare``.
    """

    def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.min(struct(*df.columns)).alias("first"))
            .select("first.*")
        )

    content_hashes = F.filter("hashes", lambda _, pos: col("marks")[pos] != FURNITURE)
    pages = parsed.where((_host() != "") & (size("marks") > 0)).select(
        lit(True).alias("spare"),
        _host().alias("host"),
        regexp_extract("url", _HOST_AND_PATH, 2).alias("path"),
        "page_id",
        "outline",
        "row",
        xxhash64(content_hashes).alias("content"),
    )
    candidates = deduplicate(
        deduplicate(pages, "host", "path"), "host", "content"
    ).withColumn("spare", lit(False))
    outlines = checkpoint_as_parquet(
        deduplicate(pages.union(candidates), "outline").drop("content")
    )
    increments = {"rank": (~col("spare")).cast("int"), "number": lit(1)}
    ranked = with_running_totals(
        outlines, increments, order=["host", "path", "spare", "outline"]
    )
    tile = floor(col("number") / _BLOCK_PAGES).alias("tile")
    ranked = ranked.select("row", "host", "path", "spare", "rank", tile)
    return checkpoint_as_parquet(
        join_wide(parsed.select("row", "outline", "hashes", "marks"), ranked, "row")
    )


def _search_neighbours(
    queries: DataFrame, candidates: DataFrame, radius: int
) -> DataFrame:
    """Return, for each ``outline``, the line positions ``shared`` with its nearest neighbours.

    ``settled`` indicates whether ``radius`` was large enough to complete the search.
    """

    def align(table: pa.Table) -> pa.Table:
        return _align_block(table, radius)

    rank = col("rank")
    first_block, own_block, last_block = (
        floor(greatest(rank + offset, lit(0)) / _BLOCK_PAGES)
        for offset in (-radius, 0, radius)
    )
    probes = queries.withColumn("block", explode(sequence(first_block, last_block)))
    bounds = probes.groupBy("tile", "block").agg(
        F.min(rank - radius).alias("low"), F.max(rank + radius).alias("high")
    )
    in_range = (
        candidates.drop("tile")
        .withColumn("block", own_block)
        .join(bounds, "block")
        .where("rank BETWEEN low AND high")
    )
    combined = probes.selectExpr("*", "true AS seeks").union(
        in_range.selectExpr(*probes.columns, "false AS seeks")
    )
    aligned = combined.groupBy("tile", "block").applyInArrow(
        align, from_arrow_schema(_ALIGNMENT_SCHEMA)
    )

    distance_rank = row_number().over(Window.partitionBy("outline").orderBy("distance"))
    nearest = (
        aligned.withColumn("nearness", distance_rank)
        .where(col("nearness") <= _N_NEIGHBOURS)
        .groupBy("outline")
    )
    aggregated = nearest.agg(
        collect_list("shared").alias("each"),
        every(isnotnull("shared")).alias("settled"),
    )
    shared = F.reduce(
        "each", get("each", 0), lambda acc, positions: array_intersect(acc, positions)
    )
    return aggregated.select("outline", shared.alias("shared"), "settled")


def _find_shared_lines(parsed: DataFrame) -> DataFrame:
    """Return ``outline`` and ``shared`` (the shared line positions) for each outline with at least one shared line."""
    ranked = _ranked_outlines(parsed)
    queries = ranked.where(exists("marks", lambda mark: mark != FURNITURE))
    results = []
    while True:
        results.append(
            checkpoint_as_parquet(
                _search_neighbours(
                    queries,
                    ranked.where("NOT spare"),
                    _WINDOW_GROWTH_FACTOR ** (len(results) + 1),
                )
            )
        )
        unresolved = results[-1].where("NOT settled")
        if unresolved.isEmpty():
            return (
                reduce(DataFrame.union, results)
                .where("settled AND size(shared) > 0")
                .drop("settled")
            )
        queries = ranked.join(unresolved, "outline", "left_semi")


def extract_main_text(pages: DataFrame, *, trust_markup: bool = True) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` (one retained block per line), ``n_chars`` and ``n_shared_lines`` per row.

    Diffing misses boilerplate that varies between pages, such as adverts and comments, and mistakes paragraphs
    repeated in neighbouring articles for the template. With ``trust_markup``, blocks marked up as boilerplate are
    therefore dropped even if they are not shared, and prose in a marked-up article is kept even if it is.

    Null or empty HTML produces empty text. A page with no host in its URL, or the only page on its host, has no
    shared lines. Distance ties are broken by path order, and duplicate rows are not neighbours of each other.
    Pages on the same host with identical lines and markup get the same text. Long pages are never truncated.
    """
    source = pages.select(col("page_id").cast("bigint"), "url", "html")
    parsed = source.mapInArrow(
        _parse_pages,
        "page_id bigint, url string, lines array<string>, marks array<tinyint>",
    )
    if not trust_markup:
        parsed = parsed.withColumn("marks", array_repeat(lit(UNMARKED), size("marks")))
    # Row IDs are read back from the checkpoint, so a later task retry cannot change them.
    with_ids = parsed.withColumn("row", monotonically_increasing_id())
    hashed = with_ids.withColumn(
        "hashes", transform("lines", lambda line: xxhash64(line))
    )
    parsed = checkpoint_as_parquet(
        hashed.withColumn("outline", xxhash64(_host(), "hashes", "marks"))
    )

    marks = col("marks")
    shared = coalesce("shared", array())
    content_positions = F.filter(
        transform(marks, lambda _, pos: pos), lambda pos: marks[pos] != FURNITURE
    )
    remaining = array_except(
        content_positions, F.filter(shared, lambda pos: marks[pos] != PROSE)
    )
    text = concat_ws("\n", transform(remaining, lambda pos: col("lines")[pos]))
    joined = join_wide(
        parsed.drop("hashes"), _find_shared_lines(parsed), "outline", "left"
    )
    texts = joined.select(
        "page_id",
        "url",
        text.alias("text"),
        size(shared).cast("bigint").alias("n_shared_lines"),
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_shared_lines",
    )
