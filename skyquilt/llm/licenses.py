"""Detection of license texts and notices in documents using patience alignment against templates.

Anchors are words that occur exactly once in both a text window and a template. The longest sequence of anchors with
the same order on both sides is aligned first. The gaps between them are then aligned recursively, using words that
are unique within each gap. Coverage is the fraction of a template's words that are aligned.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyquilt.llm.license_texts import TEMPLATES, LicenseTemplate
from skyquilt.llm.texts import as_strings

# A version number and its "v" prefix, as in "GPLv2", are tokenised as separate words.
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_](?:(?![vV]\d)[^\W\d_])*+")
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "https": "http",
}
# A match may contain up to as many unaligned words, such as names and years, as aligned ones.
_MAX_SPAN_RATIO = 2

Pair = tuple[int, int]


class LicenseMatch(NamedTuple):
    license: str
    coverage: float
    start: int
    end: int


def _normalise(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _CANONICAL_SPELLINGS.get(word, word)


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def patience_alignment(
    text: Sequence[str], template: Sequence[str], seed: Pair | None = None
) -> list[Pair]:
    """Return the sorted (text, template) position pairs of aligned words. ``seed``, if given, is the first anchor."""
    start_sentinel = (-1, -1)
    end_sentinel = (len(text), len(template))
    aligned = [seed] if seed else []
    gaps = list(zip([start_sentinel, *aligned], [*aligned, end_sentinel]))
    while gaps:
        low, high = gaps.pop()
        # Matching words adjacent to an anchor are aligned even if they are not unique.
        while low != start_sentinel and low[0] + 1 < high[0] and low[1] + 1 < high[1]:
            if text[low[0] + 1] != template[low[1] + 1]:
                break
            aligned.append(low := (low[0] + 1, low[1] + 1))
        while high != end_sentinel and low[0] + 1 < high[0] and low[1] + 1 < high[1]:
            if text[high[0] - 1] != template[high[1] - 1]:
                break
            aligned.append(high := (high[0] - 1, high[1] - 1))

        text_index, template_index = _unique_word_positions(
            text, low[0] + 1, high[0]
        ), _unique_word_positions(template, low[1] + 1, high[1])
        candidates = [
            (pos, template_index[word])
            for word, pos in text_index.items()
            if word in template_index
        ]
        if anchors := longest_increasing_subsequence(candidates):
            aligned += anchors
            gaps += zip([low, *anchors], [*anchors, high])
    return sorted(aligned)


class _NormalisedTemplate:
    """A license template tokenised into normalised words."""

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words = [_normalise(word) for word in _WORD.findall(template.text)]
        self.key_words = [
            _normalise(word) for word in _WORD.findall(template.key_words)
        ]
        if not self.key_words or not set(self.key_words) <= set(self.words):
            raise ValueError(
                f"A template of {template.license} needs key words, and they must be words of its text."
            )
        self._key_place = self.words.index(self.key_words[0])

    def align_near(self, words: Sequence[str], keyword_pos: int) -> list[int]:
        """Return the positions in ``words`` that align with the template around its first keyword.

        The result is empty if any keyword is unaligned or the alignment is too sparse.
        """
        start = max(keyword_pos - _MAX_SPAN_RATIO * self._key_place, 0)
        window = words[
            start : keyword_pos + _MAX_SPAN_RATIO * (len(self.words) - self._key_place)
        ]
        pairs = patience_alignment(window, self.words)
        if len(pairs) < len(self.words):
            # A notice repeated within the window has no unique words, so retry with the keyword as an anchor.
            pairs = max(
                pairs,
                patience_alignment(
                    window, self.words, (keyword_pos - start, self._key_place)
                ),
                key=len,
            )
        has_keywords = set(self.key_words) <= {self.words[pos] for _, pos in pairs}
        is_dense = has_keywords and pairs[-1][0] - pairs[0][0] < _MAX_SPAN_RATIO * len(
            pairs
        )
        return [start + pos for pos, _ in pairs] if is_dense else []


def _find_matches(
    text: str,
    templates_by_keyword: dict[str, list[_NormalisedTemplate]],
    min_coverage: float,
) -> list[LicenseMatch]:
    tokens = list(_WORD.finditer(text))
    words = [_normalise(token[0]) for token in tokens]
    candidates = []
    for pos, word in enumerate(words):
        for template in templates_by_keyword.get(word, ()):
            positions = template.align_near(words, pos)
            if (
                positions
                and (coverage := len(positions) / len(template.words)) >= min_coverage
            ):
                n_unaligned = (
                    len(template.words)
                    + positions[-1]
                    - positions[0]
                    + 1
                    - 2 * len(positions)
                )
                match = LicenseMatch(
                    template.license,
                    coverage,
                    tokens[positions[0]].start(),
                    tokens[positions[-1]].end(),
                )
                candidates.append((n_unaligned - 2 * len(positions), match))

    covered, selected = bytearray(len(text)), []
    for _, match in sorted(candidates):
        if 2 * covered.count(1, match.start, match.end) < match.end - match.start:
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return sorted(selected, key=lambda match: (match.start, match.license))


def detect_licenses(
    text: Column,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
) -> Column:
    """Return all matches in text order, as structs of ``license``, ``coverage``, ``start`` and exclusive ``end``.

    Case, punctuation and line breaks are ignored. When several templates match mostly the same span, the one with
    the most aligned and fewest unaligned words is kept, with ties broken by license name. A repeated notice is
    reported once per occurrence. Null or empty text returns an empty array.
    """
    by_first_keyword = defaultdict(list)
    for template in map(_NormalisedTemplate, templates):
        by_first_keyword[template.key_words[0]].append(template)
    spellings = defaultdict(list)
    for spelling, word in _CANONICAL_SPELLINGS.items():
        spellings[word].append(spelling)

    def scan(content: str) -> list[LicenseMatch]:
        lowered = content.lower()

        def contains(word: str) -> bool:
            return word in lowered or (
                word in spellings
                and any(variant in lowered for variant in spellings[word])
            )

        present_keys = [key for key in by_first_keyword if contains(key)]
        candidates = {
            key: [
                tmpl
                for tmpl in by_first_keyword[key]
                if all(map(contains, tmpl.key_words))
            ]
            for key in present_keys
        }
        return (
            _find_matches(content, candidates, min_coverage)
            if any(candidates.values())
            else []
        )

    @arrow_udf(
        "array<struct<license string, coverage double, start bigint, end bigint>>"
    )
    def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
        for texts in batches:
            yield pa.array(
                [scan(content) for content in as_strings(texts)],
                pa.list_(pa.struct(fields)),
            )

    return find_licenses(text)
