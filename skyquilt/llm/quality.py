"""Line-level quality filters built from native column expressions: no shuffle and no Python on the executors.

Each line is checked individually, failing lines are removed, and documents that lose too much text are rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from skyquilt.functions.expressions import bind
from skyquilt.llm.corpus import unique_column_name, replace_text, split_words

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
_NOISE_SYMBOL = r"[#*$%&<>{}~^!?]"
_MENU_SEPARATOR = r"[|›•·]"
# Navigation text (menu items, pagination, breadcrumbs), matched against the whole line.
_MENU_ENTRIES = (
    r"home|menu|search|next|previous|back to top|skip to (?:main )?content|read more|log ?(?:in|out)|sign (?:in|up)"
    r"|contact(?: us)?|about(?: us)?|page \d+ of \d+|.+ [>»] .+ [>»] .+[^.!?]"
)
# Phrases from site-wide boilerplate notices.
_BOILERPLATE_NOTICES = (
    r"all rights reserved|©|privacy policy|cookie (?:policy|settings)|uses? cookies|terms of (?:use|service)"
    r"|enable javascript|javascript is (?:disabled|required)|subscribe to our|follow us on|share this|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds. A line is counted under the first rule that it fails:

    - navigation: it is a menu entry, or has at least two separators and one per ``chars_per_separator`` characters;
    - boilerplate: it duplicates an earlier line, or has at most ``notice_chars`` characters and matches ``notices``;
    - punctuation: it has no sentence terminator, or noise symbols exceed both two and ``max_mark_share`` of its length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5
    chars_per_separator: int = 30
    notice_chars: int = 200
    notices: str = _BOILERPLATE_NOTICES
    max_mark_share: float = 0.1


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    length = F.length(line)
    is_short = length <= rules.notice_chars
    n_separators, n_noise_symbols = (
        regexp_count(line, lit(pattern)) for pattern in (_MENU_SEPARATOR, _NOISE_SYMBOL)
    )
    is_list = n_separators >= greatest(lit(2), length / rules.chars_per_separator)
    is_noisy = n_noise_symbols > greatest(lit(2), length * rules.max_mark_share)
    return (
        when(
            is_list | (is_short & line.rlike(rf"(?i)^\s*(?:{_MENU_ENTRIES})\s*$")),
            "navigation",
        )
        .when(is_short & line.rlike(f"(?i){rules.notices}"), "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values with equal keys must be adjacent when sorted."""

    def is_duplicate(ordered: Column, value: Column, index: Column) -> Column:
        return (key(value) == key(get(ordered, index - 1))) | (
            key(value) == key(get(ordered, index + 1))
        )

    return bind(
        sort_array(values),
        lambda ordered: F.filter(ordered, lambda v, i: is_duplicate(ordered, v, i)),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash and index are packed into a bigint and sorted to find the few candidates to compare as text.
    """

    def pack_hash_and_index(word: Column, index: Column) -> Column:
        return (
            shiftleft(
                F.hash(word, words[index + 1], words[index + 2]).cast("bigint"), 32
            )
            + index
        )

    def unpack_trigram(packed: Column) -> Column:
        index = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        text = concat_ws(" ", words[index], words[index + 1], words[index + 2])
        return struct(text.alias("text"), index.alias("place"))

    packed_trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_hash_and_index
    )
    candidates = _find_duplicates_by_key(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )
    return size(
        array_distinct(
            flatten(transform(duplicates["place"], lambda i: array(i, i + 1, i + 2)))
        )
    )


def _quality_metrics(
    text: Column, words: Column, lines: Column, rules: QualityRules
) -> Column:
    def classify_line(line: Column) -> Column:
        return struct(line.alias("line"), _first_failed_rule(line, rules).alias("rule"))

    return struct(
        size(words).alias("n_words"),
        F.length(concat_ws("", words)).alias("word_chars"),
        regexp_count(text, lit(_SYMBOL)).alias("n_symbols"),
        _count_repeated_trigram_words(words).alias("n_repeat_words"),
        size(lines).alias("n_lines"),
        F.length(concat_ws("\n", lines)).alias("line_chars"),
        transform(array_distinct(lines), classify_line).alias("judged"),
    )


def _quality_decision(
    metrics: Column, clean_text: Column, rules: QualityRules
) -> Column:
    def count_failures(rule: str) -> Column:
        return size(F.filter(metrics["judged"], lambda line: line["rule"] == rule))

    n_words = metrics["n_words"].cast("bigint")
    n_dup_lines = metrics["n_lines"] - size(metrics["judged"])
    n_repeat_words = metrics["n_repeat_words"].cast("bigint")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = coalesce(
        1 - try_divide(F.length(clean_text), metrics["line_chars"]), lit(0.0)
    )
    failure_counts = {
        rule: count_failures(rule) + (n_dup_lines if rule == "boilerplate" else 0)
        for rule in LINE_RULES
    }
    return struct(
        n_words.alias("n_words"),
        *[
            metrics[name].cast("bigint").alias(name)
            for name in ("word_chars", "n_symbols")
        ],
        n_dup_lines.cast("bigint").alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        *[
            count.cast("bigint").alias(f"n_{rule}_lines")
            for rule, count in failure_counts.items()
        ],
        lost_share.alias("lost_share"),
        clean_text.alias("clean_text"),
    )


def assess_quality(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct with a document's quality metrics, keep decision and cleaned text.

    ``base_failed`` is true if it has too few words, or too many in repeated trigrams. ``clean_text`` joins the
    non-blank lines that pass every rule, and ``lost_share`` is the fraction of characters removed with failing lines.
    A document is ``kept`` unless it fails the base checks or loses too much text; values exactly at a threshold pass.
    Null text is treated as empty and fails.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    tokenized = struct(split_words(text).alias("words"), lines.alias("lines"))

    def build_result(metrics: Column) -> Column:
        valid_lines = F.filter(metrics["judged"], lambda line: line["rule"].isNull())[
            "line"
        ]
        return bind(
            concat_ws("\n", valid_lines),
            lambda clean_text: _quality_decision(metrics, clean_text, rules),
        )

    return bind(
        bind(
            tokenized,
            lambda parts: _quality_metrics(text, parts["words"], parts["lines"], rules),
        ),
        build_result,
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass the quality rules, with their text cleaned and all other columns preserved."""
    quality_col = unique_column_name(docs, "quality")
    # The explode blocks predicate pushdown, so each text is evaluated only once.
    assessed = docs.withColumn(
        quality_col, explode(array(assess_quality(col("text"), rules)))
    )
    return replace_text(
        assessed.filter(col(quality_col)["kept"]), col(quality_col)["clean_text"]
    ).drop(quality_col)
