"""Cleaning, hashing and encoding of land-cover label lists."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    get,
    sha2,
    sort_array,
    transform,
    try_element_at,
    when,
)

from skyquilt.functions.expressions import bind, literal
from skyquilt.schemas import CLEAR, CLOUDY


@dataclass(frozen=True)
class Vocabulary:
    """Class names in code-point order, with a mapping from legacy spellings to canonical names."""

    classes: tuple[str, ...]
    old_spellings: Mapping[str, str]

    def names(self) -> Column:
        return literal(self.classes, "array<string>")

    def respell(self, labels: Column) -> Column:
        """Replace legacy spellings with canonical names, preserving order, duplicates and unknown labels."""
        alias_map = literal(dict(self.old_spellings), "map<string, string>")
        return transform(
            labels, lambda label: coalesce(try_element_at(alias_map, label), label)
        )

    def known(self, labels: Column) -> Column:
        """Return the distinct classes in ``labels``, matching canonical or legacy spellings."""
        return array_intersect(self.names(), self.respell(labels))

    def unknown(self, labels: Column) -> Column:
        """Return the distinct out-of-vocabulary labels."""
        return array_except(self.respell(labels), self.names())

    def multi_hot(self, labels: Column) -> Column:
        """Encode ``labels`` as a multi-hot array with one 0/1 entry per class."""
        return bind(
            labels,
            lambda values: transform(
                self.names(), lambda name: array_contains(values, name).cast("int")
            ),
        )

    def above(
        self, probabilities: Column, thresholds: float | Mapping[str, float]
    ) -> Column:
        """Return the classes whose probability is strictly above a global or per-class threshold."""
        cutoffs = [
            thresholds[name] if isinstance(thresholds, Mapping) else thresholds
            for name in self.classes
        ]
        cutoffs_col = literal(cutoffs, "array<double>")
        return F.filter(
            self.names(),
            lambda _, index: get(probabilities, index) > cutoffs_col[index],
        )


def label_text(labels: Column) -> Column:
    return array_join(labels, "-")


def label_hash(labels: Column) -> Column:
    """Return an order-sensitive SHA-256 hash of the labels."""
    return sha2(label_text(labels), 256)


def label_set_hash(labels: Column) -> Column:
    """Return an order-independent SHA-256 hash by sorting the labels first."""
    return label_hash(sort_array(labels))


def cloud_label(flag: Column) -> Column:
    """Map a 0/1 cloud flag to its binary class label."""
    return when(flag == 1, CLOUDY).otherwise(CLEAR)
