"""Dummy encoding with a vocabulary learned from the whole table.

Fitting collects the distinct non-NULL levels of each nominal column in one
aggregate.  Only these reach the driver, as one row no longer than the dummies
that every output row carries.  Levels sort by code point and
the first is dropped; each kept level becomes a 0/1 column named
``<column>_<level>``, with spaces, brackets and ``+`` kept.  Transforming is a
single projection, so it runs inside whole-stage code generation and needs
no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OneHotVocabulary:
    """Kept levels per column, in output order."""

    levels: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def names(self) -> list[str]:
        return [f"{c}_{lv}" for c, kept in self.levels for lv in kept]


def fit_one_hot(df: DataFrame, columns: Sequence[str], drop_first: bool = True) -> OneHotVocabulary:
    cols = list(columns)
    by_col = df.agg(*[F.collect_set(F.col(c).cast("string")).alias(c) for c in cols]).first()
    levels = []
    for c in cols:
        ordered = sorted(by_col[c])
        levels.append((c, tuple(ordered[1:] if drop_first else ordered)))
    return OneHotVocabulary(tuple(levels))
