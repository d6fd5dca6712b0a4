"""Column predicates shared by the reports.

All follow SQL three-valued logic: a NULL input gives NULL, and a filter drops the row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.functions import labels as L


def not_in(col: str | Column, values) -> Column:
    """True when the value is present and not one of ``values`` (NULL is dropped)."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.isin(list(values))


def any_column(cols, predicate) -> Column:
    """OR of ``predicate(column)`` over several columns."""
    return reduce(or_, [predicate(F.col(c)) for c in cols])


def count_matching(cols, predicate) -> Column:
    """How many of ``cols`` satisfy ``predicate`` (NULL counts as not matching), as int."""
    parts = [F.when(predicate(F.col(c)), 1).otherwise(0) for c in cols]
    return reduce(lambda a, b: a + b, parts).cast("int")


def is_licensed(col: str = "drvr_lic_type_id") -> Column:
    """Person holds a driver or commercial licence, compared exactly."""
    return F.col(col).isin(list(L.LICENSED_TYPES))


def has_alcohol_factor(cols=L.FACTOR_COLUMNS, factors=L.ALCOHOL_FACTORS) -> Column:
    """Any contributing-factor column holds an alcohol code."""
    return any_column(cols, lambda c: c.isin(list(factors)))


def label_above(col: Column, label: str, excluded) -> Column:
    """String-order threshold guarded by an exclusion list: ``col > label`` and not excluded."""
    return (col > F.lit(label)) & ~col.isin(list(excluded))


def any_label_above(cols=L.DAMAGE_COLUMNS, label: str = L.DAMAGE_THRESHOLD,
                    excluded=L.DAMAGE_EXCLUDED) -> Column:
    """Any of ``cols`` is above ``label`` in binary string order and not excluded."""
    return any_column(cols, lambda c: label_above(c, label, excluded))


def mentions(col: str, text: str = L.SPEED) -> Column:
    """The upper-cased value contains ``text`` (Java's full Unicode upper-casing)."""
    return F.upper(F.col(col)).contains(text)
