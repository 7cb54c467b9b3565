"""Report-side conversions: percents, labels and filled returns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the moving-average level flag: 1 is a check mark and "Yes",
# 0 is an em dash (U+2014).
FLAG_YES = "✅ Yes"
FLAG_NO = "—"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_percent(col: Column | str) -> Column:
    """A fraction scaled to percent; NULL stays NULL."""
    return _c(col) * F.lit(100.0)


def ratio_to_percent(col: Column | str) -> Column:
    """A ratio such as price over its mean, as percent distance from 1."""
    return (_c(col) - F.lit(1.0)) * F.lit(100.0)


def flag_label(col: Column | str) -> Column:
    """Display label of the level flag; other values give NULL."""
    c = _c(col)
    return F.when(c == 1, F.lit(FLAG_YES)).when(c == 0, F.lit(FLAG_NO))


def fill_missing_return(col: Column | str) -> Column:
    """A missing daily return counted as no move."""
    return F.coalesce(_c(col), F.lit(0.0))
