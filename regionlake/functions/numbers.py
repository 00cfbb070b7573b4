"""Column expressions for keys, ratios and guarded statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*parts: str | Column, sep: str = "-") -> Column:
    """Join parts with a separator; NULL when any part is NULL.

    Dates render as ``yyyy-MM-dd``.  ``concat`` (not ``concat_ws``) keeps the
    NULL rule.
    """
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def share(part: str | Column, whole: str | Column) -> Column:
    """part / whole as a fraction; NULL for a NULL input or a zero whole."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def narrow_to_int(c: str | Column) -> Column:
    """Double to integer, truncating toward zero; NaN and out-of-range give NULL."""
    return _col(c).try_cast("int")


def guarded_corr(x: str | Column, y: str | Column, min_pairs: int = 2) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    NULL when fewer than ``min_pairs`` pairs exist or either side is constant,
    instead of NaN or an error.
    """
    xs, ys = _col(x), _col(y)
    both = xs.isNotNull() & ys.isNotNull()
    xb, yb = F.when(both, xs.cast("double")), F.when(both, ys.cast("double"))
    n = F.count(xb)
    return F.when(
        (n >= min_pairs) & (F.var_pop(xb) > 0) & (F.var_pop(yb) > 0),
        F.corr(xb, yb),
    )
