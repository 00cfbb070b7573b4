"""Column expressions over dates: strict text parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of each accepted date text; anything else is not a date.
_SHAPES = {
    "yyyyMMdd": r"^[0-9]{8}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = "yyyyMMdd", lenient: bool = True) -> Column:
    """Read date text of one exact form.

    Text of another shape or an impossible day (``20201131``) is invalid.
    Lenient mode turns invalid text into NULL; strict mode fails the job on
    the first invalid value.  NULL input is NULL in both modes.
    """
    text = _col(c)
    shape = _SHAPES.get(fmt)
    parsed = F.try_to_date(text, fmt)
    if shape is not None:
        parsed = F.when(text.rlike(shape), parsed)
    if lenient:
        return parsed
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"invalid {fmt} date: "), text)).cast("date"))
    )


def is_valid_date(c: str | Column, fmt: str = "yyyyMMdd") -> Column:
    """True when the text is a valid date of the given form; false for NULL."""
    return parse_date(c, fmt).isNotNull()


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def with_year_month(df, date_col: str = "date"):
    """Add integer ``month`` and ``year`` of a date column (NULL for NULL)."""
    d = F.col(date_col)
    return df.withColumns({"month": F.month(d), "year": F.year(d)})


def with_calendar_parts(df, date_col: str = "date"):
    """Add month, year, day of month, day of year and ISO week of a date."""
    d = F.col(date_col)
    return df.withColumns({
        "month": F.month(d),
        "year": F.year(d),
        "dayofmonth": F.dayofmonth(d),
        "dayofyear": F.dayofyear(d),
        "weekofyear": F.weekofyear(d),
    })
