"""Column-level building blocks: every function returns a Spark ``Column``."""

from regionlake.functions.dates import (
    is_valid_date,
    parse_date,
    week_start,
    with_calendar_parts,
    with_year_month,
)
from regionlake.functions.numbers import composite_key, guarded_corr, narrow_to_int, share
from regionlake.functions.text import (
    contains_any,
    is_letters,
    strip_prefix,
    symptom_group,
    topic_flag,
    trim_code,
    url_host,
)

__all__ = [
    "composite_key",
    "contains_any",
    "guarded_corr",
    "is_letters",
    "is_valid_date",
    "narrow_to_int",
    "parse_date",
    "share",
    "strip_prefix",
    "symptom_group",
    "topic_flag",
    "trim_code",
    "url_host",
    "week_start",
    "with_calendar_parts",
    "with_year_month",
]
