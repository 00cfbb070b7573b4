"""Column expressions over text: code cleaning, keyword flags and URL hosts.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never ship rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlake.schemas import COVID_SYMPTOMS, LOCKDOWN_SYMPTOMS, TOPIC_KEYWORDS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_code(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (tabs, Unicode spaces).

    ``trim`` only removes ASCII spaces; a lookup file with tab-padded codes
    needs the Unicode-aware class.  NULL stays NULL.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def contains_any(c: str | Column, words: Iterable[str], ignore_case: bool) -> Column:
    """True when the text contains any of the words as a substring.

    NULL text gives NULL, so callers decide whether that means false.
    """
    text = F.lower(_col(c)) if ignore_case else _col(c)
    words = [w.lower() for w in words] if ignore_case else list(words)
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def topic_flag(url: str | Column, words: Iterable[str] = TOPIC_KEYWORDS) -> Column:
    """Topic flag of a news URL: any keyword in any letter case; NULL gives false."""
    return F.coalesce(contains_any(url, words, ignore_case=True), F.lit(False))


def url_host(url: str | Column) -> Column:
    """Host of a URL in lower case: text after the first '://' up to '/', '?', '#' or the end.

    NULL when the URL is NULL or has no '://'.
    """
    u = _col(url)
    return F.when(F.instr(u, "://") > 0, F.lower(F.regexp_extract(u, r"://([^/?#]*)", 1)))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Drop a fixed-length prefix, as in ``search_trends_fever`` -> ``fever``."""
    return F.substring(_col(c), len(prefix) + 1, 1 << 30)


def symptom_group(c: str | Column) -> Column:
    """Group of a symptom name by exact, case-sensitive list membership."""
    s = _col(c)
    return (
        F.when(s.isin(*COVID_SYMPTOMS), F.lit("covid"))
        .when(s.isin(*LOCKDOWN_SYMPTOMS), F.lit("lockdown"))
        .otherwise(F.lit("other"))
    )


def is_letters(c: str | Column) -> Column:
    """True for non-empty text made only of letters."""
    return F.coalesce(_col(c).rlike(r"^\p{L}+$"), F.lit(False))
