"""Text normalisation and keyword matching on built-in string functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_status(col: Column | str) -> Column:
    """Trimmed, lower-cased status with null as the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(F.coalesce(c, F.lit(""))))


def job_text(title: str = "job_title", description: str = "job_description") -> Column:
    """Lower-cased title, one space, description; null parts are empty."""
    return F.lower(F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "),
                            F.coalesce(F.col(description), F.lit(""))))


def contains_any(text: Column, needles: Sequence[str]) -> Column:
    """True when ``text`` holds any needle as a plain substring."""
    out = F.lit(False)
    for n in needles:
        out = out | F.contains(text, F.lit(n))
    return out


def keyword_count(text: Column, needles: Sequence[str]) -> Column:
    """How many distinct needles occur in ``text`` as plain substrings."""
    total = F.lit(0)
    for n in needles:
        total = total + F.contains(text, F.lit(n)).cast("int")
    return total.cast("int")
