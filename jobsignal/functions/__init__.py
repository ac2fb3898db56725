"""Column expressions shared by the operators (all built-in, codegen friendly)."""

from jobsignal.functions.dates import as_of_lit, calendar_days_to, days_since, utc_day_number
from jobsignal.functions.hashing import hash32
from jobsignal.functions.text import job_text, keyword_count, contains_any, norm_status

__all__ = [
    "as_of_lit", "calendar_days_to", "days_since", "utc_day_number", "hash32",
    "job_text", "keyword_count", "contains_any", "norm_status",
]
