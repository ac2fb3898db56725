"""Business parameters shared by every stage.

All ages are measured against a fixed as-of instant rather than the clock, so a
rerun over the same tables gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# The instant every age is measured against: 2026-03-23 00:00 UTC.
AS_OF = datetime(2026, 3, 23, tzinfo=timezone.utc)

# Words that mark a job as urgent when found anywhere in its title or
# description (plain substrings, so "leaking" and "undamaged" match too).
URGENCY_KEYWORDS = (
    "leak", "flooding", "urgent", "asap", "broken", "no hot water",
    "safety", "emergency", "burst", "flood", "damage", "dangerous",
)

# Substrings of the title and description that mark a demo or test job.
DEMO_MARKERS = ("demo", "test")

# Triage categories in ordinal order (code = position).
CATEGORIES = ("NoAction", "Cold", "Require Follow Up", "Urgent")
# Display order used by the deliverables.
DISPLAY_ORDER = ("Urgent", "Require Follow Up", "Cold", "NoAction")

# Job statuses (trimmed, lower-cased) with a fixed meaning for the rules.
DONE_STATUSES = ("done", "work completed", "invoiced", "completed")
NOT_STARTED_STATUSES = ("new", "quoted", "confirmed", "")
CANCELLED_STATUSES = ("cancelled", "canceled")
CLOSED_STATUSES = ("done", "completed", "cancelled", "canceled")

# Child statuses (trimmed, lower-cased).
QUOTE_SENT = ("sent", "issued")
QUOTE_EVER_SENT = ("sent", "issued", "approved", "rejected")
QUOTE_DRAFT = ("draft", "created")
INVOICE_SENT = ("sent", "issued", "overdue")
INVOICE_DRAFT = ("draft", "created")

# Front-end action categories, in feature-column order.
FE_CATEGORIES = (
    "Workflow Management", "Quote Sent", "Invoice Sent", "Estimate Sent",
    "Appointment Created", "New Job Created", "Note Added", "Payment Receipt Sent",
)

# Staleness buckets: label and inclusive upper edge in days (None = open).
STALENESS_BUCKETS = (
    ("0-3d", 3), ("4-7d", 7), ("8-14d", 14), ("15-30d", 30), ("31-60d", 60),
    ("61-90d", 90), ("91-180d", 180), ("181-365d", 365), ("365d+", None),
)


@dataclass(frozen=True)
class TriageConfig:
    """Thresholds and seeds of the triage rules, the noise and the split."""

    as_of: datetime = AS_OF
    keywords: tuple[str, ...] = URGENCY_KEYWORDS
    demo_markers: tuple[str, ...] = DEMO_MARKERS
    emergency_max_age: int = 14          # rule 6: age < 14
    warm_quote_days: tuple[int, int] = (3, 14)
    stale_quote_days: tuple[int, int] = (15, 60)
    quiet_days: tuple[int, int] = (14, 60)
    cold_idle_days: int = 60
    ghost_age_days: int = 30
    idle_fallback_days: int = 999
    noise_rate_pct: int = 12
    noise_salt: str = "noise0"
    noise_step_salt: str = "step0"
    split_salt: str = "split42"
    fold_salt: str = "fold0"
    test_share: float = 0.3
    top_lead_sources: int = 5
    extra: dict = field(default_factory=dict)


DEFAULT = TriageConfig()
