"""Declared schemas of the raw sources.

Reads never infer types: a source whose stored schema lacks a declared column,
or stores it with another type, is rejected.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

_S, _L, _I, _B, _T, _D = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType(), DateType()
_M = DecimalType(18, 2)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


JOB_CHANGES = _schema(
    ("entity_id", _L), ("account_id", _S), ("job_id", _L), ("job_title", _S),
    ("job_description", _S), ("job_created_timestamp", _T), ("lead_source", _S),
    ("lead_id", _L), ("status", _S), ("customer_id", _L), ("customer_source", _S),
    ("last_job_event_ts", _T), ("last_job_event_type", _S), ("entity_revision", _I),
    ("is_last_entity_revision", _B), ("loaded_at", _T),
)
QUOTE_CHANGES = _schema(
    ("quote_id", _L), ("account_id", _S), ("job_id", _L), ("issued_timestamp", _T),
    ("valid_until_timestamp", _T), ("is_approved", _B), ("is_deleted", _B), ("total", _M),
    ("quote_status", _S), ("is_finalized", _B), ("job_is_demo", _B),
    ("last_quote_event_ts", _T), ("entity_revision", _I), ("is_last_entity_revision", _B),
    ("loaded_at", _T),
)
INVOICE_CHANGES = _schema(
    ("invoice_id", _L), ("account_id", _S), ("job_id", _L), ("issued_timestamp", _T),
    ("paid_timestamp", _T), ("due_timestamp", _T), ("total", _M), ("invoice_status", _S),
    ("is_finalized", _B), ("is_overdue", _B), ("invoice_type", _S),
    ("last_invoice_event_ts", _T), ("entity_revision", _I), ("is_last_entity_revision", _B),
    ("loaded_at", _T),
)
APPOINTMENT_CHANGES = _schema(
    ("appointment_id", _L), ("account_id", _S), ("job_id", _L), ("start_date", _T),
    ("end_date", _T), ("created_date", _T), ("job_is_demo", _B), ("last_appt_event_ts", _T),
    ("last_appt_event_type", _S), ("entity_revision", _I), ("is_last_entity_revision", _B),
    ("loaded_at", _T),
)
ESTIMATE_CHANGES = _schema(
    ("estimate_id", _L), ("account_id", _S), ("job_id", _L), ("estimate_job_description", _S),
    ("cost", _M), ("duration", _I), ("estimate_created_ts", _T), ("estimate_updated_ts", _T),
    ("job_is_demo", _B), ("last_estimate_event_ts", _T), ("last_estimate_event_type", _S),
    ("entity_revision", _I), ("is_last_entity_revision", _B), ("loaded_at", _T),
)
UI_ACTIONS = _schema(
    ("account_id", _S), ("action_timestamp", _T), ("action_date", _D), ("event_name", _S),
    ("action_category", _S), ("ingested_at", _T),
)
COHORT_MEMBERS = _schema(
    ("account_id", _S), ("cohort_name", _S), ("added_at", _T), ("trade", _S),
)

SCHEMAS: dict[str, StructType] = {
    "job_changes": JOB_CHANGES,
    "quote_changes": QUOTE_CHANGES,
    "invoice_changes": INVOICE_CHANGES,
    "appointment_changes": APPOINTMENT_CHANGES,
    "estimate_changes": ESTIMATE_CHANGES,
    "ui_actions": UI_ACTIONS,
    "cohort_members": COHORT_MEMBERS,
}

# Own id column of each change log.
ENTITY_ID = {
    "job_changes": "job_id",
    "quote_changes": "quote_id",
    "invoice_changes": "invoice_id",
    "appointment_changes": "appointment_id",
    "estimate_changes": "estimate_id",
}

# Columns that must be present to place a row; a null in any makes it invalid.
PLACEMENT_COLUMNS = {
    "job_changes": ("account_id", "job_id", "entity_revision"),
    "quote_changes": ("account_id", "quote_id", "entity_revision", "job_id"),
    "invoice_changes": ("account_id", "invoice_id", "entity_revision", "job_id"),
    "appointment_changes": ("account_id", "appointment_id", "entity_revision", "job_id"),
    "estimate_changes": ("account_id", "estimate_id", "entity_revision", "job_id"),
    "ui_actions": ("account_id", "action_timestamp"),
}

# Curated name of each raw source.
CURATED_NAME = {
    "job_changes": "jobs",
    "quote_changes": "quotes",
    "invoice_changes": "invoices",
    "appointment_changes": "appointments",
    "estimate_changes": "estimates",
    "ui_actions": "fe_actions",
}
