"""Reading, validating and curating the raw change logs."""

from jobsignal.sources.schemas import SCHEMAS, ENTITY_ID, PLACEMENT_COLUMNS
from jobsignal.sources.readers import (
    SchemaMismatchError, Sources, load_sources, read_source, read_validated,
)
from jobsignal.sources.current import (
    current_revision, current_jobs, current_quotes, current_invoices,
    current_appointments, current_estimates,
)
from jobsignal.sources.cohort import Curated, curate, cohort_filter

__all__ = [
    "SCHEMAS", "ENTITY_ID", "PLACEMENT_COLUMNS", "SchemaMismatchError", "Sources",
    "load_sources", "read_source", "read_validated", "current_revision",
    "current_jobs", "current_quotes", "current_invoices", "current_appointments",
    "current_estimates", "Curated", "curate", "cohort_filter",
]
