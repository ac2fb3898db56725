"""The triage cohort: current entities and front-end actions of cohort accounts.

Ids are unique only within an account, so every child is matched to its job on
(account_id, job_id). A child is *attached* when a cohort job has the same
account_id and job_id; orphans (null job_id or a missing job) attach to none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from jobsignal.sources.current import (
    current_appointments, current_estimates, current_invoices, current_jobs,
    current_quotes,
)
from jobsignal.sources.readers import Sources


def cohort_filter(df: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """Rows whose account_id equals (exactly) an account of the cohort."""
    return df.join(cohort_members.select("account_id"), "account_id", "left_semi").select(*df.columns)


@dataclass(frozen=True)
class Curated:
    """Current cohort entities and deduplicated cohort actions.

    ``quotes`` .. ``estimates`` hold every current child of a cohort account,
    orphans included; the job-level operators attach them to ``jobs`` by a
    left join on (account_id, job_id), which drops the orphans.
    """

    jobs: DataFrame
    quotes: DataFrame
    invoices: DataFrame
    appointments: DataFrame
    estimates: DataFrame
    fe_actions: DataFrame
    cohort_members: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def curate(src: Sources) -> Curated:
    """Cohort rows first (the account is part of every entity key, so the
    semi-join commutes with the revision window and shrinks its shuffle)."""
    cm = src.cohort_members
    return Curated(
        jobs=current_jobs(cohort_filter(src.job_changes, cm)),
        quotes=current_quotes(cohort_filter(src.quote_changes, cm)),
        invoices=current_invoices(cohort_filter(src.invoice_changes, cm)),
        appointments=current_appointments(cohort_filter(src.appointment_changes, cm)),
        estimates=current_estimates(cohort_filter(src.estimate_changes, cm)),
        fe_actions=cohort_filter(src.ui_actions, cm).dropDuplicates(),
        cohort_members=cm,
    )
