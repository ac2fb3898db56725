"""Each deterministic job equals its reference SQL, on the small tables and on
the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from jobsignal import sql
from jobsignal.catalog import JOBS
from tests.helpers import assert_same

# Jobs whose run writes state of its own; they are checked in their own tests.
STATEFUL = {"incremental_current_state_merge", "stream_current_job_state", "stream_current_child_state",
            "stream_ui_action_dedup", "stream_account_engagement", "extract_current_sources",
            "read_sources_validated"}
NAMES = [n for n in sql.names() if n not in STATEFUL]


@pytest.mark.parametrize("name", NAMES)
def test_small(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, sql.load(name))
