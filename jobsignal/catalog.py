"""Every named job, for the command line and for tests."""

from __future__ import annotations

import inspect

from jobsignal import queries
from jobsignal.plans import backfill, incremental, pipeline
from jobsignal.streaming import jobs as streaming


def _is_job(f) -> bool:
    """Jobs need a session and a source folder; further parameters have defaults."""
    params = inspect.signature(f).parameters.values()
    return [p.name for p in params if p.default is p.empty] == ["spark", "sf_dir"]


def _public(module) -> dict:
    return {n: f for n, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not n.startswith("_") and _is_job(f)}


JOBS = {**_public(queries), **_public(pipeline), **_public(backfill), **_public(incremental), **_public(streaming)}
