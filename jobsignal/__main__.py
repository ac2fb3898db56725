"""Run a named job over a folder of source tables and print or save its rows.

    python -m jobsignal <job> <source folder> [--out PATH] [--show N]
    python -m jobsignal --list
"""

from __future__ import annotations

import argparse

from jobsignal.catalog import JOBS
from jobsignal.session import build_session


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="jobsignal")
    p.add_argument("job", nargs="?")
    p.add_argument("source", nargs="?")
    p.add_argument("--out", help="write the result as Parquet here")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master", default=None)
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(a.master)
    df = JOBS[a.job](spark, a.source)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
