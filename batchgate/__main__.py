"""Command line: run one batch job over a folder of landed tables.

    python -m batchgate JOB ROOT [--out PATH] [--master local[*]] [--strict]

Without --out the first rows are shown; with --out the result is written as
parquet.  With --strict, which completion_reports takes, the job fails on the first
unusable message.  `python -m batchgate --list` names the jobs.
"""

from __future__ import annotations

import argparse

from batchgate.jobs import JOBS
from batchgate.session import build_session


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="batchgate")
    p.add_argument("job", nargs="?")
    p.add_argument("root", nargs="?")
    p.add_argument("--out")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--strict", action="store_true")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(a.master)
    df = JOBS[a.job](spark, a.root, **({"strict": True} if a.strict else {}))
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(20, truncate=60)


if __name__ == "__main__":
    main()
