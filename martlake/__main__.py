"""Run one job and print its result: ``python -m martlake <job> <folder> [rows]``."""

from __future__ import annotations

import sys

from martlake import jobs
from martlake.session import local_session


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        names = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                       and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)
        print("usage: python -m martlake <job> <folder> [rows]\njobs: " + ", ".join(names))
        return 2
    job, folder = argv[0], argv[1]
    rows = int(argv[2]) if len(argv) > 2 else 20
    spark = local_session()
    getattr(jobs, job)(spark, folder).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
