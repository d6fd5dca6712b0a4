"""Run one job from the command line.

    python -m roadlens top_makes_speeding /data/crash --out /data/out/top_makes_speeding

Prints the result (first rows) or, with ``--out``, writes it as Parquet.  ``--master`` and
``--shuffle-partitions`` configure a local session; on a cluster, submit with spark-submit and
the session settings of the cluster.
"""

from __future__ import annotations

import argparse
import inspect

from roadlens import jobs
from roadlens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "base_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir", help="folder holding <table>.parquet for each crash table")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    spark = build_session(args.master, args.shuffle_partitions)
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
