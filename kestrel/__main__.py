"""Run one job: ``python -m kestrel JOB DATA_DIR [--out PATH] [--master URL]``.

The job reads its tables from DATA_DIR and prints a sample of its result; with
``--out`` the full result is also written there as Parquet.
"""

from __future__ import annotations

import argparse

from kestrel.plans.catalog import JOBS
from kestrel.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and show (and optionally write) its result."""
    parser = argparse.ArgumentParser(prog="kestrel")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master", default=None, help="default: as given to spark-submit, else local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="default: as set for the cluster")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    result.show(20, truncate=80)


if __name__ == "__main__":
    main()
