"""Run a named job: ``python -m recordflow <job> <root> [rows]``.

Prints the job's schema and its first rows (default 20).
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from recordflow.plans.catalog import JOBS


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print("usage: python -m recordflow <job> <root> [rows]\n\njobs:")
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"  {name:32} {doc[0] if doc else ''}")
        return 2
    spark = SparkSession.builder.appName(f"recordflow-{argv[0]}").getOrCreate()
    df = JOBS[argv[0]](spark, argv[1])
    df.printSchema()
    df.show(int(argv[2]) if len(argv) > 2 else 20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
