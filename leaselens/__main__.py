"""Run one named job from the command line.

    python -m leaselens JOB TABLES_DIR [--out PATH] [--show N] [--work FOLDER]
    spark-submit --py-files leaselens.zip --conf spark.checkpoint.dir=... \
        leaselens/__main__.py JOB TABLES_DIR

With ``--out`` the result is written there as Parquet (a new folder);
otherwise the first ``--show`` rows are printed.  ``--work`` names the folder in
which a repeated job (a cycle, the monthly runs, a stream) keeps its tables, so
that the next run continues from them.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from leaselens.plans import jobs


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="leaselens", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--work")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(job_names()))
        return 0
    if a.job not in job_names() or not a.tables_dir:
        p.error(f"unknown job or missing tables folder: {a.job}")
    job = getattr(jobs, a.job)
    if a.work and "work" not in inspect.signature(job).parameters:
        p.error(f"{a.job} keeps nothing between runs, so it takes no --work")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"leaselens {a.job}").getOrCreate()
    df = job(spark, a.tables_dir, **({"work": a.work.rstrip("/")} if a.work else {}))
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
