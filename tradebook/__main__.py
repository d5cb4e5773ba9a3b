"""Run one job over a book folder from the command line.

    python -m tradebook customer_risk /data/book --out /data/reports/customer_risk
    python -m tradebook price_list_usage /data/book --show 20
    python -m tradebook --list

The session uses the recommended settings; pass Spark settings with --conf key=value (a cluster
needs spark.checkpoint.dir on shared storage).
"""

from __future__ import annotations

import argparse
import inspect

from tradebook.plans import jobs
from tradebook.session import build_session


def available_jobs() -> dict[str, object]:
    """Every public function of `tradebook.plans.jobs` that takes (spark, root)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradebook", description="Run one tradebook job over a book folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the book's parquet tables")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list:
        for name in sorted(table):
            print(name)
        return
    if not args.job or not args.root or args.job not in table:
        parser.error("give a job from --list and a book folder")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, **conf)
    result = table[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
