"""Command line: run one job over a folder of tables and write or show its result.

    python -m cinerank <job> <tables folder> [--out PATH] [--master local[8]]

``<job>`` is any job in ``cinerank.plans`` (for example ``recommend_for_targets`` or
``catalog_pages``); ``python -m cinerank --list`` prints them.  To compute and store
recommendations for given users, publishing the next version under PATH:

    python -m cinerank recommend_job <tables folder> --out PATH --users 17,42

``recommend_after_forms_job`` takes the same arguments and takes in the users' rating forms first.
"""

from __future__ import annotations

import argparse
import inspect

from cinerank.plans import accounts, catalog, corpus, exports, forms, nightly, recommend, titles
from cinerank.session import build_session

STORING = {"recommend_job": recommend.recommend_job,
           "recommend_after_forms_job": recommend.recommend_after_forms_job}
MODULES = [accounts, catalog, corpus, exports, forms, nightly, recommend, titles]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if fn.__module__ == module.__name__ and required == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinerank")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master for a new local session")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--users", help="user ids for the storing jobs, separated by commas (default: all)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(n for n in available if not n.startswith("_"))))
        return
    storing = args.job in STORING
    if (storing and not args.out) or (args.job not in available and not storing) or not args.base:
        parser.error(f"unknown job {args.job!r}, or missing tables folder or --out")
    spark = build_session(master=args.master) if args.master else build_session()
    if storing:
        users = [int(u) for u in args.users.split(",")] if args.users else None
        print("version", STORING[args.job](spark, args.base, args.out, targets=users))
        return
    result = available[args.job](spark, args.base)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
