"""Run one job from the command line.

    python -m nodestar JOB ROOT [--layout table|node] [--warehouse PATH]
                                [--out PATH] [--show N] [--master URL]

JOB is a job name such as ``warehouse_refresh`` or ``fed_funds_by_donor``
(``python -m nodestar --list`` prints them). The result is shown, or written
as Parquet to ``--out`` (a new folder).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from nodestar.plans import (calendar, dashboard, federation, impact, labels, lookups, quality, reads,
                            summaries)
from nodestar.plans import warehouse
from nodestar.streaming import jobs as streaming

MODULES = [federation, reads, warehouse, lookups, dashboard, quality, summaries, calendar,
           impact, labels, streaming]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            runnable = (len(params) >= 2 and [p.name for p in params[:2]] == ["spark", "root"]
                        and all(p.default is not inspect.Parameter.empty for p in params[2:])
                        and str(sig.return_annotation).endswith("DataFrame"))
            if runnable:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="nodestar", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("root", nargs="?", help="folder of node tables")
    parser.add_argument("--layout", default="table", choices=["table", "node"])
    parser.add_argument("--warehouse", help="warehouse folder for load and report jobs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if not args.root:
        parser.error("ROOT is required")

    from nodestar.session import build_session
    from nodestar.sources import NodeStore

    spark = build_session(args.master)
    store = NodeStore(spark, args.root, layout=args.layout)
    fn = jobs[args.job]
    kwargs = {"warehouse": args.warehouse} if "warehouse" in inspect.signature(fn).parameters else {}
    result = fn(spark, store, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
