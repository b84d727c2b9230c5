"""Run one job from the command line and write its result.

    python -m shopstream comments.comment_fact --data /tables --out /results/comment_fact
    python -m shopstream streaming.cart_stream.cart_table_stream --data /tables --out /results/cart

The job is named by its module under ``shopstream.plans`` (or a full module
path under ``shopstream``) and function; it is called as ``job(spark, data)``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from shopstream.session import build_session


def resolve(name: str):
    """Find ``module.function`` under ``shopstream.plans`` or ``shopstream``."""
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as module.function, not {name!r}")
    for prefix in ("shopstream.plans.", "shopstream."):
        try:
            mod = importlib.import_module(prefix + module)
        except ModuleNotFoundError:
            continue
        job = getattr(mod, func, None)
        if callable(job):
            return job
    raise SystemExit(f"no job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopstream", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function, for example comments.comment_fact")
    parser.add_argument("--data", required=True, help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="where to write the result (omit to print a preview)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", help="Spark master, for example local[8]; default: from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is omitted")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"shopstream {args.job}", master=args.master)
    df = job(spark, args.data)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
