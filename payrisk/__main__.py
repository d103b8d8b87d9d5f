"""Run one job from the command line and write its result as Parquet.

    python -m payrisk list
    python -m payrisk run merchant_risk_kpis --input /data/raw --output /data/gold/merchant_risk_kpis
    spark-submit --master yarn -m payrisk run refresh_star --input /data/raw --output /data/audit

Input is the folder holding the raw tables; tables the job publishes itself go under the folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from payrisk.plans import batch, events, gold, incremental, investigation, monitoring, platform, privacy, star

MODULES = (batch, gold, star, privacy, monitoring, incremental, events, investigation, platform)


def jobs() -> dict:
    """Every public job function ``(spark, base_dir) -> DataFrame`` by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
                required = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
                if required == ["spark", "base_dir"]:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="payrisk")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding the raw tables")
    run.add_argument("--output", required=True, help="where to write the result (Parquet)")
    run.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error"])
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m payrisk list'")
    from payrisk.session import build_session
    spark = build_session(f"payrisk-{args.job}")
    available[args.job](spark, args.input).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
