"""Command line: run the whole reconciliation, or one job, over a folder of tables.

    python -m reckon run  --data DIR --out DIR [--overwrite-reports]
    python -m reckon inbox --data DIR --out DIR [--overwrite-reports]
    python -m reckon job NAME --data DIR --out DIR
    python -m reckon list
"""

from __future__ import annotations

import argparse
import os

from reckon.plans import (archive, history, inbox, inbox_run, outcomes, pipeline, reconciliation, registry_audit,
                          report, roster_audit)
from reckon.session import build_session
from reckon.streaming import arrivals, jobs as streams

MODULES = (reconciliation, roster_audit, registry_audit, outcomes, history, archive, report,
           pipeline, inbox, inbox_run, streams, arrivals)


def job_table() -> dict:
    table = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_") and fn.__code__.co_varnames[:2] == ("spark", "data_dir"):
                table[name] = fn
    return table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="reckon")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, text in (("run", "intake check, staging, reconciliation, reports, archive"),
                       ("inbox", "the same for raw workbooks and XML files, with one ledger row per folder")):
        run = sub.add_parser(name, help=text)
        run.add_argument("--data", required=True)
        run.add_argument("--out", required=True)
        run.add_argument("--overwrite-reports", action="store_true")
    one = sub.add_parser("job", help="run one job and write its result as Parquet")
    one.add_argument("name")
    one.add_argument("--data", required=True)
    one.add_argument("--out", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(job_table().items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session()
    if args.command == "run":
        for name, path in pipeline.run_pipeline(spark, args.data, args.out,
                                                args.overwrite_reports).items():
            print(f"{name}: {path}")
    elif args.command == "inbox":
        inbox_run.run_reconciliation(spark, args.data, args.out, args.overwrite_reports).orderBy("batch_id").show(truncate=False)
    else:
        result = job_table()[args.name](spark, args.data)
        result.write.mode("errorifexists").parquet(os.path.join(args.out, args.name))


if __name__ == "__main__":
    main()
