"""Command line: ``python -m tiffin transform|stage|quarantine|publish ...``.

    python -m tiffin transform RAW_ROOT OUTPUT_ROOT [--as-of YYYY-MM-DD] [--input-format parquet|csv|zip]
    python -m tiffin quarantine RAW_ROOT OUTPUT_ROOT [--input-format parquet|csv|zip]
    python -m tiffin publish OUTPUT_ROOT JDBC_URL [--user U --password-env VAR --driver CLASS]

``transform`` writes stage1, stage2 and stage3 under OUTPUT_ROOT and prints
one line per table; ``publish`` loads the stored tables into the database
and prints one outcome per manifest entry.  Run it with ``spark-submit``
(or plain ``python`` for a local session); the session's own settings
(master, memory, ``spark.checkpoint.dir``) are used as given.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

from tiffin.settings import INPUT_FORMAT_CONF, build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tiffin")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("transform", help="raw exports -> stage1, stage2, stage3")
    t.add_argument("raw_root")
    t.add_argument("output_root")
    t.add_argument("--as-of", default=None)
    q = sub.add_parser("quarantine", help="write discarded raw catalogue rows beside the cleaned tables")
    q.add_argument("raw_root")
    q.add_argument("output_root")
    for reader in (t, q):
        reader.add_argument("--input-format", choices=("parquet", "csv", "zip"), help="how the raw exports are stored")
    p = sub.add_parser("publish", help="load stored stage2 and stage3 tables over JDBC")
    p.add_argument("output_root")
    p.add_argument("url")
    p.add_argument("--user", default=None)
    p.add_argument("--password-env", default=None, help="environment variable holding the password")
    p.add_argument("--driver", default=None)
    p.add_argument("--create-tables", action="store_true", help="create the declared tables first")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session()
    if getattr(args, "input_format", None):
        spark.conf.set(INPUT_FORMAT_CONF, args.input_format)
    from tiffin.plans import pipeline
    from tiffin.sources.raw import RawInputs

    if args.command == "transform":
        report = pipeline.run_transform(spark, args.raw_root, args.output_root, args.as_of)
    elif args.command == "quarantine":
        rows = pipeline.write_quarantine(RawInputs(spark, args.raw_root), args.output_root)
        report = spark.createDataFrame(list(rows.items()), "table string, rows bigint")
    else:
        from tiffin.sinks.jdbc import JdbcTarget, create_declared_table
        from tiffin.tables import CONTRACTS

        props = {}
        if args.user:
            props["user"] = args.user
        if args.password_env:
            props["password"] = os.environ[args.password_env]
        if args.driver:
            props["driver"] = args.driver
        target = JdbcTarget(args.url, props)
        if args.create_tables:
            for name in CONTRACTS:
                try:
                    create_declared_table(spark, target, name)
                except Exception as exc:
                    logging.warning("creating %s: %s", name, exc)
        report = pipeline.publish_tables(spark, args.output_root, target)
    for row in report.collect():
        print("\t".join("" if v is None else str(v) for v in row))
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
