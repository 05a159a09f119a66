"""Command line for the pipeline jobs.

    python -m logstats format  --input RAW --output TEXT --rejects REJ
    python -m logstats clean   --input TEXT --ranges RANGES --facts FACTS --rejects REJ
    python -m logstats ingest  --input RAW --ranges RANGES --facts FACTS --rejects REJ
    python -m logstats ingest  --input RAW --ranges RANGES --outcomes OUT   (one pass)
    python -m logstats publish --facts FACTS --day 20240315 --reports REPORTS
    python -m logstats stream-ingest --landing DIR --ranges RANGES --facts LIVE --checkpoint CKPT [--once]
    python -m logstats add     --input RAW --ranges RANGES --facts LIVE [--reports REPORTS]
    python -m logstats compact --facts LIVE --first-open-day 20240329

On a cluster, submit this file with the package shipped alongside, e.g.
``spark-submit --py-files logstats.zip logstats/__main__.py clean ...``.
Inputs are Parquet tables with a ``line`` column, or text files with
``--input-format text``. The session comes from ``SparkSession.builder``, so
cluster settings are those of the submit command.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logstats", description="Access-log pipeline jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    f = sub.add_parser("format", help="raw lines to tab-separated text, short lines set aside")
    f.add_argument("--input", required=True)
    f.add_argument("--input-format", choices=["parquet", "text"], default="parquet")
    f.add_argument("--output", required=True)
    f.add_argument("--rejects", required=True)
    f.add_argument("--zone", default="Asia/Shanghai")

    for name, text in (
        ("clean", "formatted lines to the day-partitioned fact table"),
        ("ingest", "raw lines straight to the day-partitioned fact table"),
    ):
        c = sub.add_parser(name, help=text)
        c.add_argument("--input", required=True)
        c.add_argument("--input-format", choices=["parquet", "text"], default="parquet")
        c.add_argument("--ranges", required=True, help="Parquet table ip_start, ip_end, city")
        c.add_argument("--facts")
        c.add_argument("--rejects")
        c.add_argument(
            "--outcomes",
            help="one scan of the input: facts under OUT/outcome=kept, rejects under OUT/outcome=rejected",
        )
        c.add_argument("--gzip", action="store_true", help="compress the fact table with gzip")
        c.add_argument("--cluster-by-day", action="store_true", help="fewer, larger files per day")
        if name == "ingest":
            c.add_argument("--zone", default="Asia/Shanghai")

    r = sub.add_parser("publish", help="recompute and republish one day's three reports")
    r.add_argument("--facts", required=True)
    r.add_argument("--day", required=True, help="yyyyMMdd")
    r.add_argument("--reports", required=True)

    s = sub.add_parser("stream-ingest", help="ingest shipped lines continuously")
    s.add_argument("--landing", required=True, help="folder where Parquet files of shipped lines land")
    s.add_argument("--ranges", required=True)
    s.add_argument("--facts", required=True, help="the live fact table")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger", default="1 minute", help="processing-time trigger interval")
    s.add_argument("--once", action="store_true", help="process what has landed, then stop")
    s.add_argument("--max-files-per-trigger", type=int, default=None,
                   help="landed files one micro-batch takes at most")

    a = sub.add_parser("add", help="add shipped raw lines to the live fact table, each line once")
    a.add_argument("--input", required=True, help="Parquet table file_name, line_no, line")
    a.add_argument("--ranges", required=True)
    a.add_argument("--facts", required=True)
    a.add_argument("--reports", help="then republish the reports of every day whose facts changed")

    k = sub.add_parser("compact", help="merge the data files of closed days in the live fact table")
    k.add_argument("--facts", required=True)
    k.add_argument("--first-open-day", required=True, help="yyyyMMdd; earlier days are closed")
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command in ("clean", "ingest") and not args.outcomes and not (args.facts and args.rejects):
        parser.error(f"{args.command} needs --facts and --rejects, or --outcomes")
    spark = spark or SparkSession.builder.appName(f"logstats-{args.command}").getOrCreate()

    from logstats.plans import batch, livefacts, publish

    if args.command == "format":
        batch.run_format_job(spark, args.input, args.output, args.rejects, args.input_format, args.zone)
    elif args.command == "clean" and args.outcomes:
        batch.run_clean_job_one_pass(
            spark, args.input, args.ranges, args.outcomes, args.input_format,
            compression="gzip" if args.gzip else None, cluster_by_day=args.cluster_by_day,
        )
    elif args.command == "ingest" and args.outcomes:
        batch.run_ingest_job_one_pass(
            spark, args.input, args.ranges, args.outcomes, args.input_format, args.zone,
            compression="gzip" if args.gzip else None, cluster_by_day=args.cluster_by_day,
        )
    elif args.command == "clean":
        batch.run_clean_job(
            spark, args.input, args.ranges, args.facts, args.rejects, args.input_format,
            compression="gzip" if args.gzip else None, cluster_by_day=args.cluster_by_day,
        )
    elif args.command == "ingest":
        batch.run_ingest_job(
            spark, args.input, args.ranges, args.facts, args.rejects, args.input_format, args.zone,
            compression="gzip" if args.gzip else None, cluster_by_day=args.cluster_by_day,
        )
    elif args.command == "publish":
        publish.publish_daily_reports(spark, args.facts, args.day, args.reports)
    elif args.command == "stream-ingest":
        from logstats.streaming import ingest

        query = ingest.start_ingest(
            spark, args.landing, spark.read.parquet(args.ranges), args.facts,
            args.checkpoint, available_now=args.once, processing_time=args.trigger,
            max_files_per_trigger=args.max_files_per_trigger,
        )
        query.awaitTermination()
    elif args.command == "add":
        livefacts.add_lines(spark, args.facts, spark.read.parquet(args.input), spark.read.parquet(args.ranges))
        if args.reports:
            publish.publish_changed_days(spark, args.facts, args.reports)
    elif args.command == "compact":
        livefacts.compact_days(spark, args.facts, args.first_open_day)
    return 0


if __name__ == "__main__":
    sys.exit(main())
