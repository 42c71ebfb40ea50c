"""Command line: ``spark-submit -m eventgate <job> ...`` or ``python -m eventgate <job> ...``.

Jobs:
  stream    run the streaming ingest from a topic into the event table
  report    print the table health report and the per-status breakdown
  peek      print the first dead letters of a sink or topic dump
  metrics   print the throughput summary of progress logs
  register  check and admit submitted schemas against the contract table
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventgate import claims
from eventgate.operators import contracts, deadletter, progress, reports
from eventgate.sources.table import EventTable
from eventgate.sources.topic import TopicSource
from eventgate.streaming.ingest import IngestSettings, run_available, run_continuously


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventgate")
    jobs = parser.add_subparsers(dest="job", required=True)

    stream = jobs.add_parser("stream", help="streaming ingest into the event table")
    stream.add_argument("--topic", required=True, help="Parquet topic folder, or the topic name with --kafka")
    stream.add_argument("--kafka", help="bootstrap servers; read the topic from Kafka")
    stream.add_argument("--contracts", required=True, help="Parquet contract table (subject, version, schema_id, schema_json)")
    stream.add_argument("--table", required=True, help="event table folder, or the table's name with --catalog-table")
    stream.add_argument("--catalog-table", action="store_true", help="merge into a catalog table (Iceberg, Delta)")
    stream.add_argument("--dead-letters", required=True, help="folder, or the topic name with --dead-letter-kafka")
    stream.add_argument("--dead-letter-kafka", help="bootstrap servers; send dead letters to a Kafka topic")
    stream.add_argument("--version", type=int, help="contract version to pin (default: the latest)")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--progress-log")
    stream.add_argument("--trigger-seconds", type=float, default=5.0)
    stream.add_argument("--max-rows", type=int, default=claims.MAX_ROWS_PER_BATCH)
    stream.add_argument("--horizon-days", type=int, default=claims.DEFAULT_HORIZON_DAYS, help="-1 looks up the whole table")
    stream.add_argument("--available-now", action="store_true", help="ingest what is there, then stop")
    stream.add_argument("--as-of", help="fixed run time (ISO-8601, UTC) for reproducible backfills; default: each batch's start")

    report = jobs.add_parser("report", help="table health report")
    report.add_argument("--table", required=True, help="event table folder")

    peek = jobs.add_parser("peek", help="first dead letters, decoded")
    peek.add_argument("--dead-letters", required=True, help="Parquet dump of the dead-letter topic, or the ingest's dead-letter folder")
    peek.add_argument("-n", type=int, default=5)

    metrics = jobs.add_parser("metrics", help="throughput summary of progress logs")
    metrics.add_argument("--progress-log", required=True, help="folder of progress JSON lines")

    register = jobs.add_parser("register", help="admit submitted schemas")
    register.add_argument("--contracts", required=True)
    register.add_argument("--candidates", required=True, help="Parquet (candidate_id, subject, schema_json, submitted_at)")
    register.add_argument("--out", required=True, help="folder for the contract table with admitted versions")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"eventgate-{args.job}").getOrCreate()
    if args.job == "stream":
        if args.kafka:
            source = TopicSource(args.topic, topic=args.topic, format="kafka", options={"kafka.bootstrap.servers": args.kafka})
        else:
            source = TopicSource(args.topic)
        settings = IngestSettings(
            source=source,
            table_path=args.table,
            dead_letter_path=args.dead_letters,
            checkpoint=args.checkpoint,
            trigger={"processingTime": f"{args.trigger_seconds} seconds"},
            max_rows_per_batch=args.max_rows,
            horizon_days=None if args.horizon_days < 0 else args.horizon_days,
            as_of=args.as_of,
            progress_log=args.progress_log,
            version=args.version,
            table_format="catalog" if args.catalog_table else "parquet",
            dead_letter_format="kafka" if args.dead_letter_kafka else "parquet",
            dead_letter_options={"kafka.bootstrap.servers": args.dead_letter_kafka} if args.dead_letter_kafka else {},
        )
        registry = spark.read.parquet(args.contracts)
        if args.available_now:
            run_available(spark, settings, registry)
        else:
            run_continuously(spark, settings, registry)
    elif args.job == "report":
        table = EventTable(spark, args.table).read()
        reports.health(table).show(truncate=False)
        reports.by_status(table).show(truncate=False)
    elif args.job == "peek":
        records = spark.read.parquet(args.dead_letters)
        if "offset" not in records.columns:  # an ingest's own sink: records are numbered by load
            records = records.withColumnRenamed("load_id", "partition").withColumn("offset", F.get_json_object("value", "$.kafka_offset").cast("bigint"))
        deadletter.peek(records, args.n).show(truncate=False)
    elif args.job == "metrics":
        lines = spark.read.text(args.progress_log).select(
            F.lit(args.progress_log).alias("log_name"), F.col("value").alias("line")
        )
        progress.summary(progress.parse_lines(lines)).show(truncate=False)
    elif args.job == "register":
        registry = spark.read.parquet(args.contracts)
        candidates = spark.read.parquet(args.candidates)
        outcomes = contracts.admit(candidates, registry)
        outcomes.show(truncate=False)
        registry.write.mode("errorifexists").parquet(args.out)
        contracts.admitted_versions(outcomes, candidates).write.mode("append").parquet(args.out)


if __name__ == "__main__":
    main()
