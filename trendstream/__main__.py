"""Command line: run one job over a data folder, or serve the stream processor.

    python -m trendstream run sliding_hashtag_counts /data/feed --output /data/out/tags
    python -m trendstream serve --bootstrap-servers broker:9092 \\
        --gazetteer /data/feed/gazetteer.parquet --tables /data/results \\
        --checkpoints /data/checkpoints --landed /data/parsed_posts

``run`` writes the job's result as Parquet to a new path (it never replaces an
existing one), or shows its first rows when no output is given.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from trendstream.plans import backfill, delivery, ingest, serving, streams, tables


def jobs() -> dict:
    """Every job taking ``(spark, data_dir)``, by name; later modules win on a shared name."""
    found = {}
    for module in (ingest, backfill, serving, streams, tables, delivery):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trendstream")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", help="run one job over a data folder")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("data_dir")
    run.add_argument("--output", help="new Parquet path for the result")
    run.add_argument("--show", type=int, default=20, help="rows to show without --output")
    serve = commands.add_parser("serve", help="run the five windowed counts on a Kafka topic")
    serve.add_argument("--bootstrap-servers", required=True)
    serve.add_argument("--topic", default="tweets")
    serve.add_argument("--gazetteer", required=True, help="Parquet path of the gazetteer")
    target = serve.add_mutually_exclusive_group(required=True)
    target.add_argument("--tables", help="folder for the result tables")
    target.add_argument("--jdbc-url", help="database for the result tables; its password is "
                                           "read from the environment variable JDBC_PASSWORD")
    serve.add_argument("--jdbc-user")
    serve.add_argument("--jdbc-driver", help="class name of the database's driver")
    serve.add_argument("--retention-minutes", type=int,
                       help="remove windows from the folder's tables that ended this long ago")
    serve.add_argument("--checkpoints", required=True, help="folder for query checkpoints")
    serve.add_argument("--landed", help="parse the topic once into this table")
    serve.add_argument("--dry-run", action="store_true", help="print batches instead of writing")
    serve.add_argument("--rocksdb", action="store_true", help="keep window state in RocksDB")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"trendstream-{args.command}").getOrCreate()
    if args.command == "run":
        result = jobs()[args.job](spark, args.data_dir)
        if isinstance(result, tuple):
            result = result[0]
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0

    from trendstream.sources.topic import kafka_topic_stream
    from trendstream.streaming.processor import Processor, database_sinks
    records = kafka_topic_stream(spark, args.bootstrap_servers, args.topic)
    from trendstream.streaming.monitor import BatchMonitor
    sinks = database_sinks(args.jdbc_url, args.jdbc_user, os.environ.get("JDBC_PASSWORD"),
                           args.jdbc_driver) if args.jdbc_url else None
    retention = args.retention_minutes and args.retention_minutes * 60
    Processor(spark, records, spark.read.parquet(args.gazetteer), args.tables or "",
              args.checkpoints, landed_path=args.landed, dry_run=args.dry_run,
              rocksdb_state=args.rocksdb, sink_factory=sinks, retention_seconds=retention,
              monitor=BatchMonitor(keep=0)).run()
    return 0


if __name__ == "__main__":
    sys.exit(main())
