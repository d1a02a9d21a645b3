"""Command line for the path-to-path jobs.

    PYTHONPATH=. spark-submit gristmill/plans/cli.py weather --observations gsod/ --stations meta/ --output out/
    python -m gristmill.plans.cli --master 'local[8]' word-count-routed --input text/ --output counts/

Run with ``--master`` to start a session of your own; under spark-submit the
submitted session is used.
"""

from __future__ import annotations

import argparse
import json

from gristmill.plans import jobs
from gristmill.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="gristmill")
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="job", required=True)
    wp = sub.add_parser("weather", help="raw observation and station files to enriched Parquet and a report")
    wp.add_argument("--observations", required=True)
    wp.add_argument("--stations", required=True)
    wp.add_argument("--output", required=True)
    wp.add_argument("--on-orphan", default="drop", choices=["drop", "error"])
    ys = sub.add_parser("yearly-stat", help="one yearly statistic over enriched Parquet")
    ys.add_argument("--input", required=True)
    ys.add_argument("--output", required=True)
    ys.add_argument("--stat", default="max_temp_by_year", choices=sorted(jobs.YEARLY_STATS))
    for name in ("word-count", "word-count-gzip", "word-count-routed", "word-count-sharded",
                 "word-count-by-directory", "line-count", "dedup-lines", "top-n-scores", "pack-small-files",
                 "unpack-packed-files", "recompress-text", "merge-year-files", "write-partitioned-by-year",
                 "enriched-to-avro", "ingest-received-files"):
        sp = sub.add_parser(name)
        sp.add_argument("--input", required=True)
        sp.add_argument("--output", required=True)
        sp.add_argument("--n", type=int, default=None, help="shards, top N, output or shard files")
        sp.add_argument("--codec", default="gzip")
    md = sub.add_parser("merge-station-days", help="merge a delivery into the table of latest station-days")
    md.add_argument("--input", required=True)
    md.add_argument("--table", required=True)
    md.add_argument("--received-at", required=True, help="yyyy-MM-dd HH:mm:ss")
    cp = sub.add_parser("compact-parquet-files")
    cp.add_argument("--table", required=True)
    cp.add_argument("--column", default="year")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"gristmill-{args.job}", args.master)
    result = None
    if args.job == "weather":
        result = jobs.weather_pipeline(spark, args.observations, args.stations, args.output, args.on_orphan)
    elif args.job == "yearly-stat":
        jobs.yearly_stat(spark, args.input, args.output, args.stat)
    elif args.job == "merge-station-days":
        result = jobs.merge_station_days(spark, args.input, args.table, args.received_at)
    elif args.job == "compact-parquet-files":
        result = jobs.compact_parquet_files(spark, args.table, args.column)
    else:
        i, o, n = args.input, args.output, args.n
        runs = {
            "word-count": lambda: jobs.word_count(spark, i, o),
            "word-count-gzip": lambda: jobs.word_count(spark, i, o, compression="gzip"),
            "word-count-routed": lambda: jobs.word_count_routed(spark, i, o),
            "word-count-sharded": lambda: jobs.word_count_sharded(spark, i, o, n or 2),
            "word-count-by-directory": lambda: jobs.word_count_by_directory(spark, i, o),
            "line-count": lambda: jobs.line_count(spark, i, o),
            "dedup-lines": lambda: jobs.dedup_lines(spark, i, o),
            "top-n-scores": lambda: jobs.top_n_scores(spark, i, o, n or 2),
            "pack-small-files": lambda: jobs.pack_small_files(spark, i, o, n or 1),
            "unpack-packed-files": lambda: jobs.unpack_packed_files(spark, i, o),
            "recompress-text": lambda: jobs.recompress_text(spark, i, o, args.codec),
            "merge-year-files": lambda: jobs.merge_year_files(spark, i, o, n or 1),
            "write-partitioned-by-year": lambda: jobs.write_partitioned_by_year(spark, i, o),
            "enriched-to-avro": lambda: jobs.enriched_to_avro(spark, i, o),
            "ingest-received-files": lambda: jobs.ingest_received_files(spark, i, o),
        }
        result = runs[args.job]()
    if result is not None:
        print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
