"""Command-line entry for the two batch jobs (for ``spark-submit``).

    python -m itemflow.cli similarity cos --prefs PREF_DIR --out SIM_DIR
    python -m itemflow.cli recommend 5000 20 --prefs PREF_DIR --sims SIM_DIR --out REC_DIR

Arguments are checked before a Spark session is started: the similarity job
takes exactly one method name (only ``cos`` is defined), the recommendation
job exactly two integers (neighbours, which does not change the result, and
top N). Each job replaces its output folder.
"""

from __future__ import annotations

import argparse
import sys

from itemflow.plans.jobs import check_counts, check_method


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="itemflow")
    sub = parser.add_subparsers(dest="job", required=True)
    s = sub.add_parser("similarity", help="preference text -> item similarity text")
    s.add_argument("method")
    s.add_argument("--prefs", required=True)
    s.add_argument("--out", required=True)
    r = sub.add_parser("recommend", help="preference and similarity text -> top N per user")
    r.add_argument("num")
    r.add_argument("top_n")
    r.add_argument("--prefs", required=True)
    r.add_argument("--sims", required=True)
    r.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.job == "similarity":
        check_method(args.method)
    else:
        try:
            args.num, args.top_n = check_counts(int(args.num), int(args.top_n))
        except ValueError as e:
            parser.error(f"num and topN must be integers: {e}")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    from pyspark.sql import SparkSession

    from itemflow.plans import jobs
    from itemflow.sources.lines import read_text_lines

    spark = SparkSession.builder.appName(f"itemflow-{args.job}").getOrCreate()
    prefs = read_text_lines(spark, args.prefs)
    if args.job == "similarity":
        jobs.similarity_job(prefs, args.out, args.method, inputs=[args.prefs])
    else:
        jobs.recommendation_job(
            prefs, read_text_lines(spark, args.sims), args.out, args.num, args.top_n, inputs=[args.prefs, args.sims]
        )
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
