"""Command line: run a job over raw input files on the current Spark cluster.

    python -m kestrel wordcount INPUT OUTPUT
    python -m kestrel station-means INPUT OUTPUT [--missing-zero]
    python -m kestrel station-tmax INPUT OUTPUT
    python -m kestrel station-series INPUT OUTPUT [--missing-zero]
    python -m kestrel pagerank INPUT OUTPUT [--profile P] [--iterations N] [--strategy S] [--top K]
    python -m kestrel store-graph INPUT GRAPH
    python -m kestrel rank-graph GRAPH OUTPUT [--iterations N] [--strategy S] [--top K]
    python -m kestrel classify {training,prediction} INPUT MODEL OUTPUT [--single-file]

INPUT is a file, folder or glob on any Hadoop file system; text inputs may be
bz2- or gzip-compressed. OUTPUT receives text part files in the job's report
layout. GRAPH is a folder that keeps a parsed dump for any number of rankings.
Run it with ``spark-submit`` or plain ``python``; the session's ``spark.checkpoint.dir``
must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import readings as rd
from kestrel.operators import text as tx
from kestrel.plans import classify as cj
from kestrel.plans.graph import rank_page_records, rank_stored_graph, store_pages
from kestrel.session import build_session
from kestrel.sources.observations import read_observation_slots
from kestrel.sources.pages import read_page_dump
from kestrel.sources.readings import read_readings_csv, type_readings
from kestrel.sources.reports import write_report
from kestrel.sources.tables import read_table
from kestrel.sources.text import read_lines

# Report layout of each ranking profile's top-k lines.
PAGERANK_LAYOUTS = {"standard": "key_value", "matrix": "key_value",
                    "adjacency": "value_key", "open": "tuple"}


def wordcount(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    counts = tx.word_count(read_lines(spark, args.input))
    write_report(counts, args.output, "key_value", "word", "n")
    return counts


def station_means(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    readings = type_readings(read_readings_csv(spark, args.input))
    means = rd.station_min_max_means(readings, 0.0 if args.missing_zero else None)
    write_report(means, args.output, "means")
    return means


def station_tmax(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    means = rd.station_mean(type_readings(read_readings_csv(spark, args.input)), "TMAX")
    write_report(means, args.output, "key_value", "station", "mean")
    return means


def station_series(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    readings = type_readings(read_readings_csv(spark, args.input))
    series = rd.station_series(readings, 0.0 if args.missing_zero else None)
    write_report(series, args.output, "series")
    return series


def pagerank(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    top = rank_page_records(read_page_dump(spark, args.input), args.profile, args.iterations,
                            args.top, strategy=args.strategy)
    write_report(top, args.output, PAGERANK_LAYOUTS[args.profile], "name", "rank",
                 order_by=[F.col("rank").desc(), F.col("name").asc()])
    return top


def store_graph(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store_pages(read_page_dump(spark, args.input), args.graph)
    return read_table(spark, args.graph, "vertices")


def rank_graph(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    ranks = rank_stored_graph(spark, args.graph, args.iterations, args.strategy)
    top = tx.top_k(ranks.join(read_table(spark, args.graph, "vertices"), "id").select("name", "rank"), "rank", args.top, ("name",))
    write_report(top, args.output, "key_value", "name", "rank", order_by=[F.col("rank").desc(), F.col("name").asc()])
    return top


def classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    obs = read_observation_slots(spark, args.input)
    if args.mode == "training":
        return cj.train_from_observations(obs, args.model, args.output)
    if args.mode == "prediction":
        return cj.predict_from_observations(obs, args.model, args.output, args.single_file)
    raise ValueError(f"unknown mode {args.mode!r}: use one of {cj.MODES}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="kestrel", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name, fn, extra in [("wordcount", wordcount, ()), ("station-tmax", station_tmax, ()),
                            ("station-means", station_means, ("--missing-zero",)),
                            ("station-series", station_series, ("--missing-zero",))]:
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
        for flag in extra:
            s.add_argument(flag, action="store_true")
        s.set_defaults(run=fn)
    s = sub.add_parser("store-graph")
    s.add_argument("input")
    s.add_argument("graph")
    s.set_defaults(run=store_graph)
    for name, source, fn in [("pagerank", "input", pagerank), ("rank-graph", "graph", rank_graph)]:
        s = sub.add_parser(name)
        s.add_argument(source)
        s.add_argument("output")
        if name == "pagerank":
            s.add_argument("--profile", choices=sorted(PAGERANK_LAYOUTS), default="standard")
        s.add_argument("--iterations", type=int, default=10)
        s.add_argument("--strategy", choices=("row", "column"), default="column")
        s.add_argument("--top", type=int, default=100)
        s.set_defaults(run=fn)
    s = sub.add_parser("classify")
    s.add_argument("mode")
    s.add_argument("input")
    s.add_argument("model")
    s.add_argument("output")
    s.add_argument("--single-file", action="store_true")
    s.set_defaults(run=classify)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    args = parser().parse_args(argv)
    session = spark or SparkSession.getActiveSession() or build_session()
    return args.run(session, args)


if __name__ == "__main__":
    main(sys.argv[1:])
