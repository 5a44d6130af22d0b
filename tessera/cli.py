"""Command line: run a job and store its result, or run the cluster batch job.

    python -m tessera.cli list
    python -m tessera.cli run JOB TABLES_DIR OUTPUT_DIR
    python -m tessera.cli reduce-and-cluster INPUT_DIR MODEL_PATH [--k-svd 300] [--k 100]

``run`` writes the job's DataFrame as Parquet to OUTPUT_DIR (which must not
exist).  The session comes from ``spark-submit`` or, without one, a local
session with the library's defaults.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tessera.plans import examples, images, numeric_rows, pages, posts, purchases
from tessera.plans import ratings, recommend, rentals, streams, vectors
from tessera.session import build_session

MODULES = (examples, images, numeric_rows, pages, posts, purchases, ratings, recommend,
           rentals, streams, vectors)


def jobs() -> dict:
    """Every public function of the plan modules taking ``(spark, tables_dir)`` and
    returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    rc = sub.add_parser("reduce-and-cluster")
    rc.add_argument("input_dir")
    rc.add_argument("model_path")
    rc.add_argument("--k-svd", type=int, default=vectors.SVD_K)
    rc.add_argument("--k", type=int, default=vectors.CLUSTERS)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return
    spark = _session()
    if args.command == "run":
        jobs()[args.job](spark, args.tables_dir).write.parquet(args.output_dir)
    else:
        vectors.reduce_and_cluster(spark, args.input_dir, args.model_path,
                                   k_svd=args.k_svd, k_clusters=args.k).write.format("noop").mode(
            "overwrite").save()


if __name__ == "__main__":
    main()
