"""Command line: validate a dataset and exit with its gate code.

    python -m assayer validate --tables /data/quality --dataset shop.order_feed --as-of "2026-07-08 00:00:00"

The dataset is opened by its registration in ``dataset_registry``; one without a
reference is the table of its name in the folder. ``--source-type`` and
``--reference`` take the place of what is registered.

Exit status: 0 pass, 1 warnings, 2 a blocking rule failed, 3 the job could not run.
Verdict lines are printed as ``mark rule value expected``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from assayer.config import new_work_dir
from assayer.functions.text import g4
from assayer.operators.policy import read_rules, rules_of
from assayer.operators.registry import current_registry
from assayer.operators.rules import Measurable
from assayer.operators.store import Store
from assayer.plans.validate import validate
from assayer.sources.datasets import open_dataset
from assayer.sources.tables import read_table, table_path

HEADLINES = {0: "PASS", 1: "WARN", 2: "FAIL (blocking)"}


def registered(store: Store, dataset: str, source_type: str | None, reference: str | None) -> Measurable:
    """The dataset behind a registration or behind what is given in its place."""
    if reference is None:
        found = current_registry(store.registry.where(F.col("dataset_id") == dataset)).first()
        if found is None:
            raise LookupError(f"{dataset} has no valid registration")
        source_type, reference = source_type or found.source_type, found.config_reference
    if reference is None:
        source_type, reference = "files", table_path(store.base, dataset.rsplit(".", 1)[-1])
    return open_dataset(store.spark, source_type or "files", reference)


def run_validate(
    spark: SparkSession, tables: str, dataset: str, as_of: str, store_root: str | None, source_type: str | None = None, reference: str | None = None
) -> int:
    store = Store(spark, tables, store_root or new_work_dir(spark, "validate"))
    store.registry = read_table(spark, tables, "dataset_registry")
    rules = rules_of(read_rules(spark, tables), dataset)
    out = validate(spark, registered(store, dataset, source_type, reference), dataset, rules, store, as_of).cache()
    lines = out.orderBy("rule_ord").select(
        F.when(F.col("status") == "pass", F.lit("✓")).otherwise(F.lit("✗")).alias("mark"),
        "rule_name",
        g4(F.col("value")).alias("value"),
        "status",
    )
    for r in lines.toLocalIterator():
        print(f"{r.mark} {r.rule_name:<24} {r.value:>12} {r.status}")
    gate = out.agg(F.max("gate")).first()[0] or 0
    print(HEADLINES[int(gate)])
    return int(gate)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="assayer")
    sub = parser.add_subparsers(dest="command", required=True)
    v = sub.add_parser("validate", help="validate a dataset against its policy and record the run")
    v.add_argument("--tables", required=True, help="folder of <table>.parquet files")
    v.add_argument("--dataset", required=True)
    v.add_argument("--as-of", required=True, help="UTC time, e.g. '2026-07-08 00:00:00'")
    v.add_argument("--store", default=None, help="writable store folder (default: below spark.checkpoint.dir)")
    v.add_argument("--source-type", default=None, help="how to open the dataset (default: as registered)")
    v.add_argument("--reference", default=None, help="where the dataset is (default: as registered)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("assayer").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    try:
        return run_validate(spark, args.tables, args.dataset, args.as_of, args.store, args.source_type, args.reference)
    except Exception as exc:  # any failure to run is reported as exit status 3
        print(f"error: {exc}", file=sys.stderr)
        return 3


if __name__ == "__main__":
    sys.exit(main())
