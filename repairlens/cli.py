"""Command line: run the daily audit or ingest a delivery.

Examples::

    spark-submit -m repairlens.cli audit --extracts s3a://bucket/2026-01-05 \\
        --store s3a://bucket/audit --run-date 2026-01-05
    python -m repairlens.cli ingest --extracts /data/in --target /data/typed
    python -m repairlens.cli stream steps --landing /data/landing/steps \\
        --mapping /data/ref/operations_mapping.parquet --target /data/steps \\
        --checkpoint /shared/ckpt/steps --every "1 minute"

    spark-submit -m repairlens.cli audit --extracts /in/2026-01-05 --store /audit --format csv \\
        --timestamp-format "dd/MM/yyyy HH:mm:ss" --null-token NA --null-token "" --single-line --history
    python -m repairlens.cli review --store /audit --run-date 2026-01-05 --target /out/review

``--extracts`` is a folder with one table per extract (``<name>.parquet`` or,
with ``--format csv``, ``<name>.csv``). The store keeps snapshots, reports and
run summaries between runs; ``spark.checkpoint.dir`` must name a shared
folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from repairlens.plans.audit import run_audit, update_case_history
from repairlens.plans.findings import review_run
from repairlens.session import build_session
from repairlens.sources.case_store import CaseStore
from repairlens.sources.csv_io import DEFAULT_NA_TOKENS
from repairlens.sources.extracts import ingest_extracts, load_extracts, typed_extract
from repairlens.sources.schemas import EXTRACTS
from repairlens.streaming import status as stream_status
from repairlens.streaming import steps as stream_steps


def _mapping(spark, args):
    if not args.mapping:
        raise SystemExit("--mapping is required for step streams")
    return typed_extract(spark.read.parquet(args.mapping), EXTRACTS["operations_mapping"])


# Stream kinds: the step ingest, row-local findings, their running counts and
# each unit's latest repair status.
STREAMS = {
    "steps": lambda spark, a, trigger: stream_steps.ingest_steps(
        spark, a.landing, _mapping(spark, a), a.target, a.checkpoint, a.format, trigger
    ),
    "findings": lambda spark, a, trigger: stream_steps.stream_row_findings(
        spark, a.landing, _mapping(spark, a), a.target, a.checkpoint, a.format, trigger
    ),
    "counts": lambda spark, a, trigger: stream_steps.stream_findings_counts(
        spark, a.landing, _mapping(spark, a), a.target, a.checkpoint, a.format, trigger
    ),
    "repair-status": lambda spark, a, trigger: stream_status.stream_repair_status(
        spark, a.landing, a.target, a.checkpoint, a.format, trigger
    ),
}


def _add_reading(parser: argparse.ArgumentParser) -> None:
    """Options that say how a delivery is written."""
    parser.add_argument("--extracts", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--timestamp-format", action="append", default=[], help="pattern of timestamps in text; default: ISO")
    parser.add_argument("--null-token", action="append", help="CSV text that stands for a missing value; may be repeated")
    parser.add_argument("--single-line", action="store_true", help="no CSV field holds a line break, so large files can be split")


def _reading(args: argparse.Namespace) -> dict:
    """The same options as arguments of ``load_extracts``."""
    options = {"fmt": args.format, "timestamp_formats": tuple(args.timestamp_format)}
    if args.format == "csv":
        options |= {"na_tokens": tuple(DEFAULT_NA_TOKENS if args.null_token is None else args.null_token), "multi_line": not args.single_line}
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="repairlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    audit = sub.add_parser("audit", help="run the daily audit for one run date")
    _add_reading(audit)
    audit.add_argument("--store", required=True)
    audit.add_argument("--run-date", default=dt.date.today().isoformat())
    audit.add_argument("--history", action="store_true", help="also add the run's new cases to the cumulative history")
    review = sub.add_parser("review", help="write the review sheet of a stored run")
    review.add_argument("--store", required=True)
    review.add_argument("--run-date", required=True)
    review.add_argument("--target", required=True)
    ingest = sub.add_parser("ingest", help="validate a delivery and store it as typed tables")
    _add_reading(ingest)
    ingest.add_argument("--target", required=True)
    stream = sub.add_parser("stream", help="process extract files as they land")
    stream.add_argument("kind", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True, help="folder the extract files land in")
    stream.add_argument("--target", required=True, help="output table (or state folder)")
    stream.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress")
    stream.add_argument("--mapping", help="operations_mapping table, for step streams")
    stream.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    stream.add_argument("--every", help="processing interval such as '1 minute'; default: process what has landed and stop")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "stream":
        trigger = {"processingTime": args.every} if args.every else None
        query = STREAMS[args.kind](spark, args, trigger)
        query.awaitTermination()
        return 0
    if args.command == "audit":
        store = CaseStore(spark, args.store)
        result = run_audit(spark, load_extracts(spark, args.extracts, **_reading(args)), store, args.run_date)
        summary = {
            "run_date": str(result.run_date),
            "previous_run_date": str(result.previous_run_date) if result.previous_run_date else None,
            "step_findings": result.step_findings.count(),
            "unit_findings": result.unit_findings.count(),
            "new_step_cases": result.new_step_cases.count(),
            "new_unit_cases": result.new_unit_cases.count(),
            "critical": result.critical,
        }
        if args.history:
            history = update_case_history(spark, result.step_findings, store, args.run_date)
            summary["history_cases"] = history.count()
        print(json.dumps(summary))
    elif args.command == "review":
        sheet = review_run(CaseStore(spark, args.store).step_cases(), args.run_date)
        sheet.write.mode("overwrite").parquet(args.target)
    else:
        for row in ingest_extracts(spark, args.extracts, args.target, **_reading(args)).collect():
            print(f"{row['table_name']}\t{row['row_count']}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
