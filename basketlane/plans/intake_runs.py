"""The event intake with stored results: events appended, reject records and answers kept.

Batches already answered in an earlier run are skipped (a batch id is ingested once, however
often it is delivered). New events are numbered after the largest stored event id, in order of
arrival, batch id and position. Events, reject records and answers are appended in one commit, so a run
that stops half-way leaves nothing behind and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlane.functions.numbering import number_rows
from basketlane.operators import intake
from basketlane.plans.store import TableStore
from basketlane.session import shared_dir

INTAKE_SCHEMAS = {
    "intake_answers": "batch_id bigint, http_status int, inserted bigint, rejected bigint, error string",
    "intake_rejects": "batch_id bigint, index int, event string, errors array<string>",
}
EVENT_COLUMNS = ["event_id", "user_id", "event_type", "product_id", "event_timestamp"]


def intake_store(spark: SparkSession, folder: str) -> TableStore:
    """The stored tables of the intake (events, answers, rejects) under ``folder``."""
    return TableStore(spark, folder, INTAKE_SCHEMAS)


def ingest(
    spark: SparkSession, batches: DataFrame, users: DataFrame, products: DataFrame, store: TableStore
) -> DataFrame:
    """Ingests the batches not answered before; returns the answers of this run."""
    shared_dir(spark)
    answered = store.read("intake_answers").select("batch_id")
    fresh = batches.join(answered, "batch_id", "left_anti")
    report, events, elems = intake.judged_batches(fresh, users, products, keep=True)
    report = report.checkpoint()
    kept_ids = report.where(F.col("http_status").isin(201, 207)).select("batch_id")
    top = store.read("events").select(F.coalesce(F.max("event_id"), F.lit(0)).alias("m")).first()["m"]
    kept = events.join(kept_ids, "batch_id", "left_semi")
    numbered = number_rows(kept, ["received_at", "batch_id", "index"], "event_id", start=int(top))
    rejects = elems.where(F.size("errors") > 0).join(kept_ids, "batch_id", "left_semi").select(
        "batch_id", "index", F.to_json(F.col("e")).alias("event"), "errors"
    )
    with store.change() as change:
        change.append("events", numbered.select(*EVENT_COLUMNS))
        change.append("intake_rejects", rejects)
        change.append("intake_answers", report)
    elems.unpersist()
    return report
