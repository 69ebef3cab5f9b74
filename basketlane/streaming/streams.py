"""The streaming jobs: validated loads, revenue and funnel views, the intake and feed files.

Each job reads its raw input as a file stream (in load or arrival order), handles every
micro-batch with ``foreachBatch`` and keeps its state in ``BatchState`` datasets:

* keyed loads remember the key values of earlier batches, so a key first held in an earlier
  batch makes a later row a repeat (the first holder keeps the key even when invalid);
* the views (daily revenue, funnel) are recomputed from the stored accepted rows, so late rows
  update their own day whatever their age and nothing is dropped for lateness;
* the intake remembers answered batch ids and numbers new events after all earlier ones;
* the feed processor remembers audited files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlane.functions.numbering import number_rows
from basketlane.operators import behaviour, feeds, intake, revenue
from basketlane.operators.validation import SPECS, LoadSpec, annotate
from basketlane.session import shared_dir
from basketlane.streaming.micro_batches import BatchState, file_stream, run_available
from basketlane.tables import RAW_SCHEMAS, STORED_SCHEMAS

REPORT_SCHEMA = "load_seq bigint, {key} bigint, is_valid boolean, validation_errors string"


def _key_schema(spec: LoadSpec, column: str) -> str:
    kind = "string" if column == "email" else "bigint"
    return f"{column} {kind}"


def validate_stream(spark: SparkSession, stream: DataFrame, spec: LoadSpec, folder: str) -> BatchState:
    """Validates a raw load table arriving as a stream: per batch, writes the report, the accepted
    typed rows, the rejected rows with messages and the keys seen."""
    state = BatchState(spark, f"{folder}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = {c: state.read(f"keys_{c}", _key_schema(spec, c), before=batch_id) for c, _ in spec.unique}
        judged = annotate(batch, spec, seen).persist()
        try:
            state.write("report", judged.select("load_seq", spec.key, "is_valid", "validation_errors"), batch_id)
            state.write("accepted", judged.where("is_valid").select(*spec.typed()), batch_id)
            state.write(
                "rejected", judged.where(~F.col("is_valid")).drop("is_valid"), batch_id
            )
            for c, _ in spec.unique:
                state.write(f"keys_{c}", judged.where(F.col(c).isNotNull()).select(c).distinct(), batch_id)
        finally:
            judged.unpersist()

    run_available(stream, handle, f"{folder}/checkpoint")
    return state


def _raw_stream(spark: SparkSession, root: str, table: str, max_files: int | None) -> DataFrame:
    return file_stream(spark, root, table, RAW_SCHEMAS[table], max_files)


def validate_events_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Validates behaviour events as event files arrive; returns the report over all batches."""
    spec = SPECS["user_events"]
    state = validate_stream(spark, _raw_stream(spark, source, "user_events", max_files), spec, folder)
    return state.read("report", REPORT_SCHEMA.format(key="event_id"))


def daily_revenue_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Daily paid revenue kept current over order files read as a stream."""
    spec = SPECS["shop_orders"]
    state = validate_stream(spark, _raw_stream(spark, source, "shop_orders", max_files), spec, folder)
    return revenue.daily_revenue(state.read("accepted", STORED_SCHEMAS["orders"]))


def conversion_funnel_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """The view, cart and purchase funnel kept current over event files read as a stream."""
    spec = SPECS["user_events"]
    state = validate_stream(spark, _raw_stream(spark, source, "user_events", max_files), spec, folder)
    return behaviour.conversion_funnel(state.read("accepted", STORED_SCHEMAS["events"]))


ANSWER_SCHEMA = "batch_id bigint, http_status int, inserted bigint, rejected bigint, error string"
REJECT_SCHEMA = "batch_id bigint, index int, event string, errors array<string>"
EVENT_SCHEMA = STORED_SCHEMAS["events"]


def event_batch_ingest_stream(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    products: DataFrame,
    stored_events: DataFrame,
    folder: str,
    max_files: int | None = None,
) -> DataFrame:
    """The event intake over batches arriving as a stream; returns the answers of all batches.

    A batch id answered in an earlier micro-batch is ignored; new events are numbered after the
    stored events and the events ingested by earlier micro-batches, so ids stay gap-free.
    """
    shared_dir(spark)
    state = BatchState(spark, f"{folder}/state")
    base = stored_events.select(F.coalesce(F.max("event_id"), F.lit(0)).alias("m")).first()["m"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        answered = state.read("answers", ANSWER_SCHEMA, before=batch_id).select("batch_id")
        fresh = batch.join(answered, "batch_id", "left_anti")
        report, events, elems = intake.judged_batches(fresh, users, products, keep=True)
        report = report.checkpoint()
        kept_ids = report.where(F.col("http_status").isin(201, 207)).select("batch_id")
        earlier = state.read("events", EVENT_SCHEMA, before=batch_id)
        top = earlier.select(F.coalesce(F.max("event_id"), F.lit(base)).alias("m")).first()["m"]
        kept = events.join(kept_ids, "batch_id", "left_semi")
        numbered = number_rows(kept, ["received_at", "batch_id", "index"], "event_id", start=int(top))
        state.write("events", numbered.select(*[f.split()[0] for f in EVENT_SCHEMA.split(", ")]), batch_id)
        rejects = elems.where(F.size("errors") > 0).join(kept_ids, "batch_id", "left_semi").select(
            "batch_id", "index", F.to_json(F.col("e")).alias("event"), "errors"
        )
        state.write("rejects", rejects, batch_id)
        state.write("answers", report, batch_id)
        elems.unpersist()

    stream = file_stream(spark, source, "event_batches", RAW_SCHEMAS["event_batches"], max_files)
    run_available(stream, handle, f"{folder}/checkpoint")
    return state.read("answers", ANSWER_SCHEMA)


def feed_file_stream(
    spark: SparkSession, source: str, jobs: DataFrame, folder: str, max_files: int | None = None
) -> DataFrame:
    """Feed-file processing over files arriving as a stream; each file is audited and routed
    once. Returns every streamed file's status.

    A file whose run hasn't ended when it arrives stays waiting. Each start of the job first takes up the
    files whose runs have ended since, as a batch with a negative id of its own.
    """
    state = BatchState(spark, f"{folder}/state")
    files_schema = RAW_SCHEMAS["feed_files"]

    def settle(files: DataFrame, batch_id: int) -> None:
        """Audits and routes those of ``files`` that have a completed run and no audit yet."""
        audited = state.read("audit", "file string", besides=batch_id).select(F.col("file").alias("file_name"))
        due = feeds.finished_runs(jobs).select("file_name").distinct().join(audited, "file_name", "left_anti")
        done = files.join(due, "file_name", "left_semi")
        audit = feeds.feed_job_audit(done, jobs)
        routed = done.join(audit.select(F.col("file").alias("file_name"), "input_processor.status"), "file_name")
        state.write(
            "routed",
            routed.select("file_name", "content", F.when(F.col("status") == "error", "error").otherwise("ok").alias("destination")),
            batch_id,
        )
        state.write("audit", audit, batch_id)  # last: a stopped sweep is repeated under the same id

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = state.read("files", files_schema, before=batch_id).select("file_name")
        fresh = batch.dropDuplicates(["file_name"]).join(earlier, "file_name", "left_anti")
        state.write("files", fresh, batch_id)
        settle(fresh, batch_id)
        state.write("settled", spark.range(1), batch_id)

    settled = state.batches("settled")
    if settled:  # a batch that was stopped half-way is repeated by the stream itself
        arrived = spark.read.schema(f"{files_schema}, batch bigint").parquet(state.path("files"))
        settle(arrived.where(F.col("batch").isin(settled)).drop("batch"), min(0, *state.batches("audit"), 0) - 1)
    stream = file_stream(spark, source, "feed_files", files_schema, max_files)
    run_available(stream, handle, f"{folder}/checkpoint")
    return feeds.feed_file_processing(state.read("files", files_schema), jobs)
