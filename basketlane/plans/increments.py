"""Incremental loads: each run takes in the export files that no earlier run has taken in.

New files are read and judged once, however many runs they make; each run then takes its own rows from there.

A row takes one of three ways. It is rejected, with its reasons, if its table's loader or a declared rule
refuses it. It is stored once every row that it refers to is stored. Until then it waits, and each later run
tries it again.

Beside the stored tables, the store keeps for each of them ``read_<table>``, all raw rows read so far with
their verdict, and ``waiting_<table>``. One commit per run changes all of them, so a run that stops leaves
nothing behind and the next one reads the same files again. Each run adds a folder to a table; where very
many runs have left small folders, ``store.replace(name, store.read(name))`` makes one of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlane.operators.integrity import CHECK_VIOLATIONS_SQL, REFERENCES
from basketlane.operators.validation import SPECS, accepted_raw_sql
from basketlane.plans.refresh import with_reason, without_parent
from basketlane.plans.store import Change, TableStore, kept_tables
from basketlane.tables import LOAD_ORDER, RAW_SCHEMAS

STORED_NAME = dict(LOAD_ORDER)
RUNS_SCHEMA = "period date, table_name string, rows_read bigint, rejected bigint, stored bigint, waiting bigint"


def export_day() -> Column:
    """The day in the name of the export file that a row came from."""
    return F.to_date(F.regexp_extract("src_file", r"(\d{8})", 1), "yyyyMMdd")


def increment_store(spark: SparkSession, folder: str) -> TableStore:
    """The stored tables under ``folder`` with the rows read, the rows waiting and the runs."""
    read = {f"read_{stored}": f"{RAW_SCHEMAS[raw]}, reason string" for raw, stored in LOAD_ORDER}
    waiting = {f"waiting_{stored}": RAW_SCHEMAS[raw] for raw, stored in LOAD_ORDER}
    return TableStore(spark, folder, {**read, **waiting, "load_runs": RUNS_SCHEMA})


def new_files(raw_tables: dict[str, DataFrame], store: TableStore, period: str) -> dict[date, dict[str, list[str]]]:
    """The export files that no run has read: period's first day -> raw table -> file names, oldest first."""
    parts = []
    for raw_name, stored_name in LOAD_ORDER:
        read = store.read(f"read_{stored_name}").select("src_file").distinct()
        files = raw_tables[raw_name].select("src_file").distinct().join(read, "src_file", "left_anti")
        parts.append(files.select(F.trunc(export_day(), period).alias("period"), F.lit(raw_name).alias("raw"), "src_file"))
    found: dict[date, dict[str, list[str]]] = defaultdict(lambda: defaultdict(list))
    for row in sorted(reduce(DataFrame.unionByName, parts).collect()):
        found[row["period"]][row["raw"]].append(row["src_file"])
    return found


def _load_order() -> Column:
    """A row's place by export day, then ``load_seq``, as one number: Spark finds its minimum per key without sorting rows."""
    return F.unix_date(export_day()).cast("decimal(10,0)") * F.lit(Decimal(10**20)) + F.coalesce("load_seq", F.lit(-1))


def judged_files(
    raw: DataFrame, raw_name: str, files: list[str], earlier: DataFrame, period: str, keep: Callable[..., DataFrame]
) -> tuple[DataFrame, dict[date, tuple[int, int]]]:
    """The rows of ``files`` with ``reason``, empty if accepted, and their ``period``; also per period how many there are and how many are rejected.

    A key belongs to the row that held it first, by day and load order, so the verdicts don't depend on how days are
    grouped into runs. Rows of neighbouring days lie side by side in the exports. They are dealt out anew, so that
    all tasks share the work of each period.
    """
    fresh = raw.where(F.col("src_file").isin(files)).withColumn("load_order", _load_order())
    # only keys that come again matter: new keys are few, so the long history is filtered where it lies
    seen = {c: earlier.select(c).join(fresh.select(c), c, "left_semi") for c, _ in SPECS[raw_name].unique}
    judged = with_reason(fresh, raw_name, keep, seen, "load_order").drop("load_order")
    judged = keep(judged.withColumn("period", F.trunc(export_day(), period)).repartition("load_seq"), "period")
    counts = judged.groupBy("period").agg(F.count(F.lit(1)), F.count_if(F.col("reason") != "")).collect()
    return judged, {first_day: (rows, rejected) for first_day, rows, rejected in counts}


def load_period(judged: dict[str, tuple[DataFrame, dict[date, tuple[int, int]]]], store: TableStore, period: date) -> None:
    """One run: takes in the rows of ``period`` from ``judged`` (see ``judged_files``), in one commit of all tables.

    Tables are worked on side by side, each as soon as its parents are stored.
    """
    with store.change() as change, kept_tables(store.spark, f"{store.root}/staging") as keep, ThreadPoolExecutor(len(LOAD_ORDER)) as pool:
        loaded: dict[str, Future[tuple[int, int, int, int]]] = {}

        def load(raw_name: str) -> tuple[int, int, int, int]:
            stored_name, accepted = STORED_NAME[raw_name], None
            rows, counts = judged.get(raw_name, (None, {}))
            read, rejected = counts.get(period, (0, 0))
            if read:
                taken = change.append(f"read_{stored_name}", rows.where(F.col("period") == F.lit(period)).drop("period"))
                accepted = taken.where("reason = ''").drop("reason")
            parents = {parent for child, _, parent, _ in REFERENCES if child == raw_name}
            grown = [parent for parent in parents if loaded[parent].result()[2]]
            if accepted is None and not grown:
                return read, rejected, 0, change.read(f"waiting_{stored_name}").count()
            if not parents:
                change.append(stored_name, accepted.select(*SPECS[raw_name].typed()))
                return read, rejected, read - rejected, 0
            return read, rejected, *_store_ready(change, raw_name, accepted, keep)

        for raw_name, _ in LOAD_ORDER:
            loaded[raw_name] = pool.submit(load, raw_name)
        report = [(period, stored_name, *loaded[raw_name].result()) for raw_name, stored_name in LOAD_ORDER]
        change.append("load_runs", store.spark.createDataFrame(report, RUNS_SCHEMA).coalesce(1))


def _store_ready(change: Change, raw_name: str, accepted: DataFrame | None, keep: Callable[..., DataFrame]) -> tuple[int, int]:
    """Stores those of the accepted and the waiting rows whose parents are stored; the others wait.

    Returns how many rows were stored and how many wait.
    """
    stored_name, waiting_name = STORED_NAME[raw_name], f"waiting_{STORED_NAME[raw_name]}"
    ready = change.read(waiting_name)
    columns = ready.columns
    ready = ready if accepted is None else ready.unionByName(accepted)
    placed = without_parent(ready, raw_name, change, keep).withColumn("waits", F.col("orphan") != "")
    # counting reads the references only, which costs less than holding whole rows in memory
    stored, waiting = placed.agg(F.count_if(~F.col("waits")), F.count_if("waits")).first()
    if stored:
        change.append(stored_name, placed.where("not waits").select(*SPECS[raw_name].typed()))
    if waiting:
        change.replace(waiting_name, placed.where("waits").select(*columns))
    else:
        change.clear(waiting_name)
    return stored, waiting


def incremental_load(spark: SparkSession, raw_tables: dict[str, DataFrame], out: str, period: str = "quarter") -> DataFrame:
    """Loads the new export files, one run per ``period`` of their days, oldest first.

    Returns one row per run and table, those of earlier calls included. Files that turn up later for a period
    already loaded get a run of their own. How days are grouped into runs doesn't change what is stored in the end.
    """
    store = increment_store(spark, f"{out}/tables")
    found = new_files(raw_tables, store, period)
    files = {raw: [name for by_table in found.values() for name in by_table.get(raw, [])] for raw, _ in LOAD_ORDER}
    with kept_tables(spark, f"{store.root}/staging") as keep:

        def judge(raw: str) -> tuple[DataFrame, dict[date, tuple[int, int]]]:
            return judged_files(raw_tables[raw], raw, files[raw], store.read(f"read_{STORED_NAME[raw]}"), period, keep)

        # no table's verdict depends on another table, so Spark gets their jobs side by side
        given = [raw for raw in files if files[raw]]
        with ThreadPoolExecutor(len(LOAD_ORDER)) as pool:
            judged = dict(zip(given, pool.map(judge, given), strict=True))
        for first_day in found:
            load_period(judged, store, first_day)
    return store.read("load_runs")


def rejected_rows(store: TableStore) -> DataFrame:
    """Every rejected row: table_name, src_file, load_seq, reason."""
    parts = [
        store.read(f"read_{stored}").where("reason <> ''").select(F.lit(stored).alias("table_name"), "src_file", "load_seq", "reason")
        for _, stored in LOAD_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) of the runs by quarter: a row is stored in the latest of its own quarter and
# those in which its parents are stored.
_DAY = r"strptime(regexp_extract(src_file, '\d{8}'), '%Y%m%d')"
_BY_DAY = ", ".join(
    f"{raw} AS (SELECT * REPLACE (row_number() OVER (ORDER BY {_DAY}, load_seq) AS load_seq), "
    f"date_trunc('quarter', {_DAY}) AS q FROM main.{raw})"
    for raw, _ in LOAD_ORDER
)
_ACCEPTED = ", ".join(
    f"ok_{stored} AS (SELECT * FROM ({accepted_raw_sql(raw)}) WHERE load_seq NOT IN "
    f"(SELECT load_seq FROM ({CHECK_VIOLATIONS_SQL}) WHERE table_name = '{raw}'))"
    for raw, stored in LOAD_ORDER
)
INCREMENTAL_LOAD_SQL = f"""
WITH {_BY_DAY}, {_ACCEPTED},
in_users AS (SELECT user_id, q, q AS run_in FROM ok_users),
in_products AS (SELECT product_id, q, q AS run_in FROM ok_products),
in_orders AS (SELECT order_id, r.q, CASE WHEN u.run_in IS NOT NULL THEN greatest(r.q, u.run_in) END AS run_in
  FROM ok_orders r LEFT JOIN in_users u USING (user_id)),
in_order_items AS (SELECT r.q, CASE WHEN o.run_in IS NOT NULL AND p.run_in IS NOT NULL THEN greatest(r.q, o.run_in, p.run_in) END AS run_in
  FROM ok_order_items r LEFT JOIN in_orders o USING (order_id) LEFT JOIN in_products p USING (product_id)),
in_events AS (SELECT r.q, CASE WHEN u.run_in IS NOT NULL AND (r.product_id IS NULL OR p.run_in IS NOT NULL)
    THEN greatest(r.q, u.run_in, coalesce(p.run_in, r.q)) END AS run_in
  FROM ok_events r LEFT JOIN in_users u USING (user_id) LEFT JOIN in_products p USING (product_id)),
given AS ({" UNION ALL ".join(f"SELECT '{stored}' AS name, q FROM {raw}" for raw, stored in LOAD_ORDER)}),
placed AS ({" UNION ALL ".join(f"SELECT '{stored}' AS name, q, run_in FROM in_{stored}" for _, stored in LOAD_ORDER)}),
runs AS (SELECT * FROM (SELECT DISTINCT q AS run FROM given), (SELECT DISTINCT name FROM given))
SELECT CAST(run AS DATE) AS period, name AS table_name,
  (SELECT count(*) FROM given g WHERE g.name = r.name AND q = run) AS rows_read,
  (SELECT count(*) FROM given g WHERE g.name = r.name AND q = run)
    - (SELECT count(*) FROM placed p WHERE p.name = r.name AND q = run) AS rejected,
  (SELECT count(*) FROM placed p WHERE p.name = r.name AND run_in = run) AS stored,
  (SELECT count(*) FROM placed p WHERE p.name = r.name AND q <= run AND (run_in IS NULL OR run_in > run)) AS waiting
FROM runs r
"""
