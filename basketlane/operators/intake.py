"""The JSON event intake: posted batches of events are checked, judged and appended.

A batch body must be a non-empty JSON array. Each element is judged on its own (required keys,
event type, ISO timestamp, integer-like ids); a batch whose valid elements would break a
stored rule (unknown user or product, boolean id) is refused whole. Bodies are parsed once
into Variant values, so a key that is absent is told apart from one holding JSON null, and
elements are exploded in place: a batch's events never leave the task that read the batch
until they are grouped by batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlane.functions import rules as R
from basketlane.functions import sql_rules as S
from basketlane.functions.numbering import number_rows

BODY_ERROR = "Request body must be a JSON array of events"
EMPTY_ERROR = "Events array cannot be empty"
DATABASE_ERROR = "Database error"
REQUIRED = ["user_id", "event_type", "event_timestamp"]

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def distinct_batches(batches: DataFrame) -> DataFrame:
    """One row per batch id (repeated deliveries of a batch are identical copies)."""
    return batches.dropDuplicates(["batch_id"])


def _events_array(body: Column) -> Column:
    """The body's elements as array<variant>; null unless the body is one JSON array."""
    t = R.strip(body)
    framed = t.startswith("[") & t.endswith("]")
    # the parser ignores what follows the first value; inside another one, anything left over shows
    outer = F.try_parse_json(F.concat(F.lit('{"body":['), body, F.lit("]}")))
    alone = (F.size(F.try_variant_get(outer, "$", "map<string,variant>")) == 1) & (
        F.size(F.try_variant_get(outer, "$.body", "array<variant>")) == 1
    )
    return F.when(framed & alone, F.try_variant_get(outer, "$.body[0]", "array<variant>"))


def parsed_batches(batches: DataFrame) -> DataFrame:
    """Distinct batches with ``arr`` (elements, or null for a body that is not a JSON array).

    Of a key that an object repeats the last value counts, for which the session is set.
    """
    batches.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return distinct_batches(batches).withColumn("arr", _events_array(F.col("body")))


def body_verdicts(parsed: DataFrame) -> DataFrame:
    """Per batch: accepted, element count and the body error."""
    arr = F.col("arr")
    return parsed.select(
        "batch_id",
        F.coalesce(F.size(arr) > 0, F.lit(False)).alias("accepted"),
        F.when(arr.isNotNull(), F.size(arr)).cast("int").alias("events"),
        F.when(arr.isNull(), F.lit(BODY_ERROR)).when(F.size(arr) == 0, F.lit(EMPTY_ERROR)).alias("error"),
    )


def event_batch_bodies(batches: DataFrame) -> DataFrame:
    """Decides for each posted batch whether its body is a non-empty JSON array of events."""
    return body_verdicts(parsed_batches(batches))


def _field(e: Column, key: str) -> Column:
    return F.try_variant_get(e, f"$.{key}", "variant")


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _integer_like(v: Column) -> Column:
    """JSON number, boolean, or a string of optional sign and digits (spaces around allowed)."""
    t = _vtype(v)
    text = F.try_variant_get(v, "$", "string")
    return F.coalesce(
        t.rlike(_NUMBER_TYPE) | (t == "BOOLEAN") | ((t == "STRING") & text.rlike(_INTEGER_TEXT)), F.lit(False)
    )


def element_errors(e: Column) -> Column:
    """The intake's messages for one element, in order (empty when valid)."""
    is_object = F.coalesce(_vtype(e).startswith("OBJECT"), F.lit(False))
    present = {k: is_object & _field(e, k).isNotNull() for k in REQUIRED}
    etype = F.try_variant_get(e, "$.event_type", "string")
    ts = _field(e, "event_timestamp")
    ts_ok = F.coalesce(
        (_vtype(ts) == "STRING") & R.is_timestamp(F.try_variant_get(ts, "$", "string")), F.lit(False)
    )
    pid = _field(e, "product_id")
    pid_null = F.coalesce(pid.isNull() | F.is_variant_null(pid), F.lit(True))
    checks: list[tuple[Column, str]] = [(present[k], f"Missing required field: {k}") for k in REQUIRED]
    checks += [
        (~present["event_type"] | R.is_one_of(etype, R.EVENT_TYPES),
         f"Invalid event_type. Must be one of {R.quoted_list(R.EVENT_TYPES)}"),
        (~present["event_timestamp"] | ts_ok, "Invalid timestamp format. Must be ISO8601"),
        (~present["user_id"] | _integer_like(_field(e, "user_id")), "user_id must be an integer"),
        (~is_object | pid_null | _integer_like(pid), "product_id must be an integer"),
    ]
    return R.error_list(checks)


def elements(parsed: DataFrame) -> DataFrame:
    """One row per element of every accepted body: batch_id, received_at, index, e, errors."""
    accepted = parsed.where(F.size("arr") > 0)
    exploded = accepted.select("batch_id", "received_at", F.posexplode("arr").alias("index", "e"))
    return exploded.withColumn("errors", element_errors(F.col("e"))).withColumn("index", F.col("index").cast("int"))


def validate_event_payloads(batches: DataFrame) -> DataFrame:
    """Per element of each accepted body: index, is_valid and the ordered error list."""
    return elements(parsed_batches(batches)).select(
        "batch_id", "index", (F.size("errors") == 0).alias("is_valid"), "errors"
    )


def _integer_value(v: Column) -> Column:
    """An integer-like id as bigint: numbers round half away from zero, strings are parsed."""
    t = _vtype(v)
    number = F.round(F.try_variant_get(v, "$", "decimal(38,10)"), 0)
    text = R.strip(F.try_variant_get(v, "$", "string"))
    return F.when(t.rlike(_NUMBER_TYPE), number.try_cast("bigint")).when(t == "STRING", text.try_cast("bigint"))


def typed_events(valid: DataFrame) -> DataFrame:
    """Valid elements as event rows, with flags for values no stored table would accept."""
    uid, pid = _field(F.col("e"), "user_id"), _field(F.col("e"), "product_id")
    pid_null = F.coalesce(pid.isNull() | F.is_variant_null(pid), F.lit(True))
    return valid.select(
        "batch_id",
        "received_at",
        "index",
        _integer_value(uid).alias("user_id"),
        F.try_variant_get(F.col("e"), "$.event_type", "string").alias("event_type"),
        F.when(~pid_null, _integer_value(pid)).alias("product_id"),
        R.local_timestamp(F.try_variant_get(F.col("e"), "$.event_timestamp", "string")).alias("event_timestamp"),
        (_vtype(uid) == "BOOLEAN").alias("__bool_user"),
        (~pid_null & (_vtype(pid) == "BOOLEAN")).alias("__bool_product"),
        pid_null.alias("__no_product"),
    )


def judged_batches(
    batches: DataFrame, users: DataFrame, products: DataFrame, keep: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(report, valid events, judged elements) of the intake over ``batches``.

    ``users`` and ``products`` are the accepted (stored) rows whose ids events may reference.
    With ``keep`` the judged elements are persisted, so that a caller writing several outputs
    judges each element once; the caller unpersists them.
    """
    parsed = parsed_batches(batches)
    bodies = body_verdicts(parsed)
    elems = elements(parsed)
    if keep:
        elems = elems.persist()
    valid = typed_events(elems.where(F.size("errors") == 0))
    known_users = users.select(F.col("user_id").alias("__uid"), F.lit(True).alias("__user_ok")).distinct()
    known_products = products.select(F.col("product_id").alias("__pid"), F.lit(True).alias("__product_ok")).distinct()
    checked = (
        valid.join(known_users, F.col("user_id") == F.col("__uid"), "left")
        .join(known_products, F.col("product_id") == F.col("__pid"), "left")
        .withColumn(
            "__breaks",
            F.col("__bool_user")
            | F.col("__bool_product")
            | F.col("__user_ok").isNull()
            | (~F.col("__no_product") & F.col("__product_ok").isNull()),
        )
    )
    per_batch = (
        elems.select("batch_id", (F.size("errors") > 0).alias("bad"))
        .groupBy("batch_id")
        .agg(F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("n_ok"))
    )
    broken = checked.where("__breaks").select("batch_id").distinct().withColumn("broken", F.lit(True))
    report = (
        bodies.join(per_batch, "batch_id", "left")
        .join(broken, "batch_id", "left")
        .select(
            "batch_id",
            F.when(~F.col("accepted"), 400).when(F.col("broken").isNotNull(), 500)
            .when(F.col("n_bad") == 0, 201).otherwise(207).cast("int").alias("http_status"),
            F.when(F.col("accepted") & F.col("broken").isNull(), F.col("n_ok")).otherwise(F.lit(0)).cast("bigint").alias("inserted"),
            F.when(F.col("accepted") & F.col("broken").isNull(), F.col("n_bad")).cast("bigint").alias("rejected"),
            F.when(~F.col("accepted"), F.col("error")).when(F.col("broken").isNotNull(), F.lit(DATABASE_ERROR)).alias("error"),
        )
    )
    events = checked.drop("__uid", "__pid", "__user_ok", "__product_ok", "__bool_user", "__bool_product", "__no_product", "__breaks")
    return report, events, elems


def event_batch_ingest(batches: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Per distinct batch: http_status, inserted, rejected and error, as the intake answers."""
    return judged_batches(batches, users, products)[0]


def _answered(report: DataFrame) -> DataFrame:
    return report.where(F.col("http_status").isin(201, 207)).select("batch_id")


def event_batch_rejects(batches: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Reject records: each invalid element of a batch answered 201 or 207, with its reasons."""
    report, _, elems = judged_batches(batches, users, products)
    return elems.where(F.size("errors") > 0).join(_answered(report), "batch_id", "left_semi").select(
        "batch_id", "index", F.to_json(F.col("e")).alias("event"), "errors"
    )


def ingested_event_rows(
    batches: DataFrame, users: DataFrame, products: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """The events the intake appends, numbered after the largest stored event id without gaps,
    in order of received_at, batch_id and index."""
    report, events, _ = judged_batches(batches, users, products)
    kept = events.join(_answered(report), "batch_id", "left_semi")
    top = stored_events.select(F.coalesce(F.max("event_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = number_rows(kept, ["received_at", "batch_id", "index"], "event_id", start=int(top))
    return numbered.select(
        "event_id", "batch_id", "index", "user_id", "event_type", "product_id", "event_timestamp"
    )


# Reference SQL (DuckDB dialect, JSON functions) over the raw tables, for tests.
def _int_like_sql(path: str) -> str:
    t = f"json_type(e, '{path}')"
    return (
        f"({t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') OR ({t} = 'VARCHAR' AND "
        f"regexp_matches(e ->> '{path}', '^\\s*[+-]?\\d+\\s*$')))"
    )


def _int_value_sql(path: str) -> str:
    t = f"json_type(e, '{path}')"
    return (
        f"(CASE WHEN {t} = 'VARCHAR' THEN try_cast(trim(e ->> '{path}') AS BIGINT) "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(round(CAST(e ->> '{path}' AS DOUBLE)) AS BIGINT) END)"
    )


_TYPES_SQL = ", ".join(f"'{t}'" for t in R.EVENT_TYPES)
_HAS = "coalesce(json_type(e) = 'OBJECT' AND json_exists(e, '$.{k}'), false)"
_ERRORS_SQL = (
    "list_filter(["
    + ", ".join(f"CASE WHEN NOT {_HAS.format(k=k)} THEN 'Missing required field: {k}' END" for k in REQUIRED)
    + f", CASE WHEN {_HAS.format(k='event_type')} AND NOT coalesce(json_type(e, '$.event_type') = 'VARCHAR' AND "
    f"(e ->> '$.event_type') IN ({_TYPES_SQL}), false) THEN "
    f"'Invalid event_type. Must be one of {R.quoted_list(R.EVENT_TYPES).replace(chr(39), chr(39) * 2)}' END"
    f", CASE WHEN {_HAS.format(k='event_timestamp')} AND NOT coalesce(json_type(e, '$.event_timestamp') = 'VARCHAR' AND "
    f"{S.is_ts(chr(40) + 'e ->> ' + chr(39) + '$.event_timestamp' + chr(39) + chr(41))}, false) THEN "
    "'Invalid timestamp format. Must be ISO8601' END"
    f", CASE WHEN {_HAS.format(k='user_id')} AND NOT coalesce({_int_like_sql('$.user_id')}, false) "
    "THEN 'user_id must be an integer' END"
    f", CASE WHEN {_HAS.format(k='product_id')} AND json_type(e, '$.product_id') <> 'NULL' AND NOT "
    f"coalesce({_int_like_sql('$.product_id')}, false) THEN 'product_id must be an integer' END"
    "], lambda x: x IS NOT NULL)"
)
_BODIES_SQL = (
    "SELECT batch_id, received_at, body, CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' "
    "THEN CAST(json_array_length(CASE WHEN json_valid(body) THEN body END) AS INT) END AS n "
    "FROM (SELECT DISTINCT ON (batch_id) batch_id, received_at, body FROM event_batches)"
)
_ELEMS_SQL = (
    f"SELECT batch_id, received_at, index, e, {_ERRORS_SQL} AS errors FROM ("
    "SELECT batch_id, received_at, unnest(lst) AS e, CAST(unnest(generate_series(0, len(lst) - 1)) AS INT) AS index "
    "FROM (SELECT *, from_json(body, '[\"JSON\"]') AS lst FROM bodies WHERE n > 0))"
)
EVENT_BATCH_BODIES_SQL = (
    f"WITH bodies AS ({_BODIES_SQL}) SELECT batch_id, coalesce(n > 0, false) AS accepted, n AS events, "
    f"CASE WHEN n IS NULL THEN '{BODY_ERROR}' WHEN n = 0 THEN '{EMPTY_ERROR}' END AS error FROM bodies"
)
VALIDATE_EVENT_PAYLOADS_SQL = (
    f"WITH bodies AS ({_BODIES_SQL}), elems AS ({_ELEMS_SQL}) "
    "SELECT batch_id, index, len(errors) = 0 AS is_valid, errors FROM elems"
)
_JUDGED_SQL = (
    S.with_clean("clean_users", "clean_products")
    + f", bodies AS ({_BODIES_SQL}), elems AS ({_ELEMS_SQL}), valid AS ("
    "SELECT batch_id, received_at, index, "
    + _int_value_sql("$.user_id")
    + " AS user_id, e ->> '$.event_type' AS event_type, CASE WHEN json_type(e, '$.product_id') IS NOT NULL AND "
    "json_type(e, '$.product_id') <> 'NULL' THEN "
    + _int_value_sql("$.product_id")
    + " END AS product_id, "
    + S.local_ts("(e ->> '$.event_timestamp')")
    + " AS event_timestamp, json_type(e, '$.user_id') = 'BOOLEAN' AS bool_user, "
    "coalesce(json_type(e, '$.product_id') = 'BOOLEAN', false) AS bool_product, "
    "coalesce(json_type(e, '$.product_id') NOT IN ('NULL'), false) AS has_product FROM elems WHERE len(errors) = 0), "
    "broken AS (SELECT DISTINCT batch_id FROM valid WHERE bool_user OR bool_product "
    "OR user_id NOT IN (SELECT user_id FROM clean_users) OR user_id IS NULL "
    "OR (has_product AND (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM clean_products)))), "
    "per AS (SELECT batch_id, count(*) FILTER (WHERE len(errors) > 0) AS n_bad, count(*) FILTER (WHERE len(errors) = 0) "
    "AS n_ok FROM elems GROUP BY batch_id), "
    "report AS (SELECT b.batch_id, CAST(CASE WHEN coalesce(b.n, 0) = 0 THEN 400 WHEN k.batch_id IS NOT NULL THEN 500 "
    "WHEN p.n_bad = 0 THEN 201 ELSE 207 END AS INT) AS http_status, "
    "CAST(CASE WHEN coalesce(b.n, 0) > 0 AND k.batch_id IS NULL THEN p.n_ok ELSE 0 END AS BIGINT) AS inserted, "
    "CAST(CASE WHEN coalesce(b.n, 0) > 0 AND k.batch_id IS NULL THEN p.n_bad END AS BIGINT) AS rejected, "
    f"CASE WHEN b.n IS NULL THEN '{BODY_ERROR}' WHEN b.n = 0 THEN '{EMPTY_ERROR}' "
    f"WHEN k.batch_id IS NOT NULL THEN '{DATABASE_ERROR}' END AS error "
    "FROM bodies b LEFT JOIN per p USING (batch_id) LEFT JOIN broken k USING (batch_id)) "
)
EVENT_BATCH_INGEST_SQL = _JUDGED_SQL + "SELECT * FROM report"
INGESTED_EVENT_ROWS_SQL = (
    _JUDGED_SQL.replace(S.with_clean("clean_users", "clean_products"), S.with_clean("clean_users", "clean_products", "clean_events"))
    + "SELECT CAST((SELECT coalesce(max(event_id), 0) FROM clean_events) + row_number() OVER "
    "(ORDER BY received_at, batch_id, index) AS BIGINT) AS event_id, batch_id, index, user_id, event_type, product_id, "
    "event_timestamp FROM valid WHERE batch_id IN (SELECT batch_id FROM report WHERE http_status IN (201, 207))"
)
