"""Raw insert batches: defaults, new keys and typed values.

Senders deliver merchants and transactions as text lines grouped in batches.
Before anything is stored, each line gets the defaults of the columns it
omitted, a new key when it omitted its key, and typed values. Problems are
recorded on the line as ``column:rule`` items instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from ..functions.dates import as_timestamp, ts_literal
from ..schema import MERCHANT_DEFAULTS, MERCHANT_LENGTHS, TXN_DEFAULTS

MERCHANT_BATCHES = "merchant_batches"
TXN_BATCHES = "txn_batches"

# Load time used when none is given; reruns with the same value give the same rows.
DEFAULT_LOAD_TIME = "2026-05-01 00:00:00"
ID_SEED = 20260501

_AMOUNT_LIMIT = 10**8
_RATE_LIMIT = 10
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def omitted(name: str) -> Column:
    """True when the line left ``name`` out."""
    return F.coalesce(F.array_contains(F.col("omitted"), F.lit(name)), F.lit(False))


def _load_ts(load_time) -> dt.datetime:
    return as_timestamp(load_time)


def apply_txn_defaults(batches: DataFrame, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Fills omitted transaction columns with their defaults; explicit NULLs stay NULL.

    Values stay text. ``created_at`` is the load time for lines that omitted it.
    """
    ts = _load_ts(load_time)
    stamp = ts.strftime("%Y-%m-%d %H:%M:%S") + "+00"

    def default(name: str, value: str) -> Column:
        return F.when(omitted(name), F.lit(value)).otherwise(F.col(name)).alias(name)

    return batches.select(
        "batch_id",
        "line_no",
        "id",
        "merchant_id",
        default("transaction_date", stamp),
        "amount",
        default("commission_rate", TXN_DEFAULTS["commission_rate"]),
        default("transaction_type", TXN_DEFAULTS["transaction_type"]),
        F.when(omitted("created_at"), ts_literal(ts)).alias("created_at"),
        "omitted",
    )


def apply_merchant_defaults(batches: DataFrame, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Fills omitted merchant columns (status, country, created_at); explicit NULLs stay NULL."""
    ts = _load_ts(load_time)

    def default(name: str) -> Column:
        return F.when(omitted(name), F.lit(MERCHANT_DEFAULTS[name])).otherwise(F.col(name)).alias(name)

    return batches.select(
        "batch_id",
        "line_no",
        "id",
        "name",
        "business_type",
        "signup_date",
        "channel",
        default("status"),
        default("country"),
        F.when(omitted("created_at"), ts_literal(ts)).alias("created_at"),
        "omitted",
    )


def uuid_form(*parts: Column) -> Column:
    """A lower-case 8-4-4-4-12 hex key from the MD5 of the parts."""
    h = F.md5(F.concat_ws("|", *[p.cast(StringType()) for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def assign_ids(
    merchant_lines: DataFrame,
    txn_lines: DataFrame,
    existing_ids: DataFrame,
    seed: int = ID_SEED,
) -> DataFrame:
    """Gives every line that omitted ``id`` a new UUID-form key; other lines keep their id.

    Candidates depend only on (table, batch, line, attempt, seed), so a rerun
    gives the same keys. A candidate is dropped if it equals any existing key
    (``existing_ids``: one ``id`` column, the stored and given keys), a key given
    to another line before, or another candidate. Lines whose candidate is
    dropped try again until every line has a key; with 128-bit candidates the
    first attempt nearly always settles all.

    Returns ``table_name, batch_id, line_no, id, assigned``.
    """
    lines = merchant_lines.select(
        F.lit(MERCHANT_BATCHES).alias("table_name"), "batch_id", "line_no", "id", omitted("id").alias("assigned")
    ).unionByName(
        txn_lines.select(
            F.lit(TXN_BATCHES).alias("table_name"), "batch_id", "line_no", "id", omitted("id").alias("assigned")
        )
    )
    keys = ["table_name", "batch_id", "line_no"]
    taken = existing_ids.where(F.col("id").isNotNull()).select(F.col("id").alias("_new_id"))
    waiting, chosen, attempt = lines.where("assigned").select(*keys), None, 0
    while True:
        candidates = waiting.withColumn(
            "_new_id",
            uuid_form(F.lit(seed), F.col("table_name"), F.col("batch_id"), F.col("line_no"), F.lit(attempt)),
        )
        # Probe the (large) key set with the candidates rather than the reverse,
        # so Spark can broadcast the candidates when they are few.
        collisions = taken.join(candidates.select("_new_id"), "_new_id", "left_semi").distinct()
        repeated = candidates.groupBy("_new_id").count().where(F.col("count") > 1).select("_new_id")
        dropped = collisions.unionByName(repeated).distinct().withColumn("_dropped", F.lit(True))
        tried = candidates.join(dropped, "_new_id", "left").checkpoint()
        free = tried.where("_dropped IS NULL").select(*keys, "_new_id")
        chosen = free if chosen is None else chosen.unionByName(free)
        waiting = tried.where("_dropped").select(*keys)
        if waiting.isEmpty():
            break
        taken, attempt = taken.unionByName(free.select("_new_id")), attempt + 1
    # There can be as many new keys as lines, so they are merged and not broadcast.
    return (
        lines.join(chosen.hint("merge"), keys, "left")
        .select(*keys, F.when(F.col("assigned"), F.col("_new_id")).otherwise(F.col("id")).alias("id"), "assigned")
    )


def _errors(*items: Column) -> Column:
    return F.array_sort(F.array_compact(F.array(*items)))


def _decimal(text: Column, places: int, limit: int, name: str, dtype: DecimalType):
    """(value, error) for decimal text: rounded half away from zero, 'type' or 'overflow'."""
    t = F.trim(text)
    is_number = t.rlike(_NUMBER)
    # Half away from zero depends on the first dropped digit alone; cutting the
    # text there keeps the cast from rounding a first time.
    digits = F.regexp_replace(t, rf"(\.[0-9]{{{places + 1}}})[0-9]+$", "$1")
    wide = F.when(is_number, digits.try_cast(DecimalType(38, 18)))
    rounded = F.round(wide, places)
    overflow = is_number & (wide.isNull() | (F.abs(rounded) >= F.lit(limit)))
    value = F.when(is_number & ~overflow, rounded.cast(dtype))
    error = (
        F.when(text.isNull(), F.lit(None))
        .when(~is_number, F.lit(f"{name}:type"))
        .when(overflow, F.lit(f"{name}:overflow"))
    )
    return value, error


def _timestamp(text: Column, name: str):
    t = F.trim(text)
    spaced = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}(:?[0-9]{2})?$")
    iso = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    value = (
        F.when(spaced, F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ssX")))
        .when(iso, F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    )
    error = F.when(text.isNotNull() & value.isNull(), F.lit(f"{name}:type"))
    return value, error


def conform_txn_batch(defaulted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed transaction values, rounded to the column scales, with the line's ``errors``.

    Amounts round to cents and overflow beyond 8 integer digits; rates round to
    3 places and overflow beyond 1 integer digit. Timestamps accept
    ``yyyy-MM-dd HH:mm:ss+00`` and ``yyyy-MM-ddTHH:mm:ssZ``. Signs are kept.
    ``keep`` names input columns to carry along unchanged.
    """
    ts, ts_err = _timestamp(F.col("transaction_date"), "transaction_date")
    amount, amount_err = _decimal(F.col("amount"), 2, _AMOUNT_LIMIT, "amount", DecimalType(10, 2))
    rate, rate_err = _decimal(F.col("commission_rate"), 3, _RATE_LIMIT, "commission_rate", DecimalType(4, 3))
    return defaulted.select(
        "batch_id",
        "line_no",
        ts.alias("transaction_date"),
        amount.alias("amount"),
        rate.alias("commission_rate"),
        "transaction_type",
        _errors(ts_err, amount_err, rate_err).alias("errors"),
        *keep,
    )


def _signup_date(text: Column):
    t = F.trim(text)
    dashed = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    slashed = t.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$")
    value = (
        F.when(dashed, F.try_to_date(t, "yyyy-MM-dd"))
        .when(slashed, F.try_to_date(t, "yyyy/MM/dd"))
    )
    error = F.when(text.isNotNull() & value.isNull(), F.lit("signup_date:type"))
    return value, error


def conform_merchant_batch(defaulted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed merchant values with the line's ``errors``: impossible dates and over-long text.

    Lengths count characters of the untrimmed value; long values are kept.
    """
    date, date_err = _signup_date(F.col("signup_date"))
    length_errs = [
        F.when(F.char_length(F.col(c)) > n, F.lit(f"{c}:length")) for c, n in MERCHANT_LENGTHS.items()
    ]
    return defaulted.select(
        "batch_id",
        "line_no",
        "name",
        "business_type",
        date.alias("signup_date"),
        "channel",
        "status",
        "country",
        _errors(date_err, *length_errs).alias("errors"),
        *keep,
    )


# Reference SQL (DuckDB, tables as views) for the default load time 2026-05-01 00:00 UTC.

APPLY_TXN_DEFAULTS_SQL = """
SELECT batch_id, line_no, id, merchant_id,
  CASE WHEN list_contains(omitted, 'transaction_date') THEN '2026-05-01 00:00:00+00' ELSE transaction_date END AS transaction_date,
  amount,
  CASE WHEN list_contains(omitted, 'commission_rate') THEN '0.020' ELSE commission_rate END AS commission_rate,
  CASE WHEN list_contains(omitted, 'transaction_type') THEN 'payment' ELSE transaction_type END AS transaction_type,
  CASE WHEN list_contains(omitted, 'created_at') THEN TIMESTAMP '2026-05-01 00:00:00' END AS created_at
FROM txn_batches
"""

APPLY_MERCHANT_DEFAULTS_SQL = """
SELECT batch_id, line_no, id, name, business_type, signup_date, channel,
  CASE WHEN list_contains(omitted, 'status') THEN 'Active' ELSE status END AS status,
  CASE WHEN list_contains(omitted, 'country') THEN 'US' ELSE country END AS country,
  CASE WHEN list_contains(omitted, 'created_at') THEN TIMESTAMP '2026-05-01 00:00:00' END AS created_at
FROM merchant_batches
"""

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_SPACED = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}(:?[0-9]{2})?"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)"

CONFORMED_TXN_LINES_SQL = f"""
WITH d AS ({APPLY_TXN_DEFAULTS_SQL}),
p AS (
  SELECT batch_id, line_no, merchant_id, transaction_type,
         transaction_date AS rd, amount AS ra, commission_rate AS rr,
         trim(transaction_date) AS td, trim(amount) AS ta, trim(commission_rate) AS tr
  FROM d),
q AS (
  SELECT *,
    CASE WHEN regexp_full_match(td, '{_SPACED}') OR regexp_full_match(td, '{_ISO}') THEN try_cast(td AS TIMESTAMPTZ) END AS ts,
    coalesce(regexp_full_match(ta, '{_NUM}'), false) AS an,
    coalesce(regexp_full_match(tr, '{_NUM}'), false) AS rn,
    round(try_cast(ta AS DECIMAL(38,18)), 2) AS aw,
    round(try_cast(tr AS DECIMAL(38,18)), 3) AS rw
  FROM p),
r AS (
  SELECT *,
    an AND (aw IS NULL OR abs(aw) >= 100000000) AS ao,
    rn AND (rw IS NULL OR abs(rw) >= 10) AS ro
  FROM q)
SELECT batch_id, line_no, merchant_id, ts AS transaction_date,
  CASE WHEN an AND NOT ao THEN CAST(aw AS DECIMAL(10,2)) END AS amount,
  CASE WHEN rn AND NOT ro THEN CAST(rw AS DECIMAL(4,3)) END AS commission_rate,
  transaction_type,
  list_sort(list_filter([
    CASE WHEN rd IS NOT NULL AND ts IS NULL THEN 'transaction_date:type' END,
    CASE WHEN ra IS NULL THEN NULL WHEN NOT an THEN 'amount:type' WHEN ao THEN 'amount:overflow' END,
    CASE WHEN rr IS NULL THEN NULL WHEN NOT rn THEN 'commission_rate:type' WHEN ro THEN 'commission_rate:overflow' END
  ], lambda x: x IS NOT NULL)) AS errors
FROM r
"""

CONFORM_TXN_BATCH_SQL = f"""
SELECT batch_id, line_no, transaction_date, amount, commission_rate, transaction_type, errors
FROM ({CONFORMED_TXN_LINES_SQL})
"""

CONFORM_MERCHANT_BATCH_SQL = f"""
WITH d AS ({APPLY_MERCHANT_DEFAULTS_SQL}),
p AS (
  SELECT *, trim(signup_date) AS ts,
    CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(trim(signup_date), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(signup_date), '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
              THEN CAST(try_strptime(trim(signup_date), '%Y/%m/%d') AS DATE) END AS sd
  FROM d)
SELECT batch_id, line_no, name, business_type, sd AS signup_date, channel, status, country,
  list_sort(list_filter([
    CASE WHEN signup_date IS NOT NULL AND sd IS NULL THEN 'signup_date:type' END,
    CASE WHEN length(name) > 255 THEN 'name:length' END,
    CASE WHEN length(business_type) > 100 THEN 'business_type:length' END,
    CASE WHEN length(channel) > 50 THEN 'channel:length' END,
    CASE WHEN length(status) > 20 THEN 'status:length' END,
    CASE WHEN length(country) > 2 THEN 'country:length' END
  ], lambda x: x IS NOT NULL)) AS errors
FROM p
"""
