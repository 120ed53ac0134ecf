"""Typed parsing of the raw topic and file tables.

Each parser keeps the input columns, adds typed columns and a boolean ``valid``.
Typed columns are null on invalid rows, so one pass feeds both the typed table
(``valid``) and the quarantine table (``~valid``). All parsers are plain column
expressions and therefore work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import parse as P

TOPIC_KEY = ["topic_partition", "msg_offset"]
ARRIVAL_ORDER = ["broker_ts", "topic_partition", "msg_offset"]

# Header line of the member CSV files.
MEMBER_HEADER = "id,name,age"


def _guard(valid: Column, cols: dict[str, Column]) -> list[Column]:
    return [F.when(valid, c).alias(name) for name, c in cols.items()]


def parse_logins(df: DataFrame) -> DataFrame:
    """``ip,username,url,time`` lines: ``ip``, ``username``, ``url``, ``login_time``.

    Valid with at least four fields, non-empty ip and username and a time of exactly
    ``yyyy-MM-dd HH:mm:ss.SSS``; further fields are ignored.
    """
    f = P.fields("value")
    ip, user, url = P.trimmed(f, 0), P.trimmed(f, 1), P.trimmed(f, 2)
    t = P.strict_time(P.trimmed(f, 3))
    valid = F.coalesce((F.size(f) >= 4) & (ip != "") & (user != "") & t.isNotNull(),
                       F.lit(False))
    return df.select("*", valid.alias("valid"),
                     *_guard(valid, {"ip": ip, "username": user, "url": url,
                                     "login_time": t}))


def parse_orders(df: DataFrame) -> DataFrame:
    """``order_id,status,time,price`` lines.

    Valid with at least four fields, a non-empty order id and a strict time; the
    price is null when it is not a number. Status is kept as trimmed text.
    """
    f = P.fields("value")
    oid, status = P.trimmed(f, 0), P.trimmed(f, 1)
    t = P.strict_time(P.trimmed(f, 2))
    price = P.to_double(P.trimmed(f, 3))
    valid = F.coalesce((F.size(f) >= 4) & (oid != "") & t.isNotNull(), F.lit(False))
    return df.select("*", valid.alias("valid"),
                     *_guard(valid, {"order_id": oid, "status": status, "event_time": t,
                                     "price": price}))


def parse_items(df: DataFrame) -> DataFrame:
    """``item_no,order_id,product_id,qty,amount`` lines, all fields trimmed.

    Valid with at least five fields and an integer qty and a decimal amount.
    """
    f = P.fields("value")
    oid, pid = P.trimmed(f, 1), P.trimmed(f, 2)
    qty, amount = P.to_int(P.trimmed(f, 3)), P.to_decimal(P.trimmed(f, 4))
    valid = F.coalesce((F.size(f) >= 5) & qty.isNotNull() & amount.isNotNull(),
                       F.lit(False))
    return df.select("*", valid.alias("valid"),
                     *_guard(valid, {"order_id": oid, "product_id": pid, "qty": qty,
                                     "amount": amount}))


def parse_ads(df: DataFrame) -> DataFrame:
    """``ad_id,device_id,epoch_ms`` lines: ``ad_id``, ``device_id``, ``event_time``.

    The time is always read as epoch milliseconds, even when it looks like seconds.
    """
    f = P.fields("value")
    ad = P.to_int(P.trimmed(f, 0))
    dev = P.trimmed(f, 1)
    ms = P.to_long(P.trimmed(f, 2))
    t = P.millis_to_time(ms)
    valid = F.coalesce((F.size(f) >= 3) & ad.isNotNull() & t.isNotNull() & (dev != ""),
                       F.lit(False))
    return df.select("*", valid.alias("valid"),
                     *_guard(valid, {"ad_id": ad, "device_id": dev, "event_time": t}))


def parse_sensors(df: DataFrame) -> DataFrame:
    """Type a sensor reading: ``temp``, ``read_time``, ``dampness_pct``, ``pressure_val``.

    ``temp`` is the trimmed temperature as an integer and ``read_time`` the trimmed
    reading time as ``yyyy-MM-dd HH:mm:ss``; each is null when it does not parse.
    ``valid`` needs a sensor, a temperature and a time. Callers that do not need the
    time test ``temp`` alone.
    """
    temp = P.to_int(F.trim("temperature"))
    rt = P.strict_time(F.trim("reading_time"), P.SECONDS_TIME_FORMAT,
                       P.SECONDS_TIME_PATTERN)
    damp = P.to_int(F.regexp_replace(F.trim("dampness"), "%\\z", ""))
    pres = P.to_double(F.trim("pressure"))
    valid = F.coalesce(F.col("sensor_mac").isNotNull() & temp.isNotNull() & rt.isNotNull(),
                       F.lit(False))
    return df.select("*", valid.alias("valid"), temp.alias("temp"), rt.alias("read_time"),
                     damp.alias("dampness_pct"), pres.alias("pressure_val"))


def parse_members(df: DataFrame) -> DataFrame:
    """Member CSV lines ``id,name,age`` read as text: ``id``, ``name``, ``age``.

    One trailing carriage return is removed; trailing empty fields are kept. The
    header, lines with fewer than three fields, a non-integer id, or an age that is
    neither empty nor an integer make a line invalid; extra fields are ignored.
    The name is field 1 as it is; an empty age is null.
    """
    line = F.regexp_replace("value", "\r\\z", "")
    f = P.fields(line)
    id_ = P.to_long(P.trimmed(f, 0))
    age_txt = P.trimmed(f, 2)
    age = P.to_int(age_txt)
    valid = F.coalesce((line != MEMBER_HEADER) & (F.size(f) >= 3) & id_.isNotNull()
                       & ((age_txt == "") | age.isNotNull()), F.lit(False))
    return df.select("*", valid.alias("valid"),
                     *_guard(valid, {"id": id_, "id_text": P.trimmed(f, 0),
                                     "name": P.field(f, 1), "age": age}))
