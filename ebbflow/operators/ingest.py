"""Ingest jobs: raw lines to typed rows, with rejected lines kept aside.

Every parser here is a column expression, so it works on batch and streaming
frames alike and stays inside whole-stage code generation. A parser returns
the kept rows; its ``*_rejects`` twin returns the rejected lines with a reason,
so a bad line never fails a job and never silently disappears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.numbers import decimal_number, digits_only_long, signed_int, signed_long
from ..functions.text import split_all, split_drop_trailing
from ..functions.times import parse_log_time

# --------------------------------------------------------------------------
# CDN traffic log: seven tab-terminated fields
# site, country, level, time, ip, domain, traffic
# --------------------------------------------------------------------------

TRAFFIC_FIELDS = ("site", "country", "level", "time", "ip", "domain", "traffic")


def _traffic_fields(value: Column) -> dict[str, Column]:
    pieces = split_drop_trailing(value, "\t")
    return {
        "n_pieces": F.size(pieces),
        "level": F.get(pieces, 2),
        "time_text": F.get(pieces, 3),
        "domain": F.get(pieces, 5),
        "traffic_text": F.get(pieces, 6),
    }


def traffic_log_checked(lines: DataFrame, value: str = "value") -> DataFrame:
    """Split each log line and attach its parsed fields and the outcome of its checks.

    Adds ``level``, ``event_time``, ``domain``, ``traffic``, ``kept`` (a
    level-E line whose time and traffic parse) and ``reason`` (why a line is
    quarantined: ``short_line``, ``bad_time`` or ``bad_traffic``; null for
    kept lines and for lines of another level, which are simply filtered).
    """
    f = _traffic_fields(F.col(value))
    parsed = lines.select(
        "*",
        f["n_pieces"].alias("__n"),
        f["level"].alias("level"),
        parse_log_time(f["time_text"]).alias("event_time"),
        f["domain"].alias("domain"),
        digits_only_long(f["traffic_text"]).alias("traffic"),
    )
    short = F.col("__n") < 7
    is_e = F.col("level") == "E"
    reason = (F.when(short, "short_line")
              .when(is_e & F.col("event_time").isNull(), "bad_time")
              .when(is_e & F.col("traffic").isNull(), "bad_traffic"))
    kept = ~short & is_e & F.col("event_time").isNotNull() & F.col("traffic").isNotNull()
    return parsed.withColumn("reason", reason).withColumn("kept", kept).drop("__n")


def clean_traffic_log(lines: DataFrame, value: str = "value",
                      keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Level-E rows of (event_time, domain, traffic); other and bad lines dropped."""
    checked = traffic_log_checked(lines, value)
    return checked.where("kept").select(*keep, "event_time", "domain", "traffic")


def traffic_log_rejects(lines: DataFrame, value: str = "value",
                        keep: tuple[str, ...] = ("line_id", "partition", "offset")) -> DataFrame:
    """Lines that cannot be parsed, with the first reason found."""
    checked = traffic_log_checked(lines, value)
    return checked.where(F.col("reason").isNotNull()).select(*keep, value, "reason")


def encode_traffic_log(df: DataFrame, time_col: str = "hit_time",
                       keep: tuple[str, ...] = ("hit_id",)) -> DataFrame:
    """Typed traffic records to log lines: seven fields, each followed by a tab.

    Nulls become empty text so fields never shift; the time is formatted as
    ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC).
    """
    fields = []
    for name in TRAFFIC_FIELDS:
        if name == "time":
            c = F.date_format(F.col(time_col), "yyyy-MM-dd HH:mm:ss")
        else:
            c = F.col(name).cast("string")
        fields.append(F.coalesce(c, F.lit("")))
    value = F.concat(*[x for c in fields for x in (c, F.lit("\t"))])
    return df.select(*keep, value.alias("value"))


# --------------------------------------------------------------------------
# App access log: one JSON object per line
# --------------------------------------------------------------------------

#: Field names of an access record as they appear in the JSON, with types.
ACCESS_JSON_FIELDS = (
    ("device", "device"), ("deviceType", "device_type"), ("os", "os"), ("event", "event"),
    ("net", "net"), ("channel", "channel"), ("uid", "uid"), ("nu", "nu"), ("nu2", "nu2"),
    ("ip", "ip"), ("time", "time_ms"), ("version", "version"), ("province", "province"),
    ("city", "city"), ("product", "product"))

PRODUCT_TYPE = StructType([StructField("category", StringType()), StructField("name", StringType())])

_CORRUPT = "_corrupt_record"

#: Every field is read as text first: numbers may arrive quoted, and a value of
#: an unexpected shape must not mark a well-formed object as corrupt. The
#: product object is parsed from its text afterwards.
_ACCESS_READ_SCHEMA = StructType(
    [StructField(src, StringType()) for src, _ in ACCESS_JSON_FIELDS]
    + [StructField(_CORRUPT, StringType())])

_STRICT_JSON = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_JSON_OPTIONS = {
    **_STRICT_JSON,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}

_JSON_SCALAR = r'^(null|true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|"([^"\\]|\\.)*")$'


def _json_int(text: Column, kind: str) -> Column:
    """A JSON number or quoted integer as ``kind``; missing or null is 0."""
    whole = F.regexp_replace(text, r"^(-?[0-9]+)\.0*$", "$1")
    return F.coalesce(whole.try_cast(kind), F.lit(0).cast(kind))


def _one_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value, with nothing after it.

    The parser stops at the end of the first value, so the text is also read as the only
    element of an array and as the value of an outer object: what follows it breaks one of them.
    """
    outer = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")),
                        f"value string, {_CORRUPT} string", _JSON_OPTIONS)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON)
    return F.coalesce((F.size(listed) == 1) & outer[_CORRUPT].isNull() & outer["value"].isNotNull(), F.lit(False))


def access_json_checked(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse each access line and attach ``rec`` (the typed record) and ``reason``.

    A line is kept when, after trimming white space, it is exactly one JSON
    object (field names may be unquoted). ``reason`` is ``empty``,
    ``not_object`` (valid JSON such as ``null`` that is not an object) or
    ``malformed``; null when kept.
    """
    text = F.regexp_replace(F.col(value), r"^\s+|\s+$", "")
    parsed = F.from_json(text, _ACCESS_READ_SCHEMA, _JSON_OPTIONS)
    # Parse once: as a one-element generator output, the parsed struct is a
    # column of its own, so later filters and projections reuse it instead of
    # each re-parsing the line.
    df = lines.withColumn("__text", text) \
        .select("*", F.explode(F.array(parsed)).alias("__j"))
    is_object = (F.col("__j").isNotNull() & F.col(f"__j.{_CORRUPT}").isNull()
                 & F.col("__text").startswith("{") & F.col("__text").endswith("}")
                 & _one_value(F.col("__text")))
    not_object = (F.col("__text").rlike(_JSON_SCALAR)
                  | (F.col("__text").startswith("[")
                     & F.from_json(F.col("__text"), "array<string>").isNotNull()))
    reason = (F.when(F.length("__text") == 0, "empty")
              .when(is_object, F.lit(None).cast("string"))
              .when(not_object, "not_object")
              .otherwise("malformed"))
    product_text = F.col("__j.product")
    product = F.when(product_text.startswith("{"),
                     F.from_json(product_text, PRODUCT_TYPE, {"allowUnquotedFieldNames": "true"}))
    rec = F.struct(*[
        (_json_int(F.col(f"__j.{src}"), "int") if dst in ("nu", "nu2")
         else _json_int(F.col(f"__j.{src}"), "bigint") if dst == "time_ms"
         else product if dst == "product"
         else F.col(f"__j.{src}")).alias(dst)
        for src, dst in ACCESS_JSON_FIELDS])
    return df.withColumn("reason", reason).withColumn("rec", rec).drop("__text", "__j")


def ingest_access_json(lines: DataFrame, value: str = "value",
                       keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed, nested access records; missing numbers default to 0."""
    checked = access_json_checked(lines, value)
    return checked.where(F.col("reason").isNull()).select(*keep, "rec.*")


def access_json_rejects(lines: DataFrame, value: str = "value",
                        keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines that are not one JSON object, untrimmed, with the reason."""
    checked = access_json_checked(lines, value)
    return checked.where(F.col("reason").isNotNull()).select(*keep, value, "reason")


# --------------------------------------------------------------------------
# Sensor readings: sensorId,timeStamp,temperature
# --------------------------------------------------------------------------

def sensor_readings_checked(lines: DataFrame, value: str = "value") -> DataFrame:
    """Split sensor lines and attach typed fields and ``kept``.

    A line is kept with at least three comma-separated pieces, an integral
    millisecond time within 64 bits and a decimal (or NaN) temperature; later
    pieces are ignored and the id is kept as written.
    """
    pieces = split_all(F.col(value), ",")
    ts = signed_long(F.get(pieces, 1))
    temp = decimal_number(F.get(pieces, 2))
    df = lines.select("*", F.size(pieces).alias("__n"), F.get(pieces, 0).alias("sensor_id"),
                      ts.alias("ts_ms"), temp.alias("temperature"))
    kept = (F.col("__n") >= 3) & F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull()
    reason = (F.when(F.col("__n") < 3, "short_line")
              .when(F.col("ts_ms").isNull(), "bad_time")
              .when(F.col("temperature").isNull(), "bad_temperature"))
    return df.withColumn("kept", kept).withColumn("reason", reason).drop("__n")


def ingest_sensor_readings(lines: DataFrame, value: str = "value",
                           keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed readings (sensor_id, ts_ms, temperature); unparseable lines dropped."""
    return sensor_readings_checked(lines, value).where("kept").select(
        *keep, "sensor_id", "ts_ms", "temperature")


def sensor_keys(readings: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Each reading's sensor id as a 32-bit integer key (null when not integral).

    A keyed but stateless step: it needs no shuffle, only a projection.
    """
    return readings.select(*keep, signed_int(F.col("sensor_id")).alias("sensor_key"))


def parse_delimited(lines: DataFrame, fields: list[tuple[str, str]], value: str = "value",
                    delimiter: str = ",", on_error: str = "drop",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Generic comma (or other) delimited lines to typed columns.

    ``fields`` lists (name, Spark type) in field order; later pieces are
    ignored. No quoting exists in these feeds. With ``on_error="drop"`` lines
    that are short or whose fields do not cast are dropped; with ``"null"``
    they are kept with null fields.
    """
    pieces = split_all(F.col(value), delimiter)
    cols = [F.get(pieces, i).try_cast(kind).alias(name) for i, (name, kind) in enumerate(fields)]
    df = lines.select(*keep, *cols, F.size(pieces).alias("__n"))
    if on_error == "drop":
        ok = F.col("__n") >= len(fields)
        for name, _ in fields:
            ok = ok & F.col(name).isNotNull()
        df = df.where(ok)
    elif on_error != "null":
        raise ValueError("on_error must be 'drop' or 'null'")
    return df.drop("__n")


__all__ = [
    "traffic_log_checked", "clean_traffic_log", "traffic_log_rejects", "encode_traffic_log",
    "access_json_checked", "ingest_access_json", "access_json_rejects",
    "sensor_readings_checked", "ingest_sensor_readings", "sensor_keys", "parse_delimited",
]
