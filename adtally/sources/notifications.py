"""Storage notifications: queue messages announcing newly stored files.

A message body is JSON whose ``Message`` field is itself a JSON *string*
holding a ``Records`` array. Parsing uses ``from_json`` and
``try_parse_json``, so malformed messages become NULLs (and a reason) instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.urls import form_decode

# The one event that announces a newly created object.
CREATED_EVENT = "ObjectCreated:Put"

_RECORD = T.StructType([
    T.StructField("eventName", T.StringType()),
    T.StructField("s3", T.StructType([
        T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("object", T.StructType([
            T.StructField("key", T.StringType()),
            T.StructField("size", T.LongType()),
        ])),
    ])),
])
_MESSAGE = T.StructType([T.StructField("Records", T.ArrayType(_RECORD))])


def _valid(text: Column) -> Column:
    """The text if it is one valid JSON value, else NULL.

    The parser stops at the end of the first value and forgives loose quoting
    there. As the first of exactly two elements of an array, the text has neither
    of these ways out.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(", 0]")))
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNotNull() & F.try_variant_get(
        parsed, "$[2]", "variant").isNull()
    return F.when(alone, text)


def _message(body: Column) -> Column:
    """The ``Message`` of a valid body, if it is a string that holds valid JSON."""
    parsed = F.try_parse_json(_valid(body))
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$.Message", "variant"))
    return _valid(F.when(kind == "STRING", F.try_variant_get(parsed, "$.Message", "string")))


def records(body: Column | str) -> Column:
    """The ``Records`` array of a notification body; NULL when malformed."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(_message(body), _MESSAGE)["Records"]


def _record_path(r: Column) -> Column:
    key = form_decode(r["s3"]["object"]["key"])
    return F.concat(F.lit("s3://"), r["s3"]["bucket"]["name"], F.lit("/"), key)


def notifications_to_manifest(df: DataFrame, body_col: str = "body") -> DataFrame:
    """One ``(path, size)`` row per created-object record; duplicates are kept.

    The path is ``s3://<bucket>/<URL-decoded key>``. Records with another event
    name, or whose key cannot be decoded, give nothing.
    """
    recs = F.filter(records(body_col), lambda r: r["eventName"] == CREATED_EVENT)
    rows = F.transform(recs, lambda r: F.struct(
        _record_path(r).alias("path"), r["s3"]["object"]["size"].alias("size")))
    return (df.select(F.inline(rows))
            .where(F.col("path").isNotNull())
            .select("path", "size"))


def notification_problem(body: Column | str) -> Column:
    """Why a message announces no created file, or NULL when it does.

    ``bad_json``: the body is not JSON, or ``Message`` is missing or not a JSON
    string; ``no_records``: ``Records`` is missing or empty; ``no_put``: no record
    is a created-object event.
    """
    body = F.col(body) if isinstance(body, str) else body
    msg = _message(body)
    recs = F.from_json(msg, _MESSAGE)["Records"]
    return (F.when(msg.isNull(), F.lit("bad_json"))
            .when(recs.isNull() | (F.size(recs) == 0), F.lit("no_records"))
            .when(~F.exists(recs, lambda r: F.coalesce(r["eventName"] == CREATED_EVENT,
                                                       F.lit(False))),
                  F.lit("no_put")))


def malformed_notifications(df: DataFrame, id_col: str = "message_id",
                            body_col: str = "body") -> DataFrame:
    """Messages that announce no created file, with the first matching reason."""
    return (df.select(F.col(id_col).alias("message_id"),
                      notification_problem(body_col).alias("reason"))
            .where(F.col("reason").isNotNull()))
