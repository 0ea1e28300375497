"""Request bodies as records: the JSON decoding step of the prediction service.

Deciding whether a body is valid JSON needs a strict parser (Spark's JSON
readers accept trailing text, single quotes and comments), so each body
is decoded by Python's ``json`` module inside an Arrow-batched pandas UDF.
The UDF only decodes; it returns the records as plain key/value text and
everything else (exploding, validation, scoring) runs as Spark expressions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from churnwise import spec


class _Number(str):
    """A JSON number kept as its source text, so 7.0 and 1E5 keep their spelling."""


def _render(value) -> str | None:
    """Field value as text: strings decoded, null as None, anything else as compact JSON."""
    if value is None:
        return None
    if isinstance(value, _Number):
        return str.__str__(value)
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return _compact(value)


def _compact(value) -> str:
    """Compact JSON; a whole number of any length keeps its digits, as parsing it could fail."""
    if isinstance(value, _Number):
        digits = str.__str__(value)
        return digits if digits.lstrip("-").isdigit() else json.dumps(float(digits))
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def decode_body(body: str | None) -> tuple[str | None, str | None]:
    """(body_error, records JSON) of one request body.

    records JSON is an array with one entry per record: a list of [key, value]
    pairs (a repeated key keeps its last value) or null for a non-object.
    """
    if body is None or body == "":
        return spec.MSG_BODY_REQUIRED, None
    try:
        payload = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_Number)
    except RecursionError:
        return f"{spec.MSG_MALFORMED} nested too deeply", None
    except json.JSONDecodeError as exc:
        return f"{spec.MSG_MALFORMED} {exc.msg} (line {exc.lineno}, column {exc.colno})", None
    if isinstance(payload, dict):
        items = [payload]
        kind = "object"
    elif isinstance(payload, list):
        items = payload
        kind = "array"
    else:
        return spec.MSG_NOT_OBJECT, None
    try:
        out = [[[k, _render(v)] for k, v in item.items()] if isinstance(item, dict) else None for item in items]
    except RecursionError:
        return f"{spec.MSG_MALFORMED} nested too deeply", None
    # Escaped, half a surrogate pair can pass through Arrow.
    return None, json.dumps({"kind": kind, "records": out})


@pandas_udf(StructType([StructField("body_error", StringType()), StructField("decoded", StringType())]))
def decode_bodies(bodies: pd.Series) -> pd.DataFrame:
    pairs = [decode_body(None if b is None or (isinstance(b, float) and pd.isna(b)) else b) for b in bodies]
    return pd.DataFrame({"body_error": [p[0] for p in pairs], "decoded": [p[1] for p in pairs]})


DECODED_SCHEMA = "struct<kind:string, records:array<array<array<string>>>>"


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """(request_id, is_array, pos, fields, body_error): one row per record, or one row per body error.

    ``fields`` maps each key to its value text in the order written; an
    element that is not an object has null ``fields``.
    """
    # Bodies take kilobytes each, and their records several times that: Spark's 10,000 rows a batch fill a worker's memory.
    # The setting holds from now on in this session, as the rows are decoded when they are used.
    requests.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    # Not deterministic to the optimiser, which would else decode again for the filter below.
    decoded = requests.select("request_id", decode_bodies.asNondeterministic()(F.col("body")).alias("d")).select(
        "request_id", "d.body_error", F.from_json(F.col("d.decoded"), DECODED_SCHEMA).alias("p"))
    rows = decoded.select("request_id", "body_error", (F.col("p.kind") == "array").alias("is_array"),
                          F.posexplode_outer("p.records").alias("pos", "kv"))
    return rows.where("body_error is not null or pos is not null").select(
        "request_id", "is_array", F.col("pos").cast("int").alias("pos"),
        F.when(F.col("kv").isNotNull(), F.map_from_arrays(F.transform("kv", lambda p: p[0]),
                                                          F.transform("kv", lambda p: p[1]))).alias("fields"), "body_error")
