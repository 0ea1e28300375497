"""Validating and scoring decoded prediction requests.

Each record is checked against the closed request schema with column
expressions; a request is rejected by its first failing record (by
position, then field order, then unknown keys as written).  Accepted
requests get one label per record, in record order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.functions.numbers import DECIMAL_PATTERN, trim_space
from churnwise.operators.scoring import fixed_network_score, threshold_labels

INTEGER_TEXT = "^[+-]?[0-9]+(\\.0*)?$"
MSG_DICT = "Input should be a valid dictionary or instance of PredictRequestItem"


def _value(fieldname: str) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(fieldname))


def integer_value(text: Column) -> Column:
    """7, 7.0 and "7" are integers; 7.5 and junk are not."""
    return F.when(text.rlike(INTEGER_TEXT), F.regexp_extract(text, "^([+-]?[0-9]+)", 1).try_cast("long"))


def charge_value(text: Column) -> Column:
    """Charges: blank text after trimming is 0; otherwise a decimal number."""
    t = trim_space(text)
    return F.when(t == "", F.lit(0.0)).when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _numeric_message(fieldname: str) -> Column:
    """Message for a present integer or charge field, or null when it is valid."""
    v = _value(fieldname)
    if fieldname in spec.INTEGER_FIELDS:
        iv = integer_value(v)
        out = F.when(v.isNull(), F.lit("Input should be a valid integer")).when(
            iv.isNull(), F.lit("Input should be a valid integer, unable to parse value as an integer")).when(
            iv < 0, F.lit("Input should be greater than or equal to 0"))
        if fieldname == "SeniorCitizen":
            out = out.when(iv > 1, F.lit("Input should be less than or equal to 1"))
        return out
    cv = charge_value(v)
    return F.when(v.isNull(), F.lit("Input should be a valid number")).when(
        cv.isNull(), F.lit("Value error, could not convert the value to a number")).when(
        ~(cv >= 0), F.lit("Input should be greater than or equal to 0"))


def _failure(name: Column, message: Column) -> Column:
    return F.struct(name.alias("f"), message.alias("m"))


def first_record_error(records: DataFrame) -> DataFrame:
    """Add ``err_field`` and ``err_msg``: the record's first failure, or nulls.

    One higher-order function walks the 19 field names in order: text fields
    are checked against a field -> allowed-values map, numeric fields read
    their message from a per-row map computed once.  Each expression is
    evaluated once per record, and the generated code stays small.
    """
    fields = F.col("fields")
    text = [f for f in spec.FIELDS if f in spec.DOMAINS]
    numeric = [f for f in spec.FIELDS if f not in spec.DOMAINS]
    allowed = F.create_map(*[x for f in text for x in (F.lit(f), F.array(*[F.lit(v) for v in spec.DOMAINS[f]]))])
    message = F.create_map(*[x for f in text for x in (F.lit(f), F.lit(spec.literal_error_message(f)))])
    numeric_msgs = F.create_map(*[x for f in numeric for x in (F.lit(f), _numeric_message(f))])

    def check(name: Column) -> Column:
        value = F.try_element_at(fields, name)
        text_ok = F.coalesce(F.array_contains(F.try_element_at(allowed, name), value), F.lit(False))
        num_msg = F.try_element_at(F.col("__num"), name)
        return (F.when(~F.map_contains_key(fields, name), _failure(name, F.lit(spec.MSG_FIELD_REQUIRED)))
                .when(F.map_contains_key(allowed, name) & ~text_ok, _failure(name, F.try_element_at(message, name)))
                .when(num_msg.isNotNull(), _failure(name, num_msg)))

    known = F.array(*[F.lit(f) for f in spec.FIELDS])
    extra = F.try_element_at(F.array_except(F.map_keys(fields), known), F.lit(1))
    checks = F.concat(F.transform(known, check),
                      F.array(F.when(extra.isNotNull(), _failure(extra, F.lit(spec.MSG_EXTRA)))))
    first = F.try_element_at(F.filter(checks, lambda e: e.isNotNull()), F.lit(1))
    first = F.when(fields.isNull(), _failure(F.lit(None).cast("string"), F.lit(MSG_DICT))).otherwise(first)
    return (records.withColumn("__num", numeric_msgs).withColumn("__e", first)
            .select("*", F.col("__e.f").alias("err_field"), F.col("__e.m").alias("err_msg"),
                    F.col("__e").isNotNull().alias("__bad")).drop("__e", "__num"))


def score_requests(requests: DataFrame, parsed: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per request of ``requests`` (already one row per request id): accepted,
    error_field, error and predictions in record order, from its ``parsed`` records.

    Records are checked and scored in one projection and folded per request
    by a single aggregation: the first failing record (by position) rejects
    the request, otherwise its labels are listed in record order.
    """
    body_errors = parsed.where(F.col("body_error").isNotNull()).select(
        "request_id", F.lit(False).alias("accepted"), F.lit(None).cast("string").alias("error_field"),
        F.col("body_error").alias("error"), F.lit(None).cast("array<string>").alias("predictions"))
    recs = first_record_error(parsed.where(F.col("body_error").isNull()))
    cols = {f: (integer_value(_value(f)).cast("double") if f in spec.INTEGER_FIELDS else
                charge_value(_value(f)) if f in spec.FLOAT_FIELDS else _value(f)) for f in spec.FIELDS}
    score = fixed_network_score(contract=cols["Contract"], payment=cols["PaymentMethod"],
                                    senior=cols["SeniorCitizen"], tenure=cols["tenure"],
                                    monthly=cols["MonthlyCharges"], security=cols["OnlineSecurity"])
    _, label = threshold_labels(score, threshold)
    loc = F.when(F.col("is_array"), F.concat_ws(".", F.col("pos").cast("string"), F.col("err_field"))).otherwise(
        F.col("err_field"))
    per_record = recs.select(
        "request_id", "pos", "__bad",
        F.when(F.col("__bad"), F.struct(F.col("pos").alias("pos"), loc.alias("error_field"),
                                        F.col("err_msg").alias("msg"))).alias("err"),
        F.struct(F.col("pos").alias("pos"), label.alias("label")).alias("lab"))
    # A request's records are bounded by the service's body size, so its labels fit one row.
    folded = per_record.groupBy("request_id").agg(
        F.min("err").alias("e"), F.sort_array(F.collect_list("lab")).alias("l"))
    answered = folded.select(
        "request_id", F.col("e").isNull().alias("accepted"), F.col("e.error_field").alias("error_field"),
        F.when(F.col("e").isNotNull(), F.concat(F.col("e.error_field"), F.lit(": "), F.col("e.msg"))).alias("error"),
        F.when(F.col("e").isNull(), F.transform("l", lambda x: x["label"])).alias("predictions"))
    # Bodies holding an empty list have no record rows: accepted with no predictions.
    empty = requests.select("request_id").join(parsed.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("error_field"),
        F.lit(None).cast("string").alias("error"), F.array().cast("array<string>").alias("predictions"))
    return body_errors.unionByName(answered).unionByName(empty)
