"""Jobs over raw prediction requests: decoding bodies and answering them in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.functions.numbers import json_number, json_whole_number, trim_space
from churnwise.operators.requests import score_requests
from churnwise.session import materialise
from churnwise.sources.requests import parse_request_bodies
from churnwise.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests").dropDuplicates(["request_id"])


def request_body_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request bodies as ordered records, or a body-level error."""
    parsed = parse_request_bodies(_requests(spark, data_dir))
    return parsed.select("request_id", "pos", "fields", "body_error")


def request_batch_scoring(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Answer every request as the prediction service would: labels in order, or the first error."""
    requests = _requests(spark, data_dir)
    parsed = materialise(parse_request_bodies(requests))
    return score_requests(requests, parsed, threshold)


def request_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 model inputs of every record sent to the prediction service, typed, valid or not.

    An absent or unreadable value is null and other keys are dropped, so the
    table can be profiled, compared with the training extract or scored again.
    """
    records = parse_request_bodies(_requests(spark, data_dir)).where("fields is not null")

    def column(name: str):
        text = F.try_element_at("fields", F.lit(name))
        if name in spec.INTEGER_FIELDS:
            return json_whole_number(text).alias(name)
        if name in spec.FLOAT_FIELDS:
            return F.when(trim_space(text) == "", F.lit(0.0)).otherwise(json_number(text)).alias(name)
        return text.alias(name)

    return records.select("request_id", "pos", *map(column, spec.FIELDS))
