"""Validation and batch scoring of logged forecast requests.

A request's payload is a JSON object whose ``data`` member should hold 15 rows of 10 numbers.
That member is parsed into Spark's VARIANT type, so the checks (object or not, member present,
shape, element types) are JVM-side expressions that never raise: a bad payload becomes a status,
not a failed job.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.operators.forecast import predict

ROWS, COLS = 15, 10
# Variant type names of JSON numbers.
_NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


# Strict JSON; what cannot be parsed is kept aside instead of failing the job.
_STRICT = {"columnNameOfCorruptRecord": "_unread", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _data_member(payload: Column) -> tuple[Column, Column]:
    """Whether a text is one JSON object and nothing else, and its member ``data`` (the last, if repeated).

    The parser stops at the end of the first value. Text after it cannot stand inside both an object and an
    array, unless it is white space.
    """
    member = F.from_json(F.concat(F.lit('{"v":'), payload, F.lit("}")), "v struct<data: variant>, _unread string", _STRICT)
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<struct<none: string>>", _STRICT)
    alone = member["v"].isNotNull() & member["_unread"].isNull() & (F.size(listed) == 1)
    return F.coalesce(alone, F.lit(False)), member["v"]["data"]


def payload_status(payload: Column) -> tuple[Column, Column, Column]:
    """(status, n_rows, values) of a payload text; values is array<array<double>> when status is 'ok'."""
    is_object, data = _data_member(payload)
    rows = F.try_variant_get(data, "$", "array<variant>")
    inner = F.transform(rows, lambda r: F.try_variant_get(r, "$", "array<variant>"))
    shape_ok = (F.size(rows) == ROWS) & F.forall(inner, lambda r: r.isNotNull() & (F.size(r) == COLS))
    numeric = F.forall(inner, lambda r: F.forall(r, lambda x: F.schema_of_variant(x).rlike(_NUMERIC_TYPE)))
    status = (F.when(payload.isNull() | (payload == ""), F.lit("missing"))
               .when(~is_object, F.lit("malformed"))
               .when(rows.isNull(), F.lit("no_data"))
               .when(~shape_ok, F.lit("bad_shape"))
               .when(~numeric, F.lit("not_numeric"))
               .otherwise(F.lit("ok")))
    values = F.transform(inner, lambda r: F.transform(r, lambda x: F.try_variant_get(x, "$", "double")))
    return status, F.when(is_object, F.size(rows)).cast("int"), values


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request id (retries are identical copies) with status and row count."""
    distinct = requests.dropDuplicates(["request_id"])
    status, n_rows, _ = payload_status(F.col("payload"))
    return distinct.select("request_id", "property_id", "sent_at", status.alias("status"),
                           F.when(n_rows >= 0, n_rows).alias("n_rows"))


def compare_models(requests: DataFrame, current: LinearRegressionModel, candidate: LinearRegressionModel) -> DataFrame:
    """Predictions of two models for every distinct usable request, and the candidate's minus the current one's."""
    status, _, values = payload_status(F.col("payload"))
    usable = (requests.dropDuplicates(["request_id"]).select("request_id", "property_id", status.alias("status"), values.alias("inputs"))
                      .filter(F.col("status") == "ok"))
    scored = predict(usable, current).withColumnRenamed("prediction", "current_prediction")
    scored = predict(scored, candidate).withColumnRenamed("prediction", "candidate_prediction")
    return scored.select("request_id", "property_id", "current_prediction", "candidate_prediction",
                         (F.col("candidate_prediction") - F.col("current_prediction")).alias("difference"))


def score_requests(requests: DataFrame, model: LinearRegressionModel, dedupe: bool = True) -> DataFrame:
    """One scaled next-day guest prediction per usable request; the status as error for the rest.

    A single projection: unusable payloads are scored on a zero window and their prediction is
    nulled, so the plan has no union and works unchanged on a stream.
    """
    src = requests.dropDuplicates(["request_id"]) if dedupe else requests
    status, _, values = payload_status(F.col("payload"))
    zeros = F.array_repeat(F.array_repeat(F.lit(0.0), COLS), ROWS)
    parsed = src.select("request_id", status.alias("status"), values.alias("_values")).withColumn(
        "inputs", F.when(F.col("status") == "ok", F.col("_values")).otherwise(zeros))
    scored = predict(parsed, model)
    ok = F.col("status") == "ok"
    return scored.select("request_id",
                         F.when(ok, F.col("prediction").cast("double")).alias("prediction"),
                         F.when(~ok, F.col("status")).alias("error"))
