"""Decoding of model-service replies into a score and a flag.

A reply counts only when its HTTP status is 2xx and its body is a JSON object
whose keys are among ``reconstruction_error`` and ``is_anomaly``:

* ``reconstruction_error``: a number or a quoted number; missing or null give
  0.0; anything else, or a non-finite value, fails the reply;
* ``is_anomaly``: true/false, quoted 'true'/'false', or a number (non-zero is
  true); missing or null give false.

Extra keys, bare NaN, non-JSON, the literal null and empty bodies fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.decode import parse_object
from logwarden.schemas import REPLY_FIELD_NAMES

NUMBER_TEXT = "^[ \\t]*-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?[ \\t]*$"

_NUMERIC = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'DOUBLE', 'FLOAT')"

# Causes of a log not being scored, plus 'scored'.
SCORED = "scored"
NO_REPLY = "no_reply"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"


def _error_sql() -> str:
    v = "_r.reconstruction_error"
    t = "schema_of_variant(_r.reconstruction_error)"
    s = f"variant_get({v}, '$', 'string')"
    return f"""CASE
      WHEN {v} IS NULL OR {t} = 'VOID' THEN CAST(0.0 AS DOUBLE)
      WHEN {t} IN {_NUMERIC} OR {t} LIKE 'DECIMAL%' THEN try_variant_get({v}, '$', 'double')
      WHEN {t} = 'STRING' AND {s} RLIKE '{NUMBER_TEXT}' THEN try_cast(trim({s}) AS DOUBLE)
    END"""


def _flag_sql() -> str:
    v = "_r.is_anomaly"
    t = "schema_of_variant(_r.is_anomaly)"
    s = f"variant_get({v}, '$', 'string')"
    return f"""CASE
      WHEN {v} IS NULL OR {t} = 'VOID' THEN false
      WHEN {t} = 'BOOLEAN' THEN variant_get({v}, '$', 'boolean')
      WHEN {t} = 'STRING' AND {s} IN ('true', 'false') THEN {s} = 'true'
      WHEN {t} IN {_NUMERIC} OR {t} LIKE 'DECIMAL%' THEN try_variant_get({v}, '$', 'double') <> 0
    END"""


def decode_replies(df: DataFrame, status: str = "http_status", body: str = "body") -> DataFrame:
    """Add ``reconstruction_error``, ``is_anomaly`` and ``reply_cause`` to each row.

    ``reply_cause`` is 'scored' when the reply decodes, 'no_reply' when the
    status is null, 'http_error' for a non-2xx status and 'bad_body' for a 2xx
    reply that does not decode.  Score and flag are null unless 'scored'.
    """
    cols = df.columns
    parsed = df.select(
        *cols,
        parse_object(F.col(body), REPLY_FIELD_NAMES).alias("_r"),
        F.json_object_keys(F.col(body)).alias("_rk"),
    )
    # Barrier: keep a single JSON parse when filters on the results are pushed
    # down; the input columns pass through (and stay prunable).
    parsed = parsed.select(*cols, F.inline(F.array(F.struct("_r", "_rk"))))
    decoded = parsed.select(
        *cols,
        F.expr(_error_sql()).alias("_err"),
        F.expr(_flag_sql()).alias("_flag"),
        (
            F.col("_r").isNull()
            | F.col("_r._corrupt").isNotNull()
            | F.col("_rk").isNull()
            | F.expr("exists(_rk, k -> k NOT IN ('reconstruction_error', 'is_anomaly'))")
        ).alias("_malformed"),
    )
    ok = (
        ~F.col("_malformed")
        & F.col("_err").isNotNull()
        & ~F.isnan("_err")
        & (F.abs("_err") != F.lit(float("inf")))
        & F.col("_flag").isNotNull()
    )
    cause = (
        F.when(F.col(status).isNull(), F.lit(NO_REPLY))
        .when(~F.col(status).between(200, 299), F.lit(HTTP_ERROR))
        .when(F.col(body).isNull() | ~ok, F.lit(BAD_BODY))
        .otherwise(F.lit(SCORED))
    )
    return decoded.select(
        *cols,
        F.when(cause == SCORED, F.col("_err")).alias("reconstruction_error"),
        F.when(cause == SCORED, F.col("_flag")).alias("is_anomaly"),
        cause.alias("reply_cause"),
    )


def is_scored(cause: Column) -> Column:
    return cause == F.lit(SCORED)
