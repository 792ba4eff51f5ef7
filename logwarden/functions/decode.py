"""Decoding of raw log payloads into the nine typed log fields.

The rules follow the service's JSON client:

* the payload is UTF-8; invalid byte sequences become U+FFFD;
* it must begin with one JSON object; text after the object is ignored;
* keys are case-sensitive and must be among the nine log fields; a repeated
  key keeps its last value;
* numeric fields: missing, ``null`` or ``""`` give 0; integers, quoted integers
  and unquoted fractions (truncated toward zero) are taken; booleans, other
  text, quoted fractions and values outside the field's range reject;
* string fields are taken exactly; a number or boolean gives its JSON text;
  missing or ``null`` give null; an object or array rejects;
* tombstones, empty, malformed, single-quoted, array and scalar payloads
  reject; the literal ``null`` is dropped (neither a log nor an error).

Everything is built from Spark SQL built-ins, so the work stays inside the JVM
and whole-stage code generation.  The JSON text is parsed once per message by
``from_json``, which gives last-key-wins and ignores trailing text; messages
whose tokens need a closer look are parsed a second time with VARIANT fields,
which keep each token's type (string, integer, decimal, boolean, object...).
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.schemas import LOG_FIELD_NAMES, LOG_FIELDS, NUMERIC_LOG_FIELDS, STRING_LOG_FIELDS

STRING_FIELDS = STRING_LOG_FIELDS

CORRUPT = "_corrupt"

# Parser options: strict JSON, as the service's client reads it.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_JSON_WS = "[ \\t\\n\\r]*"
LITERAL_NULL_PATTERN = f"^{_JSON_WS}null{_JSON_WS}$"

INTEGER_TEXT = "^-?[0-9]+$"

_INTEGER_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"

# Outcomes of decoding one message.
VALID = "valid"
DROPPED = "dropped"
REJECTED = "rejected"

# Problem classes, in the order they are tested.
TOMBSTONE = "tombstone"
EMPTY = "empty"
LITERAL_NULL = "literal_null"
NOT_OBJECT = "not_object"
UNKNOWN_KEY = "unknown_key"
BAD_VALUE = "bad_value"


def payload_text(payload: Column) -> Column:
    """UTF-8 text of a binary payload; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_valid_utf8(payload: Column) -> Column:
    """True when the payload bytes are valid UTF-8 (null stays null)."""
    return F.is_valid_utf8(payload.cast("string"))


def _variant_schema(names: list[str]) -> str:
    return ", ".join(f"`{n}` VARIANT" for n in names) + f", `{CORRUPT}` STRING"


def parse_object(text: Column, names: list[str]) -> Column:
    """Parse JSON text into a struct of VARIANT fields plus a corrupt-record marker."""
    return F.from_json(text, _variant_schema(names), JSON_OPTIONS)


def _sql_list(values: list[str]) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def _numeric_value(field: str, target: str) -> str:
    """SQL for a numeric field of the parsed struct ``_j``: the value, or NULL to reject."""
    v = f"_j.`{field}`"
    t = f"schema_of_variant(_j.`{field}`)"
    s = f"variant_get({v}, '$', 'string')"
    return f"""CASE
      WHEN {v} IS NULL OR {t} = 'VOID' THEN CAST(0 AS {target})
      WHEN {t} = 'STRING' THEN CASE
          WHEN {s} = '' THEN CAST(0 AS {target})
          WHEN {s} RLIKE '{INTEGER_TEXT}' THEN try_cast({s} AS {target})
        END
      WHEN {t} IN {_INTEGER_TYPES} THEN try_cast(try_variant_get({v}, '$', 'bigint') AS {target})
      WHEN {t} LIKE 'DECIMAL%' THEN try_cast(try_variant_get({v}, '$', 'decimal(38,18)') AS {target})
      WHEN {t} IN ('DOUBLE', 'FLOAT') THEN try_cast(try_variant_get({v}, '$', 'double') AS {target})
    END"""


def _string_value(field: str) -> str:
    v = f"_j.`{field}`"
    t = f"schema_of_variant(_j.`{field}`)"
    return f"""CASE
      WHEN {v} IS NULL OR {t} = 'VOID' THEN CAST(NULL AS STRING)
      WHEN {t} = 'STRING' THEN variant_get({v}, '$', 'string')
      ELSE coalesce(_raw.`{field}`, CAST({v} AS STRING))
    END"""


def _string_ok(field: str) -> str:
    t = f"schema_of_variant(_j.`{field}`)"
    nested = f"{t} LIKE 'OBJECT%' OR {t} LIKE 'ARRAY%'"
    return f"NOT (coalesce({nested}, false) OR coalesce(_raw.`{field}` IN ('{{', '['), false))"


# A string, a structural character, or any other run of characters of a JSON text.
_JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{}:,]|[^\s\[\]{}:,"]++'


def _raw_tokens(text: Column) -> Column:
    """First token of each string field's last value in the first object of a text, as written there.

    Parsed numbers lose their form (``1.50``, ``1e3``), and an object that
    repeats a key doesn't parse as a value at all; the token tells both.
    """
    start = F.struct(
        F.lit(0).alias("depth"),
        F.lit("").alias("before"),
        F.lit(False).alias("is_value"),
        *[F.lit(None).cast("string").alias(n) for n in STRING_FIELDS],
    )

    def step(seen: Column, token: Column) -> Column:
        top = seen["depth"] == 1
        depth = (
            F.when(token.isin("{", "["), seen["depth"] + 1)
            .when(token.isin("}", "]"), F.when(top, F.lit(-(2**30))).otherwise(seen["depth"] - 1))  # the object has ended
            .otherwise(seen["depth"])
        )
        return F.struct(
            depth.alias("depth"),
            F.when(top & (token != ":"), token).otherwise(seen["before"]).alias("before"),
            (top & (token == ":")).alias("is_value"),
            *[F.when(seen["is_value"] & (seen["before"] == f'"{n}"'), token).otherwise(seen[n]).alias(n) for n in STRING_FIELDS],
        )

    return F.aggregate(F.regexp_extract_all(text, F.lit(_JSON_TOKEN), F.lit(0)), start, step)


def _typed_schema() -> str:
    return ", ".join(f"`{n}` {t.simpleString()}" for n, t in LOG_FIELDS) + f", `{CORRUPT}` STRING"


def _needs_exact_text(field: str) -> str:
    """A string field whose typed value may not be the exact JSON text of its token.

    The typed parser renders objects and arrays as JSON text and numbers in a
    normalized form (``1.50`` becomes ``1.5``), so such values take the exact
    path, which sees the token type.
    """
    v = f"_t.`{field}`"
    return f"coalesce(substr({v}, 1, 1) IN ('{{', '[', '-', '0', '1', '2', '3', '4', '5', '6', '7', '8', '9'), false)"


def decode_logs(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the decoding result of a binary payload column to every row.

    Adds ``text`` (payload as UTF-8 text), ``outcome`` ('valid', 'dropped' or
    'rejected'), ``problem`` (null for valid rows, else the first failing class:
    tombstone, empty, literal_null, not_object, unknown_key, bad_value),
    ``reason`` (short text for rejected rows) and the nine typed log fields.

    Two paths share one plan.  The fast path parses each message once with the
    nine native types; Spark's typed parser accepts only integer tokens (or
    null) in numeric fields and marks anything else corrupt, so an accepted
    message is decoded exactly.  Messages it cannot settle -- a corrupt typed
    parse, or a string field whose value may be an object, array or number --
    are parsed again with VARIANT fields, which keep each token's type for the
    coercion rules.  That second parse sits in a CASE branch, so only those few
    messages pay for it.  Works on batch and streaming DataFrames; narrow and
    per-row.
    """
    cols = df.columns
    st = _decode_stages(payload)
    step = df.select(*cols, *st["text"])
    step = step.select(*cols, *st["parse"])
    # A generator is a barrier for predicate pushdown: filters on decoded
    # columns are evaluated above it and never copy a JSON parse.  The
    # message columns pass through with their identity, so a hash
    # partitioning on them survives.
    step = step.select(*cols, st["barrier1"])
    step = step.select(*cols, *st["exact"])
    step = step.select(*cols, st["barrier2"])
    step = step.select(*cols, *st["fields"])
    # Second barrier: a filter on the outcome reads these columns instead of
    # re-evaluating every field's coercion.
    step = step.select(*cols, st["barrier3"])
    step = step.select(*cols, *st["problem"])
    return step.select(*cols, *st["outcome"])


_FIELD_OF = {name.lower(): name for name in LOG_FIELD_NAMES}
_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_NEXT_KEY, _COLON = re.compile(r'[\s,{]*(?=")'), re.compile(r"\s*:\s*")


def _with_known_keys(text: str) -> str:
    """A JSON object with its log fields under their own names, values as written, and without its other keys."""
    value = json.JSONDecoder(parse_int=str, parse_float=str, strict=False)  # values are only skipped; numbers may have any length
    members, key = [], _NEXT_KEY.match(text)
    while key:
        name, at = value.raw_decode(text, key.end())
        start = _COLON.match(text, at).end()
        _, end = value.raw_decode(text, start)
        field = _FIELD_OF.get(name.translate(_ASCII_LOWER))
        if field:
            members.append(f'"{field}":{text[start:end]}')
        key = _NEXT_KEY.match(text, end)
    return "{" + ",".join(members) + "}"


@F.pandas_udf(T.StringType())
def with_known_keys(objects: pd.Series) -> pd.Series:
    """JSON objects whose keys are read without regard to ASCII case; keys outside the log schema are dropped."""
    return objects.map(_with_known_keys, na_action="ignore")


# Column expressions are independent of any plan, so they are built once per
# Spark context and payload column and reused by every decode.
_STAGES: dict = {}


def _decode_stages(payload: str) -> dict:
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), payload)
    if key not in _STAGES:
        _STAGES[key] = _build_stages(payload)
    return _STAGES[key]


def _build_stages(payload: str) -> dict:
    known = _sql_list(LOG_FIELD_NAMES)
    typed_ok = F.col("_t").isNotNull() & F.col(f"_t.{CORRUPT}").isNull()
    suspicious = F.expr(" OR ".join(_needs_exact_text(n) for n in STRING_FIELDS))
    exact = F.col("_keys").isNotNull() & (~typed_ok | suspicious)

    values = []
    bad = []
    for name, dtype in LOG_FIELDS:
        target = dtype.simpleString()
        if name in NUMERIC_LOG_FIELDS:
            slow = _numeric_value(name, target)
            values.append(
                F.expr(f"CASE WHEN _j IS NULL THEN coalesce(_t.`{name}`, CAST(0 AS {target})) ELSE {slow} END").alias(name)
            )
            bad.append(f"_j IS NOT NULL AND ({slow}) IS NULL")
        else:
            values.append(F.expr(f"CASE WHEN _j IS NULL THEN _t.`{name}` ELSE {_string_value(name)} END").alias(name))
            bad.append(f"_j IS NOT NULL AND NOT ({_string_ok(name)})")
    bad_fields = F.expr(
        "filter(array("
        + ", ".join(f"IF({cond}, '{n}', NULL)" for cond, n in zip(bad, LOG_FIELD_NAMES))
        + "), x -> x IS NOT NULL)"
    )
    malformed = F.col("_keys").isNull() | (
        ~F.col("_typed_ok") & (F.col("_j").isNull() | F.col(f"_j.{CORRUPT}").isNotNull())
    )
    unknown = F.expr(f"array_distinct(filter(_keys, k -> NOT array_contains({known}, k)))")
    problem = (
        F.when(F.col(payload).isNull(), F.lit(TOMBSTONE))
        .when(F.length(payload) == 0, F.lit(EMPTY))
        .when(F.col("text").rlike(LITERAL_NULL_PATTERN), F.lit(LITERAL_NULL))
        .when(F.col("_malformed"), F.lit(NOT_OBJECT))
        .when(F.size(unknown) > 0, F.lit(UNKNOWN_KEY))
        .when(F.size("_bad") > 0, F.lit(BAD_VALUE))
    )
    reason = (
        F.when(F.col("problem") == UNKNOWN_KEY, F.concat(F.lit("unknown key: "), F.array_join(unknown, ",")))
        .when(F.col("problem") == BAD_VALUE, F.concat(F.lit("bad value: "), F.array_join("_bad", ",")))
        .when(F.col("problem") == NOT_OBJECT, F.lit("not a JSON object"))
        .when(F.col("problem").isin(TOMBSTONE, EMPTY), F.col("problem"))
    )
    inner3 = ["text", "_keys", "_malformed", *LOG_FIELD_NAMES, "_bad"]
    return {
        "text": [payload_text(F.col(payload)).alias("text")],
        "parse": [
            F.col("text"),
            F.from_json(F.col("text"), _typed_schema(), JSON_OPTIONS).alias("_t"),
            F.json_object_keys("text").alias("_keys"),
        ],
        "barrier1": F.inline(F.array(F.struct("text", "_t", "_keys"))),
        "exact": [
            F.col("text"),
            F.col("_t"),
            F.col("_keys"),
            typed_ok.alias("_typed_ok"),
            F.when(exact, parse_object(F.col("text"), LOG_FIELD_NAMES)).alias("_j"),
            F.when(exact, _raw_tokens(F.col("text"))).alias("_raw"),
        ],
        "barrier2": F.inline(F.array(F.struct("text", "_t", "_keys", "_typed_ok", "_j", "_raw"))),
        "fields": [F.col("text"), F.col("_keys"), malformed.alias("_malformed"), *values, bad_fields.alias("_bad")],
        "barrier3": F.inline(F.array(F.struct(*inner3))),
        "problem": [F.col("text"), F.col("_keys"), F.col("_bad"), problem.alias("problem"), *[F.col(n) for n in LOG_FIELD_NAMES]],
        "outcome": [
            F.col("text"),
            F.when(F.col("problem").isNull(), F.lit(VALID))
            .when(F.col("problem") == LITERAL_NULL, F.lit(DROPPED))
            .otherwise(F.lit(REJECTED))
            .alias("outcome"),
            F.col("problem"),
            reason.alias("reason"),
            *[F.col(n) for n in LOG_FIELD_NAMES],
        ],
    }
