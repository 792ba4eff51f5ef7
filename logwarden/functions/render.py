"""JSON rendering of scoring requests and alerts.

Keys follow the declared field order and null fields are written as ``null``
(never omitted), which is what ``ignoreNullFields=false`` gives ``to_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwarden.schemas import LOG_FIELD_NAMES

KEEP_NULLS = {"ignoreNullFields": "false"}


def log_struct_of(prefix: str | None = None) -> Column:
    """The nine log fields (optionally under a struct column) in declared order."""
    cols = [F.col(f"{prefix}.{n}" if prefix else n).alias(n) for n in LOG_FIELD_NAMES]
    return F.struct(*cols)


def request_json(log: Column) -> Column:
    """Request body for the model service: the flat log object."""
    return F.to_json(log, KEEP_NULLS)


def alert_json(log: Column, error: Column, anomaly: Column) -> Column:
    """Alert message: ``{"log": {...nine fields...}, "error": e, "anomaly": flag}``."""
    return F.to_json(F.struct(log.alias("log"), error.alias("error"), anomaly.alias("anomaly")), KEEP_NULLS)
