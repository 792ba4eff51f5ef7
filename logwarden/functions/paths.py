"""Route templates of raw request paths.

A template is built by: cutting at the first '?', trimming white space,
Unicode NFC normalization, lower-casing, collapsing repeated '/', dropping a
trailing '/' (unless the path is '/'), and replacing every path segment made
only of ASCII digits by '{id}'.

Spark SQL has no Unicode normalization function, so NFC is the one step done
in Python, as a vectorized pandas UDF; callers apply it to distinct paths,
not to every log.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form of each string (null stays null)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def _cut_and_trim(path: Column) -> Column:
    cut = F.substring_index(path, "?", 1)
    return F.regexp_replace(cut, r"^\s+|\s+$", "")


def route_template(path: Column) -> Column:
    """Route template of a raw path (see module docstring)."""
    s = F.lower(nfc(_cut_and_trim(path)))
    s = F.regexp_replace(s, "/{2,}", "/")
    s = F.when((s != F.lit("/")) & s.endswith("/"), F.regexp_replace(s, "/$", "")).otherwise(s)
    return F.regexp_replace(s, "(^|/)[0-9]+(?=/|$)", "$1{id}")


def route_templates(paths: DataFrame) -> DataFrame:
    """The route template of each distinct raw path (``endpoint``)."""
    return paths.select("endpoint").distinct().select("endpoint", route_template(F.col("endpoint")).alias("template"))
