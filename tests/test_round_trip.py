"""Property: a log rendered as a request body decodes back to the same log."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logwarden.functions.decode import decode_logs
from logwarden.functions.render import log_struct_of, request_json
from logwarden.schemas import LOG_FIELD_NAMES, LOG_SCHEMA

INT = st.integers(-(2**31), 2**31 - 1)
LONG = st.integers(-(2**63), 2**63 - 1)
TEXT = st.one_of(st.none(), st.text(max_size=30))

LOGS = st.fixed_dictionaries(
    {
        "timestamp": LONG,
        "endpoint": TEXT,
        "method": TEXT,
        "status": INT,
        "responseTimeMs": LONG,
        "queryParamCount": INT,
        "headerCount": INT,
        "responseSizeBytes": INT,
        "requestId": TEXT,
    }
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LOGS, min_size=1, max_size=40))
def test_request_body_decodes_to_the_same_log(spark, logs):
    rows = [tuple(log[n] for n in LOG_FIELD_NAMES) for log in logs]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    bodies = df.select(request_json(log_struct_of()).alias("body"))
    for r in bodies.collect():
        assert list(json.loads(r["body"])) == LOG_FIELD_NAMES
    payloads = bodies.selectExpr("CAST(body AS BINARY) AS payload")
    back = decode_logs(payloads).collect()
    assert all(r["outcome"] == "valid" for r in back)
    assert sorted((tuple(r[n] for n in LOG_FIELD_NAMES) for r in back), key=repr) == sorted(rows, key=repr)
