"""Record schemas of the log-anomaly service.

The nine log fields, in their declared order, define both the decoded log and the
JSON body posted to the model service.  The prediction and scored-log records are
what the service returns and what the job publishes.
"""

from pyspark.sql import types as T

# The log record: field name and Spark type, in declared (wire) order.
LOG_FIELDS = [
    ("timestamp", T.LongType()),
    ("endpoint", T.StringType()),
    ("method", T.StringType()),
    ("status", T.IntegerType()),
    ("responseTimeMs", T.LongType()),
    ("queryParamCount", T.IntegerType()),
    ("headerCount", T.IntegerType()),
    ("responseSizeBytes", T.IntegerType()),
    ("requestId", T.StringType()),
]

LOG_FIELD_NAMES = [name for name, _ in LOG_FIELDS]

NUMERIC_LOG_FIELDS = [name for name, t in LOG_FIELDS if not isinstance(t, T.StringType)]
STRING_LOG_FIELDS = [name for name, t in LOG_FIELDS if isinstance(t, T.StringType)]

LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

LOG_DDL = ", ".join(f"{n}: {t.simpleString()}" for n, t in LOG_FIELDS)

# Model service reply.
REPLY_FIELDS = [("reconstruction_error", T.DoubleType()), ("is_anomaly", T.BooleanType())]
REPLY_FIELD_NAMES = [name for name, _ in REPLY_FIELDS]

# Scored log, the record alerts are rendered from.
SCORED_SCHEMA = T.StructType(
    [
        T.StructField("log", LOG_SCHEMA, True),
        T.StructField("error", T.DoubleType(), True),
        T.StructField("anomaly", T.BooleanType(), True),
    ]
)

# Raw messages as the queue source hands them over (landed copy of the topics).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("broker_time", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("payload", T.BinaryType(), True),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", T.StringType(), True), T.StructField("value", T.BinaryType(), True)]
                )
            ),
            True,
        ),
    ]
)

# Position of a message inside one topic; the identity used for dedup and joins.
POSITION = ["kafka_partition", "kafka_offset"]
