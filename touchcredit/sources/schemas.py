"""Explicit schemas of the raw inputs, the stored credit and the scorer bodies.

Every reader passes one of these, so a renamed or retyped column fails at the
scan instead of silently changing a result.
"""

from pyspark.sql import types as T

SESSION_SOURCES = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("holder_engagement", T.LongType()),
    T.StructField("closer_engagement", T.LongType()),
    T.StructField("impression_interaction", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CONVERSIONS = T.StructType([
    T.StructField("conv_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("conv_date", T.StringType()),
    T.StructField("conv_time", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SESSION_COSTS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ATTRIBUTION = T.StructType([
    T.StructField("conv_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("ihc", T.DoubleType()),
])

# Credit with the channel and day of its session and the revenue of its order.
PLACED_ATTRIBUTION = T.StructType([
    *ATTRIBUTION.fields,
    T.StructField("channel_name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
])

SCORER_RESPONSES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.LongType()),
    T.StructField("body", T.StringType()),
])

SCORER_REQUESTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SCORER_RECHECKS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("conversion_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("ihc", T.DoubleType()),
])

# Document of a request: the journey rows of one batch, in order.
REQUEST_PAYLOAD = T.StructType([
    T.StructField("customer_journeys", T.ArrayType(T.StructType([
        T.StructField("conversion_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("channel_label", T.StringType()),
        T.StructField("holder_engagement", T.LongType()),
        T.StructField("closer_engagement", T.LongType()),
        T.StructField("conversion", T.LongType()),
        T.StructField("impression_interaction", T.LongType()),
    ]))),
])

# Body of a scorer response.  Entries of ``value`` may carry more fields; only
# these three are read.  ``partialFailureErrors`` elements are kept as raw text.
SCORER_BODY = T.StructType([
    T.StructField("statusCode", T.LongType()),
    T.StructField("partialFailureErrors", T.ArrayType(T.StringType())),
    T.StructField("value", T.ArrayType(T.StructType([
        T.StructField("conversion_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("ihc", T.DoubleType()),
    ]))),
])

RAW_TABLES = {
    "session_sources": SESSION_SOURCES,
    "conversions": CONVERSIONS,
    "session_costs": SESSION_COSTS,
    "attribution_customer_journey": ATTRIBUTION,
    "scorer_responses": SCORER_RESPONSES,
    "scorer_requests": SCORER_REQUESTS,
    "scorer_rechecks": SCORER_RECHECKS,
}

# Declared table keys and required columns.  Parquet enforces neither, so
# the constraint check does.
PRIMARY_KEYS = {
    "session_sources": ["session_id"],
    "conversions": ["conv_id"],
    "session_costs": ["session_id"],
    "attribution_customer_journey": ["conv_id", "session_id"],
}

NOT_NULL = {
    "session_sources": ["session_id", "user_id", "event_date", "event_time", "channel_name",
                        "holder_engagement", "closer_engagement", "impression_interaction"],
    "conversions": ["conv_id", "user_id", "conv_date", "conv_time", "revenue"],
    "session_costs": ["session_id"],
    "attribution_customer_journey": ["conv_id", "session_id", "ihc"],
}

JOURNEY_COLUMNS = [
    "conversion_id", "session_id", "timestamp", "channel_label",
    "holder_engagement", "closer_engagement", "conversion", "impression_interaction",
]

REPORT_COLUMNS = ["channel_name", "date", "cost", "ihc", "ihc_revenue"]
EXPORT_COLUMNS = REPORT_COLUMNS + ["CPO", "ROAS"]
