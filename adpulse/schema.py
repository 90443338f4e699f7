"""Schemas of the ad event, the topic envelope and the send record."""

from pyspark.sql import types as T

EVENT_FIELDS = [
    "event_id",
    "user_id",
    "ad_id",
    "event_type",
    "site_url",
    "device_os",
    "ip_address",
    "timestamp",
]

TEXT_FIELDS = EVENT_FIELDS[:-1]

# The event as senders write it: seven text fields and one event time.
EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TEXT_FIELDS]
    + [T.StructField("timestamp", T.TimestampType(), True)]
)

# Columns of a message read from the topic (the Kafka source's layout).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# One attempt of the load generator to hand an event to the topic client.
SEND_SCHEMA = T.StructType(
    [
        T.StructField("request_type", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("response_time", T.DoubleType(), True),
        T.StructField("response_length", T.LongType(), True),
        T.StructField("exception", T.StringType(), True),
    ]
)

SILVER_COLUMNS = [
    "event_id",
    "user_id",
    "ad_id",
    "event_type",
    "site_url",
    "domain",
    "subdomain",
    "device_class",
    "ip_address",
    "timestamp",
    "event_date",
]

GOLD_COLUMNS = ["event_date", "ad_id", "domain", "device_class", "impressions", "clicks"]

# Types an event can carry besides impression and click are rejected.
EVENT_TYPES = ["impression", "click"]
