"""Fixed schemas of the inputs.  Streams never infer a schema."""

from pyspark.sql.types import (BinaryType, BooleanType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

RIDE_EVENT = StructType([
    StructField("ride_id", LongType()),
    StructField("is_start", BooleanType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("start_lon", FloatType()),
    StructField("start_lat", FloatType()),
    StructField("end_lon", FloatType()),
    StructField("end_lat", FloatType()),
    StructField("passenger_cnt", IntegerType()),
    StructField("taxi_id", LongType()),
    StructField("driver_id", LongType()),
])
RIDE_COLUMNS = [f.name for f in RIDE_EVENT.fields]

# The fields a ride message carries, in message order.
RIDE_MESSAGE_COLUMNS = RIDE_COLUMNS[:8]

# Ride events with the time at which they arrived.
RIDE_ARRIVAL = StructType([StructField("arrival_id", LongType()), StructField("arrived_at", TimestampType()), *RIDE_EVENT.fields[:8]])

# Records as a message-topic consumer receives them.
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

MAIL = StructType([
    StructField("message_id", StringType()),
    StructField("sent_at", StringType()),
    StructField("sender", StringType()),
    StructField("subject", StringType()),
    StructField("body", StringType()),
    StructField("reply_to", StringType()),
])
MAIL_COLUMNS = [f.name for f in MAIL.fields]

MAIL_ARCHIVE_FILE = StructType([
    StructField("file_name", StringType()),
    StructField("content", StringType()),
])

TEXT_LINE = StructType([
    StructField("line_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("source", StringType()),
    StructField("line", StringType()),
])
