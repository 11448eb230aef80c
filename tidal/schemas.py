"""Declared schemas of the event logs.  Schemas are always given, never inferred."""

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SENSOR_READINGS = _schema(("seq", LongType()), ("id", StringType()), ("ts", LongType()),
                          ("vc", IntegerType()), ("ingest_ts", TimestampType()))
SENSOR_TOPIC = _schema(("topic", StringType()), ("partition", IntegerType()),
                       ("offset", LongType()), ("broker_ts", TimestampType()),
                       ("key", StringType()), ("value", StringType()))
TEXT_LINES = _schema(("line_id", LongType()), ("line", StringType()))
BEHAVIOR_LOG = _schema(("user_id", LongType()), ("item_id", LongType()),
                       ("category_id", IntegerType()), ("behavior", StringType()),
                       ("timestamp", LongType()))
MARKETING_ACTIONS = _schema(("user_id", LongType()), ("behavior", StringType()),
                            ("channel", StringType()), ("timestamp", LongType()))
AD_CLICK_LOG = _schema(("user_id", LongType()), ("ad_id", LongType()),
                       ("province", StringType()), ("city", StringType()),
                       ("timestamp", LongType()))
LOGIN_LOG = _schema(("user_id", LongType()), ("ip", StringType()),
                    ("event_type", StringType()), ("event_time", LongType()),
                    ("seq", LongType()))
ORDER_LOG = _schema(("order_id", LongType()), ("event_type", StringType()),
                    ("tx_id", StringType()), ("event_time", LongType()), ("seq", LongType()))
RECEIPT_LOG = _schema(("tx_id", StringType()), ("pay_channel", StringType()),
                      ("event_time", LongType()), ("seq", LongType()))
SENSOR_LIMITS = _schema(("seq", LongType()), ("id", StringType()), ("ts", LongType()), ("max_vc", IntegerType()))
RULE_SWITCHES = _schema(("seq", LongType()), ("ts", LongType()), ("value", IntegerType()))

# A reading as it travels in payloads and text files.
READING = _schema(("id", StringType()), ("ts", LongType()), ("vc", IntegerType()))

TABLES = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_topic": SENSOR_TOPIC,
    "text_lines": TEXT_LINES,
    "behavior_log": BEHAVIOR_LOG,
    "marketing_actions": MARKETING_ACTIONS,
    "ad_click_log": AD_CLICK_LOG,
    "login_log": LOGIN_LOG,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "rule_switches": RULE_SWITCHES,
    "hot_sensor_readings": SENSOR_READINGS,
    "sensor_limits": SENSOR_LIMITS,
}
