"""The 47-field telemetry record and the positions of its tokens in a report line.

A report line holds space-separated tokens with no header and no quoting.
Each field below names the zero-based token(s) it is read from and how the
token is typed. Tokens 10, 31 and 51 onwards are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Kinds of token:
#   int      base-10 integer within 32 bits (optional minus, leading zeros allowed)
#   int_x    as int, but the placeholder "X" means -1
#   decimal  a decimal number, read as double
#   text     kept as written
#   datetime a d/M/yyyy date token followed by an HH:mm:ss.SSS time token (UTC)
#   duration mm:ss.SSS, stored as milliseconds


@dataclass(frozen=True)
class Field:
    name: str
    token: int
    kind: str

    @property
    def spark_type(self) -> T.DataType:
        return {
            "int": T.IntegerType(),
            "int_x": T.IntegerType(),
            "decimal": T.DoubleType(),
            "text": T.StringType(),
            "datetime": T.TimestampType(),
            "duration": T.LongType(),
        }[self.kind]


# Field names in token order, with the token each is read from.
TELEMETRY_FIELDS: tuple[Field, ...] = (
    Field("counter", 0, "int"),
    Field("msg_type", 1, "text"),
    Field("stream_type", 2, "text"),
    Field("event_ts", 3, "datetime"),
    Field("interval_ms", 5, "duration"),
    Field("mac", 6, "text"),
    Field("stream_addr", 7, "text"),
    Field("received", 8, "int"),
    Field("link_faults", 9, "int"),
    Field("lost_overflow", 11, "text"),
    Field("lost", 12, "int"),
    Field("restored", 13, "int"),
    Field("overflow", 14, "int"),
    Field("underflow", 15, "int"),
    Field("mdi_df", 16, "int"),
    Field("mdi_mlr", 17, "decimal"),
    Field("plc", 18, "text"),
    Field("region_id", 19, "int"),
    Field("service_account_number", 20, "text"),
    Field("stb_ip", 21, "text"),
    Field("server_ts", 22, "datetime"),
    Field("agent_version", 24, "text"),
    Field("player_url", 25, "text"),
    Field("content_type", 26, "int_x"),
    Field("transport_outer", 27, "int_x"),
    Field("transport_inner", 28, "int_x"),
    Field("channel_id", 29, "int_x"),
    Field("play_session", 30, "int_x"),
    Field("scrambled", 32, "int"),
    Field("power_state", 33, "int"),
    Field("uptime", 34, "int"),
    Field("cas_type", 35, "int"),
    Field("cas_key_time", 36, "int"),
    Field("vid_frames", 37, "int"),
    Field("vid_decode_errors", 38, "int"),
    Field("vid_data_errors", 39, "int"),
    Field("aud_frames", 40, "int"),
    Field("aud_data_errors", 41, "int"),
    Field("av_time_skew", 42, "int"),
    Field("av_period_skew", 43, "int"),
    Field("buf_underruns", 44, "int"),
    Field("buf_overruns", 45, "int"),
    Field("sdp_object_id", 46, "int"),
    Field("dvb_level_good", 47, "int"),
    Field("dvb_level", 48, "int"),
    Field("dvb_frequency", 49, "int"),
    Field("cur_bitrate", 50, "int"),
)

# A line needs tokens 0..50.
MIN_TOKENS = 51

TELEMETRY_COLUMNS: tuple[str, ...] = tuple(f.name for f in TELEMETRY_FIELDS)

TELEMETRY_SCHEMA = T.StructType([T.StructField(f.name, f.spark_type, True) for f in TELEMETRY_FIELDS])

# Where a parsed line came from.
ORIGIN_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("collected_at", T.TimestampType(), True),
    ]
)
ORIGIN_COLUMNS = tuple(ORIGIN_SCHEMA.fieldNames())

LOG_LINE_SCHEMA = T.StructType(list(ORIGIN_SCHEMA.fields) + [T.StructField("line", T.StringType(), True)])

# The typed collector's rows: the 47 fields plus when the row landed.
REPORT_SCHEMA = T.StructType(list(TELEMETRY_SCHEMA.fields) + [T.StructField("landed_at", T.TimestampType(), True)])

DEVICE_MIX_SCHEMA = T.StructType(
    [
        T.StructField("mac", T.StringType(), True),
        T.StructField("cluster", T.IntegerType(), True),
        T.StructField("weight", T.DoubleType(), True),
    ]
)

VALUE_MIX_SCHEMA = T.StructType(
    [
        T.StructField("attribute", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("cluster", T.IntegerType(), True),
        T.StructField("weight", T.DoubleType(), True),
    ]
)

# The categorical attributes the soft clustering describes devices by.
CLUSTER_ATTRIBUTES: tuple[str, ...] = ("msg_type", "stream_type", "agent_version", "player_url")
