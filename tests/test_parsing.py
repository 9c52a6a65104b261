import datetime as dt

import pytest

from boxlens.layout import LOG_LINE_SCHEMA, TELEMETRY_COLUMNS
from boxlens.operators import ingest
from tests.lines import line, log_rows, tokens


def parse(spark, texts):
    df = spark.createDataFrame(log_rows(texts), LOG_LINE_SCHEMA)
    return ingest.parse_lines(df).orderBy("line_no").collect()


def test_valid_line_types_every_field(spark):
    (row,) = parse(spark, [line()])
    assert row.reason is None
    assert row.counter == 42
    assert row.msg_type == "K"
    assert row.event_ts == dt.datetime(2021, 9, 23, 10, 11, 12, 345000)
    assert row.interval_ms == 270_250
    assert row.mdi_mlr == 0.25
    assert row.service_account_number == "0000000042"
    assert row.server_ts == dt.datetime(2021, 9, 23, 10, 11, 13)
    assert row.cur_bitrate == 50
    assert [c for c in row.asDict() if c in TELEMETRY_COLUMNS] == list(TELEMETRY_COLUMNS)


def test_token_count_rules(spark):
    t = tokens()
    rows = parse(spark, [" ".join(t[:50]), " ".join(t[:51]), " ".join(t), ""])
    assert rows[0].reason == "fewer than 51 tokens"
    assert rows[1].reason is None
    assert rows[2].reason is None
    assert rows[3].reason == "empty line"


def test_placeholder_only_in_recoded_tokens(spark):
    rows = parse(spark, [line(t26="X"), line(t30="X"), line(t8="X")])
    assert rows[0].reason is None and rows[0].content_type == -1
    assert rows[1].reason is None and rows[1].play_session == -1
    assert rows[2].reason == "bad received"


@pytest.mark.parametrize("bad", ["1.5", "2147483648", "0x1F", "-", "", "+5", " 5"])
def test_malformed_integers(spark, bad):
    (row,) = parse(spark, [line(t34=bad)])
    assert row.reason == "bad uptime"


def test_integer_edges(spark):
    rows = parse(spark, [line(t34="-0007"), line(t34="2147483647"), line(t34="-2147483648")])
    assert [r.uptime for r in rows] == [-7, 2147483647, -2147483648]


def test_dates(spark):
    rows = parse(
        spark,
        [
            line(t3="3/9/2021"),
            line(t3="31/02/2021"),
            line(t4="25:00:00.000"),
            line(t3="2021-09-23"),
            line(t4="10:11:60.000"),
            line(t22="29/02/2000"),
        ],
    )
    assert rows[0].event_ts == dt.datetime(2021, 9, 3, 10, 11, 12, 345000)
    assert rows[1].reason == "bad event_ts"
    assert rows[2].reason == "bad event_ts"
    assert rows[3].reason == "bad event_ts"
    assert rows[4].reason == "bad event_ts"
    assert rows[5].reason is None and rows[5].server_ts.year == 2000


def test_durations(spark):
    rows = parse(spark, [line(t5="04:30.250"), line(t5="61:00.000"), line(t5="4:30.250"), line(t5="00:60.000")])
    assert rows[0].interval_ms == 270_250
    assert [r.reason for r in rows[1:]] == ["bad interval_ms"] * 3


def test_carriage_return_breaks_a_last_read_token_only(spark):
    t = tokens()
    rows = parse(spark, [" ".join(t[:51]) + "\r", " ".join(t) + "\r"])
    assert rows[0].reason == "bad cur_bitrate"
    assert rows[1].reason is None


def test_doubled_space_shifts_tokens(spark):
    t = tokens()
    shifted = " ".join(t[:8]) + "  " + " ".join(t[8:])
    (row,) = parse(spark, [shifted])
    assert row.reason == "bad received"


def test_text_tokens_kept_as_written(spark):
    (row,) = parse(spark, [line(t6="02:AB:00:00:00:01", t24=" ".strip() or "x")])
    assert row.mac == "02:AB:00:00:00:01"


def test_first_broken_rule_is_reported(spark):
    (row,) = parse(spark, [line(t0="x", t50="y")])
    assert row.reason == "bad counter"


def test_valid_and_malformed_partition_the_input(spark):
    texts = [line(), line(t8="X"), "", line(t3="31/02/2021"), line()]
    df = spark.createDataFrame(log_rows(texts), LOG_LINE_SCHEMA)
    parsed = ingest.parse_lines(df)
    assert ingest.valid_rows(parsed).count() + ingest.malformed_rows(parsed).count() == len(texts)
    assert ingest.valid_rows(parsed).count() == 2
