"""The Spark parser and the independent DuckDB statement agree on randomly damaged lines."""

import datetime as dt
import os
import random
import tempfile

from boxlens.layout import LOG_LINE_SCHEMA, TELEMETRY_COLUMNS
from boxlens.operators import ingest
from boxlens.plans.oracle import parsed_log_sql
from tests.compare import assert_same_rows
from tests.lines import BASE_TOKENS

# Made-up damaged tokens: placeholders, bad numbers, impossible dates and durations.
ODD_TOKENS = [
    "X", "", "-", "1.5", "-0", "007", "+5", "0x1F", "1e5", ".5", "5.", "2147483647", "2147483648",
    "-2147483648", "-2147483649", "31/02/2021", "29/02/2000", "29/02/2100", "3/9/2021", "2021-09-23",
    "25:00:00.000", "23:59:59.999", "10:11:60.000", "61:00.000", "04:30.250", "4:30.250", "N/A", "abc\r",
]


def _damaged_lines(count: int, seed: int = 7):
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        tokens = list(BASE_TOKENS)
        for _ in range(rng.randint(0, 3)):
            tokens[rng.randrange(0, 52)] = rng.choice(ODD_TOKENS)
        text = " ".join(tokens[: rng.choice([74, 74, 74, 51, 50, 30])])
        if rng.random() < 0.1:
            cut = rng.randrange(len(text))
            text = text[:cut] + " " + text[cut:]
        out.append(text)
    return out


def test_parser_agrees_with_reference_sql(spark):
    base = dt.datetime(2021, 9, 23, 12, 0)
    rows = [("made-up/random.log", i + 1, base, text) for i, text in enumerate(_damaged_lines(400))]
    folder = tempfile.mkdtemp(prefix="boxlens-parse-")
    df = spark.createDataFrame(rows, LOG_LINE_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, "stb_log_lines.parquet"))
    lines = spark.read.schema(LOG_LINE_SCHEMA).parquet(os.path.join(folder, "stb_log_lines.parquet"))
    parsed = ingest.parse_lines(lines).select("line_no", "reason", *TELEMETRY_COLUMNS)
    sql = f"SELECT line_no, reason, {', '.join(TELEMETRY_COLUMNS)} FROM {parsed_log_sql()}"
    valid = parsed.where("reason IS NULL")
    assert valid.count() > 50 and parsed.where("reason IS NOT NULL").count() > 50
    assert_same_rows(valid, sql + " WHERE reason IS NULL", folder)
    assert_same_rows(parsed.select("line_no", "reason"), f"SELECT line_no, reason FROM {parsed_log_sql()}", folder)
