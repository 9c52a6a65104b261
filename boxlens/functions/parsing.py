"""Native column expressions that type one report token.

Each builder returns the typed value, or NULL when the token breaks its rule,
so that validity is simply "not NULL". Patterns are anchored with ``\\A`` and
``\\z`` because Java's ``$`` would also match before a trailing carriage
return, which must make a token invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATETIME_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
DURATION_PATTERN = r"\A([0-5][0-9]):([0-5][0-9])\.([0-9]{3})\z"
DATETIME_FORMAT = "d/M/yyyy HH:mm:ss.SSS"


def int_token(tok: Column) -> Column:
    """A 32-bit integer; NULL when the token is not plain base-10 or overflows."""
    return F.when(tok.rlike(INT_PATTERN), tok.try_cast("int"))


def int_or_x_token(tok: Column) -> Column:
    """As :func:`int_token`, with the placeholder ``X`` read as -1."""
    return F.when(tok == F.lit("X"), F.lit(-1)).otherwise(int_token(tok))


def decimal_token(tok: Column) -> Column:
    return F.when(tok.rlike(DECIMAL_PATTERN), tok.try_cast("double"))


def datetime_tokens(date_tok: Column, time_tok: Column) -> Column:
    """A UTC timestamp from ``d/M/yyyy`` and ``HH:mm:ss.SSS``; NULL for impossible dates or times."""
    text = F.concat_ws(" ", date_tok, time_tok)
    return F.when(text.rlike(DATETIME_PATTERN), F.try_to_timestamp(text, F.lit(DATETIME_FORMAT)))


def duration_token(tok: Column) -> Column:
    """Milliseconds from ``mm:ss.SSS`` with minutes and seconds 0-59."""
    minutes = F.regexp_extract(tok, DURATION_PATTERN, 1).cast("long")
    seconds = F.regexp_extract(tok, DURATION_PATTERN, 2).cast("long")
    millis = F.regexp_extract(tok, DURATION_PATTERN, 3).cast("long")
    return F.when(tok.rlike(DURATION_PATTERN), minutes * 60000 + seconds * 1000 + millis)


# Token shapes used to check a whole line with one pattern (text tokens: anything but a space).
TOKEN_SHAPES = {
    "int": r"-?[0-9]+",
    "int_x": r"(?:X|-?[0-9]+)",
    "decimal": r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    "date": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "time": r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}",
    "duration": r"[0-5][0-9]:[0-5][0-9]\.[0-9]{3}",
    "text": r"[^ ]*",
}


def line_shape_pattern(fields, min_tokens: int) -> str:
    """One anchored pattern a line matches when its first ``min_tokens`` tokens have the right shape.

    Ranges that a pattern cannot state (32-bit overflow, real calendar
    dates) are checked by the typed values afterwards.
    """
    shapes = [TOKEN_SHAPES["text"]] * min_tokens
    for f in fields:
        if f.kind == "datetime":
            shapes[f.token] = TOKEN_SHAPES["date"]
            shapes[f.token + 1] = TOKEN_SHAPES["time"]
        else:
            shapes[f.token] = TOKEN_SHAPES[f.kind]
    return r"(?s)\A" + " ".join(shapes) + r"(?: .*)?\z"


def int_value(tok: Column) -> Column:
    """The token as a 32-bit integer, for a token whose shape is already checked."""
    return tok.try_cast("int")


def int_or_x_value(tok: Column) -> Column:
    return F.when(tok == F.lit("X"), F.lit(-1)).otherwise(tok.try_cast("int"))


def decimal_value(tok: Column) -> Column:
    return tok.try_cast("double")


def datetime_value(date_tok: Column, time_tok: Column) -> Column:
    return F.try_to_timestamp(F.concat_ws(" ", date_tok, time_tok), F.lit(DATETIME_FORMAT))


def duration_value(tok: Column) -> Column:
    """Milliseconds of an ``mm:ss.SSS`` token whose shape is already checked."""

    def part(start: int, length: int) -> Column:
        return F.substring(tok, start, length).try_cast("long")

    return part(1, 2) * 60000 + part(4, 2) * 1000 + part(7, 3)
