"""Builders of made-up report lines for tests (not real device data)."""

from __future__ import annotations

# A made-up playing report: 74 tokens in the positional layout.
BASE_TOKENS = (
    "00042 K M 23/09/2021 10:11:12.345 04:30.250 02:00:00:00:00:01 233.252.0.1 1000 0 999 X -1 -1 0 0 "
    "3 0.25 - 700001 0000000042 192.0.2.1 23/09/2021 10:11:13.000 2.0.1 igmp://233.252.0.1:5000 "
    "1 2 0 5000001 12345 X 0 2 3700 1 0 150 0 0 125 0 -10 -45 0 0 6000001 0 1 475000 50"
).split(" ") + ["0"] * 23


def tokens(**changes: str) -> list[str]:
    """The base tokens with some positions replaced: ``t8="X"`` sets token 8."""
    out = list(BASE_TOKENS)
    for key, value in changes.items():
        out[int(key[1:])] = value
    return out


def line(**changes: str) -> str:
    return " ".join(tokens(**changes))


def log_rows(lines, source="made-up/a.log"):
    """Rows of the log-line table: source_file, line_no, collected_at, line."""
    import datetime as dt

    base = dt.datetime(2021, 9, 23, 10, 12)
    return [(source, i + 1, base + dt.timedelta(seconds=i), text) for i, text in enumerate(lines)]
