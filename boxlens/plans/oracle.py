"""Building blocks for reference SQL (DuckDB dialect) that states what a job returns.

The statements read the input tables as views named after them
(``stb_reports``, ``stb_log_lines``, ``device_mix``, ``value_mix``).
"""

from __future__ import annotations


def summary_select(name: str, expr: str, source: str, group: str | None = None) -> str:
    keys = f"{group}, " if group else ""
    group_by = f" GROUP BY {group}" if group else ""
    return (
        f"SELECT {keys}'{name}' AS column_name, count(v) AS n, avg(v) AS mean, "
        f"stddev_pop(v) AS stddev, min(v) AS min_value, max(v) AS max_value "
        f"FROM (SELECT {keys}{expr} AS v FROM {source}) s{group_by}"
    )


def _token(i: int) -> str:
    # DuckDB lists are 1-based.
    return f"tk[{i + 1}]"


_INT_RE = "-?[0-9]+"
_DEC_RE = r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_DT_RE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3})"
_DUR_RE = r"([0-5][0-9]):([0-5][0-9])\.([0-9]{3})"


def _typed_sql(field) -> str:
    tok = _token(field.token)
    if field.kind == "int":
        return f"CASE WHEN regexp_full_match({tok}, '{_INT_RE}') THEN TRY_CAST({tok} AS INTEGER) END"
    if field.kind == "int_x":
        return f"CASE WHEN {tok} = 'X' THEN -1 WHEN regexp_full_match({tok}, '{_INT_RE}') THEN TRY_CAST({tok} AS INTEGER) END"
    if field.kind == "decimal":
        return f"CASE WHEN regexp_full_match({tok}, '{_DEC_RE}') THEN TRY_CAST({tok} AS DOUBLE) END"
    if field.kind == "duration":
        parts = [f"CAST(regexp_extract({tok}, '{_DUR_RE}', {g}) AS BIGINT)" for g in (1, 2, 3)]
        return (
            f"CASE WHEN regexp_full_match({tok}, '{_DUR_RE}') THEN "
            f"{parts[0]} * 60000 + {parts[1]} * 1000 + {parts[2]} END"
        )
    if field.kind == "datetime":
        text = f"({tok} || ' ' || {_token(field.token + 1)})"
        g = [f"CAST(regexp_extract({text}, '{_DT_RE}', {i}) AS INTEGER)" for i in range(1, 8)]
        day, month, year, hour, minute, second, milli = g
        valid_date = f"TRY_CAST(printf('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE) IS NOT NULL"
        in_range = f"{month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND 31 AND {hour} < 24 AND {minute} < 60 AND {second} < 60"
        stamp = (
            f"make_timestamp({year}, {month}, {day}, {hour}, {minute}, {second} + {milli} / 1000.0)"
        )
        return f"CASE WHEN regexp_full_match({text}, '{_DT_RE}') AND {in_range} AND {valid_date} THEN {stamp} END"
    return tok


def parsed_log_sql(source: str = "stb_log_lines") -> str:
    """DuckDB: every log line with its typed fields and the first rule it breaks (``reason``).

    Written independently of the Spark parser, from the same rules: split on
    single spaces, at least 51 tokens, each typed token checked in token order.
    """
    from boxlens.layout import MIN_TOKENS, TELEMETRY_FIELDS

    typed = ",\n  ".join(f"{_typed_sql(f)} AS {f.name}" for f in TELEMETRY_FIELDS)
    checks = "\n    ".join(
        f"WHEN {f.name} IS NULL THEN 'bad {f.name}'" for f in TELEMETRY_FIELDS if f.kind != "text"
    )
    return f"""
(SELECT t.*, CASE WHEN line = '' THEN 'empty line' WHEN len(tk) < {MIN_TOKENS} THEN 'fewer than 51 tokens'
    {checks} END AS reason
 FROM (SELECT source_file, line_no, collected_at, line, tk,
  {typed}
  FROM (SELECT *, string_split(line, ' ') AS tk FROM {source})) t)
"""
