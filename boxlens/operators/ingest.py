"""Positional report lines to the typed 47-field telemetry table.

One ``split`` per line feeds every field and one anchored pattern checks the
shape of the whole line; the typed values then catch what a pattern cannot
(32-bit overflow, impossible dates). Lines that fail are checked token by
token to name the first broken rule (in token order, after the token count)
as the line's ``reason``. Nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxlens.functions import parsing
from boxlens.layout import MIN_TOKENS, ORIGIN_COLUMNS, TELEMETRY_COLUMNS, TELEMETRY_FIELDS, Field

TOKENS = "_tokens"
REASON = "reason"
N_TOKENS = "_n_tokens"
SHAPE_OK = "_shape_ok"


def _value(field: Field, tokens: Column) -> Column:
    """The field's value from a line whose shape already passed the whole-line pattern."""
    tok = F.get(tokens, field.token)
    if field.kind == "int":
        value = parsing.int_value(tok)
    elif field.kind == "int_x":
        value = parsing.int_or_x_value(tok)
    elif field.kind == "decimal":
        value = parsing.decimal_value(tok)
    elif field.kind == "datetime":
        value = parsing.datetime_value(tok, F.get(tokens, field.token + 1))
    elif field.kind == "duration":
        value = parsing.duration_value(tok)
    else:
        value = tok
    return value.cast(field.spark_type).alias(field.name)


def _typed(field: Field, tokens: Column) -> Column:
    """The field's value with its own token check: NULL exactly when the token breaks its rule."""
    tok = F.get(tokens, field.token)
    if field.kind == "int":
        value = parsing.int_token(tok)
    elif field.kind == "int_x":
        value = parsing.int_or_x_token(tok)
    elif field.kind == "decimal":
        value = parsing.decimal_token(tok)
    elif field.kind == "datetime":
        value = parsing.datetime_tokens(tok, F.get(tokens, field.token + 1))
    elif field.kind == "duration":
        value = parsing.duration_token(tok)
    else:
        value = tok
    return value.cast(field.spark_type).alias(field.name)


def _reason(line: Column) -> Column:
    """Label of the first rule the line breaks, or NULL for a valid line.

    A line of the right shape whose typed values are all present is valid;
    only other lines (a few percent) go through the token-by-token checks
    that name the first broken rule.
    """
    n_tokens = F.col(N_TOKENS)
    typed_present = None
    for field in TELEMETRY_FIELDS:
        if field.kind != "text":
            present = F.col(field.name).isNotNull()
            typed_present = present if typed_present is None else typed_present & present
    tokens = F.col(TOKENS)
    checks = (
        F.when(line == F.lit(""), F.lit("empty line"))
        .when(n_tokens < MIN_TOKENS, F.lit("fewer than 51 tokens"))
        .when(F.col(SHAPE_OK) & typed_present, F.lit(None).cast("string"))
    )
    for field in TELEMETRY_FIELDS:
        if field.kind != "text":
            checks = checks.when(_typed(field, tokens).isNull(), F.lit(f"bad {field.name}"))
    return checks.otherwise(F.lit("malformed"))


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Type every line; returns the 47 fields, the kept columns, ``line_col`` and ``reason``.

    ``keep`` lists input columns carried through unchanged (by default every
    input column other than the line). ``reason`` is NULL for valid lines.
    """
    if keep is None:
        keep = tuple(c for c in lines.columns if c != line_col)
    tokenised = lines.select(*keep, F.col(line_col), F.split(F.col(line_col), " ", -1).alias(TOKENS))
    tokens = F.col(TOKENS)
    shape = F.col(line_col).rlike(parsing.line_shape_pattern(TELEMETRY_FIELDS, MIN_TOKENS))
    values = tokenised.select(
        *keep,
        F.col(line_col),
        tokens,
        F.size(tokens).alias(N_TOKENS),
        shape.alias(SHAPE_OK),
        *[_value(field, tokens) for field in TELEMETRY_FIELDS],
    )
    # The typed values pass through a generator (one output row per line), so
    # a later filter on ``reason`` stays above it instead of being pushed down
    # and re-typing every line inside the filter.
    carried = [N_TOKENS, SHAPE_OK, *TELEMETRY_COLUMNS]
    record = F.struct(*[F.col(c).alias(c) for c in carried])
    typed = values.select(*keep, F.col(line_col), tokens, F.inline(F.array(record)))
    with_reason = typed.withColumn(REASON, _reason(F.col(line_col)))
    return with_reason.select(*TELEMETRY_COLUMNS, *keep, line_col, REASON)


def valid_rows(parsed: DataFrame, keep: tuple[str, ...] = ORIGIN_COLUMNS) -> DataFrame:
    """The typed table: valid lines only, 47 fields then the kept origin columns."""
    return parsed.where(F.col(REASON).isNull()).select(*TELEMETRY_COLUMNS, *keep)


def malformed_rows(parsed: DataFrame, keep: tuple[str, ...] = ORIGIN_COLUMNS, line_col: str = "line") -> DataFrame:
    """The quarantine: each malformed line with its origin and reason."""
    return parsed.where(F.col(REASON).isNotNull()).select(*keep, line_col, REASON)


def telemetry(lines: DataFrame) -> DataFrame:
    """Valid typed rows of a log-line table (source_file, line_no, collected_at, line)."""
    return valid_rows(parse_lines(lines, keep=ORIGIN_COLUMNS))


def fail_on_malformed(parsed: DataFrame, keep: tuple[str, ...] = ORIGIN_COLUMNS) -> DataFrame:
    """The typed table, raising a task error naming the first malformed line a task meets.

    The check is a filter in the same pass that produces the rows (a filter
    cannot be pruned away like an unused column), so writing the result
    fails the job and no separate validation scan is needed.
    """
    origin = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in keep[:2]])
    message = F.concat(F.lit("malformed log line "), origin, F.lit(" ("), F.col(REASON), F.lit(")"))
    guard = F.when(F.col(REASON).isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return parsed.where(guard).select(*TELEMETRY_COLUMNS, *keep)
