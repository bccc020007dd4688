"""Column expressions that parse one uploaded CSV line into a typed reading.

A good data line is ``user_id,activity,timestamp,acc_x,acc_y,acc_z``. Before
splitting, a leading byte-order mark, a trailing carriage return and then one
trailing ``;`` are removed. Fields are trimmed of spaces (U+0020 only) and a
label in double quotes loses them. Integers are base-10 with an optional sign;
axes are decimals with optional sign, point and exponent. Everything runs as
built-in expressions, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER = "user_id,activity,timestamp,acc_x,acc_y,acc_z"

# ``\z`` is the very end; ``$`` would also match before a last line break.
# Base-10 integer with optional sign; decimal number with optional sign, point and exponent.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def stripped(line: Column) -> Column:
    """The line without byte-order mark, trailing carriage return and one trailing ';'."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    no_cr = F.regexp_replace(no_bom, r"\r\z", "")
    return F.regexp_replace(no_cr, r";\z", "")


def is_blank(text: Column) -> Column:
    return text == F.lit("")


def is_header(text: Column, line_no: Column) -> Column:
    return (line_no == F.lit(1)) & (F.lower(text) == F.lit(HEADER))


def _field(fields: Column, i: int) -> Column:
    return F.regexp_replace(F.get(fields, i), r"\A +| +\z", "")


def parsed_fields(text: Column) -> Column:
    """Struct of the raw trimmed fields and the field count of a stripped line."""
    fields = F.split(text, ",", -1)
    return F.struct(
        F.size(fields).alias("n"),
        *[_field(fields, i).alias(f"f{i}") for i in range(6)],
    )


def _unquote(label: Column) -> Column:
    quoted = (F.length(label) >= 2) & label.startswith('"') & label.endswith('"')
    return F.when(quoted, F.substring(label, F.lit(2), F.length(label) - 2)).otherwise(label)


def reading_columns(p: Column) -> list[Column]:
    """Typed columns from ``parsed_fields``; null where a field does not parse."""
    def as_long(c: Column) -> Column:
        return F.when(c.rlike(INT_PATTERN), c.try_cast("long"))

    def as_double(c: Column) -> Column:
        return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))

    return [
        as_long(p["f0"]).alias("user_id"),
        _unquote(p["f1"]).alias("activity"),
        as_long(p["f2"]).alias("timestamp"),
        as_double(p["f3"]).alias("acc_x"),
        as_double(p["f4"]).alias("acc_y"),
        as_double(p["f5"]).alias("acc_z"),
    ]


def reject_reason(p: Column, cols: dict) -> Column:
    """Why a non-blank, non-header line is not a reading, or null when it is one."""
    inf = F.lit(float("inf"))

    def bad_axis(c: Column) -> Column:
        return c.isNull() | (F.abs(c) == inf)

    return (
        F.when(p["n"] != 6, F.lit("field_count"))
        .when(cols["user_id"].isNull(), F.lit("bad_user_id"))
        .when(cols["timestamp"].isNull(), F.lit("bad_timestamp"))
        .when(bad_axis(cols["acc_x"]) | bad_axis(cols["acc_y"]) | bad_axis(cols["acc_z"]),
              F.lit("bad_axis"))
    )
