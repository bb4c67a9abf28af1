"""Guarded casts, feed time parsing and exact means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolog.schemas import COORD, MEAN, VALUE

# Plain decimal text: optional minus, digits, optional point with digits.
# "\z" ends the match at the true end, so a trailing newline is rejected too.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Feed reporting times: year-first or day-first date, one space, then hour,
# minute and second of one or two digits, and nothing after.
YEAR_FIRST = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
DAY_FIRST = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def safe_decimal(text: Column, precision: int, scale: int) -> Column:
    """Plain decimal text rounded half away from zero; anything else null.

    A value too large for the type is null as well.
    """
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def safe_value(text: Column) -> Column:
    """A reading value as decimal(12,4)."""
    return safe_decimal(text, VALUE.precision, VALUE.scale)


def safe_coordinate(text: Column) -> Column:
    """A coordinate as decimal(10,6)."""
    return safe_decimal(text, COORD.precision, COORD.scale)


def feed_timestamp(text: Column) -> Column:
    """Parse a feed reporting time in either format to timestamp_ntz.

    The date must exist and the time lie in 00:00:00..23:59:59; no zone is
    applied. Every other text is null. Day-first text is reordered to
    year-first; the cast then validates the calendar and the clock.
    """
    canonical = (F.when(text.rlike(YEAR_FIRST), text)
                 .when(text.rlike(DAY_FIRST),
                       F.regexp_replace(text, DAY_FIRST, "$3-$2-$1 $4:$5:$6")))
    return canonical.try_cast("timestamp_ntz")


# Times written in other readable ways: "T" before the time, short months and
# days, no seconds, or a fraction of a second.
LOOSE_TIME = (r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4})[ T]"
              r"([0-9]{1,2}:[0-9]{1,2})(?:(:[0-9]{1,2})(?:\.[0-9]+)?)?\z")


def loose_timestamp(text: Column) -> Column:
    """Parse a reporting time that is written out in full, in any of the usual forms.

    Missing seconds are 0 and fractions are cut off. The date must exist and the
    time lie in 00:00:00..23:59:59; every other text is null.
    """
    date = F.regexp_replace(F.regexp_extract(text, LOOSE_TIME, 1), "^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", "$3-$2-$1")
    seconds = F.regexp_extract(text, LOOSE_TIME, 3)
    clock = F.concat(F.regexp_extract(text, LOOSE_TIME, 2), F.when(seconds == "", ":00").otherwise(seconds))
    return F.when(text.rlike(LOOSE_TIME), F.concat_ws(" ", date, clock)).try_cast("timestamp_ntz")


def exact_mean(col: Column | str, in_scale: int = 4, out_scale: int = 8) -> Column:
    """Mean of a decimal column rounded half away from zero, as an aggregate.

    Computed from the exact sum and count in integer arithmetic, so the result
    never depends on floating point or on how partial sums were combined.
    Null when there are no non-null values. The default scales give the
    decimal(16,8) mean of a decimal(12,4) column.
    """
    c = F.col(col) if isinstance(col, str) else col
    return exact_mean_of(F.sum(c), F.count(c), in_scale, out_scale)


def exact_mean_of(total: Column, n: Column, in_scale: int = 4, out_scale: int = 8,
                  out_type: str | None = None) -> Column:
    """Round total / n half away from zero to ``out_scale`` decimals.

    ``out_type`` widens the result where means can exceed the values' own range.
    """
    shift = 10 ** (out_scale - in_scale)
    units = (F.abs(total) * F.lit(10 ** in_scale)).cast("decimal(38,0)") * F.lit(shift)
    two_n = F.lit(2) * n
    # Without its remainder the division is exact; otherwise the quotient is rounded before floor sees it.
    doubled = F.lit(2) * units + n
    q = F.floor((doubled - doubled % two_n) / two_n).cast("decimal(20,0)")
    signed = F.when(total < 0, -q).otherwise(q)
    out = out_type or MEAN if (in_scale, out_scale) == (4, 8) else f"decimal(38,{out_scale})"
    # A narrow step keeps the product's scale: decimal(20,0) * decimal(9,8).
    step = F.lit(Decimal(1).scaleb(-out_scale)).cast(f"decimal({out_scale + 1},{out_scale})")
    return F.when(n > 0, (signed * step).cast(out))
