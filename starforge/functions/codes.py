"""Column functions that decode and clean the coded values of the arrival sources.

Every function maps Column to Column over Spark built-ins, so it runs inside
whole-stage code generation and never leaves the JVM. Each one is total: bad
input gives null instead of an error, which matters because ANSI mode is on.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Day numbers in the arrival records count whole days from this date.
EPOCH = date(1960, 1, 1)
# Day numbers of 0001-01-01 and 9999-12-31 counted from EPOCH: the range a date can hold.
FIRST_DAY_NUMBER = -715509
LAST_DAY_NUMBER = 2936549

# Labels of the travel-mode codes (i94mode); any other value is "Not reported".
ARRIVAL_MODE_LABELS = {1: "Air", 2: "Sea", 3: "Land"}
ARRIVAL_MODE_OTHER = "Not reported"
# Labels of the visa-purpose codes (i94visa); any other value is "Other".
VISA_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}
VISA_OTHER = "Other"
# Name given to a country code that the country list lacks.
PLACEHOLDER_PREFIX = "Nonexistent "


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_days_to_date(days: ColumnOrName, zero_is_null: bool = True) -> Column:
    """EPOCH plus floor(days) as a date.

    Null, NaN and numbers outside years 1 to 9999 give null. A day number of
    exactly 0 also gives null by default, because the source uses 0 for
    "unknown" rather than for 1960-01-01.
    """
    d = _col(days)
    valid = (
        d.isNotNull()
        & ~F.isnan(d)
        & (d >= F.lit(FIRST_DAY_NUMBER))
        & (d < F.lit(LAST_DAY_NUMBER + 1))
    )
    if zero_is_null:
        valid = valid & (d != F.lit(0.0))
    return F.when(valid, F.date_add(F.lit(EPOCH), F.floor(d).cast("int")))


def decode(code: ColumnOrName, labels: dict[int, str], other: str) -> Column:
    """Replace numeric codes by their labels; everything else, null included, by `other`."""
    c = _col(code)
    expr = None
    for value, label in labels.items():
        expr = (F.when(c == F.lit(value), F.lit(label)) if expr is None
                else expr.when(c == F.lit(value), F.lit(label)))
    return expr.otherwise(F.lit(other))


def decode_arrival_mode(code: ColumnOrName) -> Column:
    """1 Air, 2 Sea, 3 Land; anything else, null included, Not reported."""
    return decode(code, ARRIVAL_MODE_LABELS, ARRIVAL_MODE_OTHER)


def decode_visa(code: ColumnOrName) -> Column:
    """1 Business, 2 Pleasure, 3 Student; anything else, null included, Other."""
    return decode(code, VISA_LABELS, VISA_OTHER)


def trim_blanks(text: ColumnOrName) -> Column:
    """Remove leading and trailing spaces and tabs (Spark's trim keeps tabs)."""
    return F.regexp_replace(_col(text), r"^[ \t]+|[ \t]+$", "")


def region_suffix(region: ColumnOrName) -> Column:
    """Text after the last hyphen of a trimmed region code: US-MO gives MO, US- gives ''."""
    return F.substring_index(trim_blanks(region), "-", -1)


def coordinate_field(coordinates: ColumnOrName, index: int) -> Column:
    """The index-th comma-separated field of a coordinate pair as a 32-bit float, else null."""
    field = F.get(F.split(_col(coordinates), ","), F.lit(index))
    return F.trim(field).try_cast("float")


def parse_latitude(coordinates: ColumnOrName) -> Column:
    return coordinate_field(coordinates, 0)


def parse_longitude(coordinates: ColumnOrName) -> Column:
    return coordinate_field(coordinates, 1)


def strip_quotes(text: ColumnOrName) -> Column:
    """Remove every leading and trailing single quote; inner quotes and spaces stay."""
    return F.btrim(_col(text), F.lit("'"))


def placeholder_label(code: ColumnOrName) -> Column:
    """Name of an unknown code, such as 'Nonexistent 148'."""
    return F.concat(F.lit(PLACEHOLDER_PREFIX), _col(code).cast("string"))


def cast_integer(number: ColumnOrName) -> Column:
    """Double to int, truncating toward zero; NaN and overflow give null."""
    return _col(number).try_cast("int")


def cast_date(text: ColumnOrName) -> Column:
    """yyyy-mm-dd text to a date; anything that is not a real date gives null."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def parse_mmddyyyy(text: ColumnOrName) -> Column:
    """Exactly eight digits read as month, day and year; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "MMddyyyy"))


def date_parts(day: ColumnOrName) -> list[Column]:
    """year, month, ISO week, day of month and weekday (Sunday = 1) of a date."""
    d = _col(day)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("weekday"),
    ]


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """100 * part / whole as a double, null when whole is 0 or null."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """part / whole as a double, null when whole is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def day_span(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole days from `earlier` to `later`."""
    return F.datediff(_col(later), _col(earlier))


def whole_number_text(number: ColumnOrName) -> Column:
    """A double that holds a whole number as its decimal text ('244'), else null."""
    n = _col(number)
    whole = n.isNotNull() & ~F.isnan(n) & (n == F.floor(n))
    return F.when(whole, n.try_cast("bigint").cast("string"))
