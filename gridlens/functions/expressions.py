"""Column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_KEY_PART = "<null>"
"""Text that stands for a null part inside a surrogate key."""


def clean_text(col: Column | str) -> Column:
    """Strip leading and trailing spaces; an empty result becomes null.

    Only the space character is removed: tabs, case and Unicode forms stay.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def renewable_flag(col: Column | str) -> Column:
    """True only when the lower-cased group name is ``renovable``; null gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c) == F.lit("renovable"), F.lit(False))


def _key_part(col: Column) -> Column:
    # Casting a zone-less timestamp to text gives 'YYYY-MM-DD HH:MM:SS[.ffffff]';
    # keys use whole seconds.  Dates, numbers and text cast as they are.
    return F.coalesce(col.cast("string"), F.lit(NULL_KEY_PART))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-', a null part as '<null>'.

    Parts are cast to text as they are (dates as 'YYYY-MM-DD').  Pass
    timestamps through ``timestamp_key_text`` so they read
    'YYYY-MM-DD HH:MM:SS'; neither cast consults the session time zone, so a
    key never depends on where the job runs.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(_key_part(col))
    return F.md5(F.concat_ws("-", *parts))


def timestamp_key_text(col: Column | str) -> Column:
    """A zone-less timestamp as 'YYYY-MM-DD HH:MM:SS' (fraction dropped)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)


def timestamp_key_parts(col: Column | str) -> tuple[Column, Column]:
    """Two columns that are equal, null to null, exactly where ``timestamp_key_text`` is.

    Times in four-digit years stay timestamps, cut to the second, which are
    cheaper to group by than text; the second column has the text of all others.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("timestamp_ntz")
    text = timestamp_key_text(c)
    usual = c.between(*(F.lit(t).cast("timestamp_ntz") for t in ("0001-01-01 00:00:00", "9999-12-31 23:59:59.999999")))
    whole = F.date_part(F.lit("SECOND"), c) == F.second(c)
    return F.when(usual & whole, c).when(usual, text.try_cast("timestamp_ntz")), F.when(~usual, text)


def try_integer(col: Column | str) -> Column:
    """Text to a whole number rounded half up, or null when it is not a number."""
    c = F.col(col) if isinstance(col, str) else col
    # Parsing through a decimal rounds '3102.5' half up and accepts '3102.0'.
    return c.try_cast("decimal(38,0)").try_cast("bigint")


def try_double(col: Column | str) -> Column:
    """A number or numeric text to a finite double, else null.

    Spark's cast alone also takes 'NaN', 'Infinity' and texts such as '12d', so
    letters other than an exponent's are ruled out.  A number that starts with a
    sign, point or digit, ends with a digit and has no 'x' can't hold any; the
    pattern, which costs far more than the cast, is only for the others.
    """
    c = F.col(col) if isinstance(col, str) else col
    number = c.try_cast("double")
    plain = (c >= F.lit("+")) & F.substring(c, -1, 1).between("0", "9") & ~F.contains(c, F.lit("x")) & ~F.contains(c, F.lit("X"))
    return F.when((F.abs(number) < float("inf")) & (plain | c.rlike(r"^[-+.\deE\s]*$")), number)


def try_wall_clock(col: Column | str) -> Column:
    """Date-time text to a zone-less timestamp, keeping the written wall-clock time.

    Any UTC offset in the text is ignored: '2024-02-01T00:00:00.000+01:00'
    gives 2024-02-01 00:00:00 whatever the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("timestamp_ntz")


def json_flag(col: Column | str) -> Column:
    """JSON true or text 'true' gives true, false or 'false' gives false, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c == F.lit("true"), F.lit(True))
            .when(c == F.lit("false"), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def strict_long(col: Column | str, what: str) -> Column:
    """Text to a whole number; text that is not a number fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = c.try_cast("bigint")
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), c))
                  ).otherwise(parsed)


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b; null if either is null, 0 if b is 0."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return (F.when(ca.isNull() | cb.isNull(), F.lit(None).cast("double"))
            .when(cb == 0, F.lit(0.0))
            .otherwise(ca.cast("double") / cb.cast("double")))


def to_percentage(col: Column | str, decimals: int = 2) -> Column:
    """Ratio times 100, rounded half away from zero on its shortest decimal text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100.0), decimals)


def is_successful_load(status: str = "http_status_code", error: str = "error_message",
                       body: str = "raw_json") -> Column:
    """A stored response counts as loaded when it has no error, a 2xx status and a body."""
    return (F.col(error).isNull()
            & F.col(status).between(200, 299)
            & F.col(body).isNotNull())


def utf8_bytes(col: Column | str) -> Column:
    """UTF-8 byte length of a text column, null counting as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint")


def date_keys(ts: Column | str) -> tuple[Column, Column]:
    """The day and the first day of the month of a zone-less timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(c)
    return day, F.trunc(day, "month")


def month_start(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


# Three-letter English month and weekday names, in calendar order; weekday
# numbering starts with Sunday as 0.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def calendar_attributes(day: Column | str) -> list[Column]:
    """Calendar columns of a date, in the order of the date dimension."""
    d = F.col(day) if isinstance(day, str) else day
    month_names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    day_names = F.array(*[F.lit(n) for n in DAY_NAMES])
    dow = (F.dayofweek(d) - 1).cast("int")
    return [
        d.alias("date_id"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.trunc(d, "month").alias("month_start_date"),
        F.month(d).cast("int").alias("month_number"),
        F.element_at(month_names, F.month(d)).alias("month_name"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("year_month"),
        F.date_format(d, "yyyy-MM").alias("year_month_label"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.element_at(day_names, dow + 1).alias("day_name"),
    ]
