"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation, and all of them use the ``try_`` forms so that one bad value gives a
null instead of failing a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# SQL-text forms of the conversions. A projection of many columns is built from
# them with one ``selectExpr`` call instead of one driver round trip per function.


def whole_json_sql(text: str) -> str:
    """SQL for the parsed JSON value of a text; null unless the whole text is that one value.

    The parser stops after the first value. Text after it breaks one of two wrappings: a
    list refuses stray words and brackets, an object member refuses a second value.
    """
    listed, member = f"try_parse_json('[' || {text} || ']')", f"try_parse_json('{{\"b\":' || {text} || '}}')"
    return f"CASE WHEN {listed} IS NOT NULL AND {member} IS NOT NULL THEN try_parse_json({text}) END"


def allow_repeated_members(spark: SparkSession) -> None:
    """Makes the session's JSON parser accept objects that repeat a member; the last one counts.

    JSON permits them, but the parser refuses them by default, even where nobody reads the member.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strip_whitespace_sql(c: str) -> str:
    return rf"regexp_replace(CAST({c} AS STRING), '^\\s+|\\s+$', '')"


def text_to_int_sql(c: str) -> str:
    """SQL form of ``text_to_int``. Texts like ``930`` and ``930.0``, nearly all there are, need no pattern.

    The patterns stand in a lambda function, which keeps them out of the generated code. With them, the
    code for a row is too long for the JVM to compile.
    """
    s = strip_whitespace_sql("t")
    whole = f"regexp_extract({s}, '^([+-]?[0-9]*)', 1)"
    other = f"CASE WHEN {s} RLIKE '{DECIMAL_PATTERN}' THEN CASE WHEN {whole} IN ('', '+', '-') THEN 0 ELSE try_cast({whole} AS INT) END END"
    plain = f"try_cast(substring_index({c}, '.', 1) AS INT)"
    return (
        f"CAST(CASE WHEN {c} = CAST({plain} AS STRING) OR {c} = CAST({plain} AS STRING) || '.0' THEN {plain} "
        f"WHEN {c} IS NOT NULL THEN transform(array({c}), t -> {other})[0] END AS INT)"
    )


def double_to_int_sql(c: str) -> str:
    return f"try_cast({c} AS INT)"


def date_from_parts_sql(year: str, month: str, day: str) -> str:
    y, m, d = (double_to_int_sql(x) for x in (year, month, day))
    return f"CAST(try_make_timestamp_ntz({y}, {m}, {d}, 0, 0, 0) AS DATE)"


def strip_whitespace(c: ColumnOrName) -> Column:
    """Removes leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def text_to_int(c: ColumnOrName) -> Column:
    """Reads text as a decimal number and truncates it toward zero to an int.

    Null when the text is empty, is not a decimal number, or its integer part does
    not fit an int. ``"822.0"`` gives 822, ``" 0930 "`` 930, ``"-5.7"`` -5 and
    ``"1O30"`` null.
    """
    s = strip_whitespace(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]*)", 1)
    as_int = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(s.rlike(DECIMAL_PATTERN), as_int).cast("int")


def double_to_int(c: ColumnOrName) -> Column:
    """Truncates a double toward zero to an int; null for NaN, infinities or overflow."""
    return _col(c).try_cast("int")


def date_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Calendar date from three numbers; null when a part is null or the day does not exist."""
    y, m, d = (double_to_int(x) for x in (year, month, day))
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date")


def hour_of_clock(hhmm: ColumnOrName) -> Column:
    """Hour of an HHMM clock reading: the reading divided by 100, truncated toward zero.

    2400 gives 24 and 45 gives 0; null stays null.
    """
    return (_col(hhmm) / F.lit(100)).cast("int")


def legacy_hour(hhmm_text: ColumnOrName) -> Column:
    """The older hour rule: pad to four characters with one leading zero, keep two.

    Kept for comparison with historical training tables; it is wrong for readings
    that are not three or four digits long (``"45"`` gives 4).
    """
    s = _col(hhmm_text).cast("string")
    padded = F.when(F.length(s) == 4, s).otherwise(F.concat(F.lit("0"), s))
    return F.substring(padded, 1, 2).try_cast("int")


def iso_week(date: ColumnOrName) -> Column:
    """ISO-8601 week number, 1 to 53; 2010-01-01 is in week 53."""
    return F.weekofyear(_col(date)).cast("int")


def calendar_year(date: ColumnOrName) -> Column:
    return F.year(_col(date)).cast("int")


def directed_route(origin: ColumnOrName, dest: ColumnOrName) -> Column:
    """Origin immediately followed by destination; null when either is null."""
    return F.concat(_col(origin), _col(dest))


def undirected_route(a: ColumnOrName, b: ColumnOrName, sep: str = "<>") -> Column:
    """One label for both directions: the smaller code, ``sep``, the larger code.

    Codes compare in code-point order. Null when either end is null (``least``
    alone would skip the null).
    """
    a, b = _col(a), _col(b)
    label = F.concat(F.least(a, b), F.lit(sep), F.greatest(a, b))
    return F.when(a.isNotNull() & b.isNotNull(), label)


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """``part / total * 100`` as a double, unrounded; null when total is 0."""
    return F.try_divide(_col(part).cast("double"), _col(total)) * F.lit(100.0)


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: ColumnOrName) -> Column:
    """Timestamp truncated to the start of its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def epoch_millis(ts: ColumnOrName) -> Column:
    return F.unix_millis(_col(ts))


def millis_to_utc_date(ms: ColumnOrName) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))
