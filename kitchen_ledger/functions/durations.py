"""Durations stored as text ``"<n> <unit>"``.

A duration parses when, trimmed, with runs of white space collapsed and case
ignored, it reads ``<integer> <unit>`` with unit one of ``minutes hours days
weeks mons years``.  Parsed values are kept as three summable parts, months,
days and seconds, because one column mixes calendar and clock units.  Two
conversions to seconds exist:

* ``epoch_seconds``: a year is 365.25 days and a month 30 days, whole years
  taken from the months first (used for pay and for lesson lengths);
* ``compare_seconds``: every month is 30 days (used to check lower bounds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The units a duration may carry, in lower case.
DURATION_UNITS = ("minutes", "hours", "days", "weeks", "mons", "years")

SECONDS_PER_YEAR = 31557600  # 365.25 days
SECONDS_PER_MONTH = 2592000  # 30 days
SECONDS_PER_DAY = 86400

_PATTERN = r"^([+-]?[0-9]+) (" + "|".join(DURATION_UNITS) + r")$"


def normalized_duration_text(text: Column) -> Column:
    """Trimmed, white space collapsed to single spaces, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def _parts(norm: Column) -> tuple[Column, Column]:
    n = F.when(norm.rlike(_PATTERN), F.regexp_extract(norm, _PATTERN, 1)).try_cast("bigint")
    unit = F.regexp_extract(norm, _PATTERN, 2)
    return n, unit


def _assemble(n: Column, unit: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    months = (
        F.when(unit == "mons", n)
        .when(unit == "years", F.try_multiply(n, F.lit(12)))
        .otherwise(zero)
        .try_cast("int")
    )
    days = (
        F.when(unit == "days", n)
        .when(unit == "weeks", F.try_multiply(n, F.lit(7)))
        .otherwise(zero)
        .try_cast("int")
    )
    seconds = (
        F.when(unit == "minutes", F.try_multiply(n, F.lit(60)))
        .when(unit == "hours", F.try_multiply(n, F.lit(3600)))
        .otherwise(zero)
    )
    parsed = F.coalesce(
        n.isNotNull() & months.isNotNull() & days.isNotNull() & seconds.isNotNull(),
        F.lit(False),
    )
    return F.struct(
        parsed.alias("parsed"),
        F.when(parsed, months).alias("months"),
        F.when(parsed, days).alias("days"),
        F.when(parsed, seconds).alias("seconds"),
    )


def parse_duration(text: Column) -> Column:
    """``struct<parsed, months:int, days:int, seconds:bigint>`` of a duration.

    Unparseable text gives ``parsed = false`` and null parts.  As one
    expression it repeats the text clean-up for every part; on a DataFrame
    prefer :func:`with_duration`, which evaluates each step once.
    """
    n, unit = _parts(normalized_duration_text(text))
    return _assemble(n, unit)


def _once(value: Column) -> Column:
    """``value`` as a generated column: computed once per row, where a plain
    expression would be copied into every filter and column that uses it."""
    return F.explode(F.array(value))


def with_duration(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """``df`` with ``out`` holding the parsed struct of ``text_col``.

    A null text gives a null struct.
    """
    norm, parts = f"__{out}_norm", f"__{out}_parts"
    n, unit = _parts(F.col(norm))
    parsed = _assemble(F.col(f"{parts}.n"), F.col(f"{parts}.unit"))
    return (
        df.withColumn(norm, _once(normalized_duration_text(F.col(text_col))))
        .withColumn(parts, _once(F.struct(n.alias("n"), unit.alias("unit"))))
        .withColumn(out, _once(F.when(F.col(norm).isNotNull(), parsed)))
        .drop(norm, parts)
    )


def epoch_seconds(d: Column) -> Column:
    """Seconds of a parsed duration with 365.25-day years; null if unparsed.

    Whole years are taken from the months with truncating division, the
    rest counts 30 days a month.
    """
    months = d["months"].cast("bigint")
    rest = months % 12
    years = ((months - rest) / 12).cast("bigint")
    return (
        years * SECONDS_PER_YEAR
        + rest * SECONDS_PER_MONTH
        + d["days"].cast("bigint") * SECONDS_PER_DAY
        + d["seconds"]
    )


def compare_seconds(d: Column) -> Column:
    """Seconds of a parsed duration with 30-day months; null if unparsed."""
    return (d["months"].cast("bigint") * 30 + d["days"].cast("bigint")) * SECONDS_PER_DAY + d[
        "seconds"
    ]


def duration_epoch_seconds(text: Column) -> Column:
    """``epoch_seconds`` straight from the raw text."""
    return epoch_seconds(parse_duration(text))
