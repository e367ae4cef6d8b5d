"""Text parsing for raw feeds and folding of dimension values.

Event times and amounts are parsed with native regular expressions and
``try_`` conversions, so bad text becomes null instead of failing the job and
everything stays inside whole-stage code generation.  Unicode compatibility
folding has no native Spark function; it runs as an Arrow-batched pandas UDF
and callers apply it to distinct values only, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted forms of event time, each with the rewrite into one canonical
# instant text "yyyy-MM-dd HH:mm:ss+HH:MM".  Date-only and day-first forms are
# already local (UTC-3) dates, so they become local midnight.
_EVENT_FORMS = (
    (r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2})$", "$1 $2$3"),
    (r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{3})?Z$", "$1 $2+00:00"),
    (r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})$", "$1 $2+00:00"),
    (r"^(\d{4}-\d{2}-\d{2})$", "$1 00:00:00-03:00"),
    (r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$", "$3-$2-$1 $4:$5:00-03:00"),
)
_CANONICAL = "yyyy-MM-dd HH:mm:ssXXX"

# A plain decimal amount: optional minus, digits, optional fraction and exponent.
_AMOUNT = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"

# A Brazilian amount: optional currency sign and minus, dots between all groups of three or none, comma fraction.
_BRAZILIAN_AMOUNT = r"^(R\$\s*)?-?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?$"

# Offset of the feed's business days from UTC, in minutes (UTC-3).
LOCAL_OFFSET_MINUTES = -180


def trim_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_event_day(text: str | Column) -> Column:
    """Business day (UTC-3) of an event-time text, or null when it is invalid.

    Valid forms: ISO with a +HH:MM/-HH:MM offset, ISO with optional
    milliseconds and Z, ``yyyy-MM-dd HH:mm:ss`` meaning UTC (these three are
    instants, shifted to UTC-3), and ``yyyy-MM-dd`` or ``dd/MM/yyyy HH:mm``
    (already local dates).  Each form is rewritten into one canonical text
    and parsed once with a strict pattern, so impossible dates and clock
    values are null; the explicit offset makes the result independent of the
    session time zone.
    """
    raw = F.col(text) if isinstance(text, str) else text
    t = trim_blanks(raw)
    canonical = None
    for pattern, rewrite in _EVENT_FORMS:
        step = F.regexp_replace(t, pattern, rewrite)
        canonical = F.when(t.rlike(pattern), step) if canonical is None else canonical.when(t.rlike(pattern), step)
    seconds = F.unix_seconds(F.try_to_timestamp(canonical, F.lit(_CANONICAL)))
    local_day = F.floor((seconds + F.lit(LOCAL_OFFSET_MINUTES * 60)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(local_day)


def parse_amount(text: str | Column) -> Column:
    """Double value of a plain decimal amount text, or null when it is invalid.

    Commas, currency signs, NaN, blanks-only and null texts are invalid.
    """
    raw = F.col(text) if isinstance(text, str) else text
    t = trim_blanks(raw)
    return F.when(t.rlike(_AMOUNT), t.try_cast("double"))


def parse_brazilian_amount(text: str | Column) -> Column:
    """Double value of an amount such as ``R$ 1.234,56`` or ``-123,4``, or null when it is none."""
    raw = F.col(text) if isinstance(text, str) else text
    t = trim_blanks(raw)
    plain = F.translate(F.regexp_replace(t, r"^R\$\s*", ""), ",.", ".")
    return F.when(t.rlike(_BRAZILIAN_AMOUNT), plain.try_cast("double"))


def fold_value(value: str | None) -> str | None:
    """NFKC-normalise, lower-case and strip Unicode white space."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).lower().strip()


def _fold_udf():
    # Built inside a function so the worker receives the function itself and
    # needs nothing but the standard library and pandas to run it.
    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda v: ud.normalize("NFKC", v).lower().strip(), na_action="ignore")

    return F.pandas_udf(fold, T.StringType())


# Vectorised ``fold_value`` for a column of distinct values.
fold_text = _fold_udf()
