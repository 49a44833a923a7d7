"""Typing of raw feed text and the date arithmetic the catalog depends on.

Every feed value arrives as text. These expressions type it without ever
failing a job: a value that cannot be read becomes null and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Checkout times are written as ISO local time with milliseconds.
TIME_FORMAT = "YYYY-MM-DDTHH:MM:SS.mmm"
# Hours, minutes and seconds are range-checked here: the timestamp builder
# would otherwise read second 60 as the next minute.
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"
_DIGITS_PATTERN = r"^[0-9]+\z"

# Declared column bounds of the checkout table (characters, not bytes).
MAX_ID = 32
MAX_CODE = 16
MAX_CALLNUM = 64


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_long(c: str | Column) -> Column:
    """Text to bigint when, after trimming spaces, it is one or more ASCII digits; else null.

    '12x', '1.0', '', 'n/a' and values too large for a bigint all give null.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(_DIGITS_PATTERN), trimmed.try_cast("bigint"))


def is_digits(c: str | Column) -> Column:
    """True when, after trimming spaces, the text is one or more ASCII digits, however many."""
    return F.trim(_col(c)).rlike(_DIGITS_PATTERN)


bibnum = digits_to_long


def checkout_time(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS.mmm`` into a zone-less timestamp, null when invalid.

    The shape is checked first, then the calendar (month 13, day 45, hour 25
    and February 29 of a common year all give null). No time zone is applied,
    so daylight-saving gaps cannot shift a value.
    """
    s = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).try_cast("int")

    seconds = F.substring(s, 18, 6).try_cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(
        years=part(1, 4), months=part(6, 2), days=part(9, 2),
        hours=part(12, 2), mins=part(15, 2), secs=seconds,
    )
    return F.when(s.rlike(_TIME_PATTERN), made)


def _feed_text(bound: str) -> str:
    """A date or timestamp bound written the way feed times are ('2016-01-01 00:00' -> '2016-01-01T00:00')."""
    return bound.strip().replace(" ", "T")


def time_text_range(c: str | Column, start: str | None = None, end: str | None = None) -> Column:
    """A condition on raw time text keeping every valid time in ``[start, end)``.

    Valid feed times are fixed-width ISO text, so text order is time order and
    this condition can be pushed into the Parquet scan to skip row groups; the
    exact condition on the parsed time is applied afterwards. Unreadable text
    may pass or fail it, since parsing rejects it anyway.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (_col(c) >= F.lit(_feed_text(start)))
    if end is not None:
        cond = cond & (_col(c) < F.lit(_feed_text(end)))
    return cond


def plus_months(ts: str | Column, months: int) -> Column:
    """Add calendar months to a timestamp, keeping the time of day and clamping at month end.

    2019-08-31 12:00 plus six months is 2020-02-29 12:00.
    """
    return _col(ts) + F.make_ym_interval(F.lit(0), F.lit(months))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def code(c: str | Column) -> Column:
    """Normalise a type or collection code: trim edge spaces, lower-case; null stays null."""
    return F.lower(F.trim(_col(c)))


def valid_lengths(id_col: str = "event_id", type_col: str = "item_type",
                  collection_col: str = "item_collection", callnum_col: str = "item_callnum") -> Column:
    """True when a record fits the checkout table: an id of at most 32 characters and bounded codes."""
    return (
        F.col(id_col).isNotNull()
        & (F.char_length(id_col) <= MAX_ID)
        & F.coalesce(F.char_length(type_col) <= MAX_CODE, F.lit(True))
        & F.coalesce(F.char_length(collection_col) <= MAX_CODE, F.lit(True))
        & F.coalesce(F.char_length(callnum_col) <= MAX_CALLNUM, F.lit(True))
    )


def key_id(*cols: str) -> Column:
    """A compact, null-aware identifier of a multi-column key.

    Wide text keys (titles, subject lists) are hashed once so that shuffles and
    joins move 32 characters instead of kilobytes. Nulls are told apart from
    empty text and from each other's positions because the key is encoded as
    JSON with named fields before hashing.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))
