"""Period keys.

Keys are digit strings with the calendar quarter digit placed between year and month, so
a prefix of a key is the key of the coarser period: ``2015-04-07T09:30:00Z`` has hour key
``20152040709``, month key ``2015204`` and quarter key ``20152``.

Event keys are taken from the time *as written*: the first 19 characters
(``yyyy-MM-ddTHH:mm:ss``), any zone offset ignored.  All keys are built from the text
itself, so they do not depend on the session time zone.

Post quarters are *shifted* by default: January-April is quarter 1, May-July 2,
August-October 3 and November-December 4.  That is how the published post scores have
always been bucketed, so the default keeps them comparable; ``calendar_post_quarter_key``
gives true calendar quarters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
POST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
ZONED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
_POST_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"
_ARCHIVE_FILE_SHAPE = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json(\.gz)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time_ok(c: Column | str) -> Column:
    """True when the first 19 characters are a real ``yyyy-MM-ddTHH:mm:ss`` time."""
    head = F.substring(_col(c), 1, 19)
    return F.coalesce(F.try_to_timestamp(head, F.lit(EVENT_TIME_FORMAT)).isNotNull(), F.lit(False))


def _calendar_quarter(month: Column) -> Column:
    return (F.floor((month - 1) / 3) + 1).cast("int")


def quarter_key(c: Column | str) -> Column:
    """``yyyyQ``: year and calendar quarter digit of the time as written."""
    c = _col(c)
    month = F.substring(c, 6, 2).cast("int")
    return F.concat(F.substring(c, 1, 4), _calendar_quarter(month).cast("string"))


def month_key(c: Column | str) -> Column:
    """``yyyyQMM``: year, calendar quarter digit and two-digit month."""
    c = _col(c)
    return F.concat(quarter_key(c), F.substring(c, 6, 2))


def hour_key(c: Column | str) -> Column:
    """``yyyyQMMddHH``: year, quarter digit, month, day and hour of the time as written."""
    c = _col(c)
    return F.concat(month_key(c), F.substring(c, 9, 2), F.substring(c, 12, 2))


def post_time_ok(c: Column | str) -> Column:
    """True when a post date is a real ``yyyy-MM-ddTHH:mm:ss.SSS`` time."""
    c = _col(c)
    return F.coalesce(
        c.rlike(_POST_TIME_SHAPE) & F.try_to_timestamp(c, F.lit(POST_TIME_FORMAT)).isNotNull(),
        F.lit(False),
    )


def post_quarter_key(c: Column | str) -> Column:
    """Shifted post quarter: Jan-Apr 1, May-Jul 2, Aug-Oct 3, Nov-Dec 4."""
    c = _col(c)
    month = F.substring(c, 6, 2).cast("int")
    shifted = F.when(month <= 4, 1).when(month <= 7, 2).when(month <= 10, 3).otherwise(4)
    return F.concat(F.substring(c, 1, 4), shifted.cast("string"))


def calendar_post_quarter_key(c: Column | str) -> Column:
    """True calendar quarter of a post date."""
    return quarter_key(c)


def previous_quarter_key(c: Column | str) -> Column:
    """The quarter before ``yyyyQ``: ``yyyy(Q-1)``, or ``(yyyy-1)4`` after quarter 1."""
    c = _col(c)
    year = F.substring(c, 1, 4).cast("int")
    q = F.substring(c, 5, 1).cast("int")
    return F.when(q == 1, F.concat((year - 1).cast("string"), F.lit("4"))).otherwise(
        F.concat(year.cast("string"), (q - 1).cast("string"))
    )


def next_quarter_key(c: Column | str) -> Column:
    """The quarter after ``yyyyQ``: ``yyyy(Q+1)``, or ``(yyyy+1)1`` after quarter 4."""
    c = _col(c)
    year = F.substring(c, 1, 4).cast("int") + (F.substring(c, 5, 1) == "4").cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), (F.substring(c, 5, 1).cast("int") % 4 + 1).cast("string"))


def post_millis(c: Column | str) -> Column:
    """Milliseconds since 1970 of a post date, taken as UTC; null if unreadable."""
    ts = F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(POST_TIME_FORMAT + "XXX"))
    return F.when(post_time_ok(c), F.unix_millis(ts))


def event_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC of a zoned time (``Z`` or ``+hh:mm``); null if unreadable."""
    return F.unix_seconds(F.try_to_timestamp(_col(c), F.lit(ZONED_TIME_FORMAT)))


def utc_text(seconds: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` of seconds since 1970-01-01 UTC, whatever the session's time zone."""
    zero = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    time = zero + F.make_dt_interval(secs=_col(seconds).cast("decimal(18,6)"))
    return F.concat(F.replace(time.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def event_hour_epoch(c: Column | str) -> Column:
    """Hours since 1970-01-01 UTC of a zoned time (``Z`` or ``+hh:mm``); null if unreadable."""
    return F.floor(event_seconds(c) / 3600)


def file_hour_epoch(c: Column | str) -> Column:
    """Hours since 1970-01-01 UTC of an hourly archive file name ``YYYY-MM-DD-H.json.gz``."""
    c = _col(c)
    day = F.try_to_date(F.regexp_extract(c, _ARCHIVE_FILE_SHAPE, 1), "yyyy-MM-dd")
    hour = F.regexp_extract(c, _ARCHIVE_FILE_SHAPE, 2)
    hour = F.when(hour != "", hour.cast("int"))
    return F.when((hour >= 0) & (hour < 24), F.unix_date(day).cast("long") * 24 + hour)


def hour_label(epoch_hours: Column | str) -> Column:
    """``yyyy-MM-ddTHH`` (UTC) of an hour count since the epoch."""
    h = _col(epoch_hours)
    day = F.date_from_unix_date(F.floor(h / 24).cast("int")).cast("string")
    return F.concat(day, F.lit("T"), F.lpad(F.pmod(h, F.lit(24)).cast("string"), 2, "0"))
