"""Strict parsing of the date and time text that sessions and orders carry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: a zero-padded calendar date, and a zero-padded 24-hour time
# with an optional fraction of a second (which is dropped).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"


def strict_instant(date_text: Column | str, time_text: Column | str) -> Column:
    """Whole-second UTC instant of ``date_text`` + ``time_text``, or NULL.

    Unpadded fields, other separators, surrounding spaces, hours past 23 and
    days missing from the calendar (February 30) all give NULL, so such a row
    joins nothing.  The result does not depend on the session time zone.
    """
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    well_formed = d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN)

    def part(text: Column, start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    instant = F.try_make_timestamp(
        part(d, 1, 4), part(d, 6, 2), part(d, 9, 2),
        part(t, 1, 2), part(t, 4, 2), part(t, 7, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(well_formed, instant)


def parse_bound(value) -> Column | None:
    """A window bound given as text (``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS``).

    ``None`` or an empty string means no bound.  Text that does not parse
    raises, so a typo cannot pass for an empty period.
    """
    if value is None or (isinstance(value, str) and value.strip() == ""):
        return None
    import datetime as _dt
    if isinstance(value, _dt.datetime):
        moment = value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    else:
        text = str(value).strip()
        moment = None
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
            try:
                moment = _dt.datetime.strptime(text, fmt).replace(tzinfo=_dt.timezone.utc)
                break
            except ValueError:
                continue
        if moment is None:
            raise ValueError(f"window bound {value!r} is not YYYY-MM-DD[ HH:MM:SS]")
    micros = int(moment.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
