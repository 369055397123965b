"""Event-time parsing, labels and lateness.

All expressions assume a UTC session (see ``tidewatch.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of reading and window timestamps.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
HOUR_FORMAT = "yyyy-MM-dd HH"
DAY_FORMAT = "yyyy-MM-dd"
_STRICT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

WINDOW_MINUTES = 5
WINDOW_SECONDS = WINDOW_MINUTES * 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str = "timestamp") -> Column:
    """Parse a reading timestamp strictly: exactly ``yyyy-MM-dd HH:mm:ss``, a real date.

    ISO ``T``, zone suffixes, fractions, unpadded fields, blanks and impossible
    dates give NULL. The pattern guard keeps the parser from accepting
    anything looser than the wire format.
    """
    text = _col(text)
    return F.when(text.rlike(_STRICT_TIME), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def time_label(ts: Column | str) -> Column:
    """Render a timestamp as the wire text ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(ts), TIME_FORMAT)


def hour_label(ts: Column | str) -> Column:
    """Date and hour of a timestamp, ``yyyy-MM-dd HH``."""
    return F.date_format(_col(ts), HOUR_FORMAT)


def hour_of_text(text: Column | str) -> Column:
    """The hour key of a timestamp text: its first 13 characters (date and hour)."""
    return F.substring(_col(text), 1, 13)


def window_start(ts: Column | str, minutes: int = WINDOW_MINUTES) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``: [start, start + minutes).

    Plain arithmetic, NULL for a NULL time. ``F.window`` would also make the
    optimizer drop every row whose time is NULL, which batch jobs must not
    do when those rows still mark a micro-batch. Streaming aggregates use
    ``F.window`` itself, which the watermark needs.
    """
    step = minutes * 60 * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds; fractions are dropped."""
    return F.unix_seconds(_col(ts))


def lateness_seconds(clock: Column | str, event: Column | str) -> Column:
    """Clock time minus event time in whole seconds; negative when the event is ahead."""
    return epoch_seconds(clock) - epoch_seconds(event)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in seconds, with fractions."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
