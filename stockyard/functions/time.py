"""Time arithmetic on ``timestamp_ntz`` columns.

All event times are wall-clock timestamps without a zone. These helpers stay
on NTZ values (``date_trunc`` would return a zoned timestamp and depend on the
session zone), so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = _dt.datetime(1970, 1, 1)


def ts_literal(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def parse_ts(value: _dt.datetime | str) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(t) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 wall-clock time."""
    return F.timestamp_diff("SECOND", ts_literal(EPOCH), _col(t))


def hour_number(t) -> Column:
    """Index of the clock hour containing ``t``."""
    return F.floor(epoch_seconds(t) / F.lit(3600)).cast("long")


def hour_diff(a, b) -> Column:
    """Clock-hour boundaries crossed from ``a`` to ``b``.

    08:59 to 23:00 is 15 and 10:00 to 10:59 is 0, unlike
    ``timestampdiff(HOUR, a, b)`` which counts whole elapsed hours.
    """
    return hour_number(b) - hour_number(a)


def seconds_between(a, b) -> Column:
    """Whole seconds from ``a`` to ``b`` (fractions truncated)."""
    return F.timestamp_diff("SECOND", _col(a), _col(b))


def truncate_to(t, unit: str) -> Column:
    """Truncate an NTZ timestamp to ``SECOND``, ``MINUTE`` or ``HOUR``; stays NTZ."""
    unit = unit.upper()
    return F.timestamp_add(unit, F.timestamp_diff(unit, ts_literal(EPOCH), _col(t)),
                          ts_literal(EPOCH))


def minus_days(t, days: int) -> Column:
    return _col(t) - F.expr(f"INTERVAL {int(days)} DAYS")


def minus_months(t, months: int) -> Column:
    """The same day and time ``months`` earlier, or the last day of a month without such a day."""
    return _col(t) - F.expr(f"INTERVAL {int(months)} MONTHS")


def hour_start(number) -> Column:
    """First second of the clock hour with index ``number``."""
    return F.timestamp_add("HOUR", _col(number), ts_literal(EPOCH))


def lookback(t, as_of, days: int) -> Column:
    """``as_of - days <= t <= as_of`` (both ends included)."""
    as_of = ts_literal(as_of) if not isinstance(as_of, Column) else as_of
    return _col(t).between(minus_days(as_of, days), as_of)
