"""Study windows derived from an index date, and ages."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _add_months(d: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after the month of ``d``."""
    total = d.year * 12 + (d.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)


@dataclass(frozen=True)
class StudyWindows:
    """The five dates of a study built around an index month.

    ``snapshot_month`` is the registry month before the index month;
    features come from the ``lookback`` whole months before the index month and
    outcomes from the ``horizon`` whole months starting with it.  Both windows
    include both end days.
    """

    snapshot_month: str
    feature_start: dt.date
    feature_end: dt.date
    outcome_start: dt.date
    outcome_end: dt.date

    @property
    def outcome_end_exclusive(self) -> dt.datetime:
        """Midnight after the last outcome day: timestamps are tested with ``<``."""
        return dt.datetime.combine(self.outcome_end + dt.timedelta(days=1), dt.time())

    @property
    def outcome_start_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.outcome_start, dt.time())


def study_windows(index_date: dt.date, lookback: int = 3, horizon: int = 12) -> StudyWindows:
    """Windows for an index date; any day of a month gives that month's windows."""
    month = dt.date(index_date.year, index_date.month, 1)
    snap = _add_months(month, -1)
    return StudyWindows(
        snapshot_month=f"{snap.year:04d}{snap.month:02d}",
        feature_start=_add_months(month, -lookback),
        feature_end=month - dt.timedelta(days=1),
        outcome_start=month,
        outcome_end=_add_months(month, horizon) - dt.timedelta(days=1),
    )


def age_years(birth: Column | str, ref: Column | dt.date) -> Column:
    """Completed years from ``birth`` to ``ref``; negative when born after ``ref``."""
    b = F.col(birth) if isinstance(birth, str) else birth
    r = F.lit(ref) if isinstance(ref, dt.date) else ref
    not_yet = (F.month(r) < F.month(b)) | ((F.month(r) == F.month(b)) & (F.dayofmonth(r) < F.dayofmonth(b)))
    return F.year(r) - F.year(b) - not_yet.cast("int")
