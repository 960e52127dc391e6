"""JVM-side column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_key(*parts: ColumnOrName) -> Column:
    """Silver key: parts as text joined by ``_``; a NULL part keeps an empty slot.

    ``(2023, NULL, 'AAA')`` gives ``2023__AAA`` and ``(NULL, 'AAA')`` gives ``_AAA``.
    """
    return F.array_join(F.array(*[_col(p).cast("string") for p in parts]), "_", "")


def compact_key(*parts: ColumnOrName) -> Column:
    """Gold key: parts as text joined by ``_``; NULL parts are skipped (``2023_AAA``)."""
    return F.concat_ws("_", *[_col(p).cast("string") for p in parts])


_TEN_DIGITS = re.compile(r"\d{10}")
_ISO_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def stamp_to_date(stamp: str | int) -> _dt.date:
    """Calendar day of an intake stamp.

    Exactly ten digits read as ``yyyyMMddHH``; anything else must be an ISO
    ``yyyy-MM-dd`` date. Any other value raises ``ValueError`` before a job runs.
    """
    text = str(stamp)
    if _TEN_DIGITS.fullmatch(text):
        return _dt.datetime.strptime(text, "%Y%m%d%H").date()
    try:
        if not _ISO_DAY.fullmatch(text):
            raise ValueError(text)
        return _dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"intake stamp {text!r} is neither yyyyMMddHH nor yyyy-MM-dd") from exc


def stamp_to_int(stamp: str | int) -> int:
    """The stamp as the integer stored in ``intakeDate`` partitions; validates it too."""
    stamp_to_date(stamp)
    text = str(stamp)
    if not _TEN_DIGITS.fullmatch(text):
        raise ValueError(f"intake stamp {text!r} must be ten digits yyyyMMddHH")
    return int(text)


def stamp_day(c: str) -> Column:
    """Calendar day of each row's own intake stamp, an integer yyyyMMddHH; whole-number steps, as parsing text takes longer."""
    return F.make_date(*[F.expr(f"CAST(`{c}` DIV {unit} % {size} AS INT)") for unit, size in ((1_000_000, 10_000), (10_000, 100), (100, 100))])


def any_equals(c: ColumnOrName, value: str) -> Column:
    """Aggregate: true if some row equals ``value`` exactly, else false, never NULL."""
    return F.coalesce(F.bool_or(_col(c).eqNullSafe(F.lit(value))), F.lit(False))


def ratio(n: ColumnOrName, d: ColumnOrName) -> Column:
    """Unrounded ``n / d`` as double; NULL when ``d`` is 0 or either side is NULL."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double"))


def per_100k(n: ColumnOrName, population: ColumnOrName) -> Column:
    """Rate per 100,000: divide first, then multiply, unrounded."""
    return ratio(n, population) * F.lit(100000.0)


def positive_ratio(n: ColumnOrName, d: ColumnOrName, scale: int = 3) -> Column:
    """``n / d`` rounded half-up to ``scale`` places; NULL unless ``d > 0``."""
    d = _col(d)
    return F.when(d > 0, F.round(_col(n).cast("double") / d.cast("double"), scale))


def gap(need: ColumnOrName, met: ColumnOrName) -> Column:
    """Signed, unclamped difference; NULL propagates."""
    return _col(need) - _col(met)


def first_known(*cols: ColumnOrName) -> Column:
    """First non-NULL value, left to right."""
    return F.coalesce(*[_col(c) for c in cols])


def zero_if_null(c: ColumnOrName) -> Column:
    """Missing or NULL measure becomes 0."""
    return F.coalesce(_col(c), F.lit(0))


def relative_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """(value − previous) / previous as a fraction; NULL when previous is 0 or either is NULL."""
    return F.try_divide((_col(value) - _col(previous)).cast("double"), _col(previous).cast("double"))


MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November",
          "December")


def month_number(c: ColumnOrName) -> Column:
    """1 to 12 for an English month name, exactly as written here; NULL for anything else."""
    place = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), _col(c)).cast("int")
    return F.when(place > 0, place)
