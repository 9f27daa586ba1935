"""Column expressions shared by staging, the mart and the reports.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; none of them is a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
REVENUE_TYPE = "decimal(20,2)"
RATIO_TYPE = "decimal(38,20)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp with the same wall-clock value.

    A value that is already ``timestamp_ntz`` passes through; a zoned
    timestamp is read in the session zone, as Spark's cast does.
    """
    return _col(c).cast("timestamp_ntz")


def cast_money(c: Column | str) -> Column:
    """Round a floating dollar amount to exact cents.

    Spark converts a double to a decimal through its shortest decimal
    representation and rounds half up (away from zero), so ``4.995`` becomes
    ``5.00``. In ANSI mode a value that does not fit ten digits raises
    instead of turning into NULL.
    """
    return _col(c).cast(MONEY_TYPE)


def decode_flag(c: Column | str) -> Column:
    """0/1 integer flag to a nullable boolean; any other value is NULL.

    A boolean input is first cast to an integer, as some JDBC drivers
    deliver bit columns as booleans.
    """
    c = _col(c)
    as_int = c.cast("bigint")
    return F.when(as_int == 1, F.lit(True)).when(as_int == 0, F.lit(False))


def month_start(c: Column | str) -> Column:
    """First day of the value's month, as a date (NULL stays NULL).

    ``date_trunc`` would produce a zoned timestamp; truncating the date
    keeps the wall-clock month.
    """
    return F.trunc(_col(c).cast("date"), "month")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that yields NULL instead of failing on a zero divisor."""
    return _col(numerator) / F.nullif(_col(denominator), F.lit(0))


def decimal_ratio(numerator: Column | str, denominator: Column | str,
                  scale: int = 20) -> Column:
    """``numerator / denominator`` as ``decimal(38, scale)``, half up.

    Spark's decimal division keeps at least six fractional digits; dividing
    a value that was first widened to the target scale keeps every digit up
    to ``scale`` exact before the final half-up rounding.
    """
    num = _col(numerator).cast(f"decimal(38,{scale})")
    den = _col(denominator).cast("decimal(38,0)")
    return F.round(safe_divide(num, den), scale).cast(f"decimal(38,{scale})")


def month_label(c: Column | str) -> Column:
    """Year and month as ``YYYY-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def month_range(label: str) -> tuple[str, str]:
    """Half-open ``[first day, first day of next month)`` for a ``YYYY-MM`` label.

    Used so a month filter becomes a range predicate that reaches the scan.
    """
    year, month = label.split("-")
    y, m = int(year), int(month)
    if not (1 <= m <= 12) or len(year) != 4 or len(month) != 2:
        raise ValueError(f"month label must look like YYYY-MM, got {label!r}")
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}-01 00:00:00", f"{ny:04d}-{nm:02d}-01 00:00:00"


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Grouped results may carry a NULL group (a NULL product name, direct
    traffic's NULL source); a plain equi-join would drop it. Spark still
    plans ``<=>`` keys as an equi-join (hash or sort-merge), not a nested
    loop.
    """
    renamed = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_right_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_right_{k}" for k in keys])
