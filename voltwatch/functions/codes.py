"""Code and date expressions: digit runs, zero padding and station dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digit_run(col: Column | str) -> Column:
    """First run of ASCII digits; null when the text has none (or is null)."""
    run = F.regexp_extract(_col(col), "([0-9]+)", 1)
    return F.when(run != "", run)


def zero_pad(col: Column | str, width: int) -> Column:
    """Left-pad with '0' to at least ``width`` characters, never cutting longer text."""
    c = _col(col)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def municipality_code(state_part: Column | str, muni_part: Column | str) -> Column:
    """Seven-digit municipality code: 2-digit state part then 5-digit municipality part.

    Each part is the first digit run of its cell, zero-padded; '35' and '123456'
    give '35123456'. Null when either part has no digit.
    """
    return F.concat(zero_pad(first_digit_run(state_part), 2), zero_pad(first_digit_run(muni_part), 5))


def parse_slash_date(col: Column | str) -> Column:
    """A 'yyyy/M/d' date (one- or two-digit month and day) that exists; else null.

    '2025/1/5' and '2025/01/05' parse; '2025-01-05' and '2025/02/30' are null. The cast is
    several times faster than parsing by a pattern.
    """
    c = _col(col)
    return F.when(c.rlike("^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\\z"), F.replace(c, F.lit("/"), F.lit("-")).try_cast("date"))


def parse_iso_date(col: Column | str) -> Column:
    """A 'yyyy-MM-dd' date, as the indicator deliveries write it; else null.

    Plain texts take the cast, which is several times faster than parsing by a pattern.
    """
    c = _col(col)
    plain = F.when(c.rlike("^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\\z"), c.try_cast("date"))
    return F.coalesce(plain, F.try_to_date(c, "yyyy-MM-dd"))
