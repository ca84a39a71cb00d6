"""Number parsing expressions for the three number formats of the inputs.

Each guards the text with a regular expression before casting, because a
plain cast accepts forms such as '1d', '0x1p3', 'nan' or 'Infinity' that are
not numbers in these files. Invalid text becomes null, never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltwatch.functions.text import trim_ws

# An optional sign, then ASCII digits with at most one decimal point and at
# least one digit ('.57' and '5.' are numbers).
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_double(text: Column) -> Column:
    """Cast text matching ``DECIMAL_PATTERN`` to double; anything else is null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_br_number(col: Column | str) -> Column:
    """Brazilian number rule of the indicator file.

    Trim, delete every '.', turn every ',' into '.', then require a decimal
    number. Every dot is a thousands mark: '1,57' is 1.57, ',57' is 0.57,
    '1.234,5' is 1234.5 and '1.57' is 157.
    """
    t = trim_ws(col)
    t = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return guarded_double(t)


def parse_population_number(col: Column | str) -> Column:
    """The indicator rule without the trim, as the population load applies it.

    '12.345' is 12345, '5758.0' is 57580; '12.345(1)' and ' 12' are null.
    """
    t = _col(col)
    t = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return guarded_double(t)


def parse_weather_number(col: Column | str) -> Column:
    """Weather rule: trim, ',' to '.', no thousands marks; sentinels stay numbers.

    ',2' is 0.2, '1,5' and '1.5' are 1.5, '-9999' is -9999; '' and '1,2,3' are null.
    """
    t = F.replace(trim_ws(_col(col)), F.lit(","), F.lit("."))
    return guarded_double(t)


def whole_number(col: Column | str) -> Column:
    """Trimmed text read as a decimal number with no non-zero fraction, as int.

    '2025', '2025.0', '07' and '+3' are whole numbers; '1.5', 'x' and '' are
    null, and so is anything outside the 32-bit range. Plain integers take the
    cast directly; only texts with a decimal point go through the pattern.
    """
    t = trim_ws(col)
    direct = t.try_cast("int")
    int_part = F.substring_index(t, ".", 1)
    has_digits = F.length(F.btrim(int_part, F.lit("+-"))) > 0
    zero_fraction = F.when(
        t.rlike("^[+-]?([0-9]+[.]0*|[.]0+)$"),
        F.when(has_digits, int_part.try_cast("int")).otherwise(F.lit(0)),
    )
    return F.coalesce(direct, zero_fraction)
