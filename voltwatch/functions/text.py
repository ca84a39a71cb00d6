"""Text column expressions: Unicode trimming and accent folding.

All of them run inside the JVM (no Python per row) except ``fold_text_exact``,
an Arrow-batched pandas UDF kept as the exact reference for characters outside
the folding table.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.isspace() defines it: ASCII controls \t-\r and
# \x1c-\x1f, space, NEL, no-break space, the Unicode space separators, and
# the line and paragraph separators.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

_RUN_PATTERN = f"{WHITE_SPACE_CLASS}+"

def _ascii_part(text: str) -> str:
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, dict[str, str]]:
    """What the compatibility decomposition (NFKD) keeps of every character that has an ASCII part.

    Returns (matching, replacement, longer): ``translate`` maps each character of ``matching``
    to the one at the same place in ``replacement``; ``longer`` maps the characters that
    decompose to several ASCII characters. All other characters beyond ASCII vanish.
    """
    found = {chr(cp): _ascii_part(chr(cp)) for cp in range(0x80, sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000}
    single = {ch: folded for ch, folded in found.items() if len(folded) == 1}
    return "".join(single), "".join(single.values()), {ch: folded for ch, folded in found.items() if len(folded) > 1}


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (any Unicode space); null stays null.

    Spark's ``trim`` only removes the ASCII space, so tabs and no-break spaces
    would survive it. A named column is only searched for white space if it
    begins or ends with something else than a visible ASCII character.
    """
    if not isinstance(col, str):
        return F.btrim(col, F.lit(WHITE_SPACE_CHARS))
    c, last = F.col(col), F.substring(col, -1, 1)
    plain = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(plain, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE_CHARS)))


def collapse_ws(col: Column | str) -> Column:
    """Replace every run of white space by a single space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _RUN_PATTERN, " ")


def fold_text(col: Column | str) -> Column:
    """Fold text to trimmed upper-case ASCII for matching names and headers.

    Steps: trim, upper-case (full case mapping, so 'ß' gives 'SS'), apply the
    compatibility decomposition and drop every non-ASCII character. Nothing follows, so what only
    the decomposition brings forth stays as it is: 'nº' gives 'No' and '´a' gives ' A'. Inner
    spaces stay too. Null stays null. ASCII input skips the table.
    """
    c = F.col(col) if isinstance(col, str) else col
    up = F.upper(trim_ws(c))
    matching, replacement, longer = fold_tables()
    spelt = F.str_to_map(F.lit("\x02".join(f"{ch}\x01{text}" for ch, text in longer.items())), F.lit("\x02"), F.lit("\x01"))
    chars = F.regexp_extract_all(up, F.lit("(?s)."), F.lit(0))
    expanded = F.array_join(F.transform(chars, lambda ch: F.coalesce(F.element_at(spelt, ch), ch)), "")
    expanded = F.when(up.rlike("[" + "".join(longer) + "]"), expanded).otherwise(up)
    ascii_only = F.regexp_replace(F.translate(expanded, matching, replacement), "[^\\x00-\\x7F]", "")
    return F.when(up.rlike("^[\\x00-\\x7F]*$"), up).otherwise(ascii_only)


def fold_spaced(col: Column | str) -> Column:
    """``fold_text`` with runs of white space collapsed to one space."""
    return collapse_ws(fold_text(col))


def fold_python(text: str | None) -> str | None:
    """The folding rule on one Python string; the exact definition of ``fold_text``."""
    if text is None:
        return None
    return _ascii_part(text.strip().upper())


@F.pandas_udf(T.StringType())
def fold_text_exact(texts: pd.Series) -> pd.Series:
    """Exact folding of every code point, evaluated in Arrow batches."""
    return texts.map(fold_python, na_action="ignore")
