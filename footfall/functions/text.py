"""Text patterns shared by the report audits."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is a Unicode letter, any numeric character, or '_'.
WORD_CHAR = r"[\p{L}\p{N}_]"

# A number: decimal digits, optionally '.' and more digits, with a word boundary on
# both sides. When the fraction would end inside a word ('198.9s') the match falls
# back to the integer part ('198'); a run glued to a word ('199s', 'Z_C2') is no number.
NUMBER_PATTERN = rf"(?<!{WORD_CHAR})\p{{Nd}}+(?:\.\p{{Nd}}+)?(?!{WORD_CHAR})"


def word_bounded(body: str) -> str:
    """Wrap a Java regex so it only matches as a whole word (same boundaries as numbers)."""
    return rf"(?<!{WORD_CHAR})(?:{body})(?!{WORD_CHAR})"


@lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII digit, derived from the Unicode database."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column | str) -> Column:
    """Replace Unicode decimal digits (Arabic-Indic, Devanagari, fullwidth, ...) with ASCII ones."""
    src, dst = _decimal_digit_map()
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, src, dst)
