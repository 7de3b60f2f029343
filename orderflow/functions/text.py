"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters and digits, or a maximal run of anything else.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"
_STARTS_WORD = r"^[\p{L}\p{N}]"
_ASCII_WORDS = r"^[A-Za-z0-9 ]*$"


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other
    white space stay."""
    return F.trim(col)


def title_case_words(col: Column) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest of the run; other characters are unchanged.

    So ``navi-MUMBAI`` becomes ``Navi-Mumbai`` and ``o'daly`` becomes
    ``O'Daly``: a word starts after any character that is not a letter or
    digit, unlike ``initcap``, which only splits on spaces.
    """
    pieces = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(_STARTS_WORD),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    # Text of ASCII letters, digits and spaces only (most values) has words
    # split by spaces alone, where the built-in initcap agrees and is cheaper.
    return F.when(col.rlike(_ASCII_WORDS), F.initcap(col)).when(col.isNotNull(), F.array_join(cased, ""))


def utf8_text(col: Column) -> Column:
    """Bytes read as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))
