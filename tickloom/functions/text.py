"""Text helpers: missing-value markers, white-space trimming and CSV field counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "no value" in a daily tick file: the default missing-value
# markers of the pandas CSV reader, which the exchange files were written for.
MISSING_TOKENS: tuple[str, ...] = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# What surrounds codes without being part of them: the separators U+001C to U+001F
# and the Unicode White_Space characters, which are tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True when the text is neither NULL, empty, nor exactly a missing marker."""
    return present_or_null(c).isNotNull()


def present_or_null(c: str | Column) -> Column:
    """The text itself when present, else NULL (NULL, empty or a missing marker)."""
    c = _col(c)
    return F.when(~c.isin("", *MISSING_TOKENS), c)


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, U+3000, separators, ...).

    Inner characters and case are kept; NULL stays NULL and a value of only white
    space becomes the empty string.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def csv_field_count(line: str | Column) -> Column:
    """Number of comma-separated fields in a CSV line, honouring double-quoted fields.

    Quoted fields (with doubled quotes inside) are removed before the commas are
    counted, so a comma inside them does not split a field. A quote after a field's
    first character is an ordinary one.
    """
    unquoted = F.regexp_replace(_col(line), r'(^|,)"(?:[^"]|"")*"', "$1")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
