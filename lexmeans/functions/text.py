"""Text normalisation and word splitting as JVM-side column expressions.

A word is what remains of a line after four steps:

1. lower-case with the full Unicode mapping (Spark's ``lower``: ``İ`` becomes ``i`` plus
   U+0307 and a final capital sigma becomes ``ς``);
2. each of the 25 punctuation characters in :data:`PUNCTUATION` becomes one space;
3. split on runs of space, tab, CR, LF and form feed (not on vertical tab, NBSP or
   other characters);
4. strip characters U+0000 to U+0020 from both ends of each piece.  A piece that
   strips to nothing is the empty word and still counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 characters that normalisation turns into spaces.
PUNCTUATION = "_|$#<>^=[]*/\\,;.-:()?!\"%'"

# One maximal run of characters that are not word separators (space, tab, LF, CR, FF).
PIECE_PATTERN = r"[^ \t\n\r\f]+"

# Characters stripped from both ends of each piece: U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(text: Column | str) -> Column:
    """Lower-case ``text`` and replace each punctuation character by one space."""
    return F.translate(F.lower(_col(text)), PUNCTUATION, " " * len(PUNCTUATION))


def pieces(text: Column | str, normalized: bool = True) -> Column:
    """The separator-delimited pieces of ``text`` as an array, before stripping.

    With ``normalized=False`` the text is only lower-cased, so punctuation stays in the
    words.  Null text gives a null array, which explodes to no rows.
    """
    prepared = normalize(text) if normalized else F.lower(_col(text))
    return F.regexp_extract_all(prepared, F.lit(PIECE_PATTERN), 0)


def strip_piece(piece: Column | str) -> Column:
    """Strip U+0000 to U+0020 from both ends of an exploded piece."""
    return F.btrim(_col(piece), F.lit(CONTROL_AND_SPACE))


def words(text: Column | str, normalized: bool = True) -> Column:
    """The words of ``text`` as an array (for per-line sizes; use explode for counting)."""
    return F.transform(pieces(text, normalized), lambda p: F.btrim(p, F.lit(CONTROL_AND_SPACE)))


def strip_trailing_cr(text: Column | str) -> Column:
    """Remove one trailing carriage return, as a line reader does for CRLF files."""
    c = _col(text)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
