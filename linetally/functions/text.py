"""Splitting and parsing expressions for raw text lines.

Two tokenisers exist on purpose.  Words split on the five ASCII whitespace
characters space, tab, LF, CR and form feed; vertical tab, no-break space and
other Unicode spaces stay inside a word.  Record fields (log lines, purchase
histories, friend lists) split on runs of U+0020 only, so a tab stays inside a
field, trailing spaces vanish and a leading space yields an empty first field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate words: space, tab, LF, CR and form feed.
WORD_DELIMITERS = "[ \\t\\n\\r\\f]+"

# A response size: optional sign, then ASCII digits only, to the end of input.
STRICT_INT_PATTERN = "^[+-]?[0-9]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str) -> Column:
    """Array of the words of ``text``: maximal runs of non-delimiter characters.

    Case, punctuation and Unicode form are kept; no word is empty.
    """
    return F.array_remove(F.split(_col(text), WORD_DELIMITERS), "")


def fields(line: Column | str) -> Column:
    """Array of the space-separated fields of ``line``.

    Trailing U+0020 are removed first, then the line is split at runs of
    U+0020.  A line that is empty after trimming has no fields.
    """
    trimmed = F.rtrim(_col(line))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " +")
    )


def strict_int(token: Column | str) -> Column:
    """``token`` as a 32-bit integer, or null unless it is a sign and ASCII digits.

    Leading zeros and a leading ``+`` are allowed; anything with whitespace, a
    decimal point, non-ASCII digits or a value outside the 32-bit range is null.
    """
    t = _col(token)
    return F.when(t.rlike(STRICT_INT_PATTERN), t.try_cast("int"))


def is_visible_file(path: Column | str) -> Column:
    """True when the file name (after the last '/') starts with neither '.' nor '_'.

    Folder readers skip such editor and temporary files.
    """
    name = F.substring_index(_col(path), "/", -1)
    return ~(name.startswith(".") | name.startswith("_"))
