"""Column expressions for tokens and words.

A token is a maximal run of characters other than the five separators
below; vertical tab and no-break space stay inside tokens.  A word is a
token with the punctuation characters deleted.  All of it is evaluated in
the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"

# The 11 characters deleted anywhere in a token to form a word.
PUNCTUATION = "?*[],.!:-';"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text: Column | str) -> Column:
    """Tokens of a text in order; NULL text gives NULL, blank text an empty array."""
    return F.array_remove(F.split(_col(text), TOKEN_SEPARATORS, -1), F.lit(""))


def strip_punctuation(token: Column | str) -> Column:
    """Delete every punctuation character; an all-punctuation token becomes ''."""
    return F.translate(_col(token), PUNCTUATION, "")


def initial(token: Column | str) -> Column:
    """First Unicode code point of a token, as a string."""
    return F.substring(_col(token), 1, 1)


def code_point_length(token: Column | str) -> Column:
    """Number of Unicode code points, as BIGINT (an emoji counts 1)."""
    return F.length(_col(token)).cast("bigint")
