"""Checks that text fits a warehouse column: length in characters and the Windows-1252 code page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The 27 characters Windows-1252 places at bytes 0x80-0x9F (0x81, 0x8D, 0x8F, 0x90 and 0x9D
#: are unassigned), in byte order. With U+0000-U+007F and U+00A0-U+00FF they make up the
#: whole code page.
WINDOWS_1252_EXTRA = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"

#: Matches any character the code page cannot hold. Valid in Java and RE2 syntax.
OUTSIDE_WINDOWS_1252 = r"[^\x{00}-\x{7F}\x{A0}-\x{FF}" + WINDOWS_1252_EXTRA + "]"


def outside_code_page(col: Column | str) -> Column:
    """True when the text holds a character Windows-1252 cannot encode; NULL for NULL.

    Pure ASCII text (as many bytes as characters, both known without scanning) is settled
    without the regular expression, which is several times slower per value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(c) > F.char_length(c)) & c.rlike(OUTSIDE_WINDOWS_1252)


def longer_than(col: Column | str, limit: int) -> Column:
    """True when the text has more than ``limit`` characters (not bytes)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c) > F.lit(limit)
