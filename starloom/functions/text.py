"""Text normalisation as native Column expressions.

Both functions stay inside the JVM (regular expressions and higher-order array functions),
so they run in whole-stage code generation or interpreted projections without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One character of white space: ASCII blanks, the other separators Python's str.strip()
#: removes (U+000B, U+001C-U+001F, U+0085) and every Unicode space separator (\p{Z}).
#: The class reads the same in Java and RE2 regular expressions.
WHITE_SPACE_CHAR = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"

#: A maximal run of letters, or a maximal run of anything else.
LETTER_RUN_OR_OTHER = r"(\p{L}+|\P{L}+)"


def strip_outer(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(
        F.col(col) if isinstance(col, str) else col,
        rf"^{WHITE_SPACE_CHAR}+|{WHITE_SPACE_CHAR}+$",
        "",
    )


def title_letter_runs(col: Column | str) -> Column:
    """Upper-case the first character of each run of letters and lower-case the rest.

    Unlike ``initcap``, a new word starts after any non-letter, so ``o'neil`` becomes
    ``O'Neil`` and ``3er`` becomes ``3Er``.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.regexp_extract_all(c, F.lit(LETTER_RUN_OR_OTHER), 1)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(cased, "")


def normalize_text(col: Column | str, missing: str | None = "Nan") -> Column:
    """Strip outer white space and title-case each run of letters.

    ``missing`` replaces a NULL input; pass ``None`` to keep NULL.
    """
    out = title_letter_runs(strip_outer(col))
    return out if missing is None else F.coalesce(out, F.lit(missing))


def standardize_code(col: Column | str) -> Column:
    """Strip outer white space and upper-case, as for age ratings."""
    return F.upper(strip_outer(col))
