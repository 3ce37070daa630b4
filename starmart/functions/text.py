"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
_CASED_RUN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"
# Sentinel delimiter: a Unicode noncharacter (reserved for internal use) followed by a space.
_WORD_BREAK = chr(0xFFFF) + " "


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` leaves tabs and no-break spaces."""
    return F.regexp_replace(text, rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", "")


def title_case(text: Column | str) -> Column:
    """Capitalise each run of cased letters, so that ``o'neil-ROY`` becomes ``O'Neil-Roy``.

    ``initcap`` only splits words on spaces, so a temporary delimiter is inserted before each run.
    """
    delimited = F.regexp_replace(text, _CASED_RUN, f"{_WORD_BREAK}$0")
    return F.replace(F.initcap(delimited), F.lit(_WORD_BREAK))


def is_missing(text: Column | str) -> Column:
    """Return true for null or empty strings, which CSV sources don't distinguish."""
    return F.coalesce(F.octet_length(text), F.lit(0)) == 0


def fill_missing(column: str, default: str) -> Column:
    """Replace null or empty strings in the column with ``default``."""
    return F.when(is_missing(column), default).otherwise(F.col(column))


def letters_only(text: Column | str) -> Column:
    """Normalise text for comparison: lowercase it and remove non-letters, keeping accents."""
    return F.regexp_replace(F.lower(text), r"\P{L}+", "")
