"""Strict parsing and validation of individual CSV lines.

``from_csv`` silently accepts lines with stray or unclosed quotes, which need to be quarantined.
All regex quantifiers are possessive, so matching takes linear time on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern; null input returns null."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_unbalanced_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, meaning the line opens or closes a multiline value."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null for a stray or unclosed quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), raw_fields
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; return null for a stray or unclosed quote."""
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.otherwise(F.transform(split_raw_fields(line), unquote))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_raw_fields``."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring quoted commas; return null for unbalanced quotes."""
    unquoted_text = F.regexp_replace(line, r'"[^"]*+"', "")
    comma_count = F.octet_length(unquoted_text) - F.octet_length(
        F.replace(unquoted_text, F.lit(","))
    )
    return F.when(~unquoted_text.contains('"'), comma_count + 1)
