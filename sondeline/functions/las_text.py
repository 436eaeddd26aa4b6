"""Column expressions for tokenizing LAS (Log ASCII Standard) text.

Lines end with LF, CRLF or CR, and any Unicode whitespace separates tokens. A content line is one
that, once stripped, is neither empty nor a ``#`` comment. The first line that starts with ``~A``
separates the header from the data.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

WHITESPACE = r"(?U:\s++)"
TOKEN = r"(?U:\S++)"
INDENT = r"(?U:[^\S\r\n]*+)"
LINE_START = rf"(?<![^\r\n]){INDENT}"
DATA_MARKER = "~A"

_CONTENT_LINE = LINE_START + r"(?U:([^\s#](?:[^\r\n]*\S)?))"

# Stricter than Spark's cast, which also accepts '1d', '1f' and '0x1p3'.
_NUMBER = r"[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:nan|infinity|inf))"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def all_lines(text: Column) -> Column:
    """Split ``text`` into an array of stripped lines."""
    return transform(split(text, r"\r\n|\r|\n"), strip)


def content_lines(text: Column) -> Column:
    """Extract the stripped content lines from ``text`` in a single pass."""
    return regexp_extract_all(text, lit(_CONTENT_LINE), 1)


def _lines_before_pattern(prefix: str) -> str:
    """Build a regex that matches up to the first line starting with ``prefix``, or to the end."""
    return rf"\A(?:(?!{INDENT}{prefix})[^\r\n]*+(?:[\r\n]|\z))*+"


def text_before(text: Column, prefix: str) -> Column:
    """Return the text before the first line starting with ``prefix``, or all text if none does."""
    return regexp_extract(text, _lines_before_pattern(prefix), 0)


def text_after(text: Column, prefix: str) -> Column:
    """Return the text after the first line starting with ``prefix``, or ``''`` if none does."""
    return regexp_replace(text, rf"{_lines_before_pattern(prefix)}[^\r\n]*+", "")


def has_data_marker(text: Column) -> Column:
    """Check whether the text has a ``~A`` line."""
    return text.rlike(_lines_before_pattern(DATA_MARKER) + INDENT + DATA_MARKER)


def header_text(text: Column) -> Column:
    """Return the text before the ``~A`` line, or an empty string if the marker is missing."""
    return regexp_extract(text, rf"{_lines_before_pattern(DATA_MARKER)}(?!\z)", 0)


def data_lines(text: Column) -> Column:
    """Return the content lines after the ``~A`` line, or all of them if the marker is missing."""
    return content_lines(
        regexp_replace(text, rf"{_lines_before_pattern(DATA_MARKER)}[^\r\n]++", "")
    )


def tokens(line: Column) -> Column:
    """Split a stripped line into whitespace-separated tokens."""
    return split(line, WHITESPACE)


def is_number(token: Column) -> Column:
    """Check whether a token is a decimal (exponent optional), ``nan``, ``inf`` or ``infinity``."""
    return token.rlike(rf"\A{_NUMBER}\z")


def is_numeric_line(line: Column, at_least: int = 1) -> Column:
    """Check whether a stripped line has ``at_least`` or more tokens, all of them numeric."""
    return line.rlike(rf"\A{_NUMBER}(?:{WHITESPACE}{_NUMBER}){{{at_least - 1},}}+\z")


def to_number(token: Column) -> Column:
    """Cast an already validated numeric token to double."""
    # A signed 'nan' is the only valid numeric token that the cast cannot parse.
    return coalesce(token.try_cast("double"), lit(float("nan")))


def number_or_null(text: Column) -> Column:
    """Parse stripped text as a double, returning null if it is not numeric."""
    return when(is_number(text), to_number(text))
