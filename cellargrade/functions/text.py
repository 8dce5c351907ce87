"""Column expressions for parsing lines of a delimited file.

A trailing carriage return and double quotes enclosing a field are stripped. Delimiters inside a
quoted field are treated literally. A field is numeric if, after trimming spaces and tabs, it is
an ASCII decimal or exactly ``NaN``, ``Inf`` or ``-Inf``.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate delimiters to detect in a header, most likely first.
KNOWN_DELIMITERS = (";", ",", "\t")

# Possessive quantifiers prevent backtracking, so matching stays linear on very long lines.
_NUMBER_PATTERN = (
    r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN|-?Inf"
)
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter in '".+-\r\n':
        raise ValueError(f"{delimiter!r} cannot separate numeric fields")
    return "\\" + delimiter


def is_blank(line: Column) -> Column:
    """Return true where the line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")).isin("", "\r")


def number_of(field: Column) -> Column:
    """Parse an unquoted field as a double, returning null if it is not numeric."""
    return F.when(field.rlike(rf"\A[ \t]*+(?:{_NUMBER_PATTERN})[ \t]*+\z"), field).cast(
        "double"
    )


def split_numeric_fields(line: Column, delimiter: str, limit: int = -1) -> Column:
    """Split a line into strings that cast to a number if and only if the field is numeric.

    Most lines contain only characters for which Spark's cast matches this module's rules, and are
    split directly. The rest are normalized first. Use ``limit`` to avoid splitting unused fields.
    """
    sep = _escape_delimiter(delimiter)
    pad = "[" + " \t".replace(delimiter, "") + "]*+"
    field = rf'{pad}({_NUMBER_PATTERN}){pad}|"[ \t]*+({_NUMBER_PATTERN})[ \t]*+"|{_QUOTED_FIELD_PATTERN}|[^{sep}]*+'
    normalized = F.regexp_replace(line, rf"\G(?:{field})(?:{sep}|\r?\z)", f"$1$2{sep}")
    is_plain = line.rlike(rf"\A[0-9.{sep}eE+ -]*+\r?\z")
    return F.split(F.when(is_plain, line).otherwise(normalized), sep, limit)


def split_text_fields(line: Column, delimiter: str) -> Column:
    """Split a line into string fields and strip their enclosing quotes."""
    sep = _escape_delimiter(delimiter)
    terminated = F.concat(F.regexp_replace(line, r"\r\z", ""), F.lit(delimiter))
    fields = F.regexp_extract_all(
        terminated, F.lit(rf"\G({_QUOTED_FIELD_PATTERN}|[^{sep}]*+){sep}"), 1
    )
    return F.transform(
        fields, lambda field: F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )


def detect_delimiter(header: Column) -> Column:
    """Return the first of ``KNOWN_DELIMITERS`` in the header, defaulting to the most likely one."""
    matches = [
        F.when(header.contains(candidate), candidate) for candidate in KNOWN_DELIMITERS
    ]
    return F.coalesce(*matches, F.when(header.isNotNull(), KNOWN_DELIMITERS[0]))


def dispatch_by_delimiter(delimiter: Column, build_expr) -> Column:
    """Apply ``build_expr(d)`` for each row's known delimiter ``d``, keeping regexes constant."""
    return F.coalesce(
        *[F.when(delimiter == d, build_expr(d)) for d in KNOWN_DELIMITERS]
    )


def parse_header_names(header: Column, delimiter: Column) -> Column:
    """Parse a header into ASCII-lowercased names without BOM, quotes or surrounding spaces."""
    without_bom = F.regexp_replace(header, r"\A\x{FEFF}", "")
    lowercased = F.translate(
        without_bom, string.ascii_uppercase, string.ascii_lowercase
    )
    fields = dispatch_by_delimiter(
        delimiter, lambda candidate: split_text_fields(lowercased, candidate)
    )
    return F.transform(fields, lambda field: F.trim(field))


def normalize_header_name(header: str) -> str:
    """ASCII-lowercase a declared header name to match the output of ``parse_header_names``."""
    return header.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
