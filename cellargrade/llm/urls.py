"""Column expressions for parsing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    )


def path(url: Column) -> Column:
    """Extract the path, up to any ``?`` or ``#``, or an empty string if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)
