"""Text clean-up for category fields.

Producers pad type, location and severity with spaces, tabs, carriage
returns or line feeds and vary their case. A canonical value strips those
four characters at both ends and lower-cases the rest. Null stays null and
an empty result stays ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The padding characters removed at both ends: space, tab, CR, LF.
WHITESPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove spaces, tabs, CR and LF at both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def canonical(c) -> Column:
    """Stripped and lower-cased category value."""
    return F.lower(strip_ws(c))
