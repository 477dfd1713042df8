"""Casts from text that return NULL for junk instead of failing the job.

Spark 4 casts in ANSI mode and throws on bad input; the exports hold impossible dates, ``""``,
``junk`` and ``2015.0``. These expressions accept only the documented shapes and use
``try_cast`` for the rest, so one bad row never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuemart.functions.text import ColumnOrName, _col

# A calendar date yyyy-MM-dd, alone or followed by a space and a time.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"
# An integer: optional sign and decimal digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def to_date_lenient(c: ColumnOrName) -> Column:
    """The date of ``yyyy-MM-dd`` or ``yyyy-MM-dd <time>``; the time is dropped, no zone shift.

    Impossible dates such as ``2016-02-30`` and any other text give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.substring(c, 1, 10).try_cast("date"))


def to_int_lenient(c: ColumnOrName) -> Column:
    """The int written by the text after trimming spaces; junk, decimals and overflow give NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))
