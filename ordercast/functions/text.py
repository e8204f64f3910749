"""Column expressions for scrubbing and typing spreadsheet text cells.

All of these compile to JVM expressions (regular expressions, casts and
``try_*`` parsers), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a cell: ASCII white space, vertical tab,
# next line (U+0085) and every space separator (no-break, ideographic, ...).
EDGE_WHITESPACE = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b)))
                   + "\u2028\u2029\u202f\u205f\u3000")

# Whole-cell, case-sensitive tokens that spreadsheet exports use for "no value".
NULL_TOKENS = ("", "N/A", "n/a", "-", "null", "NULL")

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"

# A spreadsheet serial day: unsigned digits with an optional fraction.
SERIAL_DAY = r"^[0-9]+(\.[0-9]+)?$"

# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = _dt.date(1899, 12, 30)

# The last serial day a spreadsheet can show, 9999-12-31.
LAST_SERIAL_DAY = 2_958_465

# An ISO date, with or without a time.
ISO_MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Characters kept in a file-safe stem: Unicode letters, digits, underscore, hyphen.
STEM_UNSAFE = r"[^\p{L}\p{Nd}_\-]"


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    Most cells start and end with a visible ASCII character, which is cheaper to see than to trim.
    """
    def visible(text: Column) -> Column:
        return (text >= "!") & (text < "\x7f")

    return F.when(visible(c) & visible(F.substring(c, -1, 1)), c).otherwise(F.btrim(c, F.lit(EDGE_WHITESPACE)))


def nullify_tokens(c: Column, tokens=NULL_TOKENS) -> Column:
    """A cell equal to one of ``tokens`` becomes null; others pass unchanged."""
    return F.when(~c.isin(list(tokens)), c)


def parse_quantity(c: Column) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_order_timestamp(c: Column) -> Column:
    """Order-date text to a zone-less timestamp.

    A plain unsigned number is a spreadsheet serial day (midnight of
    1899-12-30 plus its whole days; the fraction is dropped).  Text
    ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` naming a real moment parses to
    that moment, whatever the session's time zone.  Anything else, impossible
    dates and serial days beyond the year 9999 included, is null.
    """
    serial_days = F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("int")
    serial_days = F.when(serial_days <= LAST_SERIAL_DAY, serial_days)
    serial = F.date_add(F.lit(SERIAL_EPOCH), serial_days).cast("timestamp_ntz")
    return (F.when(c.rlike(SERIAL_DAY), serial)
            .when(c.rlike(ISO_MOMENT), c.try_cast("timestamp_ntz")))


def file_stem(c: Column) -> Column:
    """File-safe stem of a name: trimmed, each unsafe character -> ``_``.

    Every character outside Unicode letters, digits, ``_`` and ``-`` is
    replaced one for one, so the stem keeps the trimmed name's length.
    """
    return F.regexp_replace(strip_edges(c), STEM_UNSAFE, "_")
