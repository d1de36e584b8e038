"""Text labels used in reports and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hours_text(seconds: Column) -> Column:
    """Seconds as hours with two decimals, e.g. 5400 -> '1.50'.

    The hours are ``seconds / 3600`` as a double and are rounded from that
    double's exact binary value with halves to even (450 s -> '0.12'), with
    no thousands separator.
    """
    return F.call_function("format_number", seconds.cast("double") / F.lit(3600.0), F.lit("0.00"))


def hours_label(seconds: Column) -> Column:
    """Hours text with the ``h`` suffix shown in reports, e.g. '1.50h'."""
    return F.concat(hours_text(seconds), F.lit("h"))


def day_label(ts: Column) -> Column:
    """A wall-clock time written as its date, e.g. 'Thu Feb 01 2024'."""
    return F.date_format(ts, "EEE MMM dd yyyy")


def csv_field(text: Column) -> Column:
    """One CSV field: quoted, with quotes doubled, when it holds , " CR or LF."""
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)
