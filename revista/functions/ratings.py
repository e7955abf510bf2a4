"""Parsing of the text star rating.

The source stores ratings as text, and junk occurs (``n/a``, ``4.5``, `` 5``,
``05``, full-width digits, overflowing numbers). Two readings are used:

* the integer rating of the loader: ASCII digits that fit an INT give their
  value, any other text gives -1, null stays null;
* the decimal reading used by control totals and averages: an ASCII decimal
  number with optional surrounding spaces and sign, anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns (Java regex; \A and \z do not stop at a line break).
ASCII_DIGITS = r"\A[0-9]+\z"
ASCII_DECIMAL = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+) *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_star_rating(rating="star_rating") -> Column:
    """Integer rating: null for null, the value of ASCII digits fitting INT, else -1."""
    r = _col(rating)
    return (
        F.when(r.isNull(), F.lit(None).cast("int"))
        .when(r.rlike(ASCII_DIGITS), F.coalesce(r.try_cast("int"), F.lit(-1)))
        .otherwise(F.lit(-1))
    )


def rating_value(rating="star_rating") -> Column:
    """Decimal reading of the rating; text that is no plain decimal number is null."""
    r = _col(rating)
    return F.when(r.rlike(ASCII_DECIMAL), F.trim(r).try_cast("double"))


def valid_star(int_rating="int_star_rating") -> Column:
    """True when the integer rating is one of 1 to 5."""
    return _col(int_rating).between(1, 5)


def sentiment_label(rating="star_rating") -> Column:
    """0 negative for ``1``/``2``, 1 neutral for ``3``, 2 positive for ``4``/``5``; other text null."""
    r = _col(rating)
    return (
        F.when(r.isin("1", "2"), F.lit(0))
        .when(r == "3", F.lit(1))
        .when(r.isin("4", "5"), F.lit(2))
    )
