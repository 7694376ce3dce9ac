"""Numeric readers for prices, mileages and integer specifications.

Every reader guards its cast with a regular expression, because Spark's casts
accept forms Python rejects (``1d``, ``NaN``) and reject forms Python accepts
(digits of other scripts, ``_`` between digits).  All are JVM expressions.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from autolot.functions.text import WS_CLASS, clean_text_no_nfc, strip_ws


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII, and its ASCII value.

    Built from the Unicode database by rule (category Nd), so digits of any
    script read by their value, as Python's ``int`` and ``float`` read them.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()

_DIGIT_PART = r"[0-9](?:_?[0-9])*"
# A Python float literal without inf/nan: sign, digits, point, exponent.
DECIMAL_RE = (r"^[+-]?(?:" + _DIGIT_PART + r"(?:\." + r"(?:" + _DIGIT_PART + r")?)?|\." + _DIGIT_PART
              + r")(?:[eE][+-]?" + _DIGIT_PART + r")?$")
# A Python int literal: optional sign, then digits with single '_' between.
INTEGER_RE = r"^[+-]?" + _DIGIT_PART + r"$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(c) -> Column:
    """Map decimal digits of every script to ASCII digits."""
    return F.translate(_col(c), _DIGITS_FROM, _DIGITS_TO)


def read_decimal(text: Column) -> Column:
    """Read ``text`` whole as a Python float literal (no inf or nan), else null.

    Surrounding Unicode whitespace is allowed, as Python's ``float`` allows it.
    """
    t = strip_ws(ascii_digits(text))
    return F.when(t.rlike(DECIMAL_RE), F.regexp_replace(t, "_", "").try_cast("double"))


def read_integer(text: Column) -> Column:
    """Read ``text`` whole as a Python int literal into BIGINT, else null."""
    t = strip_ws(ascii_digits(text))
    return F.when(t.rlike(INTEGER_RE), F.regexp_replace(t, "_", "").try_cast("bigint"))


def truncate_to_long(d: Column) -> Column:
    """Truncate a double toward zero into BIGINT; null if it does not fit."""
    return F.when(~F.isnan(d), d.try_cast("bigint"))


def free_form_price(c) -> Column:
    """Number out of free-form price text.

    NFC and whitespace cleanup cannot change which digits and separators
    remain, so they are skipped.  Keep digits (any script), '.' and ','; with
    both separators drop the
    commas, with commas only they become decimal points.  A minus sign is lost.
    """
    kept = F.regexp_replace(ascii_digits(_col(c)), r"[^0-9.,]", "")
    has_comma, has_point = kept.contains(","), kept.contains(".")
    unified = (F.when(has_comma & has_point, F.regexp_replace(kept, ",", ""))
               .when(has_comma, F.regexp_replace(kept, ",", "."))
               .otherwise(kept))
    return F.when(unified.rlike(r"^(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"), unified.try_cast("double"))


def free_form_mileage(c) -> Column:
    """Whole kilometres out of free-form mileage text.

    As ``free_form_price``, except that with commas only they are thousands
    separators when more than two characters follow the last one.  The number
    is truncated toward zero.
    """
    kept = F.regexp_replace(ascii_digits(_col(c)), r"[^0-9.,]", "")
    has_comma, has_point = kept.contains(","), kept.contains(".")
    tail_len = F.length(F.substring_index(kept, ",", -1))
    unified = (F.when(has_comma & has_point, F.regexp_replace(kept, ",", ""))
               .when(has_comma & (tail_len > 2), F.regexp_replace(kept, ",", ""))
               .when(has_comma, F.regexp_replace(F.regexp_replace(kept, r"\.", ""), ",", "."))
               .otherwise(kept))
    number = F.when(unified.rlike(r"^(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"), unified.try_cast("double"))
    return truncate_to_long(number)


def coerce_mileage(c) -> Column:
    """Mileage as the listing record's validator coerces text.

    Remove ASCII spaces, then ``KM`` and ``km``; every ',' is a decimal point;
    read the rest as a number, keeping its sign, and truncate toward zero.
    """
    t = F.replace(F.replace(F.replace(F.replace(_col(c), F.lit(" "), F.lit("")), F.lit(","), F.lit(".")),
                            F.lit("KM"), F.lit("")), F.lit("km"), F.lit(""))
    return truncate_to_long(read_decimal(t))


def clean_price_raw(c) -> Column:
    """Raw price text as the listing record stores it.

    Remove ASCII spaces, ',' becomes '.', delete upper-case ``DT`` and ``TND``,
    strip; empty text is null.
    """
    t = F.replace(F.replace(F.replace(F.replace(_col(c), F.lit(" "), F.lit("")), F.lit(","), F.lit(".")),
                            F.lit("DT"), F.lit("")), F.lit("TND"), F.lit(""))
    return F.nullif(strip_ws(t), F.lit(""))


def spec_integer(c, clean: bool = False) -> Column:
    """Integer specification (cylinder capacity, fiscal power, doors, seats):
    the whole stripped text must be an integer, so ``5 CV`` and ``1 600`` are null."""
    # NFC never turns a non-integer into an integer, so the JVM-side part of
    # the cleanup (zero-width removal, whitespace collapse) is enough here.
    text = clean_text_no_nfc(c) if clean else _col(c)
    return read_integer(text)


def registration_year(c) -> Column:
    """Registration year: the integer after the last '.' (``03.2019`` gives 2019)."""
    return read_integer(F.substring_index(_col(c), ".", -1))


__all__ = [
    "WS_CLASS", "ascii_digits", "read_decimal", "read_integer", "free_form_price",
    "free_form_mileage", "coerce_mileage", "clean_price_raw", "spec_integer",
    "registration_year", "truncate_to_long",
]
