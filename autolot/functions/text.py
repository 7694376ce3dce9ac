"""Text column functions: Unicode-aware strip, title case and cleanup.

All are Spark SQL expressions (JVM side) except NFC composition, which Spark
lacks; that runs as an Arrow-batched pandas UDF over only the values that can
change under NFC.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Unicode whitespace as Python's str.isspace sees it: Java's White_Space
# property plus the four information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"
_WS_RUN_RE = r"(?U)" + WS_CLASS + r"+"
# Zero-width space, non-joiner, joiner and byte-order mark.
_ZERO_WIDTH_RE = r"[\x{200B}\x{200C}\x{200D}\x{FEFF}]"
# A piece boundary for title case: right after a character that has no case.
_UNCASED_BOUNDARY = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{Lt}])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode whitespace at both ends (Python ``str.strip()``)."""
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def title_case(c) -> Column:
    """Python ``str.title()``: a cased letter at the start or after an uncased
    character is upper-cased, every other cased letter lower-cased.

    Splitting after each uncased character gives pieces that each start a word;
    the first character of a piece is upper-cased and the rest lower-cased.
    """
    pieces = F.split(_col(c), _UNCASED_BOUNDARY, -1)
    def piece(p):
        head = F.substring(p, 1, 1)
        # Title case differs from upper case for the sharp s ("Ss", not "SS")
        # and for the four Latin digraphs (title forms U+01C5, U+01C8, U+01CB, U+01F2).
        head = F.when(head == "ß", F.lit("Ss")).otherwise(
            F.translate(F.upper(head), "\u01c4\u01c7\u01ca\u01f1", "\u01c5\u01c8\u01cb\u01f2"))
        return F.concat(head, F.lower(F.substring(p, 2, 1 << 30)))

    titled = F.transform(pieces, piece)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(titled, ""))


def strip_title(c) -> Column:
    """Strip, then title-case: the stored form of make, model and region."""
    return title_case(strip_ws(c))


def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


nfc_udf = pandas_udf(_nfc, StringType())


def nfc(c) -> Column:
    """Unicode NFC composition.

    Text made only of Latin-1 characters is already in NFC, so only values with
    a character above U+00FF travel to Python; the rest stay on the JVM.
    """
    from pyspark.sql import SparkSession

    from autolot.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    c = _col(c)
    needs = c.rlike("[^\\x{00}-\\x{ff}]")
    return F.coalesce(nfc_udf(F.when(needs, c)), c)


def clean_text(c) -> Column:
    """Free-text cleanup: NFC, delete zero-width characters, collapse Unicode
    whitespace runs to one space, trim, and turn empty text into null."""
    composed = nfc(c)
    no_zw = F.regexp_replace(composed, _ZERO_WIDTH_RE, "")
    collapsed = F.regexp_replace(no_zw, _WS_RUN_RE, " ")
    trimmed = F.trim(collapsed)
    return F.nullif(trimmed, F.lit(""))


def clean_text_no_nfc(c) -> Column:
    """``clean_text`` for values already composed (skips the Python step)."""
    no_zw = F.regexp_replace(_col(c), _ZERO_WIDTH_RE, "")
    collapsed = F.regexp_replace(no_zw, _WS_RUN_RE, " ")
    return F.nullif(F.trim(collapsed), F.lit(""))
