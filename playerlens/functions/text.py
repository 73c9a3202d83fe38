"""Text clean-up for captured attributes.

Captured text varies in case, surrounding white space and Unicode composition
("de ", "Mx", " organic", a decomposed "España"). These helpers fold such
variants into one canonical value with JVM-side expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of captured text: space, tab, line feed,
# carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def clean_text(col: Column | str) -> Column:
    """Trim surrounding white space; blank text becomes null."""
    trimmed = F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))
    return F.when(trimmed != "", trimmed)


def lower_text(col: Column | str) -> Column:
    """Cleaned and lower-cased text (sources, devices, games, event types)."""
    return F.lower(clean_text(col))


def upper_text(col: Column | str) -> Column:
    """Cleaned and upper-cased text (experiment groups)."""
    return F.upper(clean_text(col))


def upper_nfc_text(col: Column | str) -> Column:
    """Cleaned, upper-cased text in Unicode NFC form (countries).

    Spark SQL has no normalisation function, so the composition runs through
    the ICU library that ships with Spark, called by ``reflect`` inside the
    JVM; no Python worker is involved.
    """
    upper = F.upper(clean_text(col))
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                               F.lit("compose"), upper, F.lit(False))
    return F.when(upper.isNotNull(), composed)
