"""Normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark."""
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(text.isNotNull(), normalized)


def clean_title(title: Column) -> Column:
    """Normalize a title for matching: apply NFC, lowercase, then collapse and trim whitespace."""
    return F.trim(
        F.regexp_replace(F.lower(normalize_nfc(title)), r"\p{IsWhite_Space}+", " ")
    )
