"""Normalization and validation of International Standard Recording Codes (ISRCs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, rlike, translate, upper

# Country, registrant, then year and serial number.
_ISRC_FORMAT = r"\A[A-Z]{2}[A-Z0-9]{3}[0-9]{7}\z"


def normalize_isrc(raw_isrc: Column | str) -> Column:
    """Uppercase an ISRC and remove hyphens and spaces."""
    return translate(upper(raw_isrc), "- ", "")


def is_valid_isrc(isrc: Column | str) -> Column:
    return rlike(isrc, lit(_ISRC_FORMAT))
