"""Column expressions for cleaning names and parsing manually entered numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def full_name() -> Column:
    """Concatenate a driver's first and last name with a space, without normalizing either."""
    return F.expr("concat(first_name, ' ', last_name) AS full_name")


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a plain decimal string, rounding half away from zero. Return null on invalid input or overflow."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp. Return null for other formats or invalid values."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFC, trimming it and collapsing repeated spaces."""
    # Spark has no built-in Unicode normalization, so call the ICU library bundled with it.
    nfc_name = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    return F.when(
        F.isnotnull(name), F.trim(F.regexp_replace(F.lower(nfc_name), " {2,}", " "))
    )
