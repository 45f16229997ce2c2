"""Strict parsers for the text fields of a price file. Malformed values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padding, type suffixes and partial dates, so validate the format first.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
NUMBER_PATTERN = r"^(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent, or NaN."""
    return F.when(is_number(text), text.try_cast("double"))


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def is_integer(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)
