"""Order field rules: creation time shape, plain decimal amounts, phone masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# create_time must start with a date, one space, two hour digits and a colon.
CREATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:"
# A plain decimal: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

AMOUNT_TYPE = "decimal(18,2)"


def valid_create_time(create_time: Column) -> Column:
    return F.coalesce(create_time.rlike(CREATE_TIME_PATTERN), F.lit(False))


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def amount_cents(text: Column) -> Column:
    """A plain decimal text rounded half up to cents, as ``decimal(18,2)``."""
    exact = F.trim(text).try_cast("decimal(38,18)")
    return F.round(exact, 2).try_cast(AMOUNT_TYPE)


def create_date(create_time: Column) -> Column:
    """Text before the first space, no zone conversion."""
    return F.substring_index(create_time, " ", 1)


def create_hour(create_time: Column) -> Column:
    """The two digits after the space of a validated ``create_time``."""
    return F.substring(create_time, 12, 2)


def mask_phone(tel: Column) -> Column:
    """First 3 characters, ``****``, then characters from the 8th on; null stays null."""
    return F.concat(F.substring(tel, 1, 3), F.lit("****"), F.substring(tel, 8, 1 << 30))


def price_double(text: Column) -> Column:
    """A trimmed plain decimal as a double, else null."""
    return F.when(is_plain_decimal(text), F.trim(text).try_cast("double"))
