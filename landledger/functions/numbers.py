"""Column expressions for numeric parsing and exact percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landledger.schemas import AREA_TYPE, PERCENT_TYPE

_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_COUNT_PATTERN = r"\A *([0-9]{1,9})(\.[0-9]*)? *\z"


def parse_number(text: Column, decimal_type: str = AREA_TYPE) -> Column:
    """Parse a number with an optional sign, decimal point, exponent and surrounding spaces.

    Returns null for anything else: words, decimal commas and values that overflow ``decimal_type``.
    """
    # A decimal cast would expand an exponent like 1e-999999999 digit by digit.
    normalized = F.when(text.try_cast("double") == 0, "0").otherwise(text)
    return F.when(text.rlike(_NUMBER_PATTERN), normalized.try_cast(decimal_type))


def is_finite_number(text: Column) -> Column:
    """Return whether ``text`` matches the `parse_number` format and is finite as a double."""
    return text.rlike(_NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < float("inf"))


def parse_whole_number(text: Column) -> Column:
    """Parse a number with `parse_number` and truncate it to an integer."""
    return parse_number(text, "decimal(38,19)").try_cast("bigint")


def parse_count(text: Column) -> Column:
    """Parse an unsigned code or count of up to nine digits, truncating any fractional part."""
    return F.regexp_extract(text, _COUNT_PATTERN, 1).try_cast("bigint")


def zero_if_null(column: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(column, F.lit(0))


def sum_if(condition: Column, column: str = "area_ha") -> Column:
    """Sum ``column`` over rows matching ``condition``. Returns null, not zero, if none match."""
    return F.sum(F.when(condition, F.col(column)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, without decimal rounding. Returns null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` to one decimal, rounding half away from zero; null if ``total`` is 0.

    Division of wide decimals already rounds to six places, so double rounding would turn 12.2499999
    into 12.3. Adding half a rounding step and dropping the remainder keeps the result exact.
    """
    offset_numerator = 2000 * part + F.when(part < 0, -F.abs(total)).otherwise(
        F.abs(total)
    )
    truncated_numerator = offset_numerator - F.try_mod(offset_numerator, 2 * total)
    return F.try_divide(truncated_numerator, 20 * total).cast(PERCENT_TYPE)


def percent_growth(first: Column, last: Column) -> Column:
    """Return the change from ``first`` to ``last`` as a `percent` of ``first``."""
    return percent(last - first, first)
