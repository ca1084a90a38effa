"""Column expressions for parsing period labels such as ``1985-1995``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landledger.study import Study

_PERIOD_PATTERN = r"\A([0-9]{4})-([0-9]{4})\z"


def start_year(period: Column | str = "period") -> Column:
    """Extract a period's start year, or null if the label is not ``YYYY-YYYY``."""
    return F.regexp_extract(period, _PERIOD_PATTERN, 1).try_cast("int")


def end_year(period: Column | str = "period") -> Column:
    """Extract a period's end year, or null if the label is not ``YYYY-YYYY``."""
    return F.regexp_extract(period, _PERIOD_PATTERN, 2).try_cast("int")


def is_decade(study: Study) -> Column:
    """Return whether a row's period is one of the study's non-overlapping decades."""
    return F.col("period").isin(study.decades)
