"""Column expressions for labels, place names and export paths."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def clean_label(text: Column) -> Column:
    """Strip the double quotes left around a label that was quoted twice. Empty labels become null."""
    return _null_if_empty(F.btrim(text, F.lit('"')))


def top_folder(path: Column) -> Column:
    """Extract the top-level directory of a relative path, or null for a file at the root."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def export_period(path: Column) -> Column:
    """Extract the stem of a ``<folder>/<stem>.csv`` path, or null for any other path."""
    return _null_if_empty(F.regexp_extract(path, r"\A[^/]+/([^/]+)\.csv\z", 1))


def has_non_ascii(text: Column) -> Column:
    """Return whether ``text`` contains non-ASCII characters, which a wrong encoding can corrupt."""
    return F.octet_length(text) > F.char_length(text)


def misread_as_latin1(text: Column) -> Column:
    """Return the mojibake produced by decoding the UTF-8 bytes of ``text`` as ISO-8859-1."""
    return F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")


def composed(text: Column) -> Column:
    """Normalize ``text`` to Unicode NFC with a pandas UDF, as Spark has no built-in equivalent."""

    @F.pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFC")

    return normalize(text)
