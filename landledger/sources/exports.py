"""The CSV format of transition exports: a header with two years, then origin, destination, area.

Lines are read as text and parsed here, because a CSV scan would neither show the header nor
report a line of blanks, and one bad line must refuse its whole file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.numbers import is_finite_number, parse_number
from landledger.functions.text import clean_label, export_period, top_folder

# The columns that tell one download from another among the gathered transition rows.
EXPORT_KEY = ("export_id", "geocode", "period")

LINE_SCHEMA = "origin string, destination string, area string, malformed string"
# The parser fails the job on a line of more fields. Any line of more than three is bad anyway.
_MAX_FIELDS = 1_000
_QUOTED_FIELD = r'(?<![^,])(?:"[^"]*+")++'
_CSV_OPTIONS = {
    "escape": '"',
    "columnNameOfCorruptRecord": "malformed",
    "maxColumns": _MAX_FIELDS,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split and type each ``line``, keeping its ``path`` and ``position``.

    Adds ``class_from``, ``class_to``, ``area_ha`` and ``is_sound``: whether the line is exactly
    two labels and a finite number. The area is null if that number is too large to be stored.
    ``names_period`` tells whether the line would do as the file's header. Empty lines lose their
    position, so they take no part in anything but keep their file in sight.
    """
    text = F.col("text")
    separators = F.regexp_count(F.regexp_replace(text, _QUOTED_FIELD, ""), F.lit(","))
    parsable = F.when(
        (F.octet_length(text) < _MAX_FIELDS) | (separators < _MAX_FIELDS), text
    )
    fields = lines.withColumn("text", F.regexp_replace("line", r"\r\z", "")).select(
        "path",
        F.when(text != "", F.col("position")).alias("position"),
        F.from_csv(parsable, LINE_SCHEMA, _CSV_OPTIONS).alias("field"),
    )
    field = F.col("field")
    named_file = F.concat(
        F.lit("/"), field.origin, F.lit("-"), field.destination, F.lit(".csv")
    )
    typed = fields.select(
        "path",
        "position",
        clean_label(field.origin).alias("class_from"),
        clean_label(field.destination).alias("class_to"),
        parse_number(field.area).alias("area_ha"),
        (field.malformed.isNull() & is_finite_number(field.area)).alias("is_sound"),
        (F.concat(top_folder(F.col("path")), named_file) == F.col("path")).alias(
            "names_period"
        ),
    )
    is_sound = "class_from IS NOT NULL AND class_to IS NOT NULL AND is_sound IS TRUE"
    return typed.withColumn("is_sound", F.expr(is_sound))


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Reduce `parse_lines` to a row per ``path``.

    Returns:
        The file's folder as ``slug``; its ``period``, null unless the path is that of an export;
        the ``header`` position, null without any line; whether the ``header_fits`` the period;
        the counts of ``data_lines`` and ``bad_lines`` below the header; and whether one of the
        sound lines there ``has_huge_area``.
    """
    position = F.col("position")
    unsound = F.when(~F.col("is_sound"), position)
    totals = parsed.groupBy("path").agg(
        F.min(position).alias("header"),
        F.count(position).alias("lines"),
        F.min(unsound).alias("first_unsound"),
        F.count(unsound).alias("unsound"),
        F.min(F.when(F.col("names_period"), position)).alias("first_fitting"),
        F.max(F.when(F.expr("is_sound AND area_ha IS NULL"), position)).alias(
            "last_huge"
        ),
    )
    header = F.col("header")
    return totals.select(
        "path",
        top_folder(F.col("path")).alias("slug"),
        export_period(F.col("path")).alias("period"),
        header,
        F.coalesce(F.col("first_fitting") == header, F.lit(False)).alias("header_fits"),
        F.greatest(F.col("lines") - 1, F.lit(0)).alias("data_lines"),
        F.expr("unsound - if(first_unsound = header, 1, 0)").alias("bad_lines"),
        F.expr("(last_huge > header) IS TRUE").alias("has_huge_area"),
    )
