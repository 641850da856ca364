"""Feed files held as text, one row per line, read field by field.

A damaged line never costs more than its damaged fields: each field is converted on its own,
missing ones are null and surplus ones are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schemas import LEGACY_SCHEMA, YEARLY_SCHEMA

NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A quoted field ends before a comma; a quote anywhere else is part of the text.
_FIELDS = """CASE WHEN instr(line, '"') = 0 THEN split(line, ',', -1) ELSE regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) END"""


def parse_lines(lines: DataFrame, schema: T.StructType, missing: Sequence[str] = ("",), keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``schema`` from lines of comma-separated text (column ``line``), by position.

    Commas inside double quotes belong to the field, the quotes don't. Texts listed in
    ``missing`` are null. A column of numbers takes a number, one of dates a date such as
    2013-05-31; other text there is null. Every line gives one row, repeated lines too, except
    null and blank ones. Columns of ``lines`` named in ``keep`` stay.
    """
    nulls = ", ".join(f"'{text}'" for text in missing)
    columns = []
    for i, field in enumerate(schema.fields):
        text = f"get(fields, {i})"
        # Quotes around the field go; doubled ones inside stand for one.
        text = f"IF({text} LIKE '\"%\"' AND length({text}) > 1, replace(substring({text}, 2, length({text}) - 2), '\"\"', '\"'), {text})"
        columns.append(f"IF({text} IN ({nulls}), NULL, {text}) AS {field.name}")
    texts = lines.where(F.col("line").rlike(r"\S")).selectExpr(*keep, f"{_FIELDS} AS fields").selectExpr(*keep, *columns)

    def typed(field: T.StructField) -> str:
        if isinstance(field.dataType, T.DoubleType):
            return f"IF(trim({field.name}) RLIKE '{NUMBER}', try_cast({field.name} AS DOUBLE), NULL) AS {field.name}"
        if isinstance(field.dataType, T.DateType):
            return f"IF({field.name} RLIKE '{DATE}', try_cast({field.name} AS DATE), NULL) AS {field.name}"
        return field.name

    return texts.selectExpr(*map(typed, schema.fields), *keep)


def parse_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The legacy and the yearly feed from the lines of their files (``file_name, line_no, line``).

    Files are told apart by their folder; others are left out, and so is the header, line 1. The
    yearly files write ``NA`` for a missing value.
    """
    body = lines.where(F.col("line_no") > 1)
    legacy, yearly = (body.where(F.col("file_name").startswith(f"{folder}/")) for folder in ("legacy", "yearly"))
    return parse_lines(legacy, LEGACY_SCHEMA), parse_lines(yearly, YEARLY_SCHEMA, ("", "NA"))


def parse_yearly_files(lines: DataFrame) -> DataFrame:
    """Rows of the yearly files with the ``year`` that their file's name begins with; other files are left out."""
    year = F.regexp_extract("file_name", "^yearly/([0-9]{4})", 1)
    named = lines.where("line_no > 1").withColumn("year", F.when(year != "", year.cast("int"))).where("year IS NOT NULL")
    return parse_lines(named, YEARLY_SCHEMA, ("", "NA"), keep=["year"])
