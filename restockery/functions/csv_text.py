"""Parse and format single CSV records (RFC 4180) without trimming or type inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from restockery.functions.text import matches_fully

_QUOTED = r'"(?:[^"]|"")*+"'
_WELL_FORMED = rf'(?:{_QUOTED}|[^,"]*+)'


def split_csv_line(line: Column) -> Column:
    """Split the line on commas outside quotes. Fields keep their quotes; see ``get_csv_field``."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def get_csv_field(fields: Column, index: int) -> Column:
    """Return the unquoted field at the zero-based ``index``, or null if it is missing or empty."""
    field = F.get(fields, index)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field),
        F.lit(""),
    )


def is_csv_record(line: Column, num_fields: int) -> Column:
    """Check whether the line is a well-formed record with exactly ``num_fields`` fields."""
    return matches_fully(line, f"{_WELL_FORMED}(?:,{_WELL_FORMED}){{{num_fields - 1}}}")


def format_csv_record(*values: Column) -> Column:
    """Format the values as one CSV record. Nulls become empty fields, and fields are quoted only when needed."""

    def format_field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, values))
