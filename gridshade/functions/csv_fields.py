"""Parse CSV lines with a variable number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridshade.functions.values import column

# Matches a quoted field (inner quotes doubled), an unquoted field or an empty field. Possessive
# quantifiers avoid backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def split_fields(line: Column | str) -> Column:
    """Split a line into raw fields; null if a quote is unclosed or text follows a closing quote."""
    line = column(line)
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),")),
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field without trimming it; null if it is empty."""
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )
