"""Parser for the CSV dialect of the raw monthly files.

Each line is one record with any number of fields. A single trailing comma is dropped. A field that starts with a
double quote may contain commas and doubled quotes, and extends to the end of the line if it is never closed.
Backslashes and quotes inside an unquoted field are treated as literals.

`from_csv` requires a fixed schema and hides the actual field count of a line. The count varies between files
and a mismatch is the main error to detect, so lines are parsed into arrays instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_TOKEN = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_QUOTED_TOKEN = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'


def _unquote(token: Column) -> Column:
    """Unquote a CSV token, using the regex only for embedded or unbalanced quotes."""
    unescaped = replace(regexp_extract(token, _QUOTED_TOKEN, 1), lit('""'), lit('"'))
    return (
        when(~token.startswith('"'), token)
        .when(
            locate('"', token, 2) == length(token),
            substring(token, 2, length(token) - 2),
        )
        .otherwise(concat(unescaped, regexp_extract(token, _QUOTED_TOKEN, 2)))
    )


def csv_fields(line: Column) -> Column:
    """Parse a line into an array of field values. An empty line yields an empty array."""
    trimmed = when(line.endswith(","), left(line, length(line) - 1)).otherwise(line)
    comma_prefixed = when(line == "", "").otherwise(concat(lit(","), trimmed))
    return transform(regexp_extract_all(comma_prefixed, lit(_TOKEN), 1), _unquote)
