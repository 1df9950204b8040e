"""Column expressions for splitting CSV text into lines and cells.

``from_csv`` requires a single schema for all rows. These expressions support files that each have their own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one cell and its trailing comma. Group 1 is the enclosing quote, if any, and group 2 is the content.
_CELL_PATTERN = r'\G("?)((?<=")(?:[^"]++|"")*+|(?<!")[^,]*+)\1,'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def is_non_blank(line: Column) -> Column:
    """Check whether a line contains anything other than spaces."""
    return F.trim(line) != ""


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving commas inside double quotes and stripping the enclosing quotes."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 2
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def header_names(line: Column) -> Column:
    """Parse a header into trimmed, lowercase column names. Blank names become ``_c<index>``."""
    return F.transform(
        split_cells(line),
        lambda cell, index: F.when(is_non_blank(cell), F.lower(F.trim(cell))).otherwise(
            F.concat(F.lit("_c"), index.cast("string"))
        ),
    )
