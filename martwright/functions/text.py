"""Text cleaning functions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, replace

from martwright.functions import ColumnOrName, as_column


def remove_chars(text: ColumnOrName, characters: str) -> Column:
    """Remove all occurrences of the given `characters` from `text`."""
    text = as_column(text)
    for character in characters:
        text = replace(text, lit(character))
    return text


def one_line(text: ColumnOrName) -> Column:
    """Remove line breaks and tabs so that free text is safe for line-based exports."""
    return remove_chars(text, "\r\t\n")


def words(text: ColumnOrName) -> Column:
    """Tokenize `text` into lowercase sequences of Unicode letters and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
