"""String expressions for names and codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract_all,
    trim,
    upper,
    when,
)

# Placeholder for unknown string values.
NOT_AVAILABLE = "N/A"


def normalize_identifier(text: Column | str) -> Column:
    """Trim and uppercase an identifier. Blank and 'N/A' values are treated as missing and become null."""
    normalized = upper(trim(text))
    return when(~normalized.isin("", NOT_AVAILABLE), normalized)


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams (three consecutive code points) in the text, without padding."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
