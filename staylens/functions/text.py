"""Word tokenization for review text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, transform


def extract_letter_runs(text: Column | str) -> Column:
    """Extract the maximal runs of Unicode letters from a text, preserving case."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def words(text: Column | str) -> Column:
    """Tokenize a text into lower-case runs of letters.

    Tokens are extracted before lower-casing, because lower-casing can add a combining mark that
    would split a word in two.
    """
    return transform(extract_letter_runs(text), lambda token: lower(token))
