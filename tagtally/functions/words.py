"""Expressions for tokenizing tag arrays into words."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, nullif, replace, rtrim, split

# Markup stripped from tags before tokenization, in order of removal.
# Matches inside words are also removed: "Documentary" is counted as "ary".
MARKUP = ("Document", "tags=", ",", "[", "]", "{", "}")

# Placeholder token for null elements of a tag array.
NULL_WORD = "null"


def strip_markup(text: Column, markup: Sequence[str] = MARKUP) -> Column:
    """Remove each ``markup`` substring from ``text``, in one pass per substring."""
    for substring in markup:
        text = replace(text, lit(substring))
    return text


def concat_tags(tags: Column | str, markup: Sequence[str] = MARKUP) -> Column:
    """Join tags with spaces, then strip markup and trailing spaces. Null input returns null."""
    return rtrim(strip_markup(array_join(tags, " ", NULL_WORD), markup))


def tokenize_tags(tags: Column | str, markup: Sequence[str] = MARKUP) -> Column:
    """Split the output of ``concat_tags`` on spaces, or return null if it is null or empty.

    Leading or consecutive spaces produce ``""`` tokens. Tokens are never null.
    """
    return split(nullif(concat_tags(tags, markup), lit("")), " ")
