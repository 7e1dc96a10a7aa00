"""Text normalization, which maps variants of a name to one canonical form.

Spark has no Unicode normalization, so this runs in Python, on Arrow batches.
"""

import re
import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches one or more characters with the Unicode White_Space property.
WHITESPACE_PATTERN = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)


def normalize_text(text: str) -> str:
    """Apply NFC normalization, lowercase, and collapse and trim whitespace."""
    return WHITESPACE_PATTERN.sub(
        " ", unicodedata.normalize("NFC", text).lower()
    ).strip(" ")


def _normalize_text_batch(texts: pa.Array) -> pa.Array:
    """Normalize a batch of strings, processing each distinct value only once."""
    encoded = texts.dictionary_encode()
    normalized = pa.array(
        [normalize_text(text) for text in encoded.dictionary.to_pylist()], texts.type
    )
    return normalized.take(encoded.indices)


def _normalize_list_batch(lists: pa.Array) -> pa.Array:
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - offsets[0],
        _normalize_text_batch(lists.flatten()),
        mask=lists.is_null(),
    )


def folded(text: Column | str) -> Column:
    """Apply ``normalize_text`` to a string column, preserving nulls."""
    return arrow_udf(_normalize_text_batch, "string")(text)


def normalize_elements(values: Column | str) -> Column:
    """Apply ``normalize_text`` to each element of an array column, preserving nulls."""
    return arrow_udf(_normalize_list_batch, "array<string>")(values)
