"""Helpers for tokenizing text into words and joining findings back to their documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    translate,
    when,
    xxhash64,
)

# One or more characters other than ASCII control characters, spaces and punctuation.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# One or more characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"\S+"

# The hash distinguishes documents that share an id. Rows with the same key get the same findings.
DOCUMENT_KEY = ("doc_id", "text_hash")


def coalesce_to_empty_string(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    return coalesce_to_empty_string(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def words(text: Column | str) -> Column:
    """Extract ASCII-lowercased ``WORD_PATTERN`` matches. Null text yields an empty array."""
    return regexp_extract_all(
        ascii_lower(coalesce_to_empty_string(text)), lit(WORD_PATTERN), 0
    )


def word_count(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return regexp_count(coalesce_to_empty_string(text), lit(pattern)).cast("bigint")


def places(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def select_with_document_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``DOCUMENT_KEY``, followed by ``columns``."""
    return documents.select("doc_id", xxhash64("text").alias("text_hash"), *columns)


def attach_findings(
    documents: DataFrame, findings: DataFrame, *extra_keys: str
) -> DataFrame:
    """Left join ``findings`` to the documents by key. Unmatched documents get nulls."""
    finding_columns = [
        name for name in findings.columns if name not in (*DOCUMENT_KEY, *extra_keys)
    ]
    joined = join_on_document_key(
        documents.drop(*finding_columns), findings, "left", *extra_keys
    )
    return joined.select("document.*", *[f"finding.{name}" for name in finding_columns])


def join_on_document_key(
    documents: DataFrame, findings: DataFrame, how: str, *extra_keys: str
) -> DataFrame:
    """Join documents to ``findings`` on ``DOCUMENT_KEY`` and ``extra_keys`` (null-safe)."""
    join_keys = ("doc_id", *extra_keys)
    conditions = [
        col(f"document.{key}").eqNullSafe(col(f"finding.{key}")) for key in join_keys
    ]
    conditions.append(xxhash64("document.text") == col("finding.text_hash"))
    return documents.alias("document").join(findings.alias("finding"), conditions, how)
