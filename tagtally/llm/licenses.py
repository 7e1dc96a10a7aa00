"""Detect license names and notices in documents using diagonal voting.

Word n-grams from documents and templates are joined on their hashes. Each match votes for a
diagonal: the word position in the document minus the position in the template. An exact copy puts
all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes by one.
Nearby diagonals are therefore merged into spans, and each span is verified against the template's
words. Only votes are shuffled, and each group is limited to a single document.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtally.llm.license_templates import TEMPLATES, Template
from tagtally.llm.text import DOCUMENT_KEY, select_with_document_key, words
from tagtally.storage import materialize

# N-gram sizes in words. Each template uses the largest size that does not exceed its length.
GRAM_WORDS = (1, 2, 4)

# Maximum number of words that may be inserted or deleted at a single position in a notice.
MAX_DRIFT = 8

# Template text size limit per pass. Broadcasting takes up to about 25 times the raw text size.
MAX_TEMPLATE_BYTES = 8 << 20

_MATCH_KEY = (*DOCUMENT_KEY, "template")


def find_license_spans(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per document span that matches a template.

    The output has the ``DOCUMENT_KEY``, the ``template`` index, its ``label``, the zero-based
    ``start`` and ``stop`` word offsets, and a ``score``: the number of aligned words divided by
    the greater of the span and template lengths. Matching ignores ASCII case and punctuation.
    Null or empty texts and templates without words never match. Duplicate rows yield one result.

    The documents are scanned once per ``MAX_TEMPLATE_BYTES`` of template text.
    """
    *earlier_chunks, last_chunk = _chunk_templates(templates)
    # Materialize each pass so its broadcasts can be released before the next pass creates more.
    matches = [
        materialize(_match_templates(documents, chunk)) for chunk in earlier_chunks
    ]
    return reduce(DataFrame.union, matches, _match_templates(documents, last_chunk))


def _chunk_templates(templates: Sequence[Template]) -> list[dict[int, Template]]:
    """Split templates, keyed by index, into one or more chunks small enough to broadcast."""
    chunks, remaining_bytes = [{}], MAX_TEMPLATE_BYTES
    for index, template in enumerate(templates):
        size = len(template.text.encode())
        if size > MAX_TEMPLATE_BYTES:
            raise ValueError(f"template {index} has {size} bytes; scan for it in parts")
        if size > remaining_bytes:
            chunks.append({})
            remaining_bytes = MAX_TEMPLATE_BYTES
        chunks[-1][index] = template
        remaining_bytes -= size
    return chunks


def _match_templates(
    documents: DataFrame, templates: Mapping[int, Template]
) -> DataFrame:
    """Collect votes for one chunk of templates, merge them into spans and verify the spans."""
    template_table = _build_template_table(documents.sparkSession, templates)
    ngram_sizes = sorted(
        row.size for row in template_table.select("size").distinct().collect()
    )
    ngram_index = (
        _with_ngram_hashes(
            template_table.select("template", "words", col("size").alias("own_size")),
            ngram_sizes,
        )
        .filter(col("size") == col("own_size"))
        .select("hash", "template", col("place").alias("template_place"))
    )
    votes = _with_ngram_hashes(
        select_with_document_key(documents, words("text").alias("words")), ngram_sizes
    ).join(broadcast(ngram_index), "hash")
    vote = struct("place", "template_place", F.slice("words", col("place") + 1, "size"))
    diagonals = votes.groupBy(
        *_MATCH_KEY, (col("place") - col("template_place")).alias("diagonal")
    ).agg(
        collect_set(
            vote.cast("struct<place: int, at: int, gram: array<string>>")
        ).alias("votes")
    )
    spans = _merge_adjacent_diagonals(
        diagonals.join(broadcast(template_table["template", "drift"]), "template")
    )
    return _verify_spans(spans.join(broadcast(template_table), "template"))


def _build_template_table(
    spark: SparkSession, templates: Mapping[int, Template]
) -> DataFrame:
    """Build a table with each template's ``words``, n-gram ``size`` and allowed ``drift``."""
    template_values = templates.values()
    table = pa.table(
        {
            "template": pa.array(list(templates), pa.int32()),
            "label": pa.array(
                [template.label for template in template_values], pa.string()
            ),
            "text": pa.array(
                [template.text for template in template_values], pa.string()
            ),
            "min_score": pa.array(
                [template.min_score for template in template_values], pa.float64()
            ),
        }
    )
    length = F.size("words")
    max_unmatched_words = floor(length * (1 - col("min_score")))
    return (
        spark.createDataFrame(table)
        .select("template", "label", "min_score", words("text").alias("words"))
        .filter(length > 0)
        .withColumn(
            "size", array_max(F.filter(lit(list(GRAM_WORDS)), lambda k: k <= length))
        )
        .withColumn("drift", least(max_unmatched_words, lit(MAX_DRIFT)))
    )


def _with_ngram_hashes(rows: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode to one row per n-gram, with its start offset (``place``), ``size`` and ``hash``."""
    ngram_hash = lit(None).cast("bigint")
    for size in ngram_sizes:
        ngram = [get("words", col("place") + offset) for offset in range(size)]
        ngram_hash = when(col("size") == size, xxhash64(*ngram)).otherwise(ngram_hash)
    # An inner explode would make Spark tokenize each text again to check that it has words.
    return (
        rows.select("*", posexplode_outer("words").alias("place", "word"))
        .withColumn("size", explode(lit(list(ngram_sizes)).cast("array<int>")))
        .filter(col("place") + col("size") <= F.size("words"))
        .withColumn("hash", coalesce(ngram_hash, lit(0)))
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge the ``votes`` of consecutive diagonals at most ``drift`` apart into spans."""
    window = Window.partitionBy(*_MATCH_KEY).orderBy("diagonal")
    is_new_span = col("diagonal") - lag("diagonal").over(window) > col("drift")
    return (
        diagonals.withColumn("span", count_if(is_new_span).over(window))
        .groupBy(*_MATCH_KEY, "span")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Drop votes caused by hash collisions, then score the spans and filter by ``min_score``."""

    def count_covered_words(starts_col: str) -> Column:
        positions = transform(
            starts_col, lambda start: sequence(start, start + col("size") - 1)
        )
        return F.size(array_distinct(flatten(positions)))

    verified_votes = F.filter(
        "votes", lambda vote: vote.gram == F.slice("words", vote.at + 1, "size")
    )
    start = array_min("votes.place")
    stop = array_max("votes.place") + col("size")
    aligned_count = least(
        count_covered_words("votes.place"), count_covered_words("votes.at")
    )
    return (
        spans.withColumn("votes", verified_votes)
        .withColumn("score", aligned_count / greatest(stop - start, F.size("words")))
        .filter((col("score") > 0) & (col("score") >= col("min_score")))
        .select(*_MATCH_KEY, "label", start.alias("start"), stop.alias("stop"), "score")
    )
