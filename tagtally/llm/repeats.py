"""Exact substring deduplication: remove long repeated passages using suffix arrays.

A window is a ``length``-byte substring of a document. A suffix array over the whole corpus is
infeasible, and comparing all pairs of shards would be quadratic, so data is sharded by content:

1. A window's *anchor* is its minimum n-gram hash, and a *segment* is a run of windows with the
   same anchor. Identical windows have identical anchors, so a segment whose anchor n-gram occurs
   only once contains no duplicates, and its text does not need to be shuffled.
2. The remaining segments are partitioned into shards by anchor. Each shard builds a suffix array
   with the Larsson-Sadakane algorithm and finds duplicate windows with Kasai's LCP array.
3. A hot anchor, such as one from a passage quoted in a third of all documents, is split across
   several shards. Each of these emits a sorted run of its distinct windows as 128-bit digests.
   The runs are range-partitioned and merged within each range using binary search.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tagtally.llm.kernels import repeats as kernels
from tagtally.llm.text import (
    DOCUMENT_KEY,
    attach_findings,
    select_with_document_key,
    encode_utf8,
)
from tagtally.operators.skew import HotKeys
from tagtally.storage import ScratchTable, Workspace, materialize

MIN_REPEAT_BYTES = 400

# A shard uses about 100 times this much memory. Small shards also fit in cache and sort faster.
SHARD_BYTES = 1 << 18

# Target number of segments per part when splitting a hot anchor.
PART_SEGMENTS = 512


def remove_repeats(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    part_segments: int = PART_SEGMENTS,
) -> DataFrame:
    """Add each document's duplicate UTF-8 byte spans (``removed``) and remaining bytes (``kept``).

    A byte is removed if it is part of a ``length``-byte substring (at least 8) that also occurs at
    another position in any document, including its own. All occurrences are removed. Spans are
    maximal runs of removed bytes, with zero-based ``start`` and ``stop`` offsets. They may split a
    multi-byte character, so ``kept`` is binary. Nothing is removed from null or short texts, and
    identical rows count as duplicates of each other.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    with Workspace() as workspace:
        segments = _find_candidate_segments(documents, length, part_segments, workspace)
        findings = workspace.save(_search(documents, segments, length))
        cross_shard_duplicates = (
            findings.where(isnotnull("run"))
            .repartition("anchor", "range")
            .sortWithinPartitions("anchor", "range")
            .mapInArrow(kernels.merge_shards, findings.schema)
        )
        duplicates = (
            findings.where(isnull("run"))
            .union(cross_shard_duplicates)
            .select("segment", "first", "last")
        )
        spans = duplicates.join(segments, "segment").select(
            *DOCUMENT_KEY,
            (col("start") + col("first")).alias("start"),
            (col("start") + col("last") + length).alias("stop"),
        )
        removed_spans = materialize(_merge_spans(spans))
    return (
        attach_findings(documents, removed_spans)
        .withColumn("removed", coalesce("removed", array()))
        .withColumn("kept", _remove_spans(encode_utf8("text"), col("removed")))
    )


def _find_candidate_segments(
    documents: DataFrame, length: int, part_segments: int, workspace: Workspace
) -> DataFrame:
    """Return segments that may contain duplicates, with an id and their anchor's part count."""
    texts = select_with_document_key(
        documents, encode_utf8("text").alias("text")
    ).where(F.length("text") >= length)
    key_ddl = texts.select(*DOCUMENT_KEY).schema.toDDL()
    anchored_segments = texts.mapInArrow(
        partial(kernels.anchor_segments, length=length),
        f"{key_ddl}, anchor bigint, start int, windows int, periodic boolean",
    )
    with ScratchTable(anchored_segments) as segments:
        repeated_anchors = workspace.save(
            segments.groupBy("anchor")
            .agg(count("*").alias("count"), bool_or("periodic").alias("periodic"))
            .where((col("count") > 1) | col("periodic"))
        )
        return workspace.save(
            HotKeys(repeated_anchors, "anchor", "count")
            .join(segments, repeated_anchors, *DOCUMENT_KEY, "start")
            .withColumn("parts", ceil(col("count") / part_segments))
            .drop("count", "periodic")
            .distinct()
            .withColumn("segment", monotonically_increasing_id())
        )


def _search(documents: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """Extract the ``segments`` from their documents and search each shard for duplicates."""
    segments_by_document = segments.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("segment", "anchor", "parts", "start", "windows")).alias(
            "wanted"
        )
    )
    stops = transform(
        "wanted", lambda segment: segment.start + segment.windows + length - 1
    )
    segment_bytes = _extract_byte_ranges(
        encode_utf8("text"), col("wanted.start"), stops
    )
    salt = pmod(xxhash64("segment"), "parts")
    return (
        attach_findings(documents.select("doc_id", "text"), segments_by_document)
        .where(isnotnull("wanted"))
        .select(inline(arrays_zip("wanted", segment_bytes)).alias("found", "bytes"))
        .select("found.*", "bytes")
        .select("segment", "anchor", "parts", salt.alias("part"), "bytes")
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(
            partial(kernels.search_shards, length=length, shard_bytes=SHARD_BYTES),
            from_arrow_schema(kernels.FINDINGS_SCHEMA),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``removed`` array."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    max_previous_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > max_previous_stop)
        .withColumn("span", count_if("opens").over(window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("removed"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``, which must be sorted."""
    starts = array_prepend(spans.stop, 0)
    stops = array_append(spans.start, F.length(data))
    # The casts preserve the bytes, even if they are not valid UTF-8.
    return array_join(
        _extract_byte_ranges(data, starts, stops).cast("array<string>"), ""
    ).cast("binary")


def _extract_byte_ranges(data: Column, starts: Column, stops: Column) -> Column:
    """Return the slice of ``data`` for each half-open range in ``starts`` and ``stops``."""

    def slice_ranges(buffer: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(buffer, start + 1, stop - start),
        )

    # Bind the bytes to a lambda variable so Spark does not copy them again for every slice.
    return transform(array(data), slice_ranges)[0]
