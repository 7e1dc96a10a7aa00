"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a window of words is the minimum hash of its k-grams. Adjacent windows usually
share that minimum, so a text has far fewer fingerprints than windows, while identical windows
always have the same fingerprint. Document fingerprints are joined with benchmark fingerprints,
and each match is expanded to the full windows it represents, which are then compared word for
word. There are therefore no false negatives or false positives. Only Spark built-in functions
are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tagtally.llm.text import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_with_document_key,
    places,
    words,
)
from tagtally.operators.skew import broadcast_if_small
from tagtally.storage import Workspace, checkpoint, materialize

WINDOW_WORDS = 10

# Shorter k-grams produce fewer fingerprints, but more spurious matches on common phrases.
GRAM_WORDS = 5

# Broadcast the benchmark fingerprints and windows up to this size. Above it, both sides are
# shuffled, and adaptive query execution splits partitions skewed by frequently quoted passages.
BROADCAST_BYTES = 256 << 20


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the ``DOCUMENT_KEY``, ``spans`` and ``items`` of documents containing benchmark text.

    A window is ``window_size`` consecutive words of a benchmark item's ``text``, or the whole item
    if it is shorter. Matching ignores ASCII case and punctuation. The spans (``start`` and
    ``stop``, as zero-based word offsets) are the maximal runs of words covered by matching
    windows, and the items are the sorted distinct ``item_id``s of those windows. Null texts have
    no words, items with a null id produce spans but are not listed, and duplicate rows produce a
    single result.
    """
    with Workspace() as workspace:
        windows = workspace.save(_extract_benchmark_windows(benchmark, window_size))
        lengths = [row.length for row in windows.select("length").distinct().collect()]
        fingerprint_window_sizes = {
            _get_fingerprint_window_size(length, window_size) for length in lengths
        } or {window_size}
        candidates = reduce(
            DataFrame.unionByName,
            [
                _find_candidate_phrases(
                    documents,
                    windows,
                    [
                        n
                        for n in lengths
                        if _get_fingerprint_window_size(n, window_size) == size
                    ],
                    size,
                )
                for size in sorted(fingerprint_window_sizes)
            ],
        )
        phrases = workspace.save(windows.select("phrase").distinct())
        return materialize(
            _aggregate_by_document(
                workspace.save(_find_occurrences(candidates, phrases)), windows
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``."""
    contaminated_keys = find_contamination(documents, benchmark, window_size).select(
        *DOCUMENT_KEY
    )
    return join_on_document_key(
        documents, broadcast_if_small(contaminated_keys), "left_anti"
    )


def winnow(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per ``fingerprint`` of ``words``, using windows of ``window_size`` words.

    Each row represents the windows starting at word offsets ``first`` through ``last``.
    """
    gram_size = min(GRAM_WORDS, window_size)

    def hash_gram(pos: Column) -> Column:
        return xxhash64(*[get("words", pos + offset) for offset in range(gram_size)])

    def get_window_minimum(pos: Column) -> Column:
        hashes = [
            get("hashes", pos + offset) for offset in range(window_size - gram_size + 1)
        ]
        return least(*hashes) if len(hashes) > 1 else hashes[0]

    def is_new_fingerprint(pos: Column) -> Column:
        return ~get("minima", pos).eqNullSafe(get("minima", pos - 1))

    last_start = coalesce(get("firsts", col("number") + 1), F.size("minima")) - 1
    # Use an outer explode: an inner one makes Spark recompute the arrays to check if they are empty.
    return (
        texts.withColumn(
            "hashes", transform(places(F.size("words") - gram_size + 1), hash_gram)
        )
        .withColumn(
            "minima",
            transform(
                places(F.size("hashes") - window_size + gram_size), get_window_minimum
            ),
        )
        .withColumn("firsts", F.filter(places(F.size("minima")), is_new_fingerprint))
        .select("*", posexplode_outer("firsts").alias("number", "first"))
        .filter(isnotnull("first"))
        .select(
            *texts.columns,
            get("minima", col("first")).alias("fingerprint"),
            "first",
            last_start.alias("last"),
        )
    )


def _extract_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct ``phrase`` per benchmark item, with its ``length`` in words."""
    items = benchmark.select("item_id", words("text").alias("words")).filter(
        F.size("words") > 0
    )
    return (
        items.withColumn("length", least(F.size("words"), lit(window_size)))
        .withColumn("start", explode(places(F.size("words") - col("length") + 1)))
        .select(
            "item_id", "length", _extract_phrase("words", col("start")).alias("phrase")
        )
        .distinct()
    )


def _get_fingerprint_window_size(length: int, window_size: int) -> int:
    """Return the number of words to fingerprint: ``window_size``, halved until at most ``length``.

    Each size requires a scan of the documents, so short items of similar length share one.
    """
    return (
        window_size
        if window_size <= length
        else _get_fingerprint_window_size(length, window_size // 2)
    )


def _find_candidate_phrases(
    documents: DataFrame, windows: DataFrame, lengths: list[int], window_size: int
) -> DataFrame:
    """Find document phrases that share a fingerprint with a window of the given ``lengths``."""
    prefixes = windows.filter(col("length").isin(lengths)).select(
        F.slice(split("phrase", " "), 1, window_size).alias("words")
    )
    benchmark_fingerprints = checkpoint(
        winnow(prefixes, window_size).select("fingerprint").distinct()
    )
    doc_fingerprints = winnow(
        select_with_document_key(documents, words("text").alias("words")), window_size
    )
    slice_length = col("last") - col("first") + max(lengths, default=window_size)
    matches = doc_fingerprints.withColumn(
        "words", F.slice("words", col("first") + 1, slice_length)
    ).join(
        broadcast_if_small(benchmark_fingerprints, BROADCAST_BYTES),
        "fingerprint",
        "left_semi",
    )
    offset = col("start") - col("first")
    return (
        matches.withColumn("start", explode(sequence("first", "last")))
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .filter(offset + col("length") <= F.size("words"))
        .select(
            *DOCUMENT_KEY,
            "start",
            (col("start") + col("length")).alias("stop"),
            _extract_phrase("words", offset).alias("phrase"),
        )
    )


def _extract_phrase(words_col: str, start: Column) -> Column:
    return array_join(F.slice(words_col, start + 1, "length"), " ")


def _find_occurrences(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Collect the ``phrases`` in each document that match the benchmark, and their ``spans``.

    Also grouping by phrase would reuse the join's partitioning, which prevents Spark from
    splitting skewed partitions.
    """
    return (
        candidates.join(
            broadcast_if_small(phrases, BROADCAST_BYTES), "phrase", "left_semi"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set("phrase").alias("phrases"),
            collect_set(struct("start", "stop")).alias("spans"),
        )
    )


def _aggregate_by_document(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the merged ``spans`` and benchmark ``items`` for each document with a match."""
    item_lookup = broadcast_if_small(
        windows.select("phrase", "item_id"), BROADCAST_BYTES
    )
    matched_phrases = occurrences.select(
        *DOCUMENT_KEY, explode("phrases").alias("phrase")
    )
    items = matched_phrases.join(item_lookup, "phrase").select(*DOCUMENT_KEY, "item_id")
    spans = occurrences.select(*DOCUMENT_KEY, inline("spans"))
    aggregated = (
        spans.unionByName(items.distinct(), allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list("stop")).alias("stops"),
            sort_array(collect_list("item_id")).alias("items"),
        )
    )
    # Starts and stops are sorted independently, so a start beyond the previous stop marks a gap.
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("stops", i - 1))
    )
    merged_stops = F.filter(
        "stops", lambda stop, i: coalesce(stop < get("starts", i + 1), lit(True))
    )
    merged_spans = zip_with(
        merged_starts,
        merged_stops,
        lambda a, b: struct(a.alias("start"), b.alias("stop")),
    )
    return aggregated.select(*DOCUMENT_KEY, merged_spans.alias("spans"), "items")
