"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from sample text. A text is compressed
with every dictionary and assigned the language that gives the smallest output. If the second best
is nearly as small, the prediction is rejected as low confidence.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from tagtally.functions.hashing import hash_to_uniform
from tagtally.llm.kernels import compression
from tagtally.llm.kernels.resident import CachedBroadcast
from tagtally.llm.text import coalesce_to_empty_string
from tagtally.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Training sample limits: documents per language, bytes per excerpt and bytes per dictionary.
SAMPLE_DOCUMENTS = 1000
EXCERPT_BYTES = 512
DICTIONARY_BYTES = 256 << 10

# Together with the dictionary size, this bounds the size of the broadcast model.
MAX_LANGUAGES = 256

# Reject a prediction if the best dictionary saves less than this fraction over the second best.
MIN_MARGIN = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` of at most ``sample_documents`` rows per language.

        The sample consists of the distinct texts with the smallest hashes, so it is unaffected by
        row order and duplicates. Rows with a null language or no letters are ignored.
        """
        valid_df = labelled_df.select(
            "lang", "text", hash_to_uniform("text").alias("lot")
        ).filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
        lang_counts = (
            valid_df.groupBy("lang")
            .agg(approx_count_distinct("lot"))
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
        if not lang_counts:
            return cls({})

        @arrow_udf("binary")
        def extract_excerpts(texts: pa.Array) -> pa.Array:
            excerpts = [
                compression.sample_excerpt(text.as_py(), EXCERPT_BYTES)
                for text in texts
            ]
            return pa.array(excerpts, pa.binary())

        # Prefilter to about twice the sample size to limit the data that is shuffled and sorted.
        cutoffs = map_from_arrays(
            lit([lang for lang, _ in lang_counts]),
            lit([(2 * sample_documents + 50) / count for _, count in lang_counts]),
        )
        candidates_df = valid_df.filter(col("lot") < cutoffs[col("lang")])
        sample_df = top_n_per_group(
            candidates_df.select(
                "lang", "lot", extract_excerpts("text").alias("words")
            ).distinct(),
            ["lang"],
            ["lot"],
            sample_documents,
        )
        sorted_excerpts = sort_array(collect_list(struct("lot", "words"))).words
        lang_excerpts = sorted(sample_df.groupBy("lang").agg(sorted_excerpts).collect())
        return cls(
            {lang: b"".join(parts)[:dictionary_bytes] for lang, parts in lang_excerpts}
        )

    def identify(
        self, documents_df: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` columns based on the full ``text``.

        The score, from 0 to 1, is the fraction of bytes that the best dictionary saves over the
        next best option, which may be no dictionary. A row scoring below ``min_margin`` is rejected
        but keeps its predicted language. Ties are broken alphabetically. If the text is null or has
        no letters, or the model is empty, the row gets "und" with score 0 and is rejected.
        """
        languages = sorted(self.dictionaries)
        dictionaries = [self.dictionaries[language] for language in languages]
        compressors = CachedBroadcast(
            documents_df.sparkSession, compression.Compressors([*dictionaries, b""])
        )

        @arrow_udf("array<bigint>")
        def get_compressed_sizes(texts: pa.Array) -> pa.Array:
            sizes = [compressors.value.sizes(text.as_py()) for text in texts]
            return pa.array(sizes, pa.list_(pa.int64()))

        # The "score" column temporarily holds the compressed sizes until the margin overwrites it.
        sizes = col("score")
        min_size = array_min(F.slice(sizes, 1, len(languages)))
        labels = lit(languages).cast("array<string>")
        language = get(labels, array_position(sizes, min_size).cast("int") - 1)
        margin = greatest(1 - min_size / get(sort_array(sizes), 1), lit(0.0))
        return documents_df.withColumn(
            "score", get_compressed_sizes(coalesce_to_empty_string("text"))
        ).withColumns(
            {
                "lang_pred": coalesce(language, lit(UNDETERMINED)),
                "score": margin,
                "rejected": language.isNull() | (margin < min_margin),
            }
        )
