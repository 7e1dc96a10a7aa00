"""Bloom filter cascade for exact membership tests over a known universe, as a column expression.

The first filter stores the listed keys. The second stores the first filter's false positives from
the universe, the third stores the listed keys that pass the second, and so on until no false
positives remain. A key is listed if it passes an odd number of consecutive filters. The cascade is
built and evaluated with built-in functions; only the final bit arrays are collected to the driver.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    col,
    exists,
    explode,
    expr,
    forall,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tagtally.storage import Workspace

# Maximum false positive rate per filter. A higher rate would save a few bits but need many more
# levels, each of which is a Spark job.
MAX_ERROR_RATE = 1 / 16

# The bit arrays are serialized with every task. This limit fits about ten million listed keys.
MAX_BYTES = 32 << 20

_WORD_BITS = 64


@dataclass(frozen=True)
class _Shape:
    """Bloom filter parameters, which determine the bit positions of a key."""

    level: int
    words: int
    hashes: int

    @classmethod
    def sized(cls, level: int, positive_count: int, negative_count: int) -> "_Shape":
        """Size the smallest filter for ``positive_count`` keys with about as many false positives.

        ``negative_count`` is the number of other keys that will be tested against it.
        """
        num_hashes = math.ceil(
            -math.log2(min(MAX_ERROR_RATE, positive_count / max(negative_count, 1)))
        )
        return cls(
            level,
            math.ceil(positive_count * num_hashes / math.log(2) / _WORD_BITS),
            num_hashes,
        )

    def functions(self) -> Column:
        """Return an array of the hash function indices."""
        return sequence(lit(0), lit(self.hashes - 1))

    def place(self, key: Column, hash_index: Column) -> tuple[Column, Column]:
        """Return the word index and bit offset of ``key`` for hash function ``hash_index``."""
        hashed = xxhash64(lit(self.level), hash_index, key)
        word = pmod(hashed, lit(self.words))
        bit = shiftrightunsigned(hashed, 58)
        return word.cast("int"), bit.cast("int")


class _BloomFilter:
    """A Bloom filter built from a DataFrame's ``key`` column."""

    def __init__(self, keys: DataFrame, shape: _Shape):
        word, bit = shape.place(col("key"), col("function"))
        nonzero_words = (
            keys.select("key", explode(shape.functions()).alias("function"))
            .select(word.alias("word"), bit.alias("bit"))
            .groupBy("word")
            .agg(expr("bit_or(shiftleft(1L, bit))"))
        )
        words = [0] * shape.words
        for index, value in nonzero_words.toLocalIterator():
            words[index] = value
        self._shape = shape
        # Send a single JSON string to the JVM, where the optimizer constant-folds it to an array.
        self._words = from_json(lit(json.dumps(words)), "array<bigint>")

    def passes(self, key: Column) -> Column:
        def is_bit_set(hash_index: Column) -> Column:
            word, bit = self._shape.place(key, hash_index)
            return bit_get(get(self._words, word), bit) == 1

        # A separate predicate per hash function would duplicate the bit array in the query plan.
        return forall(self._shape.functions(), is_bit_set)


class BloomCascade:
    """Exact membership test for the ``listed`` keys within a known ``universe``.

    Both DataFrames have a ``key`` column, which may contain duplicates. Null is never a member.
    Keys in neither DataFrame may be false positives, so rebuild the cascade when the universe
    changes. Raises ``ValueError`` before collecting more than ``max_bytes`` of bit arrays.
    """

    def __init__(
        self, listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
    ):
        self._filters: list[_BloomFilter] = []
        self.bytes = 0
        with Workspace() as workspace:
            positives = workspace.save(listed.select("key").dropna().distinct())
            negatives = universe.select("key").dropna()
            negative_count = negatives.agg(approx_count_distinct("key")).first()[0]
            while positive_count := positives.count():
                shape = _Shape.sized(self.levels, positive_count, negative_count)
                self.bytes += shape.words * _WORD_BITS // 8
                if self.bytes > max_bytes:
                    raise ValueError(
                        f"the cascade needs over {max_bytes} bytes; split the list"
                    )
                self._filters.append(_BloomFilter(positives, shape))
                false_positives = negatives.filter(self._filters[-1].passes(col("key")))
                if self.levels == 1:
                    false_positives = false_positives.distinct().join(
                        positives, "key", "left_anti"
                    )
                positives, negatives, negative_count = (
                    workspace.save(false_positives),
                    positives,
                    positive_count,
                )

    @property
    def levels(self) -> int:
        return len(self._filters)

    def contains(self, key: Column) -> Column:
        """Check whether ``key`` is listed. The key and each filter appear once in the plan."""
        return exists(array(key), self._is_listed)

    def _is_listed(self, key: Column) -> Column:
        in_next_level = lit(False)
        for bloom_filter in reversed(self._filters):
            in_next_level = bloom_filter.passes(key) & ~in_next_level
        return key.isNotNull() & in_next_level
