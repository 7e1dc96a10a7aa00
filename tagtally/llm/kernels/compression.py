"""Measure how well a text's words compress with each language's dictionary."""

import unicodedata
from collections.abc import Sequence
from functools import cached_property

import regex
import xxhash
import zstandard

# Texts are compressed in chunks. Otherwise, a long text would match its own words instead of the
# dictionary's, shrinking the differences between languages.
PIECE_BYTES = 1024

LEVEL = 6

# Padding makes even a single word worth compressing. Without it, Zstandard would store the word
# uncompressed, giving the same size for every language.
_TAIL_PADDING = bytes(48)

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def extract_distinct_words(text: str) -> bytes:
    """Return the distinct lowercased letter runs, surrounded by spaces, or empty bytes if none.

    Case, digits, markup and repetition do not indicate the language but would bias compressed sizes.
    """
    tokens = dict.fromkeys(unicodedata.normalize("NFC", text).lower().split())
    words = dict.fromkeys(_WORD_PATTERN.findall(" ".join(tokens)))
    return f" {' '.join(words)} ".encode() if words else b""


def sample_excerpt(text: str, max_bytes: int) -> bytes:
    """Return up to ``max_bytes`` of ``extract_distinct_words(text)`` from a hash-derived offset."""
    words = extract_distinct_words(text)
    start = xxhash.xxh3_64_intdigest(words) % max(len(words) - max_bytes + 1, 1)
    return words[start : start + max_bytes]


class Compressors:
    """One Zstandard compressor per raw-content dictionary in ``dictionaries``."""

    def __init__(self, dictionaries: Sequence[bytes]):
        self.dictionaries = list(dictionaries)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_create_compressor(content) for content in self.dictionaries]

    def sizes(self, text: str) -> list[int] | None:
        """Return the words' compressed byte size per dictionary, or None if there are no words."""
        words = extract_distinct_words(text)
        chunks = [
            words[start : start + PIECE_BYTES] + _TAIL_PADDING
            for start in range(0, len(words), PIECE_BYTES)
        ]
        if not chunks:
            return None
        return [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._compressors
        ]


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        LEVEL,
        source_size=PIECE_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
