"""Text tokenization, with a cache to avoid re-encoding repeated words."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagtally.llm.kernels.batches import lengths_to_offsets

# Size limit of the word cache. Frequent words appear early, so they are cached before it fills.
CACHE_BYTES = 48 << 20

# The tokenizer uses about a kilobyte of memory per word in a call.
_WORDS_PER_CALL = 4096

# Exercises a tokenizer's handling of spaces, line breaks, case and marks at word boundaries.
_PROBE_TEXT = " It's  a test,\n\n\tof 12 Wörter \u0301x (ΟΔΟΣ) .\r\n"


class Encoder:
    """Encodes text using a JSON tokenizer ``definition``, without adding special tokens.

    With ``by_word``, texts are split on ASCII whitespace and token ids are cached per word, which
    is many times faster. This is only correct for tokenizers that discard whitespace and never use
    context across it; ``ValueError`` is raised if a probe text shows otherwise.
    """

    def __init__(self, definition: str, by_word: bool):
        self.definition = definition
        self.by_word = by_word
        self._memo: list[pa.RecordBatch] = []
        if by_word:
            tokenizer = Tokenizer.from_str(definition)
            text_encoding = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
            word_encoding = tokenizer.encode(
                _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
            )
            if text_encoding.ids != word_encoding.ids:
                raise ValueError(
                    "this tokenizer encodes white space, so it cannot go word by word"
                )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        if not self.by_word:
            encode = self._tokenizer.encode
            ids = [
                np.uint32(encode(t, add_special_tokens=False).ids)
                for t in texts.to_pylist()
            ]
            return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = lengths_to_offsets(ids.value_lengths())[
            lengths_to_offsets(words.value_lengths())
        ]
        return ids.flatten().to_numpy(), np.diff(offsets)

    def _ids_of(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each of the distinct ``words``, encoding only cache misses."""
        schema = pa.schema({"word": words.type, "ids": pa.list_(pa.uint32())})
        cache = pa.Table.from_batches(self._memo, schema)
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)

        new_batches = [
            self._encode_words(words.take(misses[start : start + _WORDS_PER_CALL]))
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        if cache.nbytes < CACHE_BYTES:
            self._memo.extend(new_batches)
        chunks = [
            *cache["ids"].filter(word_indices.is_valid()).chunks,
            *[batch["ids"] for batch in new_batches],
        ]
        return pa.concat_arrays(chunks).take(np.argsort(np.concatenate([hits, misses])))

    def _encode_words(self, words: pa.StringArray) -> pa.RecordBatch:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.int64(encoding.word_ids), minlength=len(words))
        ids = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), np.uint32(encoding.ids)
        )
        return pa.record_batch({"word": words, "ids": ids})
