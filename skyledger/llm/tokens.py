"""Batch encoding of texts to token ids, using a ``tokenizers`` vocabulary file."""

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Per-worker word cache limit. New words beyond it are not cached, which affects speed but not ids.
REMEMBERED_WORDS = 1_500_000

_IDS = pa.list_(pa.uint32())
_WORDS_PER_CALL = 128
_DIVIDER = "\x01"


class TextEncoder:
    """Encodes each text as a whole, which is correct for any tokenizer."""

    def __init__(self, definition: str) -> None:
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, initialized lazily in the process that uses it."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Special tokens in the text are encoded; none are added."""
        return pa.array(
            (self._ids(text) for text in texts.to_pylist()), _IDS, size=len(texts)
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids.

    This is several times faster than :class:`TextEncoder`, and produces the same ids provided the
    tokenizer drops whitespace and no token spans it.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Special tokens in the text are encoded; none are added."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary.cast(pa.string())).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        indices = np.full(len(distinct_words), -1)
        matches = pc.index_in(self._known_words, distinct_words)
        indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(misses))

        batches = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            chain([self._known_ids], map(self._encode_words, batches))
        )
        if len(self._known_words) + len(misses) <= REMEMBERED_WORDS:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, misses]),
                ids,
            )
        return ids.take(indices)

    @cached_property
    def _divider_ids(self) -> list[int]:
        return self._ids(_DIVIDER)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in one call, falling back to one call each if the separator is ambiguous."""
        ids = np.array(self._ids(f" {_DIVIDER} ".join(words.to_pylist())), np.uint32)
        is_separator = np.isin(ids, self._divider_ids)
        if len(self._divider_ids) != 1 or is_separator.sum() != len(words) - 1:
            return super().encode(words)
        token_ids = ids[~is_separator]
        offsets = np.flatnonzero(is_separator) - np.arange(len(words) - 1)
        return pa.ListArray.from_arrays(
            np.r_[0, offsets, len(token_ids)].astype(np.int32), token_ids
        )
