"""Vectorized word tokenization for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from gatetally.llm.batches import utf8_bytes
from gatetally.llm.ragged import offsets_to_list_indices


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of each word's source text."""
        return offsets_to_list_indices(self.offsets)


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return _tokenize(
        texts,
        lambda byte: (byte - ord("a") < 26) | (byte - ord("0") < 10) | (byte > 127),
    )


def split_unicode_words(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize into lowercased runs of Unicode letters, marks and digits."""
    return split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " "))
    )


def split_on_whitespace(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing only A to Z."""
    return _tokenize(
        texts,
        lambda byte: (byte != ord(" ")) & ((byte < ord("\t")) | (byte > ord("\r"))),
    )


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint64,
    )


def _tokenize(
    texts: pa.StringArray, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    content, text_offsets = utf8_bytes(
        pc.ascii_lower(pc.binary_join_element_wise("", texts, "", " "))
    )
    in_word = is_word_byte(content)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    word_offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(content[in_word])
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
