"""Split batches of texts into words without creating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbheat.llm.batches import to_binary_array, flatten_text_bytes, slice_texts

# Word character classes. Both match everything outside ASCII, so they work on UTF-8 bytes as well as on characters.
NOT_SPACE = r"[^\x20\x09-\x0D]"
NOT_SPACE_OR_PUNCTUATION = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``terms[codes[bounds[i]:bounds[i + 1]]]``."""

    terms: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, char_class: str) -> EncodedWords:
    """Lowercase A-Z in ``texts`` and split them into maximal runs of characters matching ``char_class``."""
    data, offsets = flatten_text_bytes(pc.ascii_lower(texts))
    in_word = match_char_class(data, char_class)
    continues_word = _word_continuation_mask(in_word, offsets)
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words_and_separators = to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = words_and_separators.take(2 * np.arange(len(starts))).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.arrow_udf(_count_words, "long")(text)


def match_char_class(data: np.ndarray, pattern: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match the character class ``pattern``."""
    match = re.compile(pattern).match
    lookup_table = bytes(match(chr(byte)) is not None for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for chunk in slice_texts(texts):
        data, offsets = flatten_text_bytes(texts[chunk])
        in_word = match_char_class(data, NOT_SPACE)
        starts = np.flatnonzero(
            in_word & ~_word_continuation_mask(in_word, offsets)[:-1]
        )
        counts[chunk] = np.diff(np.searchsorted(starts, offsets))
    return pa.array(counts)


def _word_continuation_mask(in_word: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether a word continues across each byte boundary (before each byte and after the last)."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return continues_word
