"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from kerbheat.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_text_bytes,
    slice_texts,
)
from kerbheat.llm.words import match_char_class

_MAX_CACHE_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 15
_PIECES_PER_TEXT = 64
_ID_BYTES = 4

# Possible UTF-8 lead bytes of a whitespace or control character.
_WHITESPACE_LEAD_BYTES = r"\x00-\x20\xC2\xE1-\xE3"


class TextEncoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer pre-tokenizes text into words before applying merges. For these tokenizers, texts are split
    at guaranteed pre-tokenization boundaries and each distinct piece is encoded only once. Other tokenizers encode
    whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._word_lead = _word_lead(json.loads(definition), vocabulary)
        # A byte-level vocabulary represents each byte as one character; added tokens are stored verbatim.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._known = pa.table(
            dict.fromkeys(("piece", "ids"), pa.array([], pa.large_binary()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and their ``len(texts) + 1`` offsets. Nulls have no tokens."""
        data, offsets = flatten_text_bytes(texts)
        if not self._word_lead:
            return self._ask_library(to_binary_array(data, offsets))
        split_points = self._cuts(data, offsets)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        id_bytes, id_offsets = flatten_text_bytes(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(split_points, offsets)] // _ID_BYTES,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which ``data`` can safely be split.

        Splits fall at text boundaries, before a word's leading space, between an ASCII letter and common punctuation
        or a newline, and after a single newline that precedes a word.
        """
        is_split, is_text_boundary = np.zeros((2, len(data) + 1), bool)
        is_text_boundary[offsets] = True
        word_follows = (
            match_char_class(data[1:], self._word_lead) & ~is_text_boundary[1:-1]
        )
        is_split[:-2] = (data[:-1] == ord(" ")) & word_follows
        is_split[1:-1] |= match_char_class(data[:-1], "[A-Za-z]") & match_char_class(
            data[1:], r"[.,;:!?\n]"
        )
        is_split[2:-1] |= (
            match_char_class(data[:-2], "[!-~]")
            & (data[1:-1] == ord("\n"))
            & word_follows[1:]
        )
        return np.flatnonzero(is_split | is_text_boundary)

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``pieces`` as bytes, encoding only the cache misses.

        The cache keeps the first pieces seen, which tend to be the most frequent.
        """
        piece_indices = pc.index_in(self._known["piece"], pieces)
        hits = piece_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(piece_indices.is_valid())
        misses = np.flatnonzero(np.bincount(hits, minlength=len(pieces)) == 0)
        new_pieces = pieces.take(misses)
        new_ids = self._encode_joined(new_pieces)
        if self._known.nbytes < _MAX_CACHE_BYTES and len(misses):
            self._known = pa.concat_tables(
                [self._known, pa.table({"piece": new_pieces, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _encode_joined(self, pieces: pa.Array) -> pa.Array:
        """Encode ``pieces`` as concatenated texts, then split the ids back into pieces by token byte length.

        This is safe because a piece that starts a word can follow any other piece without changing its tokens.
        """
        data, offsets = flatten_text_bytes(pieces)
        can_append = np.zeros(len(offsets), bool)
        multibyte = np.flatnonzero(np.diff(offsets) > 1)
        can_append[multibyte] = (
            data[offsets[multibyte]] == ord(" ")
        ) & match_char_class(data[offsets[multibyte] + 1], self._word_lead)
        can_append[::_PIECES_PER_TEXT] = False
        token_ids, _ = self._ask_library(to_binary_array(data, offsets[~can_append]))
        return to_binary_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, offsets = array("I"), [0]
        for chunk in slice_texts(texts, _BYTES_PER_CALL):
            decoded = texts[chunk].cast(pa.large_string()).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                token_ids.fromlist(encoding.ids)
                offsets.append(len(token_ids))
        return np.frombuffer(token_ids, np.uint32), np.array(offsets)


def _word_lead(definition: dict, vocabulary: dict[str, int]) -> str | None:
    """Return a regex class of bytes guaranteed to start a regular word, or ``None`` if texts can't be split safely."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    covers_all_bytes = vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
    alters_text = pre_tokenizer.get("add_prefix_space") or definition.get("normalizer")
    alters_tokens = any(
        map(
            definition["model"].get,
            ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
        )
    )
    crosses_splits = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,;:!?")
        for token in added_tokens
    )
    if (
        not (splits_words and covers_all_bytes)
        or alters_text
        or alters_tokens
        or crosses_splits
    ):
        return None
    added_lead_bytes = "".join(
        rf"\x{token['content'].encode()[0]:02X}" for token in added_tokens
    )
    return f"[^{_WHITESPACE_LEAD_BYTES}{added_lead_bytes}]"
