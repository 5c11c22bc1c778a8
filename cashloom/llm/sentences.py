"""Split a batch of texts into sentences and tokenize them into hashed word features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cashloom.llm.arrays import (
    WORD_BYTES,
    to_binary_column,
    get_bytes_and_offsets,
    sliding_uint64_view,
    hash_uint64,
)

STEM_BYTES = 6
NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"

_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_SENTENCE_TERMINATOR = np.array([byte in b".!?" for byte in range(256)])
_IS_WORD_BYTE = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)


class Sentences(NamedTuple):
    """Sentences with at least one word: ``text``, source ``row`` and ``start`` in code points.

    ``owners`` holds the sentence index of each entry in ``features``, in ascending order.
    """

    text: pa.Array
    row: np.ndarray
    start: np.ndarray
    owners: np.ndarray
    features: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts after each line break and after whitespace following ``.``, ``!`` or ``?``.

    Words are lowercased runs of letters and digits. Each produces two features: a hash of the whole
    word and a hash of its prefix, which acts as a stem shared by its inflected forms.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= _IS_SENTENCE_TERMINATOR[data[:-1]] & _IS_WHITESPACE[data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_column(data, boundaries).view(pa.large_string())

    word_segment_idx, features = _extract_word_features(segments)
    has_word = np.bincount(word_segment_idx, minlength=len(segments)) > 0
    sentence_idx = np.flatnonzero(has_word)
    row_idx = np.searchsorted(text_offsets, boundaries[sentence_idx], "right") - 1
    char_offsets = np.append(0, np.cumsum(pc.utf8_length(segments).to_numpy()))
    starts = (
        char_offsets[sentence_idx]
        - char_offsets[np.searchsorted(boundaries, text_offsets)][row_idx]
    )
    feature_sentence_idx = np.repeat(
        (np.cumsum(has_word) - 1)[word_segment_idx], features.shape[1]
    )
    return Sentences(
        segments.take(sentence_idx),
        row_idx,
        starts,
        feature_sentence_idx,
        features.ravel(),
    )


def _extract_word_features(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(segments, NON_ASCII_SEPARATOR, " ")
    )
    data, offsets = get_bytes_and_offsets(normalized)
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    uint64_view = sliding_uint64_view(np.append(data, np.zeros(WORD_BYTES, np.uint8)))

    def read_prefixes(positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (8 * (WORD_BYTES - n_bytes)).astype(np.uint64)

    # A word's hash covers only its length and its first and last eight bytes.
    affix_lengths = np.minimum(lengths, WORD_BYTES)
    word_hashes = hash_uint64(
        read_prefixes(starts, affix_lengths) + lengths.astype(np.uint64)
    )
    word_hashes ^= read_prefixes(starts + lengths - affix_lengths, affix_lengths)
    stems = read_prefixes(starts, np.minimum(lengths, STEM_BYTES))
    features = (hash_uint64(np.stack([word_hashes, stems], axis=1)) >> 32).astype(
        np.uint32
    )
    return (
        np.repeat(np.arange(len(segments)), np.diff(np.searchsorted(starts, offsets))),
        features,
    )
