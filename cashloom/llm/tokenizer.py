"""Turning texts into token ids with the ``tokenizers`` library, inside tasks."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cashloom.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    sizes_to_offsets,
)

# Ids travel between operators as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 4 << 20

CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
CACHED_TEXT_BYTES = 8 << 20
# Punctuation that is parted from the word before it, so that the word is cached only once.
TRAILING_PUNCTUATION = ".,;:!?)#$%&*"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, which every executor can open, and the id that ends each document."""

    file: str
    end_id: int = 2

    @classmethod
    def named(cls, name: str = "byte_bpe_50k.json", end_id: int = 2) -> "Vocabulary":
        """A tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
        return cls(os.path.join(os.environ["TOKENIZER_DIR"], name), end_id)

    def largest_id(self) -> int:
        """The largest id that a document can hold."""
        return max(self.end_id, *Tokenizer.from_file(self.file).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the offsets of the texts."""
        ids, offsets = _get_encoder(self.file).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingEncoder:
    """Gives the ids that the tokenizer gives for whole texts, but meets each word only once."""

    def __init__(self, file: str):
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(self._tokenizer)
        self._known = pa.RecordBatch.from_pylist([], CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_cut = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)

        words = to_binary_column(data, cuts).dictionary_encode()
        ids, word_offsets = get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(cuts, text_offsets)] // ID_TYPE.itemsize
        return ids.view(ID_TYPE), offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. They move to the front of the cache, and its end drops out."""
        places = pc.index_in(self._known["word"], words)
        is_wanted = places.is_valid()
        places = places.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[places] = False
        found = [
            self._known["ids"].filter(is_wanted),
            self._tokenize(words.filter(is_new)),
        ]
        source = np.empty(len(words), np.int64)
        source[np.append(places, np.flatnonzero(is_new))] = np.arange(len(words))
        ids = pa.concat_arrays(found).take(source)

        recent = pa.record_batch([words, ids], schema=CACHE_SCHEMA)
        known = pa.concat_batches([recent, self._known.filter(pc.invert(is_wanted))])
        filled = get_bytes_and_offsets(known["word"])[1]
        self._known = known[: np.searchsorted(filled, CACHED_TEXT_BYTES, "right") - 1]
        return ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = (
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        )
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        flat = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        return to_binary_column(
            flat, sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        )


@lru_cache(maxsize=1)
def _get_encoder(file: str) -> _CachingEncoder:
    return _CachingEncoder(file)


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer is plain byte-level BPE, for which ``_word_cuts`` changes no id."""
    splitter = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or set(token.content) & set(f" \n{TRAILING_PUNCTUATION}")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark places at which byte-level BPE starts a new token whatever surrounds them.

    These lie before a space that leads a visible character, before a space or line break that
    follows a visible ASCII character, and before punctuation that follows an ASCII letter.
    """
    visible_ascii = (data > 0x20) & (data < 0x7F)
    # In UTF-8, white space beyond ASCII starts with 0xC2 or with 0xE1 to 0xE3.
    starts_visible = visible_ascii | ((data > 0xC2) & (data < 0xE1)) | (data > 0xE3)
    space = data == ord(" ")
    letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = visible_ascii[:-1] & (space | (data == ord("\n")))[1:]
    is_cut[1:-1] |= (
        letter[:-1]
        & np.isin(np.arange(256), list(TRAILING_PUNCTUATION.encode()))[data[1:]]
    )
    is_cut[:-2] |= space[:-1] & starts_visible[1:]
    return is_cut
