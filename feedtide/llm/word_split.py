"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes independently.

Words are the matches of :data:`SPLIT_PATTERN`. They cover the text without gaps or overlaps, and each boundary
depends only on a few adjacent characters. A whole batch can therefore be split in a few vectorized passes, with the
words returned as zero-copy views of the input bytes.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The pre-tokenization regex used by GPT-2-style tokenizers, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Character classes distinguished by the pattern.
_WHITE_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
# Unicode's White_Space property.
_WHITE_SPACE_CLASS = r"[\t-\r\x{85}\p{Z}]"
_PLANE = 1 << 16


@dataclass(frozen=True)
class WordSplitter:
    """Pre-tokenizer backed by a Unicode range table: the first code point and character class of each range."""

    first_points: np.ndarray
    kinds: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words, as bytes. Texts must be non-null, valid UTF-8; an empty text has no words."""
        texts = texts.cast(pa.binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data_buffer = data_buffer[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        word_offsets = self._cuts(
            np.frombuffer(data_buffer, np.uint8), text_offsets
        ).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), data_buffer],
        )
        return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each word's start byte offset and the final end offset, for texts delimited by ``text_offsets``."""
        char_classes = self._kind_of_each_byte(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_word_boundary = is_text_boundary.copy()
        is_word_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word. If it is an ASCII space, attach it to the word.
        is_whitespace = char_classes == _WHITE_SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_word_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation_byte
        is_word_boundary[last_whitespace] = True

        # Merge a word-initial apostrophe with its contraction suffix, and end the word right after the suffix.
        apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            (
                is_word_boundary[matches + 1],
                is_word_boundary[matches + 1 + len(suffix)],
            ) = (False, True)
        return np.flatnonzero(is_word_boundary)

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._kinds_of(np.arange(256))[data]
        is_non_ascii = data > 0x7F
        code_points = np.frombuffer(
            data[is_non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[is_non_ascii] = self._kinds_of(code_points).repeat(
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        return self.kinds[self.first_points.searchsorted(code_points, "right") - 1]


def build_word_splitter() -> WordSplitter:
    """Build a splitter with an embedded Unicode class table, so that all executors split text identically."""
    planes = (
        range(start, start + _PLANE) for start in range(0, sys.maxunicode, _PLANE)
    )
    encoded_planes = (
        [chr(code_point).encode(errors="replace") for code_point in plane]
        for plane in planes
    )
    characters = pa.chunked_array(
        pa.array(plane, pa.string()) for plane in encoded_planes
    )
    class_masks = {
        _WHITE_SPACE: pc.match_substring_regex(characters, _WHITE_SPACE_CLASS),
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
    }
    char_classes = np.select(
        list(map(np.asarray, class_masks.values())), list(class_masks), _OTHER
    )
    range_starts = np.flatnonzero(np.diff(char_classes, prepend=-1))
    return WordSplitter(range_starts, char_classes[range_starts].astype(np.uint8))
