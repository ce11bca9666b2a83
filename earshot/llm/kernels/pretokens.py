"""Vectorized pre-tokenization of a batch of texts for byte-level BPE vocabularies."""

import sys

import numpy as np
import pyarrow as pa
import regex

from earshot.llm.kernels.words import to_binary_array, sizes_to_offsets

# BPE runs separately on each match of this pattern. ``split`` produces exactly these matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table from each code point to its character class in ``SPLIT_PATTERN``."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = class_id
    return char_classes


def split(texts: list[bytes], char_classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of valid UTF-8 texts, in order, and each text's offsets into them."""
    joined = b"".join(texts)
    code_points = np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(np.frombuffer(joined + b" ", np.uint8) & 0xC0 != 0x80)
    text_offsets = np.searchsorted(
        byte_offsets, sizes_to_offsets([len(text) for text in texts])
    )
    is_text_start = np.zeros(len(code_points) + 1, np.bool_)
    is_text_start[text_offsets] = True

    # A match starts at each class change, except after a space, which attaches to what follows.
    # The last whitespace character before non-whitespace also starts a new match.
    class_ids = char_classes[code_points]
    is_class_change = (class_ids[1:] != class_ids[:-1]) & ~is_text_start[1:-1]
    is_match_start = is_text_start.copy()
    is_match_start[1:-1] |= is_class_change & (code_points[:-1] != ord(" "))
    is_match_start[:-2] |= is_class_change & (class_ids[:-1] == _SPACE)

    apostrophes = np.flatnonzero(is_match_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        candidates = apostrophes
        for offset in range(1, len(contraction)):
            candidates = candidates[~is_text_start[candidates + offset]]
            candidates = candidates[
                code_points[candidates + offset] == contraction[offset]
            ]
        (
            is_match_start[candidates + 1],
            is_match_start[candidates + len(contraction)],
        ) = (False, True)

    match_offsets = np.flatnonzero(is_match_start)
    return to_binary_array(joined, byte_offsets[match_offsets]).cast(
        "binary"
    ), np.searchsorted(match_offsets, text_offsets)
