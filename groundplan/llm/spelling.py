"""Character class features for the words of a vocabulary, in any Unicode script."""

from __future__ import annotations

import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groundplan.functions.arrow import counts_to_offsets, offsets_to_parent_indices
from groundplan.llm.batches import to_byte_buffer, splitmix64, segmented_sum

# Unicode planes above the first two contain only ideographs or code points that do not occur in normal text.
_TABLE_SIZE = 0x20001


class CharClass(IntEnum):
    """Character classes. Letters in caseless scripts are treated as lowercase (``SMALL``)."""

    SMALL = 0
    CAPITAL = 1
    DIGIT = 2
    STOP = 3
    EXCLAMATION = 4
    PUNCTUATION = 5
    SYMBOL = 6


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CharClass.CAPITAL if category == "Lu" else CharClass.SMALL
    if category[0] == "N":
        return CharClass.DIGIT
    if character in ".?…。？؟।":
        return CharClass.STOP
    if character in "!！":
        return CharClass.EXCLAMATION
    is_punctuation = category[0] in "PZ" and character not in "#%&*@\\_{}•"
    return CharClass.PUNCTUATION if is_punctuation else CharClass.SYMBOL


@cache
def _build_char_class_table() -> np.ndarray:
    return np.array(
        [_classify_char(chr(code_point)) for code_point in range(_TABLE_SIZE)], np.uint8
    )


class SpellingFeatures(NamedTuple):
    """Per-word features: counts by :class:`CharClass`, the classes of the first and last character, and a hash."""

    counts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.StringArray) -> SpellingFeatures:
        code_points = np.frombuffer(
            to_byte_buffer(vocabulary)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = counts_to_offsets(pc.utf8_length(vocabulary).to_numpy())
        word_indices = offsets_to_parent_indices(offsets)
        char_classes = _build_char_class_table().take(code_points, mode="clip")
        counts = np.bincount(
            word_indices * len(CharClass) + char_classes,
            minlength=len(vocabulary) * len(CharClass),
        )
        char_hashes = splitmix64(
            (np.arange(len(code_points)) - offsets[word_indices]) << 21 | code_points
        ).view(np.int64)
        return cls(
            counts.reshape(-1, len(CharClass)),
            char_classes[offsets[:-1]],
            char_classes[offsets[1:] - 1],
            segmented_sum(char_hashes, offsets),
        )

    def count(self, *char_classes: CharClass) -> np.ndarray:
        """Count the characters in each word that belong to the given classes."""
        return self.counts[:, list(char_classes)].sum(axis=1)
