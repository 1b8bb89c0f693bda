"""Word segmentation for any Unicode script.

A word is a lowercased run of letters and digits. In scripts written without spaces between words, each character and
its trailing combining marks form a separate segment.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.llm.arrays import list_sums
from funnelworks.llm.texts import (
    CharacterClassifier,
    get_byte_buffers,
    is_utf8_lead_byte,
    mark_run_starts,
    hash_words,
)

# Character classes. The value 4 is reserved by `CharacterClassifier`.
BETWEEN_WORDS = 0
SPACED = 1
MARK = 2
SYLLABIC = 3
ALPHABETIC = 5

# Unicode character name prefixes for scripts written without spaces.
UNSPACED_SCRIPTS = {
    SYLLABIC: (
        "CJK",
        "IDEOGRAPHIC",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO",
        "YI",
    ),
    ALPHABETIC: (
        "THAI",
        "LAO",
        "KHMER",
        "MYANMAR",
        "TAI",
        "NEW TAI",
        "JAVANESE",
        "BALINESE",
    ),
}
# Approximate number of segments per word for each character class.
PIECES_PER_WORD = {SPACED: 1, SYLLABIC: 2, ALPHABETIC: 4}


def _classify_script(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category not in "LN":
        return MARK if category == "M" else BETWEEN_WORDS
    name = unicodedata.name(character, "")
    return next(
        (
            char_class
            for char_class, prefixes in UNSPACED_SCRIPTS.items()
            if name.startswith(prefixes)
        ),
        SPACED,
    )


SCRIPT_CLASSIFIER = CharacterClassifier(_classify_script)


class ScriptWords:
    """Flattened word hashes (`words`) for a batch of texts, with each text's offsets into them (`bounds`)."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = get_byte_buffers(pc.utf8_lower(texts))
        self._classes = classes = SCRIPT_CLASSIFIER.classes(data)
        in_word = classes != BETWEEN_WORDS
        self._edges = is_boundary = mark_run_starts(in_word, offsets)

        unspaced = np.flatnonzero(classes > MARK)
        is_boundary[unspaced[is_utf8_lead_byte(data[unspaced])]] = True
        if len(unspaced):
            non_marks = np.flatnonzero(classes != MARK)
            is_boundary[
                non_marks[1:][
                    (classes[non_marks[1:]] == SPACED)
                    & (classes[non_marks[:-1]] > MARK)
                ]
            ] = True
        self.words, self.bounds = hash_words(data, offsets, in_word, is_boundary)

    def pieces_per_word(self) -> np.ndarray:
        """Return the number of segments per word for each text, based on its most common script class."""
        segment_classes = self._classes[
            self._edges[:-1] & (self._classes != BETWEEN_WORDS)
        ]
        counts = [
            list_sums(segment_classes == char_class, self.bounds)
            for char_class in PIECES_PER_WORD
        ]
        return np.array(list(PIECES_PER_WORD.values()))[np.argmax(counts, 0)]
