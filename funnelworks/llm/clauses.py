"""Split arrays of texts into paragraphs and clauses, and match the grammar against candidate paragraphs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.llm.arrays import list_sums
from funnelworks.llm.grammar import (
    ABBREVIATIONS,
    AFFIRMING_BIGRAMS,
    QUOTATION_MARKS,
    VOCABULARY,
    Role,
    clause_machine,
)
from funnelworks.llm.texts import (
    LETTER,
    OTHER,
    SPACE,
    UNICODE_CLASSIFIER,
    get_byte_buffers,
    is_utf8_lead_byte,
    split_bytes,
    mark_run_starts,
)

# A stem ending in this character matches whole words only.
WORD_END = "$"

ROLES = {word: role for role, words in VOCABULARY.items() for word in words.split()}
# Placeholder codes for tokens whose role, if any, depends on context: newline, then each kind of quotation mark.
LINE_END = len(Role)
PUNCTUATION_ROLES = {"\n": LINE_END} | {
    mark: LINE_END + 1 + kind
    for kind, marks in enumerate(QUOTATION_MARKS)
    for mark in marks
}


@dataclass(frozen=True)
class Tokens:
    """Lowercased texts tokenized into words, single symbols and newlines.

    Tokens are dictionary-encoded: `uses` holds indices into `distinct`, and `offsets` marks the text boundaries.
    `is_attached` flags tokens that follow the previous one without whitespace, and has one extra trailing entry.
    """

    distinct: pa.Array
    uses: np.ndarray
    offsets: np.ndarray
    is_attached: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        data, offsets = get_byte_buffers(
            pc.replace_substring(pc.utf8_lower(texts), "’", "'")
        )
        classes = UNICODE_CLASSIFIER.classes(data)
        is_newline = data == ord("\n")
        is_start = mark_run_starts(classes, offsets)
        is_start[:-1] |= ((classes == OTHER) & is_utf8_lead_byte(data)) | is_newline
        _split_contractions(data, offsets, classes, is_start)

        is_non_space = classes != SPACE
        is_attached = np.concatenate(
            [[False], is_non_space[1:] & is_non_space[:-1], [False]]
        )[: len(is_start)]
        is_attached[offsets] = False
        keep_mask = is_non_space | is_newline
        tokens, offsets = split_bytes(data, offsets, is_start, keep_mask)
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            is_attached[is_start & np.append(keep_mask, True)],
        )

    def are_words(self) -> np.ndarray:
        return pc.match_substring_regex(self.distinct, r"^\pL").to_numpy(
            zero_copy_only=False
        )

    def word_counts(self) -> np.ndarray:
        return list_sums(self.are_words()[self.uses], self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def stem_numbers(self, stems: Sequence[str]) -> np.ndarray:
        """Return the index of the stem each distinct token starts with, or -1. No stem may be a prefix of another."""
        words = self.distinct.cast(pa.string())
        terminated_words = pc.binary_join_element_wise(words, WORD_END, "")
        stem_array = pa.array(stems, pa.string())
        prefix_lengths = {len(stem) for stem in stems if not stem.endswith(WORD_END)}
        candidates = [
            terminated_words,
            *(pc.utf8_slice_codeunits(words, 0, length) for length in prefix_lengths),
        ]
        return np.max(
            [
                pc.index_in(candidate, stem_array).fill_null(-1).to_numpy()
                for candidate in candidates
            ],
            0,
        )


def _split_contractions(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, is_start: np.ndarray
) -> None:
    """Split "don't" into "do" and "n't", and "n'est" into "n'" and "est". Treat other inner apostrophes as spaces."""
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[
        ~np.isin(apostrophes, offsets) & ~np.isin(apostrophes + 1, offsets)
    ]
    apostrophes = apostrophes[
        (classes[apostrophes - 1] == LETTER) & (classes[apostrophes + 1] == LETTER)
    ]
    is_negation = (
        (data[apostrophes - 1] == ord("n"))
        & (data[apostrophes + 1] == ord("t"))
        & is_start[apostrophes + 2]
    )
    is_elision = (
        np.isin(data[apostrophes - 1], list(b"jnt")) & is_start[apostrophes - 1]
    )
    is_start[apostrophes[is_negation] - 1] = True
    is_start[apostrophes[is_negation] + 1] = is_start[
        apostrophes[is_negation | is_elision]
    ] = False
    classes[apostrophes[~is_negation & ~is_elision]] = SPACE


@dataclass(frozen=True)
class Clauses:
    """The text index, token span and per-pattern match counts of each clause with at least one match.

    An empty line ends a paragraph. A single newline is treated as a space, so line wrapping does not affect matches.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    matches: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, insult_stems: Sequence[str]) -> Clauses:
        role_by_token = ROLES | PUNCTUATION_ROLES
        matcher = clause_machine()
        vocab_indices = (
            pc.index_in(
                tokens.distinct, pa.array(role_by_token.keys(), tokens.distinct.type)
            )
            .fill_null(-1)
            .to_numpy()
        )
        roles = np.array([*role_by_token.values(), Role.WORD], np.uint8)[vocab_indices]
        roles[(vocab_indices < 0) & (tokens.stem_numbers(insult_stems) >= 0)] = (
            Role.INSULT
        )
        roles = roles[tokens.uses]

        is_boundary = np.zeros(len(roles) + 1, bool)
        is_boundary[1:-1] = (roles[1:] == LINE_END) & (roles[:-1] == LINE_END)
        is_boundary[tokens.offsets] = True
        roles[_find_word_pairs(tokens, AFFIRMING_BIGRAMS, roles, is_boundary)[0]] = (
            Role.AFFIRMATION
        )
        roles[_find_word_pairs(tokens, ABBREVIATIONS, roles, is_boundary)[1]] = (
            Role.WORD
        )

        trigger_positions = np.flatnonzero(
            (roles == Role.INSULT.value) | (roles == Role.HARM.value)
        )
        is_symbol = ~pc.utf8_is_alnum(tokens.distinct).to_numpy(zero_copy_only=False)
        matches = []
        for start, end in zip(*_enclosing_spans(trigger_positions, is_boundary)[:2]):
            _pair_quotation_marks(
                roles,
                start + np.flatnonzero(roles[start:end] > LINE_END),
                tokens,
                is_symbol,
            )
            input_positions = start + np.flatnonzero(roles[start:end] < LINE_END)
            matches += [
                (input_positions[index], pattern)
                for index, pattern in matcher.matches(roles[input_positions].tolist())
            ]

        match_positions, patterns = np.array(matches, np.int64).reshape(-1, 2).T
        is_boundary[1:] |= roles == Role.STOP.value
        starts, ends, clause_indices = _enclosing_spans(match_positions, is_boundary)
        match_counts = np.zeros((len(starts), len(matcher.patterns)), np.int64)
        np.add.at(match_counts, (clause_indices, patterns), 1)
        return cls(tokens.owners(starts), starts, ends, match_counts)


def _find_word_pairs(
    tokens: Tokens,
    bigrams: Mapping[str, str],
    roles: np.ndarray,
    is_boundary: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return both token positions of each occurrence of `bigrams`, allowing a single newline between the tokens."""
    pairs = [
        (first, second)
        for first, next_words in bigrams.items()
        for second in next_words.split()
    ]
    words, pair_word_ids = np.unique(pairs, return_inverse=True)
    is_pair = np.zeros((len(words), len(words)), bool)
    is_pair[tuple(pair_word_ids.reshape(-1, 2).T)] = True

    word_ids = (
        pc.index_in(tokens.distinct, pa.array(words.tolist(), tokens.distinct.type))
        .fill_null(-1)
        .to_numpy()
    )
    positions = np.flatnonzero((word_ids >= 0)[tokens.uses])
    matched_ids = word_ids[tokens.uses[positions]]
    first_pos = positions[:-1]
    second_pos = positions[1:]
    is_adjacent = (
        (second_pos == first_pos + 1 + (roles[first_pos + 1] == LINE_END))
        & ~is_boundary[first_pos + 1]
        & ~is_boundary[second_pos]
    )
    is_match = is_adjacent & is_pair[matched_ids[:-1], matched_ids[1:]]
    return first_pos[is_match], second_pos[is_match]


def _enclosing_spans(
    positions: np.ndarray, is_boundary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the spans containing any of `positions`, and each position's span index."""
    boundaries = np.flatnonzero(is_boundary)
    end_indices, span_indices = np.unique(
        np.searchsorted(boundaries, positions, "right"), return_inverse=True
    )
    return boundaries[end_indices - 1], boundaries[end_indices], span_indices


def _pair_quotation_marks(
    roles: np.ndarray,
    quote_positions: np.ndarray,
    tokens: Tokens,
    is_symbol: np.ndarray,
) -> None:
    """Assign OPEN and CLOSE roles to a paragraph's outermost quotation mark pairs. Unmatched marks are ignored.

    A mark's neighbours are ranked word > symbol > whitespace. The mark opens a quote if its right neighbour ranks
    higher, closes one if its left neighbour ranks higher, and may do either on a tie.
    """
    stacks_by_kind: dict[int, list[int]] = {
        kind: [] for kind in PUNCTUATION_ROLES.values()
    }
    pairs = []
    for position in quote_positions.tolist():
        left_rank = (
            2 - is_symbol[tokens.uses[position - 1]]
            if tokens.is_attached[position]
            else 0
        )
        right_rank = (
            2 - is_symbol[tokens.uses[position + 1]]
            if tokens.is_attached[position + 1]
            else 0
        )
        stack = stacks_by_kind[roles[position]]
        if stack and left_rank >= right_rank:
            pairs.append((stack.pop(), position))
        elif left_rank <= right_rank:
            stack.append(position)
    last_closing = -1
    for opening, closing in sorted(pairs):
        if opening > last_closing:
            roles[opening], roles[closing], last_closing = (
                Role.OPEN,
                Role.CLOSE,
                closing,
            )
