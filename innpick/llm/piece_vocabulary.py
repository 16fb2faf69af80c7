"""Per-task SentencePiece model wrapper providing boundary states, transfer matrices and lookups.

The state at a chunk boundary is the piece containing the first character after it. Between an entry
and an exit state, the only segmentation that can appear in the full text's encoding is the one the
model produces for that substring in isolation, and only if it starts and ends with those exact
pieces. For unigram models this follows from the principle of optimality, and the scores select
among the feasible paths. For BPE models, a sequence is the encoding if and only if every adjacent
pair is the encoding of its own text (Berglund and van der Merwe, 2023), so only one path is
feasible. In both cases, chunked encoding yields the same ids as encoding the full text.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from innpick.llm.words import flatten_to_bytes, lengths_to_offsets, sorted_distinct

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

# When appended to a serialised model, this protobuf overrides two normaliser settings (field 3):
# it disables the dummy prefix space (field 3) and extra whitespace removal (field 4).
_IDENTITY_NORMALISER_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_WORD_START = re.compile(f"(?<=[^{SPACE_MARK}]){SPACE_MARK}")
_LAST_WORD_START = re.compile(f"(?s).*[^{SPACE_MARK}](?={SPACE_MARK})")


class PieceVocabulary:
    """A loaded SentencePiece model with byte fallback. Texts must come from :meth:`normalise`."""

    def __init__(self, model: bytes):
        self._whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._stretch = sentencepiece.SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALISER_SPEC
        )
        ids = list(range(self._whole.vocab_size()))
        pieces = self._whole.id_to_piece(ids)
        is_byte = [self._whole.is_byte(i) for i in ids]
        if not any(is_byte):
            raise ValueError(
                "the model must have byte fallback, or encoding would lose text"
            )
        is_special = [
            self._whole.is_control(i) or self._whole.is_unknown(i) for i in ids
        ]
        self._pieces = {pieces[i] for i in ids if not is_byte[i] and not is_special[i]}
        self._lengths = [1 if is_byte[i] else len(pieces[i]) for i in ids]
        self._scores = np.array(self._whole.get_score(ids))
        self._spellings = pa.array(
            [self._spelling(i, pieces[i]) for i in ids], pa.binary()
        )
        self._words_are_apart = not any(map(_WORD_START.search, self._pieces))
        self._adds_space = self.normalise("a").startswith(SPACE_MARK)
        self.longest_piece = max(map(len, self._pieces))

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation, replacing spaces with the whitespace marker."""
        return self._whole.normalize(text)

    def segment(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids.

        If no piece crosses a word boundary, each distinct word is encoded only once.
        """
        data, offsets = flatten_to_bytes(texts)
        boundaries = (
            np.append(offsets, _find_word_starts(data))
            if self._words_are_apart
            else offsets
        )
        boundaries = sorted_distinct(boundaries)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encodings = self._stretch.encode(words.dictionary.to_pylist(), num_threads=1)
        encoding_offsets = lengths_to_offsets(
            np.fromiter(map(len, encodings), np.int64)
        ).astype(np.int32)
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        ids_by_word = pa.ListArray.from_arrays(encoding_offsets, ids).take(
            words.indices
        )
        text_offsets = ids_by_word.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(text_offsets, ids_by_word.values)

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text; see :meth:`SentencePieces.decode`."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._whole.unk_id(),
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        ).astype(np.int32)
        pieces = pa.ListArray.from_arrays(
            offsets, self._spellings.take(valid_ids), mask=ids.is_null()
        )
        dummy_prefix = b" " * self._adds_space
        texts = [
            (
                None
                if data is None
                else data.removeprefix(dummy_prefix).decode(errors="replace")
            )
            for data in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def transfer_matrix(
        self, left_context: str, chunk: str, right_context: str
    ) -> tuple[list[int], np.ndarray]:
        """Return each entry state's lookback distance and the matrix of entry-to-exit scores.

        ``left_context`` and ``right_context`` are as long as the longest piece, and empty at the
        start and end of a text respectively. Scores omit a term common to all entry states.
        """
        chunk = self._without_inner_words(chunk)
        text = left_context + chunk + right_context
        boundary = len(left_context) + len(chunk)
        entry_states = (
            self._states(text, len(left_context)) if left_context else [(0, None)]
        )
        exit_states = (
            self._states(text, boundary) if right_context else [(None, boundary)]
        )
        starts = {start for start, _ in entry_states}
        ends = {end for _, end in exit_states}
        row_index, column_index = (
            {state: i for i, state in enumerate(x)} for x in (entry_states, exit_states)
        )
        matrix = np.full((len(entry_states), len(exit_states)), -np.inf)
        for start in starts:
            for end in ends:
                ids = self._stretch.encode(text[start:end])
                entry_state = start, (
                    start + self._lengths[ids[0]] if left_context else None
                )
                exit_state = (
                    end - self._lengths[ids[-1]] if right_context else None
                ), end
                if entry_state in row_index and exit_state in column_index:
                    matrix[row_index[entry_state], column_index[exit_state]] = (
                        self._scores[ids[bool(left_context) :]].sum()
                    )
        return [len(left_context) - start for start, _ in entry_states], matrix

    def _states(self, text: str, boundary: int) -> list[tuple[int, int]]:
        """Return the span of each piece that could contain the character after the boundary."""
        return [
            (start, end)
            for start in range(boundary, max(boundary - self.longest_piece, -1), -1)
            for end in range(
                boundary + 1, min(start + self.longest_piece, len(text)) + 1
            )
            if end - start == 1 or text[start:end] in self._pieces
        ]

    def _without_inner_words(self, chunk: str) -> str:
        first_match = _WORD_START.search(chunk) if self._words_are_apart else None
        if first_match is None:
            return chunk
        return (
            chunk[: first_match.start()] + chunk[_LAST_WORD_START.match(chunk).end() :]
        )

    def _spelling(self, piece_id: int, piece: str) -> bytes:
        if self._whole.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if self._whole.is_control(piece_id) or self._whole.is_unknown(piece_id):
            return self._whole.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of whitespace markers that do not directly follow another marker."""
    marker = SPACE_MARK.encode()
    offsets = np.flatnonzero(data[:-2] == marker[0])
    offsets = offsets[
        (data[offsets + 1] == marker[1]) & (data[offsets + 2] == marker[2])
    ]
    return offsets[np.diff(offsets, prepend=-len(marker) - 1) != len(marker)]
