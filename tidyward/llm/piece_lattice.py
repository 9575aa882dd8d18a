"""A SentencePiece BPE model represented as a weighted lattice, with vectorised search over batches of strings.

An edge is a piece at a position. Its weight is the piece's score if BPE would leave it and the preceding piece
unchanged, and negative infinity otherwise. A sequence is the BPE encoding of its text if and only if this holds for
every adjacent pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The best max-plus path is
therefore the model's own encoding, and at most one piece can end at each position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
from sentencepiece import SentencePieceProcessor

from tidyward.llm.arrays import RaggedArray, iter_bounded_slices, lengths_to_offsets
from tidyward.llm.words import WordCache, EncodedWords

# The model's space marker. It never follows a different character within a piece, so every path has a boundary there.
SPACE_MARKER = "▁"

CHARACTERS_PER_SEARCH = 2**19
_PAIR_SLOTS = 2_097_143


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class _Trie:
    """A trie of the pieces, stored as a sorted table of (parent node, character) transitions."""

    def __init__(self, ids: dict[str, int]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = [
            node_by_prefix[prefix[:-1]] << 21 | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        self._steps = np.array([-1, *transitions, 2**62])
        self._piece_at = np.array([ids.get(prefix, -1) for prefix in prefixes])

    def matches(
        self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For lengths 1, 2, ..., yield the indices into ``starts`` and piece ids of matches that fit within ``ends``."""
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        while len(active):
            transitions = nodes << 21 | text[starts[active] + length]
            nodes = np.searchsorted(self._steps, transitions)
            exists = self._steps[nodes] == transitions
            piece_ids = self._piece_at[np.minimum(nodes, len(self._piece_at) - 1)]
            is_match = exists & (piece_ids >= 0)
            yield active[is_match], piece_ids[is_match]
            length += 1
            exists &= starts[active] + length < ends[active]
            active, nodes = active[exists], nodes[exists]


class Lattice:
    """The piece lattice of one model. Only the model bytes are broadcast; workers build their tables on first use."""

    def __init__(self, model: bytes) -> None:
        self._model = model
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        all_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self.pieces = [
            (
                ""
                if any(check(i) for check in special_checks)
                else processor.id_to_piece(i)
            )
            for i in all_ids
        ]
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if piece}
        # The unknown piece represents any single out-of-vocabulary character, and also the start of a text.
        self.unknown = processor.unk_id()
        self.lengths = np.array([len(piece) or 1 for piece in self.pieces])
        self.longest = int(self.lengths.max())
        self._scores = np.array([processor.get_score(i) for i in all_ids])
        self._score_of = {
            piece: processor.get_score(i) for piece, i in self.ids.items()
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._trie = _Trie(self.ids)
        self._pairs = np.full(_PAIR_SLOTS, -1)
        self._words = WordCache()

    def __reduce__(self) -> tuple:
        return Lattice, (self._model,)

    def check(self) -> None:
        """Raise unless the lattice matches the model's encoding. Requires BPE with byte fallback, split at spaces."""
        probe = (
            " ".join(
                "".join(self.pieces[i :: len(self.pieces) // 3]) for i in range(500)
            )
            + "\U0010fffd"
        )
        ids = self.encode(
            self.normalize(RaggedArray.of_bytes([probe.encode()]))
        ).values.tolist()
        if ids != self.processor.encode(probe) or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.ids
        ):
            raise ValueError(
                "only BPE models with byte fallback that split at spaces are supported"
            )

    def normalize(self, texts: RaggedArray) -> RaggedArray:
        """Apply the model's normalizer to each text, replacing spaces with the space marker."""
        strings = (
            text.decode(errors="replace") for text in texts.to_binary().to_pylist()
        )
        return RaggedArray.of_bytes(
            [self.processor.normalize(text).encode() for text in strings]
        )

    def encode(self, normalized: RaggedArray) -> RaggedArray:
        """Return the best path's ids for each text. Pieces never span words, so each distinct word is searched once."""
        data = normalized.values
        first, second, third = SPACE_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        words = EncodedWords.cut(
            normalized, marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]
        )
        return words.spell(self._words.ids(words.distinct, self._segment))

    def decode(self, ids: RaggedArray) -> list[bytes]:
        """Decode each list of ids to UTF-8 bytes."""
        joined = (
            self._surfaces.take(ids.values).joined(ids.offsets).to_binary().to_pylist()
        )
        return list(map(self._finish, joined, np.split(ids.values, ids.offsets[1:-1])))

    def _finish(self, text: bytes, ids: np.ndarray) -> bytes:
        """Strip the dummy prefix. Fall back to the processor for no ids, a leading special piece or invalid UTF-8."""
        if (
            len(ids)
            and self.pieces[ids[0]]
            and text.decode(errors="ignore").encode() == text
        ):
            return text.removeprefix(self._added_prefix)
        return self.processor.decode(ids.tolist()).encode()

    @cached_property
    def _added_prefix(self) -> bytes:
        return b" " if self.processor.normalize("a").startswith(SPACE_MARKER) else b""

    @cached_property
    def _surfaces(self) -> RaggedArray:
        texts = (
            piece.replace(SPACE_MARKER, " ") or self.processor.decode([i])
            for i, piece in enumerate(self.pieces)
        )
        surfaces = [text.encode() for text in texts]
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        return RaggedArray.of_bytes(surfaces)

    def forward(
        self, strings: Sequence[str], previous_ids: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return the best score and last piece id for every prefix of each string, given the piece that precedes it."""
        text = _code_points("\0".join(strings) + "\0")
        offsets = lengths_to_offsets(np.array([len(string) + 1 for string in strings]))
        scores = np.full(len(text), -np.inf)
        last_ids = np.full(len(text), self.unknown)
        positions, ends = offsets[:-1], offsets[1:] - 1
        scores[positions], last_ids[positions] = 0, previous_ids
        while (unfinished := positions < ends).any():
            positions = positions[unfinished]
            ends = ends[unfinished]
            reachable = scores[positions] > -np.inf
            starts = positions[reachable]
            edges = list(self._trie.matches(text, starts, ends[reachable]))
            if edges:
                single_char_ids = np.full(len(starts), self.unknown)
                single_char_ids[edges[0][0]] = edges[0][1]
                edges[0] = np.arange(len(starts)), single_char_ids
                start_indices, piece_ids = map(np.concatenate, zip(*edges))
                sources = starts[start_indices]
                targets = sources + self.lengths[piece_ids]
                totals = scores[sources] + self._weights(last_ids[sources], piece_ids)
                improved = np.flatnonzero(totals > scores[targets])
                scores[targets[improved]], last_ids[targets[improved]] = (
                    totals[improved],
                    piece_ids[improved],
                )
            positions = positions + 1
        return RaggedArray(scores, offsets), last_ids

    def _weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the weight of each ``right`` piece after ``left``, using a direct-mapped cache of pair validity."""
        pairs = left * len(self.pieces) + right
        slots = pairs % _PAIR_SLOTS
        cache_entries = self._pairs[slots]
        if len(cache_misses := np.flatnonzero(cache_entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            is_valid = [
                self._stay_apart(*divmod(pair, len(self.pieces)))
                for pair in new_pairs.tolist()
            ]
            self._pairs[slots[cache_misses]] = cache_entries[cache_misses] = (
                new_pairs << 1 | is_valid
            )[inverse]
        return np.where(cache_entries & 1, self._scores[right], -np.inf)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE (highest score first, leftmost on ties) reproduces the two pieces from their characters."""
        expected = [piece for piece in (self.pieces[left], self.pieces[right]) if piece]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            merge_scores = [
                self._score_of.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                break
            position = merge_scores.index(best_score)
            symbols[position] += symbols.pop(position + 1)
        return symbols == expected

    def _segment(self, encoded_words: list[bytes]) -> RaggedArray:
        words = [word.decode() for word in encoded_words]
        slices = iter_bounded_slices(
            np.array(list(map(len, words))), CHARACTERS_PER_SEARCH, len(words)
        )
        paths = [self._backtrace(words[batch_slice]) for batch_slice in slices]
        lengths = np.concatenate([path.lengths for path in paths])
        return RaggedArray(
            np.concatenate([path.values for path in paths]).astype(np.int32),
            lengths_to_offsets(lengths),
        )

    def _backtrace(self, words: list[str]) -> RaggedArray:
        """Return the best path through each word, using byte fallback for unknown characters."""
        (_, offsets), last_ids = self.forward(words, np.full(len(words), self.unknown))
        n_ids = np.zeros(len(last_ids), np.int64)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while (unfinished := positions > starts).any():
            starts = starts[unfinished]
            positions = positions[unfinished]
            n_ids[positions] = 1
            positions = positions - self.lengths[last_ids[positions]]
        unknown_positions = np.flatnonzero((n_ids == 1) & (last_ids == self.unknown))
        unknown_chars = _code_points("\0".join(words))[unknown_positions - 1]
        n_ids[unknown_positions] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(last_ids, n_ids)
        ids[ids == self.unknown] = self._byte_ids[
            list(unknown_chars.tobytes().decode("utf-32-le").encode())
        ]
        return RaggedArray(ids, lengths_to_offsets(n_ids)[offsets])
