"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match proposes tokens for every word. A token sequence is the correct encoding if and only if each
token encodes to itself and no merge would have crossed the boundary between adjacent tokens (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). All adjacent pairs are checked, and only words with an incompatible
pair fall back to step-by-step merging.

Tokens are identified here by symbol IDs in rank order: the 256 bytes, then one for each merge.
"""

import heapq
from collections.abc import Sequence

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, expand_run_lengths
from tillbook.llm.permutation import derive_key

_VALUE_BITS = 21
_MISSING_VALUE = 2**_VALUE_BITS - 1

# Words that fail verification are batched into padded grids of these widths; longer words are merged individually.
_GRID_WIDTHS = (6, 9, 12, 16, 24, 64)


class _IntHashMap:
    """An immutable integer hash map with vectorized lookups. Colliding keys are stored in a smaller overflow map."""

    _EMPTY, _CROWDED = -1, -2

    def __init__(self, keys: np.ndarray, values: np.ndarray, level: int = 0):
        self._bits = len(keys).bit_length() + 3
        self._multiplier = derive_key(level + 1)[0] | np.uint64(1)
        slots = self._slots(keys)
        collisions = np.bincount(slots)[slots] > 1
        self._entries = np.full(2**self._bits, self._EMPTY)
        self._entries[slots] = np.where(
            collisions, self._CROWDED, keys << _VALUE_BITS | values
        )
        self._behind = (
            _IntHashMap(keys[collisions], values[collisions], level + 1)
            if collisions.any()
            else None
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        entries = self._entries.take(self._slots(keys))
        # XOR with a matching key clears the high bits and leaves the value; a mismatch is at least _MISSING_VALUE.
        values = np.minimum(
            (entries ^ (keys << _VALUE_BITS)).view(np.uint64), _MISSING_VALUE
        ).view(np.int64)
        if len(collisions := np.flatnonzero(entries == self._CROWDED)):
            values[collisions] = self._behind(keys[collisions])
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * self._multiplier >> 64 - self._bits).view(
            np.int64
        )


class MergeTable:
    """A ranked list of BPE merges, each combining two earlier symbols into a new one."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self.spellings = [bytes([byte]) for byte in range(256)] + [
            left + right for left, right in merges
        ]
        symbol_ids = {token: symbol for symbol, token in enumerate(self.spellings)}
        pairs = [(byte, byte) for byte in range(256)] + [
            (symbol_ids[left], symbol_ids[right]) for left, right in merges
        ]
        self._left, self._right = np.array(pairs).T.copy()
        merged_ids = np.arange(256, len(pairs))
        if (
            len(symbol_ids) < len(pairs)
            or (np.maximum(self._left, self._right)[merged_ids] >= merged_ids).any()
        ):
            raise ValueError(
                "each token must come from one merge, which ranks after those of its parts"
            )
        self._lengths = np.array([len(token) for token in self.spellings])
        if self._lengths.sum() >= _MISSING_VALUE:
            raise ValueError("the vocabulary is too large")
        self._pairs = _IntHashMap(
            self._left[merged_ids] << _VALUE_BITS | self._right[merged_ids], merged_ids
        )
        self._trie = self._build_trie()

    def encode(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words at ``offsets`` in ``data``, returning per-word symbol counts and the symbols."""
        symbol_at = self.propose(offsets, data)
        invalid_words = self.failing_words(offsets, symbol_at)
        self._merge_exactly(
            offsets[invalid_words], np.diff(offsets)[invalid_words], data, symbol_at
        )
        positions = np.flatnonzero(symbol_at >= 0)
        return np.diff(np.searchsorted(positions, offsets)), symbol_at[positions]

    def propose(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match, returning the symbol that starts at each byte, or -1 if none does.

        Long words are split into windows that are matched in the same batch. This may invalidate a proposal, but
        never affects the final encoding.
        """
        width = _GRID_WIDTHS[-1]
        word_idx, window_idx = expand_run_lengths(-(-np.diff(offsets) // width))
        positions = offsets[word_idx] + width * window_idx
        stops = np.minimum(positions + width, offsets[word_idx + 1])
        symbol_at = np.full(len(data), -1)
        while len(positions):
            symbol_at[positions] = matches = self._longest_match(data, positions, stops)
            positions = positions + self._lengths[matches]
            active = np.flatnonzero(positions < stops)
            positions = positions[active]
            stops = stops[active]
        return symbol_at

    def failing_words(self, offsets: np.ndarray, symbol_at: np.ndarray) -> np.ndarray:
        """Return the indices of words whose proposed encoding contains an incompatible adjacent pair."""
        positions = np.flatnonzero(symbol_at >= 0)
        is_word_start = np.zeros(len(symbol_at), bool)
        is_word_start[offsets[:-1]] = True
        symbols = symbol_at[positions]
        is_word_start = is_word_start[positions]
        right_idx = np.flatnonzero(~is_word_start)
        incompatible_idx = right_idx[
            ~self._compatible(symbols[right_idx - 1], symbols[right_idx])
        ]
        return np.flatnonzero(
            np.bincount(np.cumsum(is_word_start)[incompatible_idx] - 1)
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs(left << _VALUE_BITS | right)

    def _build_trie(self) -> _IntHashMap:
        """Build a trie of the tokens that encode to themselves. A terminal node's ID is its token's symbol ID."""
        vocab_size = len(self.spellings)
        offsets = lengths_to_offsets(self._lengths)
        data = np.frombuffer(b"".join(self.spellings), np.uint8)
        symbol_at = np.full(len(data), -1)
        self._merge_exactly(offsets[:-1], self._lengths, data, symbol_at)
        reachable = np.flatnonzero(
            symbol_at[offsets[:-1]] == np.arange(vocab_size)
        ).tolist()
        nodes = {self.spellings[symbol]: symbol for symbol in reachable}
        prefixes = {
            token[:length] for token in nodes for length in range(2, len(token))
        }
        nodes |= {
            prefix: vocab_size + i
            for i, prefix in enumerate(sorted(prefixes - nodes.keys()))
        }
        transitions = [
            (nodes[path[:-1]] << 8 | path[-1], node)
            for path, node in nodes.items()
            if len(path) > 1
        ]
        return _IntHashMap(*np.array(transitions, np.int64).reshape(-1, 2).T.copy())

    def _longest_match(
        self, data: np.ndarray, positions: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        nodes = data[positions].astype(np.int64)
        matches = nodes.copy()
        match_idx = np.arange(len(nodes))
        while len(match_idx):
            positions = positions + 1
            nodes = self._trie(nodes << 8 | data.take(positions, mode="clip"))
            active = np.flatnonzero((nodes != _MISSING_VALUE) & (positions < stops))
            match_idx = match_idx[active]
            nodes = nodes[active]
            positions = positions[active]
            stops = stops[active]
            terminal = np.flatnonzero(nodes < len(self.spellings))
            matches[match_idx[terminal]] = nodes[terminal]
        return matches

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo each pair's merges in reverse order, checking that no cross-boundary merge would have applied first."""
        compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = _MISSING_VALUE
        while len(pair_idx):
            crosses_boundary = self._merged(left, right) < rank_limit
            compatible[pair_idx[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= 256)
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            # Equal-rank merges apply left to right, so a cross-boundary merge wins a tie with the right symbol.
            rank_limit = np.maximum(left, right + 1)
            undo_left = left > right
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return compatible

    def _merge_exactly(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        data: np.ndarray,
        symbol_at: np.ndarray,
    ) -> None:
        grid_ids = np.searchsorted(_GRID_WIDTHS, lengths)
        for grid_id, width in enumerate(_GRID_WIDTHS):
            word_idx = np.flatnonzero(grid_ids == grid_id)
            columns = np.arange(width + 1)
            in_word = columns < lengths[word_idx, None]
            positions = (starts[word_idx, None] + columns)[in_word]
            cells = np.full(in_word.shape, _MISSING_VALUE)
            cells[in_word] = data[positions]
            symbol_at[positions] = self._merge_rows(cells)[in_word]
        if len(long_words := np.flatnonzero(grid_ids == len(_GRID_WIDTHS))):
            merged_ids = range(256, len(self.spellings))
            pair_to_symbol = dict(
                zip(
                    zip(
                        self._left[merged_ids].tolist(),
                        self._right[merged_ids].tolist(),
                    ),
                    merged_ids,
                )
            )
            for start, stop in zip(
                starts[long_words], starts[long_words] + lengths[long_words]
            ):
                symbol_at[start:stop] = _merge_long_word(
                    data[start:stop].tolist(), pair_to_symbol
                )

    def _merge_rows(self, grid: np.ndarray) -> np.ndarray:
        """Apply each row's lowest-rank merge until none remain. Rows must end in padding; consumed cells become -1."""
        cells = grid.ravel()
        next_pos = np.arange(1, len(cells) + 1)
        prev_pos = np.arange(-1, len(cells) - 1)
        candidates = self._merged(cells, np.roll(cells, -1))
        rows = np.arange(len(grid))
        while len(rows):
            best = rows * grid.shape[1] + candidates.reshape(grid.shape).take(
                rows, axis=0
            ).argmin(axis=1)
            active = np.flatnonzero(candidates[best] != _MISSING_VALUE)
            rows, best = rows[active], best[active]
            symbol = candidates[best]
            consumed = next_pos[best]
            left, right = prev_pos[best], next_pos[consumed]
            cells[best], cells[consumed], candidates[consumed] = (
                symbol,
                -1,
                _MISSING_VALUE,
            )
            next_pos[best], prev_pos[right] = right, best
            candidates[best], candidates[left] = self._merged(
                symbol, cells[right]
            ), self._merged(cells[left], symbol)
        return grid


def _merge_long_word(
    symbols: list[int], pair_to_symbol: dict[tuple[int, int], int]
) -> list[int]:
    """Apply BPE merges to one word of any length using a min-heap of candidate merges. Consumed cells become -1."""
    cells = [*symbols, _MISSING_VALUE]
    next_pos = list(range(1, len(cells) + 1))
    prev_pos = list(range(-1, len(cells)))
    heap = [
        (pair_to_symbol[pair], pos)
        for pos, pair in enumerate(zip(cells, cells[1:]))
        if pair in pair_to_symbol
    ]
    heapq.heapify(heap)
    while heap:
        symbol, pos = heapq.heappop(heap)
        consumed = next_pos[pos]
        if pair_to_symbol.get((cells[pos], cells[consumed])) != symbol:
            continue
        cells[pos], cells[consumed] = symbol, -1
        next_pos[pos], prev_pos[next_pos[consumed]] = next_pos[consumed], pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if candidate := pair_to_symbol.get((cells[left], cells[right])):
                heapq.heappush(heap, (candidate, left))
    return cells[:-1]
