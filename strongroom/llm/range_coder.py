"""Arithmetic coding of a block of token ids using an adaptive mixture of order-0, -1 and -2 context models.

The block is split into thousands of equal-length lanes. Each lane has its own range coder, and all lanes advance
in lockstep, so each step takes only a few numpy calls. They share a model that is reset for every block:

- Order 0 counts ids, and order 1 counts the ids that follow each frequent id. Order 1 is interpolated with
  order 0, weighted by its observation count, to give one cumulative frequency table per context.
- Order 2 predicts the id that last followed each pair of ids. That prediction gets extra weight in the mixture,
  learned from the hit rate of predictions with the same number of consecutive hits.

Only the block's alphabet is stored. The decoder rebuilds the rest of the model from the ids decoded so far.
"""

import struct

import numpy as np

from strongroom.llm.arrays import lengths_to_offsets

_HEADER = struct.Struct("<II")
_MAX_STEPS = 512
_TABLE_TOTAL = 1 << 20
_MAX_TABLE_CELLS = 1 << 19
_ORDER_0_WEIGHT = 64.0
_MAX_GUESS_WEIGHT = 63 * _TABLE_TOTAL
_GUESS_SLOTS = 1 << 18
_GUIDE_SHIFT = 9
_SEARCH_STEPS = [np.int32(1 << bit) for bit in reversed(range(_GUIDE_SHIFT))]
# Each lane's range stays between 30 and 62 bits. Below that, it is renormalized by shifting out 32 bits.
_MIN_RANGE = 1 << 30
_FULL_RANGE = 1 << 62


def encode(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids.

    The output contains a header, the alphabet in descending frequency order, the lane lengths and the lane data.
    """
    frequencies = np.bincount(ids)
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    if len(alphabet) > _TABLE_TOTAL // 2:
        raise ValueError(f"a block takes at most {_TABLE_TOTAL // 2} different ids")
    id_to_symbol = np.zeros(len(frequencies), np.int32)
    id_to_symbol[alphabet] = np.arange(len(alphabet))
    model = _Model(len(ids), len(alphabet))
    padded = np.zeros(model.lanes * model.steps, np.int32)
    id_to_symbol.take(ids, out=padded[: len(ids)], mode="clip")

    low = np.zeros(model.lanes, np.int64)
    width = np.full(model.lanes, _FULL_RANGE)
    emitted_digits = []
    for symbols in np.ascontiguousarray(padded.reshape(model.lanes, model.steps).T):
        scale = width // model.predict()
        start, size = model.accept(symbols)
        low += scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        renorm_low = low.take(renorm_lanes)
        emitted_digits.append((renorm_lanes, renorm_low >> 30))
        low[renorm_lanes] = (renorm_low & _MIN_RANGE - 1) << 32
        width[renorm_lanes] <<= 32
    emitted_digits.append((np.arange(model.lanes), (low + _MIN_RANGE - 1) >> 30))

    lengths, digits = _assemble_lanes(emitted_digits)
    parts = alphabet.astype("<u4"), lengths.astype("<u2"), digits.astype("<u4")
    return _HEADER.pack(len(ids), len(alphabet)) + b"".join(
        part.tobytes() for part in parts
    )


def decode(block: bytes) -> np.ndarray:
    """Decompress a block produced by `encode` into the original token ids."""
    count, alphabet_size = _HEADER.unpack_from(block)
    model = _Model(count, alphabet_size)
    alphabet = np.frombuffer(block, "<u4", alphabet_size, _HEADER.size)
    lengths = np.frombuffer(block, "<u2", model.lanes, _HEADER.size + alphabet.nbytes)
    payload = np.frombuffer(
        block, "<u4", offset=_HEADER.size + alphabet.nbytes + lengths.nbytes
    )
    # Zero-pad each lane, as it reads up to two digits past its end. Its 62-bit window ends two bits before a digit boundary.
    digits = np.insert(
        payload, np.repeat(lengths_to_offsets(lengths)[1:], 2), 0
    ).astype(np.int64)
    refills = ((digits[:-1] & 3) << 30 | digits[1:] >> 2).astype(np.uint32)
    cursor = lengths_to_offsets(lengths + 2)[:-1] + 1

    code = digits[cursor - 1] << 30 | digits[cursor] >> 2
    width = np.full(model.lanes, _FULL_RANGE)
    decoded = np.empty((model.steps, model.lanes), "<u4")
    for step in range(model.steps):
        scale = width // model.predict()
        symbols = model.symbols_at((code // scale).astype(np.int32))
        start, size = model.accept(symbols)
        code -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        read_offsets = cursor.take(renorm_lanes)
        code[renorm_lanes] = code.take(renorm_lanes) << 32 | refills.take(read_offsets)
        cursor[renorm_lanes] = read_offsets + 1
        width[renorm_lanes] <<= 32
        decoded[step] = alphabet.take(symbols)
    return decoded.T.ravel()[:count]


def _assemble_lanes(
    emitted_digits: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Group the emitted digits by lane and propagate carries. Return the lane lengths and the digits."""
    lengths = np.bincount(np.concatenate([lanes for lanes, _ in emitted_digits]))
    cursor = lengths_to_offsets(lengths)
    digits = np.empty(cursor[-1], np.int64)
    for lanes, values in emitted_digits:
        digits[cursor[lanes]] = values
        cursor[lanes] += 1
    carry_indices = np.flatnonzero(digits >> 32)
    while len(carry_indices):
        digits[carry_indices] -= 1 << 32
        digits[carry_indices - 1] += 1
        carry_indices = carry_indices[digits[carry_indices - 1] >> 32 > 0] - 1
    return lengths, digits


class _Model:
    """The adaptive model shared by all lanes. Symbols are indices into the frequency-sorted alphabet.

    In each step, call `predict` first and `accept` last.
    """

    def __init__(self, count: int, alphabet_size: int):
        self.lanes = -(-count // _MAX_STEPS)
        self.steps = -(-count // self.lanes)
        self._size = alphabet_size
        # Ids too rare to have their own order-1 context share the last one.
        num_contexts = max(
            1, min(alphabet_size, min(count // 4, _MAX_TABLE_CELLS) // alphabet_size)
        )
        self._row_after = (
            np.minimum(np.arange(alphabet_size, dtype=np.int32), num_contexts - 1)
            * alphabet_size
        )
        self._counts = np.zeros((num_contexts, alphabet_size), np.int64)
        self._cumulative = np.zeros(self._counts.size + 1, np.int32)
        self._uncounted = [np.empty(0, np.int64)]
        # Each order-2 slot stores the predicted symbol in its high bits and the hit streak in its low two bits.
        self._slots = np.zeros(_GUESS_SLOTS, np.int32)
        self._surplus, self._misses = np.zeros((2, 4), np.int64)
        self._guess_weights = np.zeros(4, np.int32)
        self._previous = self._row = self._slot = np.zeros(self.lanes, np.int32)
        self._step = 0
        self._blend()

    def predict(self) -> np.ndarray:
        """Mix the predictions for each lane's next symbol, and return their total weight."""
        entries = self._slots.take(self._slot)
        self._guess, self._streak = entries >> 2, entries & 3
        self._guess_weight = self._guess_weights.take(self._streak)
        return (self._guess_weight + _TABLE_TOTAL).astype(np.int64)

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative frequency interval contains each lane's target."""
        guess_start = self._cumulative.take(self._row + self._guess)
        targets = targets + (guess_start & -_TABLE_TOTAL)
        targets -= np.minimum(np.maximum(targets - guess_start, 0), self._guess_weight)
        if self._guide is None:
            # Map each bucket of targets to its first table cell. Only rare symbols need a further binary search.
            buckets_per_cell = np.diff(
                (self._cumulative + (1 << _GUIDE_SHIFT) - 1) >> _GUIDE_SHIFT
            )
            cells = np.flatnonzero(buckets_per_cell > 0)
            self._guide = np.repeat(cells.astype(np.int32), buckets_per_cell[cells])
        cells = self._guide.take(targets >> _GUIDE_SHIFT)
        unresolved = np.flatnonzero(self._cumulative[1:].take(cells) <= targets)
        candidates = cells.take(unresolved)
        search_keys = targets.take(unresolved)
        for step in _SEARCH_STEPS:
            candidates += step * (
                self._cumulative.take(candidates + step, mode="clip") <= search_keys
            )
        cells[unresolved] = candidates
        return cells - self._row

    def accept(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, and update the model with the symbols."""
        cells = (self._row + symbols).astype(np.int64)
        is_hit = symbols == self._guess
        cumulative_low = self._cumulative.take(cells)
        hits = is_hit.astype(np.int32)
        start = (cumulative_low & _TABLE_TOTAL - 1) + self._guess_weight * (
            self._guess < symbols
        )
        size = (
            self._cumulative[1:].take(cells)
            - cumulative_low
            + self._guess_weight * hits
        )

        self._step += 1
        self._uncounted.append(cells)
        self._slots[self._slot] = symbols << 2 | np.minimum(self._streak + 1, 3 * hits)
        if self._step % 8 == 0:
            self._weigh_guesses(is_hit)
        if self._step.bit_count() == 1 and 1 < self._step < self.steps:
            self._blend()
        self._slot = ((self._previous * 40_503 + symbols) & _GUESS_SLOTS - 1).astype(
            np.int64
        )
        self._previous, self._row = symbols, self._row_after.take(symbols)
        return start.astype(np.int64), size.astype(np.int64)

    def _weigh_guesses(self, is_hit: np.ndarray) -> None:
        """Calibrate the weight for each streak length so the mixture's expected hit rate matches the recent one."""
        cells = self._row + self._guess
        residuals = is_hit * _TABLE_TOTAL - (
            self._cumulative[1:][cells] - self._cumulative[cells]
        )
        self._surplus += (
            np.bincount(self._streak, residuals, 4).astype(np.int64)
            - self._surplus // 8
        )
        self._misses += (
            np.bincount(self._streak[~is_hit], minlength=4) - self._misses // 8
        )
        self._guess_weights = np.clip(
            self._surplus // (self._misses + 1), 0, _MAX_GUESS_WEIGHT
        )

    def _blend(self) -> None:
        """Rebuild the cumulative frequency tables, giving every symbol a weight of at least 1.

        Called each time the number of observed symbols doubles.
        """
        np.add.at(self._counts.reshape(-1), np.concatenate(self._uncounted), 1)
        order_0 = 2 * self._counts.sum(axis=0) + 1
        interpolated = self._counts + order_0 * (_ORDER_0_WEIGHT / order_0.sum())
        interpolated *= (_TABLE_TOTAL - self._size) / (
            self._counts.sum(axis=1, keepdims=True) + _ORDER_0_WEIGHT
        )
        weights = interpolated.astype(np.int32) + 1
        weights[:, 0] += _TABLE_TOTAL - weights.sum(axis=1, dtype=np.int32)
        np.cumsum(weights, dtype=np.int32, out=self._cumulative[1:])
        self._uncounted, self._guide = [], None
