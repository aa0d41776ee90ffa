"""An adaptive context-mixing range coder for one block of token ids.

Three predictions are mixed for every id: the frequencies of all ids seen so far (order 0), and the
likeliest successor of the previous id (order 1) and of the previous two (order 2). Mixing weights
are learned online, separately for each confidence level. All arithmetic is on integers, so blocks
decode identically on any machine.

A block is split into *lanes* of consecutive ids. The lanes share the model, each has its own range
coder, and they advance in lockstep, so one step is a few vectorized operations on thousands of ids.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from postsieve.functions.ragged import lengths_to_offsets, concat_ranges
from postsieve.llm.tokens import ID_TYPE

# The header holds the magic bytes, id count, CRC-32 of the ids and compressed alphabet size. It is
# followed by the delta-encoded, deflated alphabet, each lane's word count, and the 32-bit words.
HEADER_FORMAT = "<4sQII"
MAGIC_BYTES = b"CMR1"
LENGTH_TYPE = np.dtype("<u2")
WORD_TYPE = np.dtype("<u4")

IDS_PER_LANE = 1024
WORD_BITS = 32
WEIGHT_BITS = 9
MAX_FREQUENCY_BITS = 21
ORDER_2_SLOTS = 2**18
ORDER_2_MULTIPLIER = 40_503
# Frequencies and weights are refreshed after 1, 2, 4, ... steps, and then at this interval.
REFRESH_INTERVAL_STEPS = 64

# A prediction is packed as 4 * symbol + confidence. The mixer state combines both predictors'
# confidences with whether they agree.
CONFIDENCE_BITS = 2
MAX_CONFIDENCE = 3
MIXER_STATES = 32


class CorruptBlockError(ValueError):
    """Raised when a block has invalid magic bytes or a checksum mismatch."""


def encode(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of ``ids`` as one self-contained block."""
    ids = np.asarray(ids, ID_TYPE)
    is_used = np.zeros(int(ids.max()) + 1, bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used)
    lanes, steps = _get_lane_shape(len(ids))
    symbols = np.zeros(lanes * steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
    symbols_by_step = np.ascontiguousarray(symbols.reshape(lanes, steps).T)

    model = _ProbabilityModel(len(alphabet), lanes)
    encoders = _Encoders(lanes, steps)
    for step in model.steps(steps):
        encoders.narrow(*model.interval(symbols_by_step[step]), model.bits)
        model.learn(symbols_by_step[step])

    alphabet_bytes = zlib.compress(np.diff(alphabet, prepend=0).astype(ID_TYPE))
    header = struct.pack(
        HEADER_FORMAT, MAGIC_BYTES, len(ids), zlib.crc32(ids), len(alphabet_bytes)
    )
    return b"".join([header, alphabet_bytes, *encoders.finish()])


def decode(block: bytes) -> np.ndarray:
    """Decode a block produced by :func:`encode` and return the original ids."""
    magic, num_ids, checksum, alphabet_nbytes = struct.unpack_from(HEADER_FORMAT, block)
    if magic != MAGIC_BYTES:
        raise CorruptBlockError("This is not a block of token ids.")
    body_start = struct.calcsize(HEADER_FORMAT) + alphabet_nbytes
    deltas = np.frombuffer(
        zlib.decompress(block[body_start - alphabet_nbytes : body_start]), ID_TYPE
    )
    alphabet = np.cumsum(deltas, dtype=ID_TYPE)
    lanes, steps = _get_lane_shape(num_ids)
    lengths = np.frombuffer(block, LENGTH_TYPE, lanes, body_start)
    words = np.frombuffer(block[body_start + lengths.nbytes :], WORD_TYPE)

    model = _ProbabilityModel(len(alphabet), lanes)
    decoders = _Decoders(lengths, words)
    ids_by_step = np.empty((steps, lanes), ID_TYPE)
    for step in model.steps(steps):
        symbols = model.symbols_at(decoders.targets(model.bits))
        decoders.narrow(*model.interval(symbols))
        model.learn(symbols)
        ids_by_step[step] = alphabet.take(symbols)

    ids = ids_by_step.T.ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids


def _get_lane_shape(num_ids: int) -> tuple[int, int]:
    lanes = -(-num_ids // IDS_PER_LANE)
    return lanes, -(-num_ids // lanes)


class _ContextPredictor:
    """Predicts the next symbol for each context by a running majority vote."""

    def __init__(self, num_contexts: int):
        self._entries = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._found = contexts, self._entries.take(contexts)
        self.guess, self.confidence = (
            self._found >> CONFIDENCE_BITS,
            self._found & MAX_CONFIDENCE,
        )

    def learn(self, symbols: np.ndarray) -> np.ndarray:
        """Update the votes with ``symbols`` and return a mask of the correct predictions."""
        is_correct = self.guess == symbols
        updated = (
            self._found
            + (is_correct & (self.confidence < MAX_CONFIDENCE))
            - ~is_correct
        )
        is_evicted = ~is_correct & (self.confidence == 0)
        updated += is_evicted * ((symbols << CONFIDENCE_BITS) - updated)
        # If lanes share a context, the last write wins: unlike indexing, `put` writes in order.
        self._entries.put(self._contexts, updated)
        return is_correct


class _ProbabilityModel:
    """Next-symbol distribution for each lane, as integer frequencies out of ``2 ** bits``.

    It mixes the weighted order-0 frequencies with point masses on the order-1 and order-2
    predictions.
    """

    def __init__(self, num_symbols: int, lanes: int):
        self._frequency_bits = min(num_symbols.bit_length() + 5, MAX_FREQUENCY_BITS)
        if num_symbols > 2**self._frequency_bits:
            raise ValueError(f"A block cannot hold {num_symbols:,} different ids.")
        self.bits = self._frequency_bits + WEIGHT_BITS
        self._counts = np.ones(num_symbols, np.int64)
        self._wins = np.tile([16, 1, 1], (MIXER_STATES, 1))
        self._order_1 = _ContextPredictor(num_symbols)
        self._order_2 = _ContextPredictor(ORDER_2_SLOTS)
        self._last = self._before_last = np.zeros(lanes, np.intp)

    def steps(self, count: int) -> Iterator[int]:
        """Yield ``count`` step indices, predicting before each. Call :meth:`learn` after each."""
        warmup_steps = [
            2**power for power in range(REFRESH_INTERVAL_STEPS.bit_length())
        ]
        refresh_steps = {
            *range(0, count, REFRESH_INTERVAL_STEPS),
            *(n for n in warmup_steps if n < count),
            count,
        }
        for start, end in pairwise(sorted(refresh_steps)):
            self._renew()
            self._symbols, self._outcomes = [], []
            for step in range(start, end):
                self._predict()
                yield step
            self._counts += np.bincount(
                np.concatenate(self._symbols), minlength=len(self._counts)
            )
            wins = np.bincount(
                np.concatenate(self._outcomes), minlength=self._wins.size
            )
            self._wins += wins.reshape(self._wins.shape)

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the cumulative frequency interval for each lane's symbol."""
        start = self._weight_0 * self._starts.take(symbols)
        size = self._weight_0 * self._frequencies.take(symbols)
        for predictor, mass in (
            (self._order_1, self._spike_1),
            (self._order_2, self._spike_2),
        ):
            start += mass * (predictor.guess < symbols)
            size += mass * (predictor.guess == symbols)
        return start.astype(np.uint64), size.astype(np.uint64)

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each cumulative frequency in ``targets``.

        Subtracting the point masses reduces this to a lookup in the order-0 table.
        """
        pred_1 = self._order_1.guess
        pred_2 = self._order_2.guess
        start_1 = self._weight_0 * self._starts.take(pred_1) + self._spike_2 * (
            pred_2 < pred_1
        )
        start_2 = self._weight_0 * self._starts.take(pred_2) + self._spike_1 * (
            pred_1 <= pred_2
        )
        preceding_mass = np.minimum(np.maximum(targets - start_1, 0), self._spike_1)
        preceding_mass += np.minimum(np.maximum(targets - start_2, 0), self._spike_2)
        if self._owners is None:
            symbols = np.arange(len(self._frequencies), dtype=np.int32)
            self._owners = np.repeat(symbols, self._frequencies)
        return self._owners.take(
            (targets - preceding_mass) // self._weight_0, mode="clip"
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Record each lane's symbol and credit the highest order that predicted it."""
        best_order = np.maximum(
            self._order_1.learn(symbols), np.int8(2) * self._order_2.learn(symbols)
        )
        self._before_last, self._last = self._last, symbols.astype(np.intp)
        self._symbols.append(self._last)
        self._outcomes.append(self._state * 3 + best_order)

    def _predict(self) -> None:
        order_1, order_2 = self._order_1, self._order_2
        order_1.look_up(self._last)
        order_2.look_up(
            (self._before_last * ORDER_2_MULTIPLIER + self._last) & (ORDER_2_SLOTS - 1)
        )
        confidences = (order_1.confidence << CONFIDENCE_BITS) + order_2.confidence
        self._state = (2 * confidences + (order_1.guess == order_2.guess)).astype(
            np.intp
        )
        self._weight_0, self._spike_1, self._spike_2 = (
            w.take(self._state) for w in self._weights
        )

    def _renew(self) -> None:
        self._frequencies = _quantize_frequencies(self._counts, self._frequency_bits)
        self._starts, self._owners = (
            lengths_to_offsets(self._frequencies).astype(np.int32),
            None,
        )
        self._weights = np.ascontiguousarray(
            _quantize_frequencies(self._wins, WEIGHT_BITS).T
        )
        self._weights[1:] <<= self._frequency_bits


def _quantize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale ``counts`` along the last axis to at least 1 each and at most ``2 ** bits`` in sum."""
    budget = 2**bits - counts.shape[-1]
    return (1 + counts * budget // counts.sum(axis=-1, keepdims=True)).astype(np.int32)


class _Encoders:
    """One range encoder per lane. Each maintains a 64-bit range and emits 32-bit words."""

    def __init__(self, lanes: int, steps: int):
        self._low = np.zeros(lanes, np.uint64)
        self._range = np.full(lanes, 2**64 - 1, np.uint64)
        self._words = np.zeros(lanes * (steps + 2), WORD_TYPE)
        self._firsts = np.arange(lanes) * (steps + 2)
        self._next = self._firsts.copy()

    def narrow(self, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        unit = self._range >> bits
        low = self._low + unit * start
        carry_indices = self._next.take(np.flatnonzero(low < self._low)) - 1
        while len(carry_indices):
            self._words[carry_indices] += 1
            carry_indices = carry_indices[self._words[carry_indices] == 0] - 1
        self._low, self._range = low, unit * size
        self._shift_out(np.flatnonzero(self._range < 2**WORD_BITS))

    def finish(self) -> tuple[bytes, bytes]:
        """Flush the encoders and return the per-lane word counts and the encoded words."""
        for _ in range(2):
            self._shift_out(np.arange(len(self._low)))
        lengths = self._next - self._firsts
        words = self._words[concat_ranges(self._firsts, lengths)]
        return lengths.astype(LENGTH_TYPE).tobytes(), words.tobytes()

    def _shift_out(self, lanes: np.ndarray) -> None:
        self._words[self._next[lanes]] = self._low[lanes] >> WORD_BITS
        self._next[lanes] += 1
        self._low[lanes] <<= WORD_BITS
        self._range[lanes] <<= WORD_BITS


class _Decoders:
    """Per-lane decoders for :class:`_Encoders`. Each tracks its code's offset within the range."""

    def __init__(self, lengths: np.ndarray, words: np.ndarray):
        self._words = words
        self._next = lengths_to_offsets(lengths)[:-1]
        self._code, self._range = np.zeros((2, len(lengths)), np.uint64)
        for _ in range(2):
            self._shift_in(np.arange(len(lengths)))
        self._range[:] = 2**64 - 1

    def targets(self, bits: int) -> np.ndarray:
        """Return the cumulative frequency, out of ``2 ** bits``, that each lane's code maps to."""
        self._unit = self._range >> bits
        return (self._code // self._unit).astype(np.int32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self._code -= self._unit * start
        self._range = self._unit * size
        self._shift_in(np.flatnonzero(self._range < 2**WORD_BITS))

    def _shift_in(self, lanes: np.ndarray) -> None:
        words = self._words.take(self._next[lanes], mode="clip")
        self._next[lanes] += 1
        self._code[lanes] = self._code[lanes] << WORD_BITS | words
        self._range[lanes] <<= WORD_BITS
