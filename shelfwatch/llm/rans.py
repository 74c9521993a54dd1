"""A static, interleaved range asymmetric numeral system (rANS) codec (Duda, 2013; Giesen, 2014).

Symbol ``i`` of a block is assigned to lane ``i mod lanes``. All lanes advance in one vectorised step
and share a stream of 32-bit words. A checkpoint stores the lane states and stream offset at the
start of each segment, so segments can be decoded and verified independently.
"""

import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A lane's state stays between 2**31 and 2**63.
LOWEST_STATE = 2**31
MAX_LANES = 2048
STEPS_PER_SEGMENT = 256


class EncodedBlock(NamedTuple):
    """A block of encoded symbols. Each segment has one 64-bit state per lane, a word offset and a CRC-32."""

    n_tokens: int
    lanes: int
    states: bytes
    offsets: list[int]
    checksums: list[int]
    stream: bytes


BLOCK_FIELDS = """n_tokens bigint, lanes int, states binary, offsets array<bigint>, checksums array<bigint>,
    stream binary"""


def quantise(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to a power of two, with a minimum of 1 for each observed symbol."""
    observed = counts > 0
    n_slots = 2 ** (int(observed.sum()).bit_length() + 5)
    frequencies = observed + (
        counts / max(counts.sum(), 1) * (n_slots - observed.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += n_slots - frequencies.sum()
    return frequencies


@dataclass(frozen=True)
class Coder:
    """Block encoder and decoder for a fixed frequency table."""

    frequencies: np.ndarray
    starts: np.ndarray
    symbol_of_slot: np.ndarray
    precision: int

    @classmethod
    def of(cls, frequencies: np.ndarray) -> "Coder":
        """Build a coder from the frequencies returned by ``quantise``."""
        symbol_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )
        freqs_u64 = frequencies.astype(np.uint64)
        return cls(
            freqs_u64,
            np.cumsum(freqs_u64) - freqs_u64,
            symbol_of_slot,
            len(symbol_of_slot).bit_length() - 1,
        )

    def encode(self, symbols: np.ndarray) -> EncodedBlock:
        """Encode the symbols in reverse so that they decode in their original order."""
        frequencies = self.frequencies[symbols]
        starts = self.starts[symbols]
        if not frequencies.all():
            raise ValueError("a symbol is missing from the frequency table")
        lanes = min(len(symbols) // STEPS_PER_SEGMENT + 1, MAX_LANES)
        segment_size = lanes * STEPS_PER_SEGMENT
        states = np.full(lanes, LOWEST_STATE, np.uint64)
        chunks, checkpoints, words_written = [], [], 0
        for i in reversed(range(0, len(symbols), lanes)):
            frequency = frequencies[i : i + lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - self.precision))
            chunks.append(state[renorm_lanes].astype("<u4").tobytes())
            words_written += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self.precision) + remainder + starts[i : i + lanes]
            if i % segment_size == 0:
                checkpoints.insert(0, (states.astype("<u8").tobytes(), words_written))
        return EncodedBlock(
            len(symbols),
            lanes,
            b"".join(saved_states for saved_states, _ in checkpoints),
            [words_written - words_remaining for _, words_remaining in checkpoints],
            [
                zlib.crc32(symbols[i : i + segment_size].astype("<u4"))
                for i in range(0, len(symbols), segment_size)
            ],
            b"".join(reversed(chunks)),
        )

    def decode(
        self, block: EncodedBlock, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the symbols in ``[start, end)``, decoding only the segments that contain them."""
        end = block.n_tokens if end is None else min(end, block.n_tokens)
        segment_size = block.lanes * STEPS_PER_SEGMENT
        segments = [
            self._decode_segment(block, i)
            for i in range(start // segment_size, -(-end // segment_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *segments])[start % segment_size :][
            : max(end - start, 0)
        ]

    def _decode_segment(self, block: EncodedBlock, segment_idx: int) -> np.ndarray:
        segment_size = block.lanes * STEPS_PER_SEGMENT
        states = (
            np.frombuffer(block.states, "<u8")
            .reshape(-1, block.lanes)[segment_idx]
            .copy()
        )
        stream = np.frombuffer(block.stream, "<u4")
        position = block.offsets[segment_idx]
        symbols = np.empty(
            min(segment_size, block.n_tokens - segment_idx * segment_size), "<u4"
        )
        for i in range(0, len(symbols), block.lanes):
            state = states[: len(symbols) - i]
            slot = state & (2**self.precision - 1)
            symbol = symbols[i : i + block.lanes] = self.symbol_of_slot.take(
                slot.view(np.int64)
            ).astype(np.intp)
            state[:] = (
                self.frequencies.take(symbol) * (state >> self.precision)
                + slot
                - self.starts.take(symbol)
            )
            renorm_lanes = np.flatnonzero(state < LOWEST_STATE)[
                : len(stream) - position
            ]
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | stream[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        if zlib.crc32(symbols) != block.checksums[segment_idx]:
            raise ValueError(
                f"segment {segment_idx} of a token block fails its checksum"
            )
        return symbols
