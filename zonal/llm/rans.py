"""Static range asymmetric numeral system over interleaved lanes, in numpy.

Symbol ``i`` of a block belongs to lane ``i % LANES``.  All lanes take one step
together and share one stream of 32-bit words.  Every ``SEGMENT_STEPS`` steps
the encoder notes the lanes' states and the position in the stream, so each
segment can be decoded by itself.
"""

from __future__ import annotations

import numpy as np

PRECISION = 18  # shares of a symbol are counted in 1 / 2**PRECISION, so there may be as many symbols
LANES = 8192
SEGMENT_STEPS = 128
LOW = np.uint64(1 << 31)  # states lie in [2**31, 2**63)
WORD = np.uint64(32)
BITS = np.uint64(PRECISION)


def shares(counts: np.ndarray) -> np.ndarray:
    """Scale counts to shares that sum to 2**PRECISION, at least 1 where counted."""
    used = int((counts > 0).sum())
    out = np.zeros(len(counts), np.uint64)
    if used:
        room = (1 << PRECISION) - used
        exact = counts.astype(np.float64) * (room / counts.sum())
        out = np.where(counts > 0, np.floor(exact) + 1, 0).astype(np.uint64)
        out[int(out.argmax())] += np.uint64((1 << PRECISION) - int(out.sum()))
    return out


class Codec:
    def __init__(self, share: np.ndarray):
        self.share = share
        self.below = np.cumsum(share) - share
        self.symbol = np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[bytes, list[int], list[bytes]]:
        """The word stream, and each segment's first word and starting states."""
        steps = -(-len(symbols) // LANES)
        state = np.full(min(LANES, len(symbols)), LOW)
        words, marks, written = [], [], 0
        for step in range(steps - 1, -1, -1):
            at = symbols[step * LANES:(step + 1) * LANES]
            x, share = state[:len(at)], self.share[at]
            full = x >= share << np.uint64(63 - PRECISION)
            out = x[full]
            words.append(out.astype("<u4"))
            written += len(out)
            x = np.where(full, x >> WORD, x)
            whole = x // share
            state[:len(at)] = (whole << BITS) + (x - whole * share) + self.below[at]
            if step % SEGMENT_STEPS == 0:
                marks.append((written, state.astype("<u8").tobytes()))
        marks.reverse()
        stream = b"".join(w.tobytes() for w in reversed(words))
        return stream, [written - left for left, _ in marks], [s for _, s in marks]

    def decode(self, stream: bytes, first_word: int, states: bytes, n: int) -> np.ndarray:
        """The ``n`` symbols of one segment."""
        words = np.frombuffer(stream, "<u4")
        state = np.frombuffer(states, "<u8").copy()
        out, at = np.empty(n, np.uint32), first_word
        slots = np.uint64((1 << PRECISION) - 1)
        for begin in range(0, n, LANES):
            x = state[:min(LANES, n - begin)]
            slot = x & slots
            symbol = self.symbol[slot.astype(np.int64)]
            out[begin:begin + len(x)] = symbol
            x = self.share[symbol] * (x >> BITS) + slot - self.below[symbol]
            empty = np.flatnonzero(x < LOW)
            x[empty] = (x[empty] << WORD) | words[at:at + len(empty)]
            at += len(empty)
            state[:len(x)] = x
        return out

    def decode_block(self, stream: bytes, first_words: list[int], states: list[bytes], n: int) -> np.ndarray:
        """All segments of a block, each from its own checkpoint."""
        size = LANES * SEGMENT_STEPS
        parts = [self.decode(stream, w, s, min(size, n - k * size))
                 for k, (w, s) in enumerate(zip(first_words, states))]
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)
