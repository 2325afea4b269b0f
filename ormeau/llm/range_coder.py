"""Interleaved range asymmetric numeral system (rANS) over token ids.

One static frequency table is shared by all blocks.  Within a block, token
``i`` belongs to lane ``i % lanes``; every lane has a coder state of its own,
so one numpy step codes a token of each.  A block can be decoded without any
other, and from any of its checkpoints, and carries a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
MAX_LANES = 1024
CHECKPOINT_STEPS = 128

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEADER = struct.Struct("<4sQIII")  # magic, tokens, lanes, checkpoints, crc32 of the ids
_MAGIC = b"rTK1"


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to add up to 2**SCALE_BITS, with at least 1 for each token that occurs."""
    counts = np.asarray(counts, np.int64)
    total, target = int(counts.sum()), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), np.int64)
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts * (target / total))), 0).astype(np.int64)
    off = target - int(scaled.sum())
    if off > 0:
        scaled[np.argmax(scaled)] += off
    while off < 0:  # take from frequent tokens what rare ones were given
        frequent = np.argsort(-scaled, kind="stable")[:max(1, int((scaled > 1).sum()))][:-off]
        scaled[frequent[scaled[frequent] > 1]] -= 1
        off = target - int(scaled.sum())
    return scaled


@dataclass
class TokenTable:
    """Frequencies of all tokens and what coding needs from them."""

    frequency: np.ndarray

    def __post_init__(self) -> None:
        self.frequency = np.asarray(self.frequency, np.uint64)
        self.below = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.frequency, dtype=np.uint64)])[:-1]
        self.token_at = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))


def encode_block(ids: np.ndarray, table: TokenTable) -> bytes:
    """One block: header, checkpoints (word offset and lane states), 32-bit words."""
    ids = np.asarray(ids, np.int64)
    lanes = int(min(MAX_LANES, max(1, len(ids) // 64)))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, _LOW)
    words, written, checkpoints = [], 0, []
    frequency, below = table.frequency[ids], table.below[ids]
    if len(ids) and not frequency.all():
        raise ValueError("a token is missing from the frequency table")
    for step in range(steps - 1, -1, -1):
        f, c = frequency[step * lanes:(step + 1) * lanes], below[step * lanes:(step + 1) * lanes]
        x = state[:len(f)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        if full.any():
            words.append(x[full].astype("<u4"))
            written += len(words[-1])
            x = np.where(full, x >> _WORD, x)
        quotient = x // f
        state[:len(f)] = (quotient << np.uint64(SCALE_BITS)) + (x - quotient * f) + c
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((written, state.copy()))
    parts = [_HEADER.pack(_MAGIC, len(ids), lanes, len(checkpoints), zlib.crc32(ids.astype("<u4").tobytes()))]
    for at, states in reversed(checkpoints):
        parts += [struct.pack("<Q", written - at), states.astype("<u8").tobytes()]
    return b"".join(parts + [w.tobytes() for w in reversed(words)])


def decode_block(block: bytes, table: TokenTable, first_checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """The block's ids as unsigned 32-bit integers.

    With ``first_checkpoint`` and ``checkpoints``, only the ids between those
    checkpoints are decoded.  A whole block is held against its checksum.
    """
    magic, n, lanes, n_checkpoints, crc = _HEADER.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a token block")
    size = 8 + 8 * lanes
    words = np.frombuffer(block, "<u4", offset=_HEADER.size + n_checkpoints * size)
    last = n_checkpoints if checkpoints is None else min(n_checkpoints, first_checkpoint + checkpoints)
    from_step, to_step = first_checkpoint * CHECKPOINT_STEPS, min(-(-n // lanes), last * CHECKPOINT_STEPS)
    start = from_step * lanes
    ids = np.empty(max(0, min(n, to_step * lanes) - start), np.uint32)
    if len(ids):
        at = struct.unpack_from("<Q", block, _HEADER.size + first_checkpoint * size)[0]
        state = np.frombuffer(block, "<u8", lanes, _HEADER.size + first_checkpoint * size + 8).astype(np.uint64)
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for step in range(0, len(ids), lanes):
            x = state[:min(lanes, len(ids) - step)]
            slot = x & mask
            token = table.token_at[slot]
            ids[step:step + len(x)] = token
            x = table.frequency[token] * (x >> np.uint64(SCALE_BITS)) + slot - table.below[token]
            low = x < _LOW
            taken = int(low.sum())
            if taken:
                x[low] = (x[low] << _WORD) | words[at:at + taken]
                at += taken
            state[:len(x)] = x
    if first_checkpoint == 0 and last == n_checkpoints and zlib.crc32(ids.astype("<u4").tobytes()) != crc:
        raise ValueError("a token block is damaged: its checksum differs")
    return ids
