"""Fingerprints whose agreement tells how many word shingles two texts share.

One-permutation MinHash: every shingle is hashed once, the leading bits of the hash choose one of
the bins, and a bin keeps its smallest hash. A bin without shingles takes over the value of a bin
that has some; each bin asks the others in a random order of its own, the same for all texts, which
is the densification of least variance. Of each value only the low-order bits are stored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from blockscope.llm import words
from blockscope.llm.words import word_lists

# Executors may not have this package installed, so its functions travel with the tasks.
cloudpickle.register_pickle_by_value(words)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
BINS = 512
#: Stored bits of each bin, 1 to 8.
BITS = 4
NOTHING = np.uint64(2**64 - 1)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits of the result."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def donor_order(bins: int) -> np.ndarray:
    """For each bin, the place of every other bin in the order in which it looks for a value."""
    pairs = _mixed(np.arange(1, bins * bins + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return pairs.reshape(bins, bins).argsort(axis=1).argsort(axis=1).astype(np.uint16)


def _shingle_hashes(text: bytes | None, size: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle."""
    carried = np.empty(0, np.uint64)
    several = False
    for found in word_lists(text):
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
        hashes = np.concatenate([carried, hashes])
        if len(hashes) >= size:
            several = True
            yield _combined([hashes[k : len(hashes) - size + 1 + k] for k in range(size)])
        carried = hashes[-(size - 1) :] if size > 1 else hashes[:0]
    if len(carried) and not several:
        yield _combined([carried[k : k + 1] for k in range(len(carried))])


def _combined(columns: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = _mixed(total + column)
    return total


def _values(text: bytes | None, order: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin, empty ones filled; zeros for a text without words."""
    bins = len(order)
    values = np.full(bins, NOTHING)
    for hashes in _shingle_hashes(text, SHINGLE):
        hashes = np.sort(hashes)
        taken, first = np.unique((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32), return_index=True)
        taken = taken.astype(np.intp)
        values[taken] = np.minimum(values[taken], hashes[first])
    filled, empty = np.flatnonzero(values != NOTHING), np.flatnonzero(values == NOTHING)
    if not len(filled):
        return np.zeros(bins, np.uint64)
    values[empty] = values[filled[order[np.ix_(empty, filled)].argmin(axis=1)]]
    return values


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: ``BINS`` values of ``BITS`` bits, packed into bytes.

    Words are runs of letters and digits, A-Z lower-cased, and a text with fewer than ``SHINGLE``
    words is one shingle. Null, empty and wordless texts share the fingerprint of zeros. Equal texts
    have equal fingerprints.
    """

    @F.arrow_udf("binary")
    def packed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        order = donor_order(BINS)
        for texts in columns:
            values = np.array([_values(text.as_py(), order).astype(np.uint8) for text in texts], np.uint8).reshape(-1, BINS)
            bits = np.unpackbits(values[:, :, None], axis=2)[:, :, 8 - BITS :]
            yield pa.array(map(bytes, np.packbits(bits.reshape(len(values), -1), axis=1)), pa.binary())

    return packed(text.cast("binary"))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, from 0 to 1.

    Values that differ still agree in their stored bits once in 2**``BITS`` times; the estimate takes that out.
    Its standard error is at most 0.024. Null for a null fingerprint.
    """
    by_chance = 0.5**BITS

    @F.arrow_udf("double")
    def shared(ones: pa.Array, others: pa.Array) -> pa.Array:
        known = np.array([a.is_valid and b.is_valid for a, b in zip(ones, others)], bool)
        pairs = [
            np.frombuffer(b"".join(value.as_py() for value, use in zip(side, known) if use), np.uint8) for side in (ones, others)
        ]
        same = np.unpackbits(pairs[0] ^ pairs[1]).reshape(-1, BINS, BITS).any(axis=2)
        result = np.zeros(len(known))
        result[known] = np.clip(((1 - same.mean(axis=1)) - by_chance) / (1 - by_chance), 0, 1)
        return pa.array(result, pa.float64(), mask=~known)

    return shared(one, other)
