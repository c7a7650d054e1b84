"""Lossless coding of token ids: adaptive context mixing in front of a range coder.

A segment of ids is coded in short blocks, each on its own: with a reset model,
its own place in the file and its own checksum.  So short a block teaches a
model little, so what the whole segment teaches stands once in its header: how
often each id occurs (order 0), which ids often follow an id (order 1), and
which often follow a pair of ids (order 2).

For every id the coder first splits the range among the three orders, by how
far each is trusted; within an order the id's share is its count there.  The
trust starts from the segment's average for contexts that are about as
predictable, and each block adapts it to how often the order was right so far.

All blocks of a segment advance together, one id at a time, as lanes of numpy
arrays.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd

BLOCK_IDS = 1024
#: An id that follows a context at least this often in a segment is listed under it.
LISTED_FROM = 4
_ZONE_BITS, _LEVELS = 16, 8
_LEAST, _MOST2, _MOST1 = 256, 64000, 60000  # bounds of the trust in an order, of 65536
_MOST_LISTED = 1 << 15  # a context with more followers could not give each a share
_WORD, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_U32, _ONE = np.uint64(1 << 32), np.uint64(1 << _ZONE_BITS)


class _Model:
    """What a segment teaches: contexts of order 0, 1 and 2 in a row, each with a list of ids and their shares.

    Context 0 has every id; context ``1 + i`` is the id numbered ``i`` and the
    next one the start of a block; the others are the pairs listed in order 1,
    in that order, and one without any list.
    """

    def __init__(self, distinct: int, sizes: np.ndarray, ids: np.ndarray, weights: np.ndarray, levels: np.ndarray):
        bits = np.where(sizes > 1, 3 + np.ceil(np.log2(np.maximum(sizes, 1))), 0).astype(np.int64)
        bits[0] = max(20, bits[0])
        if bits[0] > 23:
            raise ValueError("more distinct ids than any vocabulary has")
        self.level, self.ids = levels, ids.astype(np.int32)
        self.first2 = int(sizes[: distinct + 2].sum())
        self.first1, self.start_of_block, self.no_pair = distinct, 1 + distinct, len(sizes) - 1
        ends, before = np.cumsum(sizes), np.r_[0, np.cumsum(weights)]
        context = np.repeat(np.arange(len(sizes)), sizes)
        first = (ends - sizes)[context]
        group = before[ends[context]] - before[first]
        spare = ((1 << bits) - sizes)[context]
        start = (before[:-1] - before[first]) * spare // group + np.arange(len(ids)) - first
        last = ends[sizes > 0] - 1
        after = np.r_[start[1:], 0]
        after[last] = (1 << bits)[sizes > 0]
        self.bits, self.context = bits.astype(np.uint64), context
        self.start, self.width = start.astype(np.uint64), (after - start).astype(np.uint64)

    def prepare_reading(self) -> None:
        """A table from each context's slots to its listed ids, and the pair that each listed id completes."""
        self.slots = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.width.astype(np.int64))
        self.slots_at = np.cumsum(np.where(self.level > 0, 1 << self.bits.astype(np.int64), 0))
        self.slots_at = np.r_[0, self.slots_at[:-1]]
        listed = slice(self.first1, self.first2)
        distinct, pairs = self.first1, self.context[listed] * self.first1 + self.ids[listed]
        # The pair that a listed triple ends with is listed too, as it is at least as frequent.
        middle = self.ids[listed][self.context[self.first2 :] - distinct - 2].astype(np.int64) + 1
        ending = np.searchsorted(pairs, middle * distinct + self.ids[self.first2 :])
        self.pair = np.r_[np.full(distinct, self.no_pair), distinct + 2 + np.arange(len(pairs)), distinct + 2 + ending]


class _Trust:
    """How far each block trusts orders 2 and 1, by the level of the context."""

    def __init__(self, lanes: int, order2: np.ndarray, order1: np.ndarray):
        self.lane = np.arange(lanes) * (_LEVELS + 2)
        self.order2, self.order1 = np.tile(order2.astype(np.int32), lanes), np.tile(order1.astype(np.int32), lanes)

    def zones(self, level2: np.ndarray, level1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the zones of order 2 and of order 1 end; the rest is order 0's."""
        lane = self.lane[: len(level2)]
        self.at2, self.at1 = lane + level2, lane + level1
        self.held2, self.held1 = self.order2[self.at2], self.order1[self.at1]
        end2 = self.held2.astype(np.uint64)
        return end2, end2 + ((_ONE - end2) * self.held1.astype(np.uint64) >> np.uint64(_ZONE_BITS))

    def learn(self, by2: np.ndarray, by1: np.ndarray) -> None:
        """Move the trust a part of the way to what happened; order 1 learns only where order 2 was of no help."""
        goal = np.where(by2, np.int32(_MOST2), np.minimum(self.held2, _LEAST))
        self.order2[self.at2] = self.held2 + (goal - self.held2 >> 5)
        goal = np.where(by1, np.int32(_MOST1), np.where(by2, self.held1, np.minimum(self.held1, _LEAST)))
        self.order1[self.at1] = self.held1 + (goal - self.held1 >> 5)


def _list_followers(context: np.ndarray, ids: np.ndarray, contexts: int, distinct: int) -> tuple[np.ndarray, ...]:
    """Ids that often follow a context: how many each has, the ids, their counts; and each place's number among them or -1."""
    which, keys = pd.factorize(context.astype(np.int64) * distinct + ids)
    counts = np.bincount(which, minlength=len(keys))
    often = np.flatnonzero(counts >= LISTED_FROM)
    often = often[np.argsort(keys[often])]
    sizes = np.bincount(keys[often] // distinct, minlength=contexts)
    often = often[sizes[keys[often] // distinct] <= _MOST_LISTED]
    number = np.full(len(keys) + 1, -1, np.int32)
    number[often] = np.arange(len(often))
    return np.where(sizes <= _MOST_LISTED, sizes, 0), keys[often] % distinct, counts[often], number[which]


def _rate(sizes: np.ndarray, context: np.ndarray, hit: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts sorted into levels by how often the next id was listed (0: lists none), and each level's average."""
    met = np.bincount(context, minlength=len(sizes))
    hits = np.bincount(context, hit, len(sizes)).astype(np.int64)
    level = np.where(sizes > 0, 1 + hits * _LEVELS // np.maximum(met, 1), 0)
    met, hits = (np.bincount(level, n, _LEVELS + 2) for n in (met, hits))
    return level, np.where(np.arange(_LEVELS + 2) > 0, np.clip(hits * 65536 / np.maximum(met, 1), _LEAST, most), 0)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of small numbers, compressed byte plane by byte plane."""
    planes = [np.ascontiguousarray(c.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes() for c in columns]
    return np.array([len(c) for c in columns], "<u4").tobytes() + zlib.compress(b"".join(planes), 4)


def _unpack(data: bytes, columns: int) -> list[np.ndarray]:
    planes, at, found = np.frombuffer(zlib.decompress(data[4 * columns :]), np.uint8), 0, []
    for n in np.frombuffer(data, "<u4", columns).tolist():
        found.append(np.ascontiguousarray(planes[at : at + 4 * n].reshape(4, n).T).view("<u4").reshape(-1).astype(np.int64))
        at += 4 * n
    return found


def _weights(halves: np.ndarray) -> np.ndarray:
    """Counts are stored as half powers of two, which take few bits."""
    return np.exp2(halves / 2).astype(np.int64)


def _learn(codes: np.ndarray, distinct: int, place: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The columns of a segment's model; for each id its number among all listed ids, and the contexts of orders 2 and 1."""
    before = np.where(place > 0, np.r_[distinct, codes[:-1]], distinct).astype(np.int32)
    sizes1, ids1, counts1, pair = _list_followers(before, codes, distinct + 1, distinct)
    two = np.where(place > 0, np.r_[-1, pair[:-1]], -1)
    two = np.where(two < 0, len(ids1), two).astype(np.int32)
    known = np.flatnonzero(two < len(ids1))
    sizes2, ids2, counts2, triple = _list_followers(two[known], codes[known], len(ids1) + 1, distinct)
    level2, trust2 = _rate(sizes2, two[known], triple >= 0, _MOST2)
    entry = np.where(pair >= 0, pair + distinct, codes)
    open1 = np.ones(len(codes), bool)
    open1[known[triple >= 0]] = False
    level1, trust1 = _rate(sizes1, before[open1], pair[open1] >= 0, _MOST1)
    entry[known] = np.where(triple >= 0, triple + distinct + len(ids1), entry[known])
    columns = [
        np.r_[distinct, sizes1, sizes2], np.r_[np.arange(distinct), ids1, ids2],
        np.rint(2 * np.log2(np.r_[np.bincount(codes), counts1, counts2])), np.r_[1, level1, level2], trust2, trust1,
    ]
    return columns, entry, two + (distinct + 2), before + 1


def encode(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[bytes, list[bytes]]:
    """The header of a segment and its coded blocks, each ending in a CRC-32 of its ids."""
    if not len(ids):
        return b"", []
    codes, values = pd.factorize(ids.astype(np.uint32), sort=True)
    total, distinct = len(ids), len(values)
    lanes, tail = -(-total // block), (total - 1) % block + 1
    columns, entry, two, one = _learn(codes, distinct, np.arange(total) % block)
    columns = [c.astype(np.int64) for c in columns]
    header = np.array([total, block], "<u4").tobytes() + _pack(np.diff(values.astype(np.int64), prepend=0), *columns)
    model = _Model(distinct, columns[0], columns[1], _weights(columns[2]), columns[3])

    def steps(column: np.ndarray, kind: type) -> np.ndarray:
        """One row for each step, with the places of all blocks side by side."""
        whole = np.zeros(lanes * block, kind)
        whole[:total] = column
        return np.ascontiguousarray(whole.reshape(lanes, block).T)

    levels = model.level.astype(np.uint8)
    entry, level2, level1 = steps(entry, np.int32), steps(levels[two], np.uint8), steps(levels[one], np.uint8)
    bits = model.bits[model.context]
    trust, words = _Trust(lanes, *columns[4:]), np.zeros((lanes, block + 2), "<u4")
    used = np.zeros(lanes, np.int64)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for step in range(min(block, total)):
        n = lanes if step < tail else lanes - 1
        e = entry[step, :n]
        by2 = e >= model.first2
        by1 = (e >= model.first1) ^ by2
        end2, end1 = trust.zones(level2[step, :n], level1[step, :n])
        begin = np.where(by2, np.uint64(0), np.where(by1, end2, end1))
        unit = span[:n] >> np.uint64(_ZONE_BITS)
        fine = (np.where(by2, end2, np.where(by1, end1, _ONE)) - begin) * unit >> bits[e]
        low[:n] += begin * unit + model.start[e] * fine
        span[:n] = fine * model.width[e]
        full = np.flatnonzero(span[:n] < _U32)
        _settle(low, span, full)
        words[full, used[full]] = low[full] >> _WORD
        used[full] += 1
        low[full] <<= _WORD
        span[full] <<= _WORD
        trust.learn(by2, by1)
    words[np.arange(lanes), used], words[np.arange(lanes), used + 1] = low >> _WORD, low & _LOW
    raw = ids.astype("<u4")
    return header, [
        words[i, : used[i] + 2].tobytes() + zlib.crc32(raw[i * block : (i + 1) * block]).to_bytes(4, "little")
        for i in range(lanes)
    ]


def _settle(low: np.ndarray, span: np.ndarray, at: np.ndarray) -> None:
    """Cut an interval that straddles a carry, so that its top word is final."""
    crosses = at[(low[at] >> _WORD) != ((low[at] + span[at]) >> _WORD)]
    span[crosses] = (~low[crosses] + np.uint64(1)) & _LOW


def decode(header: bytes, blocks: list[bytes]) -> np.ndarray:
    """The ids of a segment.  Raises ValueError if a block fails its checksum."""
    if not blocks:
        return np.zeros(0, np.uint32)
    total, block = (int(v) for v in np.frombuffer(header, "<u4", 2))
    values, sizes, listed, halves, levels, *trusts = _unpack(header[8:], 7)
    model = _Model(len(values), sizes, listed, _weights(halves), levels)
    model.prepare_reading()
    lanes, tail = len(blocks), (total - 1) % block + 1
    words = np.zeros((lanes, max(map(len, blocks)) // 4 + 2), np.uint64)
    for i, b in enumerate(blocks):
        words[i, : len(b) // 4 - 1] = np.frombuffer(b, "<u4", len(b) // 4 - 1)
    grid, trust = np.zeros((block, lanes), np.int32), _Trust(lanes, *trusts)
    used, one, two = np.full(lanes, 2), np.full(lanes, model.start_of_block), np.full(lanes, model.no_pair)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    seen = (words[:, 0] << _WORD) | words[:, 1]
    for step in range(min(block, total)):
        n = lanes if step < tail else lanes - 1
        one, two = one[:n], two[:n]
        end2, end1 = trust.zones(model.level[two], model.level[one])
        unit, ahead = span[:n] >> np.uint64(_ZONE_BITS), seen[:n] - low[:n]
        by2 = ahead < end2 * unit
        by1 = (ahead < end1 * unit) ^ by2
        context = np.where(by2, two, np.where(by1, one, 0))
        begin = np.where(by2, np.uint64(0), np.where(by1, end2, end1))
        bits = model.bits[context]
        fine = (np.where(by2, end2, np.where(by1, end1, _ONE)) - begin) * unit >> bits
        begin *= unit
        slot = np.minimum((ahead - begin) // np.maximum(fine, np.uint64(1)), (np.uint64(1) << bits) - np.uint64(1))
        e = model.slots[model.slots_at[context] + slot.astype(np.int64)]
        low[:n] += begin + model.start[e] * fine
        span[:n] = fine * model.width[e]
        full = np.flatnonzero(span[:n] < _U32)
        _settle(low, span, full)
        low[full] <<= _WORD
        span[full] <<= _WORD
        seen[full] = (seen[full] << _WORD) | words[full, np.minimum(used[full], words.shape[1] - 1)]
        used[full] += 1
        trust.learn(by2, by1)
        grid[step, :n] = x = model.ids[e]
        one, two = x + 1, model.pair[e]
    ids = np.cumsum(values)[grid.T.reshape(-1)[:total]].astype("<u4")
    for i in range(lanes):
        if zlib.crc32(ids[i * block : (i + 1) * block]) != int.from_bytes(blocks[i][-4:], "little"):
            raise ValueError(f"block {i} is damaged: its checksum does not match")
    return ids
