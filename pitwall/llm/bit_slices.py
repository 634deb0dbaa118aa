"""Hamming distances of many 64-bit numbers at once, from vertical bit planes."""

from __future__ import annotations

import numpy as np

_FULL = np.uint64((1 << 64) - 1)


class BitPlanes:
    """Bit b of all numbers, packed 64 numbers to a word, for each b."""

    def __init__(self, numbers: np.ndarray, spare_words: int):
        lanes = np.zeros((-(-len(numbers) // 64) + spare_words) * 64, np.uint64)
        lanes[:len(numbers)] = numbers
        bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self.planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)

    def differing(self, bit: int, words: np.ndarray, distance: int) -> np.ndarray:
        """For the lanes of ``words``: where ``bit`` differs from the lane ``distance`` further on."""
        plane, (skip, shift) = self.planes[bit], divmod(distance, 64)
        other = plane[words + skip]
        if shift:
            other = (other >> np.uint64(shift)) | (plane[words + skip + 1] << np.uint64(64 - shift))
        return plane[words] ^ other

    def within(self, radius: int, pairs: np.ndarray, distance: int) -> np.ndarray:
        """Of the lanes marked in ``pairs``, those within ``radius`` bits of the lane ``distance`` further on.

        Distances grow in carry-save counters, one bit of the count per array, for 64
        lanes per word. After every eight planes the words in which all lanes have gone
        past the radius are dropped.
        """
        marks = np.zeros(-(-len(pairs) // 64) * 64, bool)
        marks[:len(pairs)] = pairs
        live = np.packbits(marks, bitorder="little").view(np.uint64)
        words = np.flatnonzero(live)
        live = live[words]
        counters = [np.zeros(len(words), np.uint64) for _ in range(radius.bit_length())]
        for bit in range(64):
            carry = self.differing(bit, words, distance)
            for i, count in enumerate(counters):
                counters[i], carry = count ^ carry, count & carry
            live &= ~carry
            if bit % 8 == 7:
                equal, above = np.full(len(words), _FULL), np.zeros(len(words), np.uint64)
                for i in range(len(counters) - 1, -1, -1):
                    if radius >> i & 1:
                        equal &= counters[i]
                    else:
                        above |= equal & counters[i]
                        equal &= ~counters[i]
                live &= ~above
                kept = live != 0
                if not kept.all():
                    words, live, counters = words[kept], live[kept], [c[kept] for c in counters]
                if not len(words):
                    break
        found = np.unpackbits(live.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(found)
        return words[row] * 64 + lane


def near_links(groups: np.ndarray, numbers: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all numbers of a group that are within ``radius`` bits of one another, directly or by others.

    ``groups`` is sorted. Every pair of a group is compared, but a pair that earlier
    links already join adds none, so a group of n gives fewer than n links.
    """
    edges = np.flatnonzero(np.diff(groups)) + 1
    sizes = np.diff(np.concatenate([[0], edges, [len(groups)]]))
    size_of = np.repeat(sizes, sizes)
    first, second = [], []
    smallest = 2
    while smallest <= sizes.max(initial=0):
        pick = np.flatnonzero((size_of >= smallest) & (size_of < smallest * 4))
        smallest *= 4
        if not len(pick):
            continue
        own, lanes = groups[pick], numbers[pick]
        most = int(size_of[pick].max())
        planes = BitPlanes(lanes, most // 64 + 2)
        label = np.arange(len(pick))
        for distance in range(1, most):
            pairs = (own[distance:] == own[:-distance]) & (label[distance:] != label[:-distance])
            if not pairs.any():
                continue
            near = planes.within(radius, pairs, distance)
            for a, b in zip(near.tolist(), (near + distance).tolist()):
                x, y = sorted((int(label[a]), int(label[b])))
                if x != y:
                    group = label[np.searchsorted(own, own[a]):np.searchsorted(own, own[a], "right")]
                    group[group == y] = x
                    first.append(pick[a])
                    second.append(pick[b])
    return np.array(first, np.int64), np.array(second, np.int64)
