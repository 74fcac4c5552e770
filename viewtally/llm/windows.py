"""Fixed-length windows over sequences, as arrays: hashes, anchors and pieces.

A window's anchor is the least hashed run of ``anchor`` units in it.  Neighbouring
windows mostly share their anchor; such a run of windows is a piece.  Equal
windows have equal anchors at the same place, so copies of a window can be found
among the pieces with its anchor, and most pieces of a copied passage are equal
as a whole.

A run that very many surroundings share would bring all their windows together.
The windows of such a common anchor are pieces of their own, each anchored by its
own hash; as equal windows have equal anchors, copies still meet.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: An odd number, so that its powers can be divided out modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_ONE = np.uint64(1)
_PLACE_BITS = np.uint64(28)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; equal ones stay equal."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Hashes:
    """Hashes of all runs of a few units within one array, from prefix sums of a polynomial."""

    def __init__(self, units: np.ndarray):
        powers = np.cumprod(np.r_[_ONE, np.full(len(units), np.uint64(_BASE))], dtype=np.uint64)
        self.inverse = np.cumprod(np.r_[_ONE, np.full(len(units), np.uint64(pow(_BASE, -1, 1 << 64)))], dtype=np.uint64)
        self.prefix = np.r_[np.uint64(0), np.cumsum(units * powers[:-1], dtype=np.uint64)]

    def runs(self, length: int) -> np.ndarray:
        """Hash of the ``length`` units from each place on; equal runs have equal hashes in any array."""
        n = max(0, len(self.prefix) - length)
        return mix((self.prefix[length:] - self.prefix[:n]) * self.inverse[:n])


class Pieces(NamedTuple):
    """Runs of neighbouring windows of one text that share their anchor."""

    text: np.ndarray
    first: np.ndarray  # place of the first window, in the joined units
    count: np.ndarray  # windows
    anchor: np.ndarray
    content: np.ndarray


def among(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in a sorted array, and the first place where it would be."""
    at = np.minimum(np.searchsorted(ordered, values), max(0, len(ordered) - 1))
    return (ordered[at] == values if len(ordered) else np.zeros(len(values), bool)), at


def pieces(units: np.ndarray, sizes: np.ndarray, length: int, anchor: int,
           common: np.ndarray = np.empty(0, np.uint64)) -> tuple[Pieces, np.ndarray]:
    """Pieces of some texts, and the hash of the window at each place.

    ``units`` holds the texts' units one after the other, as scattered 64-bit
    values, and ``sizes`` how many each has.  Texts shorter than a window have
    no piece.  ``common`` holds the common anchors in order.
    """
    hashes = Hashes(units)
    windows = hashes.runs(length)
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
    starts = np.cumsum(sizes) - sizes
    per_text = np.maximum(sizes - length + 1, 0)
    places = np.arange(len(text)) + np.repeat(starts - (np.cumsum(per_text) - per_text), per_text)
    if not len(places):
        none = np.empty(0, np.int64)
        return Pieces(none, none, none, none.view(np.uint64), none.view(np.uint64)), windows
    grams = hashes.runs(anchor)
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, reach = length - anchor + 1, 1
    while reach < width:  # least of ever wider neighbourhoods
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least[places] & ((_ONE << _PLACE_BITS) - _ONE)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.r_[new, len(at)])
    text, first, anchors = text[new], places[new], grams[at[new]]
    split, _ = among(anchors, common)
    if split.any():
        parts = np.where(split, count, 1)
        piece = np.repeat(np.arange(len(parts)), parts)
        first = first[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(parts) - parts, parts)
        text, split = text[piece], split[piece]
        count, anchors = np.where(split, 1, count[piece]), np.where(split, windows[first], anchors[piece])
    content = mix(windows[first] ^ mix(windows[first + count - 1] + count.astype(np.uint64)))
    return Pieces(text, first, count, anchors, content), windows
