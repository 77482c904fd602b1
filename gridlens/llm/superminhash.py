"""SuperMinHash signatures of many sets at once.

Every element walks its own random permutation of the signature's slots and
offers slot ``p[j]`` the rank ``j + r`` with ``r`` drawn from [0, 1); a slot
keeps the smallest rank offered.  Because an element's ranks are spread over
different slots, the signature estimates Jaccard similarity with less variance
than independent minima.  All elements take step j together, and a set stops
as soon as every slot of its signature holds a rank of step j or earlier, since
later steps can only offer larger ranks.
"""

from __future__ import annotations

import numpy as np

from gridlens.llm.words import mix

_STEP = 0x9E3779B97F4A7C15
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """One signature row per set; ``owner[i]`` is the set of ``elements[i]``.

    Rank ``j + r`` is stored as an integer with j above 32 random bits.  A set
    without elements keeps the largest value in every slot.
    """
    ranks = np.full((sets, slots), _EMPTY, np.uint64)
    flat = ranks.reshape(-1)
    picks: list[np.ndarray] = []
    for step in range(slots):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((step + 1) * _STEP & 0xFFFFFFFFFFFFFFFF))
        pick = (step + (((drawn & _LOW) * np.uint64(slots - step)) >> np.uint64(32)).astype(np.int64)).astype(np.int32)
        slot = pick.copy()
        # Follow the earlier swaps backwards to see which slot stands at ``pick``.
        for earlier in range(step - 1, -1, -1):
            slot[slot == picks[earlier]] = earlier
        np.minimum.at(flat, owner * slots + slot, (drawn >> np.uint64(32)) | np.uint64(step << 32))
        picks.append(pick)
        open_sets = ranks.max(axis=1) >= np.uint64((step + 1) << 32)
        keep = open_sets[owner]
        if not keep.all():
            elements, owner = elements[keep], owner[keep]
            picks = [p[keep] for p in picks]
    return ranks
