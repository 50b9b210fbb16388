"""Trees as balanced parentheses: one opens where a node begins in depth-first order, its partner closes it."""

from __future__ import annotations

import numpy as np


class ParenthesisTree:
    """The prefix tree of sorted paths, given each path's length and how much it shares with the one before.

    Nodes are numbered in depth-first order from the root, 0.  Which node a
    subtree ends at follows from ``find_close``, and sums over subtrees are
    differences of cumulative sums.
    """

    def __init__(self, shared: list[int], sizes: list[int]):
        common, size = np.array(shared, np.int64), np.array(sizes, np.int64)
        opened, closed = size - common, np.append(size[:-1] - common[1:], size[-1] + 1)
        opened[0] += 1
        runs = np.stack([opened, closed], axis=1).ravel()
        opens = np.repeat(np.arange(len(runs)) % 2 == 0, runs)
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.opens = np.flatnonzero(opens)
        self.depth = self.excess[self.opens] - 1
        #: The node at which each path ends.
        self.ends = np.cumsum(opened) - 1
        self.size = (self.find_close() - self.opens + 1) // 2
        #: Up to each parenthesis, how many pairs without content have opened.
        self.pairs = np.cumsum(opens & ~np.append(opens[1:], False))

    def find_close(self) -> np.ndarray:
        """Where each node closes: the first place after its opening at which the excess falls below.

        Blocks of 1, 2, 4, ... parentheses store their least excess, so whole
        blocks are passed over on the way up, and the one left is searched on
        the way down.
        """
        blocks = [self.excess]
        while len(blocks[-1]) > 1:
            below = np.append(blocks[-1], np.iinfo(np.int64).max) if len(blocks[-1]) % 2 else blocks[-1]
            blocks.append(below.reshape(-1, 2).min(axis=1))
        goal = self.excess[self.opens] - 1
        place, found = self.opens + 1, np.full(len(goal), -1)
        for level, least in enumerate(blocks):
            # An even block and its right neighbour are searched together, one level up.
            here = (found < 0) & ((place % 2 == 1) | (level == len(blocks) - 1))
            here[here] = least[np.minimum(place[here], len(least) - 1)] <= goal[here]
            found[here] = level
            place = np.where(found < 0, (place + 1) // 2, place)
        for level in range(len(blocks) - 1, 0, -1):
            down = found >= level
            left = 2 * place[down]
            place[down] = left + (blocks[level - 1][left] > goal[down])
        return place

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """For each node, the sum of ``values`` over it and all below."""
        sums = np.append(0, np.cumsum(values))
        first = np.arange(len(self.size))
        return sums[first + self.size] - sums[first]

    def leaves(self) -> np.ndarray:
        """For each node, the number of childless nodes among it and all below."""
        before = np.append(0, self.pairs)[self.opens]
        return self.pairs[self.opens + 2 * self.size - 1] - before

    def parents(self) -> np.ndarray:
        """Each node's parent; the root's is -1."""
        last = [-1] * (int(self.depth.max()) + 2)
        found = []
        for node, depth in enumerate(self.depth.tolist()):
            # The place before the first, for the root's parent, is the last one.
            found.append(last[depth - 1])
            last[depth] = node
        return np.array(found)
