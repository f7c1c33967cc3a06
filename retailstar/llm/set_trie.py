"""Find similar sets with a trie: sets that begin alike share the work on what they have in common."""

from __future__ import annotations

import numpy as np


class SetTrie:
    """A compressed trie over sets of 64-bit values, the most frequent values first.

    Each node adds a run of values to its parent's. ``similar`` walks down level by level and
    leaves out a subtree as soon as what is left of either side cannot reach the overlap.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.lengths = np.array([len(s) for s in sets])
        _, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        ranked = np.split(rank[at], np.cumsum(self.lengths)[:-1])
        self.sets = [np.sort(r) for r in ranked]
        self.frequency = np.sort(counts)[::-1]
        self._build()

    def _build(self) -> None:
        order = sorted(range(len(self.sets)), key=lambda i: self.sets[i].astype(">u4").tobytes())
        depth, parent, example, leaf = [0], [-1], [order[0]], [-1]
        path = [0]
        previous = None
        for i in order:
            values = self.sets[i]
            if previous is not None:
                n = min(len(values), len(previous))
                differs = np.flatnonzero(values[:n] != previous[:n])
                common = int(differs[0]) if len(differs) else n
                child = -1
                while depth[path[-1]] > common:
                    child = path.pop()
                if depth[path[-1]] < common:
                    parent.append(path[-1])
                    depth.append(common)
                    example.append(i)
                    leaf.append(-1)
                    path.append(len(depth) - 1)
                    parent[child] = path[-1]
            parent.append(path[-1])
            depth.append(len(values))
            example.append(i)
            leaf.append(i)
            path.append(len(depth) - 1)
            previous = values
        self.depth, self.parent, self.leaf = np.array(depth), np.array(parent), np.array(leaf)
        above = self.depth[self.parent]
        above[0] = 0
        runs = [self.sets[s][a:d] for s, a, d in zip(example, above, depth, strict=True)]
        self.run_length = self.depth - above
        self.run_start = np.cumsum(self.run_length) - self.run_length
        self.runs = np.concatenate(runs)
        self.last = np.array([r[-1] if len(r) else -1 for r in runs])
        self.shortest = np.where(self.leaf >= 0, self.depth, np.iinfo(np.int64).max)
        self.longest = np.where(self.leaf >= 0, self.depth, 0)
        self.in_order = np.array(order)
        place = np.empty(len(order), np.int64)
        place[self.in_order] = np.arange(len(order))
        self.first = np.where(self.leaf >= 0, place[self.leaf], len(order))
        self.final = np.where(self.leaf >= 0, place[self.leaf], -1)
        for node in np.argsort(-self.depth, kind="stable"):
            if (up := self.parent[node]) >= 0:
                self.shortest[up] = min(self.shortest[up], self.shortest[node])
                self.longest[up] = max(self.longest[up], self.longest[node])
                self.first[up] = min(self.first[up], self.first[node])
                self.final[up] = max(self.final[up], self.final[node])
        self.by_parent = np.argsort(self.parent, kind="stable")
        self.first_child = np.searchsorted(self.parent[self.by_parent], np.arange(len(depth) + 1))

    def _ragged(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        before = np.cumsum(lengths) - lengths
        return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))

    def similar(self, i: int, percent: int, skipped: np.ndarray | None = None) -> np.ndarray:
        """The sets whose intersection with set ``i`` is at least ``percent`` of the union; ``i`` is one of them.

        Nodes marked in ``skipped`` are left out with all that is below them.
        """
        own = self.sets[i]
        n = len(own)
        mine = np.zeros(len(self.frequency), dtype=np.int64)
        mine[own] = 1
        nodes, overlap, found = np.array([0]), np.array([0]), []
        while len(nodes):
            counts = self.first_child[nodes + 1] - self.first_child[nodes]
            overlap = np.repeat(overlap, counts)
            nodes = self.by_parent[self._ragged(self.first_child[nodes], counts)]
            if skipped is not None:
                overlap, nodes = overlap[~skipped[nodes]], nodes[~skipped[nodes]]
            lengths = self.run_length[nodes]
            sums = np.concatenate([[0], np.cumsum(mine[self.runs[self._ragged(self.run_start[nodes], lengths)]])])
            ends = np.cumsum(lengths)
            overlap = overlap + sums[ends] - sums[ends - lengths]
            left = np.minimum(n - np.searchsorted(own, self.last[nodes], side="right"), self.longest[nodes] - self.depth[nodes])
            open_ = (100 + percent) * (overlap + left) >= percent * (n + self.shortest[nodes])
            nodes, overlap = nodes[open_], overlap[open_]
            ends_here = self.leaf[nodes] >= 0
            sets = self.leaf[nodes[ends_here]]
            found.append(sets[(100 + percent) * overlap[ends_here] >= percent * (n + self.lengths[sets])])
        return np.concatenate(found)

    def distance_to_majority(self) -> np.ndarray:
        """How many values each set has more or less than the set of all values that most sets have."""
        common = int((self.frequency * 2 > len(self.sets)).sum())
        shared = np.array([np.searchsorted(s, common) for s in self.sets])
        return self.lengths + common - 2 * shared


def linked_groups(trie: SetTrie, percent: int, queries: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Join the groups in ``labels`` that a similarity link of one of the ``queries`` connects.

    A subtree whose sets are all in the query's group already can add nothing and is skipped, so a
    large group of near copies costs little once its middle has been looked up, which comes first.
    """
    labels = labels.copy()
    changed = True
    for i in queries[np.argsort(trie.distance_to_majority()[queries], kind="stable")]:
        if changed:
            ordered = labels[trie.in_order]
            turns = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            even, group = turns[trie.first] == turns[trie.final], ordered[trie.first]
        near = np.unique(np.append(labels[trie.similar(i, percent, even & (group == labels[i]))], labels[i]))
        if changed := len(near) > 1:
            labels[np.isin(labels, near)] = near[0]
    return labels
