"""T-occurrence search: which sets of a batch share enough members with a given one?

The batch is held as inverted lists, one per member, of the sets that contain it.
A set similar to the query occurs in at least ``T`` of the query's lists.  As in
DivideSkip, the ``L`` longest of them are set aside: the short lists are merged,
what occurs in at least ``T - L`` of them is a candidate, and only for candidates
are the long lists probed by binary search.
"""

from __future__ import annotations

import numpy as np

SKIP_WEIGHT = 0.01
"""Share of the logarithm of the longest list that probing costs against merging."""


class InvertedLists:
    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        self.bounds = np.concatenate(([0], np.cumsum(self.sizes)))
        members = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(members, kind="stable")
        ordered = members[order]
        fresh = np.ones(len(members), dtype=bool)
        np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        self.postings = owners[order]
        self.starts = np.flatnonzero(fresh)
        self.lengths = np.diff(np.append(self.starts, len(members)))
        self.list_of = np.empty(len(members), dtype=np.int64)
        self.list_of[order] = np.cumsum(fresh) - 1

    def merged(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sets on the given lists, with the number of lists that each is on."""
        lengths = self.lengths[lists]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[lists] - ends + lengths, lengths)
        counts = np.bincount(self.postings[places], minlength=len(self.sizes))
        found = np.flatnonzero(counts)
        return found, counts[found]

    def probed(self, found: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """For each candidate, on how many of the given lists it is, by binary search.

        Looks the lists up among the candidate's own when there are fewer
        candidates than lists, else the candidates up on each list.
        """
        shared = np.zeros(len(found), dtype=np.int64)
        if len(found) <= len(lists):
            for i, candidate in enumerate(found):
                own = self.list_of[self.bounds[candidate] : self.bounds[candidate + 1]]
                at = np.minimum(np.searchsorted(own, lists), len(own) - 1)
                shared[i] = np.count_nonzero(own[at] == lists)
            return shared
        for i in lists:
            postings = self.postings[self.starts[i] : self.starts[i] + self.lengths[i]]
            at = np.minimum(np.searchsorted(postings, found), len(postings) - 1)
            shared += postings[at] == found
        return shared

    def similar(self, query: int, percent: int) -> np.ndarray:
        """Sets whose Jaccard similarity with the query is ``percent`` / 100 or more."""
        size = self.sizes[query]
        if not size:
            return np.zeros(0, np.int64)
        lists = self.list_of[self.bounds[query] : self.bounds[query + 1]]
        lists = lists[self.lengths[lists] > 1]
        least = -(-percent * size // 100)
        if len(lists) < least:
            return np.zeros(0, np.int64)
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        longest = self.lengths[lists[-1]]
        n_long = min(int(least / (SKIP_WEIGHT * np.log2(longest) + 1)), least - 1)
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        found, shared = self.merged(short)
        near = (shared >= least - n_long) & (found != query)
        near &= (100 * self.sizes[found] >= percent * size) & (100 * size >= percent * self.sizes[found])
        found, shared = found[near], shared[near]
        shared += self.probed(found, long)
        return found[100 * shared >= percent * (size + self.sizes[found] - shared)]


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its batch that a chain of similar sets leads to.

    A query whose group already holds the whole batch is not searched again:
    it cannot add a link between groups.
    """
    group = np.arange(len(sets))
    index = InvertedLists(sets)
    for query in range(len(sets)):
        if not group.any():
            break
        found = index.similar(query, percent)
        if len(found):
            joined = np.unique(group[np.append(found, query)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return group
