"""A flat graph over vectors of unit length, and searches in it for everything close to a query."""

from __future__ import annotations

import numpy as np

DEGREE = 24
CANDIDATES = 48
# A neighbour is left out if one kept before it is closer to it, by this factor, than the vector itself.
ROBUST = 1.2
# Rows of the clusters that the graph is first built over; each row is in the nearest two.
CLUSTER = 1024
BEAM = 8
BLOCK = 512
PAIRS = 1 << 14


def centres_of(vectors: np.ndarray, count: int, turns: int = 6) -> np.ndarray:
    """Unit vectors in the middle of ``count`` clusters, found on the given rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, count).astype(int)].copy()
    for _ in range(turns):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        sizes = np.linalg.norm(sums, axis=1)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest centres, nearest first."""
    count = min(count, len(centres))
    out = np.empty((len(vectors), count), np.int32)
    for begin in range(0, len(vectors), 4096):
        near = vectors[begin:begin + 4096] @ centres.T
        out[begin:begin + 4096] = np.argsort(-near, axis=1, kind="stable")[:, :count]
    return out


def pruned_lists(vectors: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of every row; -1 where there are fewer.

    Robust pruning chooses neighbours that lie in different directions, so the graph leads out of dense groups.
    The nearest of the others fill the list, so that it also leads to everyone within such a group.
    """
    size, wanted = len(vectors), min(CANDIDATES, len(vectors) - 1)
    out = np.full((size, DEGREE), -1, np.int32)
    for begin in range(0, size if wanted else 0, BLOCK):
        block = vectors[begin:begin + BLOCK]
        near = block @ vectors.T
        near[np.arange(len(block)), begin + np.arange(len(block))] = -2
        found = np.argpartition(-near, wanted - 1, axis=1)[:, :wanted]
        order = np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable")
        found = np.take_along_axis(found, order, 1)
        far = 1 - np.take_along_axis(near, found, 1)
        between = 1 - np.einsum("ikd,ijd->ikj", vectors[found], vectors[found])
        alive = np.ones(found.shape, bool)
        for k in range(wanted):
            beaten = ROBUST * between[:, k] <= far
            beaten[:, :k + 1] = False
            alive &= ~(beaten & alive[:, k, None])
        kept = np.argsort(~alive, axis=1, kind="stable")[:, :DEGREE]
        out[begin:begin + BLOCK, :kept.shape[1]] = np.take_along_axis(found, kept, 1)
    return out


class NearGraph:
    """Vectors with the union of the adjacency lists that overlapping clusters gave them.

    ``medoids`` are the rows nearest to each cluster's middle; searches start there.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rough = vectors.astype(np.float32)
        parts = -(-len(vectors) // CLUSTER)
        sample = self.rough[:: max(1, len(vectors) // (64 * parts))]
        centres = centres_of(sample, parts)
        near = nearest_centres(self.rough, centres, 2)
        lists, medoids = np.full((len(vectors), 2 * DEGREE), -1, np.int32), []
        for part in range(parts):
            rows, turn = np.nonzero(near == part)
            if len(rows):
                medoids.append(rows[(self.rough[rows] @ centres[part]).argmax()])
                own = pruned_lists(self.rough[rows])
                lists[rows[:, None], turn[:, None] * DEGREE + np.arange(DEGREE)] = np.where(own < 0, -1, rows[own])
        self.medoids = np.unique(medoids)
        self.lists = np.hstack([lists, self._reverse(lists)])

    @staticmethod
    def _reverse(lists: np.ndarray) -> np.ndarray:
        """Edges back from a row to those that list it, up to ``DEGREE``.

        Rows that few others list come first: without these edges a search might never reach them.
        """
        rows, columns = np.nonzero(lists >= 0)
        to = lists[rows, columns]
        order = np.lexsort((np.bincount(to, minlength=len(lists))[rows], to))
        to, rows = to[order], rows[order]
        place = np.arange(len(to)) - np.searchsorted(to, to)
        kept = place < DEGREE
        back = np.full((len(lists), DEGREE), -1, np.int32)
        back[to[kept], place[kept]] = rows[kept]
        return back

    def search(self, queries: np.ndarray, own: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) found with a cosine of at least ``least``.

        A greedy walk leads from the medoids towards each query. From every row within the range the search goes
        on to all its neighbours, until no new one is within it. ``own`` is the query's own row, from which the
        search starts as well, or -1. Cosines are checked in double precision.
        """
        rough, floor = queries.astype(np.float32), least - 1e-5
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        hits: list[tuple[np.ndarray, np.ndarray]] = []

        def look(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            """Cosines of pairs not seen before, -2 for others; those within the range are noted."""
            near = np.full(len(row), -2, np.float32)
            fresh = np.flatnonzero((row >= 0) & ~seen[query, row])
            _, first = np.unique(query[fresh] * np.int64(len(self.vectors)) + row[fresh], return_index=True)
            fresh = fresh[first]
            seen[query[fresh], row[fresh]] = True
            near[fresh] = np.einsum("id,id->i", rough[query[fresh]], self.rough[row[fresh]])
            inside = fresh[near[fresh] >= floor]
            if len(inside):
                hits.append((query[inside], row[inside]))
            return near

        active = np.arange(len(queries))
        beam = np.hstack([np.tile(self.medoids, (len(queries), 1)), own[:, None]]).astype(np.int64)
        near, walked = look(np.repeat(active, beam.shape[1]), beam.ravel()).reshape(beam.shape), np.zeros(beam.shape, bool)
        while True:
            order = np.argsort(-near, axis=1, kind="stable")[:, :BEAM]
            beam, near, walked = (np.take_along_axis(x, order, 1) for x in (beam, near, walked))
            waiting = ~walked & (near > -2)
            on = waiting.any(axis=1)
            active, beam, near, walked, waiting = (x[on] for x in (active, beam, near, walked, waiting))
            if not len(active):
                break
            each, best = np.arange(len(active)), waiting.argmax(axis=1)
            walked[each, best] = True
            reached = self.lists[beam[each, best]].astype(np.int64)
            new = look(np.repeat(active, reached.shape[1]), reached.ravel()).reshape(reached.shape)
            beam, near, walked = np.hstack([beam, reached]), np.hstack([near, new]), np.hstack([walked, np.zeros(reached.shape, bool)])
        done = 0
        while done < len(hits):
            query, row = hits[done]
            done += 1
            for begin in range(0, len(query), PAIRS):
                reached = self.lists[row[begin:begin + PAIRS]].astype(np.int64)
                look(np.repeat(query[begin:begin + PAIRS], reached.shape[1]), reached.ravel())
        if not hits:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        query, row = (np.concatenate(x) for x in zip(*hits))
        kept = np.concatenate([np.einsum("id,id->i", queries[query[b:b + PAIRS]], self.vectors[row[b:b + PAIRS]]) >= least
                               for b in range(0, len(query), PAIRS)])
        return query[kept], row[kept]
