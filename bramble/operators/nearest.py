"""The nearest vectors of one block for every query of another.

Distances are first bounded from below by single-precision matrix products, and
only pairs whose bound does not exceed the ``k``-th distance found so far are
measured in double precision. The result is that of measuring every pair.

Sparse vectors enter these products with their most frequent columns as they are
and with the lengths of small groups of the next ones, which can only make two
vectors look closer than they are. Two vectors seldom share one of the remaining
columns, so each of these keeps a list of the candidates that have it, and a
query adds up the lists of its own columns.
"""

from __future__ import annotations

import numpy as np

#: Queries and candidates whose bounds are computed together.
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 128, 32768
#: Candidates, the shortest, that are measured for every query: they are near to most.
SHORTEST = 64
#: Columns of sparse vectors kept as they are, groups of the next ones, and columns in both; the others have lists.
OWN_COLUMNS, GROUPS, PRODUCT_COLUMNS = 128, 64, 640
#: Entries of dense vectors compared at once when pairs are measured.
ENTRIES_AT_ONCE = 1 << 22


class DenseVectors:
    """Pairs of rows of two matrices."""

    def __init__(self, queries: np.ndarray, candidates: np.ndarray):
        self.queries, self.candidates = queries, candidates
        self.norms = tuple(np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (queries, candidates))

    def bounding(self, scale: float) -> tuple[np.ndarray, np.ndarray]:
        return tuple((x * scale).astype(np.float32) for x in (self.queries, self.candidates))

    def of_candidates(self, short: np.ndarray, order: np.ndarray, scale: float) -> None:
        self.short = short

    def add_listed(self, bounds: np.ndarray, at: int, scale: float) -> None:
        """All columns are in the products already."""

    def of_queries(self, start: int, stop: int) -> None:
        self.start = start

    def to_short(self, queries: int) -> np.ndarray:
        """Distances of each of these queries to each of the short candidates."""
        return self.distances(np.repeat(np.arange(queries), len(self.short)), np.tile(self.short, queries))

    def distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        out, step = np.empty(len(rows)), max(1, ENTRIES_AT_ONCE // max(1, self.queries.shape[1]))
        for at in range(0, len(rows), step):
            gap = self.queries[rows[at : at + step] + self.start] - self.candidates[columns[at : at + step]]
            out[at : at + step] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
        return out


class _Rows:
    """Sparse vectors end to end."""

    def __init__(self, idxs: list[np.ndarray], vals: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, idxs), np.int64, len(idxs))
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.columns = np.concatenate([np.empty(0, np.int64), *idxs]).astype(np.int64)
        self.values = np.concatenate([np.empty(0), *vals]).astype(np.float64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """``values`` added up for each vector."""
        sizes = self.sizes
        out, filled = np.zeros(len(sizes)), sizes > 0
        if filled.any():
            out[filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled])
        return out


class SparseVectors:
    """Pairs of sparse vectors, given as column numbers in ascending order and values."""

    def __init__(self, queries: tuple[list, list], candidates: tuple[list, list]):
        self.queries, self.candidates = _Rows(*queries), _Rows(*candidates)
        known = np.unique(self.queries.columns)
        self.width = len(known)
        for side in (self.queries, self.candidates):
            place = np.searchsorted(known, side.columns)
            found = place < self.width
            found[found] = known[place[found]] == side.columns[found]
            side.columns = np.where(found, place, self.width)  # the last column holds what no query has
        self.norms = tuple(np.sqrt(side.sums(side.values**2)) for side in (self.queries, self.candidates))

    def bounding(self, scale: float) -> tuple[np.ndarray, np.ndarray]:
        often = np.bincount(self.candidates.columns, minlength=self.width + 1)[: self.width]
        self.rank = np.full(self.width + 1, -1)
        self.rank[np.argsort(-often, kind="stable")] = np.arange(self.width)
        place = np.where(self.rank < OWN_COLUMNS, self.rank, OWN_COLUMNS + self.rank % GROUPS)
        sides = []
        for side in (self.queries, self.candidates):
            rank = self.rank[side.columns]
            kept = (rank >= 0) & (rank < PRODUCT_COLUMNS)
            width = OWN_COLUMNS + GROUPS
            cell = np.repeat(np.arange(len(side.sizes)), side.sizes)[kept] * width + place[side.columns[kept]]
            squares = np.bincount(cell, (side.values[kept] * scale) ** 2, len(side.sizes) * width)
            table = np.sqrt(squares).astype(np.float32).reshape(-1, width)
            own = rank[kept] < OWN_COLUMNS
            table.reshape(-1)[cell[own]] = side.values[kept][own] * scale
            sides.append(table)
        return tuple(sides)

    def of_candidates(self, short: np.ndarray, order: np.ndarray, scale: float) -> None:
        """Spreads the short candidates; lists the others by column, for each run of them in this order."""
        c, self.short = self.candidates, short
        self.short_spread = np.zeros((self.width + 1, len(short)))
        for at, j in enumerate(short):
            part = slice(c.starts[j], c.starts[j + 1])
            self.short_spread[c.columns[part], at] = c.values[part]
        place = np.full(len(c.sizes), -1)
        place[order] = np.arange(len(order))
        place = np.repeat(place, c.sizes)
        listed = (self.rank[c.columns] >= PRODUCT_COLUMNS) & (place >= 0)
        run, self.listed = np.divmod(place[listed], CANDIDATES_AT_ONCE)
        key = run * self.width + c.columns[listed]
        by_key = np.argsort(key, kind="stable")
        self.listed, self.weights = self.listed[by_key], (c.values[listed][by_key] * scale).astype(np.float32)
        runs = -(-len(order) // CANDIDATES_AT_ONCE)
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(key, minlength=runs * self.width))])

    def add_listed(self, bounds: np.ndarray, at: int, scale: float) -> None:
        """Takes the products of the listed columns off the bounds of the run of candidates that starts at ``at``."""
        q, first = self.queries, at // CANDIDATES_AT_ONCE * self.width
        for row in range(len(bounds)):
            part = slice(q.starts[self.start + row], q.starts[self.start + row + 1])
            columns, values = q.columns[part], (q.values[part] * scale).astype(np.float32)
            own = self.rank[columns] >= PRODUCT_COLUMNS
            starts, ends = self.ends[columns[own] + first], self.ends[columns[own] + first + 1]
            if (ends > starts).any():
                lists = [slice(*ends_of) for ends_of in zip(starts.tolist(), ends.tolist())]
                weights = np.concatenate([self.weights[x] for x in lists]) * np.repeat(values[own], ends - starts)
                bounds[row] -= np.bincount(np.concatenate([self.listed[x] for x in lists]), weights, bounds.shape[1])

    def of_queries(self, start: int, stop: int) -> None:
        self.start, q = start, self.queries
        self.spread = np.zeros((stop - start, self.width + 1))
        part = slice(q.starts[start], q.starts[stop])
        self.spread[np.repeat(np.arange(stop - start), q.sizes[start:stop]), q.columns[part]] = q.values[part]

    def distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        c, products = self.candidates, np.empty(len(rows))
        starts, ends = c.starts[columns].tolist(), c.starts[columns + 1].tolist()
        for pair, (row, start, end) in enumerate(zip(rows.tolist(), starts, ends)):
            products[pair] = c.values[start:end] @ self.spread[row].take(c.columns[start:end])
        return self._apart(products, rows, columns)

    def to_short(self, queries: int) -> np.ndarray:
        """Distances of each of these queries to each of the short candidates."""
        rows, columns = np.repeat(np.arange(queries), len(self.short)), np.tile(self.short, queries)
        return self._apart((self.spread @ self.short_spread).ravel(), rows, columns)

    def _apart(self, products: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        both = self.norms[0][rows + self.start] ** 2 + self.norms[1][columns] ** 2
        squares = both - 2 * products
        # What rounding leaves between equal vectors is no distance.
        return np.sqrt(np.where(squares < 1e-14 * both, 0.0, squares))


def _first_k(row: np.ndarray, near: np.ndarray, tie: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of each row's ``k`` nearest in order, and their ranks from 0."""
    order = np.lexsort([tie, near, row])
    row = row[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return order[rank < k], rank[rank < k]


def _low_places(bounds: np.ndarray, n: int) -> np.ndarray:
    """``n`` columns with low values in each row: the lowest of the lowest of equal runs."""
    runs = 8 * n
    if bounds.shape[1] < 4 * runs:
        return np.argpartition(bounds, n - 1, axis=1)[:, :n]
    length = bounds.shape[1] // runs
    lowest = bounds[:, : runs * length].reshape(len(bounds), runs, length).argmin(axis=2) + np.arange(runs) * length
    first = np.argpartition(np.take_along_axis(bounds, lowest, axis=1), n - 1, axis=1)[:, :n]
    return np.take_along_axis(lowest, first, axis=1)


def nearest(
    vectors: DenseVectors | SparseVectors, query_ids: np.ndarray, ids: np.ndarray, k: int, decimals: int | None, exclude_self: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, candidate positions and distances of every query's ``k`` nearest.

    Equal distances, rounded to ``decimals`` if given, go to the smaller id.
    Distances that are not finite do not count.
    """
    tie = np.empty(len(ids), np.int64)
    tie[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    with np.errstate(all="ignore"):
        norms = np.concatenate(vectors.norms)
        scale = 1.0 / max(norms[np.isfinite(norms)].max(initial=0.0), 1e-150)
        q, c = vectors.bounding(scale)
        half = (vectors.norms[1] * scale) ** 2 / 2
        # Half the squared distance without the query's own part, less what rounding can add.
        error = (q.shape[1] + 64) * 2.0**-23
        q = np.column_stack([-q, np.ones(len(q)), -error * scale * vectors.norms[0]]).astype(np.float32)
        c = np.column_stack([c, half * (1 - error), scale * vectors.norms[1]]).astype(np.float32)
        by_length = np.argsort(half, kind="stable")
        short, order = by_length[:SHORTEST], np.random.default_rng(0).permutation(by_length[SHORTEST:])
        c = c[order]
        vectors.of_candidates(short, order, scale)
        found = [
            _nearest_of_some(vectors, q, c, order, start, query_ids, ids, tie, scale, k, decimals, exclude_self)
            for start in range(0, len(q), QUERIES_AT_ONCE)
        ]
    return tuple(np.concatenate(x) for x in zip(*found))


def _nearest_of_some(vectors, q, c, order, start, query_ids, ids, tie, scale, k, decimals, exclude_self):
    q = q[start : start + QUERIES_AT_ONCE]
    vectors.of_queries(start, start + len(q))
    own = (vectors.norms[0][start : start + len(q)] * scale) ** 2
    row, column, distance = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def merged(rows: np.ndarray, columns: np.ndarray, far: np.ndarray, *held: np.ndarray):
        """The ``k`` nearest of these pairs and those held, and the distance that later ones must not exceed."""
        if exclude_self:
            far = np.where(query_ids[rows + start] != ids[columns], far, np.inf)
        rows, columns, far = (np.concatenate([a, b[np.isfinite(far)]]) for a, b in zip(held, (rows, columns, far)))
        near = far if decimals is None else np.round(far, decimals)
        kept, rank = _first_k(rows, near, tie[columns], k)
        limit = np.full(len(q), np.inf)
        last = kept[rank == k - 1]
        limit[rows[last]] = far[last] * (1 + 1e-12) + (0 if decimals is None else 10.0**-decimals)
        return rows[kept], columns[kept], far[kept], limit

    def measured(rows: np.ndarray, places: np.ndarray, *held: np.ndarray):
        return merged(rows, order[places], vectors.distances(rows, order[places]), *held)

    short = vectors.short
    row, column, distance, limit = merged(
        np.repeat(np.arange(len(q)), len(short)), np.tile(short, len(q)), vectors.to_short(len(q)), row, column, distance
    )
    for at in range(0, len(c), CANDIDATES_AT_ONCE):
        bounds = q @ c[at : at + CANDIDATES_AT_ONCE].T
        vectors.add_listed(bounds, at, scale)
        if at == 0 and bounds.shape[1] > k:
            rows, low = np.repeat(np.arange(len(q)), k), _low_places(bounds, k).ravel()
            row, column, distance, limit = measured(rows, low, row, column, distance)
            bounds[rows, low] = np.nan
        most = ((limit * scale) ** 2 - own) / 2
        most = most + np.abs(most) * 1e-6 + 1e-30
        # Without a limit every candidate counts, but none that is not a number.
        hit = np.flatnonzero(bounds <= most.astype(np.float32)[:, None])
        if len(hit):
            rows, places = np.divmod(hit, bounds.shape[1])
            row, column, distance, limit = measured(rows, places + at, row, column, distance)
    return row + start, column, distance
