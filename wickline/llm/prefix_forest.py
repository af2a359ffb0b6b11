"""Approximate maximum-inner-product search with a forest of hash prefixes (Bawa, Condie and Ganesan, 2005).

A tree is the sorted array of all vectors' hash strings, one bit per random hyperplane, so the vectors under any prefix
lie together. A query descends to its longest match in each tree. Then all trees ascend in step, one bit at a time. It
stops once a vector as near as its worst result would have been met with the probability asked for (Aumüller et al.,
2019). Close neighbours therefore cost few candidates, and distant ones cost more instead of being lost. Candidates are
screened in single precision, and those that can be among the best are scored exactly.

Vectors are dealt by id to shards of a bounded size, each with its own forest. Queries visit them in blocks, twice. The
first visit only descends, and its results from all shards set a floor for each query. The second ascends as far as that
floor requires. Without it, a shard that holds no close neighbour would be searched through for its own distant ones.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from wickline.operators.frames import top_n_per_key
from wickline.session import materialize_scratch_table

#: A 32-bit key holds the number of the tree and then the hash string, so that one sorted array holds a whole forest.
HASH_BITS = 24
MAX_TREES = 255

#: This many queries ascend together and share matrix products. Each has its own candidates and stops by itself.
_QUERIES_PER_BATCH = 128
#: Bounds the memory where a prefix holds much of a shard, as that of a frequent vector does.
_CANDIDATES_PER_BATCH = 1 << 15
_TILE_KEY = ("dimensions", "shard", "block")
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame, trees: int = 64, shard_rows: int = 16_384, seed: int = 0
) -> DataFrame:
    """Index rows of ``vec_id`` and ``embedding``: one row per shard, which can be stored as a table.

    Rows take no part if their id or vector is null, or the vector is zero or holds a null or non-finite number. Of rows
    with one id, the greatest vector counts. Other columns are ignored.
    """
    if not 1 <= trees <= MAX_TREES:
        raise ValueError(f"A forest has between 1 and {MAX_TREES} trees.")

    def build_shard(rows: pa.Table) -> pa.Table:
        np.savez(
            packed := io.BytesIO(),
            **vars(
                Forest.build(
                    *_extract_ids_and_vectors(rows.sort_by("vec_id")), trees, seed
                )
            ),
        )
        return (
            rows.select(["dimensions", "shard"])
            .slice(0, 1)
            .append_column("forest", [[packed.getvalue()]])
        )

    shards = max(1, math.ceil(vectors.count() / shard_rows))
    dealt = _filter_valid_vectors(vectors).withColumn(
        "shard", pmod(F.hash("vec_id"), lit(shards))
    )
    return dealt.groupBy("dimensions", "shard").applyInArrow(
        build_shard, "dimensions int, shard int, forest binary"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    recall: float = 0.95,
    block_rows: int = 4096,
) -> DataFrame:
    """For each query, the ``count`` greatest inner products found: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries are rows like those of ``build_index``, under the same rules. Candidates are all indexed vectors of the
    query's length but the one with its id; if they are too few, all are returned. Each true neighbour is found with a
    probability of at least ``recall``, and 1 makes the search exact. Scores are exact, in double precision, and ties go
    to the smaller id. The index is read several times, so store it first.
    """
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    asking = materialize_scratch_table(_filter_valid_vectors(queries), "queries")
    blocks = max(1, math.ceil(asking.count() / block_rows))
    asking = asking.withColumn("block", pmod(F.hash("vec_id"), lit(blocks)))

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_key(found, ["query_id"], [desc("score"), "vec_id"], count)

    def best_of_all_shards(rows: DataFrame, sureness: float) -> DataFrame:
        return best(
            index.withColumn("block", _explode_range(blocks))
            .groupBy(*_TILE_KEY)
            .cogroup(
                rows.withColumn("shard", _explode_range(shards)).groupBy(*_TILE_KEY)
            )
            .applyInArrow(
                lambda forests, block: _search_tile(forests, block, count, sureness),
                _RESULT_SCHEMA,
            )
        )

    descended = materialize_scratch_table(
        best_of_all_shards(asking.withColumn("floor", lit(-math.inf)), 0), "descended"
    )
    floors = descended.filter(col("rank") == count).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    ascended = best_of_all_shards(asking.join(floors, "vec_id", "left"), recall)
    ranked = best(
        ascended.union(descended)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Forest:
    """One shard's vectors in the order of their ids, and its trees."""

    ids: np.ndarray
    vectors: np.ndarray
    #: The greatest length of a vector.
    radius: np.ndarray
    #: By tree, coordinate and bit. There is one more coordinate than the vectors have.
    planes: np.ndarray
    #: The sorted keys of all trees, and the row of each.
    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int
    ) -> Forest:
        planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1] + 1, HASH_BITS), np.float32
        )
        lengths = _l2_norms(vectors)
        radius = lengths.max()
        # The added coordinate makes all vectors equally long, so that a greater inner product is a smaller angle.
        points = np.column_stack(
            [vectors / radius, np.sqrt(1 - (lengths / radius) ** 2)]
        )
        keys = _compute_hash_keys(points, planes).ravel()
        order = np.argsort(keys, kind="stable")
        return cls(
            ids,
            vectors,
            radius,
            planes,
            keys[order],
            (order // trees).astype(np.min_scalar_type(len(ids))),
        )

    def contenders(
        self,
        queries: np.ndarray,
        own_ids: np.ndarray,
        floors: np.ndarray,
        count: int,
        recall: float,
    ) -> tuple[list[np.ndarray], int]:
        """Per query, the rows met that may reach its floor and be among its best; and how many rows were read."""
        batch, lengths = len(queries), _l2_norms(queries)
        directions = (queries / lengths[:, None]).astype(np.float32)
        ascent = _BottomUpSearchState(
            self.keys,
            _compute_hash_keys(np.pad(directions, [(0, 0), (0, 1)]), self.planes),
        )
        # More than single precision can move the difference of two cosines.
        slack = (queries.shape[1] + 2) * 2.0**-22
        # A pair is numbered ``row * batch + query``. A query's bar is the cosine that a result has to reach.
        cosines = np.empty((len(self.ids), batch), np.float32)
        unread = np.ones(len(self.ids), bool)
        held = np.empty(0, np.intp)
        unmet = np.ones(cosines.size, bool)
        bars = floors / self.radius / lengths
        while len(ascent.queries):
            least = (bars - slack).clip(-2, 2).astype(np.float32)
            found = [held]
            for askers, places in ascent.step():
                rows = self.rows.take(places).astype(np.intp)
                if unread.any() and len(
                    new := _sorted_unique(rows.compress(unread.take(rows)))
                ):
                    cosines[new], unread[new] = (
                        self._scaled.take(new, axis=0) @ directions.T,
                        False,
                    )
                pairs = rows * batch + askers
                promising = pairs.compress(cosines.take(pairs) >= least.take(askers))
                found.append(_sorted_unique(promising[unmet[promising]]))
                unmet[found[-1]] = False
            held = np.concatenate(found)
            held = held[self.ids[held // batch] != own_ids[held % batch]]
            bars = np.maximum(
                bars,
                _kth_largest_per_query(cosines.take(held), held % batch, batch, count),
            )
            held = held[cosines.take(held) >= bars[held % batch] - slack]
            ascent.stop_where_sure(bars, recall)
        rows, askers = np.divmod(held, batch)
        return [rows[askers == query] for query in range(batch)], np.count_nonzero(
            ~unread
        )

    def best_among(
        self, rows: np.ndarray, query: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and exact scores of the best of ``rows``, best first."""
        # Unlike a matrix product, this sums every row alike, so equal vectors tie exactly.
        scores = np.einsum(
            "ij,j->i",
            self.vectors.take(rows, axis=0).astype(float),
            query.astype(float),
        )
        order = np.lexsort((rows, -scores))[:count]
        return self.ids[rows[order]], scores[order]

    @cached_property
    def _scaled(self) -> np.ndarray:
        return (self.vectors / self.radius).astype(np.float32)


class _BottomUpSearchState:
    """The queries that still ascend, and per tree the stretch of sorted keys that shares a prefix with each."""

    def __init__(self, keys: np.ndarray, hashes: np.ndarray) -> None:
        self.queries = np.arange(len(hashes))
        self._keys, self._hashes = keys, hashes
        self._low = self._high = self._places(hashes.ravel(), "left").reshape(
            hashes.shape
        )
        # A tree's longest match is one of the two keys between which the query's would lie.
        closest = min(
            self._difference(self._low - 1).min(), self._difference(self._high).min()
        )
        self._prefix_bits = HASH_BITS - int(closest).bit_length() + 1

    def step(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Shorten the prefix by one bit. Yields the keys that this adds, in portions of their queries and places."""
        self._prefix_bits -= 1
        ignored = np.uint32((1 << HASH_BITS - self._prefix_bits) - 1)
        low, high = self._low.copy(), self._high.copy()
        down = self._difference(low - 1) <= ignored
        up = self._difference(high) <= ignored
        low[down] = self._places(self._hashes[down] & ~ignored, "left")
        high[up] = self._places(self._hashes[up] | ignored, "right")
        starts = np.concatenate([low[down], self._high[up]])
        ends = np.concatenate([self._low[down], high[up]])
        askers = self.queries[np.concatenate([down.nonzero()[0], up.nonzero()[0]])]
        self._low, self._high, sizes = low, high, ends - starts
        cuts = np.flatnonzero(np.diff(sizes.cumsum() // _CANDIDATES_PER_BATCH)) + 1
        for some in map(slice, [0, *cuts], [*cuts, None]):
            yield askers[some].repeat(sizes[some]), _expand_ranges(
                starts[some], ends[some]
            )

    def stop_where_sure(self, bars: np.ndarray, recall: float) -> None:
        """End the ascent at the roots, and of each query that has met any vector at its bar with that probability."""
        own_bars = bars[self.queries]
        trees = self._hashes.shape[1]
        same_bit = 1 - np.arccos(own_bars.clip(-1, 1)) / math.pi
        sure = (
            np.isfinite(own_bars)
            & (recall < 1)
            & ((1 - same_bit**self._prefix_bits) ** trees <= 1 - recall)
        )
        going = ~sure & (self._prefix_bits > 0)
        self.queries, self._hashes = self.queries[going], self._hashes[going]
        self._low, self._high = self._low[going], self._high[going]

    def _places(self, wanted: np.ndarray, side: str) -> np.ndarray:
        """Keys that are looked up in order take much the same path, which then stays in the processor's cache."""
        order = wanted.argsort()
        places = np.empty(len(wanted), np.intp)
        places[order] = self._keys.searchsorted(wanted[order], side)
        return places

    def _difference(self, places: np.ndarray) -> np.ndarray:
        return self._keys.take(places, mode="clip") ^ self._hashes


def _search_tile(
    forests: pa.Table, block: pa.Table, count: int, recall: float
) -> pa.Table:
    """What one shard holds for one block of queries."""
    if not len(forests) or not len(block):
        return _RESULT_ARROW_SCHEMA.empty_table()
    forest = Forest(**np.load(io.BytesIO(forests["forest"][0].as_py())))
    block = block.sort_by("vec_id")
    results = []
    for start in range(0, len(block), _QUERIES_PER_BATCH):
        batch = block.slice(start, _QUERIES_PER_BATCH)
        (query_ids, queries), floors = (
            _extract_ids_and_vectors(batch),
            batch["floor"].fill_null(-math.inf).to_numpy(),
        )
        contenders, _ = forest.contenders(queries, query_ids, floors, count, recall)
        for query_id, query, rows in zip(query_ids, queries, contenders):
            ids, scores = forest.best_among(rows, query, count)
            results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        schema=_RESULT_ARROW_SCHEMA,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = forall("embedding", lambda number: F.abs(number) < math.inf)
    taking_part = (
        col("vec_id").isNotNull()
        & finite
        & exists("embedding", lambda number: number != 0)
    )
    single = vectors.filter(taking_part).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return single.agg(F.max("embedding").alias("embedding")).withColumn(
        "dimensions", size("embedding")
    )


def _explode_range(limit: int) -> Column:
    return explode(sequence(lit(0), lit(limit - 1)))


def _extract_ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), rows[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _compute_hash_keys(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The key of each point in each tree."""
    place_values = 2 ** np.arange(HASH_BITS, dtype=np.float32)
    steps = np.array_split(points.astype(np.float32), math.ceil(len(points) / 1024))
    hashes = np.concatenate(
        [((some @ planes > 0) @ place_values).T for some in steps]
    ).astype(np.uint32)
    return hashes | np.arange(len(planes), dtype=np.uint32) << HASH_BITS


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + (ends - lengths.cumsum()).repeat(lengths)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(np.abs(vectors.astype(float)), axis=1)


def _sorted_unique(numbers: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, whose hash table is several times slower than sorting."""
    numbers = np.sort(numbers)
    return np.concatenate([numbers[:1], numbers[1:][numbers[1:] != numbers[:-1]]])


def _kth_largest_per_query(
    cosines: np.ndarray, askers: np.ndarray, queries: int, count: int
) -> np.ndarray:
    """Per query, the last of its ``count`` greatest cosines, or minus infinity if it has fewer."""
    sizes = np.bincount(askers, minlength=queries)
    nth = np.full(queries, -math.inf)
    # Cosines differ by less than 4, so this sorts by query and then by falling cosine.
    order = np.argsort(4.0 * askers - cosines)
    nth[sizes >= count] = cosines[
        order[(sizes.cumsum() - sizes + count - 1)[sizes >= count]]
    ]
    return nth
