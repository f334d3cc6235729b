"""Approximate nearest neighbour search by inner product, using random projection forests.

Vectors are partitioned into shards of bounded size, each indexed by its own forest. Queries are
sent to every shard in blocks of bounded size. Candidates from the visited leaves are reranked by
exact score, and the per-shard top-k results are merged.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm import arrays
from airledger.llm.forest import Forest
from airledger.llm.frames import stored
from airledger.operators.joins import broadcast_if_small
from airledger.session import compute_num_tasks

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Number of queries per block also run by brute force to calibrate the search depth.
_PROBE_QUERIES = 32


def build_index(
    vectors: DataFrame,
    trees: int = 32,
    leaf_size: int = 128,
    shard_values: int = 1 << 20,
) -> DataFrame:
    """Index ``vec_id`` and ``embedding`` rows in shards of about ``shard_values`` components.

    The result has one row per shard and can be saved like any table. Rows are skipped if the id is
    null, or if the vector is null, empty, all zeros or has a null or non-finite component.
    """

    def build_shard(table: pa.Table) -> pa.Table:
        shard = _Shard.build(*_as_matrix(table), trees, leaf_size)
        keys = (
            table.select(["dimension", "part"])
            .slice(0, 1)
            .rename_columns(["dimension", "shard"])
        )
        return keys.append_column("content", pa.array([shard.to_bytes()]))

    shards = _assign_partitions(
        _filter_valid_vectors(vectors), F.lit(shard_values) / F.col("dimension")
    )
    schema = "dimension int, shard long, content binary"
    return stored(
        shards.groupBy("dimension", "part").applyInArrow(build_shard, schema), "forests"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    block_size: int = 1024,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. ``queries`` has the same
    columns and validity rules as the indexed vectors. ``score`` is the exact inner product in
    double precision, with ties broken by smallest id. A query never matches its own id or a vector
    of a different dimension. Duplicate id pairs keep only their highest score. The result is empty
    if the index or the queries are empty.

    For each shard and block of about ``block_size`` queries, a brute-force search on a sample
    determines how many leaves every query visits to reach the target ``recall``.
    """

    def search_tile(shards: pa.Table, block: pa.Table) -> pa.Table:
        if not len(block):
            return _RESULT_SCHEMA.empty_table()
        shard = _Shard.from_bytes(shards["content"][0].as_py())
        result_columns = zip(*shard.search(*_as_matrix(block), k, recall))
        return pa.table(
            list(map(np.concatenate, result_columns)), schema=_RESULT_SCHEMA
        )

    blocks = stored(
        _assign_partitions(_filter_valid_vectors(queries), F.lit(block_size)), "queries"
    )
    tile_keys = ["dimension", "shard", "part"]
    block_ids = blocks.select("dimension", "part").distinct()
    tiles = broadcast_if_small(
        index.select("dimension", "shard").join(block_ids, "dimension")
    )
    num_tasks = compute_num_tasks(index.sparkSession, tiles.count(), 1)
    shards = index.join(tiles, ["dimension", "shard"]).repartition(
        num_tasks, *tile_keys
    )
    blocks = blocks.join(tiles, ["dimension", "part"]).repartition(
        num_tasks, *tile_keys
    )
    cogrouped = shards.groupBy(tile_keys).cogroup(blocks.groupBy(tile_keys))
    candidates = cogrouped.applyInArrow(search_tile, from_arrow_schema(_RESULT_SCHEMA))

    pairs = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    deduped = pairs.agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return df.where(is_valid).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimension"),
    )


def _assign_partitions(df: DataFrame, target_rows: Column) -> DataFrame:
    """Deduplicate rows and hash them into roughly equal partitions (``part``) per dimension."""
    partition_counts = df.groupBy("dimension").agg(
        F.ceil(F.count("*") / target_rows).alias("parts")
    )
    partition_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.col("parts"))
    joined = df.distinct().join(broadcast_if_small(partition_counts), "dimension")
    return joined.withColumn("part", partition_id).drop("parts")


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a float64 matrix."""
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


@dataclass(frozen=True)
class _Shard:
    """An index shard of distinct ``vectors``. ``bounds`` delimits each vector's sorted ``ids``."""

    vectors: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    forest: Forest

    @staticmethod
    def build(
        ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_size: int
    ) -> "_Shard":
        unique_vectors, rows = np.unique(vectors, axis=0, return_inverse=True)
        rows, ids = np.unique(np.column_stack([rows, ids]), axis=0).T
        forest = Forest.grow(unique_vectors, trees, leaf_size)
        return _Shard(
            unique_vectors, ids, arrays.lengths_to_bounds(np.bincount(rows)), forest
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard, downcasting vectors to float32 when that is lossless."""
        buffer, forest = io.BytesIO(), self.forest
        with np.errstate(over="ignore"):
            vectors_f32 = self.vectors.astype(np.float32)
        vectors = (
            vectors_f32 if np.array_equal(vectors_f32, self.vectors) else self.vectors
        )
        np.savez(buffer, vectors, self.ids, self.bounds, *vars(forest).values())
        return buffer.getvalue()

    @staticmethod
    def from_bytes(content: bytes) -> "_Shard":
        vectors, ids, bounds, *forest_arrays = np.load(io.BytesIO(content)).values()
        return _Shard(vectors.astype(np.float64), ids, bounds, Forest(*forest_arrays))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each query's top ``k`` in this shard as (repeated query id, ids, scores)."""
        num_leaves = self._leaves_needed(query_ids, queries, k, recall)
        for query_id, query in zip(query_ids, queries):
            _, ids, scores = self._best(
                self.forest.candidates(query, num_leaves), query_id, query, k
            )
            yield np.full(len(ids), query_id), ids, scores

    def _leaves_needed(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> int:
        """Estimate the leaf count needed to reach ``recall`` from an evenly spaced query sample."""
        all_rows = np.arange(len(self.vectors))
        step = -(-len(queries) // _PROBE_QUERIES)
        leaf_counts = [np.ones(1)]
        for query_id, query in zip(query_ids[::step], queries[::step]):
            rows, _, _ = self._best(all_rows, query_id, query, k)
            leaf_counts.append(self.forest.leaves_to_reach(query, rows))
        estimate = np.quantile(np.concatenate(leaf_counts), recall, method="higher")
        return max(int(estimate), len(self.forest.leaves))

    def _best(
        self, rows: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` in ``rows`` as (rows, ids, exact scores), excluding ``query_id``."""
        scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        limit = min(k + 1, len(rows))
        while True:
            top = np.flatnonzero(scores >= np.partition(scores, -limit)[-limit])
            # Ids that share a vector tie, so only the first k other than the query id can qualify.
            starts = self.bounds[rows[top]]
            counts = np.minimum(self.bounds[rows[top] + 1] - starts, k + 1)
            top = np.repeat(top, counts)
            ids = self.ids[arrays.concat_ranges(starts, counts)]
            order = np.lexsort((ids, -scores[top]))
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
            order = order[ids[order] != query_id][:k]
            if len(order) == k or limit == len(rows):
                return rows[top[order]], ids[order], scores[top[order]]
            # Some ids have multiple vectors, so retry with more candidates to get k distinct ids.
            limit = min(2 * limit, len(rows))
