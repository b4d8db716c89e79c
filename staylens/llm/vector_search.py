"""Exact top-k search with vector-approximation files (Weber, Schek and Blott, VLDB 1998).

Each block of vectors is quantised to one small cell index per dimension. A query first scans only
the cells to compute distance bounds for every vector. It then computes exact distances in order
of lower bound, stopping once no remaining candidate can beat the current k-th best.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from staylens.llm.runtime import arrow_schema
from staylens.session import prepare_executors

Metric = Literal["inner_product", "euclidean"]

_BLOCK_SCHEMA = "block int, width int, ids binary, vectors binary, edges binary, cells binary, norms binary"
_QUERIES_PER_SCAN = 64
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class ApproximationFile:
    """Vector index with one row per block. ``blocks`` can be saved as a table and reused."""

    blocks: DataFrame
    block_count: int
    block_rows: int
    element_type: Literal["long", "double"]

    @classmethod
    def of(
        cls, vectors: DataFrame, cell_bits: int = 6, block_rows: int = 8192
    ) -> "ApproximationFile":
        """Build an index from the valid ``vec_id, embedding`` rows.

        A row is dropped if its id or vector is null, a component is null or non-finite, or its
        squared norm overflows the element type. Integer vectors are scored in 64-bit integers.
        Shorter vectors are zero-padded. Cell boundaries are per-block quantiles.
        """
        if not 1 <= cell_bits <= 8:
            raise ValueError("a cell number takes from 1 to 8 bits")
        prepare_executors(vectors.sparkSession)
        is_integral = isinstance(
            vectors.schema["embedding"].dataType.elementType, IntegralType
        )
        element_type = "long" if is_integral else "double"
        schema = arrow_schema(_BLOCK_SCHEMA)

        def quantise_block(table: pa.Table) -> pa.Table:
            matrix = _to_matrix(table["embedding"])
            quantile_indices = np.linspace(
                0, len(matrix) - 1, (1 << cell_bits) + 1
            ).astype(np.int64)
            edges = np.sort(matrix, axis=0)[quantile_indices]
            cells = np.empty(matrix.shape, np.uint8)
            for dim, column in enumerate(matrix.T):
                cells[:, dim] = np.searchsorted(edges[1:-1, dim], column, "right")
            squared_norms = np.square(matrix, dtype=float).sum(axis=1)
            arrays = (
                table["vec_id"].to_numpy(),
                matrix,
                edges.astype(float),
                cells,
                squared_norms,
            )
            row = (
                table["block"][0].as_py(),
                matrix.shape[1],
                *[array.tobytes() for array in arrays],
            )
            return pa.table([[value] for value in row], schema=schema)

        bucketed_df, num_blocks = _assign_groups(
            vectors, element_type, "block", block_rows
        )
        blocks = bucketed_df.groupBy("block").applyInArrow(
            quantise_block, _BLOCK_SCHEMA
        )
        return cls(blocks, num_blocks, block_rows, element_type)

    def search(
        self,
        queries: DataFrame,
        k: int,
        metric: Metric = "inner_product",
        skip_own: bool = True,
    ) -> DataFrame:
        """Return the top ``k`` vectors per valid query as ``query_id, rank, vec_id, score``.

        ``score`` is the inner product (ranked descending) or the squared Euclidean distance
        (ranked ascending). Ties are broken by the smaller ``vec_id``. ``skip_own`` excludes vectors
        with the same id as the query. If there are fewer than ``k`` vectors, all are returned.
        Indexed vectors are not deduplicated, and queries with the same id share one ranking. Empty
        inputs produce no rows.

        Each query batch is cogrouped with each vector block, which keeps task size bounded.
        """
        if k < 1 or metric not in ("inner_product", "euclidean"):
            raise ValueError(
                "k must be positive, and the metric inner_product or euclidean"
            )
        ddl = f"query_id long, vec_id long, distance {self.element_type}"
        schema = arrow_schema(ddl)

        def search_block(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            if not len(query_batch) or not len(block):
                return schema.empty_table()
            return pa.table(
                _SearchBlock(block, query_batch).nearest(k, metric, skip_own),
                schema=schema,
            )

        def explode_range(count: int):
            return explode(sequence(lit(0), lit(count - 1)))

        distinct_queries = queries.select("vec_id", "embedding").distinct()
        query_batches, num_batches = _assign_groups(
            distinct_queries, self.element_type, "batch", self.block_rows
        )
        query_batches = query_batches.withColumn(
            "block", explode_range(self.block_count)
        ).groupBy("block", "batch")
        blocks = self.blocks.withColumn("batch", explode_range(num_batches)).groupBy(
            "block", "batch"
        )
        rank_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
        score = -col("distance") if metric == "inner_product" else col("distance")
        return (
            query_batches.cogroup(blocks)
            .applyInArrow(search_block, ddl)
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .select("query_id", "rank", "vec_id", score.alias("score"))
        )


def _assign_groups(
    vectors: DataFrame, element_type: str, group_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Hash valid rows into groups of about ``group_size``; return the rows and the group count."""
    num_groups = max(math.ceil(vectors.count() / group_size), 1)
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    overflow_limit = 2.0**63 if element_type == "long" else math.inf
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm < overflow_limit)
    ).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast(f"array<{element_type}>").alias("embedding"),
    )
    return (
        valid_df.withColumn(
            group_col, pmod(xxhash64("vec_id"), lit(num_groups)).cast("int")
        ),
        num_groups,
    )


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


class _SearchBlock:
    """Searches one index block for a query batch. Inner products are negated to act as distances."""

    def __init__(self, block: pa.Table, query_batch: pa.Table):
        def read_array(name: str, dtype) -> np.ndarray:
            return np.frombuffer(block[name][0].as_py(), dtype)

        self.width = block["width"][0].as_py()
        self.query_ids = query_batch["vec_id"].to_numpy()
        self.queries = _to_matrix(query_batch["embedding"], self.width)
        self.ids = read_array("ids", np.int64)
        self.norms = read_array("norms", float)
        self.vectors = read_array("vectors", self.queries.dtype).reshape(-1, self.width)
        edges = read_array("edges", float).reshape(-1, self.width)
        cell_indices = read_array("cells", np.uint8).reshape(-1, self.width), np.arange(
            self.width
        )
        centres = (edges[1:] + edges[:-1]) / 2
        radii = np.diff(edges, axis=0) / 2
        radii += _ROUNDING_MARGIN * (np.abs(centres) + radii)
        self.centres = centres[cell_indices].T
        self.radii = radii[cell_indices].T

    def nearest(self, k: int, metric: Metric, skip_own: bool) -> list[np.ndarray]:
        """Return query ids, vector ids and distances for each query's top ``k`` in this block."""
        results = []
        for start in range(0, len(self.queries), _QUERIES_PER_SCAN):
            chunk = slice(start, start + _QUERIES_PER_SCAN)
            bounds = self._bounds(self.queries[chunk], metric)
            queries_with_bounds = zip(
                self.query_ids[chunk], self.queries[chunk], *bounds, strict=True
            )
            for query_id, query, lower, upper in queries_with_bounds:
                is_candidate = (
                    self.ids != query_id if skip_own else np.ones(len(self.ids), bool)
                )
                if np.count_nonzero(is_candidate) > k:
                    is_candidate &= (
                        lower <= np.partition(upper[is_candidate], k - 1)[k - 1]
                    )
                rows, distances = self._refine(
                    query, np.flatnonzero(is_candidate), lower, k, metric
                )
                results.append(
                    (np.full(len(rows), query_id), self.ids[rows], distances)
                )
        return [np.concatenate(column) for column in zip(*results, strict=True)]

    def _bounds(
        self, queries: np.ndarray, metric: Metric
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute lower and upper distance bounds from the cells for each query-vector pair."""
        truncated = queries[:, : self.width].astype(float)
        estimate = -truncated @ self.centres
        max_error = np.abs(truncated) @ self.radii
        if metric == "euclidean":
            squared_norms = (
                np.square(queries, dtype=float).sum(axis=1, keepdims=True) + self.norms
            )
            estimate = squared_norms + 2 * estimate
            max_error = 2 * max_error + _ROUNDING_MARGIN * squared_norms
        return estimate - max_error, estimate + max_error

    def _refine(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        lower: np.ndarray,
        k: int,
        metric: Metric,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score candidates in lower-bound order, in growing batches, until the top ``k`` is final."""
        candidates = candidates[np.argsort(lower[candidates])]
        distances = self._distances(query, candidates[:k], metric)
        while (num_scored := len(distances)) < len(candidates):
            if lower[candidates[num_scored]] > np.partition(distances, k - 1)[k - 1]:
                break
            new_distances = self._distances(
                query, candidates[num_scored : num_scored + num_scored // 2 + 1], metric
            )
            distances = np.concatenate([distances, new_distances])
        top_k = np.lexsort((self.ids[candidates[: len(distances)]], distances))[:k]
        return candidates[top_k], distances[top_k]

    def _distances(
        self, query: np.ndarray, rows: np.ndarray, metric: Metric
    ) -> np.ndarray:
        truncated = query[: self.width]
        extra_dims = query[self.width :]
        if metric == "inner_product":
            return -(self.vectors[rows] * truncated).sum(axis=1)
        return (
            np.square(self.vectors[rows] - truncated).sum(axis=1)
            + extra_dims @ extra_dims
        )
