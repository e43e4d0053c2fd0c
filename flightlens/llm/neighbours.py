"""Approximate nearest neighbour search by inner product, using a random projection forest.

The forest is built from a bounded sample, and every vector is then assigned to one leaf per tree. Each query probes
leaves from the trees' shared priority queue until it has enough candidates, which are joined on the leaf id and ranked
by exact score. The number of candidates needed depends on the data, so it is estimated against brute-force search on a
sample of the queries. Leaves with many vectors or queries are split into tiles to spread the work across tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)

from flightlens.llm.batches import (
    matrix_to_lists,
    lists_to_matrix,
    build_list_array,
    mark_run_starts,
)
from flightlens.llm.examples import bounded_sample
from flightlens.llm.forest import Forest
from flightlens.workspace import as_table

NUM_TREES = 8
LEAF_SIZE = 256
SAMPLE_VECTORS = 32_768
SAMPLE_QUERIES = 200
TARGET_RECALL = 0.96

_TILE_KEYS = ["leaf", "asking_part", "filed_part"]
_TILE_ROWS = 1024
_MATCHES_PER_BATCH = 1 << 18
_QUERIES_PER_GROUP = 2000

_SHORTLISTS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class ForestIndex:
    """A vector index. `rows` holds `vec_id`, `vector` and `leaves`, and `leaf_sizes` is the row count per leaf."""

    forest: Forest
    rows: DataFrame
    leaf_sizes: np.ndarray

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return self.forest.normals.shape[2] - 1


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero `embedding`."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )


def _pad_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    zeros = array_repeat(
        lit(0).cast(vectors.schema["vector"].dataType.elementType), dim - size("vector")
    )
    return vectors.withColumn("vector", concat(F.slice("vector", 1, dim), zeros))


def _to_float64_matrix(vectors: pa.ListArray) -> np.ndarray:
    return lists_to_matrix(vectors).astype(np.float64)


def _count_by_leaf(df: DataFrame, forest: Forest) -> np.ndarray:
    counts = (
        df.select(explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    return np.bincount(
        counts["leaf"].to_numpy(), counts["count"].to_numpy(), forest.leaves
    ).astype(np.int64)


def build_index(
    embeddings: DataFrame,
    num_trees: int = NUM_TREES,
    leaf_size: int = LEAF_SIZE,
    sample_size: int = SAMPLE_VECTORS,
    seed: int = 0,
) -> ForestIndex:
    """Index all rows from `select_valid_vectors` in a forest built from at most `sample_size` of them.

    The number of leaves per tree is capped at a quarter of the sample size. Once that cap is reached, leaves exceed
    `leaf_size`. Shorter vectors are zero-padded to the largest dimension.
    """
    vectors = select_valid_vectors(embeddings)
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    count, dim, max_norm = vectors.agg(
        F.count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    vectors = _pad_vectors(vectors, dim or 0)
    sample = _to_float64_matrix(
        bounded_sample(vectors, sample_size, count).toArrow()["vector"].combine_chunks()
    )
    depth = min(
        math.ceil(math.log2(max(count / leaf_size, 1))),
        int(math.log2(max(len(sample) / 4, 1))),
    )
    forest = Forest.grow(sample, max_norm or 1.0, num_trees, depth, seed)

    @arrow_udf("array<int>")
    def assign_leaves(batch: pa.Array) -> pa.Array:
        return matrix_to_lists(forest.leaves_of(_to_float64_matrix(batch)))

    indexed_vectors = as_table(vectors.withColumn("leaves", assign_leaves("vector")))
    return ForestIndex(forest, indexed_vectors, _count_by_leaf(indexed_vectors, forest))


def _score_top_k(
    queries: pa.StructArray, candidates: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Return the top `k` candidates per query, including ties. A pair's score is identical in every tile."""
    query_ids = queries.field("vec_id").to_numpy()
    vec_ids = candidates.field("vec_id").to_numpy()
    scores = np.einsum(
        "qd,nd->qn",
        _to_float64_matrix(queries.field("vector")),
        _to_float64_matrix(candidates.field("vector")),
    )
    non_self_mask = query_ids[:, None] != vec_ids
    # Duplicate ids are deduplicated later, so keep one extra candidate for each duplicate.
    cutoff_index = max(len(np.unique(vec_ids)) - k, 0)
    thresholds = np.partition(
        np.where(non_self_mask, scores, -np.inf), cutoff_index, axis=1
    )[:, cutoff_index]
    rows, columns = np.nonzero(non_self_mask & (scores >= thresholds[:, None]))
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "vec_id": vec_ids[columns],
            "score": scores[rows, columns],
        }
    )


def _rank_within_query(query_ids: np.ndarray) -> np.ndarray:
    return (
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) + 1
    ).astype(np.int32)


def _best(matches: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Deduplicate matches and return the top `k` per query, in rank order."""
    pairs = pa.Table.from_batches(matches).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    deduplicated = pairs.aggregate([("score", "max")]).rename_columns(
        {"score_max": "score"}
    )
    ordered = deduplicated.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    top_k_mask = _rank_within_query(ordered["query_id"].to_numpy()) <= k
    return pa.record_batch(
        {name: ordered[name].to_numpy()[top_k_mask] for name in matches[0].column_names}
    )


def _reduce_top_k(
    matches: Iterable[pa.RecordBatch], k: int, flush_threshold: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of matches to the top `k` per query, flushing when the result exceeds `flush_threshold` rows."""
    buffer, pending_rows = [], 0
    for batch in matches:
        buffer.append(batch)
        pending_rows += len(batch)
        if pending_rows >= _MATCHES_PER_BATCH:
            buffer, pending_rows = [_best(buffer, k)], 0
            if len(buffer[0]) > flush_threshold:
                yield buffer.pop()
    if buffer:
        yield _best(buffer, k)


def _build_shortlists(
    matches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's matches into batches with one row per query, holding its top `k` ids and scores."""
    for top_k in _reduce_top_k(matches, k, _MATCHES_PER_BATCH):
        starts = np.flatnonzero(mark_run_starts(top_k["query_id"].to_numpy()))
        vec_ids, scores = (
            build_list_array(top_k[name], np.append(starts, len(top_k)))
            for name in ("vec_id", "score")
        )
        yield pa.record_batch(
            {
                "query_id": top_k["query_id"].take(starts),
                "vec_ids": vec_ids,
                "scores": scores,
            }
        )


def _flatten_shortlists(shortlists: pa.RecordBatch) -> pa.RecordBatch:
    query_ids = np.repeat(
        shortlists["query_id"].to_numpy(),
        shortlists["vec_ids"].value_lengths().to_numpy(),
    )
    vec_ids = shortlists["vec_ids"].flatten()
    scores = shortlists["scores"].flatten()
    return pa.record_batch({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def _rank_shortlists(shortlists: DataFrame, num_queries: int, k: int) -> DataFrame:
    def rank_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for top_k in _reduce_top_k(map(_flatten_shortlists, batches), k):
            yield top_k.add_column(
                1, "rank", pa.array(_rank_within_query(top_k["query_id"].to_numpy()))
            )

    num_partitions = int(
        shortlists.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    group_key = pmod(
        xxhash64("query_id"),
        lit(max(4 * num_partitions, num_queries // _QUERIES_PER_GROUP)),
    )
    return (
        shortlists.withColumn("group", group_key)
        .groupBy("group")
        .applyInArrow(rank_group, _NEIGHBOURS_SCHEMA)
    )


def _build_tiles(index: ForestIndex, routed_queries: DataFrame) -> DataFrame:
    """Join lists of queries (`asking`) to lists of indexed rows (`filed`), covering each pair in a leaf exactly once.

    Each side of a leaf is hash-partitioned according to its size. The broadcast table of partition counts is bounded
    by the number of leaves in the forest.
    """
    sizes = {
        "asking": _count_by_leaf(routed_queries, index.forest),
        "filed": index.leaf_sizes,
    }
    part_counts = {
        f"{side}_parts": counts // _TILE_ROWS + 1 for side, counts in sizes.items()
    }
    probed_leaves = pa.table(
        part_counts | {"leaf": np.arange(index.forest.leaves, dtype=np.int32)}
    ).filter(sizes["asking"] > 0)

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.select(
                struct("vec_id", "vector").alias("row"), explode("leaves").alias("leaf")
            )
            .join(broadcast(df.sparkSession.createDataFrame(probed_leaves)), "leaf")
            .withColumn(f"{side}_part", pmod(xxhash64("row.vec_id"), f"{side}_parts"))
            .withColumn(
                f"{other_side}_part",
                explode(sequence(lit(0), col(f"{other_side}_parts") - 1)),
            )
            .groupBy(*_TILE_KEYS)
            .agg(collect_list("row").alias(side))
        )

    return (
        group_by_tile(routed_queries, "asking", "filed")
        .join(group_by_tile(index.rows, "filed", "asking"), _TILE_KEYS)
        .drop(*_TILE_KEYS)
    )


def search(
    index: ForestIndex, queries: DataFrame, k: int, min_candidates: int
) -> DataFrame:
    """Return the top `k` of at least `min_candidates` leaf entries per query. See `nearest_neighbours` for details."""
    forest = index.forest
    leaf_sizes = index.leaf_sizes.tolist()
    # Every tree may return the same rows, including the query itself.
    required_candidates = max(min_candidates, len(forest.cuts) * (k + 1))

    def probe_leaves(query: np.ndarray) -> Iterator[int]:
        num_candidates = 0
        for leaf in filter(leaf_sizes.__getitem__, forest.nearest_leaves(query)):
            yield leaf
            num_candidates += leaf_sizes[leaf]
            if num_candidates >= required_candidates:
                return

    @arrow_udf("array<int>")
    def route_queries(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.fromiter(probe_leaves(query), np.int32)
                for query in _to_float64_matrix(batch)
            ],
            pa.list_(pa.int32()),
        )

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            pair for batch in batches for pair in zip(batch["asking"], batch["filed"])
        )
        return _build_shortlists(
            (
                _score_top_k(query_rows.values, candidates.values, k)
                for query_rows, candidates in tiles
            ),
            k,
        )

    routed_queries = as_table(
        _pad_vectors(select_valid_vectors(queries), index.width).withColumn(
            "leaves", route_queries("vector")
        )
    )
    return _rank_shortlists(
        _build_tiles(index, routed_queries).mapInArrow(score_tiles, _SHORTLISTS_SCHEMA),
        routed_queries.count(),
        k,
    )


def estimate_candidates_for_recall(
    index: ForestIndex,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_QUERIES,
) -> int:
    """Estimate the minimum number of candidates that `search` needs to reach the given `recall` at `k`.

    The ground truth comes from a brute-force search of all indexed rows for at most `sample_size` queries.
    """
    sample = bounded_sample(
        _pad_vectors(select_valid_vectors(queries), index.width), sample_size
    ).toArrow()
    if not len(sample):
        return 0
    query_rows = sample.to_struct_array().combine_chunks()

    def score_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _build_shortlists(
            (_score_top_k(query_rows, batch.to_struct_array(), k) for batch in batches),
            k,
        )

    exact_top_k = _rank_shortlists(
        index.rows.select("vec_id", "vector").mapInArrow(
            score_brute_force, _SHORTLISTS_SCHEMA
        ),
        len(sample),
        k,
    )
    ground_truth = (
        index.rows.join(broadcast(exact_top_k), "vec_id")
        .select("query_id", "leaves")
        .toArrow()
    )
    query_ids = ground_truth["query_id"].to_numpy()
    neighbour_leaves = lists_to_matrix(ground_truth["leaves"].combine_chunks())

    required_candidates = np.zeros(len(ground_truth), np.int64)
    for query_id, query in zip(
        query_rows.field("vec_id").to_numpy(),
        _to_float64_matrix(query_rows.field("vector")),
    ):
        probe_order = np.fromiter(index.forest.nearest_leaves(query), np.int64)
        candidates_to_reach = (
            np.cumsum(index.leaf_sizes[probe_order]) - index.leaf_sizes[probe_order] + 1
        )[np.argsort(probe_order)]
        required_candidates[query_ids == query_id] = candidates_to_reach[
            neighbour_leaves[query_ids == query_id]
        ].min(axis=1, initial=candidates_to_reach.max())
    return (
        int(np.quantile(required_candidates, recall, method="higher"))
        if len(required_candidates)
        else 0
    )


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for the `k` largest inner products found per query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact, in double precision, and
    ties are broken by the smaller id. Self-matches are excluded, and all other ids are returned if there are at most
    `k`. Rows with a null id are skipped, as are vectors that are null, zero or contain a null or non-finite value.
    Rows that share an id are deduplicated, keeping the highest score. An empty input produces no rows.
    """
    index = build_index(embeddings)
    return search(
        index, queries, k, estimate_candidates_for_recall(index, queries, k, recall)
    )
