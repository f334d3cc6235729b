"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed into the text with the minimum id, so they add no further cost.
2. Texts are shuffled by band hash. Buckets with the same minimum id, their *anchor*, are merged,
   so each text is sent for verification a few times rather than once per band.
3. Each text is compared with one of its anchors. Texts within half the maximum distance of it form
   a *core*. By the triangle inequality all pairs in a core are linked and need no verification.
4. An anchor's members are partitioned into blocks of bounded size. Each pair of blocks, a *tile*,
   is verified on the full n-gram sets. A pair of texts counts only in its first matching band.
5. Each tile emits link counts and a spanning forest instead of pairs, so the output for a large
   cluster of near-duplicates does not grow with its number of links.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm import arrays
from airledger.llm.components import connected_components
from airledger.llm.frames import stored
from airledger.llm.minhash import Banding, hash_word_ngrams
from airledger.llm.texts import select_id_and_text, sanitize_text, chunk_text_batches
from airledger.operators.joins import broadcast_materialized_if_small
from airledger.tasks import to_arrow_batches

# When sizing blocks, each text counts as at least this many n-grams.
_NGRAMS_PER_TEXT = 1024
_MATRIX_CELLS = 1 << 22
_VERIFIED = pa.schema({"text_id": pa.int64(), "root": pa.int64(), "links": pa.int64()})


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 192,
    block_size: int = 768,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``class_id`` and ``n_links`` per ``doc_id``.

    Two documents are linked if their sets of lowercased word ``n``-grams have a Jaccard similarity
    of at least ``threshold``. ``n_links`` counts a document's matches, including exact duplicates,
    and ``class_id`` is the minimum id in its connected component. There are no false positives. A
    pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. ``block_size`` is the approximate number of texts (of up to 1,000 words)
    compared at a time; it does not affect the result.

    A text with fewer than ``n`` words matches only texts with the same words. Null and blank texts
    match nothing. Rows with a null id are dropped. Rows that share an id are treated as one
    document, using the text with the smallest digest. Empty input produces empty output.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    valid_docs = select_id_and_text(docs).where("doc_id IS NOT NULL")
    signatures = stored(_compute_signatures(valid_docs, n, banding), "signatures")

    unique_docs = signatures.groupBy("doc_id").agg(
        F.min(F.struct("digest", "size", "bands")).alias("of")
    )
    texts = unique_docs.groupBy("of.digest").agg(
        F.min("doc_id").alias("text_id"),
        F.count("*").alias("copies"),
        F.first("of.size").alias("size"),
        F.first("of.bands").alias("bands"),
    )
    texts = stored(texts, "distinct-texts")

    members = stored(_group_by_anchor(texts), "members")
    candidate_ids = broadcast_materialized_if_small(
        members.select(F.col("text_id").alias("doc_id"))
    )
    contents = valid_docs.join(candidate_ids, "doc_id", "semi").select(
        _text_digest("text"), "text"
    )
    candidates = stored(
        texts.join(contents.dropDuplicates(["digest"]), "digest"), "candidates"
    )
    cores = stored(_assign_cores(members, candidates, n, threshold), "cores")
    core_lookup = broadcast_materialized_if_small(cores.drop("copies"))
    tiles = _assign_tiles(members.join(core_lookup, "text_id"), block_size)
    verified = stored(_verify(tiles.join(candidates, "text_id"), n, threshold), "links")

    edges = verified.select("text_id", "root").union(cores.select("text_id", "core"))
    roots = connected_components(edges).withColumnRenamed("node", "text_id")
    cross_core_links = verified.groupBy("text_id").agg(F.sum("links").alias("outside"))
    core_sizes = stored(
        cores.groupBy("core").agg(F.sum("copies").alias("inside")), "core-sizes"
    )
    link_count = F.coalesce("inside", "copies") - 1 + F.zeroifnull("outside")
    classes = (
        texts.where("size > 0")
        .join(
            cores.drop("copies").join(
                broadcast_materialized_if_small(core_sizes), "core"
            ),
            "text_id",
            "left",
        )
        .join(cross_core_links, "text_id", "left")
        .join(roots, "text_id", "left")
        .select(
            "digest",
            F.coalesce("root", "text_id").alias("root"),
            link_count.alias("links"),
        )
    )
    digests = signatures.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    return digests.join(classes, "digest", "left").selectExpr(
        "doc_id", "nvl(root, doc_id) AS class_id", "nvl(links, 0) AS n_links"
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep one row, with the minimum id, from each cluster found by ``similarity_classes``.

    All columns are preserved. Null and blank texts are kept, and rows with a null id are dropped.
    """
    classes = similarity_classes(docs, **settings)
    canonical_ids = classes.where("doc_id = class_id").select("doc_id")
    keyed_docs = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(_text_digest("row.text"))
    )
    unique_docs = keyed_docs.withColumn("turn", row_number).where("turn = 1")
    return unique_docs.join(canonical_ids, "doc_id", "semi").select("row.*")


def _text_digest(column: str) -> Column:
    return F.unhex(F.sha2(sanitize_text(column), 256)).alias("digest")


def _compute_signatures(rows: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Compute each row's n-gram count and band hashes. Blank texts have no band hashes."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            ngrams, bounds = hash_word_ngrams(chunk["text"], n)
            sizes = np.diff(bounds)
            hashes = banding.hashes(ngrams, np.unique(bounds))
            offsets = arrays.lengths_to_bounds((sizes > 0) * banding.bands)
            bands = pa.ListArray.from_arrays(offsets, hashes.ravel())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": chunk["digest"],
                    "size": sizes,
                    "bands": bands,
                }
            )

    with_digest = rows.select("*", _text_digest("text"))
    return with_digest.mapInArrow(
        hash_partition, "doc_id long, digest binary, size long, bands array<long>"
    )


def _group_by_anchor(texts: DataFrame) -> DataFrame:
    """Group texts in shared buckets by anchor, with a bit ``mask`` of the bands mapping to it."""
    entries = texts.select(
        "text_id", "size", F.posexplode("bands").alias("band", "bucket")
    )
    anchor = F.min("text_id").alias("anchor")
    buckets = entries.groupBy("bucket").agg(anchor, F.count("*").alias("n"))
    # Materialize this side so the join can either broadcast it or split skewed buckets.
    shared_buckets = broadcast_materialized_if_small(
        stored(buckets.where("n > 1").drop("n"), "buckets")
    )
    return (
        entries.join(shared_buckets, "bucket")
        .groupBy("anchor", "text_id", "size")
        .agg(F.expr("bit_or(shiftleft(1L, band))").alias("mask"))
    )


def _assign_cores(
    members: DataFrame, candidates: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Set each candidate's ``core`` to its most frequent anchor if similar enough, else to itself."""

    def assign_core_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            pairs = zip(_ngram_sets(chunk["text"], n), _ngram_sets(chunk["centre"], n))
            is_close = [
                _jaccard_similarity(*pair) > (1 + threshold) / 2 for pair in pairs
            ]
            core = pa.array(np.where(is_close, chunk["anchor"], chunk["text_id"]))
            yield chunk.select(["text_id", "copies"]).append_column("core", core)

    best_anchor = F.min(F.struct(-F.bit_count("mask"), "anchor"))["anchor"].alias(
        "anchor"
    )
    with_anchor = candidates.join(
        members.groupBy("text_id").agg(best_anchor), "text_id"
    )
    anchor_texts = candidates.selectExpr("text_id AS anchor", "text AS centre")
    paired = with_anchor.select("text_id", "copies", "text", "anchor").join(
        anchor_texts, "anchor"
    )
    return paired.mapInArrow(assign_core_ids, "text_id long, copies long, core long")


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each anchor's members into blocks and replicate them to their blocks' tiles.

    The last blocks are reserved for the anchor's largest core and are never paired with each other.
    """
    weight = F.greatest("size", F.lit(_NGRAMS_PER_TEXT)) / (
        block_size * _NGRAMS_PER_TEXT
    )
    # Sum integer millionths of a block so the result does not depend on row order.
    load = F.sum(F.ceil(F.least(weight, F.lit(1)) * 1e6)).alias("load")
    largest = F.max(F.struct("load", "core"))
    core_loads = members.groupBy("anchor", "core").agg(load)
    layouts = core_loads.groupBy("anchor").agg(
        largest["core"].alias("main_core"),
        F.ceil(largest["load"] / 1e6).alias("pure"),
        F.ceil((F.sum("load") - largest["load"]) / 1e6).alias("mixed"),
    )

    in_main_core = F.col("core") == F.col("main_core")
    id_hash = F.xxhash64("text_id")
    num_pure = F.col("pure")
    num_mixed = F.col("mixed")
    block = F.when(in_main_core, num_mixed + F.pmod(id_hash, num_pure)).otherwise(
        F.pmod(id_hash, num_mixed)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_main_core, num_mixed).otherwise(num_mixed + num_pure) - 1
    )
    return (
        members.join(
            broadcast_materialized_if_small(
                stored(layouts.where(num_mixed > 0), "layouts")
            ),
            "anchor",
        )
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("other"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("anchor", "low", "high", "block", "text_id", "core", "mask")
    )


class _TileMember(NamedTuple):
    """A text in the tile formed by an anchor's blocks ``low`` and ``high``."""

    anchor: int
    low: int
    high: int
    block: int
    text_id: int
    core: int
    copies: int
    mask: int
    bands: np.ndarray
    ngrams: np.ndarray


def _verify(tiles: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return the matching document count and local component ``root`` per tile and linked text."""
    tile_key = _TileMember._fields[:3]
    member_columns = _TileMember._fields[:-1]

    def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
        for chunk in chunk_text_batches(batches):
            columns = (
                chunk[name].to_numpy(zero_copy_only=False) for name in member_columns
            )
            yield from map(_TileMember, *columns, _ngram_sets(chunk["text"], n))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(
            read_members(batches), lambda member: member[: len(tile_key)]
        )
        results = (
            _verify_tile_pairs(list(members), threshold) for _, members in groups
        )
        return to_arrow_batches(itertools.chain.from_iterable(results), _VERIFIED)

    partitioned = tiles.select(*member_columns, "text").repartition(*tile_key)
    ordered = partitioned.sortWithinPartitions(*tile_key, "text_id")
    return ordered.mapInArrow(verify_partition, "text_id long, root long, links long")


def _ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    ngrams, bounds = hash_word_ngrams(texts, n)
    for ordered in map(np.sort, np.split(ngrams, bounds[1:-1])):
        yield np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap / (len(left) + len(right) - overlap)


def _verify_tile_pairs(
    members: list[_TileMember], threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Verify a tile's candidate pairs, skipping those covered by another tile or by a core."""
    *fields, ngram_sets = zip(*members)
    _, low, high, block, ids, core, copies, mask, bands = map(np.array, fields)
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    band_matches = bands[left, None] == bands[None, right]
    is_linked = band_matches.any(axis=2) & (
        mask[left, None] >> band_matches.argmax(axis=2) & 1 == 1
    )
    is_linked &= core[left, None] != core[None, right]
    if low[0] == high[0]:
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        overlaps = _intersection_sizes(ngram_sets, left, right)
        is_linked &= (
            overlaps / (sizes[left, None] + sizes[None, right] - overlaps) >= threshold
        )

    rows, columns = np.nonzero(is_linked)
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])
    link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    roots = _find_component_roots(len(ids), src, dst)
    matched = np.flatnonzero(link_counts)
    return zip(
        ids[matched].tolist(),
        ids[roots[matched]].tolist(),
        link_counts[matched].tolist(),
    )


def _intersection_sizes(
    ngram_sets: tuple[np.ndarray, ...], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each left and right set by multiplying indicator matrices."""
    values = np.concatenate(ngram_sets)
    order = np.argsort(values)
    is_duplicate = np.concatenate([[False], np.diff(values[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    row_idx = np.repeat(
        np.arange(len(ngram_sets)), [len(ngrams) for ngrams in ngram_sets]
    )[order[is_shared]]
    col_idx = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)))
    num_columns = col_idx.max(initial=-1) + 1
    chunk_size = _MATRIX_CELLS // len(ngram_sets)
    for start in range(0, num_columns, chunk_size):
        cells = slice(*np.searchsorted(col_idx, [start, start + chunk_size]))
        indicator = np.zeros(
            (len(ngram_sets), min(chunk_size, num_columns - start)), np.float32
        )
        indicator[row_idx[cells], col_idx[cells] - start] = 1
        overlaps += indicator[left] @ indicator[right].T
    return overlaps


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each member's connected component within the tile."""
    roots = np.arange(size)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
