"""Exact Jaccard similarity self-join of word-shingle sets, using PartEnum candidate generation.

1. Group documents with identical sets into equivalence classes and keep the smallest id of each.
2. Prefix filtering: keep just enough of each set's rarest signatures that any match shares one.
3. Assign the sets sharing a signature to a leader, the one with the highest typicality. All sets
   with the same leader form a cluster, and any two similar sets share at least one cluster.
4. Split clusters into tiles (block pairs) of bounded size and compute exact similarity in each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsieve.functions.sql_text import aliased_columns
from cardsieve.llm.arrays import (
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
    to_binary,
    to_lists,
)
from cardsieve.llm.components import connected_components
from cardsieve.llm.corpus import (
    Columns,
    arrow_schema,
    split_batch,
    map_chunks,
    deduplicate_by_id,
    spread,
    store,
    select_texts,
    filter_by_ids,
    workspace,
)
from cardsieve.llm.part_enum import (
    SUBSETS,
    Signatures,
    max_hamming_distance,
    build_shingle_sets,
)
from cardsieve.llm.shared_keys import has_tag, find_shared_tags
from cardsieve.operators.joins import lookup_join

_CLUSTER_KEYS = ["band", "leader"]
_TILE_KEYS = [*_CLUSTER_KEYS, "low", "high"]
_EDGE_SCHEMA = "a bigint, b bigint, jaccard double"
_BAND_ENTRY_SCHEMA = """
    doc_id bigint, band int, slack bigint, n_signatures bigint, shingles binary,
    signatures array<struct<signature bigint, part int, lost int>>
"""


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets meet a Jaccard ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` becomes a single shingle. Null texts and texts without words never match.
    Input is deduplicated with :func:`deduplicate_by_id`. Shingles are compared by 64-bit hashes.

    A tile holds two blocks of about ``block_sets`` sets or ``block_shingles`` shingles each.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    block_sets: int = 1024
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not 0 < self._ratio <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``class_id`` for each document.

        ``component_id`` is the smallest id in its connected component, and ``class_id`` is the
        smallest id with an identical set. Sets already known to be connected are not compared.
        """
        with workspace(docs.sparkSession) as result_path:
            classes, shingle_sets, members = self._prepare(docs)
            # First compare within each block plus its leader, which resolves single-block clusters.
            blocks = self._blocks(
                members.selectExpr("*", "doc_id AS label", "true AS stray")
            )
            block_ids_expr = (
                "if(doc_id = leader, sequence(0, stray_blocks - 1), array(block))"
            )
            diagonal = blocks.selectExpr(
                "* EXCEPT (block)", f"explode({block_ids_expr}) AS block"
            )
            tiles = diagonal.selectExpr("*", "block AS low", "block AS high")
            components = connected_components(
                self._links(tiles, shingle_sets, spanning=True)
            )

            # In multi-block clusters, compare sets outside the largest component with all others.
            multi_block_members = blocks.filter("stray_blocks > 1").select(
                *members.columns
            )
            if not multi_block_members.isEmpty():
                tiles = _build_tiles(
                    self._blocks(_flag_outliers(multi_block_members, components))
                )
                new_edges = self._links(tiles, shingle_sets, spanning=True).select(
                    "a", "b"
                )
                components = connected_components(new_edges.union(components))

            roots = components.withColumnRenamed("doc_id", "class_id")
            joined = lookup_join(
                classes, roots, "class_id", "doc_id", roots.count(), "left"
            )
            component_expr = "coalesce(component_id, class_id) AS component_id"
            result = joined.selectExpr(
                "doc_id", "n_shingles", component_expr, "class_id"
            )
            return store(result, result_path)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching class pairs ``a < b`` with ``jaccard``, and each document's ``class_id``.

        The pair count is quadratic within a group of near-duplicates. :meth:`components` avoids this.
        """
        with workspace(docs.sparkSession) as result_path:
            classes, shingle_sets, members = self._prepare(docs)
            blocks = self._blocks(
                members.selectExpr("*", "doc_id AS label", "true AS stray")
            )
            edges = self._links(
                _build_tiles(blocks), shingle_sets, spanning=False
            ).distinct()
            return store(edges, f"{result_path}/links"), store(
                classes, f"{result_path}/classes"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the document classes, candidate shingle sets and cluster members."""
        texts = spread(select_texts(deduplicate_by_id(docs)))
        classes = self._classes(texts)
        representatives = filter_by_ids(
            texts, classes.filter("doc_id != class_id"), "left_anti"
        )
        band_entries = store(self._visits(representatives))
        members = _build_clusters(store(_select_prefix_signatures(band_entries)))
        return (
            classes,
            band_entries.select("doc_id", "band", "shingles"),
            store(members),
        )

    def _classes(self, texts: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def compute_digests(batch: pa.RecordBatch) -> Columns:
            shingles, sizes = build_shingle_sets(batch["text"], shingle_words)
            sums = [
                segment_sums(hashes, sizes, np.uint64)
                for hashes in (shingles, mix64(shingles))
            ]
            digests = to_binary(np.column_stack(sums).ravel(), np.full(len(sizes), 2))
            return {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}

        ddl = "doc_id bigint, n_shingles bigint, digest binary"
        doc_digests = store(map_chunks(texts, compute_digests, ddl))
        duplicates = store(
            doc_digests.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(*aliased_columns(first="min(doc_id)", copies="count(*)"))
            .filter("copies > 1")
        )
        joined = lookup_join(
            doc_digests, duplicates, "digest", "doc_id", duplicates.count(), "left"
        )
        return store(
            joined.selectExpr("doc_id", "n_shingles", "nvl(first, doc_id) AS class_id")
        )

    def _visits(self, texts: DataFrame) -> DataFrame:
        """Return shared signatures per set and band, unless the unshared ones rule out a match."""
        shingle_words = self.shingle_words
        threshold = self._ratio

        def compute_signatures(text_batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            return Signatures.of(
                *build_shingle_sets(text_batch, shingle_words), threshold
            ).filled()

        def build_band_entries(batch: pa.RecordBatch) -> Columns:
            shingles, sizes = build_shingle_sets(batch["text"], shingle_words)
            signatures = Signatures.of(shingles, sizes, threshold)
            non_empty = signatures.keys != 0
            unmatched = non_empty.copy()
            unmatched[non_empty] = ~has_tag(*signatures.filled(), batch["tags"])
            slack = signatures.slack(unmatched)
            candidates = np.flatnonzero(slack >= 0)
            entry_by_part = segment_ids(signatures.parts)
            part_idx, subset_idx = np.nonzero(
                non_empty & ~unmatched & (slack >= 0)[entry_by_part, None]
            )
            fields = {
                "signature": signatures.keys[part_idx, subset_idx].view(np.int64),
                "part": concat_ranges(0, signatures.parts)[part_idx].astype(np.int32),
                "lost": unmatched[part_idx].sum(axis=1, dtype=np.int32),
            }
            shared_counts = np.bincount(entry_by_part[part_idx], minlength=len(slack))[
                candidates
            ]
            return {
                "doc_id": batch["doc_id"].take(signatures.row[candidates]),
                "band": signatures.band[candidates],
                "slack": slack[candidates],
                "n_signatures": segment_sums(
                    non_empty.ravel(), signatures.parts * len(SUBSETS)
                )[candidates],
                "shingles": to_binary(shingles, sizes).take(signatures.row[candidates]),
                "signatures": to_lists(
                    pa.record_batch(fields).to_struct_array(), shared_counts
                ),
            }

        tagged = find_shared_tags(texts, compute_signatures).join(texts, "doc_id")
        return map_chunks(tagged, build_band_entries, _BAND_ENTRY_SCHEMA)

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each cluster into blocks, giving outliers (``stray``) the leading blocks."""
        size_limit_expr = f"greatest(shiftright({self.block_shingles}L, band), 1)"
        capacity_expr = f"least({self.block_sets}, {size_limit_expr})"
        block_counts = members.groupBy(*_CLUSTER_KEYS).agg(
            *aliased_columns(
                stray_blocks=f"int(ceil(count_if(stray) / {capacity_expr}))",
                other_blocks=f"int(ceil(count_if(NOT stray) / {capacity_expr}))",
            )
        )
        block_expr = """int(if(stray, pmod(xxhash64(doc_id), stray_blocks),
            stray_blocks + pmod(xxhash64(doc_id), other_blocks))) AS block"""
        return members.join(store(block_counts), _CLUSTER_KEYS).selectExpr(
            "*", block_expr
        )

    def _links(
        self, tiles: DataFrame, shingle_sets: DataFrame, spanning: bool
    ) -> DataFrame:
        schema = arrow_schema(_EDGE_SCHEMA)
        threshold = self._ratio

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk for batch in batches for chunk in split_batch(batch, "shingles")
            )
            rows = (row for chunk in chunks for row in chunk.to_pylist())
            edges = (
                edge
                for _, tile in groupby(rows, itemgetter(*_TILE_KEYS))
                for edge in _compare_tile(list(tile), threshold, spanning)
            )
            for edge_batch in batched(edges, 10_000):
                yield pa.RecordBatch.from_pylist(edge_batch, schema)

        joined = tiles.select(*_TILE_KEYS, "block", "doc_id", "label").join(
            shingle_sets, ["doc_id", "band"]
        )
        leader_first = col("doc_id") != col("leader")
        # The sort order has no ties, so a retried task selects the same spanning edges.
        sort_keys = [*_TILE_KEYS, "block", leader_first, "doc_id"]
        return (
            joined.repartition(*_TILE_KEYS)
            .sortWithinPartitions(sort_keys)
            .mapInArrow(find_edges, _EDGE_SCHEMA)
        )


def _select_prefix_signatures(band_entries: DataFrame) -> DataFrame:
    """Select each band entry's rarest signatures, up to and including the one that exceeds its slack.

    All sets use the same global order, so two similar sets both keep their first shared signature.
    """
    postings = band_entries.selectExpr(
        "doc_id", "band", "slack", "n_signatures", "inline(signatures)"
    )
    # Most shared signatures occur in exactly two sets, so store only higher counts and default to 2.
    frequent = store(
        postings.groupBy("signature")
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 2")
    )
    by_entry = "PARTITION BY doc_id, band"
    by_frequency = "ORDER BY holders, signature"
    return (
        postings.join(frequent, "signature", "left")
        .fillna({"holders": 2})
        .repartition("doc_id", "band")
        .selectExpr(
            "*", f"lost + row_number() OVER ({by_entry}, part {by_frequency}) AS nth"
        )
        .selectExpr("*", f"int(part > 0 AND nth IN (1, {len(SUBSETS)})) AS cost")
        .selectExpr(
            *["doc_id", "band", "signature", "slack"],
            f"sum(cost) OVER ({by_entry} {by_frequency}) - cost AS spent",
            f"sum(ln(holders)) OVER ({by_entry}) / n_signatures AS typicality",
        )
        .filter("spent <= slack")
        .select("signature", "doc_id", "band", "typicality")
    )


def _build_clusters(postings: DataFrame) -> DataFrame:
    leaders = (
        postings.groupBy("signature")
        .agg(
            *aliased_columns(
                leader="min(struct(-typicality, doc_id)).doc_id", holders="count(*)"
            )
        )
        .filter("holders > 1")
    )
    return (
        postings.join(store(leaders), "signature")
        .select(*_CLUSTER_KEYS, "doc_id")
        .distinct()
    )


def _flag_outliers(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label members by component, flagging those outside their cluster's largest as ``stray``."""
    labelled = store(
        members.join(components, "doc_id", "left").selectExpr(
            *members.columns, "coalesce(component_id, doc_id) AS label"
        )
    )
    sizes = labelled.groupBy(*_CLUSTER_KEYS, "label").count()
    largest = sizes.groupBy(*_CLUSTER_KEYS).agg(
        *aliased_columns(largest="max(struct(count, label)).label")
    )
    return labelled.join(store(largest), _CLUSTER_KEYS).selectExpr(
        "*", "label != largest AS stray"
    )


def _build_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each outlier block with itself and every other block in its cluster."""
    paired_blocks_expr = "sequence(0, stray_blocks + if(stray, other_blocks, 0) - 1)"
    return blocks.selectExpr(
        "*", f"explode({paired_blocks_expr}) AS partner"
    ).selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )


def _compare_tile(
    tile: list[dict], threshold: Fraction, spanning: bool
) -> Iterator[dict]:
    """Yield edges between a tile's two blocks; if ``spanning``, only those that merge components."""
    shingle_sets = [np.frombuffer(row["shingles"], np.uint64) for row in tile]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    labels = np.array([row["label"] for row in tile])
    pending = np.array([row["block"] == row["high"] for row in tile])
    # XOR bitmaps give a lower bound on Hamming distance, so pruning causes no false negatives.
    bitmaps = np.zeros((len(tile), max(1, 2 ** tile[0]["band"] // 8)), np.uint64)
    shingles = np.concatenate(shingle_sets)
    word_idx = (shingles >> 6).view(np.int64) % bitmaps.shape[1] + segment_ids(
        sizes
    ) * bitmaps.shape[1]
    np.bitwise_xor.at(bitmaps.ravel(), word_idx, 1 << (shingles & 63))

    for i, row in enumerate(tile):
        if row["block"] != row["low"]:
            break
        pending[i] = False
        candidates = np.flatnonzero(pending & (labels != labels[i]))
        lower_bounds = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(axis=1)
        for j in candidates[
            lower_bounds
            <= max_hamming_distance(sizes[i] + sizes[candidates], threshold)
        ]:
            if labels[j] == labels[i]:
                continue
            intersection_size = len(
                np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
            )
            union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
            if intersection_size >= threshold * union_size:
                a, b = sorted([row["doc_id"], tile[j]["doc_id"]])
                yield {"a": a, "b": b, "jaccard": intersection_size / union_size}
                if spanning:
                    labels[labels == labels[j]] = labels[i]
