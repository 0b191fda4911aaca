"""Near-duplicate clustering using LSH over DartMinHash signatures, with exact verification of every match.

Two documents are a candidate pair if their signatures agree on a whole band, which puts them in the
same bucket. Buckets can be very large, so candidate pairs are never enumerated:

1. Exact duplicates are collapsed to one representative.
2. Each document selects the best-connected document across its buckets as its hub (the `home` column).
   Documents with the same hub are compared in size-bounded cells, each holding a replica of the hub's
   text (the `guest` row). This merges a large cluster of near-duplicates in linear time.
3. A bucket is open (unresolved) if it still spans multiple clusters and multiple cells. Documents in
   open buckets are compared block by block, skipping block pairs known to be in the same cluster.
4. The resulting edges are merged into connected components.

No candidate match is lost, and no task holds more than a few cells' worth of text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from skyledger.llm.arrays import to_list_array
from skyledger.llm.darts import (
    compute_band_keys,
    build_shingle_sets,
    compute_minhash_signatures,
)
from skyledger.llm.groups import with_group_aggregates
from skyledger.llm.linking import link_cells
from skyledger.llm.tasks import (
    ROW_BYTES,
    map_batches,
    repartition_if_small,
    apply_text_udf,
    sanitise_text,
)
from skyledger.operators.components import with_component
from skyledger.runtime import broadcast_if_small, materialize


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds texts whose shingles have a weighted Jaccard similarity of at least `threshold`.

    Shingles are lowercased word n-grams, weighted by frequency. With the default bands, a pair with a
    similarity of exactly 0.8 has a false-negative rate of 7 in 100,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_width: int = 5
    cell_bytes: int = 4 * 1024 * 1024

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per `doc_id` with its `class_id`, the minimum id in its connected component.

        A text shorter than one shingle only matches texts with the same words. Null, empty and blank
        texts form a single cluster. Rows that share an id are treated as one document, using the text
        with the smallest MD5 digest. Rows with a null id are excluded. Texts are never truncated,
        other columns are ignored, and empty input gives empty output.
        """
        return self._classes(docs).select("doc_id", "class_id")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the minimum id of each cluster and preserving all columns.

        If several rows share that id, one row with the document's selected text is kept. Rows with a
        null id are always kept.
        """
        rows = docs.select(
            "doc_id", _text_digest().alias("digest"), struct("*").alias("row")
        )
        duplicates = materialize(
            self._classes(docs).filter("doc_id != class_id OR n_rows > 1")
        )
        unaffected_rows = rows.join(
            broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
        )
        canonical_keys = broadcast_if_small(
            duplicates.filter("doc_id = class_id").select("doc_id", "digest")
        )
        deduplicated_rows = (
            rows.join(canonical_keys, ["doc_id", "digest"], "semi")
            .groupBy("doc_id")
            .agg(F.expr("min_by(row, string(row)) AS row"))
        )
        return unaffected_rows.select("row.*").union(deduplicated_rows.select("row.*"))

    def _classes(self, docs: DataFrame) -> DataFrame:
        texts = docs.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long"),
            _text_digest().alias("digest"),
            sanitise_text().alias("text"),
        )
        sketches = materialize(self._sketches(texts))
        members = materialize(_find_bucket_members(sketches))
        member_texts = materialize(_get_member_texts(texts, members))
        clusters = materialize(self._compare_at_home(members, member_texts))
        components = _with_min_component_id(
            clusters, self._compare_open_buckets(members, clusters, member_texts)
        )
        # Propagate each representative's component id to its exact duplicates via the digest.
        combined = sketches.selectExpr("doc_id", "digest", "n_rows", "doc_id AS least")
        combined = combined.unionByName(components, allowMissingColumns=True)
        return with_group_aggregates(
            combined, "digest", "doc_id", class_id=F.min("least")
        ).filter("n_rows > 0")

    def _sketches(self, texts: DataFrame) -> DataFrame:
        """Return each id's row count and the digest, size and LSH buckets of its text."""

        def compute_buckets(texts: pa.Array) -> pa.Array:
            signatures = compute_minhash_signatures(
                build_shingle_sets(texts, self.shingle_words),
                self.bands * self.band_width,
            )
            return to_list_array(
                compute_band_keys(signatures, self.bands).ravel(),
                np.arange(len(texts) + 1) * self.bands,
            )

        sketch = struct(
            "digest",
            (octet_length("text") + ROW_BYTES).alias("size"),
            apply_text_udf(compute_buckets, "array<long>", "text").alias("buckets"),
        )
        return (
            repartition_if_small(texts)
            .select("doc_id", sketch.alias("sketch"))
            .groupBy("doc_id")
            .agg(count("*").alias("n_rows"), F.min("sketch").alias("sketch"))
            .select("doc_id", "n_rows", "sketch.*")
        )

    def _part(self, total_bytes_col: str) -> Column:
        """Return a salt that splits a group of `total_bytes_col` bytes into parts of about `cell_bytes`."""
        return pmod(xxhash64("doc_id"), ceil(col(total_bytes_col) / self.cell_bytes))

    def _compare_at_home(
        self, members: DataFrame, member_texts: DataFrame
    ) -> DataFrame:
        """Return each member's hub (`home`), `cell` and cluster `leader`, which is the hub if they are connected."""
        memberships = members.select(
            "doc_id", "reach", explode("buckets").alias("bucket")
        )
        hubs = (
            with_group_aggregates(
                memberships, "bucket", "doc_id", hub=F.max(struct("reach", "doc_id"))
            )
            .groupBy("doc_id")
            .agg(F.max("hub").alias("hub"))
            .withColumn("home", col("hub.doc_id"))
        )
        # Every document shares a bucket with its hub, so the hub's `reach` bounds the group's total bytes.
        hubs = materialize(
            hubs.select(
                "doc_id",
                "home",
                xxhash64("home", self._part("hub.reach")).alias("cell"),
            )
        )
        hub_replicas = hubs.selectExpr(
            "home AS doc_id", "home", "cell", "true AS guest"
        ).distinct()
        assignments = hub_replicas.unionByName(hubs.withColumn("guest", lit(False)))
        linked = self._link(
            assignments.withColumn("leader", col("doc_id")), member_texts, desc("guest")
        )
        return linked.filter("NOT guest").selectExpr(
            "doc_id", "digest", "home", "cell", "root AS leader"
        )

    def _compare_open_buckets(
        self, members: DataFrame, clusters: DataFrame, member_texts: DataFrame
    ) -> DataFrame:
        """Return edges between the leaders of matching documents that share a bucket but were in different cells."""
        sole_aggs = {
            f"sole_{name}": when(F.min(name) == F.max(name), F.min(name))
            for name in ("leader", "cell")
        }
        memberships = members.join(clusters, "doc_id").selectExpr(
            "doc_id",
            "size",
            "leader",
            "cell",
            "xxhash64(home, leader = home) AS side",
            "explode(buckets) AS bucket",
        )
        is_open = "sole_leader IS NULL AND sole_cell IS NULL"
        unresolved_docs = materialize(
            with_group_aggregates(memberships, "bucket", "doc_id", is_open, **sole_aggs)
            .groupBy("doc_id", "size", "leader", "cell", "side")
            .agg(collect_list("bucket").alias("buckets"))
        )
        # Documents connected to their hub get separate blocks, which need no comparison with each other.
        block_docs = materialize(
            with_group_aggregates(
                unresolved_docs, "side", "doc_id", total=F.sum("size")
            )
            .withColumn("block", xxhash64("side", self._part("total")))
            .selectExpr(
                "doc_id", "leader", "cell", "block", "explode(buckets) AS bucket"
            )
        )
        blocks = block_docs.groupBy("bucket", "block").agg(
            *(expr.alias(name) for name, expr in sole_aggs.items())
        )
        assignments = (
            block_docs.drop("cell")
            .join(_assign_block_pairs(blocks), ["bucket", "block"])
            .select("doc_id", "leader", "cell")
        )
        return (
            self._link(assignments.distinct(), member_texts)
            .filter("leader != root")
            .select("leader", "root")
        )

    def _link(
        self, assignments: DataFrame, member_texts: DataFrame, *sort_cols: Column
    ) -> DataFrame:
        cell_docs = (
            assignments.join(member_texts, "doc_id")
            .repartition("cell")
            .sortWithinPartitions("cell", *sort_cols, "doc_id")
        )
        link_batches = partial(
            link_cells, shingle_words=self.shingle_words, threshold=self.threshold
        )
        schema_fields = [
            f"{name} {dtype}" for name, dtype in cell_docs.drop("text").dtypes
        ]
        return map_batches(
            cell_docs, link_batches, ", ".join([*schema_fields, "root long"])
        )


def _text_digest() -> Column:
    return unhex(md5(sanitise_text()))


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct text that shares `buckets` with another; `reach` is their total bytes."""
    memberships = (
        sketches.groupBy("digest")
        .agg(F.min(struct("doc_id", "size", "buckets")).alias("first"))
        .select("first.doc_id", "first.size", explode("first.buckets").alias("bucket"))
    )
    return (
        with_group_aggregates(
            memberships,
            "bucket",
            "doc_id",
            "crowd > 1",
            crowd=count("*"),
            load=F.sum("size"),
        )
        .groupBy("doc_id", "size")
        .agg(F.sum("load").alias("reach"), collect_list("bucket").alias("buckets"))
    )


def _get_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return one digest and text per member, choosing the smallest digest."""
    matched = texts.join(broadcast_if_small(members.select("doc_id")), "doc_id", "semi")
    return (
        matched.groupBy("doc_id")
        .agg(F.min(struct("digest", "text")).alias("body"))
        .select("doc_id", "body.*")
    )


def _assign_block_pairs(blocks: DataFrame) -> DataFrame:
    """Assign a new `cell` to both blocks of each pair in a bucket that may contain an undiscovered match.

    Each block is joined to the other clusters in its bucket before being joined to their blocks, which
    avoids pairing the many blocks of one large cluster with each other.
    """
    partners = blocks.selectExpr(
        "bucket", "sole_leader AS leader", "sole_cell AS cell", "block AS partner"
    )
    partners = partners.withColumn("kind", xxhash64("leader"))
    return (
        blocks.join(partners.select("bucket", "leader", "kind").distinct(), "bucket")
        .filter("(sole_leader = leader) IS NOT TRUE")
        .join(partners.drop("leader"), ["bucket", "kind"])
        .filter("(sole_cell = cell) IS NOT TRUE")
        .selectExpr(
            "bucket",
            "block",
            "xxhash64(least(block, partner), greatest(block, partner)) AS cell",
        )
    )


def _with_min_component_id(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each member with its component's minimum id (`least`). Components are computed over leaders only."""
    leaders = materialize(
        clusters.groupBy("leader").agg(F.min("doc_id").alias("first"))
    )
    # A hub's replica can be the leader in other cells while the hub has a different leader in its own cell.
    leader_edges = clusters.selectExpr("doc_id AS node", "leader AS other")
    leader_edges = leader_edges.join(
        leaders.selectExpr("leader AS node"), "node", "semi"
    )
    components = materialize(
        with_component(
            leaders.withColumn("node", col("leader")), leader_edges.union(edges)
        )
    )
    min_ids = with_group_aggregates(
        components, "component", "leader", least=F.min("first")
    )
    combined = clusters.unionByName(
        min_ids.selectExpr("leader", "least AS found"), allowMissingColumns=True
    )
    labelled = with_group_aggregates(combined, "leader", "doc_id", least=F.min("found"))
    return materialize(
        labelled.filter("doc_id IS NOT NULL").select("doc_id", "digest", "least")
    )
