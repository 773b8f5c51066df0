"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Documents with identical shingles are deduplicated into one *set*, identified by the smallest document id.
2. An LSH forest maps similar sets to shared nodes. Sets that share no node are not compared.
3. The remaining candidates are grouped by ``home``, the smallest set id they share a node with, and each
   group is split into *blocks* of bounded size. A *cell* is a pair of blocks with sets that share a node.
4. One task computes exact similarities for each cell. Each pair of sets is compared in at most one cell,
   so a cell only needs to emit per-set link counts and enough edges to preserve connectivity.

A group that exceeds one block gets a centre: the shingles present in most of its sets. Jaccard distance
satisfies the triangle inequality, so all sets within half the maximum distance of the centre are linked
to each other. Links in this *clique* are counted without pairwise comparison, so a large group of
near-duplicates takes linear time. Other large groups are compared exhaustively, block by block.

Connected components alone need fewer comparisons: all sets linked to the set nearest the centre are
connected through it. Deduplication uses this *star* instead of the clique, as it has twice the radius.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components, find_local_roots
from riskframe.llm.lsh_forest import LshForest, find_shared_nodes
from riskframe.llm.shingles import set_digest, shingle_set, jaccard_similarities
from riskframe.llm.texts import fields, apply_text_udf
from riskframe.operators.joins import broadcast_if_small, lookup_join
from riskframe.sources.tables import stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
SETS_PER_BLOCK = 500
# A set uses one block slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 1_000


@dataclass(frozen=True)
class JaccardJoin:
    """The result of ``jaccard_join``, available as duplicate classes or as pairs plus membership."""

    threshold: float
    all_links: bool
    documents: DataFrame
    sets: DataFrame
    cliques: DataFrame
    cells: DataFrame

    def classes(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``class_id``, ``n_links`` (only with ``all_links``) and ``kept``.

        ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates.
        ``class_id`` is the smallest id in the connected component, and ``kept`` is true for that document.
        """
        cell_summaries = stage(
            self._verified(_summarize_cell, "set_id long, root long, links long")
        )
        links = cell_summaries.unionByName(self.cliques)
        edges = links.filter(F.col("root") != F.col("set_id")).selectExpr(
            "set_id AS high", "root AS low"
        )
        components = connected_components(edges).selectExpr(
            "node AS set_id", "component", "0L AS links"
        )
        combined = components.unionByName(
            links.selectExpr("set_id", "set_id AS component", "links")
        )
        set_stats = combined.groupBy("set_id").agg(
            F.min("component").alias("component"), F.sum("links").alias("links")
        )
        set_classes = self.sets.join(set_stats, "set_id", "left").select(
            "digest",
            F.coalesce("component", "set_id").alias("class_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        joined = lookup_join(
            self.documents,
            set_classes.filter(F.col("n_links") > 0),
            ["digest"],
            "doc_id",
        )
        class_id = F.coalesce("class_id", "doc_id")
        counts = [F.zeroifnull("n_links").alias("n_links")] if self.all_links else []
        return joined.select(
            "doc_id",
            class_id.alias("class_id"),
            *counts,
            (class_id == F.col("doc_id")).alias("kept"),
        )

    def membership(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``set_id`` and ``clique_id`` (null if not in a clique).

        Documents with the same ``set_id`` or the same ``clique_id`` are all linked to each other.
        If ``all_links`` is false, ``clique_id`` identifies a star, which only guarantees connectivity.
        """
        cliques = self.cliques.selectExpr("set_id", "root AS clique_id")
        sets = self.sets.join(cliques, "set_id", "left").select(
            "digest", "set_id", "clique_id"
        )
        joined = lookup_join(self.documents, sets, ["digest"], "doc_id")
        return joined.select(
            "doc_id", F.coalesce("set_id", "doc_id").alias("set_id"), "clique_id"
        )

    def pairs(self) -> DataFrame:
        """Return links not implied by ``membership``: set ids ``left_id`` < ``right_id`` and their ``similarity``."""
        return self._verified(
            _list_cell_pairs, "left_id long, right_id long, similarity double"
        )

    def _verified(
        self, cell_fn: Callable[[pa.Table, float], pa.Table], schema: str
    ) -> DataFrame:
        threshold = self.threshold

        def verify_cell(cell: pa.Table) -> pa.Table:
            return cell_fn(cell.sort_by("set_id"), threshold)

        return self.cells.groupBy("low_block", "high_block").applyInArrow(
            verify_cell, schema
        )


def jaccard_join(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_sets: int = SETS_PER_BLOCK,
    all_links: bool = True,
) -> JaccardJoin:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. The full text is lowercased and split on whitespace; a text with
    fewer than ``shingle_words`` words forms a single shingle. Null or blank texts are never linked.

    Ids must be integers, and rows with a null id are excluded. Rows with the same id count as one document;
    if their texts differ, one is chosen deterministically. ``block_sets`` bounds memory use per task.

    If ``all_links`` is false, the classes are unchanged, but links within a large group's star are not computed.
    """
    if shingle_words < 1 or block_sets < 1:
        raise ValueError("Shingles and blocks cannot be empty")
    forest = LshForest(threshold, recall)
    projected = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    texts = projected.filter(F.col("doc_id").isNotNull())
    sketches = _compute_sketches(texts, shingle_words, forest)
    by_digest = sketches.filter(F.col("size") > 0).groupBy("digest", "size", "labels")
    sets = stage(
        by_digest.agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
    )

    nodes = find_shared_nodes(sets, forest)
    home_ids = nodes.groupBy("set_id").agg(F.min("first").alias("home"))
    candidates = _with_shingles(
        sets.drop("labels").join(home_ids, "set_id"), texts, shingle_words
    )
    assignments = _assign_groups(candidates, threshold, block_sets, all_links)
    group_stats = stage(
        assignments.groupBy("group").agg(
            _required_block_count(block_sets).alias("blocks"),
            F.min("set_id").alias("root"),
            F.sum("copies").alias("total"),
        )
    )
    group_members = lookup_join(assignments, group_stats, ["group"], "set_id", "inner")
    cliques = group_members.filter("group.is_clique").selectExpr(
        "set_id", "root", "total - copies AS links"
    )
    cell_assignments = broadcast_if_small(
        _assign_cells(nodes, group_members, group_stats)
    )
    cells = candidates.select("set_id", "copies", "shingles").join(
        cell_assignments, "set_id"
    )
    return JaccardJoin(
        threshold, all_links, sketches.select("doc_id", "digest"), sets, cliques, cells
    )


def drop_near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", **join_options
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each ``jaccard_join`` class.

    Rows are returned unchanged. Null ids and blank texts are kept; rows sharing an id are kept or dropped together.
    """
    classes = jaccard_join(
        docs, doc_id=doc_id, all_links=False, **join_options
    ).classes()
    duplicate_ids = broadcast_if_small(classes.filter(~F.col("kept")).select("doc_id"))
    return docs.join(duplicate_ids, docs[doc_id] == duplicate_ids.doc_id, "left_anti")


def _compute_sketches(
    texts: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    """Stage one row per id with the ``digest``, ``size`` and LSH ``labels`` of its shingle set."""

    def compute_sketch(text: str) -> tuple[bytes, int, np.ndarray]:
        shingles = shingle_set(text, shingle_words)
        return set_digest(shingles), len(shingles), forest.labels(shingles)

    sketch_col = apply_text_udf(
        compute_sketch, "digest binary, size long, labels array<long>", "text"
    )
    per_id = (
        texts.select("doc_id", sketch_col.alias("sketch"))
        .groupBy("doc_id")
        .agg(F.min("sketch").alias("sketch"))
    )
    return stage(per_id.select("doc_id", "sketch.*"))


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingles from the candidates' texts, to avoid storing them for every document."""

    def compute_shingles(text: str) -> tuple[bytes, np.ndarray]:
        shingles = shingle_set(text, shingle_words)
        return set_digest(shingles), shingles

    joined = texts.withColumnRenamed("doc_id", "set_id").join(
        broadcast_if_small(candidates), "set_id"
    )
    shingled = joined.select(
        *candidates.columns,
        fields(
            apply_text_udf(
                compute_shingles, "found binary, shingles array<long>", "text"
            )
        ),
    )
    return stage(
        shingled.filter(F.col("found") == F.col("digest"))
        .drop("found", "digest")
        .dropDuplicates(["set_id"])
    )


def _required_block_count(block_sets: int) -> Column:
    slots = F.least(
        F.greatest(F.col("size") / _SHINGLES_PER_SLOT, F.lit(1)), F.lit(block_sets)
    )
    return F.ceil(F.sum(F.ceil(slots)) / block_sets)


def _assign_groups(
    candidates: DataFrame, threshold: float, block_sets: int, all_links: bool
) -> DataFrame:
    """Assign each candidate a ``group`` key: its ``home`` and whether it is in that home's clique or star."""
    home_stats = candidates.groupBy("home").agg(
        F.count("*").alias("sets"), _required_block_count(block_sets).alias("blocks")
    )
    multi_block = lookup_join(
        candidates, home_stats.filter(F.col("blocks") > 1), ["home"], "set_id", "inner"
    )
    by_shingle = multi_block.select(
        "home", "sets", F.explode("shingles").alias("shingle")
    ).groupBy("home", "sets", "shingle")
    # A centre is smaller than twice the mean set size, regardless of the number of sets.
    majority_shingles = by_shingle.count().filter(2 * F.col("count") > F.col("sets"))
    centres = majority_shingles.groupBy("home").agg(
        F.collect_list("shingle").alias("centre")
    )

    if all_links:
        with_centres = lookup_join(candidates, centres, ["home"], "set_id").withColumn(
            "centre_home", F.col("home")
        )
    else:
        with_centres = _with_star_centres(
            candidates, centres, home_stats.filter(F.col("blocks") == 1)
        )
    is_near_centre = F.col("centre").isNotNull() & (
        _similarity_to_centre() >= ((1 + threshold) / 2 if all_links else threshold)
    )
    home_id = F.when(F.col("is_clique"), F.col("centre_home")).otherwise(F.col("home"))
    group_key = F.struct(home_id.alias("home"), "is_clique").alias("group")
    return stage(
        with_centres.withColumn("is_clique", is_near_centre).select(
            "set_id", "size", "copies", group_key
        )
    )


def _with_star_centres(
    candidates: DataFrame, centres: DataFrame, single_block_homes: DataFrame
) -> DataFrame:
    """Add the ``centre`` and ``centre_home`` of each set's candidate star. The centre is an actual input set.

    A loose cluster can span several homes, so multi-block homes with identical centres share a star,
    and a single-block home inherits the star of the set whose ``set_id`` equals its ``home``.
    """
    hashed_centres = stage(
        centres.withColumn("star", F.xxhash64(F.sort_array("centre")))
    )
    members = lookup_join(candidates, hashed_centres, ["home"], "set_id", "inner")
    nearest_set = F.max_by("shingles", F.struct(_similarity_to_centre(), "set_id"))
    stars = members.groupBy("star").agg(
        nearest_set.alias("centre"), F.min("home").alias("centre_home")
    )
    inherited_stars = members.selectExpr("set_id AS home", "star").join(
        single_block_homes, "home", "left_semi"
    )
    assigned = lookup_join(
        candidates,
        hashed_centres.select("home", "star").union(inherited_stars),
        ["home"],
        "set_id",
    )
    return lookup_join(assigned, stars, ["star"], "set_id")


def _similarity_to_centre() -> Column:
    """Return the Jaccard similarity between a set and its ``centre``."""
    intersection_size = F.size(F.array_intersect("shingles", "centre"))
    return intersection_size / (F.col("size") + F.size("centre") - intersection_size)


def _assign_cells(
    nodes: DataFrame, group_members: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Assign each set to cells by pairing its block with every block of the groups it must be compared with."""
    node_members = nodes.join(group_members.select("set_id", "group"), "set_id")
    node_groups = node_members.select("node", F.col("group").alias("other")).distinct()
    cross_group = (
        node_members.join(node_groups, "node")
        .filter(F.col("group") != F.col("other"))
        .select("set_id", "other")
        .distinct()
    )
    within_group = group_members.filter(~F.col("group.is_clique")).select(
        "set_id", F.col("group").alias("other")
    )

    block_key = F.struct("group", F.pmod(F.xxhash64("set_id"), "blocks").alias("part"))
    comparisons = cross_group.union(within_group).join(
        group_members.select("set_id", block_key.alias("own")), "set_id"
    )
    with_stats = lookup_join(
        comparisons.withColumnRenamed("other", "group"),
        group_stats,
        ["group"],
        "set_id",
        "inner",
    )
    block_pairs = with_stats.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    own_block = F.col("own")
    other_block = F.struct("group", "part")
    return block_pairs.select(
        "set_id",
        F.least(own_block, other_block).alias("low_block"),
        F.greatest(own_block, other_block).alias("high_block"),
        (own_block <= other_block).alias("is_low"),
    )


def _find_cell_edges(
    cell: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row index, right row index and similarity of each link in a cell."""
    sets = [shingles.values.to_numpy() for shingles in cell["shingles"]]
    is_low = cell["is_low"].to_numpy()
    low_indices = np.flatnonzero(is_low)
    high_indices = np.flatnonzero(~is_low)
    similarities = jaccard_similarities(
        [sets[row] for row in low_indices], [sets[row] for row in high_indices]
    )
    rows, columns = np.nonzero(similarities >= threshold)
    return (
        low_indices[rows],
        (high_indices if len(high_indices) else low_indices)[columns],
        similarities[rows, columns],
    )


def _summarize_cell(cell: pa.Table, threshold: float) -> pa.Table:
    """Return each linked set's count of linked documents and smallest connected set id within this cell."""
    left, right, _ = _find_cell_edges(cell, threshold)
    ids = cell["set_id"].to_numpy()
    doc_counts = cell["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(
        link_counts,
        np.concatenate([left, right]),
        doc_counts[np.concatenate([right, left])],
    )
    return pa.table(
        {
            "set_id": ids,
            "root": ids[find_local_roots(len(ids), left, right)],
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _list_cell_pairs(cell: pa.Table, threshold: float) -> pa.Table:
    left, right, similarity = _find_cell_edges(cell, threshold)
    ids = cell["set_id"].to_numpy()
    pair_ids = {
        "left_id": ids[np.minimum(left, right)],
        "right_id": ids[np.maximum(left, right)],
    }
    return pa.table({**pair_ids, "similarity": similarity})
