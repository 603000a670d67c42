"""Cluster near-duplicate documents with an exact Jaccard self-join on their shingle sets.

PartEnum signatures group the sets into candidate cliques, whose pairs are never fully enumerated. Each member is
first compared with the clique's most central member, which connects nearly all of a duplicate group in linear time.
Only members that remain in different clusters are then compared pairwise, and only if they pass the size and
prefix filters. The resulting clusters are identical to those of the full join.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    max_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
)

from rowtide.functions.frames import union_by_name
from rowtide.llm.candidates import find_candidate_cliques
from rowtide.llm.documents import (
    Columns,
    clean_text,
    flat_map_texts,
    look_up,
    apply_text_udf,
    with_struct_fields,
)
from rowtide.llm.partenum import PartEnum, ShingleSets
from rowtide.operators.graph import connected_components
from rowtide.operators.skew import (
    HotKeys,
    broadcast_if_small,
    first_row_per_key,
    lookup_join,
)
from rowtide.storage import ScratchDir


def find_near_duplicates(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the document's cluster, including its own.

    A text with no words has an empty shingle set and matches nothing. A document with a null id is clustered like
    any other, and its ``component_id`` is null if every id in its cluster is null.
    """

    def count_shingles(texts: pa.Array) -> Columns:
        return {"n_shingles": ShingleSets.of(texts, scheme.shingle_words).sizes}

    with_counts = with_struct_fields(
        documents, apply_text_udf(count_shingles, "n_shingles BIGINT")
    )
    joined, cluster_col = look_up(
        with_counts, _text_key(), _find_duplicate_clusters(documents, scheme)
    )
    return joined.withColumn(
        "component_id", coalesce(col(cluster_col)["first_id"], "doc_id")
    ).drop(cluster_col)


def drop_near_duplicates(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Keep one row per cluster: the one with the lowest ``doc_id``, nulls last. Texts with no words are all kept."""
    joined, cluster_col = look_up(
        documents,
        _text_key(),
        broadcast_if_small(_find_duplicate_clusters(documents, scheme)),
    )
    cluster = col(cluster_col)
    min_id_rows = joined.where(
        cluster.isNotNull() & col("doc_id").eqNullSafe(cluster["first_id"])
    )
    representatives = first_row_per_key(
        min_id_rows, [f"{cluster_col}.component"], [xxhash64("text")]
    )
    return joined.where(cluster.isNull()).union(representatives).drop(cluster_col)


def _text_key() -> Column:
    return unhex(substring(sha2(clean_text(), 256), 1, 32))


def _find_duplicate_clusters(documents: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``(text_key, component, first_id)`` for each text that has an exact or near duplicate."""
    with ScratchDir(documents.sparkSession, "jaccard") as scratch:
        non_blank = documents.select("doc_id", clean_text().alias("text")).where(
            col("text").rlike(r"[^\x20\x09-\x0D]")
        )
        distinct = non_blank.groupBy("text").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
        metadata_cols = {
            "set_id": monotonically_increasing_id(),
            "text_key": _text_key(),
            "bytes": octet_length("text"),
        }
        texts = scratch.store(distinct.withColumns(metadata_cols))
        components = _link(
            scratch.store(find_candidate_cliques(texts, scheme)), texts, scheme, scratch
        )
        duplicates = texts.join(components, "set_id", "left").where(
            "copies > 1 OR component IS NOT NULL"
        )
        members = scratch.store(
            duplicates.selectExpr(
                "text_key", "coalesce(component, set_id) AS component", "first_id"
            )
        )
        min_ids = members.groupBy("component").agg(F.min("first_id").alias("first_id"))
        clusters = lookup_join(members.drop("first_id"), min_ids, ["component"])
        return scratch.keep(clusters.select("text_key", "component", "first_id"))


def _link(
    cliques: DataFrame, texts: DataFrame, scheme: PartEnum, scratch: ScratchDir
) -> DataFrame:
    """Return ``(set_id, component)`` for each set with at least one edge in the similarity graph."""

    def compute_components(edges: DataFrame) -> DataFrame:
        return broadcast_if_small(
            scratch.store(connected_components(edges).toDF("set_id", "component"))
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return scratch.store(
            _filter_similar_pairs(scratch.store(pairs.distinct()), shingle_sets, scheme)
        )

    shingle_sets = scratch.store(
        _build_shingle_sets(
            texts, scratch.store(cliques.select("set_id").distinct()), scheme
        )
    )
    hot_keys = HotKeys.find(cliques, ["clique"])
    pivots = cliques.groupBy("clique").agg(
        F.max(struct("surplus", "set_id"))["set_id"].alias("b")
    )
    edges = verify_pairs(
        hot_keys.join(cliques, pivots).selectExpr("set_id AS a", "b").where("a <> b")
    )
    components = compute_components(edges)

    assignments = cliques.join(components, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    split_cliques = (
        assignments.groupBy("clique")
        .agg(_has_multiple_components().alias("is_divided"))
        .where("is_divided")
    )
    unresolved = scratch.store(
        hot_keys.join(assignments, split_cliques, "left_semi")
        .select("set_id", "component")
        .distinct()
    )
    if unresolved.isEmpty():
        return components
    extra_edges = verify_pairs(
        _find_cross_component_pairs(
            scratch.store(
                _select_prefix_shingles(unresolved, shingle_sets, scheme, scratch)
            ),
            scheme,
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else compute_components(union_by_name(edges, extra_edges))
    )


def _has_multiple_components() -> Column:
    return F.min("component") < F.max("component")


def _build_shingle_sets(
    texts: DataFrame, candidate_ids: DataFrame, scheme: PartEnum
) -> DataFrame:
    def list_shingles(texts: pa.Array, set_ids: pa.Array) -> Columns:
        sets = ShingleSets.of(texts, scheme.shingle_words)
        return {
            "set_id": set_ids,
            "shingles": pa.ListArray.from_arrays(
                sets.offsets, sets.hashes.view("int64")
            ),
        }

    candidates = texts.join(broadcast_if_small(candidate_ids), "set_id", "left_semi")
    return flat_map_texts(
        candidates,
        list_shingles,
        "set_id BIGINT, shingles ARRAY<BIGINT>",
        col("set_id"),
    )


def _filter_similar_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    joined = lookup_join(pairs, shingle_sets.toDF("b", "second"), ["b"], "inner").join(
        shingle_sets.toDF("a", "first"), "a"
    )
    overlap = size(array_intersect("first", "second"))
    total_size = size("first") + size("second")
    is_similar = (100 + scheme.percent) * overlap.cast(
        "bigint"
    ) >= scheme.percent * total_size.cast("bigint")
    return joined.where(is_similar).select("a", "b")


def _select_prefix_shingles(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    scheme: PartEnum,
    scratch: ScratchDir,
) -> DataFrame:
    """Select the shingles that could be the rarest one a set shares with a similar set in another cluster.

    The overlap is then limited to that shingle and more frequent ones, and their count bounds the other set's size
    (``largest_partner``). ``is_stray`` is true when the set is outside the largest cluster containing the shingle.
    """
    cluster_sizes = scratch.store(
        unresolved.groupBy("component").agg(count("*").alias("class_size"))
    )
    members = shingle_sets.join(
        broadcast_if_small(lookup_join(unresolved, cluster_sizes, ["component"])),
        "set_id",
    )
    with_size = members.withColumn("size", size("shingles").cast("bigint"))
    exploded = with_size.withColumn("shingle", explode("shingles")).drop("shingles")
    largest_cluster = max_by("component", "class_size").alias("main")
    shingle_stats = exploded.groupBy("shingle").agg(
        count("*").alias("holders"),
        largest_cluster,
        _has_multiple_components().alias("is_shared"),
    )
    shared_shingles = lookup_join(
        exploded, scratch.store(shingle_stats.where("is_shared")), ["shingle"], "inner"
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("set_id").orderBy(desc("holders"), "shingle"))
        .cast("bigint")
    )
    prefixes = shared_shingles.withColumn("overlap", max_overlap).where(
        f"100 * overlap >= {scheme.percent} * size"
    )
    max_size_expr = f"overlap * {100 + scheme.percent} div {scheme.percent} - size AS largest_partner"
    return prefixes.selectExpr(
        "shingle",
        "set_id",
        "component",
        "size",
        max_size_expr,
        "component <> main AS is_stray",
    )


def _find_cross_component_pairs(prefixes: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return pairs from different clusters that share a prefix shingle and satisfy each other's size bounds.

    Every pair has at least one ``is_stray`` set, which is used as the probe side. It is first joined to the
    compatible set sizes, so it is never paired with sets of any other size.
    """
    size_bounds = prefixes.groupBy("shingle", col("size").alias("other_size")).agg(
        F.max("largest_partner").alias("reach")
    )
    probes = prefixes.where("is_stray").selectExpr(
        "shingle", "set_id AS a", "component", "size", "largest_partner"
    )
    size_filter = f"size <= reach AND other_size <= largest_partner AND 100 * other_size >= {scheme.percent} * size"
    targets = prefixes.selectExpr(
        "shingle",
        "size AS other_size",
        "set_id AS b",
        "struct(component, largest_partner, is_stray) AS other",
    )
    candidate_pairs = (
        probes.join(size_bounds, "shingle")
        .where(size_filter)
        .join(targets, ["shingle", "other_size"])
    )
    cross_component = candidate_pairs.where(
        "component <> other.component AND size <= other.largest_partner"
    )
    return cross_component.where("a < b OR NOT other.is_stray").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
