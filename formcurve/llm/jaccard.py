"""An exact Jaccard self-join on word shingles: the grouped prefix join of Bouros et al. (2012).

With every set sorted rarest shingle first, two sets can only be similar if their prefixes overlap.

1. Identical sets are deduplicated. Sets with enough unique shingles to fill their prefix cannot
   match any other set and are pruned. A sample of the hash range is enough to detect most of them.
2. The remaining sets are sorted by exact shingle frequency. Sets with the same prefix and size form
   a group, and groups with the same smallest prefix shingle (a family) share blocks of bounded size.
3. Blocks with overlapping prefixes are paired. Within a block pair, group pairs are filtered, and
   only the remaining candidates are expanded into members and verified.

Document pairs are never materialized as rows. A large family of near-duplicates is split into
blocks whose pairs go to different tasks, and common boilerplate sorts after the prefixes.

Counting links requires verifying every candidate block pair. Computing only the components does
not: see :func:`_roots_from_spanning_links`.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.functions.expressions import aliased_columns
from formcurve.llm.components import connected_components
from formcurve.llm.prefix_groups import LINK_SCHEMA, link_blocks
from formcurve.llm.shingles import shingle_sets
from formcurve.llm.tasks import (
    checkpoint_rows,
    map_batches,
    scratch,
    repartition_for_parallelism,
)
from formcurve.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    with_group_aggregates,
    with_position,
)

Materializer = Callable[[DataFrame], DataFrame]

# Fraction of the hash range sampled for unshared shingles, on top of the prefix fraction.
SAMPLE_FRACTION_MARGIN = 0.1

# Approximate block capacity, in members or in shingles.
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 1 << 18

# Maximum number of shingle frequencies to broadcast, at 16 bytes each.
HOT_SHINGLES = 100_000

# A shingle is considered skewed if it appears in the prefixes of more than this many blocks.
CROWD_BLOCKS = 16


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_members: int = BLOCK_MEMBERS,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
    and ``n_links`` (the number of other documents it links to, including exact duplicates). Results
    are exact barring 64-bit shingle hash collisions. With ``count_links=False``, ``n_links`` is
    omitted; the components are the same, and the cost of a family of near-duplicates is linear in
    its size rather than quadratic.

    A text shorter than ``width`` words is a single shingle. Null texts and texts without words have
    no shingles and no links. Rows are deduplicated by id; if their texts differ, one is chosen
    deterministically. Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1], and width must be positive")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    prefix_length_expr = f"(size - (size * {min_similarity.numerator} - 1) DIV {min_similarity.denominator})"
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    with scratch() as materialize:
        with scratch() as materialize_temp:
            sampled_sets = materialize_temp(
                shingle_sets(texts, width, 1 - threshold + SAMPLE_FRACTION_MARGIN)
            )
            documents = materialize(
                _with_representatives(sampled_sets.drop("shingles").distinct())
            )
            candidates = materialize(
                _find_candidates(documents, sampled_sets, prefix_length_expr)
            )
        with scratch() as materialize_temp:
            full_sets = shingle_sets(
                texts.join(candidates, "doc_id", "left_semi"), width
            )
            sets = materialize_temp(_deduplicate_sets(full_sets, candidates))
            members = materialize(
                _split_prefixes(
                    _shared_shingles(sets, materialize_temp),
                    candidates,
                    prefix_length_expr,
                )
            )
        blocks = materialize(_build_blocks(members, block_members))
        output_columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, representative) AS component_id",
        ]
        if count_links:
            roots = _roots_with_link_counts(blocks, min_similarity, materialize)
            output_columns.append("copies - 1 + coalesce(links, 0) AS n_links")
        else:
            roots = _roots_from_spanning_links(
                members, blocks, block_members, min_similarity, materialize
            )
        roots = roots.withColumnRenamed("node", "representative")
        docs_with_roots = salted_join(documents, roots, ["representative"], "doc_id")
        return checkpoint_rows(docs_with_roots.selectExpr(*output_columns))


def _with_representatives(sets: DataFrame) -> DataFrame:
    """Deduplicate by id, then add the minimum id and the count of documents with the same set."""
    documents = (
        sets.groupBy("doc_id")
        .agg(F.max(F.struct("size", "fingerprint")).alias("chosen"))
        .select("doc_id", "chosen.*")
    )
    with_duplicate_stats = with_group_aggregates(
        documents, ["fingerprint"], "doc_id", first_id="min(doc_id)", equal="count(*)"
    )
    return with_duplicate_stats.selectExpr(
        *documents.columns,
        "if(size = 0, doc_id, first_id) AS representative",
        "if(size = 0, 1, equal) AS copies",
    )


def _find_candidates(
    documents: DataFrame, sampled_sets: DataFrame, prefix: str
) -> DataFrame:
    """Return representatives whose sample has too few unshared shingles to fill their prefix."""
    representatives = documents.filter("doc_id = representative AND size > 0")
    unshared_counts = (
        sampled_sets.join(representatives, ["doc_id", "fingerprint"], "left_semi")
        .selectExpr("doc_id", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*aliased_columns(holder="min(doc_id)", holders="count(*)"))
        .filter("holders = 1")
        .groupBy(F.col("holder").alias("doc_id"))
        .agg(*aliased_columns(unshared="count(*)"))
    )
    return (
        representatives.join(unshared_counts, "doc_id", "left")
        .filter(f"coalesce(unshared, 0) < {prefix}")
        .select("doc_id", "size", "fingerprint", "copies")
    )


def _deduplicate_sets(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep one row per candidate id, matching the fingerprint selected for that id."""
    join_keys = ["doc_id", "fingerprint"]
    return (
        sets.join(candidates, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("doc_id", "shingles")
    )


def _shared_shingles(sets: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each set's ``shared`` shingles, rarest first. Only these can be in an intersection.

    A shingle is hot if it accounts for more than ``1 / HOT_SHINGLES`` of the shared postings, so
    fewer than ``HOT_SHINGLES`` are hot. They are broadcast to avoid skewed keys in the shuffle join.
    """
    postings = sets.selectExpr("doc_id", "explode(shingles) AS shingle")
    frequencies = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    total_postings = frequencies.agg(F.sum("count")).first()[0] or 0
    is_hot = F.col("count") > total_postings // HOT_SHINGLES
    hot_frequencies = F.broadcast(frequencies.filter(is_hot))
    return (
        postings.join(hot_frequencies, "shingle", "left_anti")
        .join(frequencies.filter(~is_hot), "shingle")
        .unionByName(postings.join(hot_frequencies, "shingle"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                shared="sort_array(collect_list(struct(count, shingle))).shingle"
            )
        )
    )


def _split_prefixes(shared: DataFrame, candidates: DataFrame, prefix: str) -> DataFrame:
    """Split each set into a prefix and a suffix.

    Unshared shingles sort first and count towards the prefix length, but are not stored.
    """
    return (
        shared.join(candidates, "doc_id")
        .selectExpr("*", f"CAST({prefix} - (size - array_size(shared)) AS INT) AS cut")
        .filter("cut > 0")
        .selectExpr(
            *("doc_id", "size", "copies"),
            "slice(shared, 1, cut) AS prefix",
            "slice(shared, cut + 1, array_size(shared) - cut) AS suffix",
            "array_min(prefix) AS family",
            "xxhash64(size, prefix) AS group_hash",
        )
    )


def _build_blocks(members: DataFrame, block_members: int) -> DataFrame:
    """Aggregate members into ``groups``, and groups into blocks.

    An oversized family is hash-partitioned by group across several blocks. Oversized groups are
    split by salting first.
    """
    load_expr = f"count(*) / {block_members} + sum(size) / {BLOCK_SHINGLES}"
    groups = members.groupBy("family", "group_hash").agg(
        *aliased_columns(parts=f"ceil(4 * ({load_expr}))")
    )
    oversized_families = (
        members.groupBy("family")
        .agg(*aliased_columns(blocks=f"ceil({load_expr})"))
        .filter("blocks > 1")
    )
    split_plan = salted_join(
        groups, oversized_families, ["family"], "group_hash"
    ).filter("blocks > 1")
    salt_expr = "pmod(xxhash64(doc_id), parts)"
    return (
        salted_join(members, split_plan, ["family", "group_hash"], "doc_id")
        .selectExpr(
            "*",
            f"xxhash64(family, pmod(xxhash64(group_hash, {salt_expr}), blocks)) AS block",
        )
        .repartition("block")
        .groupBy("block", "size", "prefix")
        .agg(*aliased_columns(members="collect_list(struct(doc_id, copies, suffix))"))
        .groupBy("block")
        .agg(
            *aliased_columns(
                groups="collect_list(struct(size, prefix, members))",
                shingles="array_distinct(flatten(collect_list(prefix)))",
                population="sum(array_size(members))",
                smallest="min(size)",
                largest="max(size)",
            )
        )
    )


def _roots_with_link_counts(
    blocks: DataFrame, least: Fraction, materialize: Materializer
) -> DataFrame:
    """Verify all candidate block pairs and return ``root`` and ``links`` per linked ``node``."""
    index = _build_prefix_index(blocks)
    block_pairs = materialize(
        _candidate_block_pairs(index, index, least).filter("left_block < right_block")
    )
    links = materialize(
        _verified(
            _with_self_pairs(_join_block_groups(block_pairs, blocks, blocks), blocks),
            least,
        )
    )
    degrees = links.groupBy("doc_id").sum("links").toDF("node", "links")
    return degrees.join(
        connected_components(links.select("doc_id", "root")), "node", "left"
    )


def _roots_from_spanning_links(
    members: DataFrame,
    blocks: DataFrame,
    block_members: int,
    least: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Return ``node`` and ``root``, skipping most pairs that are already transitively connected.

    The blocks of a skewed shingle are first paired only with their neighbours in a chain, which
    connects nearly all of a family. A missed link matters only if it spans two components, so one
    of its endpoints must lie outside the shingle's largest component. These outliers are put in
    new blocks and compared with all blocks of the shingle, so the result is exact.
    """
    index = materialize(
        with_group_aggregates(
            _build_prefix_index(blocks), ["shingle"], "block", crowd="count(*)"
        )
    )
    sparse_index, skewed_index = (
        index.filter(f"crowd {op} {CROWD_BLOCKS}") for op in ("<=", ">")
    )
    block_pairs = _candidate_block_pairs(sparse_index, sparse_index, least).filter(
        "left_block < right_block"
    )
    block_pairs = materialize(
        block_pairs.unionByName(_neighbours(skewed_index)).distinct()
    )
    links = _verified(
        _with_self_pairs(_join_block_groups(block_pairs, blocks, blocks), blocks), least
    )
    roots = connected_components(links.select("doc_id", "root"))
    if skewed_index.isEmpty():
        return roots
    outliers = materialize(
        _members_outside_largest_component(members, roots, skewed_index, materialize)
    )
    if outliers.isEmpty():
        return roots
    outlier_blocks = materialize(_build_blocks(outliers, block_members))
    block_pairs = materialize(
        _candidate_block_pairs(_build_prefix_index(outlier_blocks), skewed_index, least)
    )
    links = _verified(_join_block_groups(block_pairs, outlier_blocks, blocks), least)
    return connected_components(links.select("doc_id", "root").union(roots))


def _neighbours(index: DataFrame) -> DataFrame:
    """Pair each block with the next block for the same shingle.

    All shingles use the same block order, which keeps the number of distinct pairs small.
    """
    ranked_blocks = with_position(index, ["shingle"], "shiftright(block, 56)", "block")
    next_blocks = ranked_blocks.selectExpr(
        "shingle", "position - 1 AS position", "block AS right_block"
    )
    return ranked_blocks.join(next_blocks, ["shingle", "position"]).selectExpr(
        "block AS left_block", "right_block"
    )


def _members_outside_largest_component(
    members: DataFrame,
    roots: DataFrame,
    skewed_index: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Return members outside the largest component of at least one skewed prefix shingle."""
    postings = members.join(roots.toDF("doc_id", "root"), "doc_id", "left").selectExpr(
        "doc_id", "coalesce(root, doc_id) AS component", "explode(prefix) AS shingle"
    )
    largest_components = materialize(
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(*aliased_columns(leader="max(struct(count, component)).component"))
        .join(skewed_index.select("shingle").distinct(), "shingle")
    )
    joined = broadcast_or_salted_join(
        postings, largest_components, largest_components.count(), ["shingle"], "doc_id"
    )
    return members.join(
        joined.filter("component <> leader").select("doc_id").distinct(), "doc_id"
    )


def _build_prefix_index(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr(
        "explode(shingles) AS shingle", "block", "smallest", "largest"
    )


def _candidate_block_pairs(
    left: DataFrame, right: DataFrame, least: Fraction
) -> DataFrame:
    """Return block pairs from two indexes that share a prefix shingle and pass the size filter."""
    block_struct = "struct(block, smallest, largest) AS {}".format
    size_filter = f"{{}}.largest * {least.denominator} >= {{}}.smallest * {least.numerator}".format
    return (
        left.selectExpr("shingle", block_struct("a"))
        .join(right.selectExpr("shingle", block_struct("b")), "shingle")
        .filter(f"{size_filter('a', 'b')} AND {size_filter('b', 'a')}")
        .selectExpr("a.block AS left_block", "b.block AS right_block")
        .distinct()
    )


def _join_block_groups(
    block_pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Join the ``left`` and ``right`` groups onto each block pair."""
    for side, blocks in (("left", left), ("right", right)):
        groups = blocks.selectExpr(f"block AS {side}_block", f"groups AS {side}")
        block_pairs = block_pairs.join(groups, f"{side}_block")
    return block_pairs


def _with_self_pairs(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each multi-member block as a pair with a null right side, to find links within it."""
    self_pairs = blocks.filter("population > 1").selectExpr(
        "block AS left_block", "groups AS left"
    )
    return pairs.unionByName(self_pairs, allowMissingColumns=True)


def _verified(pairs: DataFrame, least: Fraction) -> DataFrame:
    groups = repartition_for_parallelism(pairs, "left_block", "right_block").select(
        "left", "right"
    )
    return map_batches(groups, partial(link_blocks, threshold=least), LINK_SCHEMA)
