"""Cluster similar sets from MinHash buckets without an all-pairs comparison within each bucket.

Two items are linked if the Jaccard similarity of their shingle sets meets a threshold. Any two
items that share a bucket are either compared, connected transitively, or proved dissimilar:

1. Each member is compared with one central member, the pivot. This connects a near-duplicate
   cluster of any size in linear time. Each member's symmetric difference from the pivot is stored,
   which gives its exact distance to any other member without rereading the content.
2. Only cross-component pairs remain. If a bucket has few outsiders (members outside its largest
   component), they are compared directly with the other members.
3. If two members are linked but one is too far from the pivot, their differences from the pivot
   must overlap. A bucket with many outsiders is therefore rebucketed by its members' rarest
   differences. Prefix and positional filters (Xiao et al., 2008) lose no links, and content shared
   with the pivot, such as boilerplate or a common original, generates no candidate pairs. A cluster
   far from the pivot also skews these new buckets, so it is first merged around one of its own
   members. Skewed buckets with linked pivots are processed together, using the pivot with the most
   members.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.expressions import prevent_inlining
from ordermart.llm.storage import broadcast_if_small, store, stored_steps
from ordermart.llm.union_find import union_links, with_components
from ordermart.operators.blocks import find_skewed_keys, salted_join, with_block_counts
from ordermart.operators.frames import join_null_safe, stack
from ordermart.operators.ordered import scan_groups
from ordermart.session import session_settings
from ordermart.sources.scratch import release

# Above this many comparisons per member, prefix filtering is cheaper. Does not affect the links.
_FEW_OUTSIDERS = 8
# Above this many outsiders with one rare difference, treat them as a cluster. Does not affect the links.
_CLUSTER_OUTSIDER_THRESHOLD = 64
# Bucket counting is sharded, with one shard for the bands of this many items.
_ITEMS_PER_LANE = 20_000
# Each task holds one list per shard in memory, so limit its input size instead of its group count.
_BUCKETS_PER_TASK = 2 << 20
_SHARD_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(8 * _BUCKETS_PER_TASK),
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
}


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity criterion for linking two items.

    ``shingled(rows, names)`` converts the named content columns to arrays of shingle hashes, which
    may contain duplicates; the remaining columns uniquely identify each row. ``screen`` may
    prefilter pairs of IDs ``a`` and ``b`` that cannot match before their sets are compared, and must
    preserve the columns.
    """

    threshold: float
    shingled: Callable[[DataFrame, list[str]], DataFrame] = lambda rows, names: rows
    screen: Callable[[DataFrame], DataFrame] = lambda pairs: pairs

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    def excess(self, distance: Column, total_size: Column) -> Column:
        """Return an integer that is positive if sets differing in ``distance`` shingles are not linked.

        Their Jaccard similarity is ``(total_size - distance) / (total_size + distance)``. The
        excess is linear, so each set's contribution can be computed independently.
        """
        numer, denom = (
            Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        return distance.cast("long") * (denom + numer) - total_size.cast("long") * (
            denom - numer
        )


def find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Materialize each ``bucket`` in an item's ``bands`` that others share, with its ``bucket_size``.

    Each item's ``id`` and number of exact ``copies`` are passed through.
    """
    members = signatures.select("id", "copies", F.explode("bands").alias("bucket"))
    num_shards = 1 + signatures.count() // _ITEMS_PER_LANE
    with session_settings(signatures.sparkSession, _SHARD_SETTINGS):
        bucket_sizes = store(_shared_bucket_sizes(members, num_shards), "buckets")
    members = members.join(broadcast_if_small(bucket_sizes, bucket_sizes), "bucket")
    members = store(members.hint("rebalance"), "members")
    release(bucket_sizes)
    return members


def _shared_bucket_sizes(members: DataFrame, num_shards: int) -> DataFrame:
    """Return the ``bucket_size`` of every ``bucket`` with more than one member.

    Nearly all buckets are singletons, and a row per bucket costs far more than an entry in a sorted
    array. A partition that exceeds its share of a shard (``lane``) counts its duplicates locally and
    emits each bucket only once, so a skewed bucket does not inflate the shard's array.
    """
    shard = F.pmod(F.xxhash64("bucket"), num_shards).alias("lane")
    partials = members.select(
        "bucket", shard, F.spark_partition_id().alias("partition")
    )
    partials = partials.groupBy("lane", "partition").agg(
        F.collect_list("bucket").alias("buckets")
    )
    is_skewed = F.size("buckets") > _BUCKETS_PER_TASK // num_shards
    emitted_buckets = F.when(is_skewed, F.array_distinct("buckets")).otherwise(
        F.col("buckets")
    )
    merged = partials.groupBy("lane").agg(
        F.flatten(F.collect_list(emitted_buckets)).alias("buckets")
    )
    bucket_lists = stack([partials.where(is_skewed), merged])
    bucket_lists = bucket_lists.select(
        prevent_inlining(F.sort_array("buckets")).alias("buckets")
    )
    exploded = bucket_lists.selectExpr(
        "buckets", "posexplode(buckets) AS (place, bucket)"
    )
    duplicates = exploded.where("bucket = get(buckets, place - 1)")
    return duplicates.groupBy("bucket").agg(F.expr("count(*) + 1 AS bucket_size"))


def join_pair_items(pairs: DataFrame, items: DataFrame, *shared_keys: str) -> DataFrame:
    """Join ``items`` by ``id`` to both sides of each pair, suffixing its columns with ``_a`` and ``_b``."""
    for side in ("a", "b"):
        aliases = {
            name: f"{name}_{side}" for name in items.columns if name not in shared_keys
        }
        renamed = items.withColumnsRenamed(aliases | {"id": side})
        pairs = join_null_safe(pairs, renamed, [side, *shared_keys])
    return pairs


def find_connected_components(
    members: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each ``id`` connected to a smaller one, with the smallest as its ``component``.

    ``members`` comes from :func:`find_shared_buckets`, and ``contents`` is a materialized table with
    the ``content`` of every member ``id``. The result's query plan depends on neither input.
    """
    members = _with_pivots(members)
    differences = _compute_pivot_differences(members, contents, similarity)
    components = union_links(differences.where("linked").select("id", "pivot"))

    # Two-member buckets are already resolved by the pivot comparison.
    labelled = with_components(members.where("bucket_size > 2"), components)
    unresolved = store(_find_multi_component_buckets(labelled), "unsettled")
    has_few_outsiders = F.col("outsiders") <= _FEW_OUTSIDERS
    needs_pairwise, needs_prefix_filter = unresolved.agg(
        F.bool_or(has_few_outsiders), F.bool_or(~has_few_outsiders)
    ).first()
    if needs_pairwise:
        pairs = _outsider_pairs(unresolved.where(has_few_outsiders))
        components = _merge_components(components, pairs, differences, similarity)
    if needs_prefix_filter:
        hub_diffs = _consolidate_pivots(
            unresolved.where(~has_few_outsiders), differences, similarity
        )
        components = union_links(
            hub_diffs.where("linked").select("id", "pivot"), components
        )
        prefixes = _prefixes(with_components(hub_diffs, components), similarity)
        components, candidates = _merge_clusters(
            components, prefixes, hub_diffs, similarity
        )
        components = _merge_components(
            components, _prefix_filter_pairs(candidates), hub_diffs, similarity
        )
        release(hub_diffs, candidates)
    release(members, differences, unresolved)
    return components


def _with_pivots(members: DataFrame) -> DataFrame:
    """Select a ``pivot`` for each bucket and attach it to the remaining members.

    A cluster's original item appears in its largest buckets and has the most exact duplicates. It
    makes the best pivot because it is closest to all the other members.
    """
    scored = members.withColumn(
        "reach", F.sum("bucket_size").over(Window.partitionBy("id"))
    )
    most_central = F.expr("min_by(id, struct(-double(reach) * copies, id)) AS pivot")
    pivots = scored.groupBy("bucket").agg(most_central)
    return store(
        join_null_safe(members, pivots, ["bucket"]).where("id != pivot"), "pivots"
    )


def _compute_pivot_differences(
    members: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize each ``id``'s symmetric ``difference`` from a ``pivot``, with a ``linked`` flag.

    A member that cannot match its pivot may still match a third member, so the prefilter applies
    only to two-member buckets.
    """
    pivot_pairs = members.groupBy(F.col("id").alias("a"), F.col("pivot").alias("b"))
    pivot_pairs = pivot_pairs.agg(F.expr("max(bucket_size) = 2 AS is_pair"))
    pivot_pairs = stack(
        [
            similarity.screen(pivot_pairs.where("is_pair")),
            pivot_pairs.where("NOT is_pair"),
        ]
    )
    sets = join_pair_items(pivot_pairs.select("a", "b"), contents)
    sets = similarity.shingled(sets, ["content_a", "content_b"])
    # The union lists the member's shingles, then the pivot-only ones. A member shingle marks the boundary.
    sets = sets.withColumn("border", F.get("content_a", 0))
    union_sql = (
        "array_union(array_append(array_remove(content_a, border), border), content_b)"
    )
    sets = sets.withColumn(
        "either",
        prevent_inlining(F.expr(f"nvl({union_sql}, array_distinct(content_b))")),
    )
    sets = sets.withColumn(
        "size", F.expr("int(nvl(array_position(either, border), 0))")
    )
    sets = sets.selectExpr(
        "a AS id",
        "b AS pivot",
        "size",
        "array_except(slice(either, 1, size), content_b) AS added",
        "slice(either, size + 1, array_size(either) - size) AS dropped",
    )
    sets = sets.selectExpr(
        "id",
        "pivot",
        "size",
        "size - array_size(added) + array_size(dropped) AS pivot_size",
        "concat(added, dropped) AS difference",
    )
    return store(_with_link_flags(sets, similarity), "differences")


def _with_link_flags(differences: DataFrame, similarity: Similarity) -> DataFrame:
    excess = similarity.excess(F.size("difference"), F.expr("size + pivot_size"))
    return differences.withColumns(
        {"distance": F.size("difference"), "linked": excess <= 0}
    )


def _consolidate_pivots(
    crowd: DataFrame, differences: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize the differences of skewed-bucket members (``crowd``) against fewer pivots.

    A cluster spans many buckets with nearly identical pivots and would be ranked again for each.
    To avoid this, each pivot's members are reassigned to a hub, the linked pivot with the most
    members. A member's difference from the hub is the symmetric difference of the member's and the
    hub's differences from the original pivot.
    """
    pivot_pairs = store(crowd.select("id", "pivot").distinct(), "spokes")
    counts = broadcast_if_small(pivot_pairs.groupBy("pivot").count(), pivot_pairs)
    pivot_links = differences.where("linked").join(counts.toDF("id", "own_count"), "id")
    pivot_links = join_null_safe(pivot_links, counts, ["pivot"]).where(
        "count > own_count"
    )
    hub = F.expr(
        "max_by(struct(pivot, pivot_size, difference), struct(count, pivot)) AS hub"
    )
    hubs = pivot_links.groupBy("id").agg(hub).toDF("pivot", "hub")

    sets = differences.join(
        broadcast_if_small(pivot_pairs, pivot_pairs), ["id", "pivot"]
    )
    member_diff = F.col("difference")
    hub_diff = F.col("hub.difference")
    symmetric_diff = F.concat(
        F.array_except(member_diff, hub_diff), F.array_except(hub_diff, member_diff)
    )
    sets = join_null_safe(sets, hubs, ["pivot"], "left").select(
        "id",
        F.coalesce("hub.pivot", "pivot").alias("pivot"),
        "size",
        F.coalesce("hub.pivot_size", "pivot_size").alias("pivot_size"),
        F.coalesce(symmetric_diff, member_diff).alias("difference"),
    )
    return store(
        _with_link_flags(sets.dropDuplicates(["id", "pivot"]), similarity), "crowd"
    )


def _merge_components(
    components: DataFrame,
    pairs: DataFrame,
    differences: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Merge components linked by pairs whose full sets match; return ``components`` if none do."""
    pairs = _filter_by_distance_bounds(pairs.distinct(), differences, similarity)
    pairs = store(similarity.screen(pairs), "pairs")
    paired_ids = broadcast_if_small(
        pairs.selectExpr("explode(array(a, b)) AS id"), pairs
    )
    sets = differences.select("id", "pivot", "size", "difference").join(
        paired_ids, "id", "left_semi"
    )
    pair_diffs = join_pair_items(pairs, sets, "pivot")
    overlap = F.size(F.array_intersect("difference_a", "difference_b"))
    distance = F.size("difference_a") + F.size("difference_b") - 2 * overlap
    links = pair_diffs.where(
        similarity.excess(distance, F.expr("size_a + size_b")) <= 0
    )
    components = union_links(links.select("a", "b"), components)
    release(pairs)
    return components


def _filter_by_distance_bounds(
    pairs: DataFrame, differences: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop pairs whose set sizes or pivot distances differ too much to meet the threshold."""
    sizes = broadcast_if_small(
        differences.select("id", "pivot", "size", "distance"), differences
    )
    lower_bound = F.expr("greatest(abs(distance_a - distance_b), abs(size_a - size_b))")
    can_match = similarity.excess(lower_bound, F.expr("size_a + size_b")) <= 0
    return join_pair_items(pairs, sizes, "pivot").where(can_match).select(pairs.columns)


def _find_multi_component_buckets(members: DataFrame, **least: str) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds the bucket's largest component (``main``) and the number of members outside it
    (``outsiders``). Each entry in ``least`` adds a column with that expression's per-bucket minimum.
    """
    sizes = members.groupBy("bucket", "component").agg(
        F.expr("count(*) AS count"),
        *(F.expr(f"min({least[name]}) AS {name}") for name in least),
    )
    buckets = sizes.groupBy("bucket").agg(
        F.expr("max_by(component, struct(count, component)) AS main"),
        F.expr("sum(count) - max(count) AS outsiders"),
        *(F.min(name).alias(name) for name in least),
    )
    return join_null_safe(members, buckets.where("outsiders > 0"), ["bucket"])


def _outsider_pairs(members: DataFrame) -> DataFrame:
    outsiders = members.where("component != main")
    outsiders = outsiders.selectExpr(
        "bucket", "id AS other", "component AS other_component"
    )
    return _cross_component_pairs(members.join(outsiders, "bucket"))


def _cross_component_pairs(pairs: DataFrame) -> DataFrame:
    cross_component = pairs.where("component != other_component")
    return cross_component.selectExpr(
        "least(id, other) AS a", "greatest(id, other) AS b", "pivot"
    )


def _merge_clusters(
    components: DataFrame,
    prefixes: DataFrame,
    differences: DataFrame,
    similarity: Similarity,
) -> tuple[DataFrame, DataFrame]:
    """Merge around the best candidate in each bucket with many ``early`` outsiders, until convergence.

    Returns the components and the prefixes that can still produce a cross-component link.
    """
    columns = prefixes.drop("component").columns
    while True:
        members = _find_multi_component_buckets(
            prefixes, best_within="if(early, within, NULL)"
        )
        members = store(members.where("around + best_within <= 0"), "prefix-members")
        release(prefixes)
        clusters = members.groupBy("bucket").agg(
            F.expr("count_if(early AND component != main) AS strays"),
            F.expr(
                "min(struct(within, id AS other, component AS other_component)) AS centre"
            ),
        )
        centres = clusters.where(F.col("strays") > _CLUSTER_OUTSIDER_THRESHOLD)
        if centres.isEmpty():
            return components, members
        centres = centres.select("bucket", "centre.other", "centre.other_component")
        pairs = _cross_component_pairs(join_null_safe(members, centres, ["bucket"]))
        previous = components
        components = _merge_components(components, pairs, differences, similarity)
        if components is previous:
            return components, members
        prefixes = store(
            with_components(members.select(columns), components), "prefixes"
        )
        release(members)


def _prefix_filter_pairs(members: DataFrame) -> DataFrame:
    """Return cross-component pairs whose rarest shared difference passes the positional filter."""
    # Split each bucket into early and late join keys so that two late members are never paired.
    outsiders = members.where("component != main").select(
        "bucket",
        F.expr("explode(array_distinct(array(true, NOT early))) AS meets_early"),
        F.col("id").alias("other"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("component", "around", "within")
        ),
    )
    outsiders = outsiders.withColumn("lane", F.xxhash64("bucket", "meets_early")).drop(
        "bucket"
    )
    members = members.withColumn("lane", F.xxhash64("bucket", "early"))

    skewed_keys = find_skewed_keys(outsiders, "lane")
    members, outsiders = (
        with_block_counts(side, skewed_keys, "lane") for side in (members, outsiders)
    )
    can_match = F.expr("around + other_within <= 0 AND other_around + within <= 0")
    return _cross_component_pairs(
        salted_join(members, outsiders, "lane", "other").where(can_match)
    )


def _prefixes(crowd: DataFrame, similarity: Similarity) -> DataFrame:
    """Emit a ``bucket`` for each difference that could be the first a member shares with a match.

    All members of a pivot sort their differences in the same order, rarest first. Differences before
    the first shared one always add to a pair's distance, and in the best case one member's suffix is
    a subset of the other's. ``within`` and ``around`` are a member's contributions to the excess as
    the subset and the superset, respectively. In a linked pair, the member closer to the pivot is
    ``early``: it could link both to a member with the same bounds and to one that narrowly misses
    linking to the pivot.

    One edit changes many shingles, so differences found in the same set of members share a bucket.
    """
    member_cols = [
        "id",
        "pivot",
        "component",
        "size",
        "pivot_size",
        "linked",
        "distance",
    ]
    postings = crowd.withColumn("shingle", F.explode("difference"))
    postings = postings.select(
        *member_cols, F.xxhash64("pivot", "shingle").alias("shingle")
    )
    totals = {"holders": F.lit(1), "holders_hash": F.hash("id")}
    with stored_steps(crowd.sparkSession):
        postings = scan_groups(postings, ["shingle"], ["id"], sum_overall=totals).where(
            "holders > 1"
        )

    bucket = F.xxhash64("pivot", *totals).alias("bucket")
    ranked = postings.groupBy(*member_cols, "holders", bucket).count()
    by_frequency_desc = Window.partitionBy("id", "pivot").orderBy(
        F.desc("holders"), "bucket"
    )
    ranked = ranked.withColumn("rest", F.sum("count").over(by_frequency_desc))
    size = F.col("size")
    prefix_len = F.expr("distance - rest")
    superset_excess = similarity.excess(F.col("distance"), size)
    subset_excess = similarity.excess(prefix_len - F.col("rest"), size)
    is_early = (superset_excess + subset_excess <= 0) & (
        subset_excess <= similarity.excess(F.lit(0), F.col("pivot_size"))
    )
    # A late member's best possible match contains all of its shingles plus those in the skipped prefix.
    is_late = ~F.col("linked") & (
        similarity.excess(prefix_len, 2 * size + prefix_len) <= 0
    )
    filter_cols = {
        "around": superset_excess,
        "within": subset_excess,
        "early": is_early,
    }
    prefixes = ranked.where(is_early | is_late).withColumns(filter_cols)
    return store(
        prefixes.select("id", "pivot", "component", "bucket", *filter_cols), "prefixes"
    )
