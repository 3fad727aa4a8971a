"""Mix sources to target weights with pivotal sampling, using only Spark SQL functions.

A source's target implies a fractional number of copies of each document. The integer part is
always included. The fractional parts are rounded in pairs (Deville and Tillé, 1998): probability
mass, measured in words, moves randomly between two documents until one is selected or rejected.
Each step preserves the total and every document's expected count, so a source ends up within half
a document of its target, whereas the error of independent Bernoulli sampling grows with the square
root of its size. Each small group passes its undecided document to the next level of a tree
aggregation, so no task ever holds a whole source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.expressions import prevent_inlining
from ordermart.llm.storage import broadcast_if_small, store
from ordermart.operators.frames import join_null_safe, overall, stack
from ordermart.operators.ordered import scan_groups

_FAN_IN = 32


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, hash ``key`` and ``size``.

    ``size`` is the word count after splitting on ASCII whitespace, or 0 for a null text.
    """
    # Count the normalized spaces around words to avoid allocating a string per word.
    padded = F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" "))
    normalized = prevent_inlining(
        F.regexp_replace(padded, r"\s{2,}|[\t-\r]", " ")
    ).alias("spaced")
    size_expr = (
        "bigint(octet_length(spaced) - octet_length(replace(spaced, ' ')) - 1) AS size"
    )
    sizes = docs.select("doc_id", "source", _document_key().alias("key"), normalized)
    return store(sizes.selectExpr("doc_id", "source", size_expr, "key"), "sizes")


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = sizes.select(
        "source", F.lit(0).alias("all"), F.isnull("source").alias("unnamed")
    )
    ranked = scan_groups(
        sources.distinct(),
        ["all"],
        ["unnamed", "source"],
        sum_before={"rank": F.lit(1)},
    )
    weight = F.get(
        F.lit(list(weight_cycle)), (F.col("rank") % len(weight_cycle)).cast("int")
    )
    return ranked.select("source", weight.cast("double").alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``documents``, ``source_size`` and ``target`` word count.

    The budget, ``budget_share`` of all words, is allocated by weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed by weight. A source without
    a positive weight gets a target of 0. Multiple weights for the same source are summed.
    """
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = join_null_safe(totals, weights, ["source"], "left").withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "ceiling": F.col("source_size") * max_copies,
            "all": F.lit(0),
        }
    )
    # Water-filling: sources reach their caps in this order. Each row computes the level as if it
    # were the first uncapped source. Wrong choices underestimate it, so the maximum is correct.
    running_totals = scan_groups(
        sources.withColumn("full_at", F.try_divide("ceiling", "weight")),
        ["all"],
        ["full_at", "source"],
        sum_before={
            "full": F.expr("if(weight > 0, ceiling, 0)"),
            "full_weight": F.col("weight"),
        },
        sum_overall={"total": F.col("source_size"), "total_weight": F.col("weight")},
    )
    remaining_budget = F.col("total") * budget_share - F.col("full")
    level = overall(
        running_totals,
        F.max(F.try_divide(remaining_budget, F.expr("total_weight - full_weight"))),
    )
    target = F.least(
        F.col("ceiling").cast("double"), F.zeroifnull(level) * F.col("weight")
    )
    return store(
        running_totals.select(
            "source", "documents", "source_size", target.alias("target")
        ),
        "targets",
    )


def plan_mixture(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add per-source ``source_size`` and ``target`` and per-row ``copies`` to ``sizes``.

    The result is deterministic for given rows and seed. A null source is treated as a regular
    source, and documents without words get no copies. Rows with the same id, source and text are
    sampled together, as one document of their combined size.
    """
    with_targets = join_null_safe(sizes, targets, ["source"])
    with_targets = with_targets.withColumn(
        "expected", F.expr("if(size > 0, target / source_size, 0)")
    )
    fractions = with_targets.groupBy("source", "key").agg(
        F.expr("double(sum(size)) AS size"),
        F.expr("sum(size) * max(expected % 1) AS mass"),
    )
    max_source_docs = targets.agg(F.max("documents")).first()[0] or 0
    selected = _sample_extra_copies(fractions.where("mass > 0"), max_source_docs, seed)
    with_extras = join_null_safe(
        with_targets, selected.withColumn("extra", F.lit(1)), ["source", "key"], "left"
    )
    copies = (F.floor("expected") + F.zeroifnull("extra")).cast("int")
    return with_extras.select(
        *sizes.columns, "source_size", "target", copies.alias("copies")
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` in ``plan``."""
    copies = (
        plan.where("copies > 0").groupBy("key").agg(F.min("copies").alias("copies"))
    )
    copies = store(copies, "copies")
    keyed = docs.select(_document_key().alias("key"), F.struct("*").alias("doc"))
    selected = join_null_safe(keyed, broadcast_if_small(copies, copies), ["key"])
    return selected.select("doc", F.expr("explode(sequence(1, copies))")).select(
        "doc.*"
    )


def _document_key() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text")


def _sample_extra_copies(
    fractions: DataFrame, max_source_docs: int, seed: int
) -> DataFrame:
    """Return the (``source``, ``key``) of each sampling unit whose fractional copy is rounded up."""
    num_nodes = 1
    while num_nodes * _FAN_IN < max_source_docs:
        num_nodes *= _FAN_IN
    undecided = fractions.select(
        "source", F.struct("key", "size", "mass").alias("unit")
    )
    selected = []
    while num_nodes:
        groups = undecided.groupBy(
            "source", F.pmod("unit.key", F.lit(num_nodes)).alias("node")
        )
        groups = groups.agg(F.sort_array(F.collect_list("unit")).alias("units"))
        outcome = F.aggregate(
            F.expr("slice(units, 2, size(units))"),
            F.expr(
                "cast(struct(units[0], array()) AS "
                "struct<unit: struct<key: long, size: double, mass: double>, won: array<long>>)"
            ),
            lambda state, incoming: _pivotal_sampling_step(state, incoming, seed),
        )
        level = store(groups.select("source", outcome.alias("outcome")), "duels")
        selected.append(level.select("source", F.explode("outcome.won").alias("key")))
        undecided = level.select("source", "outcome.unit")
        num_nodes //= _FAN_IN
    # The last undecided unit of each source cannot be paired, so round it to the nearest integer.
    selected.append(
        undecided.where("2 * unit.mass >= unit.size").select("source", "unit.key")
    )
    return stack(selected)


def _pivotal_sampling_step(state: Column, incoming: Column, seed: int) -> Column:
    """Move as much mass as possible to one unit, chosen randomly to preserve both expectations."""
    current = state.unit
    mass = current.mass + incoming.mass
    current_gain, incoming_gain = (
        F.least(unit.size, mass) - unit.mass for unit in (current, incoming)
    )
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), current.key, incoming.key), 11)
        / 2.0**53
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = F.struct(
            donor.withField("mass", mass - recipient.size).alias("unit"),
            F.array_append(state.won, recipient.key).alias("won"),
        )
        donor_rejected = F.struct(
            recipient.withField("mass", mass).alias("unit"), state.won.alias("won")
        )
        return F.when(mass >= recipient.size, recipient_selected).otherwise(
            donor_rejected
        )

    current_receives = draw * (current_gain + incoming_gain) < incoming_gain
    return F.when(current_receives, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )
