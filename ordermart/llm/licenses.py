"""License notice detection with prioritized rules, using only Spark SQL functions.

Each text is tokenized into lowercase words. A single set intersection finds the rule keywords it
contains, and a rule's regex runs only if all of its keywords are present, so most texts skip regex
matching. Overlapping detections are then resolved by priority and containment.
"""

import json
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.expressions import ascii_lower, prevent_inlining
from ordermart.llm.storage import store

# Maps each rule kind to its priority and the confidence that a match means the license applies.
RULE_KINDS = {
    "hint": (1, 0.3),
    "name": (2, 0.7),
    "version": (3, 0.9),
    "text": (4, 0.95),
    "tag": (5, 1.0),
    "denial": (6, 0.0),
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = (
    "struct<number: int, label: string, priority: int, confidence: double, "
    "keywords: array<string>, pattern: string>"
)


class LicenseRule(NamedTuple):
    """A regex ``pattern`` over space-joined words. Every match must contain all ``keywords``."""

    label: str | None
    priority: int
    confidence: float
    keywords: list[str]
    pattern: str


def load_default_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt``. See that file for the format."""
    text = (
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
    )
    rows = (
        line.split(" | ")
        for line in text.splitlines()
        if line and not line.startswith("#")
    )
    return [
        LicenseRule(
            None if kind == "denial" else label,
            *RULE_KINDS[kind],
            keywords.split(),
            pattern,
        )
        for label, kind, keywords, pattern in rows
    ]


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Detect license notices, returning one row per row of ``docs``.

    Columns: ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``. Words are runs of
    ASCII letters, digits and non-ASCII characters.

    ``detections`` lists every match in text order, with its zero-based ``first_word`` and
    ``last_word``, ``pattern``, ``label`` and ``suppressed`` flag. A match is suppressed if it
    overlaps a higher-priority match or is contained in one of equal priority; for identical spans,
    the earlier rule takes precedence. ``labels`` holds the sorted distinct labels of unsuppressed
    matches, and ``score`` is their highest confidence. Texts without matches, including null and
    empty ones, get empty lists and a score of 0. IDs may be null or duplicated.
    """
    rules = load_default_rules() if rules is None else rules
    matches = store(_find_matches(docs, rules), "license-matches")
    flagged = matches.withColumn(
        "suppressed", _suppression_flags({rule.priority for rule in rules})
    )
    detection = F.struct("first_word", "last_word", "pattern", "label", "suppressed")
    not_suppressed = ~F.col("suppressed")
    results = flagged.groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_list(F.when(F.isnotnull("pattern"), detection))).alias(
            "detections"
        ),
        F.sort_array(F.collect_set(F.when(not_suppressed, F.col("label")))).alias(
            "labels"
        ),
        F.zeroifnull(F.max(F.when(not_suppressed, F.col("confidence")))).alias("score"),
    )
    return results.drop("row")


def _find_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return each ``row``'s matches with their rules, or one row of null match fields if it has none."""

    def add_word_boundaries(pattern: Column) -> Column:
        return F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?![^ ])"))

    def array_literal(values: list, element_type: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")

    indexed_rules = array_literal(
        [{"number": i, **rule._asdict()} for i, rule in enumerate(rules)], _RULE_SCHEMA
    )
    keywords = array_literal(
        sorted({word for rule in rules for word in rule.keywords}), "string"
    )
    words = F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    texts = texts.select("row", "doc_id", prevent_inlining(words).alias("words"))
    texts = texts.withColumn(
        "present", prevent_inlining(F.array_intersect("words", keywords))
    )
    texts = texts.withColumn("n_words", F.size("words").cast("long"))
    texts = texts.withColumn(
        "joined", prevent_inlining(F.array_join("words", " "))
    ).drop("words")

    def matches_rule(rule: Column) -> Column:
        has_keywords = F.forall(
            rule.keywords, lambda keyword: F.array_contains("present", keyword)
        )
        return has_keywords & F.regexp_like("joined", add_word_boundaries(rule.pattern))

    matching_rules = F.when(
        F.size("present") > 0, F.filter(indexed_rules, matches_rule)
    )
    matches = texts.select(
        "row", "doc_id", "n_words", "joined", F.inline_outer(matching_rules)
    )
    # Words never contain angle brackets, so these can safely mark the start and end of each match.
    marked = F.split(
        F.regexp_replace(
            "joined", add_word_boundaries(F.col("pattern")), F.lit("<$0>")
        ),
        " ",
    )
    spans = F.arrays_zip(
        *(
            F.expr(
                f"array_compact(transform(marked, (w, at) -> if({predicate}, at, NULL))) AS {name}"
            )
            for name, predicate in (
                ("first_word", "w LIKE '<%'"),
                ("last_word", "w LIKE '%>'"),
            )
        )
    )
    match_spans = matches.withColumn("marked", prevent_inlining(marked)).select(
        "*", F.inline_outer(spans)
    )
    return match_spans.drop("joined", "marked", "keywords")


def _suppression_flags(priorities: set[int]) -> Column:
    """Flag suppressed matches with forward and backward window scans, avoiding pairwise comparison."""
    forward_order = (F.asc("first_word"), F.desc("last_word"), F.asc("number"))
    reverse_order = (F.desc("first_word"), F.asc("last_word"), F.desc("number"))
    preceding, following = (
        Window.partitionBy("row")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
        for sort_keys in (forward_order, reverse_order)
    )
    first = F.col("first_word")
    last = F.col("last_word")
    priority = F.col("priority")
    suppressed = F.lit(False)
    for level in sorted(priorities):
        is_contained = F.max(F.when(priority == level, last)).over(preceding) >= last
        overlaps_earlier = (
            F.max(F.when(priority > level, last)).over(preceding) >= first
        )
        overlaps_later = F.min(F.when(priority > level, first)).over(following) <= last
        suppressed |= (priority == level) & (
            is_contained | overlaps_earlier | overlaps_later
        )
    return F.coalesce(suppressed, F.lit(False))
