"""Corpus-wide removal of duplicate and near-duplicate lines, using only Spark SQL functions.

Each distinct line gets a MinHash signature of its character shingles. Lines that match on a band
are compared on their full shingle sets, verified links are merged into connected components, and
only the earliest line of each component is kept. Lines are keyed by their 64-bit hash, so even a
line found in a third of all documents is a single item after the first aggregation.
"""

import random
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.expressions import prevent_inlining
from ordermart.llm.linking import (
    Similarity,
    find_connected_components,
    find_shared_buckets,
)
from ordermart.llm.storage import broadcast_if_small, repartition_for_compute, store
from ordermart.llm.union_find import with_components
from ordermart.operators.frames import join_null_safe, stack
from ordermart.session import session_settings
from ordermart.sources.scratch import release

_WHITE_SPACE = " \t\x0b\x0c\r"
_UNIT_BYTES = {"UTF-16BE": 2, "UTF-32": 4}
# Number of shingles reduced in generated code per aggregation buffer update.
_SHINGLES_PER_ROW = 16
# Fixed-point scale. Every modulus is at least this large, so a scaled quotient still fits in a long.
_FRACTION_STEPS = 1 << 30
# Quotient casts therefore cannot overflow; skip the check, which would run in the innermost loop.
_UNCHECKED_CASTS = {"spark.sql.ansi.enabled": "false"}
# Expected number of a line's remainders below its ceiling. Does not affect the signatures.
_CEILING_FACTOR = 10
# Hashes do not benefit from dictionary encoding, and small row groups allow small read tasks.
_HASH_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_OCCURRENCE_COLUMNS = [*_DOCUMENT_KEY, "line_number", "id"]


@dataclass(frozen=True)
class LineDedupSettings:
    """MinHash LSH settings for line deduplication.

    Two lines are linked if the Jaccard similarity of their ``shingle_chars``-character shingles is
    at least ``threshold``. The default bands give 98.5% recall at a similarity of 0.8 and 99.98% at
    0.9, regardless of line length.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 8
    band_rows: int = 4
    seed: int = 0


def deduplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove the lines reported by :func:`redundant_lines` from ``docs``, keeping the same columns.

    Documents that lose all their non-blank lines are dropped. Null, empty and blank texts pass
    through unchanged. ``n_chars``, if present, is recomputed for modified texts.
    """
    duplicates = redundant_lines(docs, settings)
    removals = duplicates.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list("line_number").alias("gone")
    )
    keyed = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("doc")
    )
    joined = join_null_safe(
        keyed, broadcast_if_small(removals, duplicates), _DOCUMENT_KEY, "left"
    )
    lines = F.when(F.isnotnull("gone"), F.split("doc.text", "\n"))
    retained_sql = "transform(array_except(sequence(0, array_size(lines) - 1), gone), at -> lines[at])"
    deduped_text = prevent_inlining(F.array_join(F.expr(retained_sql), "\n")).alias(
        "shortened"
    )
    joined = joined.withColumn("lines", prevent_inlining(lines)).select(
        "doc", deduped_text
    )

    doc = F.col("doc").withField("text", F.coalesce("shortened", "doc.text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("shortened").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField("n_chars", F.coalesce(n_chars, "doc.n_chars"))
    # Checking the first character usually short-circuits the regex, which decodes the whole text.
    text = F.col("shortened")
    has_content = text.isNull() | (text >= "!") | text.rlike(r"\S")
    return joined.where(has_content).select(doc.alias("doc")).select("doc.*")


def redundant_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return every duplicate or near-duplicate of an earlier line, with the line that is retained.

    Columns: ``doc_id``, ``text_hash``, ``line_number`` (zero-based), ``kept_doc_id``,
    ``kept_line_number`` and ``exact`` (whether the two lines are equal). Lines are split on line
    feeds, trimmed and compared case-sensitively. They are ordered by ``doc_id``, nulls first, then
    by position. Blank lines are never redundant, and a line shorter than a shingle matches only
    exact duplicates. Rows with the same ID and text count as one document; ``text_hash``
    distinguishes different texts with the same ID.
    """
    with session_settings(docs.sparkSession, _HASH_PARQUET_OPTIONS):
        return _store_redundant_lines(_explode_lines(docs), settings)


def _store_redundant_lines(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    signature_tables = _store_signatures(lines, settings)
    signatures = stack(signature_tables).where("complete")
    members = find_shared_buckets(signatures)
    exact_duplicates = signatures.where("copies > 1").selectExpr(
        "id", "false AS candidate"
    )
    flagged_ids = exact_duplicates.union(members.selectExpr("id", "true")).groupBy("id")
    flagged_ids = store(
        flagged_ids.agg(F.bool_or("candidate").alias("candidate")), "suspect-lines"
    )
    release(*signature_tables)

    # Scan the corpus once more for the occurrences of flagged lines and the text of the candidates.
    occurrences = join_null_safe(
        lines, broadcast_if_small(flagged_ids, flagged_ids), ["id"]
    )
    occurrences = occurrences.selectExpr(
        *_OCCURRENCE_COLUMNS, "if(candidate, line, NULL) AS content"
    )
    occurrences = store(occurrences, "line-places")
    contents = (
        occurrences.where("content IS NOT NULL").select("id", "content").distinct()
    )
    contents = store(contents, "line-texts")

    similarity = Similarity(
        settings.threshold, partial(_with_shingle_hashes, settings=settings)
    )
    components = find_connected_components(members, contents, similarity)
    duplicates = store(
        _find_duplicate_occurrences(occurrences, components), "redundant-lines"
    )
    release(members, flagged_ids, occurrences, contents, components)
    return duplicates


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    # Trimming a character set scans the whole line, so only trim lines that need it.
    line = F.col("line")
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITE_SPACE)
    )
    trimmed = F.when(needs_trim, F.btrim(line, F.lit(_WHITE_SPACE))).otherwise(line)
    # A filter would trim twice and prevent document joins from being pushed below the split.
    non_blank = F.explode(F.array_remove(F.array(trimmed), ""))
    lines = keyed.select(*_DOCUMENT_KEY, numbered_lines).withColumn("line", non_blank)
    return lines.withColumn("id", F.xxhash64("line"))


def _shingle_blocks(
    rows: DataFrame, names: list[str], settings: LineDedupSettings, encoding: str
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return rows exploded into blocks of offsets, and SQL for each named column's shingles in a block.

    Array lambdas are interpreted, whereas exploding and aggregating use code generation. In a
    fixed-width encoding, a shingle is a slice at a known offset. Offsets past the end of a line
    repeat its last shingle, which leaves the shingle set unchanged.
    """
    unit_bytes = _UNIT_BYTES[encoding]
    width = settings.shingle_chars * unit_bytes
    stride = _SHINGLES_PER_ROW * unit_bytes
    last_offsets = {
        f"last_{name}": F.greatest(F.length(name) - width + 1, F.lit(1))
        for name in names
    }
    encoded = rows.withColumns({name: F.encode(name, encoding) for name in names})
    block_starts = F.expr(
        f"explode(sequence(1, greatest(1, {', '.join(last_offsets)}), {stride}))"
    )
    blocks = encoded.withColumns(last_offsets).withColumn("start", block_starts)
    for name in names:
        # Hashing bytes immediately after copying them is slow, so slice the whole block first.
        positions = (
            f"least(start + {offset}, last_{name})"
            for offset in range(0, stride, unit_bytes)
        )
        slices = ", ".join(
            f"substring({name}, {position}, {width})" for position in positions
        )
        blocks = blocks.withColumn(
            f"slices_{name}", prevent_inlining(F.expr(f"array({slices})"))
        )
    shingles = {
        name: [f"slices_{name}[{i}]" for i in range(_SHINGLES_PER_ROW)]
        for name in names
    }
    return blocks, shingles


def _with_shingle_hashes(
    rows: DataFrame, names: list[str], settings: LineDedupSettings
) -> DataFrame:
    """Replace each named text column with the 64-bit hashes of all its shingles."""
    keys = [name for name in rows.columns if name not in names]
    # Repartition the lines first so the aggregation does not shuffle the much larger hashes.
    blocks, shingles = _shingle_blocks(
        repartition_for_compute(rows, *keys), names, settings, "UTF-32"
    )
    hashes = {
        name: ", ".join(f"xxhash64({shingle})" for shingle in shingles[name])
        for name in names
    }
    # Drop the line text before aggregating, since the aggregation may sort its input.
    hashed = blocks.selectExpr(
        *keys, *(f"array({hashes[name]}) AS {name}" for name in names)
    )
    agg_exprs = (F.flatten(F.collect_list(name)).alias(name) for name in names)
    return hashed.groupBy(*keys).agg(*agg_exprs)


def _store_signatures(lines: DataFrame, settings: LineDedupSettings) -> list[DataFrame]:
    """Materialize tables that together contain one ``complete`` signature per distinct line.

    Signatures are recomputed for the few, mostly repetitive, lines with a minimum above their
    ceiling. If ``lines`` has a ``doc_id``, only one document per such line is split again.
    """
    first_pass = store(_signatures(lines, settings), "line-signatures")
    incomplete = store(
        first_pass.where("NOT complete").drop("bands", "complete"), "unfinished-lines"
    )
    lookup = broadcast_if_small(incomplete, incomplete)
    for key in [*_origin_columns(lines), "id"]:
        lines = join_null_safe(lines, lookup.select(key), [key], "left_semi")
    second_pass = _signatures(lines, settings, use_ceiling=False).drop("copies")
    second_pass = store(
        join_null_safe(second_pass, lookup.select("id", "copies"), ["id"]),
        "line-signatures",
    )
    release(incomplete)
    return [first_pass, second_pass]


def _origin_columns(lines: DataFrame) -> list[str]:
    return ["doc_id"] if "doc_id" in lines.columns else []


def _signatures(
    lines: DataFrame, settings: LineDedupSettings, use_ceiling: bool = True
) -> DataFrame:
    """Compute each distinct line's MinHash ``bands`` over all its shingles, and count its ``copies``.

    A running minimum is much faster when it rarely changes, so each block initializes it to a
    ceiling that few of the line's remainders fall below. The bands are valid only if all minima are
    below the ceiling, as flagged by ``complete``. With ``use_ceiling=False``, distinct shingles are
    processed one per row and all bands are valid.

    UTF-16 halves the bytes to hash. A surrogate pair only shortens a shingle during candidate
    generation; links are verified on whole characters.
    """
    encoding = "UTF-16BE"
    ceiling = f"{_FRACTION_STEPS}L"
    if use_ceiling:
        estimated_ceiling = f"{_CEILING_FACTOR * _FRACTION_STEPS * _UNIT_BYTES[encoding]}L div last_line"
        ceiling = f"least({estimated_ceiling}, {ceiling})"
    else:
        # Repetitive lines compress so well that size-based partitioning would create too few tasks.
        lines = repartition_for_compute(lines, "id")

    # Deduplicate first: shuffling a line is far cheaper than shingling each copy and shuffling its minima.
    first_values = (
        F.first(name).alias(name) for name in ["line", *_origin_columns(lines)]
    )
    distinct_lines = lines.groupBy("id").agg(
        *first_values, F.count("*").alias("copies")
    )
    keys = ["id", "copies", *_origin_columns(lines)]

    blocks, shingles = _shingle_blocks(distinct_lines, ["line"], settings, encoding)
    hashes = {
        f"hash_{i}": f"shiftrightunsigned(xxhash64({shingle}), 1)"
        for i, shingle in enumerate(shingles["line"])
    }
    exprs = hashes | {"ceiling": ceiling}
    hashed = blocks.selectExpr(*keys, *(f"{exprs[name]} AS {name}" for name in exprs))
    if not use_ceiling:
        hashed = hashed.select(
            *keys, "ceiling", F.explode(F.array(*hashes)).alias("hash")
        )
        # The optimizer would eliminate a DISTINCT directly below a min aggregation.
        hashed, hashes = hashed.distinct().withColumn(
            "hash", prevent_inlining(F.col("hash"))
        ), ["hash"]

    def min_remainder(modulus: int) -> Column:
        remainders = ", ".join(
            _remainder_sql(f"double({name})", modulus) for name in hashes
        )
        return F.expr(f"min(least(ceiling, {remainders})) AS min_{modulus}")

    moduli = _generate_moduli(settings)
    with session_settings(lines.sparkSession, _UNCHECKED_CASTS):
        minima = hashed.groupBy(*keys, "ceiling").agg(
            *map(min_remainder, chain(*moduli))
        )
    names = [[f"min_{modulus}" for modulus in band_moduli] for band_moduli in moduli]
    bands = F.array(
        *(F.xxhash64(F.lit(band), *band_cols) for band, band_cols in enumerate(names))
    )
    is_complete = F.array_max(F.array(*chain(*names))) < F.col("ceiling")
    return minima.select(*keys, bands.alias("bands"), is_complete.alias("complete"))


def _remainder_sql(value: str, modulus: int) -> str:
    """Build SQL for the remainder of a double as a fixed-point fraction of ``modulus``.

    Taking the fractional part of a floating-point quotient is far cheaper than 64-bit division. It
    is deterministic and accurate to a few millionths, which is sufficient for MinHash.
    """
    return f"bigint({value} * {_FRACTION_STEPS / modulus!r}D) & {_FRACTION_STEPS - 1}L"


def _generate_moduli(settings: LineDedupSettings) -> list[list[int]]:
    """Generate each band's 31-bit moduli, used to order the 63-bit shingle hashes by remainder.

    Each MinHash value needs an independent ordering of the shingles. With correlated orderings, a
    short line's bands select the same few shingles and all miss the same link. Remainders by
    unrelated moduli give independent orderings at a fraction of the cost of rehashing.
    """
    num_hashes = settings.bands * settings.band_rows
    moduli = random.Random(settings.seed).sample(range(2**30, 2**31), num_hashes)
    return [moduli[band :: settings.bands] for band in range(settings.bands)]


def _find_duplicate_occurrences(
    occurrences: DataFrame, components: DataFrame
) -> DataFrame:
    occurrences = with_components(
        occurrences.select(
            *_OCCURRENCE_COLUMNS, F.struct(*_OCCURRENCE_COLUMNS).alias("place")
        ),
        components,
    )
    groups = occurrences.groupBy("component").agg(
        F.min("place").alias("kept"), F.count("*").alias("n")
    )
    duplicates = join_null_safe(
        occurrences, groups.where("n > 1"), ["component"]
    ).where("place != kept")
    return duplicates.selectExpr(
        *_DOCUMENT_KEY,
        "line_number",
        "kept.doc_id AS kept_doc_id",
        "kept.line_number AS kept_line_number",
        "id = kept.id AS exact",
    ).distinct()
