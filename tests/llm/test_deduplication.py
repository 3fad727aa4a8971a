"""Near-duplicate documents and lines against comparisons of all pairs."""

import random
import re
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import line_dedup, linking, near_duplicates, queries
from ordermart.llm.line_dedup import (
    LineDedupSettings,
    deduplicate_lines,
    redundant_lines,
)
from ordermart.llm.linking import Similarity, find_connected_components
from ordermart.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    estimated_similarity,
    near_duplicate_groups,
)
from ordermart.operators.frames import create_small_df, stack
from tests.llm.support import (
    assert_matches_sql,
    rows_by_id,
    documents,
    brute_force_components,
    random_text,
    random_sentences,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples


def word_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[at : at + 5]) for at in range(max(len(words) - 4, bool(words)))}


def character_shingles(line: str) -> set[str]:
    return {line[at : at + 8] for at in range(max(len(line) - 7, 1))}


def perturb_words(text: str, seed: int, changes: int) -> str:
    words = text.split(" ")
    for place in random.Random(seed).sample(range(len(words)), changes):
        words[place] = random_text((seed, place), 1)
    return " ".join(words)


def link_one_bucket(spark, sets: dict[int, set[int]]) -> tuple[dict[int, int], int]:
    """The component of each set if all share a bucket, and the number of comparisons made."""
    rows = [(key, list(content)) for key, content in sets.items()]
    contents = create_small_df(spark, rows, "id long, content array<long>")
    members = contents.selectExpr(
        "id", "1 AS copies", "7 AS bucket", f"{len(sets)} AS bucket_size"
    )
    compared = []

    def counting(pairs):
        compared.append(pairs.count())
        return pairs

    found = dict(
        collect_tuples(
            find_connected_components(
                members, contents, Similarity(0.8, screen=counting)
            )
        )
    )
    return {key: found.get(key, key) for key in sets}, sum(compared)


def test_one_crowded_bucket_loses_no_link_and_compares_few_pairs(spark):
    boilerplate = set(range(70))

    def own(number: int, size: int) -> set[int]:
        return set(range(1000 * number + 1000, 1000 * number + 1000 + size))

    # Loners that share only the boilerplate; pairs, at the threshold and just below it; a chain.
    sets = {
        number: boilerplate | own(number, 10 + number % 25) for number in range(400)
    }
    sets |= {
        400 + number: boilerplate | own(number, 30) for number in range(0, 100, 25)
    }
    sets |= {
        500 + number: boilerplate | own(number, 31) for number in range(100, 200, 25)
    }
    sets |= {
        800 + step: set(range(-200 + 8 * step, -120 + 8 * step)) for step in range(12)
    }
    found, comparisons = link_one_bucket(spark, sets)
    assert found == brute_force_components(sets)
    assert (found[425], found[811], found[625]) == (25, 800, 625)
    assert comparisons < 1.2 * len(sets)


def test_a_family_around_the_threshold_loses_no_link_and_compares_few_pairs(spark):
    pick = random.Random(5)

    def variant() -> set[int]:
        """Forty runs of five shingles, of which some are dropped or replaced by shorter or longer."""
        runs = {run: (0, 5) for run in range(40)}
        for run in pick.sample(range(40), pick.randint(1, 8)):
            runs[run] = (pick.randint(1, 4), pick.randrange(8))
        return {
            100 * run + 10 * kind + at
            for run, (kind, size) in runs.items()
            for at in range(size)
        }

    sets = {number: variant() for number in range(600)}
    found, comparisons = link_one_bucket(spark, sets)
    assert found == brute_force_components(sets)
    assert 50 < len(set(found.values())) < 400
    assert comparisons < 0.3 * len(sets) ** 2 / 2


def test_a_family_far_from_the_pivot_is_joined_in_linear_work(spark):
    stranger = {0: set(range(1000, 1100))}
    family = {number: set(range(100)) | {-number} for number in range(1, 500)}
    found, comparisons = link_one_bucket(spark, stranger | family)
    assert found == {0: 0} | dict.fromkeys(family, 1)
    assert comparisons < 2 * len(found)


def test_crowds_with_linked_pivots_are_ranked_once_and_lose_no_link(spark):
    pick = random.Random(8)
    original = set(range(100))

    def variant() -> set[int]:
        changed = {
            5 * run + at
            for run in pick.sample(range(20), pick.randint(2, 6))
            for at in range(5)
        }
        return (original - changed) | {-1 - shingle for shingle in changed}

    sets = {0: original, 1: original | set(range(-10, 0))}
    sets |= {number: variant() for number in range(2, 120)}
    # The pivots 0 and 1 meet only in the larger bucket, and every other pair in one or both.
    buckets = [
        (key, 1000 if key == 0 else 50 if key == 1 else 1, 7, len(sets)) for key in sets
    ]
    buckets += [(key, 50 if key == 1 else 1, 8, 79) for key in range(1, 80)]
    members = create_small_df(
        spark, buckets, "id long, copies long, bucket long, bucket_size long"
    )
    rows = [(key, list(content)) for key, content in sets.items()]
    contents = create_small_df(spark, rows, "id long, content array<long>")
    ranked, prefixes = [], linking._prefixes

    def recording(crowd, similarity):
        ranked.extend(collect_rows(crowd))
        return prefixes(crowd, similarity)

    with patch.object(linking, "_prefixes", recording):
        found = dict(
            collect_tuples(
                find_connected_components(members, contents, Similarity(0.8))
            )
        )
    assert {key: found.get(key, key) for key in sets} == brute_force_components(sets)
    assert sorted((row["id"], row["pivot"]) for row in ranked) == [
        (key, 0) for key in range(1, 120)
    ]
    assert all(set(row["difference"]) == sets[row["id"]] ^ original for row in ranked)


def test_packed_bits_estimate_the_similarity(spark):
    settings = MinHashSettings(permutations=1024, bits=2)
    base = random_text("base", 400)
    texts = [
        base,
        *(perturb_words(base, changes, changes) for changes in (4, 10, 40)),
        random_text(1, 400),
    ]
    packed = (
        near_duplicates._compute_sketches(pa.array(texts), settings)
        .field("packed")
        .to_pylist()
    )
    assert len(packed[0]) * 64 == settings.permutations * settings.bits
    pairs = create_small_df(
        spark, [(packed[0], other) for other in packed], "a array<long>, b array<long>"
    )
    estimates = pairs.select(estimated_similarity(pairs.a, pairs.b, settings)).collect()
    sets = list(map(word_shingles, texts))
    exact = [len(sets[0] & other) / len(sets[0] | other) for other in sets]
    assert [row[0] for row in estimates] == pytest.approx(exact, abs=0.06)


def test_document_groups_equal_a_comparison_of_all_pairs(spark):
    family = random_text("family", 150)
    passage = random_text("passage", 90)
    edge = random_text("edge", 104)
    long = random_text("long", 400_000)
    texts = [perturb_words(family, seed, 1 + seed % 6) for seed in range(150)]
    texts += [f"{passage} {random_text(seed, 5 + seed % 30)}" for seed in range(150)]
    texts += [edge, " ".join(edge.split()[:84]), " ".join(edge.split()[21:])]
    texts += [family] * 40 + [long, f"{long} end"]
    texts += [None, None, "", " \n", "a b", "A\tB\n", "b a", "a b c", "É", "é"]
    sets = dict(enumerate(map(word_shingles, texts)))
    least = brute_force_components(sets)
    assert (least[301], least[302]) == (300, 302)

    rows = [*enumerate(texts), (3, texts[3]), (None, family)]
    expected = [
        (key, len(sets[key]), least[key], least[key] == key) for key in [*sets, 3]
    ]
    expected.append((None, 146, None, True))
    assert_same_rows(
        collect_tuples(near_duplicate_groups(documents(spark, rows))), expected
    )


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    text = random_text("copy", 100)
    docs = documents(
        spark, [(5, text), (-2, text), (7, f"{text} more"), (8, None), (9, "other")]
    )
    expected = [row for row in collect_tuples(docs) if row[0] in (-2, 8, 9)]
    assert collect_tuples(drop_near_duplicates(docs)) == expected


def test_the_document_query_equals_its_definition(spark, data_dirs):
    folder = data_dirs["sf0.01"]
    groups = queries.near_duplicate_documents(spark, folder)
    assert_matches_sql(groups, "near_duplicate_documents", folder)


@pytest.mark.parametrize(
    "few_outsiders", [0, 10**6], ids=["rare differences", "direct"]
)
def test_redundant_lines_equal_a_comparison_of_all_pairs(spark, few_outsiders):
    pick = random.Random(3)
    bases = [random_text(seed, 40, "abcdefghijé😀") for seed in range(6)]
    pool = [
        perturb_words(pick.choice(bases), seed, pick.randrange(5))
        for seed in range(200)
    ]
    pool += [random_text(seed, 1 + seed % 9) for seed in range(100)]
    texts = [pick.choices(pool, k=4) for _ in range(120)]
    # Made-up headings of 10 shingles, each with a near copy that lacks the last one.
    headings = [
        random_text(("heading", seed), 9).replace(" ", "-")[:17] for seed in range(80)
    ]
    texts += [[heading, heading[:-1]] for heading in headings]
    sets = {
        (doc_id, number): character_shingles(line)
        for doc_id, lines in enumerate(texts)
        for number, line in enumerate(lines)
    }
    expected = [
        (*place, *kept)
        for place, kept in brute_force_components(sets).items()
        if place != kept
    ]
    with patch.object(linking, "_FEW_OUTSIDERS", few_outsiders):
        found = redundant_lines(documents(spark, enumerate(map("\n".join, texts))))
    assert_same_rows(collect_tuples(found.drop("text_hash", "exact")), expected)
    assert {exact for (exact,) in collect_tuples(found, "exact")} == {True, False}


@pytest.mark.parametrize("shingles", [5, 10, 20, 100])
def test_bands_find_links_at_the_threshold_in_lines_of_any_length(spark, shingles):
    pairs = 2000
    originals = [random_text(seed, 40) for seed in range(pairs)]
    lines = [
        line[: size + 7] for line in originals for size in (shingles, shingles * 4 // 5)
    ]
    frame = create_small_df(spark, list(enumerate(lines)), "id long, line string")
    signatures = rows_by_id(line_dedup._signatures(frame, LineDedupSettings()), "id")
    bands = [set(signatures[number]["bands"]) for number in range(len(lines))]
    found = sum(bool(whole & part) for whole, part in zip(bands[::2], bands[1::2]))
    assert found / pairs >= 0.975


def test_odd_documents_lose_only_their_repeated_lines(spark):
    line = random_text("line", 40)
    long = random_text("long", 100_000)
    many = random_sentences("many", 5_000)
    texts_before_and_after = [
        (None, "no id", "no id"),
        (1, f"{line}\n\nOk\n{line}\nno id\n", f"{line}\n\nOk\n"),
        (2, f" Ok\t\r\n \nok\n{line}!", " \nok"),
        (2, f" Ok\t\r\n \nok\n{line}!", " \nok"),
        (2, "same id, other text", "same id, other text"),
        (4, None, None),
        (5, "", ""),
        (6, " \n\n", " \n\n"),
        (7, f"{long}\n{long}?\n{many}\n{many}", f"{long}\n{many}"),
    ]
    emptied = (3, f"{line}\n \nOk")
    docs = documents(spark, [*(row[:2] for row in texts_before_and_after), emptied])
    expected = documents(spark, [row[::2] for row in texts_before_and_after])
    result = deduplicate_lines(docs)
    assert result.dtypes == docs.dtypes
    assert collect_tuples(result) == collect_tuples(expected)


def test_the_line_query_leaves_no_line_twice_and_invents_none(spark, data_dirs):
    folder = data_dirs["sf0.001"]
    before = rows_by_id(spark.read.parquet(f"{folder}/documents.parquet"))
    after = rows_by_id(queries.documents_without_repeated_lines(spark, folder))

    def lines(docs: dict) -> list[str]:
        return [
            line for doc in docs.values() for line in re.findall(r".*\S.*", doc["text"])
        ]

    assert len(set(lines(after))) == len(lines(after)) >= 0.95 * len(set(lines(before)))
    for doc_id, doc in after.items():
        original = iter(before[doc_id]["text"].split("\n"))
        assert all(line in original for line in doc["text"].split("\n"))


def test_empty_tables_give_no_rows(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []
    assert collect_rows(deduplicate_lines(documents(spark, []))) == []


def test_a_signature_hashes_each_shingle_only_once(spark):
    lines = spark.range(1).selectExpr("id", "string(id) AS line")
    settings = LineDedupSettings()
    plan = (
        line_dedup._signatures(lines, settings)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toJSON()
    )
    hashes = re.findall(r"expressions\.(?:Murmur3Hash|XxHash64)", plan)
    assert len(hashes) == line_dedup._SHINGLES_PER_ROW + settings.bands


def test_copies_of_a_line_are_counted_but_shingled_only_once(spark):
    lines = spark.range(0, 300, 1, 4).selectExpr(
        "id % 3 AS id", "repeat(string(id % 3), 50) AS line"
    )
    with patch.object(
        line_dedup, "_shingle_blocks", wraps=line_dedup._shingle_blocks
    ) as shingle:
        signatures = line_dedup._signatures(lines, LineDedupSettings())
    assert shingle.call_args.args[0].count() == 3
    assert_same_rows(
        collect_tuples(signatures, "id", "copies"), [(0, 100), (1, 100), (2, 100)]
    )


@pytest.mark.parametrize("modulus", [2**30, 1_752_769_331, 2**31 - 1])
def test_floating_point_remainders_follow_the_exact_ones(spark, modulus):
    pick = random.Random(9)
    rows = [
        (value,)
        for value in (0, 1, 2**63 - 1, *(pick.getrandbits(63) for _ in range(2000)))
    ]
    remainder = line_dedup._remainder_sql("double(hash)", modulus)
    for value, steps in (
        create_small_df(spark, rows, "hash long")
        .selectExpr("hash", remainder)
        .collect()
    ):
        error = abs(steps / line_dedup._FRACTION_STEPS - value % modulus / modulus)
        assert min(error, 1 - error) < 2e-6


def test_the_ceiling_settles_most_lines_and_changes_no_signature(spark):
    varied = [random_text(seed, 1 + seed % 120, "abcdefghijé") for seed in range(300)]
    # Made-up rulers and filler, whose few distinct shingles leave minima above the ceiling.
    repetitive = ["-" * 500, "ab " * 300, f"{'=' * 2000} {random_text('tail', 5)}"]
    rows = list(enumerate(repetitive + varied))
    lines = create_small_df(spark, [*rows, rows[0]], "id long, line string")
    settings = LineDedupSettings()
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    most, rest = line_dedup._store_signatures(lines, settings)
    assert spark.conf.get("spark.sql.ansi.enabled") == ansi
    signed_again = set(rows_by_id(rest, "id"))
    assert signed_again >= {0, 1, 2} and len(signed_again) <= 6

    def minimum(modulus: int):
        return F.min(F.floor(F.col("hash") * (2**30 / modulus)) % 2**30)

    shingles = [(key, one) for key, line in rows for one in character_shingles(line)]
    hashed = create_small_df(spark, shingles, "id long, shingle string").selectExpr(
        "id", "shiftrightunsigned(xxhash64(encode(shingle, 'UTF-16BE')), 1) AS hash"
    )
    moduli = line_dedup._generate_moduli(settings)
    bands = (
        F.xxhash64(F.lit(band), *map(minimum, own)) for band, own in enumerate(moduli)
    )
    expected = hashed.groupBy("id").agg(F.expr("if(id = 0, 2, 1)"), F.array(*bands))
    found = stack([most, rest]).where("complete").select("id", "copies", "bands")
    assert sorted(found.collect()) == sorted(expected.collect())


def test_a_repetitive_line_is_fetched_again_from_one_document_and_keeps_its_count(
    spark,
):
    # A made-up ruler in many documents, and made-up filler in one without an id.
    rows = [(doc_id, 0, "-" * 500) for doc_id in range(50)]
    rows += [(None, 1, "ab " * 300), (3, 2, "short")]
    lines = create_small_df(spark, rows, "doc_id long, id long, line string")
    fetched, signatures = [], line_dedup._signatures

    def counting(lines, *args, **options):
        fetched.append(lines.count())
        return signatures(lines, *args, **options)

    with patch.object(line_dedup, "_signatures", counting):
        parts = line_dedup._store_signatures(lines, LineDedupSettings())
    found = collect_tuples(stack(parts).where("complete"), "id", "copies")
    assert_same_rows(found, [(0, 50), (1, 1), (2, 1)])
    assert fetched == [52, 2]


@pytest.mark.parametrize(
    "buckets_per_task", [0, 900, 10**6], ids=["all", "some", "none"]
)
def test_bucket_sizes_are_exact_whichever_lists_are_crowded(spark, buckets_per_task):
    bands = "array(id div 3, 1000 + id % 400, if(id % 2 = 0, -7, -100 - id)) AS bands"
    signatures = spark.range(0, 700, 1, 5).selectExpr("id", "1 AS copies", bands)
    members = [(row.id, bucket) for row in signatures.collect() for bucket in row.bands]
    sizes = Counter(bucket for _, bucket in members)
    expected = [
        (key, bucket, sizes[bucket]) for key, bucket in members if sizes[bucket] > 1
    ]
    with patch.multiple(
        linking, _ITEMS_PER_LANE=80, _BUCKETS_PER_TASK=buckets_per_task
    ):
        found = linking.find_shared_buckets(signatures)
    assert_same_rows(collect_tuples(found, "id", "bucket", "bucket_size"), expected)


def test_members_at_very_unequal_distances_from_the_pivot_are_not_compared(spark):
    family = {number: set(range(100)) | {-number} for number in range(50)}
    # The first is linked to the pivot, and the second only to the first, both at the threshold.
    chain = {50: set(range(80)), 51: set(range(64))}
    sets = family | chain | {52: set(range(1000, 1100))}
    found, comparisons = link_one_bucket(spark, sets)
    assert found == brute_force_components(sets)
    assert (found[51], found[52]) == (0, 52)
    assert comparisons == 1


def test_differences_are_those_of_sets_whatever_repeats_in_the_contents(spark):
    rows = list(enumerate([[1, 2, 2, 3], [3, 9, 3, 9, 0], [7, 7], [2, 1, 3, 2], []]))
    contents = create_small_df(spark, rows, "id long, content array<long>")
    members = contents.selectExpr("id", "0L AS pivot", "5 AS bucket_size").where(
        "id > 0"
    )
    found = rows_by_id(
        linking._compute_pivot_differences(members, contents, Similarity(0.8)), "id"
    )
    for key, content in rows[1:]:
        assert (found[key]["size"], found[key]["pivot_size"]) == (len(set(content)), 3)
        assert sorted(found[key]["difference"]) == sorted(set(content) ^ {1, 2, 3})
