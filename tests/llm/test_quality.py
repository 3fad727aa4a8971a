"""Test text statistics, quantile sketches, adaptive quality rules and the quality classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermart.llm import queries, sketches
from ordermart.llm.quality_classifier import (
    FourierMap,
    drop_low_quality,
    fit_isotonic_curve,
    score_quality,
)
from ordermart.llm.quality_rules import evaluate_quality_rules
from ordermart.llm.statistics import compute_text_statistics
from ordermart.operators.frames import create_small_df
from tests.llm.support import (
    assert_matches_sql,
    rows_by_id,
    documents,
    random_text,
    read_sample_rows,
    random_sentences,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def corrupt_with_symbols(text: str) -> str:
    """Insert "##" before each space to simulate low-quality text."""
    return text.replace(" ", "## ")


def labels(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, list(rows), "doc_id long, quality int")
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(2)
    alphabet = [
        "a",
        "b",
        "é",
        "😀",
        "#",
        "|",
        "\0",
        "\x1c",
        "\xa0",
        "\t",
        "\r",
        *"\n\n     ",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n ",
        "a a a a",
        "a b c",
        "a b c",
        random_text(1, 600_000, "abc"),
    ]
    stats = compute_text_statistics(documents(spark, enumerate(texts)), "doc_id")
    expected = [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(collect_tuples(stats, "doc_id", *BASE_COLUMNS), expected)


def test_invalid_utf8_bytes_count_as_characters(spark):
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF2062') AS text")
    assert collect_tuples(
        compute_text_statistics(malformed_df), "n_words", "word_chars"
    ) == [(2, 3)]


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    values = np.r_[np.zeros(600), np.random.default_rng(0).lognormal(0, 3, 2400)]
    rows = [("all", i % 7, value) for i, value in enumerate([*values.tolist(), None])]
    df = create_small_df(spark, rows, "name string, part int, value double")
    merged = sketches.merge(sketches.sketch(df, ["name", "part"], "value"), ["name"])
    assert collect_tuples(merged) == collect_tuples(
        sketches.sketch(df, ["name"], "value")
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    ((_, count, *estimates),) = collect_tuples(
        sketches.estimate_quantiles(merged, ["name"], probabilities)
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert (count, estimates) == (3000, pytest.approx(exact, rel=0.0101, abs=1e-5))


def test_outlier_thresholds_are_per_source_with_fallback_for_small_sources(spark):
    rows = [(i, random_sentences(i, 6), "en", "news") for i in range(400)]
    rows += [
        (i, corrupt_with_symbols(random_sentences(i, 6)), "en", None)
        for i in range(400, 510)
    ]
    corrupted = corrupt_with_symbols(random_sentences("marked", 6))
    cases = [
        (1001, corrupted, "en", "news", False, False),
        (1002, corrupted, "en", None, False, True),
        (1003, corrupted, "en", "tiny", False, False),
        (1004, random_sentences("shouted", 6).upper(), None, None, False, False),
        (1005, random_text("fifty", 50), None, "news", False, True),
        (1005, random_text("fifty", 50), None, "news", False, True),
        (None, random_text("forty-nine", 49), "en", "news", True, False),
        (
            1006,
            f"{random_text('half', 15)} {random_text('rest', 30)} {random_text('half', 15)} x",
            "xx",
            "x",
            False,
            False,
        ),
        (
            1007,
            f"{random_text('half', 16)} {random_text('rest', 30)} {random_text('half', 16)}",
            "xx",
            "x",
            True,
            False,
        ),
        (1008, None, "en", "news", True, False),
        (1009, "", "nothing", "else", True, False),
        (1010, random_sentences("long", 30_000), "en", "news", False, True),
    ]
    results = evaluate_quality_rules(
        documents(spark, rows + [case[:4] for case in cases])
    )
    expected = [(row[0], False, True) for row in rows] + [
        (case[0], *case[4:]) for case in cases
    ]
    assert_same_rows(collect_tuples(results, "doc_id", "base_failed", "kept"), expected)
    assert rows_by_id(results)[1004]["failed_signals"] == ["capitals"]


def test_mostly_symbol_free_source_derives_threshold_from_its_upper_tail(spark):
    def make_text(seed: int, symbols: int, words: int = 100) -> str:
        # Synthetic text with deliberately injected symbols.
        return random_text(seed, words).replace(" ", "# ", symbols)

    symbols_by_source = {"plain": 0, "technical": 4, "spammed": 90}
    rows = [
        (None, make_text(i, 0 if i % 10 else symbols), "en", source)
        for source, symbols in symbols_by_source.items()
        for i in range(120)
    ]
    cases = [
        (1, make_text(1, 9), "en", "plain", True),
        (2, make_text(2, 1, words=50), "en", "plain", False),
        (3, make_text(3, 9), "en", "technical", False),
        (4, make_text(4, 90), "en", "spammed", True),
    ]
    results = rows_by_id(
        evaluate_quality_rules(documents(spark, rows + [case[:4] for case in cases]))
    )
    failed = ["symbols" in results[case[0]]["failed_signals"] for case in cases]
    assert failed == [case[4] for case in cases]


def test_rules_match_reference_sql_and_agree_with_quality_labels(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    verdicts = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(verdicts, "base_quality_rules", data_dir)
    results = rows_by_id(verdicts.where("NOT base_failed"))
    label_rows = [
        row for row in read_sample_rows(data_dir, "labels") if row["doc_id"] in results
    ]
    assert (
        np.mean(
            [results[row["doc_id"]]["kept"] == row["quality"] for row in label_rows]
        )
        >= 0.98
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3)).clip(-3, 3)
    features = FourierMap(np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 20_000)))(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / (2 * 2**2)), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    scores, probabilities = fit_isotonic_curve(
        [1, 2, 3, 4, 5], [0, 1, 0, 1, 2], [2, 1, 3, 1, 2]
    )
    assert dict(zip(scores, probabilities)) == {1: 0, 2: 0.25, 3: 0.25, 4: 1, 5: 1}


def test_classifier_learns_nonlinear_decision_boundary(spark):
    def make_text(seed: int, min_lines: int) -> str:
        return random_sentences(seed, min_lines + seed % min_lines)

    # Only medium-length texts are labelled high quality.
    line_counts = [1, 6, 60]
    rows = [(i, make_text(i, line_counts[i % 3])) for i in range(450)]
    label_rows = [(i, int(i % 3 == 1)) for i in range(300)]
    label_rows += [(1, 1), (301, None), (302, 7), (None, 0), (9999, 0)]
    edge_cases = [
        (451, None),
        (452, " \n"),
        (None, rows[304][1]),
        rows[304],
        (453, random_sentences(0, 30_000)),
    ]
    docs = documents(spark, rows + edge_cases)

    scored = collect_rows(score_quality(docs, labels(spark, label_rows)))
    assert len(scored) == len(rows + edge_cases) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert [scores[451], scores[452], scores[None]] == [0, 0, scores[304]]
    assert (
        np.mean(
            [(scores[doc_id] >= 0.7) == (doc_id % 3 == 1) for doc_id in range(300, 450)]
        )
        >= 0.97
    )

    filtered_df = drop_low_quality(docs.repartition(5), labels(spark, label_rows))
    assert_same_rows(
        collect_tuples(filtered_df),
        [row for row in collect_tuples(docs) if scores[row[0]] >= 0.7],
    )


@pytest.mark.parametrize(
    "marks, score", [([], 1), ([(1, 0)], 0), ([(1, 0), (1, 1)], 0.5)]
)
def test_falls_back_to_constant_score_with_too_few_labels(spark, marks, score):
    docs = documents(spark, [(1, "one text"), (2, "and quite another"), (3, None)])
    scored = score_quality(docs, labels(spark, marks))
    assert collect_tuples(scored, "doc_id", "score") == [(1, score), (2, score), (3, 0)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(evaluate_quality_rules(documents(spark, []))) == []
    assert (
        collect_rows(score_quality(documents(spark, []), labels(spark, [(1, 1)]))) == []
    )


def test_predicts_held_out_labels(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    scored = rows_by_id(queries.quality_scores(spark, data_dir))
    held_out = [
        row
        for row in read_sample_rows(data_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [scored[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        >= 0.96
    )
    assert not any(
        scored[doc_id]["held_out"]
        for doc_id in rows_by_id(queries.load_training_labels(spark, data_dir))
    )
