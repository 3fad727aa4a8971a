"""Test character n-gram models against the Kneser-Ney formula, and language ID on unseen text."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import queries
from ordermart.llm.kneser_ney import ALPHABET_SIZE, count_ngrams, estimate_models
from ordermart.llm.language import fit_language_identifier
from ordermart.operators.frames import create_small_df
from tests.llm.support import documents, random_text, read_sample_rows
from tests.support import collect_rows

ORDER = 3
TRAINING_TEXTS = [
    "Abra, cadabra!",
    "  a BAD cab 42 ",
    "dab 𝒳é",
    "",
    random_text(0, 60, "abcd"),
]
# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"north": "aeiklmnst", "south": "aoubdgrzñ"}


def ngrams_of(text: str) -> list[str]:
    padded = " " * (ORDER - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d]+", text.lower())
    )
    return [padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)]


def reference_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def counts(spark):
    rows = [("x", "fit", text) for text in TRAINING_TEXTS]
    return count_ngrams(
        create_small_df(spark, rows, "language string, part string, text string"), ORDER
    )


def test_cross_entropies_match_reference_formula(counts):
    texts = ["a cab", "Dabra 𝒳", "zzz unseen", "b"]
    models = estimate_models(counts, ORDER, max_ngrams=10**6)
    symbol_counts, entropies = models.cross_entropies(pa.array(texts))

    training_counts = Counter(
        ngram for text in TRAINING_TEXTS for ngram in ngrams_of(text)
    )
    for text, symbol_count, (entropy,) in zip(texts, symbol_counts, entropies):
        surprisals = [
            -math.log2(reference_probability(ngram, training_counts))
            for ngram in ngrams_of(text)
        ]
        assert (symbol_count, entropy) == (
            len(surprisals),
            pytest.approx(np.mean(surprisals)),
        )


def test_pruned_model_has_bounded_size_and_sums_to_one(counts):
    models = estimate_models(counts, ORDER, max_ngrams=50)
    assert len(models.shares[0].hashes) < min(ORDER * 50, counts.count())
    for context in ("  ", "ab", "zz"):
        ngrams = np.empty((ALPHABET_SIZE, ORDER), np.uint32)
        ngrams[:, :-1], ngrams[:, -1] = list(map(ord, context)), np.arange(
            1, ALPHABET_SIZE + 1
        )
        assert models.probabilities(ngrams).sum() == pytest.approx(1)


def test_prunes_rarest_ngrams_only_when_table_exceeds_limit(spark):
    base_counts = {"aaa": 10**7, "baa": 3, "caa": 2, "daa": 1}
    tables = {"fits": base_counts, "overflows": base_counts | {"eaa": 4}}
    rows = [
        (language, *entry) for language in tables for entry in tables[language].items()
    ]
    counts = create_small_df(spark, rows, "language string, ngram string, count long")
    unpruned, pruned = (estimate_models(counts, ORDER, limit) for limit in (10**9, 4))
    # Each language also has the suffixes "aa" and "a".
    assert [len(table.hashes) for table in pruned.shares] == [4 + 2, 4 + 2]
    ngrams = np.array([list(map(ord, ngram)) for ngram in base_counts], np.uint32)
    unchanged = pruned.probabilities(ngrams) == unpruned.probabilities(ngrams)
    assert unchanged.tolist() == [[True] * 4, [True, True, True, False]]


def test_edge_case_texts_are_identified_or_rejected(spark):
    training_rows = [
        (i, random_text(i, 20 + i % 90, letters), language)
        for language, letters in ALPHABETS.items()
        for i in range(400)
    ]
    training_rows += [
        (None, None, "silent"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
    ]
    identifier = fit_language_identifier(documents(spark, training_rows))
    assert identifier.models.languages == list(ALPHABETS)

    north_text = random_text("unseen", 60, ALPHABETS["north"])
    cases = [
        (1, north_text, "north"),
        (1, north_text, "north"),
        (None, north_text.upper().replace(" ", " ### "), "north"),
        (2, random_text("long", 500_000, ALPHABETS["south"]), "south"),
        (3, random_text("foreign", 60, "абвгдежзи"), "und"),
        (4, random_text("similar", 200, "aeiobdkst"), "und"),
        (5, None, "und"),
        (6, "", "und"),
        (7, "12 + 34 \N{COMBINING ACUTE ACCENT}", "und"),
    ]
    predictions = collect_rows(
        identifier.identify(documents(spark, [case[:2] for case in cases]))
    )
    assert [(row["doc_id"], row["language"]) for row in predictions] == [
        case[::2] for case in cases
    ]
    assert all(0.99 < row["confidence"] <= 1 for row in predictions[:4])
    assert all(
        row["rejected"] and row["closest"] in ALPHABETS for row in predictions[4:6]
    )
    assert {(row["closest"], row["confidence"]) for row in predictions[6:]} == {
        ("und", 0)
    }


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "the same text", "zz"), (2, "the same text", "aa")])
    predictions = collect_rows(fit_language_identifier(docs).identify(docs))
    assert [(row["closest"], row["confidence"]) for row in predictions] == [
        ("aa", 0.5)
    ] * 2


def test_identifier_fit_on_empty_input_rejects_text(spark):
    identifier = fit_language_identifier(documents(spark, []))
    assert collect_rows(identifier.identify(documents(spark, []))) == []
    (row,) = collect_rows(identifier.identify(documents(spark, [(1, "some text")])))
    assert (row["closest"], row["confidence"], row["rejected"]) == ("und", 0, True)


def test_predicts_language_of_held_out_documents(spark, data_dirs):
    true_languages = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(data_dirs["sf0.01"], "documents")
    }
    predictions = collect_rows(queries.document_languages(spark, data_dirs["sf0.01"]))
    assert sorted(row["doc_id"] for row in predictions) == sorted(true_languages)
    held_out = [row for row in predictions if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == true_languages[row["doc_id"]] for row in held_out])
        >= 0.98
    )
    assert np.mean([row["rejected"] for row in held_out]) <= 0.05
    assert all(0 <= row["score"] <= 1 for row in predictions)
