"""Data quality tests: near-duplicate category values and feature drift."""

import unicodedata
from datetime import date

import numpy as np
import pandas as pd

from ordermart.mart.breakdowns import MAIN_FEATURES
from ordermart.quality.spellings import category_near_misses
from tests.support import (
    CANCELED,
    Shop,
    assert_same_rows,
    expected_mart_before,
    parametrize_queries,
    collect_tuples,
)


def test_spelling_variants_map_to_canonical_value(spark, tmp_path):
    # Misspelled on purpose: upper case, a no-break space, decomposed letters and a Latin O.
    canonical = "Озёрный край"
    variants = [
        canonical.upper(),
        canonical + "\N{NO-BREAK SPACE}",
        unicodedata.normalize("NFD", canonical),
    ]
    shop = Shop().order("latin", status="\N{LATIN CAPITAL LETTER O}" + CANCELED[1:])
    for i, region in enumerate([canonical, canonical, *variants, "Горный край", None]):
        shop.order(f"o{i}", region=region, status=CANCELED)

    near_misses_df = category_near_misses(shop.load(spark, tmp_path))
    assert dict(collect_tuples(near_misses_df, "value", "usual_value")) == {
        "O" + CANCELED[1:]: CANCELED,
        **dict.fromkeys(variants, canonical),
    }


@parametrize_queries("mart_feature_drift", "sf0.01", "messy")
def test_feature_drift_matches_reference_psi(result):
    marts = [
        expected_mart_before(date(year, 1, 1), result.data_dir).to_pandas()
        for year in (2024, 2025)
    ]
    expected = []
    for feature in MAIN_FEATURES:
        baseline, current = (
            mart[mart.user_id.notna()][feature].dropna().astype(float) for mart in marts
        )
        edges = np.sort(baseline)[
            [-(-len(baseline) * decile // 10) - 1 for decile in range(1, 10)]
        ]
        bins = [
            edges.searchsorted(values) + edges.searchsorted(values, "right")
            for values in (baseline, current)
        ]
        proportions = pd.DataFrame(
            [pd.Series(bin_ids).value_counts(normalize=True) for bin_ids in bins]
        )
        baseline_dist, current_dist = proportions.fillna(0).clip(lower=1e-4).to_numpy()
        psi = (
            (current_dist - baseline_dist) * np.log(current_dist / baseline_dist)
        ).sum()
        expected.append(
            (feature, float(baseline.mean()), float(current.mean()), float(psi))
        )
    assert_same_rows([tuple(row.values()) for row in result.rows], expected)
