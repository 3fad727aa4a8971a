"""Entry points that run the product and seller analyses on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.products import baskets, prices, sellers
from ordermart.products.baskets import delivered_baskets
from ordermart.sources.tables import load_tables


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift, as upsell candidates."""
    return baskets.product_pair_affinity(
        delivered_baskets(load_tables(spark, data_dir))
    )


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products, as bundle candidates."""
    return baskets.frequent_bundles(delivered_baskets(load_tables(spark, data_dir)))


def product_bundle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by co-purchase similarity, as a substitute for missing categories."""
    return baskets.product_bundle_groups(
        delivered_baskets(load_tables(spark, data_dir))
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product centrality in the co-purchase graph, to choose anchor products for offers."""
    return baskets.product_centrality(delivered_baskets(load_tables(spark, data_dir)))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, cancellations, revenue, rating and response time per seller."""
    return sellers.seller_scorecard(load_tables(spark, data_dir))


def seller_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating of each order's sellers as of the purchase date."""
    return sellers.seller_rating_at_purchase(load_tables(spark, data_dir))


def item_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices over five times above or below the product median, which distort order costs."""
    return prices.item_price_outliers(load_tables(spark, data_dir).items)
