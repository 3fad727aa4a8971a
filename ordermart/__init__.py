"""Customer feature mart and marketplace analytics on Apache Spark."""

from ordermart.config import MartConfig
from ordermart.mart.customers import user_feature_mart
from ordermart.session import build_session
from ordermart.sources.tables import Marketplace, load_catalog_tables, load_tables

__all__ = [
    "Marketplace",
    "MartConfig",
    "build_session",
    "load_catalog_tables",
    "load_tables",
    "user_feature_mart",
]
