"""Sources: declared raw schemas, logical source resolution, CSV seeds and
exactly-once ingestion of the order change extracts."""

from tallyspark.sources.catalog import SourceConfig, read_source
from tallyspark.sources.schemas import (
    RAW_CUSTOMERS,
    RAW_ORDER_CHANGES,
    RAW_ORDERS,
    RAW_PRODUCTS,
    SEED_PRODUCTS,
)
from tallyspark.sources.seeds import load_seed

__all__ = [
    "SourceConfig",
    "read_source",
    "RAW_CUSTOMERS",
    "RAW_ORDER_CHANGES",
    "RAW_ORDERS",
    "RAW_PRODUCTS",
    "SEED_PRODUCTS",
    "load_seed",
]
