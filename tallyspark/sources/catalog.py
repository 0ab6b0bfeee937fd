"""Logical source resolution (``raw.orders`` -> a configured location).

Models refer to sources by logical name; a :class:`SourceConfig` maps each
name to a format, a location and the declared columns. Reading selects the
declared columns in declared order, so Parquet scans are pruned to them, and
a missing column raises instead of silently becoming NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyspark.sources.schemas import RAW_CUSTOMERS, RAW_ORDER_CHANGES, RAW_ORDERS, RAW_PRODUCTS


@dataclass(frozen=True)
class Source:
    """One logical source: where it lives and which columns it declares."""

    location: str
    schema: StructType
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    table: str | None = None  # a catalog table name instead of a path


@dataclass(frozen=True)
class SourceConfig:
    """Mapping of logical source names such as ``raw.orders`` to sources."""

    sources: dict[str, Source]

    def __getitem__(self, name: str) -> Source:
        try:
            return self.sources[name]
        except KeyError:
            raise KeyError(f"source {name!r} is not configured; known: {sorted(self.sources)}") from None

    @classmethod
    def for_directory(cls, directory: str, fmt: str = "parquet", names: dict[str, str] | None = None) -> "SourceConfig":
        """Sources laid out as ``<directory>/<table>.<fmt>``.

        ``names`` maps logical names to table names and defaults to the shop
        extracts' names.
        """
        names = names or {
            "raw.orders": "shop_orders",
            "raw.customers": "shop_customers",
            "raw.products": "shop_products",
            "raw.order_changes": "order_changes",
        }
        schemas = {
            "raw.orders": RAW_ORDERS,
            "raw.customers": RAW_CUSTOMERS,
            "raw.products": RAW_PRODUCTS,
            "raw.order_changes": RAW_ORDER_CHANGES,
        }
        base = directory.rstrip("/")
        return cls(
            {
                logical: Source(f"{base}/{table}.{fmt}", schemas[logical], fmt)
                for logical, table in names.items()
            }
        )


def read_source(spark: SparkSession, config: SourceConfig, name: str) -> DataFrame:
    """Read a logical source with exactly its declared columns, in declared order."""
    src = config[name]
    if src.table is not None:
        df = spark.table(src.table)
    else:
        df = spark.read.format(src.format).options(**src.options).load(src.location)
    present = set(df.columns)
    missing = [f.name for f in src.schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"source {name!r} at {src.table or src.location} lacks declared columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in src.schema.fields])
