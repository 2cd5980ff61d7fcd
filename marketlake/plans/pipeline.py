"""Build jobs: staging, warehouse and marts written in dependency order.

Each build reads the layer below from storage, not from the in-memory
plan, so lineage is cut at every layer and a stopped run restarts from
stored tables. Every table is replaced atomically (see ``TableStore``).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import ts_lit
from marketlake.operators.checks import run_data_tests
from marketlake.operators.warehouse import FACT_COLUMNS, HASHED_KEYS, with_hashed_keys
from marketlake.plans.layers import Layers
from marketlake.session import as_of_timestamp, configure_session
from marketlake.sources.raw import ingest_report, load_raw_tables
from marketlake.sources.store import TableStore, output_root

STAGING_TABLES = (
    "stg_customers", "stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews", "stg_products",
    "stg_sellers", "stg_category_translation", "stg_geolocation",
)
WAREHOUSE_TABLES = (
    "dim_date", "dim_customer", "dim_seller", "dim_product", "dim_orders", "dim_payment", "dim_order_reviews",
    "dim_geolocation", "fact_order_items",
)
MART_TABLES = (
    "revenue_mart", "customer_mart", "seller_mart", "payment_mart", "geographic_mart", "orders_mart", "delivery_mart",
)
# Revenue and orders marts are partitioned by order date and clustered on
# their common filter columns.
MART_LAYOUT = {
    "revenue_mart": ("order_date", ("customer_state", "product_category_english", "seller_state")),
    "orders_mart": ("order_date", ("customer_state", "order_status")),
    "customer_mart": (None, ("customer_state", "customer_segment", "satisfaction_tier")),
    "seller_mart": (None, ("seller_state", "performance_tier", "seller_segment")),
    "payment_mart": (None, ("payment_type", "installment_category", "customer_state")),
    "geographic_mart": (None, ("geographic_region", "market_tier", "state_code")),
}


class DataTestFailure(RuntimeError):
    """Error-severity data tests failed after the tables were written."""

    def __init__(self, failures):
        super().__init__(f"{len(failures)} error-severity data tests failed: {failures[:5]}")
        self.failures = failures


def _counts(store: TableStore, layer: str, names, extra=None) -> DataFrame:
    parts = []
    for name in names:
        df = store.read(layer, name)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        if extra:
            aggs += extra(df)
        parts.append(df.agg(*aggs).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Pipeline:
    """Builds the three layers from raw tables into a ``TableStore``."""

    def __init__(self, spark: SparkSession, raw_root: str, out_root: str | None = None, as_of=None, fmt="parquet"):
        self.spark = configure_session(spark)
        self.raw_root = raw_root
        self.store = TableStore(spark, output_root(spark, out_root))
        self.as_of = as_of_timestamp(as_of)
        self.fmt = fmt

    def raw(self) -> dict[str, DataFrame]:
        return load_raw_tables(self.spark, self.raw_root, self.fmt)

    def ingest(self) -> DataFrame:
        """Read the raw exports with their declared schemas and report rows
        and NULL cells per table."""
        return ingest_report(self.raw())

    def build_staging(self) -> DataFrame:
        layers = Layers(self.spark, self.raw(), self.as_of)
        stamp = ts_lit(self.as_of)
        for name, df in layers.staging_tables().items():
            self.store.write(df.withColumn("ingestion_timestamp", stamp), "stg", name)
        return _counts(
            self.store, "stg", STAGING_TABLES,
            lambda df: [F.count_if(F.col("had_duplicates")).alias("duplicated_keys")],
        ).drop("layer")

    def stored_layers(self) -> Layers:
        """Layers whose staging tables are read back from storage."""
        layers = Layers(self.spark, {}, self.as_of)
        for name in STAGING_TABLES:
            layers.__dict__[name] = self.store.read("stg", name).drop("ingestion_timestamp")
        return layers

    def build_warehouse(self) -> DataFrame:
        layers = self.stored_layers()
        layers.__dict__["geo_prefixes"] = layers.stg_geolocation.where(
            F.col("geolocation_zip_code_prefix").isNotNull()
        ).select("geolocation_zip_code_prefix").distinct()
        stamp = ts_lit(self.as_of)
        for name, df in layers.warehouse_tables().items():
            if name == "fact_order_items":
                continue
            self.store.write(df.withColumn("insertion_timestamp", stamp), "dwh", name)
        # The marts read the detail whole, so it is stored as the joins leave it;
        # only the published fact is moved into months and clustered.
        self.store.write(layers.fact_detail.drop(*HASHED_KEYS), "dwh", "fact_detail")
        fact = with_hashed_keys(self.store.read("dwh", "fact_detail")).select(
            *FACT_COLUMNS, stamp.alias("insertion_timestamp"), (F.col("order_date_sk") / 100).cast("long").alias("order_month")
        )
        self.store.write(fact, "dwh", "fact_order_items", partition_by="order_month",
                         cluster_by=("customer_sk", "seller_sk", "product_sk"))
        return _counts(self.store, "dwh", WAREHOUSE_TABLES).drop("layer")

    def warehouse_layers(self) -> Layers:
        """Layers whose warehouse tables (and the fact's detail) come from storage."""
        layers = self.stored_layers()
        for name in WAREHOUSE_TABLES:
            if name != "fact_order_items":
                layers.__dict__[name] = self.store.read("dwh", name).drop("insertion_timestamp")
        layers.__dict__["geo_prefixes"] = layers.dim_geolocation.select("geolocation_zip_code_prefix")
        layers.__dict__["fact_detail"] = with_hashed_keys(self.store.read("dwh", "fact_detail"))
        layers.__dict__["fact_order_items"] = self.store.read("dwh", "fact_order_items").drop(
            "insertion_timestamp", "order_month"
        )
        return layers

    def build_marts(self) -> DataFrame:
        layers = self.warehouse_layers()
        part, cluster = MART_LAYOUT["revenue_mart"]
        self.store.write(layers.revenue_mart, "analytics", "revenue_mart", partition_by=part, cluster_by=cluster)
        # Marts derived from the revenue mart read the stored copy.
        layers.__dict__["revenue_mart"] = self.store.read("analytics", "revenue_mart")
        for name in MART_TABLES[1:]:
            part, cluster = MART_LAYOUT.get(name, (None, ()))
            self.store.write(getattr(layers, name), "analytics", name, partition_by=part, cluster_by=cluster)
        return _counts(self.store, "analytics", MART_TABLES).drop("layer")

    def stored_tables(self) -> dict[str, DataFrame]:
        tables = {}
        for layer, names in (("stg", STAGING_TABLES), ("dwh", WAREHOUSE_TABLES), ("analytics", MART_TABLES)):
            for name in names:
                if self.store.exists(layer, name):
                    tables[name] = self.store.read(layer, name)
        return tables

    def run_tests(self) -> DataFrame:
        return run_data_tests(self.stored_tables())

    def full_refresh(self, fail_on_error: bool = True) -> DataFrame:
        """Ingest, staging, warehouse, marts, then the data tests.

        Returns one row per written table (layer, table_name, row_count).
        With ``fail_on_error``, failing error-severity tests raise
        ``DataTestFailure`` after every table is written; failing
        warn-severity tests are only reported.
        """
        self.ingest().collect()  # small per-table report; fails fast on schema mismatches
        written = []
        for layer, build in (("stg", self.build_staging), ("dwh", self.build_warehouse), ("analytics", self.build_marts)):
            written += [(layer, r.table_name, r.row_count) for r in build().select("table_name", "row_count").collect()]
        results = self.run_tests()
        failed = results.where((F.col("status") == "fail")).select("table_name", "column_name", "check_name").collect()
        if fail_on_error and failed:
            raise DataTestFailure([tuple(r) for r in failed])
        # One row per written table (25 rows): a driver-side list of counts.
        return self.spark.createDataFrame(written, "layer string, table_name string, row_count bigint")


def inventory(store: TableStore, layers=(("stg", STAGING_TABLES), ("dwh", WAREHOUSE_TABLES))) -> DataFrame:
    """Rows, stored bytes and last write time of the built tables."""
    from marketlake.operators.profiling import table_inventory

    stored = {(layer, name): store.read(layer, name) for layer, names in layers for name in names}
    return table_inventory(stored)


__all__ = ["Pipeline", "DataTestFailure", "inventory"]
