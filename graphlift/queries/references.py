"""Foreign key traversal and referential integrity jobs for the shop database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphlift.operators import references
from graphlift.queries.datasets import shop, table

DISPUTED_STATUS = "disputed"


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values that match no row and therefore produce no edge."""
    return references.find_unresolved_references(shop(spark, data_dir))


def lookup_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the products of disputed orders by composite key."""
    disputed_orders = table(spark, data_dir, "src_order").filter(
        col("status") == DISPUTED_STATUS
    )
    product_keys = disputed_orders.select("product_category", "product_id").toDF(
        "category", "id"
    )
    return references.filter_by_keys(
        table(spark, data_dir, "src_product"), product_keys
    )


def compute_reference_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disputed orders and all rows they transitively reference, with hop counts."""
    database = shop(spark, data_dir)
    orders = database["src_order"]
    disputed_orders = orders.entities.filter(orders.cell("status") == DISPUTED_STATUS)
    return references.referenced_closure(database, {orders.name: disputed_orders})


def compute_cascade_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactive customers and all entities that deleting them would cascade to."""
    database = shop(spark, data_dir)
    customers = database["src_customer"]
    inactive_customers = customers.entities.filter(~customers.cell("active"))
    return references.cascade_closure(database, {customers.name: inactive_customers})


def find_reference_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify how each customer's referrer chain ends: root, dangling reference or cycle."""
    return references.resolve_chain_endings(
        table(spark, data_dir, "src_customer"), "id", "referrer_id"
    )
