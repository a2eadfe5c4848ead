"""Small test databases covering primary and foreign key edge cases."""

from decimal import Decimal

from pyspark.sql import SparkSession

from graphlift import Database, ForeignKey, Table
from tests.support import make_df


def family_database(spark: SparkSession) -> Database:
    """Build a database whose child table has no primary key.

    Its foreign key values include zero, a duplicate, a null and a dangling reference.
    """
    parent_df = make_df(spark, "id int", [(0,), (1,), (2,)])
    child_rows = [(10, 0), (11, 1), (11, 1), (12, None), (13, 99)]
    parent_fk = ForeignKey(("parent_id",), "parent", ("id",))
    child = Table(
        "child", make_df(spark, "id int, parent_id int", child_rows), (), (parent_fk,)
    )
    return Database("family", (Table("parent", parent_df, ("id",)), child))


def trade_database(spark: SparkSession) -> Database:
    """Build a database with a composite primary key and a foreign key that references it."""
    product_rows = [(1, 1, Decimal(10)), (1, 2, Decimal(0)), (2, 1, None)]
    order_schema = "no int, product_category int, product_id int, customer_id int"
    order_fks = (
        ForeignKey(("product_category", "product_id"), "product", ("category", "id")),
        ForeignKey(("customer_id",), "customer", ("id",)),
    )
    product_df = make_df(
        spark, "category int, id int, price decimal(10, 0)", product_rows
    )
    order_df = make_df(spark, order_schema, [(1, 2, 1, 2), (2, 1, 2, 1)])
    tables = (
        Table("product", product_df, ("category", "id")),
        Table("customer", make_df(spark, "id int", [(1,), (2,)]), ("id",)),
        Table("product_order", order_df, ("no",), order_fks),
    )
    return Database("trade", tables)


def staff_database(spark: SparkSession, employee_rows: list[tuple]) -> Database:
    """Build a database with a self-referencing foreign key."""
    manager_fk = ForeignKey(("manager_id",), "employee", ("id",))
    employee_df = make_df(spark, "id bigint, manager_id bigint", employee_rows)
    return Database("staff", (Table("employee", employee_df, ("id",), (manager_fk,)),))
