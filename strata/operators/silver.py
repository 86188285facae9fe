"""Silver models: one cleaned row per kept Bronze row.

None of them removes duplicates: repeated Bronze rows and keys stay, and the gates
report them. Flags are never NULL: a NULL input makes a flag false.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import clean, clean_lower, clean_upper, days_between, div_round

SILVER_TABLES = [
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "stg_payments",
    "stg_shipments",
]


def stg_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Customers with an id and e-mail; normalised text, full name, e-mail domain, tenure."""
    first = clean("first_name")
    last = clean("last_name")
    email = clean_lower("email")
    tenure = days_between(F.col("created_at"), F.lit(as_of))
    return customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull()).select(
        F.col("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        email.alias("email"),
        F.split_part(email, F.lit("@"), F.lit(2)).alias("email_domain"),
        clean("phone").alias("phone"),
        clean("city").alias("city"),
        clean_upper("state").alias("state"),
        clean("zip_code").alias("zip_code"),
        clean_upper("segment").alias("segment"),
        F.col("created_at"),
        tenure.cast("int").alias("customer_tenure_days"),
        F.coalesce(tenure <= 365, F.lit(False)).alias("is_active"),
    )


def stg_orders(orders: DataFrame, as_of: date) -> DataFrame:
    """Orders with both keys and a non-negative total; status and channel normalised."""
    d = F.col("order_date")
    return orders.where(
        F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & (F.col("total_amount") >= 0)
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        clean_upper("status").alias("status"),
        clean_lower("sales_channel").alias("channel"),
        "total_amount",
        F.datediff(F.lit(as_of), d).alias("days_since_order"),
        (F.col("total_amount") > 5000).alias("is_high_value"),
        F.dayname(d).alias("order_day_of_week"),
        F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False)).alias("is_weekend_order"),
    )


def stg_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with line total, discount percentage and margin from product cost.

    Each line pairs with every Bronze product row of its id (re-sent products repeat
    the line), or keeps one row without cost. The product side is only
    (product_id, cost_price); adaptive execution broadcasts it when it is small and
    otherwise splits the best-seller's skewed partition.
    """
    kept = items.where(
        F.col("order_item_id").isNotNull()
        & F.col("order_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unit_price") >= 0)
    )
    cost = products.where(F.col("product_id").isNotNull()).select("product_id", "cost_price")
    joined = kept.join(cost, "product_id", "left")
    discount = F.coalesce(F.col("discount"), F.lit(0)).cast("decimal(10,2)")
    gross = F.col("quantity") * F.col("unit_price")
    line_total = gross - discount
    pct = F.when(gross > 0, div_round(discount * 100, gross, 2)).otherwise(F.lit(0.0))
    margin = line_total - F.col("quantity") * F.coalesce(F.col("cost_price"), F.lit(0))
    return joined.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        discount.alias("discount"),
        line_total.cast("decimal(38,2)").alias("line_total"),
        pct.alias("discount_pct"),
        (discount > 0).alias("is_discounted"),
        margin.cast("decimal(38,2)").alias("item_margin"),
    )


def price_tier(price) -> F.Column:
    """Price band of a list price: below 200, 500, 800, or above."""
    return (
        F.when(price < 200, "BUDGET")
        .when(price < 500, "MID_RANGE")
        .when(price < 800, "PREMIUM")
        .otherwise("LUXURY")
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Priced products with margin, margin percentage, price tier and low-stock flag."""
    margin = F.col("list_price") - F.col("cost_price")
    return products.where(
        F.col("product_id").isNotNull() & (F.col("list_price") > 0) & (F.col("cost_price") >= 0)
    ).select(
        "product_id",
        clean("product_name").alias("product_name"),
        clean_upper("category").alias("category"),
        clean_upper("subcategory").alias("subcategory"),
        clean("brand").alias("brand"),
        F.col("list_price").alias("unit_price"),
        "cost_price",
        "stock_quantity",
        margin.cast("decimal(11,2)").alias("profit_margin"),
        div_round(margin * 100, F.col("list_price"), 2).alias("margin_pct"),
        price_tier(F.col("list_price")).alias("price_tier"),
        F.coalesce(F.col("stock_quantity") < 100, F.lit(False)).alias("is_low_stock"),
    )


def payment_method_group(method) -> F.Column:
    """Group of a cleaned payment method; anything unlisted, NULL included, is OTHER."""
    return (
        F.when(method.isin("credit_card", "debit_card"), "CARD")
        .when(method.isin("paypal", "google_pay"), "DIGITAL")
        .when(method == "gift_card", "GIFT_CARD")
        .otherwise("OTHER")
    )


def stg_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment attempts with method group, success flag and days from order to payment.

    Each attempt pairs with every Bronze order row of its order id (repeated orders
    repeat the attempt), or keeps one row when none matches.
    """
    kept = payments.where(
        F.col("payment_id").isNotNull() & F.col("order_id").isNotNull() & (F.col("amount") >= 0)
    )
    order_dates = orders.where(F.col("order_id").isNotNull()).select("order_id", "order_date")
    joined = kept.join(order_dates, "order_id", "left")
    method = clean_lower("payment_method")
    status = clean_upper("status")
    return joined.select(
        "payment_id",
        "order_id",
        method.alias("payment_method"),
        payment_method_group(method).alias("payment_method_group"),
        "amount",
        "payment_date",
        status.alias("status"),
        F.coalesce(status == "COMPLETED", F.lit(False)).alias("is_successful"),
        F.datediff(F.col("payment_date"), F.col("order_date")).alias("days_to_payment"),
    )


def shipping_speed(days) -> F.Column:
    """Speed class of a delivery time in days; PENDING when there is no delivery."""
    return (
        F.when(days.isNull(), "PENDING")
        .when(days <= 1, "SAME_DAY")
        .when(days <= 3, "FAST")
        .when(days <= 7, "STANDARD")
        .otherwise("SLOW")
    )


def stg_shipments(shipments: DataFrame) -> DataFrame:
    """Shipped parcels with delivery days, delay and delivery flags and a speed class."""
    days = days_between("ship_date", "delivery_date")
    status = clean_upper("status")
    return shipments.where(
        F.col("shipment_id").isNotNull() & F.col("order_id").isNotNull() & F.col("ship_date").isNotNull()
    ).select(
        "shipment_id",
        "order_id",
        clean_upper("carrier").alias("carrier"),
        clean("tracking_number").alias("tracking_number"),
        "ship_date",
        "delivery_date",
        status.alias("status"),
        days.alias("delivery_days"),
        F.coalesce(days > 7, F.lit(False)).alias("is_delayed"),
        F.coalesce(status == "DELIVERED", F.lit(False)).alias("is_delivered"),
        shipping_speed(days).alias("shipping_speed"),
    )


class Layer(dict):
    """A table map whose DataFrames are defined on first use.

    Iterating or asking for a table builds it once; tables never asked for cost
    nothing, so a job that needs two Silver tables does not analyse six.
    """

    def __init__(self, builders: dict):
        super().__init__()
        self._builders = builders

    def __missing__(self, key):
        df = self._builders[key]()
        self[key] = df
        return df

    def __contains__(self, key):
        return key in self._builders

    def __iter__(self):
        return iter(self._builders)

    def __len__(self):
        return len(self._builders)

    def keys(self):
        return list(self._builders)

    def items(self):
        return [(k, self[k]) for k in self._builders]

    def values(self):
        return [self[k] for k in self._builders]

    def get(self, key, default=None):
        return self[key] if key in self._builders else default


def build_silver(bronze, as_of: date) -> Layer:
    """All six Silver models from the Bronze feeds, keyed by table name (built on use)."""
    return Layer(
        {
            "stg_customers": lambda: stg_customers(bronze.customers, as_of),
            "stg_orders": lambda: stg_orders(bronze.orders, as_of),
            "stg_order_items": lambda: stg_order_items(bronze.order_items, bronze.products),
            "stg_products": lambda: stg_products(bronze.products),
            "stg_payments": lambda: stg_payments(bronze.payments, bronze.orders),
            "stg_shipments": lambda: stg_shipments(bronze.shipments),
        }
    )
