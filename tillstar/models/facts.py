"""Fact tables and their dimension joins.

A row with no matching product, store or date stays in the fact table with a null foreign key.

Surrogate keys and decimal amounts make up most of a fact row's size. To reduce shuffle size on write,
rows are shuffled while still narrow and then expanded to fact rows by the `as_..._fact` functions.
If a fact table omits the natural keys, its packed `sales_key` is shuffled instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, to_date, when

from tillstar.functions.days import calendar_day
from tillstar.functions.keys import pack_keys, surrogate_key, unpack_keys
from tillstar.models.measures import with_zero_discount, union_sales, with_amounts
from tillstar.models.staging import PRODUCT_ATTRIBUTES, deduplicate_stock_counts
from tillstar.operators.joins import skew_join, lookup

DIMENSION_KEYS = ("product_key", "store_key", "date_key")
DAY_ATTRIBUTES = ("date", "day_name", "is_weekend")
SALE_VALUES = ("sold_at", "quantity", "gross_amount", "discount_amount", "net_amount")
SALES_COLUMNS = ("sales_key", *DIMENSION_KEYS, *SALE_VALUES)
UNIFIED_COLUMNS = ("sales_key", *DIMENSION_KEYS, "source_type", *SALE_VALUES)
INVENTORY_COLUMNS = (
    "inventory_key",
    *DIMENSION_KEYS,
    "units_on_hand",
    "units_in_transit",
)
SALES_FACTS = ("fct_sales", "fct_sales_unified")


def batch_sales_key() -> Column:
    """Return the surrogate key expression for the batch sales fact."""
    return surrogate_key("transaction_id", "sku").alias("sales_key")


def unified_sales_key() -> Column:
    """Return the surrogate key expression for the unified fact, where a sale may appear once per source."""
    return surrogate_key("transaction_id", "sku", "source_type").alias("sales_key")


def lookup_current_product(rows: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add the `product_key` of the SKU's current version, regardless of the row's date."""
    return lookup(rows, dim_product.filter("is_current"), "sku", ["product_key"])


def lookup_store(rows: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Add `store_key`, which is null for stores missing from the dimension."""
    return lookup(rows, dim_store, "store_id", ["store_key"])


def _derive_store_key() -> Column:
    return when(col("store_id").isNotNull(), surrogate_key("store_id"))


def with_derived_store_key(rows: DataFrame) -> DataFrame:
    """Add `store_key` to batch sales or stock counts.

    The store dimension is built from these same rows, so it contains every store and no join is needed.
    """
    return rows.withColumn("store_key", _derive_store_key())


def lookup_date(rows: DataFrame, dim_date: DataFrame, time_col: str) -> DataFrame:
    """Add the `date_key` for the UTC date of `time_col`. The date dimension has a fixed size, so it is broadcast."""
    return lookup(rows, broadcast(dim_date), "date", ["date_key"], by=to_date(time_col))


def with_batch_sales_keys(
    sales: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Add `sales_key` and the product, store and date keys to batch sales."""
    keyed = lookup_date(lookup_current_product(sales, dim_product), dim_date, "sold_at")
    return with_derived_store_key(keyed).select("*", batch_sales_key())


def with_unified_sales_keys(
    sales: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Add the remaining unified fact keys to sales that already have `source_type` and `store_key`."""
    keyed = lookup_date(lookup_current_product(sales, dim_product), dim_date, "sold_at")
    return keyed.select("*", unified_sales_key())


def union_sales_with_keys(
    batch: DataFrame,
    stream: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Union batch and stream sales and add the unified fact keys, keeping all input columns."""
    all_sales = union_sales(
        with_derived_store_key(batch), lookup_store(stream, dim_store)
    )
    return with_unified_sales_keys(all_sales, dim_product, dim_date)


def union_latest_sales(
    batch: DataFrame, events: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Union deduplicated batch sales and POS events, tagged by source. Only events get a packed `store_key`."""
    stream = lookup_store(with_zero_discount(events), pack_keys(dim_store, "store_key"))
    return union_sales(batch.withColumn("store_key", lit(None).cast("binary")), stream)


def with_packed_product_key(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add the current `product_key` in packed form."""
    return lookup_current_product(sales, pack_keys(dim_product, "product_key"))


def _deduplicate_counts_with_product_key(
    counts: DataFrame, dim_product: DataFrame, *tiebreakers: str
) -> DataFrame:
    """Add the current packed `product_key` to cleaned stock counts, then deduplicate them.

    The join runs first because its shuffle by SKU also co-locates duplicates. Deduplication needs
    a separate shuffle only if Spark has to split a skewed SKU.
    """
    products = pack_keys(
        dim_product.filter("is_current").select("sku", "product_key"), "product_key"
    )
    return deduplicate_stock_counts(
        skew_join(counts, products.hint("shuffle_hash"), ["sku"], "left"),
        *tiebreakers,
        together=["sku"],
    )


def _by_day(
    rows: DataFrame, dim_date: DataFrame, time_col: str, partition_col: str
) -> DataFrame:
    rebalanced = rows.withColumn(partition_col, calendar_day(time_col)).hint(
        "rebalance", partition_col
    )
    return lookup_date(rebalanced, dim_date, time_col).sortWithinPartitions(
        partition_col
    )


def prepare_sales_by_day(
    sales: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    sales_key: Column | None = None,
) -> DataFrame:
    """Add a packed `product_key` and a `date_key` to deduplicated sales, and cluster them by `sale_date`.

    When building a single fact table, pass its `sales_key` to replace `transaction_id` and `sku` with the packed key.
    """
    if sales_key is None:
        keyed = with_packed_product_key(sales, dim_product)
    else:
        packed = pack_keys(sales.withColumn("sales_key", sales_key), "sales_key").drop(
            "transaction_id"
        )
        keyed = with_packed_product_key(packed, dim_product).drop("sku")
    return _by_day(keyed, dim_date, "sold_at", "sale_date")


def prepare_stock_by_day(
    counts: DataFrame, dim_product: DataFrame, dim_date: DataFrame, *tiebreakers: str
) -> DataFrame:
    """Deduplicate cleaned stock counts, add a packed `product_key` and a `date_key`, and cluster by `stock_date`."""
    return _by_day(
        _deduplicate_counts_with_product_key(counts, dim_product, *tiebreakers),
        dim_date,
        "snapshot_date",
        "stock_date",
    )


def _with_sales_key(sales: DataFrame, sales_key: Column) -> DataFrame:
    return (
        unpack_keys(sales, "sales_key")
        if "sales_key" in sales.columns
        else sales.select("*", sales_key)
    )


def as_batch_fact(sales: DataFrame) -> DataFrame:
    """Add amounts and the remaining batch fact keys to sales that have a packed `product_key` and a `date_key`."""
    return _with_sales_key(
        with_derived_store_key(unpack_keys(with_amounts(sales), "product_key")),
        batch_sales_key(),
    )


def as_unified_fact(sales: DataFrame) -> DataFrame:
    """Convert `union_latest_sales` rows that have a packed `product_key` and a `date_key` to unified fact rows."""
    keyed = unpack_keys(with_amounts(sales), "product_key", "store_key")
    store_key = when(col("source_type") == "batch", _derive_store_key()).otherwise(
        col("store_key")
    )
    return _with_sales_key(
        keyed.withColumn("store_key", store_key), unified_sales_key()
    )


def as_sales_fact(
    table_name: str, sales: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Convert prepared sales to `fct_sales` or `fct_sales_unified` rows, so both can share upstream shuffles."""
    if table_name == "fct_sales":
        return as_batch_fact(sales.filter("source_type = 'batch'")).select(
            *SALES_COLUMNS, *passthrough_cols
        )
    return as_unified_fact(sales).select(*UNIFIED_COLUMNS, *passthrough_cols)


def as_stock_fact(counts: DataFrame) -> DataFrame:
    """Add the remaining inventory fact keys to stock counts that have a packed `product_key` and a `date_key`."""
    inventory_key = surrogate_key("sku", "store_id", "snapshot_date")
    return with_derived_store_key(unpack_keys(counts, "product_key")).withColumn(
        "inventory_key", inventory_key
    )


def fct_sales(
    sales: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build the full batch sales fact table."""
    return with_batch_sales_keys(sales, dim_product, dim_date).select(*SALES_COLUMNS)


def fct_sales_unified(
    batch: DataFrame,
    stream: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Build the unified batch and stream sales fact table, with one row per transaction and source."""
    return union_sales_with_keys(
        batch, stream, dim_product, dim_store, dim_date
    ).select(*UNIFIED_COLUMNS)


def fct_inventory(
    inventory: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build the inventory fact table from cleaned counts, deduplicating to one row per product, store and day."""
    keyed = lookup_date(
        _deduplicate_counts_with_product_key(inventory, dim_product),
        dim_date,
        "snapshot_date",
    )
    return as_stock_fact(keyed).select(*INVENTORY_COLUMNS)


def with_sale_date(sales: DataFrame) -> DataFrame:
    """Add the `sale_date` partition column. Timestamps outside the calendar go to the null partition."""
    return sales.withColumn("sale_date", calendar_day("sold_at"))


def build_inventory_fact(
    inventory: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build the inventory fact for writing, with `snapshot_date` and clustered by the `stock_date` partition column."""
    keyed = as_stock_fact(prepare_stock_by_day(inventory, dim_product, dim_date))
    return keyed.select(*INVENTORY_COLUMNS, "snapshot_date", "stock_date")


def star_join(
    fact: DataFrame,
    dim_product: DataFrame | None = None,
    dim_store: DataFrame | None = None,
    dim_date: DataFrame | None = None,
) -> DataFrame:
    """Join the given dimensions on their surrogate keys to add their attributes."""
    if dim_store is not None:
        fact = lookup(fact, dim_store, "store_key", ["store_id"])
    if dim_product is not None:
        fact = lookup(fact, dim_product, "product_key", ["sku", *PRODUCT_ATTRIBUTES])
    if dim_date is not None:
        fact = lookup(fact, broadcast(dim_date), "date_key", DAY_ATTRIBUTES)
    return fact


def denormalize_sales(
    sales: DataFrame, products: DataFrame, dim_store: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build the denormalized unified fact from source-tagged sales and the current products.

    Joining on natural keys takes one join per dimension, whereas building the fact first would take two.
    """
    keyed = sales.select("*", unified_sales_key())
    denormalized = lookup(keyed, products, "sku", ["sku", *PRODUCT_ATTRIBUTES])
    denormalized = lookup(denormalized, dim_store, "store_id", ["store_id"])
    denormalized = lookup(
        denormalized, broadcast(dim_date), "date", DAY_ATTRIBUTES, by=to_date("sold_at")
    )
    return select_extract_columns(denormalized)


def select_extract_columns(denormalized: DataFrame) -> DataFrame:
    """Select the flat extract's columns from sales already joined to all dimensions."""
    attributes = [*DAY_ATTRIBUTES, "store_id", "sku", *PRODUCT_ATTRIBUTES]
    extract = denormalized.select(
        "sales_key", "source_type", *attributes, "quantity", "net_amount"
    )
    return extract.withColumnRenamed("date", "sale_date")
