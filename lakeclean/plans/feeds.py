"""Cleaning transforms for the six raw feeds (bronze text to typed silver rows).

Each function takes the all-text DataFrame a header-driven CSV reader returns and yields the
typed silver rows without the audit column; the jobs in ``plans.jobs`` add reading, stamping
and writing around them. All rules are built-in expressions, windows are partitioned by a
business key and small reference tables are joined by a size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeclean.functions import (
    clean_text,
    decode_codes,
    parse_date,
    parse_decimal,
    parse_long,
    split_product_key,
)
from lakeclean.operators.history import latest_per_key, repair_validity
from lakeclean.operators.joins import broadcast_if_small
from lakeclean.plans import sales

# Product line codes and their labels; any other code (or none) is "Unknown".
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other"}
# Gender spellings accepted by the demographics feed; anything else is "Unknown".
GENDERS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
# Yes/No maintenance flag of the category feed; anything else is NULL.
YES_NO = {"YES": True, "NO": False}

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Text columns that each feed delivers.
RAW_COLUMNS = {
    "customer_master": ["customer_id", "customer_name", "segment", "account_balance", "updated_date"],
    "customer_demographics": ["customer_id", "birth_date", "gender"],
    "customer_locations": ["customer_id", "country", "region"],
    "product_master": ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"],
    "product_categories": ["ID", "CAT", "SUBCAT", "MAINTENANCE"],
    "sales_transactions": sales.RAW_COLUMNS,
}
PRODUCT_COLUMNS = ["product_id", "product_key", "category_id", "product_number", "product_name", "cost",
                   "product_line", "start_date", "end_date", "end_status", "is_current"]
CATEGORY_COLUMNS = ["category_id", "category", "subcategory", "needs_maintenance"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment", "account_balance", "updated_date"]
DEMOGRAPHIC_COLUMNS = ["customer_id", "birth_date", "gender"]
LOCATION_COLUMNS = ["customer_id", "country", "region"]


def clean_product_master(raw: DataFrame) -> DataFrame:
    """Trim, type, split the key, decode the line and repair validity; keep every version.

    Rows equal after trimming collapse; of rows sharing product key and start date the one
    with the highest product id wins before validity is repaired.
    """
    trimmed = raw.select(*[clean_text(c).alias(c) for c in
                           ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]]
                         ).distinct()
    typed = trimmed.select(
        parse_long("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_key"),
        F.col("prd_nm").alias("product_name"),
        parse_decimal("prd_cost").alias("cost"),
        decode_codes("prd_line", PRODUCT_LINES, "Unknown").alias("product_line"),
        parse_date("prd_start_dt").alias("start_date"),
        parse_date("prd_end_dt").alias("end_date"),
        F.col("prd_end_dt").alias("_raw_end"),
    )
    one_per_start = latest_per_key(typed, ["product_key", "start_date"],
                                   [F.col("product_id").desc_nulls_last(), F.col("product_name").asc_nulls_last(),
                                    F.col("cost").asc_nulls_last(), F.col("_raw_end").asc_nulls_last()])
    repaired = repair_validity(split_product_key(one_per_start), ["product_key"], "start_date", "end_date",
                               "_raw_end", tie="product_id")
    return repaired.select(*PRODUCT_COLUMNS)


def clean_product_categories(raw: DataFrame) -> DataFrame:
    """Rename, trim, decode the Yes/No flag and keep one row per category id.

    Among rows sharing an id the smallest (category, subcategory, raw flag) wins, NULL last.
    """
    typed = raw.select(
        clean_text("ID").alias("category_id"),
        clean_text("CAT").alias("category"),
        clean_text("SUBCAT").alias("subcategory"),
        decode_codes("MAINTENANCE", YES_NO, None).cast("boolean").alias("needs_maintenance"),
        F.col("MAINTENANCE").alias("_raw_flag"),
    ).where(F.col("category_id").isNotNull())
    best = latest_per_key(typed, ["category_id"],
                          [F.col("category").asc_nulls_last(), F.col("subcategory").asc_nulls_last(),
                           F.col("_raw_flag").asc_nulls_last()])
    return best.select(*CATEGORY_COLUMNS)


def typed_customer_master(raw: DataFrame) -> DataFrame:
    """Typed customer snapshots, including rows whose id does not parse."""
    return raw.select(
        parse_long("customer_id").alias("customer_id"),
        clean_text("customer_name").alias("customer_name"),
        F.upper(clean_text("segment")).alias("segment"),
        parse_decimal("account_balance").alias("account_balance"),
        parse_date("updated_date").alias("updated_date"),
    )


# Snapshot precedence: latest date (NULL oldest), larger balance (NULL smallest), smaller name.
def snapshot_order() -> list:
    return [F.col("updated_date").desc_nulls_last(), F.col("account_balance").desc_nulls_last(),
            F.col("customer_name").asc_nulls_last(), F.col("segment").asc_nulls_last()]


def clean_customer_master(raw: DataFrame) -> DataFrame:
    """Typed snapshots with an id, reduced to each customer's latest snapshot."""
    typed = typed_customer_master(raw).where(F.col("customer_id").isNotNull())
    return latest_per_key(typed, ["customer_id"], snapshot_order()).select(*CUSTOMER_COLUMNS)


def clean_customer_demographics(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Type birth dates (NULL when impossible or after ``as_of``), decode gender, collapse repeats."""
    birth = parse_date("birth_date")
    return raw.select(
        parse_long("customer_id").alias("customer_id"),
        F.when(birth <= F.lit(as_of), birth).alias("birth_date"),
        decode_codes("gender", GENDERS, "Unknown").alias("gender"),
    ).distinct()


def clean_customer_locations(raw: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Trim and upper-case countries, map aliases to canonical names, collapse repeats.

    Unknown spellings pass through upper-cased; the alias table is broadcast after a size check.
    """
    typed = raw.select(
        parse_long("customer_id").alias("customer_id"),
        F.upper(clean_text("country")).alias("country"),
        F.upper(clean_text("region")).alias("region"),
    )
    if aliases is not None:
        amap = broadcast_if_small(aliases.select(F.col("alias").alias("_alias"), F.col("country").alias("_canonical")))
        typed = (typed.join(amap, typed["country"] == amap["_alias"], "left")
                      .withColumn("country", F.coalesce(F.col("_canonical"), F.col("country")))
                      .drop("_alias", "_canonical"))
    return typed.select(*LOCATION_COLUMNS).distinct()
