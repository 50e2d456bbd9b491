"""Sales line validation, the clean/reject split and the current (merged) order lines.

Validation is one narrow projection: every row is typed and tagged with the names of the
rules it fails, in rule order. Clean rows are those with no failure, rejected rows the rest,
so the two outputs always account for every input row exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeclean.functions import clean_text, parse_date, parse_decimal, parse_int, parse_long

RAW_COLUMNS = ["order_id", "line_number", "customer_id", "product_number", "order_date", "ship_date",
               "quantity", "unit_price", "amount", "channel", "source_file", "landed_at"]
CLEAN_COLUMNS = ["order_id", "line_number", "customer_id", "product_number", "order_date", "ship_date",
                 "quantity", "unit_price", "amount", "channel", "source_file", "landed_at"]
LINE_KEY = ["order_id", "line_number"]


def typed_sales(raw: DataFrame) -> DataFrame:
    """Typed columns next to the raw text (raw columns are kept with a ``raw_`` prefix)."""
    return raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS if c != "landed_at"],
        parse_long("order_id").alias("order_id"),
        parse_int("line_number").alias("line_number"),
        parse_long("customer_id").alias("customer_id"),
        clean_text("product_number").alias("product_number"),
        parse_date("order_date").alias("order_date"),
        parse_date("ship_date").alias("ship_date"),
        parse_int("quantity").alias("quantity"),
        parse_decimal("unit_price").alias("unit_price"),
        parse_decimal("amount").alias("amount"),
        F.lower(clean_text("channel")).alias("channel"),
        F.col("source_file"),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
    )


def default_rules() -> list[tuple[str, Column]]:
    """The validation rules, in reporting order: (name, predicate that must hold).

    A predicate that evaluates to NULL counts as a failure.
    """
    return [
        ("missing_customer", F.col("customer_id").isNotNull()),
        ("bad_order_date", F.col("order_date").isNotNull()),
        ("ship_before_order", F.col("ship_date").isNull() | F.col("order_date").isNull()
         | (F.col("ship_date") >= F.col("order_date"))),
        ("bad_quantity", F.col("quantity") > 0),
        ("bad_amount", F.col("amount").isNotNull()),
    ]


# Rule names in reporting order.
RULE_NAMES = ["missing_customer", "bad_order_date", "ship_before_order", "bad_quantity", "bad_amount"]


def tag_sales(raw: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Typed rows with ``passed`` (every rule holds) and ``reject_reasons`` (failed rule
    names in rule order).

    Both are plain expressions (array concatenation, no lambda functions), so the filters
    that split clean from rejected rows stay inside whole-stage code generation. The
    tagged rows are observed (row and reject counts, readable from the query's observed
    metrics); the observation also keeps the optimizer from copying every parse
    expression into a filter below this projection, so each row is parsed once.
    """
    rules = list(rules) if rules is not None else default_rules()
    holds = [F.coalesce(pred, F.lit(False)) for _, pred in rules]
    passed = holds[0]
    for h in holds[1:]:
        passed = passed & h
    empty = F.array().cast("array<string>")
    reasons = F.concat(*[F.when(h, empty).otherwise(F.array(F.lit(name))) for (name, _), h in zip(rules, holds)])
    tagged = typed_sales(raw).withColumn("passed", passed).withColumn("reject_reasons", reasons)
    return tagged.observe(f"sales_validation_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"),
                          F.count(F.when(~F.col("passed"), 1)).alias("rejected"))


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Typed rows that pass every rule (repeats kept)."""
    return tagged.where(F.col("passed")).select(*CLEAN_COLUMNS)


def reject_rows(tagged: DataFrame) -> DataFrame:
    """Rows failing at least one rule: raw text, ``landed_at`` and the failed rule names."""
    return tagged.where(~F.col("passed")).select(
        *[F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS if c != "landed_at"], "landed_at", "reject_reasons")


def clean_sales_transactions(raw: DataFrame) -> DataFrame:
    return clean_rows(tag_sales(raw))


def reject_sales_transactions(raw: DataFrame) -> DataFrame:
    return reject_rows(tag_sales(raw))


# Copy precedence per order line: latest landing first, then the greater extract file name.
def copy_order() -> list:
    return [F.col("landed_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()]


def copy_rank() -> Column:
    """The copy precedence of ``copy_order`` plus the line-content tie-breakers, as one struct
    whose greatest value is the winning copy: latest landing, then the greater extract file
    name, then the smaller quantity, amount and ship date (a missing ship date ranks last).

    Struct comparison ranks a NULL field lowest, which is what "NULLs last" asks of each
    part; the ascending parts are negated so that greater means preferred throughout.
    """
    return F.struct(F.col("landed_at").alias("landed_at"), F.col("source_file").alias("source_file"),
                    (-F.col("quantity")).alias("neg_quantity"), (-F.col("amount")).alias("neg_amount"),
                    (-F.unix_date("ship_date")).alias("neg_ship_day"))


def current_lines(clean: DataFrame) -> DataFrame:
    """One row per order line: the clean copy that landed last, plus ``versions``.

    ``versions`` counts the distinct landing times among the line's clean copies. Both come
    from one group-by on the line key: the winner is the greatest (rank, row) struct and
    the landing times a set, and both are partially aggregated in every task before the
    shuffle, so however many copies one line has, each task ships one row for it. Rows
    equal in rank are decided by their content, so the result does not depend on row order.
    """
    rank = F.col("_best.rank")
    # The rank holds these columns already, so the shuffled rows carry each value once.
    ranked = {"landed_at": rank["landed_at"], "source_file": rank["source_file"], "quantity": -rank["neg_quantity"],
              "amount": -rank["neg_amount"], "ship_date": F.date_from_unix_date(-rank["neg_ship_day"])}
    others = [c for c in CLEAN_COLUMNS if c not in LINE_KEY and c not in ranked]
    best = clean.groupBy(*LINE_KEY).agg(
        F.max(F.struct(copy_rank().alias("rank"), *others)).alias("_best"),
        F.size(F.collect_set("landed_at")).cast("int").alias("versions"))
    values = ranked | {c: F.col(f"_best.{c}") for c in others} | {c: F.col(c) for c in LINE_KEY}
    return best.select(*[values[c].alias(c) for c in CLEAN_COLUMNS], "versions")
