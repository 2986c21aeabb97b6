"""Constraints of the canonical sales table, checked as a report instead of a failed insert.

Rules (the table's declared constraints): ``date_null``, ``id_null``,
``bill_no_null`` (NOT NULL columns), ``id_repeated`` (each extra row of a
repeated (store_id, transaction_id) key), ``type_too_long`` (sales_type over
50 characters), ``amount_overflow`` (an amount that does not fit decimal(10,2))
and ``unreadable`` (a field whose text is not a value of its type).  Every rule
is reported for every shop, with 0 when nothing breaks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.operators.quality import MAX_SALES_TYPE_CHARS
from eventlift.sources.csv import CORRUPT_LINE

RULES = ("date_null", "id_null", "bill_no_null", "id_repeated", "type_too_long", "amount_overflow", "unreadable")
ROW_RULES = tuple(r for r in RULES if r != "id_repeated")
AMOUNTS = ("gross_amt", "gst_amt", "total_amt")


class ConstraintViolation(RuntimeError):
    """Raised by a strict load when any rule is broken."""


def typed_from_text(text: DataFrame, limit: int = 10**8) -> DataFrame:
    """Convert canonical columns read as text to their types, flagging unreadable fields and overflowing amounts."""
    conv = {
        "store_id": F.col("store_id").try_cast("bigint"),
        "transaction_id": F.col("transaction_id").try_cast("bigint"),
        "date": F.try_to_date(F.col("date"), "yyyy-MM-dd"),
        "bill_no": F.col("bill_no").try_cast("int"),
        "sales_type": F.col("sales_type"),
    }
    unreadable = [F.col(c).isNotNull() & conv[c].isNull() for c in ("store_id", "transaction_id", "date", "bill_no")]
    overflow = []
    for c in AMOUNTS:
        num = F.col(c).try_cast("decimal(38,10)")
        unreadable.append(F.col(c).isNotNull() & num.isNull())
        big = F.abs(F.round(num, 2)) >= F.lit(limit)
        overflow.append(F.coalesce(big, F.lit(False)))
        conv[c] = F.when(~big, F.round(num, 2).cast("decimal(10,2)"))
    if CORRUPT_LINE in text.columns:
        unreadable.append(F.col(CORRUPT_LINE).isNotNull())
    flags = {
        "_unreadable": F.greatest(*[F.coalesce(u, F.lit(False)) for u in unreadable]),
        "_overflow": F.greatest(*overflow),
    }
    return text.select(*[conv[c].alias(c) for c in conv], *[v.alias(k) for k, v in flags.items()])


def with_rule_flags(df: DataFrame) -> DataFrame:
    """Add one boolean column per row rule; ``_unreadable`` and ``_overflow`` are used when present."""
    has = set(df.columns)
    return df.withColumns(
        {
            "date_null": F.col("date").isNull(),
            "id_null": F.col("transaction_id").isNull(),
            "bill_no_null": F.col("bill_no").isNull(),
            "type_too_long": F.coalesce(F.char_length("sales_type") > MAX_SALES_TYPE_CHARS, F.lit(False)),
            "amount_overflow": F.col("_overflow") if "_overflow" in has else F.lit(False),
            "unreadable": F.col("_unreadable") if "_unreadable" in has else F.lit(False),
        }
    )


def repeated_keys(df: DataFrame) -> DataFrame:
    """(store_id, transaction_id) keys held by more than one row, with their row count."""
    return (
        df.where(F.col("transaction_id").isNotNull())
        .groupBy("store_id", "transaction_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
    )


def constraint_report(flagged: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """``store_id, rule, violations`` for every shop and rule.

    ``repeated``: the :func:`repeated_keys` of ``flagged``, when they are already stored.
    """
    keys = repeated_keys(flagged) if repeated is None else repeated
    per_shop = flagged.groupBy("store_id").agg(*[F.count_if(F.col(r)).alias(r) for r in ROW_RULES])
    extra = keys.groupBy("store_id").agg(F.sum(F.col("_rows") - 1).alias("id_repeated"))
    wide = per_shop.join(extra, per_shop["store_id"].eqNullSafe(extra["store_id"]), "left").select(
        per_shop["store_id"], *[F.col(r) for r in ROW_RULES], F.coalesce(extra["id_repeated"], F.lit(0)).alias("id_repeated")
    )
    stacked = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return wide.selectExpr("store_id", f"stack({len(RULES)}, {stacked}) AS (rule, violations)").select(
        "store_id", "rule", F.col("violations").cast("bigint").alias("violations")
    )


def violating_rows(flagged: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Rows breaking any rule, repeated keys included (every row of such a key), with the rule flags.

    ``repeated`` as in :func:`constraint_report`.
    """
    keys = (repeated_keys(flagged) if repeated is None else repeated).select("store_id", "transaction_id", F.lit(True).alias("id_repeated"))
    joined = flagged.join(keys, ["store_id", "transaction_id"], "left").withColumn(
        "id_repeated", F.coalesce(F.col("id_repeated"), F.lit(False))
    )
    return joined.where(F.greatest(*[F.col(r) for r in RULES]))


def raise_if_violated(report: DataFrame) -> None:
    """Fail when any rule has violations; the message sums them up per rule, the report has them per shop."""
    broken = report.where(F.col("violations") > 0).groupBy("rule").agg(F.sum("violations").alias("n"), F.count("*").alias("shops"))
    found = broken.orderBy("rule").collect()  # one row for each rule
    if found:
        detail = ", ".join(f"{r['rule']}={r['n']} (in {r['shops']} shops)" for r in found)
        raise ConstraintViolation(f"canonical sales constraints broken: {detail}")
