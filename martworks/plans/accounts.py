"""Merging the accounts of one customer, and a copy of the shop without personal data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators.linking import linked_groups
from martworks.plans.marts import mart_from_store
from martworks.plans.quality import normalized_email
from martworks.plans.sales import MART_TABLE
from martworks.schema import SHOP_TABLES, USERS
from martworks.sources.materialize import stage, swap_in

MERGED_TABLE = "merged_accounts"


def customer_accounts(users: DataFrame) -> DataFrame:
    """The account that stays for every account: rows (``user_id``, ``stays``).

    Accounts belong to one customer if they share an email, apart from case and
    surrounding white space, or exactly a phone, directly or over other accounts.
    The lowest ``user_id`` stays.  Blank values link nobody.
    """
    contacts = F.array(
        F.struct(F.lit("email").alias("kind"), normalized_email().alias("text")), F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("text")))
    held = users.select(F.col("user_id").alias("id"), F.explode(contacts).alias("value")).filter(F.col("value.text").rlike(r"(?U)\S"))
    groups = linked_groups(held).withColumnRenamed("id", "_id")
    return users.select("user_id").join(groups, F.col("user_id") == F.col("_id"), "left").select("user_id", F.coalesce("root", "user_id").alias("stays"))


def merge_accounts(spark: SparkSession, store) -> DataFrame:
    """Merge the customers' accounts in ``store``; return one row per customer.

    Stores the accounts that stay, every order under the account that stays (those
    without a known buyer unchanged) and, as ``merged_accounts``, which account
    went into which.  All three are replaced together or not at all.
    """
    users, orders = store.read(spark, USERS.name), store.read(spark, "shop_orders")
    accounts = customer_accounts(users).checkpoint()
    merged = accounts.filter("user_id != stays").select(F.col("user_id").alias("merged_id"), F.col("stays").alias("user_id"))
    moved = orders.join(merged.withColumnRenamed("user_id", "_stays"), F.col("user_id") == F.col("merged_id"), "left")
    moved = moved.withColumn("user_id", F.coalesce("_stays", "user_id")).select(*orders.columns)
    bought = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("billed"))
    customers = accounts.join(bought, "user_id", "left").groupBy(F.col("stays").alias("user_id")).agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.sum("billed").cast("decimal(20,2)").alias("billed"))
    customers = customers.checkpoint()  # from the tables as they were
    remaining = users.join(merged, users["user_id"] == F.col("merged_id"), "left_anti")
    swap_in(spark, store, {name: stage(rows, store, name) for name, rows in ((USERS.name, remaining), ("shop_orders", moved), (MERGED_TABLE, merged))})
    return customers


PERSONAL_COLUMNS = ("first_name", "last_name", "email", "phone")
# Longest mask; 32 characters of base 64 carry 192 bits.
MASK_LENGTH = 32


def mask(column: str, secret: str, length: int = MASK_LENGTH) -> Column:
    """A keyed digest (HMAC-SHA-256) of a column's text in ``length`` letters, digits and signs.

    Equal values have equal masks within a column.  Without the secret a mask
    cannot be compared with guessed values.  Two values would share a mask of 15
    characters only by a chance of one in 2**90.
    """
    key = hashlib.sha256(f"{column}\0{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(column).cast("binary")), 256))), 256))
    return F.substring(F.base64(digest), 1, length)


def masked_copy(spark: SparkSession, source, target, secret: str) -> DataFrame:
    """Copy the shop and its mart to ``target`` without customers' names, emails and phones.

    Each of these is replaced by its :func:`mask`, no longer than the column
    allows, so joins and distinct counts still agree; the other tables are copied
    as they are and the mart is built from the copy.  Neither secret nor original
    values are stored, but the derived key is part of the query plan: keep the event
    logs of this job as private as the secret.  Returns the masked customers.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    if source.identity(USERS.name) == target.identity(USERS.name):
        raise ValueError("the masked copy must not go where the customers are")
    users = source.read(spark, USERS.name)
    masks = {c: mask(c, secret, min(MASK_LENGTH, USERS.column(c).max_length)) for c in PERSONAL_COLUMNS}
    tables = {t: source.read(spark, t) for t in SHOP_TABLES} | {USERS.name: users.withColumns(masks)}
    swap_in(spark, target, {name: stage(rows, target, name) for name, rows in tables.items()})
    swap_in(spark, target, {MART_TABLE: stage(mart_from_store(spark, target), target, MART_TABLE)})
    return target.read(spark, USERS.name)
