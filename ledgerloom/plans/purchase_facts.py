"""The purchase fact table: purchases with what was known of their account when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.csv_fields import strip_trailing_cr
from ledgerloom.plans.dimensions import raw_rows_with_time
from ledgerloom.plans.feeds import Feeds, listed_types
from ledgerloom.plans.vault import LandingZone, has_tenant
from ledgerloom.session import work_folder
from ledgerloom.sources.landing import parse_csv_lines, spread_for_cpu
from ledgerloom.sources.tables import read_table

TABLE = "purchases"
PURCHASE = ["source_database", "tenant_name", "source_system", "id"]
DETAILS = ["account_id", "placed_at", "total", "currency", "channel"]
KNOWN = ["country", "status", "known_at"]


def latest_purchases(feeds: Feeds, types: dict[str, str]) -> DataFrame:
    """Each purchase of any raw purchases table once, as its last loaded row has it. Rows without an id don't count."""
    specs = feeds.specs.where((F.lower("table_name") == TABLE) & has_tenant(F.col("tenant_name"))).select(
        "spec_id", F.lower("source_database").alias("source_database"), "tenant_name", "source_system")
    loads = feeds.files.join(specs, "spec_id").select("file_id", F.struct("process_id", *PURCHASE[:3]).alias("_load"))
    lines = spread_for_cpu(feeds.lines).join(loads, "file_id").select(
        "file_id", "line_no", strip_trailing_cr(F.col("line")).alias("text"), "_load")
    rows = parse_csv_lines(lines, types, keep=["_load"]).where("id is not null").select("*", "_load.*")
    last = F.max_by(F.struct(*DETAILS), F.struct("process_id", "line_no"))
    return rows.groupBy(*PURCHASE).agg(last.alias("last")).select(*PURCHASE, "last.*")


def with_account(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``country``, ``status`` and ``known_at`` of each purchase's account.

    They come from the account's latest row up to ``placed_at`` or, if there is none, from its
    earliest. Of rows with one time, the last loaded counts. All three are NULL if the account is
    unknown or ``placed_at`` is NULL. ``accounts`` are raw rows with ``known_at`` of any source system.

    Purchases and account rows are put in one order by time. A window holds one day of an
    account, and another one row for each of its days, so an account with a large share of all
    rows is spread over tasks.
    """
    key = ["tenant_name", "account_id"]
    versions = accounts.where("id is not null").groupBy("tenant_name", F.col("id").alias("account_id"), "known_at").agg(
        F.max_by(F.struct("country", "status", "known_at"), F.struct("process_id", "line_no")).alias("version"))
    dated = F.col("account_id").isNotNull() & F.col("placed_at").isNotNull()
    asked = purchases.where(dated).select(*key, F.col("placed_at").alias("at"), F.struct(*purchases.columns).alias("purchase"))
    events = versions.select(*key, F.col("known_at").alias("at"), "version").unionByName(asked, allowMissingColumns=True) \
        .withColumn("day", F.date_trunc("day", "at"))

    # Rows of one time stand side by side in a range window, so an account row counts for purchases of its own instant.
    so_far = Window.partitionBy(*key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = events.withColumn("inside", F.last("version", ignorenulls=True).over(so_far)).where("purchase is not null")
    known_since = F.when(F.col("version").isNotNull(), F.col("at"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ever = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = events.groupBy(*key, "day").agg(
        F.max_by("version", known_since).alias("last"), F.min_by("version", known_since).alias("first")).select(
        *key, "day", F.last("last", ignorenulls=True).over(earlier).alias("before"),
        F.first("first", ignorenulls=True).over(ever).alias("earliest"))
    found = inside.join(days, [*key, "day"]).select("purchase", F.coalesce("inside", "before", "earliest").alias("version")) \
        .select("purchase.*", *[F.col(f"version.{name}").alias(name) for name in KNOWN])
    return found.unionByName(purchases.where(~dated), allowMissingColumns=True)


def purchase_facts_query(spark: SparkSession, folder: str) -> DataFrame:
    """All purchases with their accounts, written as a table."""
    types = listed_types(read_table(spark, folder, "feed_columns"))[TABLE]
    purchases = latest_purchases(Feeds.read(spark, folder), types)
    path = work_folder(spark, "purchase-facts")
    with_account(purchases, raw_rows_with_time(LandingZone.read(spark, folder))).select(*PURCHASE, *DETAILS, *KNOWN) \
        .write.parquet(path)
    return spark.read.parquet(path)
