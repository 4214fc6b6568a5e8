"""People behind shopper accounts: master profiles, and a release of traits in which nobody can be singled out."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import null_if_empty, strip_ws
from ..operators.scalars import join_null_safe
from ..session import scratch_path
from ..sources import ShopTables
from .purchases import facts_of
from .shoppers import cdc_merge_from, norm_email

#: Profile fields that are taken one by one from the account that changed last.
PROFILE = ["full_name", "country_code", "city", "segment"]

#: Least number of shoppers who share all traits that are released about them.
GROUP_SIZE = 20
#: Traits by level of detail, finest first: each level leaves out the last trait of the one before.
TRAITS = ["segment", "country_code", "birth_decade"]
#: Lower ends of the bands that spending is released in, in USD.
SPEND_BANDS = [0, 100, 500, 1000]


def _latest_known(field: str) -> Column:
    """The value of the account updated last among those that have one; the smaller shopper_id breaks ties."""
    known = F.col(field).isNotNull() & (strip_ws(field) != "")
    return F.max(F.when(known, F.struct("updated_at", -F.col("shopper_id"), F.col(field).alias("value"))))["value"].alias(field)


def golden_records_from(accounts: DataFrame) -> DataFrame:
    """One master profile per person: accounts with the same address are one person's, those without are apart."""
    keyed = accounts.withColumn("email", null_if_empty(norm_email()))
    apart = F.when(F.col("email").isNull(), F.col("shopper_id")).alias("apart")
    people = keyed.groupBy("email", apart).agg(
        F.min("shopper_id").alias("master_id"), F.array_sort(F.collect_list("shopper_id")).alias("account_ids"),
        *(_latest_known(field) for field in PROFILE), F.min("signup_ts").alias("signup_ts"))
    return people.select("master_id", "account_ids", "email", *PROFILE, "signup_ts")


def write_golden_records(accounts: DataFrame, profiles: str, members: str) -> None:
    """Replace the master profiles and the map from each account's shopper_id to its master_id."""
    golden_records_from(accounts).write.mode("overwrite").parquet(profiles)
    written = accounts.sparkSession.read.parquet(profiles)
    written.select(F.explode("account_ids").alias("shopper_id"), "master_id").write.mode("overwrite").parquet(members)


def release_levels(traits: DataFrame) -> DataFrame:
    """For each combination of traits the ``detail``, the number of traits that may be released; rare ones have no row.

    Counts are made once, per combination; coarser levels add up what the finer ones left.
    """
    left = traits.groupBy(*TRAITS).agg(F.count("*").alias("size"))
    released = []
    for detail in range(len(TRAITS), 0, -1):
        shared = TRAITS[:detail]
        groups = left.groupBy(*shared).agg(F.sum("size").alias("together"))
        sized = join_null_safe(left, groups, shared)
        released.append(sized.where(F.col("together") >= GROUP_SIZE).select(*TRAITS, F.lit(detail).alias("detail")))
        left = sized.where(F.col("together") < GROUP_SIZE).select(*TRAITS, "size")
    return released[0].union(released[1]).union(released[2])


def anonymous_release_from(accounts: DataFrame, shoppers: DataFrame, facts: DataFrame) -> DataFrame:
    """Traits and spending band of every shopper who shares the traits with enough others.

    Aliases are digests under a key that is drawn here and kept nowhere, so that nobody can work one out from
    a shopper_id, while a task that runs again gives the same ones. Rows are in the order of the aliases.
    """
    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("int")
    born = shoppers.select("shopper_id", decade.alias("birth_decade"))
    traits = accounts.select("shopper_id", "segment", "country_code").join(born, "shopper_id", "left")
    spent = facts.where("is_completed AND shopper_id IS NOT NULL").groupBy("shopper_id").agg(F.sum("goods_usd").alias("usd"))
    band = F.greatest(*(F.when(F.col("usd") >= low, low) for low in SPEND_BANDS), F.lit(SPEND_BANDS[0]))
    alias = F.sha2(F.concat_ws(":", F.lit(secrets.token_hex(32)), "shopper_id"), 256)
    rows = join_null_safe(traits, release_levels(traits), TRAITS).join(spent, "shopper_id", "left")
    shown = [F.when(F.col("detail") > k, F.col(trait)).alias(trait) for k, trait in enumerate(TRAITS)]
    return rows.select(alias.alias("alias"), "detail", *shown, band.cast("int").alias("spend_band")).orderBy("alias")


def publish_release(release: DataFrame, staging: str, target: str) -> None:
    """Write ``release`` to ``staging``, check the size of every group there, and only then to ``target``."""
    release.write.parquet(staging)
    staged = release.sparkSession.read.parquet(staging)
    rare = staged.groupBy("detail", *TRAITS).count().where(F.col("count") < GROUP_SIZE)
    if not rare.isEmpty():
        raise RuntimeError(f"a group of fewer than {GROUP_SIZE} shoppers would be released")
    staged.orderBy("alias").write.mode("overwrite").parquet(target)


def shopper_golden_records(spark: SparkSession, base: str) -> DataFrame:
    """Write the master profile of every person and the map of accounts to them, and return the profiles."""
    t, path = ShopTables(spark, base), scratch_path(spark, "golden-records")
    write_golden_records(cdc_merge_from(t.shoppers, t.shopper_updates), f"{path}/profiles", f"{path}/members")
    return spark.read.parquet(f"{path}/profiles")


def shopper_anonymous_release(spark: SparkSession, base: str) -> DataFrame:
    """Publish shoppers' traits and spending bands under random aliases, in groups of at least 20, and return them."""
    t, path = ShopTables(spark, base), scratch_path(spark, "anonymous-release")
    release = anonymous_release_from(cdc_merge_from(t.shoppers, t.shopper_updates), t.shoppers, facts_of(t))
    publish_release(release, f"{path}/staged", f"{path}/published")
    return spark.read.parquet(f"{path}/published")
