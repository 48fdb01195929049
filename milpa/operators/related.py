"""Products whose buyers overlap, without pairing everything that a user with many products has bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milpa.sources.sinks import stored

# Similarities are compared with this much room, so that rounding never drops a pair.
ROOM = 1e-9


def similarity(common: Column, buyers: Column, others: Column) -> Column:
    """Users who bought both products over those who bought either."""
    return common / (buyers + others - common)


def related_products(tx: DataFrame, k: int = 5, many: int = 1000) -> DataFrame:
    """For each product, the ``k`` others with the most similar buyers.

    The products of a user with up to ``many`` of them are paired in full. Where larger users exist,
    :func:`_with_large_users` adds what they have in common without doing so.
    """
    bought = tx.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()
    # A few rows make many pairs, so they are dealt over all tasks however small they are.
    tasks = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(bought.join(bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("owned")), "user_id")
                  .join(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")), "product_id")
                  .repartition(tasks, "user_id", "product_id"), "related_products")
    small, large = rows.filter(F.col("owned") <= many), rows.filter(F.col("owned") > many)
    once = (small.join(_partners(small), "user_id").filter("product_id < relacionado").groupBy("product_id", "relacionado")
            .agg(F.min("buyers").alias("buyers"), F.min("others").alias("others"), F.count(F.lit(1)).alias("common")))
    pairs = once.select(F.inline(F.array(
        F.struct("product_id", "relacionado", "buyers", "others"),
        F.struct(F.col("relacionado").alias("product_id"), F.col("product_id").alias("relacionado"),
                 F.col("others").alias("buyers"), F.col("buyers").alias("others")))), "common")
    if not large.isEmpty():
        pairs = _with_large_users(pairs, large, k)
    best = Window.partitionBy("product_id").orderBy(F.desc("similitud"), F.desc("common"), "relacionado")
    return (pairs.withColumn("similitud", similarity(F.col("common"), F.col("buyers"), F.col("others")))
            .withColumn("posicion", F.row_number().over(best)).filter(F.col("posicion") <= k)
            .select("product_id", "posicion", "relacionado", F.col("common").alias("compradores_comunes"), "similitud"))


def _partners(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", F.col("product_id").alias("relacionado"), F.col("buyers").alias("others"))


def _with_large_users(pairs: DataFrame, large: DataFrame, k: int) -> DataFrame:
    """All pairs that can be among the ``k`` best of their product, with all the users they share.

    ``pairs`` counts the users outside ``large``. At every large user, each product is first compared with that user's least
    bought products, more than ``k``. This settles every pair that shares just this one user, for those products are at least
    as similar. What is left are pairs that share several large users. The similarity that ``k`` others have reached tells
    how many users such a pair must share, n or more, so it is found at one of the product's users even without the
    n - 1 who own most. The largest user of all is therefore never compared with itself, and only pairs that can still
    be among the ``k`` best are counted in full.
    """
    least = Window.partitionBy("user_id").orderBy("buyers", "product_id")
    near = large.withColumn("_rank", F.row_number().over(least)).filter(F.col("_rank") <= 4 * k)
    at_large = (large.join(_partners(near), "user_id").filter("product_id <> relacionado")
                .select("product_id", "relacionado", "buyers", "others", F.lit(1).cast("bigint").alias("common"),
                        F.lit(0).cast("bigint").alias("counted")))
    pairs = stored(pairs.withColumn("counted", F.col("common")).unionByName(at_large)
                   .groupBy("product_id", "relacionado", "buyers", "others")
                   .agg(F.sum("common").alias("common"), F.sum("counted").alias("counted")), "related_products")
    reached = similarity(F.col("common"), F.col("buyers"), F.col("others"))
    floors = (pairs.withColumn("floor", reached - ROOM)
              .withColumn("_rank", F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("floor"))))
              .filter(F.col("_rank") == k).select("product_id", "floor"))
    floor = F.coalesce("floor", F.lit(0.0))

    most_products = Window.partitionBy("product_id").orderBy(F.desc("owned"), "user_id")
    must_share = F.greatest(F.lit(2), F.ceil(F.col("floor") * F.col("buyers")))
    probes = (large.join(floors, "product_id", "left").withColumn("floor", floor)
              .withColumn("_rank", F.row_number().over(most_products)).filter(F.col("_rank") >= must_share))
    found = (probes.join(_partners(large), "user_id").filter("product_id <> relacionado")
             .filter(F.least("buyers", "others") >= F.col("floor") * F.greatest("buyers", "others"))
             .select("product_id", "relacionado", "buyers", "others", F.lit(0).cast("bigint").alias("counted")))

    sizes = large.groupBy("product_id").agg(F.count(F.lit(1)).alias("large"))
    other_sizes = sizes.select(F.col("product_id").alias("relacionado"), F.col("large").alias("other_large"))
    at_most = F.col("counted") + F.least("large", "other_large")
    open_pairs = stored(
        pairs.drop("common").unionByName(found).groupBy("product_id", "relacionado", "buyers", "others")
        .agg(F.max("counted").alias("counted"))
        .join(floors, "product_id", "left").join(sizes, "product_id", "left").join(other_sizes, "relacionado", "left")
        .fillna(0, ["large", "other_large"])
        .filter(similarity(at_most, F.col("buyers"), F.col("others")) >= floor), "related_products")

    # The users of the product with fewer of them are looked up among those of the other.
    fewer = F.col("large") <= F.col("other_large")
    ends = open_pairs.select("product_id", "relacionado", "buyers", "others",
                             F.when(fewer, F.col("product_id")).otherwise(F.col("relacionado")).alias("_from"),
                             F.when(fewer, F.col("relacionado")).otherwise(F.col("product_id")).alias("_to"))
    users = large.select("user_id", F.col("product_id").alias("_from"))
    shared = (ends.join(users, "_from").join(large.select("user_id", F.col("product_id").alias("_to")), ["user_id", "_to"])
              .select("product_id", "relacionado", "buyers", "others", F.lit(1).cast("bigint").alias("n")))
    return (open_pairs.select("product_id", "relacionado", "buyers", "others", F.col("counted").alias("n")).unionByName(shared)
            .groupBy("product_id", "relacionado", "buyers", "others").agg(F.sum("n").alias("common")))
