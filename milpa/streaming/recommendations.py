"""Products that users may want next, kept current on the message stream.

Each batch adds what is new: who bought which product for the first time, how many buyers that gives a product,
and how many buyers two products have in common. Recommendations follow from these tables and are
renewed as a whole once the batch has been added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milpa.operators.related import similarity
from milpa.streaming.ingest import write_batch
from milpa.streaming.layers import LayeredTable, Versions, newest_version, read_layers


def product_similarity(common: DataFrame, sizes: DataFrame) -> DataFrame:
    """``similitud`` of products in both directions: buyers they have in common over those of either.

    ``common(product_id, relacionado, compradores_comunes)`` has each pair once; ``sizes(product_id, _buyers)`` counts
    the buyers of each product.
    """
    pairs = (common.join(sizes, "product_id")
             .join(sizes.select(F.col("product_id").alias("relacionado"), F.col("_buyers").alias("_others")), "relacionado")
             .withColumn("similitud", similarity(F.col("compradores_comunes"), F.col("_buyers"), F.col("_others"))))
    sides = F.array(F.struct(F.col("product_id").alias("product_id"), F.col("relacionado").alias("relacionado")),
                    F.struct(F.col("relacionado").alias("product_id"), F.col("product_id").alias("relacionado")))
    return pairs.select(F.inline(sides), "compradores_comunes", "similitud")


def recommended(bought: DataFrame, similar: DataFrame, k: int = 5) -> DataFrame:
    """For each user in ``bought(user_id, product_id)``, the ``k`` products most similar to one they have.

    ``similar`` has both directions of every pair, as :func:`product_similarity` gives them. Of a product's neighbours,
    a user who owns n products can only need the first n + k - 1: the others come after ``k`` that are still to buy.
    """
    order = [F.desc("similitud"), F.desc("compradores_comunes")]
    ranked = similar.withColumn("_rank", F.row_number().over(Window.partitionBy("product_id").orderBy(*order, "relacionado")))
    owned = bought.join(bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("_owned")), "user_id")
    near = (owned.join(ranked, "product_id").filter(F.col("_rank") < F.col("_owned") + k)
            .withColumnRenamed("relacionado", "recomendado"))
    best = Window.partitionBy("user_id", "recomendado").orderBy(*order, "product_id")
    place = Window.partitionBy("user_id").orderBy(*order, "recomendado")
    return (near.join(bought.withColumnRenamed("product_id", "recomendado"), ["user_id", "recomendado"], "left_anti")
            .withColumn("_best", F.row_number().over(best)).filter("_best = 1")
            .withColumn("posicion", F.row_number().over(place)).filter(F.col("posicion") <= k)
            .select("user_id", "posicion", "recomendado", F.col("product_id").alias("por_producto"), "compradores_comunes",
                    F.col("similitud").alias("puntaje")))


def _summed(*keys: str):
    return lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def recommendation_updates(path: str, k: int = 5):
    """A step for :func:`~milpa.streaming.ingest.write_batch` that renews the recommendations under ``path``."""
    bought = LayeredTable(f"{path}/bought")
    buyers, common = LayeredTable(f"{path}/buyers", _summed("product_id")), LayeredTable(f"{path}/common", _summed("product_id", "relacionado"))
    versions = Versions(f"{path}/recommendations")

    def update(fresh: DataFrame, batch_id: int) -> None:
        spark = fresh.sparkSession
        new = fresh.filter("user_id IS NOT NULL AND product_id IS NOT NULL").select("user_id", "product_id").distinct()
        before = read_layers(spark, f"{path}/bought", before=batch_id)
        if before is not None:
            new = new.join(before, ["user_id", "product_id"], "left_anti")
        new = new.persist()
        try:
            bought.add(new, batch_id)
            buyers.add(new.select("product_id", F.lit(1).alias("n")), batch_id)
            other = new.withColumnRenamed("product_id", "relacionado")
            pairs = new.join(other, "user_id").filter("product_id < relacionado").select("product_id", "relacionado")
            if before is not None:
                old = before.join(other, "user_id")
                pairs = pairs.unionByName(old.select(F.least("product_id", "relacionado").alias("product_id"),
                                                     F.greatest("product_id", "relacionado").alias("relacionado")))
            common.add(pairs.withColumn("n", F.lit(1)), batch_id)
        finally:
            new.unpersist()

        def now(name: str) -> DataFrame:
            return read_layers(spark, f"{path}/{name}", before=batch_id + 1)

        counts = _summed("product_id", "relacionado")(now("common")).withColumnRenamed("n", "compradores_comunes")
        sizes = _summed("product_id")(now("buyers")).withColumnRenamed("n", "_buyers")
        recommended(now("bought"), product_similarity(counts, sizes), k).write.mode("overwrite").parquet(versions.folder(batch_id))
        versions.written_now(spark, batch_id)

    return update


def recommend(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
              trigger: str = "1 minute") -> StreamingQuery:
    """Ingest a stream of raw messages under ``path`` and keep recommendations there current."""
    step = write_batch(f"{path}/sales", recommendation_updates(path))
    writer = messages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def current_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished recommendations."""
    return spark.read.parquet(f"{path}/recommendations/version={newest_version(spark, f'{path}/recommendations')}")
