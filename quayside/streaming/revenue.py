"""Revenue per region and day, kept current while raw sales arrive.

Spark's state holds the newest valid version of every sale, chosen as cleaning does.
After each micro-batch the figures are summed anew from that state, so a sale that was
corrected counts only where it now belongs, whatever the order of arrival.

Exactly once: a batch that runs again after a failure starts from the state of the
batch before it and replaces its own figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import newest_first_key
from quayside.operators.clean import clamp_negative, valid_rows
from quayside.schemas import SALES

#: Keyed state needs this store; it keeps what does not fit in memory on disk.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_FIGURES = "region string, sale_date date, sales bigint, revenue decimal(20,2), batch bigint"


def start_revenue(raw_sales: DataFrame, folder: str) -> StreamingQuery:
    """Bring the figures in ``folder`` up to date with all that has arrived, then stop.

    ``raw_sales`` is a stream. A further start with the same folder goes on where
    the last one stopped. Every batch reads the whole state, so batches should not be
    small beside it.
    """
    spark = raw_sales.sparkSession
    version = F.struct(newest_first_key(SALES.version, SALES.tie_break).alias("k"), "region", "sale_date", "amount")
    valid = valid_rows(raw_sales, SALES).where(F.col(SALES.key).isNotNull())
    newest = valid.groupBy(SALES.key).agg(F.min(version).alias("w")).select("w.region", "w.sale_date", "w.amount")

    def store(batch: DataFrame, batch_id: int) -> None:
        revenue = F.sum(F.coalesce("amount", F.lit(0))).cast("decimal(20,2)")
        figures = clamp_negative(batch, "amount").groupBy("region", "sale_date").agg(F.count("*").alias("sales"), revenue.alias("revenue"))
        figures.write.mode("overwrite").parquet(f"{folder}/figures/batch={batch_id}")

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, STATE_STORE)
    try:
        # The query keeps the settings that hold when it starts.
        return (
            newest.writeStream.foreachBatch(store)
            .outputMode("complete")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(provider, before)


def revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The figures after the last batch: region, sale_date, sales, revenue.

    A null amount counts as 0, a negative one too. A region and day whose sales have
    all moved elsewhere has no row.
    """
    figures = spark.read.schema(_FIGURES).parquet(f"{folder}/figures")
    last = figures.agg(F.max("batch")).first()[0]
    return figures.where(F.col("batch") == F.lit(last)).drop("batch")
