"""Revenue kept by a stream equals that of the cleaned sales, however the rows arrive."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from quayside.operators.clean import clean_sales
from quayside.plans import jobs
from quayside.schemas import RAW_SALES
from quayside.session import fresh_workspace
from quayside.streaming.revenue import revenue, start_revenue


def expected(raw):
    amount = F.sum(F.coalesce("amount", F.lit(0))).cast("decimal(20,2)")
    return rows_of(clean_sales(raw).groupBy("region", "sale_date").agg(F.count("*"), amount))


def arrivals(spark, folder):
    return spark.readStream.schema(RAW_SALES).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_same_figures_as_the_clean_table(spark, scale):
    found = jobs.stream_daily_revenue(spark, data_dir(scale))
    assert found.columns == ["region", "sale_date", "sales", "revenue"]
    assert_same_rows(rows_of(found), expected(jobs.read_table(spark, data_dir(scale), "raw_sales")))


def test_late_repeated_and_interrupted_batches(spark):
    raw = jobs.read_table(spark, data_dir("odd"), "raw_sales").limit(3000).checkpoint()
    source, folder = f"{fresh_workspace(spark, 'arrivals')}", fresh_workspace(spark, "revenue")
    # Newest loads first, and the first part once more at the end.
    newest = F.col("load_time") >= F.lit("2025-11-01").cast("timestamp_ntz")
    for part in (raw.where(newest), raw.where(~newest), raw.where(newest)):
        part.coalesce(1).write.mode("append").parquet(source)
        start_revenue(arrivals(spark, source), folder).awaitTermination()
    assert_same_rows(rows_of(revenue(spark, folder)), expected(raw))


def test_a_corrected_sale_leaves_its_earlier_region(spark):
    source, folder = fresh_workspace(spark, "arrivals"), fresh_workspace(spark, "revenue")
    row = "1L sale_id, 2L customer_id, 3L product_id, 4L store_id, date'2025-01-02' sale_date, {}BD amount, 0.1BD discount_applied, '{}' region, 'web' data_source, timestamp_ntz'2025-01-0{} 00:00:00' last_updated, 'f' file_name, timestamp_ntz'2025-02-01 00:00:00' load_time"
    for amount, region, day in (("5.00", "Asia", 3), ("7.00", "Europe", 4), ("9.00", "Asia", 2)):
        spark.sql("select " + row.format(amount, region, day)).selectExpr(*(f"cast({f.name} as {f.dataType.simpleString()}) {f.name}" for f in RAW_SALES)).write.mode("append").parquet(source)
        start_revenue(arrivals(spark, source), folder).awaitTermination()
    assert [(r.region, r.sales, str(r.revenue)) for r in revenue(spark, folder).collect()] == [("Europe", 1, "7.00")]


def test_spark_itself_keeps_the_newest_versions(spark):
    source, folder = fresh_workspace(spark, "arrivals"), fresh_workspace(spark, "revenue")
    jobs.read_table(spark, data_dir("sf0.001"), "raw_sales").write.parquet(source)
    query = start_revenue(arrivals(spark, source), folder)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Python" not in plan
