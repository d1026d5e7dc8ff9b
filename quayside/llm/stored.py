"""Write an intermediate table to the shared folder and read it back."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quayside.session import fresh_workspace

#: Deletes the shuffle files of a statement as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Where each table lies that this process has stored.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """The rows of ``df`` as a Parquet table in the cluster's shared folder.

    Cuts the lineage: a lost executor costs a reread of files, not the steps
    before. Nothing reads the shuffle files of the write again, so Spark frees
    them at once. Only the columns that later steps use are read back.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_workspace(spark, label)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned, once all that was made from them is stored."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
