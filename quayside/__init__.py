"""quayside: incremental warehouse ELT as Spark DataFrame jobs.

Weekly CSV deliveries land in a folder, are appended untransformed to raw
tables, validated and reduced to the newest version of each record, upserted
into clean tables with a timestamp guard, joined into a denormalised mart and
read through a region row policy. Every table keeps its history as commits,
so it can be read, cloned or restored as it stood at an earlier time.
"""

__version__ = "0.1.0"
