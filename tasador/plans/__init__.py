"""Named jobs over the advert tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily, except for
jobs whose purpose is to write a layer: those write a new snapshot in the
shared folder (``spark.checkpoint.dir``) and return the stored result.
"""
