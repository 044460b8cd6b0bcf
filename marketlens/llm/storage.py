"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import shared_dir


#: Makes Spark delete the shuffle files of a query when it ends, not when they are garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of distinct values up to which a column is stored as numbers of a dictionary; hashes of words repeat often.
DICTIONARY = 4 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: what follows reads the files, so a lost executor
    costs its running tasks and nothing upstream. The tables stay until the
    checkpoint folder is emptied, as results may still read them. The shuffles that
    led to a table are deleted once it is written.
    """
    spark = df.sparkSession
    return _write(df, shared_dir(spark, purpose))


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").option("parquet.dictionary.page.size", DICTIONARY).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Stored tables of one computation, deleted once their last reader is done.

    Tables are written as by :func:`stored`. Those not dropped before are deleted when
    the ``with`` block ends, except its results.
    """

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self.drop(*[df for df, _ in self._tables])

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        """``df``, stored until it is dropped."""
        path = shared_dir(df.sparkSession, purpose)
        table = _write(df, path)
        self._tables.append((table, path))
        return table

    def result(self, df: DataFrame, purpose: str) -> DataFrame:
        """``df``, stored for readers after the block."""
        return stored(df, purpose)

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of ``tables``, which nothing reads any more."""
        for table, path in [t for t in self._tables if any(t[0] is gone for gone in tables)]:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._tables = [t for t in self._tables if not any(t[0] is gone for gone in tables)]
