"""Keys of append-only tables, stored in hash buckets for insert-if-absent loads.

A load must know which keys its target holds.  Joined with the target itself,
all stored keys are read and shuffled every time.  A key table holds them once,
in files per hash bucket, so only the new rows move to the buckets.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chanlake import storage
from chanlake.schemas import INDEXED_LOADS


class KeyTable:
    """The ``key`` columns of all committed rows of the append-only table in folder ``source``.

    Which loads are covered is recorded after their keys are written: keys
    written twice do no harm, and a load whose keys are missing is added before
    the next reading.  The number of ``buckets`` is fixed with the first load.
    """

    def __init__(self, spark: SparkSession, source: str, schema: StructType, key: tuple[str, ...], buckets: int):
        self.spark, self.source, self.key, self.buckets = spark, source, list(key), buckets
        self.schema = StructType([schema[name] for name in key])
        self.path = f"{source}_keys/{'-'.join(key)}-{buckets}"
        self.name = "keys_" + hashlib.sha256(self.path.encode()).hexdigest()[:24]
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in self.schema)
        location = f"{self.path}/keys".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                  f"CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS LOCATION '{location}'")

    def add_missing(self) -> None:
        """Write the keys of loads that were committed since the last call."""
        indexed = storage.read_loads(self.spark, f"{self.path}/loads", INDEXED_LOADS)
        missing = sorted(set(storage.committed(self.spark, self.source)) - {row.load for row in indexed.collect()})
        if missing:
            rows = storage.read_loads(self.spark, self.source, self.schema, only=missing)
            rows.repartition(self.buckets, *self.key).write.insertInto(self.name)
            covered = self.spark.createDataFrame([(load,) for load in missing], INDEXED_LOADS)
            storage.append_load(covered.coalesce(1), f"{self.path}/loads", "indexed")

    def read(self) -> DataFrame:
        """All keys, some perhaps more than once; a join on them leaves them where they are."""
        self.add_missing()
        return self.spark.table(self.name)
