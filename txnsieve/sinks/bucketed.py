"""A hash-bucketed scratch table that lets a micro-batch look up its keys without a full scan."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.operators.skew import broadcast_if_small
from txnsieve.scratch import cached, create_scratch_dir
from txnsieve.session import limit_listing_parallelism

ROWS_PER_BUCKET = 100_000
MAX_BUCKETS = 2**16


def _bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int").alias("bucket")


@dataclass(frozen=True)
class BucketedRows:
    """Rows partitioned by the hash bucket of ``key``. Partition directories are listed only once."""

    rows: DataFrame
    key: str
    n_buckets: int

    @classmethod
    def write(cls, df: DataFrame, key: str) -> "BucketedRows":
        """Write ``df`` to the shared scratch directory, partitioned by bucket."""
        spark = df.sparkSession
        path = f"{create_scratch_dir(df.sparkSession)}/buckets"
        with cached(df):
            n_buckets = min(
                max(math.ceil(df.count() / ROWS_PER_BUCKET), 1), MAX_BUCKETS
            )
            bucketed_df = df.select("*", _bucket_id(key, n_buckets))
            bucketed_df.repartition("bucket").write.partitionBy("bucket").parquet(path)
        with limit_listing_parallelism(spark):
            return cls(
                spark.read.schema(bucketed_df.schema).parquet(path), key, n_buckets
            )

    def buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to."""
        buckets = (
            keys_df.select(_bucket_id(self.key, self.n_buckets)).distinct().collect()
        )
        return self.rows.filter(
            f"bucket IN ({', '.join(str(row.bucket) for row in buckets) or 'NULL'})"
        ).drop("bucket")

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, which is evaluated several times and should be cached."""
        return self.buckets_of(keys_df).join(
            broadcast_if_small(keys_df.select(self.key).distinct()), self.key, "semi"
        )
