"""Global shuffle of a corpus into shards of equal row counts, in two passes.

The first pass scatters the rows uniformly into buckets that fit in memory, by a
seeded hash. The second shuffles each bucket (Fisher-Yates) and writes it. Read in
bucket order, the rows form one random sequence, which is dealt to the shards in
turn: their row counts differ by one at most, and each shard is a random sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spanforge.llm.columns import beside
from spanforge.operators.lookup import small_side
from spanforge.session import work_dir

#: Text bytes of a bucket. A task holds one at a time, in several copies on its way to Python and back.
BUCKET_BYTES = 4 << 20


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    Only ``text`` is needed, to size the buckets; all columns come back, but existing
    ones called ``shard`` or ``slot`` are replaced. Nulls and repeated rows are rows
    like any other. A row's place depends on the seed and on its position in the input,
    so equal rows scatter too, and a bucket cannot outgrow the others. The shuffled
    rows are written to the session's shared folder first, and the result reads them
    there, so it stays the same however often tasks are repeated.
    """
    docs = docs.drop("shard", "slot")
    clashing = [c for c in docs.columns if c.startswith("_") or "." in c]
    return beside(docs, clashing, lambda rows: _shuffled(rows, shards, seed))


def _shuffled(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    names = docs.columns

    def permute(group: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # workers are reused, and keep what earlier groups took
        bucket = group.column("_bucket")[0].as_py()
        order = np.random.Generator(np.random.PCG64([seed, bucket])).permutation(len(group))
        return group.take(np.argsort(group.column("_row").to_numpy())[order]).drop(["_row"]).append_column("_place", pa.array(np.arange(len(group))))

    placed = (
        docs.withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_bucket", F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(buckets)))
        .groupBy("_bucket")
    )
    schema = StructType([*docs.schema, StructField("_bucket", LongType()), StructField("_place", LongType())])
    folder = work_dir(spark, "shuffle")
    placed.applyInArrow(permute, schema).write.parquet(folder)
    written = spark.read.parquet(folder)
    sizes = written.groupBy("_bucket").count().orderBy("_bucket").collect()  # one row per bucket
    starts = np.concatenate([[0], np.cumsum([r["count"] for r in sizes])]).tolist()
    begin = spark.createDataFrame(
        [(r["_bucket"], s) for r, s in zip(sizes, starts)], "_bucket long, _start long"
    )
    place = F.col("_start") + F.col("_place")
    return written.join(small_side(begin), "_bucket").select(
        *(F.col(f"`{n}`") for n in names),
        F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
        F.floor(place / shards).cast("long").alias("slot"),
    )


def run_shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table in 16 shards: size, checksum and place of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shuffled_shards(docs).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
