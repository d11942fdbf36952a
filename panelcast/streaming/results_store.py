"""The current results table kept up to date batch by batch, exactly once.

Layout under the store's folder (which must be shared by all executors):

    v=<batch_id>/          current rows after that batch, partitioned by year
    quarantine/batch=<id>/ rejected rows of the batch with their reason codes
    changed/batch=<id>/    entities whose current rows changed in the batch
    _commits/batch=<id>/   commit record, written last

A batch is visible only once its commit record exists. Replaying a batch id
that is already committed does nothing; replaying an uncommitted one overwrites
its partial output. Structured Streaming's `foreachBatch` hands the same batch
id again after a restart, so the pair gives exactly-once application.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import ingest as ing
from panelcast.sources.schemas import EXAM_COLUMNS, EXAM_RESULTS
from panelcast.spec import ENTITY, NATURAL_KEY


class ResultsStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def last_committed(self) -> int | None:
        try:
            df = self.spark.read.json(f"{self.root}/_commits")
        except AnalysisException:
            return None
        if "batch" not in df.columns:
            return None
        r = df.agg(F.max("batch")).first()[0]
        return None if r is None else int(r)

    def current(self) -> DataFrame:
        last = self.last_committed()
        if last is None:
            return self.spark.createDataFrame([], EXAM_RESULTS)
        return (self.spark.read.schema(EXAM_RESULTS).parquet(f"{self.root}/v={last}")
                .select(*EXAM_COLUMNS))

    def quarantine(self) -> DataFrame:
        last = self.last_committed()
        if last is None:
            return self.spark.createDataFrame([], EXAM_RESULTS).withColumn(
                "reasons", F.array().cast("array<string>"))
        return self.spark.read.parquet(f"{self.root}/quarantine").where(F.col("batch") <= last)

    def changed_entities(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/changed/batch={batch_id}")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch; returns False when the batch was already committed."""
        last = self.last_committed()
        if last is not None and batch_id <= last:
            return False
        stored = self.current()
        good, bad = ing.split_valid(batch.select(*EXAM_COLUMNS))
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        merged = ing.keep_latest(stored.unionByName(good))
        merged.write.mode("overwrite").partitionBy("year").parquet(f"{self.root}/v={batch_id}")
        new = (self.spark.read.schema(EXAM_RESULTS).parquet(f"{self.root}/v={batch_id}")
               .select(*EXAM_COLUMNS))
        # Entities with a row that is new or different from the stored one.
        rest = [c for c in EXAM_COLUMNS if c not in NATURAL_KEY]
        n = new.select(*NATURAL_KEY, F.struct(*rest).alias("_n"))
        o = stored.select(*NATURAL_KEY, F.struct(*rest).alias("_o"))
        changed = (n.join(o, list(NATURAL_KEY), "left")
                   .where(~F.col("_n").eqNullSafe(F.col("_o")))
                   .select(*ENTITY).distinct())
        changed.write.mode("overwrite").parquet(f"{self.root}/changed/batch={batch_id}")
        (self.spark.createDataFrame([(batch_id,)], "committed long")
         .write.mode("overwrite").json(f"{self.root}/_commits/batch={batch_id}"))
        return True

