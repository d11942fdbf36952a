"""From raw documents to token ids: quality, boilerplate, near-duplicates, benchmark text.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written as Parquet
and read again before the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import queries
from panelcast.session import work_path

STAGES = [
    ("quality classifier", queries.keep_good_text),
    ("line dedup", queries.drop_boilerplate_lines),
    ("SimHash near-dedup", queries.keep_one_of_near_duplicates),
    ("benchmark decontamination", queries.drop_benchmark_documents),
    ("byte-level BPE", queries.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`; returns the last one's table."""
    docs = queries.table(spark, sf_dir, "documents")
    path = work_path(spark, "corpus", sf_dir, fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
