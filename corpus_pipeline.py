"""Preparation of a training corpus: from raw documents to balanced shards.

Each stage takes the session, the documents that the stage before kept, and
the folder of the tables, and returns documents with the same columns; the
last adds where each document goes.  The first numbers the rows in one more
column, the last one, by which later stages tell them apart, since ids may be
missing or repeated; mixing, the last to need the numbers, drops them.  Between stages the documents are written
as Parquet, so a stage that fails is repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontamination import benchmark_hits
from sluice.llm.mixture import Mixture
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.queries import table, toxicity_model
from sluice.llm.shards import assign_shards
from sluice.llm.toxicity import TOXIC_FROM
from sluice.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    scores = toxicity_model(docs, table(spark, sf_dir, "labels")).scores(rows, id_column="row")
    key = "row_key"
    while key in {c.lower() for c in docs.columns}:
        key += "_"
    return scores.where(f"score < {TOXIC_FROM}").select("row.*", F.monotonically_increasing_id().alias(key))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    key = docs.columns[-1]
    groups = near_duplicates(docs, id_column=key).join(docs.select(key, "doc_id"), key)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = groups.groupBy("class_id").agg(first.alias("first")).select(f"first.{key}")
    return docs.join(kept, key, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    key = docs.columns[-1]
    leaks = benchmark_hits(docs, table(spark, sf_dir, "benchmark"), id_column=key).where("size(hits) > 0")
    return docs.join(leaks, key, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The whole documents, as often as a mix of the sources to their weights takes them."""
    key = docs.columns[-1]
    return Mixture(docs, whole=True, key_column=key).documents(docs).drop(key)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their size, shard and slot."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send the table ``documents`` through all stages."""
    docs = table(spark, sf_dir, "documents")
    folder = shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
