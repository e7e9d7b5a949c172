"""Each operator applied to its whole table; every function takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.boilerplate_lines import without_boilerplate
from sluice.llm.decontamination import benchmark_hits
from sluice.llm.embedding_links import embedding_links
from sluice.llm.language_model import score_texts
from sluice.llm.mixture import Mixture
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.periodic_runs import periodic_runs
from sluice.llm.personal_data import KINDS, find_personal_data
from sluice.llm.personal_data import train as train_chain
from sluice.llm.personal_data_lines import labelled_lines
from sluice.llm.ranked_search import ranked_documents
from sluice.llm.repeated_passages import without_repeats
from sluice.llm.shards import assign_shards
from sluice.llm.toxicity import TOXIC_FROM, ToxicityModel, train
from sluice.llm.url_examples import labelled_urls
from sluice.llm.url_filter import Rule, judge_urls
from sluice.llm.url_filter import train as train_urls

URL_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: per vector its number of links and its connected group."""
    return embedding_links(table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, words and rows, with a gapless slot in each."""
    placed = assign_shards(table(spark, folder, "documents").select("doc_id", "text"))
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return placed.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def held_out_label(id_column: str = "doc_id") -> str:
    """Condition for the third of the documents whose labels are kept for testing."""
    return f"crc32(cast({id_column} as string)) % 3 = 1"


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the labels that are not kept for testing."""
    return train(docs, labels.where(f"not ({held_out_label()})"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw a third of the labels."""
    docs = table(spark, folder, "documents")
    scores = toxicity_model(docs, table(spark, folder, "labels")).scores(docs)
    return scores.select("doc_id", F.expr(held_out_label()).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to weights 5, 2 and 1 takes."""
    return Mixture(table(spark, folder, "documents")).taken()


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a language model trained on four fifths of them."""
    return score_texts(table(spark, folder, "documents"), held_out="crc32(cast(doc_id as string)) % 5 = 1")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r.end - r.begin)
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 20 words or more that occur earlier."""
    cut = without_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def line_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that ten sources or more share."""
    return without_boilerplate(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page URL by rules, or by a classifier where none fits."""
    labelled = spark.createDataFrame(labelled_urls(), "url string, blocked boolean")
    return judge_urls(table(spark, folder, "pages"), URL_RULES, train_urls(labelled))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the usual notations, and all spans."""
    lines = spark.createDataFrame(labelled_lines(), "text string, spans array<struct<kind: string, start: int, end: int>>")
    found = find_personal_data(table(spark, folder, "documents"), train_chain(lines))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    usual = F.filter("spans", lambda s: s.usual)
    counts = [F.expr(f"cast(size(filter(spans, s -> s.usual and s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(usual), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the one that repeats most, and digests of all runs and of the text without repeats."""
    runs = periodic_runs(docs)
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("order"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return runs.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
