"""Removal of lines that many sites share, such as menus, notices and licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line found on so many different sites is boilerplate.
MIN_SITES = 10
#: Sketches hold 2**10 registers; their estimates are off by about 2.6 % (one standard error).
LOG_REGISTERS, ERROR = 10, 0.026


def _line_keys(line: Column) -> tuple[Column, Column]:
    line = F.trim(line)
    return F.xxhash64(line), F.xxhash64(F.lit(1), line)


def boilerplate(docs: DataFrame, text_column: str = "text", site_column: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Keys (``h1``, ``h2``) of the lines that occur on ``min_sites`` different sites or more.

    Lines are compared without surrounding spaces; blank lines don't count,
    nor do rows without a site.  HyperLogLog sketches of the sites are merged
    per line; where an estimate is within five standard errors of the
    threshold, the sites are counted exactly.
    """
    lines = docs.select(F.explode(F.split(text_column, "\n")).alias("line"), F.col(site_column).cast("string").alias("site"))
    lines = lines.where("trim(line) <> '' and site is not null")
    h1, h2 = _line_keys(F.col("line"))
    lines = lines.select(h1.alias("h1"), h2.alias("h2"), "site")
    # A line can't have more sites than occurrences, which spares most lines a sketch.
    often = lines.groupBy("h1", "h2").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites).select("h1", "h2")
    repeated = lines.join(often, ["h1", "h2"], "left_semi")
    spread = repeated.groupBy("h1", "h2").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites"))
    margin = max(1.0, 5 * ERROR * min_sites)
    near = spread.where(F.abs(F.col("sites") - min_sites) <= margin).select("h1", "h2")
    exact = repeated.join(near, ["h1", "h2"], "left_semi").distinct().groupBy("h1", "h2").agg(F.count("*").alias("sites"))
    clear = spread.where(F.col("sites") > min_sites + margin)
    return clear.select("h1", "h2").union(exact.where(F.col("sites") >= min_sites).select("h1", "h2"))


def without_boilerplate(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", site_column: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Each document without the lines that ``boilerplate`` finds.

    Returns the id, ``n_lines`` (blank ones included), ``n_removed`` and
    ``text`` (the remaining lines, unchanged and in order), one row per input
    row.  A null text has no lines and stays null; a document of boilerplate
    alone becomes empty.  Documents without a site or an id lose boilerplate
    lines too.
    """
    # Rows are told apart by id and text, as ids may be missing; rows equal in both lose the same lines.
    row = F.xxhash64(id_column, text_column), F.xxhash64(text_column, id_column)
    source = docs.select(F.col(id_column).alias("doc"), row[0].alias("r1"), row[1].alias("r2"), F.col(text_column).alias("text"), F.col(site_column).alias("site"))
    h1, h2 = _line_keys(F.col("line"))
    lines = source.select("r1", "r2", F.explode(F.split("text", "\n")).alias("line")).select("r1", "r2", h1.alias("h1"), h2.alias("h2"))
    found = lines.join(boilerplate(source, "text", "site", min_sites), ["h1", "h2"]).groupBy("r1", "r2").agg(F.collect_set("h1").alias("drop"))
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("drop", F.xxhash64(F.trim(x))))
    joined = source.drop("site").join(found, ["r1", "r2"], "left")
    whole = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long")
    cleaned = joined.select("doc", whole.alias("n_lines"), F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"), F.when(F.col("drop").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size(kept)).cast("long").alias("n_removed"))
    return cleaned.select(F.col("doc").alias(id_column), "n_lines", "n_removed", "text")
