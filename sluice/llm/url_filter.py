"""URL filter: fixed rules for hosts and paths, and a classifier for the URLs that no rule decides.

The classifier is a logistic regression on hashed character n-grams of the
host and the path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.logistic import Features, Linear, fit
from sluice.llm.texts import mix, text_bytes, text_slices

SIZE = 1 << 18
GRAMS = (2, 3, 4, 5)
#: Labelled URLs used for training at most; a table with more rows gives those with the lowest hashes.
MAX_LABELLED = 20_000
BLOCK_FROM = 0.7

_STEP = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, on paths that start with ``path``."""

    verdict: str
    text: str

    @property
    def host(self) -> str:
        return self.text.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.text.partition("/")[2]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for a null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, null where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.text).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _grams(batch: pa.RecordBatch) -> Features:
    """Hashed n-grams of the columns ``host`` and ``path``, each URL's values scaled to length 1."""
    owners, codes = [], []
    for place, name in enumerate(("host", "path")):
        data, offsets = text_bytes(batch.column(name))
        owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        code = np.full(len(data), place + 1, dtype=np.uint64)
        for n in range(1, max(GRAMS) + 1):
            if len(data) < n:
                break
            code = mix(code[: len(data) - n + 1] * _STEP + data[n - 1 :])
            if n in GRAMS:
                whole = owner[: len(code)] == owner[n - 1 :]
                owners.append(owner[: len(code)][whole])
                codes.append((code[whole] % np.uint64(SIZE)).astype(np.int64))
    owner, code = np.concatenate([np.zeros(0, np.int64), *owners]), np.concatenate([np.zeros(0, np.int64), *codes])
    key = np.unique(owner * SIZE + code)
    owner, index = key // SIZE, key % SIZE
    return Features(batch.num_rows, owner, index, 1 / np.sqrt(np.bincount(owner, minlength=batch.num_rows))[owner])


def train(labelled: DataFrame, url_column: str = "url", blocked_column: str = "blocked", most: int = MAX_LABELLED) -> Linear:
    """Fit the classifier to a small table of URLs and whether each is to be blocked.

    Rows with a null are ignored.  Only ``most`` distinct URLs are used; both
    classes weigh the same.  Without labelled rows of both classes every URL
    gets the share of blocked ones, 0.5 for an empty table.
    """
    rows = labelled.select(F.col(url_column).alias("url"), F.col(blocked_column).cast("double").alias("blocked")).dropna().groupBy("url").agg(F.avg("blocked").alias("blocked"))
    host, path = url_parts(F.col("url"))
    rows = rows.select(host.alias("host"), path.alias("path"), "blocked", F.xxhash64("url").alias("order"), "url").orderBy("order", "url").limit(most)
    table = rows.select("host", "path", "blocked").toArrow().combine_chunks()
    if not table.num_rows:
        return Linear(0.0, np.zeros(SIZE, dtype=np.float32))
    batch = table.to_batches()[0]
    target = batch.column("blocked").to_numpy()
    share = np.clip(target.mean(), 1e-9, 1 - 1e-9)
    return fit(_grams(batch), target, SIZE, weight=np.where(target > 0.5, 1 / share, 1 / (1 - share)))


def _score(model: Linear, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "host", "path", limit=1 << 19):
            yield pa.record_batch([*part.columns, pa.array(model.probability(_grams(part)))], [*part.schema.names, "blocked"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: Linear, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every URL by the longest fitting rule, or else by the classifier.

    Returns the id, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` (``allow`` or ``block``) and ``blocked``, the classifier's
    probability.  A null URL, or one without ``://``, has an empty host and
    path, fits no rule and gets the classifier's verdict.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).select("id", host.alias("host"), path.alias("path"))
    kind = parts.schema["id"].dataType.simpleString()
    scored = parts.mapInArrow(partial(_score, model), f"id {kind}, host string, path string, blocked double")
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("blocked") >= BLOCK_FROM, "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_column), "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "blocked")
