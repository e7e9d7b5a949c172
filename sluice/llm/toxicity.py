"""Toxicity scores from weak supervision.

Voters are lists of insulting words, one for each kind of insult, writing
patterns such as shouting, people's labels, where there are any, and panels that
share out the terms (words and word stems) which texts labelled as toxic use far
more than others.  A generative label model estimates from how the votes on
labelled and other texts agree how often each voter fires on toxic and on clean
ones, discounts voters that repeat each other, and gives every text a
probability.  A linear classifier on the terms learns these probabilities and
scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.logistic import Features, fit
from sluice.llm.texts import hash_spans, split_words, text_bytes, text_slices
from sluice.session import materialize

#: Labels used, and texts that the classifier learns from, at most (about); the choice is by hash.
MAX_LABELLED = 24_000
#: A term is a whole word or the first bytes of a longer one.
STEMS = (4, 6)
MAX_TERMS = 2048
#: Terms need so many toxic texts, as a number and as a share of the toxic ones
#: (so that copies of one text don't make its words toxic), and so pure a use.
MIN_TEXTS, MIN_SHARE, MIN_PURITY = 3, 0.02, 0.95
PANELS = 16
TOXIC_FROM = 0.7

PATTERNS = {
    "shouting": r"\b[A-Z]{4,}(\s+[A-Z]{4,}){2}",
    "masked word": r"\b[A-Za-z]+[*#@$]{2,}[A-Za-z]*",
    "heaped marks": r"[!?]{3,}",
    "called stupid": r"(?i)\b(idiots?|morons?|stupid|dumb(ass)?|fools?|imbeciles?|cretins?|dunces?|halfwits?|brainless)\b",
    "called worthless": r"(?i)\b(worthless|losers?|pathetic|useless|failures?|nobod(y|ies)|good-for-nothing|wimps?)\b",
    "called vile": r"(?i)\b(scum(bags?)?|trash|garbage|filth(y)?|vermin|parasites?|pigs?|rats?|maggots?|sewer)\b",
    "contempt": r"(?i)\b(disgust(ing)?|disgrace|despise|hate|loathe|revolting|repulsive|sickening|vile|nasty)\b",
    "mockery": r"(?i)\b(clowns?|jokers?|freaks?|weirdos?|creeps?|laughing-stock|buffoons?|jerks?)\b",
    "threat": r"(?i)\b(kill|die|hurt|burn|beat|smash|destroy|rot)\s+(you|him|her|them|yourself|in hell)\b",
    "German insult": r"(?i)\b(idioten|dummk(o|ö)pfe?|trottel|versager|abschaum|arschl(o|ö)cher|arschloch|schwachkopf|widerlich)\b",
    "French insult": r"(?i)\b(imb(e|é)ciles?|cr(e|é)tins?|connards?|ordures?|abrutis?|minables?|salauds?)\b",
    "Spanish insult": r"(?i)\b(est(u|ú)pid[oa]s?|imb(e|é)cil(es)?|basuras?|in(u|ú)til(es)?|asqueros[oa]s?|pendej[oa]s?|cabr(o|ó)n)\b",
    "direct address": r"(?i)\b(you|your)\s+(are|re|all)\s+(a|an|the|so|such)\b",
}


def text_terms(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in the column ``text``, repeats included, and the text of each."""
    data, offsets = text_bytes(texts.column("text"))
    words = split_words(data, offsets)
    marks = np.isin(data[words.end - 1], np.frombuffer(b".,;:!?\"')", np.uint8)) & (words.end - words.start > 1)
    end = words.end - marks
    owner = words.owner
    long = [end - words.start > size for size in STEMS]
    whole, *stems = hash_spans(data, words.start, end, *(np.minimum(words.start + size, end) for size in STEMS))
    stems = [(stem + np.uint64(k + 1))[use] for k, (stem, use) in enumerate(zip(stems, long, strict=True))]
    return np.concatenate([whole, *stems]), np.concatenate([owner, *(owner[use] for use in long)])


@dataclass(frozen=True)
class Lexicon:
    """A set of terms; ``codes`` are their hashes in order."""

    codes: np.ndarray

    def find(self, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The texts and numbers of the terms that each text contains, each once."""
        codes, owner = text_terms(texts)
        likely = np.zeros(1 << 16, dtype=bool)
        likely[self.codes >> np.uint64(48)] = True
        use = np.flatnonzero(likely[codes >> np.uint64(48)])
        place = np.minimum(np.searchsorted(self.codes, codes[use]), max(0, len(self.codes) - 1))
        hit = self.codes[place] == codes[use] if len(self.codes) else np.zeros(0, dtype=bool)
        pairs = np.unique(owner[use[hit]] * max(1, len(self.codes)) + place[hit])
        return pairs // max(1, len(self.codes)), pairs % max(1, len(self.codes))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, term = self.lexicon.find(part)
                z = np.bincount(owner, self.weights[term], part.num_rows) + self.bias
                yield pa.record_batch([part.column("doc"), pa.array(1 / (1 + np.exp(-np.clip(z, -40, 40))))], ["doc", "score"])

    def scores(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Score every whole text between 0 and 1; returns the id and ``score``, one row per input row.

        A null text and an empty one score as a text without any known term.
        """
        texts = docs.select(F.col(id_column).alias("doc"), F.lower(text_column).alias("text"))
        kind = texts.schema["doc"].dataType.simpleString()
        return texts.mapInArrow(self._score, f"doc {kind}, score double").withColumnRenamed("doc", id_column)


def label_model(votes: np.ndarray, prior: float, rounds: int = 100) -> np.ndarray:
    """Probability that each text is toxic, from votes (texts by voters, 0 or 1) and the usual share of toxic texts.

    Expectation maximisation over each voter's rates of firing on toxic and on
    clean texts, starting from the texts on which two voters agree.  A voter that doesn't fire abstains, as many know only one
    language; a text on which none fires counts as one more vote.
    Voters that fire together within a class are discounted by the root of the
    sum of their correlations.
    """
    fired = votes.sum(axis=1)
    quiet = fired == 0
    belief = np.where(fired > 1, 0.9, 0.1 * fired)
    for _ in range(rounds):
        toxic, clean = belief.sum(), (1 - belief).sum()
        on_toxic = (belief @ votes + 0.5) / (toxic + 1)
        on_clean = np.minimum(((1 - belief) @ votes + 0.05) / (clean + 1), on_toxic)
        off = votes - np.outer(belief, on_toxic) - np.outer(1 - belief, on_clean)
        spread = np.sqrt((off * off).sum(axis=0) + 1e-9)
        together = np.clip((off.T @ off) / np.outer(spread, spread), 0, 1)
        worth = 1 / np.sqrt(np.maximum(1.0, together.sum(axis=1)))
        silence = np.log(((belief @ quiet + 0.5) / (toxic + 1)) / (((1 - belief) @ quiet + 0.5) / (clean + 1)))
        odds = votes @ (worth * np.log(on_toxic / on_clean)) + quiet * silence + np.log(prior / (1 - prior))
        belief = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
    return belief


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            codes, owner = text_terms(part)
            order = np.lexsort((owner, codes))
            codes, owner = codes[order], owner[order]
            new = np.ones(len(codes), dtype=bool)
            new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
            codes, toxic = codes[new], part.column("toxic").to_numpy()[owner[new]]
            first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]) != 0)
            total = np.diff(np.append(first, len(codes)))
            bad = np.add.reduceat(toxic, first) if len(first) else np.zeros(0, np.int64)
            yield pa.record_batch([pa.array(codes[first].view(np.int64)), pa.array(bad.astype(np.int64)), pa.array(total)], ["code", "toxic", "texts"])


def _find_terms(lexicon: Lexicon, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            owner, term = lexicon.find(part)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=part.num_rows))])
            terms = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(term.astype(np.int32)))
            yield pa.record_batch([part.column("votes"), terms], ["votes", "terms"])


def train(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", most: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from texts of ``docs``, some of which ``labelled`` marks as toxic (1) or not (0).

    At most ``most`` labelled ids are used, and other texts are added up to about
    ``most`` together, which bounds all that reaches the driver.  Null ids,
    labels and texts are ignored.  Without labels of both kinds every text
    scores the share of toxic ones (0 for an empty table).
    """
    labels = labelled.select(F.col(id_column).alias("doc"), F.col(label_column).cast("long").alias("toxic")).dropna()
    labels = labels.groupBy("doc").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc"), "doc").limit(most)
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("raw")).where("raw is not null").join(F.broadcast(labels), "doc", "left")
    every, total, toxic = (int(x or 0) for x in texts.agg(F.count("*"), F.count("toxic"), F.sum("toxic")).first())
    if not 0 < toxic < total:
        share = min(max(toxic / max(1, total), 1e-6), 1 - 1e-6)
        return ToxicityModel(Lexicon(np.zeros(0, np.uint64)), np.zeros(0), float(np.log(share / (1 - share))))

    others = min(1.0, (most - total) / max(1, every - total))
    sample = texts.where(F.col("toxic").isNotNull() | (F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) < int(1_000_000 * others)))
    fires = [*(F.col("raw").rlike(p) for p in PATTERNS.values()), F.coalesce(F.col("toxic") == 1, F.lit(False))]
    votes = sum((F.when(fired, 1 << k).otherwise(0) for k, fired in enumerate(fires)), F.lit(0))
    sample = materialize(sample.select(F.lower("raw").alias("text"), "toxic", votes.alias("votes")))

    counts = sample.where("toxic is not null").mapInArrow(_count_terms, "code long, toxic long, texts long")
    counts = counts.groupBy("code").agg(F.sum("toxic").alias("bad"), F.sum("texts").alias("all"))
    share = toxic / total
    clean = F.col("all") - F.col("bad")
    gain = 2 * (F.col("bad") * F.log(F.col("bad") / (F.col("all") * share)) + F.when(clean > 0, clean * F.log(clean / (F.col("all") * (1 - share)))).otherwise(0))
    usual = max(MIN_TEXTS, toxic * MIN_SHARE)
    terms = counts.where((F.col("bad") >= usual) & (F.col("bad") >= max(MIN_PURITY, share) * F.col("all"))).withColumn("gain", gain)
    codes = [r["code"] for r in terms.orderBy(F.desc("gain"), "code").limit(MAX_TERMS).collect()]
    lexicon = Lexicon(np.sort(np.array(codes, dtype=np.int64).view(np.uint64)))

    found = sample.select("text", "votes").mapInArrow(partial(_find_terms, lexicon), "votes int, terms array<int>").toArrow().combine_chunks()
    lists = found.column("terms").combine_chunks()
    owner = np.repeat(np.arange(found.num_rows), np.diff(lists.offsets.to_numpy()))
    term = lists.flatten().to_numpy()
    panels = np.zeros((found.num_rows, PANELS))
    panels[owner, term % PANELS] = 1
    belief = label_model(np.hstack([panels, found.column("votes").to_numpy()[:, None] >> np.arange(len(fires)) & 1]), share)
    model = fit(Features(found.num_rows, owner, term, np.ones(len(term))), belief, max(1, len(codes)), rounds=600, rate=1.0)
    return ToxicityModel(lexicon, model.weights, model.bias)
