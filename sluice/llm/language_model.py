"""Text scores from a maximum-entropy language model with hashed context features.

A word's probability is factored into its class and the word within the class:

    P(word | context) = P(class | context) * P(word | class, context)

Classes pair the kind of document that a word is typical of with how frequent
it is; inside its class a word has a hashed place.  Class and place are chosen
digit by digit, each digit by a softmax over hashed features of the two words
before (each alone, the pair, and the one further back as a skip feature)
together with the digits chosen so far.  A feature's value for an option is how
much likelier the option is after it than usual, by counts over the training
text; its weight depends on how often it was seen.  The weights are trained on
the whole training text by gradients that Spark adds up: each half of the
documents in turn is judged by the counts of the other half, and the counts of
both are added up for the scores.  Without context every digit follows the counts
of the whole training text, and so do words that share a place.  An unseen word
has a small share in every class, so the probabilities of all known words and one
unseen word add up to 1 in every context.

The vocabulary grows with the corpus and is never held whole.  Documents are
dealt to groups of bounded size, each group's distinct words are joined with
the counts, and each group reads its documents with its own small table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.texts import mix, split_words, text_bytes, text_slices
from sluice.session import materialize

KINDS, BANDS = 5, 3
CLASSES = 1 + KINDS * BANDS  # the first holds only the end of a text
#: Words with at least these shares of all tokens are in the first and second band.
BAND_SHARES = (2e-4, 2e-6)
PLACES = 2048  # hashed words per class, as seen by context features
CODES = CLASSES * PLACES
#: Each digit of a code, the class first: how far right it starts, and its number of bits.
DIGITS = ((11, 4), (7, 4), (3, 4), (0, 3))
#: Choices that come before those of each digit, when all are listed.
NODES = (0, 1, 17, 273)
PROFILE = 512
GROUP_BYTES = 8_000_000

#: Tasks that group documents by kind, at least, and the tokens whose contexts one task counts.
TASKS, TASK_TOKENS = 6, 1 << 24
#: Bounds of a feature's weight.
LEAST_WEIGHT, MOST_WEIGHT = 0.01, 1.5
#: Weights of a feature by the binary logarithm of how often it was seen.
LEVELS = 32
#: The usual chances count as much as so many sightings of a feature.
STRENGTH = np.float32(2)
#: Tokens scored, and tokens counted, at once.
STEP_TOKENS, COUNT_TOKENS = 1 << 13, 1 << 18
PROFILES_PER_TASK = 100_000
#: Arrays that one task adds up.
FAN_IN = 4

_STEP, _ODD = np.uint64(0xA0761D6478BD642F), np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def _profiles(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the text of each, and each text's word frequencies over hashed places, scaled to length 1."""
    words = split_words(*text_bytes(texts.column("text")))
    owner = words.owner
    place = owner * PROFILE + (words.hash >> np.uint64(32)).astype(np.int64) % PROFILE
    table = np.sqrt(np.bincount(place, minlength=texts.num_rows * PROFILE)).reshape(-1, PROFILE)
    return words.hash, owner, table / np.maximum(1, np.sqrt((table * table).sum(axis=1, keepdims=True)))


def _emit_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            table = _profiles(part)[2].astype(np.float16)
            yield pa.record_batch([pa.array([row.tobytes() for row in table], pa.binary())], ["profile"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for value in batch.column("sums"):
            part = np.frombuffer(value.as_buffer(), np.float32)
            total = part.astype(np.float64) if total is None else np.add(total, part, out=total)
    if total is not None:
        yield pa.record_batch([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["sums"])


def _added(parts: DataFrame, tasks: int) -> DataFrame:
    """One row with the sum of the arrays that ``tasks`` tasks return in the column ``sums``."""
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        parts = parts.repartition(tasks).mapInArrow(_add, "sums binary")
    return parts


def _total(parts: DataFrame, tasks: int) -> np.ndarray:
    """The sum as an array; nothing else reaches the driver."""
    return np.frombuffer(_added(parts, tasks).collect()[0]["sums"], np.float32)


def _sum_kinds(kinds: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each kind, the sum of the profiles nearest to it and their number."""
    sums = np.zeros((len(kinds), PROFILE + 1), np.float32)
    for batch in batches:
        points = np.frombuffer(text_bytes(batch.column("profile"))[0].tobytes(), np.float16).reshape(-1, PROFILE).astype(np.float32)
        near = np.argmax(points @ kinds.T, axis=1)
        for k in range(len(kinds)):
            sums[k] += np.append(points[near == k].sum(axis=0), (near == k).sum())
    yield pa.record_batch([pa.array([sums.tobytes()], pa.binary())], ["sums"])


def find_kinds(profiles: DataFrame, tasks: int, count: int = KINDS, rounds: int = 4) -> np.ndarray:
    """Spherical k-means over all profiles; the largest kinds are split in two until there are ``count``."""
    profiles = materialize(profiles.repartition(tasks))
    kinds = np.ones((1, PROFILE), np.float32)
    tilt = 1 + 0.2 * np.random.default_rng(1).choice([-1, 1], PROFILE).astype(np.float32)
    while True:
        for _ in range(rounds if len(kinds) > 1 else 1):
            sums = _total(profiles.mapInArrow(partial(_sum_kinds, kinds), "sums binary"), tasks).reshape(len(kinds), -1)
            moved = sums[:, :-1] / np.maximum(1e-9, np.linalg.norm(sums[:, :-1], axis=1, keepdims=True))
            kinds = np.where(sums[:, -1:] > 0, moved, kinds)
        if len(kinds) == count:
            return kinds
        large = np.argsort(-sums[:, -1], kind="stable")[: count - len(kinds)]
        split = kinds[large] * tilt
        kinds[large] *= 2 - tilt
        kinds = np.vstack([kinds, split])
        kinds /= np.maximum(1e-9, np.linalg.norm(kinds, axis=1, keepdims=True))


def _count_words(kinds: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, owners = [], []
        for part in text_slices(batch, "text"):
            words, owner, table = _profiles(part)
            codes.append(words)
            owners.append(np.argmax(table @ kinds.T, axis=1)[owner].astype(np.int8))
        if codes:
            codes, owners = np.concatenate(codes), np.concatenate(owners)
            order = np.argsort(codes)
            codes, owners = codes[order], owners[order]
            first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]) != 0)
            number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
            counts = np.bincount(number * KINDS + owners, minlength=len(first) * KINDS).reshape(-1, KINDS)
            yield pa.record_batch([pa.array(codes[first].view(np.int64)), *(pa.array(counts[:, k].copy()) for k in range(KINDS))], ["word", *(f"n{k}" for k in range(KINDS))])


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.column("part").to_numpy()
        for group in np.unique(groups):
            rows = batch.filter(pa.array(groups == group))
            words = np.unique(np.concatenate([split_words(*text_bytes(part.column("text"))).hash for part in text_slices(rows, "text")]))
            yield pa.record_batch([pa.array(np.full(len(words), group)), pa.array(words.view(np.int64))], ["part", "word"])


@dataclass(frozen=True)
class Counts:
    """Tokens and distinct words of the training text, whole and by class."""

    tokens: int
    words: int
    class_tokens: np.ndarray
    class_words: np.ndarray
    ends: int
    #: Tokens with each code, each of its words counted half a token more.
    codes: np.ndarray

    @property
    def unseen(self) -> np.ndarray:
        """The share that an unseen word has in each class; the end of a text shares its class with none."""
        out = 0.5 / np.maximum(0.5, self.class_tokens + 0.5 * (self.class_words + 1))
        out[0] = 0
        return out


def _code(words: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Class and place of each word; place 0 is left to the end of a text."""
    return kind.astype(np.int64) * PLACES + words.view(np.int64) % (PLACES - 1) + 1


def _read_texts(counts: Counts, texts: pa.Table, known: pa.Table) -> pa.Table:
    """Class codes of each text's tokens (its words and its end) and the parts of the score that need no context."""
    known = known.sort_by("word_order").combine_chunks()
    table = known.column("word").to_numpy().view(np.uint64) if known.num_rows else np.zeros(1, np.uint64)
    n = known.column("n").to_numpy() if known.num_rows else np.zeros(1, np.int64)
    kind = known.column("class").to_numpy() if known.num_rows else np.zeros(1, np.int32)
    base = np.log10((np.append(n, [0, counts.ends]) + 0.5) / (counts.tokens + 0.5 * (counts.words + 1)))
    table_code = _code(table, kind)
    inside = np.log10((n + 0.5) / np.maximum(0.5, counts.codes[table_code]) * (1 - counts.unseen[kind])) if known.num_rows else np.zeros(1)
    inside = np.append(inside, [0.0, 0.0])
    out = []
    for batch in texts.to_batches():
        for part in text_slices(batch, "text"):
            words = split_words(*text_bytes(part.column("text")))
            place = np.minimum(np.searchsorted(table, words.hash), len(table) - 1)
            place[(table[place] != words.hash) | (n[place] == 0)] = len(n)
            code = np.insert(_code(words.hash, np.append(kind, 0)[place]), words.first[1:], 0).astype(np.uint16)
            ends = words.first + np.arange(part.num_rows + 1)
            known_words = np.bincount(words.owner, place < len(n), part.num_rows)
            scores = [np.bincount(words.owner, x[place], part.num_rows) for x in (base, inside)]
            codes = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(code)])
            out.append(
                pa.record_batch(
                    [part.column("doc"), part.column("held_out"), pa.array(np.diff(ends)), pa.array(known_words.astype(np.int64) + (counts.ends > 0)), pa.array(scores[0] + base[-1]), pa.array(scores[1]), codes],
                    ["doc", "held_out", "n_tokens", "n_known", "base_score", "inside", "codes"],
                )
            )
    return pa.Table.from_batches(out, out[0].schema if out else _READ)


_READ = pa.schema([("doc", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("inside", pa.float64()), ("codes", pa.binary())])


def _features(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes below 2**32 of three features per token: the word before, the one before that, and both as a pair."""
    one, two = np.zeros(len(codes), np.uint64), np.zeros(len(codes), np.uint64)
    one[1:], two[2:] = codes[:-1], codes[:-2]
    one[first], two[first] = 0, 0
    two[first[first + 1 < len(codes)] + 1] = 0
    return np.stack([one, two, mix(one * np.uint64(CODES) + two + _STEP)]) * _ODD >> _HALF


class Choices:
    """The usual chances of every choice of a digit, and the rows that its features have in the tables.

    The more often a choice comes up in the training text, the more rows it has.
    """

    def __init__(self, codes: np.ndarray):
        usual, first, rows = [], [], []
        for shift, bits in DIGITS:
            counts = codes.reshape(-1, 1 << bits, 1 << shift).sum(axis=2)
            size = counts.sum(axis=1)
            rows.append((size / max(1, size.sum()) * (CODES - len(size))).astype(np.int64) + 1)
            first.append(np.cumsum(rows[-1]) - rows[-1])
            counts[size == 0] = 1
            usual.append(np.pad(counts / counts.sum(axis=1, keepdims=True), ((0, 0), (0, CLASSES - (1 << bits)))))
        self.usual = np.maximum(np.concatenate(usual), 1e-12).astype(np.float32)
        self.first, self.rows = (np.concatenate(x).astype(np.uint64) for x in (first, rows))

    def of_rows(self, digit: int) -> np.ndarray:
        """The choice that each row of a digit's tables belongs to; rows that are left over go to the last."""
        number = np.arange(*[*NODES, len(self.rows)][digit : digit + 2])
        return np.pad(np.repeat(number, self.rows[number].astype(np.int64)), (0, CODES), "edge")[:CODES]

    def find(self, features: np.ndarray, codes: np.ndarray, digit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token the choice of a digit, the option taken, and the table row of each feature."""
        shift, bits = DIGITS[digit]
        choice = NODES[digit] + (codes >> shift + bits)
        rows = self.first[choice] + (features * self.rows[choice] >> _HALF)
        return choice, codes >> shift & (1 << bits) - 1, rows.astype(np.int64)


def _contexts(choices: Choices, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the counts of each feature: its level, and how much likelier than usual each option is after it, as logarithms.

    The driver only passes them on, so they are kept small.
    """
    for batch in batches:
        for sums in batch.column("sums"):
            counts = np.frombuffer(sums.as_buffer(), np.float32).reshape(len(DIGITS), 3, CODES, CLASSES)
            totals = counts.sum(axis=3)
            values = np.empty(counts.shape, np.float16)
            for digit in range(len(DIGITS)):
                usual = choices.usual[choices.of_rows(digit)]
                for k in range(3):
                    values[digit, k] = np.log((counts[digit, k] + STRENGTH * usual) / (usual * (totals[digit, k] + STRENGTH)[:, None]))
            levels = np.log2(totals + 1).astype(np.int8)
            yield pa.record_batch([pa.array([levels.tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())], ["levels", "values"])


class Model:
    """The contexts with a weight for each level of each feature."""

    def __init__(self, choices: Choices, levels: bytes, values: bytes, weights: np.ndarray):
        self.choices, self.usual = choices, np.log(choices.usual)
        self.levels = np.frombuffer(levels, np.int8).reshape(len(DIGITS), 3, CODES)
        self.values = np.frombuffer(values, np.float16).reshape(len(DIGITS), 3, CODES, CLASSES)
        self.pulls = np.empty(self.values.shape, np.float32)
        for digit, k in np.ndindex(len(DIGITS), 3):
            np.multiply(self.values[digit, k], weights[digit, k][self.levels[digit, k]][:, None], out=self.pulls[digit, k])
        np.clip(self.pulls, -18, 28, out=self.pulls)  # chances stay in the normal range of single precision, where arithmetic is fast

    def odds(self, choice: np.ndarray, pulls: Iterable[np.ndarray]) -> np.ndarray:
        """Chances of all options of a digit for each token, not yet scaled to add up to 1."""
        z = self.usual.take(choice, axis=0)
        for pull in pulls:
            z += pull
        return np.exp(z, out=z)

    def pulls_of(self, rows: np.ndarray, digit: int) -> Iterator[np.ndarray]:
        """For each feature, its weighted values for all options of a digit."""
        return (self.pulls[digit, k].take(row, axis=0) for k, row in enumerate(rows))


_ONES = np.ones(CLASSES, np.float32)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(batch.column("codes"))
    return np.frombuffer(data.tobytes(), np.uint16).astype(np.int64), offsets // 2


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Features and codes of the tokens that each digit learns from; unseen words teach nothing."""
    for batch in batches:
        for part in text_slices(batch, "codes", limit=1 << 19):
            codes, offsets = _tokens(part)
            every = _features(codes, offsets[:-1][np.diff(offsets) > 0])
            for at in range(0, len(codes), size):
                now, use = codes[at : at + size], every[:, at : at + size]
                learn = np.flatnonzero((now >= PLACES) | (now == 0))
                now, use = now[learn], use.take(learn, axis=1)
                if len(now):
                    yield use, now, 0
                words = np.flatnonzero(now)
                now, use = now[words], use.take(words, axis=1)
                for digit in range(1, len(DIGITS) if len(now) else 0):
                    yield use, now, digit


def _count_contexts(choices: Choices, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(DIGITS), 3, CODES * CLASSES), np.float32)
    for features, codes, digit in _blocks(batches, COUNT_TOKENS):
        _, taken, rows = choices.find(features, codes, digit)
        for k, row in enumerate(rows):
            counts[digit, k] += np.bincount(row * CLASSES + taken, minlength=CODES * CLASSES)
    yield pa.record_batch([pa.array([counts.tobytes()], pa.binary())], ["sums"])


def _slopes(shared, weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How the log chance of the task's text rises with each weight, and how fast that slope falls."""
    model = Model(*shared.value, weights)
    sums = np.zeros((2, len(DIGITS), 3, LEVELS))
    for features, codes, digit in _blocks(batches, STEP_TOKENS):
        choice, taken, rows = model.choices.find(features, codes, digit)
        pulls = list(model.pulls_of(rows, digit))
        odds = model.odds(choice, pulls)
        size, taken = odds @ _ONES, taken + np.arange(0, odds.size, CLASSES)
        for k, pull in enumerate(pulls):
            level, value = model.levels[digit, k].take(rows[k]), pull.ravel().take(taken)
            part = odds * pull
            mean = part @ _ONES / size
            part *= pull
            sums[0, digit, k] += np.bincount(level, value - mean, LEVELS)
            sums[1, digit, k] += np.bincount(level, part @ _ONES / size - mean * mean, LEVELS)
    sums /= np.stack([weights, weights * weights])  # the pulls are the values times the weights
    yield pa.record_batch([pa.array([sums.astype(np.float32).tobytes()], pa.binary())], ["sums"])


def _score(shared, weights: np.ndarray, unseen: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model, unseen = Model(*shared.value, weights), unseen.astype(np.float32)

    def chances(features: np.ndarray, codes: np.ndarray, digit: int) -> np.ndarray:
        choice, taken, rows = model.choices.find(features, codes, digit)
        odds = model.odds(choice, model.pulls_of(rows, digit))
        chance = odds[np.arange(len(codes)), taken]
        if not digit:
            new = (codes > 0) & (taken == 0)
            chance[new] = odds[new] @ unseen
        return chance / (odds @ _ONES)

    for batch in batches:
        for part in text_slices(batch, "codes", limit=1 << 18):
            codes, offsets = _tokens(part)
            features = _features(codes, offsets[:-1][np.diff(offsets) > 0])
            logs = np.empty(len(codes))
            for at in range(0, len(codes), STEP_TOKENS):
                now, use = codes[at : at + STEP_TOKENS], features[:, at : at + STEP_TOKENS]
                chance = chances(use, now, 0).astype(np.float64)
                words = np.flatnonzero(now >= PLACES)
                now, use = now[words], use[:, words]
                for digit in range(1, len(DIGITS)):
                    chance[words] *= chances(use, now, digit)
                logs[at : at + len(chance)] = np.log10(np.maximum(chance, 1e-300))
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            score = np.bincount(owner, logs, part.num_rows) + part.column("inside").to_numpy()
            yield pa.record_batch([*part.select(["doc", "held_out", "n_tokens", "n_known", "base_score"]).columns, pa.array(score)], ["doc", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the documents for which the SQL condition ``held_out`` is false and score all of them.

    A-Z are lower-cased; tokens are the words between white space and one end
    per text.  Returns the id (a whole number), ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur in the training text), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (log10 probability by the model), one row per input row.  A null
    text is an empty one: its end is its only token.  A null condition counts
    as held out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(F.expr(held_out), F.lit(True)).alias("held_out"), F.coalesce(F.col(text_column), F.lit("")).alias("raw"))
    texts = rows.select("doc", "held_out", F.translate("raw", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("text"))
    training = texts.where("not held_out")
    ends, size = training.count(), int(rows.agg(F.sum(F.octet_length("raw"))).first()[0] or 0)

    profiles = training.select("text").mapInArrow(_emit_profiles, "profile binary")
    kinds = find_kinds(profiles, TASKS + ends // PROFILES_PER_TASK) if ends else np.zeros((KINDS, PROFILE))

    counted = training.select("text").mapInArrow(partial(_count_words, kinds), "word long, " + ", ".join(f"n{k} long" for k in range(KINDS)))
    counted = counted.groupBy("word").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(KINDS)))
    most = F.greatest(*(F.col(f"n{k}") for k in range(KINDS)))
    kind = F.coalesce(*(F.when(F.col(f"n{k}") == most, k) for k in range(KINDS)))
    counted = materialize(counted.select("word", sum(F.col(f"n{k}") for k in range(KINDS)).alias("n"), kind.alias("kind")))
    total = int(counted.agg(F.sum("n")).first()[0] or 0) + ends
    band = F.when(F.col("n") >= BAND_SHARES[0] * total, 0).when(F.col("n") >= BAND_SHARES[1] * total, 1).otherwise(2)
    counted = counted.select("word", "n", (1 + F.col("kind") * BANDS + band).cast("int").alias("class"))
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    class_tokens[0], class_words[0] = ends, 1
    for r in counted.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        class_tokens[r["class"]], class_words[r["class"]] = r["n"], r["words"]
    places = np.zeros(CODES)
    places[0] = ends
    code = F.col("class") * PLACES + F.pmod("word", F.lit(PLACES - 1)) + 1
    found = counted.groupBy(code.alias("code")).agg(F.sum(F.col("n") + F.lit(0.5).cast("double")).alias("n")).toArrow()
    places[found.column("code").to_numpy()] = found.column("n").to_numpy()
    counts = Counts(total, int(class_words.sum()) - (ends == 0), class_tokens, class_words, ends, places)

    groups = size // GROUP_BYTES + 1
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("doc", F.octet_length("text")), F.lit(groups))).repartition("part")
    # All columns are read here too, so that both uses share one shuffle.
    needed = dealt.mapInArrow(_distinct_words, "part long, word long").repartition("word").distinct()
    known = needed.join(counted, "word").withColumn("word_order", F.col("word").bitwiseXOR(F.lit(-(1 << 63))))
    schema = "doc long, held_out boolean, n_tokens long, n_known long, base_score double, inside double, codes binary"
    read = materialize(dealt.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(lambda a, b: _read_texts(counts, a, b), schema))

    choices = Choices(places)
    # Equal texts are in the same half, so that none is judged by counts of itself.
    halves = [read.where("not held_out").where(F.pmod(F.xxhash64("codes"), F.lit(2)) == k).select("codes") for k in range(2)]

    def contexts(rows: DataFrame) -> DataFrame:
        tasks = total // 2 // TASK_TOKENS + 1
        return _added(rows.coalesce(tasks).mapInArrow(partial(_count_contexts, choices), "sums binary"), tasks)

    def shared(seen: DataFrame) -> Broadcast:
        return spark.sparkContext.broadcast((choices, *seen.mapInArrow(partial(_contexts, choices), "levels binary, values binary").collect()[0]))

    weights = np.full((len(DIGITS), 3, LEVELS), 0.4, np.float32)
    seen = [materialize(contexts(half)) for half in halves]
    tasks, falls = total // 2 // TASK_TOKENS + TASKS, 1
    for half, other in zip(halves, reversed(seen)) if ends else ():
        tables = shared(other)
        slope, fall = _total(half.coalesce(tasks).mapInArrow(partial(_slopes, tables, weights), "sums binary"), tasks).reshape(2, *weights.shape)
        tables.destroy()
        falls = falls + fall  # so that both halves count alike
        step = 0.85 * (slope + 0.4 - weights) / falls  # a weak pull to 0.4
        weights = np.clip(weights + step, LEAST_WEIGHT, MOST_WEIGHT).astype(np.float32)
    tables = shared(_added(seen[0].union(seen[1]), 2))
    scored = read.mapInArrow(partial(_score, tables, weights, counts.unseen), "doc long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("doc").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
