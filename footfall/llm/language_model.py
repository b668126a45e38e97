"""Language-model scores from a hierarchical Pitman-Yor process over words.

Words are customers of restaurants: one for each previous word (a context), all with the
same parent, whose own parent is uniform. A text's first word follows an end. A table
opened in a context sends one customer to the parent. How many tables a word's customers
occupy is found by Gibbs sampling of Chinese-restaurant seatings: those of every repeated
pair given the parent restaurant, then the parent's given all pairs. Tasks seat pairs side
by side, each given the tables of the last round. The predictive probability is linear in
the number of tables, so their mean averages it too.

The logarithm of a word's probability after a context is a sum of three parts: one of the
context, one of the word, and for pairs seen in training a gain of the pair. So a text
needs one number for each of its words and one for each of its pairs. Those of frequent
words and pairs are added where the text is read; the others meet the text in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.storage import read_table, slices, store
from footfall.llm.word_arrays import word_hashes

END = np.int64(-0x1234567890ABCDE)  # stands for the end of a text
# Words and pairs of words this frequent are scored from a broadcast table: at most 20,000 and 100,000.
FREQUENT_WORD, FREQUENT_PAIR = 1 / 20_000, 1 / 100_000
DISCOUNT, STRENGTH = 0.6, 5.0
_ROUNDS = 2  # times that the pairs are seated, each time by the parent restaurant that the last ones led to
_SWEEPS, _BURN_IN = 6, 2
_CROWD = 500  # customers of one word that enter one by one
_HELD_CELLS = 200_000  # words or pairs that a task seats at once
_HELD_WORDS = 500_000  # distinct words or pairs that a task counts before passing them on


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series for positive numbers, after moving them up by 8."""
    shift = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _enter(customers: np.ndarray, strength: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that customers open as they enter an empty restaurant each.

    A crowd enters in halves. The share of the second half that sits at new tables has a beta
    distribution, and among themselves these customers open tables like a crowd of their own.
    """
    tables = np.minimum(customers, 1)
    crowd = np.flatnonzero(customers > _CROWD)
    if len(crowd):
        n, own = customers[crowd], strength[crowd]
        first = _enter(n // 2, own, rng)
        new = rng.binomial(n - n // 2, rng.beta(own + DISCOUNT * first, n // 2 - DISCOUNT * first))
        tables[crowd] = first + _enter(new, own + DISCOUNT * first, rng)
    few = np.flatnonzero((customers > 1) & (customers <= _CROWD))
    few = few[np.argsort(-customers[few], kind="stable")]
    n, own, found = customers[few], strength[few], np.ones(len(few))
    for seated in range(1, int(n.max(initial=1))):
        k = int(np.searchsorted(-n, -seated))  # restaurants that somebody else enters
        found[:k] += rng.random(k) * (own[:k] + seated) < own[:k] + DISCOUNT * found[:k]
    tables[few] = found
    return tables


def _usual_strength(customers: np.ndarray, chance: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Strength of an own restaurant where each word's customers open about as many tables as in the shared one."""
    first = np.log(DISCOUNT * chance * (shared + 1))  # weight of a second table
    many = np.flatnonzero(customers > 3)
    n, p, high = customers[many], chance[many], np.maximum(first[many], 0)
    low = np.full(len(many), -12.0)
    for _ in range(14 if len(many) else 0):
        s = np.exp((low + high) / 2) - DISCOUNT
        grown = np.exp(_log_gamma(s + DISCOUNT + n) - _log_gamma(s + n) + _log_gamma(s + 1) - _log_gamma(s + DISCOUNT))
        enough = (grown - s) / DISCOUNT > np.maximum((p * shared[many] - s / DISCOUNT) / (1 - p), 1.3)
        low, high = np.where(enough, low, (low + high) / 2), np.where(enough, (low + high) / 2, high)
    first[many] = (low + high) / 2
    return np.exp(first) - DISCOUNT


def _sit_down(customers: np.ndarray, chance: np.ndarray, shared: np.ndarray, strength: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Tables that each word's customers open, and the logarithm of how much likelier this is than tried. Most customers first.

    The first 32 enter one by one, the others in groups of a quarter of those seated.
    """
    weight = strength + DISCOUNT  # of a new table
    tables, likelier, seated = np.ones(len(customers)), np.zeros(len(customers)), 1
    while k := int(np.searchsorted(-customers, -seated)):  # words with more customers
        t, s, new, old = tables[:k], strength[:k], weight[:k], seated - DISCOUNT * tables[:k]
        if seated < 32:
            opened = rng.random(k) * (new + old) < new
            likelier[:k] += np.log(new + old) + np.where(opened, np.log(DISCOUNT * chance[:k] * (shared[:k] + t) / new), 0)
            group = 1
        else:
            group = np.minimum(customers[:k] - seated, seated // 4)
            # tables opened by a group attract more of it, so it starts with less
            own = new * (1 + DISCOUNT * group / (s + seated) / 2)
            own = np.maximum(own - DISCOUNT * group * own / (own + old + group / 2) / 2, own / 2)
            opened = _enter(rng.binomial(group, rng.beta(own, old)), own, rng)
            likelier[:k] += opened * np.log(chance[:k]) + _log_gamma(shared[:k] + t + opened) - _log_gamma(shared[:k] + t)
            likelier[:k] += _log_gamma(own / DISCOUNT) - _log_gamma(own / DISCOUNT + opened) + _log_gamma(own + old + group) - _log_gamma(own + old)
        tables[:k] += opened
        weight[:k] *= (1 + group / (s + seated)) ** DISCOUNT
        seated += seated // 4 if seated >= 32 else 1
    return tables, likelier


def sample_tables(customers: np.ndarray, chance: np.ndarray, others: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Gibbs sampling of the tables that each word's ``customers`` occupy: the mean, and the last sample.

    ``chance`` is the word's probability in the parent restaurant, ``others`` the number of tables
    of other words. In each sweep all customers of a word leave and sit down again, and the
    Metropolis-Hastings rule makes up for the order in which they enter.
    """
    order = np.argsort(-customers, kind="stable")
    n, p, shared = customers[order], chance[order], STRENGTH / DISCOUNT + others[order]
    strength = _usual_strength(n, p, shared)
    tables, now = _sit_down(n, p, shared, strength, rng)
    total = np.zeros(len(n))
    for sweep in range(_SWEEPS):
        again, then = _sit_down(n, p, shared, strength, rng)
        taken = np.log(1 - rng.random(len(n))) < then - now
        tables, now = np.where(taken, again, tables), np.where(taken, then, now)
        if sweep >= _BURN_IN:
            total += tables
    back = np.argsort(order)
    return total[back] / (_SWEEPS - _BURN_IN), tables[back]


@dataclass
class Totals:
    """What scoring needs of the whole corpus."""

    tokens: int
    words: int
    customers: float  # of the parent restaurant
    tables: float

    @property
    def new(self) -> float:
        """Weight of a word's new table in the parent restaurant."""
        return (STRENGTH + DISCOUNT * self.tables) / (self.words + 1)

    @property
    def unseen(self) -> tuple[float, float]:
        """Base score and score of a word that training has not seen."""
        return math.log10(0.1 / (self.tokens + 0.1 * (self.words + 1))), math.log10(self.new / (STRENGTH + self.customers))


def is_held_out(doc_id: Column) -> Column:
    """A fixed tenth of the documents, which nothing is learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with an end after each text, the word before each, and the tokens of each text."""
    hashes, n = word_hashes(batch)
    words = np.insert(hashes.view(np.int64), np.cumsum(n), END)
    return words, np.append(END, words[:-1]), n + 1


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit hash for two words in order."""
    bits = before.view(np.uint64)
    return ((bits << np.uint64(1)) | (bits >> np.uint64(63))).view(np.int64) ^ word


def _pair_column(before: Column, word: Column) -> Column:
    """The same as ``_pair``."""
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(word)


def _count(docs: DataFrame, pairs: bool) -> DataFrame:
    """Occurrences of each word, or of each word after each previous word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=["before", "word", "n"])

        for batch in (s for b in batches for s in slices(b)):
            words, before, _ = _tokens(batch)
            before = before if pairs else np.zeros(len(words), np.int64)
            held = np.concatenate([held, [before, words, np.ones(len(words), np.int64)]], axis=1)
            held = held[:, np.argsort(_pair(held[0], held[1]), kind="stable")]
            new = np.flatnonzero(np.append(True, (np.diff(held[:2], axis=1) != 0).any(axis=0)))
            held = np.vstack([held[:2, new], np.add.reduceat(held[2], new)])
            if held.shape[1] > _HELD_WORDS:
                yield flush()
                held = held[:, :0]
        yield flush()

    keys = ["before", "word"] if pairs else ["word"]
    return docs.select("text").mapInArrow(count, "before long, word long, n long").groupBy(*keys).agg(F.sum("n").alias("n"))


def _seat(cells: DataFrame) -> DataFrame:
    """``cells`` with sampled tables instead of ``chance`` and ``others``: ``seats``, their mean number, and ``tables``, the last one."""
    kept = cells.drop("chance", "others").schema.fields
    names = [c.name for c in kept]

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([3, TaskContext.get().partitionId()])
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            seats, tables = sample_tables(*(rows.column(c).to_numpy() for c in ("customers", "chance", "others")), rng)
            rows = rows.select(names).append_column("seats", pa.array(seats)).append_column("tables", pa.array(tables.astype(np.int64)))
            yield from rows.to_batches(max_chunksize=20_000)

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _HELD_CELLS:
                yield from flush()
                held.clear()
        if held:
            yield from flush()

    return cells.mapInArrow(seat, T.StructType([*kept]).add("seats", "double").add("tables", "long"))


def _seat_words(counts: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Each word as a context and in the parent restaurant, given the tables of all repeated ``pairs``.

    ``opened`` are the tables of its own restaurant. ``customers`` were sent to the parent by tables for this word,
    where they occupy ``seats``. Every token has a word before it and, ends being followed by first words, one after
    it. So both start from the word's count, less those who joined somebody's table.
    """
    joined = lambda word, tables, name: pairs.groupBy(F.col(word).alias("word")).agg(F.sum(F.col("n") - F.col(tables)).alias(name))
    cells = counts.join(joined("before", "seats", "inside"), "word", "left").join(joined("word", "tables", "together"), "word", "left")
    cells = cells.select(
        "word", "n", (F.col("n") - F.coalesce("inside", F.lit(0.0))).alias("opened"), (F.col("n") - F.coalesce("together", F.lit(0))).alias("customers"),
        F.lit(1 / (words + 1)).alias("chance"), F.lit(words - 1.0).alias("others"),
    )
    return store(_seat(cells.sortWithinPartitions("word")).drop("tables"), "seated-words")


@dataclass
class Model:
    """Tables of what each word (``key`` is its hash) and each pair adds to a text's sums, besides an unseen word's part."""

    words: DataFrame
    pairs: DataFrame
    totals: Totals
    seated: DataFrame  # before, word, n and mean tables (``seats``) of every pair
    parents: DataFrame  # word, n, tables ``opened`` after it, and its ``customers`` and ``seats`` in the parent restaurant


def train(docs: DataFrame) -> Model:
    """Count, seat and sum up all of ``docs``; null texts are empty, and an empty table gives a uniform model."""
    counts = store(_count(docs, False), "word-counts")
    pairs = store(_count(docs, True), "pair-counts")
    size = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    tokens, words = size["tokens"] or 0, size["words"]

    def summed_up(parents: DataFrame) -> tuple[Totals, Column]:
        """Totals, and each word's probability in the parent restaurant."""
        parent = parents.agg(F.sum("customers").alias("customers"), F.sum("seats").alias("tables")).first()
        totals = Totals(tokens, words, parent["customers"] or 0, parent["tables"] or 0.0)
        return totals, (F.col("customers") - DISCOUNT * F.col("seats") + totals.new) / (STRENGTH + totals.customers)

    # a customer alone has one table; the others start from one for each pair
    alone, repeated = pairs.filter("n = 1"), pairs.filter("n > 1")
    seated = repeated.select("*", F.lit(1.0).alias("seats"), F.lit(1).cast("long").alias("tables"))
    parents = _seat_words(counts, seated, words)
    for _ in range(_ROUNDS):
        _, chance = summed_up(parents)
        cells = seated.join(parents.select("word", chance.alias("chance")), "word")
        cells = cells.join(parents.select(F.col("word").alias("before"), "opened"), "before").select(
            "before", "word", "n", F.col("n").alias("customers"), "chance", F.greatest(F.col("opened") - F.col("seats"), F.lit(0.0)).alias("others")
        )
        seated = store(_seat(cells.sortWithinPartitions("before", "word")).drop("customers"), "seated-pairs")
        parents = _seat_words(counts, seated, words)
    totals, chance = summed_up(parents)
    passed_on = STRENGTH + DISCOUNT * F.col("opened")  # weight of the parent restaurant in the word's own
    seated = alone.withColumn("seats", F.lit(1.0)).unionByName(seated.drop("tables"))
    unseen_base, unseen = totals.unseen
    base = F.log10((F.col("n") + 0.1) / (tokens + 0.1 * (words + 1))) - unseen_base
    score = F.log10(chance) + F.log10(passed_on / (STRENGTH + F.col("n"))) - unseen
    by_word = parents.select(F.col("word").alias("key"), "n", F.lit(1).cast("long").alias("known"), base.alias("base"), score.alias("score"))
    gain = F.log10(1 + (F.col("n") - DISCOUNT * F.col("seats")) / (F.col("chance") * F.col("passed_on")))
    by_pair = seated.join(parents.select("word", chance.alias("chance")), "word").join(
        parents.select(F.col("word").alias("before"), passed_on.alias("passed_on")), "before"
    )
    by_pair = by_pair.select(
        _pair_column(F.col("before"), F.col("word")).alias("key"), "n",
        F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), gain.alias("score"),
    )
    return Model(by_word, by_pair, totals, seated, parents)


_SUMS = ["n_tokens", "n_known", "base_score", "score"]


def _frequent(table: DataFrame, least: float) -> tuple[np.ndarray, ...]:
    often = table.filter(F.col("n") >= least).orderBy("key").toArrow()
    return tuple(often.column(c).to_numpy() for c in ("key", "base", "score"))


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``keys``, and whether each wanted one is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def text_scores(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of every whole text with its end."""
    totals = model.totals
    frequent = _frequent(model.words, FREQUENT_WORD * totals.tokens), _frequent(model.pairs, FREQUENT_PAIR * totals.tokens)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    unseen_base, unseen = totals.unseen

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text as if words and pairs were unseen, unless they are frequent."""
        (words, base, score), (pairs, _, gain) = shared.value
        for batch in (s for b in batches for s in slices(b)):
            token, before, n = _tokens(batch)
            text = np.repeat(np.arange(len(n)), n)
            at, known = _look_up(words, token)
            pair, seen = _look_up(pairs, _pair(before, token))
            add = lambda which, values: np.bincount(text[which], weights=values, minlength=len(n))
            columns = [
                batch.column("text_key"), n, add(known, None), n * unseen_base + add(known, base[at[known]]),
                n * unseen + add(known, score[at[known]]) + add(seen, gain[pair[seen]]),
            ]
            columns[2] = columns[2].astype(np.int64)
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["text_key", *_SUMS])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words and pairs of each text that are not frequent."""
        (words, *_), (pairs, *_) = shared.value
        for batch in (s for b in batches for s in slices(b)):
            token, before, n = _tokens(batch)
            text = np.repeat(batch.column("text_key").to_numpy(), n)
            for keys, wanted in ((words, token), (pairs, _pair(before, token))):
                rare = ~_look_up(keys, wanted)[1]
                yield pa.RecordBatch.from_arrays([pa.array(text[rare]), pa.array(wanted[rare])], names=["text_key", "key"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("text_key"))
    texts = keyed.select("text_key", "text")
    sums = texts.mapInArrow(sum_frequent, "text_key long, n_tokens long, n_known long, base_score double, score double")
    sums = sums.groupBy("text_key").agg(*[F.sum(c).alias(c) for c in _SUMS], F.count(F.lit(1)).alias("rows"))
    found = texts.mapInArrow(others, "text_key long, key long").join(model.words.unionByName(model.pairs), "key")
    more = found.groupBy("text_key").agg(F.sum("known").alias("k"), F.sum("base").alias("b"), F.sum("score").alias("s"))
    # rows with equal id and text share a key, so their sums are divided among them
    joined = keyed.select("doc_id", "text_key").join(sums, "text_key").join(more, "text_key", "left")
    add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))) / F.col("rows")
    return joined.select(
        "doc_id", (F.col("n_tokens") / F.col("rows")).cast("long").alias("n_tokens"), F.round(add("n_known", "k")).cast("long").alias("n_known"),
        add("base_score", "b").alias("base_score"), add("score", "s").alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of those outside the held-out tenth."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.filter(~is_held_out(F.col("doc_id"))))
    return text_scores(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
