"""Toxicity scores of whole texts from overlapping windows.

Every word is described by word and character inputs: how much more often the word, and
its four-byte character groups, occur in documents labelled toxic. A bidirectional gated
recurrent network with attention pooling scores every window of words; a document scores
as its worst window. The network is fitted in numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from footfall.llm.recurrent_scorer import RecurrentScorer
from footfall.llm.storage import read_table, slices
from footfall.llm.word_arrays import _SPACE, hash_spans, word_spans

SAMPLE_PER_LABEL = 2000  # labelled documents of each class that the model is fitted on, at most
WINDOW, STEP = 32, 24  # words of a window, and between the starts of two
THRESHOLD = 0.7
_TABLE_BITS = 18
_EPOCHS, _MOST_EPOCHS = 10, 100  # small samples take more epochs

# Punctuation separates words here, so that "word!" and "word" are the same.
_BREAKS = _SPACE | np.isin(np.arange(256), np.frombuffer(b".,;:!?\"'()[]{}<>*&%$#|/\\_~`+=", np.uint8))


@dataclass
class Words:
    """The words of a batch of texts: distinct ones with their inputs' table rows, and each text's sequence."""

    codes: np.ndarray  # row of the word table for each distinct word
    groups: np.ndarray  # rows of the character table, word after word
    n_groups: np.ndarray
    sequence: np.ndarray  # distinct word at each place
    n_words: np.ndarray  # words of each text


def read_words(batch: pa.RecordBatch) -> Words:
    data, starts, ends, n_words = word_spans(batch, breaks=_BREAKS)
    if not len(starts):
        none = np.empty(0, np.int64)
        return Words(none, none, none, none, n_words)
    hashes, first, sequence = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    # groups of four bytes that reach one byte over either end of the word, which reads as a blank
    n = np.maximum(ends - starts - 1, 1)
    at = np.repeat(starts - 1 - (np.cumsum(n) - n), n) + np.arange(n.sum())
    low, high = np.repeat(starts, n), np.repeat(ends, n)
    group = np.zeros(len(at), np.uint64)
    for k in range(4):
        place = at + k
        letter = np.where((place >= low) & (place < high), data[np.clip(place, 0, len(data) - 1)], 32).astype(np.uint64)
        letter = np.where((letter >= 65) & (letter <= 90), letter + np.uint64(32), letter)
        group = group * np.uint64(257) + letter
    group = (group * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)
    return Words((hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64), group.astype(np.int64), n, sequence, n_words)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How far counts in toxic documents exceed their share, shrunk to 0 where there are few."""
    return np.log((toxic + 2 * share) / (clean + 2 * (1 - share))) - np.log(share / (1 - share))


def inputs(words: Words, word_odds: np.ndarray, group_odds: np.ndarray) -> np.ndarray:
    """Features of each distinct word, given the log odds of its table row and character groups."""
    if not len(words.codes):
        return np.zeros((0, 3), np.float32)
    first = np.cumsum(words.n_groups) - words.n_groups
    most, total = np.maximum.reduceat(group_odds, first), np.add.reduceat(group_odds, first)
    return np.column_stack([word_odds, most, total / words.n_groups]).astype(np.float32) / 2


def windows(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and number of words of every window, and its text; a text has one window at least."""
    n = np.maximum(-(-(n_words - WINDOW) // STEP) + 1, 1)
    text = np.repeat(np.arange(len(n_words)), n)
    start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STEP
    begin = np.cumsum(n_words) - n_words
    return begin[text] + start, np.minimum(n_words[text] - start, WINDOW), text


def _gather(features: np.ndarray, sequence: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.arange(WINDOW) < size[:, None]
    if not len(sequence):
        return np.zeros((*mask.shape, features.shape[1]), np.float32), mask
    at = np.minimum(start[:, None] + np.arange(WINDOW), len(sequence) - 1)
    return features[sequence[at]] * mask[:, :, None], mask


@dataclass
class ToxicityModel:
    word_odds: np.ndarray
    group_odds: np.ndarray
    network: RecurrentScorer

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        """Chance of each text to be toxic, over all of its windows."""
        words = read_words(batch)
        features = inputs(words, self.word_odds[words.codes], self.group_odds[words.groups])
        logit = _window_logits(self.network, features, words.sequence, words.n_words)
        return 1 / (1 + np.exp(-np.clip(logit[0], -30, 30)))


def _window_logits(network: RecurrentScorer, features: np.ndarray, sequence: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest logit of each text's windows, and which window has it."""
    start, size, text = windows(n_words)
    logits, by_size = np.empty(len(start), np.float32), np.argsort(-size, kind="stable")  # full windows need no mask
    for at in (by_size[k : k + 1024] for k in range(0, len(start), 1024)):
        logits[at] = network.logits(*_gather(features, sequence, start[at], size[at]))
    last = _highest(logits, text)
    return logits[last], last


def _highest(value: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The window with the highest value of each text."""
    order = np.lexsort((value, text))
    return order[np.flatnonzero(np.diff(text[order], append=-1))] if len(order) else order


def fit(batch: pa.RecordBatch, toxic: np.ndarray) -> ToxicityModel:
    """Fit the tables and the network on labelled texts.

    A document's own words don't count towards its inputs, so the network learns from
    evidence that other documents give. Each epoch trains on every document's highest window:
    at first the one with the strongest single word, later the network's own choice.
    """
    size, share = 1 << _TABLE_BITS, float(np.clip(toxic.mean() if len(toxic) else 0.5, 0.02, 0.98))
    docs = [read_words(batch.slice(i, 1)) for i in range(batch.num_rows)]
    counts = {kind: np.zeros((2, size), np.float32) for kind in ("codes", "groups")}
    for words, label in zip(docs, toxic):
        for kind, table in counts.items():
            table[label, np.unique(getattr(words, kind))] += 1
    features, sequences, known = [], [], 0
    for words, label in zip(docs, toxic):
        odds = []
        for kind, table in counts.items():
            seen = table[:, getattr(words, kind)].copy()
            seen[label] -= 1
            odds.append(_log_odds(seen[1], seen[0], share))
        features.append(inputs(words, *odds))
        sequences.append(words.sequence + known)
        known += len(words.codes)
    network = RecurrentScorer(3)
    if len(docs) and 0 < toxic.sum() < len(toxic):
        every, sequence = np.concatenate(features), np.concatenate(sequences)
        n_words = np.array([len(s) for s in sequences])
        start, length, text = windows(n_words)
        strength = every.sum(axis=1, keepdims=True)
        strongest = _highest(np.array([strength[sequence[a : a + n]].max(initial=-9) for a, n in zip(start, length)]), text)
        rng, state = np.random.default_rng(11), {}
        epochs = int(np.clip(40_000 // len(docs), _EPOCHS, _MOST_EPOCHS))
        for epoch in range(epochs):
            best = strongest if epoch < epochs // 3 else _window_logits(network, every, sequence, n_words)[1]
            for chosen in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // 64)):
                x, mask = _gather(every, sequence, start[best[chosen]], length[best[chosen]])
                weight = np.where(toxic[chosen] > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
                network.fit_step(x, mask, toxic[chosen], weight, state, 0.02 * (1 - epoch / epochs))
    odds = [_log_odds(t[1], t[0], share).astype(np.float32) for t in counts.values()]
    return ToxicityModel(*odds, network)


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on at most ``per_label`` toxic and as many clean documents outside the held-out third.

    Labels other than 0 and 1 are left out. With labels of one kind only, or none, all
    texts score alike and low.
    """
    usable = labels.filter(~is_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [usable.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(per_label) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").dropDuplicates(["doc_id"])
    table = sample.orderBy("doc_id").select("text", "toxic").toArrow().combine_chunks()
    toxic = table.column("toxic").to_numpy().astype(np.int64)
    batches = table.to_batches()
    return fit(batches[0] if batches else pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())}), toxic)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) of each whole text; null and empty texts score as a window without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two tables of 1 MB and a small network
    columns = [F.col(c) for c in docs.columns if c != "score"]
    rows = docs.select(*columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            yield batch.append_column("score", pa.array(shared.value.score(batch).astype(np.float64)))

    schema = StructType([*rows.schema.fields, StructField("score", DoubleType())])
    return rows.mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            yield batch.filter(pa.array(shared.value.score(batch).astype(np.float64) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out third."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = toxicity_scores(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
