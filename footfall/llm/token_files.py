"""Token files: a corpus as grammar-compressed shards of ids with random access.

Documents are written in ascending ``doc_id`` order. Each shard holds whole documents
and a Re-Pair grammar: frequent neighbouring ids are replaced by a new symbol, again
and again, until none is frequent. A shard row stores the remaining symbols, the rules (two
symbols each) and every rule's expanded length, so any stretch of ids can be read by
expanding only the symbols that cover it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.byte_tokens import byte_encoder
from footfall.llm.storage import read_table, slices, texts_of, tokenizer_file
from footfall.session import scratch_path

END_ID = 0
SHARD_IDS = 1 << 19  # a shard closes with the document that reaches this many ids
FREQUENT = 24  # a pair is replaced while it occurs at least this often in the shard
_HASH_BITS = 17

SHARDS = "part int, shard int, n_tokens long, plain_ids long, doc_ids binary, no_id binary, sizes binary, symbols binary, rules binary, lengths binary"


@dataclass
class Grammar:
    """Symbols of one shard: ids below ``base``, and above it the rules in order."""

    base: int
    symbols: np.ndarray
    rules: np.ndarray  # one row (left, right) for each new symbol
    lengths: np.ndarray  # ids that each rule expands to

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        sizes = np.ones(len(symbols), np.int64)
        new = symbols >= self.base
        sizes[new] = self.lengths[symbols[new] - self.base]
        return sizes

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only symbols that cover them are expanded."""
        ends = np.cumsum(self._sizes(self.symbols))
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        skipped = int(ends[first - 1]) if first else 0
        return self._expand(self.symbols[first:last])[start - skipped : stop - skipped]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids of some symbols. Each rule among them is expanded once, then copied to all its places."""
        new = symbols >= self.base
        if not new.any():
            return symbols
        used = np.flatnonzero(np.bincount(symbols[new] - self.base))
        rules = self._expand_rules(used + self.base)
        place = np.zeros(used[-1] + 1, np.int64)
        place[used] = np.cumsum(self.lengths[used]) - self.lengths[used]
        origin = len(rules) + np.arange(len(symbols))  # a plain id is copied from the symbols themselves
        origin[new] = place[symbols[new] - self.base]
        sizes = self._sizes(symbols)
        ends = np.cumsum(sizes)
        return np.concatenate([rules, symbols])[np.repeat(origin - (ends - sizes), sizes) + np.arange(ends[-1])]

    def _expand_rules(self, symbols: np.ndarray) -> np.ndarray:
        while len(new := np.flatnonzero(symbols >= self.base)):
            width = np.ones(len(symbols), np.int64)
            width[new] = 2
            at = np.cumsum(width) - width
            pairs = self.rules[symbols[new] - self.base]
            symbols = np.repeat(symbols, width)
            symbols[at[new]], symbols[at[new] + 1] = pairs[:, 0], pairs[:, 1]
        return symbols


def compress(ids: np.ndarray, frequent: int = FREQUENT) -> Grammar:
    """Replace frequent neighbouring pairs by new symbols, round after round, until none is left.

    Many pairs are replaced in one round. Those are first found by hashed counters, and
    once these find no more, by exact counts. At the end no pair occurs ``frequent``
    times or more without overlapping itself.
    """
    symbols = np.asarray(ids).astype(np.int32)
    base = int(symbols.max(initial=0)) + 1
    rules, lengths = np.empty((0, 2), np.int64), np.empty(0, np.int64)
    hashed = True
    while len(symbols) > 1:
        slot = _pair_slots(symbols)
        full = np.flatnonzero((np.bincount(slot) >= frequent).take(slot))
        at, pair = (_hashed_pairs if hashed else _exact_pairs)(symbols, slot, full, frequent)
        if not hashed and not len(at):
            break
        hashed = hashed and len(at) > len(symbols) // 100
        if not len(at):
            continue
        place = np.zeros(int(pair.max()) + 1, np.int64)
        place[pair] = at
        used = np.flatnonzero(np.bincount(pair))
        number = np.zeros(len(place), np.int32)
        number[used] = base + len(rules) + np.arange(len(used))
        added = np.column_stack([symbols[place[used]], symbols[place[used] + 1]]).astype(np.int64)
        grown = np.concatenate([np.ones(base, np.int64), lengths])
        symbols[at] = number[pair]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules = np.concatenate([rules, added])
        lengths = np.concatenate([lengths, grown[added].sum(axis=1)])
    return Grammar(base, symbols, rules, lengths)


def _pair_slots(symbols: np.ndarray) -> np.ndarray:
    """A counter for each pair of neighbours; different pairs may share one."""
    mixed = (symbols[:-1] * np.int32(-1640531527)) ^ (symbols[1:] * np.int32(-2048144789))
    mixed >>= np.int32(32 - _HASH_BITS)
    mixed &= np.int32((1 << _HASH_BITS) - 1)
    return mixed.astype(np.intp)  # numpy would convert it again for every count and lookup


def _hashed_pairs(symbols: np.ndarray, slot: np.ndarray, full: np.ndarray, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of frequent pairs and a number of each place's pair: one pair of each full counter."""
    last = np.zeros(1 << _HASH_BITS, np.int32)
    last[slot] = np.arange(len(slot), dtype=np.int32)
    example = last[slot[full]]
    at = full[(symbols[full] == symbols[example]) & (symbols[full + 1] == symbols[example + 1])]
    at = at[_every_other(np.diff(at, prepend=-2) != 1)]
    at = at[(np.bincount(slot[at], minlength=1) >= frequent)[slot[at]]]
    return at, slot[at]


def _exact_pairs(symbols: np.ndarray, slot: np.ndarray, full: np.ndarray, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """The same by exact counts. Where two pairs overlap, the more frequent one is taken, so that one goes everywhere."""
    pair = symbols[full].astype(np.int64) << 32 | symbols[full + 1]
    apart = _every_other((np.diff(full, prepend=-2) != 1) | (np.diff(pair, prepend=-1) != 0))
    at = full[apart]
    _, code, count = np.unique(pair[apart], return_inverse=True, return_counts=True)
    at, code = at[count[code] >= frequent], code[count[code] >= frequent]
    rank = count[code] * len(count) + code
    beside = np.diff(at) == 1
    taken = np.ones(len(at), bool)
    taken[:-1] &= ~(beside & (rank[:-1] < rank[1:]))
    taken[1:] &= ~(beside & (rank[1:] < rank[:-1]))
    at, code = at[taken], code[taken]
    enough = (np.bincount(code, minlength=1) >= frequent)[code]
    return at[enough], code[enough]


def _every_other(starts: np.ndarray) -> np.ndarray:
    """Marks the first, third, ... member of each run; ``starts`` marks where runs begin."""
    place = np.arange(len(starts))
    return (place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every document, append ``end_id``, and write shards in ascending doc_id order to ``path``.

    A null text is empty; rows without an id come first; rows that share an id stay
    next to each other in any order; other columns are ignored.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, flats, sizes, held = [], [], [], 0
        for batch in (s for b in batches for s in slices(b)):
            flat, n = byte_encoder(tokenizer).encode(texts_of(batch))
            flats.append(np.insert(flat, np.cumsum(n), end_id))
            sizes.append(n + 1)
            doc_ids += batch.column("doc_id").to_pylist()
            held += len(flats[-1])
            if held >= SHARD_IDS:
                yield _shard(part, shard, doc_ids, np.concatenate(sizes), np.concatenate(flats))
                doc_ids, flats, sizes, held, shard = [], [], [], 0, shard + 1
        if doc_ids:
            yield _shard(part, shard, doc_ids, np.concatenate(sizes), np.concatenate(flats))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARDS).write.parquet(path)


def _shard(part: int, shard: int, doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    grammar = compress(ids)
    numbers = [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(ids)]), pa.array([grammar.base])]
    arrays = [
        np.array([x or 0 for x in doc_ids], "<i8"), np.array([x is None for x in doc_ids], np.uint8), sizes.astype("<u4"),
        grammar.symbols.astype("<u4"), grammar.rules.astype("<u4"), grammar.lengths.astype("<u4"),
    ]
    names = [x.split()[0] for x in SHARDS.split(", ")]
    return pa.RecordBatch.from_arrays(numbers + [pa.array([a.tobytes()], pa.binary()) for a in arrays], names=names)


def _grammar(row: dict) -> Grammar:
    symbols, rules, lengths = (np.frombuffer(row[c], "<u4").astype(np.int64) for c in ("symbols", "rules", "lengths"))
    return Grammar(row["plain_ids"], symbols, rules.reshape(-1, 2), lengths)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            ids = _grammar(row).read().astype("<u4")
            sizes = np.frombuffer(row["sizes"], "<u4").astype(np.int64)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            no_id = np.frombuffer(row["no_id"], np.uint8).astype(bool)
            columns = [
                pa.array(np.full(len(sizes), row["part"], np.int32)), pa.array(np.full(len(sizes), row["shard"], np.int32)),
                pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=no_id), pa.array(starts), pa.array(sizes),
                pa.array(crcs, pa.int64()),
            ]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.view("<i4")))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["part", "shard", "doc_id", "local", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    shards = spark.read.parquet(path)
    kinds = "part int, shard int, doc_id long, local long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    found = shards.mapInArrow(documents, kinds)
    # ids before each shard: sums within a partition, then over the partitions
    totals = shards.select("part", "shard", F.col("n_tokens").alias("n"))
    within = totals.withColumn("ahead", F.sum("n").over(Window.partitionBy("part").orderBy("shard")) - F.col("n"))
    parts = totals.groupBy("part").agg(F.sum("n").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    ahead = within.join(parts, "part").select("part", "shard", (F.col("ahead") + F.col("base")).alias("ahead"))
    out = ["doc_id", (F.col("ahead") + F.col("local")).alias("start"), "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    return found.join(ahead, ["part", "shard"]).select(*out)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files and read back: place, length and checksum of each one's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path, with_ids=False)
