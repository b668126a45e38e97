"""Which ids of two tokenizers stand for the same text, occurrence by occurrence.

Both tokenizers cut the same bytes. Offsets where both end a token split a text into
groups, and two tokens are linked where their bytes overlap. How often each pair of ids is
linked in the whole corpus tells which id of one vocabulary stands for which of the other.

Most groups hold one token of each side with the same bytes. Their pair follows from the
first id by a table made beforehand, so they are counted in a vector as long as the
vocabulary, once per task. Only links of other groups are counted by pair in a shuffle, and
there a *block* of documents counts each of its pairs once. The pairs' totals go back to
the blocks the same way, and each block adds them up for its documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.byte_tokens import byte_encoder, byte_letters
from footfall.llm.piece_tokens import piece_encoder
from footfall.llm.storage import read_table, slices, store, texts_of, tokenizer_file

SLICE = 1 << 20  # bytes of text in a block; each takes some hundred in work arrays
WORDS = 150_000  # words that each of the two encoders remembers per worker

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
# same: first ids of one-to-one groups; links: places of the other links' pairs in ``pairs``; both with their number per document
BLOCK = f"block long, docs array<struct<{DOCUMENT.replace(' ', ':').replace(',:', ',')}>>, same binary, n_same array<int>, links binary, n_other array<int>"


class Aligner:
    """Encodes texts with a byte-level and a SentencePiece vocabulary, A and B, and groups their tokens."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.a, self.b = byte_encoder(byte_path), piece_encoder(piece_path)
        self.a.words.limit = self.b.words.limit = WORDS
        values = {chr(c): b for b, c in enumerate(byte_letters().tolist())}
        tokenizer = self.a.tokenizer
        a_bytes = [bytes(values.get(c, 63) for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        letters = self.b.letters.tobytes()
        b_bytes = [letters[s : s + n] for s, n in zip(self.b.starts.tolist(), self.b.sizes.tolist())]
        by_bytes = {t: i for i, t in reversed(list(enumerate(b_bytes))) if t}
        # B's id with the same bytes for each id of A, or -1
        self.same = np.array([by_bytes.get(t, -1) for t in a_bytes], np.int64)
        self.sizes = tuple(np.array([len(t) for t in x], np.int64) for x in (a_bytes, b_bytes))
        # ids as text, by what follows: the same side's next token, the other side, the next group
        self.texts = np.array([f"{i}{end}" for end in ",|;" for i in range(max(len(a_bytes), len(b_bytes)))], object)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Flat ids of A and B and their number per text; none for texts whose tokens' bytes aren't a space and the text."""
        a, n_a = self.a.encode([" " + t if t else "" for t in texts])
        b, n_b = self.b.encode(texts)
        # both keep every byte, but for a space's mark in a text: it comes back as a space, which is shorter
        size = np.array([len(t.encode("utf-8", "replace")) + 1 if t else 0 for t in texts], np.int64)
        kept = (_sums(self.sizes[0][a], n_a) == size) & (_sums(self.sizes[1][b], n_b) == size)
        if not kept.all():
            a, b, n_a, n_b = a[np.repeat(kept, n_a)], b[np.repeat(kept, n_b)], n_a * kept, n_b * kept
        return a.astype(np.int64), n_a, b.astype(np.int64), n_b


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per worker process and pair of vocabularies."""
    return Aligner(byte_path, piece_path)


def grouped(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The group of each token of A and B, from their lengths over the same bytes, and all links as places in A and B."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    over = np.searchsorted(b_ends, a_ends)  # the token of B over the last byte of each token of A
    shared = b_ends[over] == a_ends if len(a_ends) else np.zeros(0, bool)
    b_shared = np.zeros(len(b_ends), bool)
    b_shared[over[shared]] = True
    inner = np.flatnonzero(~b_shared)
    links = np.concatenate([np.arange(len(a_ends)), np.searchsorted(a_ends, b_ends[inner])]), np.concatenate([over, inner])
    return np.cumsum(shared) - shared, np.cumsum(b_shared) - b_shared, *links


def _per_document(owner: np.ndarray, documents: int) -> np.ndarray:
    return np.bincount(owner, minlength=documents)


def _packed(values: np.ndarray, below: int) -> pa.Array:
    """One binary value with all numbers, two bytes each if they all fit."""
    return pa.array([values.astype("<u2" if below <= 1 << 16 else "<u4").tobytes()])


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}") if count else np.zeros(0, np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    """One list with all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def aligned_blocks(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per block of documents with ``BLOCK``'s columns and its distinct ``pairs`` with their ``counts``.

    A pair is A's id times 2**32 plus B's. Rows without a block count a task's one-to-one groups.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(byte_path, piece_path)
        block = TaskContext.get().partitionId() << 32
        plain = np.zeros(len(tools.same), np.int64)
        empty = None
        for batch in (s for x in batches for s in slices(x, limit=SLICE)):
            a, n_a, b, n_b = tools.encode(texts_of(batch))
            n = len(n_a)
            a_group, b_group, left, right = grouped(tools.sizes[0][a], tools.sizes[1][b])
            a_doc = np.repeat(np.arange(n), n_a)
            in_a, in_b = np.bincount(a_group), np.bincount(b_group)
            single = (in_a == 1) & (in_b == 1)
            same = single[a_group]
            same[same] = tools.same[a[same]] == b[single[b_group]]  # bytes that two ids share belong to the other links
            plain += np.bincount(a[same], minlength=len(plain))
            other = ~same[left]
            left, right = left[other], right[other]
            by_document = np.argsort(a_doc[left], kind="stable")
            left, right = left[by_document], right[by_document]
            pairs, place, counts = np.unique(a[left] << 32 | b[right], return_inverse=True, return_counts=True)

            # each group's ids: A's, then B's
            a_last, b_last = (np.append(g[1:] != g[:-1], True) if len(g) else np.zeros(0, bool) for g in (a_group, b_group))
            ids = np.concatenate([a + len(tools.texts) // 3 * a_last, b + len(tools.texts) // 3 * 2 * b_last])
            order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
            written, texts, at = tools.texts[ids[order]].tolist(), [], 0
            for size in (n_a + n_b).tolist():
                texts.append(hashlib.sha256("".join(written[at : at + size])[:-1].encode()).hexdigest() if size else "")
                at += size

            groups = _per_document(a_doc[a_last], n)
            columns = [batch.column("doc_id"), *map(pa.array, (n_a, n_b, groups, n_a + n_b - groups)), pa.array(texts, pa.string())]
            rows = pa.StructArray.from_arrays(columns, names=[c.split()[0] for c in DOCUMENT.split(", ")])
            n_same, n_other = _per_document(a_doc[same], n).astype(np.int32), _per_document(a_doc[left], n).astype(np.int32)
            columns = [
                pa.array([block]), pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), rows), _packed(a[same], len(plain)),
                _lists(n_same), _packed(place, len(pairs)), _lists(n_other), _lists(pairs), _lists(counts),
            ]
            found = pa.RecordBatch.from_arrays(columns, names=names)
            yield found
            empty = [pa.nulls(1, c.type) for c in columns[:6]]
            block += 1
        seen = np.flatnonzero(plain)
        if len(seen):
            yield pa.RecordBatch.from_arrays([*empty, _lists(seen << 32 | tools.same[seen]), _lists(plain[seen])], names=names)

    names = [*(c.split()[0] for c in ("block", "docs", "same", "n_same", "links", "n_other")), "pairs", "counts"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(align, f"{BLOCK}, pairs array<long>, counts array<long>")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair: (pair, n, plain), ``plain`` if a one-to-one group with equal bytes has it."""
    counted = blocks.select(F.col("block").isNull().alias("plain"), F.inline(F.arrays_zip("pairs", "counts")))
    return counted.groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("n"), F.bool_or("plain").alias("plain"))


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """Aligned documents, and the corpus-wide count of every linked pair (a_id, b_id, n).

    A space and the text are encoded with the byte-level vocabulary A, the text with the
    SentencePiece vocabulary B, which adds that space. For each row: doc_id; ``n_a`` and
    ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best``, the links whose pair is linked as
    often as any pair of its B id; ``count_sum``, the counts of its links' pairs added up; and
    ``groups_sha256``, a checksum of the groups' ids.

    Null and empty texts have no tokens, nor have texts whose tokens' bytes differ from them.
    Their numbers are 0 and their checksum is ''. Repeated rows and ids are rows of their own
    and count each time; other columns are ignored. An empty table gives empty results.
    """
    blocks = store(aligned_blocks(docs, byte_path, piece_path), "aligned-blocks")
    counts = store(pair_counts(blocks), "pair-counts")
    # at most one row for each id of a vocabulary
    best = _by_id(counts.groupBy(F.expr("pair & 4294967295").alias("id")).agg(F.max("n").alias("n")))
    plain = counts.filter("plain").select(F.shiftright("pair", 32).alias("id"), F.expr("pair & 4294967295").alias("b"), "n").collect()
    total, is_best = _vector({r["id"]: r["n"] for r in plain}), _vector({r["id"]: int(best[r["b"]] == r["n"]) for r in plain})

    def add_up(block: pa.Table, totals: pa.Table) -> pa.Table:
        places = totals.column("place").to_numpy()
        count, top = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        n = totals.column("n").to_numpy()
        count[places] = n
        top[places] = best[totals.column("pair").to_numpy() & 0xFFFFFFFF] == n
        out = []
        for row in range(block.num_rows):
            docs, n_same, n_other = (block.column(c)[row].values for c in ("docs", "n_same", "n_other"))
            n_same, n_other = n_same.to_numpy().astype(np.int64), n_other.to_numpy().astype(np.int64)
            same = _unpacked(block.column("same")[row].as_py(), n_same.sum())
            links = _unpacked(block.column("links")[row].as_py(), n_other.sum())
            pairs = ((is_best, top), (total, count))
            sums = [_sums(of_same[same], n_same) + _sums(of_links[links], n_other) for of_same, of_links in pairs]
            out.append(pa.Table.from_arrays([*docs.flatten(), *map(pa.array, sums)], names=names))
        return pa.concat_tables(out)

    names = [*(c.split()[0] for c in DOCUMENT.split(", ")), "n_best", "count_sum"]
    rows = blocks.filter("block is not null")
    wanted = rows.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair")).join(counts.select("pair", "n"), "pair")
    aligned = rows.drop("pairs", "counts").groupBy("block").cogroup(wanted.groupBy("of_block")).applyInArrow(
        add_up, f"{DOCUMENT}, n_best long, count_sum long"
    )
    pairs = counts.select(F.shiftright("pair", 32).cast("int").alias("a_id"), F.expr("cast(pair & 4294967295 as int)").alias("b_id"), "n")
    return aligned, pairs


def _vector(values: dict[int, int]) -> np.ndarray:
    out = np.zeros(max(values, default=0) + 1, np.int64)
    out[list(values)] = list(values.values())
    return out


def _by_id(table: DataFrame) -> np.ndarray:
    return _vector({r["id"]: r["n"] for r in table.collect()})


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over runs of the given sizes."""
    ends = np.cumsum(sizes)
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[ends] - total[ends - sizes]


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with how their byte-level and SentencePiece tokens fall together."""
    docs = read_table(spark, data_dir, "documents")
    aligned, _ = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
