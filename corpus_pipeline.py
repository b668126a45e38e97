"""The training-corpus pipeline: from raw documents to packed token sequences.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame. It is
written as Parquet and read again as the next stage's documents. All stages but the last
return the columns of the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import exact_dedup, near_duplicates, packing, personal_data, toxicity
from footfall.llm.storage import read_table, store, tokenizer_file


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; it is fitted on the table ``labels``."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail and network addresses, card and phone numbers by their kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and place it in training sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("drop toxic documents", drop_toxic_documents),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mask personal data", mask_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
