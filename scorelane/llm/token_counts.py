"""Token counts of documents without encoding any document.

Each distinct pre-token is encoded once.  The documents' own pre-token frequencies
then meet these counts: the commonest pre-tokens, a fixed number of them, through a
table that every task holds, all others through a join.  No token ids are kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.tables import saved
from scorelane.llm.tokens import encoded_words, in_slices, pre_tokens
from scorelane.sources.tables import load_table

#: How many of the commonest pre-tokens every task holds (a few MB at any corpus size).
COMMON = 1 << 16


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in in_slices(batch):
            found = pc.value_counts(pre_tokens(some.column("text"))[1])
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])


def _pieces(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        ids = encoded_words(words, path)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(ids[w]) // 4 for w in words], pa.int64())], ["word", "n", "pieces"])


def _counted(batches: Iterator[pa.RecordBatch], common) -> Iterator[pa.RecordBatch]:
    listed = pa.array(common.value[0], pa.string())
    pieces = np.append(common.value[1], 0)
    for batch in batches:
        for some in in_slices(batch):
            bounds, words = pre_tokens(some.column("text"))
            at = pc.fill_null(pc.index_in(words, value_set=listed), len(listed)).to_numpy()
            unlisted = at == len(listed)
            known = np.concatenate([[0], np.cumsum(pieces[at])])[bounds]
            rare = np.concatenate([[0], np.cumsum(unlisted)])[bounds]
            size = pc.fill_null(pc.binary_length(some.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), size, pa.array(np.diff(known)), pa.ListArray.from_arrays(pa.array(rare, pa.int32()), words.filter(pa.array(unlisted)))],
                ["doc_id", "n_bytes", "known", "rare"],
            )


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048, n_common: int = COMMON) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    The file at ``tokenizer_path`` must describe a tokenizer that drops white space.  A null text counts as
    empty.  ``docs`` needs doc_id, which may repeat or be null, and text; other columns are ignored.  Rows stay one to
    one.  Every task holds the counts of the ``n_common`` commonest pre-tokens; that number never changes the result.
    """
    spark = docs.sparkSession
    words = docs.select("text").mapInArrow(_frequencies, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = saved(spark, words.mapInArrow(lambda b: _pieces(b, tokenizer_path), "word string, n long, pieces long"), "word-pieces")
    common = words.orderBy(F.desc("n"), "word").limit(n_common).select("word", "pieces").collect()
    held = spark.sparkContext.broadcast(([r["word"] for r in common], np.array([r["pieces"] for r in common], np.int64)))
    schema = "doc_id long, n_bytes long, known long, rare array<string>"
    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _counted(b, held), schema)
    parts = saved(spark, parts.withColumn("row", F.monotonically_increasing_id()), "word-counts")
    rest = parts.select("row", F.explode("rare").alias("word")).join(words.select("word", "pieces"), "word")
    rest = rest.groupBy("row").agg(F.sum("pieces").alias("rest"))
    total = F.col("known") + F.coalesce("rest", F.lit(0))
    return parts.join(rest, "row", "left").select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents by the lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return token_counts(load_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
