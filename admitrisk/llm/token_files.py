"""Token ids in Parquet files made for selective reads.

One row is one document: its id, its tokens as a list column, and their number.
Rows lie in order of ``doc_id`` within and across files, row groups and pages
are of set sizes, ids are delta or dictionary encoded, and every column chunk has a page
index.  A reader of a few documents, or of the counts alone, so skips the rest.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from admitrisk.llm.pieces import PieceIds, id_lists

VOCABULARY = "word_bpe_49k.json"
WORD = regex.compile(r"\P{White_Space}+")
# str.split() also cuts at these four, which are no white space to Unicode.
CONTROL = regex.compile(r"[\x1c-\x1f]")


def split_words(text: str) -> list[str]:
    """The parts of a text between white space."""
    return WORD.findall(text) if CONTROL.search(text) else text.split()


@lru_cache(maxsize=2)
def word_pieces(definition: str) -> PieceIds:
    """Ids of single words by the tokenizer.

    Its pre-tokens never hold white space, so that a text's ids are those of its
    words in turn.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode(words: list[str]) -> list[list[int]]:
        """Spellings that differ in ASCII case, or in a comma or full stop behind letters, share the work."""
        parts = [_parts(word) for word in words]
        distinct = {part for pair in parts for part in pair if part}
        # Small ASCII letters are one pre-token and need no normalisation: the merges alone decide.
        plain = {part for part in distinct if part.isascii() and part.isalpha()}
        others = list(distinct - plain)
        encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ids = {"": []} | {part: e.ids for part, e in zip(others, encoded)}
        ids |= {part: [token.id for token in tokenizer.model.tokenize(part)] for part in plain}
        return [ids[core] + ids[tail] for core, tail in parts]

    return PieceIds(split_words, encode)


def _parts(word: str) -> tuple[str, str]:
    """A word in two parts with the same ids: the tokenizer lower-cases, and no token joins letters and signs."""
    if not word.isascii():
        return word, ""
    word = word.lower()
    return (word[:-1], word[-1]) if word[-1] in ",." and word[:-1].isalpha() else (word, "")


def read_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer's definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_words(text: Column, definition: str, end_id: int | None = None) -> Column:
    """The ids of each text (``array<int>``), with ``end_id`` behind them; null is an empty text."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(texts, word_pieces(definition), end_id)

    return encode(text)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int | None = 2, files: int | None = None,
                      dictionary: bool = False, row_group_bytes: int = 32 << 20, page_bytes: int = 64 << 10) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the files, ordered by ``doc_id``, to a new folder.

    ``files`` is their number, by default that of the shuffle partitions.  Ids are
    delta encoded, or dictionary encoded if ``dictionary`` says so.  A null id comes first;
    repeated ids are all kept, in order of their text.
    """
    ranged = docs.select("doc_id", "text")
    ranged = (ranged.repartitionByRange("doc_id") if files is None else ranged.repartitionByRange(files, "doc_id"))
    (ranged.sortWithinPartitions("doc_id", "text")
     .select("doc_id", encode_words(F.col("text"), definition, end_id).alias("ids"))
     .select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")
     .write.option("parquet.writer.version", "PARQUET_2_0" if not dictionary else "PARQUET_1_0")
     .option("parquet.enable.dictionary", str(dictionary).lower())
     .option("parquet.block.size", str(row_group_bytes)).option("parquet.page.size", str(page_bytes))
     .option("parquet.page.row.count.limit", "1000").option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each document; select or filter to read less."""
    return spark.read.schema("doc_id bigint, n_tokens bigint, ids array<int>").parquet(path)


def ids_checksum(ids: Column) -> Column:
    """The unsigned crc32 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(rows: pa.Array) -> pa.Array:
        values, ends = np.ascontiguousarray(rows.values.to_numpy(), dtype="<u4"), rows.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return checksum(ids)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document in the files.

    ``start`` is the number of ids in all documents before it.  Files follow each
    other in order of ``doc_id``: their totals, one row a file, say where each one
    begins, and the rest is counted inside the files.
    """
    rows = read_tokens(spark, path).select(
        "doc_id", "n_tokens", ids_checksum(F.col("ids")).alias("ids_crc32"),
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (read_tokens(spark, path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("held"))
             .select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("first")))
    above = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("above", F.coalesce(F.sum("n_tokens").over(above), F.lit(0)))
            .join(F.broadcast(files), "file")
            .select("doc_id", (F.col("first") + F.col("above")).alias("start"), "n_tokens", "ids_crc32"))
