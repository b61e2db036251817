"""Turns raw documents into token ids for training, in stages that each write a table.

``run(spark, data_dir)`` filters toxic documents, keeps one document of each group of near
copies, removes passages that earlier documents hold, mixes the sources and
encodes what is left.  Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from admitrisk.llm import byte_bpe, jobs, mixing, passages, simhash, toxicity
from admitrisk.llm.rolling import stored
from admitrisk.workspace import run_folder, shared_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~jobs.held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def _in_files(docs: DataFrame) -> DataFrame:
    """``docs`` as rows of files, which tell every row's place however often they are read."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return stored(docs)
    return docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id.

    Rows without an id come after all others.  Among rows that repeat an id, or have none, a hash of
    their columns decides, and of equal rows one stays.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    rows = _in_files(docs).select(F.struct(*docs.columns).alias("doc"), place.alias("place"))
    doc_id = F.col("doc.doc_id")
    rank = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), F.xxhash64("doc").alias("hash"), "place")
    groups = simhash.near_duplicate_groups(rows.select(rank.alias("doc_id"), "doc.text"), words=3, radius=3)
    copies = groups.where("doc_id.place != component_id.place").select("doc_id.place")
    return rows.join(copies, "place", "left_anti").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the 50-word passages of earlier ones; text with nothing to cut stays as it is."""
    kept = passages.remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return kept.withColumns({"text": text, "n_chars": F.char_length(text).cast("bigint")}).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of small sources up to twice, so that the sources' shares of words lie closer together.

    Rows are shuffled by ``mix_order``, which stays with them because files may be read in any order.
    """
    return mixing.mix_sources(docs, max_repetitions=2.0).select(*docs.columns, "mix_order").orderBy("mix_order")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, with a digest of the text that they decode to."""
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    ids = docs.select("doc_id", "source", "mix_order", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", "source", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                      F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"), "mix_order")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage, in the order of the mix.  Stages write to a new folder under ``spark.checkpoint.dir``."""
    shared_dir(spark)
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(*COLUMNS)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs.orderBy("mix_order")
