"""The operators applied to whole tables, each as a function of ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet``, ``embeddings.parquet``, ``labels.parquet``, ``pages.parquet`` and
``conversations.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitrisk.llm import alignment, byte_bpe, cover_tree, lattice, mixing, passages, repeated_bytes, sharding, simhash, token_files, toxicity, url_rules
from admitrisk.llm import conversations as turn_repair
from admitrisk.workspace import run_folder, shared_dir

SHARDS = 16
BLOCKED, ALLOWED = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the tables in ``data_dir``."""
    shared_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, by a rebalanced map of virtual slots."""
    records = sharding.measured_records(table(spark, data_dir, "documents")).checkpoint()
    totals = sharding.slot_totals(records).checkpoint()
    path = run_folder(spark, "slot-map")
    first = sharding.first_map(spark, SHARDS)
    first.write.partitionBy("version").parquet(path)
    sharding.rebalance(first, totals, SHARDS).write.mode("append").partitionBy("version").parquet(path)
    current = spark.read.schema("virtual_slot int, shard int, version int").parquet(path).where("version = 1")
    return sharding.assign_shards(records, current, totals).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again: counts and digests of both."""
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    ids = table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                      F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by the checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labels of those not held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def write_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word BPE ids of every document, written in order of id and located by reading the files back."""
    path = run_folder(spark, "tokens")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, token_files.read_definition())
    return token_files.token_index(spark, path)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents each pass over the flattened mix of sources takes, and in which order."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"), max_repetitions=2.0)
    return mixed.select("doc_id", "source", "epoch", "mix_tokens", "mix_order")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), words=3, radius=3)
    return groups.withColumn("fingerprint", simhash.hexadecimal(F.col("fingerprint")))


def remove_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once 50-word windows of earlier documents are gone."""
    kept = passages.remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once 200-byte strings that occur twice are gone."""
    kept = repeated_bytes.remove_repeated_bytes(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and representative of every vector: cosine 0.9 or more."""
    return lattice.near_duplicate_vectors(table(spark, data_dir, "embeddings"), cosine=0.9)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best inner products of every hundredth vector with all others."""
    return cover_tree.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def repair_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns, for every ``conv_id`` of ``conversations``.

    One that has no row in ``turns`` is empty, and has no faults.
    """
    repaired = turn_repair.repair_conversations(turns).withColumnRenamed("conv_id", "repaired_id")
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conversations.select("conv_id").distinct()
    return ids.join(repaired, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce(lines, F.lit("")), 256).alias("repaired_sha256"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer overlap in every document, with corpus-wide counts."""
    definition, model = alignment.read_file(alignment.BYTE_LEVEL).decode(), alignment.read_file(alignment.PIECES)
    aligned = alignment.align_documents(table(spark, data_dir, "documents"), definition, model)
    return alignment.with_link_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the list of rules or else by what labels teach.

    The first number in a page's path is the document found there.  A url is unwanted if that document is
    labelled as toxic or of low quality.
    """
    pages, labels = table(spark, data_dir, "pages").select("page_id", "url"), table(spark, data_dir, "labels")
    number = F.regexp_extract(url_rules.url_path("url"), r"/(\d{1,18})(?!\d)", 1).try_cast("bigint")
    unwanted = F.coalesce((F.col("toxic") == 1) | (F.col("quality") == 0), F.lit(False))
    labelled = pages.join(labels, number == F.col("doc_id")).select("url", unwanted.alias("unwanted"))
    judged = url_rules.judge_urls(pages, labelled, BLOCKED, ALLOWED)
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined")
