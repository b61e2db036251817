"""The jobs over whole tables, and the corpus pipeline, on a small folder of documents with odd rows."""

import base64
import hashlib
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from admitrisk.llm import byte_bpe, jobs, token_files

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sha(data):
    return hashlib.sha256(data).hexdigest()


def learnable(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 != 0


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Texts by id.  Words, insults and labels are made up for these tests."""
    rng = np.random.default_rng(11)

    def text(n):
        return " ".join("".join(chr(97 + c) for c in rng.integers(0, 12, 6)) for _ in range(n))

    texts = {i: text(60) for i in range(200)}
    insulting = [i for i in texts if i % 4 == 0]
    for i in insulting:
        texts[i] += " blockhead nitwit" * 3
    passage = text(70)
    texts |= {300: f"{text(40)} {passage}", 301: f"{text(90)} {passage} {text(5)}", 302: texts[1], 303: texts[1],
              304: None, 305: "", 306: " \t\n", 307: "Ünï çödé 漢字 🙂 " * 3, 308: "one"}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in insulting)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, set(insulting)


def by_id(result, texts):
    rows = result.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) and set(found) == set(texts)
    return found


def test_encoded_documents_have_the_digests_of_the_reference_ids(spark, made_up):
    folder, texts, _ = made_up
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    pieces = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=pieces, special_tokens={})
    for i, row in by_id(jobs.encode_documents(spark, folder), texts).items():
        ids = reference.encode_ordinary(texts[i] or "")
        assert tuple(row) == (i, len(ids), sha(",".join(map(str, ids)).encode()), sha((texts[i] or "").encode()))


def test_written_tokens_lie_in_order_of_documents(spark, made_up):
    folder, texts, _ = made_up
    tokenizer = Tokenizer.from_str(token_files.read_definition())
    found, start = by_id(jobs.write_document_tokens(spark, folder), texts), 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_toxicity_marks_held_out_documents_and_predicts_them(spark, made_up):
    folder, texts, insulting = made_up
    for i, row in by_id(jobs.score_toxicity(spark, folder), texts).items():
        assert row["held_out"] == (not learnable(i))
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.5) == int(i in insulting)


def test_kept_text_without_repeated_passages_and_bytes(spark, made_up):
    folder, texts, _ = made_up
    passages = by_id(jobs.remove_document_passages(spark, folder), texts)
    own = texts[301].split()
    assert tuple(passages[301]) == (301, 165, 70, sha(" ".join(own[:90] + own[160:]).encode()))
    assert tuple(passages[302]) == (302, 60, 60, sha(b""))
    assert passages[1]["n_removed"] == passages[300]["n_removed"] == passages[304]["n_words"] == 0
    repeats = by_id(jobs.remove_document_repeats(spark, folder), texts)
    for i in (1, 302, 303):
        size = len(texts[i].encode())
        assert tuple(repeats[i]) == (i, size, size, 1, sha(b""))
    assert tuple(repeats[304]) == (304, 0, 0, 0, sha(b""))


def test_near_duplicates_and_shards(spark, made_up):
    folder, texts, _ = made_up
    groups = by_id(jobs.group_near_duplicates(spark, folder), texts)
    assert [groups[i]["component_id"] for i in (1, 302, 303, 304, 305, 306)] == [1, 1, 1, 304, 304, 304]
    assert groups[304]["fingerprint"] == "0" * 16
    shards = by_id(jobs.shard_documents(spark, folder), texts)
    for i, row in shards.items():
        data = (texts[i] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (len(data) + 1, zlib.crc32(data), "bytes")
        assert 0 <= row["shard"] < 16 and row["grown_shard"] is None


def test_pipeline_drops_toxic_documents_copies_and_passages(spark, made_up):
    folder, texts, insulting = made_up
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"]: r for r in rows}
    assert set(kept) == set(texts) - insulting - {302, 303, 305, 306}
    own = texts[301].split()
    assert kept[301]["decoded_sha256"] == sha(" ".join(own[:90] + own[160:]).encode())
    assert kept[307]["decoded_sha256"] == sha(texts[307].encode())
    assert [r["mix_order"] for r in rows] == sorted(r["mix_order"] for r in rows)


def test_pipeline_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
