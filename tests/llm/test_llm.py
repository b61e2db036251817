"""Each operator on small made-up rows, next to a brute-force version or an exact round trip."""

import base64
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from admitrisk.llm import (byte_bpe, cover_tree, lattice, mixing, passages, repeated_bytes, sharding, simhash,
                           token_files, toxicity)
from admitrisk.workspace import run_folder, shared_dir

SCHEMA = "doc_id bigint, text string, source string, kept string, shard int, score string"


def words(rng, n, size=400):
    return [f"w{i}" for i in rng.integers(0, size, n)]


def made_up_texts():
    """Invented texts: unrelated ones, copies, near copies, shared passages, and odd ones."""
    rng = np.random.default_rng(5)
    texts = [" ".join(words(rng, int(n))) for n in rng.integers(1, 400, 40)]
    shared = " ".join(words(rng, 120))
    texts += [f"{' '.join(words(rng, 60))} {shared} {' '.join(words(rng, 9))}" for _ in range(12)]
    texts += [texts[3], texts[3], texts[7].replace("w1", "v1"), shared, " ".join(shared.split()[10:62])]
    texts += ["", None, "   ", "ü" * 500, "ab" * 900, "one", "a\tb\x0bc d  e\n", "x " * 300]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    shared_dir(spark)
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "k", 1, "z") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, rows[45][1], "s1", "k", 1, "z")], SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def known(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] is not None}


def covered_by(windows, size, length):
    gone = [False] * size
    for start in windows:
        gone[start:start + length] = [True] * length
    return gone


def test_repeated_passages_equal_brute_force(docs):
    texts = {i: t.encode().split() for i, t in known(docs).items()}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][at:at + 50]), i)
    result = passages.remove_repeated_passages(docs)
    assert set(result.columns) == {*docs.columns, "n_words", "n_removed"}
    rows = result.collect()
    assert len(rows) == docs.count()
    for row in rows:
        own = texts.get(row["doc_id"])
        if own is None:
            assert row["n_removed"] == 0
            continue
        gone = covered_by([a for a in range(len(own) - 49) if first[tuple(own[a:a + 50])] < row["doc_id"]], len(own), 50)
        assert (row["n_words"], row["n_removed"]) == (len(own), sum(gone))
        assert row["kept"].encode() == b" ".join(w for w, g in zip(own, gone) if not g)


def test_repeated_bytes_equal_brute_force(docs):
    texts = {i: t.encode() for i, t in known(docs).items()}
    seen = {}
    for t in texts.values():
        for at in range(len(t) - 199):
            seen[t[at:at + 200]] = seen.get(t[at:at + 200], 0) + 1
    for row in repeated_bytes.remove_repeated_bytes(docs).where("doc_id is not null").collect():
        own = texts[row["doc_id"]]
        gone = covered_by([a for a in range(len(own) - 199) if seen[own[a:a + 200]] > 1], len(own), 200)
        assert bytes(row["kept"]) == bytes(b for b, g in zip(own, gone) if not g)
        assert row["n_spans"] == sum(g and not before for g, before in zip(gone, [False, *gone]))


def test_repeated_bytes_find_the_smallest_gram_far_into_a_text():
    size = (1 << 26) + 5000
    text = np.random.default_rng(7).integers(97, 123, size, dtype=np.uint8)
    text[-1000:] = text[1000:2000]
    batch = pa.record_batch({"doc_id": [1], "text": [text.tobytes().decode()]})
    blocks, = repeated_bytes._first_blocks(200, 64)(iter([batch]))
    first, bucket = blocks["first"].to_numpy(), blocks["bucket"].to_numpy()
    early, late = (set(bucket[(first >= a) & (first < a + 600)]) for a in (1000, size - 1000))
    assert len(early & late) >= 4


def brute_fingerprint(text):
    parts = text.encode().lower().split()
    runs = [b" ".join(parts[i:i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    lowest = dict(zip(ids, ids))
    while True:
        before = dict(lowest)
        for a in ids:
            lowest[a] = min(lowest[b] for b in ids if b == a or linked(a, b))
        if before == lowest:
            return lowest


def test_near_duplicate_groups_equal_brute_force(docs):
    prints = {i: brute_fingerprint(t) for i, t in known(docs).items()}
    lowest = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = simhash.near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == lowest
    assert all(r["fingerprint"] % 2**64 == prints[r["doc_id"]] for r in rows)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = np.random.default_rng(6)
    a, b, c, d = (" ".join(words(rng, 80)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (4, c), (4, d)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (3, c), (4, d)], key=str)


def test_near_copies_in_files_and_clashing_columns(spark, tmp_path):
    text = " ".join(words(np.random.default_rng(8), 80))
    rows = [(i, text if i % 2 else f"text {i} " * 9, i, "p") for i in range(8)]
    spark.createDataFrame(rows, "doc_id bigint, text string, row int, place string").repartition(3).write.parquet(str(tmp_path / "t"))
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(str(tmp_path / "t")), "")
    assert sorted(map(tuple, kept.collect())) == [rows[i] for i in (0, 1, 2, 4, 6)]


def test_vantage_point_tree_finds_every_pair_across_shards(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-2**63, 2**63, 700)
    near = base[:300] ^ (1 << rng.integers(0, 63, 300)) ^ (1 << rng.integers(0, 63, 300))
    prints = np.unique(np.concatenate([base, near]))
    frame = spark.createDataFrame([(int(p),) for p in prints], "fingerprint bigint")
    links = simhash.near_links(frame, 3, shard_size=64).collect()
    forest = simhash.Forest(len(prints))
    forest.link(*(np.searchsorted(prints, [r[c] for r in links]) for c in ("a", "b")))
    expected = simhash.Forest(len(prints))
    expected.link(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3))
    assert np.array_equal(forest.roots(), expected.roots())


def test_byte_bpe_equals_tiktoken_and_round_trips(docs):
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    pieces = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=pieces, special_tokens={})
    ids = docs.select("text", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    for row in ids.withColumn("bytes", byte_bpe.decode_ids(F.col("ids"), ranks)).collect():
        assert row["ids"] == reference.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]) == (row["text"] or "").encode()


def test_token_files_read_back_in_order(spark, docs):
    definition = token_files.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    path = run_folder(spark, "test-tokens")
    token_files.write_token_files(docs.where("doc_id is not null"), path, definition, files=3)
    start = 0
    found = {r["doc_id"]: r for r in token_files.token_index(spark, path).collect()}
    for i, text in sorted(known(docs).items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_shards_hold_near_equal_bytes_and_gapless_places(spark, docs):
    records = sharding.measured_records(docs)
    totals = sharding.slot_totals(records)
    slot_map = sharding.rebalance(sharding.first_map(spark, 4), totals, 4)
    rows = sharding.assign_shards(records, slot_map, totals).collect()
    assert len(rows) == docs.count()
    held = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(held) - min(held) <= max(r["size"] for r in rows)
    for shard in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    grown = sharding.rebalance(slot_map, totals, 5).collect()
    assert {r["shard"] for r in grown} == set(range(5)) and len(grown) == sharding.SLOTS


def test_mix_keeps_every_document_and_the_repetition_limit(docs):
    rows = mixing.mix_sources(docs, max_repetitions=1.5).collect()
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.collect()}
    shares = {"a": 0.9, "b": 0.1}
    weights = mixing.mixing_weights(shares, max_repetitions=2)
    assert max(mixing.repetitions(shares, weights).values()) == pytest.approx(2)
    weights = mixing.mixing_weights(shares, target_entropy=0.5)
    assert mixing.entropy(weights) == pytest.approx(0.5)


def test_pipeline_returns_documents_in_the_order_of_the_mix(spark, monkeypatch, tmp_path):
    rows = [(i, f"text {i}", "en", "a" if i % 4 else "b", 7) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    expected = mixing.mix_sources(docs, max_repetitions=2.0).orderBy("mix_order").collect()
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in expected]
    assert len(found) > len(rows)


def test_mix_meets_a_budget(spark):
    rows = [(i, "t " * 10, "a" if i % 4 else "b", "", 0, "") for i in range(400)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), max_repetitions=3.0, budget=2000)
    held = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("mix_tokens").alias("n")).collect()}
    assert held == {"a": 1000, "b": 1000}


def test_toxicity_ranks_held_out_texts(spark):
    """The insults and labels are made up for this test."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        text = [f"{''.join(chr(97 + c) for c in rng.integers(0, 12, 7))}" for _ in range(40)]
        rows.append((i, " ".join(text + ["blockhead", "nitwit"] * 2 * toxic), toxic))
    data = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(data, data.where("doc_id < 400"))
    scored = data.withColumn("score", toxicity.toxicity_score(F.col("text"), model)).where("doc_id >= 400").collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)
    unlabelled = toxicity.fit_toxicity(data, data.where("false"))
    assert data.limit(3).select(toxicity.toxicity_score(F.lit(None).cast("string"), unlabelled)).first()[0] < 0.5


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(200, 16))
    near = base[:80] + rng.normal(size=(80, 16)) * 0.45
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, base[:5], base[:5]]))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id bigint, embedding array<double>")


def test_lattice_links_are_right_and_nearly_complete(vectors):
    found = {r["vec_id"]: r for r in lattice.near_duplicate_vectors(vectors).collect()}
    assert len(found) == vectors.count()
    good = {r["vec_id"]: np.array(r["embedding"]) for r in vectors.where("vec_id < 1000").collect()}
    x = np.array([good[i] / np.linalg.norm(good[i]) for i in sorted(good)])
    linked = (x @ x.T >= 0.9).sum(axis=1) - 1
    counted = np.array([found[i]["n_links"] for i in sorted(good)])
    assert (counted <= linked).all() and counted.sum() >= 0.9 * linked.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1000, 1006))


def test_lattice_links_do_not_depend_on_vectors_of_other_lengths(spark):
    rng = np.random.default_rng(4)
    rows = []
    for size in (16, 24):
        base = rng.normal(size=(150, size))
        near = base + rng.normal(size=base.shape) * 0.2
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]))]
    both = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    apart = [lattice.near_duplicate_vectors(both.where(F.size("embedding") == size)).collect() for size in (16, 24)]
    assert all(sum(r["n_links"] for r in part) >= 290 for part in apart)
    assert set(lattice.near_duplicate_vectors(both).collect()) == {*apart[0], *apart[1]}


def test_top_k_equals_brute_force(vectors):
    rows = cover_tree.top_k(vectors, F.col("vec_id") % 20 == 0, k=4).where("query_id < 1000").collect()
    good = {r["vec_id"]: np.floor(np.array(r["embedding"]) * 1024).astype(int) for r in vectors.where("vec_id < 1000").collect()}
    good[1002] = np.zeros(16, int)
    expected = set()
    for q in [i for i in good if i % 20 == 0 and i < 1000]:
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:4]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in rows} == expected


def test_top_k_refuses_queries_of_too_many_lengths(spark):
    vectors = spark.range(1, cover_tree.MAX_SIZES + 2).select(
        F.col("id").alias("vec_id"), F.array_repeat(F.lit(1.0), F.col("id").cast("int")).alias("embedding"))
    with pytest.raises(ValueError, match="lengths"):
        cover_tree.top_k(vectors, F.lit(True))


def test_empty_tables(spark, empty):
    definition, ranks = token_files.read_definition(), byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    none = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    records = sharding.measured_records(empty)
    totals = sharding.slot_totals(records)
    slot_map = sharding.rebalance(sharding.first_map(spark, 4), totals, 4)
    token_files.write_token_files(empty, path := run_folder(spark, "test-empty"), definition)
    for result in (passages.remove_repeated_passages(empty), repeated_bytes.remove_repeated_bytes(empty),
                   simhash.near_duplicate_groups(empty), mixing.mix_sources(empty), lattice.near_duplicate_vectors(none),
                   cover_tree.top_k(none, F.lit(True)), sharding.assign_shards(records, slot_map, totals),
                   token_files.token_index(spark, path), empty.select(byte_bpe.encode_text(F.col("text"), ranks))):
        assert result.count() == 0
