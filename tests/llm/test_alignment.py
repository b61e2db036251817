"""Tokenizer alignment next to a plain loop over whole texts, on made-up documents."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from admitrisk.llm import alignment

TEXTS = ["", None, " ", "a", "one two  three\n four ", "Don't 12,345 it's\t\tfine\r\n\n  end", "naïve café 日本語 テキスト 🙂 done", "x▁y z",
         "<|endoftext|> </s> <unk>", "one two  three\n four ", "\x00\x1c \x85 a  b　 c", "word " * 900, "ab" * 700 + " cd",
         "The quick brown fox, antidisestablishmentarianism! #$%^ _x_ -- (y) ", "é́ à b"]


def token_bytes():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    letters = alignment.byte_letters()

    def of_a(text):
        return [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]

    def of_b(text):
        return [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text)]
    return of_a, of_b


def with_ends(tokens):
    end, out = 0, []
    for i, spelled in tokens:
        out.append((i, end, end := end + len(spelled)))
    return out


def brute_force(texts):
    of_a, of_b = token_bytes()
    rows, documents = [], Counter()
    for text in texts:
        a, b = (of_a(text), of_b(text)) if text else ([], [])
        whole = (" " + text).encode() if text else b""
        if any(b"".join(spelled for _, spelled in side) != whole for side in (a, b)):
            a, b = [], []
        a, b = with_ends(a), with_ends(b)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [tuple([i for i, s, e in side if start <= s and e <= end] for side in (a, b)) for start, end in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        documents.update(set(links))
        rows.append((len(a), len(b), groups, links))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    for n_a, n_b, groups, links in rows:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (n_a, n_b, len(groups), len(links), sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.fixture(scope="module")
def files():
    return alignment.read_file(alignment.BYTE_LEVEL).decode(), alignment.read_file(alignment.PIECES)


@pytest.mark.parametrize("most_broadcast", [1_000_000, 40, 0])
def test_equals_a_plain_loop(spark, files, monkeypatch, most_broadcast):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    got = alignment.with_link_counts(alignment.align_documents(docs, *files), most_broadcast)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r["doc_id"]: tuple(r[n] for n in names) for r in got.collect()}
    assert got == dict(enumerate(brute_force(TEXTS)))


def test_texts_in_parts_and_forgotten_chunks_change_nothing(files, monkeypatch):
    import pyarrow as pa
    batch = pa.record_batch({"doc_id": list(range(len(TEXTS))), "text": TEXTS})

    def rows():
        aligner = alignment.Aligner(alignment.byte_level_side(files[0]), alignment.piece_side(files[1]))
        return [tuple(map(str, row)) for row in alignment._aligned_rows(batch, aligner)]
    whole = rows()
    monkeypatch.setattr(alignment, "CHARACTERS_AT_ONCE", 50)
    monkeypatch.setattr(alignment, "MOST_CHUNKS", 3)
    assert rows() == whole


def test_repeated_and_missing_rows(spark, files):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")
    rows = alignment.with_link_counts(alignment.align_documents(docs, *files)).collect()
    assert len(rows) == 3 and {(r["n_links"], r["count_sum"]) for r in rows} == {(2, 6)}
    assert alignment.with_link_counts(alignment.align_documents(docs.limit(0), *files)).count() == 0
