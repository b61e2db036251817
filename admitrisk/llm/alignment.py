"""Aligns the tokens that two tokenizers make of the same texts.

Tokens of both sides that overlap belong together.  Every token points to the
last token of the other side that it overlaps, and pointers are doubled until each
token points to the last one of its group, which names the group.

Both tokenizers cut a text wherever a blank follows a letter, digit or ASCII sign, so the
chunks between such places are aligned by themselves, and equal ones only once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, count, groupby, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from admitrisk.llm.rolling import portions, stored

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK = re.compile(r"(?<=[\w!-/:-@\[-`{-~])(?= )")
MOST_CHUNKS = 300_000
CHARACTERS_AT_ONCE = 1_000_000
# Id pairs whose counts are sent to every task; rarer ones are looked up by a shuffle.
MOST_BROADCAST = 250_000
SHIFT = 32
SPACE = "▁"
ALIGNED = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pairs array<bigint>,
    times array<bigint>"""


def byte_letters() -> dict[str, int]:
    """How byte-level vocabularies spell bytes: visible Latin-1 signs as they are, the others from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Side:
    """One tokenizer: the bytes that each id stands for, and the ids of texts."""

    def __init__(self, encode, spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.names = np.array([str(i) for i in range(len(spelled))], object)


def byte_level_side(definition: str) -> Side:
    """A byte-level BPE of the tokenizers library, by its JSON definition."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, letters = Tokenizer.from_str(definition), byte_letters()
    tokenizer.encode_special_tokens = True
    spelled = [b""] * tokenizer.get_vocab_size()
    for piece, i in tokenizer.get_vocab().items():
        spelled[i] = bytes(map(letters.__getitem__, piece)) if set(piece) <= letters.keys() else piece.encode()
    return Side(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], spelled)


def piece_side(model: bytes) -> Side:
    """A sentencepiece model, for texts that come with the blank that it would put before them."""
    definition = sentencepiece_model_pb2.ModelProto.FromString(model)
    if any(SPACE in p.piece.lstrip(SPACE) for p in definition.pieces):
        raise ValueError("a piece has a blank behind other signs, so texts cannot be cut at blanks")
    definition.normalizer_spec.add_dummy_prefix = False
    pieces = sentencepiece.SentencePieceProcessor(model_proto=definition.SerializeToString())
    spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace(SPACE, " ").encode()
               for i in range(pieces.get_piece_size()) for p in [pieces.id_to_piece(i)]]
    return Side(lambda texts: pieces.encode(texts, num_threads=1), spelled)


def last_of_group(pointer: np.ndarray) -> np.ndarray:
    """Where each chain of pointers ends; the last token of a group points to itself."""
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    return pointer


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


class Aligner:
    """Remembers the alignment of chunks; forgets all of them when there are too many."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self._forget()

    def _forget(self) -> None:
        # A chunk gets the next place when it is first looked up.
        self.places: defaultdict[str, int] = defaultdict(count().__next__)
        # Tokens of both sides and groups of each chunk; none where the bytes differ from the chunk's.
        self.counts = np.zeros((0, 3), np.int64)
        self.differs = np.zeros(0, bool)
        self.groups: list[str] = []
        self.first_link, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _learn(self) -> None:
        """Align the chunks that have a place only: the latest ones."""
        new = list(islice(reversed(self.places), len(self.places) - len(self.groups)))[::-1]
        if not new:
            return
        rows = [side.encode(new) for side in (self.a, self.b)]
        differs = np.zeros(len(new), bool)
        for i, chunk in enumerate(map(str.encode, new)):
            if any(b"".join(map(side.spelled.__getitem__, row[i])) != chunk for side, row in zip((self.a, self.b), rows)):
                differs[i], rows[0][i], rows[1][i] = True, [], []
        ids_a, ids_b = (np.fromiter(chain.from_iterable(row), np.int64) for row in rows)
        held_a, held_b = (np.fromiter(map(len, row), np.int64, len(new)) for row in rows)
        ends_a, ends_b = np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b])
        starts_a, starts_b = ends_a - self.a.lengths[ids_a], ends_b - self.b.lengths[ids_b]
        # The tokens of b that each of a overlaps, and the last one the other way round.
        first, last = np.searchsorted(ends_b, starts_a, "right"), np.searchsorted(starts_b, ends_a) - 1
        last_a = np.searchsorted(starts_a, ends_b) - 1
        # Tokens of b come first; one that ends where its last partner ends is the last of its group.
        own = np.arange(len(ids_b))
        pointer = last_of_group(np.concatenate([np.where(ends_a[last_a] == ends_b, own, len(own) + last_a), last]))
        group_b, group_a = pointer[:len(own)], pointer[len(own):]
        is_last = group_b == own
        overlaps = last - first + 1
        partner = np.repeat(first - _starts(overlaps)[:-1], overlaps) + np.arange(overlaps.sum())
        links = np.repeat(ids_a, overlaps) << SHIFT | ids_b[partner]
        self._remember(held_a, held_b, is_last, overlaps, links, differs)
        # Written out: the ids of a group, first those of a, then those of b.
        sign_a = np.where(np.append(group_a[1:], -1) != group_a, "|", ",").astype(object)
        sign_b = np.where(is_last, ";", ",").astype(object)
        words = np.concatenate([self.a.names[ids_a] + sign_a, self.b.names[ids_b] + sign_b])
        words = words[np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")].tolist()
        cuts = _starts(held_a + held_b).tolist()
        self.groups += ["".join(words[start:end]) for start, end in zip(cuts, cuts[1:])]

    def _remember(self, held_a, held_b, is_last, overlaps, links, differs) -> None:
        cuts_a, cuts_b = _starts(held_a), _starts(held_b)
        groups = np.diff(_starts(is_last)[cuts_b])
        self.counts = np.concatenate([self.counts, np.stack([held_a, held_b, groups], 1)])
        self.differs = np.concatenate([self.differs, differs])
        self.first_link = np.concatenate([self.first_link, self.first_link[-1] + _starts(overlaps)[cuts_a][1:]])
        self.links = np.concatenate([self.links, links])

    def look_up(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The places of the chunks of each text."""
        if len(self.places) > MOST_CHUNKS:
            self._forget()
        places = [np.fromiter(map(self.places.__getitem__, chunks), np.int64, len(chunks)) for chunks in texts]
        self._learn()
        return places


class Alignment:
    """What is known of one text so far."""

    def __init__(self):
        self.counts, self.digest = np.zeros(3, np.int64), hashlib.sha256()
        self.links, self.differs, self.sign = [], False, b""

    def add(self, aligner: Aligner, places: np.ndarray) -> None:
        """The next chunks of the text."""
        self.differs |= bool(aligner.differs[places].any())
        if self.differs or not len(places):
            return
        self.counts += aligner.counts[places].sum(0)
        written = "".join(map(aligner.groups.__getitem__, places.tolist()))
        self.digest.update(self.sign + written[:-1].encode())
        self.sign = b";"
        first, held = aligner.first_link[places], np.diff(aligner.first_link)[places]
        at = np.repeat(first - _starts(held)[:-1], held) + np.arange(held.sum())
        self.links.append(np.unique(aligner.links[at], return_counts=True))

    def row(self, doc_id: int | None) -> tuple:
        """The row of a text; one without tokens has zeros and an empty digest."""
        if self.differs or not self.links:
            return doc_id, 0, 0, 0, "", [], []
        pairs, place = np.unique(np.concatenate([pairs for pairs, _ in self.links]), return_inverse=True)
        times = np.bincount(place, np.concatenate([times for _, times in self.links])).astype(np.int64)
        return doc_id, *self.counts.tolist(), self.digest.hexdigest(), pairs, times


def _pieces_of(text: str) -> Iterator[str]:
    """A text with a blank before it, in parts that end where a chunk does."""
    text, start = " " + text if text else "", 0
    while start < len(text):
        cut = CHUNK.search(text, start + CHARACTERS_AT_ONCE)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(byte_level_side(definition), piece_side(model))


def _aligned_rows(batch: pa.RecordBatch, aligner: Aligner) -> list[tuple]:
    found = [Alignment() for _ in range(len(batch))]
    parts = [(i, part) for i, text in enumerate(batch.column("text").to_pylist()) for part in _pieces_of(text or "")]
    read = accumulate(len(part) for _, part in parts)
    for _, group in groupby(zip(read, parts), lambda x: x[0] // CHARACTERS_AT_ONCE):
        group = [part for _, part in group]
        places = aligner.look_up([CHUNK.split(part) for _, part in group])
        for (i, _), at in zip(group, places):
            found[i].add(aligner, at)
    return [alignment.row(doc_id) for alignment, doc_id in zip(found, batch.column("doc_id").to_pylist())]


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Tokens, groups and linked id pairs of each text, with a digest of its groups.

    ``definition`` and ``model`` are the contents of the two tokenizers' files.  A pair holds the
    first side's id in its high 32 bits and the other's below, and ``times`` says how often it is linked.
    A null or empty text, or one that a tokenizer changes (``U+2581`` becomes a blank), has no
    tokens.  Repeated rows and ids stay apart; other columns are left out.
    """
    names = [part.split()[0] for part in ALIGNED.replace("\n", " ").split(", ")]
    types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        for batch in portions(batches, size=CHARACTERS_AT_ONCE):
            columns = zip(*_aligned_rows(batch, aligner))
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each ``pair`` is linked, and whether no pair of its first id has more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")))
    first = F.shiftright("pair", SHIFT)
    # One row for each id of the first vocabulary.
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), first == F.col("first")).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _common_from(counts: DataFrame, most: int) -> int:
    """The least number of documents that at most ``most`` pairs reach."""
    sizes = counts.groupBy("documents").agg(F.count("*").alias("n")).orderBy(F.desc("documents")).toLocalIterator()
    held, least = 0, None
    for row in sizes:
        held += row["n"]
        if held > most:
            return row["documents"] + 1
        least = row["documents"]
    return least or 0


def with_link_counts(aligned: DataFrame, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """The ``aligned`` documents with their links, those that are their first id's most frequent, and the sum of counts.

    Counts of the pairs that most documents hold go to every task, up to ``most_broadcast`` of them, and
    only rarer pairs are shuffled.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = stored(pair_counts(rows))
    common = F.col("documents") >= _common_from(counts, most_broadcast)
    pairs = rows.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    known = pairs.join(F.broadcast(counts.where(common)), "pair", "left")
    rare = known.where("documents is null").select("pair", "row", "times").join(counts.where(~common).hint("merge"), "pair")
    sums = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    found = known.where("documents is not null").unionByName(rare).groupBy("row").agg(*sums)
    return rows.drop("pairs", "times").join(found, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"]).drop("row")


def read_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
