"""Byte-level BPE with the sentencepiece library, from a vocabulary of ranked byte strings.

The vocabulary becomes a sentencepiece BPE model without any training: each of
the 256 bytes is written as one letter, each piece scores its negative rank (so
that the lowest rank merges first), and normalisation changes nothing.  Texts are cut
by the split pattern, and each pre-token is encoded by itself.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from admitrisk.llm.pieces import PieceIds, id_lists

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Contractions, then letters, digits or other signs with one leading space, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is written as the letter with code point FIRST_LETTER + b.
FIRST_LETTER = 0x100
TO_LETTERS = {b: FIRST_LETTER + b for b in range(256)}


def read_ranks(path: str) -> bytes:
    """The vocabulary file's lines: a base64 byte string and its rank each."""
    with open(path, "rb") as file:
        return file.read()


def _pieces(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}


def sentencepiece_model(ranks: bytes) -> bytes:
    """A serialised sentencepiece BPE model that merges as the ranks say.  Its ids are in order of rank, after <unk>."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.treat_whitespace_as_suffix = False
    model.trainer_spec.unk_id, model.trainer_spec.bos_id = 0, -1
    model.trainer_spec.eos_id, model.trainer_spec.pad_id = -1, -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=model.SentencePiece.UNKNOWN)
    for piece, rank in sorted(_pieces(ranks).items(), key=lambda item: item[1]):
        model.pieces.add(piece=piece.decode("latin-1").translate(TO_LETTERS), score=-rank, type=model.SentencePiece.NORMAL)
    return model.SerializeToString()


def _letters(strings: list[bytes]) -> list[str]:
    """Byte strings as the model spells them, all written in one step."""
    numbers = np.frombuffer(b"".join(strings), np.uint8).astype("<u2") + np.uint16(FIRST_LETTER)
    text, ends = numbers.tobytes().decode("utf-16-le"), list(accumulate(map(len, strings), initial=0))
    return [text[start:end] for start, end in pairwise(ends)]


class Codec:
    """Encodes pre-tokens with sentencepiece, and decodes ids by the inverse mapping."""

    def __init__(self, ranks: bytes):
        self.ids = _pieces(ranks)
        self.rank_of = [-1, *sorted(self.ids.values())]
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.pieces = PieceIds(regex.compile(SPLIT).findall, self._encode)
        by_rank = {rank: piece for piece, rank in self.ids.items()}
        self.bytes = pa.array([by_rank.get(i) for i in range(max(by_rank, default=-1) + 1)], pa.binary())

    def _encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Ids of pre-tokens; one that is itself in the vocabulary is one id, whether or not merges lead there."""
        whole, rank_of = self.ids, self.rank_of
        spelled = [p.encode() for p in pre_tokens]
        merged = iter(self.model.encode(_letters([b for b in spelled if b not in whole]), num_threads=1))
        return [[whole[b]] if b in whole else [rank_of[i] for i in next(merged)] for b in spelled]

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids."""
        parts = self.bytes.take(rows.flatten())
        if parts.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset:parts.offset + len(parts) + 1]
        lengths = np.diff(rows.offsets.to_numpy())
        lengths[rows.is_null().to_numpy(zero_copy_only=False)] = 0
        ends = ends[np.concatenate([[0], np.cumsum(lengths)])] if len(parts) else np.zeros(len(rows) + 1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), parts.buffers()[2]])


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def encode_text(text: Column, ranks: bytes) -> Column:
    """The ids of each text (``array<int>``); a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(texts, codec(ranks).pieces)

    return encode(text)


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The UTF-8 bytes that ids stand for; null stands for none."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return codec(ranks).decode(rows)

    return decode(ids)


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
