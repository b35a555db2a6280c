"""Encode texts into the pieces of a SentencePiece model, and decode them exactly.

An Aho-Corasick automaton over the pieces walks a text once.  At each position
its output links name every piece that ends there, and each relaxes the best
score of a segmentation up to that position (Viterbi).

Pieces hold white space only at their start, so a text falls apart before every
run of spaces without changing the best path; such chunks recur, and each worker
remembers the latest.  A character that no piece covers is written as its UTF-8
bytes, which makes decoding exact for every text, the piece mark U+2581 included.

A null text has null pieces and a null decoded text; an empty text has no pieces.
Ties in score keep the path whose last piece is longest.  Other columns are passed on.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelrank.llm.words import read_documents, slices

SPACE = "▁"
REMEMBERED = 200_000


class _Chunks(dict):
    """Encoded chunks, as bytes of 32-bit piece ids, computed when first asked for.

    ``rest`` sets the chunks aside; those that occur again come back, the others
    go at the next call, so frequent ones stay and memory is bounded.
    """

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec
        self.aside: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        found = self.aside.get(chunk)
        if found is None:
            found = np.array(self.codec.segment(chunk), np.int32).tobytes()
        self[chunk] = found
        return found

    def rest(self) -> None:
        self.aside = dict(self)
        self.clear()


class PieceCodec:
    """Encoder and decoder for a vocabulary of (piece, score) pairs and its 256 byte pieces.

    ``vocabulary`` gives each id its text and score, None where the id stands for no
    text; ``byte_ids`` are the ids of bytes 0 to 255.  A dummy space leads every text.
    """

    def __init__(self, vocabulary: tuple[tuple[str, float] | None, ...], byte_ids: tuple[int, ...]):
        self.automaton = ahocorasick.Automaton()
        self.bytes = [b""] * len(vocabulary)
        pieces = [(i, *p) for i, p in enumerate(vocabulary) if p]
        for i, piece, score in pieces:
            text = piece.replace(SPACE, " ")
            if " " in text.lstrip(" "):
                raise ValueError(f"piece {i} has a space after other characters")
            self.automaton.add_word(text, (len(text), score, i))
            self.bytes[i] = text.encode()
        self.automaton.make_automaton()
        for value, i in enumerate(byte_ids):
            self.bytes[i] = bytes([value])
        self.byte_ids = byte_ids
        self.single = {p.replace(SPACE, " ") for _, p, _ in pieces if len(p) == 1}
        self.fallback = min((s for _, _, s in pieces), default=0.0) - 10
        whole_lines = any("\n" in p for _, p, _ in pieces)
        self.chunk = re.compile(" *[^ ]+| +" if whole_lines else " *[^ \n]+| +|\n")
        self.chunks = _Chunks(self)

    def segment(self, text: str) -> list[int]:
        """Piece ids of the best-scoring segmentation of ``text``."""
        best = [0.0] + [-math.inf] * len(text)
        back: list[tuple[int, int]] = [(0, 0)] * (len(text) + 1)
        settled = 0

        def settle(end: int) -> None:
            nonlocal settled
            while settled < end:
                settled += 1
                if text[settled - 1] not in self.single and best[settled - 1] + self.fallback > best[settled]:
                    best[settled], back[settled] = best[settled - 1] + self.fallback, (1, -1)

        for last, (size, score, piece) in self.automaton.iter(text):
            settle(last)
            total = best[last + 1 - size] + score
            if total > best[last + 1]:
                best[last + 1], back[last + 1] = total, (size, piece)
        settle(len(text))
        out, at = [], len(text)
        while at:
            size, piece = back[at]
            if piece < 0:
                out += [self.byte_ids[b] for b in reversed(text[at - 1].encode("utf-8", "replace"))]
            else:
                out.append(piece)
            at -= size
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        if len(self.chunks) > REMEMBERED:
            self.chunks.rest()
        found = self.chunk.findall(" " + text) if text else []
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, found)), np.int32)

    def decode(self, pieces: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, pieces.tolist())).decode("utf-8", "replace")[1:]


def read_model(path: str) -> tuple[tuple, tuple[int, ...]]:
    """Vocabulary and byte pieces of a SentencePiece model file, on the machine that plans the job.

    A BPE model scores its pieces by minus their rank, whose sums would favour
    splitting into many common pieces.  Zipf's law turns the ranks into log
    probabilities.
    """
    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(s <= 0 and s == int(s) for s in scores.values()):
        scores = {i: -math.log(2 - s) - math.log(math.log(len(plain) + 2)) for i, s in scores.items()}
    vocabulary = tuple((model.id_to_piece(i), scores[i]) if i in scores else None for i in range(model.get_piece_size()))
    byte_ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    if len(set(byte_ids)) < 256:
        raise ValueError("the model has no byte pieces, so not every text could be decoded")
    return vocabulary, byte_ids


@lru_cache(maxsize=1)
def _codec(vocabulary: tuple, byte_ids: tuple[int, ...]) -> PieceCodec:
    return PieceCodec(vocabulary, byte_ids)


def encode(docs: DataFrame, model_path: str | None = None, column: str = "text") -> DataFrame:
    """All columns but ``column``, then ``pieces`` (array of ids) and ``exact``: whether they decode to the text.

    The model's pieces travel with the job; their number is the vocabulary's.
    ``model_path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (column, "pieces", "exact")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(*vocabulary.value)
        for part in slices(batches, column):
            texts = part.column(column).to_pylist()
            ids = [None if t is None else codec.encode(t) for t in texts]
            exact = [None if t is None else codec.decode(i) == t for t, i in zip(texts, ids)]
            columns = [*(part.column(c) for c in kept), pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "pieces", "exact"])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), "pieces array<int>, exact boolean"])
    return docs.select(*kept, column).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """All columns but ``pieces``, then ``text`` decoded from them."""
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = encoded.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in encoded.columns if c not in ("pieces", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(*vocabulary.value)
        for part in batches:
            texts = [None if i is None else codec.decode(i) for i in part.column("pieces").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    types = dict(encoded.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), "text string"])
    return encoded.select(*kept, "pieces").mapInArrow(run, schema)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces, their number, and whether they decode to the same text."""
    encoded = encode(read_documents(spark, sf_dir, "doc_id", "text"))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "exact", "pieces")
