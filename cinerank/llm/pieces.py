"""Encode texts into the pieces of a SentencePiece vocabulary, and back without loss.

An Aho-Corasick automaton over all pieces runs once over a text.  At every position it reports the
pieces that end there, and each relaxes the best score of a segmentation up to that position.
Characters that no piece covers become byte pieces.  A space is written as U+2581 and one is put in
front of the text, as the vocabulary expects; a U+2581 of the text itself becomes byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
BYTE_SCORE = -1e10  # below any piece
_LITERAL = "\ud800"  # stands for a U+2581 of the text while it is encoded; no text holds this code
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CACHE_WORDS = 1_000_000


class PieceCodec:
    """Best-scoring segmentation into pieces, and its inverse."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.bytes_of: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        self.automaton = ahocorasick.Automaton()
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                self.automaton.add_word(piece, (len(piece), i, model.get_score(i)))
        self.automaton.make_automaton()
        # words can be encoded one by one when no piece holds a space after a letter
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", model.id_to_piece(i)) for i in range(n))
        self.known: dict[str, bytes] = {}

    def segment(self, text: str) -> list[int]:
        """Ids of the best-scoring segmentation of ``text``, in one pass; ties to the longer last piece."""
        best = [0.0] + [-np.inf] * len(text)
        last: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)
        at = 0

        def fill(to: int) -> None:
            # a character that no better way reaches is written in bytes
            for i in range(at, to):
                score = best[i] + BYTE_SCORE
                if score > best[i + 1]:
                    best[i + 1], last[i + 1] = score, (1, -1)

        for end, (length, piece, score) in self.automaton.iter(text):
            if end > at:
                fill(end)
                at = end
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, (length, piece)
        fill(len(text))
        ids, end = [], len(text)
        while end:
            length, piece = last[end]
            if piece < 0:
                char = text[end - 1].replace(_LITERAL, SPACE)
                ids += [int(self.byte_ids[b]) for b in reversed(char.encode())]
            else:
                ids.append(piece)
            end -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; the empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        text = SPACE + text.replace(SPACE, _LITERAL).replace(" ", SPACE)
        if len(self.known) > _CACHE_WORDS:
            self.known.clear()
        known, out = self.known, []
        for word in _WORD.findall(text) if self.by_word else [text]:
            ids = known.get(word)
            if ids is None:
                ids = np.array(self.segment(word), np.int32).tobytes()
                if len(word) < 40:
                    known[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids; inverse of ``encode``."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


_codecs: dict[str, PieceCodec] = {}


def piece_codec(path: str) -> PieceCodec:
    """The codec of this Python process."""
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id_col``, ids, n_ids, lossless): a null text has null ids, an empty one none.

    ``lossless`` says whether decoding gave the same text again.
    """
    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model_path)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low:low + 500]
                ids = [None if t is None else codec.encode(t) for t in part["_text"]]
                yield pd.DataFrame({
                    "_id": part["_id"].to_numpy(), "ids": ids, "n_ids": [0 if i is None else len(i) for i in ids],
                    "lossless": [i is None or codec.decode(i.tolist()) == t for i, t in zip(ids, part["_text"])]})

    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInPandas(encode, "_id long, ids array<int>, n_ids long, lossless boolean")
            .withColumnRenamed("_id", id_col))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encode_pieces(spark.read.parquet(f"{base}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
