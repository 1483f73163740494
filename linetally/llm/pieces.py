"""Encode texts as pieces of a SentencePiece vocabulary, and decode them again.

All pieces that end at a character are found in one pass by an Aho-Corasick
automaton, whose output links lead from the longest to the shorter ones. Each
relaxes the best score of reaching that character, so the pass ends with the best
segmentation. Scores follow the pieces' order in the vocabulary, most frequent
first. Characters without a piece are encoded as their UTF-8 bytes.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.frames import carried, map_texts, row_of

SPACE = "▁"

#: Encoded words after which a worker starts to forget those it no longer meets.
REMEMBERED = 100_000


class Vocabulary:
    """Pieces, their scores and the automaton that finds them. model: the content of a .model file."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.content = [b""] * len(source)
        self.byte_ids = [source.unk_id()] * 256
        self.automaton = ahocorasick.Automaton()
        self.singles = set()
        across = False
        for i in range(len(source)):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.content[i] = i, bytes([value])
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                self.content[i] = piece.replace(SPACE, " ").encode()
                self.automaton.add_word(piece, (i, len(piece), -math.log(i + 1)))
                self.singles |= {piece} if len(piece) == 1 else set()
                across |= SPACE in piece.lstrip(SPACE) or ("\n" in piece and len(piece) > 1)
        if source.unk_id() in self.byte_ids:
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.automaton.make_automaton()
        # A byte costs more than any piece.
        self.byte_score = -2 * math.log(len(source) + 1)
        # No piece reaches over the start of a word or a line end, so what lies between is encoded by itself.
        self.units = re.compile(r"[^▁]+|▁" if across else r" *[^ \n▁]+|[\n▁]| +")
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _segment(self, unit: str) -> tuple[int, ...]:
        if unit == SPACE:
            return tuple(self.byte_ids[b] for b in SPACE.encode())
        unit = unit.replace(" ", SPACE)
        best, last = [0.0] + [-math.inf] * len(unit), [None] * (len(unit) + 1)
        # Characters that are no piece are reached by their bytes, as soon as all before them is settled.
        odd = [i for i, c in enumerate(unit) if c not in self.singles] if not self.singles.issuperset(unit) else []
        for at, found in self.automaton.iter(unit):
            while odd and odd[0] < at:
                self._by_bytes(unit, odd.pop(0), best, last)
            _, size, score = found
            total = best[at + 1 - size] + score
            if total > best[at + 1]:
                best[at + 1], last[at + 1] = total, found
        for i in odd:
            self._by_bytes(unit, i, best, last)
        ids, at = [], len(unit)
        while at:
            piece, size, _ = last[at]
            at -= size
            ids.extend((piece,) if piece >= 0 else [self.byte_ids[b] for b in reversed(unit[at].encode())])
        ids.reverse()
        return tuple(ids)

    def _by_bytes(self, unit: str, i: int, best: list[float], last: list) -> None:
        total = best[i] + self.byte_score * len(unit[i].encode())
        if total > best[i + 1]:
            best[i + 1], last[i + 1] = total, (-1, 1, 0.0)

    def encode(self, text: str) -> array:
        """The ids of a text. As in SentencePiece, a space is put in front of the first word."""
        ids, known = array("i"), self.known
        for unit in self.units.findall(" " + text) if text else ():
            found = known.get(unit)
            if found is None:
                found = self.older.get(unit) or self._segment(unit)
                if len(unit) < 64:
                    known[unit] = found
            ids.extend(found)
        if len(known) > REMEMBERED:
            # Words in use are taken over from the older half, the others go with it.
            self.older, self.known = known, {}
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.content.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def encode_texts(docs: DataFrame, text_column: str, columns: Sequence[str], model_file: str) -> DataFrame:
    """``row`` (a struct of ``columns``) and ``ids``, the pieces of each text.

    Null and empty texts have no pieces. An empty table gives an empty result.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        whole, vocabulary, ids, ends = data.tobytes(), _vocabulary(model), array("i"), [0]
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            ids.extend(vocabulary.encode(whole[a:b].decode()))
            ends.append(len(ids))
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, np.int32)))}

    return map_texts(docs, text_column, columns, encode, "ids array<int>")


def decode_texts(encoded: DataFrame, ids_column: str, columns: Sequence[str], model_file: str) -> DataFrame:
    """``row`` (a struct of ``columns``) and ``text``, what the pieces spell.

    Null and empty lists give an empty text, and nulls within a list are passed over.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def decode(batches):
        for batch in batches:
            vocabulary, lists = _vocabulary(model), batch.column("ids")
            texts = [vocabulary.decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else "" for x in lists]
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "text": pa.array(texts, pa.string())})

    result = T.StructType([T.StructField("row", carried(encoded, columns)), T.StructField("text", T.StringType())])
    return encoded.select(F.array_compact(F.col(f"`{ids_column}`")).alias("ids"), row_of(columns)).mapInArrow(decode, result)
