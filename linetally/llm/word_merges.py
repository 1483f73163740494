"""Encode texts by the merges of a word-level BPE vocabulary, and decode them again.

White space separates words, so each word is encoded by itself and remembered. A very long
word is halved until its parts are short. The parts are encoded in parallel and joined in
pairs: a window around each join is encoded again, and grows until it begins and ends
with the very tokens that stand there already. Neighbouring tokens that a merge wouldn't
change decide the whole encoding, so the joined one is exact.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from linetally.llm.arrays import parts
from linetally.llm.frames import carried, map_texts

#: Letters from which a word is encoded in parts.
LONG = 1 << 14

#: Words after which a worker starts to forget those it no longer meets, and the longest it remembers, in bytes.
REMEMBERED = 200_000
SHORT = 64

#: The last letter of the Latin blocks, which every version of Unicode knows as letters.
LATIN = "\u024f"

#: Tokens decoded at once.
DECODED = 1 << 18

#: The ids of a stretch of a word, and the places where its tokens begin and the last one ends.
Part = tuple[np.ndarray, np.ndarray]


def _packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class Vocabulary(dict):
    """Ids of words as packed 32-bit numbers, encoded when first asked for. spec: the content of a tokenizer's JSON file."""

    def __init__(self, spec: str, long: int = LONG):
        super().__init__()
        self.whole, self.long = Tokenizer.from_str(spec), long
        parts = json.loads(spec)
        if parts["model"]["type"] != "BPE" or parts["model"].get("continuing_subword_prefix"):
            raise ValueError("the vocabulary is not one of merges within words")
        special = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})" if special else r"(?!)()")
        # Stretches are taken as they are: their letters are those of the vocabulary already.
        parts |= dict.fromkeys(["normalizer", "pre_tokenizer", "post_processor", "truncation", "padding"]) | {"added_tokens": []}
        self.last = Tokenizer.from_str(json.dumps(parts))
        parts["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(parts))
        self.older: dict[bytes, bytes] = {}
        # Does the vocabulary put plain letters in lower case, part them from signs behind them, and no more?
        letters, signs = string.ascii_letters, string.punctuation
        stretches = self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(letters + signs))
        self.plain = [s for s, _ in stretches] == [letters.lower(), signs]
        # How the vocabulary spells the other Latin letters.
        others = {c for i in range(0x80, ord(LATIN) + 1) for c in chr(i).lower()}
        self.spelled = {ord(c): "".join(s for s, _ in self.whole.pre_tokenizer.pre_tokenize_str(c)) for c in others}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word) or self._encode_word(word.decode())
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                # Words in use are taken over from the older half, the others go with it.
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _encode_word(self, text: str) -> bytes:
        if len(text) >= self.long:
            return _packed(self._encode_long(text))
        letters = text.rstrip(string.punctuation)
        if self.plain and letters.lower().isalpha() and max(letters) <= LATIN:
            if letters != text:
                return self[letters.encode()] + self[text[len(letters) :].encode()]
            return _packed(self.last.encode(text.lower().translate(self.spelled)).ids)
        return _packed(self.whole.encode(text, add_special_tokens=False).ids)

    def encode(self, text: bytes) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), np.int32)

    def _encode_long(self, text: str) -> Iterator[int]:
        for i, stretch in enumerate(self.special.split(text)):
            if i % 2:
                yield self.whole.token_to_id(stretch)
                continue
            for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(stretch)):
                yield from self.join_parts(word).tolist() if len(word) > self.long else self.last.encode(word).ids

    def _stretches(self, word: str, cuts: list[tuple[int, int]]) -> list[Part]:
        """Encode word[start:end] of every cut, in parallel. Only the word's last letter has the mark of its end."""
        inner = iter(self.inner.encode_batch([word[a:b] for a, b in cuts if b < len(word)]))
        encoded = [next(inner) if b < len(word) else self.last.encode(word[a:b]) for a, b in cuts]
        return [(np.array(e.ids), a + np.array([0, *(end for _, end in e.offsets)])) for e, (a, _) in zip(encoded, cuts, strict=True)]

    def join_parts(self, word: str) -> np.ndarray:
        """The ids of one word, encoded in parts that are joined in pairs."""
        edges = [*range(0, len(word), self.long), len(word)]
        parts = self._stretches(word, list(zip(edges[:-1], edges[1:], strict=True)))
        while len(parts) > 1:
            pairs = len(parts) // 2
            parts = [self._join(word, *parts[2 * i : 2 * i + 2]) for i in range(pairs)] + parts[2 * pairs :]
        return parts[0][0]

    def _join(self, word: str, left: Part, right: Part) -> Part:
        (a, a_edges), (b, b_edges) = left, right
        i = j = 4
        while True:
            i, j = min(i, len(a)), min(j, len(b))
            ((ids, edges),) = self._stretches(word, [(int(a_edges[-i - 1]), int(b_edges[j]))])
            left_agrees = i == len(a) or ids[0] == a[-i]
            right_agrees = j == len(b) or ids[-1] == b[j - 1]
            if left_agrees and right_agrees:
                return np.concatenate([a[:-i], ids, b[j:]]), np.concatenate([a_edges[: -i - 1], edges, b_edges[j + 1 :]])
            i, j = i if left_agrees else 2 * i, j if right_agrees else 2 * j


@lru_cache(maxsize=2)
def _vocabulary(spec: str, long: int) -> Vocabulary:
    return Vocabulary(spec, long)


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> Tokenizer:
    return Tokenizer.from_str(spec)


def encode_words(docs: DataFrame, text_column: str, columns: Sequence[str], tokenizer_file: str, long: int = LONG) -> DataFrame:
    """``row`` (a struct of ``columns``) and ``ids``, the tokens of each text.

    The ids are those of the tokenizers library without added special tokens. The vocabulary
    must be one of merges that end at white space. Words of ``long`` letters or more are encoded in
    parts; a text is encoded in one task, in which the parts of such a word run in parallel.

    Null and empty texts have no tokens. Rows are taken one by one, so repeated rows get equal
    ids and an empty table gives an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()

    def encode(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        whole, vocabulary = data.tobytes(), _vocabulary(spec, long)
        ids = [vocabulary.encode(whole[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        ends = np.cumsum([0, *map(len, ids)])
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))}

    return map_texts(docs, text_column, columns, encode, "ids array<int>")


def decode_words(encoded: DataFrame, ids_column: str, columns: Sequence[str], tokenizer_file: str) -> DataFrame:
    """``row`` (a struct of ``columns``) and ``text``, what the library makes of the ids, special tokens included.

    Null and empty lists give an empty text; nulls within a list are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenizer = _tokenizer(spec)
            ids, sizes = batch.column("ids"), batch.column("sizes").to_numpy()
            cuts = np.append(0, np.cumsum(sizes))
            for i, j in parts(cuts, DECODED):
                texts = tokenizer.decode_batch(ids.slice(i, j - i).to_pylist(), skip_special_tokens=False)
                yield pa.RecordBatch.from_pydict({"row": batch.column("row").slice(i, j - i), "text": pa.array(texts, pa.string())})

    ids = F.coalesce(F.array_compact(F.col(f"`{ids_column}`")), F.array().cast("array<int>"))
    fields = [F.col(f"`{c}`") for c in columns] or [F.lit(None).cast("boolean").alias("none")]
    schema = T.StructType([T.StructField("row", carried(encoded, columns)), T.StructField("text", T.StringType())])
    return encoded.select(ids.alias("ids"), F.size(ids).cast("long").alias("sizes"), F.struct(*fields).alias("row")).mapInArrow(decode, schema)
