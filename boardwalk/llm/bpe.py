"""Encode and decode texts with a public byte-pair vocabulary, also very long unsplit ones.

Merges never cross white space, so each word is encoded once and remembered.
A run of characters without a split point can be arbitrarily long. Such
a run is encoded as a tree: leaves are encoded in parallel and neighbours are
joined. Around each join a window of tokens is encoded again and grows until its
first and last token are those that the two sides had. Then every pair of
neighbouring tokens is one that the encoder itself would leave as it is, and
the joined sequence equals the encoding of the whole run.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import islice
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.llm.common import small_batches, text_bytes

if TYPE_CHECKING:
    from tokenizers import models

# Words of more characters are not remembered, so that memory stays bounded.
LONG = 100


def packed(ids: list[int]) -> bytes:
    """Token ids as 32-bit numbers. Bytes take far less memory than lists and join fast."""
    return array("i", ids).tobytes()


class TreeEncoder:
    """The ids that the ``tokenizers`` library gives, with long runs encoded in pieces of ``leaf`` characters.

    ``definition`` is the text of the tokenizer's JSON file. Its normalizer must
    keep single spaces, its pre-tokenizer drop them, and its model be BPE with a
    word-end suffix or none. Up to ``limit`` words are remembered.
    """

    def __init__(self, definition: str, leaf: int = 4096, limit: int = 300_000):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        self.model = self.whole.model
        self.parts = json.loads(definition)
        self.suffix = self.parts["model"].get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in self.parts["added_tokens"]}
        self.odd = re.compile("|".join([r"\s", *map(re.escape, self.special)]))
        self.leaf, self.limit = leaf, limit
        self.known: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}  # what the pre-tokenizer makes of words

    @cached_property
    def inner(self) -> models.Model:
        """The same merges without a word-end suffix, for all but the last piece of a run."""
        from tokenizers import Tokenizer

        bare = self.parts | {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": []}
        return Tokenizer.from_str(json.dumps(bare | {"model": self.parts["model"] | {"end_of_word_suffix": None}})).model

    def rows(self, rows: list[list[bytes]]) -> list[bytes]:
        """The packed ids of each row of words."""
        new = list({w for row in rows for w in row if w not in self.known})
        found: dict[bytes, bytes] = {}
        for i in range(0, len(new), 500):
            plain = []
            for w in new[i : i + 500]:
                text = w.decode()
                if len(text) > min(self.leaf, LONG) or self.odd.search(text):
                    found[w] = packed(self.long(text))
                else:
                    plain.append((w, text))
            found.update(zip((w for w, _ in plain), self.short([text for _, text in plain]), strict=True))
        out = [b"".join([self.known[w] if w in self.known else found[w] for w in row]) for row in rows]
        room = self.limit - len(self.known)
        self.known.update(islice(((w, ids) for w, ids in found.items() if len(w) <= LONG), room))
        return out

    def short(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word. The library splits them in one text, as a call to it costs more than a word."""
        text = self.normal(" ".join(words))
        runs = self.whole.pre_tokenizer.pre_tokenize_str(text)
        new = {run for run, _ in runs if run not in self.runs}
        if len(self.runs) + len(new) > self.limit:
            self.runs, new = {}, {run for run, _ in runs}
        self.runs.update((run, packed([t.id for t in self.model.tokenize(run)])) for run in new)
        out, at, end = [], 0, 0
        for word in text.split(" ") if words else []:
            first, end = at, end + len(word) + 1
            while at < len(runs) and runs[at][1][0] < end:
                at += 1
            out.append(b"".join([self.runs[run] for run, _ in runs[first:at]]))
        return out

    def normal(self, text: str) -> str:
        return self.whole.normalizer.normalize_str(text) if self.whole.normalizer else text

    def long(self, text: str) -> list[int]:
        """The ids of a text of any length without white space."""
        marks = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        out: list[int] = []
        for part in re.split(f"({marks})", text) if marks else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                for run, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.normal(part)):
                    out += self.run(run)
        return out

    def run(self, run: str) -> list[int]:
        """The ids of one run that the pre-tokenizer leaves whole."""
        pieces = [run[i : i + self.leaf] for i in range(0, len(run), self.leaf)]
        level = [[t.id for t in self.inner.tokenize(piece)] for piece in pieces[:-1]]
        level.append([t.id for t in self.model.tokenize(pieces[-1])])
        while len(level) > 1:
            pairs = [self.joined(a, b, i + 2 >= len(level)) for i, (a, b) in enumerate(zip(level, level[1:], strict=False)) if i % 2 == 0]
            level = pairs + level[len(pairs) * 2 :]
        return level[0]

    def joined(self, left: list[int], right: list[int], last: bool) -> list[int]:
        """One sequence for both sides. ``last``: the right side ends the run."""
        size = 2
        while True:
            a, b = left[-size:], right[:size]
            ends = last and size >= len(right)
            text = "".join(self.model.id_to_token(i) for i in a + b)
            if ends and self.suffix:
                text = text.removesuffix(self.suffix)
            found = [t.id for t in (self.model if ends else self.inner).tokenize(text)]
            agree_left = size >= len(left) or found[0] == a[0]
            agree_right = size >= len(right) or found[-1] == b[-1]
            if agree_left and agree_right:
                return left[:-size] + found + right[size:]
            size *= 2


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, tokenizer_path: str, leaf: int = 4096) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids, without special tokens added) of every row; null counts as empty."""
    definition = _definition(tokenizer_path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(definition, leaf)
        for batch in small_batches(batches, "text", 2_000_000):
            data, at = text_bytes(batch.column("text"))
            raw, at = data.tobytes(), at.tolist()
            rows = encoder.rows([raw[i:j].split() for i, j in zip(at[:-1], at[1:], strict=True)])
            ends = np.append(0, np.cumsum([len(row) // 4 for row in rows])).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return own.mapInArrow(read, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to the rows of ``encoded``.

    The tokenizer must have no decoder of its own: the text is then the tokens, joined by spaces.
    """
    parts = json.loads(_definition(tokenizer_path))
    if parts.get("decoder"):
        raise ValueError("tokenizers with a decoder are not supported")
    named = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
    names = {i: token for token, i in named.items()}
    table = [names.get(i) for i in range(max(names) + 1)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(table, pa.string())
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = part.column("ids")
                at = pc.subtract(ids.offsets, ids.offsets[0])
                joined = pc.binary_join(pa.ListArray.from_arrays(at, texts.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([*part.columns, joined], names=["doc_id", "ids", "decoded"])

    return tokens.mapInArrow(read, "doc_id long, ids array<int>, decoded string")
