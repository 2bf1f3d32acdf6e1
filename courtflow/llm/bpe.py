"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A sequence of tokens is the byte-pair encoding of its text exactly when every
neighbouring pair is compatible, that is when no merge would ever cross the
boundary between the two.  So every prefix of a word has one possible last
token.  An Aho-Corasick automaton lists the tokens that end at each position,
the compatibility test picks the right one, and following the last tokens back
from the end gives the ids.

The vocabulary file has the JSON format of the ``tokenizers`` library: a
byte-level BPE model with an end-of-word mark and composed, lower-cased text.
Ids equal that library's, except next to the few characters that became letters
in a later Unicode version than its own.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from courtflow.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
END_OF_WORD = "</w>"
END = "\0"                      # stands for the end-of-word mark inside this module
WORDS_REMEMBERED = 500_000      # per Python worker; later new words are encoded each time


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable Latin-1, else the next one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes texts with one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = dict(enumerate(byte_letters()))
        # The two parts and the rank of every merged token; the merge of a pair.
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = rank
            self.parts.setdefault(token, pair)
            self.rank.setdefault(token, rank)
        self.automaton = ahocorasick.Automaton()
        sound: dict[int, bool] = {}
        for text, token in sorted(vocabulary.items(), key=lambda item: self.rank.get(item[1], -1)):
            pair = self.parts.get(token)
            # A token that byte-pair encoding never builds from its own text is left out.
            sound[token] = pair is None or (sound[pair[0]] and sound[pair[1]] and self.crossing(*pair) == pair)
            if sound[token]:
                text = text.removesuffix(END_OF_WORD) + END if text.endswith(END_OF_WORD) else text
                self.automaton.add_word(text, (len(text), token))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def crossing(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge over the boundary between two tokens, if there is one.

        Both tokens grow from their outermost letters towards the whole token,
        by rising rank; a merge across happens if its turn comes before the
        next growth on either side (on a tie the leftmost merge goes first).
        """
        rights, lefts = [left], [right]
        while rights[-1] in self.parts:
            rights.append(self.parts[rights[-1]][1])
        while lefts[-1] in self.parts:
            lefts.append(self.parts[lefts[-1]][0])
        last = len(self.merged)
        while True:
            pair = rights[-1], lefts[-1]
            grow_left = self.rank[rights[-2]] if len(rights) > 1 else last
            grow_right = self.rank[lefts[-2]] if len(lefts) > 1 else last
            cross = self.merged.get(pair, last)
            if cross < grow_left and cross <= grow_right and cross < last:
                return pair
            if grow_left == grow_right == last:
                return None
            (rights if grow_left <= grow_right else lefts).pop()

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        text = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters) + END
        last: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)    # (length, token) per prefix
        done = 0
        for end, found in self.automaton.iter(text):
            end += 1
            if end == done:
                continue
            length, token = found
            if length < end:
                before = last[end - length][1]
                if before < 0:
                    continue
                fits = self.compatible.get((before, token))
                if fits is None:
                    fits = self.compatible[before, token] = self.crossing(before, token) is None
                if not fits:
                    continue
            last[end], done = found, end
        ids, at = array("I"), len(text)
        while at > 0:
            length, token = last[at]
            ids.append(token)
            at -= length
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        out = []
        for piece in self.specials.split(text) if "<|" in text else [text]:
            if piece in self.special:
                out.append(array("I", [self.special[piece]]).tobytes())
                continue
            # Capital sigma is lowered apart: alone it has no word-final form.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            for word in self.words.findall(piece):
                ids = self.known.get(word)
                if ids is None:
                    ids = self.encode_word(word)
                    if len(self.known) < WORDS_REMEMBERED:
                        self.known[word] = ids
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, end-of-word marks included, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


_encoders: dict[str, Encoder] = {}


def _encoder(content: str) -> Encoder:
    """One encoder per Python worker, kept between tasks for its known words."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(content)
    return _encoders[key]


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_tokens``, the
    SHA-256 of the ids and of the decoded text, and, if asked for, the ``ids``.

    ``vocabulary`` is the content of the vocabulary file.  A null text is
    encoded like an empty one, to no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                counts, id_hashes, text_hashes, kept = [], [], [], []
                for text in part.column("text"):
                    ids = encoder.encode(text.as_py() or "")
                    counts.append(len(ids) // 4)
                    id_hashes.append(hashlib.sha256(ids).hexdigest())
                    text_hashes.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                    if with_ids:
                        kept.append(memoryview(ids).cast("I").tolist())
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()),
                           pa.array(text_hashes, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, "
              "decoded_sha256 string" + (", ids array<int>" if with_ids else ""))
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; ``tokenizers`` is the folder of
    the vocabulary file, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        content = file.read()
    return encode_documents(spark.read.parquet(table_path(folder, "documents")), content, with_ids=False)
