"""Packing tokenised documents into fixed-length training sequences, best-two-fit.

Documents are tokenised and cut where they exceed a sequence. The pieces are dealt at random
into groups of some thousand sequences' worth of tokens, and each group is packed on its own:
one partly filled sequence per group is all that separates this from packing everything in one
place.

Within a group a sequence is filled greedily with the largest piece that still fits. Then its
smallest piece makes way for two unpacked pieces, when two exist that fill the widened gap more
tightly.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from sextant.llm.common import (
    WordMemo, chunks, distinct_words, kept_in_worker, per_text, read_documents, saved)

MAX_TOKENS = 4096
END_ID = 1
GROUP_TOKENS = 16_000_000
GROUP_PIECES = 400_000
TOKENIZER_FILE = "word_bpe_49k.json"

#: Words of these characters are already normalised but for their case, so the cheap path of
#: WordIds holds for them: printable ASCII and the Latin letters of Western Europe.
PLAIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: The vocabulary's own split into contractions, letter runs, digits and symbol runs.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]"
                   r"|[^a-z0-9ß-öø-ÿ]+")


def ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(int(lengths.sum()))]


class Runs:
    """Runs of token ids by number, kept in flat arrays."""

    def __init__(self) -> None:
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def of(self, numbers: np.ndarray) -> np.ndarray:
        return ragged(self.ids, self.starts[numbers], self.lengths[numbers])


class WordIds:
    """Token ids by word for vocabularies that never join words across white space.

    Each distinct word is tokenised once per worker. Plain words are split into their parts
    here, and distinct parts go through the vocabulary in one call; other words go through the
    full tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self.full = Tokenizer.from_str(tokenizer_json)
        self.parts_only = Tokenizer.from_str(tokenizer_json)
        self.parts_only.normalizer = normalizers.Sequence([])
        self.parts_only.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, i in vocabulary.items():
            self.ends[i] = token.endswith("</w>")
        self.words, self.parts = WordMemo(), WordMemo()
        self.word_runs, self.part_runs = Runs(), Runs()

    def _learn_parts(self, parts: list[str]) -> None:
        """Parts marked by a leading space are words for the full tokenizer."""
        plain = [p for p in parts if p[0] != " "]
        ids = np.array(self.parts_only.encode(" ".join(plain), add_special_tokens=False).ids,
                       dtype=np.uint32)
        lengths = np.zeros(len(parts), dtype=np.int64)
        is_plain = np.fromiter((p[0] != " " for p in parts), dtype=bool, count=len(parts))
        lengths[is_plain] = np.diff(np.flatnonzero(self.ends[ids]) + 1, prepend=0)
        other = [self.full.encode(p[1:], add_special_tokens=False).ids
                 for p in parts if p[0] == " "]
        lengths[~is_plain] = [len(x) for x in other]
        both = np.concatenate([ids, np.fromiter(chain.from_iterable(other), dtype=np.uint32)])
        starts = np.zeros(len(parts), dtype=np.int64)
        starts[is_plain] = np.cumsum(lengths[is_plain]) - lengths[is_plain]
        starts[~is_plain] = len(ids) + np.cumsum(lengths[~is_plain]) - lengths[~is_plain]
        self.part_runs.add(ragged(both, starts, lengths), lengths)

    def _learn(self, new: list[str]) -> None:
        split = [PARTS.findall(w.lower()) if PLAIN_WORD.fullmatch(w) and "<|" not in w
                 else [" " + w] * bool(w) for w in new]
        counts = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        codes, parts = self.parts.codes(chain.from_iterable(split), int(counts.sum()))
        if parts:
            self._learn_parts(parts)
        self.word_runs.add(self.part_runs.of(codes),
                           per_text(self.part_runs.lengths[codes], counts).astype(np.int64))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.words.reset():
            self.parts.clear()
            self.word_runs, self.part_runs = Runs(), Runs()
        words, numbers, counts = distinct_words(texts)
        codes, new = self.words.codes(words, len(words))
        if new:
            self._learn(new)
        codes = codes[numbers]
        sizes = per_text(self.word_runs.lengths[codes], counts).astype(np.int64)
        return np.split(self.word_runs.of(codes), np.cumsum(sizes)[:-1])


def token_pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int = MAX_TOKENS,
                 end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``max_tokens`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids and ``end_id``; only longer ones are cut. ``ids_crc32`` is over
    the ids as little-endian unsigned 32-bit numbers. ``with_ids`` adds the ids themselves.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_in_worker(f"token ids {zlib.crc32(tokenizer_json.encode())}",
                               lambda: WordIds(tokenizer_json))
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, part in chunks(batch.column(1)):
                rows = []
                for doc_id, own in zip(ids[first:], words.encode(part)):
                    own = np.append(own, np.uint32(end_id)).astype("<u4")
                    for k in range(0, len(own), max_tokens):
                        piece = own[k:k + max_tokens]
                        rows.append((doc_id, k // max_tokens, k, len(piece),
                                     zlib.crc32(piece), *[piece.tolist()] * with_ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)],
                    schema=pa.schema(fields))

    fields = [pa.field(n, t) for n, t in (
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
        ("length", pa.int64()), ("ids_crc32", pa.int64()))] + [
        pa.field("ids", pa.list_(pa.int64()))] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, schema + ", ids array<long>" * with_ids)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length (all between 1 and ``capacity``)."""
    order = np.argsort(lengths, kind="stable")
    count = np.bincount(lengths, minlength=capacity + 1)
    next_of = np.cumsum(count) - count  # where in order each length's unpacked pieces begin
    left = count.copy()
    sizes = np.arange(capacity + 1)
    fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # largest unpacked length <= i

    def take(size: int) -> int:
        left[size] -= 1
        if not left[size]:
            fits[size:np.searchsorted(fits, size, "right")] = fits[size - 1]
        return size

    def put_back(size: int) -> None:
        left[size] += 1
        if left[size] == 1:
            fits[size:np.searchsorted(fits, size, "right")] = size

    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    number = 0
    while fits[capacity]:
        held, gap = [], capacity
        while size := int(fits[gap]):
            held.append(take(size))
            gap -= size
        smallest = held[-1]  # the greedy fill takes lengths in falling order
        if gap and fits[capacity]:
            room = gap + smallest
            first = sizes[1:room // 2 + 1][left[1:room // 2 + 1] > 0]
            second = fits[room - first]
            second = np.where((second == first) & (left[first] < 2), fits[first - 1], second)
            total = np.where(second > 0, first + second, 0)
            if len(total) and total.max() > smallest:
                best = int(total.argmax())
                held[-1:] = sorted((take(int(first[best])), take(int(second[best]))))[::-1]
                put_back(smallest)
        at = 0
        for size in held:
            item = order[next_of[size]]
            next_of[size] += 1
            bins[item], offsets[item] = number, at
            at += size
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS, group_tokens: int = GROUP_TOKENS,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with a ``length``) plus ``sequence_id`` and ``offset``, gapless from 0.

    Expects a stored table: the groups follow the order in which it is read.
    """
    total, rows = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    groups = max(1, -(-total // group_tokens), -(-rows // group_pieces))
    names = pieces.columns

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_two_fit(group["length"].to_numpy(), max_tokens)
        return group[names].assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.withColumn("pack_group", F.pmod(F.xxhash64("pack_row"), F.lit(groups))).groupBy(
        "pack_group").applyInPandas(packed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_json: str, max_tokens: int = MAX_TOKENS,
                   end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their sequence and their place in it.

    A null or empty text is the end id alone. Equal rows and null ids are packed like any
    other row. An empty table gives an empty result; other columns are ignored.
    """
    pieces = saved(token_pieces(docs, tokenizer_json, max_tokens, end_id, with_ids).withColumn(
        "pack_row", F.monotonically_increasing_id()), "token-pieces")
    return pack(pieces, max_tokens).drop("pack_row")


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition; ``folder`` defaults to the TOKENIZER_DIR setting."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack_documents(read_documents(spark, data_dir), read_tokenizer())
