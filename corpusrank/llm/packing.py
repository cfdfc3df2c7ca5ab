"""Pack tokenized documents into training sequences with related neighbours side by side.

Documents are sorted by their most telling tokens, those with the highest BM25 weight, and cut into shards in that
order, so related documents meet in one shard at any corpus size. Each shard gets a BM25 inverted index over its token
ids. A sequence starts with a seed document; the unused documents that score highest for it fill the rest of the
window. The one that does not fit is cut, and its rest is the next seed, so only the last sequence of a shard can be
short.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusrank.session import materialize

SEQUENCE_TOKENS = 2048
SHARD_DOCUMENTS = 1024
END_OF_DOCUMENT = 1
K1, B = 1.2, 0.75
COMMON_TOKENS = 1024
CACHED_PARTS = 400_000
#: Room for sequence ids: 2 million partitions of 65,536 shards.
SEQUENCES_PER_SHARD = 1 << 26
SHARDS_PER_TASK = 4
TELLING_TOKENS = 4


#: How the word tokenizer splits lower-case Latin-1 text, and the characters that stand for bytes in its vocabulary.
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\sa-zªµºß-öø-ÿ0-9²³¹¼-¾]+")
OTHER_WORD = re.compile(r"<\||[^\x00-\xff]")
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_NAMES = {b: chr(b) for b in _SHOWN} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_SHOWN}))}
_NAMES = {c: "".join(_BYTE_NAMES[b] for b in chr(c).encode()) for c in range(256)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Token ids of whole texts, for tokenizers whose words end in ``</w>`` and never reach across white space.

    Texts of Latin-1 characters are split here, and each different part is encoded once, when it is first asked for. That
    takes far less time than the tokenizer's own way, which words with other characters go. What is remembered is
    bounded and starts afresh when full.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, part: str) -> bytes:
        if OTHER_WORD.search(part):
            ids = self.whole(part)
        else:
            ids = _packed([t.id for t in self.merge(part if part.isalnum() and part.isascii() else part.translate(_NAMES))])
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids; texts with control characters that only Python counts as space go whole."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.whole(text)
        if len(self) > CACHED_PARTS:
            self.clear()
        if OTHER_WORD.search(text):
            parts = chain.from_iterable([word] if OTHER_WORD.search(word) else PARTS.findall(word.lower()) for word in text.split())
        else:
            parts = PARTS.findall(text.lower())
        return b"".join(map(self.__getitem__, parts))


def token_ids(text: Column, tokenizer_path: str) -> Column:
    """The text's token ids as binary, four bytes each, ended by id 1. A null text has only that end."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has an encoder of its own: workers outlive tasks, and would hold on to its words.
        encode = WordEncoder(tokenizer_path).encode
        for texts in batches:
            yield pa.array([encode(x.as_py() or "") + end for x in texts], pa.binary())

    return tokenize(text)


class Index:
    """BM25 scores between the documents of one shard, from postings sorted by token.

    Tokens that an eighth of the documents or more have are scored for all pairs at once, as matrix products over
    ``COMMON_TOKENS`` tokens at a time; the postings of the others are looked up for each seed.
    """

    def __init__(self, docs: list[np.ndarray]) -> None:
        n, lengths = len(docs), np.array([len(d) for d in docs])
        pairs, counts = np.unique(np.concatenate(docs).astype(np.int64) * n + np.repeat(np.arange(n), lengths), return_counts=True)
        token, doc = np.divmod(pairs, n)
        found = np.unique(token, return_counts=True)[1]
        idf = np.log1p((n - found + 0.5) / (found + 0.5))
        weight = counts * (K1 + 1) / (counts + K1 * (1 - B + B * (lengths / lengths.mean())[doc])) * np.repeat(idf, found)

        common = found >= n / 8
        place, often = np.repeat(np.cumsum(common) - 1, found), np.repeat(common, found)
        self.common = np.zeros((n, n), np.float32)
        for first in range(0, int(common.sum()), COMMON_TOKENS):
            here = often & (place >= first) & (place < first + COMMON_TOKENS)
            block = np.zeros((COMMON_TOKENS, n), np.float32)
            block[place[here] - first, doc[here]] = weight[here]
            self.common += (block > 0).astype(np.float32).T @ block

        self.size = found[~common]
        self.start = np.cumsum(self.size) - self.size
        self.doc, self.weight = doc[~often], weight[~often]
        order = np.argsort(self.doc, kind="stable")
        self.own = np.split(np.repeat(np.arange(len(self.size)), self.size)[order], np.cumsum(np.bincount(self.doc, minlength=n))[:-1])

    def scores(self, seed: int) -> np.ndarray:
        """Score of every document for the tokens of ``seed``."""
        terms = self.own[seed]
        size = self.size[terms]
        at = np.repeat(self.start[terms] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return self.common[seed] + np.bincount(self.doc[at], self.weight[at], len(self.own))


def fill_sequences(docs: list[np.ndarray], sequence_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token of ``docs`` once."""
    index, unused = Index(docs), np.ones(len(docs), bool)
    pieces, sequence = [], 0
    doc, start = 0, 0
    unused[0] = False
    while True:
        queue, filled = [(doc, start)], 0
        if len(docs[doc]) - start < sequence_tokens:
            left = np.flatnonzero(unused)
            best = left[np.argsort(-index.scores(doc)[left], kind="stable")]
            queue = chain(queue, ((int(d), 0) for d in best))
        for doc, start in queue:
            unused[doc] = False
            length = min(len(docs[doc]) - start, sequence_tokens - filled)
            pieces.append((doc, start, length, sequence, filled))
            start, filled = start + length, filled + length
            if filled == sequence_tokens:
                break
        sequence += 1
        if start == len(docs[doc]):
            if not unused.any():
                return pieces
            doc, start = int(unused.argmax()), 0
            unused[doc] = False


def document_counts(tokens: DataFrame) -> np.ndarray:
    """How many documents have each token id. Every document has the end token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                found = np.bincount(np.concatenate([np.unique(np.frombuffer(x.as_buffer(), "<u4")) for x in batch.column(0)]), minlength=len(total))
                found[:len(total)] += total
                total = found
        token = np.flatnonzero(total)
        yield pa.record_batch({"token": token, "docs": total[token]})

    rows = tokens.select("ids").mapInArrow(count, "token long, docs long").groupBy("token").agg(F.sum("docs")).collect()
    counts = np.zeros(max((r[0] for r in rows), default=END_OF_DOCUMENT) + 1, np.int64)
    for token, docs in rows:
        counts[token] = docs
    return counts


def telling_tokens(ids: Column, counts: np.ndarray, least: int) -> Column:
    """The tokens with the highest BM25 weight in a document, best first, as binary that sorts by token id.

    Tokens that fewer than ``least`` documents have come last: they hardly lead to others.
    """
    idf = np.where(counts < least, 0, np.log1p((counts[END_OF_DOCUMENT] - counts + 0.5) / (counts + 0.5))).astype(np.float32)

    @F.arrow_udf("binary")
    def telling(column: pa.Array) -> pa.Array:
        found = []
        for x in column:
            token, often = np.unique(np.frombuffer(x.as_buffer(), "<u4"), return_counts=True)
            weight = often / (often + K1) * idf[token]
            found.append(token[np.argsort(-weight, kind="stable")[:TELLING_TOKENS]].astype(">u4").tobytes())
        return pa.array(found, pa.binary())

    return telling(ids)


def pack_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """All documents cut into pieces that fill sequences of ``sequence_tokens``.

    One row per piece: the document id, ``start`` (its tokens before the piece), ``length``, ``ids`` (binary, four
    bytes a token), ``doc_tokens`` (with the end token), ``sequence_id`` and ``offset`` in the sequence. Rows are
    packed one by one, also when they repeat; a null or empty text is its end token. Other columns play no part.
    """
    tokens = materialize(docs.select(F.col(doc_id).alias("doc"), token_ids(F.col(text), tokenizer_path).alias("ids")), "document_tokens")
    counts = document_counts(tokens)
    tasks = max(1, round(int(counts[END_OF_DOCUMENT]) / shard_documents / SHARDS_PER_TASK))

    def pack_shard(table: pa.Table, shard: int) -> list[pa.RecordBatch]:
        ids = [np.frombuffer(x.as_buffer(), "<u4") for x in table["ids"]]
        doc, start, length, sequence, offset = np.array(fill_sequences(ids, sequence_tokens), np.int64).T
        return pa.table({
            "doc": table["doc"].take(pa.array(doc)), "start": start, "length": length,
            "ids": pa.array([ids[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
            "doc_tokens": np.array([len(x) for x in ids], np.int64)[doc],
            "sequence_id": sequence + shard * SEQUENCES_PER_SHARD, "offset": offset}).combine_chunks().to_batches()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, shard = None, TaskContext.get().partitionId() << 16
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, rows]) if waiting else rows
            # What is left at the end is between half a shard and one and a half.
            while 2 * len(waiting) >= 3 * shard_documents:
                yield from pack_shard(waiting[:shard_documents], shard)
                waiting, shard = waiting[shard_documents:], shard + 1
        if waiting:
            yield from pack_shard(waiting, shard)

    id_type = docs.schema[doc_id].dataType.simpleString()
    keyed = tokens.withColumn("telling", telling_tokens(F.col("ids"), counts, max(2, shard_documents // 16)))
    ordered = keyed.repartitionByRange(tasks, "telling", "doc").sortWithinPartitions("telling", "doc", "ids").select("doc", "ids")
    packed = ordered.mapInArrow(pack, f"doc {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("doc", doc_id)
