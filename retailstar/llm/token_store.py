"""A token file format: ids packed by Simple-8b into 64-bit words, in document order.

A stored row is a chunk of whole documents. ``words`` holds its ids, ``block_words`` the number
of words that each block of ``BLOCK`` ids takes, so a reader can start at any block. The top
four bits of a word select how many ids of how many bits the other 60 hold; the last selector
marks an escape, whose id takes the whole next word. The container is Parquet, so a lost
executor's output is written again before it is committed.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.ordering import running_totals
from retailstar.sources.storage import new_workspace

BLOCK = 128
CHUNK_TOKENS = 1 << 20

# Ids in a word for selectors 0 to 13; each takes 60 // count bits. Selector 14 is an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
LIMITS = np.uint64(1) << BITS.astype(np.uint64)
ESCAPE = len(COUNTS)
TAKES = np.append(COUNTS, 1)

STORED = "chunk long, n_chunk long, doc_ids array<long>, n_tokens array<long>, block_words binary, words binary"

# Characters on whose classes all regular-expression libraries agree, and the letters and digits among them.
UNCOMMON = re.compile("[^\t\n\r -~¡-ſ‐-‧€]")
LETTER, DIGIT = "A-Za-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼-¾"
# Pieces that byte-level byte-pair encoding never joins, for texts without uncommon characters.
PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^\s{LETTER}{DIGIT}]+|\s+(?!\S)|\s+")
REMEMBERED = 700_000


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of ``ids`` and the number of words in each block.

    Sliding maxima give, for every place, the largest count of ids from there that fit into a
    word. Then all blocks step through their ids at the same time, a word at a step.
    """
    n = len(ids)
    level = np.searchsorted(LIMITS, ids.astype(np.uint64), side="right").astype(np.uint8)
    room = np.minimum(BLOCK - np.arange(n) % BLOCK, n - np.arange(n))
    chosen = np.full(n, ESCAPE, dtype=np.uint8)
    width = 1
    for selector in range(ESCAPE - 1, -1, -1):
        count = COUNTS[selector]
        if count > n:
            break
        level = np.maximum(level[: n - count + 1], level[count - width :][: n - count + 1])
        width = count
        chosen[: n - count + 1][(level <= selector) & (room[: n - count + 1] >= count)] = selector
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    taken = []
    while len(at):
        taken.append(at)
        at = at + TAKES[chosen[at]]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.sort(np.concatenate(taken)) if taken else np.zeros(0, np.int64)
    selectors = chosen[starts]
    escaped = selectors == ESCAPE
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), dtype=np.uint64)
    words[place] = selectors.astype(np.uint64) << np.uint64(60)
    words[place[escaped] + 1] = ids[starts[escaped]]
    for s in np.unique(selectors[~escaped]):
        mine, places = selectors == s, np.arange(COUNTS[s])
        values = ids[starts[mine][:, None] + places].astype(np.uint64) << (places * BITS[s]).astype(np.uint64)
        words[place[mine]] |= np.bitwise_or.reduce(values, axis=1)
    return words, np.bincount(starts // BLOCK, weights=1 + escaped, minlength=-(-n // BLOCK)).astype(np.int64)


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids in ``words``, all words at once; works from the first word of any block."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for i in np.flatnonzero(selector >= ESCAPE):
        if not raw[i]:
            raw[i + 1] = True
    selector[raw] = ESCAPE + 1
    count = np.append(COUNTS, [0, 1])[np.minimum(selector, ESCAPE + 1)]
    start = np.cumsum(count) - count
    ids = np.empty(int(count.sum()), dtype=np.uint64)
    ids[start[raw]] = words[raw]
    for s in np.unique(selector[selector < ESCAPE]):
        mine = selector == s
        places = np.arange(COUNTS[s])
        mask = np.uint64((1 << int(BITS[s])) - 1)
        ids[start[mine][:, None] + places] = words[mine][:, None] >> (places * BITS[s]).astype(np.uint64) & mask
    return ids


def forget_half(known: dict) -> None:
    """Make room by dropping the entries remembered first; frequent ones soon come back."""
    for key in list(islice(known, len(known) // 2)):
        del known[key]


class Encoder:
    """Token ids of texts by a byte-level tokenizer file; equal to encoding each whole text.

    The pieces of a text are encoded independently of each other, and a space always starts a piece unless
    more white space follows it. So the ids of pieces, and of all that stands between two spaces, are remembered, up to
    ``REMEMBERED`` of each. Texts with uncommon characters or the spelling of an added token go to the tokenizer whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # Ġ spells a space
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if UNCOMMON.search(text) or any(a in text for a in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if text.endswith(" ") or any(pair in text for pair in ("  ", " \n", " \t", " \r")):
            return self.by_piece([text])[0]
        first, *words = text.split(" ")
        known = self.words
        if len(known) > REMEMBERED:
            forget_half(known)
        ids = list(map(known.get, words))
        if None in ids:
            missing = [i for i, found in enumerate(ids) if found is None]
            new = list(dict.fromkeys([words[i] for i in missing]))
            whole = [w for w in new if w.isalpha()]  # letters after a space are one piece
            mixed = [w for w in new if not w.isalpha()]
            known.update(zip(whole, self.after_spaces(whole), strict=True))
            known.update(zip(mixed, self.by_piece([f" {w}" for w in mixed]), strict=True))
            for i in missing:
                ids[i] = known[words[i]]
        return b"".join(self.by_piece([first]) + ids)

    def by_piece(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, put together from those of its pieces."""
        found, known = [PIECE.findall(text) for text in texts], self.pieces
        if len(known) > REMEMBERED:
            forget_half(known)
        new = [p for p in dict.fromkeys(chain.from_iterable(found)) if p not in known]
        known.update((p, self.words[p[1:]]) for p in new if p[0] == " " and p[1:] in self.words)
        new = [p for p in new if p not in known]
        known.update(zip(new, self.tokenize(new), strict=True))
        return [b"".join([known[p] for p in pieces]) for pieces in found]

    def after_spaces(self, words: list[str]) -> list[bytes]:
        """The ids of each word of letters with a space before it; all are encoded as one text, cut where a space starts a token."""
        if not words:
            return []
        (encoded,) = self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4")
        cuts = [*(4 * np.flatnonzero(self.spaced[ids])).tolist(), 4 * len(ids)]
        raw = ids.tobytes()
        return [raw[start:end] for start, end in pairwise(cuts)]

    def tokenize(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece from the tokenizer."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)] if pieces else []


@cache
def encoder_of(path: str) -> Encoder:
    """One encoder a process, so that each task starts with what earlier ones remember."""
    return Encoder(path)


CHUNK_TYPE = pa.schema(
    {
        "chunk": pa.int64(),
        "n_chunk": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "n_tokens": pa.list_(pa.int64()),
        "block_words": pa.binary(),
        "words": pa.binary(),
    }
)


def chunk_row(chunk: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    """One stored row from documents and their encoded ids."""
    ids = np.frombuffer(b"".join(texts), dtype="<u4")
    words, block_words = pack(ids)
    lengths = [len(t) // 4 for t in texts]
    row = [chunk, len(ids), doc_ids, lengths, block_words.astype("<u2").tobytes(), words.astype("<u8").tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, CHUNK_TYPE, strict=True)], schema=CHUNK_TYPE)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text and store the ids, in ascending ``doc_id`` order, under ``path``.

    ``end_id`` follows each document. A null text counts as empty; a null id comes first.
    Repeated rows are stored as often as they come. Chunks close at about a million ids, always
    between documents; a longer document is a chunk by itself. Chunk numbers ascend in file order.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_file)
        chunk = TaskContext.get().partitionId() << 32
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= CHUNK_TOKENS:
                    yield chunk_row(chunk, doc_ids, texts)
                    chunk, doc_ids, texts, size = chunk + 1, [], [], 0
        if doc_ids:
            yield chunk_row(chunk, doc_ids, texts)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, STORED).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each stored document, all from its decoded ids.

    ``start`` counts the ids of all documents before it: a running total over chunks, then the
    place in the chunk. ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = unpack(np.frombuffer(row["words"], dtype="<u8")).astype("<u4")
                lengths = np.array(row["n_tokens"])
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, lengths, strict=True)]
                columns = [np.full(len(ends), row["chunk"]), row["doc_ids"], ends - lengths, lengths, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], decoded)

    decoded = ["chunk", "doc_id", "place", "n_tokens", "ids_crc32"]
    stored = spark.read.schema(STORED).parquet(path)
    starts = running_totals(stored.select("chunk", "n_chunk"), [F.col("chunk")], chunk_start="n_chunk")
    documents = stored.select("chunk", "doc_ids", "n_tokens", "words").mapInArrow(decode, ", ".join(f"{c} long" for c in decoded))
    return documents.join(starts, "chunk").select("doc_id", (F.col("chunk_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def stored_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the tokens of ``docs`` to a new folder of the shared root and read them back."""
    path = new_workspace(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer_file, path)
    return read_tokens(docs.sparkSession, path)
