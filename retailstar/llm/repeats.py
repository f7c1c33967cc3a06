"""Remove passages that an earlier document already has, to the byte.

A passage counts from ``length`` bytes on. Each window of that length is named by its smallest hashed
k-gram, so equal windows get equal names wherever they stand. Neighbouring windows with one
name form a segment, a few dozen bytes long. Documents are dealt into chunks in ``doc_id`` order;
chunks only exchange hashes of names and segments. Where segments share a name but differ, their
suffixes are sorted to find the windows that they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.words import mixed, utf8
from retailstar.sources.storage import shared_root

KGRAM = 20
#: Text of one chunk, in bytes, and the number of chunks for each range of names.
CHUNK_BYTES = 4 << 20
SORTED_AT_ONCE = 100_000
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)

DEALT = "chunk int, doc_id long, packed binary"
ASKED = "range int, chunk int, names binary, segments binary"
TOLD = "chunk int, earlier binary, wanted binary, segment binary, covered binary"
SENT = "range int, chunk int, doc_ids binary, segments binary, lengths binary, text binary"
CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


class PrefixHashes:
    """Polynomial hashes of any part of a text, from sums over its beginnings.

    Texts of the given ``lengths`` may stand one after another. Powers start anew with each, so
    their tables stay as short as the longest one.
    """

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, text: np.ndarray, lengths: np.ndarray | None = None):
        lengths = np.array([len(text)]) if lengths is None else lengths
        longest = int(lengths.max(initial=0)) + 1
        if longest > len(PrefixHashes.powers):
            PrefixHashes.powers = np.cumprod(np.append(np.uint64(1), np.full(longest, BASE)))
            PrefixHashes.inverses = np.cumprod(np.append(np.uint64(1), np.full(longest, BASE_INVERSE)))
        self.places = np.arange(len(text), dtype=np.int32) - np.repeat(np.cumsum(lengths) - lengths, lengths).astype(np.int32)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.take(self.powers, self.places, out=self.sums[1:])
        self.sums[1:] *= BYTE_VALUES[text]
        np.cumsum(self.sums, out=self.sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[self.places[starts]]


class Segments(NamedTuple):
    """Runs of windows with one name: hashes of name and bytes, first window, and end of the last one's bytes."""

    names: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_segments(data: bytes, length: int) -> Segments:
    """The segments of a text; a text shorter than ``length`` has none."""
    n = len(data) - length + 1
    if n <= 0:
        return Segments(*[np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64)])
    hashes = PrefixHashes(np.frombuffer(data, np.uint8))
    last = len(data) - KGRAM + 1
    least = mixed((hashes.sums[KGRAM:] - hashes.sums[:last]) * hashes.inverses[:last])
    span, width = length - KGRAM + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    ends = np.append(starts[1:], n) + length - 1
    # The least of many hashes is a small number; mixed again, names spread evenly over the ranges.
    return Segments(mixed(least[starts]), mixed(hashes.of(starts, ends) + (ends - starts).astype(np.uint64)), starts, ends)


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The order of ``starts`` by the ``length`` bytes from there: a stable mergesort for each eight bytes, last ones first."""
    words = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(8, np.uint8)), 8)
    order = np.arange(len(starts))
    for at in sorted({*range(0, length - 7, 8), max(length - 8, 0)}, reverse=True):
        keys = words[starts[order] + at].view(">u8")[:, 0]
        order = order[np.argsort(keys, kind="stable")]
    return order


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes from ``a`` on and from ``b`` on agree, up to ``length``, by binary search over prefix hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def covered_windows(text: np.ndarray, lengths: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Whether each window of ``length`` bytes also stands in a segment with a smaller owner.

    ``text`` holds segments of the given ``lengths`` one after another. Windows are compared in parts of about
    ``SORTED_AT_ONCE``, dealt by some of their bytes from beginning to end, so equal ones meet and those that
    only begin alike are spread over the parts.
    """
    parts = len(starts) // SORTED_AT_ONCE + 1
    part = np.zeros(len(starts), np.uint64)
    for at in range(0, length, 7):
        part = (part + text[starts + at]) * BASE
    part = ((mixed(part) >> np.uint64(32)) % np.uint64(parts)).astype(np.uint32)
    hashes, covered = PrefixHashes(text, lengths), np.zeros(len(starts), bool)
    for number in range(parts):
        mine = np.flatnonzero(part == number)
        if len(mine):
            covered[mine] = covered_part(text, hashes, starts[mine], owners[mine], length)
    return covered


def covered_part(text: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """``covered_windows`` for the windows at ``starts``: equal ones are neighbours once sorted."""
    order = sorted_suffixes(text, starts, length)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    heads = windows[:, :8]
    same = np.zeros(len(order) - 1, bool)
    for first in range(0, len(same), SORTED_AT_ONCE):
        ordered = starts[order[first : first + SORTED_AT_ONCE + 1]]
        a, b = ordered[:-1], ordered[1:]
        alike = np.flatnonzero((heads[a] == heads[b]).all(axis=1))
        alike = alike[common_extension(hashes, a[alike], b[alike], length) == length]
        same[first + alike] = (windows[a[alike]] == windows[b[alike]]).all(axis=1)
    group = np.concatenate([[0], np.cumsum(~same)])
    lowest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, owners[order])
    covered = np.empty(len(starts), bool)
    covered[order] = lowest[group] < owners[order]
    return covered


def windows_of(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For segments that stand one after another: the segment and the start of each of their windows."""
    counts = lengths - length + 1
    which = np.repeat(np.arange(len(lengths)), counts)
    return which, np.arange(int(counts.sum())) + np.repeat(np.cumsum(lengths) - lengths - np.cumsum(counts) + counts, counts)


def table_of(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [c.split() for c in schema.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], kinds[kind]) for i, (name, kind) in enumerate(fields)})


def numbers(values: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(v for v in values.to_pylist() if v), kind)


class Chunk:
    """The documents of one chunk in ``doc_id`` order and all their segments."""

    def __init__(self, docs: pa.Table, length: int):
        docs = docs.sort_by("doc_id")
        self.number = docs["chunk"][0].as_py()
        self.doc_ids = docs["doc_id"].to_numpy()
        unpack = zstandard.ZstdDecompressor()
        self.texts = [unpack.decompress(t.as_py()) for t in docs["packed"]]
        found = [text_segments(t, length) for t in self.texts]
        self.segments = Segments(*[np.concatenate(part) for part in zip(*found, strict=True)])
        self.bounds = np.cumsum([0, *[len(f.names) for f in found]])
        self.owner = self.doc_ids[np.repeat(np.arange(len(found)), np.diff(self.bounds))]
        self.hashes, self.first, self.place = np.unique(self.segments.hashes, return_index=True, return_inverse=True)

    def text(self, i: int) -> bytes:
        """The bytes of segment ``i``."""
        doc = np.searchsorted(self.bounds, i, side="right") - 1
        return self.texts[doc][self.segments.starts[i] : self.segments.ends[i]]


def places_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value with its places, ascending. The work does not grow with the number of values."""
    order = np.argsort(values, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(values[order])) + 1, len(order)).tolist()
    start = 0
    for end in ends if len(order) else []:
        yield int(values[order[start]]), order[start:end]
        start = end


def ranges_of(names: np.ndarray, n: int) -> np.ndarray:
    return ((names >> np.uint64(33)) * np.uint64(n) >> np.uint64(31)).astype(np.int32)


def remove_repeats(docs: DataFrame, length: int = 50, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``CLEANED`` for each row of ``docs (doc_id, text)``: what is left without passages of earlier documents.

    Each byte is removed that lies in a string of ``length`` UTF-8 bytes which also starts in a document
    with a smaller ``doc_id``. Strings are looked up in the whole input texts, not in what is left of
    them. ``n_spans`` counts the removed runs, ``kept_sha256`` is the checksum of the other bytes. A null
    text is empty. Rows with the same id do not take from each other; a row without an id comes first.
    An empty table gives an empty result, other columns are ignored.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // chunk_bytes))
    shares = [i / n for i in range(1, n)]
    cuts = np.array(docs.agg(F.percentile_approx("doc_id", shares, 100 * n)).first()[0] or [] if shares else [], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor()
        for batch in batches:
            chunks = np.searchsorted(cuts, batch.column("doc_id").to_numpy(), side="left").astype(np.int32)
            packed = pa.array([pack.compress(utf8(t.as_py())) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(chunks), batch.column("doc_id"), packed], ["chunk", "doc_id", "packed"])

    dealt = docs.mapInArrow(deal, DEALT)

    def ask(table: pa.Table) -> pa.Table:
        chunk = Chunk(table, length)
        names = chunk.segments.names[chunk.first]
        short = names.astype(np.uint32)  # the range has the upper bits
        rows = [(r, chunk.number, short[m].tobytes(), chunk.hashes[m].tobytes()) for r, m in places_by_value(ranges_of(names, n))]
        return table_of(ASKED, rows)

    def tell(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        names, segments = numbers(table["names"], np.uint32), numbers(table["segments"])
        chunks = np.repeat(table["chunk"].to_numpy(), [len(x.as_py()) // 8 for x in table["segments"]])
        order = np.lexsort((chunks, segments, names))
        names, segments, chunks = names[order], segments[order], chunks[order]
        again = np.append(False, (segments[1:] == segments[:-1]) & (names[1:] == names[:-1]))
        name = np.cumsum(np.append(True, names[1:] != names[:-1])) - 1
        several = (np.bincount(name, weights=~again) > 1)[name] & ~again
        rows = [(c, segments[m[again[m]]].tobytes(), segments[m[several[m]]].tobytes(), None, None) for c, m in places_by_value(chunks)]
        return table_of(TOLD, rows)

    def send(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return table_of(SENT, [])
        chunk = Chunk(table, length)
        wanted = chunk.first[np.isin(chunk.hashes, numbers(told["wanted"]))]
        rows = []
        for r, places in places_by_value(ranges_of(chunk.segments.names[wanted], n)):
            mine = wanted[places]
            texts = [chunk.text(i) for i in mine]
            columns = [chunk.owner[mine], chunk.segments.hashes[mine], np.array([len(t) for t in texts])]
            rows.append((r, chunk.number, *[c.tobytes() for c in columns], b"".join(texts)))
        return table_of(SENT, rows)

    def compare(table: pa.Table) -> pa.Table:
        owners, lengths = numbers(table["doc_ids"], np.int64), numbers(table["lengths"], np.int64)
        segments = numbers(table["segments"])
        chunks = np.repeat(table["chunk"].to_numpy(), [len(x.as_py()) // 8 for x in table["doc_ids"]])
        which, starts = windows_of(lengths, length)
        covered = np.flatnonzero(covered_windows(numbers(table["text"], np.uint8), lengths, starts, owners[which], length))
        which, offsets = which[covered], starts[covered] - (np.cumsum(lengths) - lengths)[which[covered]]
        rows = [(c, None, None, segments[which[m]].tobytes(), offsets[m].tobytes()) for c, m in places_by_value(chunks[which])]
        return table_of(TOLD, rows)

    def clean(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return table_of(CLEANED, [])
        chunk = Chunk(table, length)
        earlier = np.isin(chunk.hashes, numbers(told["earlier"]))[chunk.place] | (chunk.owner[chunk.first][chunk.place] < chunk.owner)
        partly, offsets = numbers(told["segment"]), numbers(told["covered"], np.int64)
        order = np.argsort(partly, kind="stable")
        partly, offsets = partly[order], offsets[order]
        low, high = (np.searchsorted(partly, chunk.segments.hashes, side=s) for s in ("left", "right"))
        rows = []
        for doc, (doc_id, data) in enumerate(zip(chunk.doc_ids.tolist(), chunk.texts, strict=True)):
            change = np.zeros(len(data) + 1, np.int64)
            for i in range(chunk.bounds[doc], chunk.bounds[doc + 1]):
                if earlier[i]:
                    change[chunk.segments.starts[i]] += 1
                    change[chunk.segments.ends[i]] -= 1
                elif low[i] < high[i]:
                    at = chunk.segments.starts[i] + offsets[low[i] : high[i]]
                    change[at] += 1
                    np.subtract.at(change, at + length, 1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
        return table_of(CLEANED, rows)

    told = dealt.groupBy("chunk").applyInArrow(ask, ASKED).groupBy("range").applyInArrow(tell, TOLD).checkpoint()
    sent = dealt.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(send, SENT)
    parts = sent.groupBy("range").applyInArrow(compare, TOLD)
    cleaned = dealt.groupBy("chunk").cogroup(told.union(parts).groupBy("chunk")).applyInArrow(clean, CLEANED)
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))
