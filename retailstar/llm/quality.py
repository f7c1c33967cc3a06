"""Reject documents by simple counts and by the perplexity of their characters.

Each language has its own model of character n-grams with modified Kneser-Ney smoothing.
Spark counts the n-grams of all documents. A character is one of 32 symbols, so a model has at most
``32**ORDER`` n-grams. Languages are scored in groups whose models have ``AT_ONCE`` n-grams together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from unicodedata import category

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.small_tables import without_ids
from retailstar.llm.words import WordHashes, utf8, window_hashes
from retailstar.sources.storage import new_workspace

ORDER = 4
#: Models that a task counts for, and n-grams of the models that it scores with, at the same time.
MODELS = 16
AT_ONCE = MODELS * 32**ORDER
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Of texts that pass the counts, this band rejects most that people call poor and about one in a hundred good ones.
BAND_WIDTH = 2.0
SHORT_TEXT_SLACK = 0.3

SYMBOLS = b"#*$%&|<>"
#: No script has letters from this code point on.
LETTERS_END = 0x40000
LETTERS_FROM, SPACE, DIGIT, SIGN, ACCENTED, OTHER = 1, 0, 27, 28, 29, 30

COUNTED = "lang string, gram long, n long"
SCORED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lang string, log_perplexity double"
)
MODEL = "lang string, length int, size long, keys binary, chances binary, weights binary"


@cache
def symbol_table() -> np.ndarray:
    """The symbol of each code point: letters, space, digits, signs, accented letters.

    Letters and vowel signs of other scripts are dealt to the symbols of a to z. As each language has a model of
    its own, that tells them apart without more symbols.
    """
    table = np.full(LETTERS_END, OTHER, dtype=np.int64)
    table[:0x250] = ACCENTED
    for code in range(0x250, LETTERS_END):
        if category(chr(code))[0] in "LM":
            table[code] = LETTERS_FROM + ord(chr(code).lower()[0]) % 26
    for code in range(128):
        char = chr(code)
        if char.isalpha():
            table[code] = LETTERS_FROM + ord(char.lower()) - ord("a")
        else:
            table[code] = DIGIT if char.isdigit() else SPACE if char.isspace() else SIGN
    return table


def text_grams(text: str, table: np.ndarray) -> np.ndarray:
    """Each run of ``ORDER`` symbols in a text as one number, base 32; the text starts after spaces."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    symbols = np.full(len(codes) + ORDER - 1, SPACE, dtype=np.int64)
    symbols[ORDER - 1 :] = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], OTHER)
    grams = symbols[: len(codes)]
    for i in range(1, ORDER):
        grams = grams << 5 | symbols[i : i + len(codes)]
    return grams


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` over the whole texts of ``docs (lang, text)``, summed per task before the shuffle."""

    def rows(totals: dict[str | None, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = symbol_table(), {}
        for batch in batches:
            places: dict[str | None, list[int]] = {}
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                places.setdefault(lang, []).append(i)
            texts = batch.column("text")
            for lang, mine in places.items():
                if lang not in totals and len(totals) == MODELS:
                    yield from rows(totals)
                    totals = {}
                total = totals.setdefault(lang, np.zeros(32**ORDER, np.int64))
                for i in mine:
                    grams = text_grams(texts[i].as_py() or "", table)
                    if len(grams) > len(total) // 8:
                        total += np.bincount(grams, minlength=len(total))
                    else:
                        np.add.at(total, grams, 1)
        yield from rows(totals)

    return docs.select("lang", "text").mapInArrow(count, COUNTED).groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (float((counts == i).sum()) + 1.0 for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(np.clip(i - (i + 1) * y * b / a, 0.05, i) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def smoothed(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Modified Kneser-Ney model: for each length, sorted n-grams, their log probability and back-off weight.

    The longest n-grams have their true counts, shorter ones the number of different symbols
    seen before them. The back-off weight belongs to the n-gram as a context of the next length.
    """
    levels = [(grams, counts.astype(float))]
    for length in range(ORDER - 1, 0, -1):
        levels.append(tuple(np.unique(levels[-1][0] % 32**length, return_counts=True)))
    model = []
    lower, lower_grams = np.full(32, 1 / 32), np.arange(32)
    for length, (keys, seen) in enumerate(reversed(levels), start=1):
        taken = discounts(seen)[np.minimum(seen, 3).astype(int)]
        contexts, at = np.unique(keys >> 5, return_inverse=True)
        total = np.bincount(at, weights=seen)
        free = np.bincount(at, weights=taken) / total
        rest = lower[np.searchsorted(lower_grams, keys % 32 ** max(length - 1, 1))]
        chance = (seen - taken) / total[at] + free[at] * rest
        if length > 1:
            known = np.searchsorted(model[-1][0], contexts)
            found = (known < len(model[-1][0])) & (model[-1][0][np.minimum(known, len(model[-1][0]) - 1)] == contexts)
            model[-1][2][known[found]] = np.log(free[found])
        else:
            unseen = float(np.log(free[0] / 32))
        model.append((keys, np.log(chance), np.zeros(len(keys))))
        lower, lower_grams = chance, keys
    return [*model, (np.zeros(1, np.int64), np.array([unseen]), np.zeros(1))]


def log_chances(grams: np.ndarray, model: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """The log probability of the last symbol of each n-gram, by binary search; unseen n-grams back off."""
    *levels, (_, unseen, _) = model
    result = np.zeros(len(grams))
    left = np.arange(len(grams))
    for length in range(len(levels), 0, -1):
        keys, chance, _ = levels[length - 1]
        wanted = grams[left] % 32**length
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[at] == wanted
        result[left[found]] += chance[at[found]]
        left, wanted = left[~found], wanted[~found]
        if length > 1 and len(left):
            contexts, _, weights = levels[length - 2]
            at = np.minimum(np.searchsorted(contexts, wanted >> 5), len(contexts) - 1)
            result[left] += np.where(contexts[at] == wanted >> 5, weights[at], 0.0)
    result[left] += unseen[0]
    return result


def train_models(counts: DataFrame) -> DataFrame:
    """``MODEL``: the models of all languages from counted n-grams, each smoothed in a task of its own."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gram")
        model = smoothed(rows["gram"].to_numpy(), rows["n"].to_numpy())
        stored = [[len(level[0]), *(part.astype(kind).tobytes() for part, kind in zip(level, ("<i8", "<f4", "<f4"), strict=True))] for level in model]
        return pd.DataFrame([[rows["lang"].iloc[0], i, *level] for i, level in enumerate(stored)], columns=[c.split()[0] for c in MODEL.split(", ")])

    return counts.groupBy("lang").applyInPandas(fit, MODEL)


def language_groups(models: DataFrame) -> tuple[Column, int]:
    """A group number for each ``lang`` and how many there are; the models of a group have about ``AT_ONCE`` n-grams."""
    sizes = models.groupBy("lang").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_first("lang")).collect()
    groups: dict[int, list[str]] = {}
    total = 0
    for lang, size in sizes:
        total += size
        groups.setdefault(total // AT_ONCE if lang is not None else 0, []).append(lang)
    number = F.lit(0)
    for i, langs in enumerate(list(groups.values())[1:], start=1):
        number = F.when(F.col("lang").isin(langs), F.lit(i)).otherwise(number)
    return F.coalesce(number, F.lit(0)), max(1, len(groups))


def read_models(models: DataFrame) -> dict[str | None, list]:
    """Stored models by language, as ``log_chances`` takes them."""
    found: dict[str | None, list] = {}
    for row in sorted(models.collect(), key=lambda r: r.length):
        level = (np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["chances"], "<f4"), np.frombuffer(row["weights"], "<f4"))
        found.setdefault(row.lang, []).append(level)
    return found


def repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words covered by runs of ``size`` words that the text has twice or more, the first time included."""
    runs = window_hashes(words, size)
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    return int(np.minimum(np.diff(starts, append=starts[-1] + size), size).sum())


def text_counts(text: str, known: WordHashes) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of one text."""
    data = utf8(text)
    words = data.split()
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(known.of(words))


def score_texts(docs: DataFrame, models: dict[str | None, list]) -> DataFrame:
    """The columns of ``SCORED`` for each row of ``docs (doc_id, lang, text)``.

    ``log_perplexity`` is the mean surprise of the text's characters; null for an empty text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)
    names = [c.split()[0] for c in SCORED.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = symbol_table(), WordHashes()
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py() or ""
                surprise = -float(log_chances(text_grams(text, table), sent.value[lang]).mean()) if text else None
                rows.append((*text_counts(text, known), lang, surprise))
            kinds = [pa.int64()] * 5 + [pa.string(), pa.float64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return docs.select("doc_id", "lang", "text").mapInArrow(score, SCORED)


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts, ``perplexity``, ``base_failed`` and ``kept`` of each row of ``docs (doc_id, lang, text)``.

    A document fails with under ``MIN_WORDS`` words or more than ``MAX_REPEATED_PERCENT`` percent
    of its words in repeated runs. Others are kept if their log perplexity lies in the band of
    their language: the median, give or take ``BAND_WIDTH`` times the distance between the
    quartiles, and a little more for short texts, whose mean surprise varies. All documents are counted and scored. A null text counts as empty and fails; a
    null language is one of its own. Repeated rows are judged each for itself, an empty table
    gives an empty result, other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    root = new_workspace(spark, "quality")
    train_models(count_grams(docs)).write.parquet(f"{root}/models")
    models = spark.read.schema(MODEL).parquet(f"{root}/models")
    group, n_groups = language_groups(models)
    for i in range(n_groups):
        mine = [part if n_groups == 1 else part.where(group == i) for part in (docs, models)]
        score_texts(mine[0], read_models(mine[1])).write.mode("append").parquet(f"{root}/scored")
    scored = spark.read.schema(SCORED).parquet(f"{root}/scored")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    quartiles = scored.where(~failed).groupBy("lang").agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75]).alias("q"))
    bands = quartiles.select(F.col("lang").alias("of"), F.col("q")[1].alias("middle"), (F.lit(BAND_WIDTH) * (F.col("q")[2] - F.col("q")[0])).alias("width"))
    slack = F.col("width") + F.lit(SHORT_TEXT_SLACK) / F.sqrt("n_words")
    fits = F.coalesce(F.abs(F.col("log_perplexity") - F.col("middle")) <= slack, F.lit(True))
    return scored.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        *scored.columns[:6],
        failed.alias("base_failed"),
        (~failed & fits).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    return without_ids(docs, judge_quality(docs).where("not kept"))
