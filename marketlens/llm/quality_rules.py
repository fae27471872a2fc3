"""Quality rules that measure how much of a text repeats itself.

Rolling hashes of word n-grams of several lengths find the n-grams that occur
twice or more in a text, and line hashes the lines that do. The share of the
text's characters inside them decides, with a check of length and of markup
symbols. Each text is measured as a whole, wherever its repeats stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.wordhash import Texts, hash_spans, mix, slices

WINDOW = 8
#: The largest share of a text's word characters that may lie inside n-grams of each length found twice or more.
MAX_REPEATED = {5: 0.40, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.30}
MAX_DUPLICATE_LINES = 0.30
MAX_SYMBOLS_PER_WORD = 0.10
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
IS_NEWLINE = np.arange(256) == 10
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ALL_MEASURES = [*MEASURES, "dup_line_chars", *(f"repeat_chars_{n}" for n in MAX_REPEATED)]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys


def repeated_words(hashes: np.ndarray, text: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length in rising order, the words that lie in an n-gram found twice or more in their text.

    A longer n-gram can only repeat where the shorter one at its start does, so
    each length looks only at what the one before has left.
    """
    rolling = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    at, size = np.arange(len(hashes)), 1
    for length in lengths:
        at = at[at + length <= len(hashes)]
        at = at[text[at] == text[at + length - 1]]
        keys = rolling[at]
        for k in range(size, length):
            keys = mix(keys) + hashes[at + k]
        twice = repeated(keys)
        at, size = at[twice], length
        rolling[at] = keys[twice]
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + length, -1)
        yield length, np.cumsum(edges[:-1]) > 0


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text of a column."""
    texts = Texts(column)
    starts, ends, text = texts.words()
    sizes = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
    chars = sizes[ends] - sizes[starts]
    total = lambda of, weights=None: np.bincount(of, weights, len(texts)).astype(np.int64)
    out = {"n_words": total(text), "word_chars": total(text, chars), "n_symbols": texts.per_text(SYMBOLS[texts.data])}

    line_starts, line_ends, line_text = texts.spans(IS_NEWLINE)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[worded], line_ends[worded], line_text[worded]
    keys = mix(hash_spans(texts.data, line_starts, line_ends) + line_text.astype(np.uint64))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    word_sums = np.concatenate([[0], np.cumsum(chars)])
    line_chars = word_sums[np.searchsorted(starts, line_ends)] - word_sums[np.searchsorted(starts, line_starts)]
    out |= {"n_dup_lines": total(line_text[later]), "dup_line_chars": total(line_text[later], line_chars[later])}

    for length, inside in repeated_words(hash_spans(texts.data, starts, ends), text, sorted({*MAX_REPEATED, WINDOW})):
        if length == WINDOW:
            out["n_repeat_words"] = total(text[inside])
        if length in MAX_REPEATED:
            out[f"repeat_chars_{length}"] = total(text[inside], chars[inside])
    return out


def repetition_measures(docs: DataFrame) -> DataFrame:
    """Add ``ALL_MEASURES`` to every row; columns of the same names are replaced.

    Words stand between white space; a null text has none. ``n_dup_lines``
    counts the lines with a word that equal an earlier line of their text, and
    ``n_repeat_words`` the words in windows of 8 words found twice or more.
    ``repeat_chars_N`` holds the characters of the words inside N-grams found
    twice or more, first occurrence included.
    """
    names = ALL_MEASURES
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = measure(part.column("text"))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(found[n]) for n in names)], [*part.schema.names, *names])

    schema = StructType([*docs.schema, *(StructField(n, LongType()) for n in names)])
    return docs.mapInArrow(run, schema)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row.

    A text fails the base rules with fewer than 20 words or with over 30 % of
    its words in repeated windows. It is kept if it passes them, and neither its
    repeated n-grams of any length, nor its repeated lines, nor its markup
    symbols exceed their limits.
    """
    measured = repetition_measures(docs)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    excess = [F.col(f"repeat_chars_{n}") > share * F.col("word_chars") for n, share in MAX_REPEATED.items()]
    excess += [F.col("dup_line_chars") > MAX_DUPLICATE_LINES * F.col("word_chars"), F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")]
    bad = base_failed
    for rule in excess:
        bad = bad | rule
    return measured.withColumns({"base_failed": base_failed, "kept": ~bad})


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows whose text passes the quality rules, with their own columns."""
    return quality_verdicts(docs.select(F.struct(*docs.columns).alias("row"), "text")).where("kept").select("row.*")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Measure and judge every text of the ``documents`` table."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return quality_verdicts(docs).drop("text")
