"""Removal of passages that documents share, by content-defined chunks of lines.

A rolling hash over each pair of neighbouring lines decides where chunks begin:
at its local minima, and in a second cut at its local maxima. A shared passage
is thus cut alike wherever it stands in a document, and what one cut misses at
the passage's ends the other often finds. A long line is a chunk of its own.
Chunks that occur more than once in the whole collection are compared byte for
byte; every occurrence but the first is removed. A boundary depends on the lines around
it, so chunks may miss the short lines at a passage's ends, or a passage of few lines. Hence
the shortest run of lines with ``RUN_WORDS`` words from each short line on, and up to each, is
compared too: one of the two lies inside any passage of twice as many words, so such passages
go whole. Everything is built from DataFrame functions, and each step is linear in the length of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rowkeys import KEY, row_key
from marketlens.sources.store import new_run_dir, stage

LONG_LINE_CHARS = 150
# Lines hold no newline, so these two marks cannot occur in a text by chance.
NEW_CHUNK, SAME_CHUNK = "\nB", "\nI"
RUN_WORDS = 25
# Six characters count as a word, for scripts without blanks. A line with enough words of its own takes the next one along.
RUN = rf"(?:[^\S\n]*+\S{{1,6}}+){{{RUN_WORDS}}}[^\n]*+\n[^\n]*+|(?:\s*+\S{{1,6}}+){{{RUN_WORDS}}}[^\n]*+"
# One match per line, with the run that starts there as its group; long lines start none.
RUN_OF_EACH_LINE = rf"(?:(?![^\n]{{{LONG_LINE_CHARS}}})(?=({RUN})))?+[^\n]*+\n?+"


def shifted(values: Column, by: int) -> Column:
    """The array moved by one place, its length kept and the gap filled with null."""
    gap = F.array(F.lit(None).cast("long"))
    size = F.size(values)
    return F.concat(gap, F.slice(values, 1, size - 1)) if by > 0 else F.concat(F.slice(values, 2, size), gap)


def marked_chunks(lines: Column, rolling: Column, lowest: bool) -> Column:
    """The chunks of one cut, each as ``first line number:lines``."""
    turns = (lambda a, b: a < b) if lowest else (lambda a, b: a > b)
    edges = F.zip_with(
        F.zip_with(rolling, shifted(rolling, 1), lambda r, before: F.coalesce(turns(r, before), F.lit(True))),
        F.zip_with(rolling, shifted(rolling, -1), lambda r, after: F.coalesce(turns(r, after), F.lit(False))),
        lambda a, b: a & b,
    )
    long_lines = F.transform(lines, lambda x: F.length(x) >= LONG_LINE_CHARS)
    after_long = F.concat(F.array(F.lit(True)), F.slice(long_lines, 1, F.size(lines) - 1))
    starts = F.zip_with(edges, F.zip_with(long_lines, after_long, lambda a, b: a | b), lambda a, b: a | b)
    numbered = F.transform(lines, lambda x, i: F.concat(i.cast("string"), F.lit(":"), x))
    plain = F.zip_with(lines, numbered, lambda x, n: F.struct(x.alias("line"), n.alias("numbered")))
    marked = F.zip_with(plain, starts, lambda x, s: F.when(s, F.concat(F.lit(NEW_CHUNK), x["numbered"])).otherwise(F.concat(F.lit(SAME_CHUNK), x["line"])))
    return F.slice(F.split(F.array_join(marked, ""), NEW_CHUNK, -1), 2, 1 << 30)


def line_chunks(docs: DataFrame) -> DataFrame:
    """One row per chunk that may be removed: the row key, ``line`` (its first), ``lines`` and ``chunk``."""
    # The arrays are made in steps, each used more than once in the next, so that none is computed anew per line.
    lines = docs.where(F.length("text") > 0).select(*row_key(), F.split("text", "\n", -1).alias("lines"))
    hashed = lines.withColumn("hashes", F.transform("lines", lambda x: F.xxhash64(x)))
    rolled = hashed.withColumn("rolling", F.zip_with("hashes", shifted(F.col("hashes"), 1), lambda a, b: F.xxhash64(b, a))).drop("hashes")
    cut = F.posexplode(F.array(*(marked_chunks(F.col("lines"), F.col("rolling"), low) for low in (True, False)))).alias("second", "cuts")
    cuts = rolled.select(*KEY, cut).select(*KEY, "second", F.explode("cuts").alias("cut"))
    chunks = cuts.select(
        *KEY,
        "second",
        F.substring_index("cut", ":", 1).cast("int").alias("line"),
        F.expr("substring(cut, locate(':', cut) + 1)").alias("chunk"),
    ).withColumn("lines", F.length("chunk") - F.length(F.replace("chunk", F.lit("\n"))) + 1)
    # A long line is the same chunk in either cut, so the first one alone gives it.
    several = (F.col("lines") > 1) & (F.length(F.trim(F.replace("chunk", F.lit(SAME_CHUNK)))) > 0)
    return chunks.where(several | (F.col("second") == 0) & (F.length("chunk") >= LONG_LINE_CHARS)).drop("second")


def line_runs(docs: DataFrame) -> DataFrame:
    """The shortest runs of lines with enough words from each short line on and up to each, in the columns of ``line_chunks``."""
    texts = docs.where(F.length("text") > 0).select(*row_key(), "text", F.size(F.split("text", "\n", -1)).alias("size"))
    # Runs up to a line are those from it on in the reversed text, and stay reversed.
    both = F.array(*(F.regexp_extract_all(text, F.lit(RUN_OF_EACH_LINE), F.lit(1)) for text in (F.col("text"), F.reverse("text"))))
    runs = texts.select(*KEY, "size", F.posexplode(both).alias("back", "runs")).select(*KEY, "size", "back", F.posexplode("runs").alias("at", "chunk"))
    runs = runs.withColumn("lines", F.length("chunk") - F.length(F.replace("chunk", F.lit("\n"))) + 1).where("lines > 1")
    line = F.when(F.col("back") == 1, F.col("size") - F.col("at") - F.col("lines")).otherwise(F.col("at"))
    return runs.select(*KEY, line.alias("line"), "chunk", "lines")


def chunk_bytes(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (key, ``line``, ``lines``, ``hash``, ``check``) with ``chunk``, the lines themselves."""
    by_text = places.groupBy(*KEY).agg(F.collect_list(F.struct("line", "lines", "hash", "check")).alias("places"))
    texts = docs.select(*row_key(), "text").join(by_text, KEY).select(*KEY, "places", F.split("text", "\n", -1).alias("all_lines"))
    # The size test makes this the second use of the array, so that Spark splits a text once and not per chunk.
    cut = lambda p: F.when(F.size("all_lines") > p["line"], F.array_join(F.slice("all_lines", p["line"] + 1, p["lines"]), "\n"))
    chunks = F.transform("places", lambda p: F.struct(p["line"].alias("line"), p["lines"].alias("lines"), p["hash"].alias("hash"), p["check"].alias("check"), cut(p).alias("chunk")))
    return texts.select(*KEY, F.inline(chunks))


def removed_lines(docs: DataFrame, folder: str) -> DataFrame:
    """Keys of documents and ``gone``, the sorted numbers of the lines that repeat an earlier document's or place's chunk."""
    # 128 bits name a chunk. The texts are cut once, and only names and places are kept of them.
    names, place = ["hash", "check"], F.struct(*KEY, "line")
    hashes = {"hash": F.xxhash64("chunk"), "check": F.xxhash64(F.lit(1), "chunk")}
    chunks = stage(docs.sparkSession, line_chunks(docs).unionByName(line_runs(docs)).withColumns(hashes).drop("chunk"), folder)
    repeated = chunks.groupBy(*names).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    places = stage(docs.sparkSession, chunks.join(repeated, names), folder)
    # The bytes of repeated chunks are compared all the same: where the least and the greatest are equal, all are.
    groups = chunk_bytes(docs, places).groupBy(*names).agg(F.min(place).alias("first"), F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
    first = stage(docs.sparkSession, groups.where("least = greatest").select(*names, "first"), folder)
    again = places.join(first, names).where(place > F.col("first"))
    numbers = again.select(*KEY, F.explode(F.sequence("line", F.col("line") + F.col("lines") - 1)).alias("number"))
    return numbers.distinct().groupBy(*KEY).agg(F.sort_array(F.collect_list("number")).alias("gone"))


def drop_repeated_lines(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with shared passages cut from ``text``, and ``lines_removed`` added (long; a column of that name is replaced).

    The first occurrence, by document id and then by line, stays; so each line
    of the collection survives somewhere. Chunks of one short line are never
    removed. Null and empty texts stay as they are; a text whose lines are all
    repeats becomes empty. Rows that repeat both id and text are treated as one
    document; those that repeat an id alone are not. Rows without an id count as the last. Repeated chunks' hashes are written under ``folder``, or else under
    the session's shared checkpoint folder.
    """
    folder = folder or new_run_dir(docs.sparkSession, "line_dedup")
    gone = removed_lines(docs, folder)
    keyed = docs.drop("lines_removed").select(F.struct(*[c for c in docs.columns if c != "lines_removed"]).alias("row"), *row_key())
    joined = keyed.join(gone, KEY, "left")
    # Gaps between removed numbers become runs of 0, each removed line a 1: one flag per line, without a search per line.
    before = F.concat(F.array(F.lit(-1)), F.slice("gone", 1, F.size("gone") - 1))
    flags = F.split(F.array_join(F.zip_with("gone", before, lambda n, b: F.concat(F.repeat(F.lit("0"), n - b - 1), F.lit("1"))), ""), "")
    lines = F.zip_with(F.split("row.text", "\n", -1), flags, lambda line, flag: F.when(F.coalesce(flag, F.lit("0")) != "1", line))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    columns = [text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("lines_removed"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Cut shared passages from every text of the ``documents`` table."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
