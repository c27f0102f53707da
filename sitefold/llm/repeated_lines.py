"""Delete later copies of runs of lines that occur more than once, with DataFrame operations alone.

Every line is a letter, numbered by its hash, and every place in a document starts a suffix. Prefix
doubling sorts the suffixes: a rank that stands for ``w`` lines and the rank ``w`` lines further on
make the rank for ``2 w`` lines. Ranks are given to the pairs in sorted order, and only to pairs that
occur twice: any other suffix has no repeat to offer and drops out. After the last round, suffixes of
one rank are an interval of the suffix array whose common prefix has ``min_lines`` lines or more. The
first suffix of each interval stays, the others' lines go; overlapping ones make up maximal runs.

A long line is a passage by itself, so it counts alone: its hash is its rank, at a width of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitefold.llm.storage import cut, stored


def _lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\s]"))


def _longer_than(line: Column, words: int) -> Column:
    """Whether ``line`` has more than so many words; possessive, so that no text is read twice."""
    return line.rlike(rf"^\s*+(?:\S++\s++){{{words}}}+\S")


def _ranked(suffixes: DataFrame, ahead: int) -> DataFrame:
    """Ranks for longer prefixes, from each suffix's rank and that of the one ``ahead`` lines on."""
    order = Window.partitionBy("key").orderBy("line")
    pairs = suffixes.withColumn("next", F.lead("rank", ahead).over(order))
    ranks = cut(pairs.filter("rank is not null and next is not null")
                .groupBy("rank", "next").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
                .orderBy("rank", "next")
                .select(F.col("rank").alias("_rank"), F.col("next").alias("_next"),
                        F.monotonically_increasing_id().alias("_new")))
    return (pairs.join(ranks, (F.col("rank") == F.col("_rank")) & (F.col("next") == F.col("_next")), "left")
            .select("key", "id", "line", F.col("_new").alias("rank")))


def later_copies(texts: DataFrame, min_lines: int, long_line: int) -> DataFrame:
    """``key`` and ``gone``, the numbers of the lines to delete, of ``texts`` (``key, id, text``)."""
    letters = (texts.select("key", "id", F.transform(_lines(F.col("text")), lambda x: F.struct(
                   F.xxhash64(x).alias("rank"), _longer_than(x, long_line).alias("long"))).alias("codes"))
               .filter((F.size("codes") >= min_lines) | F.exists("codes", lambda x: x["long"])).dropDuplicates(["key"]))
    lines = stored(letters.select("key", "id", F.posexplode("codes").alias("line", "code"))
                   .select("key", "id", "line", "code.rank", "code.long"), "lines")
    suffixes, width = lines.select("key", "id", "line", "rank"), 1
    while 2 * width <= min_lines:
        suffixes = _ranked(suffixes, width)
        width *= 2
    if width < min_lines:  # two overlapping prefixes cover the rest
        suffixes = _ranked(suffixes, min_lines - width)
    alone = lines.filter("long").select("key", "id", "line", "rank", F.lit(1).alias("width"))
    suffixes = stored(suffixes.filter("rank is not null").withColumn("width", F.lit(min_lines)).unionByName(alone), "suffixes")
    first = (suffixes.groupBy("width", "rank")
             .agg(F.min(F.struct("id", "key", "line")).alias("first"), F.count(F.lit(1)).alias("times"))
             .filter("times > 1")
             .select("width", "rank", F.col("first.key").alias("_key"), F.col("first.line").alias("_line")))
    later = (suffixes.join(first, ["width", "rank"])
             .filter((F.col("key") != F.col("_key")) | (F.col("line") != F.col("_line"))))
    return (later.groupBy("key").agg(F.collect_set(F.struct("line", "width")).alias("starts"))
            .select("key", F.array_distinct(F.flatten(F.transform(
                "starts", lambda s: F.sequence(s["line"], s["line"] + s["width"] - 1)))).alias("gone")))


# Places in the filter that keeps whole texts out of a shuffle; it takes 4 MB at most, however many lose lines.
FILTER_BITS = 24


def _may_be_listed(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: false for keys that surely aren't in ``listed``, without a shuffle of rows."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bits = (listed.select(F.shiftright(slot, 6).alias("_at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned("
                          f"key, {64 - FILTER_BITS}) & 63 as int))").alias("_bit"))
            .groupBy("_at").agg(F.bit_or("_bit").alias("_bits")))
    own = F.expr(f"shiftrightunsigned(_bits, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int)) & 1")
    return (rows.join(F.broadcast(bits), F.shiftright(slot, 6) == F.col("_at"), "left")
            .withColumn("listed", F.coalesce(own == 1, F.lit(False))).drop("_at", "_bits"))


def delete_repeated_lines(docs: DataFrame, min_lines: int = 2, id_column: str = "doc_id",
                          text_column: str = "text", long_line: int = 50) -> DataFrame:
    """``docs`` without the later copies of ``min_lines`` and more lines in a row, and of long lines.

    A line of more than ``long_line`` words counts alone; short ones are often common to good texts.
    Returns ``row`` (all columns as they came), ``n_lines``, ``gone`` (numbers of the deleted lines,
    from 0) and ``text``. Lines without a word don't count; a text that loses lines loses these as
    well, any other text stays as it is. Copies are ordered by id and place: the first one stays.
    Rows with equal id and text are one document here and lose the same lines. Null and empty texts
    stay as they are.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    id_, text = F.col("row")[id_column], F.col("row")[text_column]
    rows = rows.select("row", F.xxhash64(id_, text).alias("key"))
    copies = stored(later_copies(rows.select("key", id_.alias("id"), text.alias("text")), min_lines, long_line),
                    "copies")
    lines = _lines(text)
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    marked = _may_be_listed(rows, copies)
    # Only texts that may lose lines are moved to the list of these.
    touched = marked.filter("listed").join(copies, "key", "left")
    whole = marked.filter("not listed").withColumn("gone", F.lit(None).cast("array<int>"))
    return (touched.unionByName(whole)
            .withColumn("lines", lines)
            .select("row", F.size("lines").cast("long").alias("n_lines"),
                    F.sort_array(F.coalesce("gone", F.array().cast("array<int>"))).alias("gone"),
                    F.when(F.col("gone").isNull(), text)
                    .otherwise(F.array_join(F.transform(left, lambda i: F.col("lines")[i]), "\n")).alias("text")))
