"""Removal of passages that repeat an earlier one, by winnowing over line hashes.

A window is the fewest lines that reach ``RUN_WORDS`` words from some line, ahead or back,
and its line with the smallest hash is its fingerprint (Schleimer, Wilkerson and Aiken 2003).
A passage of that many words holds whole windows, so all its copies share fingerprints.
Where a fingerprint occurs at several places, its windows are the match extended both ways:
each distinct one keeps its first occurrence, and the lines of all later ones go.  A line in
the middle of a frequent one's different surroundings thus meets every text it shares a
passage with, and no two texts need to be compared.  Only hashes and positions are shuffled;
texts move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercast.llm.common import WORD_PATTERN, read
from ordercast.session import materialize

#: Shortest repeated run that is removed, in words.
RUN_WORDS = 50

KEY = ("doc", "content")


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines with words: position, hash, size, and where they start and end in their text's words."""
    rows = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("content"),
                       F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
    lines = rows.select(*KEY, "pos", F.xxhash64("line").alias("hash"),
                        F.regexp_count("line", F.lit(WORD_PATTERN)).alias("words")).where("words > 0")
    lines = lines.repartition(*KEY).dropDuplicates([*KEY, "pos"])
    order = Window.partitionBy(*KEY).orderBy("pos")
    return lines.withColumn("end", F.sum("words").over(order)).withColumn("start", F.col("end") - F.col("words"))


def windows_of(lines: DataFrame) -> DataFrame:
    """The windows from every line, ahead and back: first and last line, hash, and fingerprint."""
    text = Window.partitionBy(*KEY)
    ahead = text.orderBy("start").rangeBetween(0, RUN_WORDS - 1)
    back = text.orderBy("end").rangeBetween(1 - RUN_WORDS, 0)

    def window(over: Window) -> Column:
        return F.struct(F.xxhash64(F.collect_list("hash").over(over)).alias("run"),
                        F.min("pos").over(over).alias("first"), F.max("pos").over(over).alias("last"),
                        F.min(F.struct("hash", "pos")).over(over).alias("mark"))

    # Where the last line is needed to reach the size, the window back is also one ahead.
    windows = lines.select(
        *KEY, F.when(F.max("end").over(ahead) - F.col("start") >= RUN_WORDS, window(ahead)).alias("ahead"),
        F.when(F.col("start") - F.min("start").over(back) >= RUN_WORDS, window(back)).alias("back"))
    return (windows.select(*KEY, F.explode(F.array("ahead", "back")).alias("at")).where("at is not null")
            .select(*KEY, "at.run", "at.first", "at.last", F.col("at.mark.hash").alias("mark"),
                    F.col("at.mark.pos").alias("mark_pos")))


def at_shared_marks(windows: DataFrame) -> DataFrame:
    """The windows whose fingerprint occurs at more than one place."""
    place = F.struct("doc", "content", "mark_pos")
    shared = windows.groupBy("mark").agg(F.min(place).alias("first_place"), F.max(place).alias("last_place")
                                         ).where("first_place <> last_place")
    return windows.join(shared.select("mark"), "mark", "left_semi")


def repeated_runs(windows: DataFrame) -> DataFrame:
    """Runs of lines (first, last) whose windows repeat earlier ones, merged where they touch."""
    place = F.struct("doc", "content", "first")
    sources = windows.groupBy("run").agg(F.min(place).alias("source"), F.count("*").alias("n")).where("n > 1")
    spans = windows.join(sources, "run").where(place > F.col("source")).select(*KEY, "first", "last")
    order = Window.partitionBy(*KEY).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("first") <= reach + 1, 0).otherwise(1)
    return (spans.withColumn("fresh", fresh).withColumn("part", F.sum("fresh").over(order))
            .groupBy(*KEY, "part").agg(F.min("first").alias("first"), F.max("last").alias("last")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete runs of lines, 50 words or more, that repeat an earlier run in any text.

    Texts are ordered by id; the first occurrence stays, also within one text.  Every row
    stays with its columns, a text that is repeated throughout becoming empty.  Null and
    empty texts are unchanged; rows equal in id and text are one text and stay equal.
    """
    runs = repeated_runs(at_shared_marks(materialize(windows_of(lines_of(docs, id_col, text_col)))))
    runs = runs.groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("runs_to_drop"))
    runs = runs.select(F.col("doc").alias("doc_to_mend"), F.col("content").alias("content_to_mend"),
                       "runs_to_drop")
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.exists(
        "runs_to_drop", lambda run: i.between(run["first"], run["last"])))
    mended = F.when(F.col("runs_to_drop").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(runs, docs[id_col].eqNullSafe(F.col("doc_to_mend"))
                       & (F.xxhash64(docs[text_col]) == F.col("content_to_mend")), "left")
    return joined.select(*[mended.alias(c) if c == text_col else docs[c] for c in docs.columns])


def deduplicate_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that repeat an earlier one."""
    return drop_repeated_lines(read(spark, root, "documents")).select("doc_id", "text")
