"""Document fingerprints that tell which paragraphs two versions do not share.

The fingerprint is an invertible Bloom lookup table (Eppstein et al. 2011) over the
hashes of a text's paragraphs.  Each hash enters three cells, which keep a count and
exclusive-ors.  Subtracting two tables leaves the hashes of only one version; cells with
a single hash are read and taken out of their other cells until nothing is left.  A table
too full to read is made again with more cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercast.llm.common import blocks_for, count_below, read

#: A paragraph ends at a line feed or at white space after a sentence's end.
PARAGRAPH_END = r"\n+|(?<=[.!?。！？])\s+"
#: Cells of a table for each of its three hash functions.
WIDTH = 8
#: Hashes of both versions that one table of a comparison takes, tables that a full one is
#: made again with, and steps of reading a table, each over one function's cells.
LOAD, RETRY, STEPS = 14, 6, 12
#: Text that is compared in one range of ids.
RANGE_BYTES = 8 << 20


def paragraph_hashes(text: Column) -> Column:
    """A text's distinct paragraphs: hash, check value, and the bits of its three cells."""
    found = F.filter(F.split(text, PARAGRAPH_END), lambda p: p != "")
    place = lambda x, i: F.call_function("shiftleft", F.lit(1 << WIDTH * i), F.shiftrightunsigned(
        x, 20 + 14 * i).bitwiseAND(WIDTH - 1).cast("int"))
    return F.transform(F.array_distinct(F.transform(found, lambda p: F.xxhash64(p))), lambda x: F.struct(
        x.alias("x"), F.hash(x).alias("check"), (place(x, 0) + place(x, 1) + place(x, 2)).alias("cells")))


def put(cells: Column, hashes: Column, count) -> Column:
    """Put hashes into their cells, ``count`` times each; a cell's content is added up by bits."""
    def one(cell: Column, item: Column) -> Column:
        return F.struct((cell["n"] + count(item)).alias("n"), cell["x"].bitwiseXOR(item["x"]).alias("x"),
                        cell["check"].bitwiseXOR(item["check"]).alias("check"),
                        cell["cells"].bitwiseXOR(item["cells"]).alias("cells"), cell["bit"].alias("bit"))

    return F.transform(cells, lambda cell: F.aggregate(
        F.filter(hashes, lambda item: item["cells"].bitwiseAND(cell["bit"]) != 0), cell, one))


def empty_table() -> Column:
    zero = F.lit(0)
    return F.array(*[F.struct(zero.alias("n"), zero.cast("long").alias("x"), zero.alias("check"),
                              zero.alias("cells"), F.lit(1 << i).alias("bit")) for i in range(3 * WIDTH)])


def count_in_table(table: Column) -> Column:
    """How many hashes a table of differences holds; null if it cannot be read."""
    def step(state: Column, i: Column) -> Column:
        # One function's cells never hold the same hash twice.
        single = F.filter(F.slice(state["cells"], i * WIDTH + 1, WIDTH), lambda c: (
            F.abs(c["n"]) == 1) & (c["check"] == F.hash(c["x"])))
        return F.element_at(F.transform(F.array(single), lambda found: F.when(F.size(found) == 0, state).otherwise(
            F.struct(put(state["cells"], found, lambda item: -item["n"]).alias("cells"),
                     (state["found"] + F.size(found)).alias("found")))), 1)

    start = F.struct(table.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.array(*[F.lit(i % 3) for i in range(STEPS)]), start, step, lambda end: F.when(
        F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0)), end["found"]))


def split(a: Column, b: Column, tables: Column, by: str) -> Column:
    """Deal the hashes of two versions into ``tables`` parts by the remainder of ``by``."""
    def part(i: Column) -> Column:
        own = lambda hashes: F.filter(hashes, lambda h: F.pmod(h[by], tables) == i)
        return F.struct(own(a).alias("a"), own(b).alias("b"))

    return F.transform(F.sequence(F.lit(0), tables - 1), part)


def count_apart(part: Column) -> Column:
    """Subtract the tables of two versions and count what is left."""
    return count_in_table(put(put(empty_table(), part["a"], lambda _: F.lit(1)), part["b"], lambda _: F.lit(-1)))


def total(parts: Column, count) -> Column:
    return F.aggregate(parts, F.lit(0), lambda n, part: n + count(part))


def differing(a: str, b: str) -> Column:
    """Number of paragraphs that only one of two versions has.

    Long texts are compared in several tables, each for the hashes with one remainder.  A
    table that cannot be read is made again with ``RETRY`` times the cells; what even that
    leaves unread is compared directly.
    """
    tables = F.greatest(F.lit(1), F.ceil((F.size(a) + F.size(b)) / LOAD)).cast("int")
    directly = lambda p: F.size(F.array_except(p["a"], p["b"])) + F.size(F.array_except(p["b"], p["a"]))
    again = lambda p: total(split(p["a"], p["b"], F.lit(RETRY), "check"),
                            lambda q: F.coalesce(count_apart(q), directly(q)))
    return total(split(F.col(a), F.col(b), tables, "x"), lambda p: F.coalesce(count_apart(p), again(p)))


def likeness(a: str, b: str) -> Column:
    """Shared among all distinct paragraphs of two versions; 1 if neither has any."""
    apart = differing(a, b)
    both = F.size(a) + F.size(b)
    return F.element_at(F.transform(F.array(apart), lambda d: F.when(both == 0, 1.0).otherwise(
        (both - d) / (both + d))), 1)


def fingerprint(hashes: str) -> Column:
    """The table of a text's paragraphs as a string."""
    return F.array_join(F.transform(put(empty_table(), F.col(hashes), lambda _: F.lit(1)), lambda c: F.concat(
        F.hex(c["n"]), F.lit("-"), F.hex(c["x"]), F.lit("-"), F.hex(c["check"].bitwiseAND(0xFFFF)))), ".")


def with_next(docs: DataFrame, id_col: str, columns: list[str], ranges: int) -> DataFrame:
    """Each row with ``columns`` of the row that follows by descending id, as ``next``.

    After the last comes the first.  Ids are dealt into ranges that end at ids of the table,
    so the row that a range needs from the one above is known by its id and sent along.
    """
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)]) if ranges > 1 else F.array(F.lit(0.5))
    found = docs.agg(F.max(id_col), F.percentile_approx(id_col, shares, 10 * ranges)).first()
    if found[0] is None:
        return docs.withColumn("next", F.struct(*columns))
    ends = sorted({found[0], *(found[1] if ranges > 1 else [])})
    own = count_below(ends, F.col(id_col))
    last = F.col(id_col).isin(ends)
    places = F.when(last, F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")), F.struct(
        ((own + 1) % len(ends)).alias("range"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.desc(id_col), *columns)
    return (docs.withColumn("place", F.explode(places))
            .withColumn("next", F.lead(F.struct(*columns)).over(order))
            .where("not place.guest").drop("place"))


def compare_versions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Fingerprint every text and an edited version that ends as the next text begins.

    The second half of a text, rounded down, gives way to as much of the next text by
    descending id.  Null is read as empty; an empty text equals its edited version.  Ids are
    numbers; of rows that repeat an id, one follows the other.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = min(4000, blocks_for(rows, "text", RANGE_BYTES))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next.text", half))
    rows = with_next(rows, "id", ["text"], ranges).select(
        "id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        paragraph_hashes(F.col("text")).alias("own"), paragraph_hashes(edited).alias("edited"),
        paragraph_hashes(F.col("next.text")).alias("following"))
    return rows.select(F.col("id").alias(id_col), "n_chars", "edited_sha256", fingerprint("own").alias("fingerprint"),
                       fingerprint("edited").alias("edited_fingerprint"),
                       likeness("own", "edited").alias("near_edited"),
                       likeness("own", "following").alias("near_next"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents and their edited versions."""
    return compare_versions(read(spark, root, "documents"), "doc_id", "text")
