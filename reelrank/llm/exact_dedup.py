"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then of all.

Each level only looks at texts that another text still matches. What a level has found
travels to the texts as a table of bits, one for each class of lengths or beginnings, so
texts are never shuffled and the table has the same bound at every input size. Two classes
that share a bit cost a needless hash, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize

#: Characters of a text's beginning that the second level compares.
PREFIX_CHARS = 64
#: Bits in the table that a level sends to the texts, 64 to a row: at most about a million rows.
CLASSES = 1 << 26
#: Largest groups that are sent to their rows; any other group holds less than a thousandth of all rows.
HOT_GROUPS = 1_000


def without_space(text: Column) -> Column:
    """`text` without blanks, tabs and line ends; null reads as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in " \t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def _refine(rows: DataFrame, *key: Column) -> DataFrame:
    """`rows` (open, ...) with those closed that no other open row equals in `key`."""
    keyed = rows.withColumn("class", F.when(F.col("open"), F.pmod(F.xxhash64(*key), F.lit(CLASSES))))
    keyed = keyed.withColumn("word", F.expr("class div 64")).withColumn("bit", F.expr("int(class % 64)"))
    shared = (keyed.where("open").groupBy("word", "bit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
    return (keyed.join(F.broadcast(shared), "word", "left")
            .withColumn("open", F.coalesce(F.expr("getbit(bits, bit) = 1"), F.lit(False))).drop("class", "word", "bit", "bits"))


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, keep_id, group_size, kept) for every row of `docs`, after its columns named in `carry`.

    Texts are equal if they differ in white space alone; null is an empty text. One row of
    equal texts is kept: the one with the most characters, then with the smallest doc_id
    (null comes last), then any of those that repeat it. keep_id is the doc_id of that row.
    """
    rows = docs.select(F.struct(F.lit(0), *carry).alias("own"), "doc_id", F.lit(True).alias("open"),
                       F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"), without_space(F.col("text")).alias("text"))
    length = F.octet_length("text")
    rows = _refine(_refine(rows, length), length, F.left("text", F.lit(PREFIX_CHARS)))
    rows = materialize(rows.select("own", "doc_id", F.when(F.col("open"), F.sha2("text", 256)).alias("digest"),
                                   F.struct(-F.col("chars"), F.isnull("doc_id"), "doc_id",
                                            F.monotonically_increasing_id().alias("row")).alias("place")), "digests")
    matched = rows.where("digest IS NOT NULL")
    groups = materialize(matched.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("group_size"))
                         .where("group_size > 1"), "groups")
    hot = F.broadcast(groups.orderBy(F.desc("group_size"), "digest").limit(HOT_GROUPS))
    found = (matched.join(hot, "digest")
             .unionByName(matched.join(hot, "digest", "left_anti").join(groups, "digest", "left"))
             .unionByName(rows.where("digest IS NULL"), allowMissingColumns=True))
    first = F.coalesce("first", "place")
    return found.select(*[F.col("own")[c].alias(c) for c in carry], "doc_id", first["doc_id"].alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        (first["row"] == F.col("place")["row"]).alias("kept"))
