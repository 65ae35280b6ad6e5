"""Matching of pairs of texts that differ by a few letters.

Two letters are the most that may be inserted, deleted or replaced, in both texts together. Cut a text into one part more
than it has edits, and one part is left whole: the first, the last, or one between them that moved by one place at most.
Both sides are looked up by such parts, each joined with a whole or partly whole other text, so only pairs that agree in
much of their wording are compared, and no pair within two edits is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _part(text: Column, length: Column, part: int, parts: int, shift: Column | int = 0) -> Column:
    """A part of a text that was cut as one of the given length is."""
    start, end = F.floor(length * part / parts), F.floor(length * (part + 1) / parts)
    return F.struct(length.cast("int").alias("length"), F.lit(part).alias("part"), F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int")).alias("wording"))


def _own_parts(text: Column, edits: int) -> Column:
    """The parts of a text, or the whole text for no edits."""
    if not edits:
        return F.array(F.struct(F.length(text).alias("length"), F.lit(-1).alias("part"), text.alias("wording")))
    return F.array(*[_part(text, F.length(text), part, edits + 1) for part in range(edits + 1)])


def _possible_parts(text: Column, edits: int) -> Column:
    """The parts that texts within so many edits of this one can share with it."""
    if not edits:
        return _own_parts(text, 0)
    found = []
    for longer in range(-edits, edits + 1):
        length = F.length(text) + longer
        found.append(_part(text, length, 0, edits + 1))
        found.append(_part(text, length, edits, edits + 1, -longer))
        if edits == 2:
            found += [_part(text, length, 1, 3, shift) for shift in (-1, 0, 1)]
    return F.filter(F.array(*found), lambda part: part["length"] >= 0)


def _keys(first: Column, second: Column, parts: Callable[[Column, int], Column]) -> Column:
    """A key for each choice of a part from either text, for each way to spread two edits over them."""
    def chosen(edits: int) -> Column:
        return F.flatten(F.transform(parts(first, edits), lambda x: F.transform(parts(second, 2 - edits), lambda y: F.xxhash64(F.lit(edits), x, y))))

    return F.array_distinct(F.flatten(F.array(*map(chosen, range(3)))))


def closest_pairs(wanted: DataFrame, known: DataFrame, left: tuple[str, str], right: tuple[str, str]) -> DataFrame:
    """Each row of ``wanted`` with the rows of ``known`` whose two texts are nearest, and ``edits``, at most 2.

    ``left`` and ``right`` name the two text columns of either side; the names differ, and each side's pairs are distinct.
    Ties give several rows. Texts are compared by code points.
    """
    # Each pair has many keys, so a number goes with them in place of its texts. Should two pairs share a number, both are compared.
    wanted = wanted.withColumn("__wanted", F.xxhash64(*left))
    known = known.select(*right, F.xxhash64(*right).alias("__known"))
    looked_up = wanted.select("__wanted", F.explode(_keys(F.col(left[0]), F.col(left[1]), _possible_parts)).alias("key"))
    indexed = known.select("__known", F.explode(_keys(F.col(right[0]), F.col(right[1]), _own_parts)).alias("key"))
    candidates = looked_up.join(indexed, "key").select("__wanted", "__known").distinct()
    edits = F.levenshtein(left[0], right[0]) + F.levenshtein(left[1], right[1])
    near = candidates.join(known, "__known").join(wanted, "__wanted").withColumn("edits", edits).where("edits <= 2")
    fewest = F.min("edits").over(Window.partitionBy(*left))
    return near.withColumn("__fewest", fewest).where("edits = __fewest").drop("__wanted", "__known", "__fewest")
