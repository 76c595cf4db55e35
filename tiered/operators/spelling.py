"""Pairs of texts that differ by at most two edits, found without comparing every pair.

An edit inserts, deletes or replaces one character.  Two short texts within two
edits have a text in common that each becomes by deleting up to two characters.
A long text is cut into three parts instead, one of which the other text
must hold unchanged, moved by two places at most; so its number of keys does not
grow with its length.  Texts that share a key are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
#: Texts up to this length are matched by deletions, longer ones by parts.
SHORT = 20


def deletion_keys(text: Column) -> Column:
    """Every text that ``text`` becomes by deleting up to two characters."""

    def one_less(value: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(value))
        cut = F.transform(places, lambda i: F.concat(F.substring(value, F.lit(1), i - 1), F.substr(value, i + 1)))
        return F.when(F.length(value) > 0, cut).otherwise(F.array().cast("array<string>"))

    once = F.array_distinct(one_less(text))
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, one_less))))


def _part(length: Column, part: int) -> tuple[Column, Column]:
    """Where a third of a text of some length begins, from 1, and how long it is."""
    size = F.floor(length / 3).cast("int")
    return size * part + 1, (length - 2 * size if part == 2 else size).cast("int")


def _part_key(length: Column, part: int, text: Column) -> Column:
    return F.concat_ws(":", length, F.lit(part), text)


def part_keys(text: Column) -> Column:
    """The three parts of ``text``, each with its number and the text's length."""
    length = F.length(text)
    return F.array(*(_part_key(length, part, F.substring(text, *_part(length, part))) for part in range(3)))


def held_part_keys(text: Column) -> Column:
    """The parts that a text within two edits of ``text`` may have in common with it."""
    keys = []
    for longer in range(-EDITS, EDITS + 1):
        length = F.length(text) + longer
        for part in range(3):
            start, size = _part(length, part)
            for moved in range(-EDITS, EDITS + 1):
                held = F.when(start + moved > 0, F.substring(text, start + moved, size))
                keys.append(_part_key(length, part, F.when(F.length(held) == size, held)))
    return F.array_distinct(F.array(*keys))


def close_pairs(left: DataFrame, right: DataFrame, left_text: str, right_text: str) -> DataFrame:
    """Rows of ``left`` with those of ``right`` whose text is one or two edits away, with the ``distance``.

    A pair may come several times.  Missing texts match nothing.  The column
    names of the two tables must differ.
    """
    a, b = F.col(left_text), F.col(right_text)

    def keyed(table: DataFrame, keys: Column) -> DataFrame:
        return table.select("*", F.explode(keys).alias("__text_key")).withColumn("__text_key", F.xxhash64("__text_key"))

    short = keyed(left.filter(F.length(a) <= SHORT + EDITS), deletion_keys(a)).join(
        keyed(right.filter(F.length(b) <= SHORT), deletion_keys(b)), "__text_key"
    )
    long = keyed(left.filter(F.length(a) > SHORT - EDITS), held_part_keys(a)).join(
        keyed(right.filter(F.length(b) > SHORT), part_keys(b)), "__text_key"
    )
    pairs = short.unionByName(long).drop("__text_key").withColumn("distance", F.levenshtein(a, b, EDITS))
    return pairs.filter(F.col("distance") > 0)
