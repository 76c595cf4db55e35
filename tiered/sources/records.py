"""Cut large CSV files whose fields may hold line breaks between records, so that many tasks can read them.

Spark reads such a file in one task, as a line alone doesn't tell whether it begins a
record.  The quotes before it do: with an odd number of them it lies in a field.
Files in which each line is a record need no cutting, as Spark can split them itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tiered.session import scratch_path

#: Larger files are cut.
WHOLE_BYTES = 128 * 1024 * 1024

BLOCKS = "block long, start long, last long, next long"


def _lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``value`` of each line with its ``file``, its ``block`` of it and a number that grows within the block."""
    text, at = spark.read.option("lineSep", "\n").text(path), "_metadata.file_path"
    return text.select("value", F.col(at).alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))


def first_line(spark: SparkSession, path: str) -> str:
    return _lines(spark, path).filter("block = 0").first().value


def survey_blocks(spark: SparkSession, path: str | list[str], header: str, sep: str = ",") -> list[Row]:
    """Where lines with an odd number of quotes, and lines that are no plain records, lie in each block of CSV files.

    A plain record has quotes only around whole fields or doubled inside them, no
    carriage return, and more than blanks.
    """
    value, border = F.col("value"), re.escape(sep)
    quoted = value.contains('"')  # asked first, as most lines need no closer look
    odd = quoted & ((F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"'), F.lit("")))) % 2 == 1)
    blank = (value < "!") & value.rlike(r"^[\x00-\x20]+$")
    field = f'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{border}]*+)'
    plain = ~value.contains("\r") & ~blank & (~quoted | value.rlike(f"^{field}(?:{border}{field})*+$"))
    heading = value == F.lit(header)
    keys = ["block"] if isinstance(path, str) else ["file", "block"]
    found = _lines(spark, path).groupBy(*keys).agg(
        F.count_if(odd).alias("odd"),
        F.min(F.when(odd, F.col("line"))).alias("closing"),
        F.min("line").alias("first"),
        F.max("line").alias("last"),
        F.count_if(quoted & value.rlike(f'[^{border}"]"[^{border}"\r]')).alias("stray"),
        F.count_if(~plain).alias("other"),
        F.count_if(heading).alias("headings"),
        F.min(F.when(heading, F.col("line"))).alias("heading"),
    )
    return found.orderBy(*keys).collect()  # one row for each block


def lines_are_records(blocks: Iterable[Row]) -> bool:
    """Whether each line of the files is a record, and the header stands in the first line of each and nowhere else."""
    return all(not b.other and (b.headings, b.heading) == ((0, None) if b.block else (1, b.first)) for b in blocks)


def cut_at_records(spark: SparkSession, path: str, header: str, found: Sequence[Row]) -> str | None:
    """A new folder with the records of the CSV file ``path`` in several files, each with the header.

    ``found`` are its surveyed blocks.  None if the file can't be cut: it lies in one
    block, its header has a line break, a field goes on over a whole block, or a
    quote stands where RFC 4180 allows none.
    """
    lines, blocks, inside = _lines(spark, path), [], False
    if len(found) < 2 or header.count('"') % 2 or any(block.stray for block in found):
        return None
    for block, after in zip(found, [*found[1:], None]):
        if inside and block.closing in (None, block.last):
            return None
        blocks.append((block.block, block.closing + 1 if inside else block.first, block.last, after and after.block))
        inside ^= block.odd % 2 == 1
    if inside:
        return None

    # The lines that end a record of the block before go to its last line.
    placed = lines.join(F.broadcast(spark.createDataFrame(blocks, BLOCKS)), "block", "left")
    placed = placed.withColumn("start", F.coalesce("start", F.raise_error(F.lit(f"{path} was read in other blocks than before"))))
    ends = placed.filter("line < start").groupBy(F.col("block").alias("next")).agg(F.sort_array(F.collect_list(F.struct("line", "value"))).alias("ends"))
    ends = ends.select("next", F.array_join("ends.value", "\n").alias("end"))
    header = F.when((F.col("line") == F.col("start")) & (F.col("block") > 0), F.lit(header))
    whole = placed.filter("line >= start").join(F.broadcast(ends), "next", "left")
    folder = scratch_path(spark, "records")
    whole.select(F.concat_ws("\n", header, "value", F.when(F.col("line") == F.col("last"), F.col("end")))).write.text(folder, compression="snappy")
    return folder
