"""Judge delivered files by their lines: which are whole, which are copies, and which to hold back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.text import is_visible_file

#: Bytes of a file whose lines are put in order together.
BLOCK = 64 << 20


def file_contents(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """What the lines of each file add up to.

    lines: ``file_path``, ``byte_offset`` and ``line``; rows that share the first two are one line. Returns
    ``path``, ``lines`` (distinct ones), ``repeats`` (further rows), ``undecoded`` (null lines), ``start`` (of the
    first line), ``last`` (``start`` and ``stop`` of the last line), ``breaks`` (lines that don't end where the next
    begins) and ``content``: two 64-bit checksums of all lines and their places.

    A line ends behind its line end, and a null line wherever the next begins. Each block of a file
    is put in order by itself; then only the borders of blocks are compared, so a very large file needs no task of its own.
    """
    where = ["file_path", "byte_offset"]
    stop = F.col("byte_offset") + F.octet_length("line") + 1
    sums = [F.xxhash64(F.lit(seed), "byte_offset", F.col("line").isNull(), "line").alias(f"sum_{seed}") for seed in (1, 2)]
    rows = lines.select(*where, stop.alias("stop"), *sums)
    distinct = rows.groupBy(*where).agg(F.count("*").alias("rows"), *[F.max(c).alias(c) for c in ("stop", "sum_1", "sum_2")])
    distinct = distinct.withColumn("block", F.floor(F.col("byte_offset") / block))
    follower = F.lead("byte_offset").over(Window.partitionBy("file_path", "block").orderBy("byte_offset"))
    blocks = distinct.withColumn("next", follower).groupBy("file_path", "block").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("rows") - 1).alias("repeats"),
        F.count_if(F.col("stop").isNull()).alias("undecoded"),
        F.min("byte_offset").alias("start"),
        F.max(F.struct(F.col("byte_offset").alias("start"), "stop")).alias("last"),
        F.count_if(F.col("stop") != F.col("next")).alias("breaks"),
        *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("sum_1", "sum_2")],
    )
    follower = F.lead("start").over(Window.partitionBy("file_path").orderBy("block"))
    return blocks.withColumn("next", follower).groupBy(F.col("file_path").alias("path")).agg(
        *[F.sum(c).alias(c) for c in ("lines", "repeats", "undecoded")],
        F.min("start").alias("start"),
        F.max("last").alias("last"),
        (F.sum("breaks") + F.count_if(F.col("last.stop") != F.col("next"))).alias("breaks"),
        F.concat_ws("/", F.sum("sum_1").cast("string"), F.sum("sum_2").cast("string")).alias("content"),
    )


def judge_files(files: DataFrame, contents: DataFrame, taken: DataFrame) -> DataFrame:
    """A verdict on each file: ``path``, ``lines``, ``repeats``, ``undecoded``, ``verdict``, ``copy_of``, ``content``.

    files: ``path``, ``size_bytes`` and ``modified_at`` of the listed files. contents: as from :func:`file_contents`.
    taken: ``path`` and ``content`` of files accepted before, none of them among the others.

    The verdict is the first that applies: ``hidden`` (a name that folder readers skip), ``unlisted``, ``incomplete``
    (the lines don't fill the file without gap or overlap), ``copy`` (the same lines as an accepted file,
    named by ``copy_of``) or ``accepted``. Of new files with the same lines, the earliest is accepted, ties
    by path. Files without lines are no copies.
    """
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("lines", "repeats", "undecoded")}
    found = files.join(contents, "path", "full_outer").withColumns(counts)
    filled = (F.col("start") == 0) & (F.col("breaks") == 0) & F.when(
        F.col("last.stop").isNull(), F.col("last.start") <= F.col("size_bytes")
    ).otherwise(F.col("last.stop") == F.col("size_bytes"))
    held_back = (
        F.when(~is_visible_file("path"), "hidden")
        .when(F.col("size_bytes").isNull(), "unlisted")
        .when(~F.when(F.col("lines") == 0, F.col("size_bytes") == 0).otherwise(filled), "incomplete")
    )
    found = found.withColumn("held_back", held_back)
    whole = found.where("held_back is null and lines > 0").select("content", F.struct(F.lit(1).alias("new"), "modified_at", "path").alias("file"))
    before = taken.where("content is not null").select("content", F.struct(F.lit(0).alias("new"), F.lit(None).cast("timestamp").alias("modified_at"), "path").alias("file"))
    firsts = whole.unionByName(before).groupBy("content").agg(F.min("file")["path"].alias("first"))
    judged = found.join(firsts, "content", "left")
    copied = F.col("held_back").isNull() & (F.col("first") != F.col("path"))
    verdict = F.coalesce("held_back", F.when(copied, "copy"), F.lit("accepted"))
    return judged.select("path", *counts, verdict.alias("verdict"), F.when(copied, F.col("first")).alias("copy_of"), "content")
