"""Exact deduplication with a two-pass Bloom filter.

Two texts are equal when they are the same after every run of white space has
become one space. The first pass counts how many rows fall on each cell of a
Bloom filter and keeps the cells hit more than once, as bitmaps. The second
pass probes them: a row with a cell hit by no other row is certainly unique and
passes straight through; only the rest is shuffled and grouped by its SHA-256.
All of it is Spark SQL functions.

The filter is broadcast. It has 16 cells a row up to ``max_filter_bits`` (2^31
bits, 256 MB), whatever the size of the data; a fuller filter sends more rows
into the shuffle and loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.session import materialize
from newslake.sources.tables import read_table

#: Bits in one block of the filter, as Spark's bitmap functions build them.
BLOCK_BITS = 32768
CELLS_PER_ROW = 16
MAX_FILTER_BITS = 2**31
HASHES = 2


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text with each run of white space as one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "), 256)


def _cell(digest: Column, i: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits))


def repeated_cells(rows: DataFrame, digest: str, bits: int) -> DataFrame:
    """First pass: the filter's cells that more than one row falls on, as (block, bitmap)."""
    cells = rows.select(F.explode(F.array(*(_cell(F.col(digest), i, bits) for i in range(HASHES)))).alias("cell"))
    often = cells.groupBy("cell").count().where("count > 1")
    return often.groupBy(F.expr(f"cell div {BLOCK_BITS}").alias("block")).agg(
        F.bitmap_construct_agg(F.col("cell") % BLOCK_BITS).alias("bitmap"))


def possibly_repeated(rows: DataFrame, digest: str, cells: DataFrame, bits: int, flag: str) -> DataFrame:
    """Second pass: add ``flag``, false where no other row can have the digest."""
    hit = F.lit(True)
    for i in range(HASHES):
        block, bitmap, cell = f"{flag}_block{i}", f"{flag}_bitmap{i}", _cell(F.col(digest), i, bits)
        at = cell % BLOCK_BITS
        byte = F.conv(F.hex(F.substring(F.col(bitmap), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        rows = rows.join(F.broadcast(cells.select(F.col("block").alias(block), F.col("bitmap").alias(bitmap))),
                         F.floor(cell / BLOCK_BITS) == F.col(block), "left")
        hit = hit & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn(flag, hit).drop(*(f"{flag}_{kind}{i}" for kind in ("block", "bitmap") for i in range(HASHES)))


def filter_bits(rows: int, max_filter_bits: int = MAX_FILTER_BITS) -> int:
    """A power of two of at least ``CELLS_PER_ROW`` cells a row, within the bound."""
    return min(max_filter_bits, max(BLOCK_BITS, 1 << (rows * CELLS_PER_ROW - 1).bit_length()))


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns (doc_id, keep_id, group_size, kept, text_sha256). The smallest
    doc_id of a group stays; a null id counts as larger than any other, and of
    rows with the same id and text exactly one is kept. Null and empty texts
    are equal. Other columns are ignored.
    """
    hashed, _folder = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")), "digests")
    bits = filter_bits(hashed.count(), max_filter_bits)
    probed = possibly_repeated(hashed, "text_sha256", repeated_cells(hashed, "text_sha256", bits), bits, "again")
    single = probed.where(~F.col("again")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    rest = probed.where("again").drop("again")
    groups = rest.groupBy("text_sha256").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
        F.count(F.lit(1)).alias("group_size"))
    grouped = rest.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    return single.unionByName(grouped)


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The documents that ``exact_copies`` keeps, with all their columns.

    Rows that can have no copy are never shuffled.
    """
    groups = exact_copies(docs, doc_id, text, max_filter_bits).where("group_size > 1")
    copies, _folder = materialize(groups.groupBy("text_sha256", "doc_id").agg(F.max("kept").alias("kept")), "copies")
    repeated = copies.select("text_sha256").distinct()
    bits = filter_bits(repeated.count(), max_filter_bits)
    # Each digest goes in twice, so that its cells count as hit more than once.
    cells = repeated_cells(repeated.unionAll(repeated), "text_sha256", bits)
    keyed = possibly_repeated(docs.withColumn("__sha", text_digest(F.col(text))), "__sha", cells, bits, "__again")
    dropped = copies.where("not kept").select(F.col("text_sha256").alias("__gone"), F.col("doc_id").alias("__gone_id"))
    rest = keyed.where("__again").join(
        dropped, (F.col("__sha") == F.col("__gone")) & F.col(doc_id).eqNullSafe(F.col("__gone_id")), "left_anti")
    return (keyed.where("not __again").unionByName(rest.dropDuplicates(["__sha", doc_id]))
            .drop("__sha", "__again"))


def documents_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents: the copy that stays, its group's size and the text's digest."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
