"""Sharding by extendible hashing.

The directory is indexed by leading hash bits. A bucket over the byte limit splits
on its next bit, and only such buckets do, until every shard fits. A shard is named
by its prefix and depth, so documents added later only split the shards they fill.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 64 << 20
#: Bits that one pass over the sizes may split an oversized bucket by.
PASS_BITS = 10
HASH_BITS = 60


def _hashed(docs: DataFrame) -> DataFrame:
    """doc_id, bytes and a 60-bit hash; the last 30 bits also tell rows apart that are the same."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    upper = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 34)
    lower = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id(), F.lit("row")), 34)
    return docs.select("doc_id", size.alias("bytes"), F.shiftleft(upper, 30).bitwiseOR(lower).alias("hash"))


def directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Directory pages as ``(bits, DataFrame(prefix, depth))``, from ``sizes(hash, bytes)``.

    A page maps the first ``bits`` bits of a hash to the depth of its shard. Prefixes
    that the last page lacks were already placed by an earlier one.
    """
    pages: list[tuple[int, DataFrame]] = []
    rest, depth = sizes, 0
    while True:
        bits = min(depth + PASS_BITS, HASH_BITS)
        fine = rest.groupBy(F.shiftright("hash", HASH_BITS - bits).alias("prefix")).agg(F.sum("bytes").alias("bytes")).checkpoint()
        levels = F.explode(F.sequence(F.lit(depth), F.lit(bits))).alias("depth")
        nodes = fine.select("bytes", "prefix", levels).withColumn("node", F.expr(f"shiftright(prefix, {bits} - depth)"))
        fits = nodes.groupBy("depth", "node").agg(F.sum("bytes").alias("total")).where(F.col("total") <= limit if bits < HASH_BITS else F.lit(True))
        placed = nodes.join(fits, ["depth", "node"]).groupBy("prefix").agg(F.min("depth").alias("depth"))
        if bits == HASH_BITS:
            small = nodes.join(fits.where(F.col("total") <= limit), ["depth", "node"]).groupBy("prefix").agg(F.min("depth").alias("depth"))
            placed = fine.select("prefix").join(small, "prefix", "left").withColumn("depth", F.coalesce("depth", F.lit(bits)))
        placed = placed.checkpoint()
        pages.append((bits, placed))
        over = fine.join(placed, "prefix", "left_anti").select("prefix")
        if bits == HASH_BITS or over.isEmpty():
            return pages
        rest = rest.withColumn("prefix", F.shiftright("hash", HASH_BITS - bits)).join(over, "prefix", "left_semi").drop("prefix")
        depth = bits + 1


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document, for ``docs(doc_id, text)``.

    Returns doc_id, bytes (UTF-8 length; 0 for null), shard (``depth:prefix in
    hexadecimal``), shard_docs and shard_bytes. Every shard holds at most ``limit``
    bytes unless it is a single document that is larger. Rows that are the same can
    fall into different shards. An empty table gives no rows.
    """
    sizes = _hashed(docs).checkpoint()
    rest, parts = sizes, []
    for bits, page in directory(sizes, limit):
        found = rest.withColumn("prefix", F.shiftright("hash", HASH_BITS - bits)).join(page, "prefix", "left")
        parts.append(found.where("depth is not null").drop("prefix"))
        rest = found.where("depth is null").select(sizes.columns)
    placed = reduce(DataFrame.unionByName, parts)
    name = F.concat_ws(":", "depth", F.lower(F.hex(F.expr(f"shiftright(hash, {HASH_BITS} - depth)"))))
    placed = placed.select("doc_id", "bytes", name.alias("shard"))
    totals = placed.groupBy("shard").agg(F.count("*").alias("shard_docs"), F.sum("bytes").alias("shard_bytes"))
    return placed.join(totals, "shard").select("doc_id", "bytes", "shard", "shard_docs", "shard_bytes")
