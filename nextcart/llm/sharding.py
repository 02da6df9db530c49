"""Deal a corpus into shards of near-equal bytes by histogram sort.

Documents are ordered by a key made of two hashes, of the text and of the
id.  Shard borders are found by counting: each pass sums the exact bytes below
many candidate borders, and only the candidates' range that holds a wanted
border is split further, until a border is within tolerance of its target.
Only sums reach the driver, a few thousand a pass, whatever the corpus holds.
Then every document goes to its shard in one exchange.

Equal texts share the first half of the key.  A border that falls into a group
of them moves to the group's nearer edge, so the group stays in one shard.
Only a group larger than a shard is cut, by the second half of the key.  A null
text counts as empty.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.llm.tables import ranked_within, read, stored

ROW_OVERHEAD = 8  # bytes that a document takes besides its text
TEXT_DIGITS = 16  # the part of the key that equal texts share
KEY_DIGITS = 32
# Digits known after each pass, which splits a range into up to 16 ** 3 parts.
PASSES = (3, 6, 9, 12, 15, TEXT_DIGITS, 19, 22, 25, 28, 31, KEY_DIGITS)


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def order_key(text: Column, doc_id: Column) -> Column:
    """32 hexadecimal digits that order documents evenly, equal texts side by side."""
    return F.concat(_hex(F.xxhash64(text)), _hex(F.xxhash64(doc_id, text)))


def find_borders(sized: DataFrame, shards: int, tolerance: float) -> list[str]:
    """The ``shards - 1`` ascending keys at which a new shard begins.

    ``sized`` has ``key`` and ``size``.  A border is settled once the bytes
    below it are within ``tolerance`` of a shard's size from its target, once
    it lies at the edge of a group of equal texts that fits into a shard, or
    once it separates single keys.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    wanted = {s: ("", 0) for s in range(1, shards)}  # border: the range's prefix and the bytes below that range
    settled: dict[int, str] = {}
    for digits in PASSES:
        if not wanted:
            break
        parents = sorted({prefix for prefix, _ in wanted.values()})
        inside = sized if parents == [""] else sized.where(F.substring("key", 1, len(parents[0])).isin(parents))
        sums = inside.groupBy(F.substring("key", 1, digits).alias("prefix")).agg(F.sum("size").alias("size")).collect()
        parts: dict[str, list] = {p: [] for p in parents}
        for row in sorted(sums, key=lambda r: r["prefix"]):
            parts[row["prefix"][: len(parents[0])]].append(row)
        for border, (prefix, below) in list(wanted.items()):
            target = border * total / shards
            ends = list(accumulate((r["size"] for r in parts[prefix]), initial=below))
            if not parts[prefix]:
                settled[border] = prefix
                del wanted[border]
                continue
            at = min(max(bisect_left(ends, target), 1), len(ends) - 1)
            nearest = at if ends[at] - target < target - ends[at - 1] else at - 1
            whole_group = digits == TEXT_DIGITS and ends[at] - ends[at - 1] <= total / shards
            if abs(ends[nearest] - target) <= allowed or whole_group or digits == KEY_DIGITS:
                # Past the last part the border is just above all of the range's keys.
                settled[border] = parts[prefix][nearest]["prefix"] if nearest < len(parts[prefix]) else prefix + "g"
                del wanted[border]
            else:
                wanted[border] = (parts[prefix][at - 1]["prefix"], ends[at - 1])
    return [settled[s] for s in sorted(settled)]


def shard_of(key: Column, borders: list[str]) -> Column:
    """The number of borders at or below ``key``."""
    return sum(((key >= F.lit(b)).cast("int") for b in borders), F.lit(0))


def shard_by_bytes(docs: DataFrame, shards: int, tolerance: float = 0.01, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``shard`` to ``docs``: shards of near-equal bytes, copies of a text together.

    A column ``shard`` that ``docs`` already has is replaced.

    Writing the result with ``repartition("shard")`` and
    ``partitionBy("shard")`` is the one exchange of the documents themselves.
    """
    filled = F.coalesce(F.col(text), F.lit(""))
    key, size = order_key(filled, F.col(doc_id)), F.octet_length(filled).cast("long") + ROW_OVERHEAD
    borders = find_borders(stored(docs.select(key.alias("key"), size.alias("size")), "shard-sizes"), shards, tolerance)
    return docs.withColumn("shard", shard_of(key, borders))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document of the corpus goes among 24 shards, and its place there."""
    docs = read(spark, data_dir, "documents")
    filled = F.coalesce(F.col("text"), F.lit(""))
    dealt = shard_by_bytes(docs, 24).select(
        "doc_id",
        (F.octet_length(filled).cast("long") + ROW_OVERHEAD).alias("size"),
        F.crc32(filled.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        order_key(filled, F.col("doc_id")).alias("key"),
    )
    return ranked_within(dealt, "shard", ["key"], "slot").drop("key").withColumn("grown_shard", F.lit(None).cast("int"))
