"""Near-duplicate documents by SimHash fingerprints, compared through a pivot distance table.

Each text becomes a 64-bit fingerprint: every run of four lower-cased words
votes, with the bits of its XXH64, for the bits of the fingerprint.  Texts
whose fingerprints differ in few bits are linked, and linked texts form
groups.

Equal fingerprints collapse to one row first, so thousands of copies cost one
comparison.  Two fingerprints that differ in at most k bits agree on at least
r of k + r bands of bits, so comparing within blocks that agree on r bands
finds every pair.  Within a block a table holds each fingerprint's Hamming
distances to a set of reference fingerprints (pivots).  By the triangle
inequality two fingerprints are at least as far apart as any of their pivot
distances differ, so pairs with a larger difference in one coordinate are
discarded, and only the survivors are compared bit by bit.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import text_slices
from tiffin.operators.graph import connected_components
from tiffin.settings import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = 24
BLOCK_TARGET = 64  # expected fingerprints per block; decides how many bands must agree
TILE_ROWS = 2048  # a larger block is compared tile by tile


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of one text; 0 if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    count = max(1, len(words) - shingle_words + 1)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:count - 1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[-count:], strict=True)), np.uint64, count
    )
    # In blocks, so that a very long text needs no large bit table.
    votes = sum(
        np.unpackbits(hashes[i:i + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
        for i in range(0, count, 65536)
    )
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            prints = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    return run


def simhash_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, print) of every document."""
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = ids.schema["id"].dataType.simpleString()
    return ids.mapInArrow(_fingerprints(shingle_words), f"id {kind}, print bigint")


def band_masks(max_bits: int, agreeing: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of ``agreeing`` out of ``max_bits + agreeing`` bands."""
    bands = max_bits + agreeing
    edges = [64 * i // bands for i in range(bands + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
    masks = [sum(chosen) for chosen in itertools.combinations(parts, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def agreeing_bands(count: int, max_bits: int) -> int:
    """Fewest agreeing bands whose blocks are expected to stay small; the pairs found are the same for any number."""
    for agreeing in range(1, 5):
        if count <= BLOCK_TARGET * 2 ** (64 * agreeing / (max_bits + agreeing)):
            return agreeing
    return 4


def pivot_table(prints: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Hamming distances, one row per pivot, of every fingerprint to fixed reference fingerprints."""
    references = [xxhash.xxh64_intdigest(b"pivot %d" % i) for i in range(pivots)]
    return np.stack([np.bitwise_count(prints ^ np.uint64(r)).astype(np.int8) for r in references])


def close_pairs(units: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a unit that lie within ``max_bits``, directly or in steps.

    Pairs already connected by earlier links are not compared again, so the
    links of a unit never outnumber its fingerprints.
    """
    first = np.bitwise_count(prints ^ np.uint64(xxhash.xxh64_intdigest(b"pivot 0")))
    order = np.lexsort((first, units))
    units, prints = units[order], prints[order]
    table = pivot_table(prints)
    group = np.arange(len(prints))
    left, right = [], []
    near, step = np.arange(len(prints)), 0
    while len(near):
        step += 1
        near = near[:np.searchsorted(near, len(prints) - step)]
        other = near + step
        # Sorted by unit and first distance: once too far apart, so are all later ones.
        near = near[(units[other] == units[near]) & (table[0][other] - table[0][near] <= max_bits)]
        i = near[group[near] != group[near + step]]
        for distances in table[1:]:
            i = i[np.abs(distances[i] - distances[i + step]) <= max_bits]
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_bits]
        for x in i.tolist():
            a, b = x, x + step
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            if a != b:
                group[max(a, b)] = min(a, b)
                left.append(x)
                right.append(x + step)
        while len(i) and not np.array_equal(group, shorter := group[group]):
            group = shorter
    return prints[left], prints[right]


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_units, kept_prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            units, prints = kept_units, kept_prints
            if batch is not None:
                units = np.concatenate([units, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
                # The last unit may go on in the next batch.
                whole = np.searchsorted(units, units[-1]) if len(units) else 0
            else:
                whole = len(units)
            kept_units, kept_prints = units[whole:], prints[whole:]
            a, b = close_pairs(units[:whole], prints[:whole], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return run


def near_fingerprints(prints: DataFrame, count: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``print`` at most ``max_bits`` apart."""
    if max_bits == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    masks = band_masks(max_bits, agreeing_bands(count, max_bits))
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    blocks = prints.select("print", F.explode(keys).alias("block"))
    sizes = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Rows of a large block are dealt into tiles, and each pair of tiles is a unit of work.
    tiles = F.ceil(F.col("n") / F.lit(TILE_ROWS)).cast("int")
    own = F.pmod(F.xxhash64(F.lit("tile"), "print"), F.col("tiles")).cast("int")
    units = (
        blocks.join(sizes, "block").withColumn("tiles", tiles)
        .select("block", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "print")
    )
    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(_links(max_bits), "a bigint, b bigint")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that a document reaches over links of
    at most ``max_bits`` differing bits, its own included.  A text of fewer
    than ``shingle_words`` words is one shingle; a NULL text or one without
    words has fingerprint zero and is linked like any other.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "simhash")
    simhash_fingerprints(docs, id_col, text_col, shingle_words).write.parquet(f"{folder}/documents")
    marked = spark.read.parquet(f"{folder}/documents")
    marked.groupBy("print").agg(F.min("id").alias("first_id")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    links = near_fingerprints(prints.select("print"), prints.count(), max_bits)
    groups = connected_components(links, "a", "b")
    rooted = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(firsts, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(spark, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
