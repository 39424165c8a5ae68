"""Remove every byte covered by a long string that occurs earlier in the corpus.

Equal strings have to meet before they can be compared.  In each window of
``length`` bytes the short string with the smallest hash is its anchor, so
equal windows have equal anchors, and neighbouring windows mostly share one.
Such a segment of windows is described by its anchor, place and checksum:

1. Texts are scanned once.  Segments that repeat within a task are settled
   there, so a passage with thousands of copies sends one description a task.
2. Descriptions meet by anchor.  Later copies of equal segments go entirely.
   Segments that share an anchor but differ elsewhere are fetched.
3. Those are packed into shards by anchor.  A suffix array of each shard, built
   by induced sorting, and its permuted common prefixes show which windows are
   equal and which of them came first.
4. An anchor with more differing segments than a shard holds, such as the end
   of a notice that many texts go on from, is not brought together.  Its windows
   are spread by a hash of their whole content, so equal ones still meet.
5. The removed windows of each document are joined and cut out.

Work and memory follow the text, not the number of copies or the use of an anchor.
"""

from __future__ import annotations

import hashlib
import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.suffixes import common_prefixes, suffix_array
from tiffin.llm.text import span_hashes, text_bytes, text_slices
from tiffin.settings import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 100
ANCHOR_BYTES = 24
HELD_SEGMENTS = 1_000_000  # descriptions that a task gathers before it sends them on
SHARD_BYTES = 1 << 20  # text of differing segments that one suffix array takes in
COUNTED_SEGMENTS = 16  # differing segments of one anchor from which a task reports their number
CROWD_SEGMENTS = 250_000  # reported segments of one anchor from which even their descriptions stay apart
SEGMENT = np.dtype([
    ("anchor", "u8"), ("check", "u8"), ("left", "u8"), ("right", "u8"), ("id", "i8"), ("at", "i8"), ("windows", "i4"),
])
WINDOW = np.dtype([("anchor", "u8"), ("check", "u8"), ("id", "i8"), ("at", "i8"), ("windows", "i4")])


def segments(raw: np.ndarray, offsets: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Descriptions of the runs of neighbouring windows that share an anchor, for all texts of a batch."""
    n = len(raw) - length + 1
    anchor_bytes = min(ANCHOR_BYTES, length)
    if n <= 0:
        return np.empty(0, SEGMENT)
    places = np.arange(len(raw) - anchor_bytes + 1, dtype=np.int32)
    hashes = span_hashes(raw, places, places + anchor_bytes)
    best, where, width, choices = hashes, places, 1, length - anchor_bytes + 1
    while width < choices:  # the smallest hash, the first of equals, in ever wider windows
        step = min(width, choices - width)
        later = best[step:] < best[:-step]
        best, where = np.where(later, best[step:], best[:-step]), np.where(later, where[step:], where[:-step])
        width += step
    owners = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(offsets))[:n]
    valid = np.arange(n) + length <= offsets[1:][owners]
    new = np.ones(n, bool)
    new[1:] = (where[1:] != where[:-1]) | (owners[1:] != owners[:-1]) | (valid[1:] != valid[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, n))
    starts, counts = starts[valid[starts]], counts[valid[starts]]
    found = np.empty(len(starts), SEGMENT)
    found["anchor"] = best[starts]
    found["check"] = span_hashes(raw, starts, starts + counts + length - 1)
    # A window reaches at least half of its other bytes to the left or to the right of its anchor.
    anchors, side = where[starts], (length - anchor_bytes + 1) // 2
    left = np.maximum(anchors - side, offsets[owners[starts]])
    right = np.minimum(anchors + anchor_bytes + side, offsets[owners[starts] + 1])
    found["left"] = span_hashes(raw, left, anchors + anchor_bytes)
    found["right"] = span_hashes(raw, anchors, right)
    found["id"] = ids[owners[starts]]
    found["at"] = starts - offsets[owners[starts]]
    found["windows"] = counts
    return found


def firsts_and_copies(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into the first of each kind, ordered by anchor, and its later copies."""
    found = found[np.lexsort((found["at"], found["id"], found["check"], found["anchor"]))]
    copy = np.zeros(len(found), bool)
    copy[1:] = (found["anchor"][1:] == found["anchor"][:-1]) & (found["check"][1:] == found["check"][:-1])
    return found[~copy], found[copy]


def comparable(found: np.ndarray) -> np.ndarray:
    """Segments that may share a window with another: they have an anchor and the bytes on one side of it in common."""
    kept = np.zeros(len(found), bool)
    for side in ("left", "right"):
        order = np.lexsort((found[side], found["anchor"]))
        near = found[order]
        same = (near["anchor"][1:] == near["anchor"][:-1]) & (near[side][1:] == near[side][:-1])
        kept[order[1:][same]] = kept[order[:-1][same]] = True
    return found[kept]


_FOUND = "shard int, packed binary, anchor bigint, id bigint, at bigint, windows int"


def sharded(found: np.ndarray, keys: np.ndarray, shards: int) -> tuple[list[int], list[bytes]]:
    """(shard numbers, the packed descriptions of each)."""
    shard = (keys % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    found = found[order]
    numbers, starts = np.unique(shard[order], return_index=True)
    return numbers.tolist(), [found[a:b].tobytes() for a, b in itertools.pairwise([*starts, len(found)])]


def _scan(length: int, shards: int):
    def packed(found: np.ndarray) -> pa.RecordBatch:
        """A row for each shard's descriptions, each run of windows that is settled here and each frequent anchor."""
        found, copies = firsts_and_copies(found)
        numbers, blobs = sharded(found, found["anchor"], shards)
        copies = joined_runs(copies)
        anchors, counts = np.unique(found["anchor"], return_counts=True)
        anchors, counts = anchors[counts >= COUNTED_SEGMENTS].view(np.int64), counts[counts >= COUNTED_SEGMENTS]
        a, b, c = ([None] * len(x) for x in (blobs, copies, anchors))
        return pa.RecordBatch.from_arrays([
            pa.array([*numbers, *b, *c], pa.int32()), pa.array([*blobs, *b, *c], pa.binary()),
            pa.array([*a, *b, *anchors.tolist()], pa.int64()),
            pa.array([*a, *copies["id"].tolist(), *c], pa.int64()), pa.array([*a, *copies["at"].tolist(), *c], pa.int64()),
            pa.array([*a, *copies["windows"].tolist(), *counts.tolist()], pa.int32()),
        ], ["shard", "packed", "anchor", "id", "at", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in text_slices(batches, "text"):
            raw, offsets = text_bytes(batch.column(1))
            held.append(segments(raw, offsets, batch.column(0).to_numpy(), length))
            count += len(held[-1])
            if count >= HELD_SEGMENTS:
                yield packed(np.concatenate(held))
                held, count = [], 0
        if held:
            yield packed(np.concatenate(held))

    return run


def joined_runs(found: np.ndarray) -> np.ndarray:
    """Runs of windows, those that touch joined."""
    found = found[np.lexsort((found["at"], found["id"]))]
    if not len(found):
        return found
    apart = np.ones(len(found), bool)
    apart[1:] = (found["id"][1:] != found["id"][:-1]) | (found["at"][1:] != found["at"][:-1] + found["windows"][:-1])
    joined = found[apart]
    joined["windows"] = np.add.reduceat(found["windows"], np.flatnonzero(apart))
    return joined


_MET = "anchor bigint, id bigint, at bigint, windows int, spread boolean"


def _without(crowds: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed descriptions without those of crowded anchors."""
        for batch in batches:
            found = (np.frombuffer(x, SEGMENT) for x in batch.column(1).to_pylist())
            rest = [x[~np.isin(x["anchor"], crowds)].tobytes() for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rest, pa.binary())], ["shard", "packed"])

    return run


def _only(crowds: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The segments of crowded anchors, whose windows are spread."""
        for batch in batches:
            for packed in batch.column(1).to_pylist():
                found = np.frombuffer(packed, SEGMENT)
                found = found[np.isin(found["anchor"], crowds)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["anchor"].view(np.int64)), *(pa.array(found[c]) for c in ("id", "at", "windows")),
                     pa.array(np.ones(len(found), bool))], ["anchor", "id", "at", "windows", "spread"],
                )

    return run


def _meet(length: int):
    def run(table: pa.Table) -> pa.Table:
        """For the descriptions of a shard: copies, which go, and differing segments of one anchor, which are compared."""
        found = np.frombuffer(b"".join(table.column("packed").to_pylist()), SEGMENT)
        found, copies = firsts_and_copies(found)
        found = comparable(found)
        _, anchor = np.unique(found["anchor"], return_inverse=True)
        size = np.bincount(anchor, found["windows"] + length - 1.0)
        every = np.concatenate([copies, found])
        anchors = pa.array(every["anchor"].view(np.int64), mask=np.arange(len(every)) < len(copies))
        spread = np.append(np.zeros(len(copies), bool), size[anchor] > SHARD_BYTES)
        return pa.table({
            "anchor": anchors, **{c: pa.array(every[c]) for c in ("id", "at", "windows")}, "spread": pa.array(spread),
        })

    return run


def _spread(length: int, shards: int):
    def packed(found: np.ndarray) -> pa.RecordBatch:
        """A row for the first windows of each shard, and one for the runs of windows that are settled here."""
        found, copies = firsts_and_copies(found)
        numbers, blobs = sharded(found, found["anchor"], shards)
        copies = joined_runs(copies)
        settled, runs = sharded(copies, copies["id"].view(np.uint64), shards)
        return pa.RecordBatch.from_arrays([
            pa.array([*numbers, *settled], pa.int32()), pa.array([*blobs, *runs], pa.binary()),
            pa.array([False] * len(blobs) + [True] * len(runs)),
        ], ["shard", "packed", "settled"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Single windows of the segments to spread, described by a hash of their content and by their anchor."""
        held, count = [], 0
        for batch in text_slices(batches, "text"):
            wanted = batch.column(2)
            owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
            anchor, at, windows, spread = (x.to_numpy(zero_copy_only=False) for x in wanted.flatten().flatten())
            owner, anchor, at, windows = owner[spread], anchor[spread], at[spread], windows[spread]
            if not len(owner):
                continue
            raw, offsets = text_bytes(batch.column(1))
            segment = np.repeat(np.arange(len(owner)), windows)
            place = at[segment] + np.arange(len(segment)) - (np.cumsum(windows) - windows)[segment]
            found = np.empty(len(segment), WINDOW)
            starts = offsets[owner[segment]] + place
            found["anchor"] = span_hashes(raw, starts, starts + length)
            found["check"] = anchor.view(np.uint64)[segment]
            found["id"], found["at"], found["windows"] = batch.column(0).to_numpy()[owner[segment]], place, 1
            held.append(found)
            count += len(found)
            if count >= HELD_SEGMENTS:
                yield packed(np.concatenate(held))
                held, count = [], 0
        if held:
            yield packed(np.concatenate(held))

    return run


def _settle(table: pa.Table) -> pa.Table:
    """Runs of the windows of a shard that equal an earlier one, with those settled before."""
    blobs = {True: [], False: []}
    for packed, settled in zip(table.column("packed").to_pylist(), table.column("settled").to_pylist(), strict=True):
        blobs[settled].append(packed)
    settled, found = (np.frombuffer(b"".join(blobs[x]), WINDOW) for x in (True, False))
    runs = np.concatenate([settled, joined_runs(firsts_and_copies(found)[1])])
    return pa.table({c: pa.array(runs[c]) for c in ("id", "at", "windows")})


def _fetch(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the wanted segments of each text."""
        for batch in text_slices(batches, "text"):
            rows = []
            for id, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                rows += [
                    (w["anchor"], id, w["at"], data[w["at"]:w["at"] + w["windows"] + length - 1])
                    for w in wanted if not w["spread"]
                ]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["anchor", "id", "at", "bytes"],
            )

    return run


def later_windows(ids: np.ndarray, at: np.ndarray, parts: list[bytes], length: int) -> np.ndarray:
    """Runs of windows of the given parts of texts that equal a window which starts earlier."""
    text = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8)  # a byte that UTF-8 doesn't use
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_array(text.astype(np.int32))
    shared = common_prefixes(text, order, length)
    part = np.repeat(np.arange(len(parts)), sizes + 1)
    inside = np.arange(len(text)) - starts[part] + length <= sizes[part]
    # Windows in suffix order; a shorter common prefix than the window starts a new interval.
    interval = np.cumsum(shared[order] < length)
    windows = inside[order]
    order, interval = order[windows], interval[windows]
    owner, place = ids[part[order]], at[part[order]] + order - starts[part[order]]
    by_place = np.lexsort((place, owner, interval))
    interval, owner, place = interval[by_place], owner[by_place], place[by_place]
    later = np.append(False, interval[1:] == interval[:-1])[:len(interval)]
    found = np.zeros(int(later.sum()), SEGMENT)
    found["id"], found["at"], found["windows"] = owner[later], place[later], 1
    return joined_runs(found)


def _compare(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fill shards with whole groups of one anchor; rows come sorted by anchor."""
        def settled() -> pa.RecordBatch:
            found = later_windows(np.array(ids), np.array(at), parts, length)
            return pa.RecordBatch.from_arrays([pa.array(found[c]) for c in ("id", "at", "windows")], ["id", "at", "windows"])

        ids, at, parts, size, last = [], [], [], 0, None
        for batch in batches:
            for anchor, id, place, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SHARD_BYTES and anchor != last:
                    yield settled()
                    ids, at, parts, size = [], [], [], 0
                ids.append(id)
                at.append(place)
                parts.append(part)
                size += len(part)
                last = anchor
        if parts:
            yield settled()

    return run


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, at, windows): runs of starts of ``length``-byte strings that also start earlier; ``texts`` has (id, text)."""
    spark = texts.sparkSession
    folder = new_run_folder(spark, "substrings")
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts.mapInArrow(_scan(length, shards), _FOUND).write.parquet(f"{folder}/segments")
    scanned = spark.read.parquet(f"{folder}/segments")
    packed = scanned.where("shard IS NOT NULL").select("shard", "packed")
    crowds = np.array([r.anchor for r in scanned.where("anchor IS NOT NULL").groupBy("anchor").agg(
        F.sum("windows").alias("segments")
    ).where(F.col("segments") >= CROWD_SEGMENTS).collect()], np.int64).view(np.uint64)
    few = packed.mapInArrow(_without(crowds), "shard int, packed binary") if len(crowds) else packed
    met = few.groupBy("shard").applyInArrow(_meet(length), _MET)
    if len(crowds):
        met = met.unionByName(packed.mapInArrow(_only(crowds), _MET))
    met.write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    wanted = met.where("anchor IS NOT NULL").groupBy("id").agg(
        F.collect_list(F.struct("anchor", "at", "windows", "spread")).alias("wanted")
    )
    holders = texts.join(wanted, "id").select("id", "text", "wanted")
    compared = holders.mapInArrow(
        _fetch(length), "anchor bigint, id bigint, at bigint, bytes binary"
    ).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length), "id bigint, at bigint, windows int")
    if windows := met.where("spread").agg(F.sum("windows")).first()[0]:
        compared = compared.unionByName(holders.mapInArrow(
            _spread(length, shards + windows // HELD_SEGMENTS), "shard int, packed binary, settled boolean"
        ).groupBy("shard").applyInArrow(_settle, "id bigint, at bigint, windows int"))
    compared.write.parquet(f"{folder}/compared")
    runs = ["id", "at", "windows"]
    return (
        scanned.where("id IS NOT NULL").select(*runs).unionByName(met.where("anchor IS NULL").select(*runs))
        .unionByName(spark.read.parquet(f"{folder}/compared"))
    )


def cut_spans(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """Maximal (start, end) byte spans covered by runs of windows."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((r["at"], r["at"] + r["windows"] + length - 1) for r in runs):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _cut(length: int, with_kept: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for id, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = (text or "").encode()
                spans = cut_spans(runs or [], length)
                kept = b"".join(data[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(data)]))
                rows.append((
                    id, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(),
                    kept if with_kept else None,
                ))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                             with_kept: bool = True) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    A byte is removed if a string of ``length`` bytes within its document
    covers it that also starts earlier: in a document with a smaller id, or
    further up in the same one; the two may overlap.  ``kept`` holds the bytes
    that are left, which may start or end within a character.  A NULL text is
    empty.  Ids are unique whole numbers; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    runs = repeated_windows(texts.where("text IS NOT NULL"), length)
    removed = runs.groupBy("id").agg(F.collect_list(F.struct("at", "windows")).alias("runs"))
    return texts.join(removed, "id", "left").select("id", "text", "runs").mapInArrow(
        _cut(length, with_kept),
        "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
    ).withColumnRenamed("id", id_col)


def document_repeated_strings(spark, root: str) -> DataFrame:
    """What is left of every document without its repeated 100-byte strings, as counts and a digest."""
    return without_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"), with_kept=False).drop("kept")
