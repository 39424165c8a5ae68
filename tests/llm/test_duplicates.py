"""Near copies, repeated lines and repeated strings against brute force."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tiffin.llm import substrings
from tiffin.llm.lines import without_repeated_lines
from tiffin.llm.simhash import agreeing_bands, band_masks, close_pairs, simhash_groups
from tiffin.llm.substrings import without_repeated_strings
from tiffin.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id bigint, text string, id string, print int, line int"


def table(spark, texts):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in texts], SCHEMA)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(2)
    long = " ".join(f"w{i}" for i in range(400))
    texts = [(i, long.replace(f"w{rng.randint(0, 399)} ", "new ")) for i in range(40)]
    texts += [(50, None), (51, ""), (52, " \n\t"), (53, "One two"), (54, "one  TWO"), (55, "É a b c d"), (56, "é a b c d")]
    got = {r.doc_id: r for r in simhash_groups(table(spark, texts)).collect()}
    prints = {i: reference_fingerprint(t) for i, t in texts}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in got.items()} == group
    assert simhash_groups(table(spark, [])).count() == 0


def test_blocks_and_pivots_lose_no_close_pair():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 4, dtype=np.uint64)) for _ in prints])
    near = prints ^ flips
    for agreeing in range(1, 5):
        masks = [np.uint64(m & (1 << 64) - 1) for m in band_masks(4, agreeing)]
        assert all(any((a & m) == (b & m) for m in masks) for a, b in zip(prints, near))
    assert agreeing_bands(100, 4) == 1 < agreeing_bands(10**9, 4)
    both = np.concatenate([prints, near])
    a, b = close_pairs(np.zeros(len(both), np.int64), both, 4)
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist())} == {frozenset(p) for p in zip(prints.tolist(), near.tolist())}


def repeated_lines(texts, min_words):
    seen, gone = {}, collections.defaultdict(set)
    for doc, text in sorted(texts):
        lines = [x.strip() for x in (text or "").split("\n") if x.split()]
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if run in seen and sum(len(x.split()) for x in run) >= min_words:
                    gone[doc] |= set(range(i, j))
                seen.setdefault(run, (doc, i))
    return gone


def test_line_runs_match_brute_force(spark):
    rng = random.Random(5)
    lines = ["a b", "c", "d e f g h i", "x", "y y y", "  ", "", "q r s t u", "a b "]
    texts = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9)))) for i in range(60)] + [(100, None), (101, "")]
    for min_words in (5, 9):
        want = repeated_lines(texts, min_words)
        got = {r.doc_id: r for r in without_repeated_lines(table(spark, texts), min_words=min_words).collect()}
        assert {i: r.removed_lines for i, r in got.items()} == {i: len(want.get(i, ())) for i, _ in texts}
        for i, text in texts:
            kept = [x for n, x in enumerate(x for x in (text or "").split("\n") if x.split()) if n not in want.get(i, ())]
            assert [x for x in (got[i].text or "").split("\n") if x.split()] == kept
    assert without_repeated_lines(table(spark, [])).count() == 0


def test_suffix_arrays_match_sorting(monkeypatch):
    rng = random.Random(1)
    for batch in (0, 1, 200):
        monkeypatch.setattr("tiffin.llm.suffixes.BATCH_SYMBOLS", batch)
        for _ in range(150):
            text = np.array([rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 40))])
            order = suffix_array(text)
            assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
            shared = common_prefixes(text.astype(np.uint8), order, 10)
            for a, b in zip(order[:-1], order[1:]):
                same = 0
                while same < min(10, len(text) - max(a, b)) and text[a + same] == text[b + same]:
                    same += 1
                assert shared[b] == same


def check_repeated_strings(spark, texts):
    seen = set()
    got = {r.doc_id: r for r in without_repeated_strings(table(spark, texts)).collect()}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert got[i].kept == kept and got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(60))
    texts = [(0, None), (1, ""), (2, "a" * 500), (3, "b" * 99)]
    for i in range(4, 40):
        at, cut = rng.randint(0, 150), rng.randint(50, 250)
        texts.append((i, " ".join(word() for _ in range(30)) + passage[at:at + cut] + word() * 3 + passage[:cut]))
    check_repeated_strings(spark, texts)
    assert without_repeated_strings(table(spark, [])).count() == 0


@pytest.mark.parametrize("crowd", [100, 10**9])
def test_a_notice_that_many_texts_go_on_from_is_spread(spark, monkeypatch, crowd):
    rng = random.Random(6)
    notice = "".join(rng.choice("abcdefgh ") for _ in range(300))
    own = lambda: "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(80, 200)))
    texts = [(i, own() + notice + own()) for i in range(400)]
    texts += [(i + 400, text[150:] + own()) for i, text in texts[::9]]
    largest, compare = 4000, substrings.later_windows

    def bounded(ids, at, parts, length):
        assert sum(map(len, parts)) <= 2 * largest
        return compare(ids, at, parts, length)

    monkeypatch.setattr(substrings, "SHARD_BYTES", largest)
    monkeypatch.setattr(substrings, "CROWD_SEGMENTS", crowd, raising=False)
    monkeypatch.setattr(substrings, "later_windows", bounded)
    check_repeated_strings(spark, texts)
