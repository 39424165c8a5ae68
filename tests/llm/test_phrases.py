"""Phrase mining against a plain count of every phrase."""

import collections
import random
import re

import numpy as np

from tiffin.llm import phrases
from tiffin.llm.phrases import count_equal, document_phrases, first_words, mine_phrases, quotients


def plain(rows, least, top, longest=5):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        n, kept = totals[lang], []
        wide = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in wide.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and found[p[i:j]] == a}
        for p, a in wide.items():
            if p not in hidden:
                score, _, l, r = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(result)


ODD = [
    (None, "en"), ("", None), ("a b c d e f " * 40, None), ("a b c d e f " * 40, "und"), ("A a A a\ta . a,a é É ÀB àb " * 9, "en"),
    ("one two\nthree four\x0bfive\x0c six\r seven eight one two", "en"), ("x" * 5000 + " y", "de"), ("the cat! " * 60, "de"),
]


def test_matches_plain_count(spark, monkeypatch):
    dice = random.Random(3)
    rows = ODD + [(" ".join(dice.choice("the of cat dog ran, sat. on mat New York é".split(" ")) for _ in range(dice.randrange(80))),
                   dice.choice(["en", "fr"])) for _ in range(300)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n int, ids int").repartition(3)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 300)  # long texts in pieces
    for least, top in ((3, 10_000), (12, 25)):
        assert sorted(map(tuple, mine_phrases(docs, min_count=least, top=top).collect())) == plain(rows, least, top)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_shared_documents(spark, data_dir):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    assert sorted(map(tuple, document_phrases(spark, f"{data_dir}/sf0.01").collect())) == plain(rows, 100, 2000)


def test_a_new_seed_replaces_ids_that_two_words_share(spark, monkeypatch):
    real = phrases.xxhash.xxh64_intdigest

    class Weak:
        """Gives all words the same id under the first seed."""
        xxh64_intdigest = staticmethod(lambda word, seed=0, real=real: real(word, seed) if seed else 7)

    monkeypatch.setattr(phrases, "xxhash", Weak)
    rows = [("a b c. a b d", "en")] * 5
    assert sorted(map(tuple, mine_phrases(spark.createDataFrame(rows, "text string, lang string"), min_count=5).collect())) == plain(rows, 5, 2000)


def test_permutation_is_invertible_and_equal_entries_add_up():
    ids = [np.random.default_rng(k).integers(0, 5, 4000).astype(np.uint64) << np.uint64(61) for k in range(4)]
    for size in range(1, 5):
        assert (first_words(quotients(ids[:size]), ids[1:size]) == ids[0]).all()
    heads, counts = count_equal([quotients(ids), *ids[1:]])
    assert counts.sum() == 4000 and len(heads) == len(set(zip(*(c.tolist() for c in ids))))
