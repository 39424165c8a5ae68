"""Ranked search against a plain scoring of every document."""

import collections
import math
import random
import re

from tiffin.llm import search
from tiffin.llm.search import benchmark_search, best_documents


def terms(text):
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return collections.Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def plain(docs, items, top=20):
    bags = {i: b for i, t in docs if (b := terms(t))}
    n, length = len(bags), sum(sum(b.values()) for b in bags.values())
    df = collections.Counter(term for b in bags.values() for term in b)
    result = []
    for item, text in items:
        scores = []
        for i, bag in bags.items():
            m = 75 + 25 * sum(bag.values()) * n // length
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t, k in terms(text).items() if t in bag)
            scores += [(-score, i)] if score else []
        result += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(result)


def test_matches_plain_scores_with_copies_and_odd_rows(spark, monkeypatch):
    dice = random.Random(8)
    words = "the of cat Dog ran_sat é ÀB x9 don't 中文 zebra".split(" ")
    texts = [" ".join(dice.choice(words) for _ in range(dice.randrange(1, 9))) for _ in range(150)]
    texts += ["cat zebra"] * 90 + [None, "", " .,", "the cat " * 700, "zebra" * 400]
    dice.shuffle(texts)
    docs = [(i * 3, t) for i, t in enumerate(texts)]
    items = [(1, "cat zebra cat"), (2, "the"), (3, None), (4, ""), (5, "unknown"), (6, " ".join(words)), (9, "DOG's é")]
    left = spark.createDataFrame([(*d, 5, 1) for d in docs], "doc_id bigint, text string, score int, item_id int").repartition(4)
    right = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    monkeypatch.setattr(search, "SCORES", 40)
    assert sorted(map(tuple, best_documents(left, right).collect())) == plain(docs, items)
    monkeypatch.setattr(search, "BLOCK_BYTES", 60)  # several blocks of items
    assert sorted(map(tuple, best_documents(left, right, top=3).collect())) == plain(docs, items, 3)
    assert best_documents(left.limit(0), right).count() == best_documents(left, right.limit(0)).count() == 0


def test_shared_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    assert sorted(map(tuple, benchmark_search(spark, root).collect())) == plain(docs, items)
