"""Quality rules, classifier, language, tokens and decontamination on small and on shared tables."""

import collections
import os
import random
import re

import sentencepiece

from tiffin.llm import decontaminate
from tiffin.llm.classifier import document_quality, fit_quality, score_quality, statistics, tree_rules, with_statistics
from tiffin.llm.decontaminate import find_leaks, shingles
from tiffin.llm.language import document_languages, fit_languages, predict_languages
from tiffin.llm.pieces import PieceCodec, encode_documents, read_model
from tiffin.llm.rules import with_quality_rules

ODD = [None, "", " \n\t ", "word", "a b c a b c a b", "x\ny\nx\n\ny", "#*$ %&|<> é", "a\x0bb\x0cc\rd", "the cat " * 3000]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int, score string")


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_plain_python(spark, data_dir):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shared = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    texts = ODD + shared
    for row in with_quality_rules(table(spark, texts)).collect():
        found = measures(texts[row.doc_id])
        assert tuple(row[n] for n in names) == found
        assert row.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert row.kept == (not row.base_failed and not row.failed_rules)
    assert with_quality_rules(table(spark, [])).count() == 0


def test_rules_use_no_python(spark):
    plan = with_quality_rules(table(spark, ODD))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_classifier_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = {r.doc_id: r for r in document_quality(spark, root).collect()}
    labels = [r for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r.doc_id in rows and rows[r.doc_id].held_out]
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert sum(rows[x.doc_id].predicted == x.quality for x in labels) >= 0.95 * len(labels)


def test_classifier_without_labels_or_texts(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in score_quality(table(spark, ODD), labels).collect()} == {0.5}
    one = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id bigint, quality int")
    assert all(r.score > 0.5 for r in score_quality(table(spark, ODD), one).collect())
    assert score_quality(table(spark, []), labels).count() == 0
    assert fit_quality(with_statistics(table(spark, ODD)), labels).rules == ()


def test_statistics_of_odd_texts():
    import pyarrow as pa

    found = statistics(pa.array(ODD, pa.string()))
    assert [v[0] for v in found.values()] == [0] * len(found)
    assert found["words"][4] == 8 and found["distinct_words"][4] == 3 / 8 and found["repeated_lines"][5] == 0.5


def test_tree_paths():
    text = "Tree 0\n  If (feature 0 <= 2.5)\n   If (feature 4 > 1.0E-4)\n    Predict: 0.0\n  Else (feature 0 > 2.5)\n   Predict: 1.0\n"
    assert tree_rules(text) == [
        (("words", "<=", 2.5),), (("words", "<=", 2.5), ("symbols", ">", 1e-4)), (("words", ">", 2.5),)
    ]


def test_languages_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    held_out = [r for r in document_languages(spark, root).collect() if r.held_out]
    assert sum(known[r.doc_id] == r.lang_pred for r in held_out) >= 0.97 * len(held_out)


def test_languages_of_odd_texts(spark):
    learned = fit_languages(spark.createDataFrame([("the cat", "en"), ("le chat", "fr"), (None, "xx"), ("a", None)], "text string, lang string"))
    assert learned[0] == ["en", "fr"]
    rows = predict_languages(table(spark, [None, "", "123 !", "le chat", "the cat"]), learned).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "fr", "en"]
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in predict_languages(table(spark, ODD), nothing).collect()} == {"und"}


def test_tokens_equal_the_sentencepiece_library(data_dir, spark):
    model = read_model()
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    alphabet = "aaabt  \n\n▁éß日𠀀x  ther.,in0129\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    texts += [x for x in ODD if x is not None] + [" " * n for n in range(1, 70)] + ["<s> </s> <0x41>", "\x00", "aaaaaaaaaaaaaaaaaa"]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect() if r.text]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode(text, add_eos=True)
        assert codec.decode_stretches(codec.encode_stretches(text)) == library.decode(ids)


def test_token_counts_of_empty_texts(spark):
    rows = encode_documents(table(spark, [None, "", "a b"]), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert [r.n_tokens for r in rows.orderBy("doc_id").collect()] == [1, 1, 3]


def test_leaks_match_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice("abcdefgh") * 2 + str(rng.randint(0, 50)) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate((3, 5, 6, 20, 40, 41, 90))] + [(7, None), (3, text(20)), (None, "x")]
    docs = [text(50) for _ in range(5)] + [None, ""]
    for _, item in items[:7]:
        words = item.upper().split()
        for share in (0, 0.05, 0.5):  # the item as a whole, shortened a little, or by half
            docs.append(f"{text(300)} {'  '.join(words[int(share * len(words)):])}\n{text(200)}")
    want = set()
    for doc, body in enumerate(docs):
        for item, words in items:
            wanted = shingles(words)
            if item is not None and wanted and len(wanted & shingles(body, min(5, len(words.split())))) >= 0.8 * len(wanted):
                want.add((doc, item))
    found = find_leaks(table(spark, docs), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and found.count() == len(want) > 10
    assert {item for _, item in want} >= {0, 3}  # an item of three words among them
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 2000)  # several blocks of items
    found = find_leaks(table(spark, docs), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and found.count() == len(want)
    assert find_leaks(table(spark, docs), spark.createDataFrame([], "item_id bigint, text string")).count() == 0
