"""Small-row tests of the text operators.  All texts, keys and pages here are made up for the tests."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from laneway.llm import credentials, decontaminate, language, near_duplicates, nearest, quality, repeated_spans
from laneway.llm import subwords, toxicity, warc
from laneway.llm.learning import bounded_sample
from laneway.session import new_run_dir

DOCS = "doc_id long, text string, score string"
WORDS = "stone river cloud amber window travel simple garden copper signal winter market orange letter".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], DOCS)


def test_subwords_equal_the_library(spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [None, "", " ", "  two  spaces ", "a" * 300, "line\n\n\ttab", "▁ literal", "漢字🙂é", "1234.5 km²", prose(1, 4000)]
    rows = {r.doc_id: r for r in subwords.token_digests(docs(spark, texts), model).collect()}
    lists = {r.doc_id: r.ids for r in subwords.encode_documents(docs(spark, texts), model).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "")
        assert lists[k] == ids and rows[k].n_tokens == len(ids)
        assert rows[k].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[k].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_near_copies_share_a_class(spark):
    base = prose(2, 200).split()
    copies = [" ".join(w if k != 10 * c else "changed" for k, w in enumerate(base)) for c in range(1, 9)]
    texts = [" ".join(base), "  ".join(base), *copies, prose(3, 200), None, "", "short text", "short text"]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs(spark, texts)).collect()}
    assert [found[k] for k in range(10)] == [0] * 10
    assert found[10] == 10 and found[11] == found[12] == 11 and found[13] == found[14] == 13


def test_large_family_equals_brute_force(spark):
    """Made-up variants of one text, most of them near the similarity that links two."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        words = list(base)
        for at in rng.choice(120, rng.integers(1, 5), replace=False):
            words[at] = f"x{rng.integers(3)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs(spark, texts)).collect()}
    assert len(set(expected)) > 1
    assert [found[i] for i in range(len(texts))] == expected


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates.duplicate_classes(none).count() == 0
    assert repeated_spans.remove_repeats(none).count() == 0
    assert credentials.find_secrets(none).count() == 0
    assert language.identify(none, language.train(none.withColumn("lang", F.lit("xx")))).count() == 0


def test_repeated_strings_equal_brute_force(spark):
    shared, length = prose(4, 60), 100
    texts = [shared, prose(5, 30) + shared + prose(6, 5), shared[40:260], "ab" * 200, prose(7, 50), None, prose(7, 50), "x"]
    windows = Counter(
        t[k : k + length] for t in (x or "" for x in texts) for k in range(len(t) - length + 1)
    )
    rows = {r.doc_id: r for r in repeated_spans.remove_repeats(docs(spark, texts), length).collect()}
    for k, text in enumerate(x or "" for x in texts):
        gone = {p for s in range(len(text) - length + 1) if windows[text[s : s + length]] > 1 for p in range(s, s + length)}
        assert bytes(rows[k].kept).decode() == "".join(c for p, c in enumerate(text) if p not in gone)
        assert rows[k].n_spans == sum(p - 1 not in gone for p in gone)


def test_reworded_benchmark_items_are_found(spark):
    item = "On Friday Anna drove 40 km to the old stone bridge and then walked 3 km along the river with Peter before lunch"
    other = item.replace("Anna", "Berta").replace("40", "75").replace("Peter", "Oskar")
    texts = [f"{prose(8, 40)}. {item}. {prose(9, 9)}", f"{prose(10, 40)}. {other}", prose(11, 90), None, ""]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.leaked_items(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found) == [(0, 7, False), (1, 7, True)]


def test_names_with_accented_capitals_are_placeholders(spark):
    item = "On Friday Émile drove 40 km to the old stone bridge and then walked 3 km along the river with Özlem before lunch"
    other = item.replace("Émile", "Ярослав").replace("Özlem", "Łucja")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontaminate.leaked_items(docs(spark, [f"{prose(19, 20)}. {other}", item, item.lower()]), benchmark).collect()
    assert [(r.doc_id, r.reworded) for r in sorted(found) if r.doc_id < 2] == [(0, True), (1, False)]


def test_each_occurrence_of_a_benchmark_item_is_judged_alone(spark):
    """Made-up items whose template occurs again, with other values, in the document or in the item itself."""
    item = "On Friday Anna drove 40 km to the old stone bridge and then walked 3 km along the river with Peter before lunch"
    others = [item.replace("Anna", a).replace("40", b).replace("Peter", c) for a, b, c in (("Berta", "75", "Oskar"), ("Clara", "9", "Hugo"))]
    apples = "Today Anna has 3 apples and Bert has 5 apples and Carl has 7 apples"
    longer, part = item.replace("bridge", "bridge slowly"), others[0].split(" and ")[0]
    texts = [
        f"{item}. {others[0]}.",
        f"{others[0]}. {prose(12, 50)}. {others[1]}.",
        f"{prose(13, 9)}. {apples}.",
        f"{longer}. {prose(14, 60)}. {part}.",
        f"{part}. {prose(15, 60)}.",
    ]
    benchmark = spark.createDataFrame([(7, item), (8, apples)], "item_id long, text string")
    found = decontaminate.leaked_items(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found) == [
        (0, 7, False), (1, 7, True), (2, 8, False), (3, 7, False)
    ]


def test_benchmark_items_without_windows_are_found_word_for_word(spark):
    """Made-up short items and lists of figures."""
    sums = "12 + 7 = 19, 5 + 8 = 13, 4 + 4 = 8, 6 + 1 = 7"
    texts = [f"{prose(16, 20)}. What is the Capital of Peru? {prose(17, 9)}", f"{prose(18, 9)} {sums}", sums.replace("19", "20"), "capital of Peru", None]
    items = [(1, "What is the capital of Peru?"), (2, sums), (3, None), (4, " ?! ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.leaked_items(docs(spark, texts), benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1.0, False), (1, 2, 1.0, False)]


def test_weak_credentials_need_their_counterpart():
    access, secret = "AKIA" + "QWERTYUIOP123456", "aB3" * 13 + "x"  # made up for the test
    alone = credentials.find_spans(f"value {secret} here")
    linked = credentials.find_spans(f"é id {access} value {secret} at https://store.example.com")
    assert alone == []
    assert [credentials.KINDS[kind] for _, kind, _ in linked] == ["access", "secret", "endpoint"]
    assert linked[0][0] == 5
    assert credentials.find_spans('API_key: "short" token=abcdefghijkl') == [(17, 0, 35)]
    assert credentials.redact("x token=abcdefghijkl y", [(2, 0, 20)]) == "x <assign> y"


def test_secrets_equal_plain_matching(spark):
    """Texts put together at random from made-up parts of secrets, against each pattern on the whole text."""
    parts = ["password", "API_KEY", "apikey", "Secret", "token", '"', "'", " : ", "=", " = ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
             "deadbeef", "hunter2", "x/y+z_.=-", "é", "\u212a", "\n", " ", " and "]  # made up for the test
    pick = random.Random(20)
    texts = ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(600)] + [None, ""]
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    patterns = [
        ("assign", assign + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    rows = {r.doc_id: r for r in credentials.find_secrets(docs(spark, texts)).collect()}
    assert len(rows) == len(texts) and sum(r.n_assign for r in rows.values()) > 50
    for k, text in enumerate(texts):
        found = [
            (m.start(), kind, f"{name}:{m.start()}:{m.end()}")
            for kind, (name, pattern, least) in enumerate(patterns)
            for m in re.finditer(pattern, text or "")
            if len(m[1]) >= least
        ]
        counts = Counter(kind for _, kind, _ in found)
        assert (rows[k].n_assign, rows[k].n_access, rows[k].n_hex) == (counts[0], counts[1], counts[2])
        assert rows[k].base_sha256 == hashlib.sha256(",".join(s for _, _, s in sorted(found)).encode()).hexdigest()


def test_archives_round_trip_and_repeat(spark):
    pages = [(3, "http://a.example/x y", "<p>é</p>"), (1, None, None), (2, "u", ""), (9, "u", "<p>é</p>"), (5, "u", "z" * 5000)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    folders = [new_run_dir(spark, "archive") for _ in range(2)]
    listed = [sorted(map(tuple, warc.write_archive(rows, f, 300, 2000).collect())) for f in folders]
    assert listed[0] == listed[1] and len(listed[0]) > 1
    found = {r.page_id: r for r in warc.read_archive(spark, folders[0]).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {1: None, 2: 1, 3: None, 5: None, 9: 3}
    for page, _, html in pages:
        raw = (html or "").encode()
        assert found[page].payload_bytes == len(raw)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()


def test_nearest_equals_brute_force(spark):
    random_numbers = np.random.default_rng(1)
    vectors = random_numbers.normal(size=(300, 20)).astype(np.float32)
    vectors[50:60] = vectors[40]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 20), (902, [None] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.top_k(table, F.col("vec_id") % 10 == 0, 5).collect()
    whole = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    want = []
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        want += [(q, place, k, scores[k]) for place, k in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == want


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean prose, prose with an insult, and junk of repeated marks, in equal parts."""
    texts, rows = [], []
    for k in range(600):
        kind = k % 3
        text = prose(k, 60) + (" you idiot" if kind == 1 else "")
        texts.append(text if kind < 2 else text.replace(" ", " ### "))
        rows.append((k, int(kind == 1), int(kind < 2)))
    return docs(spark, texts), spark.createDataFrame(rows, "doc_id long, toxic int, quality int")


@pytest.mark.parametrize("column, module, score", [
    ("toxic", toxicity, toxicity.score_toxicity), ("quality", quality, quality.score_quality)
])
def test_classifiers_on_held_out_rows(labelled, column, module, score):
    texts, labels = labelled
    labels = labels.select("doc_id", F.col(column).alias("label"))
    model = module.train(texts, labels.where("doc_id < 450"))
    held = score(texts, model).join(labels, "doc_id").where("doc_id >= 450").collect()
    assert sum(r.predicted == r.label for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_samples_thin_copies_of_one_text(spark):
    rows = spark.range(12000).selectExpr("id as doc_id", "concat('copied text ', id % 4) as text", "id % 4 as label")
    found = Counter(r.label for r in bounded_sample(rows, 300).collect())
    assert all(200 < found[label] < 400 for label in range(4))


def test_languages_on_held_out_rows(spark):
    parts = {"aa": "bari kolu dema fito", "bb": "sché wüng träu pfoß"}
    rows = []
    for k in range(200):
        lang = "ab"[k % 2] * 2
        pick = random.Random(k)
        rows.append((k, " ".join(pick.choice(parts[lang].split()) for _ in range(20)), lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 150"))
    odd = docs(spark, [None, "", "123 !?"])
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    held = language.identify(table.where("doc_id >= 150"), model).join(table, "doc_id").collect()
    assert all(r.lang_pred == r.lang for r in held)


def test_repeated_passages_do_not_hide_near_copies(spark):
    """Made-up pairs that hold the same shingles, half of them thirty times in one text."""
    texts = []
    for k in range(60):
        words = prose(100 + k, 120).split()
        texts += [" ".join(words), " ".join(words + words[:60] * 30)]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs(spark, texts)).collect()}
    assert found == {k: k - k % 2 for k in range(len(texts))}


def test_an_insult_counts_for_more_beside_a_group(spark):
    """Made-up texts: an insult is toxic in two of five, beside a mention of a group nearly always."""
    pick = random.Random(4)
    texts, labels = [], []
    for k in range(6000):
        insult, group = pick.random() < 0.3, pick.random() < 0.1
        texts.append(prose(k, 10) + " oaf" * insult + " northerners" * group)
        labels.append((k, int(pick.random() < (0.95 if insult and group else 0.4 if insult else 0.01))))
    model = toxicity.train(docs(spark, texts), spark.createDataFrame(labels, "doc_id long, label int"))
    probes = docs(spark, ["an oaf", "the northerners", "an oaf like all northerners"])
    alone, group, both = (r.score for r in sorted(toxicity.score_toxicity(probes, model).collect()))
    assert alone < 0.5 and group < 0.1 and both > 0.8


def test_pipeline_keeps_clean_documents_whatever_their_columns(spark, tmp_path):
    """Made-up documents with extra columns that clash with the stages' own, and an empty table."""
    import corpus_pipeline

    item = "Which old stone bridge crosses the quiet river near the market square of the northern harbour town"
    copied = prose(31, 80)
    texts = [copied, copied + " end", None, "", f"{prose(32, 40)} {item} {prose(33, 9)}", f"{prose(34, 40)} password=abcdefghijkl123"]
    rows = [(k, text, "en", "s", 1, "x", "y", "z") for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, Score string, `a b` string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/full/benchmark.parquet")
    table.write.parquet(f"{tmp_path}/full/documents.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/full").collect()) == [0, 5]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
