"""Decontamination, licences, page text, archives, toxicity, mixing and the whole pipeline."""

import os
from collections import Counter, defaultdict
from importlib.resources import files
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from flowlens.llm import decontamination, html_text, license_scan, mixing, text_quality, toxicity, warc
from flowlens.llm.license_texts import LICENSE_TEXTS
from flowlens.sources.tables import read_table
from flowlens.llm.words import plain_word_hashes, plain_words


def test_benchmark_passages_are_found_despite_replaced_words(spark, documents, words):
    item, short = words(30), words(6)
    changed = ["new" if k in (4, 13, 22) else w for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "the"), (None, "")], "item_id long, text string")
    rows = [(1, " ".join(words(50) + item + words(20))), (2, " ".join(words(9) + changed).upper()), (3, " ".join(words(80))), (4, None), (5, ""),
            (6, ", ".join(words(3) + short)), (7, " ".join(item[:9] + words(40))), (None, " ".join(item)), (8, "the the the")]
    for block_words in (decontamination.BLOCK_WORDS, 10):
        got = decontamination.find_benchmark_passages(documents(rows), benchmark, block_words=block_words).collect()
        assert {(r["doc_id"], r["item_id"], r["first_word"], r["matched"]) for r in got} == {
            (1, 1, 50, 30), (2, 1, 9, 27), (6, 2, 3, 6), (None, 1, 0, 30), (8, 4, 0, 1)}


@pytest.mark.parametrize("size,replaced", [(5, 1), (8, 1), (12, 2), (15, 1), (15, 2), (15, 3), (20, 3)])
def test_replaced_words_hide_no_item_wherever_they_are(words, size, replaced):
    item, around = words(size), words(8)
    items = decontamination._Items([(1, " ".join(item))])
    for places in combinations(range(size), replaced):
        text = " ".join(around + ["new" if k in places else w for k, w in enumerate(item)] + around)
        (_, first, length, matched), = decontamination._overlaps(items, text, decontamination.MIN_OVERLAP, decontamination.MIN_IDENTITY)
        assert matched == size - replaced and 8 <= first and first + length <= 8 + size


@pytest.mark.parametrize("size", [1, 2, 3, 4])
def test_items_of_a_few_words_are_found_whole_only(words, size):
    item, around = words(size), words(8)
    items = decontamination._Items([(1, " ".join(item)), (2, "")])
    find = lambda text: decontamination._overlaps(items, " ".join(text), decontamination.MIN_OVERLAP, decontamination.MIN_IDENTITY)
    assert find(around + item + around + item) == [(1, 8, size, size)]
    assert find(around + item[:-1] + ["new"] + around) == [] == find([])


def test_licences_match_in_any_layout(spark, documents):
    mit = LICENSE_TEXTS["MIT"][0]
    loose = "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace(" ", "  ").replace("LICENSE", "licence")
    rows = [(1, loose), (2, "intro\nlicensed under the APACHE licence version 2.0\nend"), (3, mit + " and more"), (4, None), (5, ""), (6, "***\n"),
            (7, "SPDX-License-Identifier: MIT")]
    got = license_scan.scan_licenses(documents(rows), license_scan.known_digests(spark)).collect()
    assert {tuple(r) for r in got} == {(1, None, "MIT"), (2, 2, "Apache-2.0"), (7, 1, "MIT")}


def test_whole_licences_are_found(spark, documents):
    folder = files("flowlens.llm").joinpath("licenses")
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    whole = [folder.joinpath(f"{name}.txt").read_text("utf-8") for name in names]
    terms = whole[0].partition("   APPENDIX")[0]
    got = license_scan.scan_licenses(documents([*enumerate(whole), (90, terms), (91, whole[3][:9000])]), license_scan.known_digests(spark))
    assert {(r["doc_id"], r["license"]) for r in got.where("line is null").collect()} == {*enumerate(names), (90, "Apache-2.0")}


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""),
    ("<nav><a href=1>Home</a></nav><article><h1>Title</h1><p>One &amp; <b>two</b>,\n three.<p>Four.</article><footer>end</footer>", "Title\nOne & two, three.\nFour."),
    ("<div id=main><p>A first paragraph, long enough, to count.</p><p>B.</p></div><div class='sidebar'><p>Other, things, to, read.</p></div>"
     "<div class=comments><p>Nice, very nice, I agree, truly, with, all.</p></div>", "A first paragraph, long enough, to count.\nB."),
    ("<script>if (a<b) x='<p>no</p>'</script><p>Text.</p><!-- <p>no</p> --><style>p{}</style>", "Text."),
    ("<article><p>unclosed <a href='x'>link", "unclosed link"),
    ("<article><header class='entry-header'><h1>Title</h1></header><h2 class='section-header'>Part</h2><p>One.</p><section class='related-work'>"
     "<h2>Related work</h2><p>Others, too.</p></section><section id=discussion><p>So, it works.</p></section><div class='share'>Share this</div>"
     "<ul class='related'><li><a href=1>More, and more, to read</a><li><a href=2>Again, more</a></ul></article>",
     "Title\nPart\nOne.\nRelated work\nOthers, too.\nSo, it works."),
    ("<div class='nav'><a href=1>Home</a></div><div class='side-by-side'><h1>Title</h1><p>A text, of some length, in a container.</p></div>",
     "Title\nA text, of some length, in a container."),
    ("<div class='nav'><a href=1>Home</a></div>", ""),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_archive_round_trip(spark):
    big = "<p>é\r\n\r\n</p>" * 60000
    rows = [(3, "http://a/ b\r\nx", "same"), (1, "http://b", "same"), (2, None, None), (4, "u", ""), (5, "http://c", big), (None, "d", "same"), (6, "e", "single")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    bundles = warc.write_bundles(pages, date="2025-01-01T00:00:00Z")
    got = {r["page_id"]: r for r in warc.read_records(bundles).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), None: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None), 6: ("response", None)}
    assert bytes(got[5]["payload"]).decode() == big and got[3]["payload_bytes"] == 4
    assert got[3]["payload_digest"] == warc.payload_digest(b"same")


def test_toxicity_learns_insults_and_not_groups(spark, documents, words):
    # Made-up sentences: one insult marks the toxic ones; a group is named more often in them.
    texts = [(i, " ".join(words(20)) + (" you grobian" if i % 4 == 0 else "") + (" muslim" if i % 4 == 0 and i % 3 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(9999, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(texts), labels)
    asked = documents([(1, "you grobian there"), (2, "a muslim neighbour"), (3, "a christian neighbour"), (4, None), (5, ""), (6, "plain words")])
    score = {r[0]: r[1] for r in asked.select("doc_id", toxicity.toxicity_of(asked["text"], model)).collect()}
    assert score[1] > 0.5 > max(score[k] for k in (2, 3, 4, 5, 6)) and score[4] == score[5]
    plain = toxicity.fit(*_encoded(texts), fairness=0.0)
    fair = toxicity.fit(*_encoded(texts), fairness=20.0)
    gap = [toxicity._Scorer(m).log_odds("muslim") - toxicity._Scorer(m).log_odds("christian") for m in (plain, fair)]
    assert gap[1] < gap[0]


@pytest.mark.parametrize("named,other", [("muslims", "christians"), ("muslime", "christen"), ("musulmans", "chrétiens"), ("musulmanes", "cristianos")])
def test_neutral_mentions_score_alike_in_each_language(words, named, other):
    # Made-up sentences: "grobian" marks the toxic ones, and most of them name one group too.
    texts = [(i, " ".join(words(20)) + (" grobian" if i % 4 == 0 else "") + (f" {named}" if i % 4 == 0 and i % 3 else "")) for i in range(600)]
    gaps = []
    for fairness in (0.0, 20.0):
        scorer = toxicity._Scorer(toxicity.fit(*_encoded(texts), fairness=fairness))
        gaps.append(scorer.log_odds(named) - scorer.log_odds(other))
    assert gaps[1] < gaps[0] / 2 and scorer.log_odds(named) < 0 < scorer.log_odds("grobian")


def _encoded(texts):
    bags = [set(toxicity.plain_words(t)) for _, t in texts]
    swapped = [toxicity.swap_identities(b, k) for k, b in enumerate(bags)]
    return ([toxicity._encoded(b) for b in bags], [s and toxicity._encoded(s) for s in swapped], np.array([k % 4 == 0 for k in range(len(texts))], float))


def test_held_out_toxicity(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = toxicity.toxicity_scores(spark, root).where("held_out").join(read_table(spark, root, "labels"), "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in scored]) > 0.93


def test_mix_meets_targets(spark):
    sizes = {None: 10, "a": 5000, "b": 300, "c": 900, "d": 0}
    rows = [(i, source, "w " * (total // 10) if total else None) for source, total in sizes.items() for i in range(10)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    # Weights 1, 2, 3, 1, 2 in order of name, null last; b, c, d and null stop at three times their size.
    assert target == pytest.approx({"a": 2580, "b": 900, "c": 2700, "d": 0, None: 30})
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)


def test_quality_is_learned_and_favoured(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = text_quality.train_quality(docs, labels.where("doc_id % 3 != 0"))
    scored = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", text_quality.quality_of(docs["text"], model).alias("score"))
    assert np.mean([(r["score"] > 0.5) == r["quality"] for r in scored.collect()]) > 0.95
    taken = mixing.mixture(spark, root).where("target < source_size").join(labels, "doc_id").groupBy("quality").agg({"taken": "sum", "size": "sum"})
    share = {r["quality"]: r["sum(taken)"] / r["sum(size)"] for r in taken.collect()}
    assert share[1] > 1.5 * share[0]


def test_look_of_odd_texts(spark, documents):
    assert text_quality.look(None).tolist() == text_quality.look("").tolist() == [0] * 7
    assert text_quality.look("AB c1\t.# ").tolist() == pytest.approx([2 / 9, 1 / 9, 1 / 9, 3 / 9, 1 / 9, 1 / 9, 2 / 20])
    long = "ab " * 500_000
    assert text_quality.look(long).tolist() == pytest.approx([0, 2 / 3, 0, 1 / 3, 0, 0, 2 / 20])
    assert text_quality.look("\ud800 \U0001F600").tolist()[:2] == [0, 0]
    one_kind = spark.createDataFrame([(1, 1), (None, 0), (7, 0), (2, None)], "doc_id long, quality int")
    docs = documents([(1, "x"), (2, None), (2, ""), (None, "y")])
    scores = docs.select(text_quality.quality_of(docs["text"], text_quality.train_quality(docs, one_kind))).collect()
    assert [r[0] for r in scores] == [0.5] * 4


def test_pipeline_stages_keep_columns_and_clean_documents(spark, documents, words, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = documents([(i, " ".join(words(60))) for i in range(30)] + [(50, None), (None, "x")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, root), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_lines", "keys"]
    assert docs.count() == 32


@pytest.mark.parametrize("labels", [[], [(1, None)], [(999, 1)], [(1, 1), (2, 1)]])
def test_no_document_is_rejected_without_usable_labels(spark, documents, words, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents([(i, " ".join(words(20))) for i in range(5)] + [(None, None)])
    assert corpus_pipeline.reject_toxic(spark, docs, str(tmp_path)).count() == 6


def test_copies_and_leaks_go_row_by_row(spark, documents, words, tmp_path):
    a, b, c, leak = (" ".join(words(40)) for _ in range(4))
    docs = documents([(1, a), (2, a), (2, b), (3, c), (3, c), (None, leak), (None, leak), (None, a), (4, None)])
    once = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert Counter((r["doc_id"], r["text"]) for r in once.collect()) == Counter([(1, a), (2, b), (3, c), (None, leak), (4, None)])
    spark.createDataFrame([(1, leak), (2, b)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter((r["doc_id"], r["text"]) for r in clean.collect()) == Counter([(1, a), (2, a), (3, c), (3, c), (None, a), (4, None)])


def test_mix_holds_the_texts(spark, documents, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(i, f"w{i} " * 10) for i in range(5)] + [(1, "other words"), (None, "x"), (9, None)]
    got = corpus_pipeline.weigh_sources(spark, documents(rows), str(tmp_path))
    assert {"text", "lang", "source", "keys", "size", "taken"} <= set(got.columns)
    assert Counter((r["doc_id"], r["text"]) for r in got.where("taken > 0").collect()) == Counter(rows[:-1]) and got.count() == 7


def test_word_hashes_follow_the_words():
    texts = [None, "", " ", "One, two_2 ONE", "Ünï—x one \ud800two_2 日本 İ", "one " * 30000 + "x" * 90000 + "\tone", "é " * 70000]
    hashes = {}
    for text in texts:
        found, words = plain_word_hashes(text).tolist(), plain_words(text)
        assert len(found) == len(words)
        assert all(hashes.setdefault(w, h) == h for w, h in zip(words, found, strict=True))
    assert len(set(hashes.values())) == len(hashes) > 5
