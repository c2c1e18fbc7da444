"""Deduplication operators against brute force on small made-up texts with odd rows."""

import random
from collections import Counter

import numpy as np

from flowlens.llm import embedding_links, line_dedup, near_duplicates, substring_dedup
from flowlens.llm.components import connected_components


def test_repeated_lines_go_from_every_document(documents):
    notice = "  Read OUR terms\t"
    rows = [(i, f"own line {i}\n{notice if i % 2 else notice.lower()}\n\nrare") for i in range(12)] + [(20, None), (21, ""), (22, notice), (None, notice)]
    rows[3] = (3, rows[3][1].replace("rare", "other"))
    rows = [(i, t if i not in range(5, 12) else t.replace("rare", f"rare {i}")) for i, t in rows]
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    assert len(found) == len(rows)
    assert found[0]["text"] == "own line 0\n\nrare" and found[0]["line_counts"].asDict() == {"n_lines": 4, "n_dropped": 1}
    assert found[22]["text"] == "" and found[None]["line_counts"]["n_dropped"] == 1
    assert found[20]["text"] == found[21]["text"] == "" and found[20]["line_counts"].asDict() == {"n_lines": 1, "n_dropped": 0}
    assert found[0]["n_lines"] == "x" and found[0]["keys"] == 1


def test_full_line_filter_changes_nothing(documents):
    rows = [(i, "\n".join(f"line {i * k % 37}" for k in range(30))) for i in range(40)]
    wide = sorted(map(tuple, line_dedup.repeated_lines(documents(rows)).collect()))
    assert wide and wide == sorted(map(tuple, line_dedup.repeated_lines(documents(rows), filter_bits=1 << 12).collect()))


def test_repeated_runs_equal_brute_force(documents, words):
    shared, draw = words(130), random.Random(5)
    rows = [(0, " ".join(shared))]
    for i in range(1, 25):
        begin, length = draw.randrange(60), draw.choice([49, 50, 51, 70])
        rows.append((i, " ".join(words(draw.randrange(40)) + shared[begin:begin + length] + words(draw.randrange(40)))))
    rows += [(30, None), (31, ""), (32, "short text"), (33, rows[4][1]), (None, rows[0][1])]
    first, want = {}, {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        tokens = (text or "").split()
        gone = set()
        for k in range(len(tokens) - 49):
            if first.setdefault(tuple(tokens[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        want[i] = (" ".join(t for k, t in enumerate(tokens) if k not in gone), len(tokens), len(gone))
    want[None] = (rows[0][1], 130, 0)
    got = substring_dedup.drop_repeated_runs(documents(rows)).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == want
    assert sum(v[2] for v in want.values()) > 500


def test_anchor_cover_aligns_every_pair():
    cover, period = substring_dedup.COVER, substring_dedup.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_near_duplicates_share_a_class(documents, words):
    base, other = words(200), words(200)
    edited = [*base[:100], "new", *base[101:]]
    rows = [(7, " ".join(base)), (3, " ".join(edited)), (9, " ".join(base).upper() + "!"), (4, " ".join(other)), (5, None), (6, ""), (8, "two words"),
            (2, "Two, words"), (None, " ".join(base)), (4, " ".join(other)), (10, " ".join(base[:100] + other[:100]))]
    got = Counter((r["doc_id"], r["class_id"]) for r in near_duplicates.near_duplicate_classes(documents(rows)).collect())
    assert got == Counter([(7, 3), (3, 3), (9, 3), (4, 4), (4, 4), (5, 5), (6, 6), (8, 2), (2, 2), (None, None), (10, 10)])


def test_crowded_near_duplicates_equal_brute_force(documents, words):
    draw, base = random.Random(3), words(120)
    texts = []
    for _ in range(70):  # edits at two places in three: neighbours link, most pairs do not
        tokens = list(base)
        for at in draw.sample([5, 30, 55, 80, 100], draw.randrange(4)):
            tokens[at:at + 4] = words(4)
        texts.append(" ".join(tokens + tokens[:draw.choice([0, 12])]))
    table = documents(list(enumerate(texts)))
    idf = near_duplicates.document_frequencies(table)
    bags = [near_duplicates.weighted_bag(t, idf) for t in texts]
    links = np.array([[a is not b and near_duplicates.weighted_jaccard(a, b) >= 0.8 for b in bags] for a in bags])
    assert (near_duplicates.linked_texts(texts, None, idf, 0.8) == links).all()
    assert (near_duplicates.linked_texts(texts[:30], texts[30:], idf, 0.8) == links[:30, 30:]).all()
    group = np.arange(70)
    for _ in range(70):
        group = np.minimum(group, np.where(links, group, 999).min(axis=1))
    assert 3 < len(set(group)) < 60
    for tile in (512, 7):
        got = near_duplicates.near_duplicate_classes(table, tile=tile).collect()
        assert {r["doc_id"]: r["class_id"] for r in got} == dict(enumerate(group))


def test_near_copies_link_however_many_there_are(documents, words):
    base = words(204)
    rows = [(i, " ".join(base + words(17) if i < 10 else words(200))) for i in range(30)]
    got = near_duplicates.near_duplicate_classes(documents(rows)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: 0 if i < 10 else i for i in range(30)}
    weights = [near_duplicates.document_frequencies(documents(rows * times)) for times in (1, 20)]
    assert np.allclose(*weights)


def test_signatures_agree_as_often_as_texts_are_similar(words):
    tokens, idf = words(400), np.ones(near_duplicates.IDF_BUCKETS, np.float32)
    a = near_duplicates.weighted_bag(" ".join(tokens), idf)
    b = near_duplicates.weighted_bag(" ".join(tokens[60:]), idf)
    same = near_duplicates.signature(*a, draws=2000) == near_duplicates.signature(*b, draws=2000)
    assert abs(same.mean() - near_duplicates.weighted_jaccard(a, b)) < 0.04


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 16))
    vectors = [centres[k % 6] + rng.standard_normal(16) * 0.04 * (k % 4) for k in range(90)]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, rows[0][1], None), (104, [None] + rows[0][1][1:], 0), (105, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.stack([v / np.linalg.norm(v) for v in vectors])
    links = (unit @ unit.T >= 0.98) & (np.arange(90)[:, None] % 2 == np.arange(90) % 2) & ~np.eye(90, dtype=bool)
    group = np.arange(90)
    for _ in range(90):
        group = np.minimum(group, np.where(links, group, 999).min(axis=1))
    want = {k: (int(links[k].sum()), int(group[k])) for k in range(90)} | {k: (0, k) for k in range(100, 106)}
    assert links.sum() > 200
    for tile in (1500, 7):
        got = embedding_links.link_embeddings(table, tile=tile).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want


def test_empty_tables(spark, documents):
    none = documents([(1, "x")]).where("false")
    assert line_dedup.drop_repeated_lines(none).count() == substring_dedup.drop_repeated_runs(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert embedding_links.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_cells_stay_small_and_close_pairs_meet():
    draw = np.random.default_rng(3)
    met = {}
    for count in (20_000, 100_000):
        vectors = draw.standard_normal((count, 64))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        points = embedding_links.points_for(count)
        tables = embedding_links.tables_for(64, points, 0.98)
        sizes = np.unique(embedding_links.lattice_cells(vectors, tables, points), return_counts=True)[1].astype(float)
        met[count] = (sizes * (sizes - 1)).sum() / count
    assert met[20_000] < 5 and met[100_000] < 5  # comparisons for each vector
    near = vectors[:2000] + 0.9 * 0.2 / 8 * draw.standard_normal((2000, 64))
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    close = (near * vectors[:2000]).sum(axis=1) >= 0.98
    cells = [embedding_links.lattice_cells(x[:2000], tables, points)[close] for x in (vectors, near)]
    assert close.sum() > 1000 and (cells[0][:, :, None] == cells[1][:, None, :]).any(axis=(1, 2)).mean() > 0.97


def test_one_rule_picks_the_vector_of_a_repeated_id(spark):
    rows = [(1, [1.0, 0.0], 2), (1, [0.0, 1.0], 1), (2, [0.0, 1.0], 1), (3, [1.0, 0.0], 2)]
    for k in (1, 3):
        got = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(k))
        assert sorted(map(tuple, got.collect())) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]


def test_rows_with_equal_ids_keep_their_own_words(documents, words):
    shared, own = words(60), words(60)
    rows = [(1, " ".join(shared)), (5, " ".join(shared)), (5, " ".join(own)), (5, " ".join(own))]
    got = substring_dedup.drop_repeated_runs(documents(rows)).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(1, 0), (5, 0), (5, 0), (5, 60)]
