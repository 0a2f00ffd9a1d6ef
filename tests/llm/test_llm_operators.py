"""The training-data operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import chat, html_text, mixing, pieces, quality, repeats, secrets, shingle_join, vector_dedup, vector_search

DOCS = "doc_id long, text string, source string, id string, copy_of string, label int"


def texts(n=60, seed=3):
    """Short texts with exact and near copies, repeated words, nulls, blanks and one long text."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))

    rows = [" ".join(word() for _ in range(rng.randint(3, 80))) for _ in range(n)]
    for i in range(0, n, 5):
        words = rows[i].split()
        words[rng.randrange(len(words))] = "changed"
        rows += [rows[i], " ".join(words)]
    return [*rows, None, "", "  \n ", "one", "one", " ".join(["same"] * 300), "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", "y", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text, size=5):
    words = (text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_jaccard_join_equals_brute_force(docs, no_docs):
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    near = defaultdict(set)
    for a in sets:
        for b in sets:
            if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                near[a].add(b)
    rows = {r.doc_id: r for r in shingle_join.jaccard_join(docs).collect()}
    assert {i: r.n_links for i, r in rows.items()} == {i: len(near[i]) for i in sets}
    assert all(rows[a].class_id == rows[b].class_id for a in near for b in near[a])
    assert all(r.kept == (r.class_id == i) for i, r in rows.items())
    assert shingle_join.jaccard_join(no_docs).count() == 0


def test_prefix_is_shortened_to_the_recall():
    length = shingle_join.prefix_length(0.8, 32, 16, 0.99)
    assert 1 - (1 - 0.8**length) ** 32 >= 0.99 > 1 - (1 - 0.8 ** (length + 1)) ** 32


def test_pairs_at_the_least_similarity_are_found(spark):
    rows = []
    for i in range(2000):
        words = [f"{i}w{k}" for k in range(94)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:84] + [f"{i}x{k}" for k in range(10)]))]  # 80 of 100 shingles
    linked = shingle_join.jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).where("n_links = 1").count()
    assert linked >= 0.99 * len(rows)


def test_chained_texts_are_not_all_compared(spark):
    """Each text shares three quarters of its words with the next one, so candidates chain but nothing links."""
    rows = [(i * 7919 % 3001, " ".join(f"w{k}" for k in range(25 * i, 25 * i + 100))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, text string")
    signed = docs.mapInArrow(shingle_join._signatures(5, 32, 8), "id long, set_a long, set_b long, prefixes array<long>")
    tiles = shingle_join._tiles(signed.selectExpr("id", "explode(prefixes) AS prefix"))
    sizes = tiles.groupBy("one", "two").count().toPandas()["count"]
    assert len(sizes) > 500 and (sizes**2).sum() < 30 * len(rows)
    assert shingle_join.jaccard_join(docs, "id").where("n_links > 0").isEmpty()


def test_large_group_of_near_copies(spark):
    """One group larger than a block, in which all texts are similar: every link counts, in whatever task it is found."""
    rows = [(i, " ".join([f"w{k}" for k in range(300)] + [f"x{i}"] * (i > 0))) for i in range(700)]
    got = shingle_join.jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_links, r.class_id) for r in got} == {(699, 0)}


@pytest.mark.parametrize("length", [100, 131])
def test_repeats_equal_brute_force(docs, no_docs, length):
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(b[p : p + length] for b in data.values() for p in range(len(b) - length + 1))
    for r in repeats.remove_repeats(docs, length=length).collect():
        text = data[r.doc_id]
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if seen[text[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        assert bytes(r.kept) == bytes(c for c, g in zip(text, gone, strict=True) if not g)
        assert sum(s.end - s.start for s in r.spans) == sum(gone)
    assert repeats.remove_repeats(no_docs).count() == 0


def vectors(seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[0] + 0.1 * rng.normal(size=(60, 16))
    x[160] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    return [*rows, (300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, [1.0]), (305, [])]


def test_vector_groups_and_search(spark):
    rows = vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    x = np.array([v for _, v in rows[:300]], np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in vector_dedup.cosine_groups(frame).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in range(300, 306))
    assert abs(sum(got[i].n_links for i in range(300)) - links.sum()) <= 0.01 * links.sum()
    assert got[159].component_id == 0 and got[160].component_id == 1

    found = defaultdict(list)
    for r in vector_search.nearest(frame, "vec_id % 20 = 0", k=20).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert sorted(found) == list(range(0, 300, 20)) and all(len(f) == 20 for f in found.values())
    hits = 0
    for q, ids in found.items():
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(ids) & set(np.argsort(-score, kind="stable")[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)
    empty = frame.where("vec_id < 0")
    assert vector_dedup.cosine_groups(empty).count() == 0 and vector_search.nearest(empty, "true").count() == 0
    few = vector_search.nearest(frame.where("vec_id < 4"), "vec_id = 0").collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]


def test_an_overlong_vector_leaves_the_others_in(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {r.vec_id: r.n_links for r in vector_dedup.cosine_groups(frame).collect()} == {1: 1, 2: 1, 3: 0, 4: 0}
    assert [r.vec_id for r in vector_search.nearest(frame, "vec_id = 1").orderBy("rank").collect()] == [2, 3]


def test_pieces_are_lossless_and_repeatable(spark, docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = ["  a  b\nc é 日 ▁x \x00 🎉", " ", "▁▁ ▁", "a ", "\n\n a"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id long, text string"))
    coded = pieces.with_pieces(rows, model)
    first = {r.doc_id: r for r in coded.withColumn("again", pieces.decode(spark, F.col("pieces"), model)).collect()}
    assert all(r.again == r.text for r in first.values())
    second = {r.doc_id: r.pieces for r in pieces.with_pieces(rows.repartition(7), model).collect()}
    assert second == {i: r.pieces for i, r in first.items()}


def test_mixing_stays_within_a_block(docs, no_docs):
    weights = {"s0": 5.0, "s1": 2.0, "s2": 1.0, None: 2.0}
    order = mixing.mixing_order(docs, weights, block=2).orderBy("position").collect()
    assert sorted(r.doc_id for r in order) == sorted(r.doc_id for r in docs.collect())
    share = {s: w / 10 for s, w in weights.items()}
    total, seen = Counter(r.source for r in order), Counter()
    for n, r in enumerate(order, 1):
        seen[r.source] += 1
        if n % 2 == 0:
            assert all(abs(seen[s] - share[s] * n) < 2 + 1e-9 for s in weights)
        if seen[r.source] >= total[r.source] - 2:
            break
    assert mixing.mixed(docs, weights).count() == docs.count()
    assert mixing.mixing_order(no_docs, {}).count() == 0


def test_long_mixes_keep_to_the_given_weights(spark):
    docs = spark.range(100_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'large', concat('s', id % 19)) AS source")
    weights = mixing.flattened_weights(docs)
    order = mixing.mixing_order(docs, weights, block=4).orderBy("position").toPandas()
    assert order["doc_id"].nunique() == len(order) == 100_000
    sources = order["source"].to_numpy()[::4]
    first_end = min(np.flatnonzero(sources == s)[-1] for s in weights)
    for s, w in weights.items():
        ahead = np.cumsum(sources[:first_end] == s) - w / sum(weights.values()) * np.arange(1, first_end + 1)
        assert np.abs(ahead).max() < 1 + 1e-6


def test_secrets(spark):
    rows = ["password = 'abc123XYZ' and AKIA" + "A1" * 8, "token=ab", "id " + "0123456789abcdef" * 2, None, "", "ToKeN: secret=abcdef é"]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, rows[r.doc_id][s.start : s.end]) for s in r.s] for r in frame.select("doc_id", secrets.secret_spans(F.col("text"), None).alias("s")).collect()}
    assert got[0] == [("assign", "password = 'abc123XYZ"), ("access", "AKIA" + "A1" * 8)]
    assert got[1] == got[3] == got[4] == [] and [k for k, _ in got[2]] == ["hex"]
    assert got[5] == [("assign", "ToKeN: secret=abcdef")]
    clean = [r[0] for r in frame.select(secrets.redacted(F.col("text"), None)).collect()]
    assert clean[0] == "[secret]' and [secret]" and clean[3] is None and clean[1] == "token=ab"


def test_detector_learns_labelled_findings():
    rng = random.Random(1)

    def key():
        return "".join(rng.choice("0123456789abcdefXYZ") for _ in range(32))

    rows = [(f"key {key()} end", True) for _ in range(120)] + [(f"see www.site{i}.example.page{i}.html now", False) for i in range(120)]
    x = np.array([secrets.window(t, *secrets.candidates(t)[0]) for t, _ in rows])
    y = np.array([label for _, label in rows])
    model = secrets.fit_detector(x, y)
    assert ((secrets.probability(model, x) >= model["threshold"]) == y).mean() > 0.95
    assert secrets.fit_detector(x[:120], y[:120]) is None


def test_a_key_at_the_end_of_a_long_address_is_found(spark):
    rng = random.Random(2)

    def key():  # made up for the test
        return "".join(rng.choice("0123456789abcdefXYZ") for _ in range(24))

    path = "//hooks.example.page/services/archive/index/of/pages/2024/"
    ends = [(end, label) for i in range(150) for end, label in ((key(), True), (f"some-site-page{i}.html", False))]
    rows = [(f"see {path[-rng.randrange(1, 25):]}{end} now", label) for end, label in ends]
    x = np.array([secrets.window(t, *secrets.candidates(t)[0]) for t, _ in rows])
    model = secrets.fit_detector(x, np.array([label for _, label in rows]))
    texts = [f"see {path}{key()} now", f"see {path}some-site-page7.html now"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in frame.select(secrets.redacted(F.col("text"), model)).collect()] == ["see [secret] now", texts[1]]


def test_detector_learns_from_every_window(spark, monkeypatch):
    rng = random.Random(5)

    def key():  # made up for the test
        return "".join(rng.choice("0123456789abcdefXYZ") for _ in range(24))

    names = ["page7." + "".join(rng.choice("pP7_") for _ in range(14)) for _ in range(21_000)]
    texts = [" ".join([*names[i : i + 100], f"password={key()}"]) for i in range(0, len(names), 100)]
    docs = spark.createDataFrame([(t,) for t in [*texts, texts[0], None, ""]], "text string").repartition(5)
    windows = {(secret, x.astype(np.uint8).tobytes()) for t in texts for secret, x in secrets.labelled_windows(t)}
    x = np.array([np.frombuffer(w, np.uint8) for _, w in windows]).astype(np.int64)
    y = np.array([secret for secret, _ in windows])
    assert (~y).sum() > 20_000

    with monkeypatch.context() as patch:
        patch.setattr(secrets, "_fit", lambda total, *_: total(lambda x, y, apart: np.array([len(x), y.sum(), *x.sum(axis=0)])))
        assert secrets.learned_detector(docs).tolist() == [len(x), y.sum(), *x.sum(axis=0)]

    model = secrets.learned_detector(docs.limit(40))
    assert ((secrets.probability(model, x) >= model["threshold"]) == y).mean() > 0.95
    assert secrets.learned_detector(docs.where("text = ''")) is None and secrets.learned_detector(docs.limit(0)) is None


def test_threshold_keeps_the_recall_of_findings_that_look_alike():
    x = np.zeros((600, secrets.WIDTH), np.int64)
    y = np.arange(600) % 6 == 0
    model = secrets.fit_detector(x, y)
    assert (secrets.probability(model, x[y]) >= model["threshold"]).mean() >= 0.98 and model["threshold"] < 0.5


def test_quality_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    from cairn.llm import queries

    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = [r.predicted == r.quality for r in rows]
    assert np.mean(right) > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_quality_of_odd_texts(docs, no_docs):
    blank = quality.fit_quality(no_docs, no_docs)
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), blank)).collect()} == {0.5}
    assert no_docs.select(quality.quality_score(F.col("text"), blank)).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="nav-open"><nav>menu</nav><div class="cookie notice">ok?</div>
<%s><h1>Head &amp; tail</h1><p>One <b>two<br>three</b>&nbsp;four<p>five<div class="ad">buy</div><form>f</form><script>"</p>"</script></%s>
<section id="comments"><p>first!</p></section><footer>end</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "http://a.example/1", PAGE % ("article", "article")), (2, "http://a.example/2", PAGE % ("article", "article")),
            (3, "http://b.example/", PAGE % ("div", "div")), (4, None, None), (5, "odd", ""), (5, "odd", "plain &lt; text")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id, r.text) for r in html_text.main_text(frame).collect())
    text = "Head & tail\nOne two three four\nfive"
    assert got == [(1, text), (2, text), (3, text), (4, ""), (5, ""), (5, "plain < text")]
    assert html_text.main_text(frame.where("page_id < 0")).count() == 0


def test_main_text_keeps_all_slots_and_drops_the_template(spark):
    page = """<body><form id="form1"><div class="top"><p>Our shop sells everything</p></div><div class="content"><div class="intro">Intro %d</div>
    <div class="story"><p>Story %d is <span class="ad">cheap %d</span>long, much longer than its intro<p class="advert">buy %d<li class="comment">nice %d</div></div></form></body>"""
    frame = spark.createDataFrame([(i, "http://c.example/", page % ((i,) * 5)) for i in range(4)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(frame).collect()}
    assert got == {i: f"Intro {i}\nStory {i} is long, much longer than its intro" for i in range(4)}


def test_chats_read_back(spark):
    rows = [(1, 2, "assistant", r"a\l<b> </turn>"), (1, 1, "user", None), (1, 3, "assistant", "\\"), (1, 4, "user<", "<next>"),
            (2, None, None, "x"), (2, None, None, "x"), (None, 1, "assistant", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.format_chats(frame).select("*", chat.read_turns(F.col("formatted")).alias("t"), chat.learned_text(F.col("segments")).alias("l"))
    got = {r.conv_id: r for r in done.collect()}
    assert [tuple(t) for t in got[1].t] == [("user", ""), ("assistant", r"a\l<b> </turn>"), ("assistant", "\\"), ("user<", "<next>")]
    assert got[1].l == r"a\l<b> </turn>" + "\\" and got[None].l == ""
    assert [tuple(t) for t in got[2].t] == [("", "x"), ("", "x")]
    assert all(r.formatted == "".join(s.text for s in r.segments) for r in got.values())


def test_pipeline(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "pieces"] and 0 < out.count() < docs.count()
    assert out.where("text rlike 'password=[0-9a-f]{6}'").count() == 0
    assert out.select("doc_id").distinct().count() == out.count()


def test_documents_with_repeated_or_missing_ids_are_kept_once(spark):
    import corpus_pipeline

    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(1, a), (1, a), (None, a), (2, a + " more"), (None, b), (None, b), (3, "other words"), (3, "not the same at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.different_documents(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, b), (1, a), (3, "not the same at all"), (3, "other words")]


def test_search_in_split_buckets(spark, monkeypatch):
    """Blocks of eight rows split both the vectors and the queries of nearly every bucket; the answers must not change."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 8))
    rows = [(i, (centres[i % 3] + 0.2 * rng.normal(size=8)).tolist()) for i in range(300)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = vector_search.nearest(frame, "vec_id % 2 = 0", k=5).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(vector_search, "BLOCK", 8)
    assert vector_search.nearest(frame, "vec_id % 2 = 0", k=5).orderBy("query_id", "rank").collect() == whole
    assert len(whole) == 150 * 5
