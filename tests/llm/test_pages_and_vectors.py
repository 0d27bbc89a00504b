"""Page and vector operators against plain Python over small made-up rows."""

import numpy as np

from vitae.llm import language, url_filter, vector_search


def test_url_verdicts(spark):
    urls = {
        "https://WWW.Example.org/es/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://a.org/x?q#f": ("a.org", "/x", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://essex.net/a": ("essex.net", "/a", None, "allow"),
        "http://sex.net/a": ("sex.net", "/a", None, "block"),
        "http://free.net/a": ("free.net", "/a", None, "allow"),
        "http://free-bets.net": ("free-bets.net", "", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_top_scores(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(0, 0.3, (300, 8)).astype("f4")]
    vectors[7:40] = [vectors[5]] * 33
    vectors[41:45] = [None, [], [None] * 8, [float("nan")] * 8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    real = {i: np.floor(64 * np.array(v)) for i, v in enumerate(vectors) if not 41 <= i < 45}
    expected = set()
    for q in (i for i in real if i % 20 == 0):
        best = sorted((-int(real[q] @ v), i) for i, v in real.items() if i != q)[:20]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in vector_search.top_scores(table).collect()} == expected
    assert vector_search.top_scores(table.limit(0)).count() == 0
    repeated = table.union(table.where("vec_id in (20, 60)"))
    best = {tuple(r) for r in vector_search.top_scores(repeated).where("query_id in (20, 60)").collect()}
    # Each of the two has one more copy among the other's candidates.
    for query, other in ((20, 60), (60, 20)):
        rows = [(-int(real[query] @ v), i) for i, v in real.items() if i != query]
        ranked = sorted([*rows, (-int(real[query] @ real[other]), other)])[:20]
        assert {r for r in best if r[0] == query} == {(query, k + 1, i, -s) for k, (s, i) in enumerate(ranked)}


def test_languages(spark):
    docs = spark.createDataFrame([("en", "the cat and the dog " * 20), ("de", "der hund und die katze " * 20), (None, "x")], "lang string, text string")
    pages = [
        (1, "http://a.net/", '<html lang="en"><p>the dog and the cat sat with the other dog</p>'),
        (2, "http://b.net/", "<p>die katze und der hund und die andere katze</p>"),
        (3, "http://b.net/x", None), (4, None, ""),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.language for r in language.identify_languages(pages, docs).collect()}
    assert (found[1], found[2], found[3]) == ("en", "de", "de") and len(found) == 4
    assert language.identify_languages(pages, docs.limit(0)).count() == 4
    assert language.identify_languages(pages.limit(0), docs).count() == 0


def test_every_labelled_language_counts(spark):
    """Made-up languages, the rarest last, each with one word of its own."""
    names = [f"l{k:03d}" for k in range(230)]
    words = ["".join(chr(97 + k // 26**i % 26) for i in range(2)) * 3 for k in range(230)]
    docs = spark.createDataFrame([(n, f"{w} " * (300 - k)) for k, (n, w) in enumerate(zip(names, words, strict=True))], "lang string, text string")
    pages = spark.createDataFrame([(k, f"http://h{k}.net/", f"<p>{words[k] + ' '}{(words[k] + ' ') * 30}") for k in (0, 100, 229)], "page_id long, url string, html string")
    assert {r.page_id: r.language for r in language.identify_languages(pages, docs).collect()} == {k: names[k] for k in (0, 100, 229)}


def test_language_evidence_leaves_out_the_page_itself(spark):
    docs = spark.createDataFrame([("en", "the cat and the dog " * 20), ("de", "der hund und die katze " * 20)], "lang string, text string")
    html = ["<!--" + "x" * 5000 + "--><html lang='de'><p>die katze und der hund", "<html lang=de><p>die katze und der hund", "<html lang=en><p>the dog and the cat"]
    pages = spark.createDataFrame([(k, f"http://a{k}.s{k}/", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r for r in language.identify_languages(pages, docs).collect()}
    assert [found[k].declared for k in range(3)] == ["de", "de", "en"]
    # By hand: only the two German pages tell about each other, through the declared language.
    languages, shares = language.text_model(docs)
    chances = []
    for text in ("die katze und der hund",) * 2 + ("the dog and the cat",):
        grams = language.trigrams(text)
        score = shares[:, grams].astype(float).mean(axis=1) * len(grams) / 3
        chances.append(np.exp(score - score.max()) / np.exp(score - score.max()).sum())
    overall = (sum(chances) + 1) / (3 + len(languages))
    for k, others in enumerate((chances[1], chances[0], 0 * chances[0])):
        declared = (others + 5 * overall) / (others.sum() + 5)
        joint = chances[k] * overall * declared * overall / overall**2
        assert abs(found[k].confidence - (joint / joint.sum()).max()) < 1e-4
