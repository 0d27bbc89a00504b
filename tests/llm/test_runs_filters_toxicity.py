"""Periodic runs, the filter audit and toxicity against plain Python over small made-up texts."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from vitae.llm import filter_audit, periodic_runs, toxicity

SCHEMA = "doc_id long, text string, source string, runs string, toxic string"


def table(spark, rows):
    return spark.createDataFrame([(i, text, source, "clash", "clash") for i, text, source in rows], SCHEMA).repartition(3)


def runs_by_period(words, min_length, min_exponent):
    """Every run, by trying each period at each place."""
    found = []
    for q in range(1, len(words)):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            shorter = any(all(a == b for a, b in zip(stretch, stretch[d:])) for d in range(1, q))
            if len(stretch) >= max(min_length, min_exponent * q) and not shorter:
                found.append((start, len(stretch), q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts():
    """Made-up words, half of the texts with a phrase repeated to the end."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a " * 9, "é\x0bé\x0cé é é é", "b b " * 7, "x y " * 3000]
    for _ in range(250):
        words = [rng.choice("abcde"[: rng.choice([1, 2, 3, 5])]) for _ in range(rng.randrange(60))]
        if rng.random() < 0.5 and len(words) > 8:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randrange(3, 9)
            words = words[:a] + [words[a + k % p] for k in range(len(words) - a)]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    return texts


@pytest.mark.parametrize(("min_length", "min_exponent"), [(6, 4), (3, 3), (10, 3)])
def test_runs_equal_a_search_by_period(spark, monkeypatch, min_length, min_exponent):
    texts = periodic_texts()
    docs = table(spark, [(k if k % 50 else None, text, None) for k, text in enumerate(texts)] + [(7, texts[7], None)])
    found = periodic_runs.collapse_runs(docs, min_length, min_exponent)
    assert found.columns == ["doc_id", "runs", "collapsed"]
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    assert sum(r.doc_id is None for r in rows) == 6
    for row in rows:
        if row.doc_id is None or len(texts[row.doc_id] or "") > 5000:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = runs_by_period(words, min_length, min_exponent)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert {tuple(map(tuple, r.runs)) for r in rows if r.doc_id == 7} == {((0, 6000, 2),)}


def test_words_are_numbered_alike_in_pieces(monkeypatch):
    text = b" ".join(b"w%d" % (k % 37) for k in range(500))
    whole = periodic_runs.number_words(text, {})
    monkeypatch.setattr(periodic_runs, "PIECE", 16)
    assert periodic_runs.number_words(text, {}).tolist() == whole.tolist()


def test_runs_of_an_empty_table_and_refused_settings(spark):
    assert periodic_runs.collapse_runs(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(table(spark, []), min_exponent=2)


def test_filter_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(3)
    words = [f"{rng.choice('abcXY')}{k}" for k in range(90)]
    texts = [None, "", " ", "A B C", "#", "é" * 10] + [" ".join(rng.choice(words) for _ in range(rng.choice([20, 60, 200]))) + rng.choice(["", "", " $"]) for _ in range(40)]
    rows = [(k, rng.choice(texts), rng.choice([None, "", "s1", "s2"])) for k in range(160)]
    rows += [(None, texts[8], "s1"), (None, "only here", "s1"), rows[0], rows[0]]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 160, 2)] + [(4, 1, 1), (4, 0, 0)]
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)

    def fails(doc_id, text):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        repeated = text in first and (doc_id is None or first[text] < doc_id)
        tests = (len(found) < 50, 100 * len(set(found)) < 65 * len(found), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text), repeated)
        return {name for name, failed in zip("ABCDE", tests) if failed}

    expected, worth = Counter(), Counter()
    for doc_id, text, source in rows:
        failed, part = fails(doc_id, text), source or ""
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                key = (part, "".join(order), step)
                removed = not gone and name in failed
                expected[key, "redundant"] += gone and name in failed
                gone |= removed
                expected[key, "kept"] += not gone
                expected[key, "removed"] += removed
                expected[key, "unique_fails"] += failed == {name}
                expected[key, "good_lost"] += removed and doc_id in good
                expected[key, "toxic_lost"] += removed and doc_id in toxic
                worth[part, name] += removed
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table(spark, rows), labels).collect()
    assert len(found) == 3 * 120 * 5
    for r in found:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == expected[(r.part, r.filter_order, r.step), name], (name, r)
        assert r.shapley == worth[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit_filters(table(spark, []), labels).count() == 0


@pytest.fixture(scope="module")
def labelled_texts():
    """Made-up words; every fourth text holds some of six invented insults."""
    rng = random.Random(9)
    syllables = ["ta", "re", "no", "li", "su", "ke", "mo", "ri"]
    insults = ["grobnik", "snarfle", "wumpert", "zoddling", "quibblo", "fnordish"]
    found = []
    for k in range(900):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(rng.randrange(30, 150))]
        if k % 4 == 0:
            words += rng.choices(insults, k=4)
            rng.shuffle(words)
        found.append((k, " ".join(words), int(k % 4 == 0)))
    return found


def test_toxicity_is_found_in_documents_without_labels(spark, labelled_texts):
    odd = [(1000, None, "s"), (1001, "", "s"), (None, "ta re no", "s"), (1002, "GROBNIK ta snarfle " * 20000, "s"), (5, labelled_texts[5][1], "s")]
    docs = table(spark, [(k, text, None) for k, text, _ in labelled_texts] + odd)
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in labelled_texts if k % 3] + [(1, None), (2000, 1)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == len(labelled_texts) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    judged = {r.doc_id: r.predicted for r in rows}
    held_out = [(toxic, judged[k]) for k, _, toxic in labelled_texts if k % 3 == 0]
    caught = [p for toxic, p in held_out if toxic]
    false = [p for toxic, p in held_out if not toxic]
    assert sum(caught) / len(caught) > 0.95 and sum(false) / len(false) < 0.03
    assert (judged[1000], judged[1001], judged[1002]) == (0, 0, 1)
    assert len({r.score for r in rows if r.doc_id == 5}) == 1


def test_toxicity_without_enough_labels_is_their_share(spark):
    docs = table(spark, [(1, "a b", None), (2, "c", None)])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, labels).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(table(spark, []), labels).count() == 0
