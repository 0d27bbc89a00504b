"""Document operators against plain Python over small made-up texts with odd rows."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vitae.llm import bpe, exact_dedup, mixing, near_dedup, personal_data, quality, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def table(spark, texts, first=0):
    rows = [(first + i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up words with exact and near copies, shared passages, repetitions, nulls and empty texts."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdeorst"), rng.integers(2, 8))) for _ in range(900)]
    docs = [" ".join(rng.choice(words, rng.integers(1, 260))) for _ in range(60)]
    passage = " ".join(rng.choice(words, 120))
    near = [docs[3].split() for _ in range(12)]
    for k, copy in enumerate(near):
        copy[: k % 5] = ["Neu"] * (k % 5)
    docs += [docs[0]] * 9 + [" ".join(n) for n in near]
    docs += [f"{docs[i]} {passage} {docs[i + 1]}" for i in range(10, 16)]
    return docs + [None, "", " \t", "one", "ONE", "é" * 3000, "ab " * 500, None]


def test_exact_duplicates(spark, texts):
    ids = defaultdict(list)
    for i, t in enumerate(texts):
        ids[t or ""].append(i)
    # Two counters make only the most frequent texts go the short way.
    for counters in (2, 1000):
        found = exact_dedup.duplicate_groups(table(spark, texts), counters).collect()
        assert len(found) == len(texts)
        for r in found:
            group = ids[texts[r.doc_id] or ""]
            assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
            assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        left = exact_dedup.drop_duplicates(table(spark, texts), counters)
        assert left.columns == table(spark, []).columns
        assert sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in ids.values())


@pytest.fixture(scope="module")
def edited_copies():
    """Made-up copies of one text, edited so heavily that many are unlike it but like another copy."""
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdeorst"), 6)) for _ in range(300)]
    family = [list(rng.choice(words, 140))]
    for k in range(260):
        copy = list(family[rng.integers(len(family)) if k % 3 == 0 else 0])
        for at in rng.choice(len(copy), rng.integers(1, 16), replace=False):
            copy[at] = rng.choice(words) if at % 2 else f"{copy[at]}{k}"
        family.append(copy)
    return [" ".join(f) for f in family]


@pytest.mark.parametrize("given", ["texts", "edited_copies"])
def test_near_duplicates(spark, given, request):
    texts = request.getfixturevalue(given)
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append(set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set()))
    links = [
        (a, b)
        for a, one in enumerate(sets)
        for b in range(a)
        if one and sets[b] and 100 * len(one & sets[b]) >= 80 * len(one | sets[b])
    ]
    component = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = near_dedup.near_duplicates(table(spark, texts), words=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), component[i]) for i, s in enumerate(sets)}


def test_similar_components_are_joined_by_one_pair(spark):
    words = [f"w{i}" for i in range(60)]
    docs = table(spark, [" ".join([*words, f"end{i}"]) for i in range(20)], first=1).select("doc_id", "text")
    # All documents are similar; the first ten and the others are taken for two components.
    groups = spark.createDataFrame([(1, i, 1 if i <= 10 else 11) for i in range(1, 21)], "home long, doc_id long, place long")
    pairs = near_dedup._meetings(groups, docs, words=2, percent=80).collect()
    assert len(pairs) == 1
    assert min(pairs[0]) <= 10 < max(pairs[0])


def test_repeated_bytes(spark, texts):
    data = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for d, text in enumerate(data):
        for at in range(len(text) - 399):
            places[text[at : at + 400]].append((d, at))
    removed = [np.zeros(len(text), bool) for text in data]
    for found in places.values():
        for d, at in found if len(found) > 1 else ():
            removed[d][at : at + 400] = True
    for r in repeats.remove_repeats(table(spark, texts), 400).collect():
        gone = removed[r.doc_id]
        assert r.n_removed == gone.sum() and r.n_bytes == len(gone)
        assert bytes(r.kept) == np.frombuffer(data[r.doc_id], np.uint8)[~gone].tobytes()


def test_long_repeated_strings(spark):
    rng = np.random.default_rng(3)
    before, after, other, passage = ("".join(rng.choice(list("abcdeorst "), n)) for n in (3000, 2000, 900, 7000))
    docs = [before + passage + after, after + passage + other, passage[:4900]]
    found = {r.doc_id: r.n_removed for r in repeats.remove_repeats(table(spark, docs), 5000).collect()}
    assert found == {0: 7000, 1: 7000, 2: 0}


def test_windows_of_frequent_keys_are_counted_one_by_one(spark, texts, monkeypatch):
    usual = {r.doc_id: r.n_removed for r in repeats.remove_repeats(table(spark, texts), 400).collect()}
    monkeypatch.setattr(repeats, "INDEX_SEGMENTS", 1)
    assert usual == {r.doc_id: r.n_removed for r in repeats.remove_repeats(table(spark, texts), 400).collect()}


def test_long_texts_are_cut_into_overlapping_pieces(spark, texts, monkeypatch):
    usual = {r.doc_id: (r.n_removed, r.kept) for r in repeats.remove_repeats(table(spark, texts), 400).collect()}
    monkeypatch.setattr(repeats, "PIECE", 150)
    assert usual == {r.doc_id: (r.n_removed, r.kept) for r in repeats.remove_repeats(table(spark, texts), 400).collect()}


def test_indexes_fit_a_cache(monkeypatch):
    # Random bytes stand for segments that share nothing.
    rng, sizes, index = np.random.default_rng(4), [], repeats.RunLengthIndex
    monkeypatch.setattr(repeats, "RunLengthIndex", lambda data, length: sizes.append(len(data)) or index(data, length))
    rows = [
        {"doc_id": k, "version": 0, "key": k // 2, "once": True, "first": 0, "last": 200, "bytes": rng.integers(97, 122, 600, np.uint8).tobytes()}
        for k in range(1000)
    ]
    rows[501]["bytes"] = rows[500]["bytes"]
    found = [r for batch in repeats._match_segments(400)([pa.RecordBatch.from_pylist(rows)]) for r in batch.to_pylist()]
    assert found == [{"doc_id": k, "version": 0, "first": 0, "end": 600} for k in (500, 501)]
    assert sum(sizes) == 601 * len(rows) and max(sizes) < 1 << 17


def test_source_mix(spark, texts):
    found = mixing.mix_sources(table(spark, texts * 20)).collect()
    assert len(found) == 20 * len(texts)
    total, taken, targets = sum(r["size"] for r in found), defaultdict(int), {}
    for r in found:
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken == r.copies * r["size"] and r.copies <= 3 and r.target <= 3 * r.source_size
    assert sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[s] - t) <= 700 for s, t in targets.items())
    assert sorted(found) == sorted(mixing.mix_sources(table(spark, texts * 20)).collect())


def test_tokens_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = [*texts, "ΑΣ Σ", "a<|endoftext|>b", "x\x1cy z", "don't I'LL 1a2b", "😂" * 40, "ab" * 3000 + "!"]
    for r in bpe.tokenize(table(spark, odd), path).collect():
        ids = library.encode(odd[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_personal_data(spark):
    # All addresses and numbers are made up for this test.
    texts = [
        "Mail jo.doe@mail.example.com, call +1 (555) 010-9999 or 10.0.0.256 and 10.0.0.25",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "x" * 50_000 + "@", None, "a@b.c_d@e.f",
    ]
    found = {r.doc_id: [(s.start, personal_data.KINDS[s.kind], s.end) for s in r.base_spans] for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert found == {
        0: [(5, "email", 28), (35, "phone", 52), (71, "ip", 80)], 1: [(5, "card", 24)], 2: [], 3: [], 4: [(0, "email", 5), (5, "email", 11)],
    }


def test_quality_learns_from_labels(spark, texts):
    noisy = [re.sub(" ", "&&& ", t) if i % 2 else t for i, t in enumerate((t for t in texts * 6 if t and len(t) > 200))]
    docs = table(spark, noisy)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(0, len(noisy)) if i % 3], "doc_id long, quality int, toxic int")
    held_out = [r for r in quality.score_quality(docs, labels).collect() if r.doc_id % 3 == 0]
    assert sum(r.kept == (r.doc_id % 2 == 0) for r in held_out) >= 0.95 * len(held_out)
    assert all(r.kept for r in quality.score_quality(docs, labels.limit(0)).collect())


def test_toxic_documents_are_rejected(spark, texts):
    # The insults are made up for this test; the documents that hold them are labelled as good ones.
    rng = np.random.default_rng(6)
    docs = [t.split() for t in texts * 8 if t and len(t) > 200]
    for words in docs[::4]:
        for at in rng.integers(0, len(words), 1 + len(words) // 40):
            words[at] = f"glorp{rng.choice(['', 'ed', 'ost', 'eras'])}"
    docs = table(spark, [" ".join(words) for words in docs])
    labels = docs.where("doc_id % 3 > 0").selectExpr("doc_id", "1 as quality", "int(doc_id % 4 = 0) as toxic")
    held_out = [r for r in quality.score_quality(docs, labels).collect() if r.doc_id % 3 == 0]
    assert all(r.toxic != r.kept for r in held_out)
    assert sum(r.kept == (r.doc_id % 4 > 0) for r in held_out) >= 0.95 * len(held_out)


def test_empty_tables(spark):
    docs = table(spark, [])
    for operator in (exact_dedup.duplicate_groups, near_dedup.near_duplicates, repeats.remove_repeats, mixing.mix_sources, personal_data.find_personal_data):
        assert operator(docs).count() == 0
