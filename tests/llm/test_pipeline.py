"""Each pipeline stage, and the whole pipeline, on small made-up tables with odd rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with copies, near copies, missing ids, missing texts and a repeated row."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeorst", k=rng.randrange(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(20, 90))) for _ in range(60)]
    rows = [(k, text, "en", f"s{k % 3}", len(text)) for k, text in enumerate(texts)]
    rows += [(100, texts[0], "en", "s1", 1), (101, texts[1] + " new", None, None, None), (102, None, None, "s1", None), (103, "", "en", "s2", 0)]
    rows += [(None, f"{texts[k]} {texts[k + 1]}", "en", "s0", 5) for k in range(20, 25)] + [rows[7]]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_stage_takes_odd_rows_and_an_empty_table(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    name, function = corpus_pipeline.STAGES[stage]
    found = function(spark, docs, folder)
    rows = Counter(r.doc_id for r in found.collect())
    if name != "tokenization":
        assert found.columns == docs.columns
    before = Counter(r.doc_id for r in docs.collect())
    if name in ("quality classifier", "tokenization"):
        assert rows == before
    elif name == "exact dedup":
        # The copies with the largest id stay, and one of the two texts without a letter.
        assert rows == before - Counter({0: 1, 7: 1, 102: 1})
    elif name == "near dedup":
        assert before - rows == Counter({100: 1, 101: 1, 103: 0}) + Counter()
    else:
        assert all(rows[k] <= 3 * n for k, n in before.items()) and 0 < rows[None] <= 15
    assert function(spark, docs.limit(0), folder).count() == 0


def test_pipeline_keeps_one_of_each_text_and_encodes_it(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "token_ids", "decoded"} <= set(found.columns)
    ids = {r.doc_id for r in found.collect()}
    assert not {0, 101} & ids and len(ids) > 40
