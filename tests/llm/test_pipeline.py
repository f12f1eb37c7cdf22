"""All stages in a row over documents with odd rows and extra columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import sentence

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, digest string, fingerprint long, component_id string, salt int, kept int, item string"


@pytest.fixture
def folder(spark, texts, rng, tmp_path):
    """Tables with copies of every kind; the extra columns are named like
    those that the stages use themselves."""
    item = sentence(rng, 40)
    own, changed = dict(texts), sentence(rng, 4000)
    rows = [*texts, (60, changed), (400, changed.replace(" ", " and ", 1)), (401, f"some words {item} and more"), (None, own[3]), (None, sentence(rng, 30)), (7, own[7])]
    clash = [(i, t, None, None, len(t or ""), "x", None, 5, "c", 3, 0, None) for i, t in rows]
    spark.createDataFrame(clash, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "a b c d e f")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_drop_only_what_they_should(spark, folder, texts):
    own = dict(texts)
    docs, left = corpus_pipeline.documents(spark, folder), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        left[name] = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: (i is None, i))
        assert name == "tokens" or docs.columns == columns
    good, exact, near, clean, tokens = left.values()
    assert not {900, 901, 902} & {*good}  # no text
    assert {*range(61), *range(100, 140), 400, 401} <= {*good}
    copies = {*range(7), *range(100, 140)}  # of seven texts; the first with the most blanks stays
    longest = {min((-len(own[i]), i) for i in copies if own[i].split() == own[n].split())[1] for n in range(7)}
    assert {*good} - {*exact} == copies - longest
    assert {*exact} - {*near} == {400}
    assert {*near} - {*clean} == {401}
    assert tokens == clean and clean.count(None) == 1 and clean.count(7) == 1


def test_no_documents(spark, folder, tmp_path):
    empty = corpus_pipeline.documents(spark, folder).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = corpus_pipeline.written(stage(spark, empty, folder), "stage")
    assert empty.count() == 0 and "ids" in empty.columns
