"""Stages of the corpus pipeline on small made-up documents."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the river and the town", None), (2, "été", None), (3, "12 ###", None), (4, None, "en"), (5, "", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_near_duplicates_are_judged_by_text_not_by_id(spark):
    rows = [(2, "one two three four five", "a"), (1, "one two three four five", "b"), (None, "one two three four five", "c"),
            (3, "a river runs by the old town", "d"), (3, "nothing here is like the others at all", "e"),
            (None, "light falls on a stone house", "f"), (None, "light falls on a stone house", "f")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.lang for r in kept.collect()) == ["b", "d", "e", "f"]


def test_leaks_go_without_an_id_too(spark, tmp_path):
    item = "which of these rivers is the longest one in the whole world"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} then", "a"), (None, "a clean text", "b"), (4, f"{item}", "c"), (4, "another clean text", "d")]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(r.lang for r in kept.collect()) == ["b", "d"]


# columns named like what the operators make
CLASHING = "doc_id long, text string, lang string, score int, lang_pred int, spans int, n_lines int, n_dropped int, " \
           "key int, check int, row int, n_chars long"


def _clashing(spark, rows):
    return spark.createDataFrame([(i, text, lang, 1, 2, 3, 4, 5, 6, 7, 8, 0) for i, text, lang in rows], CLASHING)


@pytest.fixture
def benchmark(spark, tmp_path):
    spark.createDataFrame([(1, "which of these rivers is the longest one in the whole world")],
                          "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_filtering_stages_leave_other_columns_alone(spark, benchmark):
    docs = _clashing(spark, [(1, "the river and the town\nclosing line", "en"), (2, "light on the stone\nClosing line ", "en")])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, benchmark)
        assert got.columns == docs.columns, name
        assert [tuple(r)[3:11] for r in got.collect()] == [(1, 2, 3, 4, 5, 6, 7, 8)] * 2, name
        none = stage(spark, docs.where("false"), benchmark)
        assert none.columns == docs.columns and none.count() == 0, name


def test_repeated_lines_go_and_characters_are_counted(spark):
    docs = _clashing(spark, [(1, "the river\nclosing line", "en"), (2, "light\nClosing line ", "en"), (3, None, "en"),
                             (None, "closing line", None)])
    got = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in got), key=repr) == sorted(
        [(1, "the river\nclosing line", 22), (2, "light", 5), (3, None, None), (None, "closing line", 12)], key=repr)


def test_whole_run(spark, benchmark, tmp_path):
    rows = [(1, "the river and the town\nclosing line", "en"), (2, "light on the stone house\nclosing line", "en"),
            (3, "so which of these rivers is the longest one in the whole world", "en"), (4, None, "en"),
            (5, "the river and the town", "en")]
    _clashing(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, benchmark).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 5]
    assert len({r.sequence_id for r in got}) == 1
    _clashing(spark, []).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, benchmark).count() == 0
