"""The jobs over a folder of tables, and the stages of the pipeline, against plain versions on small odd tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from transitflow.llm import jobs, joins

WORDS = [f"word{i}" for i in range(300)]
#: Neighbours of this id are the same number once they are doubles.
LONG_ID = 1152921504606846977
BENCHMARK = [("b1", " ".join(WORDS[:15])), ("b2", "Short item"), (None, None)]
MENU = "Share this page"


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def made_up_documents():
    """Long ids next to a null one, repeated ids with other texts, copies, odd texts, and names that the code uses too."""
    rng = random.Random(8)
    passage = prose(rng, 45)
    texts = [(LONG_ID + i, f"{prose(rng, 30)}\n{MENU}\n{passage if i % 4 == 0 else ''}") for i in range(12)]
    texts += [(7, prose(rng, 40)), (7, f"x {BENCHMARK[0][1]} y"), (None, f"see {BENCHMARK[0][1]}"), (None, prose(rng, 40)),
              (8, None), (9, ""), (10, "a short ITEM, short item"), (10, "a short ITEM, short item")]
    return [(doc_id, text, "en", f"site{i % 9}", len(text or ""), "a", "b", "c", "d")
            for i, (doc_id, text) in enumerate(texts)]


SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint,"
          " removed_lines string, toxicity string, row_key string, key string")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(r[0], i % 2, 0) for i, r in enumerate(rows)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def found(rows):
    return sorted(map(tuple, rows.collect()), key=str)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", [jobs.run_quality_scores, jobs.run_toxicity_scores])
def test_scores_keep_ids_and_folds(spark, root, job):
    rows = job(spark, root).collect()
    assert sorted((r.doc_id for r in rows), key=str) == sorted((r[0] for r in made_up_documents()), key=str)
    threshold = 0.3 if job is jobs.run_quality_scores else 0.5
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= threshold)
        if row.doc_id is not None:
            assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)


def test_benchmark_matches_equal_a_search_through_all_words(spark, root):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    windows = [(item, w[i:i + 10]) for item, text in BENCHMARK for w in [words(text)] if w for i in range(max(len(w) - 9, 1))]
    expected = []
    for doc_id, text, *_ in made_up_documents():
        own, hit, items = words(text), set(), set()
        for item, window in windows:
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    items.add(item)
        expected.append((doc_id, len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert found(jobs.run_benchmark_matches(spark, root)) == sorted(expected, key=str)


def test_repeated_passages_equal_a_count_of_all_windows(spark, root):
    split = [(doc_id, (text or "").split()) for doc_id, text, *_ in made_up_documents()]
    counts = Counter(tuple(w[i:i + 35]) for _, w in split for i in range(len(w) - 34))
    expected = []
    for doc_id, w in split:
        gone = {i + k for i in range(len(w) - 34) if counts[tuple(w[i:i + 35])] > 1 for k in range(35)}
        expected.append((doc_id, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    assert found(jobs.run_repeated_passages(spark, root)) == sorted(expected, key=str)


@pytest.mark.parametrize("hot_keys", [joins.HOT_KEYS, 1])
def test_shared_lines_equal_a_count_of_sites(spark, root, monkeypatch, hot_keys):
    monkeypatch.setattr(joins, "HOT_KEYS", hot_keys)
    rows = made_up_documents()
    first = min(r[0] for r in rows if r[1] and MENU in r[1])
    expected = []
    for doc_id, text, *_ in rows:
        shared = text is not None and MENU in text and doc_id != first
        expected.append((doc_id, text.replace(f"{MENU}\n", "") if shared else text, int(shared)))
    cleaned = found(jobs.run_shared_lines(spark, root))
    assert [r for r in cleaned if r[0] != first] == sorted((r for r in expected if r[0] != first), key=str)


def test_lines_far_above_the_threshold_need_no_exact_count(spark):
    rows = [(i, f"own text {i}\n{MENU}", f"site{i}") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert {r.doc_id: r.removed_lines for r in pipeline.remove_shared_lines(table).collect()} == {i: int(i > 0) for i in range(40)}


def test_near_duplicates_keep_long_ids(spark, root):
    rows = jobs.run_near_duplicates(spark, root).collect()
    assert sorted((r.doc_id for r in rows), key=str) == sorted((r[0] for r in made_up_documents()), key=str)
    component = {r.doc_id: r.component_id for r in rows}
    assert component[8] == component[9] == 8 and component[LONG_ID] == LONG_ID


def test_benchmark_stage_removes_just_the_rows_with_a_passage(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    kept = pipeline.drop_benchmark_passages(spark, documents, root)
    expected = [r for r in made_up_documents() if BENCHMARK[0][1] not in (r[1] or "") and "short" not in (r[1] or "")]
    assert kept.schema == documents.schema and found(kept) == sorted(expected, key=str)


def test_toxic_stage_keeps_clean_rows_and_all_columns(spark, tmp_path):
    rng = random.Random(1)  # made up: every third text holds an invented insult
    rows = [(i, prose(rng, 30) + (" blorptwit" if i % 3 == 0 else ""), "mine") for i in range(300)] + [(None, "blorptwit " + prose(rng, 9), "mine"), (None, None, "mine")]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxicity string")
    assert found(pipeline.drop_toxic(spark, table, str(tmp_path))) == sorted((r for r in rows if "blorptwit" not in (r[1] or "")), key=str)


def test_line_stage_updates_lengths_and_keeps_columns(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    kept = pipeline.drop_shared_lines(spark, documents, root)
    assert kept.columns == documents.columns and kept.where("length(text) <> n_chars").isEmpty() and kept.count() == documents.count()


def test_the_whole_pipeline_keeps_one_clean_copy_of_each_text(spark, root):
    rows = pipeline.run(spark, root).collect()
    texts = [r.text for r in rows]
    assert len(texts) == len({t or "" for t in texts}) and not any(BENCHMARK[0][1] in (t or "") for t in texts)
    assert sum(MENU in (t or "") for t in texts) == 1 and {r.doc_id for r in rows} >= {LONG_ID + i for i in range(12)} | {7, None}
    assert all(len(r.piece_ids) > 4 for r in rows) and spark.range(1).select(F.lit(1)).count() == 1


def test_empty_tables_go_through_every_stage(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet").where("false")
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents, root).count() == 0
