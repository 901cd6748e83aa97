"""Vector codes equal those of a search through all entries, with exact means, on small and odd tables."""

from __future__ import annotations

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from transitflow.llm import jobs, joins
from transitflow.llm.codes import decode_vectors, encode_vectors, fit_codebooks, nearest_entries

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows, parts=8, size=16, rounds=6, scale=4096):
    """Codes, errors and entries by comparing every part with every entry."""
    kept = [(i, [math.floor(Fraction(x) * scale) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[cut[i][p] for i in range(min(size, len(cut)))] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for vector in cut:
                members[nearest(vector[p], book)[1]].append(vector[p])
            books[p] = [[sum(column) // len(held) for column in zip(*held, strict=True)] if held else entry
                        for held, entry in zip(members, book, strict=True)]
    found = []
    for (i, _, label), vector in zip(kept, cut, strict=True):
        best = [nearest(part, book) for part, book in zip(vector, books, strict=True)]
        found.append((i, "".join(f"{n:02x}" for _, n in best), sum(e for e, _ in best), label))
    return found, books


def made_up_vectors(rng, n, width=16):
    # Made up: clustered values, so that ties, equal parts and unused entries occur.
    rows = [(i * 3, [rng.choice([-1.5, -0.25, 0.0, 0.1, 2.0]) + rng.choice([0, 0, 0.001]) for _ in range(width)], rng.choice([None, 1, 2]))
            for i in range(n)]
    return rows + [rows[0], (-5, None, 1), (-4, [None] * width, 1), (-3, [float("nan")] * width, 1), (-2, [float("inf")] * width, None)]


def test_equal_average_search_finds_the_nearest_entry_and_the_lowest_of_equal_ones():
    rng = np.random.default_rng(3)
    for kind in (np.int64, object):
        for width in (1, 2, 8):
            entries, parts = rng.integers(-4, 5, (16, width)).astype(kind), rng.integers(-6, 7, (300, width)).astype(kind)
            nearest, error = nearest_entries(parts, entries)
            distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=2).astype(np.int64)
            assert nearest.tolist() == distance.argmin(axis=1).tolist()
            assert error.tolist() == distance.min(axis=1).tolist()


def test_codes_of_a_table_equal_brute_force(spark, tmp_path, monkeypatch):
    rows = made_up_vectors(random.Random(1), 150)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, books = brute_force(rows)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = {}
    for _, _, error, label in codes:
        by_label[label] = by_label.get(label, 0) + error
    expected = sorted((i, code, error, by_label[label], digest) for i, code, error, label in codes)
    for hot_keys in (joins.HOT_KEYS, 2):  # the second one joins hot and rare labels in different ways
        monkeypatch.setattr(joins, "HOT_KEYS", hot_keys)
        assert sorted(map(tuple, jobs.run_vector_codes(spark, str(tmp_path)).collect())) == expected


def test_odd_tables_have_defined_codes(spark):
    huge = [(None, [1e300, 0.5], "a"), (1, [-1e300], "b"), (2, [3.0, 1.0], None)]  # made up: beyond 64 bits, short, without an id
    table = spark.createDataFrame(huge, "id bigint, v array<double>, code string")
    books = fit_codebooks(table, parts=2, size=2, rounds=2, id_column="id", vector_column="v")
    rows = {r["id"]: r for r in encode_vectors(table, books, "v").collect()}
    assert set(rows) == {None, 1, 2} and rows[1]["code"] == "0000" and rows[None]["error"] == (1 << 63) - 1
    assert decode_vectors(encode_vectors(table.where("id = 1"), books, "v"), books).first()["vector"][0] == -1e300

    none = table.where("false")
    empty = fit_codebooks(none, id_column="id", vector_column="v")
    assert encode_vectors(none, empty, "v").count() == 0


def test_joined_facts_do_not_depend_on_which_keys_are_hot(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "hot" if i % 2 else f"k{i % 9}" if i % 5 else None) for i in range(200)], "i int, k string")
    facts = rows.where("k is not null and k <> 'k4'").groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("i").alias("top"))
    plain = sorted(map(tuple, rows.join(facts, "k", "left").select("i", "k", "n", "top").collect()))
    for hot_keys in (100, 4):
        monkeypatch.setattr(joins, "HOT_KEYS", hot_keys)
        assert sorted(map(tuple, joins.join_facts(rows, facts, "k", "n", F.xxhash64("i")).select("i", "k", "n", "top").collect())) == plain
