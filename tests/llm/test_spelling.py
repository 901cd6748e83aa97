"""Spelling variants equal those of a comparison of all pairs of words."""

from __future__ import annotations

import random

from transitflow.llm import spelling as sp


def made_up_words(rng, n, letters="abcé"):
    # Made up: few letters and common beginnings, so that many words are one edit apart.
    stems = ["".join(rng.choices(letters, k=rng.randint(6, 12))) for _ in range(n // 4)]
    words = set(stems)
    while len(words) < n:
        stem = rng.choice(stems)
        i = rng.randrange(len(stem) + 1)
        words.add(rng.choice([stem[:i] + rng.choice(letters) + stem[i:], stem[:i] + stem[i + 1:], stem[:i] + rng.choice(letters) + stem[i + 1:]]))
    return sorted(word for word in words if len(word) >= 6)


def brute_force(counts, ratio=5):
    """Forms, roots and numbers of near words, by comparing each word with all others."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))

    forms, found = {}, {}
    for word in counts:
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        forms[word] = others[0][1] if others and -others[0][0] >= ratio * counts[word] else None
        found[word] = len(others)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, found[word], counts.get(forms[word])))
    return rows


def test_one_edit_affects_no_more_grams_than_the_bound():
    rng = random.Random(4)
    for trial in range(300):
        shares = {"".join(rng.choices("ab\x02", k=k)): rng.random() / 2000 for k in (2, 2, 2, 3, 3, 3, 3)}
        word = "".join(rng.choices("ab", k=rng.randint(6, 11)))
        i = rng.randrange(len(word) + 1)
        other = rng.choice([word[:i] + rng.choice("ab") + word[i:], word[:i] + "c" + word[i + 1:]])
        cuts = [(w, sp.cut_word(w, shares)) for w in (word, other)]
        places = [{(g, "<", s) for s, g in grams} | {(g, ">", len(w) - s - len(g)) for s, g in grams} for w, grams in cuts]
        both = places[0] & places[1]
        for w, grams in cuts:
            shared = sum((g, "<", s) in both or (g, ">", len(w) - s - len(g)) in both for s, g in grams)
            assert 0 < len(grams) - sp.affected_grams(grams) <= shared, (trial, word, other)


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    counts = {word: rng.choice([5, 6, 30, 200, 1000]) for word in made_up_words(rng, 700)}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(4)
    expected = brute_force(counts)
    # The second run has long lists, few rows at once, and a larger dictionary of short grams.
    for limits in ({}, {"LIST_WORDS": 20, "TABLE_LETTERS": 8, "HELD_ROWS": 100, "PAIRS": 50, "EXTENDED": 30}):
        for name, value in limits.items():
            monkeypatch.setattr(sp, name, value)
        found = [tuple(row) for row in sp.group_variants(words).collect()]
        assert len(found) == len(counts) and set(found) == expected


def test_words_are_whole_runs_of_letters_and_odd_texts_have_none(spark):
    texts = ["Straße STRASSE-straße, ÉCOLES écoles\u0142 x", None, "", "1234567 ----", "straße" * 50_000]
    documents = spark.createDataFrame([(i, text, "n", "word") for i, text in enumerate(texts)], "doc_id int, text string, n string, word string")
    found = {tuple(row) for row in sp.count_words(documents.unionByName(documents), min_count=2).collect()}
    # Only A-Z is lower-cased, so a capital letter beyond it makes another word.
    assert found == {("straße", 4), ("strasse", 2), ("Écoles", 2), ("écoles", 2), ("straße" * 50_000, 2)}
    assert sp.group_variants(sp.count_words(documents.where("false"))).count() == 0
