"""Lexical search, language identification and spelling variants on small made-up tables."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from feedforge.llm import language_id, lexical_search, spelling
from feedforge.llm.batches import text_slices

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
RANDOM = np.random.default_rng(3)
LETTERS = "aeinrst"


def made_up_texts(n):
    """Texts of few and many words over a small vocabulary, with copies."""
    words = ["".join(RANDOM.choice(list(LETTERS), RANDOM.integers(1, 9))) for _ in range(300)]
    texts = [" ".join(RANDOM.choice(words, RANDOM.integers(1, 60))) for _ in range(n)]
    return texts + texts[:n // 3] + ["Ünï CODE-code x1", "", None, "...", "same same Same " * 4000]


def terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def expected_ranks(texts, queries, k):
    held = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    n = sum(1 for c in held.values() if c)
    length = sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    rows = set()
    for q, text in queries:
        scores = Counter()
        for term in set(terms(text)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for i, c in held.items():
                if c[term]:
                    m = 10 + 90 * sum(c.values()) * n // length
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("block", [1_000, 3])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "QUERIES", block)
    texts = made_up_texts(400)
    queries = [(i, texts[7 * i]) for i in range(6)] + [(6, None), (7, "unheard of"), (8, "code SAME same"), (9, texts[0])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(2)
    asked = spark.createDataFrame([(q, t, 2) for q, t in queries], "item_id long, text string, rank int")
    got = lexical_search.top_documents(docs, asked, k=5).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == expected_ranks(texts, queries, 5)
    assert lexical_search.top_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.top_documents(docs, asked.limit(0)).count() == 0


def sparse_rows(n, size):
    lengths = RANDOM.integers(1, 12, n)
    found = [np.sort(RANDOM.choice(size, k, replace=False)) for k in lengths]
    return lexical_search.Rows(np.arange(n), np.concatenate([[0], np.cumsum(lengths)]), np.concatenate(found),
                               RANDOM.integers(1, 1_000_000, lengths.sum()))


def test_tree_bounds_hold_and_prune(monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 8)
    tree = lexical_search.BallTree(sparse_rows(1000, 50), 50)
    queries = RANDOM.integers(0, 2, (20, 50)) * RANDOM.integers(1, 20_000, 50)
    scores = np.array([tree.rows.dot(q) for q in queries])
    for (first, last), bound in zip(tree.spans, tree.bounds(queries.astype(float)).T):
        assert (scores[:, first:last].max(axis=1) <= bound).all()
    # One document far above all others: most of the tree is never opened.
    rows = sparse_rows(1000, 50)
    rows.values[rows.borders[500]:rows.borders[501]] = 10**9
    tree = lexical_search.BallTree(rows, 50)
    query = tree._dense(rows, 500) // 10**9
    opened, dot = [], lexical_search.Rows.dot
    monkeypatch.setattr(lexical_search.Rows, "dot", lambda *args: opened.append(args) or dot(*args))
    best = []
    tree.search(query, tree.bounds(query[None].astype(float))[0], best, 1)
    assert best[0][1] == -500 and len(opened) < len(tree.spans) / 10


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_the_index_finds_every_near_pair():
    words = sorted({"".join(RANDOM.choice(list("abÿ"), RANDOM.integers(1, 9))) for _ in range(700)} | {"𝒳a", "𝒳", "a" * 300})
    found = sorted(zip(*(x.tolist() for x in spelling.near_pairs(words))))
    assert found == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit_apart(a, b)]


def test_variants_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 40)  # many small blocks
    base = ["".join(RANDOM.choice(list(LETTERS), RANDOM.integers(6, 20))) for _ in range(60)]
    counts = {w: 5000 for w in base}
    for word in base[:40]:
        at = RANDOM.integers(0, len(word))
        for variant, n in ((word[:at] + word[at + 1:], 300), (word[:at] + "é" + word[at:], 1001), (word + "s", 8)):
            counts.setdefault(variant, n)
    counts |= {"rarely": 4, "chains": 5, "chainss": 25, "chainsss": 125, "tied": 50}
    near = {w: [v for v, n in counts.items() if n >= 5 and one_edit_apart(w, v)] for w, n in counts.items() if n >= 5}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    expected = {(w, f, root(w), counts[w], len(near[w]), counts.get(f)) for w, f in forms.items()}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling.variant_forms(table).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert ("chains", "chainss", "chainsss", 5, 1, 25) in expected
    assert spelling.variant_forms(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Letters letters LETTERS éclairÉ", None, "", "short x9longer7letters", "Überall überall " * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counts = dict(map(tuple, spelling.count_words(docs, held=1).collect()))
    assert counts == {"letters": 4, "éclairÉ": 1, "longer": 1, "Überall": 3, "überall": 3}


def test_long_texts_are_cut_between_words():
    text = "some words " * 50 + "x" * 500 + " end"
    parts = list(text_slices(text, 30))
    assert "".join(parts) == text and len(parts) > 15
    assert [w for p in parts for w in p.split()] == text.split()


# Made up for the tests.
SENTENCES = {
    "en": "the cat sat on the mat and then they would have gone with her to the other house while it was raining",
    "de": "der hund und die katze sind nicht mehr auf der straße weil es sehr stark geregnet hat und wir gehen nach hause",
    "ru": "мы пошли домой потому что был сильный дождь и кошка сидела на окне когда они вернулись из города",
}


def language_rows(n):
    for i in range(n):
        lang = list(SENTENCES)[i % 3]
        words = SENTENCES[lang].split()
        yield i, " ".join(RANDOM.choice(words, RANDOM.integers(3, 30))).capitalize(), lang, "clash"


def test_languages_of_held_out_texts(spark):
    schema = "doc_id long, text string, lang string, score string"
    odd = [(900, None, "en", ""), (901, "", None, ""), (902, "123 !?", "de", ""), (903, "Straße nicht", None, ""),
           (904, "the other house " * 90_000, None, "")]
    learned = spark.createDataFrame([*language_rows(300), *odd], schema)
    model = language_id.fit(learned)
    assert model.languages == ["de", "en", "ru"]
    assert (model.weights == 0).mean() > 0.5  # the penalties leave few n-grams
    fresh = list(language_rows(150))
    rows = {r.doc_id: r for r in language_id.predict_languages(spark.createDataFrame(fresh, schema), model).collect()}
    assert sum(rows[i].lang_pred == lang for i, _, lang, _ in fresh) >= 148
    found = {r.doc_id: r for r in language_id.predict_languages(learned.filter("doc_id >= 900"), model).collect()}
    assert [found[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in [*rows.values(), *found.values()])


def test_languages_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, "en")], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert {r.lang_pred for r in language_id.predict_languages(docs, model).collect()} == {"und"}
    assert language_id.predict_languages(docs.limit(0), language_id.fit(docs.limit(0))).count() == 0


def test_document_frequencies_count_each_text_once(spark):
    texts = ["ab ab AB", "ab", None, "b" * 10]
    n, holding = language_id.document_frequencies(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    found = [set(b[:, i:j].ravel().tolist()) if j - i > 1 else set() for t in texts
             for _, b, (i, j) in language_id.gram_buckets([t])]
    assert n == 4 and holding.sum() == sum(map(len, found))
    assert all(holding[b] == sum(b in f for f in found) for b in set().union(*found))
