"""Ranked search against a plain version that scores every document."""

import collections
import math
import random
import re

from stratum.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_score(docs, text):
    """Id and score of all documents for a query, best first."""
    counts = [(doc_id, collections.Counter(terms(t))) for doc_id, t in docs if terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    scores = []
    for doc_id, count in counts:
        norm = 50 + 50 * count.total() * n_docs // n_terms
        score = 0
        for term in set(terms(text)) & set(count):
            df = sum(term in c for _, c in counts)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            score += weight * (10**9 * count[term] // (1000 * count[term] + 20 * norm))
        if score:
            scores.append((doc_id, score))
    return sorted(scores, key=lambda x: (-x[1], x[0]))


def corpus():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Über", "naïve", "日本", "x9"]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(64)], k=rng.randint(1, 90))) for _ in range(400)]
    texts += [texts[7]] * 40 + [None, "", " ,;! ", "w1 " * 5000, "W1_w2-ÜBER über"]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def found(rows):
    out = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: r["rank"]):
        out[row["query_id"]].append((row["doc_id"], row["score"]))
        assert row["rank"] == len(out[row["query_id"]])
    return out


def test_search_equals_scoring_every_document(spark, scratch):
    docs = corpus()
    queries = [("a", "w1 w2 w3 w1"), ("b", docs[7][1]), ("c", "ÜBER naïve 日本"), ("d", "absent"), ("e", None), ("f", "w40 W50!"),
               (None, "x9")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    index = ranked_search.build_index(frame, f"{scratch}/index")
    asked = spark.createDataFrame(queries, "query_id string, text string")
    for size in (ranked_search.QUERY_BYTES, 200):  # the second cuts the queries into several blocks
        got = found(ranked_search.search(index, asked, k=20, query_bytes=size).collect())
        assert got == {q: every_score(docs, text)[:20] for q, text in queries if every_score(docs, text)}


def test_small_segments_repeated_queries_and_empty_tables(spark, scratch, monkeypatch):
    docs = corpus()[:100]
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    index = ranked_search.build_index(frame, f"{scratch}/index")
    same = spark.createDataFrame([(1, "w1"), (1, "w2 w1"), (1, "w1")], "query_id int, text string")
    assert found(ranked_search.search(index, same, k=7).collect())[1] == every_score(docs, "w1 w2")[:7]
    assert ranked_search.search(index, same.limit(0)).count() == 0
    empty = ranked_search.build_index(frame.limit(0), f"{scratch}/empty")
    assert ranked_search.search(empty, same).count() == 0


def test_documents_without_id_are_ranked_first_among_equals(spark, scratch):
    frame = spark.createDataFrame([(5, "one two"), (None, "one two"), (2, "three")], "doc_id long, text string")
    index = ranked_search.build_index(frame, f"{scratch}/index")
    query = spark.createDataFrame([(1, "one")], "query_id int, text string")
    assert [doc_id for doc_id, _ in found(ranked_search.search(index, query).collect())[1]] == [None, 5]
