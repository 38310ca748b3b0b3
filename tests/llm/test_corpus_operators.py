"""Corpus operators against plain-Python versions on small made-up rows: nulls, empty texts, ties, repeated rows."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from stratum.llm import (byte_bpe, decontamination, exact_dedup, language_id, main_text, near_dedup, spans,
                         token_files, toxicity, warc)

WORDS = "red green blue one two three four five six seven eight nine ten alpha beta gamma delta".split()
DOCS = "doc_id long, text string, source string"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    long = sentence(rng, 3000)
    base = [sentence(rng, 60) for _ in range(12)]
    rows = [(i, text, "a") for i, text in enumerate(base)]
    rows += [(20 + i, text.replace(text.split()[30], "other", 1), "b") for i, text in enumerate(base[:6])]
    rows += [(40, None, None), (41, "", "a"), (42, " \n ", "a"), (43, "Two words", "a"), (44, "two WORDS", "a"),
             (45, long, "c"), (46, long, "c"), (47, "İ ends. Ω's 12½ don't　漢字", "a")]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def read(rows):
    return sorted(map(tuple, rows.collect()), key=str)


def test_byte_bpe_equals_library_and_decodes(spark, corpus):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = corpus + [(90, "ab" * 900, "long word"), (91, "  x\n\n 'll'ved", "a")]
    for row in byte_bpe.encode_documents(frame(spark, rows), ranks, decoded="decoded").collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    assert byte_bpe.encode_documents(frame(spark, []), ranks).count() == 0


def test_token_files_hold_the_librarys_ids_in_order(spark, corpus, scratch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    rows = token_files.write_token_files(frame(spark, corpus), open(path, encoding="utf-8").read(), f"file://{scratch}")
    found = {row["doc_id"]: row for row in token_files.read_token_files(rows, f"file://{scratch}").collect()}
    start = 0
    for doc_id, text, _ in sorted(corpus):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(found[doc_id]["token_ids"], "<u4").tolist() == ids
        assert found[doc_id]["start"] == start
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, 1000) == ids).all()
    assert len(token_files.pack(ids, bits)) == 1000 * bits // 8


def test_exact_duplicates_keep_the_largest_id(spark, corpus):
    found = {row["doc_id"]: row for row in exact_dedup.mark_duplicates(frame(spark, corpus)).collect()}
    for doc_id, text, _ in corpus:
        same = [i for i, other, _ in corpus if (other or "") == (text or "")]
        assert (found[doc_id]["keep_id"], found[doc_id]["group_size"]) == (max(same), len(same))
        assert found[doc_id]["kept"] == (doc_id == max(same))


def test_near_duplicates_equal_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_NODES", 16)  # so that the group below takes several tiles
    rng = random.Random(6)
    copied = sentence(rng, 140).split()
    edited = [[f"new{i}" if j in places else word for j, word in enumerate(copied)]
              for i in range(90) for places in [rng.sample(range(140), rng.randint(1, 9))]]
    corpus = corpus + [(100 + i, " ".join(words), "edited") for i, words in enumerate(edited)]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {doc_id: shingles(text) for doc_id, text, _ in corpus}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    want = sorted(((i, len(s), group[i], group[i] == i) for i, s in sets.items()), key=str)
    assert read(near_dedup.near_duplicates(frame(spark, corpus))) == want
    assert near_dedup.near_duplicates(frame(spark, [])).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(rng, words, edits):
    """The words after so many insertions, deletions and replacements at random places."""
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i:i + rng.randint(0, 1)] = rng.choice(([], [f"new{rng.randrange(99)}"]))
    return words


def test_copies_leave_no_stub_of_short_lines(spark):
    texts = ["Notes\nReleased under the MIT License.\nThe end"] * 2 + ["The end", "Released under the MIT License.\nOne new line"]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [(row["doc_id"], row["text"]) for row in found] == [(0, texts[0]), (2, "The end"), (3, "One new line")]


def test_benchmark_matches_equal_brute_force(spark, corpus):
    items = [(1, " ".join(corpus[0][1].split()[5:30])), (2, "TWO words!"), (3, None), (4, corpus[45 - 21][1][:50]), (5, "...")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 60):
        found = decontamination.benchmark_matches(frame(spark, corpus), benchmark, part_bytes=part_bytes)
        found = found.select("doc_id", "text", "matches", decontamination.hit_words().alias("n_hit"))
        for row in found.collect():
            own, hit, names = words(row["text"]), set(), set()
            for item, text in items:
                wanted = words(text)
                size = min(len(wanted), 10)
                for i in range(len(wanted) - size + 1 if size else 0):
                    for j in range(len(own) - size + 1):
                        if own[j:j + size] == wanted[i:i + size]:
                            hit.update(range(j, j + size))
                            names.add(str(item))
            assert (row["n_hit"], {x["item_id"] for x in row["matches"]}) == (len(hit), names)


def test_archives_give_back_every_page(spark, scratch):
    big = "".join(f"<p>{i}</p>" for i in range(20000))
    pages = [(1, "http://a/1", big), (2, "http://a/2", None), (3, None, "x" * 1500), (4, "http://a/4", "x" * 1500), (5, "u", "small"), (6, "u", "small")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{scratch}")
    found = {int(row["fields"]["x-page-id"]): row for row in warc.read_archives(files, f"file://{scratch}").collect()}
    assert all(row["complete"] for row in found.values())
    assert found[3]["record_type"] == "revisit" and found[3]["fields"]["warc-refers-to"] == warc.record_id(4)
    for page_id, _, markup in pages:
        if page_id != 3:
            assert bytes(found[page_id]["payload"]).decode() == (markup or "")


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header>Site name</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>Title</h1><p>First &amp; <b>bold</b>\n text.<p>Short.</p></article>
    <div id="comments"><p>A reader says something rather long about the article here.</p></div>
    <form>Search</form><footer>&copy; 2020</footer>"""  # made up for this test
    assert main_text.main_text(page) == "Title\nFirst & bold text.\nShort."
    assert main_text.main_text(None) == main_text.main_text("<p") == ""


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 7)
        weights = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 2)) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5]

        def cost(sides):
            return sum(abs(w) for w, s in zip(weights, sides, strict=True) if (w > 0) != s) + sum(c for a, b, c in edges if sides[a] != sides[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(main_text.minimum_cut(weights, edges)) == pytest.approx(best)


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    letters = {"aa": "abcde", "bb": "fghij"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))
    learned = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 10)] + [(90, "abc", None)]
    prototypes = language_id.learn_prototypes(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    asked = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 5)] + [(90, None, "und"), (91, "12 !", "und")]
    for row in language_id.predict_language(spark.createDataFrame(asked, "doc_id long, text string, lang string"), prototypes).collect():
        assert row["lang_pred"] == row["lang"] and 0 <= row["score"] <= 1


def test_severity_rises_with_the_grade():
    rng = random.Random(7)  # made-up grades: each of three words stands for one
    texts, grades = [], []
    for _ in range(600):
        grade = rng.randint(0, 3)
        texts.append(sentence(rng, 20) + " " + ["", "mild", "strong", "severe"][grade])
        grades.append(grade)
    places, offsets = toxicity.features(pa.array(texts))
    model = toxicity.fit(places, offsets, np.array(grades))
    assert (np.diff(model.thresholds) > 0).all()
    severity = model.severity(toxicity._sums(model.weights[places], offsets))
    means = [severity[np.array(grades) == g].mean() for g in range(4)]
    assert means == sorted(means) and means[3] - means[0] > 1.5
    assert zlib.crc32(toxicity.features(pa.array([None, ""]))[0].tobytes()) == 0
