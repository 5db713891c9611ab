"""Text operators against brute force on small rows, including null, empty and repeated ones."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_uncontaminated
from pitchside.llm.contamination import benchmark_hits, contaminated, words_hit
from pitchside.llm.credentials import find_secrets
from pitchside.llm.language import ORDER, fit_languages, language
from pitchside.llm.near_duplicates import near_duplicates
from pitchside.llm.quality import fit_quality, quality_score
from pitchside.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string"


def _words(rng, n, of=400):
    return [f"w{rng.randrange(of)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: copies, near copies, shared passages, text that repeats itself."""
    rng = random.Random(5)
    passage = _words(rng, 45)
    rows = []
    for i in range(60):
        words = _words(rng, rng.choice([3, 19, 20, 60, 150]))
        if i % 4 == 0:
            words[5:5] = passage
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    near = _words(rng, 200)
    for i in range(60, 75):
        changed = list(near)
        for _ in range(i % 7):
            changed[rng.randrange(200)] = "changed"
        rows.append((i, " ".join(changed)))
    rows += [(80, None), (81, ""), (82, " \n "), (83, "a b c " * 30), (84, "x " * 700), (85, "a b c " * 30), (86, "A B"), (87, "a b")]
    return rows


def test_repeated_windows_go_and_first_places_stay(spark, corpus):
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(corpus, SCHEMA)).collect()}
    seen = set()
    for doc, text in sorted(corpus):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        left = [w for i, w in enumerate(words) if i not in gone]
        assert (found[doc].kept, found[doc].n_words, found[doc].n_removed) == (" ".join(left), len(words), len(gone)), doc


def test_repeated_rows_and_null_ids_keep_their_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (None, text), (2, None)]
    kept = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert kept == [(0, 30), (1, 0), (1, 0), (2, 0)]


def _set(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicate_groups_match_all_pairs(spark, corpus):
    sets = {doc: _set(text) for doc, text in corpus}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    rows = near_duplicates(spark.createDataFrame(corpus, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_benchmark_windows_match_brute_force(spark, corpus):
    texts = dict(corpus)
    items = [(1, " ".join(texts[3].split()[:40]) or "none"), (2, "A b, C!"), (3, None), (4, "..."), (5, texts[60].upper()), (5, texts[60].upper()), (None, "w1é")]
    found = benchmark_hits(spark, spark.createDataFrame(items, "item_id long, text string"), F.col("text"))
    rows = spark.createDataFrame(corpus, SCHEMA).select("doc_id", found.alias("f")).select("doc_id", "f.*", words_hit(F.col("f")).alias("n_hit"), contaminated(F.col("f")).alias("bad"))

    def words(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    windows = {}
    for item, text in items:
        item_words = words(text)
        size = min(13, len(item_words))
        for i in range(len(item_words) - size + 1 if size and item else 0):
            windows.setdefault(tuple(item_words[i : i + size]), set()).add(str(item))
    for row in rows.collect():
        text, hit, ids = words(texts[row.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(text) - size + 1):
                if tuple(text[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids |= windows[tuple(text[i : i + size])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(text), len(hit), sorted(ids)), row.doc_id
        assert row.bad == (bool(hit) and 20 * len(hit) >= len(text))


def test_kept_documents_lose_their_benchmark_passages(spark, scratch):
    # Invented texts.
    item, rest = " ".join(f"q{i}é" for i in range(15)), " ".join(f"w{i}" for i in range(400))
    spark.createDataFrame([(1, item), (2, "Short one")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"Ü: {rest} ({item.upper().replace('É', 'é')}). {rest}, short - ONE!"), (2, f"{rest} {item}"), (3, f"{item} {rest}"[:200]), (4, None), (5, ""), (6, " a,  b ")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n_chars", F.length("text"))
    found = keep_uncontaminated(spark, docs, scratch).collect()
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)
    assert {r.doc_id: r.text for r in found} == {1: f"Ü: {rest} (). {rest}, !", 2: f"{rest} ", 4: None, 5: "", 6: " a,  b "}


def test_secrets_are_placed_and_judged_by_owners(spark):
    # Invented credentials.
    shared, own = "AKIA" + "EXAMPLE0" * 2, "0123456789abcdef" * 2
    rows = [(i, f"s{i}", f"é key {shared} end") for i in range(3)]
    rows += [(5, "s1", f'Password: "{own}" token=short'), (6, None, None), (7, "s2", ""), (8, "s9", "x Ab3" + "dEf4" * 5)]
    found = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert len(found) == len(rows)
    assert [(s.kind, s.start, s.end, s.owners, s.live) for s in found[0].secrets] == [("access", 6, 26, 3, False)]
    assert [(s.kind, s.start, s.end, s.live) for s in found[5].secrets] == [("assign", 0, 43, True), ("hex", 11, 43, True)]
    assert found[5].secrets[0].value_hash == hashlib.sha256(own.encode()).hexdigest()
    assert not found[6].secrets and not found[7].secrets
    assert [s.kind for s in found[8].secrets] == ["mixed"]


def test_quality_and_language_learn_from_labelled_texts(spark):
    rng = random.Random(1)
    good = [(i, " ".join(_words(rng, 50, 30)), "aa") for i in range(80)]
    junk = [(100 + i, "!! ".join(f"zq{rng.randrange(30)}xx" for _ in range(50)), "bb") for i in range(80)]
    docs = spark.createDataFrame([*good, *junk, (500, None, None), (501, "", "aa"), (502, "123 !", "aa")], SCHEMA + ", lang string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, *_ in good + junk if i % 4] + [(500, 1), (None, 1)], "doc_id long, quality int")
    score = quality_score(spark, fit_quality(docs, labels), F.col("text"))
    found = language(spark, fit_languages(docs.where("doc_id % 4 != 0")), F.col("text"))
    rows = {r.doc_id: r for r in docs.select("doc_id", score.alias("score"), found.alias("found")).collect()}
    held_out = [d for d, *_ in good + junk if d % 4 == 0]
    assert all((rows[d].score >= 0.5) == (d < 100) for d in held_out)
    assert all(rows[d].found.lang_pred == ("aa" if d < 100 else "bb") for d in held_out)
    assert {rows[d].found.lang_pred for d in (500, 502)} == {"und"}
    assert all(0 <= r.score <= 1 for r in rows.values())
    nothing = quality_score(spark, fit_quality(docs, labels.where("false")), F.col("text"))
    assert {r[0] for r in docs.select(nothing).collect()} == {0.5}


def _code_length(counts, text):
    """Bits of a text by escape method C, one byte and one context at a time."""
    data, bits = b" " * ORDER + text.encode(), 0.0
    for i in range(ORDER, len(data)):
        for size in range(ORDER, -1, -1):
            after = counts.get(data[i - size : i], {})
            total = sum(after.values()) + len(after)
            if data[i] in after:
                bits -= math.log2(after[data[i]] / total)
                break
            bits -= math.log2(len(after) / total) if after else 0
        else:
            bits += 8
    return bits


def test_language_code_lengths_are_exact(spark, monkeypatch):
    rng = random.Random(3)
    texts = [("".join(rng.choice("abé 本N.") for _ in range(rng.choice([0, 1, 3, 40, 300]))), rng.choice(["aa", "bb", "cc"])) for _ in range(60)]
    counts = {lang: {} for lang in ("aa", "bb", "cc")}
    for text, lang in texts:
        data = b" " * ORDER + text.encode()
        for i in range(ORDER, len(data)):
            for size in range(ORDER + 1):
                after = counts[lang].setdefault(data[i - size : i], {})
                after[data[i]] = after.get(data[i], 0) + 1
    docs = spark.createDataFrame([*texts, (None, "aa"), ("abc", None)], "text string, lang string")
    trees = fit_languages(docs)
    assert trees.names == ["aa", "bb", "cc"]
    wanted = ["", "a", "Zürich", *(text[::-1] for text, _ in texts), "ab é" * 500]
    exact = [[_code_length(counts[lang], text) for lang in trees.names] for text in wanted]
    monkeypatch.setattr("pitchside.llm.language.BLOCK_BYTES", 97)  # texts reach over several blocks
    assert trees.code_lengths(pa.array([*wanted, None])) == pytest.approx(np.array([*exact, [0, 0, 0]]), rel=1e-5)
    small = fit_languages(docs, cells=300)
    assert 0 < sum(bits.size for _, bits, _, _ in small.levels) <= 300


def test_language_without_anything_to_learn(spark):
    docs = spark.createDataFrame([("abc", None), (None, "aa"), ("", "bb")], "text string, lang string")
    found = docs.select(language(spark, fit_languages(docs), F.col("text")).alias("f")).select("f.*").collect()
    assert [tuple(r) for r in found] == [("und", 0.0)] * 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA + ", source string")
    for result in (remove_repeats(none), near_duplicates(none), find_secrets(none)):
        assert result.collect() == []
