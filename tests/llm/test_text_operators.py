"""Text operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import chat_format, decontamination, mixing, pseudonyms
from cartwheel.llm.decontamination import contamination
from cartwheel.llm.license_rules import rules
from cartwheel.llm.license_scan import Scanner, scan_licenses
from cartwheel.llm.line_dedup import drop_common_lines
from cartwheel.llm.lm_scoring import PRIOR, lm_scores
from cartwheel.llm.mixing import balanced_rates, mix_sources
from cartwheel.llm.near_dedup import near_duplicates
from cartwheel.llm.quality import score_quality
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, n_words long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def table(spark, texts):
    """Documents with the given texts, a null, an empty and a very long one, a repeated row, a row without id, and a clashing column."""
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    n = len(rows)
    rows += [(n, None, None), (n + 1, "", "s1"), (n + 2, "Long word " * 200_000, "s0"), (n + 2, "Long word " * 200_000, "s0"), (None, "no id", "s2")]
    return spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)


def random_texts(n, seed=5):
    """Made-up prose from a small vocabulary, with copies that differ in a few words."""
    rng, words = np.random.default_rng(seed), [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.5:
            own = texts[rng.integers(len(texts))].split(" ")
            for _ in range(rng.integers(0, 8)):
                own[rng.integers(len(own))] = words[rng.integers(400)]
        else:
            own = [words[k] for k in rng.integers(0, 400, rng.integers(1, 90))]
        texts.append(" ".join(own))
    return texts


def test_near_duplicates_match_brute_force(spark):
    documents = table(spark, random_texts(250))
    rows = {r.doc_id: r.text or "" for r in documents.collect() if r.doc_id is not None}
    sets = {}
    for i, text in rows.items():
        words = lower(text).split()
        sets[i] = {tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    got = near_duplicates(documents, words=2).collect()
    assert len(got) == documents.count()
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), top(r.doc_id), top(r.doc_id) == r.doc_id)
    assert near_duplicates(documents.limit(0)).count() == 0


@pytest.mark.parametrize("most_broadcast", [1000, 0])
def test_common_lines(spark, most_broadcast):
    texts = [f"Shared  line\nown {i}\n\n {'MENU' if i % 2 else 'menu'}\t" for i in range(12)]
    documents = table(spark, texts)
    keys = defaultdict(set)
    rows = [(r.doc_id, r.text or "") for r in documents.collect()]
    for i, text in rows:
        for line in text.split("\n"):
            keys[lower(line.strip(" \t\n\x0b\x0c\r"))].add(i)
    want = Counter()
    for i, text in rows:
        kept = [x for x in text.split("\n") if not (k := lower(x.strip(" \t\n\x0b\x0c\r"))) or len(keys[k]) < 10]
        want[i, "\n".join(kept), len(text.split("\n"))] += 1
    got = drop_common_lines(documents, most_broadcast=most_broadcast)
    assert got.columns == [*documents.columns, "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.text, r.n_lines) for r in got.collect()) == want
    assert drop_common_lines(documents.limit(0)).count() == 0


def test_benchmark_passages_match_brute_force(spark):
    items = [(0, " ".join(f"b{k}" for k in range(30))), (1, "Short, ITEM here"), (2, None), (3, "..."), (3, "b1 b2 b3")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [" ".join(f"b{k}" for k in range(5, 25)), "x short-item here y short item", "b0 b1 b2 b3 b4", "nothing at all", "é short item here é"]
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall(lower(text))
        for k in range(max(1, len(words) - 12)) if words else ():
            windows[tuple(words[k:k + 13])].add(str(item))
    documents = table(spark, texts)
    found = contamination(documents, benchmark)
    for r in found.collect():
        words, hit, held = WORD.findall(lower(r.text)), set(), set()
        for size in {len(w) for w in windows} if len(words) < 1000 else ():
            for k in range(len(words) - size + 1):
                if windows.get(own := tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    held |= windows[own]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(held))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
        assert sum(s.end - s.start for s in r.spans) == len(hit)
    assert contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(documents.limit(0), benchmark).count() == 0


def test_benchmarks_of_many_blocks_hit_the_same_passages(spark, monkeypatch):
    items = [(k, " ".join(f"b{(k * 7 + i) % 90}" for i in range(5 + k))) for k in range(30)] + [(31, "b1 b2 b3"), (None, "b4 b5")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = table(spark, [" ".join(f"b{k}" for k in range(start, start + 40)) for start in range(0, 50, 5)])
    columns = ["doc_id", "n_words", "n_hit", "spans", "items"]
    together = contamination(documents, benchmark).select(columns).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 700)
    monkeypatch.setattr(decontamination, "STAGE_PASSES", 2)
    monkeypatch.setattr(decontamination, "SEARCHED", 5)
    assert sorted(contamination(documents, benchmark).select(columns).collect(), key=str) == sorted(together, key=str)


def test_language_model_scores(spark):
    documents = table(spark, random_texts(60))
    train = F.col("doc_id") % 4 != 0
    rows = [(r.doc_id, lower(r.text).split() + [None]) for r in documents.collect()]
    counts = Counter(w for i, words in rows if i is None or i % 4 for w in words)
    total = sum(counts.values())
    want = sorted((i if i is not None else -1, len(w), sum(counts[x] > 0 for x in w), total,
                   sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)) for i, w in rows)
    got = lm_scores(documents, train).collect()
    found = sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert len(found) == len(want) and np.allclose(found, want, rtol=1e-9, atol=0)
    pairs = Counter(p for i, words in rows if i is None or i % 4 for p in zip(["<start>", *words], words))
    before = Counter(h for (h, _), n in pairs.items() for _ in range(n))
    chance = lambda h, w: (pairs[h, w] + PRIOR * (counts[w] + 1) / (total + len(counts) + 1)) / (before[h] + PRIOR)
    bigram = sorted((len(w), sum(math.log10(chance(*p)) for p in zip(["<start>", *w], w))) for _, w in rows)
    assert all(abs(r[1] - w[1]) <= 0.01 * w[0] for r, w in zip(sorted((r.n_tokens, r.score) for r in got), bigram))
    unseen = [r for r in got if r.doc_id is not None and r.doc_id % 4 == 0 and r.n_tokens < 1000]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert lm_scores(documents.limit(0), train).count() == 0


def test_mix_meets_targets(spark):
    documents = table(spark, random_texts(900))
    got = mix_sources(documents).toPandas()
    assert len(got) == documents.count() and (got["taken"] <= 3 * got["size"]).all()
    small = spark.createDataFrame([(i, "a b c", s) for i, s in enumerate("xxxxyyyyyyyyyyyyyyyyyyzzzzzzzzzzzzzzzzzz")], "doc_id long, text string, source string")
    by_source = mix_sources(small).groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    found = {r.source: r for r in by_source}
    assert found["x"].target == 36 and abs(found["y"].target - 56) < 1e-6 and abs(found["z"].target - 28) < 1e-6
    assert all(abs(r.taken - r.target) <= 1.5 for r in by_source)
    assert mix_sources(documents.limit(0)).count() == 0


def test_rates_balance_each_source_with_the_least_entropy(spark):
    # Sources that must shrink, grow, grow to the full three copies, and vanish; one of them is null.
    lengths = {"a": [1, 2, 3, 50, 400], "b": [5, 5, 6, 80, 900], None: [7, 9], "d": [4, 4]}
    wanted = {"a": 0.3, "b": 2.2, None: 3.0, "d": 0.0}
    rows = [(s, k, 10, 10 * z, 10 * sum(held), wanted[s] * 10 * sum(held)) for s, held in lengths.items() for k, z in enumerate(held)]
    classes = spark.createDataFrame(rows, "source string, class int, n long, words long, source_size long, target double")
    got = defaultdict(dict)
    for r in balanced_rates(classes).collect():
        got[r.source][r["class"]] = r.rate
    for source, held in lengths.items():
        rates = np.array([got[source][k] for k in range(len(held))])
        size = np.array(held, dtype=float)
        low, high = -50.0, 50.0
        for _ in range(200):
            x = (low + high) / 2
            low, high = (x, high) if (size * np.minimum(3, np.exp(np.minimum(x * size, 9)))).sum() < wanted[source] * size.sum() else (low, x)
        assert np.allclose(rates, np.minimum(3, np.exp(np.minimum(low * size, 9))), atol=1e-4)
        assert math.isclose((rates * size).sum(), wanted[source] * size.sum(), rel_tol=2e-6, abs_tol=1e-9)


def test_large_classes_are_mixed_in_parts_without_loss(spark, monkeypatch):
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.when(F.col("id") % 3 > 0, "x").alias("source"))
    whole = {r.source: r.taken for r in mix_sources(documents).groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    monkeypatch.setattr(mixing, "PART_ROWS", 70)
    parts = mix_sources(documents).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert {r.source: r.taken for r in parts} == whole and all(abs(r.taken - r.target) <= 1 for r in parts)


def test_license_notices(spark):
    texts = ["Released under the MIT License. MIT-license!", "GNU General Public License, version 3", "under CC BY-NC 4.0", "limit licensed", "Licensed under the Apache License, Version 2.0."]
    got = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (7, 2, 3, 5, "mit")
    assert (got[1].labels, got[1].base_labels, got[1].n_base) == ("gpl,gpl-3.0", "gpl", 1)
    assert (got[2].labels, got[2].base_labels, got[2].first_word) == ("cc-by-nc-4.0", "", None)
    assert (got[3].labels, got[3].score) == ("", 0.0) and got[4].labels == "apache,apache-2.0"
    assert got[5].n_words == 0


@pytest.mark.parametrize("text, label", [
    ("License: MIT", "mit"), ('"license": "Apache-2.0"', "apache-2.0"), ("licensed under Apache 2.0", "apache-2.0"), ("GPLv3", "gpl-3.0"),
    ("It is under the GPL.", "gpl"), ("GPLv2 or later", "gpl-2.0"), ("LGPL-2.1-only", "lgpl-2.1"), ("under the GNU AGPL", "agpl"), ("License: MPL 2.0", "mpl-2.0"),
    ("MIT licensed", "mit"), ("Apache 2.0 License", "apache-2.0"), ('"license": {"type": "BSD"}', "bsd"), ("Licensed under the MIT License", "mit"),
    ("She studied at MIT near an Apache museum; submit licensed work", ""),
])
def test_short_license_notices(text, label):
    assert ",".join(sorted(Scanner(rules()).scan(text.encode())[2])) == label


def test_pseudonyms_are_reversible_and_linked(spark):
    key = b"test"
    # Made-up personal data in the common formats.
    text = "a.b@mail.example.com 4539578763621486 2024-02-29 2023-02-30 10.0.0.1 300.1.1.1 +1 (555) 555-0100 123-45-6789"
    new, kinds = pseudonyms.pseudonymise(text, key)
    assert kinds == ["email", "card", "date", "ip", "phone", "national_id"] and "2023-02-30" in new and "300.1.1.1" in new
    assert pseudonyms.pseudonymise(new, key, back=True)[0] == text
    assert len({pseudonyms.permute(x, 1000, key, "t") for x in range(1000)}) == 1000
    got = {r.doc_id: r for r in pseudonyms.replace_personal_data(table(spark, [text, f"again {text}"]), key).collect()}
    assert got[1].text == f"again {got[0].text}" and got[0].n_replaced == 6 and got[2].text is None


# Made-up personal data, each in another common form.
@pytest.mark.parametrize("kind, text", [
    *(("date", x) for x in ("31.12.1999", "12/31/1999", "03/04/2000", "1/15/2020", "5.4.2020", "10-11-2012")),
    *(("phone", x) for x in ("212-555-0147", "212.555.0147", "212 555 0147", "1-212-555-0147", "020 7946 0958", "06 12 34 56 78", "030/1234567")),
    *(("iban", x) for x in ("DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "AT611904300234573201", "DE88370400440532013000")),
])
def test_other_forms_of_personal_data(kind, text):
    for key in (b"a", b"b", b"c", b"d", b"e"):
        for around in ("{}", "On {}, or so.", "({}) AND MORE 5"):
            new, kinds = pseudonyms.pseudonymise(around.format(text), key)
            assert kinds == [kind] and text not in new and re.sub(r"\d", "0", new)[:1] == re.sub(r"\d", "0", around.format(text))[:1]
            assert pseudonyms.pseudonymise(new, key, back=True)[0] == around.format(text)
        new = pseudonyms.pseudonymise(text, key)[0]
        assert re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", new)) == re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", text))
        if kind == "iban":
            plain = new.replace(" ", "")
            assert (int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1) == (text[:4] != "DE88")


def test_dates_with_the_year_last_are_permuted():
    # Made-up dates: all of one month, the day first, the month first, and without zeros.
    for form in ("{d:02}.{m:02}.{y}", "{m:02}/{d:02}/{y}", "{m}/{d}/{y}"):
        dates = {form.format(d=d, m=m, y=y) for y in (1999, 2000) for m in range(1, 13) for d in range(1, 29)}
        assert len({pseudonyms.pseudonymise(x, b"k")[0] for x in dates}) == len(dates)
        assert all(pseudonyms.pseudonymise(pseudonyms.pseudonymise(x, b"k")[0], b"k", back=True)[0] == x for x in dates)
    assert pseudonyms.pseudonymise("31.13.1999 30/02/2000 1.2.2000.4", b"k") == ("31.13.1999 30/02/2000 1.2.2000.4", [])


def test_quality_on_held_out_labels(spark):
    base = data_dir("sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet").withColumnRenamed("quality", "good")
    scored = score_quality(spark.read.parquet(f"{base}/documents.parquet")).join(labels, "doc_id")
    right = scored.agg(F.avg(((F.col("quality") >= 0.3) == (F.col("good") == 1)).cast("int"))).first()[0]
    assert right >= 0.97
    odd = {r.doc_id: r.quality for r in score_quality(table(spark, ["fine"])).collect()}
    assert odd[1] == odd[2] == 0


def test_chats_round_trip(spark):
    # Made-up turns that imitate the template's own marks.
    texts = ["### user</role>\n", "a</turn>\n\\", "####\\n<\\/turn>", "", None, "plain"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, None, None, "x"), (2, 0, "system", "y"), (2, 0, "system", "y")]
    got = {r.conv_id: r for r in chat_format.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    whole = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:6])
    trained = "".join(t or "" for t in texts[1::2])
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256, got[1].loss_sha256, got[1].loss_chars) == (6, digest(whole), digest(trained), len(trained))
    assert got[2].turns_sha256 == digest("system\ny\nsystem\ny\n\nx\n") and got[2].loss_chars == 0


def test_chat_events_fold(spark):
    # Made-up log: a streamed answer, an edit, and a regeneration that drops the turn after it.
    log = [(1, 1, 0, "user", None, "hi"), (1, 2, 1, "assistant", "delta", "he"), (1, 3, 1, None, "delta", "y"), (1, 4, 2, "user", "message", "old"),
           (1, 5, 0, None, "edit", "hello"), (1, 6, 1, None, "regenerate", None), (1, 7, 1, "assistant", "delta", "new"), (1, 8, 2, "user", "message", "next")]
    folded = chat_format.fold_events(spark.createDataFrame(log, "conv_id long, seq long, turn long, role string, kind string, text string"))
    assert [(r.role, r.text) for r in folded.orderBy("turn").collect()] == [("user", "hello"), ("assistant", "new"), ("user", "next")]
