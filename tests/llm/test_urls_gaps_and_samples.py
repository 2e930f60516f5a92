"""URL rules, gap filling, target sampling and long texts against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import selection, url_rules
from cartwheel.llm.fill_in_middle import fill_in_middle, restored_text
from cartwheel.llm.license_rules import rules
from cartwheel.llm.license_scan import BASE_PHRASES, Scanner
from cartwheel.llm.pseudonyms import pseudonymise
from cartwheel.llm.target_sampling import sample_like_target
from cartwheel.llm.url_rules import RULES_SCHEMA, judge_urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Made-up rules: nested hosts, paths with and without a final slash, a contradiction, and rows that don't count.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("a.example.com", "", "allow"), ("org", "/fr/", "allow"),
         ("org", "/fr/shop", "block"), ("b.org", "/x/", "allow"), ("b.org", "/x/", "block"), ("org", "/y", None), (None, "/", "block"), ("com", None, "block")]
URLS = [None, "", "no scheme", "http://", "http://net", "http://net/", "https://Sub.Example.NET/en/1?x=/fr/", "https://example.net/EN/1", "https://myexample.net/en/1",
        "ftp://example.com/de/", "http://a.example.com/de/x", "http://x.a.example.com", "http://w.org/fr/shopping#top", "http://w.org/fr/sho", "http://b.org/x/y",
        "http://c.b.org/x/", "http://example.com?/de/", "http://example.com:80/de/", "a://b://c.net/", "x\n://q.net/a\nb", "http://ÄÖ.net/ü", "http://..net//",
        "http://" + "a." * 5000 + "net/" + "d/" * 5000]


def verdict(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h) + len(p), len(h), v, h.lower() + p) for h, p, v in RULES
            if h and p is not None and v and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


@pytest.mark.parametrize("most_broadcast", [url_rules.BROADCAST_ROWS, 0])
def test_url_verdicts_match_brute_force(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(url_rules, "BROADCAST_ROWS", most_broadcast)
    rows = [(i, u, "clash", 1) for i, u in enumerate(URLS)] + [(3, URLS[3], "clash", 1), (None, "http://x.net/", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string, host int")
    got = judge_urls(pages, spark.createDataFrame(RULES, RULES_SCHEMA)).collect()
    key = str
    assert sorted(map(tuple, got), key=key) == sorted([(r[0], *verdict(r[1])) for r in rows], key=key)


def test_url_verdicts_without_rules_or_pages(spark):
    pages, rules = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string"), spark.createDataFrame([], RULES_SCHEMA)
    assert [tuple(r) for r in judge_urls(pages, rules, otherwise="block").collect()] == [(1, "a.net", "/", None, "block")]
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, RULES_SCHEMA)).collect() == []


def gap_form(doc_id, text, unit, percent, seed):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = re.findall(unit, text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 50
    return len(units), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit, percent", [(r"[^\n]*\n|[^\n]+", 100), (r"\s*\S+\s*|\s+", 60)])
def test_gap_filling_matches_brute_force_and_restores_texts(spark, unit, percent):
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(["a", "ß", "😀", "\n", "\r\n", " ", "$1", "\\", "<", "<P", ">"], rng.integers(1, 60))) for _ in range(150)]
    texts += [None, "", "\n", "\n\n\n", "one line", "holds <M> itself", "x" * 500_000, "line of a long text\n" * 100_000]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(0, texts[0], 5), (None, "no\nid", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    cut = fill_in_middle(docs, unit, percent=percent)
    assert cut.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = cut.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[2:7] == gap_form(r.doc_id, r.text or "", unit, percent, 7)
        assert r.restored == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0), unit).collect() == []


def test_gap_filling_keeps_marks_with_signs_and_broken_text(spark):
    marks = ("$0", "\\1", "(M)")
    # Made-up broken text: a byte that UTF-8 doesn't allow.
    docs = spark.sql("SELECT 1L AS doc_id, 'a\\nb\\nc\\nd' AS text UNION ALL SELECT 2L, cast(X'610AFF0A62' AS string)")
    got = fill_in_middle(docs, marks=marks)
    same = got.withColumn("same", restored_text(F.col("output"), F.col("form"), marks) == F.col("text")).orderBy("doc_id").collect()
    assert [r.same for r in same] == [True, True] and same[0].form != "plain" and same[1].form == "plain"


def sample(rows, targets, percent, min_words, runs, buckets):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, runs + 1) for i in range(len(words) - n + 1)]

    s, t = ([0] * buckets for _ in range(2))
    for counts, texts in ((s, [r[1] for r in rows]), (t, targets)):
        for text in texts:
            for b in features(text)[1]:
                counts[b] += 1
    gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    scored = []
    for doc_id, text in rows:
        n_words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    fit = sorted((r for r in scored if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = [(*r[:4], k + 1) for k, r in enumerate(fit[:percent * len(fit) // 100])]
    return drawn + [(*r[:4], None) for r in fit[len(drawn):]] + [(*r[:4], None) for r in scored if r[4] < min_words]


@pytest.mark.parametrize("percent, min_words, runs, buckets", [(10, 20, 1, 10_000), (35, 1, 2, 50), (100, 0, 1, 7), (0, 1, 1, 7)])
def test_target_sample_matches_brute_force(spark, percent, min_words, runs, buckets):
    rng = np.random.default_rng(11)
    rows = [(i, " ".join(f"W{k}" for k in rng.integers(0, 60, rng.integers(0, 60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "!?"), (903, "w1 " * 300_000), (5, rows[5][1]), (5, rows[5][1]), (None, "w2 " * 30)]
    targets = [" ".join(f"w{k}" for k in rng.integers(0, 9, 40)) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, weight int").repartition(5)
    got = sample_like_target(docs, spark.createDataFrame([(t,) for t in targets], "text string"), percent, min_words, runs, buckets).collect()
    assert sorted(map(tuple, got), key=str) == sorted(sample(rows, targets, percent, min_words, runs, buckets), key=str)


def test_target_sample_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sample_like_target(none, none).collect() == []


def test_kth_key_matches_a_sort(spark):
    rng = np.random.default_rng(2)
    pairs = [(int(a), int(b)) for a, b in zip(rng.integers(-3, 4, 500), rng.integers(0, 40, 500))]
    keys = spark.createDataFrame(pairs, "key long, id long").repartitionByRange(6, "key").checkpoint()
    for k in (1, 2, 250, 499, 500):
        assert selection.kth_key(keys, k) == sorted(pairs)[k - 1]
    assert selection.kth_key(keys, 0) is None and selection.kth_key(keys, 501) is None


def test_long_unbroken_text_is_scanned_in_one_pass():
    # A made-up blob as of an embedded picture, with one made-up address behind it.
    blob = "".join(np.random.default_rng(1).choice(list("abcXYZ0189+/"), 1_000_000))
    new, kinds = pseudonymise(f"{blob} write to jane.roe@example.org now", b"key")
    assert kinds[-1:] == ["email"] and "jane.roe" not in new and new.endswith("@example.org now")
    # Right behind a made-up phone number, without a gap.
    assert pseudonymise("(212) 555-0147jane@example.org", b"key")[1] == ["phone", "email"]


def test_many_notices_give_the_same_labels_as_comparing_all_pairs():
    notices = ["licensed under the apache license 2 0", "mit license", "gnu general public license version 3", "gpl", "mozilla public license", "words"]
    rng, scanner = np.random.default_rng(4), Scanner(rules())
    for size in (1, 3, 8, 40):
        line = " ".join(rng.choice(notices, size))
        kept = []
        for rule in scanner.rules:
            for match in rule.pattern.finditer(line) if any(k in line for k in rule.keywords) else ():
                if not any(a <= match.start() and match.end() <= b for a, b, _ in kept):
                    kept.append((*match.span(), rule.label))
        base = {label for phrase, label in BASE_PHRASES.items() if phrase in line}
        assert scanner.scan(line.encode())[2] == base | {label for _, _, label in kept}
    places, *_ = scanner.scan(b"One MIT License \xff here. " * 50_000)
    assert places == list(range(1, 5 * 50_000, 5))
