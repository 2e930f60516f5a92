"""Stages of the corpus pipeline together, on pages made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_one_whole_page_stays_of_many_mirrored_ones(spark):
    # Made-up mirrors of one page: each has its own date, some another case or trailing white space.
    lines = [" ".join(f"l{n}w{k}" for k in range(40)) for n in range(6)]
    pages = ["\n".join([f"Fetched on day{i}", *lines, "Shared footer"]) for i in range(14)]
    pages = [p.upper() if i % 5 == 1 else p.replace("\n", " \n") if i % 5 == 2 else p for i, p in enumerate(pages)]
    others = [f"Own words of page{i} and nothing else{i}\nShared footer" for i in range(12)]
    rows = [(i, t) for i, t in enumerate(pages + others)] + [(None, pages[3]), (None, pages[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = corpus_pipeline.without_common_lines(spark, docs, "").checkpoint()
    left = {r.doc_id: r.text for r in corpus_pipeline.one_of_each_group(spark, cleaned, "").collect() if r.doc_id is not None}
    assert left == {0: pages[0].removesuffix("\nShared footer")} | {14 + i: t.removesuffix("\nShared footer") for i, t in enumerate(others)}


def test_benchmark_pages_go_and_sources_are_mixed(spark, tmp_path):
    # Made-up pages: one is a benchmark passage, one only quotes a few of its words; odd rows have no text, id or source.
    passage = " ".join(f"q{k}" for k in range(30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(0, passage, "a", 1), (1, "q1 q2 q3 and own words", "a", 2), (2, None, "a", 3), (None, "no id here", None, 4)]
    rows += [(10 + i, " ".join(["word"] * (5 + i % 7)), "ab"[i % 2], 5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).checkpoint()
    assert clean.columns == docs.columns
    assert sorted(map(str, clean.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id != 0)
    mix = corpus_pipeline.mixed(spark, clean, "")
    assert mix.columns == [*docs.columns, "copy"]
    copies = [(r.doc_id, r["size"], r.text, r["copy"]) for r in mix.collect()]
    assert len(copies) == len(set(copies)) and all(text and 1 <= copy <= 3 for _, _, text, copy in copies)
    assert corpus_pipeline.mixed(spark, clean.limit(0), "").isEmpty()
