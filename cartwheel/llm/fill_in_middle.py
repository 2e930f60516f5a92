"""Documents cut into prefix, middle and suffix, so that a model learns to fill gaps.

A text is a row of units, by default its lines. Two cuts between units come from a hash of the document's id. A pattern made for
the row, with counted possessive groups, then matches prefix, middle and suffix at once and puts them in the order of the output.
Possessive groups never step back, so a text of any length is matched in one pass and without a deep stack.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

LINES = r"[^\n]*\n|[^\n]+"
#: Stand before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that depend on ``seed`` and the document only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _quoted(mark: str) -> str:
    """``mark`` for use in the replacement of a pattern."""
    return re.sub(r"([\\$])", r"\\\1", mark)


def fill_in_middle(documents: DataFrame, unit: str = LINES, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``documents`` with their texts in training form: all columns, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``unit`` is a pattern that splits any text without gaps; ``n`` counts the units. Of all documents, ``percent`` are cut:
    ``suffix_first_percent`` of them into suffix, prefix, middle (form ``spm``), the others into prefix, suffix, middle (``psm``),
    each part behind its mark. The others stay as they are (``plain``, no part lengths), and so do texts that are null, empty, not
    valid UTF-8 or hold a mark. The same id is always cut alike; a null id counts as an empty one. Input columns with the
    names of new ones are replaced.
    """
    added = ["n", "form", "prefix_chars", "middle_chars", "output"]
    columns = [F.col(c) for c in documents.columns if c not in added]
    text, (first, second, chance, order) = F.coalesce(F.col("__text"), F.lit("")), _draws(F.col("doc_id"), seed)
    prefix_mark, suffix_mark, middle_mark = marks
    plain = (text == "") | ~F.is_valid_utf8(text) | (chance % 100 >= percent)
    for mark in marks:
        plain = plain | text.contains(mark)
    counted = (documents.select(*columns, F.col("text").alias("__text"))
               .withColumn("n", F.regexp_count(text, F.lit(unit)).cast("long"))
               .withColumn("form", F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
               .withColumn("__cuts", F.array_sort(F.array(first % (F.col("n") + 1), second % (F.col("n") + 1)))))
    a, b = F.col("__cuts")[0], F.col("__cuts")[1]
    pattern = F.concat(F.lit(rf"\A((?:{unit}){{"), a.cast("string"), F.lit(rf"}}+)((?:{unit}){{"), (b - a).cast("string"), F.lit(r"}+)((?s:.*))\z"))
    ordered = F.when(F.col("form") == "psm", f"{_quoted(prefix_mark)}$1{_quoted(suffix_mark)}$3{_quoted(middle_mark)}$2").otherwise(
        f"{_quoted(suffix_mark)}$3{_quoted(prefix_mark)}$1{_quoted(middle_mark)}$2")
    cut = counted.withColumn("output", F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, ordered)))
    output, middle_at = F.col("output"), F.instr("output", middle_mark)
    # The prefix ends before the suffix's mark or, behind the suffix, before the middle's.
    prefix_end = F.when(F.col("form") == "psm", F.instr("output", suffix_mark)).otherwise(middle_at)
    is_cut = F.col("form") != "plain"
    return cut.select(
        *columns, "n", "form",
        F.when(is_cut, prefix_end - F.instr("output", prefix_mark) - len(prefix_mark)).cast("long").alias("prefix_chars"),
        F.when(is_cut, F.length(output) - middle_at + 1 - len(middle_mark)).cast("long").alias("middle_chars"), "output")


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    p, s, m = map(re.escape, marks)
    return (F.when(form == "psm", F.regexp_replace(output, rf"(?s)\A{p}(.*?){s}(.*?){m}(.*)\z", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, rf"(?s)\A{s}(.*?){p}(.*?){m}(.*)\z", "$2$3$1"))
            .otherwise(output))
