"""Hashed bag-of-words text vectors (feature hashing, Weinberger et al. 2009).

A lexical stand-in for a hosted embedding model: lower-case the text, split it
at every character that is not a Unicode letter or digit, and count each token
in bucket ``(first 8 hex digits of MD5(token), as unsigned int) mod dims``. The
counts are scaled to unit length; text without tokens gives all zeros. Word
order and case do not matter, and the rule is reproducible in any engine.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DIMS = 256
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text``, empty pieces dropped; NULL text gives []."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_SPLIT)
    return F.array_remove(parts, "")


def token_bucket(token: Column, dims: int = DIMS) -> Column:
    return F.pmod(F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint"), F.lit(dims))


def _scaled(values: Column) -> Column:
    """Unit-length copy of an array held in a lambda variable (evaluated once)."""
    return F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + x * x,
        lambda sumsq: F.when(sumsq > 0, F.transform(values, lambda x: x / F.sqrt(sumsq))).otherwise(values),
    )


def unit_vector(values: Column) -> Column:
    """Scale an array of doubles to unit length; an all-zero array stays zero.

    The norm is computed once, in the finishing step of an ``aggregate``, so
    the input is never re-evaluated per element.
    """
    return F.transform(F.array(values), _scaled)[0]


def hashed_terms(text: Column, dims: int = DIMS) -> Column:
    """Hashed bag of words of ``text`` as ARRAY<STRUCT<slot: INT, weight: DOUBLE>>: the buckets in use, in order, scaled to unit length."""
    def counted(buckets: Column) -> Column:
        return F.transform(F.array_sort(F.array_distinct(buckets)), lambda slot: F.struct(
            slot.cast("int").alias("slot"),
            (F.size(buckets) - F.size(F.array_remove(buckets, slot))).cast("double").alias("n")))

    def scaled(used: Column) -> Column:
        return F.aggregate(used, F.lit(0.0), lambda acc, u: acc + u["n"] * u["n"], lambda sumsq: F.transform(
            used, lambda u: F.struct(u["slot"].alias("slot"), (u["n"] / F.sqrt(sumsq)).alias("weight"))))

    # One-item arrays bind a value once, so that nothing upstream is evaluated again for each use.
    buckets = F.transform(tokens(text), lambda t: token_bucket(t, dims))
    return F.transform(F.transform(F.array(buckets), counted), scaled)[0]


def laid_out(terms: Column, dims: int = DIMS) -> Column:
    """``terms`` as ARRAY<DOUBLE>: their weights, with runs of zeros between the slots in use."""
    def fill(used: Column) -> Column:
        def slot_before(i: Column) -> Column:
            return F.coalesce(F.get(used, i - 1)["slot"], F.lit(-1))

        return F.concat(
            F.flatten(F.transform(used, lambda u, i: F.concat(
                F.array_repeat(F.lit(0.0), u["slot"] - slot_before(i) - 1), F.array(u["weight"])))),
            F.array_repeat(F.lit(0.0), F.lit(dims - 1) - slot_before(F.size(used))))

    return F.transform(F.array(terms), fill)[0]


def hashed_vector(text: Column, dims: int = DIMS) -> Column:
    """Unit-length hashed bag-of-words vector of ``text`` as ARRAY<DOUBLE>. The cost follows the words of the text, not ``dims``."""
    return laid_out(hashed_terms(text, dims), dims)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def parse_whole(name: str) -> Column:
    """The text column ``name`` as a variant if all of it is one JSON value, else NULL.

    The text is parsed as the first of two array elements; the second is its own hash, which no text can hold. Both are
    found again only if the text neither ends early nor brings further values.
    """
    seal = F.md5(F.col(name))
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(name), F.lit(',"'), seal, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string").eqNullSafe(seal) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))
