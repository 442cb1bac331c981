"""Finds secrets in texts: assignments, access keys, long hex strings, and strings that look random.

All work is done in column expressions, on whole texts.  A string looks random if some window of
it has high Shannon entropy for its kind of characters; an allow-list names harmless ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
#: A name for a secret, a sign, and its value, which must have 6 characters or more.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 6
#: An access key id of 20 characters or more.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
#: A whole run of 24 or more hex digits.
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Characters in a window of the entropy scan, and the shortest string that it reads.
WINDOW = 20
#: A whole run of characters that keys are written in.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Least entropy of a window, in bits, by kind of characters: hex digits only, or letters and digits.
HEX_BITS, MIXED_BITS = 3.0, 3.9
#: Strings that are no secrets although they look random: rows of the alphabet, the digits or the keyboard,
#: placeholders, UUIDs and checksums that say what they are.
ALLOWED = (r"(?i)abcdefgh|01234567|12345678|qwertyui|example|sample|placeholder|changeme|sha(1|256|384|512)[-_=]"
           r"|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")

#: Elements handled in one step of a running total, and characters in one piece of a long string.
_BLOCK, _PIECE = 256, 4096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_totals(values: Column) -> Column:
    """Totals up to each element of an array of longs, in blocks, so that long arrays stay cheap."""
    def totals(items: Column) -> Column:
        return F.aggregate(items, F.array(F.lit(0).cast("long")),
                           lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def in_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK))
        return F.transform(starts, lambda k: totals(F.slice(items, k, _BLOCK)))

    def shifted(blocks: Column) -> Column:
        return let(totals(F.transform(blocks, lambda block: F.element_at(block, -1))), lambda before: F.flatten(F.transform(
            blocks, lambda block, k: F.transform(F.slice(block, 2, _BLOCK), lambda total: total + before[k]))))

    return let(let(values, in_blocks), shifted)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, as structs of found, start and end.

    Places count characters from 0, and the end is exclusive.
    """
    def placed(hits: Column, gaps: Column) -> Column:
        steps = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), lambda hit, gap: (F.length(hit) + F.length(gap)).cast("long"))
        return let(running_totals(steps), lambda ends: F.zip_with(hits, ends, lambda hit, end: F.struct(
            hit.alias("found"), (end - F.length(hit)).alias("start"), end.alias("end"))))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda hits: let(F.split(text, pattern, -1), lambda gaps: placed(hits, gaps)))
    # Most texts have none and are read only once.
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<found: string, start: bigint, end: bigint>>"))


def random_stretch(found: Column, bits: Column, window: int = WINDOW) -> Column:
    """From the first to the last window of a string with an entropy of ``bits`` or more: a struct of first and last.

    The characters of a window are counted as it slides: one count goes up and one down, and the sum of
    count * log2(count), which gives the entropy, changes by the difference.  Both are null if no window
    is that random.  The string must be made of characters from ``+`` to ``z``.
    """
    growth = F.array(*[F.lit((c + 1) * math.log2(c + 1) - (c * math.log2(c) if c else 0)) for c in range(window + 1)])
    highest = window * (math.log2(window) - bits) + 1e-9
    nothing = F.struct(F.array_repeat(F.lit(0), 80).alias("counts"), F.lit(0.0).alias("total"),
                       F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def counted(state: Column, code: Column, step: int) -> Column:
        counts = state["counts"]
        return let(F.element_at(counts, code), lambda count: F.struct(
            F.concat(F.slice(counts, F.lit(1), code - 1), F.array(count + step), F.slice(counts, code + 1, F.lit(80))).alias("counts"),
            (state["total"] + step * growth[count + min(step, 0)]).alias("total"),
            state["first"].alias("first"), state["last"].alias("last")))

    def marked(state: Column, at: Column) -> Column:
        random = (at >= window) & (state["total"] <= highest)
        return F.struct(state["counts"].alias("counts"), state["total"].alias("total"),
                        F.when(random, F.coalesce(state["first"], at - window)).otherwise(state["first"]).alias("first"),
                        F.when(random, at).otherwise(state["last"]).alias("last"))

    def scanned(codes: Column) -> Column:
        def slide(state: Column, at: Column) -> Column:
            entered = counted(state, codes[at - 1], 1)
            left = let(entered, lambda now: F.when(at > window, counted(now, codes[at - 1 - window], -1)).otherwise(now))
            return let(left, lambda now: marked(now, at))

        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), nothing, slide)

    def piece(text: Column, k: Column) -> Column:
        codes = F.transform(F.split(text, ""), lambda letter: F.ascii(letter) - 42)
        return let(let(codes, scanned), lambda state: F.struct(
            (state["first"] + k * _PIECE).alias("first"), (state["last"] + k * _PIECE).alias("last")))

    # Pieces overlap by one character less than a window, so every window lies whole in one of them.
    pieces = F.regexp_extract_all(found, F.lit(f"(?=(.{{1,{_PIECE + window - 1}}})).{{1,{_PIECE}}}"), F.lit(1))
    return let(F.transform(pieces, piece), lambda parts: F.struct(
        F.array_min(F.transform(parts, lambda part: part["first"])).alias("first"),
        F.array_max(F.transform(parts, lambda part: part["last"])).alias("last")))


def secret_spans(docs: DataFrame, allowed: str = ALLOWED, hex_bits: float = HEX_BITS, mixed_bits: float = MIXED_BITS) -> DataFrame:
    """All secrets of every text: doc_id and ``spans``, an array of structs of kind, start and end.

    Spans are in order of their start, then of their kind as in ``KINDS``; those of different kinds may overlap.  An
    ``entropy`` span runs over the random windows of a string that has letters and digits, is not matched by
    ``allowed`` and is no ``hex`` span already.  Null and empty texts have none.  Every row is
    scanned on its own, repeated ones too; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))

    def spans(kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end")))

    def suspicious(x: Column) -> Column:
        found = x["found"]
        return found.rlike("[0-9]") & found.rlike("[A-Za-z]") & ~found.rlike(f"^{HEX}$") & ~found.rlike(allowed)

    def stretch(x: Column) -> Column:
        bits = F.when(x["found"].rlike("^[0-9A-Fa-f]+$"), hex_bits).otherwise(mixed_bits)
        return let(random_stretch(x["found"], bits), lambda found: F.struct(
            (x["start"] + found["first"]).alias("start"), (x["start"] + found["last"]).alias("end")))

    assigned = F.filter(matches(text, ASSIGN), lambda x: F.length(F.regexp_extract(x["found"], ASSIGN, 2)) >= SHORTEST_VALUE)
    random = F.filter(F.transform(F.filter(matches(text, CANDIDATE), suspicious), stretch), lambda x: x["start"].isNotNull())
    found = {"assign": assigned, "access": matches(text, ACCESS), "hex": matches(text, HEX), "entropy": random}
    names = F.array(*map(F.lit, KINDS))
    return (docs.select(F.col("doc_id").cast("long"), F.array_sort(F.concat(*(spans(k, x) for k, x in found.items()))).alias("spans"))
            .select("doc_id", F.transform("spans", lambda x: F.struct(
                names[x["kind"]].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("spans")))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts and a digest of the spans of every text.

    Columns: doc_id; n_assign, n_access and n_hex; base_sha256, the digest of the spans of these three kinds; and
    spans, all of them.  Spans are written as kind:start:end with commas between.
    """
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"] != "entropy")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
