"""Secret scanning: known forms, and random-looking strings by sliding-window entropy.

Known forms are assignments to password-like names, access key ids and long
hexadecimal strings. Beyond them, every long unbroken string is a candidate. A
window slides over it; counts of the characters in the window change by the one
that enters and the one that leaves, and so does their Shannon entropy. The
string is a secret when the entropy reaches the threshold of its character
class in a window clear of placeholder words, and it is no plain text itself. All of it is Spark SQL functions.

Offsets are code points, ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.sources.tables import read_table

#: Known forms in order of precedence, with the group that holds the secret and its least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: A quicker test that every text with a match passes.
QUICK = {
    "assign": r"(?i)(?:word|wd|ret|ken|key)[\"']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
}

#: Entropy windows in characters, and by character class the pattern of candidates and the least entropy in bits.
WINDOW = 24
CLASSES = {
    "entropy_hex": (r"[0-9A-Fa-f]{24,}", 3.2),
    "entropy_base64": (r"[A-Za-z0-9+/_=-]{24,}", 4.0),
}
#: Words of placeholders. The letters and digits joined to one of them are no part of any window.
PLACEHOLDER = (r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]*?(?i:example|sample|placeholder|changeme|x{6}|0123456789|abcdefgh))"
               r"[A-Za-z0-9]+")
#: Candidates that look random but are none: plain numbers, words in one case joined by marks, paths of words.
ALLOWED = (r"^[0-9]+$", r"^[a-z_=/+-]+$", r"^[A-Z_=/+-]+$",
           r"^(?!.*(?:[A-Za-z][A-Z]|[A-Z][^a-z]))[A-Za-z][A-Za-z/_=+-]*[a-z]$")
#: n * log2(n) in millionths of a bit for each count in a window, so that sums are exact.
_BITS = [round(n * math.log2(n) * 1e6) if n else 0 for n in range(WINDOW + 1)]

SPAN = "struct<kind:string,start:int,end:int,found:string>"
#: Running totals are taken in blocks of this size.
BLOCK = 128


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def totals_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    A fold would copy what it has gathered at every step, so each place adds up
    its own block, and each block the sums of the blocks before it.
    """
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def places(blocks: Column, sums: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, i: _bound(
            total(F.slice(sums, 1, i)),
            lambda before: F.transform(block, lambda _, j: before + total(F.slice(block, 1, j))))))

    def by_block(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.slice(all_numbers, at, BLOCK))

    return _bound(_bound(numbers, by_block), lambda blocks: _bound(
        F.transform(blocks, total), lambda sums: places(blocks, sums)))


def find_all(text: Column, pattern: str, quick: str, kind: str) -> Column:
    """All leftmost, non-overlapping matches as an array of spans with what was found."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    # What follows the last match has no match of its own.
    matched = F.filter(pieces, lambda piece: piece["found"].isNotNull())

    def spans(matches: Column) -> Column:
        lengths = F.transform(matches, lambda m: F.length(m["before"]) + F.length(m["found"]))
        placed = F.arrays_zip(matches.alias("match"), totals_before(lengths).alias("at"))
        return F.transform(placed, lambda p: _span(kind, p["at"] + F.length(p["match"]["before"]), p["match"]["found"]))

    return F.when(text.rlike(quick), _bound(matched, spans).cast(f"array<{SPAN}>")).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def _span(kind: str, start: Column, found: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(found)).alias("end"),
                    found.alias("found"))


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits, of any window of an ASCII string without a blank in it.

    It is 0 where no window is. The time taken grows with the string's length alone.
    """
    bits, blank = F.array(*map(F.lit, _BITS)), ord(" ")
    codes = F.transform(F.split(text, ""), F.ascii)
    # Each character with the one that leaves the window when it enters.
    places = F.arrays_zip(codes.alias("enters"), F.concat(F.array_repeat(F.lit(blank), window), codes).alias("leaves"))

    # Counts are one string with a character for each code, which is cheap to copy at every step.
    def count(counts: Column, code: Column) -> Column:
        return F.ascii(F.substring(counts, code + 1, F.lit(1))) - ord("@")

    def put(counts: Column, code: Column, n: Column) -> Column:
        return F.overlay(counts, F.char(n + ord("@")), code + 1, F.lit(1))

    def slide(state: Column, place: Column) -> Column:
        enters, counts = place["enters"], state["counts"]
        leaves = F.when(state["filled"] >= window, place["leaves"])
        own, other = count(counts, enters), count(counts, leaves)
        # The counts and the sum of n * log2(n) change only for the character that enters and the one that leaves.
        same = F.coalesce(enters == leaves, F.lit(False))
        grown = put(counts, enters, own + 1)
        total = (state["sum"] + F.get(bits, own + 1) - F.get(bits, own)
                 + F.coalesce(F.get(bits, other - 1) - F.get(bits, other), F.lit(0)))
        moved = F.struct(
            F.when(same, counts).when(leaves.isNull(), grown).otherwise(put(grown, leaves, other - 1)).alias("counts"),
            F.when(same, state["sum"]).otherwise(total).alias("sum"),
            F.least(state["filled"] + 1, F.lit(window)).alias("filled"), state["least"].alias("least"))
        full = moved["filled"] >= window
        kept = moved.withField("least", F.when(full, F.least(moved["least"], moved["sum"])).otherwise(moved["least"]))
        return F.when(enters == blank, begin.withField("least", state["least"])).otherwise(kept)

    begin = F.struct(F.lit("@" * 128).alias("counts"), F.lit(0).alias("sum"), F.lit(0).alias("filled"),
                     F.lit(_BITS[window]).alias("least"))
    return F.aggregate(F.filter(places, lambda place: place["enters"].isNotNull()), begin, slide,
                       lambda s: F.lit(math.log2(window)) - s["least"] / (window * 1e6))


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secret_spans") -> DataFrame:
    """Add an array of spans (kind, start, end, found), known forms first, each in order of place.

    An entropy span that lies in a span of a known form is left out. Null and
    empty texts have no spans; repeated rows are each scanned and kept; a column
    with the name of the added one is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    known = []
    for kind, (pattern, group, least) in FORMS.items():
        found = find_all(content, pattern, QUICK[kind], kind)
        known.append(F.filter(found, lambda s: F.length(F.regexp_extract(s["found"], pattern, group)) >= least))
    strange = []
    for kind, (pattern, least) in CLASSES.items():
        found = find_all(content, pattern, pattern, kind)
        strange.append(F.filter(found, lambda s: ~F.exists(
            F.array(*map(F.lit, ALLOWED)), lambda allowed: F.rlike(s["found"], allowed))
            & (peak_entropy(F.regexp_replace(s["found"], PLACEHOLDER, " ")) >= least)))
    out = docs.withColumn("__known", F.concat(*known)).withColumn("__strange", F.concat(*strange))
    new = F.filter("__strange", lambda s: ~F.exists(
        "__known", lambda k: (k["start"] <= s["start"]) & (s["end"] <= k["end"])))
    return out.withColumn(spans, F.concat("__known", new)).drop("__known", "__strange")


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then in order of kind, joined by commas."""
    order = [*FORMS, *CLASSES]
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, order)), s["kind"]).alias("order"),
        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("shown")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["shown"]), ",")


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by known form, a digest of those spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs).drop("text")
    base = F.filter("secret_spans", lambda s: s["kind"].isin(*FORMS))
    counts = [F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("secret_spans")).alias("spans"))
