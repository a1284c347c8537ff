"""Find secrets in whole texts: known forms, and long strings that look random.

Three known forms are found by pattern. Beyond them, every long run of key
characters is a candidate: a window slides over it, and the Shannon entropy of
the window's characters is kept up to date from the counts of the character that
enters and the one that leaves. Windows above the limit of their own character
class give a span, so a name or path joined to a key does not hide it. Parts that
hold a placeholder end a candidate, and an allow-list explains whole candidates.

Positions count code points; the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms: pattern, and what a match needs to count. A failing match still
# uses up its characters.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Long candidates are searched in pieces; each holds all windows that begin in its first STEP characters.
STEP = 64
PIECES = rf"(?=([A-Za-z0-9+/_=-]{{1,{STEP + WINDOW - 1}}}))[A-Za-z0-9+/_=-]{{1,{STEP}}}"
# Placeholders explain the part between separators that they stand in, and no other.
# The last two are the parts of a well-known sample key that do not say so themselves.
PLACEHOLDER = r"(?i:example|sample|placeholder|changeme|xxxx|0123456789|abcdefgh|wJalrXUtnFEMI|K7MDENG)"
CANDIDATE = (r"(?<![A-Za-z0-9+])(?=[A-Za-z0-9+/_=-]{20})"
             rf"(?:[/_=-]|(?<![A-Za-z0-9+])(?![A-Za-z0-9+]*{PLACEHOLDER})[A-Za-z0-9+]++)++")
# Character classes in order: pattern, and bits per character that are suspicious.
# Twenty random characters have about 3.3 bits with 16 symbols and 4.0 with 64;
# runs of digits (numbers, times) never reach their limit.
CLASSES = ((r"^[0-9]+$", 9.0), (r"^([0-9a-f]+|[0-9A-F]+)$", 3.0), (r"", 3.8))
# Strings that are long but no secret: words in one case or capitalised, words
# joined by separators, and paths.
ALLOWED = r"^[A-Z]?[a-z]+$|^[A-Z]+$|^(?:[A-Za-z]{1,15}+[/_=-]++)++[A-Za-z]{0,15}$"


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found) for every leftmost, non-overlapping match.

    Splitting at the pattern gives the text between matches; its lengths and
    those of the matches add up to the positions.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    step = lambda done, pair: F.struct(
        (done["at"] + F.length(pair["gap"]) + F.length(pair["found"])).alias("at"),
        F.when(pair["found"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(F.struct(
            (done["at"] + F.length(pair["gap"])).alias("start"),
            (done["at"] + F.length(pair["gap"]) + F.length(pair["found"])).alias("end"), pair["found"].alias("found"))))).alias("spans"))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,found:string>>")
    pairs = F.arrays_zip(between.alias("gap"), found.alias("found"))
    return F.when(F.size(between) > 1, F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])).otherwise(none)


def _high_window(string: Column) -> Column:
    """(first, last) offsets covered by windows whose entropy reaches the limit of their class, or nulls.

    With counts c, a full window has log2(W) - sum(c * log2 c) / W bits. The sum
    changes only by the terms of the entering and the leaving character.
    """
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    limit = lambda window: F.coalesce(*[F.when(window.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES])
    count = lambda window, char: F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def step(state: Column, at: Column) -> Column:
        window = F.substring(string, F.greatest(at - WINDOW, F.lit(1)), F.least(at - 1, F.lit(WINDOW)))
        enters, leaves = F.substring(string, at, F.lit(1)), F.when(at > WINDOW, F.substring(string, at - WINDOW, F.lit(1)))
        out = F.when(leaves.isNotNull(), count(window, leaves)).otherwise(0)
        before = count(window, enters) - F.when(enters == leaves, 1).otherwise(0)
        total = state["total"] - weight(out) + weight(out - 1) - weight(before) + weight(before + 1)
        high = (at >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= limit(F.substring(string, at - WINDOW + 1, F.lit(WINDOW))))
        return F.struct(total.alias("total"), F.when(high, F.coalesce(state["first"], at - WINDOW)).otherwise(state["first"]).alias("first"),
                        F.when(high, at).otherwise(state["last"]).alias("last"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(string)), start, step)


def _high_span(string: Column) -> Column:
    """(first, last) offsets from the first to the last such window of a whole candidate, or nulls.

    Pieces are searched from the left until one has such a window, then from the
    right. A piece with too few different characters for any limit has none.
    """
    pieces = F.regexp_extract_all(string, F.lit(PIECES), F.lit(1))
    varied = lambda piece: F.size(F.array_distinct(F.split(piece, ""))) >= 2 ** min(bits for _, bits in CLASSES)

    def nearest(ordered: Column, start: Column, step: int, end: str) -> Column:
        search = lambda state, piece: F.when(state["found"].isNotNull(), state).otherwise(F.struct(
            (state["at"] + step).alias("at"), F.when(varied(piece), state["at"] + _high_window(piece)[end]).alias("found")))
        return F.aggregate(ordered, F.struct(start.alias("at"), F.lit(None).cast("int").alias("found")), search, lambda state: state["found"])

    first = nearest(pieces, F.lit(0), STEP, "first")
    last = nearest(F.reverse(pieces), (F.size(pieces) - 1) * STEP, -STEP, "last")
    return F.struct(first.alias("first"), F.when(first.isNotNull(), last).alias("last"))


def scan_secrets(docs: DataFrame, text_col: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Add ``secrets`` to every row: an array of (start, kind, end, found) sorted by start, then kind.

    ``kind`` is an index into ``KINDS``. The allow-list suppresses only spans found by entropy, and so does a
    known form that covers them. Null and empty texts have an empty array. An
    existing column ``secrets`` is replaced; all others pass unchanged.
    """
    docs = docs.drop("secrets")
    own = {c: f"own_{k}" for k, c in enumerate(docs.columns)}  # no column of the documents shares a name with those used here
    text = F.coalesce(F.col(own[text_col]), F.lit(""))
    kind = lambda spans, k: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end"), s["found"].alias("found")))
    long_enough = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 8
    known = F.concat(kind(F.filter(_matches(text, ASSIGN), long_enough), 0), kind(_matches(text, ACCESS), 1), kind(_matches(text, HEX), 2))

    seen = F.transform(F.filter(_matches(text, CANDIDATE), lambda s: (F.length(s["found"]) >= WINDOW) & ~s["found"].rlike(allowed)),
                       lambda s: F.struct(s.alias("s"), _high_span(s["found"]).alias("w")))
    random = F.transform(F.filter(seen, lambda x: x["w"]["first"].isNotNull()), lambda x: F.struct(
        (x["s"]["start"] + x["w"]["first"]).alias("start"), F.lit(3).alias("kind"), (x["s"]["start"] + x["w"]["last"]).alias("end"),
        F.substring(x["s"]["found"], x["w"]["first"] + 1, x["w"]["last"] - x["w"]["first"]).alias("found")))
    covered = lambda r: F.exists("_known", lambda k: (k["start"] <= r["start"]) & (k["end"] >= r["end"]))
    return (docs.toDF(*own.values()).withColumn("_known", known).withColumn("_random", random)
            .withColumn("secrets", F.array_sort(F.concat("_known", F.filter("_random", lambda r: ~covered(r)))))
            .select(*[F.col(name).alias(c) for c, name in own.items()], "secrets"))


def span_text(secrets: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")
