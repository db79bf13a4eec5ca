"""Secrets in texts: known forms, and tokens whose characters look drawn at random.

A long token with letters and digits gets the encoding its characters allow.
A battery then asks whether a random key in that encoding could look like it:
a chi-squared test of alphabet uniformity, a test of the share of digits, a
runs test and a serial-correlation test.  Short tokens are easily mistaken,
so acceptance is decided for each length class apart: from the p-values of
all tokens of the class the share of ordinary tokens above any bound is
estimated, and the bound is set where it is small enough.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.llm.storage import stored

KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.05
LEAST_P = 0.02

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LONG_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
_ANY = rf"(?i:passw|secret|token|api_?key)|AKIA|{LONG_TOKEN}"

_HEX_DIGITS = "0123456789abcdef"
_BASE32 = "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BASE64 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/"


def _blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each has items, so that work on a text's matches doesn't grow with their square."""
    size = F.greatest(F.ceil(F.sqrt(F.size(items).cast("double"))).cast("int"), F.lit(1))
    return F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.size(items) / size).cast("int") - 1, F.lit(0))),
                       lambda i: F.slice(items, i * size + 1, size))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern: array of (start, end, found), in characters, end exclusive."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    spans = "array<struct<start:int,end:int,found:string>>"

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        at = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0))
        start = F.struct(at.alias("at"), F.array().cast(spans).alias("spans"))
        return F.array_append(done, F.aggregate(block, start, add))

    nothing = F.array().cast(f"array<struct<at:int,spans:{spans}>>")
    return _once(F.filter(pairs, lambda pair: pair["found"].isNotNull()),
                 lambda found: F.aggregate(_blocks(found), nothing, add_block, lambda done: F.flatten(done["spans"])))


def _apart(tokens: Column, spans: Column) -> Column:
    """The tokens that overlap none of the spans.  Whole blocks of spans are passed over where a token lies outside them."""
    def ranged(block: Column) -> Column:
        return F.struct(F.array_min(block["start"]).alias("start"), F.array_max(block["end"]).alias("end"), block.alias("spans"))

    def meets(token: Column, other: Column) -> Column:
        return (other["start"] < token["end"]) & (token["start"] < other["end"])

    return _once(F.transform(_blocks(spans), ranged), lambda blocks: F.filter(
        tokens, lambda t: ~F.exists(blocks, lambda block: F.coalesce(meets(t, block), F.lit(False))
                                    & F.exists(block["spans"], lambda span: meets(t, span)))))


def _tail(z: Column) -> Column:
    """Chance of a normal value beyond ``z``, by a logistic approximation good to 0.0002."""
    z = F.least(F.greatest(z, F.lit(-12.0)), F.lit(12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness(token: Column) -> Column:
    """The chance that a random key in the token's encoding passes the battery as badly as this one.

    The smallest p-value of the four tests times four, 1 at most.
    """
    lower = F.when(token.rlike("^[0-9A-F]+$"), F.lower(token)).otherwise(F.translate(F.rtrim(token, F.lit("=")), "-_", "+/"))
    alphabet = (F.when(lower.rlike("^[0-9a-f]+$"), _HEX_DIGITS).when(lower.rlike("^[A-Z2-7]+$"), _BASE32).otherwise(_BASE64))
    size = F.length(alphabet).cast("double")
    digits = F.when(size == 32, 6.0).otherwise(10.0) / size
    codes = F.transform(F.filter(F.split(lower, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c).cast("double") - 1)

    def measure(values: Column) -> Column:
        n = F.greatest(F.size(values), F.lit(2)).cast("double")
        squares = F.aggregate(F.transform(F.array_distinct(values), lambda v: F.size(F.filter(values, lambda x: x == v)).cast("double")),
                              F.lit(0.0), lambda total, count: total + count * count)
        middle, spread = (size - 1) / 2, (size * size - 1) / 12
        start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("high"), F.lit(0.0).alias("digits"),
                         F.lit(1.0).alias("runs"), F.lit(0.0).alias("serial"))

        def step(s: Column, x: Column) -> Column:
            turned = ((x > middle) != (s["last"] > middle)).cast("double")
            return F.struct(x.alias("last"), (s["high"] + (x > middle).cast("double")).alias("high"),
                            (s["digits"] + (x < digits * size).cast("double")).alias("digits"),
                            (s["runs"] + F.coalesce(turned, F.lit(0.0))).alias("runs"),
                            (s["serial"] + F.coalesce((x - middle) * (s["last"] - middle), F.lit(0.0))).alias("serial"))

        def p_value(s: Column) -> Column:
            uneven = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))
            share = F.abs(s["digits"] - n * digits) / F.sqrt(n * digits * (1 - digits))
            pairs = 2 * s["high"] * (n - s["high"])
            spread_of_runs = F.sqrt(F.greatest(pairs * (pairs - n) / (n * n * (n - 1)), F.lit(1e-9)))
            runs = F.abs(s["runs"] - pairs / n - 1) / spread_of_runs
            serial = F.abs(s["serial"]) / (spread * F.sqrt(n - 1))
            return F.least(F.lit(1.0), 4 * F.least(_tail(uneven), 2 * _tail(share), 2 * _tail(runs), 2 * _tail(serial)))

        return F.aggregate(values, start, step, p_value)

    return _once(codes, measure)


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and ``entities``: array of ``kind``, ``start``, ``end`` (characters, end exclusive), ``by_pattern``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no secrets.  Random-looking tokens that overlap a known form are
    not repeated.  ``false_share`` bounds the estimated share of ordinary
    tokens among the random-looking ones of a length class.
    """
    text = F.coalesce("text", F.lit(""))

    def known(pattern: str, kind: str, keep=None) -> Column:
        found = located(text, pattern)
        found = F.filter(found, keep) if keep else found
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                     m["end"].alias("end"), F.lit(True).alias("by_pattern")))

    base = F.concat(known(ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 1)) >= 8),
                    known(ACCESS, "access"), known(HEX, "hex"))
    tokens = F.filter(located(text, LONG_TOKEN), lambda m: m["found"].rlike("[0-9]") & m["found"].rlike("[A-Za-z]"))
    empty_base = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,by_pattern:boolean>>)")
    empty_tokens = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")
    worth = text.rlike(_ANY)
    scanned = docs.select("doc_id", F.when(worth, base).otherwise(empty_base).alias("base"),
                          F.when(worth, tokens).otherwise(empty_tokens).alias("tokens"))
    free = _apart(F.col("tokens"), F.col("base"))
    tested = F.transform(free, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"),
                                                  F.floor(F.log2(t["end"] - t["start"])).cast("int").alias("size"),
                                                  randomness(t["found"]).alias("p")))
    scanned = stored(scanned.select("doc_id", "base", tested.alias("tokens")), "secrets")

    bounds = {row["size"]: row["bound"] for row in acceptance(scanned.select(F.inline("tokens")), false_share).collect()}
    if bounds:
        bound = F.create_map(*(F.lit(x) for pair in bounds.items() for x in pair))
        chosen = F.filter("tokens", lambda t: t["p"] >= F.coalesce(bound[t["size"]], F.lit(2.0)))
        extra = F.transform(chosen, lambda t: F.struct(F.lit("random").alias("kind"), t["start"].alias("start"),
                                                       t["end"].alias("end"), F.lit(False).alias("by_pattern")))
    else:
        extra = empty_base
    return scanned.select("doc_id", F.concat("base", extra).alias("entities"))


def acceptance(tokens: DataFrame, false_share: float) -> DataFrame:
    """Per length class (``size``) the least p-value at which tokens count as random.

    Random keys have evenly spread p-values, so twice their number above one
    half tells how many there are; what exceeds it above a bound is ordinary.
    At most 31 classes with 50 steps each come out of the first aggregation.
    """
    steps = tokens.groupBy("size", F.least(F.floor(F.col("p") * 50), F.lit(49)).alias("step")).agg(F.count("*").alias("n"))
    above = Window.partitionBy("size").orderBy(F.desc("step"))
    keys = 2 * F.sum(F.when(F.col("step") >= 25, F.col("n")).otherwise(0)).over(Window.partitionBy("size"))
    counted = steps.select("size", (F.col("step") / 50).alias("bound"), F.sum("n").over(above).alias("taken"), keys.alias("keys"))
    fine = (F.col("taken") - F.col("keys") * (1 - F.col("bound")) <= false_share * F.col("taken")) & (F.col("bound") >= LEAST_P)
    return counted.where(fine).groupBy("size").agg(F.min("bound").alias("bound"))
