"""Secrets in texts: credential patterns, and strings too random to be words.

Everything is a column expression. Texts without a match cost one regular-expression scan per
kind; positions are worked out only where something matched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
SPAN = "struct<start:bigint,kind:int,end:bigint>"

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"

# A candidate is a whole run of key characters with a letter and a digit. One without a digit must
# change from lower to upper case so often, which names of joined words seldom do. Letters of one case
# alone are taken for words.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_=-]{%d,}+"
CASE_CHANGES = 3

# Well-formed identifiers that look random but give no access: UUIDs and integrity digests.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
    r"^sha(1|256|384|512)-[A-Za-z0-9+/]+=*$",
)


@dataclass(frozen=True)
class EntropyRule:
    """Bits of entropy per character that a window must reach, by the candidate's character class.

    A smaller alphabet repeats characters more often. Of random strings as long as the window, 99 in
    100 reach the bits of their class: lower case with digits, upper case with digits (set for the 32
    characters of base32), and all others. For hexadecimal digits it is 96 in 100.
    """

    window: int = 20
    hex_bits: float = 3.0
    lower_bits: float = 3.4
    upper_bits: float = 3.34
    mixed_bits: float = 3.64
    allowed: tuple[str, ...] = ALLOWED


def _located(text: Column, pattern: str, value_group: int = 0) -> Column:
    """All matches in order as ``(start, end, value)``, in characters: the text between them gives the positions."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.length(match["whole"])
        one = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(one)).alias("out"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), none.alias("out"))
    matches = F.filter(found, lambda m: m["whole"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(matches, begin, step, lambda s: s["out"])).otherwise(none)


def _spans(matches: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind))
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), number.alias("kind"), m["end"].alias("end")))


def _weight(count: Column) -> Column:
    """``n log2 n``, the part of a window's entropy that a character seen ``n`` times accounts for."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def _random_part(value: Column, rule: EntropyRule) -> Column:
    """First start and last end of the windows of a candidate that reach their class's entropy, else -1 twice.

    The window moves by one character; only the counts of the characters that leave and enter
    change its entropy.
    """
    size = rule.window
    # The class is that of the key itself where a name and "=" come first.
    bits = (
        F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), rule.hex_bits)
        .when(value.rlike("(^|=)[a-z0-9]{%d,}$" % size), rule.lower_bits)
        .when(value.rlike("(^|=)[A-Z0-9]{%d,}=*$" % size), rule.upper_bits)
        .otherwise(rule.mixed_bits)
    )
    bound = F.struct(F.split(value, "").alias("chars"), bits.alias("bits"))

    def windows(given: Column) -> Column:
        chars = given["chars"]

        def step(state: Column, i: Column) -> Column:
            full = i > size
            before = F.slice(chars, F.greatest(i - size, F.lit(1)), F.least(i - 1, F.lit(size)))
            count = lambda c: F.size(F.filter(before, lambda x: x == c))
            entering = F.element_at(chars, i)
            leaving = F.when(full, F.element_at(chars, F.greatest(i - size, F.lit(1))))
            left = F.when(full, count(leaving)).otherwise(0)
            met = count(entering) - F.when(full & (leaving == entering), 1).otherwise(0)
            total = state["total"] - _weight(left) + _weight(left - 1) + _weight(met + 1) - _weight(met)
            random = (i >= size) & (F.log2(F.lit(float(size))) - total / size >= given["bits"])
            return F.struct(
                total.alias("total"),
                F.when(random & (state["first"] < 0), i - size).otherwise(state["first"]).alias("first"),
                F.when(random, i).otherwise(state["last"]).alias("last"),
            )

        begin = F.struct(F.lit(0.0).alias("total"), F.lit(-1).alias("first"), F.lit(-1).alias("last"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), begin, step)

    return F.transform(F.array(bound), windows)[0]


def _entropy_spans(text: Column, rule: EntropyRule) -> Column:
    def suspicious(match: Column) -> Column:
        value = match["value"]
        keep = value.rlike("[A-Za-z]") & (value.rlike("[0-9]") | (F.regexp_count(value, F.lit("[a-z][A-Z]")) >= CASE_CHANGES))
        for pattern in rule.allowed:
            keep = keep & ~value.rlike(pattern)
        return keep

    candidates = F.filter(_located(text, CANDIDATE % rule.window), suspicious)
    parts = F.transform(candidates, lambda m: F.struct(m["start"].alias("at"), _random_part(m["value"], rule).alias("part")))
    return F.transform(
        F.filter(parts, lambda p: p["part"]["last"] >= 0),
        lambda p: F.struct(
            (p["at"] + p["part"]["first"]).alias("start"),
            F.lit(KINDS.index("entropy")).alias("kind"),
            (p["at"] + p["part"]["last"]).alias("end"),
        ),
    )


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", rule: EntropyRule = EntropyRule()) -> DataFrame:
    """Spans of likely secrets in every text, one row per input row: ``key, spans``.

    ``spans`` is an array of ``(start, kind, end)`` in characters, end exclusive, ordered by start
    and then kind; ``kind`` is a position in ``KINDS``. The first three kinds are credential
    patterns: an assignment to a password-like name with a value of six characters or more, an
    access key id, and a hexadecimal string of 24 digits or more. ``entropy`` spans cover the
    windows of a longer key-like string whose characters are too evenly spread for a word or
    number; they may overlap the others. Null and empty texts have no spans; repeated rows and null
    keys are scanned like any other.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(_located(value, ASSIGN, 2), lambda m: F.length(m["value"]) >= 6)
    return docs.select(
        F.col(key),
        F.array_sort(
            F.concat(
                _spans(assigned, "assign"),
                _spans(_located(value, ACCESS), "access"),
                _spans(_located(value, HEX), "hex"),
                _entropy_spans(value, rule),
            )
        ).alias("spans"),
    )


def secret_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per credential pattern, a digest of those spans, and all spans as text (``kind:start:end``)."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    credentials = F.filter("spans", lambda s: s["kind"] < KINDS.index("entropy"))
    return found.select(
        key,
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(credentials), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
