"""Secrets in texts: known credential shapes, and strings too random to be words.

Besides fixed patterns, every long unbroken string is scanned with a sliding
window whose Shannon entropy is kept up to date by counting one character in and
one out. Strings on an allow list are left out. Everything is a SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhunt.llm.spans import pattern_spans

# Kind, pattern, number of the group whose length counts, least length. A match that
# is too short is dropped after matching, so nothing inside it is looked at again.
PATTERNS = (
    ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
# Character class, the strings it takes, and the entropy in bits from which a window of
# 20 characters counts as random. Digits alone are numbers, not secrets.
CLASSES = (
    ("hex", r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]+$", 3.0),
    ("alphanumeric", r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+$", 3.6),
    ("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$", 3.8),
)
# Strings that look random but are no secrets.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",  # UUIDs
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"^(?:sha(?:1|256|384|512)|md5)-",  # integrity digests
)
PATH = r"(?:[^/]+/){3}"
# Unbroken runs of one kind of characters: words and numbers are long ones, random strings change every other character.
RUN = r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
RUN_LENGTH = 3


def _term(count: Column) -> Column:
    """c log2 c, with 0 for an absent character."""
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1.0)))).otherwise(F.lit(0.0))


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window over ``text``.

    With counts c, a window of w characters has log2(w) - sum(c log2 c) / w. The
    state keeps a count for each character and that sum; each step changes the
    counts of the character that enters and of the one that leaves. A text shorter
    than the window is one window.
    """
    # The window's size is part of the state, since measuring the text at each step would take ever longer.
    size = F.least(F.length(text), F.lit(window)).cast("double")
    start = F.struct(F.lit("").alias("inside"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"), size.alias("size"))

    def count(inside: Column, char: Column) -> Column:
        return (F.length(inside) - F.length(F.replace(inside, char, F.lit("")))).cast("double")

    def leave(state: Column) -> Column:
        first = F.substring(state["inside"], 1, 1)
        full = F.length(state["inside"]) >= window
        had = count(state["inside"], first)
        return F.struct(F.when(full, F.substring(state["inside"], 2, window)).otherwise(state["inside"]).alias("inside"),
                        F.when(full, state["total"] - _term(had) + _term(had - 1)).otherwise(state["total"]).alias("total"),
                        state["least"].alias("least"), state["size"].alias("size"))

    def enter(state: Column, char: Column) -> Column:
        had = count(state["inside"], char)
        inside = F.concat(state["inside"], char)
        total = state["total"] - _term(had) + _term(had + 1)
        return F.struct(inside.alias("inside"), total.alias("total"),
                        F.when(F.length(inside) >= state["size"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
                        state["size"].alias("size"))

    def step(state: Column, char: Column) -> Column:
        return F.element_at(F.transform(F.array(leave(state)), lambda left: enter(left, char)), 1)

    return F.aggregate(F.split(text, ""), start, step, lambda s: F.log2(s["size"]) - s["least"] / s["size"])


def random_string(text: Column, classes: Sequence[tuple[str, str, float]] = CLASSES, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a string is of a character class, reaches its entropy and is neither on the allow list nor a path.

    A path's parts are made of words and numbers, and none of them is a random string itself.
    """
    def random(part: Column) -> Column:
        limit = F.lit(None).cast("double")
        for _, pattern, bits in reversed(classes):
            limit = F.when(part.rlike(pattern), F.lit(bits)).otherwise(limit)
        known = F.lit(False)
        for pattern in allowed:
            known = known | part.rlike(pattern)
        return F.when(limit.isNull() | known, F.lit(False)).otherwise(peak_entropy(part) >= limit)

    wordy = F.length(F.regexp_replace(text, "[^A-Za-z0-9]", "")) >= RUN_LENGTH * F.regexp_count(text, F.lit(RUN))
    path = text.rlike(PATH) & wordy
    return F.when(path, F.exists(F.split(text, "/"), lambda part: (F.length(part) >= WINDOW) & random(part))).otherwise(random(text))


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda span: F.length(F.regexp_extract(span["text"], pattern, group)) >= least


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: all found spans as array<struct<start, order, kind, end, text>>, by start, then kind.

    Kinds are assign, access, hex and entropy. An entropy span is added only where
    no pattern has matched. Positions count code points, ends are exclusive. Null and
    empty texts have no secrets; an existing column ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("_text", whole)

    def named(spans: Column, order: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                                                     s["end"].alias("end"), s["text"].alias("text")))

    base = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        spans = F.filter(pattern_spans(F.col("_text"), pattern), _long_enough(pattern, group, least))
        base.append(named(spans, order, kind))
    out = out.withColumn("_base", F.concat(*base)).withColumn("_long", pattern_spans(F.col("_text"), CANDIDATE))
    free = F.filter("_long", lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    more = named(F.filter(free, lambda s: random_string(s["text"])), len(PATTERNS), "entropy")
    return out.withColumn("secrets", F.array_sort(F.concat("_base", more))).drop("_text", "_base", "_long")
