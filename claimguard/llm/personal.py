"""Personal data in texts: candidate spans, weak labelers, and a classifier trained on their votes.

Exact patterns find e-mail and IP addresses, payment cards and phone numbers;
what passes their checks is always reported. Looser patterns propose further
spans (written-out addresses, phone numbers without a country code). Labelers
vote on every candidate: the exact pattern, a gazetteer, the words around it,
and the characters that touch it. Expectation-maximisation estimates from the
agreement of the votes how reliable each labeler is, and a logistic classifier
trained on the resulting probabilities decides on the proposed spans.

Everything that touches a text is a Spark expression; the driver only sees one
count per combination of votes.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.llm.quality import let

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("pattern", "gazetteer", "context", "edges")
AROUND = 30

# A search starts where the last match ended or where no longer run of the same
# characters was passed over, so long runs are read once.
_NAME = "[A-Za-z0-9._%+-]"
EXACT = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)\b[a-z0-9._-]{1,64} ?[\[(]? ?at ?[\])]? ?[a-z0-9-]{1,63} ?[\[(]? ?dot ?[\])]? ?(?:com|org|net|edu|gov)\b",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: What a text must contain before a pattern is worth trying.
_HINT = {
    ("exact", "email"): lambda t: t.contains("@"),
    ("loose", "email"): lambda t: t.rlike("(?i)dot[ )\\]]"),
    ("loose", "ip"): lambda t: t.rlike("[0-9A-Fa-f]:[0-9A-Fa-f]"),
    ("exact", "phone"): lambda t: t.rlike(r"\+[0-9]"),
}
#: Endings of well-known e-mail domains.
DOMAINS = ("com", "org", "net", "edu", "gov", "io", "co", "info", "de", "fr", "es", "it", "nl", "uk", "eu", "ca", "au", "jp")
#: Words that announce a span of a kind.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|login|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|cell|text|contact)\b",
}


def found(text: Column, pattern: str) -> Column:
    """All matches as structs of start, end (code points, end exclusive), value and the text around."""
    pieces, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(pieces.alias("piece"), values.alias("value"))

    def placed(pair: Column) -> Column:
        none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

        def step(done: Column, nth: Column) -> Column:
            item = F.get(pair, nth)
            start = done["at"] + F.length(item["piece"])
            end = start + F.length(item["value"])
            span = F.struct(
                start.alias("start"),
                end.alias("end"),
                item["value"].alias("value"),
                F.right(item["piece"], F.lit(AROUND)).alias("before"),
                F.left(F.get(pair, nth + 1)["piece"], F.lit(AROUND)).alias("after"),
            )
            return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

        order = F.when(F.size(pair) > 1, F.sequence(F.lit(0), F.size(pair) - 2)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(order, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])

    return let(pairs, placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(
        F.split(F.reverse(digits), ""), lambda c, i: let(c.cast("int"), lambda d: F.when(i % 2 == 1, doubled(d)).otherwise(d))
    )
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The check that an exact match must pass."""
    if kind == "ip":
        part = lambda p: let(F.ltrim(p, F.lit("0")), lambda x: F.when(F.length(x) <= 3, F.coalesce(F.try_to_number(x, F.lit("999")), F.lit(0)) <= 255).otherwise(False))
        return F.forall(F.split(value, r"\."), part)
    if kind == "card":
        return let(_digits(value), lambda d: F.when(F.length(d).between(14, 19), luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _gazetteer(kind: str, value: Column) -> Column:
    if kind == "email":
        known = F.lower(F.regexp_extract(value, "([A-Za-z]+)$", 1)).isin(*DOMAINS)
    elif kind == "card":
        known = value.rlike("^[3-6]")  # first digits of the large card networks
    elif kind == "phone":
        known = ~value.rlike(r"^\(?[01]")  # no area code starts with 0 or 1
    else:
        known = ~value.rlike(r"^(?:0|127|255)\.")
    return F.when(known, 1).otherwise(-1)


def _votes(kind: str, exact: bool, span: Column) -> Column:
    """Votes of the labelers: 1 personal, -1 not, 0 no opinion."""
    touching = span["before"].rlike(r"[0-9A-Za-z=/_-]$") | span["after"].rlike(r"^[0-9A-Za-z=/_-]")
    return F.struct(
        F.lit(1 if exact else 0).alias("pattern"),
        _gazetteer(kind, span["value"]).alias("gazetteer"),
        F.when(F.concat(span["before"], F.lit(" "), span["after"]).rlike(CUES[kind]), 1).otherwise(0).alias("context"),
        F.when(touching, -1).otherwise(1).alias("edges"),
    )


def candidates(text: Column) -> Column:
    """Every exact and every proposed span of a text, with its votes; null counts as empty.

    An array of structs ``start, kind`` (place in KINDS), ``end, exact, votes``,
    sorted by start, then kind. A proposed span never overlaps an exact one.
    """
    text = F.coalesce(text, F.lit(""))
    none = "array<struct<start:int,kind:int,end:int,exact:boolean,votes:struct<pattern:int,gazetteer:int,context:int,edges:int>>>"

    def of_kind(exact: bool, kind: str, pattern: str) -> Column:
        spans = found(text, pattern)
        if exact:
            spans = F.filter(spans, lambda s: valid(kind, s["value"]))
        full = F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                s["end"].alias("end"),
                F.lit(exact).alias("exact"),
                _votes(kind, exact, s).alias("votes"),
            ),
        )
        hint = _HINT.get(("exact" if exact else "loose", kind), lambda t: t.rlike("[0-9]"))
        return F.when(hint(text), full.cast(none)).otherwise(F.array().cast(none))

    def group(exact: bool, patterns: dict[str, str]) -> Column:
        return F.concat(*[of_kind(exact, kind, pattern) for kind, pattern in patterns.items()])

    def together(sure: Column) -> Column:
        apart = lambda s: ~F.exists(sure, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return F.sort_array(F.concat(sure, F.filter(group(False, LOOSE), apart)))

    return let(group(True, EXACT), together)


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50) -> list[float]:
    """Probability that each combination of votes means personal data, by expectation-maximisation.

    ``patterns`` lists (votes, spans). Labelers are taken to err independently; one
    without an opinion says nothing. It starts from the share of votes in favour.
    """
    belief = [(1 + sum(v == 1 for v in votes)) / (2 + sum(v != 0 for v in votes)) for votes, _ in patterns]
    for _ in range(steps):
        weight = [sum(n * b for (_, n), b in zip(patterns, belief, strict=True)), 0.0]
        weight[1] = sum(n for _, n in patterns) - weight[0]
        chance = {}
        for k, value in product(range(len(LABELERS)), (-1, 1)):
            hits = [(n, b) for (votes, n), b in zip(patterns, belief, strict=True) if votes[k] == value]
            cast = [(n, b) for (votes, n), b in zip(patterns, belief, strict=True) if votes[k]]
            share = lambda some, yes: 1 + sum(n * (b if yes else 1 - b) for n, b in some)
            chance[k, value] = tuple(share(hits, yes) / (1 + share(cast, yes)) for yes in (True, False))
        for i, (votes, _) in enumerate(patterns):
            yes, no = (math.log(weight[side] + 1) + sum(math.log(chance[k, v][side]) for k, v in enumerate(votes) if v) for side in (0, 1))
            belief[i] = 1 / (1 + math.exp(min(50.0, no - yes)))
    return belief


def train(patterns: list[tuple[tuple[int, ...], int]], steps: int = 300) -> list[float]:
    """Weights of a logistic classifier over the votes (the last one stands alone), by gradient ascent.

    The estimated probabilities are its labels, each weighted by its number of spans.
    """
    labels, total = reliabilities(patterns), sum(n for _, n in patterns)
    weights = [0.0] * (len(LABELERS) + 1)
    for _ in range(steps if total else 0):
        slope = [-0.001 * w for w in weights]
        for (votes, n), label in zip(patterns, labels, strict=True):
            inputs = (*votes, 1)
            guess = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, inputs, strict=True))))
            for k, x in enumerate(inputs):
                slope[k] += n / total * (label - guess) * x
        weights = [w + s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to ``docs``: the personal data of ``text``.

    ``spans`` is an array of structs ``start, kind, end, exact`` in code points, end
    exclusive, sorted by start, then kind (0 email, 1 ip, 2 card, 3 phone);
    ``exact`` tells the pattern matches from the spans that the classifier added.
    A null or empty text has none. A column ``spans`` of ``docs`` is replaced.
    ``docs`` is read twice: to count the votes, and for the result.
    """
    votes = docs.select(F.explode(candidates(F.col("text"))).alias("span")).groupBy(*[F.col(f"span.votes.{k}").alias(k) for k in LABELERS])
    patterns = [(tuple(r[k] for k in LABELERS), r["count"]) for r in votes.count().orderBy(*LABELERS).collect()]
    weights = train(patterns)

    def personal(span: Column) -> Column:
        score = sum((F.lit(w) * span["votes"][k] for w, k in zip(weights, LABELERS, strict=False)), F.lit(weights[-1]))
        return span["exact"] | (score > 0)

    kept = F.transform(
        F.filter(candidates(F.col("text")), personal),
        lambda s: F.struct(*[s[k].alias(k) for k in ("start", "kind", "end", "exact")]),
    )
    # inline computes the spans once, however often later steps name them.
    return docs.drop("spans").select("*", F.inline(F.array(F.struct(kept.alias("spans")))))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans leave one mark each."""
    marks = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(F.lit(0), span["start"] - done["at"]))
        out = F.concat(done["out"], between, F.get(marks, span["kind"]))
        return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    masked = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, rest)
    return F.when(F.size(spans) > 0, masked).otherwise(text)
