"""Personal data in whole texts, found with DataFrame expressions only.

Fixed patterns give emails, IP addresses, payment cards and phone numbers. Numbers written in other
ways, masked emails, names of people and postal addresses are candidates on which weak labelers
vote: the shape of the string, gazetteers (given names, cities, dialling codes, domains) and the words
around it. Expectation-maximisation over the counts of all vote patterns estimates how reliable each
labeler is, with the fixed findings as sure positives; the resulting probabilities train a
logistic span classifier, which decides on the candidates that no fixed pattern covers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surtidor.llm.storage import stored

#: Kinds with fixed patterns, in listing order. Possessive quantifiers and the look-behinds keep each
#: search linear in the text; they match what plain greedy patterns match.
NAME_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
PATTERNS = {
    "email": NAME_START + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds of candidates, in listing order after the fixed kinds.
STREET = r"(?:Street|Road|Avenue|Lane|Drive|Boulevard|Square)"
CANDIDATES = {
    "number": r"(?<![\p{L}0-9])[0-9](?:[().\x20/-]{0,2}[0-9]){6,}+(?!\p{L})",
    "masked": NAME_START + r"\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "name": r"(?<![\p{L}0-9])\p{Lu}\p{Ll}++(?:[\x20-]\p{Lu}\p{Ll}++){1,3}+",
    "address": r"(?<![\p{L}0-9])(?:[0-9]{1,5}\x20(?:\p{Lu}\p{Ll}++\x20){1,3}?" + STREET + r"\b"
    r"|\p{Lu}\p{Ll}{2,30}(?:straße|strasse|weg|platz|gasse)\x20[0-9]{1,4}"
    r"|[0-9]{1,5},?\x20(?:rue|avenue|boulevard|place)(?:\x20\p{L}++){1,4}"
    r"|(?:Calle|Avenida|Plaza|Paseo)(?:\x20\p{L}++){1,4}?,?\x20[0-9]{1,5})",
}
#: Common given names in English, French, German and Spanish; the default gazetteer of people.
GIVEN_NAMES = (
    "Alexander", "Alice", "Ana", "Andreas", "Anna", "Anne", "Antonio", "Barbara", "Carlos", "Carmen", "Catherine", "Charles", "Christian",
    "Claire", "Claudia", "Daniel", "David", "Elena", "Elizabeth", "Emily", "Emma", "Eva", "Francisco", "George", "Hans", "Isabel", "Jack",
    "James", "Jane", "Javier", "Jean", "Jennifer", "John", "Jorge", "José", "Juan", "Julia", "Karl", "Klaus", "Laura", "Linda", "Louis",
    "Lucas", "Lucía", "Luis", "Manuel", "Maria", "María", "Marie", "Mark", "Martin", "Mary", "Michael", "Miguel", "Nicolas", "Olivia",
    "Patricia", "Paul", "Pedro", "Peter", "Petra", "Philippe", "Pierre", "Richard", "Robert", "Sabine", "Sarah", "Sophie", "Stefan",
    "Susan", "Thomas", "Ursula", "William", "Wolfgang",
)
#: Large cities of the same countries; the default gazetteer of places.
CITIES = (
    "Barcelona", "Berlin", "Birmingham", "Boston", "Chicago", "Dublin", "Frankfurt", "Hamburg", "Houston", "Köln", "Leipzig", "London",
    "Lyon", "Madrid", "Manchester", "Marseille", "München", "Nantes", "Paris", "Philadelphia", "Seattle", "Sevilla", "Stuttgart",
    "Toulouse", "Valencia", "Wien", "Zürich",
)
#: First digits of numbers as dialled without a plus, and of payment cards of 13 digits or more.
KNOWN_PREFIX = r"^(?:00[1-9]|0[1-9]|(?:4|5[1-5]|3[47]|6011)[0-9]{11})"
KNOWN_DOMAIN = r"(?i)(?:com|org|net|edu|info|de|fr|es|uk)$"
DATE = r"^(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-]|^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}"
#: Words of names that aren't people's.
NO_PERSON = r"\b(?:License|University|Company|Institute|Foundation|Software|Street|Road|Avenue|Public|General|United|North|South|East|West|New|The)\b"
#: Words before a string that speak for and against personal data, and how many characters around it count.
FOR = {
    "number": r"(?i)\b(?:tel|tél|phone|call|mobile|móvil|handy|fax|contact|card|account|konto|iban|ssn|passport)\b",
    "masked": r"(?i)\b(?:mail|email|e-mail|contact|write|reach)\b",
    "name": r"(?i)(?:\b(?:mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|señora?|dear|name is|named|signed|contact)\b[.:,]?\x20)$",
    "address": r"(?i)\b(?:address|adresse|dirección|lives?|living|resident|wohnt|wohnhaft|habite|vive|deliver|ship|visit)\b",
}
AGAINST = {
    "number": r"(?i)\b(?:version|isbn|issn|doi|page|order|total|price|figure|build|rev)\b",
    "masked": r"(?i)\b(?:example|pattern|format)\b",
    "name": r"(?i)\b(?:the|an?|der|die|das|les?|la|el|los|las)\x20$",
    "address": r"(?i)\b(?:near|between|map|history)\b",
}
CONTEXT = 30
#: Labelers (each votes 1, -1 or 0), and the share of a kind's candidates taken to be personal before any vote.
VOTES = ("shape", "gazetteer", "context")
BALANCE = {"number": 0.05, "masked": 0.3, "name": 0.3, "address": 0.3}
#: Least log-odds of a vote for what it says: no labeler is taken to be worse than that.
TRUST = 0.5


def placed(text: Column, pattern: str, values: Column) -> Column:
    """Start, end and text of each match; ``values`` are the matches themselves."""
    sized = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    empty = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, end: int, value: string>>))")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.when(F.size(values) > 0, F.aggregate(sized, empty, step)["spans"]).otherwise(empty["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a card number is right."""
    places = F.transform(F.split(F.reverse(number), ""), lambda x, i: F.when(x == "", 0).otherwise(F.try_to_number(x, F.lit("9")).cast("int") * (i % 2 + 1)))
    return F.aggregate(places, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern counts."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    rules = {
        "email": F.lit(True),
        "ip": value.rlike(rf"^(?:{part}\.){{3}}{part}$"),
        "card": F.length(digits(value)).between(13, 19) & luhn(digits(value)),
        "phone": F.length(digits(value)).between(9, 15),
    }
    return rules[kind]


def logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def fit_votes(patterns: Sequence[tuple[tuple[int, ...], bool, float]], balance: float = 0.3, rounds: int = 50) -> list[float]:
    """Probability of personal data for each (votes, sure, count), by expectation-maximisation.

    Labelers err independently, and an abstention says nothing. Sure patterns are positives throughout and tell how labelers vote on
    such. ``balance`` is the share of positives among the others. Every vote starts out trusted, with
    the weight of ten candidates and a hundredth of all.
    """
    start = math.log(balance / (1 - balance))
    belief = [1.0 if sure else logistic(start + 2 * sum(votes)) for votes, sure, _ in patterns]
    weight = 1 + 0.001 * sum(n for *_, n in patterns)
    trusted = {(1, 1): 6, (0, 1): 3, (-1, 1): 1, (1, 0): 1, (0, 0): 6, (-1, 0): 3}
    for _ in range(rounds):
        tables = [{key: weight * n for key, n in trusted.items()} for _ in VOTES]
        for (votes, sure, n), p in zip(patterns, belief, strict=True):
            for y, share in ((1, p), (0, 1 - p)):
                for table, v in zip(tables, votes, strict=True):
                    table[v, y] += n * share
        odds = []
        for table in tables:
            total = [sum(table[v, y] for v in (-1, 0, 1)) for y in (0, 1)]
            own = {v: math.log(table[v, 1] / total[1]) - math.log(table[v, 0] / total[0]) for v in (-1, 1)}
            odds.append({1: max(own[1], TRUST), 0: 0.0, -1: min(own[-1], -TRUST)})
        belief = [1.0 if sure else logistic(start + sum(o[v] for o, v in zip(odds, votes, strict=True))) for votes, sure, _ in patterns]
    return belief


def features(kind: str, votes: Sequence[int]) -> list[int]:
    """What the classifier sees of a candidate: its kind, and for this kind each vote for and against."""
    return [int(kind == k) * x for k in CANDIDATES for x in (1, *(int(v == side) for v in votes for side in (1, -1)))]


def fit_classifier(examples: Sequence[tuple[Sequence[int], float, float]], rounds: int = 1000, rate: float = 1.0) -> list[float]:
    """Weights of a logistic classifier from (features, count, probability).

    Patterns weigh by the root of their count, so that rare ones are learned beside very common ones.
    """
    size = len(features("", (0,) * len(VOTES)))
    weights, total = [0.0] * size, sum(math.sqrt(n) for _, n, _ in examples) or 1.0
    for _ in range(rounds):
        slope = [0.0001 * w for w in weights]
        for row, n, p in examples:
            own = [k for k, x in enumerate(row) if x]
            error = (logistic(sum(weights[k] for k in own)) - p) * math.sqrt(n) / total
            for k in own:
                slope[k] += error
        weights = [w - rate * s for w, s in zip(weights, slope, strict=True)]
    return weights


def votes_on(kind: str, value: Column, before: Column, after: Column, names: Sequence[str], cities: Sequence[str]) -> list[Column]:
    """The votes of all labelers on a candidate between the texts ``before`` and ``after``."""
    number = digits(value)
    city = F.lit(r"\b(?:" + "|".join(map(re.escape, cities)) + r")\b") if cities else F.lit("$^")
    shape = {
        "number": F.when(value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), F.when(valid("ip", value), 1).otherwise(-1))
        .when(F.length(number) > 15, F.when(valid("card", value), 1).otherwise(-1))
        .when(value.rlike(DATE), -1)
        .when(value.rlike(r"[0-9][().\x20/-]+[0-9]") & F.length(number).between(9, 15), 1),
        "masked": F.when(value.rlike(r"^[^(\[]*[A-Za-z]") & value.rlike(r"[A-Za-z]{2,}$"), 1).otherwise(-1),
        "name": F.when(value.rlike(NO_PERSON) | value.rlike(r"\b(\p{L}+)[\x20-]\1\b"), -1),
        "address": F.when(after.rlike(r"^,?\s(?:[A-Z]{1,2}[0-9]|[0-9]{5}\b)"), 1),
    }
    listed = {
        "number": number.rlike(KNOWN_PREFIX),
        "masked": value.rlike(KNOWN_DOMAIN),
        "name": F.regexp_extract(value, r"^\p{L}+", 0).isin(*names),
        "address": F.regexp_like(after, city),
    }
    context = F.when(before.rlike(FOR[kind]), 1).when(before.rlike(AGAINST[kind]), -1)
    return [F.coalesce(vote, F.lit(0)) for vote in (shape[kind], listed[kind].cast("int"), context)]


def found_personal_data(docs: DataFrame, names: Sequence[str] = GIVEN_NAMES, cities: Sequence[str] = CITIES) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs(doc_id, text)``.

    ``spans`` lists kind, start and end (code points, end exclusive) by kind, then start. Those of
    the kinds in ``PATTERNS`` are always there; the kinds in ``CANDIDATES`` follow, with the strings
    that the classifier accepts and that touch no fixed finding. ``names`` and ``cities`` are the
    gazetteers; they become part of the plan, so keep them to some thousand entries.
    Null and empty texts have no spans.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    everything = {**PATTERNS, **CANDIDATES}
    found = found.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{kind}_values") for kind, p in everything.items()))
    found = found.select("doc_id", "text", *(placed(F.col("text"), p, F.col(f"{kind}_values")).alias(kind) for kind, p in everything.items()))
    base = F.concat(*(F.transform(filtered(kind), labelled(kind)) for kind in PATTERNS))
    found = found.select("doc_id", "text", base.alias("base"), *CANDIDATES)

    def described(kind: str) -> Callable[[Column], Column]:
        def one(span: Column) -> Column:
            before = F.col("text").substr(F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
            after = F.col("text").substr(span["end"] + 1, F.lit(CONTEXT))
            touches = F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
            votes = F.array(*votes_on(kind, span["value"], before, after, names, cities))
            return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), touches.alias("sure"), votes.alias("votes"))

        return one

    found = stored(found.select("doc_id", "base", F.concat(*(F.transform(kind, described(kind)) for kind in CANDIDATES)).alias("candidates")))
    # one row per kind and pattern of votes, however large the corpus
    counts = found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes", "c.sure").count().collect()
    accepted = accepted_votes([(r["kind"], tuple(r["votes"]), r["sure"], float(r["count"])) for r in counts])
    more = F.filter("candidates", lambda c: ~c["sure"] & F.concat_ws(",", c["kind"], c["votes"].cast("array<string>")).isin(*accepted))
    more = F.transform(more, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select("doc_id", F.concat("base", more).alias("spans"))


def accepted_votes(counts: Sequence[tuple[str, tuple[int, ...], bool, float]]) -> list[str]:
    """The kinds and votes that the classifier trained on ``counts`` (kind, votes, sure, count) accepts, comma-joined."""
    examples = []
    for kind, balance in BALANCE.items():
        own = sorted((votes, sure, n) for k, votes, sure, n in counts if k == kind)
        examples += [(features(kind, votes), n, p) for (votes, _, n), p in zip(own, fit_votes(own, balance), strict=True)]
    weights = fit_classifier(examples)
    seen = sorted({(kind, votes) for kind, votes, sure, _ in counts if not sure})
    return [",".join([kind, *map(str, votes)]) for kind, votes in seen if sum(w * x for w, x in zip(weights, features(kind, votes), strict=True)) > 0]


def labelled(kind: str):
    return lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def filtered(kind: str) -> Column:
    return F.filter(kind, lambda span: valid(kind, span["value"]))
