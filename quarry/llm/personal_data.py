"""Finding and masking personal data with Spark's own expressions.

Patterns propose spans, checks such as Luhn's and the remainder by 97 confirm
them, and words close by raise the score of the less certain kinds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import free_name
from quarry.sources.tables import read_table

CONTEXT_CHARS = 40
MIN_SCORE = 0.5

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DIGITS = "regexp_replace(m, '[^0-9]', '')"
# An account number's digits with its first four characters last, letters counting from A = 10.
_REMAINDER = """aggregate(
    split(concat(substr(replace(m, ' ', ''), 5), substr(replace(m, ' ', ''), 1, 4)), ''), 0,
    (r, c) -> CASE WHEN c = '' THEN r WHEN c >= 'A' THEN (r * 100 + ascii(c) - 55) % 97 ELSE (r * 10 + ascii(c) - 48) % 97 END)"""
# Countries by the length of their account numbers; what follows a number is not part of it.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in _IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a check of a match ``m``, and scores without and with a context word.

    Every match contains the ``mark``, which is quicker to look for than the pattern; it is empty if they share none.
    """

    name: str
    mark: str
    pattern: str
    check: str
    score: float
    context: str
    context_score: float


# Possessive quantifiers and the tests before a run keep long runs of one character linear.
KINDS = [
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++", "true", 0.9, "mail|contact", 1.0),
    Kind("ip", ".", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"m RLIKE '^{_BYTE}(?:[.]{_BYTE}){{3}}$'", 0.7, "address|host|server", 0.9),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++", f"length({_DIGITS}) BETWEEN 16 AND 19 AND luhn_check({_DIGITS})", 0.9, "card|visa|pay", 1.0),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 8 AND 15", 0.7, "phone|call|tel|fax", 0.9),
    Kind("iban", "", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})\b", f"{_REMAINDER} = 1", 0.9, "iban|account|bank", 1.0),
    Kind("ssn", "-", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "true", 0.2, "ssn|social security", 0.8),
]
BASE_KINDS = [kind.name for kind in KINDS[:4]]


def _literal(text: str) -> str:
    return "r'" + text.replace("'", r"\x27") + "'"


def _parted(kind: Kind, text: str) -> Column:
    """A text around and inside the matches of a kind: ``gaps``, one more than there are ``found``.

    Most texts have no match of a kind, so only those that have one are cut up.
    """
    pattern = _literal(kind.pattern)
    return F.expr(f"""IF(contains({text}, '{kind.mark}') AND {text} RLIKE {pattern},
        struct(split({text}, {pattern}, -1) AS gaps, regexp_extract_all({text}, {pattern}, 0) AS found),
        struct(array({text}) AS gaps, CAST(array() AS array<string>) AS found))""")


def _score(kind: Kind, part: str) -> str:
    """The score of match ``i`` in column ``part``, by the words close to it."""
    near = f"lower(concat(right({part}.gaps[i], {CONTEXT_CHARS}), ' ', left({part}.gaps[i + 1], {CONTEXT_CHARS})))"
    return f"IF({near} RLIKE '{kind.context}', {kind.context_score}D, {kind.score}D)"


def _matches(number: int, kind: Kind) -> str:
    """The matches in column ``k<number>`` in order, each with its size, the gap before it, and what confirms it."""
    part = f"k{number}"
    return f"""transform({part}.found, (m, i) -> struct({number} AS kind, i AS nth, length({part}.gaps[i]) AS gap, length(m) AS size,
        ({kind.check}) AS valid, {_score(kind, part)} AS score))"""


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind number, start and end in characters, and score, in that order.

    Kinds are searched for independently, so spans of different kinds may
    overlap.  A match that its check refuses is dropped.  Spans of the first
    four kinds always count; the others need a score of 0.5.  Null and empty
    texts have no spans, and repeated rows are searched each time.
    """
    parted = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", *(_parted(kind, "text").alias(f"k{i}") for i, kind in enumerate(KINDS)))
    every = F.expr(f"concat({', '.join(_matches(i, kind) for i, kind in enumerate(KINDS))})")
    matches = parted.select("_row", "doc_id", F.explode_outer(every).alias("m")).select("_row", "doc_id", "m.*")
    order = Window.partitionBy("_row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(order))
    span = F.struct("kind", (F.col("end") - F.col("size")).alias("start"), "end", "score")
    counts = F.expr(f"valid AND (kind < {len(BASE_KINDS)} OR score >= {MIN_SCORE})")
    return placed.groupBy("_row", "doc_id").agg(F.array_sort(F.collect_list(F.when(counts, span))).alias("spans")).drop("_row")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data that ``find_personal_data`` would report replaced by its kind, such as ``<EMAIL>``.

    Kinds that need a context word to count come first, while the text around
    them is still whole.  All other columns stay as they are; a null text stays null.
    """
    first = [kind for kind in KINDS if kind.score < MIN_SCORE]
    then = [kind for name in ("email", "phone") for kind in KINDS if kind.name == name]
    parts, masks = free_name(docs, "_parts"), free_name(docs, "_masks")
    for kind in [*first, *then, *(kind for kind in KINDS if kind not in first + then)]:
        masked = f"transform({parts}.found, (m, i) -> IF(({kind.check}) AND {_score(kind, parts)} >= {MIN_SCORE}, '<{kind.name.upper()}>', m))"
        joined = F.expr(f"array_join(transform({parts}.gaps, (gap, i) -> concat(gap, coalesce(get({masks}, i), ''))), '')")
        docs = docs.withColumn(parts, _parted(kind, "text")).withColumn(masks, F.expr(masked))
        docs = docs.withColumn("text", F.when(F.size(masks) > 0, joined).otherwise(F.col("text"))).drop(parts, masks)
    return docs


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document of the documents table holds personal data."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    listed = "array_join(transform({spans}, s -> concat_ws(':', names[s.kind], s.start, s.end)), ',')"
    base = f"filter(spans, s -> s.kind < {len(BASE_KINDS)})"
    return found.withColumn("names", names).select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(spans, s -> s.kind = {i})) AS BIGINT)").alias(f"n_{name}") for i, name in enumerate(BASE_KINDS)),
        F.sha2(F.expr(listed.format(spans=base)), 256).alias("base_sha256"),
        F.expr(listed.format(spans="spans")).alias("spans"),
    )
