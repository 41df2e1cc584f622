"""Personal data in texts: strict patterns, plus spans that a weakly supervised classifier finds.

Mail addresses, IP addresses, card and phone numbers follow fixed patterns and
are always reported. Other identifiers (access tokens, account or customer
numbers, phone numbers in local form) have no pattern of their own, and no labels
exist for them. Three kinds of labelers therefore vote on every candidate, each
free to abstain: regular expressions for its shape, a gazetteer of words that
announce identifiers, and the characters around it. Expectation maximisation
estimates how reliable each labeler is from the votes alone; the resulting
probabilities train a naive Bayes classifier over the candidate's features,
which decides also where labelers abstain.

All work on texts is SQL expressions inside the row. Only two small tables leave
the cluster: counts of vote patterns and of feature values, both of fixed size.

Positions count code points. Null texts count as empty and hold no spans; ties
in position are ordered by kind; repeated rows are reported each; other columns
may bear any name; an empty table gives an empty result. Texts of any length and
number of matches are searched whole: positions are running sums found in
logarithmically many passes, so the time hardly grows faster than the text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import stored

KINDS = ("email", "ip", "card", "phone", "identifier")
#: Quantifiers are possessive where that finds the same matches, so no text takes quadratic time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "identifier": r"(?<![\w@.+-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+",
}
DIGITS = "regexp_replace(m, '[^0-9]', '')"
LUHN = (
    f"aggregate(sequence(1, length({DIGITS})), 0, (s, i) -> s + CASE WHEN i % 2 = 1 "
    f"THEN CAST(substring(reverse({DIGITS}), i, 1) AS INT) "
    f"ELSE 2 * CAST(substring(reverse({DIGITS}), i, 1) AS INT) - IF(substring(reverse({DIGITS}), i, 1) > '4', 9, 0) END) % 10 = 0"
)
VALID = {
    "email": "true",
    "ip": "forall(split(m, '[.]'), p -> length(ltrim('0', p)) < 3 OR (length(ltrim('0', p)) = 3 AND ltrim('0', p) <= '255'))",
    "card": f"length({DIGITS}) BETWEEN 14 AND 19 AND {LUHN}",
    "phone": f"length({DIGITS}) BETWEEN 10 AND 15",
    "identifier": "length(ltrim(substring(m, 1, 1), m)) > 0",  # one character over and over identifies nothing
}

#: Words that announce an identifier, in English, German, French and Spanish.
GAZETTEER = (
    "account", "apikey", "call", "card", "contact", "customer", "iban", "id", "key", "login", "member", "mobile",
    "passport", "password", "patient", "phone", "pin", "secret", "ssn", "tel", "token", "user",
    "ausweis", "benutzer", "handy", "karte", "kennwort", "konto", "kunde", "kundennummer", "passwort", "steuernummer", "telefon",
    "carte", "client", "compte", "identifiant", "jeton", "passeport", "portable", "téléphone",
    "clave", "cliente", "contraseña", "cuenta", "móvil", "pasaporte", "tarjeta", "teléfono", "usuario",
)
#: Votes on a candidate ``c``: 1 for personal, 0 against, null to abstain.
LABELERS = {
    "hexadecimal": "CASE WHEN c.value rlike '^[0-9a-f]{24,}$' THEN 1 WHEN c.value rlike '^[A-Za-z]+[0-9]{1,2}$' THEN 0 END",
    "number": "CASE WHEN c.value rlike '^[0-9][0-9-]{8,}$' THEN 1 WHEN c.value rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN 0 END",
    "gazetteer": f"CASE WHEN c.before rlike '(?i)\\\\b({'|'.join(GAZETTEER)})[^A-Za-z0-9]*$' THEN 1 END",
    "assigned": "CASE WHEN c.before rlike '[=:#][^A-Za-z0-9]*$' THEN 1 WHEN c.before rlike '[A-Za-z] $' THEN 0 END",
    "mixed": "CASE WHEN length(regexp_replace(c.value, '[^0-9]', '')) >= 6 THEN 1 ELSE 0 END",
}
#: Features of the final classifier; each has a small fixed set of values.
FEATURES = {
    "length": "least(length(c.value) div 4, 10 + CAST(log2(length(c.value) / 12) AS INT))",
    "digits": "8 * length(regexp_replace(c.value, '[^0-9]', '')) div length(c.value)",
    "capitals": "IF(c.value rlike '[A-Z]', 1, 0)",
    "hexadecimal": "IF(c.value rlike '^[0-9a-f]+$', 1, 0)",
    "mark_before": "instr('=:#\"(', substring(trim(c.before), -1, 1))",
    "word_before": "pmod(hash(lower(regexp_extract(c.before, '([A-Za-z]+)[^A-Za-z]*$', 1))), 64)",
}
CONTEXT = 24


#: Code points of text from which replaced texts are put together at once.
BLOCK = 512


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value``, computed once, under a name."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _running(values: str, joined: str) -> str:
    """SQL for the running totals of an array of numbers from 0; ``joined`` combines ``a`` and ``b``.

    Every pass doubles the number of elements that each total covers.
    """
    wider = f"transform(t, (b, i) -> {_let('a', 'coalesce(get(t, i - shiftleft(1, k)), 0)', joined)})"
    return _let("v", values, f"aggregate(sequence(0, CAST(log2(size(v) + 1) AS INT)), v, (t, k) -> {wider})")


def _matches(kind: str) -> Column:
    """All matches of a kind in ``text`` as structs of start, end, value and the text before it.

    Splitting at the pattern gives the texts between the matches, and their
    lengths the positions.
    """
    pattern = "r'" + PATTERNS[kind] + "'"
    found, between = f"regexp_extract_all(text, {pattern}, 0)", f"split(text, {pattern}, -1)"
    empty = "CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, value: STRING, before: STRING>>)"
    ends = _running("transform(z, x -> length(x.`1`) + coalesce(length(x.`0`), 0))", "a + b")
    spans = (
        "transform(z, (x, i) -> struct(ends[i] - length(x.`0`) AS start, ends[i] AS end, x.`0` AS value, "
        f"right(x.`1`, {CONTEXT}) AS before))"
    )
    placed = _let("z", f"arrays_zip({found}, {between})", _let("ends", ends, spans))
    some = f"exists({found}, m -> {VALID[kind]})"
    valid = f"filter({placed}, x -> x.value IS NOT NULL AND exists(array(x.value), m -> {VALID[kind]}))"
    return F.expr(f"CASE WHEN {some} THEN {valid} ELSE {empty} END")


def _as_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.coalesce("text", F.lit("")))


def reliabilities(patterns: list[tuple[tuple, int]], rounds: int = 50) -> dict[tuple, float]:
    """Probability that candidates with each vote pattern are personal, by expectation maximisation.

    ``patterns``: votes (1, 0 or None per labeler) and the number of candidates.
    Starts from the majority of votes; labelers are taken as independent given
    the truth.
    """
    belief = {v: (1 + sum(x == 1 for x in v)) / (2 + sum(x is not None for x in v)) for v, _ in patterns}
    for _ in range(rounds):
        yes = sum(n * belief[v] for v, n in patterns)
        no = sum(n * (1 - belief[v]) for v, n in patterns)
        tables = []
        for k in range(len(LABELERS)):
            tables.append({
                vote: (
                    (1 + sum(n * belief[v] for v, n in patterns if v[k] == vote)) / (3 + yes),
                    (1 + sum(n * (1 - belief[v]) for v, n in patterns if v[k] == vote)) / (3 + no),
                )
                for vote in (1, 0, None)
            })
        for v, _ in patterns:
            odds = math.log((1 + yes) / (1 + no)) + sum(math.log(t[x][0] / t[x][1]) for t, x in zip(tables, v, strict=True))
            belief[v] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return belief


def _lookup(table: dict[str, float], key: str) -> str:
    pairs = ", ".join(f"'{k}', {v!r}D" for k, v in sorted(table.items()))
    return f"coalesce(element_at(map({pairs}), {key}), 0D)" if table else "0D"


def span_classifier(docs: DataFrame) -> str:
    """Train on all candidates of ``docs``; SQL for the log-odds that candidate ``c`` is personal."""
    candidates = _as_text(docs).select(F.explode(_matches("identifier")).alias("c"))
    key = "concat_ws(',', " + ", ".join(f"coalesce(CAST({v} AS STRING), '-')" for v in LABELERS.values()) + ")"
    rows = stored(
        candidates.select(F.expr(key).alias("votes"), *[F.expr(f"CAST({f} AS INT)").alias(n) for n, f in FEATURES.items()]), "candidates"
    )
    votes = {r.votes: r.n for r in rows.groupBy("votes").agg(F.count("*").alias("n")).collect()}
    if not votes:
        return "-1D"
    parse = {"1": 1, "0": 0, "-": None}
    patterns = {v: tuple(parse[x] for x in v.split(",")) for v in votes}
    belief = reliabilities([(patterns[v], n) for v, n in votes.items()])
    soft = rows.withColumn("p", F.expr(_lookup({v: belief[patterns[v]] for v in votes}, "votes")))
    pairs = ", ".join(f"concat('{n}=', {n})" for n in FEATURES)
    counted = soft.select("p", F.explode(F.expr(f"array({pairs})")).alias("feature")).groupBy("feature").agg(
        F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")
    ).collect()
    yes, no = (sum(getattr(r, side) for r in counted) / len(FEATURES) for side in ("yes", "no"))
    odds = {r.feature: math.log((r.yes + 0.5) / (yes + 1) * (no + 1) / (r.no + 0.5)) for r in counted}
    terms = [_lookup({k: v for k, v in odds.items() if k.startswith(f"{n}=")}, f"concat('{n}=', CAST({f} AS INT))") for n, f in FEATURES.items()]
    return " + ".join([repr(math.log((yes + 1) / (no + 1))) + "D", *terms])


def find_spans(docs: DataFrame) -> DataFrame:
    """``row``, the columns of ``docs`` as one struct, its ``text`` and ``spans``: structs of start, rank of the kind and end, in order."""
    odds = span_classifier(docs)
    found = _as_text(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"))
    found = found.withColumns({f"found_{kind}": _matches(kind) for kind in KINDS})
    fixed = ", ".join(
        f"transform(found_{kind}, x -> struct(x.start AS start, {rank} AS kind, x.end AS end))" for rank, kind in enumerate(KINDS[:-1])
    )
    found = found.withColumn("spans", F.expr(f"sort_array(concat({fixed}))"))
    # A candidate stays if no span that starts before its end reaches past its start.
    marks = (
        "sort_array(concat(transform(spans, x -> struct(x.start AS at, 1 AS is_span, x.end AS reach, 0 AS i)), "
        "transform(found_identifier, (c, i) -> struct(c.end AS at, 0 AS is_span, 0 AS reach, i AS i))))"
    )
    clear = "filter(marks, (m, k) -> m.is_span = 0 AND reach[k] <= found_identifier[m.i].start)"
    apart = _let("marks", marks, _let("reach", _running("transform(marks, m -> m.reach)", "greatest(a, b)"), clear))
    more = (
        f"transform(filter(transform({apart}, m -> found_identifier[m.i]), c -> {odds} > 0D), "
        f"x -> struct(x.start AS start, {len(KINDS) - 1} AS kind, x.end AS end))"
    )
    spans = F.expr(f"IF(size(found_identifier) = 0, spans, sort_array(concat(spans, {more})))")
    return found.select("row", "text", spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by the name of its kind in angle brackets."""
    names = "array(" + ", ".join(f"'<{k.upper()}>'" for k in KINDS) + ")"

    def cut(start: str, length: str) -> str:
        """A part of the text, read from the blocks that hold it."""
        blocks = f"slice(blocks, CAST({start} div {BLOCK} AS INT) + 1, CAST(({start} + {length}) div {BLOCK} - {start} div {BLOCK} AS INT) + 1)"
        return f"substring(array_join({blocks}, ''), {start} % {BLOCK} + 1, {length})"

    replaced = f"IF(x.end <= at, '', concat({cut('at', 'greatest(x.start - at, 0)')}, {names}[x.kind]))"
    parts = f"transform(spans, (x, i) -> {_let('at', 'coalesce(get(reach, i - 1), 0)', replaced)})"
    rest = _let("at", "element_at(reach, -1)", cut("at", "(length(text) - at)"))
    whole = _let(
        "blocks",
        f"regexp_extract_all(text, '(?s).{{1,{BLOCK}}}', 0)",
        _let("reach", _running("transform(spans, x -> x.end)", "greatest(a, b)"), f"concat(array_join({parts}, ''), {rest})"),
    )
    hidden = F.expr(f"IF(size(spans) = 0, row.text, {whole})").alias("text")
    return find_spans(docs).select(*[hidden if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def report_spans(docs: DataFrame) -> DataFrame:
    """Per document: spans of each fixed kind, their digest, and all spans as text."""
    named = f"concat_ws(':', array({', '.join(repr(k) for k in KINDS)})[x.kind], x.start, x.end)"
    listed = lambda spans: f"array_join(transform({spans}, x -> {named}), ',')"
    counts = [F.expr(f"CAST(size(filter(spans, x -> x.kind = {i})) AS BIGINT)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    fixed = f"filter(spans, x -> x.kind < {len(KINDS) - 1})"
    return find_spans(docs.select("doc_id", "text")).select(
        "row.doc_id", *counts[:-1], F.expr(f"sha2({listed(fixed)}, 256)").alias("base_sha256"), F.expr(listed("spans")).alias("spans"), counts[-1]
    )
