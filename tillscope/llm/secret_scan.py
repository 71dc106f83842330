"""Secret scans: rules for known forms, and learned formats for credentials that no rule names.

Three rules find secrets: values assigned to a name like `password`, access key ids,
and long hexadecimal strings. What they find serves as labelled credentials: an
automaton is inferred for each rule from the shapes of a bounded sample of them.
Every other candidate (a run of 12 or more credential characters with a letter and
a digit) is scored by how likely it is in each format, and counts as a secret
where it fits one as well as most labelled credentials do. A rule with fewer than
`LEAST_EXAMPLES` distinct credentials in the table teaches no format, so the same
document can have fewer spans in a small table than in a large one. Credentials
of more than `LONGEST_EXAMPLE` characters are found like others, but teach no format.

Spans are (kind, start, end) in code points, end exclusive. Null texts count as empty.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.automata import Automaton, infer, log_likelihood
from tillscope.llm.tables import stored

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
_LETTER, _DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")
KINDS = ["assign", "access", "hex", "format"]
EXAMPLES = 2000  # labelled credentials for each kind's automaton
LEAST_EXAMPLES = 20
LONGEST_EXAMPLE = 256  # characters
SHARE_BELOW = 0.05  # of the labelled credentials may fit their own format worse than a secret has to

# Characters by class: 0 a digit, f and F letters of hexadecimal numbers, z and Z other letters.
_SHAPE = str.maketrans(
    {c: s for chars, s in [("0123456789", "0"), ("abcdef", "f"), ("ghijklmnopqrstuvwxyz", "z"), ("ABCDEF", "F"), ("GHIJKLMNOPQRSTUVWXYZ", "Z")] for c in chars}
)
_FOUND = "array<struct<start: long, order: int, end: long, value_start: long, value: string>>"


def _rule_spans(text: str) -> list[tuple[int, int, int, int, str]]:
    """(start, number of the kind, end, start of the secret, secret) of each match."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end(), m.start(1), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end(), m.start(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end(), m.start(), m[0]) for m in _HEX.finditer(text)])


def _candidates(text: str, rules: list[tuple]) -> list[tuple[int, int, int, int, str]]:
    """Candidates that no rule's span touches."""
    if not _DIGIT.search(text):
        return []
    found, spans, i, reach = [], [(s, e) for s, _, e, _, _ in rules], 0, 0
    for m in _CANDIDATE.finditer(text):
        if _DIGIT.search(m[0]) and _LETTER.search(m[0]):
            while i < len(spans) and spans[i][0] < m.end():
                i, reach = i + 1, max(reach, spans[i][1])
            if reach <= m.start():
                found.append((m.start(), 3, m.end(), m.start(), m[0]))
    return found


def _scan(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        text = text.as_py() or ""
        rules = _rule_spans(text)
        out.append([dict(zip(("start", "order", "end", "value_start", "value"), f)) for f in sorted(rules + _candidates(text, rules))])
    kind = pa.struct([("start", pa.int64()), ("order", pa.int32()), ("end", pa.int64()), ("value_start", pa.int64()), ("value", pa.string())])
    return pa.array(out, pa.list_(kind))


def scanned(docs: DataFrame, text_col: str = "text", name: str = "found") -> DataFrame:
    """Add all spans of the rules and all candidates (order 3) as the column `name`."""
    return docs.withColumn(name, F.arrow_udf(_scan, _FOUND)(F.col(text_col).cast("string")))


def fit_formats(rows: DataFrame, name: str = "found") -> list[tuple[Automaton, float]]:
    """For each rule with enough examples: the automaton and the least likelihood that a secret needs."""
    values = rows.select(F.explode(name).alias("f")).where("f.order < 3").select("f.order", "f.value").distinct()
    values = values.where(F.length("value") <= LONGEST_EXAMPLE)
    formats = []
    for order in range(3):
        # The smallest hashes are a sample that doesn't depend on the rows' order.
        sample = values.where(F.col("order") == order).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES).collect()
        shapes = [r["value"].translate(_SHAPE) for r in sample]
        if len(shapes) >= LEAST_EXAMPLES:
            automaton = infer(shapes)
            fits = sorted(log_likelihood(automaton, s) for s in shapes)
            formats.append((automaton, fits[int(SHARE_BELOW * len(fits))]))
    return formats


def with_secrets(rows: DataFrame, formats: list[tuple[Automaton, float]], name: str = "found") -> DataFrame:
    """Keep, of the candidates in the column `name`, those that fit a learned format."""

    @F.arrow_udf("array<boolean>")
    def fits(values: pa.Array) -> pa.Array:
        fit = lambda v: any(log_likelihood(a, v.translate(_SHAPE)) >= least for a, least in formats)
        return pa.array([[fit(v) for v in of_text or []] for of_text in values.to_pylist()], pa.list_(pa.bool_()))

    candidates = F.filter(name, lambda f: f["order"] == 3)
    fitting = F.filter(F.arrays_zip(candidates.alias("f"), fits(F.transform(candidates, lambda f: f["value"])).alias("fit")), lambda z: z["fit"])
    rules = F.filter(name, lambda f: f["order"] < 3)
    return rows.withColumn(name, F.array_sort(F.concat(rules, F.transform(fitting, lambda z: z["f"]))))


def spans_text(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", F.get(kinds, f["order"]), f["start"], f["end"])), ",")


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and found (start, order in KINDS, end, value_start, value), by start and kind."""
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(scanned(named).drop("text"), "secret-candidates")
    return with_secrets(rows, fit_formats(rows))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with each secret value replaced by `mask`; texts without secrets stay as they are."""
    formats = fit_formats(stored(scanned(docs.select(F.col(text_col).alias("text"))).drop("text"), "secret-candidates"))

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            rules = _rule_spans(text or "")
            extra = [c for c in _candidates(text or "", rules) if any(log_likelihood(a, c[4].translate(_SHAPE)) >= least for a, least in formats)]
            kept, at = [], 0
            for start, end in sorted((f[3], f[2]) for f in rules + extra):
                if end > at:
                    kept += [text[at:start], mask] if start >= at else []
                    at = end
            out.append("".join([*kept, text[at:]]) if kept else text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_col, masked(F.col(text_col)))
