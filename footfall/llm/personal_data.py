"""Personal data in texts, also where it is disguised, with spans in the original text.

Identifiers are first found as they stand. Then an offset-preserving transducer rewrites
disguised stretches (full-width and look-alike characters, digits spelled as words, "at"
and "dot" in brackets or between spaces) and keeps, for every normalised character, the
source characters it came from. Identifiers found in the normalised text are mapped back
to source spans; one that adds no letter or digit to the spans found before is left out.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.storage import read_table, slices, texts_of
from footfall.llm.top_level_domains import TOP_LEVEL_DOMAINS

KINDS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# What a text must hold for a kind to occur at all.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X", "ο": "o",
    "α": "a", "ν": "v", "ι": "i", "κ": "k", "ρ": "p", "∙": ".", "․": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", "−": "-",
}
# Digits as words in English, German, French and Spanish.
SPELLED = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8",
    "nine": "9", "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9", "zéro": "0", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8",
    "neuf": "9", "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
_AT, _DOT = "at|arroba|arobase|ät", "dot|punkt|punto|point"
_WORD = "[A-Za-z0-9_%+-]+"
# Endings that mark a spoken address whatever stands around it.
_ENDING = "com|org|net|edu|gov|info|biz|dev|app|ai|io|eu|uk|de|fr|es|it|nl|ch|at|ca|us"
# Many other top-level domains are words too: "at some point in time" and "at the dot in the middle" are prose.
_ARTICLE = "(?:an?|the|this|that|these|those|each|every|any|some|one|no|what|which|its|his|her|their|my|our|your)"
_OTHER_ENDING = (
    rf"(?!{_ARTICLE} |{_WORD} point (?:am|as|by|do|for|in|is|my|no|now|so|to)(?!\w)){_WORD}(?:\.{_WORD})* (?:{_DOT}) "
    rf"(?:{'|'.join(TOP_LEVEL_DOMAINS)})(?!\w)(?! {_ARTICLE}(?!\w))"
)
# With two spoken dots the shape is clear enough for any ending.
_TWO_DOTS = rf"{_WORD}(?:\.{_WORD})*(?: (?:{_DOT}) {_WORD}(?:\.{_WORD})*)+ (?:{_DOT}) [a-z]{{2,}}(?!\w)"
# name at host dot com, without brackets: the whole shape must be there
_SPOKEN = re.compile(
    rf"(?<![\w.])(?:{_WORD}(?:\.| (?:{_DOT}) ))*{_WORD}( (?:{_AT}) )"
    rf"(?:{_TWO_DOTS}|{_WORD}(?:(?: (?:{_DOT}) |\.){_WORD})* (?:{_DOT}) (?:{_ENDING})(?!\w)|{_OTHER_ENDING})", re.I
)
_BRACKETED = re.compile(rf"\s*[\[({{<]\s*(?:({_AT}|@)|({_DOT}|\.))\s*[\])}}>]\s*", re.I)
_SPOKEN_DOT = re.compile(rf" (?:{_DOT}) ", re.I)
_DIGIT = "|".join(sorted(SPELLED, key=len, reverse=True))
# at least three spelled digits in a row; shorter runs are ordinary prose
_SPELLED_RUN = re.compile(rf"(?<!\w)(?:plus[ -]+)?(?:{_DIGIT})(?:[ -]+(?:{_DIGIT}|[0-9]+)){{2,}}(?!\w)", re.I)
_SPELLED_WORD = re.compile(rf"plus[ -]+|({_DIGIT})(?:[ -]+(?=\w))?", re.I)
_ODD_CHARACTER = re.compile("[" + "".join(LOOK_ALIKES) + "​-‍⁠﻿！-～٠-٩۰-۹]")

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind as they stand, leftmost first; a match that fails its check is dropped."""
    return {
        kind: [m.span() for m in pattern.finditer(text) if _valid(kind, m[0])] if _NEEDS[kind] in text else []
        for kind, pattern in KINDS.items()
    }


def _plain_character(odd: str) -> str:
    """A look-alike's Latin letter, another script's digit, a full-width character's own; invisible ones vanish."""
    if odd in LOOK_ALIKES or unicodedata.category(odd) == "Cf":
        return LOOK_ALIKES.get(odd, "")
    return str(unicodedata.digit(odd)) if odd.isdecimal() else unicodedata.normalize("NFKC", odd)


def _edits(text: str) -> Iterator[tuple[int, int, str]]:
    """Replacements (start, end, new text) that undo disguises."""
    for m in _ODD_CHARACTER.finditer(text):
        yield m.start(), m.end(), _plain_character(m[0])
    for m in _BRACKETED.finditer(text):
        yield m.start(), m.end(), "@" if m[1] else "."
    for m in _SPOKEN.finditer(text):
        yield m.start(1), m.end(1), "@"
        for dot in _SPOKEN_DOT.finditer(text, m.start(), m.end()):
            yield dot.start(), dot.end(), "."
    for m in _SPELLED_RUN.finditer(text):
        for d in _SPELLED_WORD.finditer(text, m.start(), m.end()):
            yield d.start(), d.end(), SPELLED[d[1].lower()] if d[1] else "+"


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and for each of its characters where its source starts and ends."""
    parts, starts, ends, at = [], [], [], 0
    for start, end, new in sorted(_edits(text)):
        if start < at:
            continue
        parts += [text[at:start], new]
        starts += [*range(at, start), *[start] * len(new)]
        ends += [*range(at + 1, start + 1), *[end] * len(new)]
        at = end
    starts += range(at, len(text))
    ends += range(at + 1, len(text) + 1)
    return "".join([*parts, text[at:]]), starts, ends


def _reaches_beyond(text: str, span: Span, taken: list[Span]) -> bool:
    """Whether a letter or digit of ``span`` lies outside all ``taken`` ones."""
    at = span[0]
    for start, end in sorted(s for s in taken if s[0] < span[1] and span[0] < s[1]):
        if any(map(str.isalnum, text[at:start])):
            return True
        at = max(at, end)
    return any(map(str.isalnum, text[at : span[1]]))


def find_spans(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Spans of each kind as they stand, and all spans with the disguised ones."""
    plain = plain_spans(text)
    if not (_ODD_CHARACTER.search(text) or _BRACKETED.search(text) or _SPOKEN.search(text) or _SPELLED_RUN.search(text)):
        return plain, plain
    clear, starts, ends = normalise(text)
    taken = [s for spans in plain.values() for s in spans]
    every = {}
    for kind, spans in plain_spans(clear).items():
        mapped = [(starts[a], ends[b - 1]) for a, b in spans]
        new = [s for s in mapped if _reaches_beyond(text, s, taken)]
        taken += new
        every[kind] = sorted(plain[kind] + new)
    return plain, every


def mask(text: str | None) -> str | None:
    """The text with each span, or spans that overlap, replaced by the first one's kind, such as ``<email>``; null stays null."""
    if not text:
        return text
    out, at = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, spans in find_spans(text)[1].items() for a, b in spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; ``n_chars``, where present, follows the new text."""
    hide = F.pandas_udf(lambda texts: texts.map(mask, na_action="ignore"), "string")
    masked = docs.withColumn("text", hide(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and, for every text, ``plain`` and ``spans``: lists of kind, start and end (code points, end exclusive).

    ``plain`` has the identifiers that stand undisguised, ``spans`` these and the
    disguised ones, by kind and then start. A null or empty text has none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            lists = [[[(k, a, b) for k, spans in by.items() for a, b in spans] for by in find_spans(t)] for t in texts_of(batch)]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x[i]] for x in lists], pa.list_(span)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "plain", "spans"])

    kinds = "array<struct<kind:string,start:long,end:long>>"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(find, f"doc_id long, plain {kinds}, spans {kinds}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind of what stands undisguised, its checksum, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    joined = {c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",") for c in ("plain", "spans")}
    kinds = F.transform("plain", lambda s: s.kind)
    counts = [F.size(F.array_remove(kinds, k)) for k in KINDS]
    counts = [(F.size("plain") - n).cast("long").alias(f"n_{k}") for k, n in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(joined["plain"], 256).alias("base_sha256"), joined["spans"].alias("spans"))
