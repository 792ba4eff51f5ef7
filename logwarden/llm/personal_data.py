"""Personal data in texts, also where it is disguised.

Plain identifiers (e-mail and IP addresses, card and phone numbers) are found
in the text as it stands.  Disguised ones are found in a normalized copy: small
rewriting steps replace look-alike letters, spelled digits and spelled ``at``
and ``dot`` one after the other.  Each step keeps where its output came from,
so a find in the copy is reported as the span of source characters behind it.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.texts import documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Where any of the numeric kinds can lie; 7 characters are the shortest of them.
_NUMERIC = re.compile(r"[0-9+][0-9 ().+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield "email", start, end
        at = text.find("@", end)


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def numbers(text: str) -> Iterator[Span]:
    for run in _NUMERIC.finditer(text):
        within = run.start(), run.end()
        for m in _IP.finditer(text, *within):
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
                yield "ip", m.start(), m.end()
        for m in _CARD.finditer(text, *within):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", m.start(), m.end()
        for m in _PHONE.finditer(text, *within):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                yield "phone", m.start(), m.end()


def plain_spans(text: str) -> list[Span]:
    """Undisguised identifiers: leftmost, not overlapping within their kind."""
    return sorted([*emails(text), *numbers(text)], key=lambda s: (KINDS.index(s[0]), s[1]))


#: Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKALIKE = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅ" "οανικρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTXIJS" "oavikptuxABEZHIKMNOPTYX",
)
_FOREIGN = re.compile("[^\\x00-\\u024f]+")
_HIDDEN = re.compile("[\\u00ad\\u200b-\\u200f\\u2060\\ufeff]+")
#: Digits from 0 to 9 as words of English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {w: str(d) for line in _DIGIT_WORDS for d, w in enumerate(line.split())} | {"oh": "0", "plus": "+"}
_ANY_DIGIT = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + ")"
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_DOT_WORDS = "dot|punkt|point|punto"
#: Between the parts of an address: a bracketed word or sign, or the bare words with spaces around.
_AT = rf"(?:{_OPEN}(?:at|@|arroba){_CLOSE}|\s+(?:at|arroba)\s+|@)"
_DOT = rf"(?:{_OPEN}(?:{_DOT_WORDS}|\.){_CLOSE}|\s+(?:{_DOT_WORDS})\s+|\.)"
#: Digits in words, also across the dots between them.
_SPELLED = re.compile(rf"\b{_ANY_DIGIT}(?:(?:[ ,-]+|{_DOT}){_ANY_DIGIT}){{3,}}\b", re.I)
#: The second half of any disguised address, from its ``at`` on; few texts without one have it.
_TRIGGER = re.compile(
    rf"(?:[\[({{<]\s*(?:at|@|arroba){_CLOSE}|(?<=\s)(?:at|arroba)\s+|@)[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{0,4}}{_DOT}[A-Za-z]{{2}}", re.I
)
#: Words of plain English around a bare "at": "look at example.com", "at this point in time".
_BEFORE_AT = re.compile(
    r"(?:\w+(?:ed|ing|able|ly)|us|me|him|her|them|it|you|one|is|are|was|were|be|been|and|or|but|not|up|out|in|on|off|over|here|there|now|more|also|only|just|even"
    r"|look|looks|see|visit|find|found|read|buy|sold|shop|stay|meet|met|get|go|work|works|online|live|site|website|page|blog|store|article|that|this|the|all|as|so|if|while|then)",
    re.I,
)
_AFTER_AT = re.compile(r"www|th(?:e|is|at|ese|those)|an?|some|any|one|which|what|no|every|each|certain|\w+ing", re.I)
_DISGUISED = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}(?:{_DOT}[A-Za-z0-9_%+-]{{1,64}}){{0,3}}?{_AT}"
    rf"[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{0,4}}{_DOT}[A-Za-z]{{2,24}}(?![A-Za-z0-9])",
    re.I,
)
_DISGUISED_IP = re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])", re.I)
_SEPARATOR = re.compile(f"({_AT})|{_DOT}", re.I)


class Tape:
    """A text with the source span behind each stretch that rewriting has changed."""

    def __init__(self, text: str):
        self.text = text
        self.starts, self.moves = [0], [(0, 0, 0)]  # from here on: length here (0: unchanged), source start, source end

    def source(self, at: int, is_end: bool) -> int:
        """The source position of a boundary; one within a changed stretch goes to its outer edge."""
        i = bisect_right(self.starts, at - is_end) - 1
        length, start, end = self.moves[max(i, 0)]
        if length:
            return end if is_end else start
        return start + at - self.starts[max(i, 0)]

    def rewrite(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> bool:
        """Replace all matches; True if there were any."""
        parts, starts, moves, done, at = [], [], [], 0, 0
        cuts = [(m.start(), m.end(), new(m)) for m in pattern.finditer(self.text)]
        cuts = [c for c in cuts if self.text[c[0] : c[1]] != c[2]]
        if not cuts:
            return False
        for start, end, put in [*cuts, (len(self.text), len(self.text), "")]:
            # What stands between two replacements keeps the stretches that it had.
            i = bisect_right(self.starts, done) - 1
            while done < start:
                till = min(start, self.starts[i + 1] if i + 1 < len(self.starts) else start)
                length, low, high = self.moves[i]
                starts.append(at)
                moves.append((till - done, low, high) if length else (0, low + done - self.starts[i], 0))
                parts.append(self.text[done:till])
                at += till - done
                done, i = till, i + 1
            if put:
                starts.append(at)
                moves.append((len(put), self.source(start, False), self.source(end, True)))
                parts.append(put)
                at += len(put)
            done = max(done, end)
        self.text, self.starts, self.moves = "".join(parts), starts or [0], moves or [(0, 0, 0)]
        return True

    def changed(self, start: int, end: int) -> bool:
        first = bisect_right(self.starts, start) - 1
        return any(self.moves[i][0] for i in range(max(first, 0), bisect_right(self.starts, end - 1))) or (
            self.source(end, True) - self.source(start, False) != end - start
        )


def _spelled(match: re.Match) -> str:
    """The digits; 9 to 12 of them are taken for a phone number, with or without its plus."""
    dotted = re.sub(_DOT, ".", match[0], flags=re.I)
    digits = re.sub("[^0-9+.]", "", re.sub(_ANY_DIGIT, lambda m: _DIGITS[m[0].lower()], dotted, flags=re.I))
    return "+" + digits if 9 <= len(digits.replace(".", "")) <= 12 and "+" not in digits and not _IP.fullmatch(digits) else digits


def _address(match: re.Match) -> str:
    """The address in plain signs; plain English around a bare ``at`` stays as it is."""
    at = next((m for m in _SEPARATOR.finditer(match[0]) if m[1]), None)
    if at and at[0].strip().lower() == "at":
        before, after = re.split(r"[\s.]+", match[0][: at.start()])[-1], re.match("[A-Za-z0-9-]+", match[0][at.end() :])
        marked = re.search(r"[\[({<]|\s(?:dot|punkt|punto)\s", match[0], re.I)
        if _AFTER_AT.fullmatch(after[0]) or not marked and _BEFORE_AT.fullmatch(before):
            return match[0]
    return _SEPARATOR.sub(lambda m: "@" if m[1] else ".", match[0])


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only after normalization, and overlap none of ``plain`` of their kind."""
    tape = Tape(text)
    changed = False
    if not text.isascii():
        changed |= tape.rewrite(_HIDDEN, lambda m: "")
        changed |= tape.rewrite(_FOREIGN, lambda m: "".join(c if len(c := unicodedata.normalize("NFKC", x)) == 1 else x for x in m[0].translate(_LOOKALIKE)))
    changed |= tape.rewrite(_SPELLED, _spelled)
    if _TRIGGER.search(tape.text):
        changed |= tape.rewrite(_DISGUISED, _address)
    changed |= tape.rewrite(_DISGUISED_IP, _address)
    if not changed:
        return []
    out = []
    for kind, a, b in plain_spans(tape.text):
        if tape.changed(a, b):
            start, end = tape.source(a, False), tape.source(b, True)
            if not any(k == kind and s < end and start < e for k, s, e in plain + out):
                out.append((kind, start, end))
    return out


def personal_data(text: Column | str) -> Column:
    """Array of structs: ``kind``, ``start``, ``end`` (code points, end exclusive) and ``disguised``.

    Sorted by kind in the order of ``KINDS``, then start.  Null texts have none.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,disguised:boolean>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for text in batch:
                plain = plain_spans(text) if text else []
                found = [(*s, False) for s in plain] + [(*s, True) for s in (disguised_spans(text, plain) if text else ())]
                found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                out.append([dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in found])
            yield pd.Series(out, dtype=object)

    return spans(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: plain identifiers of each kind, a digest of their spans, and all spans with disguised ones."""
    found = documents(spark, base).select("doc_id", personal_data("text").alias("spans"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain)).cast("long").alias("n_disguised"),
    )
