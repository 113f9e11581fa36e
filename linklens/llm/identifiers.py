"""Find personal identifiers, also disguised ones, with their exact places in the source text.

Plain identifiers (email, IP address, payment card, phone) are found in the text as it is.
A copy of the text is then normalised: look-alike letters become ASCII, spelled digits become
digits, ``(at)`` / ``[dot]`` / ``name at host dot com`` become ``@`` and ``.``.  What the same
rules find there is mapped back to the characters it came from.  Plain finds always stay; a
disguised find is added where it overlaps no find of its kind.

NULL and empty texts have no finds.  Every rule reads a text in linear time.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһɡАВЕКМНОРСТХІЅαοιρνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhgABEKMHOPCTXISaoipvABEZHIKMNOPTYX"))
# The ten digits as words: English, German, French, Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
AT_WORDS = "at|arroba|arobase|ät"
DOT_WORDS = "dot|punkt|punto|point"


def _ascii_form(char: str) -> str | None:
    """The one ASCII character that a wide, styled or look-alike character stands for."""
    plain = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
    if len(plain) == 1 and plain.isascii():
        return plain
    digit = unicodedata.decimal(char, None)
    return None if digit is None else str(digit)


class _AsciiForms(dict):
    """Fills itself as characters turn up; one character always becomes one character."""

    def __missing__(self, code: int) -> int:
        plain = None if code < 128 else _ascii_form(chr(code))
        self[code] = out = ord(plain) if plain else code
        return out


_FORMS = _AsciiForms()
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
_DISGUISE = re.compile(
    rf"(?P<digits>\b(?:(?:plus|\+)[\s-]*)?{_DIGIT}(?:[\s,-]{{1,3}}(?:{_DIGIT}|[0-9]))+\b)"
    rf"|(?P<at>\s{{0,3}}[\[({{<]\s{{0,3}}(?:{AT_WORDS}|@)\s{{0,3}}[\])}}>]\s{{0,3}}"
    rf"|(?<=\w)\s{{1,3}}(?:{AT_WORDS})\s{{1,3}}(?=[A-Za-z0-9-]{{1,63}}(?:\s{{1,3}}(?:{DOT_WORDS})\s{{1,3}}|\s{{0,3}}[\[({{<]\s{{0,3}}(?:{DOT_WORDS}|\.))))"
    rf"|(?P<dot>\s{{0,3}}[\[({{<]\s{{0,3}}(?:{DOT_WORDS}|\.)\s{{0,3}}[\])}}>]\s{{0,3}}|(?<=\w)\s{{1,3}}(?:{DOT_WORDS})\s{{1,3}}(?=\w))",
    re.IGNORECASE,
)
_ONE_DIGIT = re.compile(rf"{_DIGIT}|[0-9]", re.IGNORECASE)
# In lower case, every disguise contains one of these; texts without any are not searched further.
_HINTS = [
    re.compile(rf"[\[({{<]\s{{0,3}}(?:@|\.|{AT_WORDS}|{DOT_WORDS})"),
    re.compile(rf"\s(?:{DOT_WORDS})\s"),
    re.compile(rf"[\s,+-]{_DIGIT}[\s,-]{{1,3}}(?:{_DIGIT}|[0-9])"),
]
_ANY_DIGIT = re.compile("[0-9]")
_BEYOND_LATIN = re.compile("[\u0250-\U0010ffff]")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then place."""
    found, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                last = m.end()
    if not _ANY_DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 40:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


def _undisguise(text: str) -> tuple[str, list[int], list[tuple[int, int, bool]]]:
    """The normalised text, where each of its parts starts, and each part's (source start, end, copied)."""
    parts, starts, sources, size, last = [], [], [], 0, 0

    def add(part: str, start: int, end: int, copied: bool) -> None:
        nonlocal size
        if part:
            parts.append(part)
            starts.append(size)
            sources.append((start, end, copied))
            size += len(part)

    for m in _DISGUISE.finditer(text):
        add(text[last : m.start()], last, m.start(), True)
        if m["digits"]:
            plus = m[0][0] == "+" or m[0][:4].lower() == "plus"
            add("+" if plus else "", m.start(), m.start() + 1, False)
            for d in _ONE_DIGIT.finditer(text, m.start(), m.end()):
                add(DIGIT_WORDS.get(d[0].lower(), d[0]), d.start(), d.end(), False)
        else:
            add("@" if m["at"] else ".", m.start(), m.end(), False)
        last = m.end()
    add(text[last:], last, len(text), True)
    return "".join(parts), starts, sources


def identifiers(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of every identifier, by kind, then place."""
    plain = plain_identifiers(text)
    found = [(*x, False) for x in plain]
    same_length = text.translate(_FORMS) if _BEYOND_LATIN.search(text) else text
    lower = f" {same_length.lower()}"
    hinted = any(hint.search(lower) for hint in _HINTS)
    if not hinted and same_length == text:
        return found
    normal, starts, sources = _undisguise(same_length) if hinted else (same_length, [0], [(0, len(text), True)])
    for kind, a, b in plain_identifiers(normal):
        i, j = bisect_right(starts, a) - 1, bisect_right(starts, b - 1) - 1
        start = sources[i][0] + (a - starts[i] if sources[i][2] else 0)
        end = sources[j][0] + b - starts[j] if sources[j][2] else sources[j][1]
        if not any(k == kind and s < end and start < e for k, s, e in plain):
            found.append((kind, start, end, True))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


def identifier_spans(text: Column) -> Column:
    """Spans of all identifiers of a text column, ends exclusive, counted in characters."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end", "disguised"), x)) for x in identifiers(t or "")] for t in texts.to_pylist()]
        return pa.array(rows, _SPANS)

    return find(text)


def mask_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every identifier in ``text`` by its kind in brackets; other columns and NULL texts stay as they are."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            last, parts = 0, []
            for kind, start, end, _ in sorted(identifiers(value or ""), key=lambda x: (x[1], -x[2])):
                if start >= last:
                    parts += [value[last:start], f"[{kind.upper()}]"]
                last = max(last, end)
            out.append("".join([*parts, value[last:]]) if parts else value)
        return pa.array(out, pa.string())

    return docs.withColumn(text, mask(F.col(text)))
