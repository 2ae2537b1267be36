"""Replace personal data in texts by surrogates of the same type and format.

A surrogate follows from a secret key and the entity alone, so an entity has the
same surrogate wherever it occurs (coreference).  Digits and letters are
replaced by digits and letters of the same script and case, and separators stay.
Names from the lists keep their gender, and a title before a name stays.  Other
names keep vowels and consonants in their places, so that they can be read, and
their ending, which tells the gender in many languages (Ivanova, Papadopoulou).

Distinctness: a format's values are moved on by one place in a keyed order (a
Feistel network over their combined number), which never maps two entities of
one format to one surrogate, nor one to itself.  First names and surnames are
moved within their lists.  `surrogate_collisions` checks this over a corpus.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.sources.tables import read_table

#: First names by gender and surnames; surrogates come from the list that holds the name.
FEMALE = "Alice Amelia Anna Carla Carmen Chloe Clara Elena Emily Emma Eva Hannah Ines Julia Laura Lea Lena Lucia Marie Maria Mia Nina Nora Olivia Paula Sarah Sofia Sophie".split()
MALE = "Adam Alex Antonio Ben Carlos Daniel David Diego Felix Henry Hugo Jack James Jan John Jonas Juan Leo Louis Lucas Luis Mark Max Michael Paul Peter Thomas Tom".split()
SURNAMES = "Bauer Becker Bernard Brown Clark Davis Dubois Fischer Garcia Gonzalez Hall Hoffmann Johnson Jones Klein Lambert Laurent Lewis Lopez Martin Martinez Meyer Miller Moreau Perez Petit Richter Robert Romero Sanchez Schmidt Schneider Simon Smith Taylor Thompson Torres Wagner Walker Weber Williams Wilson Wolf Young".split()
TITLES = {"Mr": "m", "Mister": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Sr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "Sra": "f", "Mx": "", "Dr": "", "Prof": "", "Professor": "", "господин": "m", "госпожа": "f", "г-н": "m", "г-жа": "f", "κύριος": "m", "κυρία": "f", "السيد": "m", "السيدة": "f", "श्री": "m", "श्रीमती": "f"}
_NAMES = "|".join(sorted({*FEMALE, *MALE}))


def _class(*categories: str) -> str:
    """The characters of these Unicode categories, as the inside of a pattern's brackets."""
    found = [c for c in range(0x10000) if unicodedata.category(chr(c)) in categories]
    starts = [c for c, before in zip(found, [-2, *found]) if c != before + 1]
    ends = [c for c, after in zip(found, [*found[1:], -2]) if c != after - 1]
    return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in zip(starts, ends))


_LETTERS = _class("Lu", "Ll", "Lt", "Lm", "Lo", "Mn", "Mc")
_REST = rf"[{_LETTERS}]*(?:[-'’][{_LETTERS}]+)*"
#: A capitalised word, and a word of a script without capitals.
_CAPITAL, _CASELESS = rf"[{_class('Lu', 'Lt')}]{_REST}", rf"[{_class('Lo')}]{_REST}"
_PARTICLES = r"(?:(?:von|van|der|den|de|la|del|di|da|le|zu|bin|ibn) ){0,3}"
#: What is detected, in the order in which types claim a passage.  Group `v` is the part to replace.
PATTERNS = (
    ("secret", r"(?i:\b(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key)\b)[\"']?\s{0,3}[:=]\s{0,3}[\"']?(?P<v>[A-Za-z0-9_+/.\-]{6,}=*)"),
    ("access_key", r"\b(?:AKIA|ASIA)(?P<v>[A-Z0-9]{16})\b"),
    ("email", r"(?P<v>(?<![\w.+%-])[\w.+%-]{1,64})@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b"),
    ("iban", r"\b[A-Z]{2}(?P<v>\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ("ip", r"(?<![\d.])(?P<v>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\d]|\.\d)"),
    ("card", r"(?<!\d)(?P<v>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?![\d])"),
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?P<v>(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4})(?!\d)"),
    ("phone", r"(?<![\w+])\+(?P<v>\d{8,15})(?!\d)"),
    ("social_number", r"(?<![\d-])(?P<v>\d{3}-\d{2}-\d{4})(?![\d-])"),
    ("name", rf"(?<!\w)(?:(?:{'|'.join(sorted(TITLES, key=len, reverse=True))})(?:\. ?| ))+(?P<v>{_PARTICLES}{_CAPITAL}(?: {_PARTICLES}{_CAPITAL}){{0,2}}|{_CASELESS}(?: {_CASELESS})?)"),
    ("name", rf"\b(?P<v>(?:{_NAMES}) {_PARTICLES}{_CAPITAL})"),
)
_FIND = [(kind, re.compile(pattern)) for kind, pattern in PATTERNS]
#: Signs that every passage of a type holds; the search skips the types whose signs a text lacks.
_SIGNS = {"secret": (":", "="), "access_key": ("AKIA", "ASIA"), "email": ("@",), "name": (*TITLES, *FEMALE, *MALE)}
_DIGITS = re.compile(r"\d\d\d|\d\.\d")
_HEX = re.compile(r"(?=.*\d)(?=.*[a-f])[0-9a-f]{8,}|(?=.*\d)(?=.*[A-F])[0-9A-F]{8,}")
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_OF = {c: a for a in _ALPHABETS for c in a}
#: Vowels and consonants of the Latin, Cyrillic and Greek scripts: letters that may replace each other in names.
_LOWER_SOUNDS = "aeiou bcdfghjklmnpqrstvwxyz аеиоуыэюя бвгджзклмнпрстфхцчшщ йьъ αεηιουω άέήίόύώ βγδζθκλμνξπρστφχψ".split()
_SOUNDS = {c: group for lower in _LOWER_SOUNDS for group in (lower, lower.upper()) for c in group}
#: Scripts whose signs are syllables or words, not endings.
_SYLLABLES = ("CJK", "HANGUL", "HIRAGANA", "KATAKANA")
_LISTED = frozenset([*FEMALE, *MALE, *SURNAMES])


@lru_cache(10_000)
def _alphabet(sign: str) -> str | None:
    """The characters that may replace a letter or digit: those of its script and case that are near it in Unicode."""
    if sign in _OF or not sign.isalpha():
        return _OF.get(sign)
    kind = lambda c: (unicodedata.category(c), unicodedata.name(c, "").split(" ")[0].split("-")[0])
    page = ord(sign) & ~0xFF
    return "".join(c for c in map(chr, range(page, page + 256)) if c not in _OF and c.isalpha() and kind(c) == kind(sign))


def permute(value: int, size: int, key: bytes, label: str, back: bool = False) -> int:
    """The place of `value` in a keyed permutation of range(size), or with `back` the value at that place."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1

    def mixed(side: int, i: int) -> int:
        return int.from_bytes(hmac.digest(key, f"{label}/{size}/{i}/{side}".encode(), hashlib.sha256)) & mask

    while True:
        left, right = value >> half, value & mask
        for i in range(6):
            left, right = (right ^ mixed(left, 5 - i), left) if back else (right, left ^ mixed(right, i))
        value = left << half | right
        if value < size:
            return value


def successor(value: int, size: int, key: bytes, label: str) -> int:
    """The value after this one in a keyed order of range(size): one to one, and another value if there are two."""
    return permute((permute(value, size, key, label) + 1) % size, size, key, label, back=True)


def _scrambled(text: str, key: bytes, label: str) -> str:
    """The text with its digits and letters replaced by others of their kind; one to one for a format.

    Hexadecimal numbers stay such, and other texts do not become one.
    """
    is_hex, out = bool(_HEX.fullmatch(text)), text
    while True:
        out = _step(out, key, label, ("0123456789abcdef" if text == text.lower() else "0123456789ABCDEF") if is_hex else None)
        if bool(_HEX.fullmatch(out)) == is_hex:
            return out


def _name_letters(name: str) -> list[str | None]:
    """What may stand at every place of a name: a vowel for a vowel, and the ending as it is."""
    places = [_SOUNDS.get(c) or "".join(x for x in _alphabet(c) or "" if x not in _SOUNDS) for c in name]
    if len(name) > 2 and not unicodedata.name(name[-1], "").startswith(_SYLLABLES):
        places[-1] = None
    return places


def _step(text: str, key: bytes, label: str, only: str | None) -> str:
    places = _name_letters(text) if label == "name" else [only or _alphabet(c) for c in text]
    number, size = 0, 1
    for c, alphabet in zip(text, places):
        if alphabet:
            number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    if size == 1:
        return text
    number, out = successor(number, size, key, label), []
    for c, alphabet in zip(reversed(text), reversed(places)):
        if alphabet:
            number, digit = divmod(number, len(alphabet))
            c = alphabet[digit]
        out.append(c)
    return "".join(reversed(out))


@lru_cache(maxsize=64)
def _next_names(names: tuple[str, ...], key: bytes, label: str) -> dict[str, str]:
    """Every name's successor in an order that depends on the key: one to one, and never the name itself."""
    order = sorted(names, key=lambda name: hmac.new(key, f"{label}/{name}".encode(), hashlib.sha256).digest())
    return dict(zip(order, [*order[1:], order[0]]))


def _listed(name: str, key: bytes) -> str:
    for label, names in (("f", FEMALE), ("m", MALE), ("s", SURNAMES)):
        if name in names:
            return _next_names(tuple(names), key, label)[name]
    if not name[:1].isupper() and name[:1].lower() != name[:1].upper():
        return name  # a particle, as in "van der Meer"
    # no name outside the lists becomes one of them, so surrogates stay distinct
    while (name := _scrambled(name, key, "name")) in _LISTED:
        pass
    return name


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of an entity: the same for the same key, of the same type and format."""
    if kind == "name":
        return " ".join(_listed(part, key) for part in value.split(" "))
    if kind == "ip":
        numbers = [int(x) for x in value.split(".")]
        place = successor(int.from_bytes(bytes(numbers)), 1 << 32, key, kind)
        return ".".join(map(str, place.to_bytes(4)))
    return _scrambled(value, key, kind)


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, type) of the parts to replace, in order and without overlaps."""
    digits = _DIGITS.search(text)
    taken: list[tuple[int, int, str]] = []
    for kind, pattern in _FIND:
        if not (any(c in text for c in _SIGNS[kind]) if kind in _SIGNS else digits):
            continue
        found = [(*m.span("v"), kind) for m in pattern.finditer(text)]
        taken += [x for x in found if all(x[1] <= a or b <= x[0] for a, b, _ in taken)] if len(taken) < 50 else _free(found, taken)
    return sorted(taken)


def _free(found: list[tuple[int, int, str]], taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Those of `found` that overlap nothing in `taken`; for texts with very many entities."""
    from bisect import bisect_left

    order = sorted(taken)
    out = []
    for x in found:
        i = bisect_left(order, (x[0],))
        if (i == 0 or order[i - 1][1] <= x[0]) and (i == len(order) or x[1] <= order[i][0]):
            out.append(x)
    return out


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in `text` and add `entities`, the replaced parts.

    `entities` holds (type, start, original_hash, surrogate) in text order;
    start counts code points of the input, and the hash is keyed, so it tells
    equal entities apart from others without revealing them.  Every other
    column stays, but a present column `entities` is replaced.  Null texts stay
    null and have no entities.
    """
    secret = key.encode()
    kept = documents.drop("entities")
    entity = "array<struct<type:string,start:int,original_hash:string,surrogate:string>>"
    schema = kept.withColumn("entities", F.lit(None).cast(entity)).schema

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = lru_cache(100_000)(lambda kind, value: (hmac.new(secret, f"{kind}/{value}".encode(), hashlib.sha256).hexdigest()[:32], surrogate(kind, value, secret)))
        kind_of = pa.list_(pa.struct([("type", pa.string()), ("start", pa.int32()), ("original_hash", pa.string()), ("surrogate", pa.string())]))
        for batch in batches:
            texts, entities = [], []
            for text in batch["text"].to_pylist():
                new, own = _replaced(text, of) if text else (text, [])
                texts.append(new)
                entities.append(own)
            columns = [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(entities, kind_of)], names=[*batch.schema.names, "entities"])

    return kept.mapInArrow(replace, schema)


def _replaced(text: str, of: Callable[[str, str], tuple[str, str]]) -> tuple[str, list[dict[str, object]]]:
    parts, own, at = [], [], 0
    for start, end, kind in find_entities(text):
        hashed, new = of(kind, text[start:end])
        own.append({"type": kind, "start": start, "original_hash": hashed, "surrogate": new})
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), own


def surrogate_collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity of a type: (type, surrogate, n_originals); empty if all is well."""
    entities = replaced.select(F.inline("entities"))
    distinct = entities.groupBy("type", "surrogate").agg(F.min("original_hash").alias("a"), F.max("original_hash").alias("b"), F.approx_count_distinct("original_hash").alias("n_originals"))
    return distinct.where("a <> b").select("type", "surrogate", "n_originals")


def private_corpus(spark: SparkSession, root: str, key: str = "surrogates") -> DataFrame:
    """Every document with personal data replaced, and the number of replaced parts."""
    replaced = replace_entities(read_table(spark, root, "documents").select("doc_id", "text"), key)
    return replaced.select("doc_id", "text", F.size("entities").alias("n_entities"), "entities")
