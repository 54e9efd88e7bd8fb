"""Replace personal data by surrogates that read like the original.

Every detected entity gets a keyed replacement of its own type: digits become digits, letters letters
of the same case, separators stay; a card number keeps a valid check digit, an address stays an
address, a name keeps its title's gender and its script. Equal entities get equal surrogates in every
document, and different ones different surrogates: those of one format are a keyed permutation of
that format, and names, which are drawn from syllables, are checked for collisions and drawn again.

A title such as "Dr" or "Frau" announces a person; the whole name after it is replaced, and so is every
other mention of its words in the same text. People whom a text never names with a title stay.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm.common import documents, free_name, settle

LOWER = "abcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"

# Titles that announce a person's name, by gender (f, m, or n where the title does not tell).
TITLES = {
    "m": ["Mr", "Sir", "Herr", "Herrn", "Monsieur", "monsieur", "Señor", "señor", "Господин", "господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "madame", "Mme", "Mademoiselle", "mademoiselle", "Mlle", "Señora", "señora",
          "Señorita", "señorita", "Госпожа", "госпожа"],
    "n": ["Dr", "Prof", "Mx", "Doctor", "Professor"],
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}

# Small words inside names, which stay. The second group stands only right after a title or another
# of them: after a name it more often starts a new phrase ("Herr Weber den Brief").
PARTICLES = ["van", "von", "de", "del", "della", "di", "da", "du", "dos", "bin", "ibn", "af", "av"]
INNER_PARTICLES = ["der", "den", "dem", "la", "las", "le", "los", "el", "al", "ter", "ten", "zu", "zur", "zum"]
# Additions after a name, which stay.
SUFFIXES = ["Jr", "Sr", "II", "III", "IV"]
# Words that start a sentence. They end a name, and are no later mention of somebody called so.
SENTENCE_WORDS = """
    A An And As At But By For From He Her His How I If In Is It Its My No Not Now On Or Our She So That The Their Then There
    These They This To We What When Where While Who Why With Yes You Your
    Aber Als Am Auch Auf Aus Bei Da Das Dann Der Die Dies Diese Ein Eine Er Es Für Hat Ich Ihr Im Ist Mit Nach Nun Sein Sie Und
    Von Vor War Was Wenn Wer Wie Wir Zu
    Au Avec Ce Ces Cette Dans De Des Du Elle Elles En Et Il Ils Je La Le Les Mais Nous On Ou Par Pour Qui Sa Se Si Son Sur Un
    Une Vous Al Con Cuando Del El Ella Ellos Esta Este Los Las Lo Para Pero Por Que Se Su Una Y Yo
    А Без В Во Вы Для Его Если Её И Из К Как Когда Мы На Не Но Он Она Они От По С Со Так Там То Ты У Что Это Я
""".split()

# Endings of surrogate given names by script and gender.
ENDINGS = {"latin": {"m": "or", "f": "a", "n": "i"}, "cyrillic": {"m": "ор", "f": "а", "n": "и"}}
# Letters that stand for each other as initials, by script.
INITIALS = {"latin": LOWER, "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя"}
# Consonants and vowels of surrogate names by script.
SYLLABLES = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу")}
VOWELS = "aeiouаеиоуэюя"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# What may stand between two digits of a phone number.
_GAP = r"(?: ?\(|\)[ ./-]?|[ ./\xa0\u202f-])?"
_PHONES = [
    rf"(?:\+|\b00)[1-9](?:{_GAP}\d){{7,14}}",  # with a country code
    rf"(?!\d\d[./-]\d\d[./-]\d{{4}}(?!\d))\(?0[1-9](?:{_GAP}\d){{7,11}}",  # with a leading zero, but no date
    r"(?:[18][ .-])?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-](?:\d{3,4}|\d\d[ .-]\d\d)",
    r"\d{2,3}(?:[ .]\d\d){3,4}",
]

# Country calling codes: one or two digits where listed, three otherwise.
_DIAL_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_DIAL_PREFIX = re.compile(rf"(?:(?:\+|00){_DIAL_CODE}[ ./\xa0\u202f-]*)?(?:\(0\)|\(?0)?")

_UPPER = "[" + "".join(c for c in map(chr, range(0x2000)) if c.isupper()) + "]"
_LETTER = r"[^\W\d_][\u0300-\u036f]*"
_SPACE = r"[ \t\xa0\u202f]+"
# A word of a name: Müller, O'Brien, d'Arc, Weber-Klein, J., J.-P.; a possessive 's is not part of it.
_NAME_WORD = (rf"(?:{_UPPER}\.(?:-?{_UPPER}\.)*|(?:[dl]['’])?{_UPPER}[\u0300-\u036f]*(?:{_LETTER})*"
              rf"(?:['’-](?!s\b)(?:{_LETTER})+)*)")
_TITLE = r"\b(?:" + "|".join(sorted(_GENDER, key=len, reverse=True)) + r")\b\.?"
_NO_NAME = r"(?!(?:" + "|".join([*SENTENCE_WORDS, *_GENDER]) + r")\b(?!\.?['’-]|\.[ -]))"
_PARTICLE, _INNER = "|".join(PARTICLES), "|".join(PARTICLES + INNER_PARTICLES)
_PERSON = (rf"(?P<titles>{_TITLE}(?:\s+(?:{_TITLE}|(?:med|phil|jur|rer|nat|h|c|Ing|ing)\.))*\s+)"
           rf"(?P<name>(?:(?:{_INNER}){_SPACE})*{_NAME_WORD}"
           rf"(?:{_SPACE}(?:(?:{_PARTICLE}){_SPACE}(?:(?:{_INNER}){_SPACE})*)?{_NO_NAME}{_NAME_WORD})*)")

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)",
    "card": r"(?<![\w.-])(?!00[1-9])\d(?:[ -]?\d){12,18}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?<!\d[.,:/-])(?:" + "|".join(_PHONES) + r")(?!\w)",
    "person": _PERSON,
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_ENTITY_OR_WORD = re.compile(rf"{_ENTITY.pattern}|(?<!\w)(?P<word>{_NAME_WORD})")
_TITLED = re.compile(_PERSON)
# A single name within a word, without the hyphens and dots around it.
_ATOM = re.compile(rf"(?:{_LETTER})+(?:['’](?:{_LETTER})+)*")
_DIGIT_OR_AT = re.compile(r"[0-9@]")
_KEPT = frozenset(PARTICLES + INNER_PARTICLES + SUFFIXES)
_NEVER_BARE = frozenset(word.lower() for word in SENTENCE_WORDS)


def hinted_lines(text: str, names: Iterable[str] = ()) -> Iterator[tuple[int, str]]:
    """The lines that may hold an entity or one of the names, with their numbers."""
    hint = re.compile("|".join([_DIGIT_OR_AT.pattern, *map(re.escape, names)]))
    return ((i, line) for i, line in enumerate(text.split("\n")) if hint.search(_folded(line) if names else line))


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"), "big")


def permute(key: bytes, value: int, size: int, *context: object) -> int:
    """A keyed permutation of range(size): four Feistel rounds over a square that holds the range,
    repeated until the result falls into the range."""
    side = 1
    while side * side < size:
        side *= 2
    while True:
        left, right = divmod(value, side)
        for step in range(4):
            left, right = right, (left + _number(key, step, right, size, *context)) % side
        value = left * side + right
        if value < size:
            return value


def reshape(key: bytes, text: str, kind: str) -> str:
    """Permute the letters and digits of a text among all texts of the same form."""
    alphabets = [DIGITS if c in DIGITS else LOWER if c in LOWER else LOWER.upper() if c in LOWER.upper() else None for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    form = "".join(alphabet[0] if alphabet else c for c, alphabet in zip(text, alphabets))
    value, out = permute(key, value, size, kind, form), []
    for c, alphabet in zip(reversed(text), reversed(alphabets)):
        if alphabet:
            value, place = divmod(value, len(alphabet))
            c = alphabet[place]
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> int:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _card(key: bytes, text: str) -> str:
    digits = [c for c in text if c in DIGITS]
    body = "".join(digits[:-1])
    new = reshape(key, body, "card")
    new += str((luhn_digit(new) + int(digits[-1]) - luhn_digit(body)) % 10)
    supply = iter(new)
    return "".join(next(supply) if c in DIGITS else c for c in text)


def iban_check(country: str, account: str) -> int:
    """The check digits (2 to 98) that complete a bank account number."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def _iban(key: bytes, text: str) -> str:
    """The country stays; check digits stay right, or wrong by as much as before."""
    code = text.replace(" ", "")
    country, check, account = code[:2], int(code[2:4]), code[4:]
    new = reshape(key, account, f"iban {country}")
    if 2 <= check <= 98:
        check = (check - 2 + iban_check(country, new) - iban_check(country, account)) % 97 + 2
    supply = iter(f"{country}{check:02}{new}")
    return "".join(c if c == " " else next(supply) for c in text)


def _phone(key: bytes, text: str) -> str:
    """The country code and the zero before an area code stay; no other zero comes first."""
    prefix = _DIAL_PREFIX.match(text).group()
    old = new = text[len(prefix):]
    while True:
        # Repeating the permutation until the form fits keeps different numbers different.
        new = reshape(key, new, f"phone {prefix}")
        if _starts_with_zero(new) == _starts_with_zero(old):
            return prefix + new


def _starts_with_zero(number: str) -> bool:
    return next((c for c in number if c in DIGITS), "") == "0"


def _address(key: bytes, text: str) -> str:
    value = 0
    for part in text.split("."):
        value = value * 256 + int(part)
    value = permute(key, value, 1 << 32, "ip")
    return ".".join(str(value >> shift & 255) for shift in (24, 16, 8, 0))


def _email(key: bytes, text: str) -> str:
    """Both sides keep their form; the domain ends in a reserved name, so the address cannot exist."""
    local, _, domain = text.lower().partition("@")
    host, _, ending = domain.rpartition(".")
    new = f"{reshape(key, f'{local}@{host}', 'email ' + ending)}.{ending}.example"
    return new.upper() if text.isupper() else new


class Name(NamedTuple):
    """One name of a person: a family name, an initial, or a given name with its gender and family name."""

    role: str
    word: str
    gender: str = "n"
    family: str = ""


@dataclass
class Settled:
    """What the names of a whole corpus decide: which are drawn again, and how often, by (role, word);
    and the gender of people whose titles differ, by (given name, family name)."""

    draws: dict[tuple[str, str], int] = field(default_factory=dict)
    genders: dict[tuple[str, str], str] = field(default_factory=dict)


def _folded(atom: str) -> str:
    return unicodedata.normalize("NFC", atom).lower().replace("’", "'")


def name_parts(match: re.Match) -> dict[str, Name]:
    """The names of one titled person by their folded form.

    The first of several words is a given name and the others are family names, so that "Señor Juan
    García López" and "Señor García" agree.
    """
    genders = {_GENDER[title] for title in re.findall(r"\w+", match["titles"]) if title in _GENDER} - {"n"}
    gender = genders.pop() if len(genders) == 1 else "n"
    words = [atoms for word in re.split(_SPACE, match["name"])
             if (atoms := [a for a in _ATOM.findall(word) if a not in _KEPT])]
    parts: dict[str, Name] = {}
    for i, atoms in enumerate(words):
        for atom in map(_folded, atoms):
            if len(atom) == 1:
                name = Name("initial", atom)
            elif i == 0 and len(words) > 1:
                name = Name("given", atom, gender, _folded(words[-1][-1]))
            else:
                name = Name("family", atom)
            parts.setdefault(atom, name)
    return parts


def people(text: str) -> list[dict[str, Name]]:
    """The titled persons of a text, those with most names first."""
    if not any(title in text for title in _GENDER):
        return []
    return sorted((name_parts(m) for m in _TITLED.finditer(text)), key=len, reverse=True)


def _syllables(seed: int, count: int, script: str) -> list[str]:
    consonants, vowels = SYLLABLES[script]
    out = []
    for _ in range(count):
        seed, c = divmod(seed, len(consonants))
        seed, v = divmod(seed, len(vowels))
        out.append(consonants[c] + vowels[v])
    return out


def new_name(key: bytes, name: Name, settled: Settled) -> str:
    """The surrogate of one name, in lower case.

    A given name begins with the surrogate of its initial, so "J. Smith" and "John Smith" agree.
    """
    script = "cyrillic" if re.match("[а-яё]", name.word) else "latin"
    draw = settled.draws.get((name.role, name.word), 0)
    if name.role == "family":
        return "".join(_syllables(_number(key, "family", name.word, draw), 5, script))
    letters = INITIALS[script]
    at = letters.find(unicodedata.normalize("NFD", name.word)[0])
    initial = letters[permute(key, at if at >= 0 else ord(name.word[0]) % len(letters), len(letters), "initial")]
    if name.role == "initial":
        return initial
    stem = "".join(_syllables(_number(key, "given", name.word, draw), 4, script))[:-1]
    gender = settled.genders.get((name.word, name.family), name.gender)
    return initial + (stem if initial in VOWELS else stem[1:]) + ENDINGS[script][gender]


def replace_names(key: bytes, text: str, names: dict[str, Name], settled: Settled) -> str:
    """Replace the given names in a text, and keep all else."""
    def swap(match: re.Match) -> str:
        atom = match.group()
        name = None if atom in _KEPT else names.get(_folded(atom))
        if name is None:
            return atom
        new = new_name(key, name, settled)
        return new.upper() if atom.isupper() else new.capitalize()

    return _ATOM.sub(swap, text)


def replace_entity(key: bytes, kind: str, text: str) -> str:
    """The surrogate of an entity other than a person."""
    change: Callable[[bytes, str], str] = {
        "card": _card, "ip": _address, "email": _email, "iban": _iban, "phone": _phone}.get(kind, lambda k, t: reshape(k, t, kind))
    return change(key, text)


def pseudonymise_text(key: bytes, text: str, settled: Settled) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of the entities replaced.

    Where a title announces a person, every other mention of the person's names in the text is
    replaced too.
    """
    kinds: list[str] = []
    known: dict[str, Name] = {}
    for parts in people(text):
        known = parts | known

    def swap(match: re.Match) -> str:
        kind = next(k for k in (*PATTERNS, "word") if match.re.groupindex.get(k) and match[k] is not None)
        if kind == "person":
            parts = name_parts(match)
            new = match["titles"] + replace_names(key, match["name"], parts if len(parts) > 1 else known, settled)
        elif kind == "word":
            mentioned = {a: known[a] for a in map(_folded, _ATOM.findall(match.group()))
                         if a in known and len(a) > 1 and a not in _NEVER_BARE}
            if not mentioned:
                return match.group()
            kind, new = "person", replace_names(key, match.group(), mentioned, settled)
        else:
            new = replace_entity(key, kind, match.group())
        kinds.append(kind)
        return new

    entity = _ENTITY_OR_WORD if known else _ENTITY
    if known and any("\n" in m["titles"] for m in _TITLED.finditer(text)):
        return entity.sub(swap, text), kinds
    lines = None
    for i, line in hinted_lines(text, known):
        lines = lines or text.split("\n")
        lines[i] = entity.sub(swap, line)
    return "\n".join(lines) if lines else text, kinds


def corpus_names(docs: DataFrame) -> DataFrame:
    """The distinct given and family names of all titled persons."""
    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {name for text in batch["text"] if text for parts in people(text) for name in parts.values()
                     if name.role != "initial"}
            yield pd.DataFrame(sorted(found), columns=Name._fields)

    return docs.select("text").mapInPandas(names, "role string, word string, gender string, family string").distinct()


def differing_genders(names: DataFrame) -> dict[tuple[str, str], str]:
    """One gender for each person whose titles differ: "Dr" yields to "Ms", and "Mr" with "Ms" gives neither."""
    told = F.array_remove(F.collect_set("gender"), "n")
    people_of_many = (names.where("role = 'given'").groupBy("word", "family")
                      .agg(F.count_distinct("gender").alias("n"), told.alias("told")).where("n > 1"))
    return {(row["word"], row["family"]): row["told"][0] if len(row["told"]) == 1 else "n" for row in people_of_many.collect()}


def colliding_names(names: DataFrame, key: bytes, settled: Settled) -> list[tuple[str, str]]:
    """Names (role, word) whose surrogate another name of that role also has, or is itself such a name.

    Without such names, two people agree in their full surrogates only if they do in their full names.
    The smallest name of each collision keeps its surrogate.
    """
    def surrogates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(role, word, new_name(key, Name(role, word, gender), settled))
                                for role, word in zip(batch["role"], batch["word"])
                                for gender in ("mfn" if role == "given" else "n")], columns=["role", "name", "value"])

    words = names.select("role", "word").distinct()
    claims = words.mapInPandas(surrogates, "role string, name string, value string").withColumn("rank", F.lit(1)).unionByName(
        words.select("role", F.col("word").alias("name"), F.col("word").alias("value"), F.lit(0).alias("rank")))
    owners = claims.groupBy("role", "value").agg(F.min(F.struct("rank", "name")).alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = claims.join(owners, ["role", "value"]).where("rank = 1 and (name != owner.name or owner.rank = 0)")
    return [(row["role"], row["name"]) for row in again.select("role", "name").distinct().collect()]


def pseudonymise(docs: DataFrame, key: bytes | None = None, max_draws: int = 20) -> DataFrame:
    """Replace the personal data in ``text``, and add ``replaced``: the kind of each entity, in order.

    ``key`` decides all surrogates; keep it secret, and pass the same one to keep them equal between
    runs. By default every call draws a new key. Names are drawn again until none collides; a surrogate
    family name is one of 1.6 billion and a given name one of 343,000 or more per initial, so the names
    drawn again are few. Only they and the people whose titles differ in gender are gathered.

    A null text stays null with nothing replaced; texts without personal data stay as they are; other
    columns stay, but an existing ``replaced`` is overwritten.
    """
    key = key or secrets.token_bytes(32)
    names = settle(corpus_names(docs), "person-names")
    settled = Settled(genders=differing_genders(names))
    for draw in range(1, max_draws):
        again = colliding_names(names, key, settled)
        if not again:
            break
        settled.draws |= dict.fromkeys(again, draw)
    else:
        raise RuntimeError("surrogate names still collide")

    @F.pandas_udf("text string, kinds array<string>")
    def swap(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, []) if text is None else pseudonymise_text(key, text, settled) for text in texts]
        return pd.DataFrame(rows, columns=["text", "kinds"])

    return _unpack(docs, swap.asNondeterministic()(F.col("text")))


def _unpack(docs: DataFrame, swapped: Column) -> DataFrame:
    name = free_name(docs, "swapped")
    columns = [F.col(f"{name}.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "replaced"]
    return docs.withColumn(name, swapped).select(*columns, F.col(f"{name}.kinds").alias("replaced"))


def run_pseudonymise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return pseudonymise(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "text", F.size("replaced").cast("long").alias("n_replaced"))
