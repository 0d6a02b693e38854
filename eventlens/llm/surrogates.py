"""Personal data replaced by surrogates.

Every detected entity gets a replacement of its own kind and look: the same
separators, letter case, script and, for names, gender. It is drawn from a keyed
digest of the entity, so the same person, number or address reads the same in
all documents, and nobody without the key can undo it.

Replacements are drawn for all distinct entities at once. Where two entities
draw the same one, or one draws a value that occurs in the corpus, all but the
first draw again, until none collide. After some draws replacements get longer,
so that there are enough of them. Documents then look their replacements up.

Names are found by the title before them. The first and the last name are
entities of their own, so "Mrs. Ann Lee" and "Mrs. Lee" stay one person. Once a
document has a name with a title, the name is replaced all over that document.
"""

from __future__ import annotations

import hmac
import re
import secrets
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import keep, read

#: Titles before names, by the gender that they tell.
TITLES = {
    "m": ("Mr", "Mister", "Herr", "Monsieur", "Señor", "Sr", "Господин"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"),
}
#: First names to draw from, by script and gender.
GIVEN_NAMES = {
    ("latin", "m"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Robert", "Simon", "Victor"),
    ("latin", "f"): ("Alice", "Clara", "Diana", "Elena", "Emma", "Flora", "Hanna", "Irene", "Julia", "Laura", "Maria", "Nina", "Olivia", "Rosa", "Sara", "Vera"),
    ("cyrillic", "m"): ("Андрей", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел"),
    ("cyrillic", "f"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "София"),
}
#: Syllables that surnames, and further first names, are built from.
SYLLABLES = {
    "latin": ("ba", "den", "fel", "gor", "hal", "kin", "lor", "man", "nes", "pol", "ran", "sol", "tor", "vel", "wen", "zan"),
    "cyrillic": ("ба", "вел", "гор", "дан", "зор", "кин", "лов", "мар", "нес", "пол", "ран", "сол", "тов", "фед", "хар", "яр"),
}

#: Draws of a value's own length; each further one is a character longer.
SAME_LENGTH_DRAWS = 4

_NAME = r"[^\W\d_][^\W\d_'’-]+"
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_KEY_WORD = r"(?i:\b(?:token|secret|password|api[_-]?key)\b)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS: dict[str, str] = {
    "email": r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}(?![\w-])",
    "secret": rf"{_KEY_WORD}\s*[=:]\s*[\"']?(?P<secret_value>(?=[_-]*[^\W_])[\w-]{{16,}})",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,}(?![\w-]|\.\d)",
    "ip": rf"(?<![\w.-])(?:{_OCTET}\.){{3}}{_OCTET}(?![\w-]|\.\d)",
    "phone": r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?![\w-]|\.\d)|(?<![\w.+-])\+\d{8,15}(?!\w)",
    "name": rf"\b(?P<title>{_TITLE})\b\.?[ \t]+(?P<given>{_NAME}[ \t]+)?(?P<surname>{_NAME})",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_NO_CARD = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items() if kind != "card"))
_DIGITS = re.compile(r"\d+")
_WORD = re.compile(r"\w{2,}")
#: Sizes of the digit groups that card numbers are printed in, besides unbroken ones.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3)}
#: First digits and lengths of the numbers that card issuers give out.
_ISSUED = re.compile(r"4(?:\d{12}|\d{15}|\d{18})|(?:5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3[0689]\d{12}|(?:5[06-9]|6\d)\d{11,17}")
#: What every entity holds: a digit, an at sign, a key word or a title.
_MAYBE = re.compile(rf"[@\d]|\b(?:{_TITLE})\b|{_KEY_WORD}")


def _checksum(digits: str) -> int:
    """Luhn sum of card digits modulo 10; valid numbers give 0."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _script(text: str) -> str:
    return "cyrillic" if "CYRILLIC" in unicodedata.name(text[0], "") else "latin"


def _cards(text: str, groups: list[tuple[int, int]]) -> dict[int, int]:
    """Start and end of each card number in a row of digit groups.

    Dates, security codes and other numbers can stand next to a card number, so
    every run of groups is tried, those of a usual form first. Other forms count
    if they are the whole row or a number that an issuer gives out.
    """
    valid = []
    for first in range(len(groups)):
        digits, sizes = "", ()
        for start, end in groups[first : first + 19]:
            if len(digits) + end - start > 19:
                break
            digits, sizes = digits + text[start:end], (*sizes, end - start)
            if len(digits) >= 13 and _checksum(digits) == 0:
                usual = len(sizes) == 1 or sizes in CARD_GROUPS
                if usual or len(sizes) == len(groups) or _ISSUED.fullmatch(digits):
                    valid.append((not usual, first, -len(sizes)))
    cards, taken = {}, set()
    for _, first, size in sorted(valid):
        if taken.isdisjoint(range(first, first - size)):
            taken.update(range(first, first - size))
            cards[groups[first][0]] = groups[first - size - 1][1]
    return cards


def _parts(m: re.Match) -> list[tuple[int, int, str, str]]:
    """The entities in a match of any pattern but that of cards."""
    kind = m.lastgroup if m.lastgroup in PATTERNS else next(k for k in PATTERNS if k != "card" and m[k] is not None)
    if kind == "secret":
        return [(*m.span("secret_value"), kind, m["secret_value"])]
    if kind != "name":
        return [(*m.span(), kind, m[0])]
    out = []
    given = (m["given"] or "").rstrip()
    if not m["surname"][0].isupper() or given and not given[0].isupper():
        return [(m.start("given"), m.start("given") + len(given), "surname", given)] if given[:1].isupper() else out
    if given:
        gender = next(g for g, titles in TITLES.items() if m["title"] in titles)
        out.append((m.start("given"), m.start("given") + len(given), f"given {gender}", given))
    return [*out, (*m.span("surname"), "surname", m["surname"])]


def _with_mentions(text: str, found: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """``found``, and every other capitalised mention of the names in it."""
    names = {value: kind for _, _, kind, value in reversed(found) if kind == "surname" or kind.startswith("given")}
    if not names:
        return found
    forms = {form: (kind, name) for name, kind in names.items() for form in (name.upper(), name.capitalize())}
    forms |= {name: (kind, name) for name, kind in names.items()}
    out, n = [], 0
    for m in _WORD.finditer(text):
        if m[0] in forms:
            while n < len(found) and found[n][1] <= m.start():
                out.append(found[n])
                n += 1
            if n == len(found) or m.end() <= found[n][0]:
                out.append((*m.span(), *forms[m[0]]))
    return out + found[n:]


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """``start, end, kind, value`` of the personal data in a text, in order and apart.

    Names have the kinds ``surname`` and ``given m`` or ``given f``; their value
    is the name as it stands after a title, also for mentions in capitals. Card
    numbers count only with a valid check digit; digits next to them, or without
    one, can be other entities.
    """
    out = []
    if not text or not _MAYBE.search(text):
        return out
    at = 0
    while m := _ANY.search(text, at):
        at = m.end()
        if m["card"] is None:
            out += _parts(m)
            continue
        groups = [g.span() for g in _DIGITS.finditer(text, *m.span())]
        cards, done = _cards(text, groups), 0
        starts = [*sorted(cards), len(text)]
        for start, _ in groups:
            if start < done:
                continue
            if start in cards:
                done = cards[start]
                out.append((start, done, "card", text[start:done]))
            elif other := _NO_CARD.match(text, start, starts[bisect_right(starts, start)]):
                done = other.end()
                out += _parts(other)
        at = max(at, done)
    return _with_mentions(text, out)


def _digits(key: bytes, message: str) -> Callable[[int], int]:
    """A keyed source of numbers below a given one."""
    state = int.from_bytes(hmac.digest(key, message.encode("utf-8", "surrogatepass"), "sha512")) | 1 << 512
    rounds = 0

    def draw(below: int) -> int:
        nonlocal state, rounds
        if state < 1 << 64:
            rounds += 1
            state = int.from_bytes(hmac.digest(key, f"{rounds} {message}".encode("utf-8", "surrogatepass"), "sha512")) | 1 << 512
        state, out = divmod(state, below)
        return out

    return draw


def _like(text: str, draw: Callable[[int], int]) -> str:
    """Letters for letters and digits for digits; everything else stays."""
    out = []
    for c in text:
        if c.isalnum() and not c.isalpha():
            out.append(str(draw(10)))
        elif c.isalpha() and _script(c) == "cyrillic":
            out.append(chr((0x410 if c.isupper() else 0x430) + draw(32)))
        elif c.isalpha():
            out.append(chr((65 if c.isupper() else 97) + draw(26)))
        else:
            out.append(c)
    return "".join(out)


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of one entity; each attempt gives another one."""
    draw = _digits(key, f"{kind} {attempt} {value}")
    longer = max(0, attempt + 1 - SAME_LENGTH_DRAWS)
    if kind == "email":
        name, _, host = value.rpartition("@")
        return f"{_like(name + 'x' * longer, draw)}@{_like(host.partition('.')[0], draw)}.example.org"
    if kind == "secret" and re.fullmatch(r"[0-9a-f]+", value):
        return "".join("0123456789abcdef"[draw(16)] for _ in value + "0" * longer)
    if kind == "ip" and longer:  # The range for examples, with room for any number of addresses.
        return "2001:db8:" + ":".join(f"{draw(1 << 16):x}" for _ in range(6))
    if kind == "ip":
        return f"10.{draw(256)}.{draw(256)}.{draw(256)}"
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=[ .(-])|", value)[0]
        return code + _like(value[len(code) :] + "0" * longer, draw)
    if kind == "card":
        drawn = value[0] + _like(value[1:-1] + "0" * longer, draw)
        return drawn + next(d for d in "0123456789" if _checksum(re.sub(r"\D", "", drawn) + d) == 0)
    if kind == "secret":
        return _like(value + "x" * longer, draw)
    script = _script(value)
    if kind != "surname" and attempt == 0:
        pool = GIVEN_NAMES[script, kind[-1]]
        drawn = pool[draw(len(pool))]
    else:
        drawn = "".join(SYLLABLES[script][draw(16)] for _ in range(3 + attempt // 4)).capitalize()
        if kind == "given f":
            drawn += {"latin": "a", "cyrillic": "а"}[script]
    return drawn.upper() if value.isupper() and len(value) > 1 else drawn


def _found(texts: pd.Series) -> pd.Series:
    """The distinct entities of each text."""
    found = ({(kind, value) for _, _, kind, value in entities(text)} for text in texts)
    return pd.Series([[{"kind": kind, "value": value} for kind, value in pairs] for pairs in found])


def _replacements(values: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, surrogate`` for distinct entities, with no surrogate used twice."""

    def drawn(attempt: int) -> Callable:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                pairs = zip(batch["kind"], batch["value"], strict=True)
                yield batch.assign(surrogate=[surrogate(kind, value, key, attempt) for kind, value in pairs])

        return run

    schema = "kind string, value string, surrogate string"
    done, left, attempt = None, values, 0
    while True:
        # Entities that already have a surrogate come first; real values of the corpus are never given out.
        new = left.mapInPandas(drawn(attempt), schema).withColumn("rank", F.lit(1))
        taken = values.select("kind", F.lit(None).cast("string").alias("value"), F.col("value").alias("surrogate"), F.lit(0).alias("rank"))
        if done is not None:
            taken = taken.unionByName(done.select("kind", F.lit(None).cast("string").alias("value"), "surrogate", F.lit(0).alias("rank")))
        winners = (
            new.unionByName(taken)
            .groupBy(F.when(F.col("kind").startswith("given"), "given").otherwise(F.col("kind")).alias("class"), "surrogate")
            .agg(F.min(F.struct("rank", "value", "kind")).alias("first"))
            .where("first.rank = 1")
            .select("first.kind", "first.value", "surrogate")
        )
        winners = keep(winners, "surrogates")
        done = winners if done is None else done.unionByName(winners)
        left = keep(left.join(winners, ["kind", "value"], "left_anti"), "colliding-entities")
        if left.isEmpty():
            return done
        attempt += 1


def _replaced(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
    """Texts with their entities replaced; ``found`` has each text's kinds, values and surrogates."""
    rows = []
    for text, pairs in zip(texts, found, strict=True):
        spans = [] if pairs is None else entities(text)
        known = {(p["kind"], p["value"]): p["surrogate"] for p in pairs} if spans else {}
        out, at = [], 0
        for start, end, kind, value in spans:
            new, old = known[kind, value], text[start:end]
            if old != value:
                new = new.upper() if old.isupper() else new.capitalize()
            out += text[at:start], new
            at = end
        rows.append(("".join(out) + text[at:] if spans else text, len(spans)))
    return pd.DataFrame(rows, columns=["text", "n_entities"])


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data replaced in ``text``, and ``n_entities``, how often.

    Finds e-mail addresses, phone numbers, IP addresses, card numbers, secrets
    and names that have a title somewhere in the text. Texts without them stay as they are, null and empty ones
    included. Other columns stay, but for one already named ``n_entities``.
    Repeated rows and rows without an id are treated like any other. ``key`` must
    be kept secret; the same key and corpus give the same surrogates.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    entity = F.explode(F.pandas_udf(_found, "array<struct<kind: string, value: string>>")("text")).alias("entity")
    found = keep(docs.select(doc_id, entity).select("doc_id", "entity.*"), "entities")
    replacements = _replacements(found.select("kind", "value").distinct(), key)
    per_document = (
        found.distinct()
        .join(replacements, ["kind", "value"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("pairs"))
    )
    joined = docs.join(per_document, docs["doc_id"].cast("long").eqNullSafe(per_document["doc_id"]), "left")
    others = [docs[c] for c in docs.columns if c not in ("text", "n_entities")]
    new = F.pandas_udf(_replaced, "text string, n_entities int")(docs["text"], per_document["pairs"])
    return joined.select(*others, *[new[c].alias(c) for c in ("text", "n_entities")])


def documents_without_personal_data(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """The ``documents`` table with personal data replaced by surrogates; without a ``key``, a new one is drawn."""
    return replace_personal_data(read(spark, base_dir, "documents"), key or secrets.token_bytes(32))
