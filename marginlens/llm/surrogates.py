"""Replacing personal data by keyed surrogates of the same type and format.

A surrogate depends on the key and the entity alone, so one person or number gets
the same one everywhere, without a lookup table or a shuffle of texts.  Numbers
are permuted: different numbers of one format can never meet.  Addresses, secrets
and names are drawn from keyed digests, where two could meet; ``settle`` looks for
that over the whole corpus and redraws, from a wider range, until none do.

A person is known by a title.  Given names and surname have surrogates of their own,
which also replace them where the same text repeats them without the title.  Initials
are exchanged letter by letter; particles such as "von" stay.

Equal rows get equal texts, null stays null, and a table without rows gives none.  A
text is worked on as a whole in one task, so it has to fit there a few times over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.native import bind
from marginlens.session import materialize

#: Honorifics that tell a name's gender.
MALE_TITLES = ("Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta", "госпожа", "г-жа")
#: Titles of either gender, alone or after one of the others; the given name's ending decides.
OTHER_TITLES = ("Dr", "Dra", "Doctor", "Doktor", "Docteur", "Doctora", "Prof", "Professor", "Professeur", "Profesor", "Profesora", "Mx", "доктор", "профессор")
#: Words within a surname that are no names themselves.
PARTICLES = ("von", "van", "zu", "zum", "der", "den", "de", "del", "della", "di", "da", "dos", "du", "la", "le")

#: Given names for surrogates, by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Gustav", "Hugo", "Ivan", "Jonas", "Karl", "Leon", "Martin", "Oscar", "Paul", "Simon"),
    ("latin", "female"): ("Ada", "Bella", "Clara", "Diana", "Emma", "Flora", "Greta", "Helena", "Irene", "Julia", "Klara", "Laura", "Maria", "Nina", "Olivia", "Sara"),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег", "Павел", "Роман", "Степан", "Тимур"),
    ("cyrillic", "female"): ("Алина", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Ирина", "Карина", "Лидия", "Мария", "Нина", "Ольга", "Полина", "Софья", "Юлия"),
}
#: Syllables of surrogate surnames, sixteen for each hexadecimal digit of a digest.
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ha", "ke", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zo"),
    "cyrillic": ("ба", "ве", "ги", "до", "жа", "зе", "ки", "ло", "ма", "не", "пи", "ро", "са", "те", "фи", "хо"),
}

#: Letters of initials, by script; each is exchanged for another of its row.
LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ")

_TITLE = rf"(?:{'|'.join((*MALE_TITLES, *FEMALE_TITLES, *OTHER_TITLES))})\.?(?: (?:{'|'.join(OTHER_TITLES)})\.?)* "
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*"
_INITIALS = r"(?:\p{Lu}\.-?)+"
_PARTICLE = rf"(?:{'|'.join(PARTICLES)})"
_HEX = "[0-9A-Fa-f]{1,4}"
#: What each kind of entity looks like; where several fit at one place, the first does.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+'-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])(?:(?:sk|pk|ghp|gho|xox[abp])[-_][A-Za-z0-9_-]{16,}|AKIA[0-9A-Z]{16}|[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4} ?[0-9][A-Z0-9][0-9]{2} ?[0-9]{3}[A-Z0-9]?(?: ?[A-Z0-9]{4}){0,5}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[\p{L}\p{N}])",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:.])(?=[A-Fa-f:]*[0-9])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}|(?:{_HEX}:){{2,7}}:)(?!:?[\p{{L}}\p{{N}}])",
    "card": r"(?<![\p{L}\p{N}])(?:[0-9]{4}[ -]?){3}[0-9]{1,7}(?![\p{L}\p{N}])",
    "ssn": r"(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"
    # National numbers: a leading zero, then the area, in eight digits or more.
    r"|0[1-9](?:[ .-][0-9]{2}){4}|(?=\(?(?:[0-9][ /)-]{0,2}){8})(?:\(0[0-9]{1,4}\) ?[0-9]{3,8}|0[0-9]{1,4}(?:/ ?[0-9]{5,8}|[ -][0-9]{3,8}))(?:[ -][0-9]{2,5}){0,2})(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}}){_TITLE}(?:(?:{_INITIALS}|{_NAME}) ){{0,2}}(?:{_PARTICLE} ){{0,2}}{_NAME}",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: Texts without any of these hold no entity, which is quick to see.
HINT = rf"[0-9@]|{_TITLE}\p{{L}}|(?:sk|pk|ghp|gho|xox[abp])[-_]"


def kind_of(entity: Column) -> Column:
    """The kind whose pattern fits the whole entity; null if none does."""
    return F.coalesce(*(F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items()))


def entities(text: Column) -> Column:
    """All entities of a text in order, repeats included; none for null."""
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    return F.when(text.rlike(HINT), found).otherwise(F.array().cast("array<string>"))


def _digest(key: str, attempt: int, *parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), *(F.lit(p) if isinstance(p, str) else p for p in parts)), 256)


def _number(key: str, label: str, seed: Column, digits: Column) -> Column:
    """A keyed number below 10 to the ``digits`` (12 at most)."""
    draw = F.conv(F.substring(_digest(key, 0, label, seed), 1, 15), 16, 10).cast("long")
    return draw % F.pow(F.lit(10.0), digits).cast("long")


def permute_digits(digits: Column, key: str, label: str) -> Column:
    """Another string of as many digits (24 at most), by a keyed permutation of all such strings.

    Feistel rounds: each half in turn is shifted by a keyed function of the other.
    """

    def shift(half: Column, other: Column, step: int) -> Column:
        size = F.length(half)
        moved = (half.cast("long") + _number(key, f"{label}{step}", other, size)) % F.pow(F.lit(10.0), size).cast("long")
        return F.lpad(moved.cast("string"), size, "0")

    def round_of(step: int) -> Callable[[Column], Column]:
        return lambda x: F.struct(x["b"].alias("a"), shift(x["a"], x["b"], step).alias("b"))

    half = F.floor(F.length(digits) / 2).cast("int")
    start = F.struct(F.substring(digits, F.lit(1), half).alias("a"), F.substring(digits, half + 1, F.length(digits)).alias("b"))
    mixed = reduce(lambda x, step: bind(x, round_of(step)), range(6), start)
    return F.when(F.length(digits) < 2, digits).otherwise(bind(mixed, lambda x: F.concat(x["a"], x["b"])))


def _fill(entity: Column, digits: Column) -> Column:
    """``entity`` with its digits replaced in order by ``digits``."""
    put = lambda s, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(s["out"], F.substring(digits, s["i"], F.lit(1))).alias("out"), (s["i"] + 1).alias("i"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["i"].alias("i")))
    return F.aggregate(F.split(entity, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("i")), put, lambda s: s["out"])


def _check_digit(digits: Column) -> Column:
    """The digit that completes ``digits`` to a number valid by the Luhn rule."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return (10 - F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10) % 10


def _card(entity: Column, key: str) -> Column:
    """First digit and validity stay; the digits between are permuted."""

    def build(d: Column) -> Column:
        head, body, last = F.substring(d, 1, 1), F.substring(d, F.lit(2), F.length(d) - 2), F.right(d, F.lit(1)).cast("int")
        off = last - _check_digit(F.concat(head, body)) + 10
        return bind(F.concat(head, permute_digits(body, key, "card")), lambda x: F.concat(x, ((_check_digit(x) + off) % 10).cast("string")))

    return _fill(entity, bind(F.regexp_replace(entity, "[^0-9]", ""), build))


def _phone(entity: Column, key: str) -> Column:
    """Country code or leading zero and punctuation stay; the other digits are permuted."""
    code = F.regexp_extract(entity, r"^(\+[0-9]{1,3}(?![0-9])|\(?0)?", 0)
    rest = F.substring(entity, F.length(code) + 1, F.length(entity))
    return F.concat(code, _fill(rest, permute_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))


def _ip(entity: Column, key: str) -> Column:
    """Four other octets: Feistel rounds over the two halves of the address."""
    octet = lambda i: F.get(F.split(entity, r"\."), F.lit(i)).cast("long")
    mask = lambda step, half: F.conv(F.substring(_digest(key, 0, f"ip{step}", half.cast("string")), 1, 4), 16, 10).cast("long")
    turn = lambda step: lambda x: F.struct(x["b"].alias("a"), x["a"].bitwiseXOR(mask(step, x["b"])).alias("b"))
    start = F.struct((octet(0) * 256 + octet(1)).alias("a"), (octet(2) * 256 + octet(3)).alias("b"))
    mixed = reduce(lambda x, step: bind(x, turn(step)), range(4), start)
    return bind(mixed, lambda x: F.concat_ws(".", *((F.floor(x[h] / 256) if i == 0 else x[h] % 256).cast("string") for h in "ab" for i in (0, 1))))


def _short_ipv6(entity: Column) -> Column:
    """Small letters, no leading zeros; which zeros ``::`` stands for is left open."""
    return F.regexp_replace(F.lower(entity), "(?<![0-9a-f])0+(?=[0-9a-f])", "")


def _ipv6(entity: Column, key: str, attempt: int) -> Column:
    """An address in the range reserved for documentation."""
    drawn = lambda hexed: F.concat_ws(":", F.lit("2001:db8"), *(F.substring(hexed, 1 + 4 * i, 4) for i in range(6)))
    return bind(_digest(key, attempt, "ipv6", _short_ipv6(entity)), drawn)


def _email(entity: Column, key: str, attempt: int) -> Column:
    """A name of letters and digits at a domain reserved for examples."""
    hexed = _digest(key, attempt, "email", F.lower(entity))
    return F.concat(F.lit("user."), F.substring(hexed, 1, 12 + 4 * attempt), F.lit("@example.org"))


def _secret(entity: Column, key: str, attempt: int) -> Column:
    """As many characters; prefix and case stay."""
    head = F.regexp_extract(entity, r"^((?:sk|pk|ghp|gho|xox[abp])[-_]|AKIA)?", 0)
    drawn = F.concat(*(_digest(key, attempt, f"secret{i}", entity) for i in range(4)))
    body = F.rpad(F.substring(drawn, F.lit(1), F.length(entity) - F.length(head)), F.length(entity) - F.length(head), "0")
    return F.concat(head, F.when(entity.rlike("[a-z]{2}|[0-9a-f]{32}"), body).otherwise(F.upper(body)))


def _person(entity: Column) -> Column:
    """Struct of title, whether it is a man's, words of the name, given names among them, and surname."""
    title = F.regexp_extract(entity, rf"^{_TITLE}", 0)
    words = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), " ")

    def described(words: Column) -> Column:
        given = F.filter(F.slice(words, F.lit(1), F.size(words) - 1), lambda w: w.rlike(f"^{_NAME}$"))
        titled = lambda titles: entity.rlike(rf"^(?:{'|'.join(titles)})\.? ")
        male = F.when(titled(MALE_TITLES), True).when(titled(FEMALE_TITLES), False).otherwise(~F.coalesce(F.get(given, F.lit(0)), F.lit("")).rlike("[aая]$"))
        return F.struct(title.alias("title"), male.alias("male"), words.alias("words"), given.alias("given"), F.get(words, F.size(words) - 1).alias("surname"))

    return bind(words, described)


def _initials(word: Column, key: str) -> Column:
    """Other letters, by a keyed turn of the alphabet, so different initials stay different."""
    draw = int(hashlib.sha256(f"{key}\x1finitials".encode()).hexdigest(), 16)
    turned = (letters[n:] + letters[:n] for letters in LETTERS for n in [1 + draw % (len(letters) - 1)])
    return F.translate(word, "".join(LETTERS), "".join(turned))


def _drawn_name(name: Column, key: str, attempt: int, label: Column | str, start: Callable[[str, Column], Column], syllables: int) -> Column:
    """``start`` and so many keyed syllables, in the script of ``name``."""
    digit = lambda drawn, i: F.conv(F.substring(drawn, i, 1), 16, 10).cast("int")

    def spelled(drawn: Column) -> Column:
        tail = lambda script: [F.get(F.array(*map(F.lit, SYLLABLES[script])), digit(drawn, i)) for i in range(2, 2 + syllables)]
        whole = lambda script: F.concat(start(script, digit(drawn, 1)), *tail(script))
        return F.initcap(F.when(name.rlike(r"\p{IsCyrillic}"), whole("cyrillic")).otherwise(whole("latin")))

    return bind(_digest(key, attempt, label, F.lower(name)), spelled)


def _surname(name: Column, key: str, attempt: int) -> Column:
    return _drawn_name(name, key, attempt, "surname", lambda script, i: F.lit(""), 4 + attempt)


def _given(name: Column, male: Column, key: str, attempt: int) -> Column:
    """A given name of the same gender and script; later attempts lengthen it."""
    pick = lambda script, gender, i: F.get(F.array(*map(F.lit, GIVEN_NAMES[script, gender])), i)
    return _drawn_name(name, key, attempt, "given", lambda script, i: F.when(male, pick(script, "male", i)).otherwise(pick(script, "female", i)), attempt)


def _name(entity: Column, key: str, attempt: int) -> Column:
    """Title and particles stay; given names, initials and surname have each its own surrogate."""

    def renamed(p: Column) -> Column:
        other = lambda w: F.when(w.rlike(f"^{_INITIALS}$"), _initials(w, key)).when(w.rlike(f"^{_PARTICLE}$"), w).otherwise(_given(w, p["male"], key, attempt))
        before = F.transform(F.slice(p["words"], F.lit(1), F.size(p["words"]) - 1), other)
        return F.concat(p["title"], F.array_join(F.concat(before, F.array(_surname(p["surname"], key, attempt))), " "))

    return bind(_person(entity), renamed)


def surrogate(entity: Column, key: str, attempt: int = 0) -> Column:
    """What takes an entity's place: the same for the same entity, key and attempt."""
    permuted = lambda kind: _fill(entity, permute_digits(F.regexp_replace(entity, "[^0-9]", ""), key, kind))
    made = {
        "email": _email(entity, key, attempt),
        "secret": _secret(entity, key, attempt),
        "iban": permuted("iban"),
        "ip": _ip(entity, key),
        "ipv6": _ipv6(entity, key, attempt),
        "card": _card(entity, key),
        "ssn": permuted("ssn"),
        "phone": _phone(entity, key),
        "name": _name(entity, key, attempt),
    }
    by_kind = lambda kind: reduce(lambda rest, item: F.when(kind == item[0], item[1]).otherwise(rest), reversed(made.items()), F.lit("[removed]"))
    return bind(kind_of(entity), by_kind)


def _is_name(entity: Column) -> Column:
    return entity.rlike(f"^(?:{PATTERNS['name']})$")


def _normal(entity: Column) -> Column:
    """One spelling for all ways to write an entity that have one surrogate."""
    untitled = F.lower(F.regexp_replace(entity, rf"^{_TITLE}", ""))
    octets = F.regexp_replace(entity, r"(?<![0-9])0+(?=[0-9])", "")
    return F.when(entity.contains("@"), F.lower(entity)).when(_is_name(entity), untitled).when(kind_of(entity) == "ip", octets).when(kind_of(entity) == "ipv6", _short_ipv6(entity)).otherwise(entity)


def settle(df: DataFrame, key: str, text_col: str = "text", attempts: int = 8) -> int:
    """The first attempt under which no two different entities of the corpus share a surrogate.

    Surnames are compared on their own too, as texts repeat them alone.  Only
    entities are shuffled, each once a task.  Raises if no attempt will do.
    """
    found = df.select(F.explode(entities(F.col(text_col))).alias("entity")).distinct()
    # A surname alone is looked at as that of a man; its surrogate is the same for all.
    alone = F.concat(F.lit(f"{MALE_TITLES[0]} "), _person(F.col("entity"))["surname"])
    found = materialize(found.select(F.explode(F.when(_is_name(F.col("entity")), F.array("entity", alone)).otherwise(F.array("entity"))).alias("entity")).distinct())
    for attempt in range(attempts):
        made = F.regexp_replace(surrogate(F.col("entity"), key, attempt), rf"^{_TITLE}", "")
        pairs = found.select(_normal(F.col("entity")).alias("entity"), made.alias("surrogate")).distinct()
        if pairs.groupBy("surrogate").count().where("count > 1").isEmpty():
            return attempt
    raise ValueError(f"different entities still share surrogates after {attempts} attempts; use another key")


def _known_names(found: Column, key: str, attempt: int) -> Column:
    """(word, surrogate) of the surnames and given names among a text's entities."""
    pair = lambda word, made: F.struct(word.alias("word"), made.alias("surrogate"))
    people = F.transform(F.array_distinct(F.filter(found, _is_name)), _person)
    surnames = F.transform(people, lambda p: pair(p["surname"], _surname(p["surname"], key, attempt)))
    given = F.flatten(F.transform(people, lambda p: F.transform(p["given"], lambda w: pair(w, _given(w, p["male"], key, attempt)))))
    return F.concat(surnames, given)


def replace(text: Column, key: str, attempt: int = 0) -> Column:
    """The text with every entity replaced; null stays null, other text stays as it is."""

    def joined(found: Column, known: Column, pattern: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        again = lambda entity: F.get(F.filter(known, lambda k: k["word"] == entity), F.lit(0))["surrogate"]
        put = lambda entity: F.coalesce(again(entity), surrogate(entity, key, attempt))
        pieces = F.transform(gaps, lambda gap, i: F.concat(gap, F.when(i < F.size(found), put(F.get(found, i))).otherwise("")))
        return F.array_join(pieces, "")

    def with_names(x: Column) -> Column:
        words = F.array_join(F.transform(x["known"], lambda k: k["word"]), "|")
        pattern = F.when(F.size(x["known"]) == 0, F.lit(ANY)).otherwise(F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), words, F.lit(r")(?!\p{L})")))
        every = lambda p: F.when(F.size(x["known"]) == 0, x["found"]).otherwise(F.regexp_extract_all(text, p, F.lit(0)))
        return bind(F.struct(pattern.alias("pattern"), every(pattern).alias("found")), lambda y: joined(y["found"], x["known"], y["pattern"]))

    def replaced(found: Column) -> Column:
        return F.when(F.size(found) == 0, text).otherwise(bind(F.struct(found.alias("found"), _known_names(found, key, attempt).alias("known")), with_names))

    return F.when(text.isNotNull(), bind(entities(text), replaced))
