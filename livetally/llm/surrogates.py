"""Replacing personal data by surrogates that keep a text natural.

Mail and IP addresses, phone, card and bank account numbers, access keys and names of people
are found by patterns. A name is found after a title, by a common given name, or as two or
more capitalised words in a row; its parts are then found wherever else the text has them.
Which capitalised words are no names is learnt from the whole corpus: those that also occur
in small letters, and those that mostly stand without a name beside them, as German nouns do.

Each entity is replaced by another one of its type, drawn with a secret key: digits stay
digits, letters keep case and script, names keep their gender where a title or given name
shows it. One entity has one surrogate in the whole corpus, so who is who stays clear. No two
entities share a surrogate and no surrogate is itself an entity of the corpus: draws that fail
this check are repeated.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.rows import packed, row_key, small_enough, written
from livetally.session import new_scratch_dir

# Common given names by script and gender, and syllables for family names.
GIVEN = {
    "latin f": "Alice Anna Carla Clara Elena Emma Eva Ingrid Irene Julia Laura Lena Lucia Maria Marie Nina Nora Olga Paula Rosa Sara Sofia Vera".split(),
    "latin m": "Adam Anton Bruno Carlos David Emil Erik Felix Hugo Jakob Jan John Karl Leon Lucas Marco Martin Max Oscar Paul Peter Simon Thomas".split(),
    "cyrillic f": "Анна Вера Елена Ирина Мария Нина Ольга София Татьяна".split(),
    "cyrillic m": "Антон Борис Виктор Иван Максим Николай Олег Павел Пётр".split(),
}
FAMILY = {
    "latin": "al ber cor dan el far gar hol im jor kel lan mor nor ol per ros san tor ver".split(),
    "cyrillic": "бел вол гор дор жар зим кар лес мор нов орл пет рыб сав тар".split(),
}
FAMILY_END = {"latin": ("", ""), "cyrillic": ("ова", "ов")}
TITLES = {"f": "Frau Mme Mrs Ms Miss Señora Sra Госпожа".split(), "m": "Herr Monsieur Mr Señor Sr Господин".split(),
          "x": "Dr Prof Professor Доктор Профессор".split()}
# Capitalised words that are no names, though small letters never show it.
CALENDAR = """Monday Tuesday Wednesday Thursday Friday Saturday Sunday
January February March April May June July August September October November December""".split()
# A run of capitalised words with one of these names no person.
NO_PERSON = """Academy Association Avenue Bank Church City College Commons Company Corporation County Foundation Hospital Inc Institute
Island Lake License Ltd Mountain Museum Park River Road School Society Square Street Union University Version""".split()

LONGEST_NAME = 6

_GENDER = {name: kind[-1] for kind, names in GIVEN.items() for name in names}
_CAPITALS = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
# A capitalised word with what hyphens or, as in O'Neil, an apostrophe join to it.
_NAME = rf"[{_CAPITALS}][^\W\d_]*(?:['’][{_CAPITALS}][^\W\d_]*)*(?:-[^\W\d_]+)*"
# What stands between two words of a name: a space, the full stop of an initial, particles.
_GAP = rf"(?:(?<=[ ][{_CAPITALS}])\.)?[ ](?:(?:v[ao]n(?:[ ]de[nr])?|de(?:[ ]l[ao]s?)?|del|della|di|da|dos|du)[ ])?"
_TITLES = "|".join(t for kind in TITLES.values() for t in kind)
_PART = re.compile(rf"[^\W\d_]+(?:['’][{_CAPITALS}][^\W\d_]*)*")
# Patterns by a character class that a text must have for any of them to match.
_PATTERNS = {
    "@": r"(?<![\w.+-])(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    ":": r"(?<![\w:.])(?P<ipv6>[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?:::)?)(?![\w:])",
    "[0-9]": r"""(?<![0-9A-Za-z])(?P<iban>[A-Z]{2}\d{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?)(?![0-9A-Za-z])
      | (?<![\d.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
      | (?<![\w+])(?P<phone>\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}
          |(?<![\d.,/-])(?<!\d[ ])0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,5}(?![ ]?[\d.,/-]\d))(?!\d)
      | (?<![\d-])(?P<card>\d(?:[ -]?\d){12,18})(?![\d-])""",
    "": rf"""(?<![0-9A-Za-z])(?P<secret>[0-9a-f]{{32,128}}|[0-9A-F]{{32,128}})(?![0-9A-Za-z])
      | \b(?=[{_CAPITALS}])(?:
          (?P<title>{_TITLES})\.?[ ](?P<named>(?:[^\W\d_]+[ ]){{0,2}}?{_NAME}(?:{_GAP}{_NAME})*)
        | (?P<given>{'|'.join(sorted(_GENDER))})(?:-[^\W\d_]+)*(?:{_GAP}{_NAME})+
        | (?<!['’-])(?P<pair>{_NAME}(?:{_GAP}(?!(?:{_TITLES})\b){_NAME}(?!\w))+))""",
}


@lru_cache
def _entity(needed: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(_PATTERNS[c] for c in needed), re.VERBOSE)


def _luhn(digits: str) -> int:
    """0 for a valid card number."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _iban_rest(number: str) -> int:
    """1 for a valid bank account number."""
    plain = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _is_ipv6(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def _matches(text: str) -> Iterator[re.Match]:
    """All matches of the patterns whose numbers are well formed."""
    entity = _entity(tuple(c for c in _PATTERNS if re.search(c, text)))
    at = 0
    while m := entity.search(text, at):
        valid = _is_ipv6(m[0]) if m.lastgroup == "ipv6" else m.lastgroup != "iban" or _iban_rest(m[0]) == 1
        if valid:
            yield m
        at = m.end() if valid else m.start() + 1


def _start(text: str, m: re.Match) -> int:
    """Where a match starts, with what a hyphen joins to a given name: Rose-Maria."""
    start = m.start()
    while m.lastgroup == "given" and (before := re.search(r"[^\W\d_]+-\Z", text[max(0, start - 40):start])):
        start -= len(before[0])
    return start


def _name_parts(text: str, m: re.Match, common: Collection[str]) -> Iterator[tuple[int, int, str, str]]:
    """The parts of the names in a match; those joined by a hyphen count one by one.

    Words in ``common`` end a name, unless they follow a title. Without a title a name has 2 to ``LONGEST_NAME`` words.
    """
    start = m.start("named") if m["named"] else _start(text, m)
    names: list[list[tuple[int, re.Match]]] = [[]]
    word, seen = 0, start
    for p in _PART.finditer(text, start, m.end()):
        word, seen = word + text.count(" ", seen, p.start()), p.start()
        if not p[0][0].isupper() and text[p.start() - 1] != "-":
            continue
        if (p[0] in common or p[0] in CALENDAR) and (names[0] or not m["named"]):
            names.append([])
        else:
            names[-1].append((word, p))
    for n, parts in enumerate(names):
        titled = m["named"] and n == 0
        words = [word for word, _ in parts]
        if not titled and (not 2 <= len(set(words)) <= LONGEST_NAME or any(p[0] in NO_PERSON or p[0].isupper() and len(p[0]) > 1 for _, p in parts)):
            continue
        gender = next((g for g, titles in TITLES.items() if titled and m["title"] in titles), "x")
        if gender == "x":
            gender = next((_GENDER[p[0]] for word, p in parts if word == words[0] and p[0] in _GENDER), "x")
        for word, p in parts:
            cyrillic = "Ѐ" <= p[0][0] <= "ӿ"
            first, last = word == words[0], word == words[-1]
            if first and not last or p[0] in _GENDER and (first or not last):
                role, known = "given", gender
            else:
                role, known = "family", gender if cyrillic else "x"
            if cyrillic and known == "x":
                known = "f" if p[0][-1] in "ая" else "m"
            yield p.start(), p.end(), f"{role} {'cyrillic' if cyrillic else 'latin'} {known}", p[0]


def _spans(text: str, common: Collection[str] = ()) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and value of every entity, in order. Names come in parts.

    A part of a name that stands alone elsewhere is of the kind it had last, or has first.
    """
    found = []
    for m in _matches(text):
        found += _name_parts(text, m, common) if m["named"] or m["given"] or m["pair"] else [(m.start(), m.end(), m.lastgroup, m[m.lastgroup])]
    names = {value: kind for *_, kind, value in reversed(found) if " " in kind and len(value) > 1}
    at = 0
    for start, end, kind, value in [*found, (len(text), len(text), "", "")]:
        for p in _PART.finditer(text, at, start) if names else ():
            if p[0] in names and p[0][0].isupper():
                yield p.start(), p.end(), names[p[0]], p[0]
        if kind:
            yield start, end, kind, value
        if value in names:
            names[value] = kind
        at = end


def _draws(seed: str, key: bytes) -> Iterator[int]:
    """An endless keyed stream of numbers."""
    i = 0
    while True:
        block = hashlib.blake2b(f"{i} {seed}".encode(), key=key).digest()
        yield from (int.from_bytes(block[j:j + 4], "little") for j in range(0, 64, 4))
        i += 1


def _alike(value: str, draw: Callable[[int], int], letters: tuple[str, str] = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя")) -> str:
    """``value`` with other digits and letters, each of its own kind."""
    out = []
    for c in value:
        if c.isdigit():
            out.append(str(draw(10)))
        elif c.isalpha():
            pool = letters["Ѐ" <= c <= "ӿ"]
            new = pool[draw(len(pool))]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The ``attempt``-th draw for an entity. Later draws of names are longer, so they never run out."""
    stream = _draws(f"{kind} {attempt} {value}", key)
    draw = lambda n: next(stream) % n
    if kind.startswith("given"):
        script = kind.split()[1]
        pool = GIVEN[f"{script} f"] + GIVEN[f"{script} m"] if kind.endswith("x") else GIVEN[kind.removeprefix("given ")]
        return "-".join(pool[draw(len(pool))] for _ in range(1 + attempt // 2))
    if kind.startswith("family"):
        _, script, gender = kind.split()
        name = "".join(FAMILY[script][draw(len(FAMILY[script]))] for _ in range(3 + attempt // 2))
        return name.capitalize() + FAMILY_END[script][gender == "m"]
    if kind == "email":
        return f"{_alike(value.partition('@')[0], draw)}@mail{draw(10_000)}.example.{('com', 'net', 'org')[draw(3)]}"
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind == "iban":  # the country stays, and valid check digits
        new = value[:2] + "00" + _alike(value[4:], draw)
        return f"{new[:2]}{98 - _iban_rest(new):02}{new[4:]}"
    if kind in ("secret", "ipv6"):
        return _alike(value, draw, ("abcdef", "abcdef"))
    if kind == "phone" and value[0] == "+":  # the country stays
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return code + _alike(value[len(code):], draw)
    new = _alike(value, draw)
    if kind == "card" and _luhn(re.sub(r"\D", "", value)) == 0:
        new = next(n for d in range(10) if _luhn(re.sub(r"\D", "", n := new[:-1] + str(d))) == 0)
    return new


def _possible(text: str) -> str:
    # the space stands for the one that an initial has before it
    return "".join(f" {x}\n" for x in dict.fromkeys(text[_start(text, m):m.end()] for m in _matches(text)))


def possible_entities(text: Column) -> Column:
    """Each text cut down to what the patterns match, one match a line; it holds the same entities."""
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_possible(t) if t else "" for t in batch], dtype=object)

    return F.pandas_udf(find, "string")(text)


def entities(text: Column, common: Column) -> Column:
    """Each text's different entities, as structs of ``kind`` and ``value``. Words in the array ``common`` are no names."""
    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, words in batches:
            yield pd.Series([[{"kind": k, "value": v} for k, v in dict.fromkeys((k, v) for *_, k, v in _spans(t, () if w is None else set(w)))]
                             for t, w in zip(texts, words)], dtype=object)

    return F.pandas_udf(find, "array<struct<kind string, value string>>")(text, common)


def common_words(docs: DataFrame, capitalised: DataFrame) -> DataFrame:
    """Those of the words in ``capitalised`` (``key``, ``word``) that are no names, by how ``docs`` use them.

    Counted in documents: a name hardly ever stands in small letters, and where it stands, it mostly
    has another name beside it at least once. Common given names need no such proof.
    """
    beside = capitalised.groupBy(F.lower("word").alias("small")).agg(F.count_distinct("key").alias("beside"))
    beside = written(beside, new_scratch_dir(docs.sparkSession, "words-beside"))
    used = docs.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    used = used.select(F.lower("word").alias("small"), (F.col("word") == F.lower("word")).alias("is_small"))
    uses = used.join(small_enough(beside.select("small")), "small", "left_semi").groupBy("small").agg(
        F.count_if("is_small").alias("in_small"), F.count_if(~F.col("is_small")).alias("in_capitals"))
    common = (F.col("in_small") * 5 > F.col("beside")) | (F.col("in_capitals") > 2 * F.col("beside"))
    return uses.join(beside, "small").where(common & ~F.col("small").isin([name.lower() for name in _GENDER])).select("small")


def assign_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for each row of ``found`` (different pairs of ``kind`` and ``value``)."""
    folder = new_scratch_dir(found.sparkSession, "surrogates")

    def draw_all(attempt: int) -> Column:
        def draw(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for kinds, values in batches:
                yield pd.Series([surrogate(k, v, attempt, key) for k, v in zip(kinds, values)], dtype=object)
        return F.pandas_udf(draw, "string")("kind", "value")

    waiting, done, attempt = found, None, 0
    while True:
        drawn = written(waiting.select("kind", "value", draw_all(attempt).alias("surrogate")), f"{folder}/drawn-{attempt}")
        free = drawn.join(found.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        # of several entities with one draw the first keeps it
        first = free.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("owner")).select("owner.*", "surrogate")
        first = written(first, f"{folder}/kept-{attempt}")
        done = first if done is None else done.unionByName(first)
        waiting = drawn.select("kind", "value").join(first, ["kind", "value"], "left_anti")
        if waiting.isEmpty():
            return done
        attempt += 1


def _replace(text: str, new: list, common: Collection[str]) -> tuple[str, int]:
    known = {(x["kind"], x["value"]): x["surrogate"] for x in new}
    out, at, n = [], 0, 0
    for start, end, kind, value in _spans(text, common):
        out += (text[at:start], known[kind, value])
        at, n = end, n + 1
    return "".join(out) + text[at:], n


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``row`` (the whole row of ``docs``), ``text`` with surrogates, and ``n_replaced`` entities.

    The same ``key`` and corpus give the same surrogates. A null text stays null.
    """
    spark = docs.sparkSession
    possible = docs.select(row_key().alias("key"), possible_entities(F.col("text")).alias("possible")).where("possible <> ''")
    possible = written(possible.dropDuplicates(["key"]), new_scratch_dir(spark, "possible-entities"))
    words = possible.select("key", F.explode(F.array_distinct(F.regexp_extract_all("possible", F.lit(r"\p{Lu}\p{L}+"), F.lit(0)))).alias("word"))
    common = written(common_words(docs, words), new_scratch_dir(spark, "common-words"))
    common = words.withColumn("small", F.lower("word")).join(small_enough(common), "small").groupBy("key").agg(F.collect_list("word").alias("common"))
    possible = written(possible.join(common, "key", "left"), new_scratch_dir(spark, "judged-entities"))
    found = possible.select("key", F.inline(entities(F.col("possible"), F.col("common"))))
    found = written(found, new_scratch_dir(spark, "entities"))
    known = assign_surrogates(found.select("kind", "value").distinct(), key)
    new = found.join(known, ["kind", "value"]).groupBy("key").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("new"))
    new = written(new.join(possible.select("key", "common"), "key"), new_scratch_dir(spark, "replacements"))

    def replace(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, new, common in batches:
            yield pd.DataFrame([(t, 0) if x is None else _replace(t, x, () if c is None else set(c)) for t, x, c in zip(texts, new, common)],
                               columns=["text", "n"])

    both = packed(docs).join(small_enough(new), "key", "left")
    # texts without entities stay out of Python
    out = F.pandas_udf(replace, "text string, n long")(F.when(F.col("new").isNotNull(), F.col("row.text")), "new", "common")
    return both.select("row", "new", out.alias("out")).select(
        "row", F.when(F.col("new").isNull(), F.col("row.text")).otherwise(F.col("out.text")).alias("text"), F.col("out.n").alias("n_replaced"))
