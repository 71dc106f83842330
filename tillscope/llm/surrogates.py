"""Personal data replaced by surrogates of the same type and format.

E-mail and IP addresses, payment card and phone numbers, and names after a form of
address are found by one pattern. Phone numbers without a country code count where they
are written in groups; a bare run of digits could be any number. Each part of them
(a given name, a surname, an address, the digits of a number) gets a replacement derived
from a secret key, whatever its case or punctuation: the same part has the same one
everywhere, so references stay intact. The form of address, the punctuation and the
country code stay. Names get names of the same gender and script, cards keep their first
digit and a valid check digit, e-mail addresses of one domain get a common new domain.
A name found in a text is also replaced where that text has it without a form of address.

Replacements are checked over the whole corpus: no two parts share one, and none is
itself a part of an entity. A part whose replacement is taken gets the next one derived
from its key. Null texts stay null; texts without personal data are returned as they
are, without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tables import spare_name, stored

# Forms of address by script and gender.
_MEN = r"(?:Mr|Herrn?|Monsieur|Señor|Sr|Signor)"
_WOMEN = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora)"
_CYRILLIC_MEN, _CYRILLIC_WOMEN = "(?:господин|г-н)", "(?:госпожа|г-жа)"
_TITLE = f"(?:{_MEN}|{_WOMEN}|{_CYRILLIC_MEN}|{_CYRILLIC_WOMEN})"
# Two letters or more, without the 's of a genitive.
_WORD = r"\p{Lu}(?=[\p{L}\p{M}'\u2019-])[\p{L}\p{M}]*+(?:['\u2019-][\p{L}\p{M}]{2,}+)*+"
# Case endings of Slavic surnames, and of women's.
_ENDING = r"(?<=[оеё]в|[иы]н)(?:а|у|ым|е|ой|ы|ых|ыми)$"
# Latin, Greek and Cyrillic letters: in other scripts an address may follow a letter without a space.
_L = "A-Za-z\u00c0-\u052f\u1e00-\u1eff"
# Not after a digit, or a digit with a mark that joins numbers.
_NUMBER_STARTS = r"(?<!\w)(?<!\d[.,/+-])"
_IP = r"(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
_GROUPS = rf"(?:(?: (?!{_IP})|[./-]?)\d{{2,4}})"
_PHONES = [
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    rf"(?:\+|{_NUMBER_STARTS}00(?=[1-9]\d{{0,2}}[ -]))\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}{_GROUPS}{{1,4}}(?!\d)",
    # An area code in brackets; not a number before a range of years.
    rf"(?<!\w)\((?:0\d{{1,4}}|[1-9]\d{{1,2}})\)(?! ?[12]\d{{3}}-[12]\d{{3}}(?!\d))(?=(?:[ ./-]?\d){{6}})[ ./-]?\d{{2,5}}{_GROUPS}{{1,3}}(?!\w)",
    # A leading zero and nine digits or more; not a date.
    rf"{_NUMBER_STARTS}0(?!(?:\d[./-]\d)?\d[./-](?:1[89]|20)\d\d(?!\d))(?=(?:[ ./-]?\d){{8}})[1-9]\d{{0,3}}[ ./-]\d{{2,4}}{_GROUPS}{{1,4}}(?!\w|[:-]\w)",
    rf"{_NUMBER_STARTS}(?:1[ .-])?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{{4}}(?!\w|[:-]\w)",
]
# Each pattern looks back only for what could belong to its own kind of entity.
PATTERNS = {
    # \G: an address may also start right where the one before it ends.
    "email": rf"(?:\G|(?<![{_L}0-9._%+-]))[{_L}0-9._%+-]++@[{_L}0-9-]+(?:\.[{_L}0-9-]+)*\.[{_L}]{{2,}}",
    "ip": rf"(?<!\d)(?<!\d\.){_IP}",
    "card": rf"{_NUMBER_STARTS}(?:\d{{4}}[ -]?\d{{6}}[ -]?\d{{4,5}}|\d{{4}}(?:[ -]?\d{{4}}){{2}}[ -]?\d{{1,7}})(?!\w)",
    "phone": "(?:" + "|".join(_PHONES) + ")",
    "name": rf"(?=[MHSFг])(?<![{_L}]){_TITLE}\.? {_WORD}(?: {_WORD})?",
}
ENTITY = "(?:" + "|".join(PATTERNS.values()) + ")"
_ENTITY_OR_WORD = rf"(?:{ENTITY}|(?<![{_L}]){_WORD})"
# What a phone number keeps: the country code, and the zero or one before an area code.
_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_KEPT = rf"^(?:(?:\+|00){_CODE}|1(?=[ .-]))?[ .-]?\(?0?"
_GIVEN = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Hugo Leon Martin Oscar Paul Simon",
    ("latin", "f"): "Alice Clara Diana Emma Helena Ida Julia Laura Maria Nina Sara Vera",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Иван Максим Павел Роман Сергей",
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия",
}
_HEX = "0123456789abcdef"
_ATTEMPTS = 30  # then a replacement may be shared: short numbers can run out


def _keyed(value: Column, key: str, attempt: Column, use: str) -> Column:
    """64 hexadecimal digits that depend on the key."""
    inner = F.sha2(F.concat_ws("|", F.lit(f"{key}|{use}"), attempt, value), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def _number(digits: Column, start: int, below: int) -> Column:
    return (F.conv(F.substring(digits, start, 8), 16, 10).cast("long") % below).cast("int")


def _letters(digits: Column, start: int, pairs: int) -> Column:
    """Consonants and vowels in turn, from two hexadecimal digits each."""
    one = lambda at, letters: F.translate(F.substring(digits, at, 1), _HEX, letters)
    return F.concat(*[x for i in range(pairs) for x in (one(start + 2 * i, "bcdfghklmnprstvz"), one(start + 2 * i + 1, "aeiouaeiouaeioua"))])


def _only_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _with_digits(entity: Column, kept: Column, digits: Column) -> Column:
    """The entity with other digits in turn, except for its first `kept` characters."""
    place = lambda i: F.length(_only_digits(F.substring(entity, kept + 1, i - kept + 1)))
    swap = lambda c, i: F.when((i >= kept) & c.rlike("[0-9]"), F.substring(digits, place(i), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(entity, ""), swap), "")


def _check_digit(body: Column) -> Column:
    """The digit that makes a number pass the Luhn test."""
    value = lambda d, i: F.when(i % 2 == 0, F.get(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.cast("int"))).otherwise(d.cast("int"))
    total = F.aggregate(F.transform(F.split(F.reverse(body), ""), value), F.lit(0), lambda a, x: a + x)
    return ((10 - total % 10) % 10).cast("string")


def _name_key(word: Column) -> Column:
    return F.regexp_replace(F.lower(word), _ENDING, "")


def _renamed(word: Column, name: Column) -> Column:
    """The new name with the case and the ending of the old one."""
    new = F.concat(name, F.when(name.endswith("ов"), F.regexp_extract(F.lower(word), _ENDING, 0)).otherwise(""))
    return F.when(word == F.upper(word), F.upper(new)).otherwise(new)


def _surrogates(parts: DataFrame, key: str) -> DataFrame:
    """Add `surrogate` to rows of kind, value, role (of names: f, m or surname) and attempt."""
    value, role, attempt = F.col("value"), F.col("role"), F.col("attempt").cast("string")
    h = _keyed(value, key, attempt, "part")
    domain = _keyed(F.substring_index(value, "@", -1), key, F.lit("0"), "domain")
    email = F.concat(_letters(h, 1, 5), F.lit("."), _number(h, 20, 1000).cast("string"), F.lit("@"), _letters(domain, 1, 4), F.lit(".example.org"))
    ip = F.concat_ws(".", *[(1 + _number(h, 1 + 8 * i, 254)).cast("string") for i in range(4)])
    digits = F.translate(h, "abcdef", "135790")
    phone = F.concat((2 + _number(h, 1, 8)).cast("string"), F.substring(digits, F.lit(9), F.length(value) - 1))
    card = F.concat(F.substring(value, 1, 1), F.substring(digits, F.lit(1), F.length(value) - 2))
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    in_script = lambda latin: F.initcap(F.when(cyrillic, F.translate(latin, "bcdfghklmnprstvzaeiou", "бкдфгхклмнпрствзаеиоу")).otherwise(latin))
    # Each list has few names; later attempts make them up.
    listed = [
        F.when((cyrillic == (script == "cyrillic")) & (role == gender), F.get(F.split(F.lit(names), " "), _number(h, 1, len(names.split()))))
        for (script, gender), names in _GIVEN.items()
    ]
    made = in_script(F.concat(_letters(h, 10, 3), F.when(role == "f", "na").otherwise("n")))
    given = F.when(F.col("attempt") == 0, F.coalesce(*listed)).otherwise(made)
    surname = F.concat(in_script(_letters(h, 10, 4)), F.when(~cyrillic, "").when(value.rlike("(?:[оеё]в|[иы]н)$"), "ров").otherwise("ренко"))
    kind = F.col("kind")
    new = F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "phone", phone)
    new = new.when(kind == "card", F.concat(card, _check_digit(card))).when(role == "surname", surname).otherwise(given)
    return parts.withColumn("surrogate", new)


def _part_table(parts: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct parts: one to one, and no surrogate is a part."""
    waiting = stored(parts.groupBy("kind", "value").agg(F.min("role").alias("role")).withColumn("attempt", F.lit(0)), "parts")
    taken, done = waiting.select("kind", F.col("value").alias("taken")), None
    of, same = ["kind", "value", "surrogate"], ["kind", "taken"]
    for attempt in count():
        if waiting.isEmpty():
            return done if done is not None else waiting.select("kind", "value", F.col("value").alias("surrogate"))
        new = _surrogates(waiting, key).withColumn("taken", F.lower("surrogate"))
        if attempt < _ATTEMPTS:
            new = new.join(taken, same, "left_anti")
            if done is not None:
                new = new.join(done.select("kind", F.lower("surrogate").alias("taken")), same, "left_anti")
            new = new.groupBy(*same).agg(F.min(F.struct("value", "surrogate")).alias("won")).select("kind", "won.*")
        done = stored(new.select(*of) if done is None else done.unionAll(new.select(*of)), "surrogates")
        waiting = stored(waiting.join(done, ["kind", "value"], "left_anti").withColumn("attempt", F.col("attempt") + 1), "parts")


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate, names) for the distinct entities; `names` maps the keys of a name's words to new ones."""
    e, kind, parts = F.col("entity"), F.col("kind"), F.col("parts")
    of_kind = reduce(lambda rest, k: F.when(e.rlike(f"^(?:{PATTERNS[k]})$"), k).otherwise(rest), ["phone", "card", "ip", "email"], F.lit("name"))
    title = F.regexp_extract(e, rf"^{_TITLE}\.? ", 0)
    words = F.regexp_extract_all(F.substring(e, F.length(title) + 1, F.length(e)), F.lit(_WORD), F.lit(0))
    kept = F.when(kind == "phone", F.length(F.regexp_extract(e, _KEPT, 0))).otherwise(0)
    number = _only_digits(F.substring(e, kept + 1, F.length(e)))
    values = F.when(kind == "name", F.transform(words, _name_key)).otherwise(F.array(F.when(kind.isin("phone", "card"), number).otherwise(F.lower(e))))
    gender = F.when(title.rlike(rf"^(?:{_WOMEN}|{_CYRILLIC_WOMEN})\b"), "f").otherwise("m")
    found = stored(entities.distinct().withColumn("kind", of_kind).select("entity", "kind", values.alias("parts"), gender.alias("gender")), "entities")
    rows = found.select("entity", "kind", F.size(parts).alias("n"), "gender", F.posexplode(parts).alias("at", "value"))
    role = F.when((F.col("at") == 0) & (F.col("n") > 1), F.col("gender")).otherwise("surname")
    table = _part_table(rows.select("kind", "value", role.alias("role")), key)
    new = rows.join(table, ["kind", "value"]).groupBy("entity", "kind").agg(F.map_from_entries(F.collect_set(F.struct("value", "surrogate"))).alias("new"))
    of = lambda value: F.element_at(F.col("new"), value)
    name = F.concat(title, F.array_join(F.transform(words, lambda w: _renamed(w, of(_name_key(w)))), " "))
    surrogate = F.when(kind == "name", name).when(kind.isin("phone", "card"), _with_digits(e, kept, of(number))).otherwise(of(F.lower(e)))
    return stored(new.select("entity", surrogate.alias("surrogate"), F.when(kind == "name", F.col("new")).alias("names")), "entity-surrogates")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """The documents with surrogates in the text, and the number of replacements in `count_col`.

    Where the documents have a column of that name, underscores are put before the new one's.
    """
    count_col = spare_name(docs, count_col)
    found, text_hash = spare_name(docs, "_found"), spare_name(docs, "_hash")
    id_key, hash_key, by_entity, by_name, new = (spare_name(docs, n) for n in ("_id_key", "_hash_key", "_by_entity", "_by_name", "_new"))
    text, columns = F.col(f"`{text_col}`"), [F.col(f"`{c}`") for c in docs.columns]
    holds = F.coalesce(text.rlike(ENTITY), F.lit(False))
    # Few rows hold personal data; only they are written and shuffled.
    marked = docs.where(holds).withColumn(found, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    holding = stored(marked.withColumn(text_hash, F.xxhash64(text)), "texts-with-personal-data")
    entities = holding.select(F.col(f"`{id_col}`").alias(id_key), F.col(text_hash).alias(hash_key), F.explode(F.array_distinct(found)).alias("entity")).distinct()
    table = surrogate_table(entities.select("entity"), key)
    pairs = F.array_distinct(F.flatten(F.collect_list(F.map_entries("names"))))
    maps = entities.join(table, "entity").groupBy(id_key, hash_key).agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias(by_entity),  # the entities of one text
        F.map_from_entries(pairs).alias(by_name),
    )
    joined = holding.join(maps, F.col(f"`{id_col}`").eqNullSafe(F.col(id_key)) & (F.col(text_hash) == F.col(hash_key)))
    # Texts with names are searched again, for every word that could be one of them.
    named = F.size(by_name) > 0
    between = F.when(named, F.split(text, _ENTITY_OR_WORD, -1)).otherwise(F.split(text, ENTITY, -1))
    joined = joined.withColumn(found, F.when(named, F.regexp_extract_all(text, F.lit(_ENTITY_OR_WORD), F.lit(0))).otherwise(F.col(found)))
    surrogate = lambda e: F.coalesce(F.element_at(F.col(by_entity), e), _renamed(e, F.element_at(F.col(by_name), _name_key(e))))
    joined = joined.withColumn(new, F.transform(found, surrogate))
    parts = F.zip_with(between, F.zip_with(new, found, lambda n, e: F.coalesce(n, e)), lambda b, e: F.array(b, F.coalesce(e, F.lit(""))))
    replaced = [F.array_join(F.flatten(parts), "").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    untouched = docs.where(~holds).select(*columns, F.lit(0).alias(count_col))
    return untouched.unionAll(joined.select(*replaced, F.size(F.filter(new, lambda n: n.isNotNull())).alias(count_col)))
