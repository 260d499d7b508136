"""Personal data replaced by surrogates of the same kind.

Every distinct entity gets a surrogate from a keyed hash: an e-mail address becomes an
e-mail address, digits keep their grouping, a name keeps its script and its title's gender.
The same entity has the same surrogate everywhere, in any spelling ("Ms Jane Roe" and "Ms
Roe" still share a surname). A name is found by its title; later and earlier mentions in the
same text without the title are replaced alike. Two entities never share a surrogate, and no
surrogate is an entity of the texts: the list of entities is checked for both, and what
collides is drawn again. Only where the texts hold most numbers of a length do these take
each other's.

Everything is built from Spark's own functions, so texts never leave the JVM.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecflow.session import run_dir, shared_dir

_MEN = "Mr|Herr|Monsieur|Señor|Sr|Господин|Κύριος"
_WOMEN = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία"
_PERSONS = "Dr|Doctor|Prof|Professor|Доктор|Профессор|Δρ"
_TITLE = rf"(?:{_MEN}|{_WOMEN}|{_PERSONS})\.?"
_NAME = r"\p{Lu}(?:\.|[\p{L}\-]*+(?:['’]\p{L}{2,}+)*+)"
#: A word that may be a name without its title: not a single letter.
_MENTION = r"(?<![\p{L}\p{N}])\p{Lu}(?:['’]\p{L}{2,}+|[\p{L}\-]++(?:['’]\p{L}{2,}+)*+)"
_IP6 = r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})"
_IP = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}"
_ADDRESS = r"A-Za-z0-9._%+\-"

#: Each form starts where no longer run of its characters does, so that long runs are read once.
#: None starts after a Latin letter; said once for all, it spares trying every form within words.
PATTERN = "(?<![A-Za-z])(?:" + "|".join([
    rf"(?<![{_ADDRESS}])[{_ADDRESS}]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++",
    rf"(?<![\w.]){_IP}(?![\w]|\.\d)",
    rf"(?<![\w:.])(?=[A-Fa-f:]*\d){_IP6}(?![\w:])",
    r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    r"(?<!\w)[0-9a-f]{32,64}(?!\w)",
    r"(?<!\w)\+\d{1,3}[ .\-]?\(?\d{2,4}\)?(?:[ .\-]?\d{2,4}){2,4}(?!\w)",
    r"(?<![\w.\-])\(?\d{3}\)?[ .\-]\d{3}[ .\-]\d{4}(?!\w|-\d)",
    r"(?<![\w.\-])\d{3}-\d{2}-\d{4}(?!\w|-\d)",
    r"(?<![\w.\-])\d(?:[ \-]?\d){12,18}(?!\w|-\d)",
    rf"(?<!\p{{L}}){_TITLE}(?: {_NAME}){{1,3}}",
]) + ")"

#: Share of the numbers of a length and first digit from which on too few are left to draw from,
#: and how many of them exchange their forms in one task, about.
USED_UP = 0.4
RING = 1_000_000

_SYLLABLES = "ba de gi ko lu ma ne pi ro su ta ve zi bo du ka".split()
_LATIN = "abdegiklmnoprstuvz"
_SCRIPTS = {r"\p{IsCyrillic}": "абдегиклмнопрстувз", r"\p{IsGreek}": "αβδεγικλμνοπρστυωζ"}


def _is_name(value: Column) -> Column:
    return value.rlike(rf"^{_TITLE} ")


def _names(value: Column) -> Column:
    """The words after the title."""
    return F.split(F.regexp_replace(value, r"^\S+ ", ""), " ")


def _name_kind(value: Column, place: Column) -> Column:
    given = F.when(value.rlike(rf"^(?:{_MEN})\.? "), "man").when(value.rlike(rf"^(?:{_WOMEN})\.? "), "woman").otherwise("person")
    return F.when(place == F.size(_names(value)) - 1, "surname").otherwise(given)


def _plain(value: Column) -> Column:
    """Kind and form without grouping or case of an entity that is no name, as one text."""
    digits = F.regexp_replace(value, r"\D", "")
    return F.when(value.contains("@"), F.concat(F.lit("mail "), F.lower(value))) \
        .when(value.rlike(rf"^{_IP}$"), F.concat(F.lit("ip "), value)) \
        .when(value.rlike(rf"^{_IP6}$"), F.concat(F.lit("ip6 "), F.lower(value))) \
        .when(value.rlike("^AKIA[0-9A-Z]{16}$"), F.concat(F.lit("key "), value)) \
        .when(value.rlike("^[0-9a-f]{32,}$"), F.concat(F.lit("token "), value)) \
        .otherwise(F.concat(F.lit("digits "), digits))


def _atoms(value: Column) -> Column:
    """What has a surrogate of its own in an entity: each word of a name, or the whole."""
    return F.when(_is_name(value), F.transform(_names(value), lambda word, k: F.concat(_name_kind(value, k), F.lit(" "), word))) \
        .otherwise(F.array(_plain(value)))


def _surrogate(atom: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an atom: ``attempt`` counts the draws that collided before."""
    kind, form = F.substring_index(atom, " ", 1), F.expr("substring(atom, instr(atom, ' ') + 1)")
    draw = F.sha2(F.concat_ws("\u0001", F.lit(key), atom, attempt.cast("string")), 256)
    digits = F.translate(draw, "abcdef", "012345")
    byte = lambda k: F.conv(F.substring(draw, k, 2), 16, 10).cast("int")
    table = F.array(*map(F.lit, _SYLLABLES))
    name = F.array_join(F.transform(F.sequence(F.lit(1), F.least(3 + attempt, F.lit(60))), lambda k: F.get(table, F.conv(F.substr(draw, k, F.lit(1)), 16, 10).cast("int"))), "")
    name = F.concat(name, F.when(kind == "woman", "na").when(kind == "man", "no").when(kind == "person", "ri").otherwise("ns"))
    for script, letters in _SCRIPTS.items():
        name = F.when(form.rlike(script), F.translate(name, _LATIN, letters)).otherwise(name)
    return F.when(kind == "mail", F.concat(F.translate(F.substring(draw, 1, 12), "0123456789", "ghijklmnop"), F.lit("@mail.example.org"))) \
        .when(kind == "ip", F.concat_ws(".", byte(1) % 223 + 1, byte(3), byte(5), byte(7))) \
        .when(kind == "ip6", F.concat_ws(":", F.lit("2001:db8"), *[F.substring(draw, k, 4) for k in range(1, 25, 4)])) \
        .when(kind == "key", F.concat(F.lit("AKIA"), F.upper(F.substring(draw, 1, 16)))) \
        .when(kind == "token", F.substr(draw, F.lit(1), F.length(form))) \
        .when(kind == "digits", F.concat(F.substring(form, 1, 1), F.substr(digits, F.lit(1), F.length(form) - 1))) \
        .otherwise(F.initcap(name))


def _exchanged(atoms: DataFrame, key: str) -> DataFrame:
    """atom and surrogate of the numbers whose length is used up: each takes the form of the
    next one of its length and first digit, in a secret order."""
    form = F.expr("substring(atom, instr(atom, ' ') + 1)")
    numbers = atoms.where("atom like 'digits %'").withColumn("form", form).withColumn("length", F.length("form")).withColumn("first", F.substring("form", 1, 1))
    full = numbers.groupBy("length", "first").count().where(F.col("count") > USED_UP * F.pow(F.lit(10.0), F.col("length") - 1))
    order = F.sha2(F.concat(F.lit(key), "atom"), 256)
    dealt = numbers.join(full, ["length", "first"]).withColumn("part", F.pmod(F.xxhash64("atom"), F.ceil(F.col("count") / RING)))
    ring = Window.partitionBy("length", "first", "part").orderBy(order)
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return dealt.select("atom", F.coalesce(F.lead("form").over(ring), F.first("form").over(whole)).alias("surrogate"))


def assign_surrogates(atoms: DataFrame, key: str) -> DataFrame:
    """atom and surrogate for every distinct ``atom``: no two alike, none equal to an atom's own form.

    Numbers exchange their forms where the texts hold most of those of their length."""
    shared_dir(atoms.sparkSession)
    exchanged = _exchanged(atoms, key).checkpoint()
    if not exchanged.isEmpty():
        atoms = atoms.join(exchanged, "atom", "left_anti")
    real = atoms.select(F.expr("substring(atom, instr(atom, ' ') + 1)").alias("surrogate")).distinct().withColumn("taken", F.lit(True))
    drawn = atoms.select("atom", F.lit(0).alias("attempt"), F.lit(False).alias("settled"))
    while True:
        # a settled surrogate goes before new draws of the same one
        claim = Window.partitionBy("surrogate").orderBy(F.desc("settled"), "atom")
        drawn = drawn.withColumn("surrogate", _surrogate(F.col("atom"), F.col("attempt"), key)).withColumn("claim", F.row_number().over(claim)) \
            .join(real, "surrogate", "left").withColumn("settled", (F.col("claim") == 1) & F.col("taken").isNull()) \
            .select("atom", "surrogate", "attempt", "settled").checkpoint()
        if drawn.where("not settled").isEmpty():
            return drawn.select("atom", "surrogate").unionByName(exchanged)
        drawn = drawn.withColumn("attempt", F.col("attempt") + F.when(F.col("settled"), 0).otherwise(1)).drop("surrogate")


def _replaced(value: Column, surrogates: Column) -> Column:
    """An entity with the surrogates of its atoms put in."""
    of = lambda atom: F.element_at(surrogates, atom)
    name = F.concat(F.regexp_extract(value, r"^\S+ ", 0), F.array_join(F.transform(_names(value), lambda word, k: of(F.concat(_name_kind(value, k), F.lit(" "), word))), " "))
    new = of(_plain(value))
    nth = lambda k: F.length(F.regexp_replace(F.substr(value, F.lit(1), k + 1), r"\D", ""))
    grouped = F.array_join(F.transform(F.split(value, ""), lambda c, k: F.when(c.rlike(r"\d"), F.substr(new, nth(k), F.lit(1))).otherwise(c)), "")
    return F.when(_is_name(value), name).when(_plain(value).startswith("digits "), grouped).otherwise(new)


def _without_mentions(text: Column, names: Column) -> Column:
    """Text between entities, with the document's names replaced where they stand without a title."""
    words = F.regexp_extract_all(text, F.lit(_MENTION), F.lit(0))
    new = F.concat(F.transform(words, lambda word: F.coalesce(F.element_at(names, word), word)), F.array(F.lit("")))
    return F.array_join(F.zip_with(F.split(text, _MENTION, -1), new, lambda a, b: F.concat(a, b)), "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """All columns of ``docs``, with surrogates in ``text``, and n_replaced (a column of that name is replaced).

    ``key`` decides the surrogates and has to stay secret. A null text stays null and a text
    without personal data stays as it is, with n_replaced 0. Rows may repeat and doc_id may be null."""
    rest, target = docs.drop("n_replaced"), run_dir(docs.sparkSession, "personal")
    row = F.xxhash64("doc_id", "text")
    found = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    # only texts with personal data have to meet their surrogates; the others never leave their partition
    concerned = F.coalesce(F.col("text").rlike(PATTERN), F.lit(False))
    rest.where(concerned).write.parquet(target)
    personal = docs.sparkSession.read.schema(rest.schema).parquet(target)
    atoms = personal.select(row.alias("row"), F.explode(F.array_distinct(F.flatten(F.transform(found, _atoms)))).alias("atom"))
    atoms = atoms.checkpoint()
    surrogates = assign_surrogates(atoms.select("atom").distinct(), key)
    by_row = atoms.distinct().join(surrogates, "atom").groupBy(F.col("row").alias("_row")) \
        .agg(F.map_from_entries(F.collect_list(F.struct("atom", "surrogate"))).alias("_surrogates"))
    # a word that is both a surname and a given name of the text stands for the surname
    named = F.filter(F.map_entries("_surrogates"), lambda e: e["key"].rlike("^(man|woman|person|surname) .*[^.]$"))
    word = lambda e: F.substring_index(e["key"], " ", -1)
    surnames = F.transform(F.filter(named, lambda e: e["key"].startswith("surname ")), word)
    single = F.filter(named, lambda e, k: e["key"].startswith("surname ") | ~(F.array_contains(surnames, word(e)) | F.array_contains(F.transform(F.slice(named, 1, k), word), word(e))))
    by_row = by_row.withColumn("_names", F.map_from_entries(F.transform(single, lambda e: F.struct(word(e), e["value"]))))
    joined = personal.withColumn("_row", row).join(by_row, "_row")
    parts = F.split("text", PATTERN, -1)
    parts = F.when(F.size("_names") > 0, F.transform(parts, lambda part: _without_mentions(part, F.col("_names")))).otherwise(parts)
    new = F.concat(F.transform(found, lambda value: _replaced(value, F.col("_surrogates"))), F.array(F.lit("")))
    text = F.array_join(F.zip_with(parts, new, lambda a, b: F.concat(a, b)), "")
    replaced = joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in rest.columns], F.size(found).cast("long").alias("n_replaced"))
    return replaced.unionByName(rest.where(~concerned).withColumn("n_replaced", F.lit(0).cast("long")))


def secret_key(spark: SparkSession) -> str:
    """The session's ``vecflow.surrogate.key``. Without one the session gets a random key, so
    surrogates agree within the session and nobody can recompute them."""
    if not spark.conf.get("vecflow.surrogate.key", None):
        spark.conf.set("vecflow.surrogate.key", secrets.token_hex(32))
    return spark.conf.get("vecflow.surrogate.key")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data, by the session's secret key."""
    return replace_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), secret_key(spark))
