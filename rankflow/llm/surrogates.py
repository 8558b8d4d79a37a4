"""Replacement of personal data by consistent stand-ins.

Personal data found by pattern is replaced, not blanked: an e-mail address by
another one, a phone or account number by one in the same format, a name by one
of the same gender and script.  The stand-in comes from a keyed hash, so without the
key it does not lead back.  The same value gets the same stand-in everywhere
(coreference), and different values get different ones (distinctness): stand-ins
that clash with each other, or with a value that really occurs, are drawn again.

A name is known by a title before it or by a common given name at its start.
In a text that names somebody, each of the name's words is then replaced
wherever it stands alone too, so "Mr John Smith", "Smith" and "John" stay one person.

All of it is column expressions and joins over the distinct values.  Texts are
searched once, and those without personal data are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.tables import saved
from rankflow.operators.skew import spread_join

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}"
SECRET = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|AKIA[0-9A-Z]{16}|(?:sk|ghp|pk)[-_][0-9A-Za-z]{20,64})(?![\p{L}\p{N}])"
ADDRESS = r"(?<![\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{N}]|\.[\p{N}])"
#: Eight groups, or fewer around "::" in the ranges for public, private and link-local use.
ADDRESS6 = (
    r"(?<![\p{L}\p{N}:])(?=[0-9A-Fa-f]{1,4}:)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[23][0-9A-Fa-f]{3}|[Ff][CDEcde][0-9A-Fa-f]{2})(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\p{L}\p{N}:])"
)
#: International bank account numbers: country, check digits, bank and account, 15 to 34 characters in all.
ACCOUNT = (
    r"(?<![\p{L}\p{N}])(?=[A-Z]{2}[0-9]{2})(?=[A-Z]{2}(?: ?[0-9A-Z]){13,32})[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){1,2}(?: ?[0-9]{4}){1,5}"
    r"(?: ?(?=[A-Z]{0,3}[0-9])[0-9A-Z]{1,4}){0,2}(?![\p{L}\p{N}])"
)
#: Numbers with a country code or an area code in brackets.
_MARKED_PHONE = (
    r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\p{N}])|\([0-9]{3}\)[ .-]?[0-9]{3}(?:[ -][0-9]{2}){2}(?![\p{N}])"
    r"|\+[0-9]{1,3}[ .-]?(?:\(0\)[ .-]?)?(?:[0-9][ .-])?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){2,3}(?![\p{N}])"
)
#: National numbers, known by their groups: 3-3-4 or 3-3-2-2 digits, or a 0 that begins five pairs or an area code.
_NATIONAL_PHONE = (
    r"(?<![\p{N}][.,/-])(?:(?:[18][ .-])?(?:[0-9]{3}(?:[.-][0-9]{3}[ .-]| [0-9]{3}[.-])[0-9]{4}|[0-9]{3}[ -][0-9]{3}-[0-9]{2}-[0-9]{2})"
    r"|(?:[18] |(?<![\p{N}] ))[2-9][0-9]{2} [2-9][0-9]{2} [0-9]{4}(?! [0-9]{3})"
    r"|0[1-9](?:[ .-][0-9]{2}){4}|0[1-9][0-9]{1,4}(?: ?/ ?|[ -])[0-9](?:[ -]?[0-9]){5,7}(?:-[0-9]{1,5})?)(?![\p{N}]|[.,/-][\p{N}])"
)
PHONE = rf"(?<![\p{{N}}])(?=[0-9(+])(?:{_MARKED_PHONE}|{_NATIONAL_PHONE})"
NUMBER = r"(?<![\p{N}])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\p{N}])"
#: Common given names by gender and script: they begin a name, and serve as stand-ins.
GIVEN = {
    "man-latin": (
        "Adam Albert Alexander Andreas Andrew Anthony Antonio Bruno Carl Carlos Charles Christopher Daniel David Edward Emil Felix Fernando François George "
        "Hans Henri Hugo Ivan James Jean John Jonas Joseph José Juan Julien Jürgen Kevin Klaus Leo Luis Manuel Martin Matthew Michael Miguel Nicolas Oscar Pablo "
        "Patrick Paul Pedro Peter Philippe Pierre Richard Robert Simon Stefan Steven Thomas Tobias Victor Walter William Wolfgang"
    ).split(),
    "woman-latin": (
        "Alice Amanda Andrea Angela Anna Barbara Bella Birgit Carmen Catherine Chantal Clara Claudia Deborah Diana Elena Elizabeth Emily Emma Flora Helen Ingrid "
        "Irene Isabelle Jennifer Jessica Julia Karen Karin Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika Nathalie Nicole Nina Olivia "
        "Patricia Petra Rebecca Rosa Sabine Sandra Sarah Sofia Sophie Stephanie Susan Susanne Sylvie Ursula Vera"
    ).split(),
    "man-cyrillic": "Александр Алексей Андрей Антон Борис Виктор Владимир Глеб Денис Дмитрий Егор Иван Михаил Николай Олег Сергей".split(),
    "woman-cyrillic": "Анастасия Анна Вера Дарья Екатерина Елена Ирина Мария Наталья Нина Ольга Светлана Татьяна Юлия".split(),
}
#: Titles by gender.
MEN, WOMEN = "Mr|Herr|Monsieur|Señor|Sr|Господин", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
_TITLE = rf"(?:{MEN}|{WOMEN})\.? (?:\p{{Lu}}\. ?)*"
_GIVEN_WOMEN = "|".join(GIVEN["woman-latin"] + GIVEN["woman-cyrillic"])
_ANY_GIVEN = "|".join(name for names in GIVEN.values() for name in names)
#: A word of a name, such as Smith, O'Brien or McDonald, and one in capitals.
_WORD, _CAPITALS = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)?", r"\p{Lu}{2,}+(?!\p{L})"
NAME = (
    rf"(?<!\p{{L}})(?=\p{{Lu}}\p{{Ll}})(?:{_TITLE}(?:{_WORD}(?:[ -]{_WORD}){{0,2}}|{_CAPITALS})"
    rf"|(?:{_ANY_GIVEN})(?:-{_WORD})?(?: \p{{Lu}}\.)*(?: {_WORD}){{1,2}})"
)
#: Nothing here begins inside a word or number, but for numbers right after a word.
_START = r"(?<!\p{N})(?:(?<!\p{L})|(?=[0-9(+]))"
PERSONAL = f"{_START}(?:{'|'.join((EMAIL, SECRET, ADDRESS, ADDRESS6, PHONE, NUMBER, ACCOUNT, NAME))})"
#: For texts that name somebody: also each word that may be part of the name.
_PERSONAL_OR_WORD = rf"{PERSONAL}|(?<!\p{{L}})(?:{_WORD}|{_CAPITALS})"

#: Syllables of surnames by script.
SYLLABLES = {"latin": "ba del fo gar hin kem lo mar nis pol ren sa tor val wen zel".split(),
             "cyrillic": "ба вел гор дин кем лон мар нис пол рен сав тор фед хар чен шин".split()}


def _number(digest: Column, at: Column | int, width: int) -> Column:
    """The number that ``width`` hexadecimal digits of ``digest`` from ``at`` on make."""
    return F.conv(F.substring(digest, F.lit(at) if isinstance(at, int) else at, F.lit(width)), 16, 10).cast("long")


def _pick(options: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), (number % len(options) + 1).cast("int"))


def _kind(value: Column) -> Column:
    kinds = {"address": ADDRESS, "address6": ADDRESS6, "phone": PHONE, "number": "[0-9][0-9 -]*", "secret": SECRET, "account": ACCOUNT}
    out = F.when(value.contains("@"), "email")
    for kind, pattern in kinds.items():
        out = out.when(value.rlike(rf"^(?:{pattern})$"), kind)
    return out.otherwise("name")


def _name_keys(value: Column) -> Column:
    """``kind:word`` for each word of a name but titles and initials; the last one is the surname."""
    words = F.filter(F.split(F.regexp_replace(value, f"^{_TITLE}", ""), "[ -]"), lambda w: ~w.endswith("."))
    script = F.when(value.rlike(r"\p{IsCyrillic}$"), "cyrillic").otherwise("latin")
    woman = value.rlike(rf"^(?:(?:{WOMEN})\.? |(?:{_GIVEN_WOMEN})[ -])")
    given = F.when(woman, "woman-").otherwise("man-")
    return F.transform(words, lambda w, i: F.concat(F.when(i == F.size(words) - 1, "surname-").otherwise(given), script, F.lit(":"), F.initcap(w)))


def _key(value: Column, kind: Column) -> Column:
    """``kind:normal form`` of a value that is no name."""
    normal = (
        F.when(kind.isin("phone", "number"), F.regexp_replace(value, "[^0-9]", "")).when(kind.isin("email", "address6"), F.lower(value))
        .when(kind == "account", F.replace(value, F.lit(" "), F.lit(""))).otherwise(value)
    )
    return F.concat(kind, F.lit(":"), normal)


def _classified(values: Column) -> Column:
    return F.transform(values, lambda v: F.struct(v.alias("value"), _kind(v).alias("kind")))


def _keys(found: Column) -> Column:
    """What of a classified value gets a stand-in."""
    return F.when(found["kind"] == "name", _name_keys(found["value"])).otherwise(F.array(_key(found["value"], found["kind"])))


def _stand_in(key: Column, digest: Column, draw: Column) -> Column:
    """A stand-in for ``kind:normal form`` from 128 hexadecimal digits that depend on the key and the draw."""
    kind, normal = F.substring_index(key, ":", 1), F.expr("substring(key, instr(key, ':') + 1)")

    places = F.sequence(F.lit(1), F.length(normal))
    digit = lambda i: (_number(digest, (i - 1) * 4 % 124 + 1, 4) % 10).cast("string")
    digits = F.array_join(F.transform(places, digit), "")
    in_secret = F.array_join(F.transform(places, lambda i: F.substring(digest, (i - 1) % 128 + 1, F.lit(1))), "")
    octets = F.concat_ws(".", (_number(digest, 1, 6) % 223 + 1).cast("string"), *[(_number(digest, 1 + 6 * i, 6) % 256).cast("string") for i in (1, 2, 3)])
    # The range for documentation.
    groups = F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, 1 + 4 * i, 4) for i in range(6)])
    letter = lambda i: F.char(F.lit(65) + _number(digest, (i - 1) * 4 % 124 + 1, 4) % 26)
    account = F.array_join(
        F.transform(F.split(normal, ""), lambda c, i: F.when(i < 2, c).when(c.rlike("[0-9]"), digit(i + 1)).otherwise(letter(i + 1))), ""
    )
    # Names are few, so each new draw makes them longer.
    surname = {
        s: F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), draw + 3), lambda i: _pick(SYLLABLES[s], _number(digest, i, 1))), "")) for s in SYLLABLES
    }
    longer = lambda k: F.when(draw > 0, F.concat(F.lit("-"), surname[k.split("-")[1]])).otherwise("")
    given = {k: F.concat(_pick(names, _number(digest, 60, 6)), longer(k)) for k, names in GIVEN.items()}
    out = (
        F.when(kind == "email", F.concat(F.lit("user-"), F.substring(digest, 1, 16), F.lit("@mail.example")))
        .when(kind == "address", octets).when(kind == "address6", groups).when(kind == "account", account)
        .when(kind == "phone", digits).when(kind == "number", digits)
        .when(kind == "secret", F.when(normal == F.upper(normal), F.upper(in_secret)).otherwise(in_secret))
    )
    for k, v in given.items():
        out = out.when(kind == k, v)
    return out.when(kind == "surname-latin", surname["latin"]).otherwise(surname["cyrillic"])


def stand_ins(keys: DataFrame, secret_key: str) -> DataFrame:
    """``(key, stand_in)`` for each distinct ``key``, all stand-ins of a kind different and none a value that occurs."""
    waiting, settled = saved(keys.select("key", F.lit(0).alias("draw")), "stand-in-keys"), None
    real = waiting.select(F.col("key").alias("full"))
    while True:
        seed = F.concat_ws("|", F.lit(secret_key), "key", F.col("draw").cast("string"))
        drawn = waiting.withColumn("digest", F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("|")), 256)))
        drawn = drawn.withColumn("stand_in", _stand_in(F.col("key"), F.col("digest"), F.col("draw"))).drop("digest")
        drawn = drawn.withColumn("full", F.concat(F.substring_index("key", ":", 1), F.lit(":"), "stand_in"))
        taken = real if settled is None else real.unionAll(settled.select("full"))
        first = F.row_number().over(Window.partitionBy("full").orderBy("key")) == 1
        checked = drawn.join(taken.distinct().withColumn("used", F.lit(True)), "full", "left").withColumn("first", first)
        checked = saved(checked.withColumn("ok", F.col("first") & F.col("used").isNull()), "stand-ins")
        good = checked.where("ok").select("key", "stand_in", "full")
        settled = good if settled is None else settled.unionAll(good)
        waiting = checked.where("NOT ok").select("key", (F.col("draw") + 1).alias("draw"))
        if waiting.isEmpty():
            return settled.select("key", "stand_in")


def _in_format(value: Column, stand_in: Column) -> Column:
    """The characters of ``stand_in`` in the places of the digits and capitals of ``value``."""
    before = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i), "[^0-9A-Z]", ""))
    return F.array_join(
        F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9A-Z]"), F.substring(stand_in, before(i) + 1, F.lit(1))).otherwise(c)), ""
    )


def _renamed(word: Column, known: Column, is_last: Column) -> Column:
    """The stand-in of a name's ``word``, the last one first looked for among surnames; words not in ``known`` stay."""
    of = lambda kinds: F.coalesce(*[F.element_at(known, F.concat(F.lit(f"{kind}:"), word["normal"])) for kind in kinds])
    surname, given = of([f"surname-{s}" for s in SYLLABLES]), of(GIVEN)
    new = F.when(is_last, F.coalesce(surname, given)).otherwise(F.coalesce(given, surname))
    return F.coalesce(F.when(word["word"] == F.upper(word["word"]), F.upper(new)).otherwise(new), word["word"])


def _name_replaced(name: Column, known: Column) -> Column:
    words = F.transform(F.split(name, "(?<=[ -])|(?=[ -])"), lambda w: F.struct(w.alias("word"), F.initcap(w).alias("normal")))
    return F.array_join(F.transform(words, lambda w: _renamed(w, known, name.endswith(w["word"]))), "")


def _replaced(found: Column, known: Column) -> Column:
    value, kind = found["value"], found["kind"]
    one = F.element_at(known, _key(value, kind))
    return F.when(kind == "name", _name_replaced(value, known)).when(kind.isin("phone", "number", "account"), _in_format(value, one)).otherwise(one)


def without_personal_data(docs: DataFrame, secret_key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with stand-ins in ``text_col`` for e-mail and network addresses, phone, card and account numbers, secrets and names.

    Everything else in a text stays as it is; null, empty and clean texts are
    unchanged, and repeated rows are changed alike.  A name without a title
    whose given name is not in ``GIVEN`` is not found.
    """
    names = [F.col(f"`{c}`") for c in docs.columns]
    values = _classified(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(PERSONAL), F.lit(0)))
    searched = saved(docs.select(F.struct(*names).alias("doc"), values.alias("values")), "searched")
    text, personal = F.col("doc")[text_col], F.coalesce(F.size("values") > 0, F.lit(False))
    changed = searched.where(personal).withColumn("text_key", F.md5(text.cast("binary"))).withColumn("n", F.monotonically_increasing_id())
    keys = F.array_distinct(F.flatten(F.transform("values", _keys)))
    found = saved(changed.select("text_key", F.explode(keys).alias("key")).distinct(), "personal-data")
    known = (
        spread_join(found, stand_ins(found.select("key").distinct(), secret_key), "key", "text_key")
        .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("key", "stand_in"))).alias("known"))
    )

    def rewritten(pattern: str, values: Column) -> Column:
        put_in = F.concat(F.transform(values, lambda v: _replaced(v, F.col("known"))), F.array(F.lit("")))
        return F.array_join(F.flatten(F.zip_with(F.split(text, pattern, -1), put_in, lambda a, b: F.array(a, b))), "")

    every_word = _classified(F.regexp_extract_all(text, F.lit(_PERSONAL_OR_WORD), F.lit(0)))
    names_somebody = F.exists(F.map_keys("known"), lambda k: k.startswith("surname-"))
    new_text = F.when(names_somebody, rewritten(_PERSONAL_OR_WORD, every_word)).otherwise(
        rewritten(PERSONAL, F.col("values"))
    )
    # Copies of one text may be many, so they are dealt over several tasks.
    changed = spread_join(changed, known, "text_key", "n")
    changed = changed.select(*[(new_text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
    return searched.where(~personal).select("doc.*").unionAll(changed)


def personal_data_report(spark, tables_dir: str) -> DataFrame:
    """Every document's text with stand-ins for personal data; the key is the session's ``rankflow.surrogate.key``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_personal_data(docs, spark.conf.get("rankflow.surrogate.key", "surrogates"))
