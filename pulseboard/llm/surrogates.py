"""Replacement of personal data in texts by keyed surrogates.

Addresses, numbers, secrets and named persons are replaced by made-up values of
the same kind and format: digits stay digits in their places, a name keeps its
form of address, its script and an ending of the same gender.  A surrogate
depends only on the key and the value, however that is written, so the same
person keeps one surrogate over the whole corpus.  Values that would share a
surrogate, or get one that occurs in the corpus, are found and moved on; each
word of a name counts as a value of its own.
Persons are known by a form of address or a common given name before a surname;
where their names stand alone elsewhere in the same text, they get the same
surrogates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.sources.storage import ensure_lineage_checkpoints

MALE = "Mr|Herr|Monsieur|Señor|Signor|Sr|Sir|господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|Signora|Sra|Mme|Mlle|Dra|госпожа"
#: Forms of address for anyone.
ANYONE = "Dr|Prof|Professor|Doctor|Mx|доктор|профессор"
#: Common given names that are hardly ever other words.
MEN = ("James|John|Robert|Michael|David|William|Richard|Thomas|Hans|Klaus|Jürgen|Wolfgang|Stefan|Pierre|Jacques|François|"
       "Jean|Carlos|José|Juan|Miguel|Иван|Сергей|Алексей|Дмитрий")
WOMEN = ("Mary|Jane|Jennifer|Linda|Elizabeth|Susan|Sarah|Karen|Anna|Maria|Ursula|Petra|Sabine|Claudia|Marie|Isabelle|"
         "Sophie|Nathalie|Carmen|Lucía|Ольга|Наталья|Татьяна|Елена")
TITLES = rf"(?:(?<!\p{{L}})(?:{MALE}|{FEMALE}|{ANYONE})(?!\p{{L}})\.? )++"
#: Also with an apostrophe, a hyphen or capitals inside.
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}++(?:['’-]\p{Lu}\p{L}++)*+"
INITIALS = r"(?:\p{Lu}\. )*+"
#: Words that may be names, as many as follow each other.
MENTION = rf"(?<!\p{{L}}){NAME}(?: {NAME})*+"
EMAIL = r"[A-Za-z0-9_.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
SECRET = r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk-[\w-]{20,}|xox[abp]-[\w-]{10,})\b"
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}\b|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}\b"
NUMBER = r"\b\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}\b|\b\d{3}-\d{2}-\d{4}\b|\b\d{3}-\d{3}-\d{4}\b"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
PERSON = (rf"(?:{TITLES}{INITIALS}{NAME}(?: {INITIALS}{NAME})?|"
          rf"(?<!\p{{L}})(?:{MEN}|{WOMEN})(?:-\p{{Lu}}\p{{L}}++)? {INITIALS}{NAME})")
#: None of them begins inside a word.
PERSONAL = "(?<![A-Za-z0-9])(?:" + "|".join([EMAIL, SECRET, ADDRESS, PHONE, ACCOUNT, NUMBER, PERSON]) + ")"

LATIN = ["ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru", "sa", "te", "vi", "zo", "ha", "ri"]
CYRILLIC = ["ба", "де", "фи", "го", "ку", "ла", "ме", "ни", "по", "ру", "са", "те", "ви", "зо", "ха", "ри"]
#: Replaced values that a join may send to every executor; more are joined by shuffling.
MOST_SENT = 20_000
#: Syllables of a made-up name at the first attempt; each later one adds a syllable.
SYLLABLES = 5
#: Endings of made-up names, which tell nothing about whether two names differ.
ENDINGS = "нова|нов|на|н|na|n"
#: Attempts within a value's own format; later ones append digits, so that there is always another surrogate.
SAME_FORMAT = 20


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _kind(value: Column) -> Column:
    return (F.when(value.contains("@"), "email").when(value.rlike(f"^(?:{PERSON})$"), "person")
            .when(value.rlike(f"^(?:{SECRET})$"), "secret").when(value.rlike(f"^(?:{ADDRESS})$"), "address")
            .when(value.rlike("^[A-Z]"), "account").otherwise("number"))


def _plain(kind: Column, value: Column) -> Column:
    """A value's spelling-free form."""
    return (F.when(kind == "number", F.regexp_replace(value, r"\D", ""))
            .when(kind == "account", F.replace(value, F.lit(" "), F.lit(""))).otherwise(F.lower(value)))


def _names(person: Column) -> Column:
    """The words of a person's name, without forms of address."""
    return F.split(F.regexp_replace(person, f"^{TITLES}", ""), " ")


def _parts(value: Column) -> Column:
    """``(identity, value)`` of what has a surrogate of its own: the words of a name, or the whole value."""

    def whole(kind: Column) -> Column:
        return F.array(F.struct(F.concat(kind, F.lit(":"), _plain(kind, value)).alias("identity"), value.alias("value")))

    words = F.filter(_names(value), lambda word: ~word.endswith("."))
    return _bound(_kind(value), lambda kind: F.when(kind == "person", F.transform(words, lambda word: F.struct(
        _name_identity(word).alias("identity"), word.alias("value")))).otherwise(whole(kind)))


def _name_identity(word: Column) -> Column:
    return F.concat(F.lit("name:"), F.lower(word))


def _stream(key: str, identity: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), identity, attempt.cast("string")), 256)


def _nibble(stream: Column, at: int | Column) -> Column:
    return F.conv(F.substr(stream, F.lit(at) if isinstance(at, int) else at, F.lit(1)), 16, 10).cast("int")


def _stem(word: Column, key: str, attempt: Column) -> Column:
    """Made-up syllables in the word's script."""
    letters = F.when(word.rlike(r"\p{IsCyrillic}"), F.array(*map(F.lit, CYRILLIC))).otherwise(F.array(*map(F.lit, LATIN)))
    length = SYLLABLES + F.least(attempt, F.lit(64 - SYLLABLES))
    return _bound(_stream(key, _name_identity(word), attempt), lambda stream: F.array_join(F.transform(
        F.sequence(F.lit(1), length), lambda i: F.element_at(letters, _nibble(stream, i) + 1)), ""))


def _name(word: Column, key: str, attempt: Column, female: Column, surname: Column) -> Column:
    """A made-up name with an ending of the same gender; only Cyrillic surnames have one."""
    ending = (F.when(word.rlike(r"\p{IsCyrillic}"), F.concat(F.when(surname, "нов").otherwise("н"), F.when(female, "а").otherwise("")))
              .otherwise(F.when(female & ~surname, "na").otherwise("n")))
    new = F.initcap(F.concat(_stem(word, key, attempt), ending))
    return F.when(word == F.upper(word), F.upper(new)).otherwise(new)


def _same_shape(value: Column, stream: Column) -> Column:
    """Letters and digits replaced in their places; of values beyond hexadecimal digits the first four stay."""
    stays = F.when(value.rlike("^[0-9a-fA-F]+$"), 0).otherwise(4)

    def replaced(long: Column) -> Column:
        letters = F.translate(long, "0123456789", "abcdefabcd")
        digits = F.translate(long, "abcdef", "012345")
        return F.array_join(F.transform(F.split(value, ""), lambda c, i: (
            F.when(i < stays, c).when(c.rlike("[0-9]"), F.substr(digits, i % 128 + 1, F.lit(1)))
            .when(c.rlike("[A-Z]"), F.upper(F.substr(letters, i % 128 + 1, F.lit(1))))
            .when(c.rlike("[a-z]"), F.substr(letters, i % 128 + 1, F.lit(1))).otherwise(c))), "")

    return _bound(F.concat(stream, F.sha2(stream, 256)), replaced)


def _digits(value: Column, stream: Column) -> Column:
    """Digits replaced by their order among digits, so that spacing does not matter; the first stays."""
    digits = F.translate(stream, "abcdef", "012345")
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9]"), _bound(
        F.length(F.regexp_replace(F.substr(value, F.lit(1), i), r"\D", "")),
        lambda before: F.when(before > 0, F.substr(digits, before + 1, F.lit(1))).otherwise(c))).otherwise(c)), "")


def _new_value(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """What replaces a detected ``value`` other than a person."""

    def made(own: Column) -> Column:
        octets = [(_nibble(own, i) * 16 + _nibble(own, i + 1)).cast("string") for i in (1, 3, 5)]
        new = (F.when(kind == "email", F.concat(F.translate(F.substring(own, 1, 12), "0123456789", "ghijklmnop"),
                                                F.lit("@example.org")))
               .when(kind == "address", F.concat_ws(".", F.lit("10"), *octets))
               .when(kind.isin("secret", "account"), _same_shape(value, own)).otherwise(_digits(value, own)))
        more = F.substr(F.translate(own, "abcdef", "012345"), F.lit(9), attempt - SAME_FORMAT)
        return F.when(attempt > SAME_FORMAT, F.concat(new, F.when(kind == "address", ":").otherwise(""), more)).otherwise(new)

    return _bound(_stream(key, F.concat(kind, F.lit(":"), _plain(kind, value)), attempt), made)


def surrogate(value: Column, key: str, attempt: Callable[[Column], Column]) -> Column:
    """What replaces a detected ``value``; ``attempt`` gives the attempt that an identity has come to."""

    def person() -> Column:
        words, title = _names(value), F.regexp_extract(value, f"^{TITLES}", 0)
        female = title.rlike(rf"(?<!\p{{L}})(?:{FEMALE})(?!\p{{L}})") | (
            ~title.rlike(rf"(?<!\p{{L}})(?:{MALE})(?!\p{{L}})") & F.get(words, F.lit(0)).rlike(f"^(?:{WOMEN})(?:-|$)"))

        def renamed(word: Column, i: Column) -> Column:
            initial = F.concat(F.upper(F.substring(_stem(word, key, F.lit(0)), 1, 1)), F.lit("."))
            return F.when(word.endswith("."), initial).otherwise(
                _name(word, key, attempt(_name_identity(word)), female, i == F.size(words) - 1))

        return F.concat(title, F.array_join(F.transform(words, renamed), " "))

    return _bound(_kind(value), lambda kind: F.when(kind == "person", person()).otherwise(
        _new_value(kind, value, key, attempt(F.concat(kind, F.lit(":"), _plain(kind, value))))))


def _found() -> Column:
    return F.regexp_extract_all(F.col("text"), F.lit(PERSONAL), F.lit(0))


def settle_collisions(values: DataFrame, key: str) -> DataFrame:
    """``(identity, attempt)`` for the values whose first surrogate is taken.

    ``values (value)`` are the detected ones.  Of those that share a surrogate
    the first keeps it; the others, and any whose surrogate is itself a value
    in the corpus, try again until all differ.
    """
    known = (values.select(F.inline(_parts(F.col("value")))).groupBy("identity")
             .agg(F.min("value").alias("value")).withColumn("attempt", F.lit(0)).checkpoint())
    kind = F.substring_index("identity", ":", 1)
    new = F.concat(kind, F.lit(":"), F.when(kind == "name", _stem(F.col("value"), key, F.col("attempt"))).otherwise(
        _plain(kind, _new_value(kind, F.col("value"), key, F.col("attempt")))))
    stem = F.regexp_replace("identity", f"^(name:.*?)(?:{ENDINGS})$", "$1")
    while True:
        taken = known.select(stem.alias("_new")).distinct().withColumn("_real", F.lit(True))
        order = Window.partitionBy("_new").orderBy("attempt", "identity")
        tried = (known.withColumn("_new", new).join(taken, "_new", "left")
                 .withColumn("_again", F.col("_real").isNotNull() | (F.row_number().over(order) > 1)).checkpoint())
        if not tried.where("_again").limit(1).count():
            return known.where("attempt > 0").select("identity", "attempt")
        known = tried.select("identity", "value", (F.col("attempt") + F.col("_again").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, counted: bool = True) -> DataFrame:
    """``docs (text, ...)`` with surrogates in ``text`` and, if ``counted``, their number as ``n_replaced``.

    The count includes names that stand alone, a full name as one; it takes the
    place of a column of that name.  Other columns and texts without personal
    data stay as they are; a null text stays null with a count of 0.  Equal
    texts get equal surrogates.  An empty table stays empty.
    """
    spark = docs.sparkSession
    ensure_lineage_checkpoints(spark)
    columns = docs.columns
    docs = docs.select(F.struct("*").alias("_row"), F.col("text").cast("string").alias("text"))
    values = docs.select(F.explode(F.array_distinct(_found())).alias("value")).distinct()
    moved = settle_collisions(values, key)
    attempts = F.lit(None).cast("map<string,int>")
    if moved.limit(1).count():
        affected = (docs.select(F.md5("text").alias("_text"), F.explode(F.array_distinct(_found())).alias("value"))
                    .select("_text", F.inline(_parts(F.col("value")))).select("_text", "identity").distinct()
                    .join(moved, "identity").groupBy("_text")
                    .agg(F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("_attempts"))
                    .checkpoint())
        small = affected.count() <= MOST_SENT
        docs = (docs.withColumn("_text", F.md5("text"))
                .join(F.broadcast(affected) if small else affected, "_text", "left").drop("_text"))
        attempts = F.col("_attempts")

    def replaced(value: Column) -> Column:
        return surrogate(value, key, lambda identity: F.coalesce(F.element_at(attempts, identity), F.lit(0)))

    def renamed(mention: Column) -> Column:
        def new_name(word: Column) -> Column:
            new = F.get("_new_names", (F.array_position("_names", F.lower(word)) - 1).cast("int"))
            return F.coalesce(F.when(word == F.upper(word), F.upper(new)).otherwise(F.initcap(new)), word)

        return F.array_join(F.transform(F.split(mention, " "), new_name), " ")

    def without_names(plain: Column) -> Column:
        return F.array_join(F.flatten(F.zip_with(
            F.split(plain, MENTION), F.regexp_extract_all(plain, F.lit(MENTION), F.lit(0)),
            lambda other, mention: F.array(other, F.coalesce(renamed(mention), F.lit(""))))), "")

    docs = docs.withColumn("_found", _found())
    docs = docs.withColumn("_new", F.transform("_found", replaced)).withColumn("_between", F.split("text", PERSONAL))
    persons = F.filter(F.arrays_zip("_found", "_new"), lambda pair: pair["_found"].rlike(f"^(?:{PERSON})$"))
    docs = docs.withColumn("_persons", F.when(F.size("_found") > 0, persons))
    docs = docs.withColumns({
        "_names": F.flatten(F.transform("_persons", lambda pair: F.transform(_names(pair["_found"]), F.lower))),
        "_new_names": F.flatten(F.transform("_persons", lambda pair: _names(pair["_new"])))})
    named = F.size("_new_names") > 0
    mentions = F.flatten(F.transform("_between", lambda plain: F.regexp_extract_all(plain, F.lit(MENTION), F.lit(0))))
    n_mentions = F.when(named, F.size(F.filter(mentions, lambda mention: F.arrays_overlap(
        F.split(F.lower(mention), " "), "_names")))).otherwise(0)
    between = F.when(named, F.transform("_between", without_names)).otherwise(F.col("_between"))
    text = F.array_join(F.flatten(F.zip_with(between, "_new", lambda plain, new: F.array(
        plain, F.coalesce(new, F.lit(""))))), "")
    some = F.size("_found") > 0
    kept = [F.when(some, text).otherwise(F.col("text")).alias(name) if name == "text" else F.col("_row")[name].alias(name)
            for name in columns if not (counted and name == "n_replaced")]
    return docs.select(*kept, *[F.when(some, F.size("_found") + n_mentions).otherwise(0).alias("n_replaced")] * counted)
