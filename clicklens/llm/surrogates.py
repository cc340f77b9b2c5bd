"""Replacing personal data and secrets by consistent surrogates, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.storage import stored
from clicklens.workspace import unique_name

# Kinds of entities in the order they are tried.  Titles in names tell the gender.
MALE, FEMALE = r"Mr|Sir|Herrn?|Monsieur|Señor|Sr|господин", r"Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Sra|госпожа"
TITLES = f"{MALE}|{FEMALE}|Dr|Prof"
INITIALS = "".join(sorted({title[0] for title in TITLES.split("|")}))
# Phone numbers that end in pairs, as in France or Spain, of nine digits after the country code or the leading 0.
PAIRS = (r"(?<![\d.])(?:(?=\+(?:[ .()-]*\d){10,13}(?![ .-]?\d))\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,3}(?:[ .-]\d{2,3}){1,2}"
         r"|(?=0(?:[ .-]?\d){9}(?![ .-]?\d))0\d{1,3}(?:[ .-]\d{2,3}){1,2}"
         r"|(?=[6-9](?:[ .-]?\d){8}(?![ .-]?\d))[6-9]\d{1,2}[ .-]\d{2,3})(?:[ .-]\d{2}){2}(?!\d)")
KINDS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}][\p{L}\p{N}.-]*\.\p{L}{2,}",
    "secret": r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\w*\s*[=:]\s*[\"']?)[^\s\"']{6,}",
    "key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\b(?:ghp|gho|xoxb|xoxp|sk)[_-][A-Za-z0-9_-]{16,}|\b[0-9a-f]{32,64}\b",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])",
    "number": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
    "phone": PAIRS + r"|(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{8,14}(?!\d)",
    "name": rf"\b(?=[{INITIALS}])(?:{TITLES})\.? (?:\p{{Lu}}\.? ){{0,3}}\p{{Lu}}[\p{{L}}'’-]+(?: \p{{Lu}}[\p{{L}}'’-]+)?",
}
# Entities begin where a word does, which spares a try at every letter.  Most texts hold none
# of the signs of one, and the short patterns pass over them quickly.
ANY = rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(f'(?:{p})' for p in KINDS.values())})"
WORD = r"(?<![\p{L}\p{N}_])\p{Lu}[\p{L}-]+(?:['’]\p{L}{2,})*+|(?<![\p{L}\p{N}_])\p{Lu}['’]\p{L}{2,}"
SIGNS = r"[@\d=:]", rf"\b(?=[{INITIALS}])(?:{TITLES})\.? \p{{Lu}}"
LATIN = ("ba be bo da de do fa fe fo ga ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to va ve vo za".split(),
         ("n", "na"))
CYRILLIC = ("ба ва га да за ка ла ма на па ра са та бо во го до зо ко ло мо но по ро со то".split(),
            ("в", "ва"))
ROUNDS = 60


def whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def luhn_sum(digits: Column) -> Column:
    """Double every second digit from the right, and add up all digits."""
    parts = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(parts, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x))


def kind_of(entity: Column) -> Column:
    """The first kind whose pattern fits; long numbers without a valid check digit are no cards."""
    kind = F.coalesce(*[F.when(entity.rlike(whole(p)), F.lit(k)) for k, p in KINDS.items()])
    return F.when((kind == "card") & (luhn_sum(F.regexp_replace(entity, r"\D", "")) % 10 != 0), None).otherwise(kind)


def identity(kind: Column, entity: Column) -> Column:
    """What all spellings of one entity share: a phone's last ten digits, say, or lower-case letters."""
    digits = F.regexp_replace(entity, r"\D", "")
    return (F.when((kind == "phone") & entity.rlike(whole(PAIRS)), F.substring(digits, -9, 9)).when(kind == "phone", F.substring(digits, -10, 10)).when(kind.isin("card", "number"), digits)
            .when(kind == "secret", F.regexp_extract(entity, r"[^\s\"'=:]+$", 0))
            .when(kind.isin("email", "name"), F.lower(F.regexp_replace(entity, r"\.? ", " "))).otherwise(entity))


def letters(text: Column, seed: Column) -> Column:
    """Exchange every digit for a digit, and every letter for one of its case and script."""
    hexadecimal = text.rlike("^[0-9a-f]{12,}$")

    def other(c: Column, i: Column, seed: Column) -> Column:
        draw = F.xxhash64(seed, i)
        one = lambda first, n: F.char(F.ascii(F.lit(first)) + F.pmod(draw, F.lit(n)))
        wide = lambda alphabet: F.substring(F.lit(alphabet), F.pmod(draw, F.lit(len(alphabet))).cast("int") + 1, F.lit(1))
        return (F.when(c.rlike("[0-9]"), one("0", 10)).when(c.rlike("[a-z]"), F.when(hexadecimal, one("a", 6)).otherwise(one("a", 26))).when(c.rlike("[A-Z]"), one("A", 26))
                .when(c.rlike(r"\p{IsCyrillic}"), wide("".join(chr(x) for x in range(0x430, 0x450))))
                .when(c.rlike(r"\p{IsGreek}"), wide("".join(chr(x) for x in range(0x3B1, 0x3CA) if x != 0x3C2)))
                .when(c.rlike(r"\p{L}"), one("a", 26)).otherwise(c))

    # The array of one hashes the seed once, not for every letter.
    return F.get(F.transform(F.array(seed), lambda s: F.array_join(F.transform(F.split(text, ""), lambda c, i: other(c, i, s)), "")), F.lit(0))


def with_check_digit(digits: Column) -> Column:
    """End a card number on the digit that makes its Luhn sum divisible by ten."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return F.concat(body, F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))


def surrogate_name(name: Column, key: str, attempt: Column) -> Column:
    """Keep the title; build each further word from syllables of its script, ending as its gender does.

    Initials stay single letters.  After every fourth attempt the words grow by a syllable, so names never run out.
    """
    woman = name.rlike(rf"(?i)^(?:{FEMALE})\b")

    def word(w: Column, i: Column) -> Column:
        def made(script) -> Column:
            part = lambda n: F.element_at(F.array(*map(F.lit, script[0])), (F.pmod(F.xxhash64(F.lit(key), w, attempt, n if isinstance(n, Column) else F.lit(n)), F.lit(len(script[0]))) + 1).cast("int"))
            return F.initcap(F.concat(part(0), part(1), part(2), part(3), more(part), F.when(woman, script[1][1]).otherwise(script[1][0])))

        more = lambda part: F.array_join(F.transform(F.slice(F.sequence(F.lit(3), F.floor(attempt / 4) + 3), F.lit(2), F.lit(ROUNDS)), part), "")
        return F.when(i == 0, w).when(F.length(w) == 1, F.upper(letters(w, F.xxhash64(F.lit(key), w, attempt)))).when(w.rlike(r"\p{IsCyrillic}"), made(CYRILLIC)).otherwise(made(LATIN))

    return F.array_join(F.transform(F.split(name, " "), word), " ")


def drawn(kind: Column, known: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an identity: the same key, identity and attempt always give the same one."""
    seed = F.xxhash64(F.lit(key), kind, known, attempt)
    random = letters(known, seed)
    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string"))
    domain = F.regexp_extract(known, r"\.[^.]+$", 0)
    longer = F.concat(F.repeat(F.lit("a"), F.floor(attempt / 4).cast("int")), F.regexp_replace(known, r"\.[^.]+$", ""))
    return (F.when(kind == "email", F.concat(letters(longer, seed), domain))
            .when(kind == "card", with_check_digit(F.concat(F.substring(known, 1, 1), F.substring(random, 2, 30))))
            .when(kind == "address", F.array_join(octets, ".")).when(kind == "key", F.concat(F.substring(known, 1, 4), F.substring(random, 5, 99)))
            .when(kind == "name", surrogate_name(known, key, attempt)).otherwise(random))


def poured(kind: Column, entity: Column, surrogate: Column) -> Column:
    """Write a surrogate in the form of one mention: its separators, its title, its quotes."""
    marks = F.split(entity, "")
    after = lambda i: F.length(F.regexp_replace(F.array_join(F.slice(marks, i + 1, F.size(marks)), ""), r"\D", ""))
    own = lambda i: F.substring(surrogate, F.length(surrogate) - after(i) + 1, F.lit(1))
    digits = F.array_join(F.transform(marks, lambda c, i: F.when(c.rlike(r"\d") & (after(i) <= F.length(surrogate)), own(i)).otherwise(c)), "")
    lead = F.regexp_replace(entity, r"[^\s\"'=:]+$", "")
    title = F.regexp_extract(entity, r"^\S+", 0)
    named = F.array_join(F.zip_with(F.split(entity, " "), F.split(surrogate, " "), lambda a, b: F.when(a.rlike(r"^\p{L}\.$"), F.concat(b, F.lit("."))).otherwise(b)), " ")
    return (F.when(kind.isin("card", "phone", "number"), digits).when(kind == "secret", F.concat(lead, surrogate))
            .when(kind == "name", F.concat(title, F.regexp_replace(named, r"^\S+", ""))).otherwise(surrogate))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each (kind, known), unlike all others and unlike every real entity.

    Entities whose surrogate is taken draw again, names and addresses from ever longer words.  A form
    of fixed length with too few free values keeps what it has after 60 rounds.
    """
    drawing = entities.withColumn("attempt", F.lit(0))
    for _ in range(ROUNDS):
        named = stored(drawing.withColumn("surrogate", drawn(F.col("kind"), F.col("known"), key, F.col("attempt"))), "surrogates")
        same = Window.partitionBy("kind", "surrogate").orderBy("attempt", "known")
        real = entities.select("kind", F.col("known").alias("surrogate"), F.lit(True).alias("real"))
        checked = named.withColumn("nth", F.row_number().over(same)).join(real, ["kind", "surrogate"], "left")
        again = F.col("real").isNotNull() | (F.col("nth") > 1)
        if not checked.where(again).head(1):
            break
        drawing = checked.select("kind", "known", F.when(again, F.col("attempt") + 1).otherwise(F.col("attempt")).alias("attempt"))
    return named.select("kind", "known", "surrogate")


def replace_entities(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace e-mail addresses, numbers, keys, passwords and titled names in all texts.

    An entity gets the same surrogate wherever and however it is written, and different
    entities get different ones.  Where a text names someone with a title, the words of that name
    are replaced in the rest of the text too.  Surrogates keep the entity's form: letter case, script,
    separators, the check digit of cards, the title and gender of names.  They depend on `key`,
    without which they can't be reproduced.

    Returns all rows and columns, with n_replaced (an existing column of that name goes).  Texts
    without entities, nulls and empty texts stay as they are.
    """
    row, mentions, new, names, gaps = (unique_name(n) for n in ("row", "mentions", "new", "names", "gaps"))
    documents = documents.drop("n_replaced")
    has = F.coalesce((F.col(text).rlike(SIGNS[0]) | F.col(text).rlike(SIGNS[1])) & F.col(text).rlike(ANY), F.lit(False))
    found = stored(documents.where(has).withColumn(row, F.monotonically_increasing_id())
                   .withColumn(mentions, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))), "entity-texts")
    each = (found.select(F.col(row).alias("row"), F.posexplode(mentions).alias("at", "entity"))
            .withColumn("kind", kind_of(F.col("entity"))).withColumn("known", identity(F.col("kind"), F.col("entity"))))
    entities = stored(each.where("kind is not null").select("kind", "known").distinct(), "entities")
    changed = each.join(distinct_surrogates(entities, key), ["kind", "known"], "left").select(
        "row", "at", F.coalesce(poured(F.col("kind"), F.col("entity"), F.col("surrogate")), "entity").alias("new"),
        F.when(F.col("kind") == "name", F.col("entity")).alias("name"))
    by_row = changed.groupBy(F.col("row").alias(row)).agg(F.array_sort(F.collect_list(F.struct("at", "new", "name"))).alias(new))
    pairs = F.flatten(F.transform(F.filter(new, lambda x: x["name"].isNotNull()), lambda x: F.zip_with(
        F.split(x["name"], " "), F.split(x["new"], " "), lambda a, b: F.struct(F.regexp_replace(a, "'s?$", "").alias("word"), b.alias("new")))))
    known = found.join(by_row, row).withColumn(names, F.filter(pairs, lambda x: x["word"] != x["new"])).withColumn(gaps, F.split(text, ANY, -1))
    named = lambda word: F.get(F.filter(names, lambda x: x["word"] == word), F.lit(0))["new"]
    renamed = lambda gap: F.array_join(F.zip_with(F.split(gap, WORD, -1), F.regexp_extract_all(gap, F.lit(WORD), F.lit(0)),
                                                  lambda a, b: F.concat(a, F.coalesce(named(b), b, F.lit("")))), "")
    rest = F.when(F.size(names) > 0, F.transform(gaps, renamed)).otherwise(F.col(gaps))
    again = F.when(F.size(names) > 0, F.size(F.filter(F.flatten(F.transform(gaps, lambda gap: F.regexp_extract_all(gap, F.lit(WORD), F.lit(0)))),
                                                      lambda word: named(word).isNotNull()))).otherwise(0)
    pieces = F.zip_with(rest, F.col(new), lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit(""))))
    replaced = known.withColumn("n_replaced", F.size(new) + again).withColumn(text, F.array_join(pieces, "")).drop(row, mentions, new, names, gaps)
    return documents.where(~has).withColumn("n_replaced", F.lit(0)).unionByName(replaced)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return replace_entities(documents, key="corpus")
