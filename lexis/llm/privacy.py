"""Find and remove personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
A word can reveal such a value too: if it stands in several texts with the
value and hardly ever anywhere else, whoever reads the word can tell the value.
The corpus shows how strongly: the pointwise mutual information of word and
value, over the information of the value itself, is 1 when the word always
gives the value away and 0 when it says nothing.  Words above a threshold are
removed wherever they stand.  Names out of an e-mail address have a lower
threshold, in the texts with that address.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.common import Scratch
from lexis.session import broadcast_small
from lexis.sources.tables import table

#: What an address or number looks like, by kind.  Each pattern gives the
#: leftmost matches that do not overlap.  Lookbehinds and possessive repeats
#: only keep long runs of letters or digits from being tried at every character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this character needs no search.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

#: Different texts that must show a word and a value together before the word can give the value away.
SUPPORT = 3
#: Share of a value's information above which a word discloses it.
DISCLOSED = 0.8
#: The same for a name that is part of an e-mail address and stands in the text with it.
OWN_DISCLOSED = 0.5
#: What words are made of.
LETTERS = r"\p{L}\p{M}\p{N}"
#: Scripts that set no spaces between words.  There, every run of so many letters counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
RUNS = (2, 3, 4)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    numbers = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def is_personal(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is a possible value."""
    if kind == "ip":
        # Leading zeros aside, at most three digits and at most 255.
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(r"^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _matched(text: Column, pattern: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of the texts between all matches of a pattern and of the matches.

    The two stand in an array of one item, so that they are worked out once
    and not again wherever ``use`` names them.
    """
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"))
    return F.get(F.transform(F.array(parts), lambda p: use(p["gaps"], p["hits"])), F.lit(0))


def _located(gaps: Column, hits: Column, kind: str) -> Column:
    """Spans (kind, start, end, value) of matches, from the text between them.

    The leftmost matches and the gaps around them make up the text, so a
    match starts where the earlier gaps and matches end.
    """
    def length(parts: Column, n: Column) -> Column:
        return F.aggregate(F.slice(parts, F.lit(1), n), F.lit(0).cast("long"), lambda s, p: s + F.length(p))

    return F.transform(hits, lambda hit, i: F.struct(
        F.lit(kind).alias("kind"), (length(gaps, i + 1) + length(hits, i)).alias("start"),
        (length(gaps, i + 1) + length(hits, i + 1)).alias("end"), hit.alias("value")))


NO_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def find_personal(text: Column, kind: str) -> Column:
    """All values of one kind in a text, in order, as spans in code points."""
    pattern = PATTERNS[kind]
    spans = F.filter(_matched(text, F.lit(pattern), lambda gaps, hits: _located(gaps, hits, kind)), lambda s: is_personal(kind, s["value"]))
    hint = text.contains(HINTS[kind]) if HINTS[kind] else F.lit(True)
    return F.coalesce(F.when(hint & text.rlike(pattern), spans), F.array().cast(NO_SPANS))


def find_terms(text: Column, terms: Column) -> Column:
    """Every place where one of the array ``terms`` (plain words) stands in a text."""
    def any_of(words: Column, around: str) -> Column:
        longest = F.transform(F.reverse(F.array_sort(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))), lambda w: w["w"])
        return F.when(F.size(words) > 0, F.format_string(around, F.array_join(longest, "|")))

    run = f"^{UNSPACED}+$"
    pattern = F.concat(F.lit("(?iu)"), F.concat_ws(
        "|", any_of(F.filter(terms, lambda w: ~w.rlike(run)), f"(?<![{LETTERS}])(?:%s)(?![{LETTERS}])"), any_of(F.filter(terms, lambda w: w.rlike(run)), "(?:%s)")))
    spans = _matched(text, pattern, lambda gaps, hits: _located(gaps, hits, "term"))
    return F.coalesce(F.when(F.size(terms) > 0, spans), F.array().cast(NO_SPANS))


def replace_spans(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with ``label`` of its kind in place of each span; spans that overlap get one label."""
    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), F.concat(done["out"], gap, label(s["kind"])).alias("out"))).otherwise(
            F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out")))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("last"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))


def words_of(text: Column) -> Column:
    """The different words of a text in lower case."""
    text = F.lower(text)
    runs = F.concat(*(F.regexp_extract_all(text, F.lit(f"(?=({UNSPACED}{{{n}}}))"), F.lit(1)) for n in RUNS))
    words = F.split(text, f"[^{LETTERS}]+")
    return F.filter(F.array_distinct(F.when(text.rlike(UNSPACED), F.concat(words, runs)).otherwise(words)), lambda w: w != "")


def disclosing_terms(found: DataFrame, texts: DataFrame, support: int = SUPPORT, threshold: float = DISCLOSED, own: float = OWN_DISCLOSED) -> DataFrame:
    """(key, terms): the words to remove from each text because they give a value away.

    ``texts`` has (key, text), where key stands for a text, so copies count
    once; ``found`` has (key, text, spans) of the texts with personal data.
    Only words outside personal data count.

    * A word that passes ``threshold`` is removed from every text.  It must stand
      in at least ``support`` different texts with the value: any two letters
      share rare words by chance.
    * A name out of an e-mail address needs no such proof, so a single text is
      enough.  If it passes ``own``, it is removed from the texts with the address.
    """
    scratch = Scratch(found.sparkSession, "disclosed")
    total = texts.agg(F.countDistinct("key")).first()[0]
    sights = found.select("key", F.explode("spans.value").alias("value")).distinct()
    # Values of the same texts share their words, so they are counted as one.
    values = scratch.save(sights.groupBy("value").agg(F.count("*").alias("n_value"), F.bit_xor("key").alias("among")), "values")
    often = values.where(F.col("n_value") >= support)
    held = scratch.save(sights.join(broadcast_small(often), "value").select("key", "n_value", "among").distinct(), "held")

    # A word in more texts than this passes for no value, even if it stands in every text with it.
    most = F.col("n_value") * F.pow(total / F.col("n_value"), F.lit(1 - threshold)) * (1 + 1e-9)
    words = scratch.save(
        found.select("key", F.explode(words_of(replace_spans(F.col("text"), F.col("spans"), lambda kind: F.lit(" ")))).alias("term")).distinct(), "words")
    rare = words.join(broadcast_small(held.select("key").distinct()), "key", "left_semi") \
        .groupBy("term").agg(F.count("*").alias("n_here")).where(F.col("n_here") >= support)
    rare = rare.join(F.broadcast(often.agg(F.max(most).alias("most"))), F.col("n_here") <= F.col("most")).drop("most")
    together = (held.join(words.join(rare, "term"), "key").where(F.col("n_here") <= most)
                .groupBy("n_value", "among", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= support))

    names = F.regexp_extract_all(F.lower(F.substring_index("value", "@", 1)), F.lit("([a-z]{2,})"), F.lit(1))
    named = sights.where(F.col("value").contains("@")).select("key", "value", F.explode(F.array_distinct(names)).alias("term"))
    named = scratch.save(named.join(words, ["key", "term"]).join(values, "value"), "named")
    pairs = together.withColumn("least", F.lit(threshold)).unionByName(
        named.groupBy("n_value", "among", "value", "term").agg(F.count("*").alias("n_both")).drop("value").withColumn("least", F.lit(own)))

    def disclosed(pairs: DataFrame, places: DataFrame) -> DataFrame:
        """The pairs whose word gives the value away, going by the texts of ``places`` (key, term)."""
        shared = F.log(F.col("n_both") * total / (F.col("n_value") * F.col("n_term")))
        counted = places.groupBy("term").agg(F.count("*").alias("n_term"))
        return pairs.join(counted, "term").where(shared >= F.col("least") * F.log(total / F.col("n_value")) - 1e-9).drop("n_term")

    def places_of(pairs: DataFrame, rows: DataFrame) -> DataFrame:
        """The (key, term) of ``rows`` whose word is one of the pairs'."""
        return rows.join(broadcast_small(pairs.select("term").distinct()), "term", "left_semi").distinct()

    # More texts only make a word more common.  So words that are too common in
    # the texts with personal data are settled first, then those that are too
    # common in an eighth of all texts, and few are left to look for in all.
    everything = texts.select("key", F.explode(words_of(F.col("text"))).alias("term"))
    part = texts.where(F.pmod("key", F.lit(8)) == 0).select("key", F.explode(words_of(F.col("text"))).alias("term"))
    pairs = scratch.save(disclosed(scratch.save(pairs, "pairs"), words), "likely")
    pairs = scratch.save(disclosed(pairs, places_of(pairs, words.select("key", "term").union(part))), "likelier")
    places = scratch.save(places_of(pairs, everything).select("key", "term"), "places")
    told = scratch.save(disclosed(pairs, places), "told")
    everywhere = places.join(told.where(F.col("least") == threshold).select("term").distinct(), "term", "left_semi").select("key", "term")
    beside = named.join(told.where(F.col("least") == own), ["n_value", "among", "term"], "left_semi").select("key", "term")
    return everywhere.union(beside).groupBy("key").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_disclosures(scratch: Scratch, docs: DataFrame) -> DataFrame:
    """Add ``spans`` (personal data by kind, then place) and ``term_spans`` to rows with ``text``.

    Null texts count as empty.  Rows that repeat are treated alike.  Columns of
    these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = scratch.save(docs.drop("spans", "term_spans", "_key", "_terms").withColumn("_key", F.xxhash64(text))
                         .withColumn("spans", F.concat(*(find_personal(text, kind) for kind in PATTERNS))), "personal")
    texts = found.select(F.col("_key").alias("key"), text.alias("text"), "spans")
    terms = scratch.save(disclosing_terms(texts.where(F.size("spans") > 0), texts.drop("spans")), "terms")
    return (found.join(broadcast_small(terms.select(F.col("key").alias("_key"), F.col("terms").alias("_terms"))), "_key", "left")
            .withColumn("term_spans", find_terms(text, F.col("_terms"))).drop("_terms", "_key"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document holds of each kind, and where; words that give a value away come last."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_disclosures(Scratch(spark, "privacy"), docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(written(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
                        written(F.concat("spans", "term_spans")).alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with labels in place of personal data and of the words that give it away.

    All rows stay, with the columns that they had; n_chars follows the text.
    """
    own = [F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)]
    found = find_disclosures(Scratch(docs.sparkSession, "privacy"), docs.select("text", *own))
    # All places come from the text as it was: a label put in first could break up the value around it.
    text = replace_spans(F.col("text"), F.concat("spans", "term_spans"), lambda kind: F.when(kind == "term", "<WORD>").otherwise(F.concat(F.lit("<"), F.upper(kind), F.lit(">"))))
    changed = F.size("spans") + F.size("term_spans") > 0
    found = found.withColumn("_clean", F.when(changed, text).otherwise(F.col("text")))
    new = {"text": F.col("_clean"), "n_chars": F.when(changed, F.length("_clean").cast("long"))}
    columns = [F.col(f"_{i}") for i in range(len(docs.columns))]
    return found.select(*(
        (new["text"] if c == "text" else F.coalesce(new["n_chars"], columns[i]) if c == "n_chars" else columns[i]).alias(c)
        for i, c in enumerate(docs.columns)))
