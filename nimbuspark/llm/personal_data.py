"""Find and remove personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Each value found is a protected entity.  A word anywhere in its
texts discloses it when the corpus shows that the word tells much about the
entity: with the probabilities of meeting each in a text,

    PMI(entity, word) = log p(entity, word) / (p(entity) p(word))
    information(entity) = -log p(entity)

the ratio of the two is 1 when the word occurs in no text without the entity,
and 0 when they are independent.  Words above a first threshold are
generalised, above a second one removed, wherever they stand in the corpus.
One shared text proves nothing, so a word counts only when it accompanies the
entity in several different contexts; copies of a text are one context.

Everything is Spark SQL.  The corpus is read for the entities, for the words of
the texts that share one, for how many texts hold each suspected word, and for
the places of the words that disclose.

Odd input: a NULL text counts as empty and has no spans; repeated rows each
get their row; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbuspark.llm.common import identity, stored, unused_name
from nimbuspark.operators.lookups import sized_broadcast

# The forms found, in the order in which spans with equal starts are listed.
# Possessive quantifiers and the look-behinds change no match; they keep the
# search linear, and free of recursion, in texts of any length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
IP_WITH_VALID_PARTS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"

#: Characters before and after an entity that tell its contexts apart.
CONTEXT_CHARS = 80
#: Different contexts that a word must share with an entity.
MIN_CONTEXTS = 3
#: Share of the entity's information from which a word is generalised, or removed.
GENERALISE_FROM, REMOVE_FROM = 0.6, 0.9

#: Letters of the shortest word that can disclose an entity.
MIN_LETTERS = 3

#: Control characters: what is put around matches, and what stands in for it
#: where a text has it already.  No pattern takes either.
MARK, OTHER_MARK = "\x01", "\x02"
#: Matches whose lengths are added up together.
SUMMED_TOGETHER = 512


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match has the digits that its kind needs."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(IP_WITH_VALID_PARTS),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def with_matches(df: DataFrame, text: str, patterns: dict[str, Column]) -> DataFrame:
    """``df`` with an array column for each pattern: all its matches with their
    positions (code points, end exclusive) and the text on both sides.

    Marks are put around the matches and the text is split at the marks, so
    that matches alternate with the pieces between them and positions are sums
    of lengths.  (``regexp_extract_all`` copies the text for every match.)
    """
    unmarked = F.translate(text, MARK, OTHER_MARK)
    parts = {name: F.split(F.regexp_replace(unmarked, F.concat(F.lit("("), pattern, F.lit(")")), F.lit(f"{MARK}$1{MARK}")), MARK, -1)
             for name, pattern in patterns.items()}
    marked = df.withColumns({f"{name}_parts": split for name, split in parts.items()})
    marked = marked.withColumns({f"{name}_values": F.filter(f"{name}_parts", lambda _, i: i % 2 == 1) for name in patterns})
    marked = marked.withColumns({f"{name}_pieces": F.filter(f"{name}_parts", lambda _, i: i % 2 == 0) for name in patterns})
    marked = marked.withColumns({f"{name}_steps": F.zip_with(
        f"{name}_values", F.slice(f"{name}_pieces", F.lit(1), F.size(f"{name}_values")), lambda value, piece: F.length(value) + F.length(piece))
        for name in patterns})
    return marked.select(*df.columns, *(
        _located(F.col(f"{name}_values"), F.col(f"{name}_pieces"), _running_sums(F.col(f"{name}_steps"))).alias(name) for name in patterns))


def _running_sums(numbers: Column) -> Column:
    """The sum of an array's numbers up to each of them.

    Arrays grow by copying, so sums are built for short stretches first and
    then moved by the sums of the stretches before.
    """
    def sums(items: Column, value) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(items, F.struct(F.lit(0).alias("total"), none.alias("sums")), lambda state, item: F.struct(
            (state["total"] + value(item)).alias("total"), F.concat(state["sums"], F.array(state["total"] + value(item))).alias("sums")),
            lambda state: state["sums"])

    firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(SUMMED_TOGETHER))
    stretches = F.transform(firsts, lambda first: sums(F.slice(numbers, first, F.lit(SUMMED_TOGETHER)), lambda n: n))

    def total(stretch: Column) -> Column:
        return F.coalesce(F.try_element_at(stretch, F.lit(-1)), F.lit(0))

    return F.flatten(F.zip_with(stretches, sums(stretches, total), lambda stretch, end: F.transform(
        stretch, lambda n: n + end - total(stretch))))


def _located(values: Column, pieces: Column, ends: Column) -> Column:
    before = F.zip_with(values, F.slice(pieces, F.lit(1), F.size(values)), lambda value, piece: F.struct(
        value.alias("value"), F.right(piece, F.lit(CONTEXT_CHARS)).alias("before")))
    around = F.zip_with(before, F.slice(pieces, F.lit(2), F.size(values)), lambda match, piece: F.struct(
        match["value"].alias("value"), match["before"].alias("before"),
        F.left(piece, F.lit(CONTEXT_CHARS)).alias("after")))

    return F.zip_with(around, ends, lambda match, end: F.struct(
        (end - F.length(match["value"])).alias("start"), end.alias("end"), match["value"].alias("value"),
        match["before"].alias("before"), match["after"].alias("after")))


def entities(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``identity`` and ``spans``,
    the valid matches of all kinds in order."""
    body = F.coalesce(docs[text], F.lit(""))
    found = with_matches(docs.select(docs[doc_id].alias("doc_id"), identity(docs[doc_id], body).alias("identity"), body.alias("body")),
                         "body", {kind: F.lit(pattern) for kind, pattern in PATTERNS.items()})

    def valid_spans(i: int, kind: str) -> Column:
        return F.transform(F.filter(kind, lambda m: is_valid(kind, m["value"])), lambda m: F.struct(
            m["start"].alias("start"), F.lit(i).alias("kind"), m["end"].alias("end"), m["value"].alias("value"),
            m["before"].alias("before"), m["after"].alias("after")))

    spans = [valid_spans(i, kind) for i, kind in enumerate(PATTERNS)]
    return found.select("doc_id", "identity", F.sort_array(F.concat(*spans)).alias("spans"))


def spellings(text: Column) -> Column:
    """The distinct words of a text as they are written, without those inside e-mail addresses."""
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.filter(F.array_distinct(F.split(outside, r"[^\p{L}]+", -1)), lambda word: F.length(word) >= MIN_LETTERS)


def words_of(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(spellings(text), F.lower))


def shared_entities(found: DataFrame) -> DataFrame:
    """The texts of every entity that occurs in several contexts: ``identity``,
    ``entity``, ``context`` (a hash of the text around it) and ``n_entity``,
    the number of rows that hold it, like all counts here, so that repeated
    rows do not shift them.  No word can disclose the other entities."""
    def entity(span: Column) -> Column:
        return F.xxhash64(span["kind"], F.lower(span["value"]))

    once = F.array_distinct(F.transform("spans", entity))
    rows = found.select("identity", F.explode(once).alias("entity"), F.lit(None).cast("long").alias("context"), F.lit(1).alias("row"))
    places = found.select("identity", F.explode("spans").alias("span")).select(
        "identity", entity(F.col("span")).alias("entity"), F.xxhash64("span.before", "span.after").alias("context"), F.lit(0).alias("row"))
    held = rows.unionByName(places).groupBy("identity", "entity").agg(F.min("context").alias("context"), F.sum("row").alias("rows"))
    held = stored(held, "entity-texts")
    of_entity = held.groupBy("entity").agg(F.sum("rows").alias("n_entity"), F.count_distinct("context").alias("contexts"))
    several = stored(of_entity.where(F.col("contexts") >= MIN_CONTEXTS).drop("contexts"), "shared-entities")
    return held.join(sized_broadcast(several), "entity")


def disclosures(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words that disclose an entity: ``word`` and ``share``, the largest part
    of an entity's information that the word gives away."""
    held = stored(shared_entities(found), "shared-entity-texts")
    texts = docs.select(identity(docs[doc_id], docs[text]).alias("identity"), docs[text].alias("body"))
    texts = texts.join(sized_broadcast(held.select("identity").distinct()), "identity", "left_semi")
    texts = texts.select("identity", words_of(F.col("body")).alias("words")).dropDuplicates(["identity"])
    together = held.join(texts, "identity").select("entity", "n_entity", "context", "rows", F.explode("words").alias("word"))
    together = together.groupBy("entity", "n_entity", "word", "context").agg(F.sum("rows").alias("n"))
    together = together.groupBy("entity", "n_entity", "word").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("n_both"))
    suspects = stored(together.where(F.col("contexts") >= MIN_CONTEXTS), "suspects")
    wanted = sized_broadcast(stored(suspects.select("word").distinct(), "suspected-words"))
    words = docs.select(F.explode(words_of(docs[text])).alias("word"))
    of_word = words.join(wanted, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    n = F.lit(docs.count())
    information = F.log(n / F.col("n_entity"))
    shared = F.log(n * F.col("n_both") / (F.col("n_entity") * F.col("n_word")))
    return (
        suspects.join(sized_broadcast(stored(of_word, "word-texts")), "word")
        .select("word", F.when(information > 0, shared / information).alias("share"))
        .where(F.col("share") >= GENERALISE_FROM)
        .groupBy("word").agg(F.max("share").alias("share"))
    )


def occurrences(docs: DataFrame, telling: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place of the words of ``telling`` in the texts that hold one:
    ``identity`` and ``added``, an array of spans."""
    texts = docs.select(identity(docs[doc_id], docs[text]).alias("identity"), docs[text].alias("body"))
    written = texts.select("identity", F.explode(spellings(F.col("body"))).alias("written"))
    written = written.join(sized_broadcast(telling), F.lower("written") == F.col("word"))
    removed = F.col("share") >= REMOVE_FROM
    written = stored(written.groupBy("identity").agg(
        F.collect_set(F.when(removed, F.col("written"))).alias("removed"),
        F.collect_set(F.when(~removed, F.col("written"))).alias("generalised")), "telling-words")

    def any_of(words: str) -> Column:
        listed = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
        return F.when(F.size(words) > 0, listed).otherwise(F.lit("(?!)"))

    def spans(matches: str, removed: bool) -> Column:
        return F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), m["end"].alias("end"), F.lit(removed).alias("removed")))

    # Rows hold all such words of a text, so their number says little about their size: left to a shuffle.
    texts = texts.join(written, "identity").dropDuplicates(["identity"])
    placed = with_matches(texts, "body", {"to_remove": any_of("removed"), "to_generalise": any_of("generalised")})
    return placed.select("identity", F.concat(spans("to_remove", True), spans("to_generalise", False)).alias("added"))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``identity`` and ``spans``, an array
    of ``start``, ``kind`` (index in :data:`KINDS`), ``end`` and ``removed``,
    which tells words to remove from those to generalise."""
    found = stored(entities(docs, doc_id, text), "entities")
    telling = stored(disclosures(docs, found, doc_id, text), "disclosures")
    added = occurrences(docs, telling, doc_id, text)
    base = F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"], F.lit(False).alias("removed")))
    # Words inside an e-mail address go with it.
    apart = F.filter("added", lambda a: ~F.exists("spans", lambda s: (s["start"] < a["end"]) & (a["start"] < s["end"])))
    both = F.sort_array(F.concat(base, F.coalesce(apart, F.array().cast(added.schema["added"].dataType))))
    return found.join(added, "identity", "left").select("doc_id", "identity", both.alias("spans"))


def without_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every entity replaced by its kind, like ``[email]``, and
    disclosing words replaced by ``[term]`` or removed."""
    key, spans, apart = (unused_name(docs, n) for n in ("_identity", "_spans", "_apart"))
    found = personal_data(docs, doc_id, text).where(F.size("spans") > 0).select(
        F.col("identity").alias(key), F.col("spans").alias(spans)).dropDuplicates([key])
    marked = docs.withColumn(key, identity(docs[doc_id], docs[text])).join(found, key, "left")

    def merge(done: Column, span: Column) -> Column:
        """Spans that overlap the last one extend it."""
        last = F.element_at(done, -1)
        longer = F.struct(last["start"], last["kind"], F.greatest(last["end"], span["end"]).alias("end"), last["removed"])
        return F.when((F.size(done) > 0) & (span["start"] < F.try_element_at(done, F.lit(-1))["end"]),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    kind = found.schema[spans].dataType
    marked = marked.withColumn(apart, F.aggregate(F.coalesce(spans, F.array().cast(kind)), F.array().cast(kind), merge))
    labels = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))

    def replaced(span: Column, i: Column) -> Column:
        since = F.when(i > 0, F.get(apart, i - 1)["end"]).otherwise(0)
        return F.concat(F.substring(text, since + 1, span["start"] - since),
                        F.when(span["removed"], "").otherwise(F.get(labels, span["kind"])))

    rest = F.substring(text, F.element_at(apart, -1)["end"] + 1, F.length(text))
    clean = F.when(F.size(apart) > 0, F.concat(F.array_join(F.transform(apart, replaced), ""), rest)).otherwise(F.col(text))
    return marked.withColumn(text, clean).select(*docs.columns)


def span_digest(found: DataFrame) -> DataFrame:
    """Counts, digest of the spans found by form, and all spans as text."""
    names = F.array(*(F.lit(kind) for kind in KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(i: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")

    by_form = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
