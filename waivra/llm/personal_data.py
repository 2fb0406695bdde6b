"""Personal data in texts: what patterns find, and words that give it away.

Patterns find mail and IP addresses, card and phone numbers. Masking those isn't
always enough: a name that stands beside one phone number throughout the corpus
tells a reader which number was masked. How strongly a word reveals a value is
measured by how often the two occur together: the pointwise mutual information of
word and value, as a share of the information that the value itself carries. It is 1
for a word that occurs beside that value alone. Such words are generalised, or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waivra.llm.columns import computed, put_back, set_aside
from waivra.session import new_work_path

#: Kinds of finding in the order in which they are listed, and what replaces them.
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[WORD]", "removed": ""}
_KINDS = list(LABELS)
# Leftmost matches as of the plain patterns, but no run of characters is tried twice:
# a match begins where a run does, or where the last match ended.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPAN = "array<struct<start:int,kind:int,stop:int>>"
_WORD = r"(?<!\S)\p{L}{3,}+(?=[.,;:!?]*+(\s|$))"


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _found(text: Column, pattern: str, kind: int, valid) -> Column:
    """The valid matches of a pattern in ``text`` as (start, kind, stop) in characters.

    Adds up the lengths of the matches and of what lies between them.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        stop = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(part["match"].isNotNull() & valid(part["match"]), F.concat(state["spans"], span.cast(_SPAN)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
                       step, lambda state: state["spans"])


def pattern_spans(text: Column) -> Column:
    """What the patterns find in a text, by start and then by kind; none for a null."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(_SPAN)
    worth = {"email": F.contains(text, F.lit("@"))}
    return F.array_sort(F.concat(*(
        F.when(worth.get(kind, text.rlike("[0-9]")),
               _found(text, pattern, _KINDS.index(kind), lambda match, kind=kind: _valid(kind, match))).otherwise(none)
        for kind, pattern in _PATTERNS.items())))


def _mentions(docs: DataFrame, reach: int) -> DataFrame:
    """One row per value found in ``docs`` (id, version, text, spans), with the words near it."""
    each = docs.where("size(spans) > 0").select("*", F.explode("spans").alias("span"))
    each = each.withColumn("first", F.greatest(F.col("span.start") - reach, F.lit(0)))
    near = F.expr(f"substring(text, first + 1, span.stop - first + {reach})")
    # The window may cut a word at either end: only white space starts and ends one.
    each = computed(each, near=F.concat(F.when(F.col("first") == 0, "").otherwise("|"), near, F.when(
        F.length(near) == F.col("span.stop") - F.col("first") + reach, "|").otherwise("")))
    return (computed(each, words=F.regexp_extract_all("near", F.lit(_WORD), F.lit(0)))
            .select("id", "version", F.expr("xxhash64(span.kind, lower(substring(text, span.start + 1, "
                                            "span.stop - span.start)))").alias("value"),
                    F.xxhash64("near").alias("place"),
                    F.transform("words", F.lower).alias("words")))


def revealing_words(docs: DataFrame, mentions: DataFrame, path: str, general: float, removed: float,
                    support: int) -> DataFrame:
    """Pairs of value and word near it whose share of disclosure reaches ``general``.

    How often a word stands near a value is counted over distinct places, so that copies
    of a text count once. A pair needs ``support`` places: fewer say nothing about a
    habit. How common words and values are is counted over all of ``docs`` (text): a word
    that many texts have reveals little, whatever it stands beside.
    """
    spark = docs.sparkSession
    places = mentions.select("value", "place", F.explode("words").alias("word")).distinct()
    (places.groupBy("value", "word").agg(F.count(F.lit(1)).alias("together")).where(f"together >= {support}")
     .write.parquet(f"{path}/pairs"))
    pairs = spark.read.parquet(f"{path}/pairs")
    values = mentions.join(pairs.select("value").distinct(), "value", "left_semi")
    values = (values.select("value", "place").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("places"))
              .join(values.select("value", "id", "version").distinct().groupBy("value")
                    .agg(F.count(F.lit(1)).alias("of_value")), "value"))
    own = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)), F.lower))
    words = (docs.select(F.explode(own).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("of_word"))
             # Spark would move a semi-join in front of the count, where it has a row per text.
             .join(pairs.select("word").distinct(), "word"))
    count = max(1, docs.count())
    share = F.expr(f"ln(together / places * {count}D / of_word) / nullif(ln({count}D / of_value), 0)")
    (pairs.join(values, "value").join(words, "word").withColumn("share", share).where(F.col("share") >= general)
     .select("value", "word", F.when(F.col("share") >= removed, _KINDS.index("removed"))
             .otherwise(_KINDS.index("general")).alias("kind"))
     .write.parquet(f"{path}/revealing"))
    return spark.read.parquet(f"{path}/revealing")


def find_personal_data(docs: DataFrame, path: str, reach: int = 60, general: float = 0.7,
                       removed: float = 0.95, support: int = 3) -> DataFrame:
    """``docs`` (doc_id, text and others) with the column spans: all that should be masked.

    A span has start and stop (in characters, stop exclusive) and the number of its
    kind in ``LABELS``; spans are sorted by start and kind and may overlap. Words that
    reveal a value, by how often they stand within ``reach`` characters of it (see
    ``revealing_words``), are added to what the patterns find, wherever they stand in a
    text with that value. Null and empty texts have no spans; repeated rows get
    equal spans; a column called spans is replaced. Mentions and revealing words are
    written below ``path``.
    """
    spark = docs.sparkSession
    marked = computed(docs, spans=pattern_spans(F.col("text")))
    version = F.xxhash64("text")
    _mentions(marked.select(F.col("doc_id").alias("id"), version.alias("version"), "text", "spans"),
              reach).write.parquet(f"{path}/mentions")
    mentions = spark.read.parquet(f"{path}/mentions")
    revealing = revealing_words(docs, mentions, path, general, removed, support)
    (mentions.select("id", "version", "value").join(revealing, "value")
     .groupBy("id", "version", "word").agg(F.max("kind").alias("kind"))
     .groupBy("id", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", "kind"))).alias("kinds"))
     .write.parquet(f"{path}/more"))
    more = spark.read.parquet(f"{path}/more").select("id", F.col("version").alias("of_version"), "kinds")
    words = _found(F.col("text"), _WORD, 0, lambda match: F.map_contains_key("kinds", F.lower(match)))
    words = F.transform(words, lambda w: F.struct(w["start"].alias("start"), F.element_at("kinds", F.lower(F.substring(
        "text", w["start"] + 1, w["stop"] - w["start"]))).alias("kind"), w["stop"].alias("stop")))
    inside = lambda w: F.exists("spans", lambda s: (w["start"] < s["stop"]) & (s["start"] < w["stop"]))
    return (marked.join(more, F.col("doc_id").eqNullSafe(F.col("id")) & (version == F.col("of_version")), "left")
            .withColumn("spans", F.when(F.col("kinds").isNull(), F.col("spans")).otherwise(
                F.array_sort(F.concat("spans", F.filter(words.cast(_SPAN), lambda w: ~inside(w))))))
            .select(*(c for c in docs.columns if c != "spans"), "spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its label; of overlapping spans the first one's."""
    labels = F.array(*map(F.lit, LABELS.values()))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            span["stop"].alias("at"), F.concat(state["out"], between, labels[span["kind"]]).alias("out"))
        ).otherwise(F.struct(F.greatest(state["at"], span["stop"]).alias("at"), state["out"].alias("out")))

    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(whole)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def _number(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, new_work_path(spark, "personal-data"))
    base = F.filter("spans", lambda s: s["kind"] < len(_PATTERNS))
    return found.select(
        "doc_id",
        *(_number(F.col("spans"), k).alias(f"n_{kind}") for k, kind in enumerate(_PATTERNS)),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def mask_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All documents with personal data masked; n_chars, if there, follows the text."""
    used = ("doc_id", "text", *(c for c in ["n_chars"] if c in docs.columns))
    found = find_personal_data(set_aside(docs, *used), new_work_path(spark, "personal-data"))
    result = found.withColumn("text", masked(F.col("text"), F.col("spans")))
    if "n_chars" in used:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return put_back(result, docs.columns, *used)
