"""Spelling variants: words that differ in one letter, and the common form behind a rare one.

A mark is put at the end of each word, and the word is turned so that every letter comes
last once. Words that differ in one letter have turns that agree up to that last letter.
A word that lacks a letter has a turn that is the other's without its last letter. So
sorted by all but the last letter, neighbours stand side by side; as only the last
letter differs there, no group holds more words than there are letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

END = "$"
LETTERS = r"[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for each run of letters in the whole texts of ``docs``; only A-Z are lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", upper, upper.lower()))


def _turns(words: DataFrame) -> DataFrame:
    """The turns of each word (word, n): all but the last letter, and that letter.

    Turns with the whole word before the last letter have a null there.
    """
    each = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    return each.selectExpr("n", f"""inline(array(
        struct(concat(substring(word, i + 1), '{END}', left(word, i)) as lead, string(null) as last),
        struct(if(i < length(word), concat(substring(word, i + 2), '{END}', left(word, i)), null) as lead, substring(word, i + 1, 1) as last)))
    """).where("lead is not null")


def near_words(words: DataFrame) -> DataFrame:
    """n_near and the most frequent near word for each of ``words`` (word, n) that has one.

    Near words differ in one letter that is replaced, added or missing. Of equally
    frequent ones the first in code-point order counts: best is (-n, word).
    """
    group = Window.partitionBy("lead")
    by_count = group.orderBy(F.col("last").isNull(), F.desc("n"), "last").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct("n", "last")
    # A letter of a pair such as "ll" can be taken out at two places; the first one counts.
    counts = F.col("last") != F.right("lead", F.lit(1))
    found = _turns(words).select(
        "lead", "last", "n", F.first(member).over(by_count).alias("first"), F.nth_value(member, 2).over(by_count).alias("second"),
        F.count("last").over(group).alias("replaced"), F.count(F.when(counts, 1)).over(group).alias("longer"),
        F.max(F.when(F.col("last").isNull(), F.col("n"))).over(group).alias("shorter"),
        F.count(F.lit(1)).over(group).alias("size")).where("size > 1")

    def word(last):
        return F.concat(F.substring_index("lead", END, -1), last, F.substring_index("lead", END, 1))

    def candidate(n, last):
        return F.when(last.isNotNull(), F.struct((-n).alias("less"), word(last).alias("word")))

    other = F.when(F.col("first.last") == F.col("last"), F.col("second")).otherwise(F.col("first"))
    short = F.when(F.col("last").isNotNull() & F.col("shorter").isNotNull(),
                   F.struct((-F.col("shorter")).alias("less"), word(F.lit("")).alias("word")))
    near = F.when(F.col("last").isNull(), F.col("longer")).otherwise(
        F.col("replaced") - 1 + F.when(counts & F.col("shorter").isNotNull(), 1).otherwise(0))
    return (found.select(word(F.coalesce("last", F.lit(""))).alias("word"), near.alias("near"),
                         F.least(candidate(other["n"], other["last"]), short).alias("best"))
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def spelling_variants(words: DataFrame, path: str, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """How often each of ``words`` (word; a row for each time it stands in a text) occurs, and its common form.

    Words of under ``least_letters`` letters or ``least_count`` occurrences are left out, as
    are nulls. n is the count, n_near the number of near words. form is the most
    frequent near word, if it occurs ``times`` times as often at least, and form_n its
    count; root is the last of a chain of forms, the word itself without one. Words must
    not contain the character ``$``. An empty table gives an empty result; other columns are not
    read. Intermediate tables are written below ``path``.
    """
    spark = words.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    counted = kept(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= least_count), "words")
    common = F.col("best").isNotNull() & (-F.col("best.less") >= times * F.col("n"))
    forms = kept(counted.join(near_words(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.word")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    # Each round doubles how far a chain is followed; counts grow along it, so it is short.
    roots, rounds = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = kept(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), f"roots{rounds}")
        roots, rounds = step.select("word", "root"), rounds + 1
        if step.where("next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
