"""Quality rules: base limits on texts, and robust outliers within their own kind.

What is normal differs between languages and sources, so each pair of them gets its
own location and scatter of a few statistics. Both are estimated from the most
concentrated part of the documents (the minimum covariance determinant), which junk
can't pull towards itself. A document far outside in Mahalanobis distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waivra.llm.columns import computed, put_back, set_aside
from waivra.session import new_work_path

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
GROUP = ["lang", "source"]
WINDOW = 8
#: Features and the least spread each is given: smaller differences mean nothing.
FEATURES = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.15,
    "ln(1 + 100 * n_symbols / greatest(word_chars, 1))": 0.2,
    "ln(1 + 100 * n_capitals / greatest(word_chars, 1))": 0.3,
    "ln(1 + 100 * n_dup_lines / greatest(n_words, 1))": 0.5,
    "ln(1 + 100 * n_repeat_words / greatest(n_words, 1))": 0.5,
}
SIZE = len(FEATURES)
#: Estimates of so many languages and sources, of under 1 kB each, are broadcast.
MOST_BROADCAST = 20_000
#: Median of the chi-square distribution with one degree of freedom per feature.
MEDIAN_DISTANCE = SIZE * (1 - 2 / (9 * SIZE)) ** 3


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (text and others) with the statistics of each whole text.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an
    earlier one), n_repeat_words (words in windows of eight that occur again) and
    n_capitals. All are 0 for a null text. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    windows = F.expr(
        f"if(size(_hashes) < {WINDOW}, array(), transform(sequence(0, size(_hashes) - {WINDOW}), i -> "
        f"xxhash64({', '.join(f'_hashes[i + {k}]' for k in range(WINDOW))})))")
    # Sorted by content, equal windows stand side by side.
    by_content = F.expr("if(size(array_distinct(_windows)) = size(_windows), array(), "
                        "array_sort(transform(_windows, (h, i) -> struct(h, i))))")
    repeats = F.expr("array_sort(transform(filter(_sorted, (x, k) -> x.h <=> get(_sorted, k - 1).h "
                     "or x.h <=> get(_sorted, k + 1).h), x -> x.i))")
    # Each repeat covers the words up to the next one, eight at most.
    covered = F.expr(f"""
        if(size(_repeats) = 0, 0L, aggregate(transform(_repeats, (p, k) ->
            if(k + 1 < size(_repeats), least(_repeats[k + 1] - p, {WINDOW}), {WINDOW})), 0L, (a, n) -> a + n))""")
    rows = computed(docs, _hashes=F.transform(words, lambda w: F.xxhash64(w)), _lines=lines)
    rows = computed(rows, _windows=windows)
    rows = computed(rows, _sorted=by_content)
    rows = computed(rows, _repeats=repeats)
    return computed(
        rows, n_words=F.size("_hashes").cast("long"), n_repeat_words=covered,
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        word_chars=F.length(F.translate(text, SPACES, "")).cast("long"),
        n_symbols=_without(text, SYMBOLS).cast("long"),
        n_capitals=_without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long"),
    ).drop("_hashes", "_lines", "_windows", "_sorted", "_repeats")


def _negative_inverse(covariance: str) -> Column:
    """Sweeping a symmetric matrix on each of its diagonal elements leaves minus its inverse."""
    return F.expr(f"""
        aggregate(sequence(0, {SIZE - 1}), {covariance}, (a, k) -> transform(a, (row, i) -> transform(row, (v, j) ->
            case when i = k and j = k then -1 / v when i = k or j = k then v / a[k][k]
                 else v - a[i][k] * a[k][j] / a[k][k] end)))""")


def _moments(rows: DataFrame) -> DataFrame:
    """Per key of ``rows`` (key, x0, x1, ...): mean, covariance with the least spreads, and minus its inverse."""
    floors = list(FEATURES.values())
    covariance = F.array(*(F.array(*(
        F.covar_pop(f"x{i}", f"x{j}") + (floors[i] ** 2 if i == j else 0.0) for j in range(SIZE))) for i in range(SIZE)))
    return rows.groupBy("key").agg(
        F.array(*(F.avg(f"x{i}") for i in range(SIZE))).alias("mean"), covariance.alias("covariance")
    ).withColumn("negative_inverse", _negative_inverse("covariance"))


def _beside(table: DataFrame, keys: int) -> DataFrame:
    """``table``, of one row per key, ready to be joined: broadcast unless there are very many keys."""
    return F.broadcast(table) if keys <= MOST_BROADCAST else table


def _with_distance(rows: DataFrame, moments: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` (key, x0, ...) with their squared Mahalanobis distance from their key's mean."""
    terms = (f"{1 if i == j else 2} * negative_inverse[{i}][{j}] * (x{i} - mean[{i}]) * (x{j} - mean[{j}])"
             for i in range(SIZE) for j in range(i + 1))
    return (rows.join(moments, "key", how).withColumn("distance", F.expr(f"-({' + '.join(terms)})"))
            .drop("mean", "covariance", "negative_inverse"))


def concentrated_moments(rows: DataFrame, path: str, keys: int, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Minimum covariance determinant estimates per key of ``rows`` (key, x0, x1, ...), of which there are ``keys``.

    Starts from the half of a key's rows nearest to its medians. Each step then takes
    the ``share`` of the rows nearest to the mean and estimates anew from them,
    which never raises the determinant. scale is how far the median distance exceeds
    that of normal data. Each step's estimates, one row per key, are written below ``path``.
    """
    features = [f"x{i}" for i in range(SIZE)]
    quartiles = rows.groupBy("key").agg(
        *(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"{x}_q") for x in features))
    off = (f"abs({x} - {x}_q[1]) / ({x}_q[2] - {x}_q[0] + {floor})" for x, floor in zip(features, FEATURES.values()))
    placed = rows.join(_beside(quartiles, keys), "key").select("key", *features, F.expr(f"greatest({', '.join(off)})").alias("distance"))
    middle = placed.groupBy("key").agg(F.percentile_approx("distance", 0.5, 1000).alias("bound"))
    near = placed.join(_beside(middle, keys), "key").where("distance <= bound")
    for step in range(steps + 1):
        _moments(near.select("key", *features)).write.parquet(f"{path}/step{step}")
        moments = rows.sparkSession.read.parquet(f"{path}/step{step}")
        placed = _with_distance(rows, _beside(moments, keys))
        bounds = placed.groupBy("key").agg(F.percentile_approx("distance", [0.5, share], 1000).alias("bound"))
        near = placed.join(_beside(bounds, keys), "key").where("distance <= bound[1]")
    return moments.drop("negative_inverse").join(
        bounds.select("key", F.greatest(F.lit(1.0), F.col("bound")[0] / MEDIAN_DISTANCE).alias("scale")), "key")


def _blended(own: DataFrame, wider: DataFrame, rows: int) -> DataFrame:
    """Estimates of ``own`` (key, within, count, ...) drawn towards those of the kind ``within`` which each lies.

    The weight of the own estimate is count / (count + ``rows``), so it changes smoothly.
    """
    wider = wider.select(F.col("key").alias("within"), *(F.col(c).alias(f"{c}_w") for c in ("mean", "covariance", "scale")))
    both = own.join(wider, "within").withColumn("w", F.col("count") / (F.col("count") + rows))
    covariance = (f"transform(sequence(0, {SIZE - 1}), i -> transform(sequence(0, {SIZE - 1}), j -> "
                  "w * covariance[i][j] + (1 - w) * covariance_w[i][j] "
                  "+ w * (1 - w) * (mean[i] - mean_w[i]) * (mean[j] - mean_w[j])))")
    return both.select("key", F.expr("zip_with(mean, mean_w, (a, b) -> w * a + (1 - w) * b)").alias("mean"),
                       F.expr(covariance).alias("covariance"), F.expr("w * scale + (1 - w) * scale_w").alias("scale"))


def judge(docs: DataFrame, path: str, limit: float = 60.0, blend_rows: int = 200,
          columns: list[str] | None = None) -> DataFrame:
    """``docs`` (text, lang, source and others) with their statistics and a verdict.

    ``columns`` are those of ``docs`` to be returned, all by default.

    base_failed: under 20 words, or over 30 % of the words in repeated windows. kept:
    false if base_failed, or if the squared distance from the document's language and
    source exceeds ``limit``. Their estimates are drawn towards those of the language, and
    these towards those of all documents, the more so the fewer documents they rest on;
    ``blend_rows`` documents weigh as much as the wider kind. A null language or source
    is a kind of its own; null and empty texts fail the base rules; repeated rows get
    equal verdicts; an empty table gives an empty result. The returned columns with the
    statistics, and the estimates, are written below ``path``.
    """
    spark = docs.sparkSession
    measured = text_statistics(docs).withColumn(
        "base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    features = {f"x{i}": F.expr(f"double({x})") for i, x in enumerate(FEATURES)}
    keys = {"everything": F.lit("all"), "language": F.to_json(F.struct(F.lit(1).alias("level"), "lang")),
            "key": F.to_json(F.struct(F.lit(2).alias("level"), *GROUP))}
    measured = measured.withColumns(keys | features)
    unused = [] if columns is None else [c for c in docs.columns if c not in columns]
    measured.drop(*unused).write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")
    rows = measured.where("not base_failed").select(*keys, *features)
    counted = rows.groupBy(*keys).count()
    counted.write.parquet(f"{path}/keys")
    counted = spark.read.parquet(f"{path}/keys")
    number = counted.count()
    levels = rows.select(F.explode(F.array(*keys)).alias("key"), *features)
    estimates = concentrated_moments(levels, path, number)
    estimates.write.parquet(f"{path}/levels")
    estimates = spark.read.parquet(f"{path}/levels")

    def sized(key: str, within: str) -> DataFrame:
        return estimates.join(counted.groupBy(F.col(key).alias("key"), F.col(within).alias("within")).agg(
            F.sum("count").alias("count")), "key")

    languages = _blended(sized("language", "everything"), estimates, blend_rows)
    _blended(sized("key", "language"), languages, blend_rows).withColumn(
        "negative_inverse", _negative_inverse("covariance")).write.parquet(f"{path}/estimates")

    placed = _with_distance(measured, _beside(spark.read.parquet(f"{path}/estimates"), number), "left")
    return (placed.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit * F.col("scale")))
            .drop("scale", *keys, *features))


def judge_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *GROUP)
    return judge(docs, new_work_path(spark, "quality"), columns=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce("kept", F.lit(False)).alias("kept"), "distance")


def keep_good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    used = ("text", *GROUP)
    return put_back(judge(set_aside(docs, *used), new_work_path(spark, "quality")).where("kept"), docs.columns, *used)
