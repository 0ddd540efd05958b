"""Operators over the rating corpus and the stored personal ratings.

The corpus is the largest table, so every operator here is one scan followed by aggregates
that combine map-side before they shuffle.  Nothing is collected except scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import (SPLITS, is_positive_rating, is_usable_rating,
                                        split_of)

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def usable_ratings(corpus: DataFrame) -> DataFrame:
    """Corpus rows with a rating and a timestamp, rating not NaN; repeats and odd values stay."""
    return corpus.where(is_usable_rating())


def positive_ratings(personal: DataFrame) -> DataFrame:
    """Personal ratings that count as real ratings (> 0 and numeric).  Values above 5 stay.

    Applies to personal ratings only, never to the corpus.
    """
    return personal.where(is_positive_rating())


def split_ratings(usable: DataFrame) -> DataFrame:
    """Label each usable corpus row train, validation or test by ``ts % 10``."""
    return usable.withColumn("split", split_of("ts"))


def add_personal_ratings(splits: DataFrame, personal: DataFrame) -> DataFrame:
    """Union positive personal ratings into the split corpus, always as train rows.

    Personal rows carry ``source = 'personal'`` and split ``train`` whatever their timestamp.
    """
    personal_rows = (positive_ratings(personal.select(*RATING_COLUMNS))
                     .withColumn("split", F.lit("train"))
                     .withColumn("source", F.lit("personal")))
    return splits.unionByName(personal_rows)


def training_set(corpus: DataFrame, personal: DataFrame) -> DataFrame:
    """Labelled rows: the split corpus plus positive personal ratings forced into train.

    Corpus rows carry ``source = 'corpus'``; repeats are kept.
    """
    corpus_rows = (split_ratings(usable_ratings(corpus.select(*RATING_COLUMNS)))
                   .withColumn("source", F.lit("corpus")))
    return add_personal_ratings(corpus_rows, personal)


def known_ratings(training: DataFrame) -> DataFrame:
    """Ratings the baseline may learn from: train (with personal ratings) and validation."""
    return training.where(F.col("split") != "test").select(*RATING_COLUMNS)


def split_sizes(training: DataFrame) -> DataFrame:
    """Rows per split, one row for each of train, validation and test (0 when empty)."""
    counts = training.agg(*[F.count_if(F.col("split") == s).alias(s) for s in SPLITS])
    pairs = ", ".join(f"'{s}', `{s}`" for s in SPLITS)
    return counts.selectExpr(f"stack({len(SPLITS)}, {pairs}) AS (split, n_rows)")


def rating_stats(corpus: DataFrame) -> DataFrame:
    """Exact corpus size over all rows, dirty ones included: rows, raters and rated items."""
    return corpus.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )


def rating_stats_approx(corpus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count with HyperLogLog++ estimates of distinct raters and items.

    Fixed-size sketches merge map-side, so the cost stays one scan however large the corpus.
    """
    return corpus.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("approx_items"),
    )


def global_mean(training: DataFrame) -> DataFrame:
    """Mean known rating (train with personal ratings, plus validation) and its row count."""
    known = training.where(F.col("split") != "test")
    return known.agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_known"))


def baseline_rmse(training: DataFrame) -> DataFrame:
    """Error of always predicting the mean known rating, over every test row.

    One pass: the squared error around the known mean is the test ratings' variance plus the
    squared distance of the two means, and all come out of the same aggregate.
    """
    split, r = F.col("split"), F.col("rating")
    known, test = split != "test", split == "test"
    sums = training.agg(
        F.avg(F.when(known, r)).alias("mean_rating"),
        F.avg(F.when(test, r)).alias("test_mean"),
        F.var_pop(F.when(test, r)).alias("spread"),
        F.count_if(test).alias("n_test"))
    m, n = F.col("mean_rating"), F.col("n_test")
    away = F.col("test_mean") - m
    away = F.when(F.abs(away) > 1e-12, away).otherwise(0.0)  # of averaging equal ratings
    mse = F.when(F.col("spread") > 1e-24, F.col("spread")).otherwise(0.0) + away * away
    return sums.select("mean_rating",
                       F.when((n > 0) & m.isNotNull(), F.sqrt(mse)).alias("baseline_rmse"),
                       "n_test")


def cold_start_report(training: DataFrame) -> DataFrame:
    """Validation and test rows the model cannot score: user or item absent from train.

    Rows meet the users without train rows, who are few, and are counted per item before they meet
    the train items, so a task need not sort them.
    """
    train = training.where(F.col("split") == "train")
    cold_users = (training.groupBy("user_id").agg(F.count_if(F.col("split") == "train").alias("_n_train"))
                  .where(F.col("_n_train") == 0).hint("rebalance", "user_id"))  # known to be few before the join
    train_items = train.select("item_id").distinct().withColumn("_warm_item", F.lit(True))
    by_item = (training.where(F.col("split") != "train")
               .select((F.col("split") == "test").alias("test"), "user_id", "item_id")
               .join(cold_users, "user_id", "left")
               .groupBy("test", "item_id", (F.col("_n_train").isNotNull() | F.col("user_id").isNull()).alias("cu"))
               .agg(F.count(F.lit(1)).alias("n")))
    held_out = by_item.join(train_items, "item_id", "left").withColumn("ci", F.col("_warm_item").isNull())
    aggs = []
    for s, in_s in (("validation", ~F.col("test")), ("test", F.col("test"))):
        for name, cond in (("n", in_s), ("u", in_s & F.col("cu")), ("i", in_s & F.col("ci")),
                           ("a", in_s & (F.col("cu") | F.col("ci")))):
            aggs.append(F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{s}_{name}"))
    return held_out.agg(*aggs).selectExpr(
        "stack(2, 'validation', validation_n, validation_u, validation_i, validation_a, "
        "'test', test_n, test_u, test_i, test_a) "
        "AS (split, n_rows, cold_user, cold_item, cold_any)")


HALF_STAR_SCALE = (0.5, 5.0)


def validate_rating_corpus(corpus: DataFrame) -> DataFrame:
    """Profile the defects that break training or evaluation, one count per check.

    Checks: null_rating, nan_rating, null_ts, off_scale (numeric but not a half star from 0.5
    to 5.0), ms_ts (ts >= 1e12, i.e. milliseconds), negative_ts, exact_repeat (rows minus
    distinct rows), repeated_pair ((user, item) with more than one distinct row), n_rows.

    One scan and one pair-level aggregate: each (user, item) pair's row count, its number of
    distinct (rating, ts) values (nulls equal, NaN equal) and the per-row checks, then one
    global row.  Spark evaluates the distinct count by first aggregating on the whole row, so
    repeats of a hot pair collapse map-side before any exchange.
    """
    r, ts = F.col("rating"), F.col("ts")
    lo, hi = HALF_STAR_SCALE
    numeric = r.isNotNull() & ~F.isnan(r)
    on_scale = (r * 2 == F.floor(r * 2)) & (r >= lo) & (r <= hi)
    per_pair = corpus.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("rating", "ts")).alias("n_distinct"),
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if(F.coalesce(F.isnan(r), F.lit(False))).alias("nan_rating"),
        F.count_if(ts.isNull()).alias("null_ts"),
        F.count_if(numeric & ~on_scale).alias("off_scale"),
        F.count_if(ts >= 1_000_000_000_000).alias("ms_ts"),
        F.count_if(ts < 0).alias("negative_ts"),
    )
    checks = ["null_rating", "nan_rating", "null_ts", "off_scale", "ms_ts", "negative_ts"]
    total = per_pair.agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in checks],
        (F.coalesce(F.sum("n_rows"), F.lit(0)) - F.coalesce(F.sum("n_distinct"), F.lit(0)))
        .cast("bigint").alias("exact_repeat"),
        F.count_if(F.col("n_distinct") > 1).alias("repeated_pair"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )
    names = checks + ["exact_repeat", "repeated_pair", "n_rows"]
    pairs = ", ".join(f"'{k}', `{k}`" for k in names)
    return total.selectExpr(f"stack({len(names)}, {pairs}) AS (check, n)")


def duplicate_rating_pairs(corpus: DataFrame) -> DataFrame:
    """(user, item) pairs rated more than once among usable rows, and how the values disagree."""
    return (usable_ratings(corpus)
            .groupBy("user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("rating").alias("n_values"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .where(F.col("n_rows") > 1))


def account_corpus_overlap(accounts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Site accounts whose id is also a corpus rater (both train as one user), with row counts."""
    per_user = corpus.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_corpus_rows"))
    return per_user.join(accounts.select("user_id"), "user_id", "left_semi")


def users_without_positive_ratings(personal: DataFrame) -> DataFrame:
    """Users present in personal ratings none of whose rows is positive, with their row count.

    These users cannot be given recommendations; the recommendation job reports them and
    keeps their stored results.
    """
    return (personal.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(is_positive_rating()).alias("_n_positive"))
            .where(F.col("_n_positive") == 0).drop("_n_positive"))


def epoch_seconds(ts="ts") -> F.Column:
    """Rating time in epoch seconds; 13-digit millisecond stamps are brought back to seconds."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.when(t >= 1_000_000_000_000, F.floor(t / 1000)).otherwise(t).cast("bigint")


def item_rating_summary(corpus: DataFrame, titles: DataFrame) -> DataFrame:
    """Per rated item over usable rows: ratings, distinct raters, mean rating and its title.

    The distinct-rater count is planned as a two-level aggregate on (item, user) then item, both
    combining map-side, so the blockbuster item costs one partial row per partition.
    """
    per_item = (usable_ratings(corpus).groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("n_ratings"),
                     F.count_distinct("user_id").alias("n_raters"),
                     F.avg("rating").alias("mean_rating")))
    lookup = titles.select(F.col("item_id").cast("bigint").alias("item_id"), "title")
    return per_item.join(lookup, "item_id", "left").select(
        "item_id", "title", "n_ratings", "n_raters", "mean_rating")


def rating_activity_by_month(corpus: DataFrame) -> DataFrame:
    """Per UTC calendar month of the rating time: ratings, distinct raters, mean rating."""
    day = F.floor(epoch_seconds() / 86400).cast("int")
    month = F.date_format(F.date_from_unix_date(day), "yyyy-MM")
    return (usable_ratings(corpus).withColumn("month", month).groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count_distinct("user_id").alias("n_raters"),
                 F.avg("rating").alias("mean_rating")))


def top_rated_items(corpus: DataFrame, titles: DataFrame, min_ratings: int = 20,
                    n: int = 100) -> DataFrame:
    """The ``n`` best-rated items among those with at least ``min_ratings`` usable ratings.

    Ranked by mean rating, ties to the lower item id.  Per-item sums combine map-side; the
    ranking is a distributed top-n, and only its ``n`` rows are numbered.
    """
    per_item = (usable_ratings(corpus).groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
                .where(F.col("n_ratings") >= min_ratings))
    order = [F.col("mean_rating").desc(), F.col("item_id").asc()]
    top = per_item.orderBy(*order).limit(n)
    lookup = titles.select(F.col("item_id").cast("bigint").alias("item_id"), "title")
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return (top.join(lookup, "item_id", "left")
            .select(rank.alias("rank"), "item_id", "title", "n_ratings", "mean_rating"))


def rater_activity_profile(corpus: DataFrame) -> DataFrame:
    """Per corpus rater: rows, distinct items, first and last rating time (epoch seconds,
    millisecond stamps normalised) and the share of numeric ratings that are off the half-star
    scale -- a quick way to find bots and test accounts before training."""
    r = F.col("rating")
    lo, hi = HALF_STAR_SCALE
    numeric = r.isNotNull() & ~F.isnan(r)
    off = numeric & ~((r * 2 == F.floor(r * 2)) & (r >= lo) & (r <= hi))
    seconds = epoch_seconds()
    return (corpus.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("item_id").alias("n_items"),
                 F.min(seconds).alias("first_ts"), F.max(seconds).alias("last_ts"),
                 F.try_divide(F.count_if(off), F.count_if(numeric)).alias("off_scale_share")))


def genre_rating_summary(corpus: DataFrame, titles: DataFrame) -> DataFrame:
    """Per genre of the title lookup: titled items, their usable ratings, raters and mean.

    Genres are the ``|``-separated names of each item's current title line (trimmed, empty
    names dropped).  Ratings are first reduced to one row per item, so the join with the
    genre list and the final grouping move per-item partials rather than rating rows; the
    distinct-rater count is exact, from (genre, user) pairs combined map-side.
    """
    genres = (titles.select(F.col("item_id").cast("bigint").alias("item_id"),
                            F.explode(F.split(F.coalesce("genres", F.lit("")), "[|]")).alias("g"))
              .select("item_id", F.trim("g").alias("genre")).where(F.col("genre") != "")
              .distinct())
    usable = usable_ratings(corpus)
    per_item = usable.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("rating").alias("s"))
    totals = (genres.join(per_item, "item_id", "left").groupBy("genre")
              .agg(F.count(F.lit(1)).alias("n_items"),
                   F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
                   (F.sum("s") / F.sum("n")).alias("mean_rating")))
    raters = (usable.select("item_id", "user_id").join(genres, "item_id")
              .groupBy("genre").agg(F.count_distinct("user_id").alias("n_raters")))
    return (totals.join(raters, "genre", "left")
            .select("genre", "n_items", "n_ratings",
                    F.coalesce("n_raters", F.lit(0)).cast("bigint").alias("n_raters"),
                    "mean_rating"))
