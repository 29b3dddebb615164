"""Labelled review lines: parsing, statistics, hashed features and the linear SVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.text import tokens
from murmuration.operators import sentiment as sm
from murmuration.operators.ranking import top_k_per_group
from murmuration.operators.text_stats import text_stats
from murmuration.plans.sql_text import CHARS, TOKENS
from murmuration.session import list_dirs, materialize, scratch_path
from murmuration.sources import lines
from murmuration.sources.tables import read_table

FRACTION = 0.6
SEED = 11


def _parsed(spark: SparkSession, tables_dir: str):
    return lines.parse_review_lines(read_table(spark, tables_dir, "review_lines"))


def parse_review_lines(spark: SparkSession, tables_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """``line_id, source, text, label_raw``; malformed lines go to the quarantine."""
    parsed = _parsed(spark, tables_dir)
    parsed.malformed.write.mode("overwrite").parquet(
        quarantine_path or scratch_path(spark, "review-quarantine"))
    return parsed.rows.select("line_id", "source", "text", "label_raw")


def malformed_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).malformed.select("line_id", "line")


def valid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.valid_reviews(_parsed(spark, tables_dir).rows) \
        .select("line_id", "source", "text", "label")


def export_by_label(reviews: DataFrame, path: str) -> DataFrame:
    """Write texts into one text output per label (label dropped from the lines),
    replacing earlier output, and read both back with the label of their folder."""
    (reviews.select("text", "label").write.mode("overwrite").partitionBy("label")
     .option("lineSep", "\n").text(path))
    back = reviews.sparkSession.read.option("lineSep", "\n").text(path)
    return back.select(F.col("label").cast("int"), F.col("value").alias("text"))


def review_export_by_label(spark: SparkSession, tables_dir: str,
                           out_path: str | None = None) -> DataFrame:
    return export_by_label(valid_reviews(spark, tables_dir),
                           out_path or scratch_path(spark, "reviews-by-label"))


def review_text_stats_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_stats(valid_reviews(spark, tables_dir), ["source", "label"],
                      count_name="n_reviews")


def review_top_terms_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent non-empty words per label."""
    words = (valid_reviews(spark, tables_dir)
             .select("label", F.explode(tokens("text")).alias("term"))
             .where(F.col("term") != ""))
    counts = words.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["label"], [F.col("n").desc(), F.col("term").asc()], 20)
    return top.select("label", F.col("rank").cast("int"), "term", "n")


def review_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.term_frequencies(valid_reviews(spark, tables_dir))


def labelled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.labelled_examples(valid_reviews(spark, tables_dir))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.train_test_split(labelled_examples(spark, tables_dir), "line_id", FRACTION, SEED)


def review_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(spark, tables_dir).select("line_id", "split")


def svm_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of a linear SVM trained on the training split, which is a hash of the key."""
    train = labelled_examples(spark, tables_dir).where(sm.keyed_sample("line_id", FRACTION, SEED))
    return sm.svm_train(train, work_path=scratch_path(spark, "svm-features"))


def svm_score_reviews(spark: SparkSession, tables_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """Margin and prediction of every valid review under ``weights`` (feature, weight);
    without them a model is trained first."""
    scored = sm.score(labelled_examples(spark, tables_dir), weights or svm_train(spark, tables_dir))
    return scored.select("line_id", "label", "margin", "prediction")


def _scored(spark: SparkSession, tables_dir: str, weights: DataFrame | None,
            line_ids: DataFrame | None) -> DataFrame:
    """Scores of the reviews in ``line_ids``, by default the held-out ones."""
    if line_ids is None:
        rows = _split(spark, tables_dir).where("split = 'test'")
    else:
        rows = labelled_examples(spark, tables_dir).join(line_ids.select("line_id").distinct(), "line_id",
                                                         "left_semi")
    return sm.score(rows, weights or svm_train(spark, tables_dir))


def prediction_area_under_roc(spark: SparkSession, tables_dir: str, weights: DataFrame | None = None,
                              line_ids: DataFrame | None = None) -> DataFrame:
    return sm.hard_auc(_scored(spark, tables_dir, weights, line_ids))


def margin_area_under_roc(spark: SparkSession, tables_dir: str, weights: DataFrame | None = None,
                          line_ids: DataFrame | None = None) -> DataFrame:
    return sm.margin_auc(materialize(_scored(spark, tables_dir, weights, line_ids)))


def review_score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positive reviews in each tenth of the hold-out split ordered by margin;
    a useful model puts more positives in higher tenths."""
    return sm.calibration(materialize(_scored(spark, tables_dir, None, None)), 10)


def sentiment_svm_job(spark: SparkSession, tables_dir: str,
                      out_path: str | None = None) -> DataFrame:
    """The whole sentiment job: parse with quarantine, keep 0/1 labels, export texts by
    label, featurise, split, train, write test predictions beside the true labels and
    return the counts and the hold-out area under ROC of hard predictions."""
    path = out_path or scratch_path(spark, "sentiment-job")
    parsed = _parsed(spark, tables_dir)
    parsed.malformed.write.mode("overwrite").parquet(f"{path}/quarantine")
    valid = lines.valid_reviews(parsed.rows).select("line_id", "source", "text", "label")
    export_by_label(valid, f"{path}/texts")
    split = sm.train_test_split(sm.labelled_examples(valid), "line_id", FRACTION, SEED)
    split.write.mode("overwrite").parquet(f"{path}/split")
    split = spark.read.parquet(f"{path}/split")
    train, test = split.where("split = 'train'").drop("split"), split.where("split = 'test'")
    weights = sm.svm_train(train, work_path=f"{path}/train-vectors")
    scored = sm.score(test, weights).select("line_id", "prediction", "label")
    scored.write.mode("overwrite").parquet(f"{path}/predictions")
    spark.read.parquet(f"{path}/predictions").show(10)
    auc = sm.hard_auc(spark.read.parquet(f"{path}/predictions"))
    counts = split.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                       F.count_if(F.col("split") == "test").alias("n_test"))
    n_valid = valid.agg(F.count(F.lit(1)).alias("n_valid"))
    return (n_valid.crossJoin(counts).crossJoin(auc)
            .select("n_valid", "n_train", "n_test", "auc"))


def time_split_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the older reviews and measure on the newer ones: ``cutoff, n_train,
    n_test, auc``.

    The cutoff is the earliest day by which ``FRACTION`` of the dated examples were written;
    newer examples equal to an older one are left out.
    """
    dates = read_table(spark, tables_dir, "review_dates").where("reviewed_on is not null")
    dated = materialize(labelled_examples(spark, tables_dir).join(dates, "line_id"))
    days = dated.groupBy("reviewed_on").count().orderBy("reviewed_on").collect()  # a row per day
    needed, so_far, cutoff = FRACTION * sum(d["count"] for d in days), 0, None
    for day in days:
        so_far += day["count"]
        if so_far >= needed - 1e-9:
            cutoff = day["reviewed_on"]
            break
    if cutoff is None:
        return spark.createDataFrame([(None, 0, 0, None)], "cutoff date, n_train long, n_test long, auc double")
    train = dated.where(F.col("reviewed_on") <= F.lit(cutoff)).drop("reviewed_on")
    test = sm.subtract_rows(dated.where(F.col("reviewed_on") > F.lit(cutoff)), train, ["label", "indices", "values"])
    area = sm.hard_auc(sm.score(test, sm.svm_train(train)))
    return area.select(F.lit(cutoff).alias("cutoff"), F.lit(so_far).cast("long").alias("n_train"),
                       (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "auc")


def suspect_labels_job(spark: SparkSession, tables_dir: str, limit: float = 0.5,
                       kept_path: str | None = None, max_iter: int = 100) -> DataFrame:
    """Reviews whose label contradicts, by a margin of ``limit``, a classifier trained on other
    reviews; all others are written to ``kept_path``."""
    judged = materialize(sm.cross_scored(labelled_examples(spark, tables_dir), seed=SEED, max_iter=max_iter))
    against = F.when(F.col("label") == 1, -F.col("margin")).otherwise(F.col("margin"))
    suspect = F.coalesce(against >= limit, F.lit(False))
    judged.where(~suspect).drop("margin").write.mode("overwrite").parquet(kept_path or scratch_path(spark, "kept-reviews"))
    return judged.where(suspect).select("line_id", "label", "margin")


def refresh_model(examples: DataFrame, quarter, models: str, max_iter: int = 100) -> tuple:
    """Train on the examples before ``quarter`` and compare with the model saved last, on the
    quarter's own examples that equal none of them.

    The new model is saved in the folder ``models`` if there was none, or if it does better.
    Returns quarter, n_train, n_test, saved_auc, new_auc and whether it was saved.
    """
    spark, same = examples.sparkSession, ["label", "indices", "values"]
    train = examples.where(F.col("quarter") < F.lit(quarter))
    test = materialize(sm.subtract_rows(examples.where(F.col("quarter") == F.lit(quarter)), train, same))
    new = sm.svm_train(train, max_iter)
    area = sm.hard_auc(sm.score(test, new)).first()
    saved = list_dirs(spark, models)
    saved_auc = sm.hard_auc(sm.score(test, spark.read.parquet(f"{models}/{saved[-1]}"))).first()["auc"] if saved else None
    replaced = not saved or None not in (area["auc"], saved_auc) and area["auc"] > saved_auc
    if replaced:
        new.coalesce(1).write.parquet(f"{models}/{quarter}")
    return quarter, train.count(), area["n_pos"] + area["n_neg"], saved_auc, area["auc"], replaced


def model_refresh_job(spark: SparkSession, tables_dir: str, models: str | None = None,
                      max_iter: int = 100) -> DataFrame:
    """Retrain the classifier every quarter, and replace the saved one only by a better one."""
    dates = read_table(spark, tables_dir, "review_dates").where("reviewed_on is not null")
    quarter = F.date_trunc("quarter", "reviewed_on").cast("date").alias("quarter")
    examples = materialize(labelled_examples(spark, tables_dir).join(dates.select("line_id", quarter), "line_id"))
    quarters = sorted(r[0] for r in examples.select("quarter").distinct().collect())
    models = models or scratch_path(spark, "sentiment-models")
    runs = [refresh_model(examples, quarter, models, max_iter) for quarter in quarters[1:]]
    return spark.createDataFrame(runs, "quarter date, n_train long, n_test long, saved_auc double, new_auc double, "
                                       "replaced boolean")


def sentiment_word_weights(spark: SparkSession, tables_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """The twenty words that count most for a positive verdict, and for a negative one."""
    return sm.word_weights(valid_reviews(spark, tables_dir), weights or svm_train(spark, tables_dir))


def svm_regularisation_search(spark: SparkSession, tables_dir: str, reg_params=(0.001, 0.01, 0.1),
                              max_iter: int = 100) -> DataFrame:
    """Mean area under ROC of each L2 weight in three-fold cross-validation."""
    return sm.search_regularisation(labelled_examples(spark, tables_dir), reg_params, seed=SEED, max_iter=max_iter)


def site_transfer_job(spark: SparkSession, files: str, trained_on: str = "film",
                      out_path: str | None = None, max_iter: int = 100) -> DataFrame:
    """Train on one site's reviews, save the model, and measure the saved model on the other
    sites: ``source, n_valid, n_positive, auc``.

    ``files`` holds text files of review lines in a folder ``source=<site>`` per site.  The
    model and the malformed lines are written under ``out_path``.
    """
    path = out_path or scratch_path(spark, "site-transfer")
    parsed = lines.parse_review_lines(lines.read_lines(spark, files), "value")
    parsed.malformed.write.mode("overwrite").parquet(f"{path}/quarantine")
    examples = sm.labelled_examples(lines.valid_reviews(parsed.rows), key="source")
    trained = sm.svm_train(examples.where(F.col("source") == trained_on), max_iter, work_path=f"{path}/train-vectors")
    trained.coalesce(1).write.mode("overwrite").parquet(f"{path}/model")
    model = spark.read.parquet(f"{path}/model")
    areas = sm.hard_auc(sm.score(examples.where(F.col("source") != trained_on), model), "source")
    return areas.select("source", (F.col("n_pos") + F.col("n_neg")).alias("n_valid"),
                        F.col("n_pos").alias("n_positive"), "auc")


def feed_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every feed status with the classifier trained on the reviews:
    ``status_id, margin, prediction`` (null for a status without text).

    Each delivery is scored in place (weights as one array literal), and only the
    status id and two doubles cross the deduplicating shuffle.
    """
    weights = svm_train(spark, tables_dir)
    feed = read_table(spark, tables_dir, "feed_posts")
    scored = sm.score(sm.term_vectors(feed.select("status_id", "text")), weights)
    return (scored.groupBy("status_id")
            .agg(F.any_value("margin", ignoreNulls=True).alias("margin"),
                 F.any_value("prediction", ignoreNulls=True).alias("prediction")))


_PARSED = ("(SELECT line_id, source, f[1] AS text, f[2] AS label_raw FROM "
           "(SELECT line_id, source, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f "
           "FROM review_lines) WHERE len(f) >= 2)")

PARSE_REVIEW_LINES_SQL = f"SELECT * FROM {_PARSED}"

MALFORMED_REVIEW_LINES_SQL = (f"SELECT line_id, line FROM review_lines WHERE line_id NOT IN "
                              f"(SELECT line_id FROM {_PARSED})")

VALID_REVIEWS_SQL = (f"SELECT line_id, source, text, CAST(label_raw AS INTEGER) AS label "
                     f"FROM {_PARSED} WHERE label_raw IN ('0', '1')")

REVIEW_TEXT_STATS_BY_LABEL_SQL = (
    f"SELECT source, label, count(*) AS n_reviews, CAST(sum(len({TOKENS})) AS BIGINT) AS n_words, "
    f"CAST(sum({CHARS}) AS BIGINT) AS n_chars, "
    f"CAST(floor(sum(len({TOKENS})) / count(*)) AS BIGINT) AS avg_words, "
    f"CAST(floor(sum({CHARS}) / count(*)) AS BIGINT) AS avg_chars "
    f"FROM ({VALID_REVIEWS_SQL}) GROUP BY source, label")

REVIEW_TOP_TERMS_BY_LABEL_SQL = (
    "SELECT label, CAST(rank AS INTEGER) AS rank, term, n FROM (SELECT label, term, n, "
    "row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rank FROM "
    f"(SELECT label, term, count(*) AS n FROM (SELECT label, unnest({TOKENS}) AS term "
    f"FROM ({VALID_REVIEWS_SQL})) WHERE term <> '' GROUP BY label, term)) WHERE rank <= 20")

REVIEW_EXPORT_BY_LABEL_SQL = f"SELECT label, text FROM ({VALID_REVIEWS_SQL})"
