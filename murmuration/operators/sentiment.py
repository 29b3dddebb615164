"""Linear sentiment classifier on hashed term counts.

Examples are reviews with a 0/1 label and a sparse vector of 10,000 hashed term
counts (``functions.hashing``), built inside each row without a shuffle.  The
train/test split is keyed: an example is in training when a seeded hash of its key
falls below the fraction, so the split does not depend on partitioning and reruns
give the same split.  The test set holds the unchosen examples that equal no training
example (a left anti join on label and vector).  Training uses Spark ML's
``LinearSVC`` (hinge loss, L2, no intercept).  Scoring applies the weight vector as one
array literal, so it is a per-row expression.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.functions.hashing import NUM_FEATURES, term_feature, with_term_counts
from murmuration.functions.text import tokens
from murmuration.operators.ranking import global_positions, top_k_per_group
from murmuration.operators.sets import subtract_rows
from murmuration.session import materialize, scratch_path

#: Each step of training runs a task per so many examples.
TRAINED_PER_TASK = 20_000


def term_vectors(df: DataFrame, text: str = "text",
                 num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``size``, ``indices`` and ``values``: hashed counts of the text's words."""
    sized = df.withColumn("size", F.lit(num_features).cast("int"))
    return with_term_counts(sized, tokens(F.col(text)), num_features)


def term_frequencies(reviews: DataFrame, key: str = "line_id",
                     num_features: int = NUM_FEATURES) -> DataFrame:
    """``key, feature, n``: one row per review and hashed feature."""
    vec = term_vectors(reviews, num_features=num_features)
    return (vec.select(key, F.inline(F.arrays_zip(F.col("indices").alias("feature"),
                                                  F.col("values").alias("n"))))
            .select(key, F.col("feature").cast("int"), F.col("n").cast("long")))


def labelled_examples(reviews: DataFrame, key: str = "line_id",
                      num_features: int = NUM_FEATURES) -> DataFrame:
    """``key, label DOUBLE, size, indices, values`` for each valid review."""
    vec = term_vectors(reviews, num_features=num_features)
    return vec.select(key, F.col("label").cast("double").alias("label"),
                      "size", "indices", "values")


def keyed_sample(key, fraction: float, seed: int):
    """True for about ``fraction`` of keys; a pure function of key and seed."""
    k = F.col(key) if isinstance(key, str) else key
    u = F.pmod(F.xxhash64(F.lit(seed), k), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def train_test_split(examples: DataFrame, key: str = "line_id", fraction: float = 0.6,
                     seed: int = 11) -> DataFrame:
    """The examples with a column ``split``: ``'train'`` or ``'test'``.

    Unchosen examples equal to a training example in label and vector are dropped,
    duplicates among test examples stay.  The examples are checkpointed to the
    session's checkpoint folder.
    """
    # Materialise the examples once: both sides of the anti join read them, and the
    # join's inferred null filters would otherwise re-run the in-row feature code.
    chosen = materialize(examples).withColumn("_train", keyed_sample(key, fraction, seed))
    train = chosen.where("_train")
    rest = chosen.where(~F.col("_train"))
    test = subtract_rows(rest, train, ["label", "indices", "values"])
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))).drop("_train"))


def as_ml_vectors(examples: DataFrame, path: str) -> DataFrame:
    """Materialise examples with a Spark ML sparse ``features`` vector.

    The vector type stores as ``struct<type, size, indices, values>``; the struct is
    written once to ``path`` and read back under the vector type, which keeps the
    conversion in the JVM and gives the iterative trainer a materialised input.
    """
    struct = F.struct(F.lit(0).cast("tinyint").alias("type"), F.col("size").alias("size"),
                      F.col("indices").alias("indices"), F.col("values").alias("values"))
    keep = [c for c in examples.columns if c not in ("size", "indices", "values")]
    examples.select(*keep, struct.alias("features")).write.mode("overwrite").parquet(path)
    schema = T.StructType([f for f in examples.select(*keep).schema.fields]
                          + [T.StructField("features", VectorUDT())])
    return examples.sparkSession.read.schema(schema).parquet(path)


def svm_train(train_examples: DataFrame, max_iter: int = 100, reg_param: float = 0.01,
              num_features: int = NUM_FEATURES, work_path: str | None = None) -> DataFrame:
    """Fit a linear SVM and return ``feature, weight`` for every feature index."""
    path = work_path or scratch_path(train_examples.sparkSession, "svm-train")
    return fit_weights(as_ml_vectors(train_examples, path), max_iter, reg_param)


def fit_weights(data: DataFrame, max_iter: int = 100, reg_param: float = 0.01) -> DataFrame:
    """``feature, weight`` of a linear SVM on rows with a ``label`` and a ``features`` vector.

    Training takes hundreds of short steps, so small inputs are brought into few tasks.
    """
    data = data.coalesce(1 + data.count() // TRAINED_PER_TASK)
    model = LinearSVC(maxIter=max_iter, regParam=reg_param, fitIntercept=False,
                      standardization=False, featuresCol="features",
                      labelCol="label").fit(data)
    weights = model.coefficients.toArray().tolist()  # one value per feature index
    schema = "feature int, weight double"
    return data.sparkSession.createDataFrame(list(enumerate(weights)), schema)


def dense_weights(weights: DataFrame, num_features: int = NUM_FEATURES) -> list[float]:
    """The weight table as a list of ``num_features`` floats (missing indices are 0).

    The size is fixed by the feature space, not by the data.
    """
    dense = [0.0] * num_features
    for row in weights.where(F.col("feature").between(0, num_features - 1)).collect():
        if row["weight"] is not None:
            dense[row["feature"]] = float(row["weight"])
    return dense


def weights_literal(dense: list[float]) -> F.Column:
    """One array literal of doubles, shipped with each task's code."""
    if not all(math.isfinite(x) for x in dense):
        raise ValueError("weights must be finite")
    return F.expr("array(" + ", ".join(f"{x!r}D" for x in dense) + ")")


def score(examples: DataFrame, weights: DataFrame,
          num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``margin`` (sum of count times weight) and ``prediction`` (margin > 0).

    The weights become a single array literal of ``num_features`` doubles, a size fixed
    by the model, so scoring is a map-side expression: no join, no shuffle of the
    examples and no per-row copy of the weights.
    """
    w = weights_literal(dense_weights(weights, num_features))
    products = F.zip_with("indices", "values", lambda i, v: v * F.get(w, i))
    margin = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return (examples.withColumn("margin", margin)
            .withColumn("prediction", F.when(F.col("margin").isNull(), F.lit(None))
                        .when(F.col("margin") > 0, 1.0).otherwise(0.0).cast("double")))


def text_margin(text: str, weights: DataFrame) -> Column:
    """The margin of a text column, as the sum of its words' weights.

    For texts that need no term counts; a null text has none.
    """
    w = weights_literal(dense_weights(weights))
    return F.aggregate(tokens(text), F.lit(0.0), lambda total, word: total + F.get(w, term_feature(word)))


def hard_auc(scored: DataFrame, *by: str) -> DataFrame:
    """``*by, auc, n_pos, n_neg`` for 0/1 predictions: ``(TP/P + TN/N) / 2``, null if a class
    is empty."""
    lab, pred = F.col("label"), F.col("prediction")
    agg = scored.groupBy(*by).agg(
                     F.count_if(lab == 1).alias("n_pos"), F.count_if(lab == 0).alias("n_neg"),
                     F.count_if((lab == 1) & (pred == 1)).alias("tp"),
                     F.count_if((lab == 0) & (pred == 0)).alias("tn"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 (F.col("tp") / F.col("n_pos") + F.col("tn") / F.col("n_neg")) / 2)
    return agg.select(*by, auc.cast("double").alias("auc"), F.col("n_pos").cast("long"),
                      F.col("n_neg").cast("long"))


def word_weights(reviews: DataFrame, weights: DataFrame, k: int = 20) -> DataFrame:
    """``direction, rank, word, weight, n_reviews``: the ``k`` words that push a text most
    towards positive, and the ``k`` towards negative.

    Words hashed to the same feature share its weight.  Ties are broken by word.
    """
    words = (reviews.select(F.explode(F.array_distinct(tokens("text"))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews")))
    weight = F.get(weights_literal(dense_weights(weights)), term_feature("word"))
    pushing = (words.withColumn("weight", weight).where("weight <> 0")
               .withColumn("direction", F.when(F.col("weight") > 0, "positive").otherwise("negative")))
    top = top_k_per_group(pushing, ["direction"], [F.abs("weight").desc(), F.col("word").asc()], k)
    return top.select("direction", F.col("rank").cast("int"), "word", "weight", "n_reviews")


def search_regularisation(examples: DataFrame, reg_params=(0.001, 0.01, 0.1), folds: int = 3,
                          seed: int = 11, max_iter: int = 100) -> DataFrame:
    """Cross-validate L2 weights: ``l2, mean_auc, best``.

    An example's fold is a hash of its label and vector, so equal examples share it.  The
    mean leaves out folds that lack a class; ties for the best go to the greater weight.
    """
    spark = examples.sparkSession
    fold = F.pmod(F.xxhash64(F.lit(seed), "label", "indices", "values"), F.lit(folds)).cast("int")
    examples = materialize(examples.withColumn("fold", fold))
    vectors = as_ml_vectors(examples, scratch_path(spark, "svm-folds"))

    def area(run: tuple[float, int]) -> float | None:
        l2, i = run
        weights = fit_weights(vectors.where(F.col("fold") != i), max_iter, l2)
        return hard_auc(score(examples.where(F.col("fold") == i), weights)).first()["auc"]

    with ThreadPoolExecutor(folds) as pool:  # a fit is many short jobs, which leave room for others
        areas = list(pool.map(area, [(l2, i) for l2 in reg_params for i in range(folds)]))
    means = []
    for n, l2 in enumerate(reg_params):
        known = [x for x in areas[n * folds:(n + 1) * folds] if x is not None]
        means.append((float(l2), sum(known) / len(known) if known else None))
    best = max(means, key=lambda m: (-1.0 if m[1] is None else m[1], m[0]))
    return spark.createDataFrame([(*m, m == best) for m in means], "l2 double, mean_auc double, best boolean")


def cross_scored(examples: DataFrame, folds: int = 3, seed: int = 11, max_iter: int = 100) -> DataFrame:
    """Examples with the ``margin`` that a model trained on other examples gives them.

    An example's fold is a hash of its vector, so equal vectors share it, and each fold is
    judged by a model trained on the others.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "indices", "values"), F.lit(folds))
    examples = materialize(examples.withColumn("_fold", fold))
    with ThreadPoolExecutor(folds) as pool:
        models = list(pool.map(lambda i: svm_train(examples.where(F.col("_fold") != i), max_iter), range(folds)))
    parts = [score(examples.where(F.col("_fold") == i), model) for i, model in enumerate(models)]
    return reduce(DataFrame.unionByName, parts).drop("_fold", "prediction")


def margin_auc(scored: DataFrame) -> DataFrame:
    """``auc, n_pos, n_neg`` of raw margins: the share of pairs of a positive and a negative row
    in which the positive one has the larger margin, ties counting one half.  Null if a class is
    empty.

    Rows are counted by margin, and the margins cut into sorted ranges.  Pairs within a range
    are counted there; those across ranges follow from one total per range.
    """
    counts = (scored.groupBy("margin").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                           F.count_if(F.col("label") == 0).alias("neg"))
              .repartitionByRange("margin").withColumn("_range", F.spark_partition_id()))
    below = F.coalesce(F.sum("neg").over(Window.partitionBy("_range").orderBy("margin")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    halves = (F.col("pos").cast("decimal(19,0)") * (2 * below + F.col("neg")).cast("decimal(19,0)")).alias("halves")
    ranges = (counts.select("_range", "pos", "neg", halves)
              .groupBy("_range").agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "halves")]))
    lower = F.coalesce(F.sum("neg").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    across = F.col("pos").cast("decimal(19,0)") * (2 * lower).cast("decimal(19,0)")
    total = ranges.select("pos", "neg", (F.col("halves") + across).alias("halves")).agg(
        F.sum("halves").alias("halves"), F.coalesce(F.sum("pos"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("halves").cast("double") / 2 / F.col("n_pos") / F.col("n_neg"))
    return total.select(auc.alias("auc"), "n_pos", "n_neg")


def calibration(scored: DataFrame, groups: int = 10, key: str = "line_id") -> DataFrame:
    """Share of positive labels per margin group: ``group, n, n_pos, share_pos,
    min_margin, max_margin``.

    Rows are ordered by margin (ties by ``key``) and cut into ``groups`` groups of equal
    size (sizes differ by at most one); positions come from ``global_positions``, so
    no task holds all scores.
    """
    rows = scored.where(F.col("margin").isNotNull())
    n = rows.count()
    ranked = global_positions(rows, [F.col("margin").asc(), F.col(key).asc()], "_pos")
    group = F.floor(F.col("_pos") * groups / F.lit(max(n, 1))).cast("int")
    return (ranked.withColumn("group", group).groupBy("group")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_pos"),
                 F.min("margin").alias("min_margin"), F.max("margin").alias("max_margin"))
            .withColumn("share_pos", F.col("n_pos") / F.col("n"))
            .select("group", "n", "n_pos", "share_pos", "min_margin", "max_margin"))
