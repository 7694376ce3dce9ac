"""Price model: train on clean listings, report holdout error, predict prices.

A Spark ML pipeline (category means and a gradient boosted tree regressor
on log price) trained and applied on executors.  The
holdout is a deterministic hash of (source, listing_id), so a listing never
sits on both sides and every run splits the same way.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.functions.text import clean_text, strip_title
from autolot.operators.normalize import raw_listing_row
from autolot.operators.validate import range_bounds
from autolot.plans import listing_queries
from autolot.plans.export_queries import reprocess_exports
from autolot.session import job_dir, use_utc
from autolot.sources.tables import read_table

CATEGORICAL = ["make", "model", "fuel_type", "gearbox_type", "global_status", "region"]
NUMERIC = ["year", "mileage_km"]
HOLDOUT_PERCENT = 20
BUCKETS = 4096


def holdout_flag() -> F.Column:
    """True for about 20 percent of listings, by a hash of (source, listing_id)."""
    bucket = F.pmod(F.xxhash64("source", "listing_id"), F.lit(100))
    return bucket < HOLDOUT_PERCENT


def model_features(df: DataFrame) -> DataFrame:
    """Feature columns. Categories become the number of one of ``BUCKETS`` by their hash, nulls
    among them, so their free text needs no list of labels. Unknown numbers become -1, which the trees
    can tell from all others; no row is dropped."""
    bucket = lambda *names: F.pmod(F.xxhash64(*names), F.lit(BUCKETS)).cast("double")
    cols = {c + "_bucket": bucket(c) for c in CATEGORICAL}
    cols["make_model_bucket"] = bucket("make", "model")
    cols.update({c + "_num": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMERIC})
    cols["negotiable_num"] = F.coalesce(F.col("negotiable").cast("double"), F.lit(0.0))
    return df.withColumns(cols)


def price_pipeline() -> Pipeline:
    """Boosted trees on the mean log price of each category and on the numeric features."""
    categories = [*CATEGORICAL, "make_model"]
    encoder = TargetEncoder(inputCols=[c + "_bucket" for c in categories], outputCols=[c + "_mean" for c in categories],
                            labelCol="log_price", targetType="continuous", handleInvalid="keep", smoothing=5.0)
    # The encoder's columns are marked as categories; a computed column is a plain number.
    levels = SQLTransformer(statement="SELECT *, {} FROM __THIS__".format(
        ", ".join(f"{c}_mean + 0D AS {c}_level" for c in categories)))
    assembler = VectorAssembler(
        inputCols=[c + "_level" for c in categories] + [c + "_num" for c in NUMERIC] + ["negotiable_num"],
        outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="log_price", predictionCol="log_pred",
                       maxIter=30, maxDepth=5, stepSize=0.1, seed=7)
    return Pipeline(stages=[encoder, levels, assembler, gbt])


def train_price_model(rows: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training side of priced rows, save the model, and return it
    with the holdout metrics (rmse, mae, r2, baseline_rmse)."""
    priced = model_features(rows.filter(F.col("price_tnd") > 0)).withColumn(
        "log_price", F.log(F.col("price_tnd"))).withColumn("_holdout", holdout_flag())
    train = priced.filter(~F.col("_holdout"))
    test = priced.filter(F.col("_holdout"))
    model = price_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    mean_price = train.agg(F.avg("price_tnd")).first()[0]
    scored = predict_with(model, test)
    err = F.col("predicted_price_tnd") - F.col("price_tnd")
    price = F.col("price_tnd")
    row = scored.agg(
        F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"), F.var_pop(price).alias("variance"),
        F.avg((price - F.lit(mean_price)) ** 2).alias("baseline_mse"),
    ).first()
    r2 = 1.0 - row["mse"] / row["variance"] if row["variance"] else 0.0
    metrics = rows.sparkSession.createDataFrame(
        [("rmse", row["mse"] ** 0.5), ("mae", row["mae"]), ("r2", r2), ("baseline_rmse", row["baseline_mse"] ** 0.5)],
        "metric string, value double")
    return model, metrics


def predict_with(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_price_tnd`` (exp of the predicted log price: finite, > 0)."""
    feats = rows if "negotiable_num" in rows.columns else model_features(rows)
    return model.transform(feats).withColumn("predicted_price_tnd", F.exp(F.col("log_pred")))


def _kept(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Kept listings written once to the job folder; training reads the table
    several times (indexing, imputation, boosting rounds)."""
    listing_queries.kept_items(spark, base_dir).write.mode("overwrite").parquet(f"{out}/kept")
    return spark.read.parquet(f"{out}/kept")


def train_range_model(rows: DataFrame, path: str, share: float = 0.8) -> None:
    """Learn from priced ``rows`` the range that holds the price of about ``share`` of like cars,
    and save the model at ``path``.

    The price model is fitted to three quarters of the listings. How far it misses the
    prices of the others, up and down, gives the range around its predictions.
    """
    priced = model_features(rows.filter(F.col("price_tnd") > 0)).withColumn("log_price", F.log("price_tnd"))
    apart = F.pmod(F.xxhash64(F.lit("range"), "source", "listing_id"), F.lit(4)) == 0
    model = price_pipeline().fit(priced.filter(~apart))
    model.write().save(f"{path}/prices")
    edge = (1 - share) / 2
    misses = model.transform(priced.filter(apart)).select((F.col("log_price") - F.col("log_pred")).alias("miss"))
    (misses.agg(F.percentile_approx("miss", [edge, 1 - edge], 10000).alias("edges"))
     .select(*[F.coalesce(F.get("edges", i), F.lit(0.0)).alias(name) for i, name in enumerate(("below", "above"))])
     .write.parquet(f"{path}/range"))


def predict_range(rows: DataFrame, path: str) -> DataFrame:
    """Add ``low_price`` and ``high_price`` by the model saved at ``path``."""
    below, above = rows.sparkSession.read.parquet(f"{path}/range").first()
    guessed = PipelineModel.load(f"{path}/prices").transform(model_features(rows))
    edge = lambda miss: F.exp(F.col("log_pred") + F.lit(miss))
    return guessed.select(*rows.columns, edge(below).alias("low_price"), edge(above).alias("high_price"))


def price_range_prediction(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """The price range of every kept listing, by the model saved at ``model_path``; without one,
    a model is trained on the listings that are not held out and saved first."""
    out = job_dir(spark, "price-range")
    kept = _kept(spark, base_dir, out).withColumn("holdout", holdout_flag())
    if model_path is None:
        model_path = f"{out}/model"
        train_range_model(kept.filter(~F.col("holdout")), model_path)
    return predict_range(kept, model_path).select(
        "seq", "source", "listing_id", "price_tnd", "holdout", "low_price", "high_price")


def price_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on clean priced listings; save the model and its holdout metrics."""
    out = job_dir(spark, "price-model")
    _, metrics = train_price_model(_kept(spark, base_dir, out), f"{out}/model")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def price_prediction(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict a price for every kept listing, listings without a stated price
    included, with the model saved at ``model_path``; without one, a model is
    trained on the same listings and saved first."""
    out = job_dir(spark, "price-model")
    kept = _kept(spark, base_dir, out)
    if model_path is None:
        model_path = f"{out}/model"
        train_price_model(kept, model_path)
    return predict_with(PipelineModel.load(model_path), kept).select(
        "seq", "source", "listing_id", "price_tnd", "predicted_price_tnd")


def ad_features(ads: DataFrame) -> DataFrame:
    """Raw ad texts as the listing fields that the model knows, with ``seq``, ``url`` and ``price_tnd``.

    Texts take the form they have in kept listings. Years and mileages that no valid
    listing can have count as unknown.
    """
    rows = raw_listing_row(ads)
    bounds = range_bounds(listing_queries.AS_OF_YEAR)
    return rows.select(
        "seq", "url", "price_tnd", *[strip_title(clean_text(c)).alias(c) for c in ("make", "model", "region")],
        "fuel_type", "gearbox_type", "global_status", "negotiable",
        *[F.when(F.col(c).between(*bounds[c]), F.col(c)).alias(c) for c in NUMERIC])


def raw_ad_valuation(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Value newly scraped ads with the model saved at ``model_path``; without one, a model is
    trained on the clean listings and saved first. Every ad gets a price."""
    use_utc(spark)
    if model_path is None:
        out = job_dir(spark, "price-model")
        model_path = f"{out}/model"
        train_price_model(_kept(spark, base_dir, out), model_path)
    ads = ad_features(read_table(spark, base_dir, "ad_texts"))
    return predict_with(PipelineModel.load(model_path), model_features(ads)).select(
        "seq", "url", "price_tnd", "predicted_price_tnd")


def backtest(priced: DataFrame) -> DataFrame:
    """How well a model of all earlier quarters values each quarter's new listings.

    ``priced`` holds listings with a price and the date ``quarter``. It is read once per
    quarter, so the number of models grows with the years covered, not with the rows.
    """
    new_since = priced.groupBy("source", "listing_id").agg(F.min("quarter").alias("_first"))
    rows = priced.join(new_since, ["source", "listing_id"]).withColumn("log_price", F.log("price_tnd")).checkpoint()
    quarters = [r.quarter for r in rows.filter("quarter = _first").select("quarter").distinct().orderBy("quarter").collect()]
    results = []
    for quarter in quarters[1:]:
        earlier = model_features(rows.filter(F.col("quarter") < F.lit(quarter)))
        new = rows.filter((F.col("quarter") == F.lit(quarter)) & (F.col("_first") == F.lit(quarter)))
        known = earlier.agg(F.count(F.lit(1)).alias("n"), F.avg("price_tnd").alias("mean")).first()
        price = F.col("price_tnd")
        errors = predict_with(price_pipeline().fit(earlier), new).agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("predicted_price_tnd") - price)).alias("mae"),
            F.avg(F.abs(price - F.lit(known["mean"]))).alias("baseline")).first()
        results.append((quarter, known["n"], errors["n"], errors["mae"], errors["baseline"]))
    return priced.sparkSession.createDataFrame(
        results, "quarter date, train_rows long, test_rows long, mae double, baseline_mae double")


def price_model_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test the price model on each quarter's new listings, trained on earlier quarters only."""
    kept = listing_queries.kept_items(spark, base_dir).filter(F.col("price_tnd") > 0)
    runs = read_table(spark, base_dir, "crawl_runs").select(
        "run_id", F.to_date(F.date_trunc("quarter", "started_at")).alias("quarter"))
    return backtest(kept.join(runs, "run_id"))


def reprocess_train_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reprocess exports, train the price model on them and predict a price
    for every reprocessed listing; each output is written."""
    use_utc(spark)
    out = job_dir(spark, "reprocess-model")
    clean, corrupt = reprocess_exports(read_table(spark, base_dir, "export_lines"))
    clean.write.mode("overwrite").parquet(f"{out}/listings")
    corrupt.write.mode("overwrite").parquet(f"{out}/corrupt")
    listings = spark.read.parquet(f"{out}/listings")
    _, metrics = train_price_model(listings, f"{out}/model")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    model = PipelineModel.load(f"{out}/model")
    preds = predict_with(model, listings).select("source", "listing_id", "price_tnd",
                                                 "predicted_price_tnd")
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")
