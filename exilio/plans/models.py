"""Estimates built on the extracts: a trend forecast, a nowcast and a recognition model.

The forecast and nowcast are closed-form aggregates (sums of products per
country), so they are ordinary grouped jobs. The recognition model is Spark
MLlib logistic regression over decision groups weighted by their counts, so
training scales with the number of (host, origin, procedure, year) groups, not
with rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exilio.plans.jobs import DEFAULT_STAMP
from exilio.sources.datasets import ASYLUM_ISO, ORIGIN_ISO, by_table
from exilio.sources.lake import materialize, new_run_folder
from exilio.sources.landed import read_landed_table

def applications_forecast(applications: DataFrame, forecast_year: int | None = None) -> DataFrame:
    """National applications per host in one year from a least-squares linear trend.

    Fitted on each host's totals of all years before ``forecast_year``, however
    they move. By default that is the last year with applications, which is
    still being reported. With one year the forecast repeats it. Forecasts are
    floored at 0. Output: host code, years_used, first_year, last_year,
    last_applied, slope (applications per year), forecast_year, forecast.
    """
    # one scan of the applications: the annual totals (hosts x years) are stored once
    annual = materialize(applications.where(F.col("year").isNotNull() & F.col(ASYLUM_ISO).isNotNull())
                         .groupBy("year", ASYLUM_ISO).agg(F.sum("applied").alias("applied"))
                         .where(F.col("applied").isNotNull()))
    if forecast_year is None:
        forecast_year = annual.agg(F.max("year")).scalar()
    full = annual.where(F.col("year") < F.lit(forecast_year))
    x = F.col("year").cast("double")
    y = F.col("applied").cast("double")
    fit = full.groupBy(ASYLUM_ISO).agg(
        F.count(F.lit(1)).alias("years_used"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.max_by("applied", "year").alias("last_applied"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
    n = F.col("years_used").cast("double")
    denominator = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denominator != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope)
    intercept = (F.col("sy") - F.col("slope") * F.col("sx")) / n
    target = F.lit(forecast_year).cast("int")
    forecast = F.greatest(F.lit(0.0), intercept + F.col("slope") * target.cast("double"))
    return fit.select(ASYLUM_ISO, "years_used", "first_year", "last_year", "last_applied",
                      "slope", target.alias("forecast_year"), forecast.alias("forecast"))


def displaced_population_nowcast(displaced: DataFrame, applications: DataFrame, decisions: DataFrame) -> DataFrame:
    """Displaced population per (host, origin) for the year after the last published one.

    nowcast = last published total + applications lodged in the nowcast year -
    claims rejected or closed in it, 0 at least. Recognised applicants stay in
    the population, so recognition changes nothing. Every pair with a published
    total, an application or a decision gets a row; what it lacks counts as 0,
    except that ``published_total`` stays NULL.
    """
    pair = [ASYLUM_ISO, ORIGIN_ISO]
    last_year = displaced.agg(F.max("year")).scalar()
    measures = ["published_total", "applied_this_year", "ended_this_year"]

    def part(rows: DataFrame, year: int | None, name: str, value: Column) -> DataFrame:
        return rows.where(F.col("year") == F.lit(year)).select(
            *pair, *[(value if m == name else F.lit(None)).cast("long").alias(m) for m in measures])

    following = None if last_year is None else last_year + 1
    ended = F.coalesce("dec_rejected", F.lit(0)) + F.coalesce("dec_closed", F.lit(0))
    parts = (part(displaced, last_year, "published_total", F.col("total"))
             .unionByName(part(applications, following, "applied_this_year", F.col("applied")))
             .unionByName(part(decisions, following, "ended_this_year", ended)))
    known = parts.groupBy(*pair).agg(*[F.sum(m).alias(m) for m in measures])
    applied, left = (F.coalesce(m, F.lit(0)) for m in measures[1:])
    return known.select(
        F.lit(following).cast("int").alias("year"), *pair, F.lit(last_year).cast("int").alias("published_year"),
        "published_total", applied.alias("applied_this_year"), left.alias("ended_this_year"),
        F.greatest(F.lit(0), F.coalesce("published_total", F.lit(0)) + applied - left).alias("nowcast_total"))


def decision_groups(decisions: DataFrame) -> DataFrame:
    """Decisions per (host, origin, procedure, year): recognised and all decided."""
    keys = [ASYLUM_ISO, ORIGIN_ISO, "procedure_type", "year"]
    outcomes = ["dec_recognized", "dec_other", "dec_rejected", "dec_closed"]
    rows = decisions.where(F.col("year").isNotNull())
    g = rows.groupBy(*keys).agg(
        F.sum(F.coalesce("dec_recognized", F.lit(0))).alias("recognized"),
        F.sum(sum((F.coalesce(c, F.lit(0)) for c in outcomes), F.lit(0))).alias("decided"))
    return (g.where(F.col("decided") > 0)
            .fillna("unknown", subset=[ASYLUM_ISO, ORIGIN_ISO, "procedure_type"]))


def _weighted_examples(groups: DataFrame) -> DataFrame:
    """Each group as two weighted examples: recognised (label 1) and not (label 0)."""
    positive = groups.select("*", F.lit(1.0).alias("label"), F.col("recognized").cast("double").alias("weight"))
    negative = groups.select("*", F.lit(0.0).alias("label"),
                             (F.col("decided") - F.col("recognized")).cast("double").alias("weight"))
    return positive.unionByName(negative).where(F.col("weight") > 0)


def recognition_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    cats = [ASYLUM_ISO, ORIGIN_ISO, "procedure_type"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["year_f"], outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def recognition_outcome_model(decisions: DataFrame, holdout_years: int = 1,
                              model_path: str | None = None) -> DataFrame:
    """Probability that a decision recognises the applicant, per (host, origin, procedure, year).

    Trained on decision outcomes of all but the last ``holdout_years`` years
    (each group weighted by its decisions) and applied to every group. The
    fitted pipeline is saved to ``model_path`` (by default a fresh folder under
    the shared checkpoint folder) and scoring uses the saved model, which can
    be reloaded later with ``PipelineModel.load``. Output: the group keys,
    decided, recognized, observed_rate, predicted_rate and whether the group
    was held out of training. If no year would be left to learn from, none is
    held out; without decisions there are no rows.
    """
    # the pipeline stages each pass over their input; the decision groups are
    # stored once so the decisions table is scanned a single time
    groups = materialize(decision_groups(decisions).withColumn("year_f", F.col("year").cast("double")))
    first, last = groups.agg(F.min("year"), F.max("year")).first()
    keys = [ASYLUM_ISO, ORIGIN_ISO, "procedure_type", "year", "decided", "recognized"]
    if last is None:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (
            ("observed_rate", "double"), ("predicted_rate", "double"), ("held_out", "boolean"))]
        return groups.select(*keys, *nothing)
    cutoff = last - holdout_years if first <= last - holdout_years else last
    train = _weighted_examples(groups.where(F.col("year") <= cutoff))
    path = model_path or new_run_folder(decisions.sparkSession, "recognition-model")
    recognition_pipeline().fit(train).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(groups.withColumn("weight", F.lit(1.0)))
    return scored.select(
        *keys, (F.col("recognized") / F.col("decided")).alias("observed_rate"),
        vector_to_array("probability")[1].alias("predicted_rate"),
        (F.col("year") > cutoff).alias("held_out"))


def run_applications_forecast(spark: SparkSession, folder: str, stamp: str | int = DEFAULT_STAMP) -> DataFrame:
    """Forecast the year before the intake ``stamp``'s, from all years before it.

    Countries report a year's applications well into the next one, so at intake
    the year before counts as unfinished, and every earlier one as complete.
    """
    return applications_forecast(read_landed_table(spark, folder, by_table("asylum_applications")),
                                 int(str(stamp)[:4]) - 1)


def run_displaced_population_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    return displaced_population_nowcast(
        read_landed_table(spark, folder, by_table("displaced_population")),
        read_landed_table(spark, folder, by_table("asylum_applications")),
        read_landed_table(spark, folder, by_table("asylum_decisions")))


def run_recognition_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    return recognition_outcome_model(read_landed_table(spark, folder, by_table("asylum_decisions")))
