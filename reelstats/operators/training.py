"""Training inputs and the linear baseline.

The split is a pure function of the (user, movie) pair and a seed, so it never
depends on partitioning, ordering or the run, and all copies of a pair land on
the same side. The linear fit is a least-squares solve from one pass of
partial sums (MLlib's normal-equation solver).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.titles import keeps_prefix_year
from reelstats.operators.joins import movie_side
from reelstats.sql_text import MOVIES_CTE, TITLE_YEARS_CTE, VALID_RATINGS_CTE, with_ctes

# Constants of the arithmetic split hash: h = (user * 7919 + movie * 104729 + seed) mod 1000003,
# bucket = (h * h mod 1000003) mod 100. All intermediate values fit in 64 bits.
HASH_USER_FACTOR = 7919
HASH_MOVIE_FACTOR = 104729
HASH_MODULUS = 1000003


def training_set(valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Rating triples of catalog movies whose title passes the prefix year rule."""
    dated = movies.where(keeps_prefix_year(F.col("title")))
    side = movie_side(dated, catalog_rows, [])
    return valid.join(side, "movie_id", "left_semi").select("user_id", "movie_id", "rating")


def split_bucket(user_id, movie_id, seed: int = 42):
    """The pair's bucket 0..99 in exact 64-bit integer arithmetic.

    Operands are reduced modulo the prime first, so products stay far below
    2^63 for any 64-bit id.
    """
    m = F.lit(HASH_MODULUS).cast("bigint")
    u = F.pmod(user_id.cast("bigint"), m)
    i = F.pmod(movie_id.cast("bigint"), m)
    h = F.pmod(u * F.lit(HASH_USER_FACTOR) + i * F.lit(HASH_MOVIE_FACTOR) + F.lit(seed), m)
    return F.pmod(F.pmod(h * h, m), F.lit(100)).cast("int")


def train_test_split(triples: DataFrame, seed: int = 42, train_pct: int = 80) -> DataFrame:
    """Tag each row ``train`` (bucket < train_pct) or ``test``."""
    bucket = split_bucket(F.col("user_id"), F.col("movie_id"), seed)
    return triples.select("user_id", "movie_id", "rating", bucket.alias("bucket")).withColumn(
        "split", F.when(F.col("bucket") < F.lit(train_pct), F.lit("train")).otherwise(F.lit("test"))
    )


def assemble_features(split_rows: DataFrame) -> DataFrame:
    """Pack ``[user_id, movie_id]`` into the feature vector, also shown as a list."""
    assembler = VectorAssembler(inputCols=["user_id", "movie_id"], outputCol="features_vec")
    return assembler.transform(split_rows).select(
        "user_id", "movie_id", "rating", "split", vector_to_array("features_vec").alias("features")
    )


def fit_linear(train_rows: DataFrame) -> LinearRegressionModel:
    """Unpenalised least squares of rating on the raw ids, with intercept."""
    assembler = VectorAssembler(inputCols=["user_id", "movie_id"], outputCol="features")
    lr = LinearRegression(
        featuresCol="features",
        labelCol="rating",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        solver="normal",
    )
    return lr.fit(assembler.transform(train_rows.select("user_id", "movie_id", "rating")))


def linear_coefficients(model: LinearRegressionModel, train_rows: DataFrame) -> DataFrame:
    """One row: intercept, the two slopes and the number of rows fitted."""
    intercept, coef_user, coef_movie = model_coefficients(model)
    return train_rows.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(intercept).alias("intercept"),
        F.lit(coef_user).alias("coef_user"),
        F.lit(coef_movie).alias("coef_movie"),
        "n_rows",
    )


def model_coefficients(model: LinearRegressionModel) -> tuple[float, float, float]:
    coef = model.coefficients.toArray().tolist()
    return float(model.intercept), float(coef[0]), float(coef[1])


def linear_predict(test_rows: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Unclipped predictions ``intercept + coef_user*user + coef_movie*movie``,
    as one code-generated expression with the fitted constants."""
    intercept, coef_user, coef_movie = model_coefficients(model)
    return test_rows.select(
        "user_id",
        "movie_id",
        "rating",
        (
            F.lit(intercept)
            + F.lit(coef_user) * F.col("user_id").cast("double")
            + F.lit(coef_movie) * F.col("movie_id").cast("double")
        ).alias("prediction"),
    )


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """RMSE and R squared over scored rows, in one aggregation."""
    err2 = F.pow(F.col("rating") - F.col("prediction"), 2)
    return predictions.agg(
        F.sum(err2).alias("sse"),
        (F.var_pop("rating") * F.count(F.lit(1))).alias("sst"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(
        F.sqrt(F.col("sse") / F.col("n_rows")).alias("rmse"),
        (F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
        "n_rows",
    )


TRAINING_SET_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    TITLE_YEARS_CTE,
    body="SELECT user_id, movie_id, rating FROM valid WHERE movie_id IN (SELECT movie_id FROM title_years WHERE keep_prefix)",
)
_SPLIT_BODY = """split AS (
  SELECT user_id, movie_id, rating, CAST(((h * h) % 1000003) % 100 AS INTEGER) AS bucket FROM (
    SELECT *, (user_id * 7919 + movie_id * 104729 + 42) % 1000003 AS h FROM training)),
tagged AS (SELECT *, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM split)"""
_TRAINING_CTE = (
    "training AS (SELECT user_id, movie_id, rating FROM valid "
    "WHERE movie_id IN (SELECT movie_id FROM title_years WHERE keep_prefix))"
)
TRAIN_TEST_SPLIT_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    TITLE_YEARS_CTE,
    _TRAINING_CTE,
    _SPLIT_BODY,
    body="SELECT user_id, movie_id, rating, bucket, split FROM tagged",
)
ASSEMBLE_FEATURES_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    TITLE_YEARS_CTE,
    _TRAINING_CTE,
    _SPLIT_BODY,
    body="SELECT user_id, movie_id, rating, split, [CAST(user_id AS DOUBLE), CAST(movie_id AS DOUBLE)] AS features FROM tagged",
)
# Normal equations of the two-regressor least-squares fit from population moments.
_FIT_CTE = """fit AS (
  SELECT avg(rating) - bu * avg(user_id) - bm * avg(movie_id) AS intercept, bu AS coef_user, bm AS coef_movie,
         n_rows FROM (
    SELECT *, (cur * cmm - cmr * cum) / (cuu * cmm - cum * cum) AS bu,
              (cmr * cuu - cur * cum) / (cuu * cmm - cum * cum) AS bm FROM (
      SELECT var_pop(user_id) AS cuu, var_pop(movie_id) AS cmm, covar_pop(user_id, movie_id) AS cum,
             covar_pop(user_id, rating) AS cur, covar_pop(movie_id, rating) AS cmr, count(*) AS n_rows
      FROM tagged WHERE split = 'train')) m, (SELECT * FROM tagged WHERE split = 'train') t
  GROUP BY bu, bm, n_rows)"""
LINEAR_FIT_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    TITLE_YEARS_CTE,
    _TRAINING_CTE,
    _SPLIT_BODY,
    _FIT_CTE,
    body="SELECT intercept, coef_user, coef_movie, n_rows FROM fit",
)
LINEAR_PREDICT_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    TITLE_YEARS_CTE,
    _TRAINING_CTE,
    _SPLIT_BODY,
    _FIT_CTE,
    body="""SELECT user_id, movie_id, rating, intercept + coef_user * user_id + coef_movie * movie_id AS prediction
FROM tagged, fit WHERE split = 'test'""",
)
_METRICS = """SELECT sqrt(avg((rating - prediction) ^ 2)) AS rmse,
  1 - sum((rating - prediction) ^ 2) / (var_pop(rating) * count(*)) AS r2"""
REGRESSION_METRICS_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    TITLE_YEARS_CTE,
    _TRAINING_CTE,
    _SPLIT_BODY,
    _FIT_CTE,
    body=f"""{_METRICS}, count(*) AS n_rows FROM (
  SELECT rating, intercept + coef_user * user_id + coef_movie * movie_id AS prediction
  FROM tagged, fit WHERE split = 'test')""",
)
LINEAR_BASELINE_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    TITLE_YEARS_CTE,
    _TRAINING_CTE,
    _SPLIT_BODY,
    _FIT_CTE,
    body=f"""SELECT intercept, coef_user, coef_movie, rmse, r2, fit.n_rows AS n_train, n_test FROM fit, (
  {_METRICS}, count(*) AS n_test FROM (
    SELECT rating, intercept + coef_user * user_id + coef_movie * movie_id AS prediction
    FROM tagged, fit WHERE split = 'test'))""",
)
