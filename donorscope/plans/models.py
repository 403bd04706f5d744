"""Learned donor scores with Spark MLlib: clusters, propensities, forecasts, imputation.

All features come from the current gift table reduced to one row per donor
and calendar year, so a donor with a tenth of all lines still yields a handful
of rows before any per-donor work. Models are MLlib estimators: training is
distributed over the donor rows, and only the fitted coefficients or trees
live on the driver.

Models that look ahead one year are trained on the year before the one they
score (features up to year Y-1, outcome in Y) and then applied to features up
to Y, so no outcome ever leaks into its own features.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.gifts import is_counted
from ..operators.current import current_gifts

CID = "CONSTITUENT_ID"
DATE = "GIFT_DATE"
AMOUNT = "GIFT_AMOUNT"

# Gift size band ladder: lower bounds of the bands of a donor's largest gift.
BAND_FLOORS = [0, 25, 100, 1000, 10000]


def donor_years(lines: DataFrame) -> DataFrame:
    """Per constituent and year of current gifts: positive gifts, their amount,
    the largest one, and net amount (reversals included)."""
    cur = current_gifts(lines, [CID, DATE, AMOUNT]).filter(F.col(CID).isNotNull() & F.col(DATE).isNotNull())
    counted = is_counted()
    amount = F.col(AMOUNT).cast("double")
    return cur.groupBy(CID, F.year(DATE).alias("year")).agg(
        F.count(F.when(counted, 1)).alias("gifts"),
        F.sum(F.when(counted, amount)).alias("amount"),
        F.max(F.when(counted, amount)).alias("largest"),
        F.sum(amount).alias("net"))


def _log(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)))


FEATURES = ["gave_y", "log_amount_y", "gifts_y", "log_amount_y1", "gifts_y1", "log_amount_y2",
            "years_given", "log_total", "total_gifts", "years_since_first", "years_since_last",
            "log_largest", "log_mean_gift", "band_y"]


def band_index(amount: Column) -> Column:
    """1-based band of a positive amount on :data:`BAND_FLOORS`; 0 for none."""
    out = F.lit(1)
    for i, floor in enumerate(BAND_FLOORS[1:], start=2):
        out = F.when(amount >= F.lit(float(floor)), F.lit(i)).otherwise(out)
    return F.when(amount.isNull() | (amount <= 0), F.lit(0)).otherwise(out)


def features_at(years: DataFrame, year: int) -> DataFrame:
    """Per donor with a positive gift up to ``year``: features from those years only."""
    upto = years.filter((F.col("year") <= year) & (F.col("gifts") > 0))
    at = lambda y, c: F.sum(F.when(F.col("year") == y, F.col(c)))
    agg = upto.groupBy(CID).agg(
        at(year, "amount").alias("amount_y"), at(year, "gifts").alias("gifts_y"),
        at(year - 1, "amount").alias("amount_y1"), at(year - 1, "gifts").alias("gifts_y1"),
        at(year - 2, "amount").alias("amount_y2"),
        F.max(F.when(F.col("year") == year, F.col("largest"))).alias("largest_y"),
        F.count(F.lit(1)).alias("years_given"),
        F.sum("amount").alias("total"), F.sum("gifts").alias("total_gifts"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.max("largest").alias("largest"))
    return agg.select(
        CID,
        (F.coalesce(F.col("gifts_y"), F.lit(0)) > 0).cast("double").alias("gave_y"),
        _log(F.col("amount_y")).alias("log_amount_y"),
        F.coalesce(F.col("gifts_y"), F.lit(0)).cast("double").alias("gifts_y"),
        _log(F.col("amount_y1")).alias("log_amount_y1"),
        F.coalesce(F.col("gifts_y1"), F.lit(0)).cast("double").alias("gifts_y1"),
        _log(F.col("amount_y2")).alias("log_amount_y2"),
        F.col("years_given").cast("double").alias("years_given"),
        _log(F.col("total")).alias("log_total"),
        F.col("total_gifts").cast("double").alias("total_gifts"),
        (F.lit(year) - F.col("first_year")).cast("double").alias("years_since_first"),
        (F.lit(year) - F.col("last_year")).cast("double").alias("years_since_last"),
        _log(F.col("largest")).alias("log_largest"),
        _log(F.col("total") / F.col("total_gifts")).alias("log_mean_gift"),
        band_index(F.col("largest_y")).cast("double").alias("band_y"))


def outcome_in(years: DataFrame, year: int) -> DataFrame:
    """Per donor: positive giving, net giving and band of largest gift in ``year``."""
    return years.filter(F.col("year") == year).select(
        CID, (F.col("gifts") > 0).cast("int").alias("gave_next"),
        F.col("net").alias("net_next"), band_index(F.col("largest")).alias("band_next"))


def _with_outcome(features: DataFrame, years: DataFrame, year: int) -> DataFrame:
    joined = features.join(outcome_in(years, year), CID, "left")
    return joined.fillna({"gave_next": 0, "net_next": 0.0, "band_next": 0})


def _assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep")


def _probability(df: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def _fit(pipeline: Pipeline, train: DataFrame):
    """Fit with the training rows kept in memory (spilling to disk) for the
    iterations, then release them."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


# The lapse population and its exact label, for DuckDB over the gifts table:
# donors with a counted current gift in 2024, label 1 when they have one in 2025.
LAPSE_POPULATION_LABELS_SQL = """
WITH cur AS (
    SELECT * FROM gifts
    QUALIFY row_number() OVER (PARTITION BY GIFT_ID ORDER BY ENTERED_AT DESC) = 1
), counted AS (
    SELECT CONSTITUENT_ID, year(GIFT_DATE) AS y FROM cur
    WHERE CONSTITUENT_ID IS NOT NULL AND GIFT_DATE IS NOT NULL AND GIFT_AMOUNT > 0
)
SELECT CONSTITUENT_ID, CAST(max(CASE WHEN y = 2025 THEN 1 ELSE 0 END) AS INTEGER) AS label
FROM counted
GROUP BY CONSTITUENT_ID
HAVING max(CASE WHEN y = 2024 THEN 1 ELSE 0 END) = 1
"""


def lapse_propensity(lines: DataFrame, year: int = 2024) -> DataFrame:
    """Each donor with a positive gift in ``year``: whether they gave in
    ``year + 1`` (label) and the learned probability that they would (p_give)."""
    years = donor_years(lines)
    train = _with_outcome(features_at(years, year - 1).filter("gave_y > 0"), years, year)
    model = _fit(Pipeline(stages=[
        _assembler(FEATURES),
        LogisticRegression(labelCol="gave_next", featuresCol="features", maxIter=50, regParam=0.01)]),
        train)
    population = _with_outcome(features_at(years, year).filter("gave_y > 0"), years, year + 1)
    scored = model.transform(population)
    return scored.select(CID, F.col("gave_next").cast("int").alias("label"),
                         _probability(scored).alias("p_give"))


def next_year_giving_forecast(lines: DataFrame, year: int = 2025, active_years: int = 3) -> DataFrame:
    """Forecast of each donor's net giving in ``year + 1``.

    Donors are those with a positive gift in the last ``active_years`` years up
    to ``year``. A linear regression learns next-year net giving (an expected
    value, so forecasts add up over donors) from the features one year earlier
    plus the raw net giving of the last two years; ``last_year_net`` is shown
    for comparison.
    """
    years = donor_years(lines)

    def active(at: int) -> DataFrame:
        nets = years.filter(F.col("year").isin(at, at - 1)).groupBy(CID).agg(
            F.sum(F.when(F.col("year") == at, F.col("net"))).alias("last_year_net"),
            F.sum(F.when(F.col("year") == at - 1, F.col("net"))).alias("year_before_net"))
        recent = features_at(years, at).filter(F.col("years_since_last") < active_years)
        return (recent.join(nets, CID, "left")
                .fillna({"last_year_net": 0.0, "year_before_net": 0.0}))

    train = _with_outcome(active(year - 1), years, year)
    model = _fit(Pipeline(stages=[
        _assembler([*FEATURES, "last_year_net", "year_before_net"]),
        LinearRegression(labelCol="net_next", featuresCol="features", regParam=0.01, elasticNetParam=0.0)]),
        train)
    return (model.transform(active(year))
            .select(CID, F.lit(year + 1).alias("forecast_year"),
                    F.col("prediction").alias("forecast_net"), "last_year_net"))


def _type_stages() -> list:
    return [StringIndexer(inputCol="type", outputCol="type_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_index"], outputCols=["type_vector"], handleInvalid="keep")]


def _typed(features: DataFrame, constituents: DataFrame) -> DataFrame:
    kinds = constituents.select(CID, F.coalesce(F.trim(F.col("CONSTITUENT_TYPE")), F.lit("unknown")).alias("type"))
    return features.join(kinds, CID, "left").fillna({"type": "unknown"})


def upgrade_propensity(lines: DataFrame, constituents: DataFrame, year: int = 2025) -> DataFrame:
    """Each donor with a positive gift in ``year``: the band of their largest gift
    and the learned probability that next year's largest gift lands in a higher band."""
    years = donor_years(lines)
    train = _typed(_with_outcome(features_at(years, year - 1).filter("gave_y > 0"), years, year), constituents)
    train = train.withColumn("upgraded", (F.col("band_next") > F.col("band_y")).cast("int"))
    model = _fit(Pipeline(stages=[
        *_type_stages(),
        VectorAssembler(inputCols=[*FEATURES, "type_vector"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(labelCol="upgraded", featuresCol="features", maxIter=50, regParam=0.01)]),
        train)
    scoring = _typed(features_at(years, year).filter("gave_y > 0"), constituents)
    scored = model.transform(scoring)
    return scored.select(CID, F.col("band_y").cast("int").alias("band"),
                         _probability(scored).alias("p_upgrade"))


def cluster_rfm(master: DataFrame, k: int = 5, seed: int = 7) -> tuple[DataFrame, list[list[float]]]:
    """Scored donors of the master table grouped into ``k`` clusters on (R, F, M),
    and the cluster centres.

    ``distance`` is the Euclidean distance to the donor's cluster centre; the
    centres are ``k`` points and are applied as a literal lookup.
    """
    scores = ["R_Score", "F_Score", "M_Score"]
    # Constituents that were not scored hold 0.
    scored = master.filter(F.col("R_Score") > 0)
    points = VectorAssembler(inputCols=scores, outputCol="features").transform(
        scored.select(CID, *scores, "RFM_Segment"))
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    finally:
        points.unpersist()
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = model.transform(points).drop("features")
    squared = F.lit(0.0)
    for j, name in enumerate(scores):
        centre = F.lit(None).cast("double")
        for i, c in enumerate(centres):
            centre = F.when(F.col("cluster") == i, F.lit(c[j])).otherwise(centre)
        squared = squared + F.pow(F.col(name) - centre, 2)
    clustered = assigned.select(CID, *scores, "RFM_Segment", F.col("cluster").cast("int").alias("cluster"),
                                F.sqrt(squared).alias("distance"))
    return clustered, centres


def rfm_kmeans_clusters(master: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Scored donors of the master table with their (R, F, M) cluster."""
    return cluster_rfm(master, k, seed)[0]


def amount_features(constituents: DataFrame, lines: DataFrame) -> DataFrame:
    """Per constituent: its recorded count and type with what the gift lines show."""
    cur = current_gifts(lines, [CID, DATE, AMOUNT]).filter(is_counted())
    per = cur.groupBy(CID).agg(
        F.count(F.lit(1)).alias("line_gifts"),
        F.sum(F.col(AMOUNT).cast("double")).alias("line_amount"),
        F.max(F.col(AMOUNT).cast("double")).alias("line_largest"),
        F.count_distinct(F.year(DATE)).alias("line_years"))
    base = constituents.select(
        CID, "TOTAL_GIFT_AMOUNT",
        F.coalesce(F.trim(F.col("CONSTITUENT_TYPE")), F.lit("unknown")).alias("type"),
        F.coalesce(F.greatest(F.col("TOTAL_GIFTS"), F.lit(0)), F.lit(0)).cast("double").alias("recorded_gifts"),
        F.col("TOTAL_GIFTS").isNull().cast("double").alias("count_missing"))
    joined = base.join(per, CID, "left")
    return joined.select(
        CID, "TOTAL_GIFT_AMOUNT", "type", "recorded_gifts", "count_missing",
        F.coalesce(F.col("line_gifts"), F.lit(0)).cast("double").alias("line_gifts"),
        _log(F.col("line_amount")).alias("log_line_amount"),
        _log(F.col("line_largest")).alias("log_line_largest"),
        F.coalesce(F.col("line_years"), F.lit(0)).cast("double").alias("line_years"))


AMOUNT_FEATURES = ["recorded_gifts", "count_missing", "line_gifts", "log_line_amount",
                   "log_line_largest", "line_years", "type_vector"]


def amount_is_known(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def fit_amount_model(known: DataFrame):
    """Gradient-boosted regression of log lifetime amount on :data:`AMOUNT_FEATURES`."""
    train = known.withColumn("target", F.log1p(F.col("TOTAL_GIFT_AMOUNT")))
    return _fit(Pipeline(stages=[
        *_type_stages(),
        VectorAssembler(inputCols=AMOUNT_FEATURES, outputCol="features", handleInvalid="keep"),
        GBTRegressor(labelCol="target", featuresCol="features", maxIter=40, maxDepth=4, seed=5)]),
        train)


def predicted_amount(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn(
        "predicted_amount", F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)))


def missing_amount_imputation(constituents: DataFrame, lines: DataFrame) -> DataFrame:
    """Every constituent with a usable lifetime amount: recorded where known
    (not null, not NaN), a learned estimate otherwise. The model learns from
    the known, non-negative amounts (negative ones are net reversals)."""
    rows = amount_features(constituents, lines)
    known = amount_is_known(F.col("TOTAL_GIFT_AMOUNT"))
    model = fit_amount_model(rows.filter(known & (F.col("TOTAL_GIFT_AMOUNT") >= 0)))
    filled = predicted_amount(model, rows)
    return filled.select(
        CID,
        F.when(known, F.col("TOTAL_GIFT_AMOUNT")).otherwise(F.col("predicted_amount")).alias("TOTAL_GIFT_AMOUNT"),
        (~known).alias("imputed"))


def donor_band_migration(lines: DataFrame) -> DataFrame:
    """Observed moves between gift size bands from each year to the next: the
    outcome that :func:`upgrade_propensity` learns to predict.

    One row per (year, from_band, to_band) with the donors making that move and
    their positive giving in both years. Band 0 means no positive gift that
    year, so new donors move up from 0 and lapsed ones down to 0. Only year
    pairs inside the span of observed giving years are reported.

    Each donor-year row is emitted twice (as the year left and the year
    entered) and paired up with a hash aggregate on (donor, year), so no join
    is needed and a donor with many gifts costs one row per calendar year.
    Only the final table, at most years x 6 x 6 rows, meets an unpartitioned
    window to find the span.
    """
    zero = F.lit(0)
    nothing = F.lit(0.0)
    years = (donor_years(lines).filter(F.col("gifts") > 0)
             .select(CID, "year", F.col("amount"), band_index(F.col("largest")).alias("band")))
    halves = F.array(
        F.struct(F.col("year").alias("year"), F.col("band").alias("from_band"), zero.alias("to_band"),
                 F.col("amount").alias("amount_from"), nothing.alias("amount_to")),
        F.struct((F.col("year") - 1).alias("year"), zero.alias("from_band"), F.col("band").alias("to_band"),
                 nothing.alias("amount_from"), F.col("amount").alias("amount_to")))
    pairs = (years.select(CID, F.explode(halves).alias("h")).select(CID, "h.*")
             .groupBy(CID, "year").agg(F.max("from_band").alias("from_band"), F.max("to_band").alias("to_band"),
                                       F.sum("amount_from").alias("amount_from"),
                                       F.sum("amount_to").alias("amount_to")))
    moves = pairs.groupBy("year", "from_band", "to_band").agg(
        F.count(F.lit(1)).alias("donors"), F.sum("amount_from").alias("amount_from"),
        F.sum("amount_to").alias("amount_to"))
    whole = Window.partitionBy()
    first_year = F.min(F.when(F.col("from_band") > 0, F.col("year"))).over(whole)
    last_pair = F.max(F.when(F.col("to_band") > 0, F.col("year"))).over(whole)
    movement = (F.when(F.col("from_band") == 0, "new").when(F.col("to_band") == 0, "lapsed")
                .when(F.col("to_band") > F.col("from_band"), "up")
                .when(F.col("to_band") < F.col("from_band"), "down").otherwise("same"))
    return (moves.withColumns({"_lo": first_year, "_hi": last_pair})
            .filter(F.col("year").between(F.col("_lo"), F.col("_hi")))
            .select("year", (F.col("year") + 1).alias("next_year"), "from_band", "to_band",
                    movement.alias("movement"), "donors", "amount_from", "amount_to"))
