"""Studies built on the incident history: station placement, a firearm
classifier and a monthly volume forecast."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import hour_of, valid_hhmm
from blotter.functions.codes import has_known_point, is_firearm
from blotter.functions.dates import iso_weekday, month_index
from blotter.plans.common import occurred_on
from blotter.session import ensure_checkpoint_dir
from blotter.sources.tables import incidents, stations

# Planar distance for the placement study: a degree of longitude weighs
# cos(34 degrees) of a degree of latitude (the city's latitude).
LON_WEIGHT = math.cos(math.radians(34.0))
MAX_ROUNDS = 100
CENTRES_AT_ONCE = 256


def _round_sums(centres: list[tuple[int, float, float]],
                previous: list[tuple[int, float, float]] | None):
    """Per-partition step of one round: assign each weighted point to its
    nearest centre (ties to the lowest id) and emit, per centre, the point
    weight and weighted coordinate sums, plus the weight of points whose
    centre differs from the previous round's."""
    ids = np.array([c[0] for c in centres])
    cla = np.array([c[1] for c in centres])
    clo = np.array([c[2] for c in centres])
    pla = np.array([c[1] for c in previous]) if previous else None
    plo = np.array([c[2] for c in previous]) if previous else None

    def nearest(lat, lon, la, lo):
        best, least = np.zeros(len(lat), np.int64), np.full(len(lat), np.inf)
        for i in range(0, len(la), CENTRES_AT_ONCE):
            part = slice(i, i + CENTRES_AT_ONCE)
            d = (lat[:, None] - la[part]) ** 2 + ((lon[:, None] - lo[part]) * LON_WEIGHT) ** 2
            nearer = d.min(axis=1) < least
            best[nearer] = i + d[nearer].argmin(axis=1)
            least[nearer] = d[nearer].min(axis=1)
        return best

    def step(batches):
        k = len(ids)
        n = np.zeros(k)
        slat = np.zeros(k)
        slon = np.zeros(k)
        changed = 0.0
        for pdf in batches:
            lat, lon, w = (pdf["lat"].to_numpy(), pdf["lon"].to_numpy(),
                           pdf["n"].to_numpy(dtype=float))
            a = nearest(lat, lon, cla, clo)
            n += np.bincount(a, weights=w, minlength=k)
            slat += np.bincount(a, weights=w * lat, minlength=k)
            slon += np.bincount(a, weights=w * lon, minlength=k)
            if pla is not None:
                changed += float(w[nearest(lat, lon, pla, plo) != a].sum())
        yield pd.DataFrame({"c": ids, "n": n, "slat": slat, "slon": slon,
                            "changed": np.full(k, changed)})
    return step


def station_relocation_kmeans(spark: SparkSession, data_dir: str,
                              max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Move each station to the centre of the located firearm incidents it
    serves, round by round (Lloyd's iteration from the station positions).

    Incidents are reduced to weighted distinct points once and
    checkpointed to the shared folder.  Each round is one pass over the
    points: every partition assigns its points with NumPy and emits one row
    per centre, and Spark sums those rows; only the centres (as many as
    stations) come back to the driver."""
    st = stations(spark, data_dir).select("station_id", "station_lat", "station_lon")
    centres = sorted((int(r[0]), float(r[1]), float(r[2])) for r in st.collect())
    ensure_checkpoint_dir(spark)
    points = (incidents(spark, data_dir)
              .where(has_known_point() & is_firearm("weapon_used_cd"))
              .groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
              .checkpoint())
    schema = "c int, n double, slat double, slon double, changed double"
    previous = None
    rounds = 0
    stats: dict = {}
    while rounds < max_rounds:
        rounds += 1
        rows = (points.mapInPandas(_round_sums(centres, previous), schema)
                .groupBy("c").agg(F.sum("n").alias("n"), F.sum("slat").alias("slat"),
                                  F.sum("slon").alias("slon"),
                                  F.sum("changed").alias("changed"))
                .collect())
        stats = {r.c: r for r in rows if r.n > 0}
        changed = previous is None or any(r.changed > 0 for r in rows)
        previous = centres
        centres = [(cid, stats[cid].slat / stats[cid].n, stats[cid].slon / stats[cid].n)
                   if cid in stats else (cid, la, lo) for cid, la, lo in centres]
        if not changed:
            break
    result = [(cid, la, lo, int(round(stats[cid].n)) if cid in stats else 0, rounds)
              for cid, la, lo in centres]
    return spark.createDataFrame(
        result, "station_id int, centre_lat double, centre_lon double, "
                "point_count bigint, rounds int")


# When, where and what: the columns that the firearm classifier looks at.
FEATURES = ("hour", "month", "weekday", "area_key", "cell", "premise_key", "offence_key")


def firearm_features(df: DataFrame) -> DataFrame:
    """Label (firearm or not) and raw features of each incident row."""
    hhmm = F.col("time_occ")
    return df.select(
        "dr_no",
        F.when(is_firearm("weapon_used_cd"), 1.0).otherwise(0.0).alias("label"),
        F.when(valid_hhmm(hhmm), hour_of(hhmm)).otherwise(-1).cast("string").alias("hour"),
        F.coalesce(F.month(occurred_on()).cast("string"), F.lit("none")).alias("month"),
        F.coalesce(iso_weekday(occurred_on()).cast("string"), F.lit("none")).alias("weekday"),
        F.col("area").cast("string").alias("area_key"),
        F.coalesce(F.col("premis_cd").cast("string"), F.lit("none")).alias("premise_key"),
        F.col("crm_cd").cast("string").alias("offence_key"),
        F.when(has_known_point(), F.concat_ws(" ", F.floor(F.col("lat") * 20), F.floor(F.col("lon") * 20)))
        .otherwise("none").alias("cell"),
    )


def weapon_involvement_model(spark: SparkSession, data_dir: str,
                             test_share: int = 20, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Train a logistic regression predicting a firearm from time, place,
    premise and offence; report held-out quality.

    Rows are split by a hash of the report number (about ``test_share``
    percent held out; all rows of a report fall on one side).  Returns one
    row per split with its size, positive rate, area under the ROC curve
    and accuracy at 0.5."""
    data = firearm_features(incidents(spark, data_dir))
    bucket = F.pmod(F.xxhash64("dr_no"), F.lit(100))
    train = data.where(bucket >= test_share)
    test = data.where(bucket < test_share)
    stages = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep")
              for c in features]
    stages.append(OneHotEncoder(inputCols=[c + "_i" for c in features],
                                outputCols=[c + "_v" for c in features], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[c + "_v" for c in features], outputCol="features"))
    stages.append(LogisticRegression(maxIter=50, regParam=0.001, elasticNetParam=1.0))
    model = Pipeline(stages=stages).fit(train)
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC")
    out = []
    for name, part in (("train", train), ("test", test)):
        scored = model.transform(part)
        auc = evaluator.evaluate(scored)
        s = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("rate"),
                       F.avg((F.col("prediction") == F.col("label")).cast("double"))
                       .alias("accuracy")).first()
        out.append((name, int(s.rows), float(s.rate or 0.0), float(auc),
                    float(s.accuracy or 0.0)))
    return spark.createDataFrame(
        out, "split string, rows bigint, positive_rate double, auc double, accuracy double")


def monthly_counts(df: DataFrame) -> DataFrame:
    """Incidents per area and month index, gap-free from the area's first month
    to the last month of any area."""
    counts = (df.select("area", month_index(occurred_on()).alias("mi"))
              .where(F.col("mi").isNotNull())
              .groupBy("area", "mi").agg(F.count(F.lit(1)).alias("n")))
    months = (counts.groupBy("area").agg(F.min("mi").alias("lo")).join(counts.agg(F.max("mi").alias("hi")))
              .select("area", F.explode(F.sequence("lo", "hi")).alias("mi")))
    return months.join(counts, ["area", "mi"], "left").fillna(0, subset=["n"])


def forecast_from(history: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast each area from a gap-free monthly history (area, mi, n).

    One area's months are few incidents each, so the city as a whole gives the
    level (the last twelve months) and the season (each calendar month against the
    mean of all); an area's share of all incidents scales both.  The forecasts are
    for the ``horizon`` months after the last one."""
    city = history.groupBy("mi").agg(F.sum("n").alias("n"))
    whole = city.agg(F.max("mi").alias("last"), F.avg("n").alias("mean"), F.sum("n").alias("total"))
    level = city.join(whole).where("mi > last - 12").agg(F.avg("n").alias("level"))
    season = city.groupBy((F.col("mi") % 12).alias("moy")).agg(F.avg("n").alias("usual"))
    ahead = (history.groupBy("area").agg(F.sum("n").alias("own")).join(whole).join(level)
             .withColumn("mi", F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon))))
    volume = F.col("level") * F.coalesce(F.col("usual") / F.col("mean"), F.lit(1.0))
    return (ahead.join(season, ahead.mi % 12 == season.moy, "left")
            .select("area", F.floor(F.col("mi") / 12).cast("int").alias("year"),
                    (F.col("mi") % 12 + 1).cast("int").alias("month"),
                    (volume * F.col("own") / F.col("total")).alias("forecast_count")))


def monthly_volume_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Forecast the next ``horizon`` months of incidents for every area."""
    return forecast_from(monthly_counts(incidents(spark, data_dir)), horizon)
