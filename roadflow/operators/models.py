"""Learning from speeds: a short-term forecast and clusters of daily profiles.

Both build per-sensor feature rows with DataFrame aggregations and fit Spark
ML models, so training data never passes through the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import staged
from .readings import attach_locations, healthy, only_located, sensor_readings

FEATURES = ("m10", "med10", "last", "prev10")

#: Different speeds of one sensor that a slot of time keeps apart.
SPEED_BINS = 1000


def usable_speeds(messages: DataFrame, config: DataFrame) -> DataFrame:
    """Distinct healthy readings of located ids with a finite, non-negative speed, by arrival time."""
    r = only_located(healthy(sensor_readings(messages)), config)
    s = F.col("speed")
    return (r.where(~F.isnan(s) & (s >= 0) & (s < float("inf")))
            .select("link_id", F.unix_micros("timestamp").alias("t_us"), "partition", "offset", "speed"))


def speed_slots(speeds: DataFrame, first_s: int, end_s: int, slot_s: int) -> DataFrame:
    """Per link_id: its speeds summed up in slots of ``slot_s`` seconds from ``first_s`` to ``end_s``, and whether more follow.

    ``slots`` holds number, sum and last of a slot's speeds, and how often each speed came. Above ``SPEED_BINS`` different
    speeds the nearest are merged. All readings before ``first_s`` share slot -1, so that a sensor's
    row stays small however long the archive is and however often the sensor reports.
    """
    n = (end_s - first_s) // slot_s
    slot = F.floor((F.col("t_us") - first_s * 1_000_000) / (slot_s * 1_000_000))
    placed = speeds.withColumn("slot", F.greatest(F.lit(-1), F.least(F.lit(n), slot)).cast("int"))
    inside = (F.col("slot") >= 0) & (F.col("slot") < n)
    per_slot = placed.groupBy("link_id", "slot").agg(
        F.count("*").alias("n"), F.sum("speed").alias("total"),
        F.max_by("speed", F.struct("t_us", "partition", "offset")).alias("last"),
        F.histogram_numeric(F.when(inside, F.col("speed")), F.lit(SPEED_BINS)).alias("bins"))
    before = F.when(F.col("slot") < n, F.struct("slot", "n", "total", "last", "bins"))
    return per_slot.groupBy("link_id").agg(F.collect_list(before).alias("slots"), F.max(F.col("slot") == n).alias("goes_on"))


def slot_features(part: pa.RecordBatch, cuts: list[int], recent: int, horizon: int) -> pa.RecordBatch:
    """Examples of some sensors from their row of ``speed_slots``; all times count in slots, and the last cut has no target."""
    n_links, end = part.num_rows, cuts[-1]
    lists = part.column("slots")
    row = np.repeat(np.arange(n_links), lists.value_lengths().to_numpy())
    slot, n, total, last, bins = lists.flatten().flatten()
    slot = slot.to_numpy()
    # one line per sensor; slot k is in column k + 1
    count, sums, ends = (np.zeros((n_links, end + 1)) for _ in range(3))
    for table, values in ((count, n), (sums, total), (ends, last)):
        table[row, slot + 1] = values.to_numpy()
    newest = np.maximum.accumulate(np.where(count > 0, np.arange(end + 1), 0), axis=1)
    ends = np.take_along_axis(ends, newest, axis=1)

    # every speed with its frequency, in order within its sensor
    of = np.repeat(np.arange(len(slot)), bins.value_lengths().fill_null(0).to_numpy())
    speed, times = (x.to_numpy() for x in bins.flatten().flatten())
    order = np.lexsort((speed, row[of]))
    speed, times, at = speed[order], times[order], slot[of][order]

    def mean(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        k = count[:, start + 1:stop + 1].sum(axis=1)
        return k, sums[:, start + 1:stop + 1].sum(axis=1) / np.maximum(k, 1)

    out = []
    for cut in cuts:
        n10, m10 = mean(cut - recent, cut)
        n20, prev10 = mean(cut - 2 * recent, cut - recent)
        now = ends[:, cut]
        inside = (at >= cut - recent) & (at < cut)
        reached = np.append(np.cumsum(times[inside]), np.inf)
        middle = np.searchsorted(reached, np.cumsum(n10) - n10 + np.ceil(n10 / 2))
        med10 = np.append(speed[inside], 0.0)[middle]
        m10, med10 = np.where(n10 > 0, m10, now), np.where(n10 > 0, med10, now)
        if cut == end:
            target, keep = np.full(n_links, np.nan), (count.sum(axis=1) > 0) & part.column("goes_on").to_numpy(zero_copy_only=False)
        else:
            n_after, target = mean(cut, cut + horizon)
            keep = (n10 + n20 > 0) & (n_after > 0)
        values = (m10, med10, now, np.where(n20 > 0, prev10, m10), target)
        out.append((np.flatnonzero(keep), np.full(keep.sum(), cut), *(v[keep] for v in values)))
    who, cut, *values = (np.concatenate(x) for x in zip(*out))
    return pa.RecordBatch.from_arrays(
        [part.column("link_id").take(pa.array(who)), pa.array(cut, pa.int32()), *(pa.array(v, from_pandas=True) for v in values)],
        names=["link_id", "cut", *FEATURES, "target"])


def forecast_examples(speeds: DataFrame, cuts_s: list[int], cut_s: int, horizon_s: int = 600) -> DataFrame:
    """Per (link_id, cut): mean and median of the last 10 minutes, the last reading, the mean of the 10 minutes
    before those, and as ``target`` the mean of the ``horizon_s`` seconds from the cut.

    ``cut`` is in epoch seconds. Examples of the earlier ``cuts_s`` need a reading in the 20 minutes before and one in the
    horizon. At ``cut_s`` there is no target; sensors with a reading on both sides have a row, however long
    they were silent. Without readings in the last 10 minutes the last reading counts.
    Each reading is summed up once in its slot of time, whose length divides all windows, and the windows are made of slots.
    """
    all_cuts = [*cuts_s, cut_s]
    first_s = min(all_cuts) - 1200
    slot_s = math.gcd(600, horizon_s, *(c - first_s for c in all_cuts))
    cuts, recent, horizon = [(c - first_s) // slot_s for c in all_cuts], 600 // slot_s, horizon_s // slot_s

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                yield slot_features(batch.slice(start, 1000), cuts, recent, horizon)

    link = speeds.schema["link_id"].dataType.simpleString()
    schema = f"link_id {link}, cut int, {', '.join(f'{c} double' for c in FEATURES)}, target double"
    rows = speed_slots(speeds, first_s, cut_s, slot_s).mapInArrow(run, schema)
    return rows.withColumn("cut", F.lit(first_s).cast("long") + F.col("cut") * slot_s)


# Candidate predictors besides the fitted model: the baseline and two robust summaries.
CANDIDATES = {"recent_mean": "m10", "recent_median": "med10", "last_reading": "last"}


def speed_forecast(messages: DataFrame, config: DataFrame, cut: str = "2026-03-02 14:50:00",
                   horizon_s: int = 600, train_span_s: int = 2400, step_s: int = 60,
                   holdout_s: int = 900, model_dir: str | None = None) -> DataFrame:
    """Predict each sensor's mean speed over the ``horizon_s`` seconds from ``cut``.

    Training examples are cuts every ``step_s`` seconds in the ``train_span_s``
    before ``cut`` whose targets end by ``cut``, so nothing arriving at or
    after ``cut`` is used. A Huber-loss linear model (robust to stuck 0 and
    255 readings) is fitted on cuts whose targets end before the last ``holdout_s``
    seconds of cuts; there it and the simple candidates are scored by mean absolute
    error. The winner (the linear model refitted on all cuts, or a pipeline that takes
    the candidate's value) predicts at ``cut`` and is saved as a new version under ``model_dir``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from ..functions.timefmt import utc_epoch_seconds

    spark = messages.sparkSession
    cut_s = utc_epoch_seconds(cut)
    last_train = cut_s - horizon_s
    train_cuts = list(range(last_train - train_span_s + horizon_s, last_train + 1, step_s))
    fit_cuts = [c for c in train_cuts if c + horizon_s <= last_train - holdout_s]
    hold_cuts = [c for c in train_cuts if c > last_train - holdout_s]
    rows = staged(forecast_examples(usable_speeds(messages, config), train_cuts, cut_s, horizon_s), "speed_examples")
    examples = rows.where(F.col("cut") < cut_s)

    def pipeline():
        return Pipeline(stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="target", loss="huber", regParam=0.0),
        ])

    fit_part, hold_part = (examples.where(F.col("cut").isin(cuts)) for cuts in (fit_cuts, hold_cuts))
    scored_hold = pipeline().fit(fit_part).transform(hold_part)
    errors = scored_hold.agg(
        F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("model"),
        *[F.avg(F.abs(F.col(c) - F.col("target"))).alias(name) for name, c in CANDIDATES.items()]).first()
    scores = {k: v for k, v in errors.asDict().items() if v is not None}
    choice = min(scores, key=scores.get) if scores else "recent_mean"

    chosen = pipeline() if choice == "model" else Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {CANDIDATES[choice]} AS prediction FROM __THIS__")])
    model = chosen.fit(examples)
    if model_dir:
        from ..sources.versioned import mark_committed, next_version_path

        target = next_version_path(spark, model_dir)
        model.write().save(f"{target}/regression")
        spark.createDataFrame([(choice, float(scores.get(choice, float("nan"))))], "choice string, holdout_mae double") \
            .coalesce(1).write.mode("errorifexists").json(f"{target}/choice")
        mark_committed(spark, target)
    now = rows.where(F.col("cut") == cut_s)
    predicted = model.transform(now).select("link_id", F.col("prediction").alias("predicted"))
    out = attach_locations(predicted, config)
    return out.select(F.col("link_id").alias("sensorId"), "lat", "lon", "predicted")


def forecast_baseline(messages: DataFrame, config: DataFrame, cut: str = "2026-03-02 14:50:00",
                      horizon_s: int = 600) -> DataFrame:
    """Per sensor with readings on both sides: baseline guess (last 10-minute mean, else last
    reading) and the actual mean after the cut."""
    from ..functions.timefmt import utc_epoch_seconds

    cut_s = utc_epoch_seconds(cut)
    speeds = usable_speeds(messages, config)
    feats = forecast_examples(speeds, [], cut_s)
    actual = speeds.where(F.col("t_us") >= cut_s * 1_000_000).groupBy("link_id").agg(F.avg("speed").alias("actual"))
    both = feats.join(actual, "link_id").select("link_id", F.coalesce("m10", "last").alias("baseline"), "actual")
    return attach_locations(both, config).select(F.col("link_id").alias("sensorId"), "lat", "lon", "baseline", "actual")


def profile_clusters(messages: DataFrame, config: DataFrame, k: int = 4, slot_minutes: int = 5,
                     seed: int = 7) -> DataFrame:
    """Cluster sensors by their speed profile over the hour.

    A profile is the mean speed in each ``slot_minutes`` slot of the minute
    of the hour (12 slots by default), whatever the archive's length, so the
    number of features stays fixed as data grows. Slots without readings take
    the sensor's overall mean. Output: sensorId, lat, lon, cluster,
    mean_speed and the profile.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    n_slots = 60 // slot_minutes
    speeds = usable_speeds(messages, config)
    minute = F.pmod(F.floor(F.col("t_us") / 60_000_000), F.lit(60))  # minute of the hour, in UTC
    slot = F.floor(minute / slot_minutes).cast("int")
    cols = [f"s{i}" for i in range(n_slots)]
    # one pass over the feed; the clustering then reads one row per sensor
    means = speeds.groupBy("link_id").agg(
        F.avg("speed").alias("mean_speed"), *[F.avg(F.when(slot == i, F.col("speed"))).alias(c) for i, c in enumerate(cols)])
    filled = staged(means.select("link_id", "mean_speed", *[F.coalesce(c, "mean_speed").alias(c) for c in cols]), "profiles")
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    scored = model.transform(vec).select("link_id", F.col("cluster").cast("int"), "mean_speed",
                                         F.array(*cols).alias("profile"))
    return attach_locations(scored, config).select(
        F.col("link_id").alias("sensorId"), "lat", "lon", "cluster", "mean_speed", "profile")
