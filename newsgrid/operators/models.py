"""Tone and popularity models trained on the cluster.

``theme_tone_effects`` is a ridge regression whose design has one column per
leading theme (at most k = 200).  Spark builds each training row's theme
indices with built-in expressions; executors fold their rows into partial
(k+1)-square Gram matrices with NumPy in ``mapInPandas``; the partials are
summed by a shuffle on the matrix cell, and only the summed (k+1)-square
system, bounded by the ranking size, reaches the driver to be solved.

The tone model uses Spark ML's linear regression, the popularity model and the
tone index are fitted by a few aggregations each, and the forecast is a plain
exponentially weighted aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsgrid.functions.parsing import theme_pieces
from newsgrid.operators.themes import keep_top, ranked_values
from newsgrid.operators.tone import leading_theme_documents

# Iteration limit for solvers that end by their tolerance.
UNTIL_SETTLED = 2**31 - 1


def _gram_partials(k: int):
    """``mapInPandas`` function: fold rows of (idx array, y) into one partial system per task.

    Rows with an empty or NULL index array are not training rows and are skipped."""
    size = k + 1

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((size, size))
        rhs = np.zeros(size)
        for pdf in batches:
            pdf = pdf[pdf["idx"].map(lambda a: a is not None and len(a) > 0)]
            if pdf.empty:
                continue
            m = len(pdf)
            x = np.zeros((m, size))
            x[:, 0] = 1.0
            rows = np.repeat(np.arange(m), pdf["idx"].map(len).to_numpy())
            cols = np.concatenate([np.asarray(a, dtype=np.int64) for a in pdf["idx"]])
            np.add.at(x, (rows, cols), 1.0)
            y = pdf["y"].to_numpy(dtype=float)
            gram += x.T @ x
            rhs += x.T @ y
        i, j = np.nonzero(gram)
        cells = pd.DataFrame({"i": i.astype(np.int32), "j": j.astype(np.int32), "v": gram[i, j]})
        r = np.nonzero(rhs)[0]
        cells = pd.concat([cells, pd.DataFrame({"i": r.astype(np.int32), "j": np.full(len(r), -1, np.int32),
                                                "v": rhs[r]})])
        yield cells

    return fold


def ridge_system(rows: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Summed normal equations of rows ``(idx array<int>, y double)``; indices are 1-based theme slots."""
    partial = rows.mapInPandas(_gram_partials(k), "i int, j int, v double")
    cells = partial.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    size = k + 1
    gram, rhs = np.zeros((size, size)), np.zeros(size)
    for c in cells:
        if c["j"] < 0:
            rhs[c["i"]] = c["v"]
        else:
            gram[c["i"], c["j"]] = c["v"]
    return gram, rhs


def solve_ridge(gram: np.ndarray, rhs: np.ndarray, alpha: float) -> np.ndarray:
    """Minimise ||y - X b||^2 + alpha * ||b[1:]||^2; column 0 is the unpenalised intercept."""
    penalty = np.eye(len(rhs)) * alpha
    penalty[0, 0] = 0.0
    return np.linalg.solve(gram + penalty, rhs)


def theme_tone_effects(mentions: DataFrame, documents: DataFrame, top_themes: DataFrame,
                       top_sources: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients of each leading theme on mention tone, plus the intercept.

    A training row is one (mention of a leading source, document) pair with a
    tone and at least one leading theme; feature t counts theme t in the
    document's list.
    """
    spark = mentions.sparkSession
    names = ranked_values(top_themes, "Themes")
    k = len(names)
    m = (keep_top(mentions.where(F.col("MentionDocTone").isNotNull()), top_sources, "MentionSourceName")
         .where(F.col("MentionIdentifier").isNotNull()).select("MentionIdentifier", "MentionDocTone"))
    d = leading_theme_documents(documents, top_themes)
    pairs = m.join(d, m.MentionIdentifier == d.DocumentIdentifier)
    # Slot of each leading theme in the sorted ranking, 1-based (slot 0 is the intercept).
    ranking = F.array(*[F.lit(n) for n in names])
    idx = F.transform("lead", lambda t: F.array_position(ranking, t).cast("int"))
    # Rows without a leading theme are skipped inside the fold: a filter on the
    # derived array would be pushed below the join and normalise theme lists twice.
    rows = pairs.select(idx.alias("idx"), F.col("MentionDocTone").alias("y"))
    gram, rhs = ridge_system(rows, k)
    if gram[0, 0] == 0:
        coef = np.zeros(k + 1)
    else:
        coef = solve_ridge(gram, rhs, alpha)
    out = [("(intercept)", float(coef[0]))] + [(n, float(coef[i + 1])) for i, n in enumerate(names)]
    return spark.createDataFrame(out, "term string, coefficient double")


def theme_tone_forecast(daily: DataFrame, smoothing: float = 0.3) -> DataFrame:
    """Next-day tone of each theme: an exponentially weighted mean of its daily tones.

    The weight of a day is ``(1 - smoothing) ** (days before the theme's last day)``,
    so the forecast is one aggregate per theme, with no per-row Python.
    """
    d = daily.where(F.col("MentionTimeDate").isNotNull() & F.col("AvgTone").isNotNull())
    last = F.max("MentionTimeDate").over(Window.partitionBy("Themes"))
    weighted = d.withColumn("age", F.datediff(last, F.col("MentionTimeDate"))) \
                .withColumn("w", F.pow(F.lit(1.0 - smoothing), F.col("age")))
    return (weighted.groupBy("Themes")
                    .agg(F.max("MentionTimeDate").alias("last_day"),
                         F.count(F.lit(1)).alias("history_days"),
                         (F.sum(F.col("w") * F.col("AvgTone")) / F.sum("w")).alias("forecast_tone"))
                    .withColumn("forecast_day", F.date_add("last_day", 1))
                    .select("Themes", "forecast_day", "forecast_tone", "history_days", "last_day"))


def mention_tone_features(mentions: DataFrame, documents: DataFrame) -> DataFrame:
    """Every mention with its model inputs: its source and the themes of its document, as words.

    ``documents`` holds one current record per document, so each mention keeps
    one row; a mention of a document that was not delivered has its source only.
    """
    d = documents.select(F.col("DocumentIdentifier").alias("MentionIdentifier"), "Themes")
    none = F.array().cast("array<string>")
    source = F.when(F.col("MentionSourceName").isNotNull(), F.array(F.concat(F.lit("source "), "MentionSourceName")))
    themes = F.transform(theme_pieces("Themes"), lambda t: F.concat(F.lit("theme "), t))
    return (mentions.join(d, "MentionIdentifier", "left")
                    .select("GLOBALEVENTID", "MentionIdentifier", "MentionTimeDate", "MentionSourceName", "MentionDocTone",
                            F.concat(F.coalesce(source, none), F.coalesce(themes, none)).alias("words")))


def mention_tone_pipeline(reg: float = 0.1, hash_features: int = 1 << 14):
    """Hashed source and theme counts into a ridge linear regression (Spark ML).

    The vector's width is fixed, however many sources and themes there are.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.regression import LinearRegression

    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=hash_features),
        LinearRegression(featuresCol="features", labelCol="MentionDocTone", regParam=reg,
                         elasticNetParam=0.0, maxIter=UNTIL_SETTLED, tol=1e-6),
    ])


def mention_tone_model(mentions: DataFrame, documents: DataFrame) -> DataFrame:
    """One predicted tone for each mention whose tone is missing, from its source and its document's themes.

    Predictions are NULL when no mention has a tone to learn from.
    """
    rows = mention_tone_features(mentions, documents)
    # The optimiser passes over the training rows once per iteration; a reliable
    # checkpoint stores them once instead of re-running the feed join each pass.
    train = rows.where(F.col("MentionDocTone").isNotNull()).select("words", "MentionDocTone").checkpoint()
    todo = rows.where(F.col("MentionDocTone").isNull())
    if train.isEmpty():
        scored = todo.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = mention_tone_pipeline().fit(train).transform(todo)
    return (scored
                 .select("GLOBALEVENTID", "MentionIdentifier", "MentionTimeDate", "MentionSourceName",
                         F.col("prediction").alias("predicted_tone")))


def early_event_features(timed_mentions: DataFrame, hours: int = 6) -> DataFrame:
    """Per event, its first mention time and the mentions and sources of the ``hours`` from then on."""
    rows = (timed_mentions.where(F.col("GLOBALEVENTID").isNotNull() & F.col("mention_time").isNotNull())
                          .select("GLOBALEVENTID", "mention_time", "MentionSourceName"))
    first = rows.groupBy("GLOBALEVENTID").agg(F.min("mention_time").alias("first_time"))
    early = (rows.join(first, "GLOBALEVENTID")
                 .where(F.unix_micros("mention_time") - F.unix_micros("first_time") < hours * 3_600_000_000))
    sources = early.groupBy("GLOBALEVENTID", "first_time", "MentionSourceName").agg(F.count(F.lit(1)).alias("n"))
    return sources.groupBy("GLOBALEVENTID", "first_time").agg(
        F.sum("n").alias("early_mentions"), F.count("MentionSourceName").alias("early_sources"))


def fit_logistic(rows: DataFrame, inputs: list[Column], label: str, penalty: float = 0.5) -> np.ndarray:
    """Intercept and weights that minimise the log loss of all ``rows`` plus ``penalty`` times their squares.

    ``rows`` are groups of equal rows, counted in ``n``.  Newton's method: each
    step is one aggregation of the loss, its gradient and its curvature, a few
    numbers whatever the size of ``rows``.  A step that does not lower the loss is halved.
    """
    x = [F.lit(1.0), *inputs]
    k, y = len(x), F.col(label).cast("double")
    cells = [(i, j) for i in range(k) for j in range(i, k)]

    def measure(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = sum((float(w) * c for w, c in zip(b[1:], x[1:])), F.lit(float(b[0])))
        p = 1 / (1 + F.exp(-z))
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z
        sums = [loss, *[(p - y) * c for c in x], *[p * (1 - p) * x[i] * x[j] for i, j in cells]]
        got = [v or 0.0 for v in rows.agg(*[F.sum(F.col("n") * s).alias(f"s{i}") for i, s in enumerate(sums)]).first()]
        curve = np.eye(k) * 2 * penalty
        for (i, j), v in zip(cells, got[1 + k:]):
            curve[i, j] += v
            curve[j, i] = curve[i, j]
        return got[0] + penalty * float(b @ b), np.array(got[1:1 + k]) + 2 * penalty * b, curve

    b = np.zeros(k)
    loss, slope, curve = measure(b)
    step = np.linalg.solve(curve, slope)
    while np.abs(step).max() > 1e-10:
        found = measure(b - step)
        if found[0] <= loss + 1e-12 * abs(loss):
            b, (loss, slope, curve) = b - step, found
            step = np.linalg.solve(curve, slope)
        else:
            step = step / 2
    return b


def event_popularity_model(timed_mentions: DataFrame, events: DataFrame, top: DataFrame, hours: int = 6,
                           held_out_from: str = "2018-06-01T00:00:00Z") -> DataFrame:
    """Chance that an event reaches the top events, judged from its first hours of mentions.

    One row per event of ``events`` with a timed mention.  Events first mentioned
    at ``held_out_from`` or later are scored but not learnt from, so the model is
    judged on later events than it has seen.  ``top`` holds the top events, which are few.
    """
    reached = top.select("GLOBALEVENTID").distinct().withColumn("is_top", F.lit(True))
    feats = (early_event_features(timed_mentions, hours)
             .join(events.select("GLOBALEVENTID").distinct(), "GLOBALEVENTID", "left_semi")
             .join(F.broadcast(reached), "GLOBALEVENTID", "left")
             .withColumn("is_top", F.coalesce("is_top", F.lit(False)))
             .withColumn("held_out", F.col("first_time") >= F.lit(held_out_from).cast("timestamp")).checkpoint())
    inputs = [F.log("early_mentions"), F.log1p("early_sources")]
    seen = (feats.where(~F.col("held_out")).groupBy("early_mentions", "early_sources", "is_top")
                 .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    b = [float(w) for w in fit_logistic(seen, inputs, "is_top")]
    z = F.lit(b[0]) + b[1] * inputs[0] + b[2] * inputs[1]
    return feats.select("GLOBALEVENTID", "first_time", "early_mentions", "early_sources", "is_top", "held_out",
                        (1 / (1 + F.exp(-z))).alias("probability"))


def world_tone_index(mentions: DataFrame, penalty: float = 1.0) -> DataFrame:
    """One value per day for the tone of all news, freed of which sources reported that day.

    A mention's expected tone is its day's value plus its source's effect; both
    minimise the squared errors plus ``penalty`` times the squared effects.
    The source effects follow from the day values, which leaves one equation per
    day.  Conjugate gradients solve these: each step is one pass over the
    mention counts per source and day.  Only vectors with one number per
    calendar day reach the driver or are broadcast.
    """
    spark = mentions.sparkSession
    cells = (mentions.where(F.col("MentionTimeDate").isNotNull() & F.col("MentionSourceName").isNotNull()
                            & F.col("MentionDocTone").isNotNull())
                     .groupBy("MentionSourceName", F.unix_date("MentionTimeDate").alias("day"))
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("MentionDocTone").alias("tones")).checkpoint())
    source = Window.partitionBy("MentionSourceName")

    def less_effects(rows: DataFrame, total: str) -> pd.Series:
        """Per day, ``total`` less the effects that its sources would have if ``total`` were their tones."""
        effect = F.sum(total).over(source) / (F.sum("n").over(source) + penalty)
        return (rows.select("day", (F.col(total) - F.col("n") * effect).alias("v"))
                    .groupBy("day").agg(F.sum("v").alias("v")).toPandas().set_index("day")["v"].sort_index())

    days = cells.groupBy("day").agg(F.sum("n").alias("n"), F.sum("tones").alias("tones")).toPandas().set_index("day").sort_index()

    def applied(values: pd.Series) -> pd.Series:
        per_day = spark.createDataFrame(values.rename("value").reset_index(), "day int, value double")
        return less_effects(cells.join(F.broadcast(per_day), "day").withColumn("part", F.col("n") * F.col("value")), "part")

    index = days["tones"] / days["n"]
    if len(days):
        rest = less_effects(cells, "tones") - applied(index)
        towards = rest / days["n"]
        size = float(rest @ towards)
        while (rest / days["n"]).abs().max() > 1e-13 * max(1.0, index.abs().max()):
            image = applied(towards)
            step = size / float(towards @ image)
            index, rest = index + step * towards, rest - step * image
            size, before = float(rest @ (rest / days["n"])), size
            towards = rest / days["n"] + size / before * towards
    found = pd.DataFrame({"day": days.index, "mentions": days["n"], "AvgTone": days["tones"] / days["n"], "tone_index": index})
    return (spark.createDataFrame(found, "day int, mentions long, AvgTone double, tone_index double")
                 .select(F.date_from_unix_date("day").alias("MentionTimeDate"), "mentions", "AvgTone", "tone_index"))
