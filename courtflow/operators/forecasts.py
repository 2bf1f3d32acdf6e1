"""Forecasts learned from earlier seasons: win probability and points per game."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.functions.columns import period_length_secs, period_start_secs

REGULATION_SECS = 2880


# -- win probability --------------------------------------------------------------

def _state() -> dict[str, Column]:
    """What the model knows of a game just before an event: the home lead, and the lead
    in proportion to what can still change it, which grows with the root of the
    time left."""
    end = F.greatest(F.lit(REGULATION_SECS), period_start_secs("period") + period_length_secs("period"))
    left = F.greatest(end - F.col("game_secs"), F.lit(0))
    lead = F.col("margin_before_home").cast("double")
    return {"lead": lead, "urgent_lead": lead / F.sqrt(left / 60.0 + 0.25)}


def train_win_model(events: DataFrame) -> dict[str, float]:
    """Weights of a logistic model of home wins, one example per event of ``events``.

    ``events`` carry ``home_points`` and ``away_points``, the final score; tied games
    teach nothing.  Events in the same state are counted together first, so the
    fit reads a small table.  One imagined win and loss at an even score keep the model
    finite when only one outcome is on record.
    """
    spark = events.sparkSession
    known = (events.where(F.col("home_points") != F.col("away_points"))
             .select(*[F.round(value, 2).alias(name) for name, value in _state().items()],
                     (F.col("home_points") > F.col("away_points")).cast("double").alias("won"))
             .groupBy("lead", "urgent_lead", "won").agg(F.count(F.lit(1)).cast("double").alias("n")))
    imagined = spark.createDataFrame([(0.0, 0.0, won, 1.0) for won in (0.0, 1.0)], known.schema)
    vectors = VectorAssembler(inputCols=["lead", "urgent_lead"], outputCol="features").transform(known.unionByName(imagined))
    model = LogisticRegression(labelCol="won", weightCol="n", regParam=1e-5).fit(vectors)
    return dict(zip(("lead", "urgent_lead"), model.coefficients.tolist())) | {"home": model.intercept}


def win_probability(events: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The home team's chance just before each event, from its state alone."""
    total = sum((weights[name] * value for name, value in _state().items()), F.lit(weights["home"]))
    return events.select("game_id", "event_no", "game_secs", "margin_before_home",
                         (1 / (1 + F.exp(-total))).alias("home_win_probability"))


# -- points -----------------------------------------------------------------------

def scoring_rates(games: DataFrame) -> tuple[DataFrame, float, float]:
    """What earlier ``games`` (``player``, ``stint_secs``, ``points``) say of scoring: each
    player's ``total_secs`` and ``total_points``, the rate of all players together
    (points per second), and for how many seconds that common rate counts when it is
    mixed with a player's own.

    The last number weighs how much a player's games differ from each other against
    how much players differ: the more alike the players, the more they share.
    """
    played = games.where("stint_secs > 0")
    players = played.groupBy("player").agg(F.sum("stint_secs").alias("total_secs"), F.sum("points").alias("total_points"))
    own_rate = F.col("total_points") / F.col("total_secs")
    # The squares of a game's points over its time, less what the player's rate explains.
    within = played.agg(F.sum(F.col("points") ** 2 / F.col("stint_secs")).alias("squares"), F.count(F.lit(1)).alias("n")).first()
    total = players.agg(F.sum("total_secs").alias("secs"), F.sum("total_points").alias("points"), F.count(F.lit(1)).alias("n"),
                        F.sum(own_rate ** 2 * F.col("total_secs")).alias("explained"),
                        F.sum(F.col("total_secs").cast("double") ** 2).alias("secs_squared")).first()
    if not total["n"]:
        return players, 0.0, 1.0
    common = total["points"] / total["secs"]
    game_spread = max(within["squares"] - total["explained"], 0.0) / max(within["n"] - total["n"], 1)
    between = total["explained"] - common * total["points"] - (total["n"] - 1) * game_spread
    player_spread = between / max(total["secs"] - total["secs_squared"] / total["secs"], 1.0)
    # Without a measurable difference between players all of them get the common rate.
    return players, common, game_spread / player_spread if player_spread > 0 else 1e12


def points_forecast(games: DataFrame, rates: tuple[DataFrame, float, float]) -> DataFrame:
    """Expected points for each player and game with its time on court, beside the actual
    ``points``.  Players without earlier games get the common rate."""
    players, common, shared_secs = rates
    rate = ((F.coalesce("total_points", F.lit(0)) + common * shared_secs) / (F.coalesce("total_secs", F.lit(0)) + shared_secs))
    return (games.join(players, "player", "left")
            .select("player", "game_id", "stint_secs", "points", (rate * F.col("stint_secs")).alias("predicted_points")))


def forecast_errors(forecast: DataFrame, constant: float) -> DataFrame:
    """Root mean squared error of a points forecast, and of always predicting ``constant``."""
    def error(predicted: Column) -> Column:
        return F.sqrt(F.avg((F.col("points") - predicted) ** 2))
    return forecast.agg(F.count(F.lit(1)).alias("n"), error(F.col("predicted_points")).alias("error"),
                        error(F.lit(constant)).alias("constant_error"))
