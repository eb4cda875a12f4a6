"""Quarterback operators: weekly passing stats, starters, rolling form, changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import ratio, zero_if_null
from gridcast.operators.panel import keep_last_by, lagged_form

QB_RATES = ["epa_per_db", "sack_rate", "int_rate", "ypa", "fd_rate"]
QB_KEYS = ["season", "week", "team", "qb_id", "qb_name"]


def lacks_dropbacks(plays: DataFrame) -> Column:
    """Whether ``qb_dropback`` is empty in all plays, as a scalar subquery; copies do not matter."""
    return plays.select(F.count("qb_dropback") == 0).scalar()


def dropbacks(plays: DataFrame, no_db: Column | None = None) -> DataFrame:
    """Dropback plays: ``qb_dropback > 0``, or pass/sack when that column is empty.

    ``no_db`` answers whether it is empty when ``plays`` are a slice of all plays.
    """
    no_db = lacks_dropbacks(plays) if no_db is None else no_db
    by_flag = zero_if_null("qb_dropback") > 0
    by_type = (F.col("play_type") == "pass") | (zero_if_null("sack") == 1)
    return plays.where(F.when(no_db, by_type).otherwise(by_flag))


def qb_week_stats(plays: DataFrame, no_db: Column | None = None) -> DataFrame:
    """Per passer and team-week: dropbacks, attempts, sacks, picks, yards, rates.

    ``plays`` must be unique with canonical codes.
    """
    db = dropbacks(plays, no_db).where(F.col("passer_player_id").isNotNull()
                                & F.col("posteam").isNotNull())
    pa = F.when(F.col("play_type") == "pass", 1).otherwise(0)
    agg = (db.groupBy("season", "week", F.col("posteam").alias("team"),
                      F.col("passer_player_id").alias("qb_id"),
                      F.col("passer_player_name").alias("qb_name"))
             .agg(F.sum(pa).cast("long").alias("pa"),
                  F.sum(zero_if_null("sack")).cast("long").alias("sacks"),
                  F.sum(zero_if_null("interception")).cast("long").alias("ints"),
                  F.sum(F.coalesce(F.col("yards_gained"), F.lit(0.0))).alias("yds"),
                  F.sum(zero_if_null("first_down")).cast("long").alias("fds"),
                  F.sum("epa").alias("epa_sum")))
    agg = agg.withColumn("db", F.col("pa") + F.col("sacks"))
    return agg.select(
        *QB_KEYS, "db", "pa", "sacks", "ints", "yds", "fds", "epa_sum",
        ratio("epa_sum", "db").alias("epa_per_db"),
        ratio("sacks", "db").alias("sack_rate"),
        ratio("ints", "pa").alias("int_rate"),
        ratio("yds", "pa").alias("ypa"),
        ratio("fds", "pa").alias("fd_rate"))


def qb_starter(stats: DataFrame) -> DataFrame:
    """The passer with most dropbacks per team-week; ties to lowest id, then name.

    A grouped ``min_by`` on (-db, qb_id, qb_name): combines map-side, no sort.
    """
    pick = F.min_by(F.struct("qb_id", "qb_name", "db"),
                    F.struct((-F.col("db")).alias("k"), F.col("qb_id"), F.col("qb_name")))
    return (stats.groupBy("season", "week", "team").agg(pick.alias("_s"))
                 .select("season", "week", "team", F.col("_s.qb_id").alias("qb_id"),
                         F.col("_s.qb_name").alias("qb_name"),
                         F.col("_s.db").alias("qb_db_week")))


QB_FORM_COLUMNS = [f"qb_{r}_{s}" for r in QB_RATES for s in ("l4", "l8", "trend")]


def qb_form(stats: DataFrame, starters: DataFrame) -> DataFrame:
    """Rolling pre-game form of each starter, followed across teams by passer id.

    A passer's rows are ordered by (season, week), then team, then name
    (nulls first); the starter takes the row of the same team-week and name.
    """
    rolled = lagged_form(stats, ["qb_id"], ["season", "week", "team", F.col("qb_name").asc_nulls_first()],
                         QB_RATES, prefix="qb_", shift=False)
    form = rolled.select("season", "week", "team", "qb_id",
                         F.col("qb_name").alias("_form_name"), *QB_FORM_COLUMNS)
    keys = ["season", "week", "team", "qb_id"]
    s = starters.select(*keys, "qb_name")
    cond = [s[k] == form[k] for k in keys] + [s["qb_name"].eqNullSafe(form["_form_name"])]
    return s.join(form, cond, "left").select(*[s[k] for k in keys], *QB_FORM_COLUMNS)


def qb_changed(starters: DataFrame) -> DataFrame:
    """1 when the starter differs from the team's previous starter (and on its first row)."""
    w = Window.partitionBy("team").orderBy("season", "week")
    prev = F.lag("qb_id").over(w)
    first = F.row_number().over(w) == 1
    changed = F.when(first | ~F.col("qb_id").eqNullSafe(prev), 1).otherwise(0)
    return starters.select("season", "week", "team", "qb_id", changed.alias("qb_changed"))


def listed_starters(games: DataFrame) -> DataFrame:
    """The passer listed for each side of a game, or the team's last listed one, and whether he is new.

    ``qb_changed`` compares him with the one listed in the team's latest earlier game that lists any;
    without such a game it is 1, and without a passer null.  Earlier means a smaller (season, week).
    """
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_team").alias("team"),
                                        F.col(f"{s}_qb_id").alias("listed")) for s in ("home", "away")]))
    rows = games.select("game_id", "season", "week", sides).withColumn("_at", F.col("season") * 1000 + F.col("week"))
    earlier = Window.partitionBy("team").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    last = F.when(F.col("team").isNotNull(), F.last("listed", ignorenulls=True).over(earlier))
    rows = rows.withColumn("_last", last).withColumn("qb_id", F.coalesce("listed", "_last"))
    changed = F.when(F.col("qb_id").isNotNull(), (~F.col("qb_id").eqNullSafe(F.col("_last"))).cast("int"))
    return rows.select("game_id", "side", "season", "week", "team", "qb_id", changed.alias("qb_changed"))


def listed_form(stats: DataFrame, starters: DataFrame) -> DataFrame:
    """Add the form of each listed passer before the game to the rows of ``listed_starters``.

    Form covers his latest 4 and 8 weekly rows from earlier weeks, for any team, so a passer who sat
    out keeps the form he had.  It is null where he has too few values.
    """
    rows = Window.partitionBy("qb_id").orderBy("season", "week", "team", F.col("qb_name").asc_nulls_first())

    def mean(rate: str, span: int, least: int) -> Column:
        frame = rows.rowsBetween(1 - span, 0)
        return F.when(F.count(rate).over(frame) >= least, F.avg(rate).over(frame))

    means = [mean(r, span, least).alias(f"qb_{r}_l{span}") for r in QB_RATES for span, least in ((4, 2), (8, 3))]
    after = keep_last_by(stats.select(*QB_KEYS, *means), ["qb_id", "season", "week"], ["team", "qb_name"])
    form = F.struct(*[f"qb_{r}_l{span}" for r in QB_RATES for span in (4, 8)]).alias("_form")
    known = starters.where(F.col("qb_id").isNotNull())
    timeline = (after.select("qb_id", "season", "week", form)
                .unionByName(known.select("qb_id", "season", "week", "game_id", "side"), allowMissingColumns=True)
                .withColumn("_at", F.col("season") * 1000 + F.col("week")))
    earlier = Window.partitionBy("qb_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = (timeline.select("game_id", "side", F.last("_form", ignorenulls=True).over(earlier).alias("_form"))
             .where(F.col("game_id").isNotNull()))
    out = []
    for r in QB_RATES:
        short, long = F.col(f"_form.qb_{r}_l4"), F.col(f"_form.qb_{r}_l8")
        out += [short.alias(f"qb_{r}_l4"), long.alias(f"qb_{r}_l8"), (short - long).alias(f"qb_{r}_trend")]
    return (starters.join(found, ["game_id", "side"], "left")
            .select("game_id", "side", "season", "week", "team", "qb_id", *out, "qb_changed"))
