"""Landing the same seasons again, damaged seasons and corrected increments."""

from pyspark.sql import functions as F

from gridcast.plans import landing
from gridcast.plans.refresh import apply_increment, plays_of_weeks
from gridcast.sources import ingest as I
from gridcast.sources import tables


def test_a_rerun_leaves_no_play_of_an_earlier_load(spark, odd, scratch):
    plays, games, teams = f"{odd}/plays.parquet", tables.schedules(spark, odd), tables.teams(spark, odd)
    first = I.ingest_plays_to(spark, plays, games, teams, scratch).groupBy("season").count().toPandas()
    known = games.where("season != 2024")
    again = I.ingest_plays_to(spark, plays, known, teams, scratch).groupBy("season").count().toPandas()
    assert 2024 in set(first.season) and 2024 not in set(again.season)
    assert again.set_index("season")["count"].to_dict() == first[first.season != 2024].set_index("season")["count"].to_dict()


def test_a_damaged_season_is_skipped(spark, odd, scratch):
    reports = spark.read.parquet(f"{odd}/injuries.parquet")
    reports.write.partitionBy("season").parquet(f"{scratch}/injuries.parquet")
    spark.read.parquet(f"{odd}/teams.parquet").write.parquet(f"{scratch}/teams.parquet")
    whole = landing.ingest_injuries(spark, scratch).groupBy("season").count().toPandas().set_index("season")["count"].to_dict()
    assert len(whole) > 1
    # A season made unreadable for this test.
    damaged = next(f for f in I.season_inputs(spark, f"{scratch}/injuries.parquet") if f.endswith("=2024"))
    local = damaged.removeprefix("file:").replace("///", "/")
    with open(f"{local}/part-damaged.parquet", "wb") as file:
        file.write(b"no table")
    rest = landing.ingest_injuries(spark, scratch).groupBy("season").count().toPandas().set_index("season")["count"].to_dict()
    assert rest == {season: n for season, n in whole.items() if season != 2024}


def test_a_corrected_older_increment_becomes_current(spark, odd, scratch):
    def deliver(name: str, seasons: str, points: float) -> str:
        folder = f"{scratch}/{name}"
        for feed in ("plays", "injuries", "schedules"):
            rows = spark.read.parquet(f"{odd}/{feed}.parquet").where(seasons)
            if feed == "schedules":
                rows = rows.withColumn("home_score", F.col("home_score") + points).withColumn(
                    "updated_at", F.col("updated_at") + F.expr(f"make_interval({int(points)})"))
            rows.write.parquet(f"{folder}/{feed}.parquet")
        return folder

    first, second = deliver("first", "season < 2022", 0.0), deliver("second", "season >= 2022", 0.0)
    apply_increment(spark, f"{scratch}/store", 0, first, odd)
    before = apply_increment(spark, f"{scratch}/store", 1, second, odd).toPandas().set_index("game_id").home_score
    after = apply_increment(spark, f"{scratch}/store", 0, deliver("corrected", "season < 2022", 1.0), odd)
    after = after.toPandas().set_index("game_id")
    old = after.index[(after.season < 2022) & after.index.isin(before.index)]
    new = after.index[after.season >= 2022]
    assert len(old) and len(new)
    assert (after.home_score[old] - before[old] == 1).mean() > 0.9
    assert after.home_score[new].equals(before[new])


def test_plays_of_a_week_do_not_meet_in_one_task(spark):
    plays = spark.range(0, 4000, 1, 8).select(F.lit(2024).alias("season"), (F.col("id") % 4).cast("int").alias("week"), "id")
    weeks = spark.createDataFrame([(2024, 1), (2024, 3)], "season int, week int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        held = plays_of_weeks(plays, weeks).groupBy("week", F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {row["week"]: sum(r["count"] for r in held if r["week"] == row["week"]) for row in held} == {1: 1000, 3: 1000}
    assert max(row["count"] for row in held) == 125
