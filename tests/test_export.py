"""Weekly CSV folders: whole, in order over all files of a week, and replaced when written again."""

import csv
import glob
import os

from pyspark.sql import functions as F

from gridcast.sources.export import write_weekly_csv


def _weeks(path):
    found = {}
    for folder in glob.glob(f"{path}/pick_season=*/pick_week=*"):
        rows = []
        for name in sorted(os.listdir(folder)):
            if name.endswith(".csv"):
                with open(f"{folder}/{name}", newline="") as file:
                    rows += [(-int(r["score"]), r["game_id"]) for r in csv.DictReader(file)]
        found[int(folder.rsplit("=", 1)[1])] = rows
    return found


def test_weeks_are_ordered_and_replaced(spark, scratch):
    path = f"{scratch}/picks"
    rows = spark.range(3000).select(
        F.concat(F.lit("g"), F.col("id")).alias("game_id"), (F.col("id") % 1 + 2024).alias("season"),
        F.when(F.col("id") % 10 == 0, 2).otherwise(1).alias("week"), (F.col("id") * 7919 % 501).alias("score"))
    order = [F.col("score").desc(), F.col("game_id")]
    counts = {r.week: r.n_rows for r in write_weekly_csv(rows, path, order).collect()}
    assert counts == {1: 2700, 2: 300}
    weeks = _weeks(path)
    assert {week: len(x) for week, x in weeks.items()} == counts
    assert all(x == sorted(x) for x in weeks.values())
    again = write_weekly_csv(rows.where("week = 2 and score > 250"), path, order)
    assert [r.week for r in again.collect()] == [2]
    weeks = _weeks(path)
    assert len(weeks[1]) == 2700 and 0 < len(weeks[2]) < 300
