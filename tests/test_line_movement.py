"""Movement of bookmakers' quotes on made-up pulls."""

import datetime as dt

import pytest

from gridcast.operators.market import line_movement
from gridcast.plans import market_jobs

MARKETS = "array<struct<key string, last_update string, outcomes array<struct<name string, price double, point double>>>>"
SCHEMA = (f"event_id string, sport_key string, commence_time string, home_team string, away_team string, pulled_at timestamp, "
          f"bookmakers array<struct<key string, title string, last_update string, markets {MARKETS}>>")


def _pull(hour, *books, start="2024-09-08T17:00:00Z"):
    return ("e", "f", start, "New-Town Foxes", "Old  Bears.", dt.datetime(2024, 9, 8, hour), [
        (key, "t", None, [("totals", None, [("newtown foxes", 1.0, 2.0)]),
                          ("h2h", None, [(name, price, None) for name, price in prices])]) for key, prices in books])


def test_first_and_last_quote_before_kickoff(spark):
    a, b = "NEWTOWN foxes", "old bears"
    pulls = [_pull(9, ("x", [(a, 100.0), (b, -100.0)]), (None, [(a, 1.0), (b, 1.0)])),
             _pull(12, ("x", [(a, -300.0), (b, 300.0), (a, 0.0), (b, None)]), ("y", [(a, -200.0), (b, 100.0)])),
             _pull(13, ("x", [(a, -300.0)]), ("z", [(a, 0.0), (b, 120.0)])),
             _pull(18, ("x", [(a, 900.0), (b, 900.0)])), _pull(10, ("x", [(a, 900.0), (b, 900.0)]), start="soon")]
    for rows in (pulls + pulls[:2], pulls[::-1]):
        found = {r.bookmaker: r for r in line_movement(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert set(found) == {"x", "y"}
        x, y = found["x"], found["y"]
        assert (x.n_quotes, x.opened_at.hour, x.closed_at.hour) == (2, 9, 12)
        assert (x.p_open, x.p_close, x.move) == pytest.approx((0.5, 0.75, 0.25)) and x.margin_close == pytest.approx(0)
        assert (y.n_quotes, y.move) == (1, 0) and y.margin_close == pytest.approx(2 / 3 + 0.5 - 1)


def test_quotes_of_a_feed(spark, odd):
    rows = market_jobs.line_movement(spark, odd).collect()
    assert rows and all(0 < r.p_open < 1 and r.opened_at <= r.closed_at for r in rows)
    assert len({(r.event_id, r.bookmaker) for r in rows}) == len(rows)
