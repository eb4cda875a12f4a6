"""Reference SQL (DuckDB dialect) for the jobs whose result is fully determined.

Each constant states, independently of the Spark plans, what one job returns
when the feeds are registered as views named ``teams``, ``schedules``,
``plays``, ``injuries`` and ``odds_events``.  The test suite runs both and
compares them row by row.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _up(x: str) -> str:
    return f"upper({_strip(x)})"


# Former code -> current code.
ALIAS = f"""
alias AS (
  SELECT {_up('code')} AS code, min(team_abbr) AS abbr
  FROM (SELECT unnest(former_codes) AS code, team_abbr FROM teams)
  GROUP BY 1
)"""


def _canon(col: str, a: str) -> str:
    return f"coalesce({a}.abbr, {_up(col)})"


def _canon_join(col: str, a: str) -> str:
    return f"LEFT JOIN alias {a} ON {a}.code = {_up(col)}"


ZONE = """CASE t.time_zone WHEN 'ET' THEN 0 WHEN 'CT' THEN -1 WHEN 'MT' THEN -2 WHEN 'PT' THEN -3 ELSE 0 END"""

KL = """
kl AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS _rn FROM schedules)
  WHERE _rn = 1
)"""

KLC = f"""{ALIAS},{KL},
klc AS (
  SELECT kl.* REPLACE ({_canon('kl.home_team', 'ah')} AS home_team, {_canon('kl.away_team', 'aa')} AS away_team)
  FROM kl {_canon_join('kl.home_team', 'ah')} {_canon_join('kl.away_team', 'aa')}
)"""

UP = f"""
up AS (
  SELECT DISTINCT ON (game_id, play_id) * REPLACE (CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa)
  FROM plays
),
upc AS (
  SELECT up.* REPLACE ({_canon('up.posteam', 'ap')} AS posteam, {_canon('up.defteam', 'ad')} AS defteam)
  FROM up {_canon_join('up.posteam', 'ap')} {_canon_join('up.defteam', 'ad')}
)"""

SCRIM = f"""{ALIAS},{UP},
scrim AS (
  SELECT * FROM upc
  WHERE play_type IN ('pass', 'run') AND coalesce(qb_kneel, 0) = 0 AND coalesce(qb_spike, 0) = 0
    AND coalesce(two_point_attempt, 0) = 0
),
nowp AS (SELECT count(wp) = 0 AS f FROM scrim),
flags AS (
  SELECT game_id, play_id, season, week, posteam, defteam, drive, epa, game_seconds_remaining,
    (play_type = 'pass')::INT AS is_pass,
    (play_type = 'run')::INT AS is_run,
    (play_type = 'pass' AND coalesce(down = 3, false))::INT AS is_d3_pass,
    (play_type = 'run' AND coalesce(down = 3, false))::INT AS is_d3_run,
    (play_type = 'pass' AND (coalesce(yards_gained >= 20, false) OR coalesce(air_yards >= 20, false)))::INT AS exp_pass,
    (play_type = 'run' AND coalesce(yards_gained >= 10, false))::INT AS exp_run,
    CASE WHEN (SELECT f FROM nowp) THEN (abs(coalesce(score_differential, 0)) <= 7)::INT
         ELSE coalesce(wp BETWEEN 0.2 AND 0.8, false)::INT END AS close,
    CASE WHEN (SELECT f FROM nowp) THEN (coalesce(score_differential, 0) >= 14)::INT
         ELSE coalesce(wp >= 0.9, false)::INT END AS lead,
    coalesce(score_differential <= -7, false)::INT AS trail,
    coalesce(success, 0.0) AS succ,
    coalesce({_strip('motion')} <> '', false)::INT AS has_motion,
    coalesce(contains(lower(offense_formation), 'shotgun'), false)::INT AS is_shotgun,
    coalesce(contains(lower(offense_formation), 'under center'), false)::INT AS is_under_center,
    coalesce(fumble, 0) AS fumble, coalesce(fumble_lost, 0) AS fumble_lost,
    coalesce(interception, 0) AS interception, coalesce(sack, 0) AS sack,
    coalesce(qb_hit, 0) AS qb_hit, coalesce(pressure, 0) AS pressure,
    coalesce(sack, 0) + coalesce(qb_hit, 0) + coalesce(pressure, 0) AS pressure_events,
    CASE WHEN lag(game_seconds_remaining) OVER (PARTITION BY game_id ORDER BY play_id) - game_seconds_remaining >= 0
         THEN (lag(game_seconds_remaining) OVER (PARTITION BY game_id ORDER BY play_id) - game_seconds_remaining)::DOUBLE
         ELSE 0.0 END AS play_sec
  FROM scrim
)"""


def _side_stats(team: str, name: str) -> str:
    return f"""
{name}_agg AS (
  SELECT season, week, {team} AS team,
    count(*) AS n_off_plays, sum(is_pass) AS n_pass, sum(is_run) AS n_run,
    coalesce(sum(CASE WHEN is_pass = 1 THEN epa END), 0.0) AS pass_epa_sum,
    coalesce(sum(CASE WHEN is_run = 1 THEN epa END), 0.0) AS run_epa_sum,
    sum(succ) AS succ_all, sum(succ * is_pass) AS pass_succ, sum(succ * is_run) AS run_succ,
    sum(succ * is_d3_pass) AS d3p_succ, sum(is_d3_pass) AS d3p_att,
    sum(succ * is_d3_run) AS d3r_succ, sum(is_d3_run) AS d3r_att,
    sum(succ * close) AS close_succ, sum(close) AS close_cnt,
    sum(succ * lead) AS lead_succ, sum(lead) AS lead_cnt,
    sum(succ * trail) AS trail_succ, sum(trail) AS trail_cnt,
    sum(fumble) AS fum, sum(fumble_lost) AS fum_lost, sum(interception) AS ints,
    sum(exp_pass) AS exp_pass_cnt, sum(exp_run) AS exp_run_cnt,
    sum(sack) AS sacks, sum(qb_hit) AS qb_hits, sum(pressure) AS pressures,
    sum(has_motion) AS motion_cnt, sum(is_shotgun) AS shotgun_cnt, sum(is_under_center) AS under_center_cnt,
    sum(play_sec) AS play_sec, count(DISTINCT drive) AS drive_count
  FROM flags WHERE {team} IS NOT NULL GROUP BY 1, 2, 3
),
{name} AS (
  SELECT *,
    pass_epa_sum / nullif(n_pass, 0) AS pass_epa_pp, run_epa_sum / nullif(n_run, 0) AS rush_epa_pp,
    succ_all / nullif(n_off_plays, 0) AS off_sr, pass_succ / nullif(n_pass, 0) AS pass_sr,
    run_succ / nullif(n_run, 0) AS rush_sr, d3p_succ / nullif(d3p_att, 0) AS sr_3d_pass,
    d3r_succ / nullif(d3r_att, 0) AS sr_3d_run, close_succ / nullif(close_cnt, 0) AS sr_close,
    lead_succ / nullif(lead_cnt, 0) AS sr_leadbig, trail_succ / nullif(trail_cnt, 0) AS trailing_sr,
    fum / nullif(n_off_plays, 0) AS fum_rate, fum_lost / nullif(n_off_plays, 0) AS fum_lost_rate,
    ints / nullif(n_pass, 0) AS int_rate,
    (sacks + qb_hits + pressures) / nullif(n_pass + sacks, 0) AS pressure_rate_allowed,
    motion_cnt / nullif(n_off_plays, 0) AS motion_rate, shotgun_cnt / nullif(n_off_plays, 0) AS shotgun_rate,
    under_center_cnt / nullif(n_off_plays, 0) AS under_center_rate,
    play_sec / nullif(n_off_plays, 0) AS seconds_per_play,
    60.0 * n_off_plays / nullif(play_sec, 0) AS tempo_pace,
    play_sec / nullif(drive_count, 0) AS time_pos_eff,
    exp_pass_cnt / nullif(n_pass, 0) AS exp_pass_rate, exp_run_cnt / nullif(n_run, 0) AS exp_run_rate,
    (exp_pass_cnt + exp_run_cnt) / nullif(n_off_plays, 0) AS exp_rate
  FROM {name}_agg
)"""


TWS = SCRIM + "," + _side_stats("posteam", "tws")
ODJ = TWS + "," + _side_stats("defteam", "dws")

KEEP_LAST = f"WITH {KL} SELECT * FROM kl"

CANONICAL_TEAMS = f"""
WITH {ALIAS},
raw AS (
  SELECT DISTINCT raw_code FROM (
    SELECT home_team AS raw_code FROM schedules UNION ALL SELECT away_team FROM schedules
    UNION ALL SELECT posteam FROM plays UNION ALL SELECT defteam FROM plays
    UNION ALL SELECT team FROM injuries) WHERE raw_code IS NOT NULL
)
SELECT raw_code, {_canon('raw_code', 'a')} AS canonical,
       {_canon('raw_code', 'a')} IN (SELECT team_abbr FROM teams) AS known
FROM raw {_canon_join('raw_code', 'a')}"""

LABEL_OUTCOMES = f"""
WITH {KL}
SELECT game_id,
  CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL
       WHEN home_score > away_score THEN 1.0 WHEN home_score < away_score THEN 0.0 ELSE 0.5 END AS y_home,
  home_score - away_score AS margin, home_score + away_score AS total_points
FROM kl"""

GAME_CONTEXT = f"""
WITH {KL},
k AS (SELECT *, TRY_CAST(split_part({_strip('gametime')}, ':', 1) AS INTEGER) AS kick_hour FROM kl)
SELECT game_id, (coalesce(home_rest, 0) - coalesce(away_rest, 0))::INT AS rest_diff,
  coalesce(div_game, 0)::INT AS is_div, kick_hour,
  CASE WHEN kick_hour IN (20, 21) THEN 1 ELSE 0 END AS is_prime
FROM k"""

MEDIAN_FILL = f"""
WITH {KL},
m AS (SELECT median(temp) AS tm, median(wind) AS wm FROM kl)
SELECT game_id, coalesce(temp, tm) AS temp, coalesce(wind, wm) AS wind, tm AS temp_median, wm AS wind_median
FROM kl, m"""


def _one_hot(col: str, cats: list[str]) -> str:
    clean = f"CASE WHEN {col} IS NULL OR {_strip(col)} = '' THEN 'UNK' ELSE lower({_strip(col)}) END"
    return ", ".join(f"CASE WHEN {clean} = '{c}' THEN 1 ELSE 0 END AS {col}_{c}" for c in cats)


ONE_HOT_ROOF_SURFACE = f"""
WITH {KL}
SELECT game_id, {_one_hot('roof', ['outdoors', 'dome', 'closed', 'open', 'UNK'])},
  {_one_hot('surface', ['grass', 'fieldturf', 'a_turf', 'sportturf', 'matrixturf', 'UNK'])}
FROM kl"""

WEATHER_FLAGS = f"""
WITH {KLC}
SELECT game_id,
  CASE WHEN regexp_matches(lower(game_weather), 'rain|shower|drizzle|storm|precip') THEN 1 ELSE 0 END AS precip,
  CASE WHEN regexp_matches(lower(game_weather), 'snow|sleet|flurr|blizzard|hail') THEN 1 ELSE 0 END AS snow,
  CASE WHEN t.high_altitude THEN 1 ELSE 0 END AS altitude_flag
FROM klc LEFT JOIN teams t ON t.team_abbr = klc.home_team"""

TRAVEL_FLAGS = f"""
WITH {KLC},
z AS (SELECT team_abbr, {ZONE} AS zone FROM teams t)
SELECT game_id, (coalesce(h.zone, 0) - coalesce(a.zone, 0))::INT AS tz_travel_away,
  CASE WHEN coalesce(h.zone, 0) - coalesce(a.zone, 0) > 0 THEN 1 ELSE 0 END AS east_travel_away,
  CASE WHEN coalesce(h.zone, 0) - coalesce(a.zone, 0) < 0 THEN 1 ELSE 0 END AS west_travel_away
FROM klc LEFT JOIN z h ON h.team_abbr = klc.home_team LEFT JOIN z a ON a.team_abbr = klc.away_team"""

_GTT = """
gtt AS (
  SELECT game_id, home_team AS team, away_team AS opp, 1 AS is_home, season, week, game_type, gameday,
         home_score AS team_score, away_score AS opp_score FROM klc
  UNION ALL
  SELECT game_id, away_team, home_team, 0, season, week, game_type, gameday, away_score, home_score FROM klc
),
gttw AS (
  SELECT *, CASE WHEN team_score IS NULL OR opp_score IS NULL THEN NULL
                 WHEN team_score > opp_score THEN 1 ELSE 0 END AS win FROM gtt
)"""

GAMES_TO_TEAMS = f"WITH {KLC},{_GTT} SELECT * FROM gttw"

_IMP = """CASE WHEN {o} < 0 THEN -{o} / (100.0 - {o}) WHEN {o} > 0 THEN 100.0 / ({o} + 100.0) END"""

MARKET_PROBABILITY = f"""
WITH {KL},
i AS (SELECT game_id, spread_line, {_IMP.format(o='home_moneyline')} AS imp_home,
             {_IMP.format(o='away_moneyline')} AS imp_away FROM kl)
SELECT game_id, imp_home, imp_away,
  CASE WHEN imp_home IS NOT NULL AND imp_away IS NOT NULL THEN imp_home / (imp_home + imp_away)
       WHEN spread_line IS NOT NULL THEN 1.0 / (1.0 + exp(spread_line / 6.0)) END AS p_market,
  CASE WHEN imp_home IS NOT NULL AND imp_away IS NOT NULL THEN 'moneyline'
       WHEN spread_line IS NOT NULL THEN 'spread' END AS source
FROM i"""

_FINAL = """
fs AS (
  SELECT game_id,
    arg_max(total_home_score, play_id) FILTER (WHERE total_home_score IS NOT NULL AND NOT isnan(total_home_score)) AS final_home_score,
    arg_max(total_away_score, play_id) FILTER (WHERE total_away_score IS NOT NULL AND NOT isnan(total_away_score)) AS final_away_score,
    count(DISTINCT play_id) AS n_plays
  FROM plays GROUP BY game_id
)"""

FINAL_SCORES = f"WITH {_FINAL} SELECT * FROM fs"

ATTACH_SCORES = f"""
WITH {KL},{_FINAL}
SELECT kl.game_id, coalesce(home_score, final_home_score) AS home_score,
  coalesce(away_score, final_away_score) AS away_score,
  CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN 'schedule'
       WHEN (home_score IS NULL AND final_home_score IS NOT NULL)
         OR (away_score IS NULL AND final_away_score IS NOT NULL) THEN 'plays' END AS score_source
FROM kl LEFT JOIN fs USING (game_id) WHERE game_type = 'REG'"""

COMPLETE_ROWS_BY_SEASON = f"""
WITH {KL}
SELECT season, count(*) AS n_games,
  count(*) FILTER (WHERE spread_line IS NOT NULL AND total_line IS NOT NULL
                   AND home_moneyline IS NOT NULL AND away_moneyline IS NOT NULL) AS n_complete
FROM kl GROUP BY season"""

PLAY_INDICATORS = f"""
WITH {SCRIM}
SELECT game_id, play_id, season, week, posteam, defteam, drive, epa, is_pass, is_run, is_d3_pass,
  is_d3_run, exp_pass, exp_run, close, lead, trail, succ, has_motion, is_shotgun, is_under_center,
  pressure_events
FROM flags"""

PLAY_CLOCK = f"WITH {SCRIM} SELECT game_id, play_id, play_sec FROM flags"

SITUATIONAL_FLAGS = f"""
WITH {UP}
SELECT game_id, play_id, CASE WHEN down IN (1, 2) THEN 1 ELSE 0 END AS is_early,
  CASE WHEN yardline_100 <= 20 THEN 1 ELSE 0 END AS is_rz,
  CASE WHEN pass_touchdown = 1 OR rush_touchdown = 1 THEN 1 ELSE 0 END AS td,
  coalesce(penalty, 0)::INT AS penalty, coalesce(penalty_yards, 0.0) AS penalty_yards
FROM up"""

TEAM_WEEK_STATS = f"WITH {TWS} SELECT * FROM tws"

EPA_VOLATILITY = f"""
WITH {SCRIM}
SELECT season, week, posteam AS team, stddev_samp(epa) AS epa_sd,
  stddev_samp(CASE WHEN is_pass = 1 THEN epa END) AS pass_epa_sd,
  stddev_samp(CASE WHEN is_run = 1 THEN epa END) AS rush_epa_sd
FROM flags WHERE posteam IS NOT NULL GROUP BY 1, 2, 3"""

SPECIAL_TEAMS = f"""
WITH {ALIAS},{UP},
st AS (SELECT * FROM upc WHERE play_type IN ('punt', 'kickoff', 'field_goal', 'extra_point')),
o AS (SELECT season, week, posteam AS team, avg(epa) AS st_epa_mean, stddev_samp(epa) AS st_epa_sd,
             count(*) AS st_n FROM st WHERE posteam IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT season, week, defteam AS team, avg(epa) AS def_st_epa_mean, stddev_samp(epa) AS def_st_epa_sd,
             count(*) AS def_st_n FROM st WHERE defteam IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(o.season, d.season) AS season, coalesce(o.week, d.week) AS week,
  coalesce(o.team, d.team) AS team, st_epa_mean, st_epa_sd, st_n, def_st_epa_mean, def_st_epa_sd, def_st_n
FROM o FULL OUTER JOIN d ON o.season = d.season AND o.week = d.week AND o.team = d.team"""

KICKER_RANGE = f"""
WITH {ALIAS},{UP}
SELECT season, week, posteam AS team,
  count(*) FILTER (WHERE kick_distance BETWEEN 40 AND 55) AS k_fg4055_att,
  count(*) FILTER (WHERE kick_distance BETWEEN 40 AND 55 AND lower(field_goal_result) = 'made') AS k_fg4055_made,
  (count(*) FILTER (WHERE kick_distance BETWEEN 40 AND 55 AND lower(field_goal_result) = 'made'))::DOUBLE
    / nullif(count(*) FILTER (WHERE kick_distance BETWEEN 40 AND 55), 0) AS k_fg4055_rate
FROM upc WHERE play_type = 'field_goal' AND posteam IS NOT NULL GROUP BY 1, 2, 3"""


def _compact(team: str) -> str:
    return f"""
  SELECT season, week, {team} AS team, count(*) AS plays, avg(epa) AS epa_per_play,
    avg(success) AS success_rate, avg(pass) AS pass_rate,
    coalesce(sum(pass) FILTER (WHERE down IN (1, 2)) / nullif(count(*) FILTER (WHERE down IN (1, 2)), 0), 0.0) AS ed_pass_rate,
    coalesce((count(*) FILTER (WHERE yardline_100 <= 20 AND (pass_touchdown = 1 OR rush_touchdown = 1)))::DOUBLE
             / nullif(count(*) FILTER (WHERE yardline_100 <= 20), 0), 0.0) AS rz_td_rate,
    avg(coalesce(penalty, 0)) AS penalty_rate,
    coalesce(sum(coalesce(penalty_yards, 0.0)) / nullif(count(*), 0), 0.0) AS penalty_yds_per_play
  FROM upc WHERE season_type = 'REG' AND {team} IS NOT NULL GROUP BY 1, 2, 3"""


TEAM_WEEK_COMPACT = f"WITH {ALIAS},{UP} {_compact('posteam')}"

OFFENCE_DEFENCE_JOIN = f"""
WITH {ODJ}
SELECT coalesce(o.season, d.season) AS season, coalesce(o.week, d.week) AS week,
  coalesce(o.team, d.team) AS team, o.n_off_plays, d.n_off_plays AS def_n_off_plays,
  o.pass_epa_pp, d.pass_epa_pp AS def_pass_epa_pp, o.pressure_rate_allowed,
  d.pressure_rate_allowed AS def_pressure_rate, o.motion_rate, d.motion_rate AS def_motion_rate_allowed,
  o.tempo_pace, d.tempo_pace AS def_tempo_pace_allowed, o.trailing_sr, d.trailing_sr AS def_trailing_sr_allowed
FROM tws o FULL OUTER JOIN dws d ON o.season = d.season AND o.week = d.week AND o.team = d.team"""

_UNIT = f"""CASE
  WHEN {_up('position')} = 'QB' THEN 'qb'
  WHEN {_up('position')} IN ('OL', 'C', 'G', 'T', 'OG', 'OT', 'OC') THEN 'ol'
  WHEN {_up('position')} IN ('WR', 'TE') THEN 'wr_te'
  WHEN {_up('position')} IN ('RB', 'FB') THEN 'rb'
  WHEN {_up('position')} IN ('DL', 'DE', 'DT', 'NT', 'EDGE') THEN 'dl'
  WHEN {_up('position')} IN ('LB', 'ILB', 'OLB') THEN 'lb'
  WHEN {_up('position')} IN ('DB', 'CB', 'S', 'SS', 'FS') THEN 'db'
  WHEN {_up('position')} IN ('K', 'P', 'LS', 'ST') THEN 'k_st'
  ELSE 'other' END"""

_INJ = f"""
inj AS (
  SELECT d.*, {_canon('d.team', 'ai')} AS cteam, {_UNIT} AS unit,
         coalesce({_up('report_status')} IN ('OUT', 'DOUBTFUL'), false) AS counting
  FROM (SELECT DISTINCT * FROM injuries) d {_canon_join('d.team', 'ai')}
)"""

INJURY_COUNTS = f"""
WITH {ALIAS},{_INJ}
SELECT season, week, cteam AS team,
  {", ".join(f"count(*) FILTER (WHERE counting AND unit = '{u}') AS out_doubtful_{u}"
             for u in ['qb', 'ol', 'wr_te', 'rb', 'dl', 'lb', 'db', 'k_st', 'other'])},
  count(*) FILTER (WHERE counting) AS out_doubtful_total
FROM inj GROUP BY 1, 2, 3"""

_QBS = f"""{ALIAS},{UP},
nodb AS (SELECT count(qb_dropback) = 0 AS f FROM upc),
dbp AS (
  SELECT * FROM upc
  WHERE CASE WHEN (SELECT f FROM nodb) THEN (play_type = 'pass' OR coalesce(sack, 0) = 1)
             ELSE coalesce(qb_dropback, 0) > 0 END
    AND passer_player_id IS NOT NULL AND posteam IS NOT NULL
),
qbs AS (
  SELECT season, week, posteam AS team, passer_player_id AS qb_id, passer_player_name AS qb_name,
    sum(CASE WHEN play_type = 'pass' THEN 1 ELSE 0 END) + sum(coalesce(sack, 0)) AS db,
    sum(CASE WHEN play_type = 'pass' THEN 1 ELSE 0 END) AS pa, sum(coalesce(sack, 0)) AS sacks,
    sum(coalesce(interception, 0)) AS ints, sum(coalesce(yards_gained, 0.0)) AS yds,
    sum(coalesce(first_down, 0)) AS fds, sum(epa) AS epa_sum
  FROM dbp GROUP BY 1, 2, 3, 4, 5
),
qbw AS (
  SELECT *, epa_sum / nullif(db, 0) AS epa_per_db, sacks / nullif(db, 0) AS sack_rate,
    ints / nullif(pa, 0) AS int_rate, yds / nullif(pa, 0) AS ypa, fds / nullif(pa, 0) AS fd_rate
  FROM qbs
),
starter AS (
  SELECT season, week, team, qb_id, qb_name, db AS qb_db_week FROM (
    SELECT *, row_number() OVER (PARTITION BY season, week, team ORDER BY db DESC, qb_id, qb_name) AS rn
    FROM qbw) WHERE rn = 1
)"""

QB_WEEK_STATS = f"WITH {_QBS} SELECT * FROM qbw"

QB_STARTER = f"WITH {_QBS} SELECT * FROM starter"

QB_CHANGED = f"""
WITH {_QBS}
SELECT season, week, team, qb_id,
  CASE WHEN lag(qb_id) OVER w IS NULL AND row_number() OVER w = 1 THEN 1
       WHEN qb_id IS DISTINCT FROM lag(qb_id) OVER w THEN 1 ELSE 0 END AS qb_changed
FROM starter WINDOW w AS (PARTITION BY team ORDER BY season, week)"""

QB_OUT = f"""
WITH {_QBS},{_INJ},
q AS (SELECT season, week, cteam AS team, count(*) AS c FROM inj
      WHERE counting AND {_up('position')} = 'QB' GROUP BY 1, 2, 3)
SELECT s.season, s.week, s.team, coalesce(q.c, 0) AS qb_out_count,
  CASE WHEN coalesce(q.c, 0) > 0 THEN 1 ELSE 0 END AS qb_is_out
FROM starter s LEFT JOIN q USING (season, week, team)"""

WIN_RATES = f"""
WITH {KLC},{_GTT}
SELECT season, week, team,
  avg(win) OVER (PARTITION BY team ORDER BY season, week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS win_pct_to_date,
  CASE WHEN count(win) OVER w4 >= 2 THEN avg(win) OVER w4 END AS win_pct_l4,
  CASE WHEN count(win) OVER w8 >= 3 THEN avg(win) OVER w8 END AS win_pct_l8,
  (CASE WHEN count(win) OVER w4 >= 2 THEN avg(win) OVER w4 END)
    - (CASE WHEN count(win) OVER w8 >= 3 THEN avg(win) OVER w8 END) AS win_pct_trend
FROM gttw WHERE game_type = 'REG'
WINDOW w4 AS (PARTITION BY team ORDER BY season, week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       w8 AS (PARTITION BY team ORDER BY season, week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"""

REST_TRAVEL = f"""
WITH {KLC},
g AS (SELECT * FROM klc WHERE game_type = 'REG' AND gameday IS NOT NULL),
z AS (SELECT team_abbr, {ZONE} AS zone FROM teams t),
s AS (
  SELECT g.game_id, g.season, g.week, g.gameday, g.home_team AS team, 0 AS is_road, g.home_team AS host FROM g
  UNION ALL
  SELECT g.game_id, g.season, g.week, g.gameday, g.away_team, 1, g.home_team FROM g
),
r AS (
  SELECT s.*, datediff('day', lag(gameday) OVER (PARTITION BY team ORDER BY gameday, season, week), gameday)::INT AS rest_days,
    (coalesce(h.zone, 0) - coalesce(o.zone, 0))::INT AS tz_travel
  FROM s LEFT JOIN z h ON h.team_abbr = s.host LEFT JOIN z o ON o.team_abbr = s.team
),
k AS (SELECT *, row_number() OVER (PARTITION BY season, week, team ORDER BY gameday DESC) AS rn FROM r)
SELECT season, week, team, rest_days,
  CASE WHEN rest_days <= 4 THEN 1 ELSE 0 END AS short_week,
  CASE WHEN rest_days >= 13 THEN 1 ELSE 0 END AS bye_prev,
  tz_travel, CASE WHEN tz_travel > 0 THEN 1 ELSE 0 END AS east_travel,
  CASE WHEN tz_travel < 0 THEN 1 ELSE 0 END AS west_travel, is_road
FROM k WHERE rn = 1"""


def _roll(stats: list[str]) -> str:
    parts = []
    for s in stats:
        l4 = f"CASE WHEN count({s}) OVER w4 >= 2 THEN avg({s}) OVER w4 END"
        l8 = f"CASE WHEN count({s}) OVER w8 >= 3 THEN avg({s}) OVER w8 END"
        parts.append(f"lag({s}) OVER w AS {s}, {l4} AS {s}_l4, {l8} AS {s}_l8, ({l4}) - ({l8}) AS {s}_trend")
    return ",\n  ".join(parts)


_WINDOWS = """WINDOW w AS (PARTITION BY team ORDER BY season, week),
  w4 AS (PARTITION BY team ORDER BY season, week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
  w8 AS (PARTITION BY team ORDER BY season, week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"""

_FORM = ["pass_epa_pp", "rush_epa_pp", "off_sr", "tempo_pace"]

_PANEL = f"""
{KL.replace('kl AS', 'kl2 AS')},
sk AS (
  SELECT DISTINCT season, week, team FROM (
    SELECT kl2.season, kl2.week, {_canon('kl2.home_team', 'sh')} AS team FROM kl2 {_canon_join('kl2.home_team', 'sh')}
    UNION ALL
    SELECT kl2.season, kl2.week, {_canon('kl2.away_team', 'sa')} FROM kl2 {_canon_join('kl2.away_team', 'sa')})
  WHERE team IS NOT NULL
),
pk AS (SELECT season, week, team FROM tws UNION SELECT season, week, team FROM sk),
pnl AS (SELECT pk.season, pk.week, pk.team, {", ".join(f"tws.{s}" for s in _FORM)}
        FROM pk LEFT JOIN tws USING (season, week, team))"""

LAGGED_FORM = f"""
WITH {TWS},{_PANEL}
SELECT season, week, team,
  {_roll(_FORM)}
FROM pnl
{_WINDOWS}"""


def _slope(s: str) -> str:
    arr = f"list_filter(list({s}) OVER w8, lambda x: x IS NOT NULL)"
    return f"{arr} AS _a_{s}"


ROLLING_SLOPE = f"""
WITH {TWS},{_PANEL},
arr AS (
  SELECT season, week, team, {", ".join(_slope(s) for s in _FORM)}
  FROM pnl
  {_WINDOWS}
),
lastk AS (
  SELECT season, week, team, {", ".join(f"_a_{s}[greatest(len(_a_{s}) - 4, 1):] AS _l_{s}" for s in _FORM)}
  FROM arr
)
SELECT season, week, team,
  {", ".join(
      f"CASE WHEN len(_l_{s}) >= 3 THEN list_sum(list_transform(_l_{s}, lambda y, j: y * ((j - 1) - (len(_l_{s}) - 1) / 2.0)))"
      f" / (len(_l_{s}) * (len(_l_{s}) * len(_l_{s}) - 1) / 12.0) END AS {s}_slope5" for s in _FORM)}
FROM lastk"""

LABEL_DISTRIBUTION = None  # defined after GAMES_BASE

_GAMES_BASE = f"""{KLC},{_FINAL},
gb0 AS (
  SELECT klc.* REPLACE (coalesce(klc.home_score, fs.final_home_score) AS home_score,
                        coalesce(klc.away_score, fs.final_away_score) AS away_score)
  FROM klc LEFT JOIN fs USING (game_id) WHERE game_type = 'REG'
),
gb AS (
  SELECT *,
    CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL
         WHEN home_score > away_score THEN 1.0 ELSE 0.0 END AS y_home,
    home_score - away_score AS margin, home_score + away_score AS total_points
  FROM gb0 WHERE NOT coalesce(home_score = away_score, false)
)"""

LABEL_DISTRIBUTION = f"""
WITH {_GAMES_BASE}
SELECT season, y_home, count(*) AS n_games FROM gb GROUP BY 1, 2"""

_VOCAB = """
tok AS (
  SELECT DISTINCT vocab, token FROM (
    SELECT 'team' AS vocab, home_team AS token FROM gb UNION ALL SELECT 'team', away_team FROM gb
    UNION ALL SELECT 'qb', home_qb_id FROM gb UNION ALL SELECT 'qb', away_qb_id FROM gb
    UNION ALL SELECT 'coach', home_coach FROM gb UNION ALL SELECT 'coach', away_coach FROM gb)
  WHERE token IS NOT NULL
),
vocab AS (
  SELECT vocab, token, (row_number() OVER (PARTITION BY vocab ORDER BY token COLLATE "binary") + 1)::INT AS idx FROM tok
  UNION ALL SELECT v, '<PAD>', 0 FROM (VALUES ('team'), ('qb'), ('coach')) t(v)
  UNION ALL SELECT v, '<UNK>', 1 FROM (VALUES ('team'), ('qb'), ('coach')) t(v)
)"""

BUILD_VOCAB = f"WITH {_GAMES_BASE},{_VOCAB} SELECT * FROM vocab"

GAMES_CORE = f"""
WITH {_GAMES_BASE},{_VOCAB},
med AS (SELECT median(temp) AS tm, median(wind) AS wm FROM gb)
SELECT game_id, league, season, week, gameday, home_team, away_team, home_score, away_score,
  y_home, margin, total_points,
  (coalesce(home_rest, 0) - coalesce(away_rest, 0))::INT AS rest_diff,
  coalesce(div_game, 0)::INT AS is_div,
  CASE WHEN TRY_CAST(split_part({_strip('gametime')}, ':', 1) AS INTEGER) IN (20, 21) THEN 1 ELSE 0 END AS is_prime,
  coalesce(temp, tm) AS temp, coalesce(wind, wm) AS wind,
  coalesce(v1.idx, 1) AS home_team_id, coalesce(v2.idx, 1) AS away_team_id,
  coalesce(v3.idx, 1) AS home_qb_idx, coalesce(v4.idx, 1) AS away_qb_idx,
  coalesce(v5.idx, 1) AS home_coach_idx, coalesce(v6.idx, 1) AS away_coach_idx
FROM gb CROSS JOIN med
LEFT JOIN vocab v1 ON v1.vocab = 'team' AND v1.token = gb.home_team
LEFT JOIN vocab v2 ON v2.vocab = 'team' AND v2.token = gb.away_team
LEFT JOIN vocab v3 ON v3.vocab = 'qb' AND v3.token = gb.home_qb_id
LEFT JOIN vocab v4 ON v4.vocab = 'qb' AND v4.token = gb.away_qb_id
LEFT JOIN vocab v5 ON v5.vocab = 'coach' AND v5.token = gb.home_coach
LEFT JOIN vocab v6 ON v6.vocab = 'coach' AND v6.token = gb.away_coach"""

TIME_SPLIT = f"""
WITH {_GAMES_BASE}
SELECT game_id, season,
  CASE WHEN season BETWEEN 2018 AND 2022 THEN 'train' WHEN season = 2023 THEN 'validate'
       WHEN season = 2024 THEN 'test' END AS split,
  y_home IS NOT NULL AS usable
FROM gb"""

_NORM = "trim(regexp_replace(regexp_replace(lower({x}), '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g'))"


def _norm(x: str) -> str:
    return _NORM.format(x=x)


_LAST_NN = "list_filter({arr}, lambda v: v IS NOT NULL)[-1]"


def _doc_value(key: str, pick: str) -> str:
    per_market = f"CASE WHEN m.key = '{key}' THEN {pick} END"
    per_book = _LAST_NN.format(arr=f"list_transform(b.markets, lambda m: {per_market})")
    return _LAST_NN.format(arr=f"list_transform(bookmakers, lambda b: {per_book})")


def _named(field: str, key_col: str) -> str:
    return _LAST_NN.format(
        arr=f"list_transform(m.outcomes, lambda o: CASE WHEN {_norm('o.name')} = {key_col} THEN o.{field} END)")


_FLAT = f"""
latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY pulled_at DESC) AS _rn FROM odds_events)
  WHERE _rn = 1
),
keyed AS (SELECT *, {_norm('home_team')} AS home_key, {_norm('away_team')} AS away_key FROM latest),
fx AS (
  SELECT event_id, home_key, away_key, commence_time,
    TRY_CAST(substr(commence_time, 1, 10) AS DATE) AS commence_date,
    {_doc_value('h2h', _named('price', 'home_key'))} AS home_ml,
    {_doc_value('h2h', _named('price', 'away_key'))} AS away_ml,
    {_doc_value('spreads', _named('point', 'home_key'))} AS spread,
    {_doc_value('totals', 'm.outcomes[1].point')} AS total,
    list_max(list_transform(bookmakers, lambda b: b.last_update)) AS last_update
  FROM keyed
)"""

FLATTEN_ODDS = f"WITH {_FLAT} SELECT * FROM fx"

_MATCH = f"""{KLC},{_FLAT},
nm AS (SELECT team_abbr, {_norm('team_name')} AS name_key FROM teams),
gm AS (
  SELECT klc.game_id, klc.gameday, h.name_key AS home_key, a.name_key AS away_key
  FROM klc LEFT JOIN nm h ON h.team_abbr = klc.home_team LEFT JOIN nm a ON a.team_abbr = klc.away_team
  WHERE klc.game_type = 'REG' AND klc.gameday IS NOT NULL
),
cand AS (
  SELECT gm.game_id, fx.event_id, abs(datediff('day', gm.gameday, fx.commence_date))::INT AS day_gap, fx.home_ml,
         fx.away_ml, fx.spread, fx.total, fx.last_update
  FROM gm JOIN fx ON fx.home_key = gm.home_key AND fx.away_key = gm.away_key
   AND abs(datediff('day', gm.gameday, fx.commence_date)) <= 2
),
best AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY day_gap, last_update DESC NULLS LAST, event_id) AS _rn
    FROM cand) WHERE _rn = 1
)"""

MATCH_ODDS = f"WITH {_MATCH} SELECT game_id, event_id, day_gap, home_ml, away_ml, spread, total FROM best"

ATTACH_MARKET = f"""
WITH {_MATCH}
SELECT k.game_id, coalesce(k.spread_line, b.spread) AS spread_line, coalesce(k.total_line, b.total) AS total_line,
  coalesce(k.home_moneyline, b.home_ml) AS home_moneyline, coalesce(k.away_moneyline, b.away_ml) AS away_moneyline,
  CASE WHEN (k.spread_line IS NULL AND b.spread IS NOT NULL) OR (k.total_line IS NULL AND b.total IS NOT NULL)
         OR (k.home_moneyline IS NULL AND b.home_ml IS NOT NULL) OR (k.away_moneyline IS NULL AND b.away_ml IS NOT NULL)
       THEN 'odds'
       WHEN coalesce(k.spread_line, b.spread, k.total_line, b.total, k.home_moneyline, b.home_ml,
                     k.away_moneyline, b.away_ml) IS NOT NULL THEN 'schedule' END AS line_source
FROM klc k LEFT JOIN best b USING (game_id) WHERE k.game_type = 'REG'"""

# Line-derived forecasts over the game table: p_model from the spread, p_mkt de-vigged moneylines.
_LINES = f"""{_GAMES_BASE},
lf AS (
  SELECT game_id, season, week, home_team, away_team, home_score, away_score, y_home, spread_line, total_line,
    home_moneyline, away_moneyline,
    CASE WHEN season BETWEEN 2018 AND 2022 THEN 'train' WHEN season = 2023 THEN 'validate'
         WHEN season = 2024 THEN 'test' END AS split,
    1.0 / (1.0 + exp(spread_line / 6.0)) AS p_model,
    CASE WHEN ({_IMP.format(o='home_moneyline')}) IS NOT NULL AND ({_IMP.format(o='away_moneyline')}) IS NOT NULL
         THEN ({_IMP.format(o='home_moneyline')}) / (({_IMP.format(o='home_moneyline')}) + ({_IMP.format(o='away_moneyline')}))
    END AS p_mkt
  FROM gb
)"""


def _auc(src: str, group: str, p: str) -> str:
    return f"""
sc AS (SELECT {group} AS g, {p} AS s, count(*) FILTER (WHERE y_home = 1.0) AS pos,
              count(*) FILTER (WHERE y_home = 0.0) AS neg
       FROM {src} WHERE y_home IS NOT NULL AND {p} IS NOT NULL GROUP BY 1, 2),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY g ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sc),
auc AS (SELECT g, sum(pos) AS n_pos, sum(neg) AS n_neg,
          CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
        FROM cum GROUP BY g)"""


ROC_AUC = f"""
WITH {_LINES},{_auc('lf', 'season', 'p_model')}
SELECT g AS season, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg, auc FROM auc"""

_CLIP = "least(greatest({p}, {e}), 1 - {e})"


def _ll(p: str, e: str = "1e-7") -> str:
    q = _CLIP.format(p=p, e=e)
    return f"-(y_home * ln({q}) + (1 - y_home) * ln(1 - {q}))"


CLASSIFICATION_METRICS = f"""
WITH {_LINES},
u AS (SELECT split, 'model' AS source, y_home, p_model AS p FROM lf
      UNION ALL SELECT split, 'market', y_home, p_mkt FROM lf)
SELECT split, source, count(*) AS n, avg({_ll('p')}) AS log_loss, avg((p - y_home) * (p - y_home)) AS brier,
  avg(CASE WHEN (p >= 0.5) = (y_home = 1.0) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM u WHERE y_home IS NOT NULL AND split IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2"""

REGRESSION_METRICS = f"""
WITH {_LINES},
r AS (SELECT split, (total_line - spread_line) / 2 AS ph, (total_line + spread_line) / 2 AS pa,
             home_score, away_score FROM lf
      WHERE y_home IS NOT NULL AND split IS NOT NULL AND spread_line IS NOT NULL AND total_line IS NOT NULL)
SELECT split, count(*) AS n, avg(abs(ph - home_score)) AS mae_home, sqrt(avg((ph - home_score) ^ 2)) AS rmse_home,
  avg(abs(pa - away_score)) AS mae_away, sqrt(avg((pa - away_score) ^ 2)) AS rmse_away,
  avg(abs((ph - pa) - (home_score - away_score))) AS mae_margin,
  sqrt(avg(((ph - pa) - (home_score - away_score)) ^ 2)) AS rmse_margin
FROM r GROUP BY split"""

RELIABILITY_TABLE = f"""
WITH {_LINES}
SELECT least(floor(p_model * 10), 9)::INT AS bin, count(*) AS n, avg(p_model) AS mean_p, avg(y_home) AS obs_rate
FROM lf WHERE y_home IS NOT NULL AND p_model IS NOT NULL GROUP BY 1"""

SKILL_VS_MARKET = f"""
WITH {_LINES},
c AS (SELECT split, y_home, {_CLIP.format(p='p_model', e='1e-6')} AS pm, {_CLIP.format(p='p_mkt', e='1e-6')} AS pk
      FROM lf WHERE y_home IS NOT NULL AND split IS NOT NULL AND p_model IS NOT NULL AND p_mkt IS NOT NULL),
a AS (SELECT split, count(*) AS n, avg(y_home) AS r, avg((pm - y_home) ^ 2) AS brier_model,
        avg((pk - y_home) ^ 2) AS brier_market,
        avg(-(y_home * ln(pm) + (1 - y_home) * ln(1 - pm))) AS logloss_model,
        avg(-(y_home * ln(pk) + (1 - y_home) * ln(1 - pk))) AS logloss_market,
        avg(-(pk * ln(pk) + (1 - pk) * ln(1 - pk))) AS market_entropy
      FROM c GROUP BY split),
b AS (SELECT *, r * (1 - r) AS brier_base,
        -(r * ln({_CLIP.format(p='r', e='1e-6')}) + (1 - r) * ln(1 - {_CLIP.format(p='r', e='1e-6')})) AS logloss_base
      FROM a)
SELECT split, n, brier_model, brier_market, brier_base,
  CASE WHEN brier_base <> 0 THEN 1 - brier_model / brier_base END AS bss,
  CASE WHEN brier_base > brier_market THEN (brier_base - brier_model) / (brier_base - brier_market) END AS eff_brier,
  logloss_model, logloss_market, logloss_base,
  CASE WHEN logloss_base > logloss_market THEN (logloss_base - logloss_model) / (logloss_base - logloss_market) END AS eff_logloss,
  market_entropy
FROM b"""

MARKET_BASELINE_METRICS = f"""
WITH {_LINES},
lm AS (SELECT * FROM lf WHERE y_home IS NOT NULL AND home_moneyline IS NOT NULL AND away_moneyline IS NOT NULL
       AND home_moneyline <> 0 AND away_moneyline <> 0),
{_auc('lm', 'season', 'p_mkt')},
m AS (SELECT season, count(*) AS n_games, avg({_ll('p_mkt')}) AS log_loss, avg((p_mkt - y_home) ^ 2) AS brier,
        avg(CASE WHEN (p_mkt >= 0.5) = (y_home = 1.0) THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM lm GROUP BY season)
SELECT m.*, auc.auc FROM m LEFT JOIN auc ON auc.g = m.season"""

PROBABILITY_SUMMARY = f"""
WITH {_GAMES_BASE},
p AS (SELECT CASE WHEN ({_IMP.format(o='home_moneyline')}) IS NOT NULL AND ({_IMP.format(o='away_moneyline')}) IS NOT NULL
                  THEN ({_IMP.format(o='home_moneyline')}) / (({_IMP.format(o='home_moneyline')}) + ({_IMP.format(o='away_moneyline')}))
                  WHEN spread_line IS NOT NULL THEN 1.0 / (1.0 + exp(spread_line / 6.0)) END AS p FROM gb)
SELECT count(p) AS n, quantile_cont(p, 0.01) AS p01, quantile_cont(p, 0.10) AS p10, quantile_cont(p, 0.50) AS p50,
  quantile_cont(p, 0.90) AS p90, quantile_cont(p, 0.99) AS p99
FROM p"""


def _sig(x: str) -> str:
    return f"(1.0 / (1.0 + exp(-({x}))))"


def _logit(p: str) -> str:
    q = _CLIP.format(p=p, e="1e-9")
    return f"ln({q} / (1 - {q}))"


_BLEND = f"""{_LINES},
bl0 AS (
  SELECT *, CASE WHEN p_mkt IS NOT NULL THEN {_sig(f"0.9225095618 * {_logit('p_mkt')} + 0.0339054576")} END AS p_market_cal
  FROM lf WHERE p_model IS NOT NULL
),
bl1 AS (
  SELECT *, CASE WHEN p_market_cal IS NULL THEN p_model ELSE
    {_sig("0.3531548720 + 1.7903258902 * ((least(greatest(" + _logit('p_model') + ", -2.5), 2.5) - 0.1743773620) / 1.8961364824)"
          " + 0.3050061185 * ((least(greatest(" + _logit('p_market_cal') + ", -2.5), 2.5) - 0.2207559948) / 0.7375662477)")}
    END AS p_meta
  FROM bl0
),
bl AS (
  SELECT *, CASE WHEN p_market_cal IS NULL THEN least(greatest(p_model, 0.02), 0.98)
                 ELSE least(greatest(0.96 * p_meta + 0.04 * p_market_cal, 0.02), 0.98) END AS p_final
  FROM bl1
)"""

BLEND_PROBABILITIES = f"""
WITH {_BLEND}
SELECT game_id, p_model, p_market_cal, p_meta, p_final, p_final - p_market_cal AS edge FROM bl"""

OVERLAYS = f"""
WITH {_BLEND}
SELECT game_id, season, week, home_team, away_team, p_market_cal, p_model, p_meta, p_final - p_market_cal AS edge
FROM bl
WHERE p_final BETWEEN 0.1 AND 0.9 AND p_market_cal BETWEEN 0.1 AND 0.9
  AND abs(p_final - p_market_cal) BETWEEN 0.05 AND 0.2
ORDER BY abs(p_final - p_market_cal) DESC, game_id"""

SCORE_GAMES = f"""
WITH {_GAMES_BASE}
SELECT game_id, -spread_line / 6.0 AS logit,
  least(greatest({_sig('(-spread_line / 6.0) / 1.8841084242')}, 0.02), 0.98) AS p_home_model
FROM gb WHERE spread_line IS NOT NULL"""

_PMARKET = f"""
pm AS (
  SELECT gb.*, CASE WHEN ({_IMP.format(o='home_moneyline')}) IS NOT NULL AND ({_IMP.format(o='away_moneyline')}) IS NOT NULL
              THEN ({_IMP.format(o='home_moneyline')}) / (({_IMP.format(o='home_moneyline')}) + ({_IMP.format(o='away_moneyline')}))
              WHEN spread_line IS NOT NULL THEN 1.0 / (1.0 + exp(spread_line / 6.0)) END AS p
  FROM gb
)"""

CONSISTENCY_FLAG = f"""
WITH {_GAMES_BASE},{_PMARKET}
SELECT game_id, p, margin + 3 * (p - 0.5) AS pred_margin,
  CASE WHEN (p >= 0.65 AND margin + 3 * (p - 0.5) < 0) OR (p <= 0.35 AND margin + 3 * (p - 0.5) > 0)
       THEN 'DISAGREE' ELSE '' END AS consistency_flag
FROM pm WHERE p IS NOT NULL AND margin IS NOT NULL"""


def _r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)"


PICKS = f"""
WITH {_GAMES_BASE},{_PMARKET}
SELECT game_id, season, week, home_team, away_team, p AS p_home_model, 1 - p AS p_away_model,
  {_r1('100 * p')} AS home_prob_pct, {_r1('100 * (1 - p)')} AS away_prob_pct,
  CASE WHEN p >= 0.5 THEN home_team ELSE away_team END AS winner_pred, 2 * abs(p - 0.5) AS confidence,
  {_r1('home_score')} AS pred_home_score, {_r1('away_score')} AS pred_away_score,
  {_r1('home_score - away_score + 3 * (p - 0.5)')} AS pred_margin, {_r1('home_score + away_score')} AS pred_total,
  CASE WHEN (p >= 0.65 AND home_score - away_score + 3 * (p - 0.5) < 0)
         OR (p <= 0.35 AND home_score - away_score + 3 * (p - 0.5) > 0) THEN 'DISAGREE' ELSE '' END AS consistency_flag
FROM pm WHERE p IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
ORDER BY confidence DESC, game_id"""

TUNE_SHRINK = f"""
WITH {_LINES},
v AS (SELECT * FROM lf WHERE season = 2023 AND y_home IS NOT NULL AND p_model IS NOT NULL AND p_mkt IS NOT NULL),
g AS (SELECT i / 200.0 AS lam FROM range(0, 201) t(i)),
l AS (SELECT lam, avg({_ll('lam * p_model + (1 - lam) * p_mkt')}) AS loss, count(*) AS n FROM g, v GROUP BY lam)
SELECT coalesce((SELECT lam FROM l ORDER BY loss, lam LIMIT 1), 0.9) AS lambda,
       (SELECT loss FROM l ORDER BY loss, lam LIMIT 1) AS log_loss, (SELECT count(*) FROM v) AS n_rows"""

ORIENT_MARKET = f"""
WITH {_LINES},
v AS (SELECT * FROM lf WHERE season = 2023 AND y_home IS NOT NULL AND p_mkt IS NOT NULL),
{_auc('v', "'all'", 'p_mkt')}
SELECT (SELECT count(*) FROM v) AS n, (SELECT auc FROM auc) AS auc,
       coalesce((SELECT auc FROM auc) < 0.5, false) AS flipped"""

CONFORM_SCHEMA = """
SELECT TRY_CAST(season AS INTEGER) AS season, TRY_CAST(week AS INTEGER) AS week, team, position,
  report_status AS status
FROM injuries"""

SHRINK_RATES = f"""
WITH {TWS},
k AS ({KICKER_RANGE.replace('WITH ' + ALIAS + ',' + UP, '').strip()}),
j AS (
  SELECT tws.*, k.k_fg4055_att, k.k_fg4055_rate, t.league
  FROM tws LEFT JOIN k USING (season, week, team) LEFT JOIN teams t ON t.team_abbr = tws.team
),
p AS (
  SELECT *,
    avg(sr_3d_pass) OVER g AS p1, avg(sr_3d_run) OVER g AS p2, avg(int_rate) OVER g AS p3,
    avg(fum_rate) OVER g AS p4, avg(k_fg4055_rate) OVER g AS p5, avg(pressure_rate_allowed) OVER g AS p6
  FROM j WINDOW g AS (PARTITION BY league, season)
)
SELECT season, week, team,
  {", ".join(
      f"CASE WHEN ({n}) IS NULL OR ({n}) <= 0 OR {r} IS NULL OR {pr} IS NULL THEN NULL"
      f" ELSE ({r} * ({n}) + {k} * {pr}) / (({n}) + {k}) END AS {name}"
      for name, r, n, k, pr in [
          ("sr_3d_pass_shr", "sr_3d_pass", "d3p_att", 100, "p1"),
          ("sr_3d_run_shr", "sr_3d_run", "d3r_att", 100, "p2"),
          ("int_rate_shr", "int_rate", "n_pass", 300, "p3"),
          ("fum_rate_shr", "fum_rate", "n_off_plays", 200, "p4"),
          ("k_fg4055_rate_shr", "k_fg4055_rate", "k_fg4055_att", 10, "p5"),
          ("pressure_rate_allowed_shr", "pressure_rate_allowed", "n_pass + sacks", 150, "p6")])},
  fum_lost_rate - 0.5 * fum_rate AS fum_luck
FROM p"""

LEAGUE_RELATIVE = f"""
WITH {ODJ},
j AS (
  SELECT coalesce(o.season, d.season) AS season, coalesce(o.week, d.week) AS week,
    coalesce(o.team, d.team) AS team, o.tempo_pace, d.tempo_pace AS def_tempo_pace_allowed
  FROM tws o FULL OUTER JOIN dws d ON o.season = d.season AND o.week = d.week AND o.team = d.team
),
l AS (SELECT j.*, t.league FROM j LEFT JOIN teams t ON t.team_abbr = j.team)
SELECT season, week, team,
  tempo_pace - avg(tempo_pace) OVER g AS tempo_vs_avg,
  def_tempo_pace_allowed - avg(def_tempo_pace_allowed) OVER g AS def_tempo_vs_avg_allowed
FROM l WINDOW g AS (PARTITION BY league, season, week)"""


def _roll_only(stats: list[str], prefix: str = "") -> str:
    parts = []
    for s in stats:
        l4 = f"CASE WHEN count({s}) OVER w4 >= 2 THEN avg({s}) OVER w4 END"
        l8 = f"CASE WHEN count({s}) OVER w8 >= 3 THEN avg({s}) OVER w8 END"
        parts.append(f"{l4} AS {prefix}{s}_l4, {l8} AS {prefix}{s}_l8, ({l4}) - ({l8}) AS {prefix}{s}_trend")
    return ",\n  ".join(parts)


_EARLY = f"""
{TWS},{_PANEL},
lagged AS (SELECT season, week, team, {_roll(_FORM)} FROM pnl {_WINDOWS}),
arr AS (SELECT season, week, team, {", ".join(_slope(s) for s in _FORM)} FROM pnl {_WINDOWS}),
lastk AS (SELECT season, week, team, {", ".join(f"_a_{s}[greatest(len(_a_{s}) - 4, 1):] AS _l_{s}" for s in _FORM)} FROM arr),
slopes AS (
  SELECT season, week, team,
  {", ".join(
      f"CASE WHEN len(_l_{s}) >= 3 THEN list_sum(list_transform(_l_{s}, lambda y, j: y * ((j - 1) - (len(_l_{s}) - 1) / 2.0)))"
      f" / (len(_l_{s}) * (len(_l_{s}) * len(_l_{s}) - 1) / 12.0) END AS {s}_slope5" for s in _FORM)}
  FROM lastk
),
joined AS (
  SELECT l.*, {", ".join(f"sl.{s}_slope5" for s in _FORM)}, t.league
  FROM lagged l JOIN slopes sl USING (season, week, team) LEFT JOIN teams t ON t.team_abbr = l.team
),
means AS (SELECT *, {", ".join(f"avg({s}) OVER (PARTITION BY league, season) AS _m_{s}" for s in _FORM)} FROM joined)
"""

EARLY_SEASON_FILL = f"""
WITH {_EARLY}
SELECT season, week, team,
  {", ".join(
      f"CASE WHEN week <= 3 THEN coalesce({s}_l4, _m_{s}) ELSE {s}_l4 END AS {s}_l4, "
      f"CASE WHEN week <= 3 THEN coalesce({s}_l8, _m_{s}) ELSE {s}_l8 END AS {s}_l8, "
      f"CASE WHEN week <= 3 THEN coalesce({s}_trend, 0.0) ELSE {s}_trend END AS {s}_trend, "
      f"CASE WHEN week <= 3 THEN coalesce({s}_slope5, 0.0) ELSE {s}_slope5 END AS {s}_slope5" for s in _FORM)}
FROM means"""

_QB_RATES = ["epa_per_db", "sack_rate", "int_rate", "ypa", "fd_rate"]

_QBFORM = f"""{_QBS},
qroll AS (
  SELECT season, week, team, qb_id, qb_name,
  {_roll_only(_QB_RATES, "qb_")}
  FROM qbw
  WINDOW w4 AS (PARTITION BY qb_id ORDER BY season, week, team, qb_name NULLS FIRST ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
         w8 AS (PARTITION BY qb_id ORDER BY season, week, team, qb_name NULLS FIRST ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
),
qform AS (
  SELECT s.season, s.week, s.team, s.qb_id, {", ".join(f"q.qb_{r}_{x}" for r in _QB_RATES for x in ("l4", "l8", "trend"))}
  FROM starter s LEFT JOIN qroll q ON q.season = s.season AND q.week = s.week AND q.team = s.team
   AND q.qb_id = s.qb_id AND q.qb_name IS NOT DISTINCT FROM s.qb_name
)"""

QB_FORM = f"WITH {_QBFORM} SELECT * FROM qform"

_ENC = """
  coalesce(v1.idx, 1) AS home_team_id, coalesce(v2.idx, 1) AS away_team_id,
  coalesce(v3.idx, 1) AS home_qb_idx, coalesce(v4.idx, 1) AS away_qb_idx,
  coalesce(v5.idx, 1) AS home_coach_idx, coalesce(v6.idx, 1) AS away_coach_idx
FROM {src}
LEFT JOIN {voc} v1 ON v1.vocab = 'team' AND v1.token = {src}.home_team
LEFT JOIN {voc} v2 ON v2.vocab = 'team' AND v2.token = {src}.away_team
LEFT JOIN {voc} v3 ON v3.vocab = 'qb' AND v3.token = {src}.home_qb_id
LEFT JOIN {voc} v4 ON v4.vocab = 'qb' AND v4.token = {src}.away_qb_id
LEFT JOIN {voc} v5 ON v5.vocab = 'coach' AND v5.token = {src}.home_coach
LEFT JOIN {voc} v6 ON v6.vocab = 'coach' AND v6.token = {src}.away_coach"""

ENCODE_IDS = f"""
WITH {_GAMES_BASE},
gbt AS (SELECT * FROM gb WHERE season BETWEEN 2018 AND 2022),
{_VOCAB.replace(" FROM gb ", " FROM gbt ").replace("FROM gb UNION", "FROM gbt UNION").replace("FROM gb)", "FROM gbt)")}
SELECT game_id, {_ENC.format(src="gb", voc="vocab")}"""

_BACKFILL = f"""
sides AS (
  SELECT game_id, season, week, 'home' AS side, home_team AS team, home_qb_id AS qb, home_coach AS coach FROM klc WHERE game_type = 'REG'
  UNION ALL
  SELECT game_id, season, week, 'away', away_team, away_qb_id, away_coach FROM klc WHERE game_type = 'REG'
),
filled AS (
  SELECT game_id, side,
    coalesce(qb, last(qb IGNORE NULLS) OVER w) AS qb,
    coalesce(coach, last(coach IGNORE NULLS) OVER w) AS coach
  FROM sides
  WINDOW w AS (PARTITION BY team ORDER BY season * 1000 + week RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
bf AS (
  SELECT game_id, max(qb) FILTER (WHERE side = 'home') AS home_qb_id, max(qb) FILTER (WHERE side = 'away') AS away_qb_id,
    max(coach) FILTER (WHERE side = 'home') AS home_coach, max(coach) FILTER (WHERE side = 'away') AS away_coach
  FROM filled GROUP BY game_id
)"""

BACKFILL_IDENTITY = f"""
WITH {_GAMES_BASE},{_VOCAB},{_BACKFILL},
g AS (SELECT bf.* FROM gb JOIN bf USING (game_id))
SELECT g.game_id, g.home_qb_id, g.away_qb_id, g.home_coach, g.away_coach,
  coalesce(v3.idx, 1) AS home_qb_idx, coalesce(v4.idx, 1) AS away_qb_idx,
  coalesce(v5.idx, 1) AS home_coach_idx, coalesce(v6.idx, 1) AS away_coach_idx
FROM g
LEFT JOIN vocab v3 ON v3.vocab = 'qb' AND v3.token = g.home_qb_id
LEFT JOIN vocab v4 ON v4.vocab = 'qb' AND v4.token = g.away_qb_id
LEFT JOIN vocab v5 ON v5.vocab = 'coach' AND v5.token = g.home_coach
LEFT JOIN vocab v6 ON v6.vocab = 'coach' AND v6.token = g.away_coach"""

COVERAGE_REPORT = f"""
WITH {_GAMES_BASE},{_BACKFILL},
{_MATCH.replace(KLC + ",", "", 1)},
after AS (
  SELECT k.game_id, coalesce(k.spread_line, b.spread) AS sp, coalesce(k.home_moneyline, b.home_ml) AS hm,
         coalesce(k.away_moneyline, b.away_ml) AS am
  FROM klc k LEFT JOIN best b USING (game_id) WHERE k.game_type = 'REG'
)
SELECT gb.season, count(*) AS n_games,
  count(*) FILTER (WHERE gb.home_qb_id IS NULL OR gb.away_qb_id IS NULL) AS n_unknown_qb,
  count(*) FILTER (WHERE bf.home_qb_id IS NULL OR bf.away_qb_id IS NULL) AS n_unknown_qb_after,
  count(*) FILTER (WHERE gb.home_coach IS NULL OR gb.away_coach IS NULL) AS n_unknown_coach,
  count(*) FILTER (WHERE gb.spread_line IS NULL) AS n_missing_spread_before,
  count(*) FILTER (WHERE after.sp IS NULL) AS n_missing_spread_after,
  count(*) FILTER (WHERE gb.home_moneyline IS NULL OR gb.away_moneyline IS NULL) AS n_missing_moneyline_before,
  count(*) FILTER (WHERE after.hm IS NULL OR after.am IS NULL) AS n_missing_moneyline_after
FROM gb LEFT JOIN bf USING (game_id) LEFT JOIN after USING (game_id) GROUP BY gb.season"""

JOIN_HOME_AWAY = f"""
WITH {_GAMES_BASE},{TWS.replace(ALIAS + ",", "", 1)},{_PANEL},
lag8 AS (SELECT season, week, team, CASE WHEN count(pass_epa_pp) OVER w8 >= 3 THEN avg(pass_epa_pp) OVER w8 END AS l8
         FROM pnl {_WINDOWS}),
{_INJ},
ic AS (SELECT season, week, cteam AS team, count(*) FILTER (WHERE counting) AS t FROM inj GROUP BY 1, 2, 3),
{REST_TRAVEL.split("WITH", 1)[1].split("SELECT season, week, team, rest_days", 1)[0].replace(KLC + ",", "", 1).strip().rstrip(",")},
rt AS (SELECT season, week, team, rest_days FROM k WHERE rn = 1),
{_QBS.replace(ALIAS + "," + UP + ",", "", 1)},
qc AS (SELECT season, week, team, CASE WHEN row_number() OVER w = 1 OR qb_id IS DISTINCT FROM lag(qb_id) OVER w THEN 1 ELSE 0 END AS c
       FROM starter WINDOW w AS (PARTITION BY team ORDER BY season, week)),
{_GTT},
wr AS (SELECT season, week, team, avg(win) OVER (PARTITION BY team ORDER BY season, week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
       FROM gttw WHERE game_type = 'REG')
SELECT gb.game_id, h1.l8 AS home_pass_epa_pp_l8, a1.l8 AS away_pass_epa_pp_l8,
  h2.t AS home_out_doubtful_total, a2.t AS away_out_doubtful_total,
  h3.rest_days AS home_rest_days, a3.rest_days AS away_rest_days,
  h4.c AS home_qb_changed, a4.c AS away_qb_changed, h5.w AS home_win_pct_to_date, a5.w AS away_win_pct_to_date
FROM gb
LEFT JOIN lag8 h1 ON h1.season = gb.season AND h1.week = gb.week AND h1.team = gb.home_team
LEFT JOIN lag8 a1 ON a1.season = gb.season AND a1.week = gb.week AND a1.team = gb.away_team
LEFT JOIN ic h2 ON h2.season = gb.season AND h2.week = gb.week AND h2.team = gb.home_team
LEFT JOIN ic a2 ON a2.season = gb.season AND a2.week = gb.week AND a2.team = gb.away_team
LEFT JOIN rt h3 ON h3.season = gb.season AND h3.week = gb.week AND h3.team = gb.home_team
LEFT JOIN rt a3 ON a3.season = gb.season AND a3.week = gb.week AND a3.team = gb.away_team
LEFT JOIN qc h4 ON h4.season = gb.season AND h4.week = gb.week AND h4.team = gb.home_team
LEFT JOIN qc a4 ON a4.season = gb.season AND a4.week = gb.week AND a4.team = gb.away_team
LEFT JOIN wr h5 ON h5.season = gb.season AND h5.week = gb.week AND h5.team = gb.home_team
LEFT JOIN wr a5 ON a5.season = gb.season AND a5.week = gb.week AND a5.team = gb.away_team"""

IMPUTE_SCALE = f"""
WITH {_GAMES_BASE},
raw AS (SELECT gb.game_id, gb.season, kl.temp, kl.wind, kl.spread_line, kl.total_line FROM gb JOIN kl USING (game_id)),
tr AS (SELECT * FROM raw WHERE season BETWEEN 2018 AND 2022),
m AS (SELECT {", ".join(f"coalesce(avg({c}), 0) AS m_{c}" for c in ("temp", "wind", "spread_line", "total_line"))} FROM tr),
s AS (SELECT {", ".join(f"coalesce(nullif(sqrt(var_pop(coalesce({c}, m_{c}))), 0), 1) AS s_{c}" for c in ("temp", "wind", "spread_line", "total_line"))}
      FROM tr, m)
SELECT game_id, {", ".join(f"(coalesce({c}, m_{c}) - m_{c}) / s_{c} AS {n}" for c, n in
                            (("temp", "temp_z"), ("wind", "wind_z"), ("spread_line", "spread_z"), ("total_line", "total_z")))}
FROM raw, m, s"""

INGEST_SCHEDULES = f"""
WITH {KLC}
SELECT game_id, league, season, week, game_type, gameday, gametime, home_team, away_team, home_score, away_score,
  lower({_strip('roof')}) AS roof, lower({_strip('surface')}) AS surface, temp, wind, spread_line, total_line,
  home_moneyline, away_moneyline, updated_at
FROM klc"""

INGEST_INJURIES = f"""
WITH {ALIAS}
SELECT DISTINCT i.season, i.week, {_canon('i.team', 'a')} AS team, i.player_id, {_up('i.position')} AS position,
  {_up('i.report_status')} AS status, i.report_date
FROM injuries i {_canon_join('i.team', 'a')}"""

INGEST_PLAYS = f"""
WITH {ALIAS},{UP}
SELECT upc.* FROM upc WHERE game_id IN (SELECT game_id FROM schedules)"""

CHECK_CONTRACTS = f"""
WITH {ALIAS},{KL},{_FINAL},
codes AS (
  SELECT code FROM (
    SELECT home_team AS code FROM schedules UNION ALL SELECT away_team FROM schedules
    UNION ALL SELECT posteam FROM plays UNION ALL SELECT defteam FROM plays UNION ALL SELECT team FROM injuries)
  WHERE code IS NOT NULL
)
SELECT 'schedule_versions' AS check_name, game_id AS entity, count(*) AS n_rows FROM schedules
  GROUP BY game_id HAVING count(DISTINCT updated_at) > 1
UNION ALL
SELECT 'repeated_play', game_id || ':' || play_id, count(*) FROM plays GROUP BY game_id, play_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_play', game_id, count(*) FROM plays WHERE game_id NOT IN (SELECT game_id FROM schedules) GROUP BY game_id
UNION ALL
SELECT 'unknown_team', {_canon('codes.code', 'a')}, count(*) FROM codes {_canon_join('codes.code', 'a')}
  WHERE {_canon('codes.code', 'a')} NOT IN (SELECT team_abbr FROM teams) GROUP BY 2
UNION ALL
SELECT 'played_without_plays', game_id, 1 FROM kl
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND game_id NOT IN (SELECT game_id FROM plays)
UNION ALL
SELECT 'score_mismatch', kl.game_id, 1 FROM kl JOIN fs USING (game_id)
  WHERE home_score IS DISTINCT FROM final_home_score OR away_score IS DISTINCT FROM final_away_score"""


_ODJ_PANEL = """
pk2 AS (SELECT season, week, team FROM tws UNION SELECT season, week, team FROM dws
        UNION SELECT season, week, team FROM sk),
vol AS (SELECT season, week, posteam AS team, stddev_samp(epa) AS epa_sd FROM flags
        WHERE posteam IS NOT NULL GROUP BY 1, 2, 3),
pnl2 AS (
  SELECT pk2.season, pk2.week, pk2.team, o.pass_epa_pp, o.rush_epa_pp, o.pressure_rate_allowed,
    o.fum_lost_rate - 0.5 * o.fum_rate AS fum_luck, vol.epa_sd,
    d.pass_epa_pp AS def_pass_epa_pp, d.rush_epa_pp AS def_rush_epa_pp,
    d.pressure_rate_allowed AS def_pressure_rate
  FROM pk2 LEFT JOIN tws o USING (season, week, team) LEFT JOIN dws d USING (season, week, team)
  LEFT JOIN vol USING (season, week, team)
)"""

_UPSET_IN = ["epa_sd", "fum_luck", "pass_epa_pp", "rush_epa_pp", "def_pass_epa_pp", "def_rush_epa_pp",
             "def_pressure_rate", "pressure_rate_allowed"]

PASS_MISMATCH = f"""
WITH {_GAMES_BASE},{ODJ.replace(ALIAS + ",", "", 1)},{_PANEL},{_ODJ_PANEL},
h AS (SELECT season, week, team, CASE WHEN count(pass_epa_pp) OVER w8 >= 3 THEN avg(pass_epa_pp) OVER w8 END AS l8
      FROM pnl {_WINDOWS}),
a AS (SELECT season, week, team, CASE WHEN count(def_pass_epa_pp) OVER w8 >= 3 THEN avg(def_pass_epa_pp) OVER w8 END AS l8
      FROM pnl2 {_WINDOWS})
SELECT gb.game_id, h.l8 AS home_l8, a.l8 AS away_def_l8, h.l8 - a.l8 AS pass_mismatch
FROM gb LEFT JOIN h ON h.season = gb.season AND h.week = gb.week AND h.team = gb.home_team
LEFT JOIN a ON a.season = gb.season AND a.week = gb.week AND a.team = gb.away_team"""

UPSET_PROPENSITY = f"""
WITH {_GAMES_BASE},{ODJ.replace(ALIAS + ",", "", 1)},{_PANEL},{_ODJ_PANEL},
r AS (SELECT season, week, team, {_roll_only(_UPSET_IN)} FROM pnl2 {_WINDOWS}),
g AS (
  SELECT gb.game_id,
    coalesce(h.epa_sd_l8, 0) + coalesce(a.epa_sd_l8, 0) AS volatility_sum,
    coalesce(h.fum_luck_l8, 0) - coalesce(a.fum_luck_l8, 0) AS turnover_luck_gap,
    h.pass_epa_pp_trend - a.def_pass_epa_pp_trend AS momentum_mismatch_pass,
    h.rush_epa_pp_trend - a.def_rush_epa_pp_trend AS momentum_mismatch_rush,
    a.def_pressure_rate_l8 - h.pressure_rate_allowed_l8 AS pressure_mismatch
  FROM gb LEFT JOIN r h ON h.season = gb.season AND h.week = gb.week AND h.team = gb.home_team
  LEFT JOIN r a ON a.season = gb.season AND a.week = gb.week AND a.team = gb.away_team
)
SELECT *, greatest(volatility_sum, 0) + abs(turnover_luck_gap) + coalesce(abs(momentum_mismatch_pass), 0)
  + coalesce(abs(momentum_mismatch_rush), 0) + coalesce(abs(pressure_mismatch), 0) AS upset_propensity
FROM g"""


_COMPACT_STATS = ["plays", "epa_per_play", "success_rate", "pass_rate", "ed_pass_rate", "rz_td_rate",
                  "penalty_rate", "penalty_yds_per_play"]
_COMPACT_COLS = [f"{p}_{c}" for p in ("off", "def") for c in _COMPACT_STATS]

TEAM_WEEK_FEATURES_COMPACT = f"""
WITH {ALIAS},{UP},
o AS ({_compact('posteam')}),
d AS ({_compact('defteam')}),
k AS (SELECT season, week, team FROM o UNION SELECT season, week, team FROM d),
j AS (
  SELECT k.season, k.week, k.team,
    {", ".join(f"coalesce(o.{c}::DOUBLE, 0.0) AS off_{c}" for c in _COMPACT_STATS)},
    {", ".join(f"coalesce(d.{c}::DOUBLE, 0.0) AS def_{c}" for c in _COMPACT_STATS)}
  FROM k LEFT JOIN o USING (season, week, team) LEFT JOIN d USING (season, week, team)
)
SELECT season, week, team,
  {", ".join(f"coalesce(avg({c}) OVER w4, 0.0) AS {c}_l4_mean, coalesce(avg({c}) OVER w8, 0.0) AS {c}_l8_mean, "
             f"coalesce(avg({c}) OVER w4 - avg({c}) OVER w8, 0.0) AS {c}_delta_l4_l8" for c in _COMPACT_COLS)}
FROM j
WINDOW w4 AS (PARTITION BY team ORDER BY season, week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       w8 AS (PARTITION BY team ORDER BY season, week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"""


QB_FORM_AND_FLAGS = f"""
WITH {_QBFORM},{_INJ},
q AS (SELECT season, week, cteam AS team, count(*) AS c FROM inj
      WHERE counting AND {_up('position')} = 'QB' GROUP BY 1, 2, 3),
ch AS (SELECT season, week, team,
         CASE WHEN row_number() OVER w = 1 OR qb_id IS DISTINCT FROM lag(qb_id) OVER w THEN 1 ELSE 0 END AS qb_changed
       FROM starter WINDOW w AS (PARTITION BY team ORDER BY season, week))
SELECT s.season, s.week, s.team, s.qb_id, s.qb_name, s.qb_db_week,
  {", ".join(f"f.qb_{r}_{x}" for r in _QB_RATES for x in ("l4", "l8", "trend"))},
  ch.qb_changed, coalesce(q.c, 0) AS qb_out_count, CASE WHEN coalesce(q.c, 0) > 0 THEN 1 ELSE 0 END AS qb_is_out
FROM starter s LEFT JOIN qform f USING (season, week, team) LEFT JOIN ch USING (season, week, team)
LEFT JOIN q USING (season, week, team)"""

# query name -> reference SQL
REFERENCE_SQL = {
    "keep_last": KEEP_LAST,
    "canonical_teams": CANONICAL_TEAMS,
    "label_outcomes": LABEL_OUTCOMES,
    "game_context": GAME_CONTEXT,
    "median_fill": MEDIAN_FILL,
    "one_hot_roof_surface": ONE_HOT_ROOF_SURFACE,
    "weather_flags": WEATHER_FLAGS,
    "travel_flags": TRAVEL_FLAGS,
    "games_to_teams": GAMES_TO_TEAMS,
    "market_probability": MARKET_PROBABILITY,
    "final_scores": FINAL_SCORES,
    "attach_scores": ATTACH_SCORES,
    "complete_rows_by_season": COMPLETE_ROWS_BY_SEASON,
    "play_indicators": PLAY_INDICATORS,
    "play_clock": PLAY_CLOCK,
    "situational_flags": SITUATIONAL_FLAGS,
    "team_week_stats": TEAM_WEEK_STATS,
    "epa_volatility": EPA_VOLATILITY,
    "special_teams": SPECIAL_TEAMS,
    "kicker_range": KICKER_RANGE,
    "team_week_compact": TEAM_WEEK_COMPACT,
    "offence_defence_join": OFFENCE_DEFENCE_JOIN,
    "injury_counts": INJURY_COUNTS,
    "qb_week_stats": QB_WEEK_STATS,
    "qb_starter": QB_STARTER,
    "qb_changed": QB_CHANGED,
    "qb_out": QB_OUT,
    "win_rates": WIN_RATES,
    "rest_travel": REST_TRAVEL,
    "lagged_form": LAGGED_FORM,
    "rolling_slope": ROLLING_SLOPE,
    "label_distribution": LABEL_DISTRIBUTION,
    "build_vocab": BUILD_VOCAB,
    "games_core": GAMES_CORE,
    "time_split": TIME_SPLIT,
    "flatten_odds": FLATTEN_ODDS,
    "match_odds": MATCH_ODDS,
    "attach_market": ATTACH_MARKET,
    "roc_auc": ROC_AUC,
    "classification_metrics": CLASSIFICATION_METRICS,
    "regression_metrics": REGRESSION_METRICS,
    "reliability_table": RELIABILITY_TABLE,
    "skill_vs_market": SKILL_VS_MARKET,
    "market_baseline_metrics": MARKET_BASELINE_METRICS,
    "probability_summary": PROBABILITY_SUMMARY,
    "blend_probabilities": BLEND_PROBABILITIES,
    "overlays": OVERLAYS,
    "score_games": SCORE_GAMES,
    "consistency_flag": CONSISTENCY_FLAG,
    "picks": PICKS,
    "tune_shrink": TUNE_SHRINK,
    "orient_market": ORIENT_MARKET,
    "conform_schema": CONFORM_SCHEMA,
    "shrink_rates": SHRINK_RATES,
    "league_relative": LEAGUE_RELATIVE,
    "early_season_fill": EARLY_SEASON_FILL,
    "qb_form": QB_FORM,
    "encode_ids": ENCODE_IDS,
    "backfill_identity": BACKFILL_IDENTITY,
    "coverage_report": COVERAGE_REPORT,
    "join_home_away": JOIN_HOME_AWAY,
    "impute_scale": IMPUTE_SCALE,
    "ingest_schedules": INGEST_SCHEDULES,
    "ingest_injuries": INGEST_INJURIES,
    "ingest_plays": INGEST_PLAYS,
    "check_contracts": CHECK_CONTRACTS,
    "pass_mismatch": PASS_MISMATCH,
    "upset_propensity": UPSET_PROPENSITY,
    "team_week_features_compact": TEAM_WEEK_FEATURES_COMPACT,
    "qb_form_and_flags": QB_FORM_AND_FLAGS,
}
