"""App-log jobs on small hand-built logs."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from shopstream.functions.times import local_date
from shopstream.operators.visitor import repair_new_flags, repair_new_flags_ttl
from shopstream.plans.logs import log_route_counts, search_keyword_counts, split_logs
from shopstream.sources.app_logs import parse_logs, valid_logs
from tests.feeds import app_log, logs

DAY = 86_400_000
T0 = 1762358400000  # a midnight in the shop zone


def test_dirty_reasons(spark):
    values = ["", "   ", "null", "[1]", '{"common":{"mid":"m"},"ts":5', app_log(None, 5),
              app_log("", 5), '{"common":{"mid":7},"ts":5}', app_log("m", None), '{"common":{"mid":"m"},"ts":"5"}',
              app_log("m", 5)]
    got = [r.reason for r in parse_logs(logs(spark, values)).collect()]
    assert got == ["not_object"] * 5 + ["no_mid"] * 3 + ["no_ts"] * 2 + [None]


def test_split_of_a_page_log_with_error_displays_and_action(spark):
    rec = app_log("m1", T0, page={"page_id": "home"}, displays=[{"item": "1"}, {"item": "2"}],
                  actions=[{"action_id": "a", "ts": T0}], err={"error_code": 1, "msg": "x"})
    rows = split_logs(parse_logs(logs(spark, [rec]))).collect()
    routes = sorted(r.route for r in rows)
    assert routes == ["action", "display", "display", "err", "page"]
    by = {r.route: json.loads(r.value) for r in rows}
    assert by["err"]["err"] == {"error_code": 1, "msg": "x"} and "displays" in by["err"]
    assert set(by["page"]) == {"common", "page", "ts"}
    assert set(by["action"]) == {"common", "page", "action", "ts"}
    assert set(by["display"]) == {"common", "page", "display", "ts"}


def test_start_log_gives_start_row_without_err(spark):
    rec = app_log("m1", T0, start={"entry": "icon"}, err={"error_code": 2, "msg": "y"})
    rows = split_logs(parse_logs(logs(spark, [rec, "{bad"]))).collect()
    assert sorted(r.route for r in rows) == ["dirty", "err", "start"]
    start = [json.loads(r.value) for r in rows if r.route == "start"][0]
    assert "err" not in start and start["start"] == {"entry": "icon"}


def test_fields_without_a_rule_stay_in_err_start_and_page_rows(spark):
    other = {"trace": {"id": [1, None]}, "note": "a}"}
    recs = [app_log("m1", T0, page={"page_id": "home"}, displays=[{"item": "1"}], err={"error_code": 1}, **other),
            app_log("m2", T0, start={"entry": "icon"}, **other)]
    rows = split_logs(parse_logs(logs(spark, recs))).collect()
    assert sorted(r.route for r in rows) == ["display", "err", "page", "start"]
    for r in rows:
        value = json.loads(r.value)
        assert {k: value[k] for k in other if k in value} == ({} if r.route == "display" else other)


def test_route_counts_equal_the_rows_of_the_split(spark):
    recs = [app_log("m1", T0, page={"page_id": "home"}, displays=[{"item": "1"}, {"item": "2"}], actions=[],
                    err={"error_code": 1}),
            app_log("m1", T0 + DAY, start={"entry": "icon"}, displays=[{"item": "1"}]),
            app_log("m2", T0, page={"page_id": "home"}), app_log("m2", None), "{bad"]
    parsed = parse_logs(logs(spark, recs * 2))
    want = split_logs(parsed).groupBy(local_date(F.col("ts")).alias("day"), "route").agg(
        F.count(F.lit(1)), F.count_distinct("mid"))
    got = log_route_counts(spark, "", logs=parsed)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_keywords_ignore_case_letter_by_letter(spark):
    words = ["\u039f\u0394\u039f\u03a3", "\u03bf\u03b4\u03bf\u03c3", "\u0130", " i "]
    recs = [app_log("m", T0, page={"item_type": "keyword", "item": word}) for word in words]
    got = search_keyword_counts(spark, "", logs=parse_logs(logs(spark, recs))).collect()
    assert sorted((r.keyword, r.searches) for r in got) == [("i", 2), ("\u03bf\u03b4\u03bf\u03c3", 2)]


def _flags(spark, recs, arrivals=None, ttl=None):
    v = valid_logs(parse_logs(logs(spark, recs, arrivals)))
    out = repair_new_flags(v) if ttl is None else repair_new_flags_ttl(v, ttl)
    return [r.is_new_out for r in out.orderBy("arrival_ts").collect()]


def test_new_flag_kept_only_on_first_day(spark):
    recs = [app_log("m", T0 + 1, "1"), app_log("m", T0 + 2, "1"), app_log("m", T0 + DAY + 1, "1")]
    assert _flags(spark, recs) == ["1", "1", "0"]
    recs = [app_log("n", T0 + 1, "0"), app_log("n", T0 + 2, "1")]
    assert _flags(spark, recs) == ["0", "0"]


def test_corrected_flag_is_written_into_routed_values(spark):
    recs = [app_log("m", T0 + 1, "1", page={"page_id": "a"}), app_log("m", T0 + DAY, "1", page={"page_id": "a"})]
    rows = split_logs(parse_logs(logs(spark, recs))).orderBy("ts").collect()
    assert [json.loads(r.value)["common"]["is_new"] for r in rows] == ["1", "0"]
    assert [r.is_new for r in rows] == ["1", "0"]


def test_state_expiry_in_event_time(spark):
    recs = [app_log("m", T0, "0"), app_log("m", T0 + 9_999, "1"), app_log("m", T0 + 10_000, "1")]
    assert _flags(spark, recs, ttl=10_000) == ["0", "0", "1"]


def _fold(rows, ttl):
    """Direct sequential statement of the expiring-state rule, one device at a time."""
    out = {}
    by_mid = {}
    for r in rows:
        by_mid.setdefault(r["mid"], []).append(r)
    for mid, rs in by_mid.items():
        state = None
        for r in sorted(rs, key=lambda r: (r["arrival"], r["ts"], r["value"])):
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["ts"] + 8 * 3600 * 1000)).date()
            empty = state is None or r["ts"] >= state[1] + ttl
            if r["is_new"] == "1":
                if empty:
                    res = "1"
                    state = (day, r["ts"])
                else:
                    res = "1" if state[0] == day else "0"
            else:
                res = r["is_new"]
                if empty:
                    state = (day - dt.timedelta(days=1), r["ts"])
            out.setdefault((r["value"], r["arrival"]), []).append((res, state[0]))
    return out


def _sorted_values(d):
    return {k: sorted(v, key=str) for k, v in d.items()}


def test_expiring_state_matches_sequential_fold(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        mid = rng.choice(["a", "b", "c", "hot", "hot", "hot"])
        arrival = T0 + i * 3_600_000 // 7
        ts = arrival - rng.choice([0, 0, 0, 5_000, 3_600_000, 43_200_000, -60_000])
        rows.append({"mid": mid, "ts": ts, "arrival": arrival, "is_new": rng.choice(["1", "0", None])})
    rows += rows[:15]  # repeated rows repeat
    for r in rows:
        r["value"] = app_log(r["mid"], r["ts"], r["is_new"])
    for ttl in (DAY, 6 * 3_600_000):
        want = _fold(rows, ttl)
        v = valid_logs(parse_logs(logs(spark, [r["value"] for r in rows], [r["arrival"] for r in rows])))
        got = {}
        fixed = repair_new_flags_ttl(v, ttl).select("value", F.unix_millis("arrival_ts").alias("ms"),
                                                    "is_new_out", "state_day")
        for r in fixed.collect():
            got.setdefault((r.value, r.ms), []).append((r.is_new_out, r.state_day))
        assert _sorted_values(got) == _sorted_values(want)


def test_expiring_state_carried_between_parts_equals_one_pass(spark):
    from shopstream.operators.visitor import final_states

    rng = random.Random(9)
    recs, arrivals = [], []
    for i in range(300):
        arrival = T0 + i * 600_000
        recs.append(app_log(rng.choice(["a", "b", "hot", "hot"]), arrival - rng.choice([0, 0, 7_200_000]),
                            rng.choice(["1", "0"])))
        arrivals.append(arrival)
    whole = valid_logs(parse_logs(logs(spark, recs, arrivals)))
    one = repair_new_flags_ttl(whole, DAY).select("value", "is_new_out", "state_day")
    first = valid_logs(parse_logs(logs(spark, recs[:150], arrivals[:150])))
    rest = valid_logs(parse_logs(logs(spark, recs[150:], arrivals[150:])))
    part1 = repair_new_flags_ttl(first, DAY)
    part2 = repair_new_flags_ttl(rest, DAY, final_states(part1))
    two = part1.select("value", "is_new_out", "state_day").unionByName(
        part2.select("value", "is_new_out", "state_day"))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, two.collect()), key=str)


def test_a_year_of_expiries_takes_ten_rounds(spark, caplog):
    rows = [{"mid": "m", "ts": T0 + i * DAY, "arrival": T0 + i * DAY, "is_new": "1"} for i in range(365)]
    for r in rows:
        r["value"] = app_log("m", r["ts"], "1")
    v = valid_logs(parse_logs(logs(spark, [r["value"] for r in rows], [r["arrival"] for r in rows])))
    with caplog.at_level("INFO", logger="shopstream.operators.visitor"):
        days = {(r.ts, r.is_new_out, r.state_day) for r in repair_new_flags_ttl(v, DAY).collect()}
    want = _fold(rows, DAY)
    assert days == {(r["ts"], *want[(r["value"], r["arrival"])][0]) for r in rows}
    assert "in 10 rounds" in caplog.text
