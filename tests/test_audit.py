import datetime as dt
import random

from loadbay import audit as A


def ev(run, status, start, end=None, config=1, batch="b1", records=0):
    return A.event_row(run_id=run, batch_id=batch, config_id=config, status=status, start_time=start, end_time=end,
                       records_inserted=records, target_table="c.s.t")


T0 = dt.datetime(2025, 1, 1, 23, 30)


def test_event_fields(spark):
    rows = A.events_frame(spark, [ev("r1", "started", T0), ev("r1", "success", T0, T0 + dt.timedelta(seconds=1.5, microseconds=7))]).collect()
    start, end = rows
    assert start.audit_id != end.audit_id
    again = A.events_frame(spark, [ev("r1", "started", T0)]).collect()[0]
    assert again.audit_id == start.audit_id
    assert start.execution_seconds is None and start.batch_date == dt.date(2025, 1, 1)
    assert abs(end.execution_seconds - 1.500007) < 1e-9


def test_fold_tolerates_repeats_and_order(spark):
    events = [
        ev("r2", "failed", T0, T0 + dt.timedelta(minutes=1)), ev("r1", "success", T0, T0 + dt.timedelta(minutes=2), records=5),
        ev("r1", "started", T0), ev("r1", "started", T0), ev("r3", "started", T0), ev("r2", "started", T0),
    ]
    frame = A.events_frame(spark, events)
    runs = {r.run_id: r.outcome for r in A.runs(frame).collect()}
    assert runs == {"r1": "success", "r2": "failed", "r3": "unfinished"}
    assert [r.run_id for r in A.unfinished_runs(frame).collect()] == ["r3"]
    summary = A.batch_summary(frame).collect()[0]
    assert (summary.total, summary.succeeded, summary.failed, summary.unfinished, summary.failed_config_ids) == (3, 1, 1, 1, [1])


def brute_streaks(outcomes):
    longest = current = 0
    for o in outcomes:
        current = current + 1 if o == "failed" else 0
        longest = max(longest, current)
    return len(outcomes), longest, current


def test_consecutive_failures_match_brute_force(spark):
    rnd = random.Random(7)
    events, expected = [], {}
    for config in range(1, 6):
        outcomes = []
        t = dt.datetime(2025, 1, 1)
        for i in range(rnd.randint(1, 40)):
            t += dt.timedelta(hours=rnd.choice([1, 5, 13, 30]))
            run = f"c{config}-{i:03d}"
            events.append(ev(run, "started", t, config=config))
            kind = rnd.choice(["failed", "failed", "success", "unfinished"])
            if kind != "unfinished":
                events.append(ev(run, kind, t, t + dt.timedelta(seconds=3), config=config))
                outcomes.append(kind)
        if outcomes:
            expected[config] = brute_streaks(outcomes)
    got = {r.config_id: (r.finished_runs, r.longest_failure_streak, r.current_failure_streak)
           for r in A.consecutive_failures(A.events_frame(spark, events)).collect()}
    assert got == expected
