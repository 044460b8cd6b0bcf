"""Market windows and lapse alerts from the bet stream, against plain Python. All bets are made up for the tests."""

import random
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from builders import days_ago
from marketlens.config import AS_OF_MS, DAY_MS
from marketlens.streaming import bet_stream, market_windows

HALF_HOUR = 1_800_000


def write_bets(folder, number, rows):
    """rows: (userId, contractId, createdTime), in stored order."""
    users, contracts, times = zip(*rows)
    pq.write_table(pa.table({"userId": pa.array(users), "contractId": pa.array(contracts), "createdTime": pa.array(times, pa.int64())}),
                   f"{folder}/bets-{number:03d}.parquet")


def expected_windows(rows):
    youngest, found = {}, defaultdict(lambda: [0, set(), 0])
    for user, contract, t in rows:
        if contract is None or t is None:
            continue
        late = youngest.get(contract, t) - t > DAY_MS
        youngest[contract] = max(youngest.get(contract, t), t)
        for start in (t // HALF_HOUR * HALF_HOUR, (t // HALF_HOUR - 1) * HALF_HOUR):
            window = found[contract, start]
            if late:
                window[2] += 1
            else:
                window[0] += 1
                window[1].add(user)
    return {(*k, n, len(users), late) for k, (n, users, late) in found.items()}


@pytest.mark.parametrize("run_rows", [50_000, 7])
def test_windows_equal_plain_whatever_the_batches(spark, monkeypatch, run_rows):
    monkeypatch.setattr(market_windows, "RUN_ROWS", run_rows)
    dice, rows, now = random.Random(4), [], AS_OF_MS
    for _ in range(600):
        now += dice.randint(0, 2_500_000)
        t = now - dice.choice([0, 0, 0, dice.randint(0, 3 * DAY_MS), DAY_MS])
        rows.append((f"u{dice.randint(0, 4)}", dice.choice(["hot", "hot", "a", "b", None]), dice.choice([t] * 12 + [None])))
    want = expected_windows(rows)
    assert any(w[4] for w in want) and any(w[2] == 0 for w in want)
    for cuts in ([0, 600], [0, 150, 151, 420, 600]):
        folder, state = tempfile.mkdtemp(prefix="marketlens-in-"), tempfile.mkdtemp(prefix="marketlens-state-")
        assert market_windows.hourly_market_activity(spark, state).count() == 0
        for i, (begin, end) in enumerate(zip(cuts, cuts[1:])):
            write_bets(folder, i, rows[begin:end])
            market_windows.maintain_market_windows(spark, folder, state, "bets-*.parquet")
        market_windows.maintain_market_windows(spark, folder, state, "bets-*.parquet")
        assert {tuple(r) for r in market_windows.hourly_market_activity(spark, state).collect()} == want


def test_closed_windows_are_forgotten(spark):
    folder, state = tempfile.mkdtemp(prefix="marketlens-in-"), tempfile.mkdtemp(prefix="marketlens-state-")
    write_bets(folder, 0, [("u", "m", AS_OF_MS), ("v", "m", AS_OF_MS + 3 * DAY_MS)])
    market_windows.maintain_market_windows(spark, folder, state, "bets-*.parquet")
    assert {r["userId"] for r in spark.read.parquet(f"{state}/open").collect()} == {"v"}


def test_alerts_are_withdrawn_and_survive_restarts(spark):
    folder, state = tempfile.mkdtemp(prefix="marketlens-in-"), tempfile.mkdtemp(prefix="marketlens-state-")

    def alerts():
        bet_stream.maintain_bet_state(spark, folder, state, "bets-*.parquet")
        return sorted((r["userId"], r["lastBetTime"], r["returnTime"]) for r in bet_stream.lapse_alerts(spark, state).collect())

    a, b, c = days_ago(100), days_ago(31), days_ago(31) + 1
    write_bets(folder, 0, [("u", "m", a), ("u", None, a), ("u", "m", days_ago(40)), ("v", "m", b), ("w", "m", c), ("x", "m", None)])
    assert alerts() == alerts() == [("u", a, days_ago(40)), ("u", days_ago(40), None), ("v", b, None)]
    # Bets that arrive late: one inside the first pause of u, one that only moves v's last bet.
    write_bets(folder, 1, [("u", "m", days_ago(70)), ("v", "m", days_ago(2)), ("v", "m", b)])
    assert alerts() == [("u", days_ago(40), None)]
    write_bets(folder, 2, [("w", "m", days_ago(60)), ("u", "m", days_ago(5))])
    assert alerts() == [("u", days_ago(40), days_ago(5))]


def test_alerts_equal_plain(spark):
    dice = random.Random(8)
    rows = [(f"u{dice.randint(0, 15)}", "m", int(days_ago(dice.uniform(0, 500)))) for _ in range(150)]
    folder, state = tempfile.mkdtemp(prefix="marketlens-in-"), tempfile.mkdtemp(prefix="marketlens-state-")
    write_bets(folder, 0, rows)
    bet_stream.maintain_bet_state(spark, folder, state, "bets-*.parquet")
    want = set()
    for user, _, t in rows:
        later = [s for u, _, s in rows if u == user and s > t]
        alert = t + 31 * DAY_MS
        if alert <= AS_OF_MS and min(later, default=alert) >= alert:
            want.add((user, t, alert, min(later, default=None)))
    assert {tuple(r) for r in bet_stream.lapse_alerts(spark, state).collect()} == want
