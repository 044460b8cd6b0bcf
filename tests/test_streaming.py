"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

import tempfile

import pyarrow.parquet as pq
import pytest

from frames import assert_same_rows
from marketlens.plans import jobs
from marketlens.streaming import bet_stream


def _split_copy(src: str, folder: str, name: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{folder}/{name}-{i:03d}.parquet"
        paths.append((path, piece))
    return paths


def test_bet_state_resumes_after_stop(spark, data_root):
    d = f"{data_root}/sf0.01"
    folder = tempfile.mkdtemp(prefix="marketlens-stream-in-")
    state = tempfile.mkdtemp(prefix="marketlens-stream-state-")
    parts = _split_copy(f"{d}/bets.parquet", folder, "bets", 2)
    pq.write_table(parts[0][1], parts[0][0])
    bet_stream.maintain_bet_state(spark, folder, state, "bets-*.parquet")
    pq.write_table(parts[1][1], parts[1][0])
    bet_stream.maintain_bet_state(spark, folder, state, "bets-*.parquet")
    bet_stream.maintain_bet_state(spark, folder, state, "bets-*.parquet")
    assert_same_rows(bet_stream.betting_sessions(spark, state).toPandas(),
                     jobs.betting_sessions(spark, d).toPandas())


def test_streams_read_folder_tables(spark, data_root):
    d = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="marketlens-stream-in-")
    spark.read.parquet(f"{d}/bets.parquet").repartition(3).write.parquet(f"{folder}/bets.parquet")
    days = []
    for source in (d, folder):
        state = tempfile.mkdtemp(prefix="marketlens-stream-state-")
        bet_stream.maintain_bet_state(spark, source, state)
        days.append(bet_stream.daily_active_bettors(spark, state).toPandas())
    assert len(days[0]) > 0
    assert_same_rows(days[1], days[0])
    with pytest.raises(FileNotFoundError):
        bet_stream.maintain_bet_state(spark, tempfile.mkdtemp(), state)
