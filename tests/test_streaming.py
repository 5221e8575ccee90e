import collections
import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from strata.plans import diaries, ratings, sensors
from strata.sources.tables import load
from strata.streaming.glucose_alerts import read_spells, start_glucose_alerts
from strata.streaming.ratings_stream import start_rating_distribution
from strata.streaming.signals_stream import read_aligned, start_align_stream
from tests.conftest import sf_dir
from tests.oracle import rows_of


def _split(table: pa.Table, folder: str, parts: list[tuple[int, int]], start_no: int = 0) -> None:
    for i, (a, b) in enumerate(parts, start=start_no):
        pq.write_table(table.slice(a, b - a), os.path.join(folder, f"part-{i:04d}.parquet"))


def test_rating_stream_survives_restart_and_late_copies(spark):
    base = sf_dir("0.01")
    table = pq.read_table(os.path.join(base, "film_ratings.parquet"))
    n = table.num_rows
    work = tempfile.mkdtemp(prefix="stream-ratings-")
    src, ck, out = (os.path.join(work, d) for d in ("src", "ck", "out"))
    os.makedirs(src)
    _split(table, src, [(0, n // 3), (n // 3, n // 2)])
    films = load(spark, base, "films", "film_id")
    start_rating_distribution(spark, src, films, ck, out).awaitTermination()
    # Second run after a stop: the rest, plus a file repeating earlier rows.
    _split(table, src, [(n // 2, n), (0, n // 4)], start_no=2)
    start_rating_distribution(spark, src, films, ck, out, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out)
    want = ratings.rating_counts(ratings.distinct_ratings(spark, base), ratings.film_ids(spark, base))
    assert rows_of(got) == rows_of(want)
    # A third run with nothing new changes nothing.
    start_rating_distribution(spark, src, films, ck, out).awaitTermination()
    assert rows_of(spark.read.parquet(out)) == rows_of(want)


def test_align_stream_equals_batch_alignment(spark):
    base = sf_dir("0.01")
    table = pq.read_table(os.path.join(base, "waveforms.parquet"))
    n = table.num_rows
    work = tempfile.mkdtemp(prefix="stream-align-")
    src, ck, out = (os.path.join(work, d) for d in ("src", "ck", "out"))
    os.makedirs(src)
    # Arrival order differs from time order, and some samples come twice.
    _split(table, src, [(n // 2, n), (0, n // 5)])
    start_align_stream(spark, src, ck, out).awaitTermination()
    _split(table, src, [(n // 5, n // 2), (n // 3, n // 3 + 500)], start_no=2)
    start_align_stream(spark, src, ck, out, max_files_per_trigger=1).awaitTermination()
    got = read_aligned(spark, out)
    want = sensors.aligned(spark, base)
    assert rows_of(got, 6) == rows_of(want, 6)


def spells(readings: list) -> list[tuple]:
    """Low and high spells of at least 15 minutes, by brute force over all readings."""
    series, found = collections.defaultdict(dict), []
    for r in readings:
        if r.type == "cgm" and r.reading_ts is not None and r.glucose is not None:
            mine = series[r.cohort, r.subject]
            mine[r.reading_ts] = max(mine.get(r.reading_ts, r.glucose), r.glucose)
    for who, mine in series.items():
        runs = []
        for t, x in sorted(mine.items()):
            kind = "low" if x < 3.9 else "high" if x > 10 else None
            if not runs or runs[-1][0] != kind or t - runs[-1][1][-1][0] > dt.timedelta(minutes=15):
                runs.append((kind, []))
            runs[-1][1].append((t, x))
        for kind, run in runs:
            if kind and run[-1][0] - run[0][0] >= dt.timedelta(minutes=15):
                values = [x for _, x in run]
                found.append((*who, run[0][0], run[-1][0], kind, len(run), min(values) if kind == "low" else max(values)))
    return sorted(found)


def test_glucose_alerts_are_corrected_by_late_rows(spark):
    base = sf_dir("0.1")
    table = pq.read_table(os.path.join(base, "glucose_log.parquet"))
    n = table.num_rows
    work = tempfile.mkdtemp(prefix="stream-alerts-")
    src, ck, out = (os.path.join(work, d) for d in ("src", "ck", "out"))
    os.makedirs(src)
    # Every second row comes late, in another order, and some come twice.
    early, late = table.take(list(range(0, n, 2))), table.take(list(range(1, n, 2))[::-1])
    _split(early, src, [(0, early.num_rows)])
    start_glucose_alerts(spark, src, ck, out).awaitTermination()
    before = rows_of(read_spells(spark, out))
    _split(late, src, [(0, n // 5), (n // 5, late.num_rows), (0, 50)], start_no=1)
    start_glucose_alerts(spark, src, ck, out, max_files_per_trigger=1).awaitTermination()
    want = spells(diaries.readings(spark, base).collect())
    assert sorted(tuple(r) for r in read_spells(spark, out).collect()) == want and want and rows_of(read_spells(spark, out)) != before
