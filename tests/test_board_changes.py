"""The live board's changes rebuild every batch board, across a restart and late rows."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from issuepulse.operators.keywords import rank_counts
from issuepulse.operators.sliding import sliding_word_counts
from issuepulse.sources.tables import read_table
from issuepulse.streaming.board_changes import keyword_board_changes_stream
from tests.test_streams import SMALL, land, split_by_time

STEP = dt.timedelta(minutes=10)


def rebuilt(changes):
    """``{(end, category, word): (rank, count)}`` of all boards up to the last change."""
    by_end = {}
    for r in changes:
        by_end.setdefault(r.window_end, []).append(r)
    board, boards, end = {}, {}, min(by_end)
    while end <= max(by_end):
        for r in by_end.get(end, ()):
            key = (r.category, r.keyword)
            assert r.previous_rank == board.get(key, (None,))[0] and (r.rank, r.counts) != board.get(key)
            if r.rank is None:
                del board[key]
            else:
                board[key] = (r.rank, r.counts)
        boards.update({(end, *key): value for key, value in board.items()})
        end += STEP
    return boards


def test_changes_rebuild_every_closed_board(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    early, late = split_by_time("news", "article_written_at")
    land(landing, "news", early, 1)
    first = keyword_board_changes_stream(spark, landing, out).count()
    land(landing, "news", late, 2)
    changes = keyword_board_changes_stream(spark, landing, out).collect()
    assert len(changes) > first > 0
    assert len({(r.window_end, r.category, r.keyword) for r in changes}) == len(changes)
    ends = {r.window_end for r in changes}
    counts = sliding_word_counts(read_table(spark, SMALL, "news"), min(ends), max(ends), STEP)
    batch = rank_counts(counts, 20, keys=("window_end", "category")).where(F.col("window_end") <= max(ends))
    assert rebuilt(changes) == {(r.window_end, r.category, r.keyword): (r.rank, r.counts) for r in batch.collect()}


PLAIN_SESSION = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from issuepulse.streaming.board_changes import keyword_board_changes_stream
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
print("changes:", keyword_board_changes_stream(spark, sys.argv[2], sys.argv[3]).count())
"""


def test_runs_in_a_session_with_default_settings(tmp_path):
    """Neither the session nor the Python processes of the state are prepared for the package."""
    environment = {k: v for k, v in os.environ.items() if not k.startswith(("PYTHONPATH", "SPARK_", "PYSPARK_"))}
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    landing = str(tmp_path / "landing")
    land(landing, "news", split_by_time("news", "article_written_at")[0], 1)
    done = subprocess.run([sys.executable, "-c", PLAIN_SESSION, package, landing, str(tmp_path / "out")],
                          cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split("changes:")[1]) > 0
