"""The live board as a stream of its changes, kept by adding and taking off.

A ten-minute pane of word counts changes the board three times: it enters with the boosted
weight, falls to the plain weight three hours later, and leaves after a day. Each category's
state holds its words' current counts and the changes still to come; event-time timers bring
these about when no news arrives. So a window costs its changes, not a day of counts.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle,
                                                      TimerValues)

from issuepulse.functions.text import title_words
from issuepulse.functions.timefns import DAY, RECENT, SLOT
from issuepulse.session import run_folder, use_rocksdb_state
from issuepulse.streaming.news_streams import LATENESS, _finish, _run_to_files
from issuepulse.streaming.sources import stream_table

# The state's Python processes get the board by value: they need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGES = "window_end timestamp, category string, keyword string, rank int, counts long, previous_rank int"
STATE = "words array<string>, counts array<long>, ends array<long>, of_word array<long>, amounts array<long>"
COLUMNS = ["window_end", "category", "keyword", "rank", "counts", "previous_rank"]


def pane_changes(end: np.ndarray, n: np.ndarray, window: int, recent: int,
                 boost: int) -> tuple[np.ndarray, np.ndarray]:
    """The window ends at which panes change the counts, and by how much; all times in milliseconds."""
    ends = np.concatenate([end, end + recent, end + window])
    return ends, np.concatenate([boost * n, (1 - boost) * n, -n])


class Board:
    """Word counts of one category, with the changes to come."""

    def __init__(self, words=(), counts=(), ends=(), of_word=(), amounts=()):
        self.words = np.array(list(words), dtype=object)
        self.counts, self.ends, self.of_word, self.amounts = (
            np.array(x, dtype=np.int64) for x in (counts, ends, of_word, amounts))

    def add(self, words: np.ndarray, ends: np.ndarray, amounts: np.ndarray) -> None:
        """Note changes to come. Words stay in code-point order, which decides ties."""
        everything, number = np.unique(np.concatenate([self.words, words]), return_inverse=True)
        counts = np.zeros(len(everything), dtype=np.int64)
        old = number[:len(self.words)]
        counts[old] = self.counts
        self.of_word = np.concatenate([old[self.of_word], number[len(self.words):]])
        self.words, self.counts = everything, counts
        self.ends, self.amounts = np.concatenate([self.ends, ends]), np.concatenate([self.amounts, amounts])

    def ranks(self, top: int) -> dict[int, tuple[int, int]]:
        """``{word: (rank, count)}`` of the highest counts."""
        held = np.flatnonzero(self.counts > 0)
        if len(held) > top:
            least = np.partition(self.counts[held], len(held) - top)[len(held) - top]
            held = held[self.counts[held] >= least]
        best = held[np.argsort(-self.counts[held], kind="stable")][:top]
        return {int(w): (rank, int(self.counts[w])) for rank, w in enumerate(best, 1)}

    def advance(self, closed: int, top: int) -> Iterator[tuple[int, str, int | None, int | None, int | None]]:
        """Bring about the changes up to ``closed``: end, word, new rank and count, and rank before."""
        due = np.flatnonzero(self.ends <= closed)
        due = due[np.argsort(self.ends[due], kind="stable")]
        before = self.ranks(top)
        for part in np.split(due, np.flatnonzero(np.diff(self.ends[due])) + 1) if len(due) else ():
            np.add.at(self.counts, self.of_word[part], self.amounts[part])
            now = self.ranks(top)
            for word in before.keys() | now.keys():
                if before.get(word) != now.get(word):
                    yield int(self.ends[part[0]]), self.words[word], *now.get(word, (None, None)), before.get(word, (None,))[0]
            before = now
        later = self.ends > closed
        self.ends, self.of_word, self.amounts = self.ends[later], self.of_word[later], self.amounts[later]
        # A word with a count still has a change to come: the one that takes it off.
        kept, self.of_word = np.unique(self.of_word, return_inverse=True)
        self.words, self.counts = self.words[kept], self.counts[kept]


class BoardProcessor(StatefulProcessor):
    """Keeps one category's board; publishes what changed up to the watermark."""

    def __init__(self, top: int, window: int, recent: int, boost: int):
        self.top, self.window, self.recent, self.boost = top, window, recent, boost

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("board", STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        board = self._board()
        for batch in rows:
            ends, amounts = pane_changes(batch["pane_end"].to_numpy(), batch["n"].to_numpy(), self.window, self.recent,
                                         self.boost)
            board.add(np.tile(batch["keyword"].to_numpy(dtype=object), 3), ends, amounts)
        yield self._publish(key, board, timerValues)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._publish(key, self._board(), timerValues)

    def _board(self) -> Board:
        return Board(*self.state.get()) if self.state.exists() else Board()

    def _publish(self, key: tuple, board: Board, timers: TimerValues) -> pd.DataFrame:
        closed = timers.getCurrentWatermarkInMs()
        rows = list(board.advance(closed, self.top))
        if len(board.ends):
            self.state.update((board.words.tolist(), *(
                x.tolist() for x in (board.counts, board.ends, board.of_word, board.amounts))))
            self.handle.registerTimer(max(int(board.ends.min()), closed + 1))
        else:
            self.state.clear()
        out = pd.DataFrame(rows, columns=["window_end", "keyword", "rank", "counts", "previous_rank"])
        out.insert(1, "category", key[0])
        out["window_end"] = pd.to_datetime(out["window_end"], unit="ms", utc=True)
        return out.astype({"rank": "Int32", "counts": "Int64", "previous_rank": "Int32"})


def board_changes(news: DataFrame, top: int = 20, lateness: str = LATENESS, slide: dt.timedelta = SLOT,
                  window: dt.timedelta = DAY, recent: dt.timedelta = RECENT, boost: int = 3) -> DataFrame:
    """A stream of the rows that differ from the board one ``slide`` earlier, see ``CHANGES``.

    ``rank`` and ``counts`` are null for a word that left, ``previous_rank`` for one that came.
    """
    slide_ms, window_ms, recent_ms = (int(x.total_seconds() * 1000) for x in (slide, window, recent))
    words = (news.withWatermark("article_written_at", lateness)
             .select("category", "article_written_at", F.explode(title_words("title")).alias("keyword")))
    panes = words.groupBy(F.window("article_written_at", f"{slide_ms // 1000} seconds"), "category", "keyword").agg(
        F.count(F.lit(1)).alias("n"))
    panes = panes.select("category", "keyword", "n", F.unix_millis("window.end").alias("pane_end"))
    return panes.groupBy("category").transformWithStateInPandas(
        BoardProcessor(top, window_ms, recent_ms, boost), CHANGES, "Append", "EventTime")


def keyword_board_changes_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 trigger: str = "available-now") -> DataFrame:
    """Stream the changes of the live board over the news rows in ``tables_dir`` into ``out_dir``.

    Applied to an empty board in order of ``window_end``, they rebuild every closed board.
    """
    out = out_dir or run_folder(spark, "keyword_board_changes_stream")
    news = stream_table(spark, tables_dir, "news").where(F.col("article_written_at").isNotNull())
    with use_rocksdb_state(spark):
        query = _run_to_files(board_changes(news), out, trigger)
    return _finish(spark, query, out, COLUMNS)
