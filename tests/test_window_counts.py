"""Word counts of sliding windows, summed from panes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from issuepulse.operators.sliding import fan_out_panes, pane_length

HOUR = 3_600_000_000


@pytest.mark.parametrize("window,slide,recent", [(24, 1, 3), (6, 4, 2), (2, 5, 1), (4, 2, 4)])
def test_window_counts_equal_plain_sums(spark, window, slide, recent):
    spans = [dt.timedelta(hours=h) for h in (window, slide, recent)]
    pane = pane_length(*spans)
    panes = [(p * pane, "c", word, 1 + p % 3) for p in (0, 1, 2, 7, 30, 31) for word in ("a", "b") if word == "a" or p % 2]
    first, last = 2 * slide * HOUR, 40 // slide * slide * HOUR
    df = spark.createDataFrame(panes, "pane long, category string, keyword string, n long")
    got = fan_out_panes(df, first, last, pane, spans[1], spans[0], spans[2])
    want = {}
    for end in range(first, last + 1, slide * HOUR):
        for start, _, word, n in panes:
            if end - window * HOUR <= start and start + pane <= end:
                want[end, word] = want.get((end, word), 0) + n * (3 if start >= end - recent * HOUR else 1)
    rows = got.select(F.unix_micros("window_end").alias("end"), "keyword", "counts").collect()
    assert {(r.end, r.keyword): r.counts for r in rows} == want and len(rows) == len(want)


def test_panes_are_not_copied_to_every_window(spark):
    panes = spark.range(10).select((F.col("id") * HOUR).alias("pane"), F.lit("c").alias("category"),
                                   F.lit("w").alias("keyword"), F.lit(1).alias("n"))
    plan = fan_out_panes(panes, 0, 48 * HOUR, HOUR, dt.timedelta(hours=1))._jdf.queryExecution().optimizedPlan().toString()
    # Plans print the last step first: windows are listed only once the words are summed.
    assert plan.index("explode(sequence") < plan.index("Aggregate")
