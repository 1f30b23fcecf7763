"""The physical plans keep the properties the jobs are designed for."""

import re

from issuepulse.plans import boards, trends
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_board_pushes_time_bounds_and_prunes_columns(spark, capsys):
    plan = plan_of(boards.frequent_words(spark, SF), capsys)
    assert "PushedFilters: [IsNotNull(article_written_at), GreaterThanOrEqual(article_written_at" in plan
    assert "LessThan(article_written_at" in plan
    assert "ReadSchema: struct<title:string,article_written_at:timestamp,category:string>" in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1


def test_board_has_no_python_and_a_partial_top_k(spark, capsys):
    plan = plan_of(boards.frequent_words(spark, SF), capsys)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("WindowGroupLimit") >= 2


def test_popularity_semi_joins_the_search_log_before_counting(spark, capsys):
    plan = plan_of(trends.keyword_anchor_scores(spark, SF), capsys)
    assert "LeftSemi" in plan
    assert "EvalPython" not in plan
