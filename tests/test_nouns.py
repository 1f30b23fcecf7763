"""Nouns from compounds and the learned lexicon, on made-up words and by brute force."""

import random

from issuepulse.operators.nouns import compound_nouns, learned_nouns
from issuepulse.plans import boards
from tests.conftest import tables_dir

LEXICON = ["국회", "정부", "예산", "예산안", "안전", "전", "국", "회의", "ab", "b"]


def split(spark, runs, lexicon=LEXICON):
    rows = spark.createDataFrame(list(enumerate(runs)), "pos long, run string")
    found = compound_nouns(rows, ["pos"], spark.createDataFrame([(n,) for n in lexicon], "noun string"))
    return {r.run: r.nouns for r in found.collect()}


def best_cover(run, lexicon):
    """All covers, the best by letters, number, and then each entry's start and length."""
    def covers(at):
        if at >= len(run):
            return [[]]
        return covers(at + 1) + [[(at, len(w)), *rest] for w in lexicon if run.startswith(w, at) for rest in covers(at + len(w))]
    best = min(covers(0), key=lambda c: (-sum(n for _, n in c), len(c), [(at, -n) for at, n in c]))
    return [run[at:at + n] for at, n in best]


def test_compound_gives_all_its_nouns_in_order(spark):
    assert split(spark, ["국회예산안전", "국회와정부", "고양이가", "abb", "정부"]) == {
        "국회예산안전": ["국회", "예산안", "전"], "국회와정부": ["국회", "정부"], "고양이가": ["고양이"],
        "abb": ["ab", "b"], "정부": ["정부"]}


def test_compounds_equal_the_best_of_all_covers(spark):
    draw = random.Random(4)
    lexicon = ["가", "가나", "나다", "다라", "나", "가나다", "라가나다"]
    runs = sorted({"".join(draw.choices("가나다라", k=draw.randint(1, 11))) for _ in range(150)})
    expected = {r: best_cover(r, lexicon) for r in runs}
    found = split(spark, runs, lexicon)
    assert {r: n for r, n in found.items() if expected[r]} == {r: n for r, n in expected.items() if n}


def test_board_counts_every_noun_of_a_compound(spark):
    news = spark.sql("SELECT '정치' AS category, title, timestamp'2026-03-30 22:00:00' AS article_written_at "
                     "FROM VALUES ('[속보]국회예산'), ('예산'), (null) AS t(title)")
    board = boards.compound_noun_board(news, spark.createDataFrame([("국회",), ("예산",)], "noun string"))
    assert [(r.rank, r.keyword, r.counts) for r in board.orderBy("rank").collect()] == [(1, "예산", 6), (2, "국회", 3)]


def test_new_nouns_are_learned_by_their_particles(spark):
    titles = ["드론택시는 뜬다", "드론택시가 뜬다", "드론택시를 [드론택시의] 본다", "드론택시 드론택시를", "뜬다", "뜬다",
              "AI는 AI가 AI를", None, "으로 서울으로 서울로 서울은", "비가 비는 비를"]
    news = spark.createDataFrame([(t,) for t in titles], "title string")
    found = {r.noun: (r.particles, r.occurrences) for r in learned_nouns(news).collect()}
    # 서울으로 also reads as 서울으 with 로, which one particle alone doesn't make a noun.
    assert found == {"드론택시": (3, 5), "서울": (3, 3)}


def test_boards_take_the_learned_lexicon(spark):
    folder = tables_dir("sf0.001")
    learned = boards.noun_lexicon_learned(spark, folder)
    assert learned.count() > 0
    assert boards.frequent_nouns(spark, folder, lexicon=learned).count() > 0
