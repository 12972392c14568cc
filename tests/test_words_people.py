"""Word counts, the text-file job, person records, SQL views and contiguous slices."""

from __future__ import annotations

import glob
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import oracle
from sextant.jobs import people, words
from sextant.operators import people as people_ops
from sextant.operators import words as word_ops
from sextant.plans.ordering import contiguous_slice, id_at_rank
from sextant.sources import people as people_src
from sextant.sources.tables import distinct_lines


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")


def test_word_count_keeps_case_punctuation_and_empty_words(spark):
    counts = {r["word"]: r["count"] for r in word_ops.word_count(
        _lines(spark, ["Word word word,", "", "  x", None, " "])).collect()}
    assert counts == {"Word": 1, "word": 1, "word,": 1, "": 3, "x": 1}


def test_word_count_job_writes_sorted_text_and_refuses_existing_folder(spark, sf001, scratch):
    out = f"{scratch}/counts"
    result = words.run_word_count(spark, f"{sf001}/text_lines.parquet", out)
    rows = result.collect()
    keys = [(-r["count"], r["word"]) for r in rows]
    assert keys == sorted(keys)
    written = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, encoding="utf-8") as fh:
            written += fh.read().split("\n")[:-1]
    assert written == [f"({r['word']},{r['count']})" for r in rows]
    with pytest.raises(AnalysisException):
        words.run_word_count(spark, f"{sf001}/text_lines.parquet", out)


def test_word_count_job_on_a_text_folder_counts_every_line(spark, scratch):
    folder = f"{scratch}/text"
    with open(f"{scratch}/part.txt", "w", encoding="utf-8") as fh:
        fh.write("a b a\na b a\n\n  c\n")
    spark.read.text(f"{scratch}/part.txt").write.text(folder)
    rows = words.run_word_count(spark, folder, f"{scratch}/out").collect()
    assert [(r["word"], r["count"]) for r in rows] == [("a", 4), ("", 3), ("b", 2), ("c", 1)]


def test_approx_distinct_words_within_two_percent(spark, any_data):
    est = words.approx_distinct_words(spark, any_data).first()["words"]
    _, exact = oracle.duck_rows(any_data, "WITH " + words._TOKENS_CTE.strip() +
                                " SELECT count(*) FROM counts")
    assert abs(est - exact[0][0]) <= 0.02 * exact[0][0]


def test_people_loaders_on_odd_lines(spark):
    lines = _lines(spark, ["1 ann 30 extra", "2 bob", "x cy 5", " Ot 45", "7  mo 3",
                           "007 Zoë +5", "5 al 3o", "2147483648 big 1"])
    strings = {r["line_id"]: (r["id"], r["name"], r["age"])
               for r in people_src.load_people_strings(lines).collect()}
    assert strings[0] == ("1", "ann", "30") and 1 not in strings
    assert strings[3] == ("", "Ot", "45") and strings[4] == ("7", "", "mo")
    typed = {r["line_id"]: (r["id"], r["name"], r["age"])
             for r in people_src.load_people_typed(lines).collect()}
    assert typed == {0: (1, "ann", 30), 5: (7, "Zoë", 5)}
    reasons = {r["line_id"]: r["reason"] for r in people_src.people_quarantine(lines).collect()}
    assert reasons == {1: "short", 2: "bad_id", 3: "bad_id", 4: "bad_age", 6: "bad_age",
                       7: "bad_id"}
    rendered = people_ops.render_records(people_src.load_people_typed(lines)).collect()
    assert sorted(r[0] for r in rendered) == ["id: 1 name: ann age: 30",
                                              "id: 7 name: Zoë age: 5"]


def test_people_sql_query_runs_user_statement(spark, sf001):
    rows = people.people_sql_query(spark, sf001, "SELECT count(*) AS n FROM People").collect()
    typed = people.load_people_typed(spark, sf001).count()
    assert rows[0]["n"] == typed


def test_slices_sum_and_sum_of_max(spark):
    ppl = spark.createDataFrame([(i, i, "p", a) for i, a in
                                 zip(range(1, 9), [1, 2, 3, 4, 5, 6, 7, 8])],
                                "line_id bigint, id int, name string, age int")
    tags = {r["line_id"]: r["tag"] for r in people_ops.tag_slices(ppl, 2).collect()}
    assert tags[4] == "PartId = 0,val = 4" and tags[5] == "PartId = 1,val = 5"
    assert people_ops.sum_of_slice_max(ppl, 2).first()["total"] == 12
    negative = ppl.withColumn("age", -F.col("age"))
    assert people_ops.sum_of_slice_max(negative, 2).first()["total"] == 0
    assert people_ops.global_sum(ppl).first().asDict() == {"total": 36, "rows": 8}
    empty = ppl.where("false")
    assert people_ops.global_sum(empty).first().asDict() == {"total": 0, "rows": 0}
    assert people_ops.sum_of_slice_max(empty, 2).first()["total"] == 0


@pytest.mark.parametrize("ids", [
    random.Random(5).sample(range(10**6), 300), [7], [-2**63, -1, 0, 2**63 - 1],
    [i * 10**15 - 10**17 for i in range(200)]])
def test_ids_at_ranks_match_a_sorted_list(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "line_id bigint")
    for rank in {0, len(ids) // 3, len(ids) - 1}:
        assert id_at_rank(df, "line_id", rank) == sorted(ids)[rank]


@pytest.mark.parametrize("n,slices", [(1, 2), (7, 3), (9, 2), (2, 5)])
def test_slices_are_equal_runs(spark, n, slices):
    df = spark.range(n)
    got = dict(df.select("id", contiguous_slice(df, "id", slices)).collect())
    starts = [s * n // slices for s in range(1, slices)]
    assert got == {i: sum(i >= start for start in starts) for i in range(n)}


def test_an_existing_output_folder_stops_the_word_count_first(spark, scratch):
    spark.createDataFrame([("a b",)], "value string").write.text(f"{scratch}/in")
    (Path(scratch) / "out").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        words.run_word_count(spark, f"{scratch}/in", f"{scratch}/out")
    assert not list((Path(scratch) / "out").iterdir())


def test_a_third_of_rows_copies_of_one_line(spark):
    # One redelivered line makes up a third of the rows; it must count once.
    rows = [(0, "hot hot word")] * 3000 + [(i, f"w{i % 7} word") for i in range(1, 6001)]
    lines = spark.createDataFrame(rows, "line_id bigint, value string").repartition(16)
    counts = dict(word_ops.word_count(distinct_lines(lines)).collect())
    want: dict[str, int] = {"hot": 2, "word": 6001}
    for i in range(1, 6001):
        want[f"w{i % 7}"] = want.get(f"w{i % 7}", 0) + 1
    assert counts == want
