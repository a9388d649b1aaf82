"""Generic operators on small inputs, each checked against a brute-force answer."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import checks as ck
from tidemark.operators.copies import expand_copies
from tidemark.operators.periods import missing_periods, month_list
from tidemark.operators.ranking import canonical_label
from tidemark.operators.series import lag_columns, lead_columns, trailing_mean_columns
from tidemark.plans import incidents as inc
from tidemark.session import new_run_folder
from tidemark.sources.store import Store, merge_files


def test_expand_copies_small_and_large(spark):
    df = spark.createDataFrame([("x", 3), ("y", 0), ("z", 40)], "k string, n long")
    out = expand_copies(df, "n", chunk=8).groupBy("k").count().collect()
    assert dict((r["k"], r["count"]) for r in out) == {"x": 3, "z": 40}


def test_canonical_label_ties_and_nulls(spark):
    df = spark.createDataFrame([("1", "B"), ("1", "B"), ("1", "A"), ("1", "A"), ("1", None), ("1", None),
                                ("2", None), ("2", None), ("2", None), ("2", "A")], "code string, label string")
    got = {r["code"]: r["label"] for r in canonical_label(df, ["code"], "label").collect()}
    assert got == {"1": "A", "2": None}


def test_lags_means_and_leads(spark):
    df = spark.createDataFrame([("c", dt.date(2024, 1, d), d) for d in range(1, 11)], "e string, d date, n long")
    out = df.select("d", *lag_columns("n", "e", "d", [1, 7], "lag_"),
                    *trailing_mean_columns("n", "e", "d", [7], ["mean_7"]),
                    *lead_columns("n", "e", "d", [3], "lead_")).orderBy("d").collect()
    day7, day8 = out[6], out[7]
    assert day7["mean_7"] is None and day7["lead_3"] == 10
    assert day8["lag_1"] == 7 and day8["lag_7"] == 1 and day8["mean_7"] == 4.0 and day8["lead_3"] is None


def test_missing_periods(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 2, 1),), (dt.date(2024, 4, 1),)], "p date")
    assert [r[0] for r in missing_periods(df, "p").collect()] == [dt.date(2024, 3, 1)]
    assert missing_periods(df.where("false"), "p").count() == 0


def test_month_list_rejects_empty_range():
    assert month_list("2023-11", "2024-02")[-1] == dt.date(2024, 2, 1)
    with pytest.raises(ValueError):
        month_list("2024-03", "2024-02")


def test_holiday_flags(spark):
    hol = spark.createDataFrame([(dt.date(2024, 2, 12), "Carnaval B"), (dt.date(2024, 2, 12), "Carnaval A"),
                                 (dt.date(2024, 2, 13), "Carnaval C")], "fecha date, nombre_feriado string")
    cov = spark.createDataFrame([], "source_period date, cobertura_sospechosa boolean")
    cal = {r["fecha"]: r for r in inc.holiday_calendar(spark, hol, cov, dt.date(2024, 2, 1), dt.date(2024, 2, 29)).collect()}
    eves = sorted(d.day for d, r in cal.items() if r["es_vispera_feriado"])
    afters = sorted(d.day for d, r in cal.items() if r["es_post_feriado"])
    assert eves == [11, 12] and afters == [13, 14]
    assert cal[dt.date(2024, 2, 12)]["nombre_feriado"] == "Carnaval A / Carnaval B"
    assert len(cal) == 29 and not any(r["mes_cobertura_sospechosa"] for r in cal.values())


def test_checks_find_planted_faults(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, None, 50), (2, "b", None)], "id int, s string, v int")
    parent = spark.createDataFrame([(1,)], "id int")
    res = ck.run_tests(df, [ck.unique("t", "id"), ck.not_null("t", "s"), ck.accepted_values("t", "s", ["a"]),
                            ck.accepted_range("t", "v", 0, 10), ck.relationships("t", "id", parent, "id"),
                            ck.expression_is_true("t", "v", F.col("v") < 10, severity="warn")])
    got = {(r["test_name"], r["column_name"]): r["failures"] for r in res.collect()}
    assert got == {("unique", "id"): 1, ("not_null", "s"): 1, ("accepted_values", "s"): 1,
                   ("accepted_range", "v"): 1, ("relationships", "id"): 1, ("expression_is_true", "v"): 1}
    with pytest.raises(ck.CheckFailed):
        ck.gate(res)
    warnings = ck.gate(res.where("severity = 'warn'"))
    assert len(warnings) == 1


def test_replace_periods_empties_listed_period(spark):
    store = Store(spark, new_run_folder(spark, "test-store"))
    a, b = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    first = spark.createDataFrame([(a, 1), (b, 2)], "p date, v int")
    store.replace_periods("t", first, "p")
    store.replace_periods("t", spark.createDataFrame([(a, 3)], "p date, v int"), "p", [a, b])
    assert sorted(tuple(r) for r in store.read("t", ["p", "v"], first.schema).collect()) == [(a, 3)]


def test_merge_files_keeps_other_files(spark):
    store = Store(spark, new_run_folder(spark, "test-merge"))
    a = dt.date(2024, 1, 1)
    schema = "f string, p date, v int"
    store.replace_periods("t", spark.createDataFrame([("x", a, 1), ("y", a, 2)], schema), "p")
    merge_files(store, "t", spark.createDataFrame([("x", a, 9)], schema), "f", "p", ["x"])
    merge_files(store, "t", spark.createDataFrame([("x", a, 9)], schema), "f", "p", ["x"])
    got = sorted(tuple(r) for r in store.read("t", ["f", "p", "v"], spark.createDataFrame([], schema).schema).collect())
    assert got == [("x", a, 9), ("y", a, 2)]


@pytest.mark.parametrize("looked_up", [ck.MOST_LOOKED_UP, 1])
def test_repeated_values_with_few_and_many_of_them(spark, monkeypatch, looked_up):
    monkeypatch.setattr(ck, "MOST_LOOKED_UP", looked_up)
    keys = ["a", "a", "b", "c", "c", "c", "d", "d", None, None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert {(r["k"], r["count"]) for r in ck.repeated_values(df, "k").collect()} == {("a", 2), ("c", 3), ("d", 2)}
    assert ck.run_tests(df, [ck.unique("t", "k")]).first()["failures"] == 3
    assert ck.run_tests(df.distinct(), [ck.unique("t", "k")]).first()["failures"] == 0
