"""Operators on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.columns import normalize_text
from stratum.operators.cleaning import code_map_conflicts, recode_with_table
from stratum.operators.marts import (
    correlate,
    corr_matrix,
    cube_means,
    duplicates,
    exact_quantiles,
    column_profile,
)
from stratum.plans.export import export_plan, exported_entries, served_rows
from stratum.plans.layers import bronze, bronze_from_lines, silver
from stratum.presets.students import SOURCE_COLUMNS, SOURCE_SCHEMA, STUDENTS
from stratum.sources.landed import bind_lines, file_report, header_check, parse_errors

AT = dt.datetime(2026, 7, 1, 12, 0, 0)
LANDED = dt.datetime(2026, 7, 2, 8, 0, 0)


def lines_df(spark, texts, path="landing/students/district_x/extract_2026-06-30_1.csv"):
    rows = [(path, i + 1, t, LANDED) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string, landed_at timestamp")


# ------------------------------------------------------------ binding

SMALL = T.StructType(
    [T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()), T.StructField("c", T.IntegerType())]
)


def test_binding_is_positional_and_permissive(spark):
    texts = [
        "q,r,s",  # header: never checked, yields no row
        "1,a,2",
        "x,b,3",
        "1.5,c,4",
        "99999999999,g,1",
        "8,,6",
        '9,"",7',
        "10,e",
        "11,f,8,extra",
        ",,",
        "",
        " 12 ,h,+12",
        '13,"Public, approx",-0',
        "2147483647,i,-2147483648",
        "2147483648,j,1e3",
    ]
    got = bind_lines(lines_df(spark, texts), SMALL, keep=("line_no",)).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == [
        (1, "a", 2),
        (None, "b", 3),
        (None, "c", 4),
        (None, "g", 1),
        (8, None, 6),
        (9, None, 7),
        (10, "e", None),
        (11, "f", 8),
        (None, None, None),
        (None, "h", 12),
        (13, "Public, approx", 0),
        (2147483647, "i", -2147483648),
        (None, "j", None),
    ]
    assert [r["line_no"] for r in got] == [2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 13, 14, 15]


def test_parse_errors_name_bad_integer_columns(spark):
    texts = ["h", "1,a,2", "x,b,3", "10,e", "11,f,8,extra", " 1 ,c,zz", ",,"]
    got = {r["line_no"]: (r["field_count"], list(r["bad_int_columns"])) for r in
           parse_errors(lines_df(spark, texts), SMALL).collect()}
    assert got == {3: (3, ["a"]), 4: (2, []), 5: (4, []), 6: (3, ["a", "c"])}


def test_file_report_and_header_check(spark):
    # Made-up landing file: header with a byte-order mark, an empty line, one bad line.
    texts = ["﻿a,b,c", "1,a,2", "", "x,b,3"]
    rep = file_report(lines_df(spark, texts), SMALL).first()
    assert (rep["data_lines"], rep["empty_lines"], rep["error_lines"]) == (2, 1, 1)
    hc = header_check(lines_df(spark, texts), SMALL).first()
    assert hc["matches"] is False
    assert header_check(lines_df(spark, ["a,b,c"]), SMALL).first()["matches"] is True
    no_header = lines_df(spark, ["1,a,2"]).withColumn("line_no", F.lit(2).cast("bigint"))
    assert header_check(no_header, SMALL).first()["header"] is None


# ------------------------------------------------------- normalization


def test_normalize_text_examples(spark):
    df = spark.createDataFrame(
        [("  aB cD ",), ("ab-cd",), ("   ",), ("\tHigh",), ("médium",), (None,), ("HIGH ",)], "s string"
    )
    got = [r[0] for r in df.select(normalize_text("s")).collect()]
    assert got == ["Ab Cd", "Ab-cd", "", "\thigh", "Médium", None, "High "]
    twice = df.select(normalize_text(normalize_text("s"))).collect()
    assert [r[0] for r in twice] == got


# -------------------------------------------------------- Silver rules

BASE = "10,80,Medium,Medium,Yes,7,60,Medium,Yes,1,Medium,Medium,Public,Neutral,3,No,College,Near,Female,70"


def _row(**changes):
    fields = BASE.split(",")
    for name, value in changes.items():
        fields[SOURCE_COLUMNS.index(name)] = value
    return ",".join(fields)


def _silver_of(spark, texts):
    lines = lines_df(spark, ["header"] + texts)
    b = bronze_from_lines(lines, STUDENTS, AT, keep=("line_no",))
    return {r["line_no"]: r for r in silver(b, STUDENTS, AT, keep=("line_no",)).collect()}


def test_base_row_derivations(spark):
    r = _silver_of(spark, [BASE])[2]
    assert (r["motivation_score"], r["parental_involvement_score"], r["family_income_score"],
            r["teacher_quality_score"], r["peer_influence_score"]) == (2, 2, 2, 2, 2)
    assert (r["internet_access_int"], r["extracurricular_int"], r["learning_disabilities_int"]) == (1, 1, 0)
    assert (r["hours_bucket"], r["attendance_bucket"], r["sleep_bucket"]) == ("6-10", "76-90", "Optimal")
    assert r["resource_index"] == 10 and r["study_efficiency"] == 1.0 and r["risk_flag"] is False
    assert r["ingestion_date"] == AT and r["processing_ts"] == AT


@pytest.mark.parametrize(
    "hours,bucket", [("5", "0-5"), ("6", "6-10"), ("10", "6-10"), ("11", "11-15"), ("15", "11-15"),
                     ("16", "16-20"), ("20", "16-20"), ("21", "21+"), ("0", "0-5"), ("-1", "0-5")]
)
def test_hours_buckets(spark, hours, bucket):
    r = _silver_of(spark, [_row(Hours_Studied=hours)])[2]
    assert r["hours_bucket"] == bucket
    if int(hours) <= 0:
        assert r["study_efficiency"] is None


def test_attendance_and_sleep_buckets(spark):
    att = ["49", "50", "75", "76", "90", "91", "150"]
    got = _silver_of(spark, [_row(Attendance=a) for a in att])
    assert [got[i + 2]["attendance_bucket"] for i in range(len(att))] == ["<50", "50-75", "50-75", "76-90", "76-90", ">90", ">90"]
    sleep = ["5", "6", "8", "9", ""]
    got = _silver_of(spark, [_row(Sleep_Hours=s) for s in sleep])
    assert [got[i + 2]["sleep_bucket"] for i in range(len(sleep))] == ["Short", "Optimal", "Optimal", "Long", "Long"]


def test_rows_dropped_by_rules(spark):
    texts = [
        _row(Hours_Studied=""), _row(Attendance=""), _row(Exam_Score=""), ",,,,,,,,,,,,,,,,,,,",
        _row(Motivation_Level="Unknown"), _row(Gender=""), _row(Peer_Influence="Y"),
        _row(Gender="  fEMALE "), _row(School_Type=""), BASE, BASE,
    ]
    got = _silver_of(spark, texts)
    assert sorted(got) == [9, 10, 11, 12]
    assert got[9]["Gender"] == "Female"
    assert got[10]["School_Type"] is None


def test_resource_index_and_efficiency_cases(spark):
    texts = [
        _row(Access_to_Resources=""), _row(Access_to_Resources="Unknown"), _row(Tutoring_Sessions=""),
        _row(Internet_Access=""), _row(Extracurricular_Activities="Y"), _row(Previous_Scores="95"),
        _row(Previous_Scores=""),
    ]
    got = _silver_of(spark, texts)
    assert got[2]["resource_index"] is None and got[3]["resource_index"] is None
    assert got[4]["resource_index"] == 9
    assert got[5]["internet_access_int"] == 0 and got[5]["resource_index"] == 5
    assert got[6]["Extracurricular_Activities"] == "Y" and got[6]["resource_index"] == 8
    assert got[7]["study_efficiency"] == -2.5
    assert got[8]["study_efficiency"] is None and got[8]["risk_flag"] is False


def test_risk_flag_three_valued(spark):
    texts = [
        _row(Learning_Disabilities="Yes", Attendance="60", Previous_Scores="50"),
        _row(Learning_Disabilities="Yes", Attendance="59"),
        _row(Learning_Disabilities="Yes", Previous_Scores="49"),
        _row(Learning_Disabilities="Yes", Previous_Scores=""),
        _row(Learning_Disabilities="Yes", Previous_Scores="", Attendance="59"),
        _row(Learning_Disabilities="", Attendance="10"),
    ]
    got = _silver_of(spark, texts)
    assert [got[i]["risk_flag"] for i in range(2, 8)] == [False, True, True, None, True, False]


def test_bronze_keeps_every_row(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/student_records.parquet")
    assert bronze(records, STUDENTS, AT).count() == records.count()


# -------------------------------------------------------- correlation


def test_correlation_null_handling(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 6), (None, 8)], "x int, y int")
    zero = correlate(df, ["x"], "y", nulls="zero").first()["corr"]
    pair = correlate(df, ["x"], "y", nulls="pairwise", with_pairs=True).first()
    assert zero == pytest.approx(-0.2)
    assert pair["corr"] == pytest.approx(1.0) and pair["pairs"] == 3


@pytest.mark.parametrize("rows", [[(1, 2), (1, 4)], [(1, 2)], []])
def test_correlation_undefined_is_nan(spark, rows):
    df = spark.createDataFrame(rows, "x int, y int")
    got = correlate(df, ["x", "y"], "y").collect()
    assert len(got) == 2 and math.isnan(got[0]["corr"])


def test_corr_matrix_against_brute_force(spark):
    rng = random.Random(5)
    rows = [
        tuple(None if rng.random() < 0.2 else rng.randint(0, 9) for _ in range(4)) for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    got = {(r["var_a"], r["var_b"]): (r["corr"], r["pairs"]) for r in corr_matrix(df, ["a", "b", "c", "d"]).collect()}
    names = ["a", "b", "c", "d"]
    for i in range(4):
        for j in range(i + 1, 4):
            xs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
            n = len(xs)
            mx = sum(x for x, _ in xs) / n
            my = sum(y for _, y in xs) / n
            cov = sum((x - mx) * (y - my) for x, y in xs)
            vx = sum((x - mx) ** 2 for x, _ in xs)
            vy = sum((y - my) ** 2 for _, y in xs)
            corr, pairs = got[(names[i], names[j])]
            assert pairs == n
            assert corr == pytest.approx(cov / math.sqrt(vx * vy), abs=1e-12)
            assert -1 <= corr <= 1


# ------------------------------------------------- cubes and quantiles


def test_cube_subtotals_add_up(spark):
    rows = [("M", "a", 1, 50), ("M", "b", 2, 60), ("F", "a", 1, 70), ("F", "a", 2, 80), ("F", "a", 2, 90)]
    df = spark.createDataFrame(rows, "g string, h string, k int, s int")
    got = cube_means(df, ["g", "h", "k"], "s").collect()
    by = {}
    for r in got:
        by.setdefault(r["grouped_by"], []).append(r)
    assert set(by) == {"", "g", "h", "k", "g,h", "g,k", "h,k", "g,h,k"}
    assert by[""][0]["n"] == 5 and by[""][0]["avg_exam"] == pytest.approx(70.0)
    for label, group in by.items():
        assert sum(r["n"] for r in group) == 5
        for key in ("g", "h", "k"):
            if key not in label.split(","):
                assert all(r[key] is None for r in group)


def test_exact_quantiles_against_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.choice("abc"), rng.randint(40, 101)) for _ in range(997)] + [("d", 7)]
    df = spark.createDataFrame(rows, "k string, s int")
    got = {r["k"]: r for r in exact_quantiles(df, "k", "s", [("p10", 0.1), ("median", 0.5), ("p90", 0.9)]).collect()}
    for key in "abcd":
        vals = sorted(s for k, s in rows if k == key)
        n = len(vals)
        for name, q in (("p10", 0.1), ("median", 0.5), ("p90", 0.9)):
            # smallest s with at least q*n values <= s
            want = next(v for v in vals if sum(1 for x in vals if x <= v) * 10 >= round(q * 10) * n)
            assert got[key][name] == want
        assert got[key]["n"] == n


# ------------------------------------------------- duplicates, profile


def test_duplicates_match_null_with_null(spark):
    rows = [(1, None), (1, None), (1, "a"), (2, "b"), (2, "b"), (2, "b")]
    got = {(r["x"], r["y"]): r["copies"] for r in duplicates(spark.createDataFrame(rows, "x int, y string")).collect()}
    assert got == {(1, None): 2, (2, "b"): 3}


def test_column_profile_text_min_max(spark):
    rows = [(10, "b"), (-1, "B"), (None, "é"), (3, None), (3, "b")]
    got = {r["column_name"]: r for r in column_profile(spark.createDataFrame(rows, "x int, y string")).collect()}
    assert (got["x"]["null_count"], got["x"]["distinct_count"], got["x"]["min_value"], got["x"]["max_value"]) == (1, 3, "-1", "10")
    assert (got["y"]["null_count"], got["y"]["distinct_count"], got["y"]["min_value"], got["y"]["max_value"]) == (1, 3, "B", "é")


# --------------------------------------------------------- rule tables


def test_recode_with_rule_table(spark):
    # Made-up rules: a repeated entry, a conflict, a NULL target and a padded source.
    rules = spark.createDataFrame(
        [("yes_no", "Si", "Yes"), ("yes_no", "Si", "Yes"), ("yes_no", "X", "Yes"), ("yes_no", "X", "No"),
         ("yes_no", "N", None), ("yes_no", "Y ", "Yes"), ("gender", "F", "Female")],
        "map_name string, source_value string, target_value string",
    )
    df = spark.createDataFrame([("Si", "F"), ("X", "M"), ("N", None), ("Y", "F"), (None, "Female")], "a string, g string")
    got = recode_with_table(df, rules, [("a", "yes_no"), ("g", "gender")]).collect()
    assert [tuple(r) for r in got] == [("Yes", "Female"), ("X", "M"), ("N", None), ("Y", "Female"), (None, "Female")]
    conflicts = {(r["map_name"], r["source_value"]): r for r in code_map_conflicts(rules).collect()}
    assert set(conflicts) == {("yes_no", "Si"), ("yes_no", "X"), ("yes_no", "N"), ("yes_no", "Y ")}
    assert conflicts[("yes_no", "X")]["distinct_targets"] == 2
    assert conflicts[("yes_no", "N")]["has_null_target"] is True
    assert conflicts[("yes_no", "Y ")]["padded"] is True


def test_export_plan_and_served_rows(spark):
    reqs = spark.createDataFrame(
        [
            (1, dt.datetime(2026, 1, 1), " a, ,b,", "overwrite", "s"),
            (2, dt.datetime(2026, 1, 2), "a;b", "append", "s"),
            (3, dt.datetime(2026, 1, 3), "b,zz,a", "append", "s"),
            (4, dt.datetime(2026, 1, 4), None, "overwrite", "s"),
            (5, dt.datetime(2026, 1, 5), "\ta", "append", "s "),
        ],
        "request_id bigint, requested_at timestamp, table_list string, write_mode string, target_schema string",
    )
    plan = export_plan(reqs)
    assert [(r["request_id"], r["position"], r["table_name"]) for r in plan.orderBy("request_id", "position").collect()] == [
        (1, 1, "a"), (1, 2, "b"), (2, 1, "a;b"), (3, 1, "b"), (3, 2, "zz"), (3, 3, "a"), (5, 1, "a"),
    ]
    counts = spark.createDataFrame([("a", 10), ("b", 3)], "table_name string, row_count bigint")
    held = {(r["target_schema"], r["table_name"]): r["rows_held"]
            for r in served_rows(exported_entries(plan, ["a", "b"]), counts).collect()}
    assert held == {("s", "a"): 10, ("s", "b"): 6, ("s ", "a"): 10}


def test_recode_keeps_repeated_conflicting_and_missing_values(spark):
    # Made-up rules.
    rules = spark.createDataFrame(
        [("yes_no", "Si", "Yes"), ("yes_no", "X", "Yes"), ("yes_no", "X", "No"), ("gender", "F", "Female")],
        "map_name string, source_value string, target_value string",
    )
    df = spark.createDataFrame([("Si", "F"), ("X", "M"), (None, None), ("Si", "F")], "a string, g string")
    got = sorted(map(tuple, recode_with_table(df, rules, [("a", "yes_no"), ("g", "gender")]).collect()), key=repr)
    assert got == sorted([("Yes", "Female"), ("X", "M"), (None, None), ("Yes", "Female")], key=repr)


def test_correlations_of_extreme_and_missing_values(spark):
    from stratum.operators.marts import corr_matrix, correlate

    big = spark.createDataFrame([(2147483647, 2147483647)] * 3, "x int, y int")
    assert math.isnan(correlate(big, ["x"], "y").first()["corr"])
    apart = spark.createDataFrame([(1, None, 2), (None, 3, 5), (2147483647, None, 9)], "a int, b int, c int")
    rows = {(r["var_a"], r["var_b"]): r for r in corr_matrix(apart, ["a", "b", "c"]).collect()}
    assert len(rows) == 3
    assert rows["a", "b"]["pairs"] == 0 and math.isnan(rows["a", "b"]["corr"])
    assert rows["a", "c"]["corr"] == pytest.approx(1.0)
    assert [r["pairs"] for r in corr_matrix(apart.limit(0), ["a", "b", "c"]).collect()] == [0] * 3


def test_extreme_integers_do_not_stop_features(spark):
    from stratum.operators.features import study_efficiency
    from stratum.functions.columns import weighted_sum

    row = spark.createDataFrame(
        [(2147483647, -2147483648, 1)], "Exam_Score int, Previous_Scores int, Hours_Studied int"
    )
    assert study_efficiency(row).first()["study_efficiency"] == 4294967295.0
    total = weighted_sum([("Exam_Score", 1, False), ("Hours_Studied", 2, True)])
    assert row.select(total.alias("t")).first()["t"] is None


def test_samples_do_not_depend_on_partitions(spark):
    from stratum.operators.marts import sample_stratified

    df = spark.range(2000).selectExpr("id % 300 AS v", "CAST(id % 2 AS string) AS g")
    two, seven = (
        sorted(map(tuple, sample_stratified(df.repartition(n), "g", 0.2).collect())) for n in (2, 7)
    )
    assert two == seven and 300 < len(two) < 500
