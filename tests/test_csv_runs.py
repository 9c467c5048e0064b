"""The whole flow from CSV files into names of the caller's choice."""

from __future__ import annotations

from stratum.plans.refresh import refresh_from_csv
from stratum.presets.students import SOURCE_COLUMNS, Layout

# Made-up students: two valid, one with a motivation outside its domain.
LINES = [
    ",".join(SOURCE_COLUMNS),
    "10,80,low,High,Yes,7,70,medium,Yes,1,Low,High,Public,Neutral,3,No,College,Near,male,60",
    "20,90,High,High,No,7,80,High,Yes,0,High,High,Private,Positive,2,No,College,Far,female,70",
    "20,90,High,High,No,7,80,Odd,Yes,0,High,High,Private,Positive,2,No,College,Far,Female,75",
]


def test_csv_files_fill_chosen_tables_and_reach_the_export(spark, tmp_path):
    (tmp_path / "students.csv").write_text("\n".join(LINES) + "\n")
    layout = Layout(
        bronze_schema="own_bronze",
        silver_schema="own_silver",
        gold_schema="own_gold",
        bronze_table="b",
        silver_table="s",
        gold_names=(("fact_student_performance", "facts"),),
    )
    calls = []
    written = refresh_from_csv(
        spark, str(tmp_path), layout, export=lambda name, table: calls.append((name, table.count()))
    )
    got = {(r["schema_name"], r["table_name"]): (r["row_count"], r["column_count"]) for r in written.collect()}
    assert got[("own_bronze", "b")] == (3, 21) and got[("own_silver", "s")] == (2, 36)
    assert calls == [(name, rows) for (schema, name), (rows, _) in got.items() if schema == "own_gold"]
    assert calls[0] == ("facts", 2) and len(calls) == 7
    means = spark.table("spark_catalog.own_gold.agg_exam_by_gender").collect()
    assert {tuple(r) for r in means} == {("Male", 60.0, 1), ("Female", 70.0, 1)}
