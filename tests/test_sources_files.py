"""File sources on small handmade folders, including odd lines."""

from __future__ import annotations

import os
import tempfile

from clicktally.sources import files as FS


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_numbered_lines_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    lines_a = [f"line {i} " + "x" * (i % 7) for i in range(400)] + ["", "   ", "tab\there", "cr\rinside"]
    lines_b = ["only", ""]
    _write(folder, "a.txt", "\n".join(lines_a))
    _write(folder, "b.txt", "\n".join(lines_b) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        rows = FS.numbered_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(os.path.basename(r.source_file), r.line_no): r.line for r in rows}
    want = {("a.txt", i + 1): line for i, line in enumerate(lines_a)}
    want.update({("b.txt", i + 1): line for i, line in enumerate(lines_b)})
    assert got == want


def test_json_objects_and_malformed(spark):
    # Made-up people records, some deliberately broken.
    lines = [
        '{"name":"ada","age":31}',
        '  {"age": 4, "name": "bo"}  ',
        '{"name":"cy","age":"27"}',
        '{"name":"di","age":27.0}',
        '{"Name":"ed","Age":1}',
        '{"name":5,"age":9223372036854775807}',
        '{"name":"fa","age":9223372036854775808}',
        '{"name":"g\\u00e9","extra":{"x":[1,2]}}',
        '{"name":"tr',
        "[1,2]",
        "7",
        '{"name":"a"}{"name":"b"}',
        '{"name":"a"},{"name":"b"}',
        "",
        "    ",
        '{"name":null,"age":null}',
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "source_file string, line_no bigint, line string")
    people, bad = FS.load_json_people(df)
    assert sorted(people.collect(), key=str) == sorted(
        [
            ("ada", 31),
            ("bo", 4),
            ("cy", None),
            ("di", None),
            (None, None),
            (None, 9223372036854775807),
            ("fa", None),
            ("gé", None),
            (None, None),
        ],
        key=str,
    )
    assert sorted(r.line_no for r in bad.collect()) == [9, 10, 11, 12, 13]


def test_headed_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up user rows with quoting, blanks and extra fields.
    _write(folder, "a.csv", '﻿name,age\nann,30\n"smith, jo",4\n"say ""hi""",5\n\n,7\nbo,\ncy\n dee , 8 \nx,1,extra\n')
    _write(folder, "b.csv", "name,age\nzed,+9\nyan,2147483648\n")
    rows = FS.read_headed_csv(spark, folder).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [
            ("ann", "30"),
            ("smith, jo", "4"),
            ('say "hi"', "5"),
            (None, "7"),
            ("bo", None),
            ("cy", None),
            (" dee ", " 8 "),
            ("x", "1"),
            ("zed", "+9"),
            ("yan", "2147483648"),
        ],
        key=str,
    )
    kept, dropped = FS.typed_users(FS.read_headed_csv(spark, folder))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [("ann", 30), ("smith, jo", 4), ('say "hi"', 5), (None, 7), ("x", 1), ("zed", 9)], key=str
    )
    assert dropped.count() == 4


def test_keys_that_differ_by_case_are_all_columns(spark, tmp_path):
    (tmp_path / "people.json").write_text('{"Age": 1, "age": 2, "AGE": "x"}\n{"age": 3, "Age_2": 4}\n')
    before = spark.conf.get("spark.sql.caseSensitive")
    got = FS.read_json_inferred(spark, str(tmp_path))
    assert got.columns == ["AGE_3", "Age_4", "Age_2", "age"] and spark.conf.get("spark.sql.caseSensitive") == before
    assert sorted(map(tuple, got.collect()), key=str) == [("x", 1, None, 2), (None, None, 4, 3)]
    assert [r[0] for r in got.where("age > 2").select("Age_2").collect()] == [4]
