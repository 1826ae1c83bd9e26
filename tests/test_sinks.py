import os
from spreadlens.sources import capture, tables
from tests.builders import lines_frame


def test_capture_text_one_folder_per_file_in_line_order(spark, scratch):
    # Made-up capture files: log lines, JSON-looking lines, a blank and an indented line.
    a = ["log start", '{"id": 3}', "", '{"id": 1}', ' {"id": 9}', '{"cut']
    b = ['{"id": 7}', "log", '{"id": 8}']
    lines = lines_frame(spark, a, "c-0/stream.1").unionByName(lines_frame(spark, b, "c-1/stream.2"))
    kept = capture.capture_clean(lines)
    assert kept.count() == 5
    out = os.path.join(scratch, "json")
    capture.write_capture_text(kept, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("file_name="))
    assert len(folders) == 2
    got = {}
    for d in folders:
        parts = sorted(f for f in os.listdir(os.path.join(out, d)) if f.startswith("part-"))
        text = []
        for p in parts:
            with open(os.path.join(out, d, p), encoding="utf-8") as fh:
                text += fh.read().splitlines()
        got[d] = text
    assert list(got.values()) == [['{"id": 3}', '{"id": 1}', '{"cut'], ['{"id": 7}', '{"id": 8}']]


def test_append_keeps_existing_rows(spark, scratch):
    path = os.path.join(scratch, "t")
    first = spark.createDataFrame([(1, "a"), (1, "a")], "k bigint, v string")
    first.write.parquet(path)
    out = tables.table_append(spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), path)
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (1, "a"), (1, "a"), (2, "b")]
