"""Line numbers hold when one file is read in many parts."""

from __future__ import annotations

from cohortml.sources.text_files import numbered_lines


def test_lines_are_numbered_across_parts(spark, scratch_dir):
    files = {"a.txt": [f"line {i} " + "x" * (i % 50) for i in range(1, 3001)], "b.txt": ["only", "", "last"]}
    for name, lines in files.items():
        with open(f"{scratch_dir}/{name}", "w") as out:
            out.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        rows = numbered_lines(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {(name, i): text for name, lines in files.items() for i, text in enumerate(lines, 1)}
    assert {(r.file_name, r.line_no): r.text for r in rows} == expected
    assert len({r.line_id for r in rows}) == len(rows) == len(expected)
