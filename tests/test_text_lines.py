"""Numbered lines of text files. The lines are made up."""

from __future__ import annotations

from eventlens.sources.text import read_lines


def test_lines_are_numbered_over_files_and_splits(spark, tmp_path):
    """No file ends with a newline; small splits cut them in the middle."""
    texts = {"b.txt": "x\r\n\n  é \nlast of b", "a.txt": "\n".join(f"line {i}" for i in range(5000)), "c.txt": "only one"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [line for name in sorted(texts) for line in texts[name].split("\n")]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "7000b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = read_lines(spark, str(tmp_path)).collect()
            assert [r.line for r in sorted(found, key=lambda r: r.pos)] == expected
            assert sorted(r.pos for r in found) == list(range(len(expected)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
