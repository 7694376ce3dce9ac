"""Export files read back line by line, in several parts."""

import json
import os

import pytest
from pyspark.sql import functions as F

from autolot.operators.damage import damaged_files
from autolot.plans.export_queries import reprocess_export_files
from autolot.plans.items import kept_rows
from autolot.sources.lines import file_lines, numbered_lines
from autolot.sources.sinks import write_json_lines
from test_items import frame, item

GOOD = json.dumps({"listing_id": "1", "title": "Citroën C3 \r x"}, ensure_ascii=False)
# Made-up files: damage at either end, marks, blank lines, a lone carriage return, no line feed at the end.
FILES = {
    "whole.jsonl": [GOOD, GOOD, GOOD],
    "cut.jsonl": [GOOD, GOOD, GOOD[:20]],
    "mark.jsonl": ["\ufeff" + GOOD, GOOD],
    "mark_only_line.jsonl": ["\ufeff" + GOOD],
    "mark_and_bad.jsonl": ["\ufeff[1]", GOOD],
    "later_mark.jsonl": [GOOD, "\ufeff" + GOOD, GOOD],
    "blank.jsonl": [GOOD, "", "  ", "\r", GOOD],
    "twice.jsonl": [GOOD + GOOD, "[1]", "7", GOOD],
    "long.jsonl": [GOOD if i % 97 else "{" for i in range(1, 3000)],
}


def is_object(line):
    try:
        return not line.startswith("\ufeff") and isinstance(json.loads(line), dict)
    except ValueError:
        return False


@pytest.fixture()
def small_parts(spark):
    """Parts of 4 KB, so that long files are read by several tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "64")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("end", ["\n", ""])
def test_lines_and_damage_equal_plain_reading(spark, scratch, small_parts, end):
    for name, lines in FILES.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + end)
    named = F.substring_index("path", "/", -1)
    parts = file_lines(spark, scratch).filter(named == "long.jsonl").select("part").distinct().count()
    assert parts > 10
    read = {}
    for row in numbered_lines(spark, scratch).select(named.alias("name"), "line_no", "line").collect():
        read.setdefault(row["name"], {})[row["line_no"]] = row["line"]
    assert read == {name: dict(enumerate(lines, 1)) for name, lines in FILES.items()}

    expected = {}
    for name, lines in FILES.items():
        bad = [i for i, line in enumerate(lines, 1) if not is_object(line)]
        expected[name] = (len(lines), len(bad), bad[0] if bad else None, len(lines) in bad)
    report = damaged_files(file_lines(spark, scratch)).withColumn("path", named)
    assert {r["path"]: tuple(r)[1:] for r in report.collect()} == expected


def test_written_export_is_read_back(spark, scratch):
    rows = [item(i, run=f"2024010{1 + i % 2}_000000", lid=str(i // 2), price_tnd=float(i), title=f"é {i}") for i in range(40)]
    kept = kept_rows(frame(spark, rows))
    assert write_json_lines(kept, f"{scratch}/export") == kept.count() == 40
    files = [name for _, _, names in os.walk(f"{scratch}/export") for name in names if name.startswith("part-")]
    assert len(files) == 2
    clean, corrupt = reprocess_export_files(spark, f"{scratch}/export")
    assert corrupt.count() == 0
    assert {(r["listing_id"], r["run_id"], r["price_tnd"], r["title"]) for r in clean.collect()} == {
        (str(i // 2), "20240101_000000", float(i), f"é {i}") for i in range(0, 40, 2)}
