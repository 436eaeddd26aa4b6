"""Tests for reading and writing LAS text in tables and folders. Malformed lines are synthetic."""

import gzip
import os
from math import isnan

import pytest
from pyspark.sql.functions import expr, lit

from sondeline.operators.las_data import (
    data_lines,
    count_ingested_lines,
    parse_samples,
    rejected_lines,
)
from sondeline.operators.las_headers import (
    audit_curve_order,
    audit_headers,
    parse_header_items,
    load_by_header,
)
from sondeline.operators.view import clean_log
from sondeline.plans import inputs
from sondeline.session import tuned
from sondeline.sources.las_folder import export_logs, read_data_lines, write_las_files
from tests.builders import NOON, TWELVE_CURVE_VALUES, las_files, samples, values

EDGE_CASE_FILE = "\n".join(
    [
        "~V",
        f"1 {TWELVE_CURVE_VALUES} 0",
        "  ~ASCII x",
        f"8300 {TWELVE_CURVE_VALUES} 0",
        "# c",
        "",
        f"\t8300.5 {TWELVE_CURVE_VALUES} 0\r",
        f"8301 {TWELVE_CURVE_VALUES}",
        f"8301.5 {TWELVE_CURVE_VALUES} 0 9",
        f"8302 {TWELVE_CURVE_VALUES} 0 x",
        f"8302.5 {TWELVE_CURVE_VALUES} 1d",
        "~O",
        f"8303 {TWELVE_CURVE_VALUES} -nan",
        f"8304 {TWELVE_CURVE_VALUES} 0 # n",
    ]
)


def test_rejected_lines_leave_gaps_in_line_numbers(spark):
    lines = data_lines(las_files(spark, EDGE_CASE_FILE))
    parsed = values(parse_samples(lines), "line_no", "depth", "aldclc")
    assert [row[:2] for row in parsed] == [
        (1, 8300),
        (2, 8300.5),
        (4, 8301.5),
        (8, 8303),
    ]
    assert isnan(parsed[-1][2])
    assert values(rejected_lines(lines), "line_no", "reason", "bad_token") == [
        (3, "too_short", None),
        (5, "not_numeric", "x"),
        (6, "not_numeric", "1d"),
        (7, "too_short", "~O"),
        (9, "not_numeric", "#"),
    ]


def test_file_without_data_marker_treats_all_lines_as_data(spark):
    files = las_files(
        spark, "", "~A", f"1 {TWELVE_CURVE_VALUES} 0\r~a\r2 {TWELVE_CURVE_VALUES} 0"
    )
    counts = values(
        count_ingested_lines(files), "has_marker", "data_lines", "samples", by="file_id"
    )
    assert counts == [(False, 0, 0), (True, 0, 0), (False, 3, 2)]


def test_long_lines_and_headers_are_not_truncated(spark):
    header, line = "x\n" * 200_000, "1 " * 200_000
    files = las_files(spark, f"{header}~A\n{line}\n{line}x")
    assert values(
        count_ingested_lines(files), "data_lines", "samples", "not_numeric"
    ) == [(2, 1, 1)]


@pytest.mark.parametrize("split_bytes", ["1500", "32m"])
def test_folder_and_table_sources_return_same_lines(
    spark, awkward_dir, tmp_path, split_bytes
):
    files = inputs.las_files(spark, awkward_dir)
    write_las_files(files, f"{tmp_path}/las")
    expected = data_lines(files)
    with tuned(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = read_data_lines(spark, f"{tmp_path}/las")
    assert values(actual, *expected.columns) == values(expected, *expected.columns)


def test_mounted_folder_write_produces_only_same_part_files_as_hadoop_write(
    spark, tmp_path
):
    def read_contents(pattern: str) -> list[tuple]:
        paths = (path for path in tmp_path.glob(pattern) if path.is_file())
        return sorted((*path.parts[-3:-1], path.read_bytes()) for path in paths)

    files = las_files(spark, EDGE_CASE_FILE, "", "井\r\n")
    files = files.withColumns(
        {"well_id": lit("15/9 F+1"), "wave": expr("nullif(file_id, 2)")}
    )
    mount_key = "fs.viewfs.mounttable.deliveries.link./top"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    write_las_files(files, "viewfs://deliveries/top/store", "wave")
    write_las_files(files, f"{tmp_path}/mounted", "wave")
    assert read_contents("mounted/**/*") == read_contents("store/**/part-*")
    with pytest.raises(FileExistsError):
        write_las_files(files, f"{tmp_path}/mounted")
    assert len(read_contents("mounted/**/*")) == 3


def test_file_metadata_comes_from_filename_and_mtime(spark, tmp_path):
    (tmp_path / "rig 2").mkdir()
    paths = [tmp_path / "15-9 F+1.a.las", tmp_path / "rig 2" / "100%.LAS"]
    for path in paths:
        path.write_text(EDGE_CASE_FILE)
    paths.append(tmp_path / "packed.las.gz")
    paths[-1].write_bytes(gzip.compress(EDGE_CASE_FILE.encode()))
    for path in paths:
        os.utime(path, (NOON.timestamp(),) * 2)

    lines = read_data_lines(spark, str(tmp_path))
    files = lines.groupBy("file_id", "well_id", "delivered_at").count()
    assert values(files, "well_id", "unix_seconds(delivered_at)", "count") == [
        (well_id, NOON.timestamp(), 9) for well_id in ("100%", "15-9 F+1.a", "packed")
    ]


def test_exported_header_matches_data(spark, tmp_path):
    rows = [dict(depth=9000.5, dgrc=1 / 3), dict(depth=100), dict(well_id="v", depth=1)]
    export_logs(clean_log(samples(spark, rows)), f"{tmp_path}/las")
    [path] = tmp_path.glob("las/well=w/part-*")
    files = las_files(spark, path.read_text())

    items = dict(
        values(
            parse_header_items(files).filter("section_name = 'W'"),
            "mnemonic",
            "item_value",
        )
    )
    assert items == {
        "STRT": "100.0",
        "STOP": "9000.5",
        "STEP": "0",
        "NULL": "-999.25",
        "WELL": "w",
    }
    assert values(audit_curve_order(files), "status") == ["ok"]
    parsed = values(parse_samples(data_lines(files)), "depth", "dgrc", by="line_no")
    assert parsed == [(100, -999.25), (9000.5, 1 / 3)]


def test_folder_round_trip_preserves_long_well_id_and_bom(spark, tmp_path):
    long_id = "井" * 300
    files = las_files(
        spark,
        f"\N{BYTE ORDER MARK}1 {TWELVE_CURVE_VALUES} 0\n2 {TWELVE_CURVE_VALUES} 0",
        f"~A\n3 {TWELVE_CURVE_VALUES} 0",
    )
    write_las_files(
        files.union(files.withColumn("well_id", lit(long_id))), f"{tmp_path}/las/in"
    )
    export_logs(
        clean_log(samples(spark, [dict(well_id=long_id, depth=4)])),
        f"{tmp_path}/las/out",
    )
    parsed = parse_samples(read_data_lines(spark, f"{tmp_path}/las"))
    assert values(parsed, "depth", "line_no", "well_id") == [
        *((2, 2, well_id) for well_id in ("w", long_id)),
        *((3, 1, well_id) for well_id in ("w", long_id)),
        (4, 1, long_id),
    ]


def test_header_null_value_requires_trailing_colon(spark):
    texts = (
        f"~W\nNULL. -9999{suffix}\n~C\nDEPT.\n~A\n-9999\n-999.25"
        for suffix in ("", " :")
    )
    depths = values(
        load_by_header(las_files(spark, *texts)), "depth", by=["file_id", "line_no"]
    )
    assert depths == [-9999, None, None, -999.25]


def test_header_audit_uses_declared_curve_order_and_wrap_mode(spark):
    format_header = "~V\nWRAP. {} :\n~W\nSTRT. 10 :\nSTOP. 11 :\nWELL. {} :\n~C\nGR.\nDEPT.\n~A\n".format
    files = las_files(
        spark,
        format_header("NO", "w") + "70 10\n80 11",
        format_header("YES", "w") + "70\n10 80\n11",
        format_header("NO", "w") + "70 10\n80 10.5\n9",
        format_header("NO", "v") + "70 10\n80 11",
        format_header("NO", "w"),
        f"5 {TWELVE_CURVE_VALUES} 0",
    )
    assert values(audit_headers(files), "status", "last_depth", by="file_id") == [
        ("ok", 11),
        ("ok", 11),
        ("range_mismatch", 10.5),
        ("other_well", 11),
        ("no_samples", None),
        ("undeclared", 5),
    ]
