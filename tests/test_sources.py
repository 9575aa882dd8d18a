"""Tests for CSV round trips, row ordering, file batch parsing and versioned tables.

All file contents are synthetic, and some are deliberately malformed.
"""

import csv
import gzip
import io
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from tests.compare import assert_rows
from tidyward.operators.joins import filter_by_batch_keys
from tidyward.session import run_concurrently
from tidyward.sources import scratch, versions
from tidyward.sources.csv import read_export
from tidyward.sources.datasets import MissingDatasetError, read_dataset, write_dataset
from tidyward.sources.deliveries import ParsedFileBatch
from tidyward.sources.versions import VersionedTable


def test_csv_round_trip_preserves_special_characters(table, tmp_path):
    rng = random.Random(2)
    tokens = [*'"",,\\\n\r\t  #é\x00\x07\x1a\x85﻿ x', "NA", "\r\n", "😀"]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(1, 5)))

    rows = [(random_text(), random_text(), random_text()) for _ in range(5000)] + [
        ("x" * 100_000, None, None),
        (None, None, None),
    ]
    assert_rows(
        write_dataset(
            table("a string, b string, c string", rows), str(tmp_path), "csv"
        ),
        rows,
    )


def test_write_dataset_overwrites_and_preserves_types(spark, table, tmp_path):
    schema = 'n bigint, x double, day date, flag boolean, `año, "y"` string'
    write_dataset(
        table(schema, [(0, 0.0, None, None, "earlier")] * 20), str(tmp_path), "csv"
    )
    write_dataset(
        table(schema, [(2**63 - 1, 0.1 + 0.2, date(1, 1, 1), True, "")]),
        str(tmp_path),
        "csv",
    )
    assert read_dataset(spark, str(tmp_path)).collect() == [
        (2**63 - 1, 0.1 + 0.2, date(1, 1, 1), True, None)
    ]


def test_incomplete_dataset_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("a\n1\n")
    with pytest.raises(MissingDatasetError):
        read_dataset(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
@pytest.mark.parametrize("target", [".", "pacientes.csv"])
def test_write_dataset_does_not_overwrite_unrelated_files(
    spark, tmp_path, file_format, target
):
    (tmp_path / "pacientes.csv").write_text("id\n1\n")
    with pytest.raises(FileExistsError):
        write_dataset(spark.range(1), str(tmp_path / target), file_format)
    assert (tmp_path / "pacientes.csv").read_text() == "id\n1\n"


@pytest.fixture(params=["whole", "split"])
def either_reader(request, monkeypatch, set_option):
    """Run a test twice: with one task per file, and with every file divided into small input splits."""
    if request.param == "split":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("tidyward.sources.csv.LARGE_FILE_BYTES", 0)
        monkeypatch.setattr("tidyward.sources.lines.LINES_PER_BLOCK", 50)
        set_option("spark.sql.files.maxPartitionBytes", 5000)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reads_multiline_records_across_splits(
    spark, tmp_path, either_reader, line_end
):
    rng = random.Random(4)
    tokens = [*'"",,\n\n \\é\x00x']
    rows = [
        (str(i), *("".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in "ab"))
        for i in range(3000)
    ]
    rows[1000] = ("1000", "a note that is longer than a split\n" * 500, "x")
    with (tmp_path / "export.csv").open(
        "w", encoding="utf-8", newline=line_end
    ) as file:
        csv.writer(file, lineterminator="\n").writerows([("n", "a.b", "año"), *rows])
    export_df = read_export(spark, str(tmp_path / "export.csv"), "fila")
    assert export_df.columns == ["fila", "n", "a.b", "año"]
    expected = [tuple(cell.replace("\n", line_end) for cell in row) for row in rows]
    assert [row[1:] for row in sorted(export_df.collect())] == expected


def test_reads_mixed_line_endings_and_subdirectories(spark, tmp_path, either_reader):
    files = {
        "a [1].csv": ("\na,b\n1,x\n2,y\n", ["x", "y"]),
        "b.csv": ("a,b\r1,x\r2,y\r", ["x", "y"]),
        "c.csv": ('a,b\r\n1,x\r\n2,"u\r\nv"', ["x", "u\r\nv"]),
        "d.csv": ('a,b\n1,"x\r\ny"\r\n2,z\r\n', ["x\r\ny", "z"]),
        "day=1/part-0.csv": (
            '"a","b"\n1,"p"q,surplus\n2,"never\nclosed\n',
            ["pq", "never\nclosed"],
        ),
        "empty.csv": ("", []),
        "site=a/part-0.csv": ('a,b\n1,"\n"\n2,""\n', ["\n", None]),
        "site=b/part-0.csv": ("a,b\n1,r\n2\n", ["r", None]),
    }
    for name, (text, _) in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    rows = sorted(read_export(spark, str(tmp_path), "fila").collect())
    assert [row[1:] for row in rows] == [
        row for _, cells in files.values() for row in zip("12", cells)
    ]
    assert len({row.fila for row in rows}) == len(rows)


def test_reads_gzip_compressed_export(spark, tmp_path, either_reader):
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(b'a,b\n1,"x\ny"\n'))
    assert_rows(
        read_export(spark, str(tmp_path), "fila").select("a", "b"), [("1", "x\ny")]
    )


def test_malformed_quoting_matches_python_csv_reader(spark, tmp_path, either_reader):
    text = (
        "a,b,c\n"
        + "".join(random.Random(6).choices([*'"",,,\n\n\rxyé ', '5" tall'], k=30_000))
        + '\n"\nx"\nend'
    )
    (tmp_path / "export.csv").write_bytes(text.encode())
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    expected = [
        tuple(cell or None for cell in [*record, "", ""][:3]) for record in records
    ]
    assert [
        row[1:] for row in sorted(read_export(spark, str(tmp_path), "fila").collect())
    ] == expected


def test_unescaped_quotes_do_not_merge_rows(spark, tmp_path, either_reader):
    (tmp_path / "export.csv").write_text(
        'n,note\n1,5" tall\n2,plain\n3,6" tall\n4,"two\nlines"\n'
    )
    notes = [
        row.note for row in sorted(read_export(spark, str(tmp_path), "fila").collect())
    ]
    assert notes == ['5" tall', "plain", '6" tall', "two\nlines"]


def test_reads_export_as_strings_in_file_order(spark, tmp_path, either_reader):
    (tmp_path / "b ñ.csv").write_text(
        "id,note\n" + "".join(f"b{i},NA\n" for i in range(500))
    )
    (tmp_path / "a.csv").write_bytes(
        '﻿id,note\r\n007," two\nlines "\r\n\r\na2\r\n'.encode()
    )
    (tmp_path / "c.csv").write_text('id,note\nc,"say ""hi"""\n')
    export_df = read_export(spark, str(tmp_path), "fila")
    assert export_df.dtypes == [
        ("fila", "bigint"),
        ("id", "string"),
        ("note", "string"),
    ]
    assert export_df.select("fila").na.drop().distinct().count() == 503
    expected = [
        ("007", " two\nlines "),
        ("a2", None),
        *((f"b{i}", None) for i in range(500)),
        ("c", 'say "hi"'),
    ]
    assert export_df.orderBy("fila").drop("fila").collect() == expected


def test_file_batch_accepts_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path
):
    lines = [
        "﻿a,b,c",
        ' 1 ,"x,""y""",NA',
        "",
        '"N/A",say "hi"',
        '1,"cut off',
        '"a"b',
        "1,2,3,",
        ",,",
        "1,2,3",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "día 1+1%.csv").write_text("\n".join(lines))
    (tmp_path / "in" / "only header.csv").write_text("a,b,c\n")
    batch = ParsedFileBatch.read(spark, str(tmp_path / "in"), ["a", "b", "c"])
    records_df = batch.set_aside(str(tmp_path / "rejected")).drop("archivo")
    assert_rows(
        records_df,
        [
            (2, " 1 ", 'x,"y"', None),
            (4, None, 'say "hi"', None),
            (8, None, None, None),
            (9, *"123"),
        ],
    )
    assert_rows(
        read_dataset(spark, str(tmp_path / "rejected")),
        [("día 1+1%.csv", n, lines[n - 1]) for n in (5, 6, 7)],
    )
    assert_rows(
        batch.load_report("a"),
        [("día 1+1%.csv", 8, 1, 3, 4, 2), ("only header.csv", 0, 0, 0, 0, 0)],
    )


def test_line_numbers_are_consecutive_across_splits(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxPartitionBytes", 3000)
    set_option("spark.sql.files.openCostInBytes", 0)
    for name, size in (("large.csv", 6000), ("small.csv", 40), ("medium.csv", 900)):
        (tmp_path / name).write_text(
            "n\n" + "".join(f"{line_no}\n" for line_no in range(2, size + 2))
        )
    records_df = ParsedFileBatch.read(spark, str(tmp_path), ["n"]).records()
    assert records_df.filter("line_no = n").count() == records_df.count() == 6940


def test_file_batch_distinguishes_files_with_same_name(spark, tmp_path):
    for site in "ab":
        (tmp_path / f"site={site}").mkdir()
        (tmp_path / f"site={site}" / "part-0.csv").write_text(f"n\n{site}\n")
    records_df = ParsedFileBatch.read(spark, str(tmp_path), ["n"]).records()
    assert_rows(
        records_df, [("site=a/part-0.csv", 2, "a"), ("site=b/part-0.csv", 2, "b")]
    )


def test_long_quoted_field_is_not_truncated(table):
    line = '"' + 'a,""' * 50_000 + '",end'
    lines_df = table("archivo string, line_no bigint, linea string", [("f", 2, line)])
    assert_rows(
        ParsedFileBatch.parse(lines_df, ["a", "b"]).records(),
        [("f", 2, 'a,"' * 50_000, "end")],
    )


def test_versioned_table_upserts_by_key_and_compacts(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 3)
    store = VersionedTable(spark, str(tmp_path), ["k"])
    assert not store.exists()
    expected = {1: "first", 2: "first"}
    store.replace(table("k int, v string", expected.items()))
    for updates in ({2: "a", 3: "a"}, {3: "b"}, {4: "c"}, {1: "d"}):
        store.add(table("k int, v string", updates.items()))
        expected |= updates
        assert_rows(store.read(), expected.items())
    assert len(list(tmp_path.glob("*-snapshot"))) == 2
    assert_rows(store.read(before=2), [(1, "first"), (2, "a"), (3, "a")])
    assert [Path(version_dir).name[9:] for version_dir in store.superseded()] == [
        "0-snapshot",
        *(f"{n}-changes" for n in "123"),
    ]


def test_batch_key_filter_prunes_large_table_scan(
    spark, table, tmp_path, as_if_large, set_option
):
    set_option("spark.sql.adaptive.enabled", False)
    store = VersionedTable(
        spark, str(tmp_path), ["id"], sorted_by="id", exists_if="v >= 0"
    )
    store.replace(
        spark.range(2_000_000).selectExpr("id * 7919 % 2000000 AS id", "0 AS v")
    )
    store.add(table("id bigint, v int", [(5, 1), (6, -1)]))
    matched_df = filter_by_batch_keys(
        store.read(),
        table("id bigint", zip([4, 5, 6, None, *range(1_500_000, 1_500_300)])),
        "id",
    )
    assert sorted(matched_df.collect()) == [
        (4, 0),
        (5, 1),
        *((key, 0) for key in range(1_500_000, 1_500_300)),
    ]
    leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert (
        300
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 100_000
    )


def test_version_replay_is_idempotent(spark, table, tmp_path):
    store = VersionedTable(spark, str(tmp_path))
    for version in (0, 1, 1):
        store.add(table("k int", [(7,)]), version)
    assert_rows(store.read(), [(7,), (7,)])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path), ["id"])
    store.replace(spark.range(2))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99, "lost").isNull())
    for write in (store.replace, store.add):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert_rows(store.read(), [(0,), (1,)])
    store.add(spark.range(5, 6))
    assert_rows(store.read(), [(0,), (1,), (5,)])


def test_materialize_writes_under_scratch_root(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        scratch.get_scratch_root(spark).removeprefix("file:") in file for file in files
    )


def test_temporary_tables_drops_only_tables_created_in_context(spark, scratch_files):
    existing_df = scratch.materialize(spark.range(3))
    files_before = scratch_files()
    with pytest.raises(KeyError), scratch.temporary_tables(spark):
        run_concurrently(spark, lambda: scratch.materialize(existing_df))
        assert scratch_files() > files_before
        raise KeyError
    assert scratch_files() == files_before
    assert existing_df.count() == 3


def test_is_small_considers_all_plan_inputs(spark):
    small_df = scratch.materialize(spark.range(3))
    large_df = spark.range(10**9)
    assert scratch.is_small(small_df)
    assert not scratch.is_small(small_df.join(large_df.filter("id < 3"), "id"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)


def test_drop_materialized_deletes_only_scratch_tables(spark, tmp_path, scratch_files):
    files_before = scratch_files()
    external_df = write_dataset(spark.range(3), str(tmp_path))
    scratch.drop_materialized(scratch.materialize(external_df).union(external_df))
    assert (scratch_files(), external_df.count()) == (files_before, 3)
