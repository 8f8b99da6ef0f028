"""Tests for the delimited file, archive and mirror readers. Corrupt inputs are synthetic."""

from io import BytesIO
from itertools import product
from types import SimpleNamespace
from zipfile import ZIP_BZIP2, ZIP_DEFLATED, ZIP_LZMA, ZIP_STORED

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coverbook.errors import CoverbookError, UnusableStorageError
from coverbook.session import get_shared_folder
from coverbook.sources import downloads, mirror, unpack
from coverbook.sources.delimited import (
    LATIN_1,
    UTF_8,
    WINDOWS_1252,
    read_csv,
    read_sheet,
)
from coverbook.task_files import to_arrow_uri
from tests.support import assert_rows, rows, make_zip

RAGGED_CSV = "a;b\n007;1\nshort\nlong;2;3\n"


@pytest.fixture
def write(tmp_path):
    def write_file(name, content):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(path)

    return write_file


def test_ragged_modes_pad_drop_or_raise(spark, write):
    path = write("ragged.csv", RAGGED_CSV)
    padded_df = read_csv(spark, path, ragged="pad")
    assert rows(padded_df) == [("007", "1"), ("long", "2"), ("short", None)]
    assert rows(read_csv(spark, path, ragged="drop").select("a")) == [("007",)]
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, path).collect()


@pytest.mark.parametrize(
    "encoding, value",
    [(UTF_8, "Saúde 😀"), (LATIN_1, "Saúde"), (WINDOWS_1252, "Saúde – “5 €”")],
)
def test_parses_quoted_text_in_each_encoding(spark, write, encoding, value):
    path = write("text.csv", f'a.b;c\n{value};"x;""y""\\"\n'.encode(encoding))
    assert rows(read_csv(spark, path, encoding)) == [(value, 'x;"y"\\')]


def test_drop_mode_also_drops_lines_with_invalid_encoding(spark, write):
    path = write("mixed.csv", b"a;b\n1;Sa\xfade\n2;Sa\xc3\xbade\n")
    assert rows(read_csv(spark, path, ragged="drop")) == [("2", "Saúde")]


def test_glob_reads_multiple_files_and_rejects_mismatched_headers(
    spark, write, tmp_path
):
    write("1.csv", "a;b\n1;2\n")
    write("2.csv", "a;b\n3;4\n")
    assert rows(read_csv(spark, f"{tmp_path}/*.csv")) == [("1", "2"), ("3", "4")]
    write("3.csv", "b;a\n6;5\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, f"{tmp_path}/*.csv").collect()


def test_read_sheet_preserves_duplicate_headers(spark, write):
    sheet = read_sheet(spark, write("sheet.csv", "Porte; x ;PORTE\n1;2;3\n"))
    assert sheet.columns == ["Porte", " x ", "PORTE"] and rows(sheet) == [
        ("1", "2", "3")
    ]


def test_large_member_is_parsed_in_parallel_with_correct_line_numbers(spark):
    text = "N;FILL\r\n" + "".join(
        f"{n};{hash(str(n)):x}{'é' * 30}\r\n" for n in range(2, 250_002)
    )
    files = spark.createDataFrame(
        [("a.zip", make_zip({"a.csv": text}))], ["url", "file_bytes"]
    )
    lines = downloads.read_archives(
        files, WINDOWS_1252, downloads.identity_mapping("n", "fill")
    )
    is_intact = (F.col("n") == F.col("line_no")) & F.col("fill").endswith("é" * 30)
    partition_counts = (
        lines.where(is_intact).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(row["count"] for row in partition_counts) == 250_000
    )


def from_storage(content):
    return unpack.open_buffered(pa.BufferReader(bytes(content)))


@pytest.mark.parametrize("opened", [BytesIO, from_storage])
@pytest.mark.parametrize("method", [ZIP_STORED, ZIP_DEFLATED, ZIP_BZIP2, ZIP_LZMA])
def test_single_byte_corruption_never_raises_or_yields_corrupt_lines(method, opened):
    valid_zip = make_zip({"a.csv": "x\n" + "1;2\n" * 50, "b.csv": "x\n1;2"}, method)
    for offset, mask in product(range(len(valid_zip)), (0x01, 0x80, 0xFF)):
        corrupt_zip = bytearray(valid_zip)
        corrupt_zip[offset] ^= mask
        blocks = list(
            unpack.archive_blocks(opened(corrupt_zip), UTF_8, first_member_only=False)
        )
        assert {line for block in blocks for line in block.get("lines", [])} <= {b"1;2"}
        if "error" in blocks[0]:
            assert len(blocks) == 1
            assert (
                unpack.archive_members(opened(corrupt_zip), UTF_8)[0]["member_no"] == 0
            )


def test_mirrored_archives_are_streamed_from_their_paths(spark, write, tmp_path):
    write("my mirror/100% é/good.zip", make_zip({"a.csv": "x\n1\n"}))
    write("my mirror/cut.zip", make_zip({"a.csv": "x\n1\n"})[:10])
    write("my mirror/index.html", "")
    files = mirror.mirrored_files(spark, f"{tmp_path}/my mirror")
    lines = downloads.read_archives(files, WINDOWS_1252, {})
    assert_rows(
        lines.select(
            F.substring_index("url", "/", -1), "line", F.col("error").isNotNull()
        ),
        [("good.zip", None, False), ("good.zip", "1", False), ("cut.zip", None, True)],
    )


def test_missing_archive_file_fails_job(spark, tmp_path):
    missing_files = [("lost.zip", None, f"file:{tmp_path}/lost.zip")]
    files = spark.createDataFrame(
        missing_files, "url string, file_bytes binary, path string"
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        downloads.read_archives(files, WINDOWS_1252, {}).collect()


def test_storage_error_is_not_treated_as_corruption():
    def raise_connection_reset(size, position):
        raise OSError("connection reset")

    file = SimpleNamespace(
        size=lambda: 100, read_at=raise_connection_reset, close=lambda: None
    )
    with pytest.raises(unpack.StorageError):
        unpack.archive_members(unpack.open_buffered(file), UTF_8)


def test_archive_exceeding_buffer_limit_yields_same_blocks(monkeypatch):
    content = make_zip({"a.csv": "x\n1\n2", "note.txt": "", "b.csv": "y\n3"})
    expected = list(
        unpack.archive_blocks(BytesIO(content), UTF_8, first_member_only=False)
    )
    monkeypatch.setattr(unpack, "_HELD_BYTES", 0)
    assert (
        list(unpack.archive_blocks(BytesIO(content), UTF_8, first_member_only=False))
        == expected
    )


def test_archives_in_one_split_are_repartitioned_by_size_without_data_loss(spark):
    def make_archive(num_lines):
        return make_zip(
            {"a.csv": "N\n" + "".join(f"{n:060d}\n" for n in range(num_lines))},
            ZIP_STORED,
        )

    sizes = {f"{number}.zip": 1000 for number in range(40)} | {"large.zip": 150_000}
    files = spark.createDataFrame(
        zip(sizes, map(make_archive, sizes.values())), ["url", "file_bytes"]
    )
    lines = downloads.read_archives(
        files.coalesce(1), UTF_8, downloads.identity_mapping("n")
    )
    assert dict(lines.groupBy("url").agg(F.count_distinct("n")).collect()) == sizes
    small_archive_lines = lines.where("url != 'large.zip'")
    assert small_archive_lines.select(F.spark_partition_id()).distinct().count() > 1


def test_hadoop_schemes_are_translated_and_unsupported_schemes_rejected(spark):
    assert to_arrow_uri("s3a://bucket/a b.zip") == "s3://bucket/a%20b.zip"
    assert to_arrow_uri("wasbs://box@account/a.zip") == "abfss://box@account/a.zip"
    with pytest.raises(UnusableStorageError):
        mirror.mirrored_files(spark, "ftp://host/mirror")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(CoverbookError):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
