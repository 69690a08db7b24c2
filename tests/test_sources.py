"""Tests for reading files, quarantining malformed lines and publishing outputs."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelgrove.plans import ingest
from reelgrove.session import session_settings
from reelgrove.sources import files
from reelgrove.sources.incremental import IncrementalTable
from reelgrove.sources.lines import RejectedInputError, read_numbered_lines
from reelgrove.sources.scratch import ScratchSlot, create_scratch_folder, scratch_scope
from reelgrove.sources.tables import create_local_df
from reelgrove.sources.versions import VersionedOutput
from tests.comparing import rows_of
from tests.helpers import Stopped, spy_on, raise_on_nth_call, write_lines


def make_page_line(url: str, category: str, first_measure: str, *label: str) -> str:
    return "\t".join(
        [url, "1", '"{""a"": 1}"', category, first_measure, *['"2"'] * 21, *label]
    )


def test_lines_are_numbered_across_files_splits_and_compression(
    spark, tmp_path, either_route
):
    plain_lines = [f"a{i}" if i % 7 else "" for i in range(3000)]
    gzip_lines = ["b1", "", "b3"]
    write_lines(tmp_path / "a.txt", plain_lines)
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress("\r\n".join(gzip_lines).encode()))
    write_lines(tmp_path / "c empty.txt", [])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = rows_of(
            read_numbered_lines(spark, str(tmp_path)).select("line_id", "line")
        )
    assert lines == list(enumerate(plain_lines + gzip_lines, 1))


def test_paths_are_read_in_the_order_given(spark, tmp_path, either_route):
    paths = [write_lines(tmp_path / name, [name]) for name in "bcaa"]
    lines = rows_of(read_numbered_lines(spark, paths).select("line_id", "line"))
    assert lines == list(enumerate("bcaa", 1))


def test_malformed_rating_lines_are_quarantined_with_line_id(spark, tmp_path):
    # Synthetic lines, some of them deliberately malformed.
    path = write_lines(
        tmp_path / "r.tsv", ["1\t2\t3\t4\textra", "1\t2", "1.0\t2\t3", "+7\t008\t 4.5"]
    )
    run = ingest.load_ratings_job(spark, path, str(tmp_path / "out"))
    loaded = rows_of(run.tables["ratings"].drop("file_name"))
    assert loaded == [(1, 1, 2, 3.0, 4), (4, 7, 8, 4.5, None)]
    assert rows_of(spark.read.parquet(run.path("quarantine")).drop("file_name")) == [
        (2, "1\t2", "too_few_fields"),
        (3, "1.0\t2\t3", "bad_user"),
    ]


def test_strict_mode_fails_on_malformed_lines_and_keeps_previous_output(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    valid_path = write_lines(tmp_path / "a", ["1\t2\t3"])
    invalid_path = write_lines(tmp_path / "b", ["1\t2\tNaN"])
    previous_run = ingest.load_ratings_job(spark, valid_path, output_dir, strict=True)
    with pytest.raises(RejectedInputError, match=r"line_id 2 \(bad_rating\)"):
        ingest.load_ratings_job(
            spark, [valid_path, invalid_path], output_dir, strict=True
        )
    assert VersionedOutput(spark, output_dir).current() == previous_run.folder


def test_catalogue_decodes_latin1_and_keeps_last_title_per_movie(spark, tmp_path):
    path = write_lines(
        tmp_path / "titles", ["1|Old|x", '01|"Caf\u00e9"|x', "2|", "1"], "latin-1"
    )
    run = ingest.load_catalogue_job(
        spark, path, str(tmp_path / "out"), encoding="ISO-8859-1"
    )
    assert rows_of(run.tables["titles"]) == [(1, '"Caf\u00e9"'), (2, "")]


def test_header_is_skipped_in_each_page_file(spark, tmp_path):
    parseable_header = make_page_line("header", "news", "1", "1")
    paths = [
        write_lines(
            tmp_path / "a" / "pages.tsv",
            [parseable_header, make_page_line('"u1"', '"a""b"', "?", '"1"')],
        ),
        write_lines(
            tmp_path / "b" / "pages.tsv",
            [parseable_header, make_page_line("u2", "?", "2.5", "0")],
        ),
    ]
    run = ingest.load_pages_job(
        spark, paths, str(tmp_path / "out"), labeled=True, strict=True
    )
    pages = run.tables["pages"].selectExpr(
        "url", "category", "measures[0]", "size(measures)", "label"
    )
    assert rows_of(pages) == [("u1", "ab", 0.0, 22, 1), ("u2", "?", 2.5, 22, 0)]


def test_upserts_are_commutative_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    log_df = spark.createDataFrame(
        [(9, 1, 1, 1.0, 50), (10, 1, 2, 1.0, 50), (11, 1, 3, 1.0, None)],
        "line_id long, user_id long, movie_id long, rating double, ts long",
    )
    updates_path = write_lines(
        tmp_path / "new.tsv", ["1\t1\t5\t50", "1\t2\t5\t49", "1\t3\t5\t0", "2\t1\t5"]
    )
    expected = [(1, 1, 5.0), (1, 2, 1.0), (1, 3, 5.0), (2, 1, 5.0)]

    def read_current_ratings(table_path: str) -> list[tuple]:
        current_df = ingest.current_ratings_table(spark, table_path).read()
        return rows_of(current_df.select("user_id", "movie_id", "rating"))

    table_path = str(tmp_path / "table")
    reverse_order_path = str(tmp_path / "reverse")
    ingest.upsert_ratings_job(spark, table_path, log=log_df)
    rows_before_failure = read_current_ratings(table_path)
    raise_on_nth_call(monkeypatch, files, "write_text", 1)
    with pytest.raises(Stopped):
        ingest.upsert_ratings_job(spark, table_path, files=updates_path)
    assert read_current_ratings(table_path) == rows_before_failure
    for _ in range(2):
        ingest.upsert_ratings_job(spark, table_path, files=updates_path)
        assert read_current_ratings(table_path) == expected

    ingest.upsert_ratings_job(spark, reverse_order_path, files=updates_path)
    ingest.upsert_ratings_job(spark, reverse_order_path, log=log_df)
    assert read_current_ratings(reverse_order_path) == expected


@pytest.mark.parametrize("merges", ["ab", "ba", "a b", "b a", "a b ab a"])
def test_upsert_breaks_timestamp_ties_independently_of_file_order(
    spark, tmp_path, merges
):
    paths = {
        "a": write_lines(tmp_path / "a", ["2\t2\t4\t9", "2\t2\t1\t9", "1\t1\t5\t50"]),
        "b": write_lines(tmp_path / "b", ["1\t1\t2\t50"]),
    }
    for names in merges.split():
        run = ingest.upsert_ratings_job(
            spark, str(tmp_path / "t"), files=[paths[n] for n in names]
        )
    assert rows_of(run.tables["current"].select("user_id", "rating")) == [
        (1, 2.0),
        (2, 1.0),
    ]


def test_incremental_table_lists_commit_markers_once_and_compacts_new_batches(
    spark, tmp_path, monkeypatch
):
    batch_df = create_local_df(spark, [(1,)], "n int")
    initial_table = IncrementalTable(spark, str(tmp_path), "n int")
    initial_table.add(batch_df, 9_999)
    initial_table.compact()
    for batch_id in range(9_999):
        (tmp_path / "batches" / "_complete" / f"v{batch_id:06d}-old").touch()

    list_calls = spy_on(monkeypatch, files, "list_names")
    table = IncrementalTable(spark, str(tmp_path), "n int")
    assert [table.add(batch_df, batch_id) for batch_id in range(9_999, 10_008)] == [
        False
    ] + [True] * 8
    assert len(list_calls) == 2
    assert table.read().count() == 9 and len(table.superseded_folders()) == 10_009


def test_scratch_slot_keeps_only_latest_table(spark):
    slot = ScratchSlot(spark, "slot")
    first_df = slot.replace(spark.range(3))
    [old_file, *_] = first_df.inputFiles()
    assert rows_of(slot.replace(first_df.filter("id > 1"))) == [(2,)]
    assert not files.exists(spark, old_file)


def test_incremental_table_skips_duplicate_batches_and_compaction_preserves_rows(
    spark, tmp_path
):
    schema = "key int, n bigint"
    table = IncrementalTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    assert rows_of(table.read()) == []
    for batch_id in [*range(10), 3, 9]:
        table.add(
            create_local_df(spark, [(0, 1), (1 + batch_id % 2, 10)], schema), batch_id
        )
    expected = [(0, 10), (1, 50), (2, 50)]
    assert rows_of(table.read()) == expected
    assert len(table.superseded_folders()) == 8
    table.compact()
    assert rows_of(table.read()) == expected
    assert len(table.superseded_folders()) == 11


def test_current_raises_when_no_version_is_published(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedOutput(spark, str(tmp_path)).current()


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    unscoped_dir = create_scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "inside")
        assert files.exists(spark, scoped_dir)
    assert files.exists(spark, unscoped_dir) and not files.exists(spark, scoped_dir)
    assert Path(scoped_dir).parent == Path(unscoped_dir).parent


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "anything")
