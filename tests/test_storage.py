"""Test CSV I/O, stored tables and scratch space. All corrupted files are synthetic test data."""

import itertools
from datetime import date
from types import SimpleNamespace

import pytest

from starmart import scratch
from starmart.plans.dimensions import account_dimension
from starmart.session import run_concurrently
from starmart.sources import csv, files, stored
from starmart.sources.csv_records import FILE_POSITION
from starmart.sources.keyed import KeyedTable
from starmart.sources.parquet import write_parquet
from starmart.sources.raw import RawSources
from starmart.sources.stored import PartitionSpec, PartitionedTable
from tests.support import SimulatedCrash, to_multiset, stop, collect_formatted_rows

KEY_VALUE_SCHEMA = {"k": "int", "v": "string"}
TENS_PARTITION_SPEC = PartitionSpec("tens", "k DIV 10")


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "k int, v string")


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, TENS_PARTITION_SPEC)


@pytest.fixture
def cutting(spark, monkeypatch):
    """Return a session that treats every CSV file as large and splits it into 2 kB blocks."""
    monkeypatch.setattr(csv, "SMALL_FILE_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    return session


@pytest.mark.parametrize("session", ["spark", "cutting"])
def test_csv_round_trip_preserves_special_characters_empty_and_null(
    request, session, rows, tmp_path
):
    values = [
        None,
        "",
        " a ",
        "a\r\nb",
        "\r",
        "#",
        '"',
        '""',
        "\\",
        'a\\"b',
        "NA",
        "é" * 9000,
    ]
    values += ["".join(chars) for chars in itertools.product('\0",\\\n\r a#', repeat=3)]
    values += ["\uffff", "\ufeff"]
    csv.write_csv(rows(*enumerate(values)), str(tmp_path))
    df = csv.read_csv(
        request.getfixturevalue(session),
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        keep_empty=["v"],
    )
    assert to_multiset(df) == to_multiset(enumerate(values))


@pytest.mark.parametrize(
    "filler", ['a, "b" ', 'a\n7,"b"\r\n\n'], ids=["one line", "line breaks"]
)
def test_large_csv_is_split_across_tasks_and_preserves_record_order(
    cutting, tmp_path, filler
):
    records = [
        (n * 7 % 300, filler * (400 if n == 100 else n % 4 + 1)) for n in range(300)
    ]
    lines = (f'{k},"{v}"' for k, v in ((k, v.replace('"', '""')) for k, v in records))
    (tmp_path / "a.csv").write_bytes("\r\n".join(["k,v", *lines]).encode())
    actual = csv.read_csv(
        cutting, str(tmp_path / "a.csv"), KEY_VALUE_SCHEMA, placed=True
    ).collect()
    assert [
        row[:2] for row in sorted(actual, key=lambda row: row[FILE_POSITION])
    ] == records
    assert len({row[FILE_POSITION].block for row in actual}) > 5


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('v,k\n1,"\n"\n', "header"),
        ('k,v\n1,"a\n2,b\n', "MALFORMED"),
        ('k,v\n1,a"\n2,b"', "MALFORMED"),
    ],
)
def test_large_csv_with_invalid_quoting_or_header_fails(
    cutting, tmp_path, text, complaint
):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        csv.read_csv(cutting, str(tmp_path), KEY_VALUE_SCHEMA).collect()


def test_fully_quoted_csv_is_read_with_correct_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"day","flag"\r\n"2024-02-29","True"\r\n"",""\r\n')
    df = csv.read_csv(spark, str(tmp_path), {"day": "date", "flag": "boolean"})
    assert df.collect() == [(date(2024, 2, 29), True), (None, None)]
    assert csv.read_csv_inferred(spark, str(tmp_path)).dtypes == df.dtypes


def test_only_configured_null_markers_are_read_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("k,v\nn/a,NA\n1,n/a\n")
    df = csv.read_csv(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, multiline=False, null_words=["n/a"]
    )
    assert df.collect() == [(None, "NA"), (1, None)]


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("k,v\nx,a\n", "no int: x"),
        ("v,k\n1,1\n", "header"),
        ("k,v\n1,a,b\n", "MALFORMED"),
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text, complaint):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        csv.read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


@pytest.mark.parametrize("write", [csv.write_csv, write_parquet])
def test_write_does_not_overwrite_unrelated_files(rows, tmp_path, write):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(rows((1, "a")), str(path))
    assert notes.read_text() == "keep"


def test_missing_posted_at_falls_back_to_file_order(spark, tmp_path):
    (tmp_path / "accounts.csv").write_text(
        "account_id,customer_id,branch_id,account_type,open_date,status\n"
        "A2,C,B,savings,2024-01-01,dormant\n"
        "A1,C,B,savings,2024-01-01,active\n"
        "A2,C,B,savings,2024-01-01,closed\n"
        "A2,C,B,savings,2024-01-01,dormant\n"
    )
    raw = RawSources.from_csv(spark, str(tmp_path))
    assert (raw.accounts.count(), raw.accounts.distinct().count()) == (4, 3)
    dimension = collect_formatted_rows(
        account_dimension(raw), "account_sk", "account_id", "status"
    )
    assert sorted(dimension) == [(1, "A2", "dormant"), (2, "A1", "active")]
    with pytest.raises(FileNotFoundError, match="branches.csv"):
        raw.table("raw_branches")


def test_revise_rewrites_only_partitions_with_updated_or_deleted_rows(table, rows):
    table.append(rows((1, "a"), (2, "b"), (11, "c"), (21, "d")), load_no=1)
    before, snapshot = table.folders(), table.read()
    table.revise(
        snapshot.where("k > 1"), rows((2, None), (3, "e"), (11, "c")), "k", load_no=2
    )
    assert sorted(table.read().collect()) == [(1, "a"), (2, None), (3, "e"), (11, "c")]
    assert table.folders().keys() == {"0", "1"}
    assert table.folders()["1"] == before["1"]
    assert sorted(snapshot.collect()) == [(1, "a"), (2, "b"), (11, "c"), (21, "d")]


def test_small_appends_are_compacted_and_superseded_folders_cleared(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    initial_rows = [(0, str(n**5)) for n in range(2000)]
    table.append(rows(*initial_rows), load_no=0)
    (large_folder,) = table.folders()["0"]
    PartitionedTable(spark, table.path, KEY_VALUE_SCHEMA, TENS_PARTITION_SPEC).append(
        rows((1, "of another run")), load_no=1
    )
    other_run_folder = table.folders()["0"][-1]
    for load_no in (2, 3):
        table.append(rows((load_no, "a")), load_no)
    assert len(table.folders()["0"]) == 2 and large_folder in table.folders()["0"]

    assert len(table.superseded()) == 3
    table.clear_superseded()
    assert table.superseded() == [other_run_folder]
    assert to_multiset(table.read()) == to_multiset(
        [*initial_rows, (1, "of another run"), (2, "a"), (3, "a")]
    )


def test_keyed_table_preserves_base_until_compaction_threshold(spark, rows, tmp_path):
    def upsert_and_verify(keys, load_no):
        row_indices = range(3 - load_no % 3)
        pairs = [(key, f"{load_no}-{n}-{key**5}") for key in keys for n in row_indices]
        table.upsert(rows(*pairs).coalesce(1), load_no)
        expected[:] = [pair for pair in expected if pair[0] not in keys] + pairs
        assert to_multiset(table.read()) == to_multiset(expected)
        return table.layers.folders()

    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "k")
    expected = []
    base = upsert_and_verify(range(2000), 0)["base"]
    assert (
        upsert_and_verify([1, 2, 5000], 1)["base"]
        == upsert_and_verify([2, 3], 2)["base"]
        == base
    )
    lookup_keys = rows(*((key, None) for key in (0, 1, 2, 2)))
    assert to_multiset(table.read(keys_of=lookup_keys)) == to_multiset(
        pair for pair in expected if pair[0] <= 2
    )
    assert upsert_and_verify(range(500, 2500), 3).keys() == {"base"}


def test_append_is_atomic_and_idempotent(table, rows, monkeypatch):
    table.append(rows((1, "a")), load_no=1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", stop)
        table.append(rows((2, "b")), load_no=2)
    assert table.read().count() == 1
    for load_no in (2, 2, 1):
        table.append(rows((2, "b")), load_no)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_compaction_preserves_rows_and_load_history(table, rows):
    for load_no in range(3):
        table.insert_new(rows((0, "a"), (load_no, "a"), (load_no, "a")), "k", load_no)
    table.compact(max_folders=2)
    assert len(table.folders()["0"]) == 1
    assert sorted(table.read().collect()) == [(0, "a"), (1, "a"), (2, "a")]
    assert table.read_last_load().collect() == [(2, "a")]
    assert table.has_load(2) and not table.has_load(3)


def test_read_rejects_mismatched_partition_spec(spark, table, rows):
    table.append(rows((1, "a")), load_no=1)
    with pytest.raises(ValueError, match="partitioned by k DIV 10"):
        PartitionedTable(spark, table.path, KEY_VALUE_SCHEMA).read()


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    materialized = scratch.materialize(rows((1, "a")))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_files(spark, rows):
    outer_df = scratch.materialize(rows((1, "a")))
    with scratch.scratch_scope(spark):
        results = run_concurrently(
            spark, {"step": lambda: scratch.materialize(rows((2, "b")))}
        )
        paths = results["step"].inputFiles()
        assert files.exists(spark, paths[0])
    assert not files.exists(spark, paths[0])
    assert outer_df.count() == 1
