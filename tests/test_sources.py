import csv
import io
import random
from datetime import datetime
from types import SimpleNamespace

import pytest

from riskframe.session import in_parallel
from riskframe.sources import launch_files, schemas, storage, tables
from tests.support import assert_rows_equal, make_df, write_parquet

HEADER = ",Company Name,Location,Datum,Detail,Status Rocket, Rocket,Status Mission"
EDGE_CASE_TOKENS = [
    "",
    " ",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "#",
    "NA",
    "null",
    "\\N",
    "é",
    "\U0001f6f0",
    "x",
]


def generate_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randrange(4)))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(5)
    schema = schemas.columns(
        id="bigint", a="string", time="timestamp", number="double", b="string"
    )
    texts = [
        rng.choice([None, generate_edge_case_text(rng), generate_edge_case_text(rng)])
        for _ in range(2101)
    ]
    rows = [
        (n, texts[n], datetime(1 + n, 3, 8, 2, 30, 0, n), rng.random(), texts[n + 1])
        for n in range(2100)
    ]
    path = tmp_path / "table.csv"
    tables.write_table(make_df(spark, rows[:1], schema), path)
    assert_rows_equal(
        tables.write_table(make_df(spark, rows, schema), path), rows, tolerance=0
    )
    assert_rows_equal(
        tables.read_table(spark, path, schemas.columns(b="string", id="bigint")),
        [(r[4], r[0]) for r in rows],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_is_read_by_column_name(spark, tmp_path, line_end):
    path = tmp_path / "table.csv"
    schema = schemas.columns(rate="double", id="bigint")
    path.write_bytes(
        line_end.join(["\ufeffid,note,rate", '1,"a,b",0.5', "2,,", ""]).encode()
    )
    assert_rows_equal(tables.read_table(spark, path, schema), [(0.5, 1), (None, 2)])


def test_csv_type_mismatch_raises_error(spark, tmp_path):
    (tmp_path / "table.csv").write_text("rate\nhigh\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        tables.read_table(
            spark, tmp_path / "table.csv", schemas.columns(rate="double")
        ).collect()


@pytest.mark.parametrize("name", ["table.csv", "table"])
def test_missing_table_or_column_raises_descriptive_error(spark, tmp_path, name):
    path = tmp_path / name
    read_schema = schemas.columns(id="bigint", note="string")
    with pytest.raises(FileNotFoundError, match=name):
        tables.read_table(spark, path, read_schema)
    tables.write_table(spark.range(1), path)
    with pytest.raises(ValueError, match="note"):
        tables.read_table(spark, path, read_schema)
    assert_rows_equal(
        tables.read_table(spark, path, read_schema, required=["id"]), [(0, None)]
    )
    (path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="unfinished"):
        tables.read_table(spark, path, read_schema, required=["id"])


def test_write_table_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            tables.write_table(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_first_readable_table_is_used(spark, tmp_path):
    schema = schemas.columns(id="bigint")
    # Synthetic test data: a file that is not valid Parquet.
    (tmp_path / "broken").write_text("not a table")
    paths = [
        tmp_path / "absent",
        tmp_path / "broken",
        write_parquet(tmp_path / "good", [(7,)], schema),
    ]
    assert_rows_equal(tables.read_first_table(spark, paths, schema), [(7,)])
    with pytest.raises(FileNotFoundError):
        tables.read_first_table(spark, paths[:2], schema)


def test_staged_tables_are_written_to_shared_folder(spark):
    staged_df = tables.stage(spark.range(3))
    shared_folder = storage.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_folder in file for file in staged_df.inputFiles())
    assert (
        tables.stage(staged_df) is staged_df and tables.staged_row_count(staged_df) == 3
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def parse_expected_rows(file_id: int, content: bytes) -> list[tuple]:
    buffer = io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
    header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    columns = [name.strip().lower().replace(" ", "_") for name in header]
    rows = []
    for row_number, record in enumerate(records, 1):
        fields = {
            name: value
            for name, value in zip(columns, record)
            if value not in launch_files.MISSING_TOKENS
        }
        launch_id = int(record[0]) if record[0].isdigit() else None
        rows.append(
            (file_id, row_number, launch_id, *map(fields.get, schemas.RAW_FIELDS))
        )
    return rows


def generate_random_csv(rng: random.Random) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
    columns = [
        rng.choice([name, f"{name.upper()} "])
        for name in rng.sample(HEADER.split(",")[1:], 6)
    ]
    writer.writerow(["", *rng.choice([[], ["Unnamed: 0"]]), *columns])
    for launch_id in range(rng.randrange(20)):
        fields = [generate_edge_case_text(rng) for _ in range(rng.randrange(11))]
        writer.writerow([rng.choice([launch_id, "", "x", "1.5"]), *fields])
        buffer.write(rng.choice(["", "", "\n", "\r\n"]))
    return buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))


def test_parse_deliveries_matches_python_csv_reader(spark):
    rng = random.Random(7)
    # Synthetic test data: invalid UTF-8, unescaped and unclosed quotes, and files without records.
    edge_cases = [
        b"1,a\xff\xe2\x82b\xf0,\xc3",
        b'2,5" pipe,"a"b,c',
        b'3,"open,\n4,x',
        b'5,"' + b'x""' * 40000 + b'"',
    ]
    contents = [
        b"",
        b"\n\n",
        b"\xef\xbb\xbf",
        *(f"\n{HEADER}\n".encode() + record for record in [b"", *edge_cases]),
    ]
    contents += [generate_random_csv(rng) for _ in range(60)]
    files = [
        (n, f"{n}.csv", datetime(2021, 1, 1), content)
        for n, content in enumerate(contents)
    ]
    parsed_df = launch_files.parse_deliveries(
        make_df(spark, files, schemas.LAUNCH_FILES)
    ).drop("landed_at")
    assert_rows_equal(
        parsed_df,
        [
            row
            for n, content in enumerate(contents)
            for row in parse_expected_rows(n, content)
        ],
    )


def test_read_raw_log_normalizes_exported_column_names(spark, tmp_path):
    path = tmp_path / "export.csv"
    # Synthetic test data: the second record contains an invalid UTF-8 byte.
    path.write_bytes(
        f',Unnamed: 0{HEADER}\n4,4,Acme,"Pad, Land",NA,"a ""b""\nc",,"1,5 ",x\n5,5,'.encode()
        + b"\xff"
    )
    assert_rows_equal(
        launch_files.read_raw_log(spark, path),
        [
            (4, "Acme", "Pad, Land", None, 'a "b"\nc', None, "1,5 ", "x"),
            (5, "\ufffd", *[None] * 6),
        ],
    )


VERSIONED_SCHEMA = schemas.columns(key="string", version="int", value="string")


def test_csv_without_multiline_records_is_split_into_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    records = (
        f'{launch_id},Acme,"Pad, Land",soon,"a ""b""",Active,,Success'
        for launch_id in range(2000)
    )
    (tmp_path / "log.csv").write_text("\n".join([HEADER, *records]))
    unsplit_df, split_df = (
        launch_files.read_csv_log(session, tmp_path / "log.csv", splittable)
        for splittable in (False, True)
    )
    assert (
        unsplit_df.rdd.getNumPartitions() == 1 and split_df.rdd.getNumPartitions() > 4
    )
    assert sorted(split_df.collect()) == sorted(unsplit_df.collect())


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    outer_df = tables.stage(spark.range(3))
    with storage.scratch_scope(spark):
        scoped_dfs = in_parallel(
            spark, [lambda: tables.stage(outer_df.filter("id > 0"))] * 2
        )
        files = [df.inputFiles()[0] for df in scoped_dfs]
        assert all(storage.exists(spark, file) for file in files)
    assert (
        not any(storage.exists(spark, file) for file in files) and outer_df.count() == 3
    )
