"""Tests for bronze appends, reads and compaction, using synthetic malformed lines and simulated failures."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hoplake.listings import RECORD_SCHEMA
from hoplake.paths import StorePath
from hoplake.plans import compaction
from hoplake.plans.bronze import BronzeReport, run_bronze
from hoplake.plans.compaction import run_compaction
from hoplake.plans.queries import build_bronze, rest_source_records
from hoplake.sources import file_moves, json_lines
from hoplake.sources.day_locks import DayLockedError, closed_to_appends
from hoplake.sources.json_lines import (
    append_lines,
    list_files,
    read_lines,
    read_records,
    restore_byte_order_marks,
)
from hoplake.sources.service import RecordedService
from hoplake.streaming.layers import BronzeLanding
from hoplake.streaming.replay import replay
from tests.support import assert_rows, data_files
from tests.tables import (
    batch,
    make_table_df,
    record,
    make_request_attempts,
    write_tables,
)

DAY, NEXT_DAY = date(2024, 8, 4), date(2024, 8, 5)
LINES = [
    (DAY, '{"id": "é🍺"}'),
    (DAY, ""),
    (DAY, '{"id": '),
    (DAY, '{"id": '),
    (NEXT_DAY, " \t"),
    (None, "{}"),
]


@pytest.fixture
def root(tmp_path):
    return f"{tmp_path}/a lake/bronze"


@pytest.fixture
def append(spark, root):
    def append(lines, **options):
        return append_lines(
            spark.createDataFrame(lines, "folder_date date, line_text string"),
            root,
            **options,
        )

    return append


def stored(spark, root):
    return read_lines(spark, root).select("folder_date", "line_text")


def test_append_adds_files_without_modifying_existing_files(spark, root, append):
    assert append(LINES[:1]) == 1
    [first_file] = data_files(root)
    assert first_file.startswith("year=2024/month=08/day=04/") and first_file.endswith(
        ".jsonl"
    )
    assert append(LINES) == len(LINES)
    assert Path(root, first_file).read_bytes() == '{"id": "é🍺"}\n'.encode()
    assert_rows(stored(spark, root), LINES[:1] + LINES)


@pytest.mark.parametrize("name", ["run 1", None])
def test_append_retry_is_idempotent_with_explicit_or_generated_key(
    spark, root, append, monkeypatch, name
):
    original_move_to = StorePath.move_to

    def fail_for_next_day(path, target):
        if "day=05" in str(target):
            raise OSError("store unavailable")
        original_move_to(path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError) as exc_info:
        patch.setattr(StorePath, "move_to", fail_for_next_day)
        append(LINES, once_as=name)
    name = name or exc_info.value.__notes__[0].split("'")[1]
    assert [append(LINES, once_as=name) for _ in range(2)] == [len(LINES)] * 2
    assert_rows(stored(spark, root), LINES)


def test_append_raises_on_write_error(tmp_path, append):
    (tmp_path / "a lake").write_text("a file where the folder should be")
    with pytest.raises((Py4JJavaError, PySparkException)):
        append(LINES)


def test_bronze_job_reports_counts_and_supports_synthetic_dates(spark, root):
    attempts = [
        *make_request_attempts(1, batch(*[record("same")] * 40)),
        *make_request_attempts(2, (404,)),
    ]
    report = run_bronze(
        RecordedService(make_table_df(spark, "api_attempts", attempts)),
        root,
        spread_years=(2021, 2022),
    )
    assert report == BronzeReport(records=40, requests=2, skipped_requests=1)
    assert_rows(
        read_lines(spark, root).agg(count("*"), F.min("year"), F.max("year")),
        [(40, "2021", "2022")],
    )


def test_strict_read_raises_on_malformed_line(spark, root, append):
    append(LINES[:2])
    assert_rows(
        read_records(spark, root, RECORD_SCHEMA, strict=True).select("id"), [("é🍺",)]
    )
    append(LINES)
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="MALFORMED_RECORD|FAILED_READ_FILE"
    ):
        read_records(spark, root, RECORD_SCHEMA, strict=True).collect()


def test_read_records_preserves_numeric_literals_and_returns_nulls_for_invalid_lines(
    spark, root, append
):
    expected_by_line = {
        '{"id": 1.50, "phone": {"a": [5551234567.0]}, "latitude": 1.50}': (
            "1.50",
            '{"a":[5551234567.0]}',
            1.5,
        ),
        '\ufeff{"id": -0, "phone": 1e999, "latitude": "14.3", "year": "1999"}': (
            "-0",
            "1e999",
            None,
        ),
        '{"id": "b1", "name": "n", "phone": {"a": 1,}}': (None, None, None),
        '[{"id": "a"}, {"id": "b"}]': (None, None, None),
    }
    append([(DAY, text) for text in expected_by_line])
    assert_rows(
        read_records(spark, root, RECORD_SCHEMA).select("id", "phone", "latitude"),
        expected_by_line.values(),
    )


def test_ingestion_preserves_numeric_literals(spark, root, tmp_path):
    elements = ['{"n":[12345678901234567890.5,1e999],"phone":5551234567.0}', "1E+2"]
    attempts = make_request_attempts(1, (200, f"[{', '.join(elements)}]"))
    data_dir = write_tables(tmp_path, api_attempts=attempts)
    replay(
        BronzeLanding(spark, f"{tmp_path}/job", root),
        make_table_df(spark, "api_attempts", attempts),
        "requested_at",
    )
    for lines_df in (
        build_bronze(spark, data_dir),
        rest_source_records(spark, data_dir),
        stored(spark, root),
    ):
        assert_rows(lines_df.select(lines_df.columns[-1]), zip(elements))


@pytest.mark.parametrize("arrow_has_access", [True, False])
def test_bulk_file_moves_run_on_executors_with_driver_fallback(
    spark, tmp_path, root, monkeypatch, arrow_has_access
):
    move_to, driver_moves = StorePath.move_to, []
    monkeypatch.setattr(
        StorePath,
        "move_to",
        lambda path, target: (driver_moves.append(target), move_to(path, target)),
    )
    monkeypatch.setattr(file_moves, "FEW_FILES", 0)
    # Hadoop can resolve this ViewFS mount point, but PyArrow cannot.
    target = root if arrow_has_access else "viewfs://moves/mounted/a lake/bronze"
    spark.conf.set("fs.viewfs.mounttable.moves.link./mounted", tmp_path.as_uri())
    append_lines(
        spark.createDataFrame(LINES, "folder_date date, line_text string"), target
    )
    assert_rows(stored(spark, root), LINES)
    assert all(file.endswith(".jsonl") for file in data_files(root))
    assert sum(path.name.endswith(".jsonl") for path in driver_moves) == (
        0 if arrow_has_access else 3
    )


def test_read_records_raises_on_missing_root(spark, root):
    with pytest.raises(AnalysisException):
        read_records(spark, root, RECORD_SCHEMA)
    with pytest.raises(FileNotFoundError):
        read_records(spark, root, RECORD_SCHEMA, days=(DAY, DAY))


def test_date_range_read_prunes_partitions(spark, root, append):
    days = [date(2024, 1, 1), date(2024, 12, 31), date(2025, 1, 1), date(2025, 12, 31)]
    append([(day, "{}") for day in days])
    records_df = read_records(spark, root, RECORD_SCHEMA, days=(days[1], days[2]))
    assert len(records_df.inputFiles()) == 2
    assert_rows(records_df.select("folder_date"), [(days[1],), (days[2],)])
    assert read_records(spark, root, RECORD_SCHEMA, days=(DAY, NEXT_DAY)).count() == 0


def test_compaction_rewrites_only_fragmented_partitions_before_cutoff(
    spark, root, append
):
    append(LINES)
    append(LINES)
    assert run_compaction(spark, root, before=NEXT_DAY) == [DAY]
    assert run_compaction(spark, root) == [NEXT_DAY]
    files = data_files(root)
    assert run_compaction(spark, root) == []
    assert data_files(root) == files
    assert_rows(stored(spark, root), LINES * 2)


def test_compaction_splits_large_partition_into_target_size_files(spark, root, append):
    lines = [(DAY, f"{i:09}") for i in range(3_000)]
    for start in range(5):
        append(lines[start::5])
    run_compaction(spark, root, target_bytes=10_000)
    assert [
        row.file_bytes for row in list_files(spark, root).collect()
    ] == pytest.approx([10_000] * 3, rel=0.15)
    assert_rows(stored(spark, root), lines)


@pytest.mark.parametrize("survivors", ["false", "line_text = ''", "true"])
def test_interrupted_compaction_recovers_without_data_loss_or_duplication(
    spark, root, append, monkeypatch, survivors
):
    original_overwrite_days = compaction._overwrite_days

    def fail_during_overwrite(root, target_bytes, lines_df):
        if not lines_df.filter(survivors).isEmpty():
            original_overwrite_days(root, target_bytes, lines_df.filter(survivors))
        raise OSError("stopped")

    append(LINES)
    for _ in range(2):
        append(LINES)
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(compaction, "_overwrite_days", fail_during_overwrite)
            run_compaction(spark, root)
    run_compaction(spark, root)
    assert_rows(stored(spark, root), LINES * 3)


def test_append_to_partition_under_compaction_fails_and_can_be_retried(
    spark, root, append, monkeypatch
):
    original_overwrite_days = compaction._overwrite_days

    def append_before_overwrite(*args):
        append([(NEXT_DAY, "to an open day")])
        with pytest.raises(DayLockedError):
            append([(DAY, "to a closed day")], once_as="late run")
        original_overwrite_days(*args)

    append(LINES)
    append(LINES)
    monkeypatch.setattr(compaction, "_overwrite_days", append_before_overwrite)
    run_compaction(spark, root, before=NEXT_DAY)
    append([(DAY, "to a closed day")], once_as="late run")
    assert_rows(
        stored(spark, root),
        [*LINES, *LINES, (NEXT_DAY, "to an open day"), (DAY, "to a closed day")],
    )


def test_compaction_releases_stale_lock_from_killed_run(spark, root, append):
    append(LINES)
    with closed_to_appends(StorePath(spark, root), NEXT_DAY):
        run_compaction(spark, root)
        assert append(LINES) == len(LINES)


def test_compaction_skips_partitions_with_in_progress_append(
    spark, root, append, monkeypatch
):
    def compact_before_move(*args):
        assert run_compaction(spark, root) == [NEXT_DAY]
        file_moves.move_files(*args)

    append(LINES)
    append(LINES)
    monkeypatch.setattr(json_lines, "move_files", compact_before_move)
    append([(DAY, "past its check of the locks")])
    assert run_compaction(spark, root) == [DAY]
    assert_rows(
        stored(spark, root), [*LINES, *LINES, (DAY, "past its check of the locks")]
    )


def test_compaction_preserves_byte_order_marks_at_any_position(spark, root, append):
    lines = [
        (DAY, "\ufeff{}"),
        (DAY, "\ufeff"),
        (DAY, "\ufeff\ufeffx"),
        (DAY, "\ufeffy"),
        (NEXT_DAY, "plain"),
    ]
    append(lines[:1])
    append(lines[1:])
    assert run_compaction(spark, root) == [DAY]
    lines_on_disk = [
        text
        for file in data_files(root)
        for text in Path(root, file).read_bytes().decode().splitlines()
    ]
    assert sorted(lines_on_disk) == sorted(text for _, text in lines)
    assert_rows(
        restore_byte_order_marks(read_lines(spark, root)).select(
            "folder_date", "line_text"
        ),
        lines,
    )


def test_recovery_preserves_late_file_with_same_name_in_another_partition(
    spark, root, append, monkeypatch
):
    def write_file(day, text):
        Path(
            root, f"year=2024/month=08/day={day.day:02}/landed-namesake.jsonl"
        ).write_text(f"{text}\n")

    def interrupt(*_):
        raise InterruptedError

    lines = [(DAY, "a"), (NEXT_DAY, "b")]
    append(lines)
    append(lines)
    write_file(DAY, "early")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, "_overwrite_days", interrupt)
        run_compaction(spark, root)
    write_file(NEXT_DAY, "late")
    run_compaction(spark, root)
    assert_rows(
        stored(spark, root), [*lines, *lines, (DAY, "early"), (NEXT_DAY, "late")]
    )
