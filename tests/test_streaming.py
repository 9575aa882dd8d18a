"""Tests for streaming jobs under redelivery, out-of-order messages, restarts and a crash just before a batch commit."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.compare import assert_rows
from tests.visit_rows import make_raw_visits_df, make_feed_df, make_message
from tidyward.streaming.exams import OrphanExamBuffer
from tidyward.streaming.feeds import read_landing_stream
from tidyward.streaming.files import FileIngestor
from tidyward.streaming.visits import PatientTotals, QualityMonitor, VisitCleaner


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after a batch's writes, forcing a replay of that batch."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, table, tmp_path, scratch_files):
    """Return a helper that lands messages and runs a new job instance. The next call first replays that batch."""

    def land_and_process(job_class, *messages):
        make_feed_df(table, *messages).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        job = job_class(spark, str(tmp_path))
        files_before = scratch_files()
        job.start(
            read_landing_stream(spark, str(tmp_path / "landing"))
        ).awaitTermination()
        assert scratch_files() == files_before
        delete_last_commit(tmp_path)
        return job

    return land_and_process


def test_messages_are_cleaned_exactly_once_with_frozen_statistics(
    spark, table, tmp_path, deliver
):
    # The median of these costs is 20, and their IQR bounds are 0 and 40.
    history_df = make_raw_visits_df(
        table,
        *(
            make_message(i, str(i), cost=str(cost))
            for i, cost in enumerate([10, 20, 30])
        ),
    )
    patients_df = table("fila bigint, id_paciente string", [(0, "1.0"), (1, "1")])
    VisitCleaner(spark, str(tmp_path)).freeze(
        {"consultas": history_df, "pacientes": patients_df}
    )
    duplicate = make_message(1, "7", "1", "$40", " urgencia")
    deliver(
        VisitCleaner,
        duplicate,
        duplicate,
        make_message(2, None, "1"),
        make_message(3, "8", "2", "~5"),
    )
    cleaner = deliver(
        VisitCleaner,
        duplicate,
        make_message(4, "7", "1", "41"),
        make_message(5, "9", "s/n"),
    )
    cleaned_df = cleaner.cleaned().select("fila", "especialidad", "costo")
    assert_rows(cleaned_df, [(1, "Urgencia", 40.0), (4, "Desconocido", 20.0)])
    rejected_df = cleaner.rejected().select("fila", "costo", "reason")
    assert_rows(
        rejected_df,
        [(2, None, "null_key"), (3, "~5", "parent_missing"), (5, None, "no_parent_id")],
    )


def test_late_message_updates_its_utc_arrival_day(deliver, set_option):
    set_option("spark.sql.session.timeZone", "America/Santiago")
    valid_messages = [make_message(i, "1", "1", specialty=" ") for i in range(10)]
    monitor = deliver(QualityMonitor, *valid_messages[:9], make_message(10, "1", "1"))
    failures_df = monitor.results().filter("estado = 'FALLO'")
    assert_rows(
        failures_df, [(date(2025, 10, 1), "especialidad", 10, 1, 10.0, "FALLO")]
    )
    monitor = deliver(
        QualityMonitor,
        *valid_messages,
        make_message(11, "1", "1", received=datetime(2025, 10, 2, tzinfo=UTC)),
    )
    daily_df = (
        monitor.results()
        .filter("column_name = 'especialidad'")
        .select("arrival_day", "n_messages", "estado")
    )
    assert_rows(
        daily_df, [(date(2025, 10, 1), 11, "OK"), (date(2025, 10, 2), 1, "FALLO")]
    )


def test_corrections_retract_amounts_without_rounding_error(deliver, either_size):
    job = deliver(
        PatientTotals,
        make_message(1, "1", "1", "0.1"),
        make_message(2, "2", "1", "1e20"),
        make_message(5, "3", "2", "7"),
    )
    assert_rows(job.totals(), [(1, 2, 1e20, 5e19), (2, 1, 7.0, 7.0)])
    reassigned = make_message(6, "2.0", "3")
    orphaned = make_message(7, "3", "s/n")
    stale = make_message(0, "1", "4", "9")
    job = deliver(
        PatientTotals, reassigned, orphaned, stale, make_message(8, "x", "1", "5")
    )
    assert_rows(job.totals(), [(1, 1, 0.1, 0.1), (3, 1, 0.0, None)])


def test_exam_is_released_exactly_once_regardless_of_arrival_order(
    spark, table, tmp_path, either_size
):
    schema = "fila bigint, id_consulta string"

    def land_and_process(**rows_by_source):
        for name, rows in rows_by_source.items():
            table(schema, rows).write.mode("append").parquet(str(tmp_path / name))
        buffer = OrphanExamBuffer(spark, str(tmp_path))
        buffer.start(
            *(
                read_landing_stream(spark, str(tmp_path / name), schema)
                for name in rows_by_source
            )
        ).awaitTermination()
        delete_last_commit(tmp_path)
        return buffer

    buffer = land_and_process(
        exams=[(1, "1.0"), (2, "2"), (3, "3"), (4, "x")], visits=[(1, "1"), (2, None)]
    )
    assert_rows(
        buffer.exams().filter("status = 'waiting'").select("fila"), [(2,), (3,)]
    )
    land_and_process(exams=[(5, "1")], visits=[(3, "2"), (4, "2.0")])
    buffer = land_and_process(exams=[], visits=[(5, "2"), (6, "1")])
    expected_statuses = [
        (1, "released"),
        (2, "released"),
        (3, "waiting"),
        (4, "no_id"),
        (5, "released"),
    ]
    assert_rows(buffer.exams().select("fila", "status"), expected_statuses)
    assert_rows(
        buffer.released().select("fila", "id_consulta"),
        [(1, "1.0"), (2, "2"), (5, "1")],
    )


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic files; one line is deliberately truncated.
    for batch in (
        {"b.csv": 'id\n1,a\n\nNA,b\n2,"cut off\n'},
        {"a.csv": "id\n1,a\n", "c.csv": "id\n"},
    ):
        for name, text in batch.items():
            (landing_dir / name).write_text(text)
        ingestor = FileIngestor(spark, str(tmp_path))
        ingestor.start(str(landing_dir)).awaitTermination()
        delete_last_commit(tmp_path)
    assert_rows(
        ingestor.load_report.read(),
        [("a.csv", 1, 0, 0, 1, 0), ("b.csv", 4, 1, 1, 2, 1), ("c.csv", *[0] * 5)],
    )
    assert_rows(
        ingestor.records.read().select("archivo", "line_no"),
        [("a.csv", 2), ("b.csv", 2), ("b.csv", 4)],
    )
    assert_rows(ingestor.rejected.read(), [("b.csv", 5, '2,"cut off')])
