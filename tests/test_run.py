"""End-to-end tests for the pipeline and CLI, using CSV files small enough to verify by hand."""

import csv
import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_rows
from tests.visit_rows import make_feed_df, make_message
from tidyward.cli import main
from tidyward.plans.hospital import EXAM_SCHEMA
from tidyward.streaming.exams import OrphanExamBuffer
from tidyward.streaming.visits import VisitCleaner

TODAY = date(2026, 1, 1)

# Synthetic records. Parseable costs after deduplication are 100, 200, 300 and 90000, so the median is 250. After
# imputing the missing cost with the median, the IQR bounds are 50 and 450.
EXPORTS = {
    "pacientes": """﻿id_paciente,fecha_nacimiento,genero,prevision,comuna,telefono
1.0,1986-01-01, femenino ,fondo austral,velquén,56000000001.0
2.0,01/07/2015,MASCULINO,NA,,
1.0,1990-01-01,Masculino,Otro,Otra,
,1970-01-01,Femenino,,,
""",
    "consultas": """id_consulta,id_paciente,id_medico,fecha,especialidad,diagnostico_principal,costo
10.0,1,7.0,2024-03-05,CARDIOLOGÍA,"tos, ""seca""
en dos líneas",$100
11.0,1.0,7.0,6/4/2025,cardiología ,,200 aprox
12.0,2.0,8.0,31/04/2025,pediatría,fiebre,NA
13.0,2.0,8.0,2025-05-01,,fiebre,90000
14.0,99.0,8.0,2025-05-02,pediatría,fiebre,300
10.0,2.0,8.0,2025-05-03,pediatría,fiebre,5
""",
    "examenes": """id_examen,id_consulta,fecha_examen,tipo_examen,resultado,unidad,valor_referencia,laboratorio
100.0,10.0,2024-03-05,tac,210, mg/dL ,70-140,lab uno
101.0,10,2024-03-06,glucosa,230,mg/dL,<150,
102.0,14.0,2025-05-02,glucosa,220,mg/dL,70-140,lab uno
""",
    "medicamentos": """id_prescripcion,id_consulta,medicamento,dosis,frecuencia,duracion_dias,costo_unitario
500.0,11.0,corvexina,1.5 G,c/8 h,7,40
501.0,11.0,corvexina,12 gotas,,,~20
502.0,12.0,,125mcg,PRN,3,
502.0,12.0,,125mcg,PRN,3,
""",
}


def read_files(dataset_dir: Path, *columns: str) -> list[tuple]:
    """Read the given columns (default: all) of a CSV dataset as sorted string tuples, without using Spark."""
    rows = []
    for part_file in dataset_dir.glob("part-*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += [
                tuple(row[name] for name in columns or row)
                for row in csv.DictReader(file)
            ]
    return sorted(rows)


def part_files(output_dir: Path) -> dict[str, set[str]]:
    return {
        path.name: {part_file.name for part_file in path.glob("part-*")}
        for path in output_dir.glob("*/*")
    }


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("raw")
    for name, csv_text in EXPORTS.items():
        (data_dir / f"{name}.csv").write_text(csv_text, encoding="utf-8")
    return data_dir


def test_params_file_overrides_cleaning_settings(spark, raw_dir, tmp_path):
    (tmp_path / "local.toml").write_text("[cleaning]\numbral_outliers_iqr = 1000\n")
    main(
        [
            "run",
            str(raw_dir),
            str(tmp_path),
            "--stage",
            "cleaning",
            "--params",
            str(tmp_path / "local.toml"),
        ]
    )
    assert ("90000.0",) in read_files(
        tmp_path / "intermediate" / "consultas_cleaned", "costo"
    )


def test_cli_lists_shows_and_saves_queries(spark, raw_dir, tmp_path, capsys):
    main(["list"])
    assert "\nmean_by_category " in capsys.readouterr().out
    main(["query", "mean_by_category", str(raw_dir)])
    assert "Cardiología" in capsys.readouterr().out
    main(
        [
            "query",
            "extract_first_number",
            str(raw_dir),
            "--save",
            str(tmp_path / "costs"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "costs")).count() == 6


def test_cli_runs_streaming_jobs(spark, table, raw_dir, tmp_path):
    landing_dir, cleaned_dir, orphan_dir = (
        str(tmp_path / name) for name in ("landing", "cleaned", "watched")
    )
    make_feed_df(table, make_message(1, "20", "1", "9999")).write.parquet(
        f"{landing_dir}/consultas"
    )
    table(EXAM_SCHEMA, [(1, "103", "20.0", *[None] * 6)]).write.parquet(
        f"{landing_dir}/examenes"
    )
    main(
        [
            "stream",
            "clean_visits",
            f"{landing_dir}/consultas",
            cleaned_dir,
            "--history",
            str(raw_dir),
        ]
    )
    assert_rows(VisitCleaner(spark, cleaned_dir).cleaned().select("costo"), [(250.0,)])
    main(["stream", "orphan_watch", landing_dir, orphan_dir])
    assert_rows(
        OrphanExamBuffer(spark, orphan_dir).released().select("id_examen"), [("103",)]
    )


def test_cli_exits_with_error_message_for_invalid_directories(
    spark, raw_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="1"):
        main(["explore", str(tmp_path), str(tmp_path)])
    assert "pacientes.csv" in capsys.readouterr().err
    conflicting_dir = shutil.copytree(
        raw_dir, tmp_path / "reporting" / "reporte_diagnostico"
    )
    with pytest.raises(SystemExit, match="1"):
        main(["run", str(raw_dir), str(tmp_path), "--stage", "ingestion"])
    assert str(conflicting_dir) in capsys.readouterr().err
