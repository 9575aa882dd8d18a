"""Tests for overriding default settings with local parameters."""

import pytest

from tests.compare import assert_rows
from tidyward.plans.cleaning import CleaningState
from tidyward.plans.hospital import PATIENTS
from tidyward.plans.settings import DEFAULTS

FILES = {
    "local.json": '{"estrategia_nulos": "mean", "imputacion_categorica": {"genero": "Sin género"}}',
    "local.toml": '[cleaning]\nestrategia_nulos = "mean"\nimputacion_categorica.genero = "Sin género"',
    "local.yml": "cleaning:\n  estrategia_nulos: mean\n  imputacion_categorica:\n    genero: Sin género",
}


@pytest.mark.parametrize("name", FILES)
def test_params_file_overrides_only_specified_keys(tmp_path, name):
    if name.endswith(".yml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(FILES[name], encoding="utf-8")
    settings = DEFAULTS.overlay_file(tmp_path / name)
    assert (settings.estrategia_nulos, settings.umbral_outliers_iqr) == ("mean", 1.5)
    assert settings.imputacion_categorica == {
        **DEFAULTS.imputacion_categorica,
        "genero": "Sin género",
    }
    assert DEFAULTS.imputacion_categorica["genero"] == "Desconocido"


@pytest.mark.parametrize(
    "overrides",
    [
        {"estrategia": "mean"},
        {"estrategia_nulos": "mode"},
        {"umbral_outliers_iqr": -1},
        {"umbral_outliers_iqr": "3"},
        {"columnas_outliers": "costo"},
        {"columnas_fecha": ["fecha"]},
        {"columnas_fecha": {"consultas": "fecha"}},
    ],
)
def test_invalid_overrides_are_rejected(overrides):
    with pytest.raises(ValueError):
        DEFAULTS.overlay(overrides)


def test_column_settings_accept_new_and_missing_columns(table):
    numeric_columns = {"pacientes": ["peso", "talla"]}
    settings = DEFAULTS.overlay(
        {"columnas_numericas": numeric_columns, "columnas_imputacion": ["peso"]}
    )
    df = table(
        "fila bigint, id_paciente string, peso string",
        [(0, "1", "~60"), (1, "2", None), (2, "3", "80")],
    )
    cleaned_df = CleaningState.of({"pacientes": df}, settings, [PATIENTS]).cleaned(
        PATIENTS
    )
    assert_rows(cleaned_df, [(0, "1", 60.0), (1, "2", 70.0), (2, "3", 80.0)])
