"""Cleaning settings, their defaults, and support for local overrides."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from typing import Any

from tidyward.operators.repair import IMPUTATION_STRATEGIES, RepairRule
from tidyward.plans.hospital import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    PRIMARY_KEYS,
    LABEL_COLUMNS,
    UNKNOWN,
)

# Default fill values for nulls in string columns.
DEFAULT_FILL_VALUES = {
    "genero": UNKNOWN,
    "prevision": UNKNOWN,
    "especialidad": UNKNOWN,
    "diagnostico_principal": "Sin diagnóstico",
    "diagnostico_secundario": "Sin diagnóstico secundario",
    "tipo_examen": UNKNOWN,
    "laboratorio": UNKNOWN,
    "medicamento": UNKNOWN,
    "frecuencia": UNKNOWN,
}


def _group_columns_by_table(columns: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    return {
        table: [name for column_table, name in columns if column_table == table]
        for table in PRIMARY_KEYS
    }


@dataclass(frozen=True)
class Settings:
    """Cleaning settings. Field names match the config file keys. Configured columns missing from a table are skipped.

    Attributes:
        estrategia_nulos: imputation strategy for missing amounts, ``median`` or ``mean``.
        umbral_outliers_iqr: IQR multiplier that sets the outlier bounds beyond the quartiles.
        umbral_outliers_z: z-score threshold for counting outliers during exploratory profiling.
        columnas_fecha: per table, the columns parsed as dates.
        columnas_categoricas: per table, the columns that are trimmed and title-cased.
        columnas_numericas: per table, the columns parsed as amounts.
        columnas_imputacion: amount columns whose nulls are imputed.
        columnas_outliers: amount columns whose outliers are replaced.
        imputacion_categorica: per string column, the fill value for nulls.
    """

    estrategia_nulos: str = "median"
    umbral_outliers_iqr: float = 1.5
    umbral_outliers_z: float = 3.0
    columnas_fecha: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: _group_columns_by_table(DATE_COLUMNS)
    )
    columnas_categoricas: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: _group_columns_by_table(LABEL_COLUMNS)
    )
    columnas_numericas: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: _group_columns_by_table(AMOUNT_COLUMNS)
    )
    columnas_imputacion: Sequence[str] = tuple(name for _, name in AMOUNT_COLUMNS)
    columnas_outliers: Sequence[str] = ("costo", "resultado")
    imputacion_categorica: Mapping[str, str] = field(
        default_factory=DEFAULT_FILL_VALUES.copy
    )

    def __post_init__(self):
        if self.estrategia_nulos not in IMPUTATION_STRATEGIES:
            raise ValueError(
                f"unknown estrategia_nulos {self.estrategia_nulos!r}; choose from {IMPUTATION_STRATEGIES}"
            )
        for threshold in (self.umbral_outliers_iqr, self.umbral_outliers_z):
            if not isinstance(threshold, int | float) or threshold < 0:
                raise ValueError(
                    f"an outlier threshold is a number from 0 up, not {threshold!r}"
                )
        table_settings = (
            self.columnas_fecha,
            self.columnas_categoricas,
            self.columnas_numericas,
        )
        if not all(
            isinstance(setting, Mapping)
            for setting in (*table_settings, self.imputacion_categorica)
        ):
            raise ValueError(
                "dates, labels and amounts are listed per table, and fill values per column"
            )
        column_lists = (
            names for setting in table_settings for names in setting.values()
        )
        for names in (*column_lists, self.columnas_imputacion, self.columnas_outliers):
            if not isinstance(names, list | tuple):
                raise ValueError(f"columns are given as a list, not as {names!r}")

    def overlay(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with ``overrides`` applied. Mappings are merged by key; other values are replaced."""
        valid_keys = [setting.name for setting in fields(self)]
        if unknown_keys := sorted(set(overrides) - set(valid_keys)):
            raise ValueError(
                f"unknown parameters {unknown_keys}; choose from {valid_keys}"
            )
        changes = {
            name: (
                {**getattr(self, name), **value}
                if isinstance(value, Mapping)
                else value
            )
            for name, value in overrides.items()
        }
        return replace(self, **changes)

    def overlay_file(self, path: str | Path) -> Settings:
        """Return a copy with overrides from a JSON, TOML or YAML file. Keys may be nested under ``cleaning``."""
        path = Path(path)
        text = path.read_text(encoding="utf-8")
        if path.suffix in (".yml", ".yaml"):
            try:
                import yaml
            except ImportError as error:
                raise ValueError(
                    f"reading {path} needs PyYAML; JSON and TOML work without it"
                ) from error
            config = yaml.safe_load(text) or {}
        else:
            config = tomllib.loads(text) if path.suffix == ".toml" else json.loads(text)
        return self.overlay(config.get("cleaning", config))

    def repair_rule(self, column: str) -> RepairRule:
        """Return the imputation and outlier rule for an amount column."""
        return RepairRule(
            self.estrategia_nulos if column in self.columnas_imputacion else None,
            self.umbral_outliers_iqr if column in self.columnas_outliers else None,
        )


DEFAULTS = Settings()
