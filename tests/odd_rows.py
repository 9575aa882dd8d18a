"""Edge-case rows for every table, excluding the row order column. All are synthetic and deliberately malformed."""

from datetime import UTC, datetime

LONG_NOTE = 'nota: "tos", fiebre\\\r\nsigue\n#2; ' + "l'évolution (lenta) " * 700
LATE_TIMESTAMP = datetime(2025, 12, 31, 23, 59, 59, tzinfo=UTC)
PRE_EPOCH_TIMESTAMP = datetime(1969, 12, 31, 23, 0, tzinfo=UTC)

EDGE_CASE_ROWS = {
    "pacientes": [
        (
            "900001.0",
            "2008-01-10",
            " fEMENINO\xa0",
            "caja d'orvelle",
            "VelquÃ©n",
            "+56 012345678",
        ),
        (
            "900001.0",
            "2008-01-10",
            " fEMENINO\xa0",
            "caja d'orvelle",
            "VelquÃ©n",
            "+56 012345678",
        ),
        ("900001.0", None, "Masculino", None, None, None),
        (" 0900001 ", "1/1/1906", "", "\x07", "", "012345678.0"),
        (
            "9000\x0702",
            "0001-01-01",
            None,
            "espe\x9dcialidad",
            "a.b`c",
            "56012345678.0.0",
        ),
        ("9.00003e5", "1582-10-10", "NA", "Especialidad", "　", "5.6e10"),
        ("9223372036854775807", "29/02/2100", "\t", "plan 2.5", None, " "),
        ("", "31/12/9999", None, None, None, ""),
        (None, None, None, None, None, None),
        (None, None, None, None, None, None),
    ],
    "consultas": [
        (
            "800001.0",
            "900001",
            "7.5",
            "2024-2-29",
            "urg\x9dencia",
            LONG_NOTE,
            LONG_NOTE,
            "$ 1e3 APROX",
        ),
        ("800001", "900002", "-1.0", "5/3/2025", "", "", "\x00", "~-5"),
        ("8000\x0702", "900003.0", "", " 2024-01-01", "\x07", "NA", "null", "1e999"),
        ("800003", "9000\x0702", None, "2024-01-01\n", None, None, None, "-0"),
        (
            "800004",
            "9223372036854775807",
            None,
            "0000-01-01",
            "a.b",
            '"',
            ",",
            "ap$rox.5",
        ),
        ("800005", "9223372036854775808", None, None, "Urgencia", None, None, "12."),
        ("T-1\x07", "900001", None, None, None, None, None, "nan"),
        ("T-1\x08", "900001", None, None, None, None, None, "nan"),
        ("", "900001", None, None, None, None, None, ""),
        (None, None, None, None, None, None, None, None),
    ],
    "examenes": [
        (
            "700001",
            "800001",
            "2024-03-01",
            " tac\t",
            "201",
            " mg/dL\xa0",
            " 35 - 90 ",
            "LAB VELQUÃ\x89N",
        ),
        ("700002", "800001.00", None, "tac\x07", None, "", "-4-4", ""),
        ("700003", "800002", None, "tac cerebral", "<7", None, "1e2-.5-9", None),
        ("700004", "8000\x0702", None, "solo nulos", None, None, "5-", None),
        ("700005", "800003", None, "", "0", None, "", None),
        ("", "800004", None, None, "1e15", None, "1\x07-2", None),
        (None, None, None, None, None, None, None, None),
    ],
    "medicamentos": [
        ("600001", "800001", "", "1.5\xa0G", "", "0", "0.1"),
        ("600002", "800001", None, "1.2.3mg", None, "366", "$"),
        ("600003", "800002", "x", "12 gotas", "PRN\x07", None, "-900000"),
        ("600004", "800005", "x", "5.ML", None, "1,5", None),
        ("600005", "x", None, "5\x07mg", None, None, None),
        (None, None, None, None, None, None, None),
    ],
    "consultas_nuevas": [
        (
            LATE_TIMESTAMP,
            "800001",
            "900003",
            None,
            None,
            "Nueva",
            LONG_NOTE,
            None,
            "1e12",
        ),
        (
            PRE_EPOCH_TIMESTAMP,
            " 800001.0",
            "900002",
            None,
            None,
            "\x07",
            None,
            None,
            "7",
        ),
        (LATE_TIMESTAMP, "800003", "900001", None, None, None, None, None, None),
        (LATE_TIMESTAMP, "800004", "s/n", None, None, None, None, None, "5"),
        (LATE_TIMESTAMP, "s/n", "900001", None, None, "", None, None, "5"),
        (LATE_TIMESTAMP, None, None, None, None, None, None, None, None),
    ],
    "medicamentos_csv": [
        ("_solo cabecera+1%.csv", "﻿id_prescripcion,id_consulta"),
        ("año/2:b.csv", ""),
        ("año/2:b.csv", '500001, 2 ,"a,""b""",NA,"N/A",x"y,"$1"'),
        ("año/2:b.csv", "500001.0,1e999,a\rb"),
        ("año/2:b.csv", ""),
        ("año/2:b.csv", " "),
        ("año/2:b.csv", ",,,,,,"),
        ("año/2:b.csv", ",,,,,,,"),
        ("año/2:b.csv", '600001,"a"b'),
        ("año/2:b.csv", '600001,""""'),
    ],
}
