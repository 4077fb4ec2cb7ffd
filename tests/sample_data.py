"""Small input tables for tests. All patients, dates and codes are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardline.presets.scores import PUBLISHED_SCORE_TABLES
from wardline.sources.schemas import SCHEMAS

Tables = Mapping[str, list[dict]]


def write_tables(output_dir: Path, tables: Tables, part: int = 0) -> str:
    """Write one Parquet part file to each table's directory. Columns missing from a row are written as null."""
    for name, rows in tables.items():
        path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)
    return str(output_dir)


def _make_rows(table: str, values: list[tuple]) -> list[dict]:
    return [dict(zip(SCHEMAS[table].names, row)) for row in values]


# Columns: patient ID, centre, gender, birth date, hospital death date, civil registry death date, last contact date.
_TEN_PATIENTS = """
P001 angers F 1933-04-12 2018-09-21 -          2018-09-21
P002 brest  M 1934-11-03 -          -          2021-06-14
P003 nantes F 1935-07-26 -          2020-12-04 2020-12-04
P004 tours  M 1936-02-18 -          -          2021-11-30
P005 angers F 1937-09-09 2019-03-17 -          2019-03-17
P006 brest  M 1938-12-22 -          -          2021-02-08
P007 nantes F 1939-05-15 -          -          2020-08-19
P008 tours  M 1940-01-30 -          2021-07-02 2021-07-02
P009 angers F 1933-10-05 -          -          2021-12-15
P010 brest  M 1936-06-28 2020-04-11 -          2020-04-11
"""

# Columns: patient ID, hospitalisation ID, admission time, unit codes, inclusion flag, diagnosis codes.
_TEN_HOSPITALIZATIONS = """
P001 1001  2015-03-10T09:30 101     0 I25 I48
P001 1002  2018-07-04T11:15 102,103 1 J960
P002 2001  2014-06-22T08:40 104     0 E119
P002 2002  2019-01-18T13:20 103     1 J960
P003 3001  2016-02-05T10:00 101     0 I50 N18
P003 3002  2019-04-09T09:15 103     1 J960
P003 3003  2020-10-02T12:00 102,104 1
P004 4001  2015-11-14T15:00 101     0 I21
P004 4002  2018-03-03T07:50 102,105 1 I50 Z950
P005 5001  2016-08-19T11:00 104     0 C349 E785
P005 5002  2019-02-01T14:10 103     1
P006 6001  2017-05-06T09:20 101     0
P006 6002  2020-06-17T10:45 103     1
P007 7001  2020-07-22T08:30 103     1
P008 8001  2017-09-10T13:00 104     0 I693
P008 8002  2020-12-05T06:45 102,105 1 J960
P009 9001  2014-12-03T10:15 101     0
P009 9002  2017-01-26T09:00 103     1
P010 10001 2015-04-18T12:20 101     0 I48
P010 10002 2020-03-21T16:30 103     1 J960
"""

_TEN_DRUGS = {
    "P001": "C07AB07 C09AA05",
    "P002": "A10BA02",
    "P003": "C07AB07 C03CA01 C03DA01",
    "P004": "C07AB07 C09DX04 A10BK01",
    "P006": "N02BE01",
    "P008": "C10AA05 B01AF02",
    "P010": "C01BD01",
}

_WARDS = {
    "101": "Cardiologie",
    "102": "Urgences",
    "103": "Pneumologie",
    "104": "Médecine interne",
    "105": "Réanimation",
}


def ten_patients() -> Tables:
    """Return five clean clinical tables, small enough to verify results by hand, plus the published score tables."""
    patients = [
        (
            *fields[:3],
            *(None if day == "-" else date.fromisoformat(day) for day in fields[3:]),
        )
        for fields in map(str.split, _TEN_PATIENTS.strip().splitlines())
    ]
    centre_by_patient = {patient[0]: patient[1] for patient in patients}
    stays, diagnoses = [], []
    for patient_id, hosp_id, admitted_at, wards, flag, *codes in map(
        str.split, _TEN_HOSPITALIZATIONS.strip().splitlines()
    ):
        key = {
            "patient_id": patient_id,
            "centre": centre_by_patient[patient_id],
            "hosp_id": int(hosp_id),
        }
        details = {
            "hosp_admission_datetime": datetime.fromisoformat(admitted_at),
            "inclusion_flag": int(flag),
        }
        stays += [{**key, **details, "unit_code": ward} for ward in wards.split(",")]
        diagnoses += [
            {**key, "terminology_code": "CIM-10", "concept_code": code}
            for code in codes
        ]
    centres = sorted(set(centre_by_patient.values()))
    units = [
        (centre, code, f"{name} {centre}", name)
        for centre in centres
        for code, name in _WARDS.items()
    ]
    drug_mentions = [
        {"patient_id": patient_id, "code_atc": code}
        for patient_id, codes in _TEN_DRUGS.items()
        for code in codes.split()
    ]
    return {
        "patient": _make_rows("patient", patients),
        "stay": stays,
        "unit_mapping": _make_rows("unit_mapping", units),
        "document_data": diagnoses,
        "traitement": drug_mentions,
        **{
            name: _make_rows(name, rows)
            for name, rows in PUBLISHED_SCORE_TABLES.items()
        },
    }


_CENTRES = ["nord", "île d'or", "007", ""]
_UNITS = [
    ("1", "RÉA\u00a0 polyvalente", None),
    ("1", "Cardiologie", "Médecine"),
    ("2", None, "soins\tintensifs"),
    ("3", "USC", "Néonatologie"),
    ("4", "Réadaptation", ""),
    ("4", "Réadaptation", ""),
]
_TERMINOLOGIES = ["CIM-10"] * 6 + ["cim10", "CiM10", "cim-10", "CIM-10 ", "LOINC", None]
_CODES = [
    *"I21 I210 I25.1 i21 I48 I500 I50.0 Z950 Z951 I693 I694 N184 K703 K721 C349 C780 C97 C98 C7A C3 D849".split(),
    *["B20", "E785", "E119", "E112", "F001", "R2", " I48", "", None],
]
_DRUGS = [
    "C07AB07",
    "c07ab02",
    "C09AA05",
    "C09CA01",
    "C09DX04",
    "C03DA01",
    "C03CA01",
    "A10BK01",
    " C07AB07",
    "",
    None,
]
_CHARLSON = [
    ("I2", "infarction", 1, 0, None),
    ("I21", "infarction", 2, -1, None),
    ("I50", "heart_failure", 2, 2, "no_such_category"),
    ("E119", "plain_diabetes", 1, 0, None),
    ("E112", "complicated_diabetes", 2, 1, "plain_diabetes"),
    ("E112", "renal", 2, 2, None),
    ("C", "tumour", 3, 2, None),
    ("C78", "metastasis", 5, 7, "tumour"),
    ("C97", "metastasis", 5, 7, None),
    ("K70", "mild_liver", 1, 1, "infarction"),
    ("K72", "severe_liver", 4, 3, "mild_liver"),
]
_FRAILTY_TENTHS = {
    "I69": 37,
    "N18": 14,
    "F00": 71,
    "R2": 1,
    "C3": 2,
    "I500": 99,
    "Z95": 0,
    "B20": -3,
}
_DICTIONARIES = [
    ("repeated_code", '{"B.1": {"I21": "old", "": "", "I21": "new"}, "C": {}}'),
    (
        "repeated_disease",
        '{"A": {"I48": "x"}, "B": {"I21": "y"}, "A": {"I500": "\\u00e9", "I21": ""}}',
    ),
    ("cut_off", '{"A": {"I48": "x"}, "B": {"I2'),
]


def generate_edge_case_tables(num_patients: int = 120, seed: int = 1) -> Tables:
    """Generate all input tables with frequent nulls, duplicates, ties, malformed codes and boundary dates."""
    rng = random.Random(seed)
    choose = rng.choice
    choose_end = random.Random(seed + 1).choice
    tables = {name: [] for name in SCHEMAS}

    def add_row(table: str, **row) -> None:
        tables[table] += [row] * choose([1, 1, 1, 2])

    def random_date(start: datetime, day_offsets: list[int | None]) -> date | None:
        offset = choose(day_offsets)
        return None if offset is None else start.date() + timedelta(days=offset)

    def make_patient(patient_id: str, start: datetime) -> dict:
        death_offsets = [None] * 10 + [
            -2,
            -1,
            0,
            1,
            30,
            30,
            31,
            200,
            364,
            365,
            366,
            900,
        ]
        return {
            "patient_id": patient_id,
            "centre": choose([*_CENTRES, None]),
            "gender": choose(["M", "F"] * 6 + ["m", "M ", "", None]),
            "birth_date": random_date(
                start, [None, 400, 1, -365, -18262, -18263, *range(-33000, -20000, 900)]
            ),
            "internal_death_date": random_date(start, death_offsets),
            "external_death_date": random_date(start, death_offsets),
            "last_seen_date": random_date(
                start, [None, -2, -1, 0, 1, 30, 365, 366, 2000]
            ),
        }

    for patient_idx in range(num_patients):
        patient_id = "PT9E3779B97F" if patient_idx == 1 else f"P{patient_idx}"
        # Midnight to 01:00 on 2017-10-15 is a daylight saving time gap in the test time zone.
        start = choose(
            [
                datetime(2017, 10, 15, 0, 30),
                datetime(2017, 10, 15),
                datetime(2022, 2, 28, 23, 59, 59, 999999),
            ]
        )
        if patient_idx % 17:
            tables["patient"].append(make_patient(patient_id, start))
        for version in range(choose([0, 0, 1, 3])):
            update_metadata = {
                "update_id": 10 * patient_idx + version,
                "extracted_at": datetime(2025, 1, choose([1, 8])),
            }
            add_row(
                "patient_update", **update_metadata, **make_patient(patient_id, start)
            )
        for _ in range(choose([0, 2, 4, 6]) if patient_idx > 1 else 40):
            key = {
                "patient_id": patient_id,
                "hosp_id": rng.randrange(8),
                "centre": choose(_CENTRES),
            }
            flag = choose([0, 0, 0, 0, 1, 1, 1, None, 2])
            for _ in range(choose([1, 1, 2])):
                admitted_at = choose(
                    [start] * 12
                    + [start - timedelta(days=400), start + timedelta(days=3), None]
                )
                add_row(
                    "stay",
                    **key,
                    stay_id=len(tables["stay"]),
                    unit_code=choose(["1", "2", "3", "4", "01", "9", None]),
                    hosp_admission_datetime=admitted_at,
                    hosp_discharge_datetime=choose(
                        [None, start - timedelta(days=1), start + timedelta(days=9)]
                    ),
                    unit_admission_datetime=admitted_at,
                    unit_discharge_datetime=choose_end(
                        [None, *(start + timedelta(hours=h) for h in (-0.1, 0, 1, 99))]
                    ),
                    inclusion_flag=choose([flag] * 5 + [0, None]),
                )
            for _ in range(choose([0, 2, 8])):
                add_row(
                    "document_data",
                    **key
                    | choose([{}] * 12 + [{"hosp_id": None}, {"centre": "elsewhere"}]),
                    document_data_id=len(tables["document_data"]),
                    terminology_code=choose(_TERMINOLOGIES),
                    concept_code=choose(_CODES),
                    datetime=choose([start, start + timedelta(hours=1), None]),
                    numeric_value=choose([None, -1.0, 2.5, float("inf")]),
                )
        for _ in range(choose([0, 1, 4, 9])):
            start_yyyymmdd = int(
                random_date(start, [-40, -1, 0, 1, 29, 30, 364]).strftime("%Y%m%d")
            )
            add_row(
                "traitement",
                ent_id=f"E{len(tables['traitement'])}",
                patient_id=choose([patient_id] * 12 + [patient_id.lower()]),
                code_atc=choose(_DRUGS),
                dose=choose([None, [], ["5 mg", None]]),
                ent_start=choose(
                    [start_yyyymmdd] * 14
                    + [None, 0, 20170231, 20171301, 9990101, -20170101, 99991231, 2**62]
                ),
                ent_end=choose_end(
                    [start_yyyymmdd + delta for delta in (0, 1, 300, 10_000, -1)]
                    + [None, 0, 99991231, 99991231]
                ),
            )
    tables["unit_mapping"] = _make_rows(
        "unit_mapping", [(centre, *unit) for centre in _CENTRES[:3] for unit in _UNITS]
    )
    tables["charlson_map"] = _make_rows("charlson_map", _CHARLSON)
    tables["frailty_map"] = [
        {"code_stem": stem, "weight": Decimal(n) / 10}
        for stem, n in _FRAILTY_TENTHS.items()
    ]
    tables["code_dictionary"] = _make_rows("code_dictionary", _DICTIONARIES)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
