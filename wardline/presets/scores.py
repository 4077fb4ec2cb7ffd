"""Published score tables, available as opt-in replacements for `charlson_map` and `frailty_map`.

They have not been verified against the source papers; verify them before any clinical use.
"""

from decimal import Decimal

from wardline.functions.codes import expand_code_range


def _build_diabetes_codes(fourth_characters: str) -> str:
    return " ".join(
        category + character
        for category in expand_code_range("E10-E14")
        for character in fourth_characters
    )


# Per Charlson category: its weight (Charlson 1987), its updated weight (Quan 2011), the milder
# category that it overrides, and its ICD-10 prefixes (Quan 2005).
_CHARLSON = {
    "myocardial_infarction": (1, 0, None, "I21 I22 I252"),
    "heart_failure": (
        1,
        2,
        None,
        "I099 I110 I130 I132 I255 I420 I425-I429 I43 I50 P290",
    ),
    "peripheral_vascular": (
        1,
        0,
        None,
        "I70 I71 I731 I738 I739 I771 I790 I792 K551 K558 K559 Z958 Z959",
    ),
    "cerebrovascular": (1, 0, None, "G45 G46 H340 I60-I69"),
    "dementia": (1, 2, None, "F00-F03 F051 G30 G311"),
    "chronic_pulmonary": (1, 1, None, "I278 I279 J40-J47 J60-J67 J684 J701 J703"),
    "rheumatic": (1, 1, None, "M05 M06 M315 M32-M34 M351 M353 M360"),
    "peptic_ulcer": (1, 0, None, "K25-K28"),
    "mild_liver": (
        1,
        2,
        None,
        "B18 K700-K703 K709 K713-K715 K717 K73 K74 K760 K762-K764 K768 K769 Z944",
    ),
    "uncomplicated_diabetes": (1, 0, None, _build_diabetes_codes("01689")),
    "complicated_diabetes": (
        2,
        1,
        "uncomplicated_diabetes",
        _build_diabetes_codes("23457"),
    ),
    "paralysis": (2, 2, None, "G041 G114 G801 G802 G81 G82 G830-G834 G839"),
    "renal": (
        2,
        1,
        None,
        "I120 I131 N032-N037 N052-N057 N18 N19 N250 Z490-Z492 Z940 Z992",
    ),
    "malignancy": (
        2,
        2,
        None,
        "C00-C26 C30-C34 C37-C41 C43 C45-C58 C60-C76 C81-C85 C88 C90-C97",
    ),
    "severe_liver": (
        3,
        4,
        "mild_liver",
        "I850 I859 I864 I982 K704 K711 K721 K729 K765-K767",
    ),
    "metastasis": (6, 6, "malignancy", "C77-C80"),
    "hiv": (6, 4, None, "B20-B22 B24"),
}

# Hospital Frailty Risk Score weights, mapped to their ICD-10 categories (Gilbert 2018).
_FRAILTY = {
    "7.1": "F00",
    "4.4": "G81",
    "4.0": "G30",
    "3.7": "I69",
    "3.6": "R29",
    "3.2": "N39 F05 W19 S00",
    "3.0": "R31",
    "2.9": "B96",
    "2.7": "R41",
    "2.6": "R26 I67 R56",
    "2.5": "R40",
    "2.4": "T83 S06",
    "2.3": "S42 E87 M25 E86",
    "2.2": "R54",
    "2.1": "Z50 F03 W18",
    "2.0": "Z75 F01 S80 L03",
    "1.9": "H54 E53",
    "1.8": "Z60 G20 R55 S22 K59 N17",
    "1.7": "L89 Z22 B95",
    "1.6": "L97 R44 K26 I95 N19 A41",
    "1.5": "Z87 J96 X59 M19 G40",
    "1.4": "M81 S72 S32 E16 R94 N18",
    "1.3": "R33 R69 N28",
    "1.2": "R32 G31 Y95 S09 R45 G45",
    "1.1": "Z74 M79 W06 S01 A04 A09 J18",
    "1.0": "J69 R47 E55 Z93 R02",
    "0.9": "R63 H91 W10 W01 E05 M41",
    "0.8": "R13 Z99 U80 M80 K92 I63",
    "0.7": "N20 F10 Y84 R00 J22",
    "0.6": "Z73 R79",
    "0.5": "Z91 S51 F32 M48",
    "0.4": "E83 M15 D64 L08",
    "0.3": "R11 K52",
    "0.1": "R50",
}

PUBLISHED_SCORE_TABLES = {
    "charlson_map": [
        (prefix, category, weight, updated_weight, overrides)
        for category, (weight, updated_weight, overrides, entries) in _CHARLSON.items()
        for entry in entries.split()
        for prefix in expand_code_range(entry)
    ],
    "frailty_map": [
        (stem, Decimal(points))
        for points, stems in _FRAILTY.items()
        for stem in stems.split()
    ],
}
