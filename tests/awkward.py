"""Edge-case source tables with hot keys, duplicates, ties, boundary values and malformed data.

All data is synthetic, including the corrupted text.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

NAN = float("nan")
PEOPLE, STAYS, STAND_IN = 120, 700, 1
START = datetime(1968, 11, 25, tzinfo=UTC)

INVALID_GENDERS = ["m", "F ", "", "Ｆ", None]
BOUNDARY_AGES = ["17", "18", "29", "30", "74", "75", "95", "95.9", "96"]
EDGE_CASE_AGES = [
    *BOUNDARY_AGES,
    " 42\t",
    "+042",
    "-1",
    "4e1",
    "٤٢",
    "",
    "99999999999",
    None,
]
EDGE_CASE_FLAGS = ["1.0", " 0", "0.9", "9", "-1", "Y", "", "  ", None]
EDGE_CASE_TIMESTAMPS = [
    "1969-02-30 00:00:00",
    "1969-01-01 24:00:00",
    "1969",
    "10:00:00",
    "1969-1-1",
    "now",
    "",
    " ",
    None,
]
TIMESTAMP_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%dT%H:%M:%SZ",
    " %Y-%m-%d %H:%M:%S.9999999 ",
    "%Y-%m-%d %H:%M:%S.5-05:30\n",
]
CATEGORIES = {
    "admission_type": ["URGENT", "ELECTIVE", "urgent", "", None],
    "insurance": ["Public", "Private", 'Other, "self"', None],
    "language": ["Veltish", "Mirové", "Mirove\u0301", "～", "\U0001f310", None],
    "marital_status": ["MARRIED", "SINGLE", None],
    "race": ["A", "B", "a", "", None],
    "admit_provider_id": ["P1", "P2", "P3", "P4", "P5", None],
}
MODELS = ["logistic_regression", "random_forest", "gbt", "", "GBT/проба=1"]
EXTRACT_CONTENTS = [
    ("patients", None),
    ("patients", ""),
    ("patients", "\ufeffsubject_id,gender,anchor_age"),
    (
        "patients",
        '\n  \r\n"anchor_age","subject_id",gender,gender\r\n40,17,F,M\r\n50,017,M\n\n61,"17 ",F,F,F\n70,,M,M',
    ),
    ("patients", "subject_id, gender,ANCHOR_AGE\n17,M,30\n"),
    ("admissions", "hadm_id,subject_id\n1,17\n"),
    (
        "admissions",
        "\ufeffnote,subject_id,hadm_id,admittime,dischtime,hospital_expire_flag\n"
        '"a, ""b"", c",17,1,2150-01-01,"2150-01-02 06:00:00",1\n'
        '"",017,"",2150-01-01 , ,0\r\n'
        "x,17 ,3\n   \nx,,4,2150-01-01,2150-01-02,0,surplus\nx,17 ,3\n"
        f'"{"long, " * 20_000}",17,5,pending,,Y',
    ),
    ("Patients", "subject_id,gender,anchor_age\n17,M,30\n"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for each source table. Timestamps span the Unix epoch to cover negative and positive values."""
    rng = random.Random(seed)

    def maybe_replace(value, alternatives: list, keep_probability: float = 0.85):
        return value if rng.random() < keep_probability else rng.choice(alternatives)

    def generate_timestamp() -> datetime:
        # Five-day steps produce frequent ties and intervals of exactly 30, 60 and 365 days.
        return START + timedelta(
            days=5 * rng.randrange(200), microseconds=rng.choice([0, 0, 0, 1, -1])
        )

    def format_with_noise(timestamp: datetime) -> str | None:
        return maybe_replace(
            timestamp.strftime(
                maybe_replace("%Y-%m-%d %H:%M:%S.%f", TIMESTAMP_FORMATS)
            ),
            EDGE_CASE_TIMESTAMPS,
            0.93,
        )

    def generate_stay() -> dict:
        admitted_at = generate_timestamp()
        los_hours = rng.choice([-120, 0, 5, 24, 120, 240, rng.randrange(400)])
        return {
            "subject_id": maybe_replace(
                maybe_replace(rng.randrange(-3, PEOPLE + 5), [None], 0.95),
                [STAND_IN],
                0.65,
            ),
            "admittime": format_with_noise(admitted_at),
            "dischtime": format_with_noise(admitted_at + timedelta(hours=los_hours)),
            "hospital_expire_flag": maybe_replace(
                str(int(rng.random() < 0.2 + los_hours / 800)), EDGE_CASE_FLAGS, 0.9
            ),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        return rng.sample(all_rows, len(all_rows))

    def generate_prediction(prediction_id: int) -> dict:
        hadm_id = maybe_replace(rng.randrange(STAYS // 2), [0, STAYS + 1], 0.8)
        label = int(hadm_id % 3 == 0)
        score = round(
            min(1.0, 0.2 * label + 0.85 * rng.random()), rng.choice([1, 2, 12])
        )
        return {
            "prediction_id": prediction_id,
            "model": maybe_replace(rng.choice(MODELS[:3]), MODELS),
            "hadm_id": hadm_id,
            "subject_id": maybe_replace(hadm_id % PEOPLE, [STAND_IN], 0.65),
            "gender": maybe_replace(
                "MF"[hadm_id % 2], ["M", "F", *INVALID_GENDERS], 0.9
            ),
            "age": maybe_replace(rng.randrange(15, 100), [None, -5]),
            "label": maybe_replace(label, [None, None, 9, 0, 1]),
            "score": maybe_replace(
                score, [None, NAN, -0.1, 1.1, 0.0, 0.5, 1.0, 0.29, 0.57, 1e-300]
            ),
            "prediction": maybe_replace(float(score > 0.7), [None, NAN, 2.0], 0.95),
            "scored_at": generate_timestamp(),
        }

    patients = [
        {
            "subject_id": subject_id,
            "gender": maybe_replace(rng.choice("MF"), INVALID_GENDERS),
            "anchor_age": maybe_replace(
                str(rng.randrange(18, 96)), EDGE_CASE_AGES, 0.7
            ),
        }
        for subject_id in [*range(-2, PEOPLE), *rng.sample(range(PEOPLE), 20)]
    ] + [
        {"subject_id": STAND_IN, "gender": gender, "anchor_age": "60"}
        for gender in "MF"
    ]
    admissions = [
        {
            "hadm_id": hadm_id,
            **generate_stay(),
            "remark": maybe_replace(None, ['said "no",\nthen left']),
        }
        | {
            name: maybe_replace(rng.choice(values[:2]), values, 0.5)
            for name, values in CATEGORIES.items()
        }
        for hadm_id in range(STAYS)
    ]
    changes = [
        {
            "change_id": change_id,
            "hadm_id": maybe_replace(rng.randrange(-20, STAYS // 3), [0], 0.8),
            "op": maybe_replace(
                "upsert", ["delete", "delete", "UPSERT", "ping", None], 0.7
            ),
            **generate_stay(),
            "changed_at": maybe_replace(generate_timestamp(), [START], 0.7),
            "received_at": generate_timestamp(),
        }
        for change_id in range(500)
    ]
    pilot_predictions = [
        generate_prediction(-i) | {"model": "pilot", "gender": "F", "label": 0}
        for i in range(1, 9)
    ]
    settings = [
        (None, None, None),
        ("gender", 0, 0.29),
        ("race", 9, NAN),
        ("language", 1, -1.0),
        ("insurance", 1, float("inf")),
        ("marital_status", 0, 0.0),
        ("Gender", 1, 0.5),
    ]
    return {
        "patients": add_duplicates(patients),
        "admissions": add_duplicates(admissions),
        "admission_changes": add_duplicates(changes),
        "predictions": add_duplicates(
            [*map(generate_prediction, range(3_000)), *pilot_predictions]
        ),
        "csv_extracts": [
            {
                "extract_id": extract_id,
                "table_name": table,
                "file_name": f"{extract_id % len(EXTRACT_CONTENTS)}.csv",
                "body": body,
            }
            for extract_id, (table, body) in enumerate(
                EXTRACT_CONTENTS + EXTRACT_CONTENTS[3:4]
            )
        ],
        "audit_settings": [
            {
                "setting_id": setting_id,
                "protected_attribute": attribute,
                "positive_label": label,
                "threshold": threshold,
            }
            for setting_id, (attribute, label, threshold) in enumerate(settings)
        ],
    }
