"""A small synthetic hospital dataset covering the edge cases that the schemas allow.

It includes a hot patient and a hot stay that each hold a third of the rows, exact duplicates, ties, nulls in every
column, variable-length IDs, fractional seconds, timestamps in a daylight-saving gap, text that needs
quoting, and deliberately corrupted delivery lines.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from staycast import clinical
from staycast.sources.schemas import RAW_TABLES, Table

HOT_PATIENT, HOT_STAY = "p0", "100"

# Clocks in New York skipped from 02:00 to 03:00 a week later, on March 8.
START = datetime(2015, 3, 1, 2, 30)

EDGE_CASE_STRINGS = [
    "",
    " ",
    'say "a,b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "dot.`tick`",
    "Ünï😀",
    "～",
    "#1",
]
CATEGORIES = {
    "admission_type": [
        "URGENT",
        "EW EMER.",
        "ELECTIVE",
        "EU OBSERVATION",
        "urgent",
        "(missing)",
    ],
    "admission_location": [
        "PACU",
        "PACU ",
        "CLINIC REFERRAL",
        "EMERGENCY ROOM",
        "INFORMATION NOT AVAILABLE",
    ],
    "insurance": [
        "Medicaid",
        "Medicare",
        "medicare",
        "MEDICARE",
        "No charge",
        "Self-pay, plan agreed",
    ],
    "primary_language": ["English", "Spanish", "ENGLISH", "Other", "한국어"],
    "marital_status": ["MARRIED", "SINGLE", "single"],
    "race": ["WHITE", "BLACK, WHITE", "CAUCASIAN", "WHITE - HISPANIC", "white"],
}
VALID_NUMBERS = [
    "99.5",
    "101",
    "68",
    "24.6",
    "150",
    "72.",
    "+70",
    " 66",
    "71 ",
    "9.9",
    "36",
    "84",
    "800.5",
]
INVALID_NUMBERS = [None, ".", "", "27,4", "６８", "1e2", "70\n", "NaN", "-1", "5'9\""]
VALID_BLOOD_PRESSURES = [
    "120/70",
    "110/80",
    "131.5/84.5",
    "120.015/80",
    " 124 / 82 ",
    "201/29",
    "118/76/64",
    "90/60",
]
INVALID_BLOOD_PRESSURES = [
    None,
    ".",
    "",
    "120",
    "/70",
    "135/",
    "96/palp",
    "110-70",
    "-0.015/0",
]
CORRUPTIONS = [
    lambda line: line[: len(line) // 2],
    lambda line: "",
    lambda line: line + ",extra",
    lambda line: line.replace(",", ";"),
    lambda line: '"' + line,
    lambda line: 'x"' + line,
    lambda line: '"a"b' + line,
    lambda line: "123456789" + line,
    lambda line: "," + line.partition(",")[2],
    lambda line: '"",' + line.partition(",")[2],
    lambda line: line.replace("-03-", "-13-"),
    lambda line: line.replace(" 02:", " 24:"),
    lambda line: line + "99999999999",
]


def generate_edge_case_tables(
    seed: int = 1, num_stays: int = 330
) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    generator = _HospitalDataGenerator(seed)
    tables = generator.tables([str(i) for i in range(90, 90 + num_stays)], patients=60)
    delivery_tables = generator.tables(
        [str(i) for i in range(70 + num_stays, 120 + num_stays)], patients=66
    )
    delivery_tables["admission"] += generator.admissions(
        [HOT_STAY, "95", "95", "96", "97"], patients=66
    )
    delivery_tables["patient"] = (
        delivery_tables["patient"][55:] + generator.patients(58)[54:]
    )
    return tables | {"import_line": generator.delivery(delivery_tables)}


class _HospitalDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(
        self,
        typical_values: list,
        edge_cases: list | tuple = (None,),
        odd_share: float = 0.03,
    ):
        return self.random.choice(
            edge_cases if self.random.random() < odd_share else typical_values
        )

    def span(self, *steps: timedelta) -> timedelta:
        return self.random.choice(steps) * self.random.randint(0, 8)

    def tables(self, stay_ids: list[str], patients: int) -> dict[str, list[dict]]:
        admissions = self.admissions(stay_ids, patients)
        table_specs = {
            "service": (self.service, [0, 1, 1, 1, 1, 1, 1, 2, 2, 3]),
            "diagnoses_icd": (self.coded, range(6)),
            "procedures_icd": (self.coded, range(4)),
            "emar": (self.medication_event, range(9)),
            "drg_code": (self.billing, range(4)),
        }
        tables = {"admission": admissions, "patient": self.patients(patients - 3)}
        for name, (make_row, row_counts) in table_specs.items():
            rows = [
                self.ids(stay) | make_row(stay)
                for stay in admissions
                for _ in range(self.random.choice(row_counts))
            ]
            hot_stays = [
                stay for stay in admissions if stay["admission_id"] == HOT_STAY
            ]
            num_hot_rows = len(rows) // 2 if name in ("emar", "diagnoses_icd") else 4
            rows += [
                self.ids(stay) | make_row(stay) for stay in hot_stays * num_hot_rows
            ]
            tables[name] = rows + self.random.sample(rows, len(rows) // 20)
        tables["vital"] = [
            reading
            for stay in admissions
            for _ in range(2)
            for reading in self.visit(stay)
        ]
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def admissions(self, stay_ids: list[str], patients: int) -> list[dict]:
        rows = []
        for stay_id in stay_ids:
            admitted_at = (
                START
                + self.span(timedelta(days=30))
                + self.span(timedelta(days=1), timedelta(hours=5))
            )
            stay_length = self.span(
                timedelta(days=1),
                timedelta(hours=7, seconds=40.25),
                timedelta(hours=13),
            )
            row = {
                "admission_id": stay_id,
                "patient_id": self.pick(
                    [
                        HOT_PATIENT,
                        *(f"p{self.random.randrange(patients)}" for _ in range(2)),
                    ]
                ),
                "admission_time": self.pick([admitted_at]),
                "discharge_time": self.pick(
                    [admitted_at + stay_length],
                    [None, admitted_at - stay_length / 4],
                    0.08,
                ),
                "death_time": self.pick([None], EDGE_CASE_STRINGS, 0.3),
                **{
                    name: self.pick(values, [None, *EDGE_CASE_STRINGS], 0.02)
                    for name, values in CATEGORIES.items()
                },
            }
            if stay_id == HOT_STAY:
                row |= {
                    "patient_id": HOT_PATIENT,
                    "admission_time": START,
                    "discharge_time": START + timedelta(60),
                }
            elif rows and self.random.random() < 0.08:
                row = rows[-1] | {"admission_id": stay_id}
            rows.append(row)
        return rows

    def patients(self, count: int) -> list[dict]:
        return [
            {
                "patient_id": f"p{i}",
                "gender": (
                    self.pick(["F", "M"], [None, "f", "Female"], 0.1) if i else "F"
                ),
                "age": (
                    self.pick(list(range(20, 90)), [None, -3, 999], 0.06) if i else 50
                ),
            }
            for i in range(count)
        ]

    def ids(self, stay: dict) -> dict:
        return {
            name: self.pick([stay[name]], [None, "unknown", "p1"])
            for name in ("patient_id", "admission_id")
        }

    def service(self, _: dict) -> dict:
        return {
            "previous_service": self.pick([None], ["MED", ""], 0.2),
            "current_service": self.pick(
                ["MED", "CMED", "SURG", "ORTHO", "PSYCH"], [None, "med", ""], 0.1
            ),
        }

    def coded(self, _: dict) -> dict:
        return {
            "seq_num": self.pick(["1", "1", "2"], [None, "01", "1 "], 0.1),
            "icd_code": self.pick(
                ["0412", "0512", "0012", "17", "9904", "4513", "0611", "8154"],
                [None, "", "5"],
                0.1,
            ),
            "icd_version": self.pick(["9"], [None, "10", "09"], 0.15),
        }

    def medication_event(self, stay: dict) -> dict:
        scheduled_at = (stay["admission_time"] or START) + self.span(timedelta(hours=3))
        steps = (
            timedelta(minutes=7),
            timedelta(minutes=-4),
            timedelta(seconds=0.1),
            timedelta(seconds=-0.1),
        )
        charted_at = scheduled_at + self.span(*steps)
        return {
            "emar_id": self.pick([f"e{i}" for i in range(12)], odd_share=0.1),
            "medication": self.pick(
                [f"drug {self.random.randrange(1, 30) ** 2 // 30}"],
                [None, *EDGE_CASE_STRINGS],
                0.1,
            ),
            "event_txt": self.pick(
                list(clinical.ADMINISTERED_STATUSES),
                [None, "Not Given", "administered"],
                0.3,
            ),
            "scheduletime": self.pick([scheduled_at], odd_share=0.1),
            "chart_time": self.pick([charted_at], odd_share=0.05),
            "storetime": self.pick([charted_at + self.span(*steps)], odd_share=0.1),
        }

    def billing(self, _: dict) -> dict:
        scores = {
            name: self.pick([0, 1, 2, 3, 4], odd_share=0.25)
            for name in ("drg_severity", "drg_mortality")
        }
        return scores | {"description": self.pick(EDGE_CASE_STRINGS), "drg_code": "007"}

    def visit(self, stay: dict) -> list[dict]:
        window_start = (stay["admission_time"] or START) - timedelta(days=2)
        window_end = stay["discharge_time"] or START
        epsilon = timedelta(microseconds=1)
        charted_at = self.pick(
            [
                window_start,
                window_start - epsilon,
                window_end,
                window_end + epsilon,
                window_start + timedelta(days=2),
            ]
        )
        values = dict.fromkeys(clinical.BODY_MEASURES, (VALID_NUMBERS, INVALID_NUMBERS))
        values[clinical.BLOOD_PRESSURE] = VALID_BLOOD_PRESSURES, INVALID_BLOOD_PRESSURES
        return [
            {
                "patient_id": stay["patient_id"],
                "chartdate": charted_at,
                "seq_num": seq_num,
                "result_name": self.pick([name], [None, name.lower(), "Pulse"]),
                "result_value": self.pick(valid_values, invalid_values, 0.08),
            }
            for name, (valid_values, invalid_values) in values.items()
            for seq_num in range(self.pick([1, 1, 2], [0], 0.1))
        ]

    def delivery(self, tables: dict[str, list[dict]]) -> list[dict]:
        lines = [("Admission", 2, "1,2"), ("other/table", 1, "a,b")]
        for table in RAW_TABLES:
            csv_lines = [",".join(table.columns)]
            for row in tables[table.name]:
                csv_lines.append(
                    self.pick([str], CORRUPTIONS, 0.2)(self.csv_line(table, row))
                )
            lines += [
                (table.name, line_no, text)
                for line_no, text in enumerate(csv_lines + csv_lines[-2:], 1)
            ]
        return [
            {
                "line_id": line_id,
                "target_table": name,
                "file_name": f"{name}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for line_id, (name, line_no, text) in enumerate(lines)
        ]

    def csv_line(self, table: Table, row: dict) -> str:
        values = [row.get(name) for name in table.columns]
        time_format = self.pick(["%Y-%m-%d %H:%M:%S"], ["%Y-%m-%d"], 0.2)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=self.pick([csv.QUOTE_MINIMAL], [csv.QUOTE_ALL], 0.2)
        )
        writer.writerow(
            value.strftime(time_format) if isinstance(value, datetime) else value
            for value in values
        )
        return buffer.getvalue().removesuffix("\r\n")
