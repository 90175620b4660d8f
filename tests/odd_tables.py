"""Generate a complete edge-case dataset. All data, including the corrupted text, is synthetic."""

import csv
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa

from casewatch.layout import (
    CODE_LISTS,
    COMORBIDITIES,
    FORM_COLUMNS,
    MISSING_TOKENS,
    SYMPTOMS,
)
from tests import builders
from tests.builders import (
    CAPITAL,
    FAR_CITY,
    FAR_TOWN,
    GHOST_TOWN,
    HEADER,
    SUBURB,
    UNCOUNTED,
    VILLAGE,
    make_csv,
)

PLACES = [CAPITAL] * 4 + [
    SUBURB,
    VILLAGE,
    UNCOUNTED,
    FAR_CITY,
    FAR_CITY,
    FAR_TOWN,
    GHOST_TOWN,
]
MALFORMED_PLACES = [
    f"{CAPITAL}7",
    f" {SUBURB}",
    f"\u00a0{builders.SILENT_TOWN}\n",
    f"{FAR_CITY}.0",
    "11001",
    "999999",
    " ",
]
MALFORMED_DATES = [
    "2025-02-30",
    "2025-1-05",
    "2025-01-5 ",
    "05/01/2025",
    "2025-01-05\n",
    "2925-01-05",
    "1677-09-21",
]
MALFORMED_DATES += [
    "1677-09-22",
    "1950-06-01",
    "0000-00-00",
    "2025-01-05T10:00",
    "202５-01-05",
    "+025-01-05",
]
MALFORMED_DATES += ["20250105", "20251305", "31/02/2025", "\t05/01/2025"]
MALFORMED_WEEKS = [
    "202453",
    "202053",
    "202500",
    "202554",
    "2025-7",
    "2025",
    "20251",
    "2025011",
    "202501\n",
    "167752",
    "20",
]
MALFORMED_WEEKS += ["2025-07", "2024-53"]
MALFORMED_CODES = ["01", "1.0", " 1", "f", "13.0", "0", '"1"', "1,2"]
DELAYS = [
    0,
    0,
    1,
    2,
    3,
    5,
    7,
    8,
    13,
    14,
    21,
    28,
    42,
    60,
    61,
    119,
    120,
    199,
    200,
    201,
    -1,
]


def to_epi_week(day: date) -> str:
    wednesday = day + timedelta(days=3 - day.isoweekday() % 7)
    return f"{wednesday.year}{(wednesday.timetuple().tm_yday + 6) // 7:02d}"


def generate_edge_cases(
    n_cases: int, last_entry_date: date, max_age: int = 9999, seed: int = 1
) -> list[dict]:
    """Generate cases near the boundary values of every rule, with about one in twelve fields corrupted."""
    rng = random.Random(seed)
    onset_offsets = [
        0,
        27,
        120,
        200,
        260,
        365,
        730,
        (last_entry_date - date(2021, 1, 3)).days,
    ]
    cases = []
    while len(cases) < n_cases:
        onset_date = last_entry_date - timedelta(
            days=abs(rng.choice(onset_offsets) + rng.randint(-12, 12)) % max_age
        )
        entry_date = min(
            onset_date + timedelta(days=rng.choice(DELAYS)), last_entry_date
        )
        notification_date = onset_date + timedelta(days=rng.choice([0, 0, 1, 2, 5, -1]))
        residence = rng.choice(PLACES)
        row = {
            name: rng.choice(codes[:2] * 3 + codes)
            for name, codes in CODE_LISTS.items()
        }
        row |= dict.fromkeys(rng.choice([(), SYMPTOMS[2:] + COMORBIDITIES]), "2")
        row |= {
            "src_file": f"CHIKBR{notification_date.year % 100}.csv",
            "nu_ano": str(notification_date.year),
            "dt_notific": str(notification_date),
            "dt_sin_pri": str(onset_date),
            "sem_pri": rng.choice(
                [to_epi_week(onset_date)] * 9 + [onset_date.strftime("%G%V")]
            ),
            "dt_digita": str(entry_date),
            "dt_encerra": str(notification_date + timedelta(days=rng.choice(DELAYS))),
            "dt_obito": rng.choice(
                [None, None, str(onset_date + timedelta(days=rng.choice(DELAYS)))]
            ),
            "id_municip": rng.choice([residence, rng.choice(PLACES)]),
            "id_mn_resi": residence,
            "sg_uf": rng.choice([residence[:2]] * 9 + ["99"]),
            "nu_idade_n": rng.choice(
                [
                    "1000",
                    "3999",
                    "4000",
                    "4009",
                    "4010",
                    "4079",
                    "4080",
                    "4120",
                    "4121",
                    "35",
                ]
            ),
            "id_unidade": rng.choice(["1", "01", "2", "all", str(rng.randrange(300))]),
            "ano_nasc": rng.choice(["1980", "1990"]),
            "ds_obs": rng.choice([None, 'said "no",\r\nthen \\ left']),
        }
        cases += [
            {name: _corrupt_value(name, row.get(name), rng) for name in FORM_COLUMNS}
            | {"src_file": row["src_file"]}
        ]
        if rng.random() < 0.1:
            cases += [
                cases[-1],
                cases[-1]
                | {"src_file": rng.choice(["CHIKBR25.csv", "CHIKBR25 (1).csv", "007"])},
            ]
    return cases


def _corrupt_value(column: str, value: str | None, rng: random.Random) -> str | None:
    if rng.random() > 1 / 12:
        return value
    malformed = {
        "dt": MALFORMED_DATES,
        "sem": MALFORMED_WEEKS,
        "id": MALFORMED_PLACES,
    }.get(column.split("_")[0], MALFORMED_CODES)
    return rng.choice(
        [None, rng.choice(MISSING_TOKENS), rng.choice(malformed), rng.choice(malformed)]
    )


def generate_refresh_cases(cases: list[dict], last_entry_date: date) -> list[dict]:
    """Generate a refresh of the latest file with deleted, reclassified, duplicated and added cases, plus a new file."""
    latest_file = f"CHIKBR{last_entry_date.year % 100}.csv"
    existing_cases = [row for row in cases if row["src_file"] == latest_file]
    new_cases = generate_edge_cases(
        len(cases) // 10, last_entry_date + timedelta(days=42), seed=2
    )
    return [
        *existing_cases[20:],
        *(row | {"classi_fin": "5"} for row in existing_cases[10:20]),
        *existing_cases[20:25],
        *(
            row | {"src_file": latest_file if i % 2 else "CHIKBR27.csv"}
            for i, row in enumerate(new_cases)
        ),
    ]


def generate_edge_case_files(cases: list[dict]) -> pa.Table:
    """Build a table of input files whose folders together cover every run outcome."""
    header_with_remarks = [*HEADER, "DS_OBS"]
    out_of_region_cases = [builders.make_case(id_municip=FAR_CITY, id_mn_resi=None)]
    folders = [
        {
            "CHIKBR21.csv": make_csv([]),
            "CHIKBR22.csv": "\ufeff"
            + make_csv(cases[:50], header_with_remarks[::-1], quoting=csv.QUOTE_ALL),
            "CHIKBR23.csv": make_csv(cases[50:100], HEADER[:20], lineterminator="\n")
            + "\n\n2023\n"
            + "," * 30,
            "CHIKBR24.csv": make_csv(cases[100:150], header_with_remarks)
            .replace("DS_OBS", "NU_ANO")
            .rstrip(),
            "CHIKBR25.csv": make_csv(cases, header_with_remarks)
            + make_csv([builders.make_case()] * 1000).partition("\n")[2],
            "CHIKBR26.csv": make_csv(
                cases[:50], [name for name in HEADER if name != "DT_DIGITA"]
            ),
            "CHIKBR25 (1).csv": make_csv(cases[:20]),
        },
        {
            "CHIKBR24.csv": make_csv([], delimiter=";"),
            "CHIKBR23.csv": "",
            "CHIKBR25.csv": make_csv(cases[:5]),
        },
        {"CHIKBR25.csv": make_csv(cases[:5]).replace("SEM_PRI", "sem_pri")},
        {
            "chikbr25.csv": make_csv(cases[:5]),
            "CHIKBR25.csv.part": '"cut',
            "notes.txt": "nothing",
        },
        {
            "CHIKBR25.csv": make_csv(out_of_region_cases),
            "CHIKBR25 copy.csv": make_csv(out_of_region_cases),
        },
        {"CHIKBR25.csv": make_csv([])},
        {"CHIKBR25.csv": make_csv([builders.make_case(delay=119)])},
        {"CHIKBR25.csv": make_csv([builders.make_case(delay=120)])},
    ]
    files = [
        (folder_id, name, text)
        for folder_id, folder in enumerate(folders, -1)
        for name, text in folder.items()
    ]
    columns = ("file_id", "folder_id", "file_name", "csv_text")
    return pa.Table.from_pylist(
        [dict(zip(columns, (file_id, *file))) for file_id, file in enumerate(files)]
    )


def write_edge_case_tables(
    output_dir: Path, n_cases: int, last_entry_date: date, max_age: int = 9999
) -> Path:
    cases = generate_edge_cases(n_cases, last_entry_date, max_age)
    regions = {
        "Núcleo/Centro": [CAPITAL, CAPITAL, SUBURB],
        "Oeste 100%": [SUBURB, FAR_CITY, builders.SILENT_TOWN],
        "007": [VILLAGE],
        "Região " * 60: [VILLAGE],
        "": [FAR_TOWN],
        "Vazia": [builders.EMPTY_STATE_TOWN],
    }
    catalog = [
        {"regiao": name, "cod6": code}
        for name, codes in regions.items()
        for code in codes
    ]
    return builders.write_tables(
        output_dir,
        notifications=builders.case_table(cases),
        notifications_refresh=builders.case_table(
            generate_refresh_cases(cases, last_entry_date)
        ),
        yearly_files=generate_edge_case_files(cases),
        region_members=builders.MEMBERS,
        municipal_population=builders.POPULATION,
        region_catalog=pa.Table.from_pylist(catalog),
    )
