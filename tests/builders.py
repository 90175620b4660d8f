"""Builders for small test inputs. All locations, cases and corrupt files are synthetic."""

import csv
import io
import zipfile
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casewatch.layout import CASE_SCHEMA, LISTED_COLUMNS

CAPITAL = "110010"
SUBURB = "120020"
VILLAGE = "120030"
SILENT_TOWN = "120040"
SILENT_SPRING = "120050"
UNCOUNTED = "130060"
FAR_CITY = "210010"
FAR_TOWN = "210020"
GHOST_TOWN = "220030"
EMPTY_STATE_TOWN = "230040"

_PLACES = [
    (CAPITAL, "Capital", "AA", 300_000),
    (SUBURB, "São Brás d'Oeste", "BB", 50_000),
    (VILLAGE, "Vila Nova", "BB", 2_000),
    (SILENT_TOWN, "Vila Queda", "BB", 2_000),
    (SILENT_SPRING, "Água Parada", "BB", 0),
    (UNCOUNTED, "Sem Censo", "CC", None),
    (FAR_CITY, "Porto Longe", "DD", 900_000),
    (FAR_TOWN, "Vila Nova", "DD", 9_000),
    (GHOST_TOWN, "Ermo", "EE", 0),
    (EMPTY_STATE_TOWN, 'Sítio "Calmo", o Velho', "FF", 500),
]
MEMBERS = pa.Table.from_pylist(
    [
        {"cod7": f"{code}7", "cod6": code, "nome": name, "uf": state}
        for code, name, state, _ in _PLACES[:6]
    ]
)
POPULATION = pa.Table.from_pylist(
    [
        {
            "cod6": code,
            "cod7": f"{code}7",
            "nome": name,
            "uf": state,
            "populacao": population,
            "fonte": "estimate",
        }
        for code, name, state, population in _PLACES
        if population is not None
    ]
)
HEADER = [name.upper() for name in LISTED_COLUMNS]


def make_case(
    onset: str | None = "2025-01-05", delay: int | None = 0, **overrides
) -> dict:
    """Build a case record in the capital, entered `delay` days after its onset."""
    entry_date = (
        None
        if delay is None
        else (date.fromisoformat(onset) + timedelta(days=delay)).isoformat()
    )
    defaults = {
        "src_file": "CHIKBR25.csv",
        "nu_ano": "2025",
        "sem_pri": "202502",
        "id_municip": CAPITAL,
    }
    return {
        **defaults,
        "id_mn_resi": CAPITAL,
        "dt_sin_pri": onset,
        "dt_digita": entry_date,
        **overrides,
    }


def case_table(cases: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        cases, pa.schema(dict.fromkeys(CASE_SCHEMA.names, pa.string()))
    )


def cases_df(spark, cases: list[dict]):
    return spark.createDataFrame(case_table(cases))


def write_tables(folder: Path, **tables: pa.Table) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def write_files(folder: Path, files: dict[str, str | bytes]) -> Path:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return folder


def read_all_files(folder: Path) -> dict[str, bytes]:
    """Recursively read every file in a folder, including hidden files."""
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }


def make_csv(cases: list[dict], header: list[str] = HEADER, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [header, *([row.get(name.lower()) for name in header] for row in cases)]
    )
    return buffer.getvalue()


def read_published(folder: Path) -> list[dict]:
    """Read the rows of a published CSV folder in part-file order, without Spark."""
    texts = [
        part_file.read_bytes().decode() for part_file in sorted(folder.glob("*.csv"))
    ]
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
