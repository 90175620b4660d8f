import pytest

from casewatch.errors import DuplicateCodeError, MissingColumnError
from casewatch.operators.places import region_dimension
from casewatch.sources.dimensions import (
    MEMBER_COLUMNS,
    POPULATION_COLUMNS,
    read_dimension,
)
from tests.builders import write_files
from tests.comparing import sorted_rows

# Synthetic population data with a byte-order mark, a quoted name and leading zeros.
POPULATION_CSV = """\ufeffcod6,cod7,nome,uf,populacao,fonte
010010,0100107,"São Brás, o Velho",AA,1200,estimate
010020,0100207,Agua,AA,50,
010030,0100307,Ermo,AA,0,estimate
"""


def test_validates_members_against_population_file(spark, tmp_path):
    population_df = read_dimension(
        spark,
        write_files(tmp_path, {"figures.csv": POPULATION_CSV}) / "figures.csv",
        POPULATION_COLUMNS,
    )
    member_rows = [
        ("0100107", "010010", "São Brás, o Velho", "AA"),
        ("0100207", "010020", "Água", "AA"),
        ("0100307", "010030", "Ermo", "AA"),
        ("0100407", "010040", "Novo", "AA"),
        ("0100607", "010050", "Trocado", "AA"),
        ("010070x", "010070", "Torto", "AA"),
    ]
    dimension_df = region_dimension(
        spark.createDataFrame(member_rows, list(MEMBER_COLUMNS)), population_df
    )
    assert sorted_rows(dimension_df, "cod6", "populacao", "status") == [
        ("010010", 1200, "ok"),
        ("010020", 50, "differs"),
        ("010030", 0, "no_population"),
        ("010040", None, "no_population"),
        ("010050", None, "bad_code"),
        ("010070", None, "bad_code"),
    ]


def test_population_file_satisfies_member_schema_but_not_vice_versa(spark, tmp_path):
    write_files(
        tmp_path, {"figures.csv": POPULATION_CSV, "members.csv": "cod7,cod6,nome,uf\n"}
    )
    members_df = read_dimension(spark, tmp_path / "figures.csv", MEMBER_COLUMNS)
    assert sorted_rows(members_df)[1] == ("0100207", "010020", "Agua", "AA")
    with pytest.raises(MissingColumnError, match="populacao"):
        read_dimension(spark, tmp_path / "members.csv", POPULATION_COLUMNS)


def test_duplicate_code_raises_error(members, population):
    with pytest.raises(DuplicateCodeError, match="member list"):
        region_dimension(members.union(members.limit(1)), population)
    with pytest.raises(DuplicateCodeError, match="population"):
        region_dimension(
            members, population.union(population.filter("cod6 = '210010'"))
        )
