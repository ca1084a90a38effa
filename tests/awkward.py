"""A small synthetic source dataset with more data quality problems than any real one.

Ties, nulls, duplicates and corrupted text are common, and the data is skewed: one city holds a
third of the rows.
"""

import random
import unicodedata
from datetime import timedelta
from pathlib import Path

from tests.delivery import (
    CLASSES,
    DECADES,
    LEVELS,
    NEW_YEAR,
    TRANSLATIONS,
    YEARS,
    make_archive_rows,
    make_export_csv,
    make_transition_row,
    place,
    population_rows,
    make_sheet_row,
    update,
    write_source_tables,
)

_HOT_GEOCODE = 3500001
_GEOCODES = list(range(_HOT_GEOCODE, _HOT_GEOCODE + 36))
_UNKNOWN_GEOCODES = [9900001, 9900002]
_NAMES = [
    "Águas",
    "Alto",
    "alto",
    "Alto ",
    "São Brás",
    "Sao-Bras",
    "Zé d'Oeste",
    "Éden",
    "Á",
    "Z",
]
_PERIODS = [
    *DECADES,
    "1985-2025",
    "1985-1995 ",
    "1995_2005",
    "2015-2025 (1)",
    "",
    "Ãno",
]
_AREAS = [0, 0, 1, 1, 49, 351, 12.25, 0.000001, 87.749999, -3, 99999999999.999999, None]
_HEADER = '"1985","1995","Área (ha)"\n'
_LINE_PREFIX = '"Pastagem","Área Urbanizada",'

_EDGE_CASE_CONTENTS = [
    "",
    "\n\r\n",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    _HEADER,
    f"\N{ZERO WIDTH NO-BREAK SPACE}\r\n{_HEADER}\r\n{_LINE_PREFIX}1\r\n\n{_LINE_PREFIX}1",
    f"{_LINE_PREFIX}1\n{_LINE_PREFIX}1\n{_LINE_PREFIX}2\n",
    f'1985,1995\n"""Soja""", Cana ," +.5e1 "\nSoja,"Córrego, Lagoa e Baía",-7.\n{_LINE_PREFIX}1e-9\n',
    f"{_HEADER}{_LINE_PREFIX}0.1234567\n{_LINE_PREFIX}1E15\n",
    *(
        f"{_HEADER}{_LINE_PREFIX}1\n{_LINE_PREFIX}{bad_area}\n"
        for bad_area in ["", "1,", '"1,5"', "NaN", "1e999", "1d"]
    ),
    *(f"{_HEADER}{line}\n" for line in ["  ", '"",Soja,1', '"""""",Soja,1', "Soja,1"]),
    *(_HEADER + "," * comma_count for comma_count in (99_999, 100_000)),
]
_EDGE_CASE_FILE_NAMES = [
    "_antigo.csv",
    ".oculto.csv",
    ".csv",
    "cópia 1995+2005 100%25.csv",
    "a:b [1] {x,y}*?#@!.csv",
    f"{'ã' * 120}.csv",
    "1985-1995.CSV",
    "1985-1995.csv.gz",
    "antigos/1985-1995.csv",
    "/vazio.csv",
    "../fora.csv",
]


def write_edge_case_sources(output_dir: Path, seed: int = 0) -> str:
    """Write the edge-case source tables and return their directory."""
    rng = random.Random(seed)
    populations = [
        0,
        700,
        1000,
        1000,
        1000,
        1001,
        1002,
        1003,
        1300,
        1301,
        2_000_000_000,
    ]
    municipalities = [
        place(geocode, rng.choice(_NAMES), rng.choice(populations), state)
        for geocode, state in zip(
            _GEOCODES, ["SP"] * 22 + ["MG"] * 10 + ["sp"] * 3 + ["AC"]
        )
    ]
    municipalities[0]["municipality"] = "Âncora"
    return write_source_tables(
        output_dir,
        municipalities=municipalities,
        class_translations=[
            *TRANSLATIONS,
            {"class_name_en": "Unmapped", "class_name_pt": "Raro"},
        ],
        population_sheet=_population_sheets(rng, municipalities),
        coverage_sheet=_coverage_sheet(rng, municipalities),
        coverage_updates=_updates(rng),
        transition_rows=_transition_rows(rng),
        expectations=_expectations(rng),
        dashboard_selections=_selections(rng),
        **_exports(rng, municipalities),
    )


def _random_geocode(rng: random.Random) -> int:
    return (
        _HOT_GEOCODE
        if rng.random() < 1 / 3
        else rng.choice(_GEOCODES[:-3] + _UNKNOWN_GEOCODES)
    )


def _random_class_key(rng: random.Random) -> str:
    return rng.choice([*CLASSES, "urban", "urban", "urban", "pasture", "pasture"])


def _maybe_corrupt(rng: random.Random, text: str, probability: float) -> str | None:
    mojibake = text.encode().decode("latin-1")
    variants = [
        None,
        text.upper(),
        f"{text} ",
        mojibake,
        unicodedata.normalize("NFD", text),
        "Raro",
    ]
    return rng.choice(variants) if rng.random() < probability else text


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10)


def _population_sheets(rng: random.Random, municipalities: list[dict]) -> list[dict]:
    def make_cells(row: dict) -> list:
        code = rng.choice(["{}", "{:05d}", "{}.9", " {} "]).format(
            row["geocode"] % 100_000
        )
        population = rng.choice(
            [str(row["population"] % 10**9), "1000.0", "1200", "7.885 (1)"]
        )
        return [row["state"], "35.0", code, row["municipality"], population, "nota"]

    edge_case_rows = [
        ["SP", "35", "1", "Âncora", "1000"],
        ["SP", "999999999", "999999999", "Limite", "999999999"],
        ["SP", "35", "90", " ", "1"],
        ["SP", "35", "91", "", "1"],
        ["SP", "35", "92", None, "1"],
        ["SP", "35", "93", "Curta"],
        ["SP\n", "35", "94", "Quebra", "1"],
        [None, "35", "95", "Sem estado", "1"],
        *(
            ["MG", "31", "1", "Ruim", invalid]
            for invalid in ["-1", "1e3", "1234567890", "1\n", "", None]
        ),
        [],
        ["(1) Nota de rodapé"],
    ]
    return [
        *population_rows([make_cells(row) for row in municipalities[5:]], sheet_id=2),
        *population_rows(
            edge_case_rows + [make_cells(row) for row in municipalities[:20]],
            sheet_id=1,
        ),
        *population_rows([], sheet_id=3),
    ]


def _coverage_sheet(rng: random.Random, municipalities: list[dict]) -> list[dict]:
    name_by_geocode = {row["geocode"]: row["municipality"] for row in municipalities}
    rows = []
    for _ in range(260):
        geocode = None if rng.random() < 0.03 else _random_geocode(rng)
        areas = (
            {} if rng.random() < 0.1 else {year: rng.choice(_AREAS) for year in YEARS}
        )
        row = make_sheet_row(
            geocode, _random_class_key(rng), areas, sheet_id=rng.choice([1, 2])
        )
        row["municipality"] = _maybe_corrupt(
            rng, name_by_geocode.get(geocode, "Nova"), 0.7
        )
        row |= {
            column: _maybe_corrupt(rng, row[column], 0.04)
            for column in ["state", *LEVELS]
        }
        if rng.random() < 0.15:
            row |= dict.fromkeys(LEVELS[rng.randrange(5) :])
        rows.append(row)
    return _with_duplicates(rng, rows)


def _updates(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(150):
        year = rng.choice([1984, 1985, 2025, 2026])
        area = rng.choice(_AREAS[:-1])
        row = update(
            _random_geocode(rng),
            _random_class_key(rng),
            year,
            area,
            day=rng.randint(1, 3),
        )
        rows.append(row | {LEVELS[-1]: _maybe_corrupt(rng, row[LEVELS[-1]], 0.2)})
    return _with_duplicates(rng, rows)


def _transition_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        period = rng.choice(_PERIODS[:5] * 4 + _PERIODS)
        row = make_transition_row(
            _random_geocode(rng),
            period,
            _random_class_key(rng),
            _random_class_key(rng),
            rng.choice(_AREAS),
        )
        exported_at = NEW_YEAR + timedelta(hours=rng.choice([0, 23, 24, 1600]))
        delay = timedelta(days=rng.choice([0, 1, 90]), microseconds=rng.choice([0, 1]))
        row |= {
            column: _maybe_corrupt(rng, row[column], 0.05)
            for column in ("class_from", "class_to")
        }
        row |= {"exported_at": exported_at, "loaded_at": exported_at + delay}
        rows.append(
            row | {"export_id": rng.randint(1, 2), "line_no": rng.randint(1, 3)}
        )
    reloaded_rows = [
        row | {"loaded_at": NEW_YEAR + timedelta(days=300)} for row in rows[:100]
    ]
    misattributed_rows = [
        row | {"geocode": wrong_geocode}
        for row in rows
        for wrong_geocode in (_GEOCODES[-2], _GEOCODES[-1], 1)
        if row["geocode"] == _GEOCODES[1]
    ]
    return _with_duplicates(rng, rows + reloaded_rows + misattributed_rows)


def _exports(rng: random.Random, municipalities: list[dict]) -> dict[str, list[dict]]:
    def make_random_csv(period: str) -> str:
        transitions = [
            make_transition_row(
                0,
                period,
                _random_class_key(rng),
                _random_class_key(rng),
                rng.randint(0, 9),
            )
            for _ in range(4)
        ]
        return make_export_csv(period, transitions)

    folders = [{**row, "slug": f"cidade-{i}"} for i, row in enumerate(municipalities)]
    folders += [
        municipalities[0] | {"slug": slug} for slug in ("_oculta", "s.a ã", "só-notas")
    ]
    folders.append({"slug": "perdida", "municipality": "Perdida", "state": "SP"})
    slugs = [row["slug"] for row in folders[1:30]] + [
        "_oculta",
        "s.a ã",
        "perdida",
        "sem-lista",
    ]
    files = {
        f"{slug}/{period}.csv": make_random_csv(period)
        for slug in slugs
        for period in DECADES[:2]
    }
    files |= {
        f"cidade-0/caso {i}.csv": content
        for i, content in enumerate(_EDGE_CASE_CONTENTS)
    }
    files |= {
        f"cidade-0/{name}": make_random_csv(DECADES[0])
        for name in _EDGE_CASE_FILE_NAMES
    }
    files |= {
        "só-notas/notas.txt": "nota",
        "solto.csv": make_random_csv(DECADES[0]),
        "cidade-1": "nota",
    }
    return {"city_folders": folders, "transition_files": make_archive_rows(files)}


def _expectations(rng: random.Random) -> list[dict]:
    measures = ["coverage_rows", "population_rows", "population", "period_count"]
    return [
        {
            "rule_id": rule_id,
            "measure": rng.choice(
                [*measures, "territory_area", "class_area", "class_area", "?"]
            ),
            "sheet_id": rng.choice([1, 3, 4, None]),
            "geocode": rng.choice([None, *[_random_geocode(rng)] * 9]),
            "class_name": _maybe_corrupt(
                rng, CLASSES[_random_class_key(rng)].name, 0.1
            ),
            "year": rng.choice([1984, 1985, 2025, 2026, None]),
            "expected": rng.choice([0, 5, 6, 1000, None]),
            "low_ha": rng.choice([0, 1, 49, None]),
            "high_ha": rng.choice([1, 351, 5000, None]),
        }
        for rule_id in range(300)
    ]


def _selections(rng: random.Random) -> list[dict]:
    return [
        {
            "selection_id": selection_id,
            "anchor_geocode": _random_geocode(rng),
            "cities": rng.choice([None, [], [None], rng.choices([*_NAMES, None], k=8)]),
            "period": rng.choice([None, None, None, *_PERIODS]),
        }
        for selection_id in range(80)
    ]
