"""A complete set of small input tables in which most rows cover an edge case.

All data is synthetic, including the deliberately malformed lines and payloads.
"""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa

from panelcast.sources import tables
from tests.builders import (
    make_arrow_table,
    city,
    make_file_lines,
    save,
    make_wide_table,
)

YEARS = range(2004, 2026)
LONG_NAME = "Upper Alder and Lower Alder and the Parishes of the Western Alder Valley"


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all input tables to `output_dir`. If `empty` is set, write only their schemas."""
    rows_by_table = {
        tables.PRICE_LINES: _price_lines(),
        tables.SCHOOL_LINES: _school_lines(),
        tables.PRICE_UPDATES: _price_updates(),
        tables.SCHOOL_RESULTS: _school_results(),
        tables.CITY_COORDS: _coordinates(),
        tables.SCHOOL_LOCATIONS: [(1, "tx", "Elm Co."), (2, "?", None)],
        tables.COORD_LOCATIONS: [
            ("ALDER", "TX", " "),
            ("UNPLACED", None, "Elm County"),
        ],
        tables.MODEL_LEAVES: _leaves(),
        tables.FORECAST_REQUESTS: _requests(),
        tables.BATCH_REQUESTS: _batches(),
    }
    arrow_tables = {
        table: make_arrow_table(table.schema, rows)
        for table, rows in rows_by_table.items()
    }
    for table, data in {**arrow_tables, tables.HOME_VALUES: _home_values()}.items():
        save(data.slice(0, 0) if empty else data, Path(table.path(str(output_dir))))
    return str(output_dir)


def _at(year: int, month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=UTC)


def _home_values() -> pa.Table:
    rng = random.Random(7)

    def random_walk(
        years: range = YEARS, skip: tuple[str, ...] = ()
    ) -> dict[str, float]:
        price, prices = rng.uniform(80_000, 400_000), {}
        for year in years:
            for month in range(1, 13):
                price *= 1 + rng.gauss(0.004, 0.01)
                prices[f"{year}-{month:02d}"] = float(round(price))
        return {
            label: price
            for label, price in prices.items()
            if not label.startswith(skip)
        }

    shared_prices = random_walk()
    bad_prices = {
        "2008-12": 0.0,
        "2010-12": -999.0,
        "2012-06": 9e6,
        "2013-12": math.nan,
    }
    cities = [
        city("Alder", random_walk(skip=("2009-12", "2016"))),
        city(
            " alder! ", random_walk(range(2008, 2018), skip=("2011-12",)), metro="South"
        ),
        city(
            "St. Birch",
            random_walk() | bad_prices | {"2015-12": math.inf, "2015-11": -math.inf},
        ),
        city("St. Birch", random_walk(range(2004, 2010)), region_id=103, row_no=-5),
        city(
            "Cedar-Vale",
            random_walk(skip=("2010", "2011", "2012-01")),
            county_name='a,"b"\r\nc\\',
        ),
        city("Große Föhre", random_walk(), county_name="N/A", state_name=" padded\t"),
        city("Twin A", shared_prices, county_name="#1\rlone return"),
        city("Twin B", shared_prices, county_name='""'),
        city("NA", dict.fromkeys(random_walk(), 100_000.5), metro="South"),
        city(
            "Ends Badly",
            random_walk(range(2004, 2020)) | {"2019-12": -0.25},
            metro="South",
        ),
        city(LONG_NAME, random_walk(), metro="South", row_no=2**62),
        city(None, random_walk()),
        city("???", random_walk()),
        city("", random_walk()),
        city("Sixty", random_walk(range(2010, 2015))),
        city("Fifty Nine", random_walk(range(2010, 2015), skip=("2012-03",))),
        city("Empty", {}),
        city("Lower State", random_walk(), state_code="tx"),
        city("No State", random_walk(), state_code=None),
        city("No Metro", random_walk(), metro="\N{NO-BREAK SPACE}\N{EM SPACE}"),
        city("Null Metro", random_walk(), metro=None),
        city("Pair", random_walk(), metro="North "),
        city("Pair", random_walk(), metro="North "),
        city("Pair Two", random_walk(), metro="North "),
        city(None, random_walk(), metro="North "),
    ]
    return make_wide_table(cities, YEARS)


def _price_lines() -> list[tuple]:
    months = [
        f"{year}-{month:02d}" for year in range(2010, 2015) for month in range(1, 13)
    ]
    header = ",".join(months)
    clean_cells = ",".join(["100"] * 60)
    dirty_cells = ",".join(
        ['"1,234"', "*", " ", "1e999", " +1.5e2 ", '"7"', "12f"] + ["1"] * 53
    )
    return make_file_lines(
        {
            "plain.csv": [
                f"\N{ZERO WIDTH NO-BREAK SPACE}RegionName,State,Metro,{header},2010-01,2020-01-31",
                f'Alder,TX,"North, TX",{clean_cells}',
                f'"Birch ""Old"" Town",TX,"North, TX",{dirty_cells},1,2,surplus',
                "",
                f'Cedar,"TX","North, TX",{clean_cells}',
                f'NA,TX,"North, TX",{clean_cells}',
                f'Short,TX,"North, TX","NA",{clean_cells[4:]}',
                "Cut off,TX",
                " ",
                f"Lone,TX,South,{clean_cells}",
                f"Blank,TX, ,{clean_cells}",
            ],
            "no metro.csv": [
                "StateName,RegionName," + ",".join(f"{month}-28" for month in months),
                f"teXas,Dogwood,{clean_cells}",
                f"Texas ,Elm,{clean_cells}",
            ],
            "sub/no_state.csv": ["RegionName,state,2010-01", "Fir,TX,1"],
            "no_months.csv": ["RegionName,State,01/2010"],
            "no_name.csv": ["City,State,StateName,2010-01", "Gum,TX,Texas,1"],
            "blank_header.csv": ["", "RegionName,State,2010-01"],
        }
    )


def _school_lines() -> list[tuple]:
    standard_header = "City,Enrollment,% Meets,% Masters"
    return make_file_lines(
        {
            "scores_2018-2019.csv": [
                '"Campus, Name", CITY\t,Total Students,At Meets Grade Level,%Masters,Year',
                '"A, ""B""",St. Birch,100,60,20,1999',
                "x,ST BIRCH,300,40,10",
                "x,ST BIRCH,300,40,10",
                "x,St. Birch,0,99,99",
                'x,St. Birch,"1,200",50,50',
                "x,St. Birch,50,*,10",
                "",
                "x,N/A,10,130,-10",
                "x,Große Föhre, 1.5e1 ,.5,5.",
                "short",
            ],
            "v120200815.csv": [
                "masters,year,city,meets,enrollment",
                "30,2021.9,Alder,70,200",
                "30,,Alder,70,200",
                "30,1e30,Alder,70,200",
            ],
            "latest.2019": [standard_header, "Alder,1,2,3"],
            "latest.csv": [standard_header, "Alder,1,2,3"],
            "old_2004/scores.csv": [standard_header, "Alder,1,2,3"],
            "scores_2017.CSV": [standard_header],
            "pending_2020.csv": [standard_header],
            "towns_2020.csv": ["Town,Enrollment,PCT_MEETS,pct_masters,", "Alder,1,2,3"],
            "twice_2020.csv": [
                standard_header + ",Meets Grade Level Count",
                "Alder,1,2,3,4",
            ],
            "two_years.csv": [standard_header + ",year,year", "Alder,1,2,3,2019,2020"],
        }
    )


def _price_updates() -> list[tuple]:
    updates = [
        (1, 101, "2026-01", 500_000.0, _at(2026, 2)),
        (1, 101, "2026-01", 500_000.0, _at(2026, 2)),
        (2, 101, "2026-01-31", 500_000.0, _at(2026, 3)),
        (4, 101, "2026-02", 510_000.0, _at(2026, 3, 31, 23)),
        (3, 101, "2026-02", None, _at(2026, 4)),
        (5, 101, "2026-02", math.nan, _at(2026, 5)),
        (6, 101, "2016-05", 1.0, _at(2025, 9)),
        (7, 101, "2016-05", 2.0, _at(2025, 9)),
        (8, 103, "2025-12", math.inf, _at(2025, 9)),
        (9, 103, "2022-12", 0.0, _at(2025, 10)),
        (10, 900, "1990-06", 50_000.0, _at(2026, 6)),
        (11, 900, "1995-06", -999.0, _at(2026, 6)),
        (12, 901, "2026-06", 70_000.0, _at(2026, 7)),
        (13, 901, "2026-06", None, _at(2026, 11)),
        (14, 902, "0001-01", 5.0, _at(2026, 7)),
    ]
    for label in ("2025-13", "2025/03", " 2025-03", "", None, "2025-00", "2025-1"):
        updates.append((len(updates) + 100, 101, label, 1.0, _at(2026, 1)))
    for month in range(1, 13):
        updates.append((200 + month, 107, f"2014-{month:02d}", None, _at(2026, 8)))
    return [
        (
            update_id,
            region_id,
            "Renamed" if region_id == 103 else None,
            "TX",
            [None, "", "N"][update_id % 3],
            *fields,
        )
        for update_id, region_id, *fields in updates
    ]


def _school_results() -> list[tuple]:
    results = [
        (1, "campus", "Alder", 2010, "100", "50", "20", _at(2010, 8)),
        (1, "campus", "Twin A", 2010, "110", "55", "25", _at(2024, 8)),
        (2, "district", "ALDER ", 2012, "+1e2", "40.5", "104", _at(2012, 8)),
        (2, "district", "Alder", 2012, "*", "1", "1", _at(2012, 8)),
        (3, "campus", "Twin B", 2009, "110", "55", "25", _at(2023, 8)),
        (3, "campus", "Twin B", 2009, "110", "55", "25", _at(2009, 8)),
        (None, "campus", None, 2015, "10", "1", "2", _at(2015, 8)),
        (None, "district", "—", 2015, "20", "3", "4", _at(2015, 8)),
        (None, None, "St Birch", 2007, "30", "80", "60", _at(2015, 8)),
        (4, "Campus", "Xlder", None, "10", "1", "2", _at(2016, 8)),
        (5, "campus", "Twin C", 2016, "-1", "1", "2", _at(2016, 8)),
        (6, "campus", "X" + LONG_NAME[:-1], 2016, "5", "45%", "NaN", _at(2016, 8)),
        (7, "campus", "Q", 2016, "5", "12f", "1_0", _at(2016, 8)),
        (8, "campus", "Nowhere Near", 2016, "5\n", "1", "1", _at(2016, 8)),
    ]
    return [(result_id, *result) for result_id, result in enumerate(results)]


def _coordinates() -> list[tuple]:
    return [
        ("ALDER", -0.1, 179.95),
        ("ST BIRCH", -0.1, -179.95),
        ("TWIN B", -0.1, -179.95),
        ("NA", 89.95, 0.0),
        ("ENDS BADLY", 89.95, 180.0),
        ("CEDAR VALE", 30.0, -97.0),
        ("GROSSE FHRE", 30.0, -97.0),
        ("unkeyed", 1.0, 1.0),
        ("", 2.0, 2.0),
    ]


def _leaves() -> list[tuple]:
    leaves = [
        (5, 0, None, None, None, None, 0.0625),
        (5, 1, None, 100_000.5, None, None, -0.125),
        (5, 1, 100_000.5, None, 0.0, 0.05, 0.015625),
        (5, 7, 200_000.0, math.inf, 0.03, None, 0.078125),
        (5, 7, 300_000.0, 200_000.0, None, None, 9.0),
        (10, 1, 150_000.0, None, None, None, 0.03125),
        (7, 0, None, None, None, None, 0.5),
    ]
    return [(leaf_id, *leaf) for leaf_id, leaf in enumerate(leaves)]


def _requests() -> list[tuple]:
    requests = [
        ("predict", " alder! ", 2015, None, None),
        ("predict", "Alder", 2004, 10, None),
        ("predict", "Alder", 2024, 5, None),
        ("predict", "Alder", 2**31 - 1, 5, None),
        ("predict", "Alder", 2015, 7, None),
        ("predict", "Alder", None, 7, None),
        ("predict", None, 2015, 5, None),
        ("predict", "", 2015, 5, None),
        ("predict", "Pair", 2015, 5, None),
        ("predict", "Adler", 2015, 5, None),
        ("Predict", "Alder", 2015, 5, None),
        ("rank", None, 2015, None, None),
        ("rank", None, 2010, 10, 2),
        ("rank", None, 2010, 10, 2**31 - 1),
        ("rank", None, 2010, 10, 0),
        ("rank", None, 1990, 10, 0),
        ("rank", None, 2010, 7, -1),
        ("rank", None, 2010, 7, 1),
        ("rank", None, None, 5, 1),
        ("search", "cedar--vale", None, None, None),
        ("search", "!", None, None, None),
        ("search", None, None, None, None),
    ]
    return [
        (request_id, *request, _at(2026, 10))
        for request_id, request in enumerate(requests)
    ] * 2


def _batches() -> list[tuple]:
    payloads = [
        '{"cities": ["alder", "Oz", "\\u0041lder", null, 7, ["Alder"], {}, true], "year": 2015}',
        ' {"h": 10, "cities": ["NA"], "year": 2010, "client": {"year": "x", "h": 7}} ',
        '{"cities": [], "year": 2015}',
        '{"year": 2015}',
        '{"year": 2015, "h": 7}',
        '{"year": 2015, "h": 4294967301}',
        '{"cities": ["Alder"], "year": 4294969311}',
        '{"cities": ["Alder"], "year": -1}',
        '{"cities": ["Alder"], "year": 2015.0}',
        '{"cities": ["Alder"], "year": 2.015e3}',
        '{"cities": ["Alder"], "year": "2015"}',
        '{"cities": ["Alder"], "year": true}',
        '{"cities": ["Alder"], "year": 2015, "h": null}',
        '{"cities": null, "year": 2015}',
        '{"cities": "[\\"Alder\\"]", "year": 2015}',
        '{"cities": {"a": 1}, "year": 2015, "h": 7}',
        '{"cities": ["Alder"], "Year": 2015}',
        '{"cities": ["Alder"], "year": 2015} trailing',
        '{"cities": ["Alder"], "year": 2015}]',
        '{"cities": ["Alder"], "year": 2015}, {}',
        "{'cities': ['Alder'], 'year': 2015}",
        '{"cities": ["Ald',
        '[{"cities": ["Alder"], "year": 2015}]',
        "null",
        "",
        None,
    ]
    return [
        (batch_id, payload, _at(2026, 10)) for batch_id, payload in enumerate(payloads)
    ] * 2
