"""Synthetic edge-case rows for every input table, with deliberately malformed and extreme values.

Counts and observations are clustered around a few edge-case timestamps, so that ties, exact
thresholds and day, year and processing-block boundaries all occur many times.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.builders import authority, car_only_values, count, log, region_row, report

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

CODES = [
    "A",
    "B",
    "C",
    "a",
    " A",
    'Q,"x"\\',
    "two\r\nlines",
    "#\u00e9",
    "\U0001f327",
    "\uff21",
]
SITES = [None, 0, -1, 1, 2, 3, INT_MAX + 1, LONG_MIN, LONG_MAX]
CONDITIONS = [
    "Light rain",
    "LIGHT RAIN",
    " Light\u00a0\train",
    "Blocked drain",
    "rain_2",
    "Code Ea",
    "Code FB",
    "Not defined",
    "N\u00e9v\u00e9",
    "Ne\u0301ve\u0301",
    "\U0001f327",
    "\uff0b hail\u2028",
]
EDGE_TIMESTAMPS = [
    datetime(1, 1, 12),
    datetime(1582, 10, 10),
    datetime(1970, 1, 1),
    datetime(2000, 1, 1),
    datetime(2010, 1, 1),
    datetime(2011, 3, 13, 2),
    datetime(2012, 1, 1),
    datetime(1970, 1, 1) + timedelta(hours=6 * 65536),
    datetime(2016, 2, 29),
    datetime(2019, 1, 1),
    datetime(9999, 12, 20),
]
ARRIVAL_TIMES = [
    datetime(2009, 12, 31, 23, 59, 59, 999999),
    datetime(2010, 1, 1),
    datetime(2010, 1, 8),
    datetime(2011, 3, 13, 2, 30),
    datetime(2011, 7, 1),
    datetime(2016, 1, 1),
    datetime(2019, 1, 7),
]


def tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows for each input table."""
    rng = Random(1)
    return {
        "traffic_counts": _make_count_rows(rng),
        "weather_log": _make_log_rows(rng),
        "count_file_lines": _make_count_file_rows(),
        "area_authorities": [
            *(authority(code, f" {code} ") for code in CODES[:-1]),
            authority("A", "", "S", area="a/b=%"),
            authority("B", None, "T", area=""),
            authority("", "Nameless"),
            authority("C", "Elsewhere", "S"),
            authority("C", "Regionless", ""),
        ],
        "area_regions": [
            region_row(),
            region_row("S", "", area="a/b=%"),
            region_row("T", '"', area=""),
            region_row("T", "fenbury", area=""),
            region_row("", "Blank"),
        ],
    }


def _make_count_rows(rng: Random) -> list[dict]:
    def make_count(timestamp: datetime, **fields) -> dict:
        received = rng.choice(ARRIVAL_TIMES)
        return count(
            day=timestamp.date().isoformat(),
            hour=timestamp.hour,
            received=received,
            **fields,
        )

    def sample_values() -> list[int]:
        extremes = [-1, 65535, 65536, -65536, INT_MIN, INT_MAX]
        return rng.choices(
            [0, 1, 2] * (2 if rng.random() < 0.2 else 60) + extremes, k=7
        )

    rows = []
    for base_time in EDGE_TIMESTAMPS:
        for _ in range(40):
            start = base_time + timedelta(
                hours=rng.choice([-125, -52, -4, -2, 0, 2, 44, 116])
            )
            site, code, stuck_values = (
                rng.choice(SITES),
                rng.choice(CODES[:3] + CODES),
                sample_values(),
            )
            for step in range(rng.randint(1, 7)):
                values = stuck_values if rng.random() < 0.7 else sample_values()
                timestamp = start + timedelta(hours=step)
                rows.append(
                    make_count(timestamp, site=site, authority=code, values=values)
                )
    for year in range(2001, 2009):
        for hour in range(24):
            timestamp = datetime(year, 6, 1, hour)
            rows.append(
                make_count(
                    timestamp, site=7, authority="Zero", values=car_only_values(0)
                )
            )
            rows.append(
                make_count(
                    timestamp,
                    site=8,
                    authority="Flat",
                    values=car_only_values(100 + (hour == 9)),
                )
            )
    dates = ["", "0000-01-01", "2001-02-29", "2000-02-29x", "2001-04-31", "2001-1-1 00"]
    rows += [
        count(day=day) for day in [*dates, None, "\u0662001-01-01", "\U0001f327" * 9]
    ]
    rows += [
        count(hour=hour) for hour in (None, -10, -9, 24, 99, 100, INT_MIN, INT_MAX)
    ]
    rows += [count(authority=code) for code in (None, "", " ", "null", "\ufeffA")]
    return rows + rng.sample(rows, 100)


def _make_log_rows(rng: Random) -> list[dict]:
    rows: list[dict] = []
    for base_time in EDGE_TIMESTAMPS:
        for _ in range(9):
            code = rng.choice(["A", "A", "B", "C", "a", "", "\U0001f327"])
            offsets = [-5760, -2880, -361, -60, -30, -1, 0, 30, 60, 300, 2880, 5759]
            minutes = rng.choices(offsets, k=rng.randint(1, 5))
            if rng.random() < 0.6:
                minutes.sort()
            times = [base_time + timedelta(minutes=offset) for offset in minutes]
            lines = [
                report(
                    code,
                    f"{t.day}/{t.month}/{t.year:04d}",
                    f"{t.hour}:{t.minute}",
                    weather,
                )
                for t, weather in zip(times, rng.choices(CONDITIONS, k=len(times)))
            ]
            first_line = 65_400 + len(rows)
            rows += log(
                *lines, first_line=first_line, received=rng.choice(ARRIVAL_TIMES)
            )
    days = [
        "29/02/2001",
        "1/1/0000",
        "1/1/99",
        "001/1/2001",
        "1/1/2001/",
        "1/1/2001\u0085",
        "",
    ]
    times = [
        "",
        ":",
        ":30",
        "12::30",
        "7:5:x",
        "24:00",
        "23:60",
        "007:00",
        "noon::",
        "1:2\u2028",
    ]
    edge_cases = [report(day=day) for day in days] + [
        report(time=time) for time in times
    ]
    edge_cases += [
        "",
        " " * 20,
        report(weather="  "),
        report(weather="Hail  "),
        " " + report(),
    ]
    ordered_lines = [report(time=f"{hour}:00") for hour in (6, 8, 10)]
    return [
        *rows,
        *log(*edge_cases, first_line=-5000),
        *log(*ordered_lines, first_line=LONG_MIN),
        *log(*ordered_lines, first_line=LONG_MAX - 2),
    ]


def _make_count_file_rows() -> list[dict]:
    header = (
        "hour,local_authority_ons_code,hour,local_authoirty_ons_code,count_point_id"
    )
    files = [
        [
            "\ufeff" + header,
            header,
            "\ufeff" + header,
            "",
            "1,a,2,b,3",
            '"1","a",,"",""',
            ",,,,",
        ],
        [
            header,
            '-0,a,x,"b,""c""",-9223372036854775808',
            "2147483648,a,,b,9223372036854775808",
        ],
        [
            header,
            " 1,a,1.5,b,+3",
            "1,a,1.,b,\u0663",
            '1,a"b,2,b,3',
            '1,"a"b,2,b,3',
            '1,"a,2,b,3',
        ],
        [header, "1,a,2,b", "1,a,2,b,3,", f'007,a,2,"{"x," * 20_000}",3'],
        ['"unclosed,hour', "1,2"],
        ["", "1", ""],
        ["Hour, lgvs,lgvs", "1,2,-"],
        ["lgvs"],
    ]
    return [
        {"file_id": -file_id, "line_no": 3 * index - 4, "area": "North", "value": line}
        for file_id, lines in enumerate(files, start=1)
        for index, line in enumerate(lines)
    ]
