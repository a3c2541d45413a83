"""Synthetic test rows, sampled from small pools of edge-case values so that keys often collide.

The invalid identifiers and malformed lines here are deliberate.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ONE_MICROSECOND = timedelta(microseconds=1)


def _parse_dates(text: str) -> list[date]:
    return [date.fromisoformat(day) for day in text.split()]


def _boundary_timestamps(*timestamps: str) -> list[datetime]:
    boundaries = [datetime.fromisoformat(ts).replace(tzinfo=UTC) for ts in timestamps]
    return [ts + offset * ONE_MICROSECOND for ts in boundaries for offset in (-1, 0, 1)]


TRACKS = [
    None,
    "",
    "ZZ0000000001",
    "zz0000000001",
    "ZZ0000000001\n",
    "ZZ0000000002",
    "É",
    "ZZ3",
]
PARTITION_DATES = _parse_dates(
    "2013-08-31 2017-11-09 2017-11-27 2017-11-30 2017-12-01 2017-12-05 2017-12-07 2017-12-08 "
    "2017-12-12 2017-12-14 2017-12-14 2017-12-15 2017-12-21 2017-12-22"
)
STREAM_DATES = [
    None,
    *_parse_dates("0001-01-01 1582-10-10 1970-01-01 9999-12-31"),
    *_parse_dates("2013-08-31 2017-12-13 2017-12-14 2017-12-15 2017-12-22"),
]
COUNTRIES = [None, "", "US", "US", "US", "us", "GB", "GB", "JP", "XX", "EX-US", "US\n"]
# The emoji sorts last by code point, but before the full-width letter by UTF-16 code unit.
NAMES = [None, "", "Ａ", "\U0001f3b5", 'tab\t"quote"\\\r\n ']
SOURCES = [
    None,
    "",
    "album",
    "album ",
    "collection",
    "others_playlist",
    "playlist",
    "radio",
]
POSTCODES = [None, "", "z1", "z2", "z3"]
IDS = [None, 0, -1, 2**62 + 1, 2**62 + 2]

_VALUE_POOLS = {
    "plays": dict(
        partition_date=PARTITION_DATES,
        isrc=TRACKS,
        stream_date=STREAM_DATES,
        user_id=[None, "", "u1", "U1", "u2"],
        user_country_code=COUNTRIES,
        user_country_name=[*NAMES[:4], "Global"],
        user_dma_number=[None, "", "", "803", "٨"],
        user_dma_name=NAMES[:3],
        user_region_code=[None, "", "", "GB-R1", "gb-R1", "JP-R1"],
        stream_source=[*SOURCES, "others_playlist", "artist"],
        source_uri=[None, "", " ", "list"],
        engagement_style=[None, "Lean Forward", "Lean Back", "lean forward"],
        partner_report_datetime=[
            None,
            *_boundary_timestamps(
                "1970-01-01", "2013-09-01", "2017-12-14", "2017-12-23", "9999-12-31"
            ),
        ],
        load_datetime=[
            None,
            *_boundary_timestamps("1970-01-01", "2017-12-15 15:30", "2017-12-15 16:00"),
        ],
    ),
    "plays_postal": dict(
        partition_date=PARTITION_DATES,
        isrc=TRACKS,
        user_country_code=COUNTRIES,
        user_country_name=NAMES[:3],
        user_postal_code=[*POSTCODES, "unknown"],
        stream_source=SOURCES,
    ),
    "track_history": dict(
        isrc=TRACKS[:-1],
        stream_date=[None, *_parse_dates("2016-12-14 2017-12-14 2017-12-15")],
    ),
    "product": dict(
        isrc=TRACKS,
        earliest_resource_release_date=[None, *_parse_dates("2015-08-31 2015-09-01")],
    ),
    "track_resource": dict(
        isrc=TRACKS[:-1], artist_id=IDS, resource_rollup_id=IDS, formatted_title=NAMES
    ),
    "artist_name": dict(artist_id=IDS[:-1], default_name=NAMES),
    "country_subdivision": dict(
        iso=COUNTRIES, postcode=POSTCODES, iso2=[None, "", "3", "GB-R1"]
    ),
    "zip_to_dma": dict(
        country_code=COUNTRIES[:7],
        zip_code=POSTCODES,
        dma_id=[None, "", "80", "803"],
        dma_name=NAMES[:3],
    ),
}
_ROW_COUNTS = {
    "plays": 2500,
    "plays_postal": 1200,
    "track_history": 24,
    "artist_name": 12,
}

_CSV_LINES = [
    "",
    " ",
    "isrc,stream_date",
    "ISRC,stream_date",
    "ZZ0000000001,2017-12-14",
    "ZZ9,2016-02-29",
    "ZZ9,2016-02-29",
    " ZZ9,2016-02-29",
    '"ZZ9",2016-02-29',
    "Z\nZ,2016-02-29",
    "ZZ9,2017-02-29",
    "ZZ9,2017-2-1",
    "ZZ9,0000-01-01",
    "ZZ9,2017-12-14 ",
    "ZZ9,2017-12-14\n",
    "ZZ9,2017-12-14T00",
    "ZZ9,2017-12-14,",
    "ZZ9;2017-12-14",
    ",2017-12-14",
]
_OBJECT_NAMES = [
    "loose",
    "one/slash",
    "//",
    "Deliveries/upper/a",
    "deliveries/full/",
    *(f"deliveries/full/f-{n:05d}-of-00020" for n in range(20)),
    *(f"deliveries/short/f-{n:05d}-of-00022" for n in range(21) if n != 7),
    "deliveries/odd/f-00001-of-00002",
    "deliveries/odd/f-00000-of-00003",
    "deliveries/odd/f-00003-of-00003",
    "deliveries/odd/f-00000-of-00001\n",
    "-00000-of-00001",
]


def write_with_edge_case_rows(source_dir: str, target_dir: Path, seed: int = 7) -> None:
    """Copy each input table from ``source_dir`` to ``target_dir``, appending edge-case rows."""
    for name, rows in _generate_edge_case_rows(random.Random(seed)).items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, target_dir / f"{name}.parquet")


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    tables = {}
    for name, pools in _VALUE_POOLS.items():
        rows = [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(_ROW_COUNTS.get(name, 30))
        ]
        tables[name] = rows + rows[::5]
    load_times = _VALUE_POOLS["plays"]["load_datetime"]
    tables["plays"] += [
        {**play, "load_datetime": rng.choice(load_times)}
        for play in tables["plays"][::20]
    ]
    update_times = _boundary_timestamps("2017-12-15 16:00")
    tables["bucket_objects"] = [
        dict(
            object_name=name,
            size_bytes=rng.choice([0, 9]),
            updated_at=rng.choice(update_times),
        )
        for name in _OBJECT_NAMES
    ]
    tables["history_lines"] = [
        dict(object_name=name, line_number=line_number, line_text=text)
        for name in (
            "deliveries/full/f",
            "deliveries/short/f",
            "deliveries/unlisted/f",
            "loose",
        )
        for line_number, text in enumerate(_CSV_LINES, start=1)
    ]
    return tables
