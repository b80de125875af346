"""Builders for small test datasets. All values, including the malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from renewlens import rules
from renewlens.sources import schemas

TABLES = {
    table.name: table
    for table in (
        *schemas.EXTRACTS.values(),
        schemas.RAW_LIVE_DELTA,
        schemas.RENEWAL_CHANGES,
        schemas.EXTRACT_LINES,
    )
}

HOT_KEY = "TC932015"

_KEYS = [f"K{n:03d}" for n in range(90)] + [
    None,
    "",
    " ",
    "k001",
    "K001 ",
    "É1",
    "😀",
    "ｚ",
]
_DATES = [
    *("3/22/2020", "03/23/2020", "6/30/2020", "7/1/2020", "10/31/2020", " 11/1/2020 ")
    * 3,
    *(
        "2/29/2016",
        "2/28/2017",
        "3/1/2017",
        "12/31/1899",
        "1/1/0001",
        "10/10/1582",
        "12/31/9999",
    ),
    *(
        None,
        "",
        "  ",
        "29/10.2020",
        "2/29/2019",
        "13/1/2020",
        "1/1/0000",
        "1/1/20",
        "2020-01-01",
    ),
    *("1/1/2020\n", "\t1/1/2020", "١/١/٢٠٢٠", "0/0/2020"),
]
_COUNTS = [
    *("1", "2", "4", "5", "9", "10", "11", "15", "16", "31", "250", "251") * 2,
    *(
        "0",
        "-1",
        "+7",
        " 3 ",
        "000000000000012",
        "2147483647",
        "-2147483648",
        "2147483648",
    ),
    *(None, None, "", "2.5", "1,200", "1e3", "-", "5\n", "\t5", "n/a"),
]
_AMOUNTS = [
    *(
        None,
        None,
        "",
        "150",
        "0",
        "0.005",
        "-0.004",
        "-45.505",
        ".5",
        "7.",
        "+3",
        " 12.30 ",
    ),
    *("99999999.99", "99999999.995", "1,250", "1e2", ".", "NaN", "0." + "4" * 60),
]
_BANDS = [
    *rules.EMPLOYEE_BANDS,
    "Band C",
    "Band C",
    "Bond B",
    "Band H",
    "Band B ",
    "Legacy",
    "",
]
_STATUSES = [
    *(status for statuses in rules.STATUS_CATEGORIES.values() for status in statuses),
    *("Renewed", "Duplicate Entry", "Not Value for Money", "Competitor Accreditation")
    * 3,
    *(None, "", "renewed", "Non Responsive "),
]
_OUTCOMES = ["Won", "Lost"] * 5 + ["Pending", "lost", "", None]

_POOLS = {
    "dummy": [None, ""],
    "dummy_col": [None],
    "coref": _KEYS + [HOT_KEY] * 49,
    "holdingcoref": _KEYS + [HOT_KEY] * 49 + ["nobody"] * 5,
    "subsidiarytype": ["Subsidiary"] * 6
    + ["Parent", "Parent", "Standalone", "parent", None],
    "accountstage": [
        "Published",
        "Published",
        "Vetting",
        "vetting",
        "Suspended",
        "Other",
        None,
    ],
    "membershipstatus": ["Accredited", "Accredited", "Member Only", "Lapsed", None],
    "auditstatus": ["Passed", 'On hold ("visit"), C:\\new', None, "note " * 60],
    "package": ["Standard", "Assisted", "", None],
    "band": [*_BANDS, None],
    "product": [*(f"Plan {band}" for band in _BANDS), "Solo", "Plan  Band A", "", None],
    "prospectstatus": _STATUSES,
    "prospectoutcome": _OUTCOMES,
    "price": _AMOUNTS,
    "ssipmember": ["Y", "N"] * 4
    + ["Y ", " Y", "y", "Yes", "", "  ", "😀", "Y\t", None],
    "companytype": ["Limited", "Limited", "Sole Trader", "Other", "", None],
    "industrysector": ["Roofing", "Roofing", "Café, Bar", "", None, "é" * 201],
    **dict.fromkeys(("noofsubsidiaries", "noofanchorings", "tenure"), _COUNTS),
    **dict.fromkeys(("employees", "clients"), _COUNTS),
    **dict.fromkeys(("accountstagedate", "registrationdate"), _DATES),
    **dict.fromkeys(("renewaldate", "auditstatusdate"), _DATES),
}

_PRICES = [
    ("Band A", "Â£189"),
    ("Band A ", "189.00"),
    (" Band B", "£279.495"),
    ("Band C1", "365"),
    ("Band C2", "£-12.50"),
    ("Band D", "£585"),
    ("Band D", "£ 1,629 "),
    ("Band D", "££7"),
    ("Band E", "£0"),
    ("Band H", "On request"),
    ("  ", "£1"),
    (None, "£5"),
    (None, None),
]


def write_part_file(data_dir, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table. Columns omitted from a row are written as null."""
    table = TABLES[table_name]
    table_dir = Path(table.path_in(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), part_path)


def write_dataset(data_dir, **tables: list[dict]) -> str:
    """Write a dataset with up to three part files per table. Omitted tables are written empty."""
    for name in TABLES:
        rows = tables.get(name, [])
        for part_index in range(3 if len(rows) > 3 else 1):
            write_part_file(
                data_dir, name, rows[part_index::3] if len(rows) > 3 else rows
            )
    return str(data_dir)


def write_csv_files(output_dir: Path, lines: list[dict]) -> str:
    """Reconstruct the source CSV files from `extract_lines` rows."""
    output_dir.mkdir()
    for line in lines:
        with open(output_dir / line["file_name"], "a", encoding="utf-8") as file:
            print(line["line_text"], file=file)
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case tables with exact duplicates and a hot key on a third of the rows."""
    rng = random.Random(seed)

    def generate_rows(table, num_rows):
        rows = [
            {c: rng.choice(_POOLS[c]) for c in table.schema.names}
            for _ in range(num_rows)
        ]
        return rows + rows[:10] + rows[:1] * (num_rows // 4)

    tables = {
        "raw_prices": [
            {"dummy": None, "band": band, "price": price} for band, price in _PRICES
        ],
        "raw_live": generate_rows(schemas.RAW_LIVE, 400),
        "raw_renewals": generate_rows(schemas.RAW_RENEWALS, 300),
        "raw_supplemental": generate_rows(schemas.RAW_SUPPLEMENTAL, 400),
    }
    tables["extract_lines"] = _build_extract_lines(tables)
    tables["raw_live_delta"] = (
        generate_rows(schemas.RAW_LIVE, 30) + tables["raw_live"][:80]
    )
    tables["renewal_changes"] = _generate_changes(rng)
    return tables


def csv_line(values) -> str:
    """Format values as a CSV line, distinguishing nulls from empty strings."""

    def format_field(value):
        if value is None:
            return ""
        needs_quotes = value == "" or "," in value or '"' in value
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(map(format_field, values))


def _build_extract_lines(tables) -> list[dict]:
    malformed_lines = [
        "",
        " ",
        ",",
        ",,,",
        'a"b,,',
        '"a"b,,',
        '"open,,',
        ',"a" ,',
        ',"\x00",' + chr(0xFFFF),
    ]
    lines_by_extract = {"other": ["a,b", "c,d"], "": ["a", "b"]}
    for extract, table in schemas.EXTRACTS.items():
        data_lines = [
            csv_line(row.values()).replace("\n", "") for row in tables[table.name]
        ]
        lines_by_extract[extract] = [
            csv_line(table.schema.names),
            *malformed_lines,
            *data_lines,
        ]
    return [
        {
            "extract_name": name,
            "file_name": f"{name}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for name, lines in lines_by_extract.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_changes(rng: random.Random) -> list[dict]:
    start = datetime(2021, 1, 1, tzinfo=timezone.utc)
    day = timedelta(days=1)
    delays = [timedelta(0), day, day + timedelta(microseconds=1), 20 * day]
    changes = []
    for change_id in rng.sample(range(-50, 950), 300):
        event_time = start + timedelta(
            hours=12 * rng.randrange(9), microseconds=-rng.randrange(2)
        )
        changes.append(
            {
                "change_id": change_id,
                "coref": rng.choice(_POOLS["holdingcoref"]),
                "changed_at": event_time if rng.random() < 0.95 else None,
                "logged_at": event_time + rng.choice(delays),
                "prospectstatus": rng.choice(_STATUSES),
                "prospectoutcome": rng.choice(_OUTCOMES),
            }
        )
    return changes + changes[1:41]
