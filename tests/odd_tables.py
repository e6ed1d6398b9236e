"""Small input tables full of edge cases. All content, the damaged texts included, is made up for the tests."""

from datetime import date, timedelta

from tests.support import (
    column_list,
    make_timestamp,
    make_landing,
    report,
    make_revision,
    stored_object,
)

MIB = 2**20


def _day(offset):
    return (date(1990, 1, 1) + timedelta(days=offset)).strftime("%m/%d/%Y")


def _reports():
    edge_values = {
        "date": [
            *(
                None,
                "",
                "3/5/1990",
                "13/05/1990",
                "1990-03-05",
                "1990-3-5",
                "02/29/1990",
                "02/29/2008",
                "03/05/90",
            ),
            *(
                " 03/05/1990",
                "03/05/1990\n",
                "03/05/1990 10:30",
                "03/05/1990  10:30",
                "12/30/2011",
                "06/01/2009",
            ),
        ],
        "aboard": [
            None,
            "",
            "0",
            "-1.0",
            " 5 ",
            "2.7",
            "2.",
            ".5",
            ".",
            "1e3",
            "1,000",
            "2147483648",
            "-2147483648",
        ],
        "fatalities": [
            None,
            "",
            "0",
            "-2.9",
            "+4",
            "100",
            "101",
            "2147483647",
            "4.99999999999",
            "?",
            "\t7\n",
        ],
        "ground": [None, "", "x", "-3", "2147483647"],
        "location": [
            *(
                None,
                "",
                "Open Sea",
                "Town,",
                "Town, ",
                "Town,\tArland",
                "A, B,  arland ",
                "Town, Old Name 9",
            ),
            *(
                "Town, Loopshire",
                "Town, Orphan",
                "Town, Twin",
                "Town, Nowhere",
                "Town, Hill District",
            ),
            "Town, Mainland",
        ],
        "operator": [
            *(
                None,
                "",
                " ",
                "BLUE AIRWAYS",
                " blue  airways",
                "Blue Airway",
                "Glue Airway",
                "Blue Airwyas",
            ),
            *(
                "Air One",
                "Air Ono",
                "Air Once",
                "Ærø Flyvning",
                "ærø flyvninger",
                "航空公司航空公司",
                "航空公司航空公司一",
            ),
        ],
        "type": [None, "", " Lead", "Maker", "Maker\tX1 B", "maker x1", "Mäker X1"],
        "time": [
            "0:00",
            "09:59",
            "23:59",
            "24:00",
            "12:60",
            "c 14:30",
            "1430",
            "12:30\n",
            "",
        ],
        "route": [
            "A - B",
            "A - B - A - B",
            "A - A",
            " A  -  - B",
            "A - - B",
            "A-B",
            " - ",
            "",
            "Training",
        ],
        "summary": [
            *(
                "Engine FIRE; fire again.",
                "Service in icy fog.",
                "ice2ice",
                "éice",
                "",
                "...",
            ),
            *('Said "x, y"\r\nthen\\', "word " * 30_000 + "stall"),
        ],
    }
    rows = [
        {column: value} for column, values in edge_values.items() for value in values
    ]
    rows += [{}, {}, dict.fromkeys(edge_values), dict.fromkeys(edge_values)]
    rows += [
        {"aboard": "2000", "fatalities": fatalities}
        for fatalities in ("98", "99", "598", "599")
    ]
    rows += [{"aboard": aboard, "fatalities": "0"} for aboard in ("0", None)]
    rows += [{"operator": "ab", "flight_no": "c"}, {"operator": "a", "flight_no": "bc"}]
    rows += [
        {"type": "Spell S1", "date": _day(offset), "operator": None}
        for offset in (0, 30, 60, 91, 91, 91, 200)
    ]
    rows += [
        {"operator": "Yearly", "date": _day(offset), "fatalities": None}
        for offset in (0, 364, 365, 729)
    ]
    # A chain of reports linked alternately by registration and by location and serial number.
    rows += [
        {
            "date": _day(300 + i),
            "registration": f"{'N-' if i % 2 else 'n'}{i // 2}",
            "location": f"Field {(i + 1) // 2}, Arland",
            "serial_no": f"{(i + 1) // 2}",
        }
        for i in range(24)
    ]
    rows += [
        {"registration": "?", "serial_no": "77", "type": " Lead", "operator": None}
    ] * 2
    return [
        report(report_id, **overrides)
        for report_id, overrides in enumerate(rows, start=-3)
    ]


def _revisions():
    duplicate = make_revision(1, 20, 5, fatalities="60")
    return [
        duplicate,
        duplicate,
        duplicate,
        make_revision(2, 20, 5, fatalities="70", date="01/01/1995"),
        make_revision(3, 20, 2, fatalities="80", received_at=make_timestamp(70)),
        make_revision(4, 21, 1, "delete"),
        make_revision(5, 21, 0, received_at=make_timestamp(40)),
        make_revision(6, 22, 1, "delete"),
        make_revision(7, 22, 2, "delete"),
        make_revision(8, 22, 33, operator="Feed Only", location="Open Sea"),
        make_revision(9, 23, 1, "UPSERT"),
        make_revision(10, 23, 1, None),
        make_revision(11, 23, 1, revised_at=None, received_at=make_timestamp(200)),
        make_revision(12, 9000, 3, operator=None),
        make_revision(13, 9000, 4, operator=""),
        make_revision(14, 9000, 5, operator=""),
        make_revision(15, 9001, 3, "delete"),
        make_revision(16, 4, 3, "delete"),
        make_revision(17, 50, 30, date="bad", received_at=make_timestamp(30, hours=1)),
        make_revision(
            18, 51, 30, received_at=make_timestamp(30, hours=1, microseconds=1)
        ),
        make_revision(19, 52, 400, received_at=make_timestamp(31, microseconds=-1)),
        make_revision(20, 52, 6, received_at=make_timestamp(31, microseconds=-1)),
        *[
            make_revision(
                100 + i,
                60,
                i * 7 % 45,
                "delete" if i % 9 == 0 else "upsert",
                fatalities=f"{i % 3}0",
            )
            for i in range(60)
        ],
    ]


def _landings():
    header = "Date,Location,Operator,Type,Aboard,Fatalities,Ground"
    record = '03/05/1990,"Town, Arland","The ""Blue"" Line",Maker X1,10.0,2,0'
    csv_texts = [
        f"{header}\n{record}\n{record}\n",
        f"\N{BYTE ORDER MARK}{header}\r\n\r\n{record}\r\n",
        f'\n\n"GROUND",extra,{header.upper()}\n7,"two\nlines",{record}',
        f"{header}\n03/05/1991, padded \n{record},surplus\n,\n",
        f'{header}\n03/05/1990,"cut off, in a\n""quote""',
        f'{header}\n"",""\n03/05/1990,"line\r\nbreak"\n""\n',
        f"{header}\n",
        f"Date, Location,Operator,Type,Aboard\n{record}\n",
        "export failed\n",
        "\N{BYTE ORDER MARK}\r\n",
        "",
        None,
    ]
    return [
        *[
            make_landing(file_id, f"file-{file_id}.csv", 0, text)
            for file_id, text in enumerate(csv_texts)
        ],
        *[
            make_landing(100 + i, "again.csv", day, csv_texts[i])
            for i, day in enumerate((3, 9, 9, 1))
        ],
        make_landing(200, "withdrawn.csv", 1, csv_texts[0]),
        make_landing(201, "withdrawn.csv", 2, None),
    ]


def _archive():
    def make_record(**overrides):
        defaults = {
            "crash_date": date(1990, 3, 5),
            "location": "Northtown, Arland",
            "operator": "Blue Airways",
        }
        return {
            **defaults,
            "type": "Maker X1",
            "aboard": 100,
            "fatalities": 10,
            "ground": 0,
            **overrides,
        }

    base = make_record()
    undated = make_record(crash_date=None, operator=None)
    blank = make_record(crash_date=None, operator="")
    extreme = make_record(
        aboard=-(2**31), fatalities=2**31 - 1, type=" Lead", crash_date=date(1991, 4, 1)
    )
    files = {
        "a/Year=1990/data.parquet/1.parquet": [base, base, undated],
        "a/Year=1990/data.parquet/2.parquet": [undated, base, base],
        "a/Year=1990/data.parquet/3.parquet": [base, undated, undated],
        "a/Year=1990/data.parquet/4.parquet": [base, base, blank],
        "a/Year=1990/data.parquet/5.parquet.tmp": [base, undated, base],
        "a/Year=1991/data.parquet/1.parquet": [base, base, undated],
        "a/Year=1990.0/data.parquet/1.parquet": [base],
        "a/Year=nan/Year=1990/data.parquet/1.parquet": [undated],
        "a/FiscalYear=0999/data.parquet/1.parquet": [undated],
        "a/year=1990/data.parquet/1.parquet": [extreme],
        "YEAR=1990/month=03/1.parquet": [base] * 7 + [extreme],
        "b/Year=1990/Month=4/1.parquet": [base, undated],
        "b/Year=1990/Month=4/deeper/1.parquet": [base],
        "b/Year=1990/Month=123/1.parquet": [base],
        "loose-1.parquet": [extreme],
        "loose-2.parquet": [extreme],
    }
    return [
        {"file_path": path, "row_no": 2 * i, **row}
        for path, rows in files.items()
        for i, row in enumerate(rows)
    ]


def _head_counts():
    counts = [
        ("A", 3, 1),
        ("A", 3, 1),
        (None, 0, 0),
        ("", 4, -1),
        ("B", 2, 5),
        ("B", None, 1),
    ]
    return [
        dict(zip(("aircraft_type", "aboard", "survivors"), entry)) for entry in counts
    ]


def _objects():
    keys = [
        *(
            "t/year=1990/a.parquet",
            "t/Year=1990/a.parquet",
            "t/Year=1991/Month=1/a.parquet",
            "t/year=1992/",
        ),
        *(
            "t/year=1993_old/a.parquet",
            "t/year=1993.0/a.parquet",
            "t/year=1993/_SUCCESS",
            "t/year=81/a.parquet",
        ),
        *(
            "t/old_year=19945/a.parquet",
            "t/year=1995.parquet",
            "t/_temporary/year=1996/a.parquet",
            "t/a.PARQUET",
        ),
        *(
            "t/year=1997/.a.parquet",
            "t/year=/a.parquet",
            "t/inner/year=1998/year=1999/a.parquet",
            "top.parquet",
        ),
        *(
            "t2/year=1990/a.parquet",
            "year=1990/a.parquet",
            "t//year=1990/a.parquet",
            "t/year=2000/é.parquet",
        ),
    ]
    drifted_schema = column_list(
        ("ABOARD", None),
        ("Aboard", "DOUBLE"),
        ("aboard", "int"),
        (None, "int"),
        ("extra", "int"),
    )
    return [
        *map(stored_object, keys),
        stored_object("t/year=2000/z.parquet", file_schema=drifted_schema + [None]),
        stored_object(
            "t/year=2001/a.parquet", file_schema=None, num_rows=None, size_bytes=0
        ),
        stored_object(
            "t/year=2002/a.parquet", file_schema=[], modified_at=make_timestamp(9)
        ),
        *[
            stored_object(
                f"t/year=2001/part-{i}.parquet", size_bytes=(i * 16 % 80) * MIB
            )
            for i in range(40)
        ],
    ]


def _tables():
    declared_schema = column_list(("Crash_Date", "DATE"), ("aboard", "int"))
    locations = [("s", "t", "t/"), ("other", "t", "t"), ("s", "inner", "t/inner")]
    locations += [("s", "gone", "gone/"), ("s", "e", "")]
    return [
        {
            "schemaname": schema,
            "tablename": table,
            "location": location,
            "declared_schema": declared_schema,
        }
        for schema, table, location in locations
    ]


def _partitions():
    partitions = [
        ("s", "t", 1990, "t/Year=1990"),
        ("s", "t", 1991, "t/year=1991/"),
        ("s", "t", 1980, "t/year=1990/"),
        ("s", "t", 1981, "t/YEAR=1970_old/"),
        ("s", "t", 2000, "t/latest/"),
        ("s", "unknown", 1990, "t/year=1990/"),
    ]
    return [
        dict(zip(("schemaname", "tablename", "partition_year", "location"), entry))
        for entry in partitions
    ]


def _places():
    places = [
        (1, "Mainland", "continent", None),
        (2, "Twin", "region", 3),
        (3, "Arland", "country", 1),
        (4, "TWIN", "country", 3),
        (5, "Hill District", "district", 2),
        (6, "Loopshire", "region", 7),
        (7, "Loop Again", "alias", 6),
        (8, "Orphan", "region", 999),
        *[(10 + i, f"Old Name {i}", "alias", 9 + i if i else 3) for i in range(10)],
    ]
    return [
        dict(zip(("place_id", "place_name", "kind", "parent_id"), place))
        for place in places
    ]


EDGE_CASE_TABLES = {
    "crash_reports": _reports(),
    "report_revisions": _revisions(),
    "landed_files": _landings(),
    "archive_rows": _archive(),
    "survival_counts": _head_counts(),
    "lake_objects": _objects(),
    "catalog_tables": _tables(),
    "catalog_partitions": _partitions(),
    "place_names": _places(),
}
