"""A small synthetic register of edge cases. All names, contacts and malformed values are fictional.

One facility code accounts for a third of the records. The data includes duplicates, ties and
late-arriving rows, crawl 3 is missing, and some wards lie on the date line and at the pole.
"""

import csv
import html
import io
import random
from datetime import datetime, timedelta

from starloom.register.fields import (
    COMMON_SERVICES,
    COUNT_FIELDS,
    FIELDS,
    SERVICE_LISTS,
    WEEKDAYS,
)
from tests.support import record

CRAWLS = (1, 2, 4, 5)
HOT_CODE = "F00"
SERVICES = (
    "Wound Care",
    "Vaccination",
    "Children's Ward",
    "X-Ray, Oral",
    "Échographie",
    "Births",
)
NAMES = (
    "St. Mary Clinic",
    "St Marys Clinic",
    "ST MARK CLINIC",
    "Ọ̀yọ́ Post",
    "Ab",
    "Abc",
    "--",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    "[]",
    " ",
    'say "hi", twice',
    "back\\slash\\",
    "a\nb",
    "a\r\nb",
    "𝔘",
    "ｚ",
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    "two",
    "-1",
    "3.9",
    "1,200",
    " 7\t",
    "+2",
    "0042",
    "9999",
    str(2**31),
    "٣",
)
EDGE_CASE_DATES = (
    "2023-02-30",
    "0000-01-01",
    "0001-01-01",
    "2099-01-01",
    " 2001-05-06 ",
    "2001-5-6",
)
EDGE_CASE_LISTS = (
    None,
    "[]",
    "['']",
    "['Births', 'Births', '']",
    "['Wound Care', 'Vacc",
    "[ \"a]b\" ,'it\\'s' ]",
    "Births, wound care ,",
    "['Births',]",
)
EDGE_CASE_VALUES = {
    **dict.fromkeys(FIELDS, EDGE_CASE_TEXTS),
    **dict.fromkeys(COUNT_FIELDS, EDGE_CASE_NUMBERS),
    **dict.fromkeys(SERVICE_LISTS, EDGE_CASE_LISTS),
    **dict.fromkeys(COMMON_SERVICES, (None, "", "YES", " no ", "maybe")),
    **dict.fromkeys(
        ("longitude", "latitude"), (None, "0", "-0.0", "1e2", "NaN", "181", " 8.5 ")
    ),
    "state_unique_id": ("LAGOS", "+23401", "0042", "42"),
    "postal_address": ("LAGOS", "+23401", "lagos", "Nil"),
    "start_date": EDGE_CASE_DATES,
    "days_of_operation": (None, "Mon - Fri", "monday, Monday,,SUNDAY", "['Friday']"),
    "hours_of_operation": (
        "12am-12am",
        "10:30pm to 6AM",
        "24:00-08:00",
        "13pm-2pm",
        "8-4",
    ),
    "phone_number": ("123", "[]", "00000000000", "0511 111 1111", "05111111111"),
    "email_address": ("Desk@Group.example ", "desk@group.example", "none"),
    "operation_status": (None, "Closed", "operational"),
    "license_status": (None, "Expired", "Suspended"),
}


def make_edge_case_tables():
    rng = random.Random(11)
    wards = _make_wards(rng)
    facilities = [_make_facility(rng, index, wards) for index in range(70)]
    return {
        "wards": wards,
        "field_rules": _make_field_rules(),
        "facility_records": _records(rng, facilities),
        "csv_files": _make_uploads(rng, facilities),
        **_make_crawl_tables(rng, facilities),
        **_make_agency_tables(rng, facilities),
        **_make_order_tables(rng),
    }


def _make_wards(rng):
    regions = {
        "North": (8.0, 9.0),
        "South": (8.3, 8.8),
        "Isles": (179.9, -16.0),
        "Ice": (0, 89.8),
    }
    wards = [
        {
            "state": state,
            "lga": f"Lga {index % 2}",
            "ward": f"Ward {index}",
            "population": rng.choice([None, 0, -5, *range(500, 9000, 500)]),
            "longitude": (lon + rng.uniform(0, 0.3) + 180) % 360 - 180,
            "latitude": lat + rng.uniform(0, 0.2),
        }
        for state, (lon, lat) in regions.items()
        for index in range(6)
    ]
    wards.append({**wards[0], "ward": "WARD 0 "})
    wards.append({**wards[1], "lga": "lga 1", "longitude": 0.0, "latitude": 0.0})
    wards.append({**wards[2], "state": "Empty", "longitude": None})
    return [{"ward_id": ward_id, **ward} for ward_id, ward in enumerate(wards, 1)]


def _make_facility(rng, index, wards):
    ward = rng.choice(wards[:24:3])
    nearby_ward = rng.choice([ward] * 8 + wards[:24:12])
    return {
        **dict.fromkeys(FIELDS),
        **{name: str(rng.randrange(4)) for name in COUNT_FIELDS},
        **{name: rng.choice(["Yes", "No"]) for name in COMMON_SERVICES},
        **{
            name: repr(rng.sample(SERVICES, rng.randrange(3))) for name in SERVICE_LISTS
        },
        **{name: ward[name] for name in ("state", "lga", "ward")},
        "facility_code": f"F{index:02d}",
        "facility_name": rng.choice(NAMES),
        "registration_no": f"R{index // 2}",
        "start_date": f"{rng.randrange(2010, 2020)}-03-01",
        "ownership": rng.choice(["Public", "Private"]),
        "ownership_type": rng.choice(["District", "Faith Based"]),
        "facility_level": rng.choice(["Primary", "Primary", "Secondary", "Tertiary"]),
        "days_of_operation": ", ".join(rng.sample(WEEKDAYS, 2)),
        "hours_of_operation": rng.choice(["24 Hours", "8am - 4pm", "08:00-16:30"]),
        "physical_location": f"{rng.randrange(4)} Old Market Road",
        "longitude": f"{nearby_ward['longitude'] + rng.choice([0, 0, 0.001, 0.002]):.5f}",
        "latitude": f"{nearby_ward['latitude'] - rng.choice([0, 0, 0.001, 0.003]):.5f}",
        "phone_number": f"0512345{rng.randrange(90):04d}",
        "alternate_number": rng.choice([None, "0800 123 456", f"0512345{index:04d}"]),
        "operation_status": "Operational",
        "registration_status": "Registered",
        "license_status": "Licensed",
    }


def _make_listing(rng, facilities):
    """Return a facility listing with random edge-case values, or an all-null failed listing."""
    if rng.random() < 0.04:
        return dict.fromkeys(FIELDS)
    listing = dict(facilities[0] if rng.random() < 1 / 3 else rng.choice(facilities))
    for name in FIELDS:
        if rng.random() < (0.25 if name == "license_status" else 0.1):
            listing[name] = rng.choice(EDGE_CASE_VALUES[name])
    return listing


def _records(rng, facilities):
    records = []
    for record_id in range(400):
        crawl = rng.choice(CRAWLS)
        scraped_at = datetime(2024, crawl, 28) + timedelta(hours=rng.randrange(120))
        landed_at = scraped_at + timedelta(days=rng.choice([0, 0, 0, 45]))
        timestamps = {"scraped_at": scraped_at, "landed_at": landed_at}
        records.append(
            record(record_id, crawl, **timestamps, **_make_listing(rng, facilities))
        )
    return records + rng.choices(records, k=20)


def _make_field_rules():
    return [
        {
            "field_name": name,
            "field_no": field_no,
            "csv_name": "number_of_N/M" if name == "number_of_nm" else name.title(),
            "tag_name": "div",
            "element_id": "unique_id" if name == "facility_code" else name,
            "is_list": name in SERVICE_LISTS,
        }
        for field_no, name in enumerate(FIELDS, 1)
    ]


def csv_text(listings, line_terminator="\n"):
    buffer = io.StringIO()
    header = [rule["csv_name"] for rule in _make_field_rules()]
    rows = [[listing.get(name) for name in FIELDS] for listing in listings]
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *rows])
    return buffer.getvalue()


def _make_uploads(rng, facilities):
    def make_csv(line_terminator="\n"):
        return csv_text(
            [_make_listing(rng, facilities) for _ in range(12)], line_terminator
        )

    csv_files = [
        ("sent_twice.csv", make_csv()),
        ("sent_twice.csv", make_csv("\r\n")),
        ("marked.csv", "\ufeff" + make_csv() + "\n\r\n"),
        ("uneven.csv", make_csv() + "too,few\n" + "," * 56 + "\n" + "," * 55),
        ("cut_off.csv", make_csv() + "," * 55 + '"never\nclosed'),
        ("renamed.csv", "code" + make_csv().removeprefix("Facility_Code")),
        ("header.csv", csv_text([])),
        ("empty.csv", ""),
        ("missing.csv", None),
    ]
    metadata = {"search_id": 6, "landed_at": datetime(2024, 6, 9)}
    return [
        {"file_id": file_id, "file_name": name, "csv_text": content, **metadata}
        for file_id, (name, content) in enumerate(csv_files, 1)
    ]


def _make_detail_page(rng, listing):
    templates = (
        *['<div id="{id}">{text}</div>'] * 8,
        "<DIV class='a>b' ID='{id}'><b>{text}</b><br>&nbsp;</DIV>",
        "<div id={id}>{text}<!-- <div id=state>old</div> --><style>p {{}}</style></div>",
        '<p id="{id}">other tag</p><div id="{id}">{text}</div><div id="{id}">again</div>',
        '<section><div id="{id}">{text}<i>left open</section>',
        '<div data-id="{id}">look-alike</div>',
    )
    parts = [
        "<script>let x = '<div id=\"unique_id\">no</div>';</script><div id=view_details>"
    ]
    for rule in _make_field_rules():
        text = html.escape(listing[rule["field_name"]] or "")
        if rule["is_list"]:
            items = rng.choices([*SERVICES, "", "a<span>b</span>"], k=rng.randrange(3))
            text = " ".join(f"<span>{item}</span>" for item in items)
        parts.append(rng.choice(templates).format(id=rule["element_id"], text=text))
    return "\n".join(parts[: rng.choice([20, 99, 99, 99])])


def _make_result_page(codes):
    def render_row(code):
        cells = (
            ["1", "North", "", " W&amp;1 ", code, *["<a>x</a>"] * 4]
            if code != "-"
            else ["ad"]
        )
        return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"

    rows = [render_row(code) for code in codes]
    table = "<table id={}><thead><tr><td>no.</td></tr></thead><tbody>{}</tbody></table>"
    return table.format("menu", "".join(rows[:1])) + table.format("hosp", "".join(rows))


def _make_crawl_tables(rng, facilities):
    start = datetime(2024, 7, 1, 23, 30)
    page_counts = {
        **dict.fromkeys([*CRAWLS, 6], 5),
        70: 2,
        71: 1,
        72: None,
        73: 0,
        74: 1,
        75: -1,
    }
    searches = [
        {
            "search_id": search_id,
            "round_no": min(search_id, 7),
            "base_link": " https://register.example/?q=Ä&page=",
            "page_count": page_count,
            "started_at": datetime(2024, min(search_id, 7), 1),
        }
        for search_id, page_count in page_counts.items()
    ]

    def sample_page_and_timestamp():
        search_id, page_no = rng.choice(
            [(70, 1), (70, 1), (70, 2), (71, 1), (72, 1), (99, 3)]
        )
        timestamp = start + timedelta(minutes=5 * rng.randrange(30))
        return {"search_id": search_id, "page_no": page_no}, timestamp

    fetches, captures = [], []
    for fetch_id in range(24):
        page, timestamp = sample_page_and_timestamp()
        codes = rng.choices(
            [HOT_CODE, HOT_CODE, "F01", "", "-"], k=rng.choice([0, 6, 23])
        )
        response = {"http_status": 200, "html": _make_result_page(codes)}
        response.update(rng.choice([{}] * 6 + [{"http_status": 503}, {"html": None}]))
        fetches.append(
            {"fetch_id": fetch_id, "fetched_at": timestamp, **page, **response}
        )
    full_page = {
        "search_id": 70,
        "http_status": 200,
        "html": _make_result_page([HOT_CODE, "-"] * 12),
    }
    fetches.append(
        {"fetch_id": 24, "page_no": 2, "fetched_at": start + timedelta(1), **full_page}
    )
    for capture_id in range(90):
        page, timestamp = sample_page_and_timestamp()
        content = _make_detail_page(rng, _make_listing(rng, facilities))
        capture = {
            "slot_no": rng.choice([0, 21, *range(1, 13)]),
            "captured_at": timestamp + timedelta(microseconds=rng.choice([0, 0, 1])),
            "html": rng.choice([content] * 12 + [None, "", "<p>busy"]),
        }
        captures.append({"capture_id": capture_id, **page, **capture})
    return {
        "crawl_searches": searches,
        "listing_pages": fetches + fetches[:4],
        "detail_pages": captures + captures[:5] * 3,
    }


def _make_agency_tables(rng, facilities):
    entries, reviews = [], []
    for entry_id in range(80):
        facility = rng.choice(facilities)
        entry = {
            "entry_id": entry_id,
            "list_name": "insurer",
            "facility_code": rng.choice(
                [None, None, "F", f" {facility['facility_code']} "]
            ),
            "facility_name": rng.choice([None, *NAMES, "St Mar Clinik", "oyo post"]),
            "state": rng.choice([None, *[facility["state"].upper()] * 5]),
            "lga": facility["lga"] + " ",
            "phone_number": rng.choice([None, None, "123", facility["phone_number"]]),
            "longitude": rng.choice(
                [None, 0.0, float("nan"), float(facility["longitude"])]
            ),
            "latitude": float(facility["latitude"]),
        }
        entries.append(entry)
        for candidate in (
            facility,
            facility,
            rng.choice(facilities),
            {"facility_code": "gone"},
        ):
            review = {
                "review_id": len(reviews),
                "facility_code": candidate["facility_code"],
                "is_same": rng.choice([None, False, *[candidate is facility] * 8]),
                "reviewed_at": datetime(2024, 6, rng.randint(1, 2)),
            }
            reviews.append({"entry_id": entry_id, **review})
    return {"agency_entries": entries + entries[:3], "match_reviews": reviews}


def _make_order_tables(rng):
    def make_rows(count, key, **choices):
        samples = [
            {name: rng.choice(choices[name]) for name in choices} for _ in range(count)
        ]
        return [{key: index % 12, **row} for index, row in enumerate(samples)]

    texts = [None, "", "A", "a", "É"]
    words = [None, "", "red  green", "red red", "blue "]
    sizes = [None, 2, 10]
    return {
        "customer": make_rows(5, "c_custkey", c_name=texts, c_mktsegment=texts),
        "orders": make_rows(10, "o_orderkey", o_custkey=[None, *range(6)]),
        "part": make_rows(
            8, "p_partkey", p_name=words, p_brand=texts, p_type=texts, p_size=sizes
        ),
        "lineitem": make_rows(
            80,
            "l_orderkey",
            l_partkey=[None, *range(9)],
            l_returnflag=texts[:3],
            l_linestatus=["O"],
            l_quantity=[None, 1.0],
        ),
    }


def make_out_of_order_batches(records):
    """Split records into three randomly ordered batches, adding a far-future record to the first."""
    future_record = record(9999, facility_code="F99", og_services="Births")
    future_record["landed_at"] = datetime(2099, 1, 1)
    shuffled = random.Random(5).sample(records, len(records))
    return [future_record, *shuffled[0::3]], shuffled[1::3], shuffled[2::3]
