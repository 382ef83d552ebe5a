"""Brute-force reference implementations that share no code with the jobs they verify."""

import csv
import io
import math
from collections import Counter, defaultdict
from html.parser import HTMLParser
from itertools import combinations
from xml.etree.ElementTree import TreeBuilder

from starloom.register.fields import FIELDS
from tests.support import run_named_query


class _HTMLTreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tree, self.open_tags = TreeBuilder(), []

    def handle_starttag(self, tag, attributes):
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.tree.start(
                tag, {name: value or "" for name, value in reversed(attributes)}
            )
            self.open_tags.append(tag)

    def handle_endtag(self, tag):
        depth = self.open_tags.count(tag)
        while depth and self.open_tags.count(tag) == depth:
            self.tree.end(self.open_tags.pop())

    def handle_data(self, text):
        if self.open_tags[-1] not in ("script", "style"):
            self.tree.data(text)


def parse_html(html):
    """Parse a page into an element tree with the standard library's HTML parser."""
    parser = _HTMLTreeParser()
    parser.feed(f"<whole-page>{html or ''}")
    parser.close()
    parser.handle_endtag("whole-page")
    return parser.tree.close()


def text_of(element):
    return None if element is None else "".join(element.itertext())


def find_rule_elements(html, rules):
    """Map each rule's field name to its matching element, or None if there is no match."""
    page = parse_html(html)
    return {
        rule["field_name"]: page.find(
            f".//{rule['tag_name']}[@id='{rule['element_id']}']"
        )
        for rule in rules
    }


def extract_span_texts(element):
    return [text_of(span) for span in element.iter("span")]


def extract_listing_cells(html):
    """Return the seven fields of each listing on a result page, keyed by slot_no."""
    rows = parse_html(html).findall(".//table[@id='hosp']/tbody/tr")
    cells = [[text_of(cell) or None for cell in row.findall("td")] for row in rows[:20]]
    return {
        slot_no: texts[1:8] for slot_no, texts in enumerate(cells, 1) if len(texts) >= 9
    }


def deduplicate_rows(rows, id_column):
    return list({row[id_column]: row for row in rows}.values())


def extract_slot_records(tables, planned=True):
    """Yield a raw record for every planned slot of the searches that have captures.

    If ``planned`` is false, yield one for every captured slot instead.
    """
    rules = tables["field_rules"]
    captures = tables["detail_pages"]
    latest_capture_by_slot = {
        (page["search_id"], page["page_no"], page["slot_no"]): page
        for page in sorted(
            captures, key=lambda page: (page["captured_at"], page["capture_id"])
        )
        if page["html"]
    }
    planned_slots = [
        (search["search_id"], page_no, slot_no)
        for search in tables["crawl_searches"]
        if any(page["search_id"] == search["search_id"] for page in captures)
        for page_no in range(1, (search["page_count"] or 0) + 1)
        for slot_no in range(1, 21)
    ]
    captured_slots = {
        (page["search_id"], page["page_no"], page["slot_no"]) for page in captures
    }
    for slot in planned_slots if planned else sorted(captured_slots):
        capture = latest_capture_by_slot.get(slot, {})
        elements = find_rule_elements(capture.get("html"), rules)
        row = dict(zip(("search_id", "page_no", "slot_no"), slot))
        for rule, (name, element) in zip(rules, elements.items()):
            is_list = rule["is_list"] and element is not None
            row[name] = (
                str(extract_span_texts(element))
                if is_list
                else text_of(element) or None
            )
        yield {**row, "capture_id": capture.get("capture_id")}


def parse_uploaded_records(uploads):
    """Yield the valid records of each file's latest upload, parsed with the ``csv`` module."""
    sorted_uploads = sorted(
        uploads, key=lambda upload: (upload["landed_at"], upload["file_id"])
    )
    for upload in deduplicate_rows(sorted_uploads, "file_name"):
        text = (upload["csv_text"] or "").removeprefix("\ufeff")
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        complete_rows = rows[:-1] if text.count('"') % 2 else rows
        for record_no, row in enumerate(complete_rows):
            if record_no and len(row) == len(FIELDS):
                values = {name: value or None for name, value in zip(FIELDS, row)}
                yield {**upload, "record_no": record_no, **values}


def services_by_record(data_dir):
    services = defaultdict(set)
    for item in run_named_query("service_items", data_dir):
        if item["service_name"] is not None:
            services[item["record_id"]].add(item["service_name"])
    return services


def services_by_facility(data_dir):
    services = services_by_record(data_dir)
    facilities = run_named_query("facilities", data_dir)
    return {
        facility["facility_code"]: services[facility["record_id"]]
        for facility in facilities
    }


def count_subsets(baskets):
    """Count the baskets containing each non-empty itemset, keyed by sorted tuple."""
    return Counter(
        subset
        for items in baskets
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )


def edit_distance(first, second):
    costs = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        previous_costs, costs = costs, [i]
        for j, second_char in enumerate(second):
            substitution_cost = previous_costs[j] + (first_char != second_char)
            costs.append(
                min(costs[-1] + 1, previous_costs[j + 1] + 1, substitution_cost)
            )
    return costs[-1]


def trigrams(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}


def jaccard(first, second):
    return len(first & second) / len(first | second)


def haversine_km(first, second):
    """Return the great-circle distance in km between two (longitude, latitude) pairs."""
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*first, *second))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)
    return 2 * 6371 * math.asin(min(half_chord, 1))
