"""Test recovery of fields whose HTML element ID was renamed. The pages are synthetic."""

from starloom.plans.crawl.renames import renamed_element_recovery
from tests.support import assert_same_rows, write_rows


def run_rename_recovery(spark, data_dir, pages):
    """Run recovery on (capture_id, element IDs) pairs with scalar rules a, b, c and list rule d."""
    rules = [
        dict(
            field_name=name,
            field_no=i,
            tag_name="div",
            element_id=name,
            is_list=name == "d",
        )
        for i, name in enumerate("abcd")
    ]
    captures = []
    for capture_id, ids in pages:
        span = f"<span>{capture_id or ''}</span>"
        html = "".join(
            f'<p id="aside"></p><div id="{name}">{span}</div>' for name in ids.split()
        )
        captures.append({"capture_id": capture_id, "html": html or None})
    write_rows(data_dir, "field_rules", rules)
    write_rows(data_dir, "detail_pages", captures)
    return renamed_element_recovery(spark, data_dir)


def test_replacement_id_with_highest_coverage_is_applied_to_all_captures(
    spark, data_dir
):
    pages = [
        (0, "a advert b2 b3 c d2"),
        (1, "a advert b2 b3 c d2"),
        *[(2, "b2 a advert c")] * 3,
        (3, "a b c d advert"),
        (4, "b2"),
        (5, ""),
    ]
    scalars = [(capture_id, "b", "b2", str(capture_id)) for capture_id in (1, 2, 4)]
    lists = [(0, "d", "d2", "['']"), (1, "d", "d2", "['1']")]
    assert_same_rows(
        run_rename_recovery(spark, data_dir, pages),
        [(0, "b", "b2", None), *scalars, *lists],
    )


def test_rejects_replacement_id_covering_only_half_of_missing_elements(spark, data_dir):
    pages = [(1, "a b2 c d"), (1, "a b2 c d"), (2, "a c d")]
    assert_same_rows(run_rename_recovery(spark, data_dir, pages), [])
