from datetime import date

import pytest
from pyspark.sql.functions import array_remove, lit, transform

from gatetally import schemas
from gatetally.functions import markup
from gatetally.operators import manifest
from gatetally.rules import DateRange, NoFilesInRange
from gatetally.sources.tables import create_small_df
from tests.compare import collect_sorted_rows

PAGES = {
    "quoting and case": (
        """<a href="a"><A HREF='b'><a href=c><a\nid=x\nhref\n=\n"d"/>""",
        ["a", "b", "c", "d"],
    ),
    "other attributes": (
        '<a data-href="no" hreflang=no title="href=no >" href="a">',
        ["a"],
    ),
    "the first href wins": ('<a href="a" href="no"><a href href="no">', ["a"]),
    "no space between attributes": ("""<a id="x"href="a"><a/href='b'>""", ["a", "b"]),
    "quotes inside values": (
        """<a title=it's href="a'b"><a href='c"d'>""",
        ["a'b", 'c"d'],
    ),
    "other elements": (
        '<area href="no"><link href="no"><abbr href="no"></a href="no">',
        [],
    ),
    "inside an attribute": ("""<img alt="<a href='no'>"><a href=a>""", ["a"]),
    "comments": ("<!-- > <a href=no> --><!--><a href=a><!-- <a href=no>", ["a"]),
    "scripts and styles": (
        "<SCRIPT>'<!-- <a href=no>'</script ><a href=a><style><a href=no></style>",
        ["a"],
    ),
    "a script in a comment": ("<!-- <script> --><a href=a><script></script>", ["a"]),
    "a bare less-than sign": ("1 < 2 <a href=a>", ["a"]),
    "character references": ('<a href="a&amp;b&#47;c">', ["a&b/c"]),
    "newer references": (
        '<a href="d&sol;a&lowbar;b&#46txt&#x3f&amp;sol;">',
        ["d/a_b.txt?&sol;"],
    ),
    "an unfinished tag": ('<a href=a><a href="no', ["a"]),
    "a very long tag": (
        "<a " + "x=y " * 50_000 + "href=a>" + "<!--" + "-" * 200_000,
        ["a"],
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_link_extraction_matches_browser_parsing(spark, name):
    html, expected = PAGES[name]
    links = array_remove(
        transform(markup.extract_anchor_attributes(lit(html)), markup.href), ""
    )
    assert spark.range(1).select(links).first()[0] == expected


def test_duplicate_pages_are_counted_once(spark):
    html = '<a href="d/turnstile_180106.txt">' * 2
    html += '<a href="d/turnstile_180106.txt?x=1"><a href="turnstile_1801.txt">'
    pages_df = create_small_df(
        spark,
        [(1, "https://host.example/open/index.html", None, html)] * 3,
        schemas.INDEX_PAGES,
    )
    assert collect_sorted_rows(
        manifest.extract_file_links(pages_df), "file_url", "occurrences"
    ) == [("https://host.example/open/d/turnstile_180106.txt", 2)]


def test_date_range_is_inclusive_and_requires_matching_file(spark):
    file_names = [
        "turnstile_180120.txt",
        "turnstile_180113.txt",
        "turnstile_180106.txt",
    ]
    files_df = create_small_df(
        spark, [(name, 0, None) for name in file_names], schemas.LANDED_FILES
    )
    ordered_df = manifest.load_order(
        files_df, DateRange.parse("2018-01-06", "2018-01-13")
    )
    assert [row.load_order for row in ordered_df.orderBy("file_date").collect()] == [
        1,
        2,
        None,
    ]
    with pytest.raises(NoFilesInRange):
        manifest.load_order(files_df, DateRange(start=date(2019, 1, 1)))


@pytest.mark.parametrize(
    "bounds",
    [
        ("2018-02-01", "2018-01-01"),
        ("2018-02-30", None),
        (None, "01/02/2018"),
        ("", ""),
    ],
)
def test_rejects_invalid_date_ranges(bounds):
    with pytest.raises(ValueError):
        DateRange.parse(*bounds)
