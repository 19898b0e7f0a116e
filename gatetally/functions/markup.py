"""Extract links from an HTML page the way a browser's tokenizer would.

A single regex scans the page from left to right and consumes each comment, raw-text element and tag in full,
so anchor-like text inside them is never matched. Quantifiers are possessive to prevent backtracking:
the scan runs in linear time and constant stack space, regardless of page length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_reflect,
    when,
)

# Elements whose content is text rather than markup.
_RAW_TEXT_ELEMENTS = "script|style|textarea|title|xmp|iframe|noembed|noframes"

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+"""
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"

_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_DECLARATION = r"<[!?][^>]*+"
_RAW_TEXT = (
    rf"<({_RAW_TEXT_ELEMENTS}){_TAG_NAME_END}{_ATTRIBUTES}.*?(?:</\1{_TAG_NAME_END}|\z)"
)
_ANCHOR = rf"<a{_TAG_NAME_END}({_ATTRIBUTES})>"
_OTHER_TAG = rf"</?[a-z][^\s/>]*+{_ATTRIBUTES}"
_MARKUP = "(?is)" + "|".join([_COMMENT, _DECLARATION, _RAW_TEXT, _ANCHOR, _OTHER_TAG])
_ANCHOR_GROUP = 2

_BEFORE_HREF = rf"(?:[\s/]++|(?!href(?:[\s/=]|\z)){_ATTRIBUTE})*+"
_HREF = rf"""(?is)\A{_BEFORE_HREF}href\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|\S*+)"""

# Named character references for URL punctuation that were added in HTML5.
_NAMED_PUNCTUATION = {
    "colon": ":",
    "equals": "=",
    "lowbar": "_",
    "num": "#",
    "percnt": "%",
    "period": ".",
    "quest": "?",
    "sol": "/",
    "UnderBar": "_",
}
_NUMERIC_REFERENCE = r"(&#(?:\d++|[xX]\p{XDigit}++));?"


def extract_anchor_attributes(html: Column) -> Column:
    """Return the non-empty attribute strings of all anchor tags, in document order."""
    return array_remove(regexp_extract_all(html, lit(_MARKUP), _ANCHOR_GROUP), "")


def href(attributes: Column) -> Column:
    """An anchor's first ``href`` with character references resolved; empty if it has none."""
    raw_href = regexp_extract(attributes, _HREF, 1)
    html4_href = regexp_replace(raw_href, _NUMERIC_REFERENCE, "$1;")
    for name, character in _NAMED_PUNCTUATION.items():
        html4_href = replace(html4_href, lit(f"&{name};"), lit(f"&#{ord(character)};"))
    unescaped_href = try_reflect(
        lit("org.apache.commons.text.StringEscapeUtils"),
        lit("unescapeHtml4"),
        html4_href,
    )
    return coalesce(when(attributes.contains("&"), unescaped_href), raw_href)
