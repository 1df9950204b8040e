"""Extract the readable text, title and links from HTML in linear time, tolerating malformed markup."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from contextlib import suppress
from html import unescape
from typing import NamedTuple

# Quoted attribute values may contain ">". An unclosed tag, comment or hidden element extends to the end of the page.
_TAG_TAIL_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*>?"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|noscript|title)(?![^\s/>]){_TAG_TAIL_PATTERN}(.*?)(?:</\1(?![^\s/>])[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*)({_TAG_TAIL_PATTERN})"
    rf"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_HREF_PATTERN = re.compile(
    r"""(?<![\w-])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)

# Separators that replace these elements' opening and closing tags in the extracted text.
_TAG_SEPARATORS = dict.fromkeys(("td", "th"), " ") | dict.fromkeys(
    """address article aside blockquote br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr ul""".split(),
    "\n",
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Pages that declare these charsets actually use their Windows supersets, which is also how browsers decode them.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "euc_kr": "cp949",
}
# Python codecs that are not charsets. Decoding a page with one would garble it or take quadratic time.
_NON_CHARSET_CODECS = ("idna", "punycode", "raw-unicode-escape", "unicode-escape")


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[str]


def _iter_declared_charsets(declarations: bytes) -> Iterator[str]:
    for label in _CHARSET_PATTERN.findall(declarations):
        with suppress(LookupError):
            if (name := codecs.lookup(label.decode()).name) not in _NON_CHARSET_CODECS:
                yield _CHARSET_SUPERSETS.get(name, name)


def decode(content: bytes, content_type: str) -> str:
    """Decode page content, replacing invalid bytes with U+FFFD.

    Encoding precedence is the byte-order mark, the Content-Type charset, the in-page declaration, then UTF-8.
    """
    bom_encodings = [
        encoding
        for bom, encoding in _BYTE_ORDER_MARKS.items()
        if content.startswith(bom)
    ]
    # A page declares its charset in the first 1024 bytes. An ASCII-readable declaration rules out UTF-16 and UTF-32.
    declared = [
        name
        for name in _iter_declared_charsets(content[:1024])
        if not name.startswith(("utf-16", "utf-32"))
    ]
    for encoding in [
        *bom_encodings,
        *_iter_declared_charsets(content_type.encode()),
        *declared,
    ]:
        with suppress(LookupError, UnicodeError):
            return content.decode(encoding, "replace")
    return content.decode(errors="replace")


def _collapse_whitespace(line: str) -> str:
    # Fast path: the ASCII space is the only printable whitespace, so most lines do not need to be split.
    return (
        line.strip()
        if line.isprintable() and "  " not in line
        else " ".join(line.split())
    )


def parse_html(html: str) -> Page:
    """Parse HTML into a ``Page`` with one line per block and whitespace collapsed. Links are left unresolved."""
    parts = _MARKUP_PATTERN.split(html)
    title = None
    fragments = [unescape(parts[0].replace("\n", " "))]
    links = []
    preformatted = False
    for hidden_tag, inner_text, tag, attributes, tail_text in zip(
        *(parts[i::5] for i in range(1, 6)), strict=True
    ):
        if tag:
            tag = tag.lower()
            fragments.append(_TAG_SEPARATORS.get(tag.lstrip("/"), ""))
            if tag in ("pre", "/pre"):
                preformatted = tag == "pre"
            elif tag == "a" and (href := _HREF_PATTERN.search(attributes)):
                links.append(unescape(href[href.lastindex]).strip())
        elif title is None and hidden_tag and hidden_tag.lower() == "title":
            title = _collapse_whitespace(unescape(inner_text))
        if tail_text:
            fragments.append(
                unescape(tail_text if preformatted else tail_text.replace("\n", " "))
            )
    lines = map(_collapse_whitespace, filter(None, "".join(fragments).split("\n")))
    return Page(title, "\n".join(filter(None, lines)), links)
