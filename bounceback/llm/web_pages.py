"""Extract the visible text, title and links from an archived HTTP response."""

import codecs
import html
import io
import re
import zlib
from typing import NamedTuple

from bounceback.llm.warc import Message

# Elements whose opening and closing tags introduce a line break.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
# Maps each linking element to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "img": "src",
    "link": "href",
}
HTML_TYPES = ("text/html", "application/xhtml+xml")
MAX_INFLATED_BYTES = 2**27

# Every alternative can also terminate at end of input, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|noscript|template|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class Page(NamedTuple):
    """The visible text and HTML metadata of a web page."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def read_page(response: Message) -> Page | None:
    """Parse an HTML or plain-text response, returning None for other content types.

    A missing Content-Type is treated as HTML. Raises ValueError if the transfer or content
    encoding cannot be decoded.
    """
    content_type = response.get("Content-Type") or HTML_TYPES[0]
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None
    text = _decode(
        _inflate(response.get("Content-Encoding"), extract_payload(response)),
        content_type,
    )
    return parse_html(text) if media_type in HTML_TYPES else Page(text, None, [], [])


def extract_payload(response: Message) -> bytes:
    """Return the dechunked body, or the original body if the crawler already dechunked it."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    stream, chunks = io.BytesIO(response.body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,15})[ \t]*(;.*)?\r?\n", stream.readline()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return b"".join(chunks) if chunks else response.body


def parse_html(markup: str) -> Page:
    """Parse HTML in linear time, producing one line of text per block element.

    Scripts, styles and comments are stripped.
    """
    parts = _MARKUP.split(markup)
    lines = [[parts[0]]]
    title = None
    metas = []
    links = []
    for start in range(1, len(parts), _MARKUP.groups + 1):
        hidden_tag, content, tag, attributes, text = parts[
            start : start + _MARKUP.groups + 1
        ]
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in BLOCK_ELEMENTS:
                lines.append([])
            if tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif (url_attr := LINK_ATTRIBUTES.get(tag)) and (
                url := _parse_attributes(attributes).get(url_attr)
            ):
                links.append({"path": f"{tag.upper()}@/{url_attr}", "url": url})
        elif title is None and hidden_tag and hidden_tag.lower() == "title":
            title = _normalize_text(content)
        if text:
            lines[-1].append(text)
    normalized_lines = (_normalize_text("".join(line)) for line in lines if line)
    return Page("\n".join(filter(None, normalized_lines)), title, metas, links)


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(source)
    return {name.lower(): _unescape("".join(values)) for name, *values in matches}


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )


def _inflate(encoding: str | None, payload: bytes) -> bytes:
    encoding = (encoding or "identity").lower()
    if encoding == "identity":
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported Content-Encoding {encoding}")
    is_raw_deflate = encoding == "deflate" and int.from_bytes(payload[:2]) % 31 != 0
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else 32 + zlib.MAX_WBITS
    )
    try:
        content = decompressor.decompress(payload, MAX_INFLATED_BYTES + 1)
    except zlib.error as error:
        raise ValueError(f"damaged {encoding} content") from error
    if len(content) > MAX_INFLATED_BYTES:
        raise ValueError(f"content inflates to over {MAX_INFLATED_BYTES} bytes")
    return content


def _decode(content: bytes, content_type: str) -> str:
    """Decode using the BOM, HTTP header or markup charset, in that order, falling back to UTF-8."""
    bom_encodings = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        content[:1024].decode("latin-1")
    )
    encoding = (
        bom_encodings[0]
        if bom_encodings
        else charset_match[1] if charset_match else "utf-8"
    )
    try:
        return content.decode(encoding, errors="replace")
    except (LookupError, ValueError):
        return content.decode(errors="replace")
