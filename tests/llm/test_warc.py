"""Test reading WARC files and round-tripping their derivatives. All crawl data is synthetic."""

import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from bounceback import cli
from bounceback.llm import queries, warc
from bounceback.llm.warc_derivatives import (
    Derivatives,
    build_derivatives,
    derive_records,
)
from bounceback.llm.web_pages import parse_html, read_page
from tests.llm.corpus import make_dataframe, generate_text, sort_rows

RECORD_SCHEMA = pa.schema({"record": pa.binary()})
PAGE_HTML = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"><TITLE>Caf&eacute; menu</TITLE>'
    '<style>p{margin:0}</style><script>var t="</p>";</script></head><body><!-- <p>ad -->'
    "<ul><li><a title='a > b' href=\"/a?x=1&amp;y=2\">Start</a></ul>"
    "<p>1 < 2, <b>so</b>up &amp;\n  thé<br><IMG SRC=pic.png>End"
)
PAGE_TEXT = "Start\n1 < 2, soup & thé\nEnd"


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "\r\n"]).encode() + body


def make_response_record(name, block, payload_digest=None, kind="response"):
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-IP-Address": "192.0.2.1",
        "WARC-Payload-Digest": payload_digest,
    }
    return warc.format_record(list(headers.items()), block)


def test_parse_html_extracts_text_title_and_links():
    page = parse_html(PAGE_HTML)
    assert (page.text, page.title, page.metas) == (
        PAGE_TEXT,
        "Café menu",
        [{"charset": "utf-8"}],
    )
    assert page.links == [
        {"path": "A@/href", "url": "/a?x=1&y=2"},
        {"path": "IMG@/src", "url": "pic.png"},
    ]


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", "<a href='", "<a ", "<title", "<?"]
)
def test_repeated_unclosed_markup_is_parsed_in_one_pass(opening):
    assert parse_html("seen" + opening * 100_000).text == "seen"


@pytest.mark.parametrize(
    "block",
    [
        make_http_response(
            "thé".encode("latin-1"), "content-type: text/plain;", "\tcharset=ISO-8859-1"
        ),
        make_http_response("<meta charset=cp1252>thé".encode("cp1252")),
        make_http_response(
            "thé".encode("utf-16"), "Content-Type: text/html; charset=utf-8"
        ),
        make_http_response(
            "thé".encode(), "Content-Type: text/html; charset=unheard-of"
        ),
        make_http_response(
            gzip.compress("thé".encode(), mtime=0), "Content-Encoding: gzip"
        ),
        make_http_response(
            zlib.compress("thé".encode(), wbits=-15), "Content-Encoding: deflate"
        ),
        make_http_response(
            b"3;x=y\r\nth\xc3\r\n1\r\n\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
        ),
    ],
    ids=["folded", "meta", "mark", "unknown", "gzip", "deflate", "chunked"],
)
def test_decodes_charsets_and_http_encodings(block):
    assert read_page(warc.parse_message(block)).text == "thé"


def test_derived_records_are_linked_and_preserve_source_headers():
    payload_digest = "sha256:" + hashlib.sha256(PAGE_HTML.encode()).hexdigest()
    raw = make_response_record(
        "menu",
        make_http_response(PAGE_HTML.encode(), "Vary: a", "Vary: b"),
        payload_digest,
    )
    source = warc.parse_record(raw)
    metadata, conversion = (
        warc.parse_record(record) for _, record in derive_records(raw)
    )

    for record in (metadata, conversion):
        assert record.get("WARC-Refers-To") == "<urn:test:menu>"
        assert record.get("WARC-Date") == source.get("WARC-Date")
        assert record.get("Source-Block-Digest") == source.get("WARC-Block-Digest")
        assert record.get("Source-Payload-Digest") == payload_digest
        assert warc.digest_matches(record.get("WARC-Block-Digest"), record.body)
    assert conversion.body.decode() == PAGE_TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(source.fields)
    assert envelope["Conversion-Record-ID"] == conversion.get("WARC-Record-ID")
    assert envelope["Block-Digest-Valid"] and http_metadata["Entity-Digest-Valid"]
    assert http_metadata["Headers"] == {"Vary": ["a", "b"]}

    tampered = warc.parse_record(next(derive_records(raw.replace(b"End", b"Fin")))[1])
    assert json.loads(tampered.body)["Envelope"]["Block-Digest-Valid"] is False
    assert warc.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_archive_derivatives_round_trip(spark, tmp_path):
    texts = {
        n: generate_text(n, 300_000 if n == 0 else 20) + "\r\n\r\nWARC/1.1\r\n"
        for n in range(6)
    }
    responses = [
        make_response_record(
            n, make_http_response(texts[n].encode(), "Content-Type: text/plain")
        )
        for n in texts
    ]
    warcinfo = make_response_record("opening", b"", kind="warcinfo")
    (tmp_path / "a crawl").mkdir()
    (tmp_path / "a crawl/a.warc").write_bytes(b"".join([warcinfo, *responses[:3]]))
    (tmp_path / "a crawl/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, responses[3:]))
    )

    path_args = [str(tmp_path / "a crawl"), "--output-dir", str(tmp_path / "out")]
    cli.main(["archive_derivatives", *path_args], queries.JOBS)
    derivatives = Derivatives.open(spark, str(tmp_path / "out"))
    conversions_df = derivatives.read(F.col("warc_type") == "conversion").select(
        "refers_to", "content"
    )
    assert sort_rows(conversions_df) == [
        (f"<urn:test:{n}>", text) for n, text in texts.items()
    ]
    scanned_df = warc.read_archives(
        spark, str(Path(derivatives.path, "archives"))
    ).select("record")
    assert sort_rows(scanned_df) == sort_rows(
        (record,) for raw in responses for _, record in derive_records(raw)
    )


def test_edge_case_records_produce_derivatives_or_error_rows(spark, tmp_path):
    duplicate = make_response_record("twice", make_http_response(b""))
    records = [
        None,
        b"not a record",
        duplicate[:-10],
        duplicate,
        duplicate,
        make_response_record(
            "image", make_http_response(b"\x89PNG", "Content-Type: image/png")
        ),
        make_response_record("dns", b"example.org. 300 IN A 192.0.2.1"),
        make_response_record(
            "damaged", make_http_response(b"not gzip", "Content-Encoding: gzip")
        ),
        warc.format_record(
            [("WARC-Type", "response")], make_http_response(b"anonymous")
        ),
    ]
    records_df = make_dataframe(spark, [(raw,) for raw in records], RECORD_SCHEMA)
    derivatives = build_derivatives(records_df, str(tmp_path))

    assert sort_rows(
        derivatives.index().select("refers_to", "warc_type", "problem")
    ) == sort_rows(
        [
            *[(None, None, "not a WARC record with a Content-Length")] * 2,
            (None, None, "the block is shorter than its Content-Length"),
            *[
                ("<urn:test:twice>", warc_type, None)
                for warc_type in ("metadata", "conversion")
            ]
            * 2,
            ("<urn:test:image>", "metadata", None),
            ("<urn:test:dns>", "metadata", None),
            ("<urn:test:damaged>", "metadata", None),
            ("<urn:test:damaged>", None, "damaged gzip content"),
            (None, "metadata", None),
            (None, "conversion", None),
        ]
    )
    conversions_df = derivatives.read().where("warc_type = 'conversion'")
    assert sort_rows(conversions_df.select("content")) == [("",), ("",), ("anonymous",)]


def test_empty_input_produces_no_derivatives(spark, tmp_path):
    assert (
        build_derivatives(make_dataframe(spark, [], RECORD_SCHEMA), str(tmp_path))
        .read()
        .collect()
        == []
    )


def test_truncated_archive_error_includes_filename(spark, tmp_path):
    (tmp_path / "short.warc").write_bytes(
        make_response_record("short", make_http_response(b"some text"))[:-8]
    )
    with pytest.raises(
        PythonException, match="short.warc: the last record is cut short"
    ):
        warc.read_archives(spark, str(tmp_path)).collect()
