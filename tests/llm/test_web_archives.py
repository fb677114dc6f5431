"""Tests for ARC and WARC handling. All captures and file corruption are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql.functions import col, when

from tripgap.llm.archive_records import (
    UNKNOWN_DATE,
    CorruptArchiveError,
    read_arc_records,
    read_warc_records,
)
from tripgap.llm.web_archives import convert_arc, read_warc, resolve_revisits

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that mimics both ARC and WARC record headers.
ADVERSARIAL_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://x/ 1.1.1.1 20000101000000 text/html 5\n\xff\x00" * 20
)


def make_arc_record(
    version, url, content, date="19991231235959", media_type="text/html"
):
    v2_fields = " 200 - - 0 file.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {media_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version):
    content = f"{version} 0 Test\nURL and so on\n".encode()
    return make_arc_record(
        version, "filedesc://file.arc", content, media_type="text/plain"
    )


def test_arc_headers_are_parsed_using_preceding_version_block():
    archive = b"".join(
        [
            make_version_block(1),
            make_arc_record(
                1,
                "http://a/with space",
                ADVERSARIAL_PAYLOAD,
                "199912312359",
                "text/html; charset=latin1",
            ),
            make_version_block(2),
            make_arc_record(2, "http://b/", b"", "20000230000000"),
        ]
    )
    _, first, _, second = read_arc_records(io.BytesIO(archive))
    assert first[1:] == (
        "http://a/with space",
        "192.0.2.7",
        "1999-12-31T23:59:00Z",
        "text/html;charset=latin1",
        ADVERSARIAL_PAYLOAD,
    )
    assert second[1:] == ("http://b/", "192.0.2.7", UNKNOWN_DATE, "text/html", b"")
    assert archive[second.offset :].startswith(b"http://b/ ")


@pytest.mark.parametrize(
    "data",
    [
        make_arc_record(1, "http://a/", b"no version block"),
        make_version_block(3),
        make_version_block(2) + make_arc_record(1, "http://a/", b"too few fields"),
        make_version_block(1) + b"http://a/ 1.1.1.1 20000101000000 text/html many\n",
        make_version_block(1)
        + b"http://a/ 1.1.1.1 20000101000000 text/html 99999999999999\nshort",
    ],
)
def test_corrupt_archive_raises(data):
    with pytest.raises(CorruptArchiveError):
        list(read_arc_records(io.BytesIO(data)))


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("old crawl")
    v1_records = [
        make_version_block(1),
        make_arc_record(
            1, "http://late/", HTTP_HEADER + ADVERSARIAL_PAYLOAD, "20050101000000"
        ),
        make_arc_record(1, "http://small/1", HTTP_HEADER + b"x" * 999),
        make_arc_record(1, "http://small/2", HTTP_HEADER + b"x" * 999),
        make_arc_record(1, "http://empty/", HTTP_HEADER),
        make_arc_record(1, "dns:host", b"host. IN A 192.0.2.7", media_type="text/dns"),
    ]
    v2_records = [
        make_version_block(2),
        make_arc_record(2, "http://early/", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        make_arc_record(2, "http://tied/", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        make_arc_record(2, "http://huge/", HTTP_HEADER + b"0123456789" * 600_000),
        make_arc_record(2, "http://lost/", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
    ]
    (crawl_dir / "one.arc").write_bytes(b"".join(v1_records))
    (crawl_dir / "nothing.arc").write_bytes(b"")
    (crawl_dir / "more").mkdir()
    (crawl_dir / "more" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))[:-40]
    )
    return crawl_dir


def test_convert_arc_writes_revisit_records_and_returns_report(spark, crawl, tmp_path):
    report = convert_arc(spark, str(crawl), str(tmp_path / "warc")).filter(
        "n_captures > 0"
    )
    assert [
        (row.file, row.n_captures, row.n_revisits, bool(row.damage))
        for row in sorted(report.collect())
    ] == [
        ("more/two.arc.gz", 3, 1, True),
        ("one.arc", 5, 1, False),
    ]
    records = resolve_revisits(read_warc(spark, str(tmp_path / "warc")))
    assert records.select("record_id").distinct().count() == 10
    captures = records.filter("url IS NOT NULL").select(
        "url", "record_type", "payload", "original.url"
    )
    assert sorted(captures.collect()) == [
        ("dns:host", "resource", b"host. IN A 192.0.2.7", None),
        ("http://early/", "response", ADVERSARIAL_PAYLOAD, None),
        ("http://empty/", "response", b"", None),
        ("http://huge/", "response", b"0123456789" * 600_000, None),
        ("http://late/", "revisit", None, "http://early/"),
        ("http://small/1", "response", b"x" * 999, None),
        ("http://small/2", "response", b"x" * 999, None),
        ("http://tied/", "revisit", None, "http://early/"),
    ]

    (info, _), (revisit, block), *_ = read_warc_records(
        gzip.open(tmp_path / "warc" / "one.arc.warc.gz")
    )
    assert info["warc-type"] == "warcinfo" and block == HTTP_HEADER
    assert (
        revisit["warc-payload-digest"]
        == "sha1:"
        + base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    )
    assert (revisit["warc-date"], revisit["warc-refers-to-date"]) == (
        "2005-01-01T00:00:00Z",
        "1999-12-31T23:59:59Z",
    )


def test_precedence_selects_original_and_output_is_deterministic(
    spark, crawl, tmp_path
):
    for name in "ab":
        convert_arc(
            spark,
            str(crawl),
            str(tmp_path / name),
            precedence=when(col("url") == "http://late/", 1),
        )
    originals = read_warc(spark, str(tmp_path / "a"), with_payloads=False).filter(
        col("payload_bytes") == len(ADVERSARIAL_PAYLOAD)
    )
    assert originals.select("url", "payload").collect() == [("http://late/", None)]
    assert all(
        path.read_bytes() == (tmp_path / "b" / path.name).read_bytes()
        for path in (tmp_path / "a").iterdir()
    )


def test_digest_mismatch_raises(spark, tmp_path):
    digest = hashlib.sha1(b"right").hexdigest()
    (tmp_path / "x.warc").write_text(
        f"WARC/1.0\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: 5\r\n\r\nwrong"
    )
    with pytest.raises(Exception, match="does not match its digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_directory_produces_empty_output(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []
