"""Tests for WARC/WACZ reading and writing. All pages, URLs and corrupt archives are synthetic."""

import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest

from staycast.llm import zip_directory
from staycast.llm.jobs import page_archives
from staycast.llm.statements import PAGE_ARCHIVES
from staycast.llm.warc_reader import read_index, read_records, resolve_revisits
from staycast.llm.warc_records import format_record
from staycast.llm.warc_writer import WARC_MEMBER, write_archives
from staycast.sources.tables import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import run_in_duckdb, random_text, with_edge_case_rows

HTML = [
    "<p>é梦</p>",
    None,
    "",
    "x\r\n\r\nWARC/1.1\r\n\r\n",
    random_text(100_000, 0),
    *["<p>same page</p>"] * 20,
    "<p>é梦</p> ",
]
URLS = [
    "http://www.example.com/a?b=c#d",
    None,
    "",
    "http://example.com/a b\r\nWARC-Type: x",
    "no address {",
    "!",
]


def make_pages_df(spark, html=HTML):
    rows = [(i - 3, URLS[i % len(URLS)], text) for i, text in enumerate(html)]
    return create_small_df(spark, rows, "page_id long, url string, html string")


def test_page_archives_report_matches_reference_sql(
    spark, tmp_path, without_broadcasts
):
    with_edge_case_rows(make_pages_df(spark), "page_id", "html").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        page_archives(spark, str(tmp_path)).toArrow(),
        run_in_duckdb(PAGE_ARCHIVES, pages=make_pages_df(spark)),
    )


def test_payloads_round_trip_across_archives_readable_by_standard_tools(
    spark, tmp_path
):
    output_dir = tmp_path / "with space"
    archives = write_archives(
        make_pages_df(spark),
        str(output_dir),
        min_revisit_bytes=1,
        archive_bytes=200_000,
    ).collect()

    records = resolve_revisits(
        read_records(read_index(spark, str(output_dir)))
    ).collect()

    assert len(archives) > 1 and {row.problem for row in records} == {None}
    payloads = sorted(
        (int(row.headers["page-id"]), row.payload.decode()) for row in records
    )
    assert payloads == [
        (row.page_id, row.html or "") for row in make_pages_df(spark).collect()
    ]
    assert sum(row.headers["warc-type"] == "revisit" for row in records) == 19
    for file in output_dir.iterdir():
        with zipfile.ZipFile(file) as archive:
            assert gzip.decompress(archive.read(WARC_MEMBER)).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark), str(output_dir))


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_central_directory_locates_all_members(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    contents = {
        "empty": b"",
        "stored é": b"PK\x05\x06" * 99,
        "deflated": random_text(500, 0).encode(),
        "short": b"x",
    }
    with zipfile.ZipFile(tmp_path / "test.zip", "w") as archive:
        archive.comment = b"a comment with PK\x05\x06 and enough bytes after it"
        for name, data in contents.items():
            archive.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )

    with pa.OSFile(str(tmp_path / "test.zip")) as file:
        members = zip_directory.iter_members(file)
        actual = {
            member.name: b"".join(zip_directory.iter_member_chunks(file, member))
            for member in members
        }

    assert actual == contents
    assert (b"PK\x06\x06" in (tmp_path / "test.zip").read_bytes()) == zip64


def test_reads_third_party_wacz_and_reports_all_errors(spark, tmp_path):
    records = [
        format_record(
            {"WARC-Type": "resource", "Note": "folded\r\n line"}, b"plain\r\n\r\nbytes"
        ),
        format_record(
            {"WARC-Type": "resource", "WARC-Payload-Digest": "sha1:" + "A" * 32},
            b"changed",
        ),
        format_record(
            {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:uuid:gone>"}, b""
        ),
        b"not a record",
    ]
    locations = [
        ("a.warc", len(b"".join(records[:i])), len(record))
        for i, record in enumerate(records)
    ]
    locations += [("a.warc", 0, 10**9), ("packed.warc", 0, 5)]
    index_lines = [
        f"key 0 {json.dumps(dict(zip(('filename', 'offset', 'length'), map(str, location))))}\n"
        for location in locations
    ]
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as archive:
        archive.writestr("archive/packed.warc", records[0], zipfile.ZIP_DEFLATED)
        archive.writestr("archive/a.warc", b"".join(records))
        gzip_members = (
            gzip.compress(line.encode()) for line in ["!meta\n", *index_lines, "bad"]
        )
        archive.writestr("indexes/i.cdx.gz", b"".join(gzip_members))
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "foreign.wacz").read_bytes()[:-9])
    zipfile.ZipFile(tmp_path / "bare.wacz", "w").close()

    rows = resolve_revisits(read_records(read_index(spark, str(tmp_path)))).collect()

    (valid_row,) = (row for row in rows if row.problem is None)
    assert (valid_row.payload, valid_row.headers["note"]) == (
        b"plain\r\n\r\nbytes",
        "folded line",
    )
    assert sorted(row.problem.partition(" for ")[0] for row in rows if row.problem) == [
        "no end of central directory",
        *["no stored record"] * 2,
        "the package has no index",
        "the payload has another digest",
        "the range holds no whole record",
        "the range lies outside the package",
        "the revisited record is absent",
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert page_archives(spark, str(tmp_path)).collect() == []
