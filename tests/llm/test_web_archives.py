"""Web archives: exact round trips, and ZIP directories of both kinds."""

from __future__ import annotations

import hashlib
import zipfile

import pyarrow as pa
import pytest

from jobintel.llm import web_archives
from jobintel.sources.tables import scratch_dir

LONG = "<p>" + "ä" * 600


def test_pages_come_back_with_repeats_stored_once(spark):
    pages = [(1, "https://a.example/ü%20?x=1#y", LONG), (2, None, LONG), (9, "u\r\nWARC-Type: x", LONG),
             (None, "n", LONG), (3, "https://a.example/", "short"), (4, "https://a.example/", "short"),
             (5, "", None), (6, "e", ""), (7, "t", "a\r\n\r\nb\r\n"), (8, "long", "z" * 3_000_000)]
    table = spark.createDataFrame([(*page, "x") for page in pages],
                                  "page_id int, url string, html string, digest string").repartition(3)
    folder = scratch_dir(spark, "archives")
    web_archives.write_archives(table, folder)
    index = web_archives.read_index(spark, folder)
    found = {row["record_id"]: row for row in web_archives.read_records(index).collect()}
    assert len(found) == index.count() == len(pages)
    for page_id, url, html in pages:
        row, payload = found[web_archives.record_name(page_id)], (html or "").encode()
        repeats = html == LONG and page_id != 9
        assert row["url"] == ((url or "").replace("\r\n", "%0D%0A").replace(" ", "%20") or None)
        assert row["payload"] == (None if repeats else payload)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (
            ("revisit", "urn:page:9") if repeats else ("response", None))
    one = web_archives.read_records(index.where("record_id = 'urn:page:7'")).collect()
    assert [row["payload"] for row in one] == [b"a\r\n\r\nb\r\n"]


def test_no_pages_give_an_empty_set(spark):
    folder = scratch_dir(spark, "archives")
    web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert web_archives.read_records(web_archives.read_index(spark, folder)).collect() == []


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_stored_members_are_found_in_classic_and_zip64_directories(tmp_path, monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    path = tmp_path / "made.zip"
    contents = {"a": b"first " * 9, "empty": b"", "folder/ü": b"PK\x05\x06 inside"}
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"a remark"
        package.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        for name, content in contents.items():
            with package.open(name, "w", force_zip64=True) as member:
                member.write(content)
    with pa.OSFile(str(path)) as file:
        found = {name: file.read_at(length, start)
                 for name, (start, length) in web_archives.stored_members(file).items()}
    assert found == contents
