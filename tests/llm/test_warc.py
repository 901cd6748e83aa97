"""Web archives: exact round trips, revisits, archives of other makes, and damaged ones."""

from __future__ import annotations

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from transitflow.llm import jobs, joins, warc

SCHEMA = "page_id bigint, url string, html string, record_type string, digest string"


def made_up_pages():
    # Made up: copies, empty and null texts, a long one, repeated rows, odd addresses, an id beyond 2^53 and one missing.
    body = "<p>Überschrift</p>\r\n\r\n WARC/1.1 \r\n" * 20
    rows = [(i, f"http://example.org/{i}", f"{body}{i % 7}") for i in range(60)]
    rows += [(100, None, None), (101, "", ""), (1152921504606846977, "http://example.org/a b\r\nWARC-Type: x", "long " * 100_000)]
    return [(*row, "clash", "clash") for row in [*rows, (3, "again", rows[3][2]), (None, None, body + "1"), (None, None, "alone")]]


def expected_rows(pages, min_bytes=0):
    groups = {}
    for page_id, _, html, *_ in pages:
        groups.setdefault((html or "").encode(), []).append(page_id)
    rows = []
    for payload, ids in groups.items():
        holder = max((i for i in ids if i is not None), default=None)
        for i in ids:
            again = len(payload) >= min_bytes and i != holder
            rows.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if again else "response",
                         holder if again else None))
    return sorted(rows, key=str)


def test_pages_come_back_from_their_archives(spark, tmp_path, monkeypatch):
    pages = made_up_pages()
    spark.createDataFrame(pages, SCHEMA).repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    for hot_keys in (joins.HOT_KEYS, 3):
        monkeypatch.setattr(joins, "HOT_KEYS", hot_keys)
        assert sorted(map(tuple, jobs.run_page_archive(spark, str(tmp_path)).collect()), key=str) == expected_rows(pages)


def test_payloads_and_addresses_are_kept_over_several_archives(spark, tmp_path):
    pages = made_up_pages()
    records = warc.page_records(spark.createDataFrame(pages, SCHEMA), min_revisit_bytes=10_000_000)
    archives = warc.write_archives(records.coalesce(1), f"file:{tmp_path}/out", archive_bytes=1)
    found = warc.read_archives(archives).collect()
    assert archives.count() == len({r["archive"] for r in found}) and {r["problem"] for r in found} == {None}
    assert sorted(bytes(r["payload"]) for r in found) == sorted((html or "").encode() for _, _, html, *_ in pages)
    assert {r["url"] for r in found} >= {None, "http://example.org/0", "http://example.org/a%20b%0D%0AWARC-Type:%20x"}
    for path in (tmp_path / "out").glob("*.zst"):  # the files themselves are archives, without Spark or Arrow
        assert all(warc.read_record(data)[1] is None for data in warc.read_frames(io.BytesIO(path.read_bytes())))
    none = warc.write_archives(records.where("false"), str(tmp_path / "none"))
    assert none.count() == 0 and warc.read_archives(none).count() == 0


def a_record(payload=b"x" * 50, **other):
    record = warc.Record("urn:page:1", "response", None, None, len(payload), warc.payload_digest(payload), payload)
    return warc.write_record(record._replace(**other), "2026-09-01T00:00:00Z")


def test_each_frame_is_a_record_decoded_with_the_leading_dictionary():
    samples = [a_record(b"%d some text that pages share %d" % (i, i * i)) * 5 for i in range(2000)]
    dictionary = warc.train_dictionary(samples)
    plain = struct.pack("<II", warc.DICTIONARY_FRAME, len(dictionary.as_bytes())) + dictionary.as_bytes()
    frames = [zstandard.ZstdCompressor(dict_data=dictionary).compress(sample) for sample in samples]
    for head in (plain, warc.dictionary_frame(dictionary)):
        note = struct.pack("<II", 0x184D2A50, 5) + b"notes"  # other skippable frames may stand anywhere after it
        archive = head + frames[0] + note + b"".join(frames[1:])
        assert list(warc.read_frames(io.BytesIO(archive))) == samples
        with pytest.raises(zstandard.ZstdError):
            list(warc.read_frames(io.BytesIO(archive[:-3])))
    assert list(warc.read_frames(io.BytesIO(b""))) == []


@pytest.mark.parametrize(("data", "problem"), [
    (a_record(), None),
    (a_record().replace(b"WARC-Date: ", b"warc-date:"), None),
    (a_record()[:-1], "wrong content-length"),
    (a_record() + a_record(), "wrong content-length"),
    (a_record(payload_bytes=49), "wrong payload length"),
    (a_record(payload_digest="A" * 32), "wrong payload digest"),
    (a_record().replace(b"WARC-Date", b"Date"), "no warc-date"),
    (b"HTTP/1.1 200 OK\r\n\r\n", "no WARC header"),
    (b"", "no WARC header"),
])
def test_headers_and_lengths_are_checked(data, problem):
    assert warc.read_record(data)[1] == problem


def test_a_damaged_archive_gives_its_good_records_and_says_where_it_ends(spark, tmp_path):
    # Deliberately damaged for the test: the second record's frame is cut short.
    frames = [zstandard.compress(a_record()), zstandard.compress(a_record())[:-9]]
    (tmp_path / "cut.warc.zst").write_bytes(b"".join(frames))
    found = warc.read_archives(spark.createDataFrame([(str(tmp_path / "cut.warc.zst"),)], "path string")).collect()
    assert [r["record_id"] for r in found] == ["urn:page:1", None]
    assert found[0]["problem"] is None and "unreadable frame" in found[1]["problem"]
