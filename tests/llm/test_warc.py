import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark import TaskContext

from skyquilt.llm import queries
from skyquilt.llm.warc import read_warc, write_warc
from skyquilt.llm.warc_records import read_records
from tests.helpers import read_table_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe, random_text, write_corpus


def test_round_trip_matches_brute_force(spark, supplied, tmp_path):
    pages = [tuple(row.values()) for row in read_table_rows(supplied, "pages")]
    pages += [
        (-1 - i, None, html)
        for i, html in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, pages[5][2]])
    ]
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages):
        original_id = first_id_by_payload.setdefault(
            payload := (html or "").encode(), page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference, None))
    assert (
        sorted(
            queries.warc_round_trip(
                spark, write_corpus(tmp_path, pages=pages)
            ).collect()
        )
        == expected
    )


def test_payloads_round_trip_with_archive_rollover(spark, out):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"
    pages = [
        (1, "http://a/ é\r\nWARC-Type: x", warc_like_payload),
        (2, None, warc_like_payload),
        (None, "u", warc_like_payload),
        (3, "u", ""),
    ]
    pages += [(3, "u", ""), (4, "u", None)]
    manifest = write_warc(
        make_dataframe(spark, pages, "pages"),
        str(out),
        min_revisit_bytes=1,
        archive_bytes=1,
    )
    assert [row.n_records for row in manifest.collect()] == [1] * 6
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in out.glob("*.warc.gz")
    )
    assert sorted(
        read_warc(spark, str(out)).select("url", "record_type", "payload").collect()
    ) == [
        ("about:blank", "revisit", None),
        (
            "http://a/%20%C3%A9%0D%0AWARC-Type:%20x",
            "response",
            warc_like_payload.encode(),
        ),
        *[("u", "response", b"")] * 3,
        ("u", "revisit", None),
    ]


def test_reader_ignores_archives_from_failed_task_attempts(spark, out):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure of a first attempt")

    pages = make_dataframe(
        spark,
        [(page_id, "u", random_text(page_id, 20)) for page_id in range(30)],
        "pages",
    )
    write_warc(
        pages.mapInArrow(fail_at_end_of_first_attempt, pages.schema),
        str(out),
        archive_bytes=2000,
    )
    (out / "left-by-a-lost-task.warc.gz").write_bytes(
        next(out.glob("*.warc.gz")).read_bytes()
    )
    assert read_warc(spark, str(out)).count() == 30


def make_warc_member(
    block: bytes, *extra_headers: str, length: int | None = None
) -> bytes:
    header_lines = [
        "WARC/1.0",
        "warc-type: resource",
        *extra_headers,
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


VALID_MEMBER = make_warc_member(
    b"text", f"WARC-Block-Digest: SHA-256:{hashlib.sha256(b'text').hexdigest()}"
)


# These corrupt records are synthetic test data.
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            make_warc_member(b"text", "WARC-Block-Digest: sha1:AAAA"),
            "wrong block digest",
        ),
        (
            make_warc_member(b"text", "WARC-Payload-Digest: sha1:AAAA"),
            "wrong payload digest",
        ),
        (make_warc_member(b"text", length=3), "wrong content length"),
        (make_warc_member(bytes(4 << 20)), "record too large"),
        (gzip.compress(b"<html>"), "not a WARC record"),
        (VALID_MEMBER[:-8] + bytes(8), "bad gzip member"),
        (b"junk \x1f\x8b\x08 and more" * 3000, "bad gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(damaged, problem):
    large_payload = random.Random(0).randbytes(3 << 20)
    records = list(
        read_records(
            io.BytesIO(
                VALID_MEMBER
                + damaged
                + make_warc_member(large_payload)
                + VALID_MEMBER[:-1]
            ),
            max_record_bytes=4 << 20,
        )
    )
    assert [record.get("problem") or record["payload"] for record in records] == [
        b"text",
        problem,
        large_payload,
        "cut off",
    ]
    assert [record["offset"] for record in records[:3]] == [
        0,
        len(VALID_MEMBER),
        len(VALID_MEMBER + damaged),
    ]


def test_reader_falls_back_to_directory_listing_without_manifest(spark, tmp_path):
    (tmp_path / "crawl").mkdir()
    for name, content in {
        "crawl/a.warc.gz": VALID_MEMBER * 2,
        "empty.warc.gz": b"",
        "notes.txt": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    actual = (
        read_warc(spark, str(tmp_path)).select("archive", "offset", "payload").collect()
    )
    assert sorted(actual) == [
        ("crawl/a.warc.gz", offset, b"text") for offset in (0, len(VALID_MEMBER))
    ]
