import base64
import hashlib
import random
import shutil
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from gridshade.llm.warc import Archive, ArchiveLayout, write_archive
from gridshade.llm.warc_records import Capture, read_records, train_dictionary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    add_conflicting_columns,
    create_pages_df,
    generate_text,
)

NOON = datetime(2024, 1, 30, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(18)
    template = f"<html><nav>{generate_text(rng, 200)}</nav><p>{{}}</p></html>"
    bodies = [template.format(generate_text(rng, 40)) for _ in range(200)]
    # One payload and one URL are crafted to mimic WARC record syntax.
    bodies += [
        *[bodies[7]] * 100,
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(rng, 500_000),
    ]
    page_rows = [
        (1000 - n, f"https://example.org/{n}", body) for n, body in enumerate(bodies)
    ]
    return [
        *page_rows,
        (1, None, "no url"),
        (2, "http://example.org/é\r\nWARC-Type: x", "odd url"),
    ]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    pages_df = add_conflicting_columns(
        create_pages_df(spark, [*rows, rows[0], (None, "u", "no id")])
    ).repartition(3)
    layout = ArchiveLayout(file_bytes=40_000, dictionary_bytes=8000)
    return write_archive(
        pages_df, str(tmp_path_factory.mktemp("archive")), NOON, layout
    )


def test_pages_round_trip_as_response_or_revisit_records(archive, rows):
    records = index_by_id(archive.records(), "page_id")
    first_id_by_payload = {}
    assert len(records) == len(rows)
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        is_first = first_id_by_payload.setdefault(payload, page_id) == page_id
        assert records[page_id] | {"target_uri": None} == {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if is_first else "revisit",
            "refers_to": None if is_first else first_id_by_payload[payload],
            "target_uri": None,
            "payload": payload if is_first else None,
        }
    assert records[1]["target_uri"] == "urn:page:1"
    assert records[2]["target_uri"] == "http://example.org/%C3%A9%0D%0AWARC-Type:%20x"


def test_record_decompresses_from_header_dictionary_and_single_frame(archive, rows):
    index_entry = archive.index().filter("page_id = 995").first()
    content = Path(archive.folder, "warc", index_entry.file).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frame = content[index_entry.offset :][: index_entry.length]
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        f"{rows[5][2]}\r\n\r\n".encode()
    )
    assert len(frame) < len(zstandard.compress(record, 6)) / 2


def test_revisits_reference_original_records(archive, rows):
    records = []
    for path in Path(archive.folder, "warc").iterdir():
        with path.open("rb") as stream:
            records += [record.fields for record in read_records(stream)]
    page_id_by_record_id = {
        fields["WARC-Record-ID"]: fields.get("Page-ID") for fields in records
    }
    revisits = [fields for fields in records if fields["WARC-Type"] == "revisit"]
    assert len(revisits) == 101
    for fields in revisits:
        assert (
            page_id_by_record_id[fields["WARC-Refers-To"]]
            == fields["Refers-To-Page-ID"]
        )
    assert archive.fetch(993) == rows[7][2].encode()


def test_orphan_files_are_ignored_and_truncated_file_raises(
    spark, archive, rows, tmp_path
):
    archive_copy = Archive(
        spark, str(shutil.copytree(archive.folder, tmp_path / "copy"))
    )
    path = next(Path(archive_copy.folder, "warc").iterdir())
    shutil.copy(path, path.with_name("pages-of-a-lost-task.warc.zst"))
    assert archive_copy.records(payloads=False).count() == len(rows)
    # Truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-60])
    with pytest.raises(PythonException):
        archive_copy.records().collect()


def test_archive_handles_small_payloads_and_empty_input(spark, tmp_path):
    pages_df = create_pages_df(
        spark, [(1, "a", "xy"), (2, "b", "xy"), (3, "c", "xyz"), (4, "d", "xyz")]
    )
    archive = write_archive(
        pages_df, f"{tmp_path}/few", NOON, ArchiveLayout(min_revisit_bytes=3)
    )
    revisit_targets = {
        row.page_id: row.refers_to for row in archive.records().collect()
    }
    assert revisit_targets == {1: None, 2: None, 3: None, 4: 3}
    assert (
        write_archive(pages_df.limit(0), f"{tmp_path}/none", NOON).records().isEmpty()
    )


@pytest.mark.parametrize("count", [1, 2, 6])
@pytest.mark.parametrize(
    "payload", [b"", b"<p>some words</p>" * 500], ids=["empty", "text"]
)
def test_trains_valid_dictionary_from_few_records(count, payload):
    captures = (
        Capture(page_id, None, "2024-01-30T12:00:00Z") for page_id in range(count)
    )
    records = [capture.response(payload).to_bytes() for capture in captures]
    dictionary = train_dictionary(records, ArchiveLayout().dictionary_bytes)
    assert zstandard.ZstdCompressionDict(dictionary).dict_id() != 0
