"""Attachment listing from a real folder and upload naming."""

import datetime as dt
import os
import tempfile

from deskspark.operators import attachments
from deskspark.sources.folders import read_attachment_folders
from deskspark.sources.tables import load_tables


def test_folder_listing_matches_inventory_rules(spark):
    one, other = tempfile.mkdtemp(prefix="uploads-"), tempfile.mkdtemp(prefix="uploads-")
    os.mkdir(os.path.join(one, "folder.txt"))
    # Files made up for the test: regular ones, an empty one and names that look hidden.
    sizes = {"files-1700000000000-1.txt": 1536, "file-1700000000001-2.pdf": 10, "files-1700000000002-3.csv": 0, ".hidden": 5, "_ä b.txt": 7}
    for name, size in sizes.items():
        with open(os.path.join(one, name), "wb") as f:
            f.write(b"x" * size)
        os.utime(os.path.join(one, name), (1_700_000_000, 1_700_000_000))
    listed = attachments.attachment_inventory(read_attachment_folders(spark, one, other)).collect()
    assert {r["filename"]: (r["size"], r["size_kb"]) for r in listed} == {n: (size, round(size / 1024, 1)) for n, size in sizes.items()}
    assert {r["modified_at"] for r in listed} == {dt.datetime(2023, 11, 14, 22, 13, 20)}
    assert read_attachment_folders(spark, other).count() == 0
    assert {r["folder"] for r in read_attachment_folders(spark, "file://" + one).collect()} == {"file://" + one}


def test_manifest_names_are_unique_and_keep_the_last_extension(spark, odd):
    d = load_tables(spark, odd)
    rows = attachments.attachment_manifest(d.uploads, field="file").collect()
    names = [r["filename"] for r in rows]
    assert len(names) == len(set(names))
    for r in rows:
        base = r["originalname"]
        ext = os.path.splitext(base)[1] if not base.startswith(".") else ""
        assert r["filename"].endswith(ext) and r["filename"].startswith("file-")
        assert r["path"] == "/uploads/" + r["filename"]
