"""Text files read from storage, compared with a plain reading of the same bytes."""

import os
import random

import pytest

from landfall.sources import storage

FILES = {  # made up for the test
    "landing/a/plain.dat": b"one\ntwo\n\nfour\n",
    "landing/a/open_end.dat": b"a\r\n \"b\" \n\nlast",
    "landing/a/empty.dat": b"",
    "landing/a/_SUCCESS": b"not hidden\n",
    "landing/b/.part=1 x%20.csv": "ü é\x85\n漢字\n".encode(),
    "landing/b/newlines": b"\n\n\n",
    "landing/b/broken.bin": b"\xff\xfe|ok\n",
    "top.txt": b"x",
}


@pytest.fixture(scope="module")
def zone(tmp_path_factory):
    root = tmp_path_factory.mktemp("zone")
    draw = random.Random(4)
    files = FILES | {"landing/c/long.dat": b"".join(b"x" * draw.choice([0, 1, 30, 700]) + b"\n" for _ in range(400)) + b"y" * 900}
    for name, data in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return str(root), files


def expected(files):
    rows = set()
    for name, data in files.items():
        lines = data.split(b"\n")
        folder, base = os.path.split(f"/{name}")
        rows |= {(folder.rstrip("/") + "/", base, number, line.decode("utf-8", "replace"))
                 for number, line in enumerate(lines[:-1] if not lines[-1] else lines, 1)}
    return rows


@pytest.mark.parametrize("block_bytes", [1 << 20, 256, 7])
def test_lines_do_not_depend_on_the_split(spark, zone, block_bytes):
    root, files = zone
    if block_bytes == 7:
        files = FILES
    listing = storage.list_files(spark, root).where("file_name != 'long.dat' or " + str(block_bytes != 7).lower())
    got = [tuple(row) for row in storage.read_lines(listing, f"file:{root}", block_bytes).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(files)


def test_the_listing_names_every_file_with_its_size(spark, zone, monkeypatch):
    root, files = zone
    for apart in (64, 1):
        monkeypatch.setattr(storage, "LISTED_APART", apart)
        listed = {f"{row['dir_path']}{row['file_name']}": row["size_bytes"] for row in storage.list_files(spark, root).collect()}
        assert listed == {f"/{name}": len(data) for name, data in files.items()}
    wanted = spark.createDataFrame([("/landing/a/",), ("/landing/missing/",), ("/landing/a/",), (None,)], "dir_path string")
    assert storage.list_files(spark, root, wanted).count() == 4
