"""The file-system store on a small folder of files made up for the test."""

import bz2
import gzip
import io
import os
import tempfile
import zipfile
import zlib

import zstandard
from pyspark.sql import functions as F

from dropwise.sources.objects import FileObjectStore

LINES = ["1,a,x", "", "2,b,", "3,ü,z"]


def _write(root, name, data):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_resolve_and_read_every_kind_of_file(spark):
    root = tempfile.mkdtemp(prefix="dropwise-files-")
    lf = "\n".join(LINES).encode() + b"\n"
    z = io.BytesIO()
    with zipfile.ZipFile(z, "w") as arc:
        arc.writestr("inner.csv", lf)
    files = {
        "b/plain.csv": lf, "b/crlf.csv": "\r\n".join(LINES).encode(), "b/cr.csv": "\r".join(LINES).encode() + b"\r",
        "b/g.csv.gz": gzip.compress(lf), "b/b.csv.bz2": bz2.compress(lf), "b/d.csv.deflate": zlib.compress(lf),
        "b/s.csv.zst": zstandard.ZstdCompressor().compress(lf), "b/z.csv.zip": z.getvalue(),
        "b/marked.csv": b"\xef\xbb\xbf" + lf, "b/_marked.csv": b"\xef\xbb\xbf" + lf,
        "b/_hidden.csv": lf, "b/.dot.csv": lf, "b/a b%.csv": lf, "b/x[1].csv": lf, "b/empty.csv": b"",
    }
    for name, data in files.items():
        _write(root, name, data)
    os.makedirs(os.path.join(root, "b", "folder"), exist_ok=True)
    paths = [(i, f"{root}/{n}") for i, n in enumerate(files)]
    paths += [(100, f"{root}/b/missing.csv"), (101, f"{root}/b/folder"), (102, f"{root}/b/*.none"),
              (103, f"{root}/b/x*.csv"), (104, f"{root}/b/plain.csv"), (105, f"{root}/b/[pq]lain.csv"), (106, f"{root}/*.csv")]
    df = spark.createDataFrame(paths, "message_id long, path string")
    store = FileObjectStore(spark)
    resolved = store.resolve(df)
    got = {(r.message_id, r.status) for r in resolved.collect()}
    assert (100, "missing") in got and (101, "directory") in got
    assert not any(m == 102 for m, _ in got)
    assert {r.object_path for r in resolved.filter("message_id = 103").collect()} == {f"{root}/b/x[1].csv"}
    assert {r.object_path for r in resolved.filter("message_id = 105").collect()} == {f"{root}/b/plain.csv"}
    assert not any(m == 106 for m, _ in got)
    files_df = resolved.filter(F.col("status") == "file").select("message_id", "object_path")
    lines = store.read(files_df).collect()
    per = {}
    for r in lines:
        per.setdefault((r.message_id, r.object_path), []).append((r.line_no, r.line))
    expected = list(enumerate(LINES, start=1))
    marked = [(1, "\ufeff" + LINES[0]), *expected[1:]]
    for (m, obj), rows in per.items():
        assert sorted(rows) == (marked if "marked" in obj else expected), obj
    readable = {f"{root}/{n}" for n in files if n != "b/empty.csv"}
    assert {obj for _, obj in per} == readable
    assert sum(1 for m, obj in per if obj == f"{root}/b/plain.csv") == 3
